"""Tests for the ML models: held-out accuracy, data leakage, and scoring with saved models."""

import random
from collections import Counter
from itertools import islice, product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

import billwright
from billwright import BillingMonth, latest
from billwright.models import services
from billwright.models.billing_group import BillingGroupModel
from billwright.models.forecast import ForecastModel, build_monthly_features
from billwright.models.funding_risk import FundingRiskModel, build_risk_features
from billwright.sources.inputs import get_input_paths
from tests.builders import invoice, write_tables
from tests.support import to_multiset, run_reference_sql, create_df


def transform_invoice_column(spark, tables, column, expression):
    """Return the inputs with one invoice column replaced and the invoices repartitioned."""
    invoices_df = spark.read.parquet(f"{tables}/invoices.parquet").withColumn(
        column, expr(expression)
    )
    return get_input_paths(tables) | {"invoices": invoices_df.repartition(5)}


def test_billing_group_model_beats_baselines_without_label_leakage(
    spark, medium_tables, tmp_path
):
    predictions_df = billwright.predict_billing_group(
        spark, medium_tables, str(tmp_path)
    )

    test_rows = predictions_df.filter("role = 'test'").collect()
    accuracy = latest(spark, str(tmp_path)).record["accuracy"]
    correct_count = sum(row.predicted_group == row.billing_group for row in test_rows)
    assert accuracy["model"] == pytest.approx(correct_count / len(test_rows))
    assert (
        accuracy["model"] > max(accuracy["site_type"], accuracy["most_frequent"]) + 0.2
    )

    mask_expr = "if(internal_id % 5 = 0, 'Hidden', billing_group)"
    masked_inputs = transform_invoice_column(
        spark, medium_tables, "billing_group", mask_expr
    )
    columns = ["internal_id", "predicted_group"]
    assert to_multiset(
        billwright.predict_billing_group(spark, masked_inputs)[columns]
    ) == to_multiset(predictions_df[columns])

    unseen_df = create_df(
        spark,
        "description string, site_type string",
        [("Paper towels", None), (None, None)],
    )
    scored_rows = (
        BillingGroupModel.load(spark, str(tmp_path)).score(unseen_df).collect()
    )
    assert scored_rows[0].predicted_group == "Supplies"
    assert scored_rows[1].predicted_group in {row.billing_group for row in test_rows}


def test_funding_risk_meets_auc_threshold_and_scores_without_po_lines(
    spark, medium_tables, tmp_path
):
    risks_df = billwright.predict_funding_risk(spark, medium_tables, str(tmp_path))

    test_rows = risks_df.filter("role = 'test'").collect()
    pairwise_scores = [
        (positive.risk > negative.risk) + (positive.risk == negative.risk) / 2
        for positive in test_rows
        for negative in test_rows
        if positive.short and not negative.short
    ]
    auc = sum(pairwise_scores) / len(pairwise_scores)
    assert auc >= 0.6
    assert latest(spark, str(tmp_path)).record["area_under_roc"] == pytest.approx(auc)

    inputs = transform_invoice_column(spark, medium_tables, "total", "total")
    assert to_multiset(billwright.predict_funding_risk(spark, inputs)) == to_multiset(
        risks_df
    )
    del inputs["po_lines"], inputs["po_workbooks"]
    features_df = build_risk_features(BillingMonth(spark, inputs))
    columns = ["site", "po_number", "risk"]
    assert to_multiset(
        FundingRiskModel.load(spark, str(tmp_path)).score(features_df)[columns]
    ) == to_multiset(risks_df[columns])


def test_forecast_beats_naive_baseline_without_target_leakage(
    spark, medium_tables, tmp_path
):
    forecasts_df = billwright.forecast_group_billing(
        spark, medium_tables, str(tmp_path)
    )

    rows = forecasts_df.collect()
    absolute_error = {
        "model": sum(abs(row.forecast_total - float(row.actual_total)) for row in rows),
        "repeat_last_month": float(
            sum(abs(row.last_total - row.actual_total) for row in rows)
        ),
    }
    assert absolute_error["model"] < absolute_error["repeat_last_month"]
    assert latest(spark, str(tmp_path)).record["absolute_error"] == pytest.approx(
        absolute_error
    )

    is_feb_or_march = r"contract_start RLIKE r'^(0?[23]/\d+/2024|2024-0[23])'"
    masked_inputs = transform_invoice_column(
        spark, medium_tables, "total", f"if({is_feb_or_march}, '$1', total)"
    )
    columns = ["site", "po_number", "forecast_total"]
    assert to_multiset(
        billwright.forecast_group_billing(spark, masked_inputs)[columns]
    ) == to_multiset(forecasts_df[columns])

    features_df = build_monthly_features(BillingMonth(spark, medium_tables).typed)
    scored_df = ForecastModel.load(spark, str(tmp_path)).score(features_df)
    assert to_multiset(
        scored_df.filter("contract_month = '2024-01-01'")[columns]
    ) == to_multiset(forecasts_df[columns])


def test_forecast_without_history_repeats_last_month(spark, tmp_path):
    january_invoices = [
        invoice(1, "$30", contract_start="1/9/2024"),
        invoice(2, "($5)", contract_start="1/1/2024"),
    ]
    tables = write_tables(
        tmp_path, invoices=[*january_invoices, invoice(3, po_number="PO2")]
    )
    assert billwright.forecast_group_billing(spark, tables).collect() == [
        ("ABC1", "PO1", 25, 0, 25.0)
    ]


def test_models_score_every_edge_case_row(spark, odd_tables):
    predictions = billwright.predict_billing_group(spark, odd_tables).collect()
    assert (
        len(predictions) == run_reference_sql(odd_tables, "normalize_invoices").total()
    )
    train_labels = {row.billing_group for row in predictions if row.role == "train"}
    assert {row.predicted_group for row in predictions} <= train_labels

    risks = billwright.predict_funding_risk(spark, odd_tables).collect()
    expected_labels = [
        (row[0], row[1], not row[-1])
        for row in run_reference_sql(odd_tables, "po_balances")
    ]
    assert to_multiset([row[:3] for row in risks]) == to_multiset(expected_labels)
    assert all(0 <= row.risk <= 1 for row in risks)


@pytest.mark.parametrize(("internal_id", "risk"), [(1, 1.0), (5, 0.5)])
def test_funding_risk_handles_single_class_or_empty_training_set(
    spark, tmp_path, internal_id, risk
):
    tables = write_tables(tmp_path, invoices=[invoice(internal_id)])
    assert billwright.predict_funding_risk(spark, tables).first().risk == risk


def test_descriptions_are_clustered_by_service(spark, tmp_path):
    variants_by_service = {
        "Parking lot cleaning": ["PARKING LOTS, north", "Parking-lot cleaning"],
        "Window washing": [
            "Credit: window washing",
            "Windows washed, east side, ticket 17",
        ],
        "Paper towels": [" paper towels ", "Paper towels: " + "box roll " * 2000],
        "12345": ["?!"],
    }
    counts = Counter(dict.fromkeys(variants_by_service, 9)) + Counter(
        text for texts in variants_by_service.values() for text in texts
    )
    texts = [*counts.elements(), None, "nan"]
    tables = write_tables(
        tmp_path, invoices=[invoice(1, description=text) for text in texts]
    )

    rows = billwright.cluster_service_descriptions(spark, tables).collect()

    expected = [
        (text, counts[text], service)
        for service, texts in variants_by_service.items()
        for text in [service, *texts]
    ]
    assert to_multiset([row[:3] for row in rows]) == to_multiset(expected)
    assert [row.description for row in rows if row.missed_by_review] == [
        "Parking-lot cleaning"
    ]


def generate_distinct_words(count):
    """Generate distinct words that do not share a stem."""
    return [
        "".join(letters) + "o"
        for letters in islice(product("bcfhklmnprtvz", repeat=3), count)
    ]


def test_rare_service_forms_one_cluster_among_many_frequent_descriptions(
    spark, tmp_path
):
    rare_texts = [
        f"Asphalt resealing{suffix}"
        for suffix in ("", " north", ", south gate", " of dock")
    ]
    texts = [
        *generate_distinct_words(700) * 3,
        *["Line painting on new asphalt"] * 5,
        *rare_texts,
    ]
    tables = write_tables(
        tmp_path, invoices=[invoice(1, description=text) for text in texts]
    )

    rows = billwright.cluster_service_descriptions(spark, tables).collect()

    assert {row.service for row in rows if row.description in rare_texts} == {
        "Asphalt resealing"
    }
    assert len({row.service for row in rows}) == 702


def test_rare_service_forms_own_cluster_despite_sharing_terms_with_frequent_descriptions(
    spark, tmp_path
):
    rare_texts = [
        f"Asphalt resealing{suffix}"
        for suffix in ("", " north", ", south gate", " of dock")
    ]
    frequent_texts = [
        "Line painting and kerb repair after asphalt resealing",
        "Asphalt patching at loading dock",
    ]
    texts = [*frequent_texts * 5, *rare_texts]
    tables = write_tables(
        tmp_path, invoices=[invoice(1, description=text) for text in texts]
    )

    rows = billwright.cluster_service_descriptions(spark, tables).collect()

    expected = dict.fromkeys(rare_texts, rare_texts[0]) | {
        text: text for text in frequent_texts
    }
    assert {row.description: row.service for row in rows} == expected


def test_clusters_match_brute_force_pairwise_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("billwright.models.services._TILE_WORDS", 100)
    rng = random.Random(0)
    words = generate_distinct_words(600)
    zipf_weights = [1 / rank for rank in range(1, len(words) + 1)]
    samples = (
        rng.choices(words, zipf_weights, k=rng.randint(1, 9)) for _ in range(700)
    )
    counts = Counter(" ".join(dict.fromkeys(terms)) for terms in samples)
    invoices = [invoice(1, description=text) for text in counts.elements()]

    clusters_df = billwright.cluster_service_descriptions(
        spark, write_tables(tmp_path, invoices=invoices)
    )

    expected, seen_vectors = {}, {}
    for text in sorted(counts, key=lambda text: (-counts[text], text)):
        term_weights = {
            term: 1 / position for position, term in enumerate(text.split(), 1)
        }
        vector = {
            term: (raw_weight / sum(term_weights.values())) ** 0.5
            for term, raw_weight in term_weights.items()
        }
        best_cosine, expected[text] = 0, text
        for other_text, other_vector in seen_vectors.items():
            cosine = round(
                sum(
                    vector.get(term, 0) * weight
                    for term, weight in other_vector.items()
                ),
                6,
            )
            if cosine > best_cosine and cosine >= (
                0.4 if other_vector.keys() <= vector.keys() else 0.6
            ):
                best_cosine, expected[text] = cosine, expected[other_text]
        seen_vectors[text] = vector
    assert {row.description: row.service for row in clusters_df.collect()} == expected


def test_long_descriptions_with_same_terms_are_not_replicated_per_term(
    spark, tmp_path, monkeypatch
):
    tiles_spy = Mock(wraps=services._tiles)
    monkeypatch.setattr(services, "_tiles", tiles_spy)
    # The descriptions are permutations of the same synthetic words.
    rng, (first_word, *words) = random.Random(0), generate_distinct_words(50)
    texts = [" ".join([first_word, *rng.sample(words, len(words))]) for _ in range(400)]
    tables = write_tables(
        tmp_path, invoices=[invoice(1, description=text) for text in texts]
    )

    rows = billwright.cluster_service_descriptions(spark, tables).collect()

    assert {row.description: row.service for row in rows} == dict.fromkeys(
        texts, min(texts)
    )
    assert tiles_spy(*tiles_spy.call_args.args).count() <= 3 * len(texts)


def test_billing_group_model_supports_high_cardinality_labels(spark, tmp_path):
    words = generate_distinct_words(2001)
    invoices = [
        invoice(internal_id, description=word, billing_group=word.upper())
        for word, internal_id in product(words, [1, 5])
    ]
    tables = write_tables(tmp_path / "in", invoices=invoices)

    billwright.predict_billing_group(spark, tables, str(tmp_path / "out"))

    predictions_path = (
        f"{latest(spark, str(tmp_path / 'out')).path}/predict_billing_group.parquet"
    )
    assert (
        spark.read.parquet(predictions_path)
        .filter("predicted_group = billing_group")
        .count()
        == 4002
    )


def test_forecast_features_use_full_history(spark, tmp_path):
    totals = [1, 1, 1, 1, 9, 9, 9]
    invoices = [
        invoice(month, f"${total}", contract_start=f"{month}/1/2023")
        for month, total in enumerate(totals, 1)
    ]
    features_df = build_monthly_features(
        BillingMonth(spark, write_tables(tmp_path, invoices=invoices)).typed
    )
    july = features_df.filter("contract_month = '2023-07-01'").first()
    assert (july.history, july.median_charges) == (7, 1)
