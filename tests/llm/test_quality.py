import zlib

import numpy as np
import pyarrow as pa
import pytest

from billwright.llm.boosting import fit_boosted_trees
from billwright.llm.jobs import score_quality
from billwright.llm.quality import (
    build_character_class_table,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def text(n):
    """Generate a synthetic sentence for odd n, or synthetic spam for even n."""
    words = make_random_words(n, 40 + n % 50)
    return (
        " ".join(words) + "."
        if n % 2
        else " ".join(f"{word}###" for word in words[:4] * 15)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [*map(text, range(60)), (None, "x"), (3, text(3))], clashing=True
    )
    labels = [(n, n % 2) for n in range(60)] + [(None, 1), (5, None), (7, 1), (1000, 0)]
    return train_quality_model(
        docs_df, with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels))
    )


def test_boosted_trees_learn_interaction_and_match_manual_traversal():
    samples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 1] > -0.3)
    ensemble = fit_boosted_trees(
        samples[:2000], labels[:2000] * 1.0, trees=80, depth=3, rate=0.3, seed=0
    )
    probabilities = ensemble.chances(samples[2000:])
    assert ((probabilities > 0.5) == labels[2000:]).mean() > 0.95

    for sample, probability in zip(samples[2000:2020], probabilities):
        margin = ensemble.bias
        for features, thresholds, leaves in zip(
            ensemble.features, ensemble.thresholds, ensemble.leaves
        ):
            node = 0
            while node < 7:
                node = 2 * node + (
                    2 if sample[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - 7]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        pa.array(["Ab cd.\nAb cd.\n7 #", ""]), build_character_class_table()
    )
    expected = {
        "characters": 17,
        "words": 6,
        "upper": 2 / 17,
        "digit": 1 / 17,
        "symbol": 1 / 17,
        "word_length": 2,
        "finished_lines": 2 / 3,
        "repeated_lines": 1 / 3,
        "repeated_words": 2 / 6,
        "top_pair": 1 / 5,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert not any(values[1] for values in stats.values())


def test_quality_filter_preserves_columns_and_duplicates(spark, model):
    docs_df = make_documents_df(
        spark, [(n, text(n)) for n in [*range(100, 120), 101]], clashing=True
    )
    assert to_multiset(model.keep_good(docs_df)) == to_multiset(
        docs_df.filter("doc_id % 2 = 1")
    )


def test_scores_edge_case_texts_and_treats_null_as_empty(spark, model):
    texts = [*EDGE_CASE_TEXTS, " ".join(make_random_words(0, 400_000))]
    scores = index_by_id(
        make_documents_df(spark, texts).select("doc_id", model.score())
    )
    assert len(scores) == len(texts) and all(
        0 <= score <= 1 for (score,) in scores.values()
    )
    assert scores[0] == scores[1]


def test_score_defaults_to_one_half_without_training_data(spark, model):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [(1, 1)])
    )
    assert (
        make_documents_df(spark, ["some text"])
        .select(untrained_model.score())
        .first()[0]
        == 0.5
    )
    assert model.keep_good(make_documents_df(spark, [])).count() == 0


def test_held_out_labels_do_not_change_scores(spark, tmp_path):
    results = []
    for flip in (0, 1):
        labels = [
            (n, n % 2 ^ flip * (zlib.crc32(str(n).encode()) % 4 == 2))
            for n in range(40)
        ]
        make_documents_df(spark, map(text, range(40))).write.parquet(
            f"{tmp_path}/{flip}/documents.parquet"
        )
        create_df(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        results.append(index_by_id(score_quality(spark, f"{tmp_path}/{flip}")))
    assert results[0] == results[1]


def test_held_out_accuracy_on_sample_corpus(spark, medium_tables):
    labels_by_id = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(medium_tables, "labels")
    }
    predictions = score_quality(spark, medium_tables).filter("held_out").collect()
    is_correct = [
        row.predicted == labels_by_id[row.doc_id]
        for row in predictions
        if row.doc_id in labels_by_id
    ]
    assert np.mean(is_correct) > 0.9
