"""Impute missing billing groups from the invoice description and site type."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from billwright.errors import InputError
from billwright.functions.quoting import literal
from billwright.functions.text import word_stems
from billwright.operators.aggregates import aggregate, count_rows, first_per_key
from billwright.operators.joins import lookup_join
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import deduplicate_site_lookup
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint, checkpoint_to_parquet
from billwright.storage.versions import latest, publish_version

log = logging.getLogger(__name__)

_SMOOTHING = 0.01

_WORDS = word_stems("coalesce(description, '')")
_TERMS = f"array_append({_WORDS}, concat_ws('=', 'type:', site_type)) AS terms"
_FEATURE_HASH = "unhex(sha2(to_json(array(description, site_type)), 256)) AS _case"


@dataclass(frozen=True)
class BillingGroupModel:
    """A naive Bayes classifier stored as a DataFrame to scale to any number of groups and terms.

    ``weights`` has one row per observed ``term`` and ``billing_group`` pair, with three log-space
    values: the group's ``prior``, its likelihood of an ``unseen`` term, and this term's ``gain``
    over that. They are scaled by 1e6 and stored as integers, so sums do not depend on row order.
    """

    weights: DataFrame
    most_frequent: str

    @classmethod
    def fit(cls, labelled: DataFrame) -> BillingGroupModel:
        """Train on rows of ``description``, ``site_type`` and ``billing_group``."""
        example_counts = count_rows(
            labelled, ["description", "site_type", "billing_group"], "times"
        )
        examples = checkpoint(
            example_counts.selectExpr("billing_group", "times", _TERMS)
        )
        group_counts = aggregate(
            examples,
            ["billing_group"],
            invoices="sum(times)",
            words="sum(times * size(terms))",
        )
        most_frequent = group_counts.orderBy(desc("invoices"), "billing_group").first()
        if most_frequent is None:
            raise InputError("Learning takes at least one invoice with a billing group")
        terms = examples.selectExpr("*", "explode(terms) AS term")
        term_counts = checkpoint(
            aggregate(terms, ["term", "billing_group"], times="sum(times)")
        )
        total_smoothing = _SMOOTHING * term_counts.select("term").distinct().count()
        weight_exprs = {
            "prior": "invoices",
            "unseen": f"{_SMOOTHING}D / (words + {total_smoothing!r}D)",
            "gain": f"1 + times / {_SMOOTHING}D",
        }
        weights = lookup_join(
            term_counts, group_counts, ["billing_group"], hot_keys_in=term_counts
        ).selectExpr(
            "term",
            "billing_group",
            *(
                f"bigint(1e6 * ln({expr})) AS {name}"
                for name, expr in weight_exprs.items()
            ),
        )
        return cls(weights, most_frequent.billing_group)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> BillingGroupModel:
        """Load the latest model published by :func:`predict_billing_group`."""
        version = latest(spark, output)
        weights = spark.read.parquet(f"{version.path}/weights.parquet")
        return cls(weights, version.record["most_frequent"])

    def score(self, invoices: DataFrame) -> DataFrame:
        """Add ``predicted_group`` to a materialized table with ``description`` and ``site_type``.

        Each distinct input is scored once, against the groups seen with any of its terms during
        training. If there are none, the prediction falls back to the most frequent group.
        """
        keyed_invoices = invoices.selectExpr("*", _FEATURE_HASH)
        distinct_inputs = (
            invoices.select("description", "site_type")
            .distinct()
            .selectExpr(_FEATURE_HASH, _TERMS)
        )
        terms = checkpoint_to_parquet(distinct_inputs).selectExpr(
            "_case", "size(terms) AS n", "explode(terms) AS term"
        )
        scores = aggregate(
            lookup_join(terms, self.weights, ["term"], "inner", hot_keys_in=terms),
            ["_case", "billing_group"],
            doubt="-sum(gain) - max(prior + n * unseen)",
        )
        best_scores = first_per_key(scores, ["_case"], ["doubt", "billing_group"])
        predictions = best_scores.selectExpr("_case", "billing_group AS _best")
        return lookup_join(
            keyed_invoices, predictions, ["_case"], hot_keys_in=keyed_invoices
        ).selectExpr(
            "* EXCEPT (_case, _best)",
            f"coalesce(_best, {literal(self.most_frequent)}) AS predicted_group",
        )


def predict_billing_group(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict every invoice's billing group, to impute missing ones better than site type alone.

    Labelled invoices whose id is a multiple of five are held out. Accuracy on them is reported
    alongside two baselines: the site type and the most frequent group.
    """
    month = BillingMonth(spark, source, settings, ["invoices", "site_master"])
    split_expr = """CASE
        WHEN billing_group IS NULL THEN 'unlabelled'
        WHEN internal_id % 5 = 0 THEN 'test'
        ELSE 'train'
    END"""
    sites = deduplicate_site_lookup(month.inputs["site_master"])
    invoices_with_sites = lookup_join(
        month.typed, sites, ["site"], hot_keys_in=month.invoices
    )
    invoices = checkpoint(
        invoices_with_sites.selectExpr(
            "internal_id",
            "billing_group",
            f"{split_expr} AS role",
            "description",
            "site_type",
        )
    )
    model = BillingGroupModel.fit(invoices.filter("role = 'train'"))
    with publish_version(spark, output, most_frequent=model.most_frequent) as version:
        model = replace(model, weights=version.save("weights", model.weights))
        scored = model.score(invoices).drop("description")
        scored = version.save("predict_billing_group", scored)
        prediction_exprs = {
            "model": "predicted_group",
            "site_type": "site_type",
            "most_frequent": literal(model.most_frequent),
        }
        accuracy_exprs = (
            f"avg(int(billing_group <=> {expr})) AS {name}"
            for name, expr in prediction_exprs.items()
        )
        held_out = scored.filter("role = 'test'")
        version.record["accuracy"] = (
            held_out.selectExpr(*accuracy_exprs).first().asDict()
        )
    log.info("Accuracy on held-out invoices: %s", version.record["accuracy"])
    return scored.drop("site_type")
