"""Warning of funding exceptions before the purchase order workbooks are fetched."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from billwright.functions.dates import calendar_months_between
from billwright.functions.quoting import literal
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.plans.invoices import with_contract_month
from billwright.plans.month import FUNDING_CHECK_INPUTS, BillingMonth
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint
from billwright.storage.versions import latest, publish_version

log = logging.getLogger(__name__)

# Floating-point sums vary slightly between runs, so round to keep results reproducible.
_WEIGHT_DECIMALS = 5
_RISK_DECIMALS = 5

_BASELINE_TOTAL = "coalesce(usual_total, site_total)"


def _log_amount(amount: str) -> str:
    return f"log1p(greatest({amount}, 0))"


# Features of a site and purchase order that are available without its workbook.
FEATURES = {
    "months_billed": "coalesce(months_billed, 0)",
    "months_open": "log1p(coalesce(months_open, 0))",
    "is_new": "int(months_billed IS NULL)",
    "size": _log_amount("site_total"),
    "growth": f"tanh({_log_amount('site_total')} - {_log_amount(_BASELINE_TOTAL)})",
    "pooled_in": f"tanh({_log_amount('pooled_total')} - {_log_amount('site_total')})",
    "po_mistyped": r"int(po_number NOT RLIKE r'^[A-Z0-9.-]+\z')",
}


@dataclass(frozen=True)
class FundingRiskModel:
    """A logistic regression on :data:`FEATURES`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> FundingRiskModel:
        """Train on feature rows labelled by ``short``. With no training rows, every risk is 0.5."""
        if examples.isEmpty():
            return cls(0.0, {})
        assembled = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples)
        estimator = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
        model = estimator.fit(
            assembled.selectExpr("features", "double(short) AS label")
        )
        weights = (
            round(float(weight), _WEIGHT_DECIMALS)
            for weight in model.coefficients.toArray()
        )
        # Clamp the intercept, which is infinite if the training data has only one class.
        intercept = round(min(max(model.intercept, -20.0), 20.0), _WEIGHT_DECIMALS)
        return cls(intercept, dict(zip(FEATURES, weights, strict=True)))

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> FundingRiskModel:
        """Load the latest model published by :func:`predict_funding_risk`."""
        return cls(**latest(spark, output).record["model"])

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``risk``, the probability of failing the funding check.

        Expects rows from :func:`build_risk_features`.
        """
        terms = [
            f"{self.intercept}D",
            *(f"{weight}D * {name}" for name, weight in self.weights.items()),
        ]
        probability_expr = f"1 / (1 + exp(-({' + '.join(terms)})))"
        return features.selectExpr(
            "*", f"round({probability_expr}, {_RISK_DECIMALS}) AS risk"
        )


def build_risk_features(month: BillingMonth) -> DataFrame:
    """Build :data:`FEATURES` per site and PO for the month, from invoices and site lookups only."""
    billing_month = literal(month.settings.month_start)
    prior_invoices = with_contract_month(month.typed, *GROUP_COLUMNS, "total").filter(
        f"contract_month < {billing_month}"
    )
    history = aggregate(
        aggregate(
            prior_invoices, [*GROUP_COLUMNS, "contract_month"], total="sum(total)"
        ),
        GROUP_COLUMNS,
        months_billed="count(*)",
        months_open=calendar_months_between("min(contract_month)", billing_month),
        usual_total="avg(total)",
    )
    return lookup_join(month.pooled, history, GROUP_COLUMNS).selectExpr(
        *GROUP_COLUMNS,
        *(f"double({expr}) AS {name}" for name, expr in FEATURES.items()),
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC, with underfunded pairs as the positive class and ties counting as half."""
    # Risks are rounded, so this unpartitioned window has at most 100,001 rows.
    counts_by_risk = aggregate(
        scored, ["risk"], shorts="count_if(short)", funded="count_if(NOT short)"
    )
    negatives_below_expr = "sum(funded) OVER (ORDER BY risk) - funded / 2 AS beaten"
    auc_expr = "try_divide(sum(shorts * beaten), double(sum(shorts)) * sum(funded))"
    return (
        counts_by_risk.selectExpr("*", negatives_below_expr)
        .selectExpr(auc_expr)
        .first()[0]
    )


def predict_funding_risk(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the probability that each site and purchase order pair fails the funding check.

    PO lines are used only for labels. Pairs whose lowest invoice id is a multiple of five are held
    out, and ROC AUC is reported on them.
    """
    month = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS)
    splits = aggregate(
        month.stored("prepared"),
        GROUP_COLUMNS,
        role="if(min(internal_id) % 5 = 0, 'test', 'train')",
    )
    month.stored("pooled")
    labels = lookup_join(
        month.balances.selectExpr(*GROUP_COLUMNS, "NOT within_budget AS short"),
        splits,
        GROUP_COLUMNS,
    )
    examples = checkpoint(
        lookup_join(labels, build_risk_features(month), GROUP_COLUMNS)
    )
    model = FundingRiskModel.fit(examples.filter("role = 'train'"))
    scored = model.score(examples)
    test_auc = area_under_roc(scored.filter("role = 'test'"))
    log.info("Area under the ROC curve of held-out pairs: %s", test_auc)
    with publish_version(
        spark, output, model=asdict(model), area_under_roc=test_auc
    ) as version:
        return version.save(
            "predict_funding_risk",
            scored.select(*GROUP_COLUMNS, "short", "role", "risk"),
        )
