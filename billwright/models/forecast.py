"""Forecast monthly billing per site and purchase order, so that POs can be funded in time."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.money import TOTAL_TYPE, sum_or_zero
from billwright.functions.quoting import literal
from billwright.operators.aggregates import aggregate
from billwright.plans.invoices import with_contract_month
from billwright.plans.month import BillingMonth
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import checkpoint
from billwright.storage.versions import latest, publish_version

log = logging.getLogger(__name__)

# A forecast is a weighted sum of the last total and the median and lower median of monthly
# charges. The medians are robust to data entry errors and exclude credits, which do not recur.
FEATURES = ("last_total", "median_charges", "low_median_charges")

# Weights are multiples of 1 / _WEIGHT_STEPS.
_WEIGHT_STEPS = 5
_WEIGHT_GRID = [
    steps
    for steps in product(range(_WEIGHT_STEPS + 1), repeat=len(FEATURES))
    if sum(steps) == _WEIGHT_STEPS
]


@dataclass(frozen=True)
class ForecastModel:
    """Weights of :data:`FEATURES` for each history length, starting at one month."""

    weights: list[list[float]]

    @classmethod
    def fit(cls, examples: DataFrame) -> ForecastModel:
        """Grid search for weights minimizing absolute error on :func:`build_monthly_features` rows.

        The whole grid is evaluated in one pass. Errors are whole cents, so ties are exact.
        """
        examples_in_cents = examples.selectExpr(
            "history",
            *(f"double({name} * 100) AS {name}" for name in (*FEATURES, "next_total")),
        )
        error_exprs = (
            f"sum(abs({_weighted_sum_expr(steps)} - {_WEIGHT_STEPS} * next_total))"
            for steps in _WEIGHT_GRID
        )
        grid_results = aggregate(
            examples_in_cents, ["history"], errors=f"array({', '.join(error_exprs)})"
        ).collect()
        best_steps = (
            _WEIGHT_GRID[row.errors.index(min(row.errors))]
            for row in sorted(grid_results)
        )
        return cls([[step / _WEIGHT_STEPS for step in steps] for steps in best_steps])

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> ForecastModel:
        """Load the latest model published by :func:`forecast_group_billing`."""
        return cls(latest(spark, output).record["weights"])

    def score(self, features: DataFrame) -> DataFrame:
        """Add the next month's ``forecast_total`` to each row of :func:`build_monthly_features`.

        Histories longer than any seen in training use the last set of weights. A model trained
        on empty data predicts the last total.
        """
        weighted_sums = [_weighted_sum_expr(weights) for weights in self.weights] or [
            "last_total"
        ]
        forecast_expr = f"element_at(array({', '.join(weighted_sums)}), least(history, {len(weighted_sums)}))"
        return features.selectExpr("*", f"double({forecast_expr}) AS forecast_total")


def _weighted_sum_expr(weights: tuple[int, ...] | list[float]) -> str:
    return " + ".join(
        f"{weight} * {name}" for weight, name in zip(weights, FEATURES, strict=True)
    )


def build_monthly_features(invoices: DataFrame) -> DataFrame:
    """Build point-in-time features and the ``next_total`` target per site, PO and billed month."""
    monthly_totals = aggregate(
        with_contract_month(invoices, *GROUP_COLUMNS, "total"),
        [*GROUP_COLUMNS, "contract_month"],
        last_total=sum_or_zero("total"),
        charges=sum_or_zero("total", where="total > 0"),
    )
    # Each window partition has one row per month, however many invoices the site and PO have.
    window_spec = "PARTITION BY site, po_number ORDER BY contract_month"
    charges_to_date = f"collect_list(charges) OVER ({window_spec})"
    has_next_month = (
        f"lead(contract_month) OVER ({window_spec}) = add_months(contract_month, 1)"
    )
    lower_median = "past[(size(past) - 1) DIV 2]"
    upper_median = "past[size(past) DIV 2]"
    return monthly_totals.selectExpr(
        "*",
        f"sort_array({charges_to_date}) AS past",
        f"CAST(if({has_next_month}, lead(last_total) OVER ({window_spec}), 0) AS {TOTAL_TYPE}) AS next_total",
    ).selectExpr(
        "* EXCEPT (charges, past)",
        "size(past) AS history",
        f"CAST(({lower_median} + {upper_median}) / 2 AS {TOTAL_TYPE}) AS median_charges",
        f"{lower_median} AS low_median_charges",
    )


def forecast_group_billing(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast the billing month from earlier months, for site/PO pairs billed the month before.

    The billing month is held out. Its absolute error is reported alongside a naive baseline that
    repeats the previous month's total.
    """
    features = checkpoint(
        build_monthly_features(BillingMonth(spark, source, settings).typed)
    )
    previous_month = f"add_months({literal(settings.month_start)}, -1)"
    model = ForecastModel.fit(features.filter(f"contract_month < {previous_month}"))
    forecasts = model.score(
        features.filter(f"contract_month = {previous_month}")
    ).selectExpr(
        *GROUP_COLUMNS, "last_total", "next_total AS actual_total", "forecast_total"
    )
    with publish_version(spark, output, weights=model.weights) as version:
        forecasts = version.save("forecast_group_billing", forecasts)
        absolute_errors = forecasts.selectExpr(
            "sum(abs(forecast_total - actual_total)) AS model",
            "double(sum(abs(last_total - actual_total))) AS repeat_last_month",
        )
        version.record["absolute_error"] = absolute_errors.first().asDict()
    log.info(
        "Absolute error on the held-out month: %s", version.record["absolute_error"]
    )
    return forecasts
