"""Backfill historical site totals into a table partitioned by billing month."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.functions.dates import truncate_to_month
from billwright.functions.quoting import literal
from billwright.layout import Layout
from billwright.operators.filters import apply_filters
from billwright.plans import preparation
from billwright.plans.month import PREPARATION_INPUTS, BillingMonth
from billwright.settings import DEFAULTS, Settings
from billwright.sources.inputs import InputSource
from billwright.storage.scratch import resolve_output_folder
from billwright.storage.versions import VersionedFolder

MONTHLY_TOTALS = Layout(
    "monthly totals",
    [
        ("billing_month", "date", "Billing Month"),
        schemas.SITE,
        schemas.PO_NUMBER,
        schemas.BILLING_SITE,
        schemas.INVOICE_COUNT,
        schemas.SITE_TOTAL,
    ],
)


class MonthlyTotals:
    """Site totals partitioned by billing month. Rebuilding a month writes only that partition."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)

    def rebuild_all(self, prepared_df: DataFrame) -> None:
        """Rebuild the full table from the prepared invoices of all months."""
        with self._versions.publish(rebuilt={}) as version:
            _write_totals(prepared_df, version.path)
            version.record["all_months"] = version.number

    def rebuild_month(self, month: BillingMonth) -> None:
        """Overwrite only this month's partition, even if the new data is empty."""
        metadata = self._record()
        with self._versions.publish(**metadata) as version:
            _write_totals(month.prepared, version.path)
            version.record["rebuilt"][
                month.settings.month_start.isoformat()
            ] = version.number

    def read(self) -> DataFrame:
        """Read all months. Filtering on ``billing_month`` enables partition pruning."""
        metadata = self._record()
        base_df = MONTHLY_TOTALS.empty(self._spark)
        if "all_months" in metadata:
            base_df = self._read_version(metadata["all_months"])
        for month in metadata["rebuilt"]:
            base_df = base_df.filter(
                f"billing_month != {literal(date.fromisoformat(month))}"
            )
        rebuilt_dfs = map(self._read_version, metadata["rebuilt"].values())
        return MONTHLY_TOTALS.select(
            reduce(DataFrame.unionByName, rebuilt_dfs, base_df)
        )

    def _record(self) -> dict:
        current_version = self._versions.current()
        return current_version.record if current_version else {"rebuilt": {}}

    def _read_version(self, version_number: int) -> DataFrame:
        path = f"{self._versions.path(version_number)}/rows"
        return self._spark.read.schema(MONTHLY_TOTALS.ddl).parquet(path)


def _write_totals(prepared_df: DataFrame, folder: str) -> None:
    dated_df = prepared_df.selectExpr(
        "*", f"{truncate_to_month('contract_start')} AS billing_month"
    )
    totals_df = preparation.aggregate_site_totals(dated_df, "billing_month")
    totals_df.write.partitionBy("billing_month").parquet(f"{folder}/rows")


def prepare_all_months(month: BillingMonth) -> DataFrame:
    """Apply stage 1 preparation to every billing month in a single pass over the export."""
    predicates = preparation.build_eligibility_predicates(
        month.settings, preparation.billing_run_date_expr(month.settings)
    )
    return preparation.join_sites(
        apply_filters(month.typed, predicates), month.sites, month.invoices
    )


def backfill_billing_months(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill site totals for all months, then refresh the run's billing month partition."""
    month = BillingMonth(spark, source, settings, PREPARATION_INPUTS)
    table = MonthlyTotals(spark, resolve_output_folder(spark, output))
    table.rebuild_all(prepare_all_months(month))
    table.rebuild_month(month)
    return table.read()
