"""Export funding exceptions to separate workbooks for each billing group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.functions.money import sum_or_zero
from billwright.layout import Layout
from billwright.operators.aggregates import aggregate
from billwright.plans.month import FUNDING_CHECK_INPUTS, BillingMonth
from billwright.settings import DEFAULTS, Settings
from billwright.sinks.workbooks import NULL_GROUP_STEM, write_grouped_workbooks
from billwright.sources.folders import read_folder
from billwright.sources.inputs import InputSource
from billwright.sources.workbooks import SheetSpec, scan_workbooks
from billwright.storage.versions import publish_version

_METRICS_INPUT_LAYOUT = Layout(
    "funding exceptions", [schemas.BILLING_GROUP, schemas.INVOICE_TOTAL]
)


def export_exception_workbooks(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write funding exceptions to workbooks by billing group and return a manifest.

    The manifest's metrics are computed by reading the workbooks back.
    """
    refused_df = BillingMonth(spark, source, settings, FUNDING_CHECK_INPUTS).stored(
        "refused"
    )
    with publish_version(spark, output) as version:
        workbook_dir = f"{version.path}/workbooks"
        write_grouped_workbooks(
            refused_df,
            workbook_dir,
            schemas.PREPARED,
            "billing_group",
            settings.rows_per_workbook,
        )
        return version.save(
            "manifest", _compute_workbook_metrics(read_folder(spark, workbook_dir))
        )


def _compute_workbook_metrics(workbooks_df: DataFrame) -> DataFrame:
    exceptions_df = scan_workbooks(workbooks_df, SheetSpec(_METRICS_INPUT_LAYOUT)).rows
    # Empty and null group names look the same in a sheet, so use the file name to distinguish them.
    group_expr = f"if(startswith(src_file, '{NULL_GROUP_STEM}'), NULL, coalesce(billing_group, ''))"
    return aggregate(
        exceptions_df.selectExpr(f"{group_expr} AS billing_group", "total", "src_file"),
        ["billing_group"],
        row_count="count(*)",
        total=sum_or_zero("total"),
        file_count="count(DISTINCT src_file)",
    )
