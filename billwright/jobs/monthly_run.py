"""Orchestration of the six billing stages as a resumable pipeline that can run stage by stage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.errors import StageOrderError
from billwright.functions.money import TOTAL_TYPE, sum_or_zero
from billwright.jobs import outputs
from billwright.jobs.outputs import Output, row_report, write_outputs
from billwright.plans.month import PREPARATION_INPUTS, BillingMonth
from billwright.settings import DEFAULTS, Settings
from billwright.sinks.parquet import write_parquet
from billwright.sources.inputs import InputSource
from billwright.storage.files import fingerprint
from billwright.storage.scratch import resolve_output_folder
from billwright.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its dependencies: inputs, settings and upstream stages."""

    number: int
    name: str
    outputs: tuple[Output, ...]
    inputs: tuple[str, ...] = ()
    settings: tuple[str, ...] = ()
    after: tuple[int, ...] = ()


STAGES = (
    Stage(
        1,
        "prepare",
        outputs.PREPARATION_OUTPUTS,
        inputs=PREPARATION_INPUTS,
        settings=(
            "run_date",
            "window_days",
            "parent_codes",
            "site_header_row",
            "strict",
            "carry_extras",
            "split_csv",
        ),
    ),
    Stage(
        2,
        "read-purchase-orders",
        (row_report("lines_report"), outputs.PO_LINES),
        inputs=("po_lines",),
        settings=("site_key_length",),
    ),
    Stage(
        3,
        "check-funds",
        (
            outputs.BALANCES,
            outputs.CHECKED,
            outputs.REFUSED,
            outputs.ACCEPTED,
            row_report("funding_report"),
        ),
        settings=("site_key_length",),
        after=(1, 2),
    ),
    Stage(
        4,
        "plan-consolidation",
        (outputs.PLAN, outputs.PLAN_TOTALS, row_report("plan_report")),
        after=(3,),
    ),
    Stage(
        5,
        "build-upload",
        (
            *outputs.ROLL_UP_OUTPUTS,
            row_report("upload_report"),
            outputs.UPLOAD,
            outputs.EXCEPTIONS,
            outputs.MEMBERS,
        ),
        inputs=("consolidation_map",),
        settings=(
            "site_key_length",
            "review_phrases",
            "hold_flagged",
            "collapse_equal",
            "bill_to_entity",
            "payee_entity",
        ),
        after=(1, 2, 3),
    ),
    Stage(
        6,
        "track",
        (outputs.TRACKING, outputs.RECONCILIATION_RESULT, row_report("portal_report")),
        inputs=("portal_echo",),
        settings=("run_date",),
        after=(5,),
    ),
)

# Outputs included in the run summary, mapped to their amount columns.
SUMMARY_AMOUNT_COLUMNS = {
    outputs.PREPARED: "total",
    outputs.POOLED_TOTALS: "site_total",
    outputs.PO_REQUESTS: None,
    outputs.PO_LINES: "available",
    outputs.BALANCES: "pooled_total",
    outputs.ACCEPTED: "total",
    outputs.PLAN: "total",
    outputs.PLAN_TOTALS: "total",
    outputs.EXCEPTIONS: "total",
    outputs.UPLOAD: "invoice_amount",
    outputs.TRACKING: None,
    outputs.RECONCILIATION_RESULT: None,
}


class MonthlyRun:
    """A monthly billing run, stored in a folder with a versioned subfolder for each stage.

    Each stage publishes its outputs atomically, with lineage metadata for its settings, input
    files and upstream stages. Later attempts reuse the stage while that metadata still matches.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: InputSource,
        output: str | None = None,
        settings: Settings = DEFAULTS,
    ):
        self.folder = resolve_output_folder(spark, output)
        self._spark = spark
        self._source = source
        self._settings = settings
        self._starts = VersionedFolder(spark, f"{self.folder}/starts")
        self._stage_folders = {
            stage.number: VersionedFolder(
                spark, f"{self.folder}/{stage.number}-{stage.name}"
            )
            for stage in STAGES
        }

    def was_started(self) -> bool:
        """Return whether the folder contains a run, complete or not."""
        return self._starts.current() is not None

    def start(
        self,
        stages: Collection[int] | None = None,
        fresh: bool = False,
        on_stored: Callable[[Output], None] = lambda output: None,
    ) -> None:
        """Run the given stages (all by default), reusing those that are up to date.

        Args:
            stages: Stage numbers. Their upstream stages must be included or up to date.
            fresh: Rerun the stages even if their dependencies are unchanged.
            on_stored: Callback invoked after each table is written.
        """
        selected = set(self._stage_folders if stages is None else stages)
        if not selected <= set(self._stage_folders):
            raise StageOrderError(f"The stages are numbered from 1 to {len(STAGES)}")
        required_inputs = [
            name
            for stage in STAGES
            if stage.number in selected
            for name in stage.inputs
        ]
        month = BillingMonth(self._spark, self._source, self._settings, required_inputs)
        with self._starts.publish() as attempt:
            attempt.record["stages"] = sorted(selected)

        for stage in _resolve_stage_dependencies(selected):
            lineage = self._basis(stage)
            if stage.number in selected:
                lineage["inputs"] = self._input_fingerprints(
                    stage, month, attempt.number
                )
                if fresh or not _is_up_to_date(self._standing(stage.number), lineage):
                    self._run_stage(
                        stage, month, lineage | {"attempt": attempt.number}, on_stored
                    )
                    continue
            published = self.published(stage.number)
            settings_diff = dict(
                published.record["settings"].items() - lineage["settings"].items()
            )
            if settings_diff:
                raise StageOrderError(
                    f"Stage {stage.number} ran with other settings: {settings_diff}"
                )
            log.info(
                "Stage %d (%s) is reused from %s",
                stage.number,
                stage.name,
                published.path,
            )
            self._adopt(stage, month, check=True)

    def published(self, stage_number: int) -> Version:
        """Return a stage's published version; raise if missing or an upstream stage was rerun."""
        version = self._standing(stage_number)
        if version is None:
            raise StageOrderError(f"Stage {stage_number} is unfinished or out of date")
        return version

    def written_month(self) -> BillingMonth:
        """Return the month with its recorded run date and the tables of its completed stages."""
        stages = self.finished_stages()
        settings = self._settings
        if (
            run_date := self.published(stages[0].number)
            .record["settings"]
            .get("run_date")
        ):
            settings = replace(settings, run_date=date.fromisoformat(run_date))
        month = BillingMonth(self._spark, self._source, settings)
        for stage in stages:
            self._adopt(stage, month, check=False)
        return month

    def summary(self) -> DataFrame:
        """Return the row count and total amount of each main output written by completed stages."""
        month = self.written_month()
        metrics = []
        for stage in self.finished_stages():
            attempt = self.published(stage.number).record["attempt"]
            for output in filter(SUMMARY_AMOUNT_COLUMNS.__contains__, stage.outputs):
                df = (
                    getattr(month, output.table)
                    if output.stored
                    else self.read_back(output)
                )
                metrics.append(_compute_output_metrics(df, output, stage, attempt))
        return reduce(DataFrame.unionByName, metrics)

    def read_back(self, output: Output) -> DataFrame:
        """Read an output's CSV files or workbooks using the headers they were written with."""
        (version,) = (
            self.published(stage.number) for stage in STAGES if output in stage.outputs
        )
        layout = output.exported_layout(version.record.get("headers", {}))
        return output.read_back(self._spark, layout, version.path)

    def row_report(self) -> DataFrame:
        """Return the kept and dropped row counts for each step of the completed stages."""
        reports = (
            self._spark.read.schema(schemas.ROW_REPORT.ddl)
            .parquet(f"{self.published(stage.number).path}/row_report.parquet")
            .selectExpr(f"{stage.number} AS stage", "*")
            for stage in self.finished_stages()
        )
        return reduce(DataFrame.unionByName, reports)

    def _standing(self, stage_number: int) -> Version | None:
        version = self._stage_folders[stage_number].current()
        for upstream_stage, expected_number in (
            version.record["after"].items() if version else ()
        ):
            upstream_version = self._standing(int(upstream_stage))
            if upstream_version is None or upstream_version.number != expected_number:
                return None
        return version

    def finished_stages(self) -> list[Stage]:
        finished = [stage for stage in STAGES if self._standing(stage.number)]
        if not finished:
            raise StageOrderError(f"No stage has finished in {self.folder}")
        return finished

    def _basis(self, stage: Stage) -> dict[str, Any]:
        writes_workbooks = any(output.format == "xlsx" for output in stage.outputs)
        setting_names = (
            [*stage.settings, "rows_per_workbook"]
            if writes_workbooks
            else stage.settings
        )
        tables = {*stage.inputs, *(output.table for output in stage.outputs)}
        headers = self._settings.headers.items()
        return {
            "headers": {
                name: text for name, text in headers if name.partition(".")[0] in tables
            },
            "settings": {
                name: str(getattr(self._settings, name)) for name in setting_names
            },
            "after": {
                str(number): self.published(number).number for number in stage.after
            },
        }

    def _input_fingerprints(
        self, stage: Stage, month: BillingMonth, attempt: int
    ) -> dict[str, str]:
        fingerprints = {}
        for name in map(month.input_for, stage.inputs):
            location = month.inputs.location(name)
            if isinstance(location, DataFrame):
                # A DataFrame cannot be fingerprinted, so always treat it as changed.
                fingerprints[name] = f"a DataFrame given to start {attempt}"
            else:
                fingerprints[name] = fingerprint(self._spark, location)
        return fingerprints

    def _run_stage(
        self,
        stage: Stage,
        month: BillingMonth,
        metadata: dict[str, Any],
        on_stored: Callable[[Output], None],
    ) -> None:
        stage_outputs = stage.outputs
        if "po_workbooks" in metadata["inputs"]:
            stage_outputs = (outputs.LOAD_MANIFEST, *stage_outputs)
        with self._stage_folders[stage.number].publish(**metadata) as version:

            def store_output(output: Output) -> None:
                df = output.stored_layout(self._settings).select(
                    getattr(month, output.table)
                )
                month.adopt(
                    output.table, write_parquet(df, _table_path(version, output))
                )
                on_stored(output)

            write_outputs(month, stage_outputs, version.path, store_output)
        log.info(
            "Stage %d (%s) is published in %s", stage.number, stage.name, version.path
        )

    def _adopt(self, stage: Stage, month: BillingMonth, check: bool) -> None:
        version = self.published(stage.number)
        for output in stage.outputs:
            if output.stored:
                layout = (
                    output.stored_layout(self._settings) if check else output.layout
                )
                reader = (
                    self._spark.read if check else self._spark.read.schema(layout.ddl)
                )
                df = reader.parquet(_table_path(version, output))
                month.adopt(output.table, layout.conform(df))


def _resolve_stage_dependencies(stage_numbers: set[int]) -> list[Stage]:
    required = set(stage_numbers)
    for stage in reversed(STAGES):
        if stage.number in required:
            required.update(stage.after)
    return [stage for stage in STAGES if stage.number in required]


def _is_up_to_date(version: Version | None, lineage: dict[str, Any]) -> bool:
    return version is not None and all(
        version.record.get(key) == lineage[key] for key in lineage
    )


def _table_path(version: Version, output: Output) -> str:
    return f"{version.path}/{output.name}.parquet"


def _compute_output_metrics(
    df: DataFrame, output: Output, stage: Stage, attempt: int
) -> DataFrame:
    column = SUMMARY_AMOUNT_COLUMNS[output]
    return df.selectExpr(
        f"'{output.name}' AS output_name",
        f"{stage.number} AS stage",
        "count(*) AS row_count",
        f"{sum_or_zero(column) if column else f'CAST(NULL AS {TOTAL_TYPE})'} AS amount",
        f"{attempt} AS attempt",
    )


def monthly_billing_run(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    stages: Collection[int] | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Run the pipeline from raw inputs to the upload, tracking file and reconciliation result.

    Rerunning with the same ``output`` resumes from where it stopped and recomputes stale
    stages. Returns the row count and total amount of each main output.
    """
    run = MonthlyRun(spark, source, output, settings)
    run.start(stages, fresh)
    return run.summary().drop("attempt")


class _SimulatedInterruption(Exception):
    """Raised to interrupt a run deliberately when testing recovery."""


def resume_billing_run(
    spark: SparkSession,
    source: InputSource,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    stop_after: str = outputs.PLAN.name,
) -> DataFrame:
    """Resume an interrupted run, reusing its completed stages.

    The summary shows which ``attempt`` wrote each output. If ``output`` contains no run, one is
    started and interrupted after the ``stop_after`` output to test recovery on that storage.
    """

    def interrupt(stored_output: Output) -> None:
        if stored_output.name == stop_after:
            raise _SimulatedInterruption

    run = MonthlyRun(spark, source, output, settings)
    if not run.was_started():
        with suppress(_SimulatedInterruption):
            run.start(on_stored=interrupt)
    resumed_run = MonthlyRun(spark, source, run.folder, settings)
    resumed_run.start()
    return resumed_run.summary()
