"""The table dependency graph for one billing month."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.extras import ExtraColumns
from billwright.operators.filters import build_filter_funnel, apply_filters, split
from billwright.operators.joins import ROW_WEIGHT_COLUMN, sample_key_counts
from billwright.plans import consolidation, funding, preparation, purchase_orders
from billwright.plans.invoices import ParsedInvoices
from billwright.plans.preparation import GROUP_COLUMNS
from billwright.plans.upload import (
    get_sent_members,
    reconcile,
    build_tracking_records,
    upload_members,
    upload_rows,
    build_upload_predicates,
)
from billwright.settings import DEFAULTS, Settings
from billwright.sources.folders import spread
from billwright.sources.inputs import INTERMEDIATE_LAYOUTS, Inputs, InputSource
from billwright.sources.workbooks import WorkbookScan
from billwright.storage.scratch import checkpoint

# The inputs required to run the pipeline up to and including each stage.
PREPARATION_INPUTS = ("invoices", "site_master", "site_aliases")
FUNDING_CHECK_INPUTS = (*PREPARATION_INPUTS, "po_lines")
UPLOAD_INPUTS = (*FUNDING_CHECK_INPUTS, "consolidation_map")
RECONCILIATION_INPUTS = (*UPLOAD_INPUTS, "portal_echo")


class BillingMonth:
    """The tables for one billing month, each built from its upstream tables on first access.

    A table stays lazy unless a downstream table reads it twice, in which case :meth:`stored`
    checkpoints it first. Tables written by the current or a previous run are registered with
    :meth:`adopt`. The inputs listed in ``needs`` are validated up front, before any processing.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: InputSource,
        settings: Settings = DEFAULTS,
        needs: Iterable[str] = (),
    ):
        self.spark = spark
        self.settings = settings
        self.inputs = Inputs(spark, source, settings)
        self._stored: set[str] = set()
        self._prepared_columns = ["*"]
        self._unused_columns: list[str] = []
        intermediates = [name for name in INTERMEDIATE_LAYOUTS if name in self.inputs]
        # Intermediate outputs from earlier runs can replace missing raw inputs.
        required_inputs = [
            n
            for n in map(self.input_for, needs)
            if n in self.inputs or not intermediates
        ]
        self.inputs.open(*required_inputs, *intermediates)
        for name in intermediates:
            self.adopt(name, self.inputs[name])

    def input_for(self, name: str) -> str:
        """Resolve an input name, falling back to ``po_workbooks`` if ``po_lines`` is missing."""
        from_workbooks = name == "po_lines" and name not in self.inputs
        return "po_workbooks" if from_workbooks else name

    def stored(self, name: str) -> DataFrame:
        """Return the named table, checkpointing it for reuse unless it is already materialised."""
        if name not in self._stored:
            self.adopt(name, checkpoint(getattr(self, name)))
        return getattr(self, name)

    def adopt(self, name: str, materialised_df: DataFrame) -> None:
        """Register a materialised copy of the named table for all subsequent reads."""
        setattr(self, name, materialised_df)
        self._stored.add(name)

    def narrowed_to(self, *columns: str) -> BillingMonth:
        """Prune the month's invoices to ``columns`` plus those required by the funding check.

        Spark prunes columns within a plan, but cannot prune across a checkpoint.
        """
        self._prepared_columns = [*GROUP_COLUMNS, "billing_site", "total", *columns]
        self._unused_columns = schemas.INVOICE.without(*self._prepared_columns).names
        return self

    def narrowed_to_numbers(self) -> BillingMonth:
        """Prune to the columns that determine upload membership and numbering, not its amounts."""
        review_cols = ["description"] if self.settings.hold_flagged else []
        return self.narrowed_to(*consolidation.NUMBERING_COLUMNS, *review_cols)

    # Stage 1: prepare.

    @cached_property
    def invoices(self) -> DataFrame:
        """The raw invoice export. In strict mode, any malformed cell raises an error."""
        raw_df = self.inputs["invoices"]
        if self.settings.strict:
            ParsedInvoices(raw_df).require_well_formed()
        return raw_df

    @cached_property
    def typed(self) -> DataFrame:
        """The well-formed invoices across all months."""
        return ParsedInvoices(spread(self.invoices)).typed

    @cached_property
    def screening(self) -> DataFrame:
        """The stage 1 validation summary for the full export."""
        return preparation.summarise_export_validation(
            spread(self.invoices), self.settings
        )

    @cached_property
    def quarantine(self) -> DataFrame:
        """The raw rows with a malformed cell."""
        return self.stored("screening").filter("raw IS NOT NULL").select("raw.*")

    @cached_property
    def sites(self) -> DataFrame:
        """The site lookup table, built from the site master and aliases."""
        return preparation.build_site_lookup(
            *self.inputs.open("site_master", "site_aliases")
        )

    @cached_property
    def eligible(self) -> DataFrame:
        """The month's typed invoices for in-scope parent accounts, before filtering by site."""
        eligible = preparation.get_eligible_invoices(
            spread(self.invoices), self.settings
        )
        return eligible.drop(*self._unused_columns)

    @cached_property
    def prepared(self) -> DataFrame:
        """The eligible invoices with a match in the site lookup."""
        if "screening" in self._stored:
            eligible_counts = self.screening.filter("failed IS NULL")
            candidates = eligible_counts.selectExpr(
                "site", f"row_count AS {ROW_WEIGHT_COLUMN}"
            )
        elif "eligible" in self._stored:
            candidates = self.eligible
        else:
            candidates = preparation.prefilter_billing_month(
                self.invoices, self.settings
            )
        prepared = preparation.join_sites(self.eligible, self.sites, candidates)
        return prepared.selectExpr(*self._prepared_columns)

    @cached_property
    def group_sizes(self) -> DataFrame | None:
        """Sampled row counts per site and PO, used by all downstream steps to detect hot keys."""
        counts = sample_key_counts(self.stored("prepared"), GROUP_COLUMNS)
        return None if counts is None else checkpoint(counts)

    @cached_property
    def extra_columns(self) -> ExtraColumns:
        """The output file columns for the prepared invoices' ``extras``."""
        return ExtraColumns.of(self.stored("prepared"))

    @cached_property
    def totals(self) -> DataFrame:
        """The prepared invoice totals by site and purchase order."""
        return preparation.aggregate_site_totals(self.prepared)

    @cached_property
    def pooled(self) -> DataFrame:
        """The totals pooled across co-located sites."""
        return preparation.with_pooled_totals(self.totals)

    @cached_property
    def requests(self) -> DataFrame:
        """The purchase orders to fetch."""
        return preparation.po_requests(self.prepared)

    @cached_property
    def preparation_report(self) -> DataFrame:
        """Counts of invoice rows retained and dropped in stage 1."""
        return preparation.preparation_report(self.screening, self.sites, self.settings)

    # Stage 2: read the purchase orders.

    @cached_property
    def download(self) -> WorkbookScan:
        """The parsed PO workbooks. At least one must load successfully."""
        scan = purchase_orders.scan_po_workbooks(self.inputs["po_workbooks"]).stored()
        purchase_orders.require_loaded_workbook(scan)
        return scan

    @cached_property
    def sheet_rows(self) -> DataFrame:
        """The rows below the header of each PO sheet."""
        return (
            self.inputs["po_lines"] if "po_lines" in self.inputs else self.download.rows
        )

    @cached_property
    def load_manifest(self) -> DataFrame:
        """The load status of each PO workbook."""
        return purchase_orders.load_manifest(self.download)

    @cached_property
    def combined_lines(self) -> DataFrame:
        """The parsed PO lines with all source sheet columns."""
        return purchase_orders.parse_lines(self.sheet_rows, self.settings)

    @cached_property
    def lines(self) -> DataFrame:
        """The PO lines projected to the ``PO_LINES`` schema."""
        return schemas.PO_LINES.select(self.combined_lines)

    @cached_property
    def line_summary(self) -> DataFrame:
        """The PO lines aggregated by purchase order and site key."""
        return purchase_orders.summarise_po_lines(self.lines)

    @cached_property
    def lines_report(self) -> DataFrame:
        """Counts of sheet rows retained and dropped in stage 2."""
        return build_filter_funnel(
            self.sheet_rows, {"po_line": purchase_orders.IS_LINE}
        )

    # Stage 3: check funding.

    @cached_property
    def balances(self) -> DataFrame:
        """The pooled totals with their available purchase order balances."""
        balances = funding.with_balances(self.pooled, self.line_summary, self.settings)
        return schemas.BALANCES.select(balances)

    @cached_property
    def verdicts(self) -> DataFrame:
        """The funding status per site and purchase order."""
        return funding.with_group_funding_status(self.stored("balances"), self.settings)

    @cached_property
    def checked(self) -> DataFrame:
        """The prepared invoices with their funding status."""
        return funding.check_invoice_funding(
            self.stored("prepared"), self.verdicts, self.group_sizes
        )

    @cached_property
    def accepted(self) -> DataFrame:
        """The invoices that passed the funding check."""
        return split(self.checked, "accepted")[0]

    @cached_property
    def refused(self) -> DataFrame:
        """The invoices that failed the funding check."""
        return split(self.checked, "accepted")[1]

    @cached_property
    def funding_report(self) -> DataFrame:
        """Counts of invoices retained and dropped in stage 3. Step numbers follow stage 1's."""
        return build_filter_funnel(self.checked, {"funded": "accepted"}, start=6)

    # Stage 4: plan the consolidation.

    @cached_property
    def plan(self) -> DataFrame:
        """The invoices to consolidate."""
        return consolidation.build_consolidation_plan(self.accepted)

    @cached_property
    def plan_totals(self) -> DataFrame:
        """The totals for each group to consolidate."""
        return consolidation.plan_totals(self.plan)

    @cached_property
    def plan_report(self) -> DataFrame:
        """Counts of accepted invoices included in and excluded from stage 4 consolidation."""
        predicates = {"shares_group": consolidation.NEEDS_CONSOLIDATION}
        return build_filter_funnel(self.accepted, predicates)

    # Stage 5: build the upload.

    @cached_property
    def billable(self) -> DataFrame:
        """The invoices included in the roll-up."""
        return consolidation.billable_invoices(self.stored("prepared"), self.refused)

    @cached_property
    def issued_numbers(self) -> DataFrame:
        """The lookup table from group key to issued consolidated number."""
        return consolidation.issued_numbers(self.inputs["consolidation_map"])

    @cached_property
    def groups(self) -> DataFrame:
        """The billable invoices rolled up by site and purchase order."""
        return self.rolled_up("description")

    def rolled_up(self, *text_cols: str) -> DataFrame:
        """Roll up billable invoices, collecting the distinct values of each given text column."""
        billable = self.billable
        number_lookup = self.issued_numbers
        return consolidation.roll_up(
            billable, number_lookup, self.settings, self.group_sizes, text_cols
        )

    @cached_property
    def exceptions(self) -> DataFrame:
        """The funding, date and keyword exceptions."""
        billable = self.stored("billable")
        groups = self.stored("groups")
        return consolidation.build_exception_report(
            self.refused, groups, billable, self.settings, self.group_sizes
        )

    @cached_property
    def submitted(self) -> DataFrame:
        """The groups that pass the upload filters."""
        return apply_filters(self.groups, build_upload_predicates(self.settings))

    @cached_property
    def upload(self) -> DataFrame:
        """The submitted groups in the portal's upload format."""
        return upload_rows(self.submitted, self.line_summary, self.settings)

    @cached_property
    def members(self) -> DataFrame:
        """The source invoices included in the upload."""
        billable = self.stored("billable")
        self.stored("groups")
        return upload_members(billable, self.submitted, self.group_sizes)

    @cached_property
    def upload_report(self) -> DataFrame:
        """Counts of invoices retained and dropped in stage 5."""
        return build_filter_funnel(
            self.groups, build_upload_predicates(self.settings), weight="member_count"
        )

    # Stage 6: track and reconcile.

    @cached_property
    def tracking(self) -> DataFrame:
        """The source invoices to mark as sent."""
        members = self.stored("members")
        if "upload" in self.inputs or "members" in self.inputs:
            members = checkpoint(get_sent_members(members, self.uploaded_numbers))
        return build_tracking_records(members, self.uploaded_numbers, self.settings)

    @cached_property
    def reconciliation(self) -> DataFrame:
        """The uploaded invoice numbers reconciled against the portal's records."""
        return reconcile(self.uploaded_numbers, self.inputs["portal_echo"])

    @property
    def uploaded_numbers(self) -> DataFrame:
        """The PO number and invoice number of each upload row."""
        # If the upload is not materialised, the groups give the same numbers without building it.
        uploaded = self.upload if "upload" in self._stored else self.submitted
        return uploaded.select("po_number", "invoice_number")

    @cached_property
    def portal_report(self) -> DataFrame:
        """Stage 6 counts of uploaded invoice numbers found in and missing from the portal."""
        unpivot_expr = (
            "stack(2, true, uploaded_count - missing_count, false, missing_count)"
        )
        status_counts = self.reconciliation.selectExpr(
            f"{unpivot_expr} AS (held, numbers)"
        )
        return build_filter_funnel(
            status_counts, {"in_portal": "held"}, weight="numbers"
        )
