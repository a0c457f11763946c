"""Tests for physical plan properties required to run at scale."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest

import billwright
from billwright import BillingMonth
from billwright.errors import BillingError
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.combining import combine_groups
from billwright.operators.joins import distinct_anti_join, lookup_join
from billwright.operators.ordering import running_sum, detect_value_changes
from billwright.storage.scratch import checkpoint, get_scratch_folder
from tests.builders import invoice, po_line, write_tables
from tests.support import to_multiset, configured

ROW_COUNT = 90_000


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
        ).values()
    )


@pytest.fixture
def one_hot_key(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "hash(id) AS n"
    )


def test_invoice_scan_pushes_down_filters_and_prunes_columns(spark, small_tables):
    plan = get_query_plan(BillingMonth(spark, small_tables).pooled)
    pushed_filters, read_schema = re.search(
        r"invoices.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)", plan
    ).groups()
    assert "StringContains(contract_end,2/29/2024)" in pushed_filters
    assert "StringContains(parent_account,P100)" in pushed_filters
    assert "description" not in read_schema
    assert plan.count("invoices.parquet") == 1


def test_each_column_is_parsed_once_across_filters(spark, small_tables):
    assert (
        get_query_plan(BillingMonth(spark, small_tables).eligible).count("try_cast(")
        == 6
    )


def test_upload_plan_avoids_python_udfs_cross_joins_and_lookup_broadcasts(
    spark, small_tables, monkeypatch
):
    monkeypatch.setattr("billwright.plans.month.checkpoint", lambda df: df)
    month = BillingMonth(spark, small_tables)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans = get_query_plan(month.tracking, "simple") + get_query_plan(
            month.plan_totals, "simple"
        )
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|Window|SinglePart", plans
    )
    # Only the small hot-route list joins on _route alone; lookups also use their own join keys.
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(.*?)\]", plans)
    assert all(re.fullmatch(r"_route#\d+L", keys) for keys in broadcast_keys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skew_between_aggregations_on_join_key(
    spark, one_hot_key, how
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with configured(spark, skew_join_conf):
        joined_df = lookup_join(
            one_hot_key,
            count_rows(one_hot_key, ["key"]).filter("key != 3"),
            ["key"],
            how,
        )
        aggregated_df = aggregate(joined_df, ["key"], highest="max(hash(*))")
        aggregated_df.collect()
        assert "skew=true" in get_query_plan(aggregated_df, "simple")


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_duplicate_rows_are_salted_without_changing_join_result(
    spark, one_hot_key, how
):
    skewed_df = one_hot_key.selectExpr("if(n % 3 = 0, NULL, key) AS key")
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "-id AS value")

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(
            skewed_df, lookup_df, ["key"], how, hot_keys_in=skewed_df
        )

        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", how)
        )
        assert max_partition_size(joined_df) < ROW_COUNT / 4


@pytest.mark.parametrize(("key", "shuffles"), [("n", 2), ("key", 4)])
def test_anti_join_and_distinct_share_a_shuffle_unless_key_is_skewed(
    spark, one_hot_key, key, shuffles
):
    df = one_hot_key.selectExpr("key", "n % 9999 AS n")
    exclusions_df = df.filter("key % 2 = 1 AND n < 0")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = distinct_anti_join(df, exclusions_df, [key])

        assert (
            get_query_plan(result_df, "simple").count("Exchange hashpartitioning")
            == shuffles
        )
        assert to_multiset(result_df) == to_multiset(
            set(df.join(exclusions_df, key, "left_anti").collect())
        )


@pytest.mark.usefixtures("many_partitions")
def test_ordered_operators_distribute_hot_key_across_partitions(one_hot_key):
    for result_df in (
        running_sum(one_hot_key, ["key"], ["n"], "n"),
        detect_value_changes(one_hot_key, "key", ["n"]),
    ):
        assert max_partition_size(result_df) < ROW_COUNT / 2


@pytest.fixture
def hot_month(spark, tmp_path, many_partitions):
    """Yield a skewed BillingMonth with automatic broadcast joins disabled.

    A third of its invoices belong to a single group that has no consolidated number.
    """
    sites = ["HOT1" if n % 3 == 0 else f"S{n % 300:03d}" for n in range(9000)]
    invoices = [
        invoice(n, "$1", site, description=f"Job {n}") for n, site in enumerate(sites)
    ]
    lines = [po_line(site, "5,000") for site in set(sites)]
    consolidation_map = [{"group_key": "S001 - PO1", "consolidated_number": "CON1"}]
    tables = write_tables(
        tmp_path, invoices=invoices, po_lines=lines, consolidation_map=consolidation_map
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        month = BillingMonth(spark, tables)
        month.adopt("prepared", checkpoint(month.prepared.repartition(16)))
        yield month


def test_skewed_group_is_fully_aggregated_across_partitions(hot_month, monkeypatch):
    combine_groups_spy = Mock(wraps=combine_groups)
    monkeypatch.setattr(
        "billwright.plans.consolidation.combine_groups", combine_groups_spy
    )

    groups = {row.site: row for row in hot_month.groups.collect()}

    assert max_partition_size(combine_groups_spy.call_args.args[0]) < 9000 / 4
    assert "rangepartitioning(_key" in get_query_plan(hot_month.groups, "simple")
    assert (len(groups), groups["HOT1"].total, groups["S001"].invoice_number) == (
        201,
        3000,
        "CON1",
    )
    assert groups["HOT1"].description == " + ".join(
        sorted(f"Job {n}" for n in range(0, 9000, 3))
    )
    assert groups["HOT1"].invoice_number == groups["HOT1"].description.replace(
        "Job ", "INV"
    )


def test_tracking_does_not_shuffle_long_invoice_number_per_member(hot_month):
    plan = get_query_plan(hot_month.tracking)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan)
    member_inputs = [
        columns
        for columns in shuffle_inputs
        if re.search("own_number|document", columns)
    ]
    assert member_inputs and not any(
        "invoice_number" in columns for columns in member_inputs
    )
    assert (
        hot_month.tracking.filter("length(portal_invoice_number) > 25000").count()
        == 3000
    )


def test_top_sites_applies_group_limit_before_shuffle(spark, small_tables):
    plan = get_query_plan(billwright.top_sites(spark, small_tables), "simple")
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_folder(spark)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(BillingError, match="spark.checkpoint.dir"):
        get_scratch_folder(cluster_session)


def test_disposition_does_not_checkpoint_unused_columns(spark, tmp_path, monkeypatch):
    checkpoint_spy = Mock(wraps=checkpoint)
    monkeypatch.setattr("billwright.plans.month.checkpoint", checkpoint_spy)
    invoices = [invoice(1), invoice(2), invoice(2, po_number="PO2")]
    tables = write_tables(tmp_path, invoices=invoices, po_lines=[po_line()])

    outcomes_df = billwright.invoice_disposition(spark, tables).drop("exported_at")

    expected = [(1, "uploaded", "INV1"), (2, "id_refused", None), (2, "unfunded", None)]
    assert to_multiset(outcomes_df) == to_multiset(expected)
    columns = {
        name for call in checkpoint_spy.call_args_list for name in call.args[0].columns
    }
    assert not columns & {"description", "parent_account", "billing_group", "subtotal"}
