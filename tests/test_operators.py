"""Tests comparing the generic operators with brute-force results on multi-partition data."""

import random
from collections import Counter
from itertools import accumulate, product
from statistics import median_low

import pytest
from pyspark.sql.functions import desc

from billwright.errors import SchemaError
from billwright.layout import Layout
from billwright.operators import columns, filters, joins, ordering
from billwright.operators.aggregates import first_per_key, last_per_key
from billwright.operators.bloom import BloomFilter
from billwright.operators.combining import combine_groups
from billwright.operators.fuzzy import fuzzy_match_codes
from billwright.operators.graph import connected_components, resolve_chains
from billwright.operators.quantiles import lower_median
from billwright.operators.sets import compare_sets
from tests.support import to_multiset, configured, create_df

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed():
    """Return (key, time, value) rows with duplicate times and a hot key in half of the rows."""
    rng = random.Random(3)
    keys = ["hot"] * 200 + rng.choices("abcdefxyz", k=200)
    return [(key, rng.randrange(120), rng.randint(-9, 9)) for key in keys]


def test_column_prefix_suffix_strip_rename_and_drop(spark):
    df = create_df(spark, "`Total_sum_x` int, `PO.2` int", [(1, 2)])
    assert columns.prefix_columns(df, "a_").columns == ["a_Total_sum_x", "a_PO.2"]
    assert columns.strip_column_suffixes(df).columns == ["Total_sum", "PO.2"]
    swapped_df = columns.rename_columns(
        df, {"Total_sum_x": "PO.2", "PO.2": "Total_sum_x"}
    )
    assert swapped_df.first().asDict() == {"PO.2": 1, "Total_sum_x": 2}
    assert columns.drop_columns(
        df, ["Total_sum_x", "gone"], absent_ok=True
    ).columns == ["PO.2"]


@pytest.mark.parametrize(
    "change",
    [
        columns.strip_column_suffixes,
        lambda df: columns.rename_columns(df, {"total_x": "TOTAL_Y"}),
        lambda df: columns.rename_columns(df, {"gone": "here"}),
        lambda df: columns.drop_columns(df, ["gone"]),
    ],
)
def test_name_collision_or_missing_column_raises_schema_error(spark, change):
    with pytest.raises(SchemaError):
        change(create_df(spark, "total_x int, total_y int", []))


def test_project_to_layout_and_nullify_zeros(spark):
    layout = Layout(
        "form", [("n", "bigint", "N"), ("text", "string", "T"), ("left", "date", "L")]
    )
    projected_df = columns.project_to_layout(
        spark.range(2), layout, {"n": "id", "text": "id"}
    )
    assert to_multiset(columns.nullify_zeros(projected_df)) == to_multiset(
        [(None, "0", None), (1, "1", None)]
    )


def test_split_and_funnel_treat_null_predicate_as_false(spark):
    df = create_df(spark, "n int", [(1,), (2,), (3,), (None,)])
    passed_df, failed_df = filters.split(df, "n > 1")
    assert (to_multiset(passed_df), to_multiset(failed_df)) == (
        to_multiset([(2,), (3,)]),
        to_multiset([(1,), (None,)]),
    )
    funnel_df = filters.build_filter_funnel(df, {"big": "n > 1", "odd": "n % 2 = 1"})
    assert to_multiset(funnel_df) == to_multiset(
        [(1, "big", 4, 2, 2), (2, "odd", 2, 1, 1)]
    )
    assert to_multiset(
        filters.build_filter_funnel(df.limit(0), {"big": "n > 1"})
    ) == to_multiset([(1, "big", 0, 0, 0)])


def test_first_and_last_per_key_preserve_nulls(spark):
    df = create_df(
        spark,
        "k string, n int, v string",
        [("a", 2, "x"), ("a", 1, None), (None, 5, "y")],
    )
    assert to_multiset(first_per_key(df, ["k"], ["n"])) == to_multiset(
        [("a", 1, None), (None, 5, "y")]
    )
    assert to_multiset(last_per_key(df, ["k"], ["v"])) == to_multiset(
        [("a", 2, "x"), (None, 5, "y")]
    )


@pytest.mark.parametrize(("collapse_equal", "equal_sum"), [(False, 200), (True, 100)])
def test_combine_groups(spark, collapse_equal, equal_sum):
    rows = [
        (1, 100, "b"),
        (1, 100, "a"),
        (2, 100, "a"),
        (2, 100, None),
        (2, 50, "a"),
        (3, None, None),
    ]
    df = create_df(spark, "k int, amount int, text string", rows)
    combined_df = combine_groups(df, ["k"], ["amount"], ["text"], collapse_equal)
    assert to_multiset(combined_df) == to_multiset(
        [(1, equal_sum, "a + b"), (2, 250, "a"), (3, None, None)]
    )


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ("AB", ["B", "A", "A", None], (2, 2, 0, 0, True)),
        ("AB", "ACD", (2, 3, 1, 2, False)),
        ("", "", (0, 0, 0, 0, True)),
    ],
)
def test_compare_sets(spark, left, right, expected):
    dfs = (
        create_df(spark, "k string", [(key,) for key in keys]) for keys in (left, right)
    )
    assert compare_sets(*dfs, "k").collect() == [expected]


def test_upsert_rows_matches_null_keys(spark):
    target_df = create_df(spark, "k string, v int", [("a", 1), ("b", 1), (None, 1)])
    updates_df = create_df(spark, "k string, v int", [("b", 2), ("c", 2), (None, 2)])
    assert to_multiset(joins.upsert_rows(target_df, updates_df, ["k"])) == to_multiset(
        [("a", 1), ("b", 2), ("c", 2), (None, 2)]
    )


def test_rows_are_numbered_across_partitions(spark, skewed):
    df = create_df(spark, "k string, t int, v int", skewed)
    sorted_rows = sorted(skewed, key=lambda row: (-row[1], row[0], row[2]))
    numbered_df = ordering.with_row_number(df, [desc("t"), "k", "v"])
    assert to_multiset(numbered_df) == to_multiset(
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    )


def test_value_changes_are_detected_across_partitions(spark, skewed):
    sorted_rows = sorted(skewed)
    keys = sorted({key for key, _, _ in skewed})
    expected = [
        (*row, i + 1, sorted_rows[i - 1][0] if i else None, keys.index(row[0]) + 1)
        for i, row in enumerate(sorted_rows)
    ]
    df = create_df(spark, "k string, t int, v int", skewed)
    assert to_multiset(
        ordering.detect_value_changes(df, "k", ["t", "v"])
    ) == to_multiset(expected)


def test_running_sum_and_peak_carry_across_partitions(spark, skewed):
    def compute_sum_and_peak(key, time):
        totals_by_time = Counter()
        for other_key, other_time, value in skewed:
            if other_key == key and other_time <= time:
                totals_by_time[other_time] += value
        running_sums = list(
            accumulate(totals_by_time[t] for t in sorted(totals_by_time))
        )
        return running_sums[-1], max(running_sums)

    running_df = ordering.running_sum(
        create_df(spark, "k string, t int, v int", skewed), ["k"], ["t"], "v"
    )
    assert to_multiset(running_df) == to_multiset(
        [(*row, *compute_sum_and_peak(*row[:2])) for row in skewed]
    )


def test_as_of_join_matches_latest_row_at_or_before_time(spark, skewed):
    history = [*skewed[::25], ("hot", None, 1), (None, 0, 1)]
    queries = [(key, time) for key, time, _ in skewed] + [
        ("hot", None),
        (None, 5),
        ("new", 5),
    ]

    def find_latest_match(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, v) for k, t, v in history if k == key and t is not None and t <= time
        ]
        return max(candidates, default=None)

    joined_df = joins.as_of_join(
        create_df(spark, "k string, t int", queries),
        create_df(spark, "k string, t int, v int", history),
        ["k"],
        "t",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, find_latest_match(*row)) for row in queries]
    )


def test_lower_median(spark, skewed):
    df = joins.with_group_size(
        create_df(spark, "k string, t int, v int", skewed), ["k"], "n"
    )
    times_by_key = {key: [t for k, t, _ in skewed if k == key] for key, _, _ in skewed}
    expected = [
        (key, len(times), median_low(times)) for key, times in times_by_key.items()
    ]
    assert to_multiset(lower_median(df, ["k"], "t", "n")) == to_multiset(expected)


def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_fuzzy_match_finds_all_nearest_codes_without_double_counting(spark):
    codes = [
        "".join(code)
        for length in range(5)
        for code in product("ab\U0001f3ed", repeat=length)
    ]
    reference_rows = [
        (code, f"L{n:02}")
        for n, code in enumerate(random.Random(5).choices(codes, k=18))
    ]
    expected = []
    for code in codes:
        min_distance = min(edit_distance(code, other) for other, _ in reference_rows)
        labels = [
            label
            for other, label in reference_rows
            if edit_distance(code, other) == min_distance
        ]
        if min_distance <= 1:
            expected.append((code, min_distance, len(labels), min(labels)))

    queries_df = create_df(spark, "code string", [(code,) for code in codes * 2])
    matches_df = fuzzy_match_codes(
        queries_df, create_df(spark, "code string, label string", reference_rows)
    )
    assert to_multiset(matches_df) == to_multiset(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers_df = spark.range(60_000).selectExpr(
        "id < 10000 AS held", "'INV' || id AS number"
    )
    flagged_df = BloomFilter.of(numbers_df.filter("held"), "number").screen(
        numbers_df, "number", "maybe"
    )
    counts = to_multiset(flagged_df.select("held", "maybe"))
    assert counts[True, True] == 10_000
    assert counts[False, True] < 100
    assert counts.total() == 60_000


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    rng = random.Random(11)
    chain = [f"c{number:02}" for number in rng.sample(range(60), 60)]
    edges = [
        *zip(chain, chain[1:]),
        *((f"s{number:02}", "s99") for number in range(30)),
    ]
    edges += [
        ("r1", "r2"),
        ("r2", "r3"),
        ("r3", "r1"),
        ("r2", "r1"),
        ("x", "x"),
        ("y", None),
    ]
    rng.shuffle(edges)
    min_node_by_prefix = {"c": "c00", "s": "s00", "r": "r1"}
    nodes = {node for edge in edges for node in edge} - {"x", "y", None}

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        components_df = connected_components(
            create_df(spark, "a string, b string", edges)
        )

    assert to_multiset(components_df) == to_multiset(
        [(node, min_node_by_prefix[node[0]]) for node in nodes]
    )


def test_chains_resolve_to_terminal_node_or_min_node_of_cycle(spark):
    rng = random.Random(2)
    nodes = [f"n{number:03}" for number in range(120)]
    successors = {node: rng.choice([*nodes, None, "outside"]) for node in nodes}
    # Add a path whose nodes sort before those of the cycle it enters, plus a self-loop.
    successors |= {
        "a1": "a2",
        "a2": "z3",
        "z3": "z2",
        "z2": "z1",
        "z1": "z3",
        "self": "self",
    }

    def traverse(node):
        visited = [node]
        while (next_node := successors.get(visited[-1])) not in (None, *visited):
            visited.append(next_node)
        has_cycle = next_node not in (None, visited[-1])
        final_node = (
            min(visited[visited.index(next_node) :]) if has_cycle else visited[-1]
        )
        return node, final_node, visited.index(final_node), has_cycle

    chains_df = resolve_chains(
        create_df(spark, "node string, next string", successors.items())
    )
    assert to_multiset(chains_df) == to_multiset(
        [traverse(node) for node in successors]
    )
