"""Tiled pairwise comparison within groups of any size, and connected components of the links.

Tiles are bounded in size, and pairs are never materialised as rows. For each linked row, a tile
emits its link count and the lowest reachable id, which is enough to derive totals and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billwright.operators.aggregates import aggregate
from billwright.operators.graph import connected_components
from billwright.operators.joins import lookup_join
from billwright.storage.scratch import checkpoint_to_parquet

LINK_COUNT_SCHEMA = "id bigint, links bigint, root bigint"

# Row roles within a group. Two rows are compared if their roles differ or both are RESIDENT. CORE
# pairs are skipped: they are close enough to a common centre that they are guaranteed to link.
RESIDENT, CORE, VISITOR = range(3)


def group_exact_duplicates(
    rows: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Add ``original``, the lowest ``id`` with identical content, to a materialised DataFrame.

    ``copies`` is the number of rows with that content. The content columns are dropped.
    """
    duplicate_groups = aggregate(
        rows, content_columns, original="min(id)", copies="count(*)"
    ).filter("copies > 1")
    members = lookup_join(
        rows, duplicate_groups, content_columns, hot_keys_in=rows
    ).drop(*content_columns)
    return checkpoint_to_parquet(
        members.selectExpr(
            "* EXCEPT (original, copies)",
            "coalesce(original, id) AS original",
            "coalesce(copies, 1) AS copies",
        )
    )


def assign_tiles(rows: DataFrame, load_sql: str, capacity: int) -> DataFrame:
    """Assign ``tiles`` to the rows of a materialised DataFrame that need to be compared.

    Rows must have an ``id``, a ``group`` and a ``role``. A group whose total ``load_sql`` is at
    most ``capacity`` forms one tile. In larger groups, each role is hash-partitioned by id into
    buckets of about that load, and a tile pairs an ``indexed`` bucket with a ``probing`` one.
    Either way, each candidate pair belongs to exactly one tile.
    """
    load_fraction_sql = f"least(double({load_sql}) / {capacity:d}, 0.25D)"
    bucket_counts = (
        f"int(ceil(sum(if(role = {role}, {load_fraction_sql}, 0))))"
        for role in range(3)
    )
    counts_sql = f"array({', '.join(bucket_counts)})"
    groups = aggregate(
        rows,
        ["group"],
        rows="count(*)",
        whole=f"sum({load_fraction_sql}) <= 1",
        n=counts_sql,
    )
    bucket_offsets = groups.filter("rows > 1").selectExpr(
        "group", "whole", "array(0, n[0], n[0] + n[1], n[0] + n[1] + n[2]) AS borders"
    )

    def build_range_sql(start: str, end: str) -> str:
        return f"if({start} < {end}, sequence({start}, {end} - 1), array())"

    start_sql = f"if(role = {RESIDENT}, 0, borders[role + 1])"
    candidate_buckets_sql = f"{build_range_sql('0', 'borders[role]')} || {build_range_sql(start_sql, 'borders[3]')}"
    build_tile_sql = (
        "struct(group, {} AS low, {} AS high, {} AS indexed, {} AS probing)".format
    )
    single_tile_sql = build_tile_sql(0, 0, f"role != {VISITOR}", f"role != {CORE}")
    pair_tile_sql = build_tile_sql(
        "least(own, other)", "greatest(own, other)", "own <= other", "own >= other"
    )
    bucket_sql = (
        "borders[role] + pmod(hash(id), borders[role + 1] - borders[role]) AS own"
    )
    return (
        lookup_join(
            rows,
            checkpoint_to_parquet(bucket_offsets),
            ["group"],
            "inner",
            hot_keys_in=rows,
        )
        .selectExpr("*", bucket_sql)
        .selectExpr(
            "* EXCEPT (group, role, whole, borders, own)",
            f"if(whole, array({single_tile_sql}), transform({candidate_buckets_sql}, other -> {pair_tile_sql})) AS tiles",
        )
    )


def in_tiles(
    rows: DataFrame, compare: Callable[[pa.Table], pa.Table], returns: str
) -> DataFrame:
    """Shuffle rows to their ``tiles`` and apply ``compare`` to each tile, sorted by ``id``."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(tile.sort_by("id").combine_chunks())

    exploded = rows.selectExpr("* EXCEPT (tiles)", "inline(tiles)")
    return exploded.groupBy("group", "low", "high").applyInArrow(compare_tile, returns)


def split_index_and_probe_rows(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of a tile's index-side rows and probe-side rows."""
    return np.flatnonzero(tile["indexed"].to_numpy()), np.flatnonzero(
        tile["probing"].to_numpy()
    )


def count_tile_links(
    tile: pa.Table, matches: Iterable[tuple[int, np.ndarray]]
) -> pa.Table:
    """Aggregate (probe row, matching index rows) pairs into a :data:`LINK_COUNT_SCHEMA` table.

    A link to a row is weighted by that row's ``copies``.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    on_both_sides = tile["indexed"].to_numpy() & tile["probing"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for row, neighbours in matches:
        neighbours = neighbours[neighbours != row]
        link_counts[row] += copies[neighbours].sum()
        link_counts[
            neighbours[~(on_both_sides[neighbours] & on_both_sides[row])]
        ] += copies[row]
        neighbour_roots = roots[neighbours]
        if (neighbour_roots != roots[row]).any():
            merge_mask = np.zeros(len(ids), bool)
            merge_mask[neighbour_roots] = merge_mask[roots[row]] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "links": link_counts[has_links],
            "root": ids[roots[has_links]],
        }
    )


def count_core_links(rows: DataFrame) -> DataFrame:
    """Count intra-core links of materialised rows from core sizes, as :data:`LINK_COUNT_SCHEMA`."""
    core_rows = rows.filter(f"role = {CORE}")
    core_sizes = aggregate(core_rows, ["group"], total="sum(copies)", root="min(id)")
    joined = lookup_join(core_rows, core_sizes, ["group"], hot_keys_in=core_rows)
    return joined.selectExpr("id", "total - copies AS links", "root")


def assign_components(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to the output of :func:`group_exact_duplicates`.

    Both are derived from the ``link_counts`` of each row's ``original``.
    """
    link_counts = checkpoint_to_parquet(link_counts)
    components = connected_components(link_counts.select("id", "root"))
    combined = link_counts.selectExpr("id AS original", "links").unionByName(
        components.selectExpr("node AS original", "component"), allowMissingColumns=True
    )
    link_stats = aggregate(
        combined, ["original"], links="sum(links)", component="min(component)"
    )
    return lookup_join(
        members, link_stats, ["original"], hot_keys_in=members
    ).selectExpr(
        "* EXCEPT (original, copies, links, component)",
        "copies - 1 + coalesce(links, 0) AS n_links",
        "coalesce(component, original) AS component_id",
    )
