"""Join operators that avoid row fan-out and handle skewed keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col

from billwright.functions.quoting import quote, quote_all
from billwright.operators.aggregates import aggregate, count_rows
from billwright.operators.ordering import running_max
from billwright.storage.scratch import checkpoint

# Fraction of rows sampled to detect hot keys. Does not affect results.
_HOT_KEY_SAMPLE_FRACTION = 0.02

# Number of salt buckets for each shuffle partition that a hot key would fill.
_PIECES_PER_PARTITION = 4

# Optional column in a ``hot_keys_in`` DataFrame giving the number of rows each row represents.
ROW_WEIGHT_COLUMN = "stands_for"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that is unique on ``keys``. Null keys never match.

    Spark broadcasts the lookup if it is small enough, and otherwise AQE splits skewed partitions.
    AQE can only do so when both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. That does not hold when the lookup was just grouped by
    ``keys`` or the result is about to be. Adding a hash of the keys as an extra join key gives the
    join its own partitioning, which enables skew handling in both cases.

    AQE measures compressed bytes, however, so it misses skew caused by many identical rows. If
    ``rows`` may contain duplicates, set ``hot_keys_in`` to a DataFrame that is cheap to read and
    has the same key distribution. Its hot keys are then salted, unless either side is small
    enough to broadcast.
    """
    left = _routed(rows, keys)
    right = _routed(lookup, keys)
    check_skew = hot_keys_in is not None and not _fits_broadcast(lookup)
    if check_skew and (hot := _find_hot_key_hashes(hot_keys_in, keys)) is not None:
        left, right = _salt_hot_keys(left, right, hot)
    return left.join(right, ["_route", *keys], how).drop("_route")


def _routed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.selectExpr("*", f"xxhash64({quote_all(keys)}) AS _route")


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    spark = rows.sparkSession
    threshold = _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    # spark.sql() uncaches its DataFrame arguments, so pass an equivalent DataFrame instead.
    plan = spark.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=rows.filter("true")
    ).collect()[0][0]
    estimate = plan.partition("Statistics(sizeInBytes=")[2]
    return estimate[:1].isdigit() and _parse_byte_size(estimate) <= threshold


def _parse_byte_size(size: str) -> float:
    number, unit = re.match(
        r"(-?[\d.]+(?:E\+\d+)?) ?([KMGTPE]?)", size.upper()
    ).groups()
    return float(number) * 1024 ** " KMGTPE".index(unit or " ")


def sample_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return sampled key counts for ``hot_keys_in``, or None if the keys fit in a broadcast."""
    keys_df = rows.selectExpr(*map(quote, keys))
    if _fits_broadcast(keys_df):
        return None
    return count_rows(
        keys_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0), keys, ROW_WEIGHT_COLUMN
    )


def _find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return key hashes that would fill over half a shuffle partition (at most two per partition).

    Returns None if there are no hot keys or the input is too small for skew to matter.
    """
    weighted = (
        rows if ROW_WEIGHT_COLUMN in rows.columns else sample_key_counts(rows, keys)
    )
    if weighted is None:
        return None
    counts = aggregate(
        _routed(weighted, keys), ["_route"], row_count=f"sum({ROW_WEIGHT_COLUMN})"
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_filled = (
        col("row_count") * num_partitions / counts.selectExpr("sum(row_count)").scalar()
    )
    salt_buckets = ceil(partitions_filled * _PIECES_PER_PARTITION).alias("_pieces")
    hot = checkpoint(
        counts.filter(partitions_filled > 0.5).select("_route", salt_buckets)
    )
    return None if hot.isEmpty() else hot


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys_in: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return regular rows and hot-key rows (None if no key is hot). See :func:`lookup_join`."""
    hot = _find_hot_key_hashes(hot_keys_in, keys)
    if hot is None:
        return rows, None
    hashed = _routed(rows, keys)
    hot_hashes = broadcast(hot)
    regular_rows, hot_rows = (
        hashed.join(hot_hashes, "_route", how) for how in ("left_anti", "left_semi")
    )
    return regular_rows.drop("_route"), hot_rows.drop("_route")


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, hot: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key's rows across salt buckets and replicate its lookup row to all of them.

    The salt is derived from the partition ID, so it is stable across task retries.
    """

    def apply_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_count = df.join(broadcast(hot), "_route", "left").fillna(
            {"_pieces": 1}
        )
        return with_bucket_count.selectExpr("*", f"{salt_expr} AS _salt").selectExpr(
            "* EXCEPT (_route, _pieces, _salt)", "_route ^ _salt AS _route"
        )

    return (
        apply_salt(rows, "spark_partition_id() % _pieces"),
        apply_salt(lookup, "explode(sequence(0, _pieces - 1))"),
    )


def semi_join(
    rows: DataFrame,
    others: DataFrame,
    keys: Sequence[str],
    hot_keys_in: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key occurs at least once in ``others``."""
    distinct_keys = others.selectExpr(*map(quote, keys)).distinct()
    return lookup_join(rows, distinct_keys, keys, "left_semi", hot_keys_in)


def anti_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not occur in ``others``."""
    return lookup_join(
        rows, others.selectExpr(*map(quote, keys)).distinct(), keys, "left_anti"
    )


def distinct_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose key is not in ``others``. ``rows`` should be materialized."""
    excluded_keys = others.selectExpr(*map(quote, keys)).distinct()
    if _find_hot_key_hashes(rows, keys) is None:
        # Duplicates share a join key, so one shuffle serves both the join and the distinct.
        return rows.join(excluded_keys, list(keys), "left_anti").distinct()
    return lookup_join(
        rows, excluded_keys, keys, "left_anti", hot_keys_in=rows
    ).distinct()


def with_group_size(
    rows: DataFrame, keys: Sequence[str], name: str = "row_count"
) -> DataFrame:
    """Add the group size to each row. Avoids a window, which would send each group to one task."""
    return lookup_join(rows, count_rows(rows, keys, name), keys)


def upsert_rows(rows: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``rows``, matching on ``keys`` with null-safe equality."""
    key_expr = f"struct({quote_all(keys)}) AS _key"
    unchanged = lookup_join(
        rows.selectExpr("*", key_expr),
        updates.selectExpr(key_expr),
        ["_key"],
        "left_anti",
    )
    return unchanged.drop("_key").unionByName(updates)


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    name: str = "match",
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key at or before its time.

    The match is a struct of the history row's time and value columns, with ties broken by the
    greatest values. It is null if there is no match; null keys and times never match. Both sides
    are unioned into one timeline to avoid joining each row to all of its candidates. Both inputs
    are read more than once, so they should be materialized.
    """
    timeline_keys = [*keys, time_col]
    match_cols = [
        time_col,
        *(column for column in history.columns if column not in timeline_keys),
    ]
    queries = rows.selectExpr(*map(quote, timeline_keys), "true AS _asked").dropna()
    relevant_history = semi_join(
        history.dropna(subset=[time_col]), queries, keys, hot_keys_in=history
    )
    candidates = relevant_history.selectExpr(
        *map(quote, timeline_keys), f"struct({quote_all(match_cols)}) AS _offer"
    )
    timeline = aggregate(
        candidates.unionByName(queries, allowMissingColumns=True),
        timeline_keys,
        _offer="max(_offer)",
        _asked="bool_or(_asked)",
    )
    matches = running_max(timeline, keys, [time_col], "_offer", name).filter("_asked")
    return lookup_join(
        rows, matches.drop("_offer", "_asked"), timeline_keys, hot_keys_in=rows
    )
