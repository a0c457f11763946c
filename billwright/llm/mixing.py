"""Weighted source mixing in pure Spark SQL, without sorting documents.

Each source reaches its target through a number of full passes, plus one extra copy of documents
whose hash is below a threshold. The threshold is found by histogram refinement: sum word counts by
source and hash bucket, find the bucket that exhausts the budget, and subdivide it until it holds
one document. Hashes do not depend on the budget, so smaller mixtures are subsets of larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, shiftrightunsigned, when, xxhash64

from billwright.functions.quoting import literal, quote_all
from billwright.llm.corpus import sanitize_text
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join
from billwright.operators.ordering import with_row_number
from billwright.storage.scratch import checkpoint_to_parquet

# Adds a `weight` column to a DataFrame with one row per `source`, including its `source_size`.
WeightFunction = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 10
_WORD_COUNT_SQL = r"bigint(regexp_count(text, '[^\\x20\\x09-\\x0D]+')) AS size"

# Null-safe join key: nulls never match in a join, but a null source counts as its own source.
_SOURCE_KEY_SQL = "coalesce(concat('+', source), '-') AS key"


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    weights_sql = f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(sources, [sources["source"].asc_nulls_last()])
        return numbered.selectExpr(
            "*", f"{weights_sql}[(position - 1) % {len(weights)}] AS weight"
        )

    return add_weights


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    when_clauses = "".join(
        f"WHEN {literal(name)} THEN {float(w)!r}D " for name, w in weights.items()
    )
    weight_sql = f"CASE source WHEN NULL THEN 0 {when_clauses}ELSE {float(others)!r}D END AS weight"
    return lambda sources: sources.selectExpr("*", weight_sql)


@dataclass(frozen=True)
class Mixture:
    """Materialised document ``sizes`` and the sampling ``plans`` for each source and budget."""

    sizes: DataFrame
    plans: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self, budget: float | None = None) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.
        ``budget`` must be one of the planned budgets and defaults to the first.
        """
        return self._with_copies(self.sizes, budget).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )

    def apply(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, each repeated as planned."""
        row_struct = expr(f"struct({quote_all(docs.columns)}) AS row")
        rows = docs.select(expr(_SOURCE_KEY_SQL), _sampling_hash(self.seed), row_struct)
        repeat_sql = "explode(array_repeat(0, int(copies)))"
        return (
            self._with_copies(rows, budget)
            .selectExpr("row", repeat_sql)
            .select("row.*")
        )

    def _with_copies(self, rows: DataFrame, budget: float | None) -> DataFrame:
        plan = self.plans.filter(
            f"budget = {0 if budget is None else self.budgets.index(budget)}"
        )
        joined = lookup_join(rows, plan, ["key"], "inner", hot_keys_in=self.sizes)
        return joined.selectExpr("*", "passes + int(draw < threshold) AS copies")


def plan_mixture(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_passes: int = 3,
    seed: int = 0,
) -> Mixture:
    """Allocate each budget, a multiple of the word count of ``docs``, across sources by weight.

    Targets are capped at ``max_passes`` times the source's word count, and the excess is
    redistributed. A source's sampled word count is within half a document of its rounded target.

    Words are split on ASCII whitespace, texts are never truncated, and null texts have no words.
    Null is treated as a regular source, and sources without words contribute nothing. Rows are not
    deduplicated. Within a source, rows sharing a ``doc_id`` are sampled together as one document,
    as are rows with a null ``doc_id`` and the same text. Other columns are ignored, and empty input
    yields an empty mixture. The result is deterministic for a given dataset and seed.
    """
    if not budgets or min(budgets) < 0 or max_passes < 1:
        raise ValueError(
            "Give budgets that are not negative, and allow at least one pass"
        )
    texts = docs.select(
        "doc_id", docs["source"].cast("string"), sanitize_text().alias("text")
    )
    hashed = texts.select("*", _sampling_hash(seed))
    sizes = checkpoint_to_parquet(
        hashed.selectExpr("doc_id", "source", _SOURCE_KEY_SQL, "draw", _WORD_COUNT_SQL)
    )
    sources = checkpoint_to_parquet(
        weight_fn(aggregate(sizes, ["key", "source"], source_size="sum(size)"))
    )

    total_words = sources.selectExpr("coalesce(sum(source_size), 0)").first()[0]
    rates = (
        f"{_solve_words_per_weight(sources, budget * total_words, max_passes)!r}D"
        for budget in budgets
    )
    targets = (
        sources.selectExpr(
            "*", f"posexplode(array({', '.join(rates)})) AS (budget, rate)"
        )
        .selectExpr(
            "*", f"least(rate * weight, double({max_passes:d} * source_size)) AS target"
        )
        .selectExpr(
            "key",
            "budget",
            "source_size",
            "target",
            "bigint(round(target)) DIV greatest(source_size, 1) AS passes",
            "bigint(round(target)) % greatest(source_size, 1) AS wanted",
        )
    )
    plans = targets.join(
        _compute_sampling_thresholds(sizes, targets), ["key", "budget"], "left"
    )
    plans = checkpoint_to_parquet(plans.drop("wanted").fillna({"threshold": 0}))
    return Mixture(sizes, plans, tuple(budgets), seed)


def _sampling_hash(seed: int) -> Column:
    hashed = xxhash64("doc_id", when(isnull("doc_id"), sanitize_text()), lit(seed))
    return shiftrightunsigned(hashed, 64 - _HASH_BITS).alias("draw")


def _solve_words_per_weight(
    sources: DataFrame, word_budget: float, max_passes: int
) -> float:
    """Find the words per unit weight at which targets sum to ``word_budget`` or are all capped.

    Each iteration redistributes the budget left by capped sources across the uncapped ones, which
    raises the rate and may cap more sources.
    """
    cap_sql = f"{max_passes:d} * source_size"
    rate = 0.0
    prev_capped_count = None
    while True:
        is_capped_sql = f"{cap_sql} <= {rate!r}D * weight"
        capped_count, capped_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped_sql})",
            f"sum(if({is_capped_sql}, {cap_sql}, 0))",
            f"sum(if({is_capped_sql}, 0, weight))",
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return rate
        rate = max(rate, (word_budget - capped_words) / uncapped_weight)
        prev_capped_count = capped_count


def _compute_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that selects the remaining ``wanted`` words per source and budget."""
    pending = targets.filter("wanted > 0").selectExpr(
        "key", "budget", "wanted", "0L AS range"
    )
    candidates = sizes.filter("size > 0").selectExpr(
        "key", "draw", "size", "0L AS range"
    )
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucketed = candidates.selectExpr("*", f"shiftright(draw, {shift}) AS bucket")
        histogram = aggregate(
            bucketed,
            ["key", "range", "bucket"],
            size="sum(size)",
            low="min(draw)",
            high="max(draw)",
        ).selectExpr(
            "*", "sum(size) OVER (PARTITION BY key, range ORDER BY bucket) AS so_far"
        )
        boundary_buckets = checkpoint_to_parquet(
            pending.join(histogram, ["key", "range"])
            .filter("so_far - size <= wanted AND wanted < so_far")
            .selectExpr("* EXCEPT (wanted, range)", "wanted - so_far + size AS wanted")
            .withColumnRenamed("bucket", "range")
        )
        threshold_sql = "low + int(2 * wanted >= size) AS threshold"
        thresholds.append(
            boundary_buckets.filter("low = high").selectExpr(
                "key", "budget", threshold_sql
            )
        )
        pending = boundary_buckets.filter("low < high").select(
            "key", "budget", "wanted", "range"
        )
        if pending.isEmpty():
            break
        refined = bucketed.selectExpr("key", "draw", "size", "bucket AS range")
        candidates = checkpoint_to_parquet(
            refined.join(pending, ["key", "range"], "left_semi")
        )
    return reduce(DataFrame.unionByName, thresholds)
