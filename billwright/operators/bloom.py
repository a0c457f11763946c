"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond one machine."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from billwright.functions.quoting import quote
from billwright.operators.aggregates import aggregate
from billwright.operators.joins import lookup_join

# A block is four 64-bit words and a value sets two bits in each. With twelve values per block,
# the false positive rate is about 1 in 3,000.
_WORDS = ("word_1", "word_2", "word_3", "word_4")
_VALUES_PER_BLOCK = 12

# Maximum number of blocks in a broadcast filter (16 MB of bits).
_BROADCAST_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``block_count`` blocks. ``blocks`` has one row per non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, column: str, max_blocks: int | None = None
    ) -> BloomFilter:
        """Build a filter from the non-null values of a column."""
        non_null = df.filter(f"{quote(column)} IS NOT NULL")
        required_blocks = non_null.count() // _VALUES_PER_BLOCK + 1
        block_count = min(required_blocks, max_blocks or required_blocks)
        word_exprs = {
            word: f"bit_or({_bit_mask_expr(column, word)})" for word in _WORDS
        }
        with_block = non_null.selectExpr(
            quote(column), _block_index_expr(column, block_count)
        )
        return cls(aggregate(with_block, ["block"], **word_exprs), block_count)

    def screen(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add a membership flag, with rare false positives and no false negatives."""
        with_block = df.selectExpr("*", _block_index_expr(column, self.block_count))
        bits_set = " AND ".join(
            f"({_bit_mask_expr(column, word)} & ~{word}) = 0" for word in _WORDS
        )
        return lookup_join(with_block, self.blocks, ["block"]).selectExpr(
            *map(quote, df.columns),
            f"coalesce({bits_set}, false) AS {quote(output_col)}",
        )


def bloom_prefilter(df: DataFrame, others: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value occurs in ``others``, plus a few false positives.

    ``df`` is not shuffled, and ``others`` should be materialized. Above roughly six million
    values the filter saturates and the false positive rate rises.
    """
    bloom_filter = BloomFilter.of(others, column, _BROADCAST_BLOCKS)
    broadcast_filter = replace(bloom_filter, blocks=broadcast(bloom_filter.blocks))
    return (
        broadcast_filter.screen(df, column, "_likely").filter("_likely").drop("_likely")
    )


def _block_index_expr(column: str, block_count: int) -> str:
    return f"pmod(xxhash64({quote(column)}), {block_count:d}) AS block"


def _bit_mask_expr(column: str, word: str) -> str:
    hash_expr = f"xxhash64('{word}', {quote(column)})"
    return f"(shiftleft(1L, int({hash_expr} & 63)) | shiftleft(1L, int(shiftright({hash_expr}, 6) & 63)))"
