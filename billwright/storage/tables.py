"""Versioned Parquet tables that support incremental updates by key."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billwright.functions.quoting import quote, quote_all
from billwright.layout import Layout
from billwright.operators.aggregates import last_per_key
from billwright.operators.bloom import bloom_prefilter
from billwright.operators.joins import lookup_join, upsert_rows
from billwright.storage.files import list_folder, resolve_filesystem
from billwright.storage.versions import VersionedFolder


class KeyedTable:
    """A merge-on-read table with one row per key. Every write publishes a new version.

    An upsert writes only a delta, so its cost is independent of table size. Reads merge the deltas
    into the base snapshot. After ``fold_after`` upserts, the next one compacts the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout,
        keys: Sequence[str],
        fold_after: int = 8,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._layout = layout
        self._fold_after = fold_after

    @property
    def record(self) -> dict[str, Any]:
        """The latest commit's metadata, or an empty dict if the table has never been written."""
        current = self._versions.current()
        return current.record if current else {}

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self.record)

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes do not affect the returned DataFrame."""
        base_df, delta_df = self._layers()
        return (
            base_df if delta_df is None else upsert_rows(base_df, delta_df, self.keys)
        )

    def look_up(self, rows: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        """Add ``value_expr``, evaluated on the matching table row, as ``output_col``.

        Unmatched rows get null, and null keys never match. A Bloom filter prunes the base snapshot
        at scan time. ``rows`` is read more than once, so pass a materialized DataFrame.
        """
        base_df, delta_df = self._layers()
        key_hash = f"xxhash64({quote_all(self.keys)}) AS _hash"
        pruned = bloom_prefilter(
            base_df.selectExpr("*", key_hash), rows.selectExpr(key_hash), "_hash"
        )
        layers = (
            {"_full": pruned}
            if delta_df is None
            else {"_changed": delta_df, "_full": pruned}
        )
        for alias, layer_df in layers.items():
            lookup_df = layer_df.selectExpr(
                *map(quote, self.keys), f"struct({value_expr} AS v) AS {alias}"
            )
            rows = lookup_join(rows, lookup_df, self.keys)
        aliases = ", ".join(layers)
        return rows.selectExpr(
            f"* EXCEPT ({aliases})", f"coalesce({aliases}).v AS {quote(output_col)}"
        )

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(rows, [], metadata)

    def upsert(self, rows: DataFrame, **metadata: Any) -> None:
        """Insert or replace rows by key. Keys must be unique within ``rows``."""
        version_numbers = self.record.get("made_of", [])
        if len(version_numbers) > self._fold_after:
            self.replace(
                upsert_rows(self.read(), self._layout.select(rows), self.keys),
                **metadata,
            )
        else:
            self._publish(rows, version_numbers, metadata)

    def _layers(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base snapshot and the latest delta row per key (None without deltas)."""
        version_numbers = self.record.get("made_of")
        if not version_numbers:
            return self._layout.empty(self._spark), None
        base_df, *deltas = (self._read_version(number) for number in version_numbers)
        return base_df, self._latest(deltas) if deltas else None

    def _latest(self, deltas: list[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        sequenced = [
            df.selectExpr("*", f"{seq} AS _upsert") for seq, df in enumerate(deltas)
        ]
        union_df = reduce(DataFrame.unionByName, sequenced)
        return last_per_key(union_df, self.keys, ["_upsert"]).drop("_upsert")

    def _read_version(self, version_number: int) -> DataFrame:
        return self._spark.read.schema(self._layout.ddl).parquet(
            f"{self._versions.path(version_number)}/rows"
        )

    def _publish(
        self, rows: DataFrame, prior_versions: list[int], metadata: dict[str, Any]
    ) -> None:
        with self._versions.publish(**metadata) as version:
            self._layout.select(rows).write.parquet(f"{version.path}/rows")
            version.record["made_of"] = [*prior_versions, version.number]


class BucketedTable:
    """A table hash-partitioned on one column into buckets that are read and replaced individually.

    Write cost is proportional to the affected buckets. Each commit maps every bucket to the version
    that stores its data. The bucket count is fixed on the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout,
        bucket_col: str,
        buckets: int,
    ):
        self._spark = spark
        self._versions = VersionedFolder(spark, folder)
        self._layout = layout
        self.bucket_count = self._record().get("bucket_count", buckets)
        self._bucket = (
            f"int(pmod(xxhash64({quote(bucket_col)}), {self.bucket_count:d})) AS bucket"
        )

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the sorted, distinct bucket IDs that ``rows`` hash to."""
        return sorted(
            row.bucket for row in rows.selectExpr(self._bucket).distinct().collect()
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the current snapshot of the given buckets, or of the whole table by default."""
        paths = [
            f"{self._versions.path(version_number)}/rows/bucket={bucket}"
            for bucket, version_number in self._holders().items()
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return self._layout.empty(self._spark)
        return self._spark.read.schema(self._layout.ddl).parquet(*paths)

    def replace(self, rows: DataFrame, buckets: Collection[int] | None = None) -> None:
        """Overwrite the given buckets, or the whole table by default, with ``rows``."""
        unchanged_buckets = {
            bucket: version_number
            for bucket, version_number in self._holders().items()
            if buckets is not None and bucket not in buckets
        }
        bucketed_df = self._layout.select(rows).selectExpr("*", self._bucket)
        with self._versions.publish(bucket_count=self.bucket_count) as version:
            folder = f"{version.path}/rows"
            bucketed_df.hint("rebalance", "bucket").write.parquet(
                folder, partitionBy="bucket"
            )
            names = (
                entry.base_name
                for entry in list_folder(*resolve_filesystem(self._spark, folder))
            )
            written = (
                int(name.partition("=")[2])
                for name in names
                if name.startswith("bucket=")
            )
            version.record["holders"] = unchanged_buckets | dict.fromkeys(
                written, version.number
            )

    def _record(self) -> dict[str, Any]:
        current = self._versions.current()
        return current.record if current else {}

    def _holders(self) -> dict[int, int]:
        return {
            int(bucket): number
            for bucket, number in self._record().get("holders", {}).items()
        }
