"""Read a folder into a DataFrame with one row per file."""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billwright.storage.files import is_skipped_by_spark, list_files, resolve_filesystem

BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """Read the files matching ``pattern`` in a folder (non-recursive), or a single file path."""
    files_df = as_file_rows(
        spark.read.format("binaryFile").load(folder, pathGlobFilter=pattern)
    )
    skipped_df = find_skipped_files(spark, folder, pattern)
    return (
        files_df
        if skipped_df is None
        else files_df.unionByName(load_file_bytes(skipped_df, folder))
    )


def find_skipped_files(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame | None:
    """Return the files Spark skips (empty, or prefixed with ``_`` or ``.``), if there are any."""
    entries = [
        (entry.base_name, entry.mtime, entry.path)
        for entry in list_files(spark, folder)
        if is_skipped_by_spark(entry) and fnmatchcase(entry.base_name, pattern)
    ]
    if not entries:
        return None
    skipped_df = spark.createDataFrame(
        entries, "file_path string, modified_at timestamp, path string"
    )
    return skipped_df.withColumn(
        "modified_at", skipped_df["modified_at"].cast("timestamp_ntz")
    )


def load_file_bytes(files_df: DataFrame, folder: str) -> DataFrame:
    """Load :func:`find_skipped_files` rows on executors, replacing ``path`` with ``file_bytes``."""
    filesystem, _ = resolve_filesystem(files_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with filesystem.open_input_stream(path, compression=None) as stream:
                    content = pa.array([stream.read()], pa.binary())
                yield batch.slice(index, 1).drop_columns("path").append_column(
                    "file_bytes", content
                )

    return files_df.mapInArrow(
        read_partition, "file_path string, modified_at timestamp_ntz, file_bytes binary"
    )


def as_file_rows(files_df: DataFrame) -> DataFrame:
    """Project Spark's ``binaryFile`` rows to ``file_path``, ``modified_at`` and ``file_bytes``."""
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_path",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at",
        "content AS file_bytes",
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few partitions to use the available cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )
