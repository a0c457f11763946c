"""Parquet outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads from the written files."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
