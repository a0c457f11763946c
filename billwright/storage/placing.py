"""Publish single files at fixed paths for consumers that cannot look up the latest version."""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import SparkSession

from billwright.storage.files import resolve_filesystem


def concat_part_files(
    spark: SparkSession, folder: str, parts_by_name: Mapping[str, Sequence[str]]
) -> None:
    """Build each named file in ``folder`` by concatenating part files from the same filesystem.

    Tasks write to attempt-specific staging paths. Once all files are complete, each is renamed
    atomically, so readers see either the old file or the new one, never a partial write.
    """
    filesystem, fs_path = resolve_filesystem(spark, folder)
    staging_folder = f"{fs_path}/_staging-{uuid.uuid4().hex}"
    outputs = list(parts_by_name.items())

    def concat_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, part_paths in (
            outputs[i] for batch in batches for i in batch["id"].to_pylist()
        ):
            staged_path = f"{staging_folder}/{TaskContext.get().taskAttemptId()}-{name}"
            with filesystem.open_output_stream(staged_path) as target:
                for part_path in part_paths:
                    with filesystem.open_input_stream(part_path) as source:
                        shutil.copyfileobj(source, target, 1 << 22)
            yield pa.record_batch({"name": [name], "staged": [staged_path]})

    filesystem.create_dir(staging_folder)
    try:
        indexes_df = spark.range(0, len(outputs), 1, len(outputs))
        for name, staged_path in indexes_df.mapInArrow(
            concat_partition, "name string, staged string"
        ).collect():
            filesystem.move(staged_path, f"{fs_path}/{name}")
    finally:
        with suppress(OSError):
            filesystem.delete_dir(staging_folder)
