"""Streaming sources, sinks and query lifecycle management."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from billwright.errors import InputError
from billwright.layout import Layout
from billwright.sources.folders import BINARY_FILE_DDL, as_file_rows, find_skipped_files
from billwright.sources.inputs import FILE_PATTERNS, LAYOUTS, Inputs
from billwright.storage.files import (
    fingerprint,
    is_folder,
    is_skipped_by_spark,
    list_files,
)
from billwright.storage.scratch import resolve_output_folder
from billwright.storage.versions import VersionedFolder

# Target number of micro-batches for the initial backlog, and the file limit per micro-batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Number of recent input files sampled to predict a stream's hot keys.
_RECENT_FILE_COUNT = 64

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


class StreamManager:
    """Manage a job's streaming queries, storing their tables and checkpoints under ``folder``."""

    def __init__(self, inputs: Inputs, output: str | None, every: str | None = None):
        self.folder = resolve_output_folder(inputs.spark, output)
        self._inputs = inputs
        self._spark = inputs.spark
        self._every = every

    def open(self, name: str) -> DataFrame:
        """Open an input as a stream with its declared schema.

        A streaming DataFrame is used as is. A folder becomes a file source even if it is empty,
        reading workbooks for workbook inputs and Parquet otherwise. A single Parquet file or a
        batch DataFrame is treated as a static table and replayed from the beginning.
        """
        location = self._inputs.location(name)
        if isinstance(location, DataFrame):
            return (
                self._inputs[name] if location.isStreaming else self._replay(name, None)
            )
        if location.endswith((".csv", ".xlsx")):
            raise InputError(
                f"To stream {name}, give a folder or a Parquet table, not {location}"
            )
        if self._inputs.is_folder_of_files(name):
            reader = self._reader(location, BINARY_FILE_DDL).format("binaryFile")
            return as_file_rows(
                reader.load(location, pathGlobFilter=FILE_PATTERNS[name])
            )
        if not is_folder(self._spark, location):
            return self._replay(name, fingerprint(self._spark, location))
        if self._files(location):
            self._inputs.open(name)
        return self._watch(name, location)

    def overlooked(self, name: str) -> DataFrame | None:
        """Return the files in an input folder that Spark's file source skips, if any."""
        if not self._inputs.is_folder_of_files(name):
            return None
        return find_skipped_files(
            self._spark, self._inputs.location(name), FILE_PATTERNS[name]
        )

    def recent(self, name: str) -> DataFrame | None:
        """Return an input's most recent rows, if any, as a proxy for upcoming data."""
        location = self._inputs.location(name)
        if isinstance(location, DataFrame):
            return None if location.isStreaming else self._inputs[name]
        mtimes = sorted(file.mtime_ns // 10**9 for file in self._files(location))[
            -_RECENT_FILE_COUNT:
        ]
        if not mtimes:
            return None
        is_recent = (
            f"_metadata.file_modification_time >= timestamp_seconds({mtimes[0]})"
        )
        return self._inputs[name].filter(is_recent)

    def append(self, df: DataFrame, table: str) -> DataStreamWriter:
        """Build a writer that appends each micro-batch to a Parquet table exactly once."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self.folder}/{table}"
        )
        return self._checkpointed(writer, table)

    def read_appended(self, table: str, layout: Layout) -> DataFrame:
        """Read the micro-batches that :meth:`append` has committed to a table."""
        return self._spark.read.schema(layout.ddl).parquet(f"{self.folder}/{table}")

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame], None],
        mode: str = "update",
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` writer. ``handler`` may get a batch again after a restart."""
        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch_df, _: handler(batch_df)
        )
        return self._checkpointed(writer, name)

    def at_every_trigger(self, callback: Callable[[], None]) -> list[DataStreamWriter]:
        """Build a writer that runs ``callback`` on each trigger, only if an interval is set."""
        if not self._every:
            return []
        ticks = self._spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
        return [
            self.for_each_batch(ticks, "ticks", lambda _: callback(), mode="append")
        ]

    def run(self, *writers: DataStreamWriter) -> None:
        """Run the queries concurrently until all terminate. If one fails, stop the others."""
        trigger = (
            {"processingTime": self._every} if self._every else {"availableNow": True}
        )
        queries = []
        try:
            with self._state_sized_to_cores():
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

    @contextmanager
    def _state_sized_to_cores(self) -> Iterator[None]:
        """Give new queries one state partition per core, unless shuffle partitions are configured.

        Unlike batch jobs, streams cannot coalesce partitions adaptively, and each partition adds
        overhead to every micro-batch.
        """
        conf = self._spark.conf
        if conf.get(_SHUFFLE_PARTITIONS_KEY, None) is not None:
            yield
            return
        conf.set(_SHUFFLE_PARTITIONS_KEY, self._spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            conf.unset(_SHUFFLE_PARTITIONS_KEY)

    def _checkpointed(self, writer: DataStreamWriter, name: str) -> DataStreamWriter:
        return writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")

    def _replay(self, name: str, source_fingerprint: str | None) -> DataFrame:
        """Stream a static table by staging it once as enough files for several micro-batches."""
        staging = VersionedFolder(self._spark, f"{self.folder}/replay/{name}")
        if staging.current() is None:
            num_files = BACKLOG_BATCHES * self._spark.sparkContext.defaultParallelism
            df = self._inputs[name]
            writer = df.write.option("maxRecordsPerFile", ceil(df.count() / num_files))
            with staging.publish(origin=source_fingerprint) as version:
                writer.parquet(f"{version.path}/rows")
        if staging.current().record["origin"] != source_fingerprint:
            raise InputError(
                f"{name} changed since it was replayed; deliver new rows to a folder"
            )
        return self._watch(name, f"{staging.current().path}/rows")

    def _watch(self, name: str, folder: str) -> DataFrame:
        return self._reader(folder, LAYOUTS[name].ddl).parquet(folder)

    def _reader(self, folder: str, ddl: str) -> DataStreamReader:
        batch_size = max(1, ceil(len(self._files(folder)) / BACKLOG_BATCHES))
        max_files = (
            MAX_FILES_PER_BATCH if self._every else min(batch_size, MAX_FILES_PER_BATCH)
        )
        reader = self._spark.readStream.schema(ddl).option(
            "maxFilesPerTrigger", max_files
        )
        # By default, Spark skips late-arriving files whose modification time is over a week old.
        return reader.option("maxFileAge", "36500d")

    def _files(self, folder: str) -> list[FileInfo]:
        files = list_files(self._spark, folder, recursive=True)
        return [file for file in files if not is_skipped_by_spark(file)]
