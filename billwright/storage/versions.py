"""Versioned output folders with atomic commits, so readers never see partial writes."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import InputError
from billwright.sinks.parquet import write_parquet
from billwright.storage.files import list_folder, resolve_filesystem
from billwright.storage.scratch import resolve_output_folder

COMMIT_FILE = "_published.json"


@dataclass(frozen=True)
class Version:
    """A numbered version of an output and its commit metadata."""

    number: int
    path: str
    record: dict[str, Any]

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` to ``<name>.parquet`` in this version and return the data read back."""
        return write_parquet(df, f"{self.path}/{name}.parquet", partition_by)


class VersionedFolder:
    """A folder that is overwritten atomically by publishing a new version.

    Each write goes to a new subfolder (``v000001``, ``v000002``, ...) and finishes by adding a
    commit file. Readers use the highest committed version, so a failed write has no visible effect
    and files from different writes never mix. Old versions are never deleted. Concurrent writers
    are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._system, self._inner = resolve_filesystem(spark, self.root)

    def path(self, version_number: int) -> str:
        """Return the path of the given version."""
        return f"{self.root}/{_version_folder_name(version_number)}"

    def current(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        for number in reversed(self._numbers()):
            commit_path = f"{self._inner}/{_version_folder_name(number)}/{COMMIT_FILE}"
            if self._system.get_file_info(commit_path).is_file:
                with self._system.open_input_stream(commit_path) as stream:
                    return Version(number, self.path(number), json.loads(stream.read()))
        return None

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block succeeds."""
        version_number = max(self._numbers(), default=0) + 1
        fs_path = f"{self._inner}/{_version_folder_name(version_number)}"
        self._system.create_dir(fs_path)
        version = Version(version_number, self.path(version_number), metadata)
        yield version
        with self._system.open_output_stream(f"{fs_path}/{COMMIT_FILE}.part") as stream:
            stream.write(json.dumps(version.record, indent=2).encode())
        self._system.move(f"{fs_path}/{COMMIT_FILE}.part", f"{fs_path}/{COMMIT_FILE}")

    def _numbers(self) -> list[int]:
        names = (entry.base_name for entry in list_folder(self._system, self._inner))
        return sorted(
            int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name)
        )


def _version_folder_name(version_number: int) -> str:
    return f"v{version_number:06d}"


def publish_version(
    spark: SparkSession, output: str | None, **metadata: Any
) -> AbstractContextManager[Version]:
    """Return a context manager that yields a new job output version and commits it on success."""
    return VersionedFolder(spark, resolve_output_folder(spark, output)).publish(
        **metadata
    )


def latest(spark: SparkSession, output: str) -> Version:
    """Return the latest version published to ``output``."""
    current = VersionedFolder(spark, output).current()
    if current is None:
        raise InputError(f"Nothing has been published to {output}")
    return current
