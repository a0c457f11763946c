"""Filesystem access for listings, records and workbooks, which have no Spark reader or writer."""

from __future__ import annotations

import hashlib
import os
import re

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_SCHEME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.-]+:/")


def resolve_filesystem(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``path`` as Spark would, returning the filesystem and the path within it."""
    if not _URI_SCHEME_PATTERN.match(path):
        default_fs = spark.sql("SET fs.defaultFS").first().value
        is_local = default_fs.startswith("file:")
        path = (
            f"file:{os.path.abspath(path)}"
            if is_local
            else default_fs.rstrip("/") + path
        )
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def list_folder(
    filesystem: fs.FileSystem, folder: str, recursive: bool = False
) -> list[fs.FileInfo]:
    """Return a folder's entries sorted by path, or an empty list if it does not exist."""
    selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    return sorted(filesystem.get_file_info(selector), key=lambda entry: entry.path)


def list_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> list[fs.FileInfo]:
    """List the files at ``path``, which may be a single file or a folder."""
    filesystem, fs_path = resolve_filesystem(spark, path)
    entry = filesystem.get_file_info(fs_path)
    entries = [entry] if entry.is_file else list_folder(filesystem, fs_path, recursive)
    return [entry for entry in entries if entry.is_file]


def is_skipped_by_spark(file: fs.FileInfo) -> bool:
    """Return whether Spark's readers silently skip the file."""
    return file.size == 0 or file.base_name[0] in "_."


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    filesystem, fs_path = resolve_filesystem(spark, path)
    return filesystem.get_file_info(fs_path).type == fs.FileType.Directory


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when a file under ``path`` is added, removed or rewritten."""
    digest = hashlib.sha256()
    for entry in list_files(spark, path, recursive=True):
        digest.update(f"{entry.path}\0{entry.size}\0{entry.mtime_ns}\0".encode())
    return digest.hexdigest()
