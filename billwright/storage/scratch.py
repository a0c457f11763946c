"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from billwright.errors import BillingError
from billwright.sinks.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder that is
    removed when the process ends.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(configured_dir or _create_temp_folder(sc.master))
        return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise BillingError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="billwright-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the scratch folder so it can be reused without recomputation."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so downstream plans get accurate size statistics.

    A regular :func:`checkpoint` retains the optimizer's size estimate, which iterative self-joins
    square on every iteration.
    """
    return write_parquet(
        rows, f"{get_scratch_folder(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output: str | os.PathLike | None) -> str:
    """Return ``output`` if provided, otherwise a unique path under the scratch folder."""
    return (
        os.fspath(output)
        if output
        else f"{get_scratch_folder(spark)}/output-{uuid.uuid4().hex}"
    )
