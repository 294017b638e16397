"""Scratch space for intermediate results, on shared storage so that they survive executor loss.

This module creates its own uniquely named folders and never deletes any others.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelreport.sources.files import ManagedFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).resolve().as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the application or ``temporary_scratch`` block ends."""
    return f"{_temporary_folder.get() or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that streams don't accumulate them."""
    folder = ManagedFolder(spark, _get_application_folder(spark), "batch-")
    token = _temporary_folder.set(folder.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing to Parquet and reading it back.

    Unlike a cache, the result survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives the optimizer accurate size statistics for broadcast decisions.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        folder = ManagedFolder(spark, shared_folder, "reelreport-")
        folder.remove_at_exit()
        _application_folders[shared_folder] = folder.path
    return _application_folders[shared_folder]
