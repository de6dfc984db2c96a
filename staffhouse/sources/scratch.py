"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`, where they outlive any executor."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from staffhouse.sources.filesystem import Location, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.match(r"local(\[|-cluster\[|$)", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
    )


def _run_folder(spark: SparkSession) -> str:
    shared_root = _shared_folder(spark)
    if shared_root not in _run_folders:
        folder = ManagedFolder(spark, shared_root, "staffhouse")
        folder.keep_until_exit()
        _run_folders[shared_root] = folder.path
    return _run_folders[shared_root]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the application or enclosing `temporary_tables` block ends."""
    return f"{_block_folder.get() or _run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def in_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether a qualified path is in scratch space, which is deleted when the application ends."""
    return any(
        path.startswith(f"{Location(spark, folder).qualified()}/")
        for folder in _run_folders.values()
    )


def new_application_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is deleted when the application ends."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, folder: str | None = None
) -> DataFrame:
    """Write `rows` to Parquet and read them back. Pass `spark` to read them in a different session.

    This truncates the lineage and freezes non-deterministic columns. It also gives Spark accurate size statistics,
    so a join broadcasts the table only if it is small and otherwise uses a shuffle that can split skewed keys.
    To keep the result after a `temporary_tables` block ends, pass a `folder` allocated before entering the block.
    """
    spark = spark or rows.sparkSession
    folder = folder or new_scratch_folder(spark, "table")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    folder = ManagedFolder(spark, _run_folder(spark), "block")
    token = _block_folder.set(folder.path)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.remove()
