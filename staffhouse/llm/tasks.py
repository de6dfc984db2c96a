"""Helpers for running vectorized code in Spark tasks, on batches bounded by byte size rather than row count."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from staffhouse.llm.arrays import lengths_to_offsets, run_offsets
from staffhouse.session import apply_default_settings
from staffhouse.sources.filesystem import Location
from staffhouse.sources.scratch import new_application_folder

BATCH_BYTES = 8 << 20
_PACKAGE_DIR = Path(__file__).parents[1]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size, unless the session already configures it.

    Batches are kept small because each is copied several times in transit, off-heap in both the JVM and Python.
    """
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES * 3 // 4)}
    )
    _ship_library(spark)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Zip and distribute this package so executors can import it when only the driver has the source."""
    if not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_application_folder(spark, 'library')}.zip"
    Location(spark, path).create_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text column into evenly sized slices, each exceeding `max_bytes` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    n_slices = offsets[-1] // max_bytes + 1
    bounds = run_offsets(offsets[:-1] * n_slices // max(offsets[-1], 1)).tolist()
    return map(slice, bounds, bounds[1:])


def map_text_batches(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over Arrow batches bounded by the byte size of their `text` column."""
    prepare_workers(docs.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                yield from func(batch[row_slice])
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(process_partition, schema)


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame with far fewer partitions than cores; otherwise return it unchanged."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    has_few_files = 0 < 2 * len(docs.inputFiles()) <= cores
    return (
        docs.repartition(cores)
        if has_few_files and 2 * docs.rdd.getNumPartitions() <= cores
        else docs
    )


def build_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete a step's shuffle files once its table is written instead of waiting for GC."""
    applied_keys = apply_default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
