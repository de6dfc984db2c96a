"""Streaming sink that commits each micro-batch to a store's tables atomically and exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staffhouse.session import apply_default_settings
from staffhouse.sources.scratch import temporary_tables
from staffhouse.sources.store import Draft, Store

# Late events must never be dropped, so there is no watermark and state outgrows the heap. RocksDB keeps it on disk.
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def write_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start the query with an available-now trigger, or a processing-time trigger such as `every="1 minute"`.

    The batch ID is committed with the data, which makes writes idempotent. If the job fails after that commit but
    before Spark checkpoints the batch, Spark replays it, and the replay runs only to rebuild the streaming state.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        last_batch_id = draft.notes.get(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"The checkpoint of stream {name} is behind the tables of {store.root}."
            )
        if batch_id == last_batch_id:
            batch.write.format("noop").mode("append").save()
            return
        with temporary_tables(store.spark):
            write_batch(draft, batch)
        draft.notes[last_batch_key] = batch_id
        draft.publish()

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return writer.foreachBatch(commit_batch).start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable RocksDB unless another state store is configured. A query copies the settings at startup."""
    uses_rocksdb = spark.conf.get(_STATE_PROVIDER_KEY, None) in (
        None,
        _ROCKSDB_SETTINGS[_STATE_PROVIDER_KEY],
    )
    applied_keys = (
        apply_default_settings(spark, _ROCKSDB_SETTINGS) if uses_rocksdb else []
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
