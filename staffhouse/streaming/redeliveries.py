"""Deduplication of streaming events, regardless of how often or how late they are redelivered."""

import numpy as np
from pyspark.sql import DataFrame


def drop_nearby_duplicates(events: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a non-null `key` within each Arrow batch, without state or a shuffle.

    Unlike aggregations, streaming deduplication and joins have no map-side combine, so a producer that keeps
    resending one event would skew the shuffle by sending every copy to a single task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return events.mapInArrow(deduplicate_batches, events.schema.toNullable())


def deduplicate_stream(events: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key` over the lifetime of the stream. Events with the same key must be identical."""
    return drop_nearby_duplicates(events, key).dropDuplicates([key])
