"""Batched shuffle for small integer records, of which a corpus yields about one per word.

Storing each record as a Spark row would cost several times its size. Instead, all records that one batch sends to one
bucket are serialized into a single compressed *packet*. With more buckets than `fan_out`, the shuffle runs in multiple
stages, as in a radix sort, so that packets stay large regardless of corpus size.

A packet's contents depend on which rows were batched together. Rows and packets are therefore sorted first, so that a
task retried after an executor loss produces identical packets.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.llm.arrays import run_offsets, mix64
from staffhouse.llm.tasks import map_text_batches
from staffhouse.operators.rows import union_all

PACKET_SCHEMA = "bucket int, packet binary"
TEXT_BYTES_PER_BUCKET = 16 << 20
_MIN_BYTES_PER_BUCKET = 128 << 10

Columns = Sequence[np.ndarray]


def pack(columns: Columns) -> bytes:
    """Serialize non-empty, equal-length columns by byte plane. The first is delta-encoded and packs best sorted."""
    first, *others = (np.asarray(column, np.int64) for column in columns)
    header = [len(columns), len(first), first[0]]
    planes = []
    for column in (np.diff(first, prepend=first[0]), *others):
        residuals = (column - column.min()).view(np.uint64)
        width = (int(residuals.max()).bit_length() + 7) // 8
        header += [column.min(), width]
        planes += [residuals.view(np.uint8)[byte::8].copy() for byte in range(width)]
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    parts = [np.array(header, np.int64), *planes]
    blocks = [
        compressor.compress(part) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packet: bytes) -> np.ndarray:
    """Deserialize a packet into a matrix with one row per packed column."""
    payload = zstandard.ZstdDecompressor().decompressobj().decompress(packet)
    n_columns, length, first_value = np.frombuffer(payload, np.int64, 3)
    layout = np.frombuffer(payload, np.int64, 2 * n_columns, offset=24).reshape(-1, 2)
    planes = iter(
        np.frombuffer(payload, np.uint8, offset=24 + layout.nbytes).reshape(-1, length)
    )
    columns = np.zeros((n_columns, length), np.int64)
    for column, (min_value, width) in zip(columns, layout):
        for byte in range(width):
            column.view(np.uint8)[byte::8] = next(planes)
        column += min_value
    columns[0] = np.cumsum(columns[0]) + first_value
    return columns


def unpack_all(packets: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([unpack(packet) for packet in packets], axis=1)


def build_packet_batch(
    buckets: Sequence[int], packets: Sequence[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array(buckets, pa.int32()),
            "packet": pa.array(packets, pa.binary()),
        }
    )


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records into `buckets` by their first column. Callers must reduce key skew beforehand."""

    buckets: int
    fan_out: int = 1024

    @classmethod
    def sized_for(cls, docs: DataFrame) -> "Exchange":
        """Size the exchange so each bucket fits in a task, with at least one per shuffle partition unless tiny."""
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            max(
                min(partitions, text_bytes // _MIN_BYTES_PER_BUCKET),
                text_bytes // TEXT_BYTES_PER_BUCKET + 1,
            )
        )

    @property
    def first_stride(self) -> int:
        """The number of adjacent buckets that share a packet in the first shuffle stage."""
        stride = 1
        while stride * self.fan_out < self.buckets:
            stride *= self.fan_out
        return stride

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys) % self.buckets

    def send(
        self, docs: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[Columns]]
    ) -> DataFrame:
        """Apply `map_fn` to each batch of rows with a `text` column and pack its records into `PACKET_SCHEMA` rows."""
        sorted_docs = docs.sortWithinPartitions(docs.columns)
        return map_text_batches(
            sorted_docs, lambda batch: map(self.scatter, map_fn(batch)), PACKET_SCHEMA
        )

    def scatter(self, columns: Columns, stride: int | None = None) -> pa.RecordBatch:
        """Partition records into `PACKET_SCHEMA` rows, preserving their order within each packet."""
        targets = (self.bucket_of(columns[0]) // (stride or self.first_stride)).astype(
            np.min_scalar_type(self.buckets)
        )
        order = np.argsort(targets, kind="stable")
        runs = run_offsets(targets[order])
        packets = [
            pack([column[order[start:end]] for column in columns])
            for start, end in pairwise(runs)
        ]
        return build_packet_batch(targets[order[runs[:-1]]], packets)

    def gather(
        self,
        inputs: Sequence[DataFrame],
        reduce_fn: Callable[..., pa.RecordBatch],
        schema: str,
        repartition_fn: Callable[[list[bytes], int], pa.RecordBatch] | None = None,
    ) -> DataFrame:
        """Call `reduce_fn` once per bucket, with one list of packets for each input.

        Packets that are not in the `scatter` format need a `repartition_fn` to regroup them for a smaller stride.
        """
        repartition_fn = repartition_fn or (
            lambda packets, stride: self.scatter(unpack_all(packets), stride)
        )
        sides = range(len(inputs))
        tagged_inputs = [
            self._relayed(inputs[side], repartition_fn).withColumn("side", F.lit(side))
            for side in sides
        ]

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            packets = [
                sorted(bucket.filter(pc.field("side") == side)["packet"].to_pylist())
                for side in sides
            ]
            return pa.Table.from_batches([reduce_fn(*packets)])

        return (
            union_all(tagged_inputs)
            .repartitionById(self.buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, schema)
        )

    def _relayed(
        self, packets: DataFrame, repartition_fn: Callable, stride: int | None = None
    ) -> DataFrame:
        """Run all shuffle stages but the last, salting each range of `stride` buckets into `stride` groups."""
        stride = stride or self.first_stride
        if stride == 1:
            return packets.select("bucket", "packet")
        next_stride = stride // self.fan_out

        def repartition_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [repartition_fn(sorted(group["packet"].to_pylist()), next_stride)]
            )

        salted = packets.select(
            "bucket",
            "packet",
            F.pmod(F.xxhash64("packet"), F.lit(stride)).alias("lane"),
        )
        return self._relayed(
            salted.groupBy("bucket", "lane").applyInArrow(
                repartition_group, PACKET_SCHEMA
            ),
            repartition_fn,
            next_stride,
        )
