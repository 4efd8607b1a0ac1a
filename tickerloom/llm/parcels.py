"""Shuffle records of a few bytes, such as one hash per word of a corpus, by batching many into each row.

One row per record would take several times the size of the data, so each task writes one compressed row per
destination instead. When there are so many destinations that these rows would be nearly empty, records are routed
to groups of destinations, and an additional shuffle splits each group.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import run_length_encode
from tickerloom.llm.frames import shuffle_partitions

PAYLOAD_SCHEMA = "address BIGINT, count BIGINT, parcel BINARY"

FAN_OUT = 4096

# Approximate number of records a task processes at a time, regardless of how many a destination receives.
SHUFFLE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class Route:
    """Batched shuffle for NumPy records of one dtype, keyed by a ``to`` field less than ``destinations``."""

    record: np.dtype
    destinations: int
    fan_out: int = FAN_OUT
    load: int = SHUFFLE_BATCH_SIZE

    def records(self, **fields) -> np.ndarray:
        records = np.empty(len(fields["to"]), self.record)
        for name in self.record.names:
            records[name] = fields[name]
        return records

    def pack(
        self, records: np.ndarray, group_size: int | None = None
    ) -> pa.RecordBatch:
        """Serialize records to ``PAYLOAD_SCHEMA`` rows, using a columnar layout so constant fields compress away."""
        addresses = records["to"] // (group_size or self._groups()[0])
        order = np.argsort(addresses, kind="stable")
        addresses, boundaries = run_length_encode(addresses[order])
        fields = [records[name][order] for name in self.record.names]
        codec = pa.Codec("zstd", 1)
        payloads = [
            codec.compress(
                b"".join(field[start:stop].data for field in fields), asbytes=True
            )
            for start, stop in zip(boundaries, boundaries[1:])
        ]
        columns = [
            addresses.astype(np.int64),
            np.diff(boundaries),
            pa.array(payloads, pa.binary()),
        ]
        return pa.record_batch(columns, ["address", "count", "parcel"])

    def unpack(self, rows: list[dict]) -> np.ndarray:
        records = np.empty(sum(row["count"] for row in rows), self.record)
        position = 0
        codec = pa.Codec("zstd")
        for row in rows:
            count = row["count"]
            content = codec.decompress(row["parcel"], count * self.record.itemsize)
            for name, (dtype, offset) in self.record.fields.items():
                records[name][position : position + count] = np.frombuffer(
                    content, dtype, count, count * offset
                )
            position += count
        return records

    def forward(self, payloads_df: DataFrame) -> DataFrame:
        """Shuffle and split grouped payloads until each is addressed to a single destination."""
        group_sizes = self._groups()
        for group_size, next_group_size in zip(group_sizes, group_sizes[1:]):
            # Salt the key to spread each group over as many tasks as it has destinations.
            salted_df = payloads_df.repartition(
                "address", F.spark_partition_id() % group_size
            ).sortWithinPartitions("address")
            payloads_df = salted_df.mapInArrow(
                partial(self._repack, next_group_size), PAYLOAD_SCHEMA
            )
        return payloads_df

    def deliver(
        self,
        payloads_df: DataFrame,
        handler: Callable[[Iterator[np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle payloads and call ``handler`` once per destination with its records in bounded-size batches."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for address_batches in self._by_address(batches):
                yield from handler(address_batches)

        # Assign destinations round-robin. Hash partitioning so few large keys would cause task skew.
        num_partitions = min(shuffle_partitions(payloads_df), self.destinations)
        partitioned_df = self.forward(payloads_df).repartitionById(
            num_partitions, F.expr(f"int(address % {num_partitions})")
        )
        return partitioned_df.sortWithinPartitions("address").mapInArrow(
            process_partition, schema
        )

    def _groups(self) -> list[int]:
        """Return the number of destinations per address at each shuffle stage."""
        group_sizes = [1]
        while group_sizes[0] * self.fan_out < self.destinations:
            group_sizes.insert(0, group_sizes[0] * self.fan_out)
        return group_sizes

    def _repack(
        self, group_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            self.pack(records, group_size)
            for address_batches in self._by_address(batches)
            for records in address_batches
        )

    def _by_address(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Iterator[np.ndarray]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(max_chunksize=64)
        )
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        return (
            self._loads(address_rows)
            for _, address_rows in groupby(rows, key=lambda row: row["address"])
        )

    def _loads(self, rows: Iterator[dict]) -> Iterator[np.ndarray]:
        pending, count = [], 0
        for row in rows:
            if count >= self.load:
                yield self.unpack(pending)
                pending, count = [], 0
            pending.append(row)
            count += row["count"]
        yield self.unpack(pending)
