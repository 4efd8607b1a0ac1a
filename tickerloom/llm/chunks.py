"""Store texts in compressed chunks of a few megabytes, for operators that reread them between shuffles.

A materialized chunk is stable across task retries. A position in it can therefore identify a word regardless of row
ids, and duplicates within a chunk can be merged before a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import SLICE_BYTES, slice_batches


def pack_chunks(texts: DataFrame, chunk_bytes: int = SLICE_BYTES) -> DataFrame:
    """Pack whole rows as (``text_bytes``, ``rows``, ``chunk``). Requires non-null ``text``; materialize before use."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in slice_batches(batches, "text", chunk_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch(
                {
                    "text_bytes": [batch["text"].nbytes],
                    "rows": [sink.getvalue().to_pybytes()],
                }
            )

    return texts.mapInArrow(serialize, "text_bytes BIGINT, rows BINARY").withColumn(
        "chunk", F.monotonically_increasing_id()
    )


def unpack_chunk(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def assign_chunk_ids(chunks: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the materialized chunks with compact ids, an exclusive upper bound on the ids, and total text bytes."""
    partition_id = F.shiftright("chunk", 33)
    row_index = F.col("chunk").bitwiseAND((1 << 33) - 1)
    stats = chunks.agg(
        F.max(partition_id) + 1, F.max(row_index) + 1, F.sum("text_bytes")
    ).first()
    n_partitions, stride, text_bytes = (value or 1 for value in stats)
    return (
        chunks.select((partition_id * stride + row_index).alias("chunk"), "rows"),
        n_partitions * stride,
        text_bytes,
    )
