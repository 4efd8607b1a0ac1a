"""Read and write token ids as Arrow stream files of fixed-length training sequences.

    <folder>/shards/*.arrows   Arrow IPC streams, one row per sequence
    <folder>/manifest/         Parquet, one row per shard, written last

Each row has ``input_ids`` and ``attention_mask`` as fixed-size lists, plus ``documents`` with the id, offset and
length of each document that starts in it. Documents are packed contiguously, and only a shard's last sequence is
padded. Batches are uncompressed with a fixed row count, allowing zero-copy random access to a memory-mapped file.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerloom.files import Location
from tickerloom.llm.arrays import (
    from_binary,
    offsets_of,
    row_slices,
    slice_batches,
    to_binary,
)
from tickerloom.llm.fragments import TOKEN_DTYPE
from tickerloom.llm.frames import shuffle_partitions
from tickerloom.llm.tokens import (
    make_document_encoder,
    encode_batches,
    read_tokenizer,
    select_texts,
)
from tickerloom.runtime import checkpoint
from tickerloom.task_files import create_file, memory_map_file, resolve

_TOKENS_PER_BATCH = 1 << 20
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
)
_SHARDS_SCHEMA = "task INT, part INT, file STRING, n_documents BIGINT, n_tokens BIGINT, n_sequences BIGINT"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 2048,
    shard_tokens: int = 1 << 27,
) -> DataFrame:
    """Tokenize documents, append ``eos_token_id`` to each, and write them in ascending ``doc_id`` order.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens``, ``n_sequences``, ``first_token`` and
    ``first_sequence``. Token ids are stored as uint16 if they fit, otherwise uint32. A shard is closed at a document
    boundary once it reaches ``shard_tokens`` tokens. Failed tasks leave only orphan files that the manifest does not
    reference. Raises ``FileExistsError`` if the folder already has a manifest.

    Null or empty text is written as a single EOS token, and long texts span as many sequences as needed. Rows with
    the same id are all written, ordered by text hash; null ids sort last. Extra columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if (target / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    definition = read_tokenizer(spark, tokenizer_path)
    encode = make_document_encoder(spark, definition, eos_token_id)
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    dtype = np.dtype(
        "<u2" if max(eos_token_id, *vocabulary.values()) < 1 << 16 else "<u4"
    )
    base_uri = target.address()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded = encode_batches(encode, batches)
        slices = slice_batches(
            encoded,
            "token_ids",
            TOKEN_DTYPE.itemsize * min(shard_tokens, _TOKENS_PER_BATCH),
        )
        for part, batch in enumerate(slices):
            shard_path = f"shards/{partition_id:06}-{part:04}-{uuid.uuid4().hex}.arrows"
            with create_file(f"{base_uri}/{shard_path}") as sink:
                writer = _ShardWriter(sink, dtype, sequence_length)
                while batch is not None:
                    writer.append(batch)
                    batch = (
                        next(slices, None) if writer.n_tokens < shard_tokens else None
                    )
                writer.close()
            counts = {
                "n_documents": writer.n_documents,
                "n_tokens": writer.n_tokens,
                "n_sequences": writer.n_sequences,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "task": np.int32(partition_id),
                        "part": np.int32(part),
                        "file": shard_path,
                        **counts,
                    }
                ]
            )

    # Sort before tokenizing: texts are smaller than their token ids, and the sort reads its input twice.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = checkpoint(sorted_docs.mapInArrow(write_shards, _SHARDS_SCHEMA))

    # An unpartitioned window is safe here because there is only one small row per file.
    for unit in ("token", "sequence"):
        size = F.col(f"n_{unit}s")
        shards = shards.withColumn(
            f"first_{unit}", F.sum(size).over(Window.orderBy("task", "part")) - size
        )
    shards.drop("task", "part").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start`` (global token offset) and ``token_ids``."""
    base_uri = Location(spark, folder).address()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            shard_batches = _memory_map_shard(f"{base_uri}/{shard['file']}")
            ids = pa.chunked_array(
                [batch["input_ids"].flatten() for batch in shard_batches]
            )
            documents = pa.concat_arrays(
                [batch["documents"].flatten() for batch in shard_batches]
            )
            offsets = offsets_of(documents.field("n_tokens").to_numpy())
            for row_slice in row_slices(offsets, _TOKENS_PER_BATCH):
                slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
                values = (
                    ids[slice_offsets[0] : slice_offsets[-1]]
                    .to_numpy()
                    .astype(TOKEN_DTYPE)
                )
                yield pa.record_batch(
                    {
                        "doc_id": documents.field("doc_id")[row_slice],
                        "start": shard["first_token"] + slice_offsets[:-1],
                        "token_ids": to_binary(
                            values, slice_offsets - slice_offsets[0]
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "first_token")
    repartitioned = manifest.repartition(
        max(1, min(manifest.count(), shuffle_partitions(manifest)))
    )
    return repartitioned.mapInArrow(
        read_shards, "doc_id BIGINT, start BIGINT, token_ids BINARY"
    )


class TokenSequences:
    """Random access to the sequences in a folder, without Spark: ``ids, mask = TokenSequences(folder)[n]``.

    Both are Arrow arrays backed by the memory-mapped file; ``ids.to_numpy()`` is also zero-copy.
    """

    def __init__(self, folder: str, max_open_shards: int = 16):
        filesystem, path = resolve(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=filesystem).sort_by("first_sequence")
        self._files = [f"{folder}/{file}" for file in manifest["file"].to_pylist()]
        self._firsts = offsets_of(manifest["n_sequences"].to_numpy()).tolist()
        self._open = lru_cache(max_open_shards)(_memory_map_shard)

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        index = range(len(self))[index]
        shard_index = bisect_right(self._firsts, index) - 1
        batches = self._open(self._files[shard_index])
        batch_index, row = divmod(
            index - self._firsts[shard_index], batches[0].num_rows
        )
        return (
            batches[batch_index]["input_ids"][row].values,
            batches[batch_index]["attention_mask"][row].values,
        )


def _memory_map_shard(path: str) -> list[pa.RecordBatch]:
    return list(pa.ipc.open_stream(memory_map_file(path)))


class _ShardWriter:
    """Packs a stream of documents into batches of sequences, buffering only the tokens of an incomplete batch."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(dtype), length),
                "attention_mask": pa.list_(pa.bool_(), length),
                "documents": pa.list_(_DOCUMENT_TYPE),
            }
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)
        self._length = length
        self._batch_tokens = max(1, _TOKENS_PER_BATCH // length) * length
        self._ids = np.empty(0, dtype)
        self._documents = pa.table(
            {name: pa.array([], pa.int64()) for name in ("doc_id", "start", "n_tokens")}
        )
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def append(self, batch: pa.RecordBatch) -> None:
        ids, offsets = from_binary(batch["token_ids"], TOKEN_DTYPE)
        starts = self.n_tokens + offsets[:-1]
        new_docs = pa.table(
            {"doc_id": batch["doc_id"], "start": starts, "n_tokens": np.diff(offsets)}
        )
        self._documents = pa.concat_tables([self._documents, new_docs])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        self.n_documents += batch.num_rows
        self.n_tokens += len(ids)
        while len(self._ids) >= self._batch_tokens:
            self._write_batch(self._batch_tokens)

    def close(self) -> None:
        if len(self._ids):
            self._write_batch(len(self._ids))
        self._stream.close()

    def _write_batch(self, n_tokens: int) -> None:
        ids = np.pad(self._ids[:n_tokens], (0, -n_tokens % self._length))
        starts = self._documents["start"].to_numpy() - self.n_sequences * self._length
        list_offsets = np.searchsorted(
            starts, np.arange(0, len(ids) + 1, self._length)
        ).astype(np.int32)
        batch_docs = self._documents[: list_offsets[-1]]
        token_offsets = (starts[: list_offsets[-1]] % self._length).astype(np.int32)
        fields = [
            batch_docs["doc_id"].combine_chunks(),
            token_offsets,
            batch_docs["n_tokens"].combine_chunks(),
        ]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < n_tokens, self._length
            ),
            pa.ListArray.from_arrays(
                list_offsets,
                pa.StructArray.from_arrays(fields, fields=list(_DOCUMENT_TYPE)),
            ),
        ]
        self._stream.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids, self._documents = (
            self._ids[n_tokens:],
            self._documents[list_offsets[-1] :],
        )
        self.n_sequences += len(list_offsets) - 1
