"""Tokenize documents with the tokenizers library and broadcast tokenizers to Spark workers."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickerloom.files import Location
from tickerloom.llm.arrays import from_binary, offsets_of, slice_batches, to_binary
from tickerloom.llm.fragments import (
    TOKEN_DTYPE,
    FragmentCache,
    PreTokenizer,
    is_plain_byte_level,
    token_bytes,
)
from tickerloom.llm.frames import sanitize_text

Coder = Callable[[pa.Array], pa.Array]

ENCODED_SCHEMA = "doc_id BIGINT, token_ids BINARY"

_WORDS_PER_CALL = 1000


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition. A path without a scheme refers to the driver's local filesystem."""
    return Location(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).read_text()


def make_cached_coder(
    spark: SparkSession, coder_factory: Callable[[str], Coder], definition: str
) -> Coder:
    """Return a coder that is lazily built once per worker from the broadcast tokenizer JSON."""
    # Workers reuse broadcast values across tasks, so storing the coder there also preserves its word cache.
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def apply_coder(values: pa.Array) -> pa.Array:
        worker_state = broadcast.value
        if "coder" not in worker_state:
            worker_state["coder"] = coder_factory(worker_state["definition"])
        return worker_state["coder"](values)

    return apply_coder


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def encode_batches(
    encode: Coder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode batches from ``select_texts`` into small ``ENCODED_SCHEMA`` batches. Runs inside a Spark task."""
    for batch in slice_batches(batches, "text"):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": encode(batch["text"])}
        )


def library_encoder(definition: str) -> Coder:
    """Build an encoder backed by the tokenizers library. Plain byte-level tokenizers encode each distinct word once."""
    tokenizer = Tokenizer.from_str(definition)
    spec = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_sequence(sequence: str | list[str]) -> np.ndarray:
        encoding = tokenizer.encode(
            sequence,
            is_pretokenized=isinstance(sequence, list),
            add_special_tokens=False,
        )
        return np.array(encoding.ids, TOKEN_DTYPE)

    if not is_plain_byte_level(spec):
        return lambda texts: pa.array(
            [encode_sequence(text.as_py()).tobytes() for text in texts], pa.binary()
        )

    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    token_sizes = np.array([len(token) for token in token_bytes(spec)])

    def encode_words(words: pa.BinaryArray) -> pa.BinaryArray:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(word_strings), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                encode_sequence(word_strings[start : start + _WORDS_PER_CALL])
                for start in batch_starts
            ]
        )
        return to_binary(
            ids, np.searchsorted(offsets_of(token_sizes[ids]), from_binary(words)[1])
        )

    pre_tokenizer = PreTokenizer(spec)
    cache = FragmentCache(encode_words)

    def encode(texts: pa.Array) -> pa.BinaryArray:
        data, offsets = from_binary(texts)
        return cache.encode(data, offsets, pre_tokenizer.cuts(data, offsets))

    return encode


def make_document_encoder(
    spark: SparkSession, definition: str, eos_token_id: int
) -> Coder:
    """Return a coder for Spark tasks that encodes each text with ``library_encoder`` and appends ``eos_token_id``."""
    encode = make_cached_coder(spark, library_encoder, definition)
    eos_bytes = np.array(eos_token_id, TOKEN_DTYPE).tobytes()
    return lambda texts: pc.binary_join_element_wise(encode(texts), eos_bytes, b"")


def get_narrowest_id_type(definition: str, *extra_ids: int) -> np.dtype:
    """Return uint16 if all vocabulary ids and ``extra_ids`` fit in it, otherwise uint32."""
    max_id = max(*extra_ids, *Tokenizer.from_str(definition).get_vocab().values())
    return np.dtype("<u2") if max_id < 1 << 16 else TOKEN_DTYPE


def cast_token_ids(
    token_ids: pa.Array, source_dtype: np.dtype, target_dtype: np.dtype
) -> pa.BinaryArray:
    """Cast binary-packed token ids to a different integer width."""
    ids, offsets = from_binary(token_ids, source_dtype)
    return to_binary(ids.astype(target_dtype, copy=False), offsets)


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    id_type: np.dtype = TOKEN_DTYPE,
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``token_ids`` with ``eos_token_id`` appended, preserving row order.

    Token ids match the tokenizers library with no added special tokens, truncation or padding. They are packed into a
    binary value of little-endian unsigned integers, 32-bit by default. Null or empty text yields only the EOS token.
    """
    encode = make_document_encoder(
        docs.sparkSession,
        read_tokenizer(docs.sparkSession, tokenizer_path),
        eos_token_id,
    )
    encode_partition = partial(
        encode_batches,
        lambda texts: cast_token_ids(encode(texts), TOKEN_DTYPE, id_type),
    )
    return select_texts(docs).mapInArrow(encode_partition, ENCODED_SCHEMA)
