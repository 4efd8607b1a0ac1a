"""Byte-level BPE encoding and decoding, using forced-boundary splitting to encode.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the position between them is a
guaranteed token boundary. Combined with the pre-tokenizer's boundaries, these split text into short fragments,
even in scripts without spaces. Fragments are encoded independently and their token ids are concatenated.
"""

import heapq
import json
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tickerloom.llm.arrays import from_binary, offsets_of, slice_batches, to_binary
from tickerloom.llm.fragments import (
    TOKEN_DTYPE,
    FragmentCache,
    PreTokenizer,
    added_tokens,
    is_plain_byte_level,
    token_bytes,
)
from tickerloom.llm.tokens import (
    ENCODED_SCHEMA,
    Coder,
    encode_batches,
    read_tokenizer,
    select_texts,
    make_cached_coder,
)

# Vectorized merging takes one pass per merge. Longer fragments use a heap, which is O(n log n).
_MAX_VECTORIZED_LENGTH = 48

# Merging is cheap here, so larger slices or a larger cache gain little. Small sizes keep worker memory low.
_SLICE_BYTES, _MEMO_BYTES = 1 << 20, 8 << 20


class Encoder:
    """Vectorized BPE encoder that converts a batch of texts to token ids."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        tokens = token_bytes(spec)
        added_vocab = added_tokens(spec)
        self._words, self._memo = PreTokenizer(spec), FragmentCache(
            self._encode_fragments, _MEMO_BYTES
        )
        self._added = pa.array(list(added_vocab), pa.binary())
        self._added_ids = to_binary(
            np.array(list(added_vocab.values()), TOKEN_DTYPE),
            np.arange(len(added_vocab) + 1),
        )
        self._byte_ids = np.array(
            [tokens.index(bytes([byte])) for byte in range(256)], np.int32
        )

        self._forced = np.ones(1 << 16, dtype=bool)
        self._forced[
            [a << 8 | b for token in tokens for a, b in zip(token, token[1:])]
        ] = False

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._rank = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._no_merge = len(merges)
        self._pairs = np.array([*sorted(self._rank), np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [self._rank.get(pair, self._no_merge) for pair in self._pairs.tolist()],
            np.int32,
        )

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        data, offsets = from_binary(texts)
        is_boundary = self._words.cuts(data, offsets)
        is_boundary[1:-1] |= self.forced_cuts(data)
        return self._memo.encode(data, offsets, is_boundary)

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that do not occur in any token."""
        return self._forced[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def _encode_fragments(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Encode fragments by writing each one's token ids at its byte offset, then dropping the unused slots."""
        data, offsets = from_binary(fragments)
        starts, sizes = offsets[:-1], np.diff(offsets)
        symbols = self._byte_ids[data]
        ids = np.full(len(data), -1, np.int32)
        for start, size in zip(
            starts[sizes > _MAX_VECTORIZED_LENGTH],
            sizes[sizes > _MAX_VECTORIZED_LENGTH],
        ):
            merged = self._merge_by_heap(symbols[start : start + size].tolist())
            ids[start : start + len(merged)] = merged
        for size in np.unique(sizes[sizes <= _MAX_VECTORIZED_LENGTH]):
            group_starts = starts[sizes == size]
            self._merge_in_step(
                symbols[group_starts[:, None] + np.arange(size)], group_starts, ids
            )
        encoded = to_binary(
            ids[ids >= 0].astype(TOKEN_DTYPE), offsets_of(ids >= 0)[offsets]
        )
        return pc.coalesce(
            self._added_ids.take(pc.index_in(fragments, value_set=self._added)), encoded
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        pair_idx = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[pair_idx] == pairs, self._pair_ranks[pair_idx], self._no_merge
        )

    def _merge_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge equal-length fragments (one per row), lowest-rank pair first, writing finished rows to ``ids``."""
        ranks = self._ranks(symbols[:, :-1], symbols[:, 1:])
        while True:
            width = symbols.shape[1]
            done = ranks.min(axis=1, initial=self._no_merge) == self._no_merge
            ids[starts[done, None] + np.arange(width)] = symbols[done]
            if done.all():
                return
            symbols = symbols[~done]
            ranks = ranks[~done]
            starts = starts[~done]
            rows = np.arange(len(starts))
            merge_pos = ranks.argmin(axis=1)
            symbols[rows, merge_pos] = self._merged[ranks[rows, merge_pos]]
            is_unshifted = np.arange(width - 1) <= merge_pos[:, None]
            symbols = np.where(is_unshifted, symbols[:, :-1], symbols[:, 1:])
            ranks = np.where(is_unshifted[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for pos in (merge_pos - 1, merge_pos):
                row_idx = rows[(pos >= 0) & (pos < width - 2)]
                ranks[row_idx, pos[row_idx]] = self._ranks(
                    symbols[row_idx, pos[row_idx]], symbols[row_idx, pos[row_idx] + 1]
                )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long fragment in rank order, leftmost first on ties. The sentinel -1 marks removed symbols and the end."""
        symbols.append(-1)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return (
                self._rank.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if symbols[pos] >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(symbols) - 1)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for pair_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(pair_pos)) is not None:
                        heapq.heappush(heap, (rank, pair_pos))
        return [symbol for symbol in symbols if symbol >= 0]


def decoder(definition: str) -> Coder:
    """Build a vectorized decoder that converts a batch of token id rows to texts."""
    tokens = pa.array([*token_bytes(json.loads(definition)), b""], pa.large_binary())

    def decode_rows(rows: pa.Array) -> pa.StringArray:
        ids, offsets = from_binary(rows, TOKEN_DTYPE)
        data, token_offsets = from_binary(tokens.take(np.minimum(ids, len(tokens) - 1)))
        texts = to_binary(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    return decode_rows


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id`` and ``token_ids`` (little-endian uint32 values packed as binary).

    Token ids match the tokenizers library without added special tokens, truncation or padding; a special token that
    appears in the text is encoded as its id. Null or empty text yields no tokens, and long text is encoded in full.
    ``doc_id`` is passed through, so null ids and duplicate rows are preserved. Other columns are ignored,
    and empty input returns no rows. No shuffle is required.
    """
    return select_texts(docs).mapInArrow(
        partial(_encode_batches, _get_worker_coder(docs, Encoder, tokenizer_path)),
        ENCODED_SCHEMA,
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the ``text`` column with the decoded ``token_ids``, including special tokens.

    Null ``token_ids`` decode to an empty string. Out-of-vocabulary ids are skipped, and invalid UTF-8, such as
    a truncated character, is replaced with U+FFFD. All rows and other columns are preserved.
    """
    df = encoded.drop("text")
    schema = StructType([*df.schema, StructField("text", StringType())])
    return df.mapInArrow(
        partial(_decode_batches, _get_worker_coder(df, decoder, tokenizer_path)), schema
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and then decode in the same worker, avoiding an extra transfer of token ids through the JVM."""
    to_ids, to_text = (
        _get_worker_coder(docs, factory, tokenizer_path)
        for factory in (Encoder, decoder)
    )

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(to_text, _encode_batches(to_ids, batches))

    return select_texts(docs).mapInArrow(round_trip, f"{ENCODED_SCHEMA}, text STRING")


def _encode_batches(
    to_ids: Coder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return encode_batches(to_ids, slice_batches(batches, "text", _SLICE_BYTES))


def _decode_batches(
    to_text: Coder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "token_ids"):
        yield batch.append_column("text", to_text(batch["token_ids"].fill_null(b"")))


def _get_worker_coder(
    df: DataFrame, factory: Callable[[str], Coder], tokenizer_path: str
) -> Coder:
    definition = read_tokenizer(df.sparkSession, tokenizer_path)
    if not is_plain_byte_level(json.loads(definition)):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return make_cached_coder(df.sparkSession, factory, definition)
