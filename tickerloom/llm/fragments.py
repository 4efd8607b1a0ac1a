"""Split texts into fragments that a byte-level BPE tokenizer encodes independently.

Most fragments in a corpus are duplicates, so each task encodes every distinct fragment once, caches the recently
used ones, and assembles the documents' token ids with vectorized operations.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tickerloom.llm.arrays import from_binary, to_binary

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)

# Contraction suffixes that form a separate pre-token with the preceding apostrophe.
_CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether a tokenizer spec is byte-level BPE with the standard split regex and no extra processing."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or spec.get("normalizer")
            or any(map(model.get, unsupported))
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in spec["added_tokens"]
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )


def added_tokens(spec: dict) -> dict[bytes, int]:
    """Map added tokens, such as end-of-text, to their ids. Each encodes to a single id wherever it appears."""
    return {token["content"].encode(): token["id"] for token in spec["added_tokens"]}


def token_bytes(spec: dict) -> list[bytes]:
    """Return each token id's bytes. Vocabularies store printable bytes as is and map the rest to U+0100 onward."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = {
        0x100 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    added_by_id = {
        token_id: content for content, token_id in added_tokens(spec).items()
    }
    vocab_by_id = {
        token_id: token for token, token_id in spec["model"]["vocab"].items()
    }
    return [
        added_by_id.get(token_id)
        or vocab_by_id.get(token_id, "").translate(byte_decoder).encode("latin-1")
        for token_id in range(max(vocab_by_id | added_by_id) + 1)
    ]


class PreTokenizer:
    """Vectorized implementation of the byte-level pre-tokenization regex for a batch of texts.

    A pre-token is a run of letters, digits or other symbols, with its leading space; a contraction; or a run
    of whitespace, excluding its last character if another pre-token follows.
    """

    def __init__(self, spec: dict):
        longest_first = sorted(added_tokens(spec), key=len, reverse=True)
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )
        self._pattern = ByteLevel(add_prefix_space=False)
        self._kinds = np.zeros(0x110000, np.uint8)
        self._learn(np.arange(256))

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of pre-token boundaries over all byte offsets, including the end offset."""
        added_spans = [match.span() for match in self._added_in(data, offsets)]
        is_hard_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(added_spans, dtype=np.int64)
        ] = True

        char_class = self._kinds_of(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (char_class[1:] != char_class[:-1]) & (
            data[:-1] != ord(" ")
        )
        last_space = np.flatnonzero(
            (char_class[:-1] == _SPACE)
            & (char_class[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for step, byte in enumerate(suffix, 1):
                positions = positions[~is_hard_boundary[positions + step]]
                positions = positions[data[positions + step] == byte]
            is_boundary[positions + 1], is_boundary[positions + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in added_spans:
            is_boundary[start + 1 : end] = False
        return is_boundary

    def _added_in(self, data: np.ndarray, offsets: np.ndarray) -> list[re.Match]:
        if not (self._added and self._added.search(data)):
            return []
        return [
            match
            for start, end in zip(offsets, offsets[1:])
            for match in self._added.finditer(data, start, end)
        ]

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return the character class of the code point that each byte belongs to."""
        char_class = np.frombuffer(
            bytearray(data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        self._learn(code_points)
        char_class[non_ascii] = self._kinds[code_points][
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        return char_class

    def _learn(self, code_points: np.ndarray) -> None:
        """Classify unseen code points with the tokenizers library, since Python may use a different Unicode version."""
        samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        for code in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            pre_tokens = {
                kind: self._pattern.pre_tokenize_str(char + chr(code))
                for kind, char in samples.items()
            }
            self._kinds[code] = next(
                (kind for kind in samples if len(pre_tokens[kind]) == 1), _SPACE
            )


class FragmentCache:
    """Encodes texts fragment by fragment, calling ``encode_fn`` only for cache misses."""

    def __init__(
        self,
        encode_fn: Callable[[pa.BinaryArray], pa.BinaryArray],
        capacity_bytes: int = 32 << 20,
    ):
        self._encode_new = encode_fn
        self._capacity = capacity_bytes
        self._fragments = self._ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
    ) -> pa.BinaryArray:
        """Return each text's token ids by concatenating the ids of its fragments."""
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = to_binary(data, fragment_offsets).dictionary_encode()
        token_ids, id_offsets = from_binary(
            self._ids_of(fragments.dictionary).take(fragments.indices), TOKEN_DTYPE
        )
        return to_binary(
            token_ids, id_offsets[np.searchsorted(fragment_offsets, offsets)]
        )

    def _ids_of(self, distinct_fragments: pa.BinaryArray) -> pa.BinaryArray:
        input_indices = (
            pc.index_in(self._fragments, value_set=distinct_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._ids) + np.arange(len(misses))
            self._fragments = pa.concat_arrays(
                [self._fragments, distinct_fragments.take(misses)]
            )
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_new(distinct_fragments.take(misses))]
            )
        token_ids = self._ids.take(cache_indices)
        if self._fragments.nbytes + self._ids.nbytes > self._capacity:
            unused = np.flatnonzero(input_indices < 0)
            retained = np.concatenate([cache_indices, unused[: len(unused) * 2 // 3]])
            self._fragments, self._ids = self._fragments.take(retained), self._ids.take(
                retained
            )
        return token_ids
