"""Sparse suffix arrays and the tiered index that each shard builds from them.

A *window* is a substring of the minimum match length. Its *anchor* is the position of its minimizer, the key within
it that has the smallest hash. Identical windows have identical anchors, so indexing only the suffixes that start at
anchors (about one in fourteen) misses no matches. Each suffix is stored with its *excerpt*, the bytes of all windows
sharing its anchor, so matches can be verified on the actual text without fetching the document.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.arrays import (
    from_binary,
    mix64,
    offsets_of,
    is_run_start,
    concat_ranges,
    run_length_encode,
    to_binary,
)

# A matched byte range. ``variant`` distinguishes different texts with the same id.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<u4"), ("start", "<u4"), ("end", "<u4")]
)

# An excerpt's source location. The span is longer than ``size`` when the excerpt repeats in periodic text.
ORIGIN_DTYPE = np.dtype(
    [*SPAN_DTYPE.descr, ("shard", "<u4"), ("size", "<u2"), ("anchor", "<u2")]
)

# Anchors are selected in blocks small enough to fit in the CPU cache and use 16-bit positions.
_BLOCK_SIZE = 30_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Excerpts(NamedTuple):
    """The text stored in an index, with one excerpt per indexed suffix."""

    origins: np.ndarray
    texts: pa.BinaryArray

    @staticmethod
    def cut(data: np.ndarray, starts: np.ndarray, origins: np.ndarray) -> "Excerpts":
        """Extract excerpts from ``data``. Because they overlap, copy them at a fixed width and then trim to size."""
        width = int(origins["size"].max(initial=1))
        fixed_width = _get_strings_at(np.pad(data, (0, width)), starts, width)
        offsets = np.arange(2 * len(starts) + 1) // 2 * width
        offsets[1::2] += origins["size"]
        return Excerpts(
            origins,
            to_binary(fixed_width.view(np.uint8), offsets).take(
                np.arange(0, 2 * len(starts), 2)
            ),
        )

    @staticmethod
    def joined(parts: list["Excerpts"]) -> "Excerpts":
        origins = np.concatenate([part.origins.view(np.uint8) for part in parts]).view(
            ORIGIN_DTYPE
        )
        return Excerpts(origins, pa.concat_arrays([part.texts for part in parts]))

    @staticmethod
    def unpacked(packed: bytes | pa.Buffer, count: int) -> "Excerpts":
        stream = pa.CompressedInputStream(pa.py_buffer(packed), "zstd")
        byte_planes = np.frombuffer(
            stream.read_buffer(count * ORIGIN_DTYPE.itemsize), np.uint8
        ).reshape(-1, count)
        origins = byte_planes.T.copy().view(ORIGIN_DTYPE).ravel()
        offsets = offsets_of(origins["size"])
        return Excerpts(
            origins,
            to_binary(
                np.frombuffer(stream.read_buffer(offsets[-1]), np.uint8), offsets
            ),
        )

    def packed(self) -> bytes:
        """Serialize to zstd-compressed bytes, with the origins transposed into byte planes."""
        byte_planes = (
            self.origins.view(np.uint8).reshape(-1, ORIGIN_DTYPE.itemsize).T.copy()
        )
        return b"".join(
            pa.compress(part, "zstd")
            for part in (byte_planes, from_binary(self.texts)[0])
        )

    def take(self, rows: np.ndarray) -> "Excerpts":
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Excerpts(self.origins.take(rows), self.texts.take(rows))

    def copies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of redundant excerpts and the spans of those that also occur under a smaller ``doc_id``."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        is_duplicate = _is_in_later_document(codes, self.origins["doc_id"])
        # Duplicate input rows yield identical excerpts, which only need to be indexed once.
        tied_rows = np.flatnonzero(
            ~is_duplicate & (np.bincount(codes[~is_duplicate])[codes] > 1)
        )
        dedup_keys = np.column_stack(
            [
                codes[tied_rows],
                *(
                    self.origins[name][tied_rows]
                    for name in ("variant", "start", "end")
                ),
            ]
        )
        is_redundant = is_duplicate.copy()
        is_redundant[
            np.delete(tied_rows, np.unique(dedup_keys, axis=0, return_index=True)[1])
        ] = True
        return is_redundant, _origins_to_spans(self.origins.compress(is_duplicate))

    def without_periods(self, max_period: int) -> "Excerpts":
        """Collapse runs of identical excerpts at most ``max_period`` bytes apart. Excerpts must be in text order."""
        origins = self.origins
        continues_run = np.zeros(len(self.texts), dtype=bool)
        continues_run[1:] = origins["start"][1:] - origins["start"][:-1] <= max_period
        continues_run &= ~is_run_start(origins["doc_id"]) & ~is_run_start(
            origins["variant"]
        )
        continues_run[1:] &= pc.equal(self.texts[1:], self.texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        run_starts = np.flatnonzero(~continues_run)
        merged = self.take(run_starts)
        merged.origins["end"] = np.maximum.reduceat(origins["end"], run_starts)
        return merged


class WindowMatcher:
    """Selects anchors and finds matches for a fixed window length."""

    def __init__(self, length: int):
        if not 16 <= length <= 10_000:
            raise ValueError("The shortest match must have 16 to 10,000 bytes.")
        self.length, self.key = length, 8 * (length // 16)

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's byte position in ``data``, along with the start and end of its excerpt."""
        minimizers = np.empty(len(data), np.int32)
        for start in range(0, len(data) - self.length + 1, _BLOCK_SIZE):
            block_minimizers = self._best_keys(
                data[start : start + _BLOCK_SIZE + self.length - 1]
            )
            minimizers[start : start + len(block_minimizers)] = block_minimizers + start
        tail_starts = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        minimizers[concat_ranges(tail_starts, offsets[1:] - tail_starts)] = -1
        positions, run_offsets = run_length_encode(minimizers)
        return (
            positions[positions >= 0],
            run_offsets[:-1][positions >= 0],
            run_offsets[1:][positions >= 0] + self.length - 1,
        )

    def singly(self, excerpts: Excerpts) -> Excerpts:
        """Explode excerpts into one per window, each anchored at the start of its window."""
        data, offsets = from_binary(excerpts.texts)
        counts = np.diff(offsets) - self.length + 1
        origins = np.repeat(excerpts.origins, counts)
        shifts = concat_ranges(np.zeros_like(counts), counts)
        origins["end"] = origins["end"] - origins["size"] + self.length + shifts
        origins["start"], origins["size"], origins["anchor"] = (
            origins["start"] + shifts,
            self.length,
            0,
        )
        texts = _get_strings_at(data, concat_ranges(offsets[:-1], counts), self.length)
        return Excerpts(
            origins,
            to_binary(texts.view(np.uint8), np.arange(len(texts) + 1) * self.length),
        )

    def matches(self, excerpts: Excerpts) -> np.ndarray:
        """Return the spans of all windows that also occur in an excerpt with a smaller ``doc_id``."""
        windows = self.singly(excerpts)
        is_duplicate = _is_in_later_document(
            windows.texts.dictionary_encode().indices.to_numpy(),
            windows.origins["doc_id"],
        )
        return _origins_to_spans(windows.origins.compress(is_duplicate))

    def _best_keys(self, block: np.ndarray) -> np.ndarray:
        """Return the minimizer position for each window in a block, choosing the leftmost key on ties."""
        words = _words(block).copy()
        n_keys = len(block) - self.key + 1
        hashes = words[:n_keys] * _HASH_MULTIPLIER
        for step in range(8, self.key, 8):
            hashes += words[step : step + n_keys]
            hashes *= _HASH_MULTIPLIER
        minima = hashes.view("<u4")[1::2] & 0xFFFF0000 | np.arange(
            n_keys, dtype=np.uint32
        )
        width = 1
        while step := min(width, self.length - self.key + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima & 0xFFFF


class SuffixArray(NamedTuple):
    """A sparse suffix array: excerpts, their indices in suffix order, and the corresponding sort keys."""

    excerpts: Excerpts
    suffixes: np.ndarray
    keys: np.ndarray

    @staticmethod
    def of(excerpts: Excerpts, key_length: int) -> "SuffixArray":
        """Build a suffix array, presorting numerically on the first eight bytes to speed up the string sort."""
        data, offsets = from_binary(excerpts.texts)
        starts = offsets[:-1] + excerpts.origins["anchor"]
        prefix_order = np.argsort(_words(data)[starts].byteswap())
        return SuffixArray(
            excerpts,
            prefix_order,
            _get_strings_at(data, starts[prefix_order], key_length),
        )._sorted()

    @staticmethod
    def of_ordered(excerpts: Excerpts, key_length: int) -> "SuffixArray":
        """Build a suffix array from excerpts already in suffix order, such as those of a persisted level."""
        data, offsets = from_binary(excerpts.texts)
        keys = _get_strings_at(
            data, offsets[:-1] + excerpts.origins["anchor"], key_length
        )
        return SuffixArray(excerpts, np.arange(len(keys)), keys)

    def merged(self, other: "SuffixArray") -> "SuffixArray":
        suffixes = np.concatenate([self.suffixes, other.suffixes + len(self.suffixes)])
        keys = np.concatenate([self.keys, other.keys])
        return SuffixArray(
            Excerpts.joined([self.excerpts, other.excerpts]), suffixes, keys
        )._sorted()

    def merge_scan(self, other: "SuffixArray") -> list[np.ndarray]:
        """Merge the sorted keys and return one mask per array, marking suffixes whose key occurs in the other."""
        keys = np.concatenate([self.keys, other.keys])
        order = np.argsort(keys, kind="stable")
        run_ids = np.cumsum(_is_key_start(keys.take(order)))
        is_left = order < len(self.keys)
        is_shared, has_match = np.zeros((2, len(keys) + 1), dtype=bool)
        is_shared[
            run_ids[1:][(run_ids[1:] == run_ids[:-1]) & (is_left[1:] != is_left[:-1])]
        ] = True
        has_match[order] = is_shared[run_ids]
        return np.split(has_match[:-1], [len(self.keys)])

    def without(self, rows: np.ndarray) -> "SuffixArray":
        keep_mask = np.ones(len(self.suffixes), dtype=bool)
        keep_mask[rows] = False
        ranks = np.flatnonzero(keep_mask[self.suffixes])
        return SuffixArray(
            self.excerpts.take(keep_mask),
            offsets_of(keep_mask)[self.suffixes[ranks]],
            self.keys.take(ranks),
        )

    def _sorted(self) -> "SuffixArray":
        """Sort by key. NumPy's stable string sort takes advantage of presorted runs by merging them."""
        order = np.argsort(self.keys, kind="stable")
        return SuffixArray(self.excerpts, self.suffixes[order], self.keys.take(order))


class TieredSuffixIndex:
    """Immutable suffix arrays in levels of geometrically decreasing size (Bentley and Saxe, 1980).

    Each batch is compared against O(log n) levels, and each suffix is merged O(log n) times.
    """

    def __init__(self, matcher: WindowMatcher, levels: Iterable[SuffixArray] = ()):
        self._windows = matcher
        self.levels = sorted(levels, key=_get_size_class, reverse=True)

    def add(self, excerpts: Excerpts) -> np.ndarray:
        """Add a batch to the index and return the duplicate spans found.

        Each match is reported on the document with the larger id, regardless of insertion order.
        """
        batch = SuffixArray.of(excerpts, self._windows.key)
        is_key_start = _is_key_start(batch.keys)
        has_match = ~(is_key_start & np.append(is_key_start[1:], True))
        indexed_matches = []
        for level in self.levels:
            batch_mask, level_mask = batch.merge_scan(level)
            has_match |= batch_mask
            indexed_matches.append(level.excerpts.take(level.suffixes[level_mask]))

        matched_rows = batch.suffixes[has_match]
        candidates = Excerpts.joined([*indexed_matches, excerpts.take(matched_rows)])
        is_redundant, duplicate_spans = candidates.copies()
        spans = np.concatenate(
            [
                duplicate_spans,
                self._windows.matches(self._contested(candidates.take(~is_redundant))),
            ]
        )

        batch = batch.without(
            matched_rows[is_redundant[len(is_redundant) - len(matched_rows) :]]
        )
        while self.levels and _get_size_class(self.levels[-1]) <= _get_size_class(
            batch
        ):
            batch = self.levels.pop().merged(batch)
        if len(batch.keys):
            self.levels.append(batch)
        return spans

    def _contested(self, excerpts: Excerpts) -> Excerpts:
        """Return the excerpts that still share a key after deduplication. Only these need per-window comparison."""
        data, offsets = from_binary(excerpts.texts)
        hashes = compute_hashes_at(
            data, offsets[:-1] + excerpts.origins["anchor"], self._windows.key
        )
        _, key_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        return excerpts.take(counts[key_ids] > 1)


def compute_hashes_at(data: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` bytes at each position, with ``size`` rounded down to a multiple of eight."""
    hashes = np.zeros(len(positions), np.uint64)
    for word in (
        _get_strings_at(data, positions, size // 8 * 8)
        .view("<u8")
        .reshape(-1, size // 8)
        .T
    ):
        hashes = (hashes ^ hashes >> 29 ^ word) * _HASH_MULTIPLIER
    return mix64(hashes)


def _get_size_class(level: SuffixArray) -> int:
    return len(level.keys).bit_length()


def _get_strings_at(data: np.ndarray, positions: np.ndarray, size: int) -> np.ndarray:
    return np.ndarray(max(len(data) - size + 1, 0), f"S{size}", data, strides=1)[
        positions
    ]


def _words(data: np.ndarray) -> np.ndarray:
    """Return a strided view that reads a little-endian uint64 at every byte offset."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def _is_key_start(sorted_keys: np.ndarray) -> np.ndarray:
    words = sorted_keys.view("<u8").reshape(-1, sorted_keys.itemsize // 8)
    return np.logical_or.reduce([is_run_start(word) for word in words.T])


def _is_in_later_document(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    doc_ids = doc_ids.copy()
    min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return doc_ids > min_doc_ids[codes]


def _origins_to_spans(origins: np.ndarray) -> np.ndarray:
    return origins[list(SPAN_DTYPE.names)].astype(SPAN_DTYPE)
