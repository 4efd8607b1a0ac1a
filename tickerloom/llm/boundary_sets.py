"""Roaring bitmaps of text positions, with rank and select queries.

The layout follows Lemire et al., "Consistently faster and smaller compressed bitmaps with Roaring" (2016). Each
non-empty chunk of 65,536 positions uses the smallest of three container types. Sparse line boundaries use arrays,
word boundaries use bitmaps, and character boundaries in mostly ASCII text use runs.

``rank(p)`` counts the members less than p, and ``select(k)`` returns the k-th smallest (zero-based). Both are vectorized.
"""

from collections.abc import Callable

import numpy as np

from tickerloom.llm.arrays import offsets_of, run_length_encode

CONTAINER_SPAN = 1 << 16


class ArrayContainer:
    """Sorted array of members, using two bytes each."""

    def __init__(self, mask: np.ndarray):
        self.members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


class BitmapContainer:
    """Bitmap with one bit per position, packed into 1,024 64-bit words."""

    def __init__(self, mask: np.ndarray):
        self.words = np.packbits(
            np.pad(mask, (0, CONTAINER_SPAN - len(mask))), bitorder="little"
        ).view("<u8")

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(positions, 64)
        return offsets_of(np.bitwise_count(self.words))[word_idx] + _popcount_below(
            self.words[word_idx], bit_idx
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        prefix_counts = offsets_of(np.bitwise_count(self.words))
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bit_idx = np.zeros_like(word_idx)
        for step in (32, 16, 8, 4, 2, 1):
            bit_idx += step * (
                _popcount_below(self.words[word_idx], bit_idx + step)
                <= ranks - prefix_counts[word_idx]
            )
        return 64 * word_idx + bit_idx


class RunContainer:
    """Runs of consecutive members, stored as first and last position in four bytes per run."""

    def __init__(self, mask: np.ndarray):
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        self.firsts = edges[::2].astype(np.uint16)
        self.lasts = (edges[1::2] - 1).astype(np.uint16)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        run_idx = np.maximum(np.searchsorted(self.firsts, positions) - 1, 0)
        return np.clip(
            prefix_counts[run_idx] + positions - self.firsts[run_idx],
            prefix_counts[run_idx],
            prefix_counts[run_idx + 1],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        prefix_counts = self._before()
        run_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        return self.firsts[run_idx] + ranks - prefix_counts[run_idx]

    def _before(self) -> np.ndarray:
        return offsets_of(self.lasts.astype(np.int64) - self.firsts + 1)


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet:
    """Roaring bitmap of the positions where ``mask`` is true.

    ``keys`` holds the indices of the non-empty chunks, and ``before`` holds their cumulative cardinalities.
    """

    def __init__(self, mask: np.ndarray):
        chunks = [
            mask[start : start + CONTAINER_SPAN]
            for start in range(0, len(mask), CONTAINER_SPAN)
        ]
        counts = np.array([np.count_nonzero(chunk) for chunk in chunks], np.int64)
        self.keys = np.flatnonzero(counts)
        self.containers = [
            _smallest_container(chunks[key], counts[key]) for key in self.keys
        ]
        self.before = offsets_of(counts[self.keys])

    def __len__(self) -> int:
        return int(self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        keys, low_bits = np.divmod(positions, CONTAINER_SPAN)
        container_ids = np.searchsorted(self.keys, keys)
        has_container = np.isin(keys, self.keys)
        ranks = self.before[container_ids]
        ranks[has_container] += self._ask(
            container_ids[has_container],
            low_bits[has_container],
            lambda container: container.rank,
        )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        if np.any((ranks < 0) | (ranks >= len(self))):
            raise IndexError(f"The set has only {len(self)} members.")
        container_ids = np.searchsorted(self.before, ranks, "right") - 1
        low_bits = self._ask(
            container_ids,
            ranks - self.before[container_ids],
            lambda container: container.select,
        )
        return self.keys[container_ids] * CONTAINER_SPAN + low_bits

    def _ask(
        self,
        container_ids: np.ndarray,
        queries: np.ndarray,
        get_method: Callable[[Container], Callable],
    ) -> np.ndarray:
        """Group queries by container and dispatch one batched call to each."""
        results = np.empty(len(container_ids), np.int64)
        order = np.argsort(container_ids, kind="stable")
        unique_ids, group_offsets = run_length_encode(container_ids[order])
        for container_id, query_idx in zip(
            unique_ids, np.split(order, group_offsets[1:-1])
        ):
            results[query_idx] = get_method(self.containers[container_id])(
                queries[query_idx]
            )
        return results


def _smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    num_runs = np.count_nonzero(mask[1:] > mask[:-1]) + mask[0]
    sizes = {
        ArrayContainer: 2 * cardinality,
        RunContainer: 4 * num_runs,
        BitmapContainer: CONTAINER_SPAN // 8,
    }
    return min(sizes, key=sizes.get)(mask)


def _popcount_below(words: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words & ((np.uint64(1) << bit_idx.astype(np.uint64)) - 1))
