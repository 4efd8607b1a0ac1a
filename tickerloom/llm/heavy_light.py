"""Size-aware set similarity join of Deng, Tao and Li (SIGMOD 2018), applied to the prefixes of ordered sets.

Two sets that meet a Jaccard threshold share a shingle in their prefixes, and two if the prefixes are extended by one.
*Light* sets, those below a size boundary, enumerate the two-element subsets of the extended prefix and join on equal
subsets. *Heavy* sets would generate too many subsets, so they scan the inverted list of each prefix shingle instead.
A subset or shingle used as a join key is called a signature.

The positional filter of Xiao et al. (WWW 2008) is also applied: two sets can only overlap from their first common
signature onward, which bounds the size of the candidates that a set can match on that signature.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.llm.arrays import from_binary, mix64, offsets_of, concat_ranges
from tickerloom.llm.census import LEVELS_PER_DOUBLING

# Approximate maximum number of sets per comparison block, which bounds the length of each inverted list scan.
SETS_PER_BLOCK = 256

# Scanning this many inverted list entries costs about as much as shuffling one signature.
_ENTRIES_PER_SIGNATURE = 32

# Sets of this size or larger are always heavy, which bounds the size of the cost table.
_ALWAYS_HEAVY_SIZE = 4096


class HeavyLightPlan(NamedTuple):
    """A Jaccard threshold and the minimum size of a heavy set. Input sets need the columns ``size`` and ``shared``."""

    threshold: Fraction
    boundary: int

    def signatures(
        self, sets: pa.Table | pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays over all signatures of all sets: row index, signature, probe flag and max match size.

        The max match size is the size of the largest set that can match if the two share nothing before the signature.
        A light set large enough to match a heavy set is also added to the inverted lists, but does not probe them.
        """
        shingles, offsets = from_binary(sets["shared"], np.uint64)
        sizes = sets["size"].to_numpy()
        rows = np.arange(sets.num_rows)
        min_match_size = min_overlap(sizes, self.threshold)
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        prefix_len = np.diff(offsets) - min_match_size + 1
        is_light = self._is_light(sizes)

        needs_scan = ~(is_light & self._is_light(min_match_size))
        n_postings = prefix_len * (needs_scan | ~self._is_light(max_match_size))
        posting_rows = np.repeat(rows, n_postings)
        posting_pos = concat_ranges(offsets[:-1], n_postings)

        pair_prefix_len = (prefix_len + 1) * is_light
        first_pos = concat_ranges(offsets[:-1], pair_prefix_len)
        n_pairs = (
            np.repeat(offsets[:-1] + pair_prefix_len, pair_prefix_len) - first_pos - 1
        )
        second_pos = concat_ranges(first_pos + 1, n_pairs)
        pair_hashes = (
            np.repeat(mix64(shingles[first_pos]), n_pairs) + shingles[second_pos]
        )

        set_rows = np.concatenate(
            [posting_rows, np.repeat(np.repeat(rows, pair_prefix_len), n_pairs)]
        )
        max_overlap = offsets[set_rows + 1] - np.concatenate(
            [posting_pos, second_pos - 1]
        )
        max_union = max_overlap * self.threshold.denominator // self.threshold.numerator
        return (
            set_rows,
            np.concatenate([shingles[posting_pos], pair_hashes]).view(np.int64),
            np.concatenate(
                [needs_scan[posting_rows], np.ones(len(pair_hashes), dtype=bool)]
            ),
            max_union + max_overlap - sizes[set_rows],
        )

    def links(
        self, sets: pa.Table, *groupings: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Self-join sets presorted by descending size. Yields a row, the later rows it matches, and exact overlaps.

        Only rows that differ in every ``groupings`` array are compared. The caller may mutate these while iterating.
        """
        shingles, offsets = from_binary(sets["shared"], np.uint64)
        sizes = sets["size"].to_numpy()
        lengths = np.diff(offsets)
        set_rows, signatures, is_probe, _ = self.signatures(sets)
        shingles, signatures = (
            np.unique(values, return_inverse=True)[1]
            for values in (shingles, signatures)
        )
        for row in range(len(sizes) - 1):
            is_eligible = sizes >= min_overlap(sizes[row], self.threshold)
            is_eligible[: row + 1] = False
            for group_ids in groupings:
                is_eligible &= group_ids != group_ids[row]
            if not is_eligible.any():
                continue
            probe_hits = set_rows[
                _build_mask(signatures[is_probe & (set_rows == row)], len(signatures))[
                    signatures
                ]
            ]
            if len(
                candidates := np.flatnonzero(
                    is_eligible & _build_mask(probe_hits, len(sizes))
                )
            ):
                shingle_mask = _build_mask(
                    shingles[offsets[row] : offsets[row + 1]], len(shingles)
                )
                is_shared = shingle_mask[
                    shingles[concat_ranges(offsets[candidates], lengths[candidates])]
                ]
                overlaps = np.add.reduceat(
                    is_shared, offsets_of(lengths[candidates])[:-1], dtype=np.int64
                )
                is_match = overlaps >= min_overlap(
                    sizes[row] + sizes[candidates] - overlaps, self.threshold
                )
                yield row, candidates[is_match], overlaps[is_match]

    def _is_light(self, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of light sets. Sets that can match on one shingle are excluded: they need not share a pair."""
        return (sizes < self.boundary) & (min_overlap(sizes, self.threshold) > 1)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return ``ceil(size * threshold)`` for each size, using integer arithmetic."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the size boundary that minimizes the total cost of light-set subsets and heavy-set list scans."""

    def estimate_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels, offsets = from_binary(batch["levels"])
            prefix_len = (
                np.diff(offsets) - min_overlap(batch["size"].to_numpy(), threshold) + 1
            )
            list_len = np.minimum(
                2
                ** (
                    levels[concat_ranges(offsets[:-1], prefix_len)]
                    / LEVELS_PER_DOUBLING
                ),
                SETS_PER_BLOCK,
            )
            entries = np.diff(
                offsets_of(list_len.astype(np.int64))[offsets_of(prefix_len)]
            )
            subsets = (prefix_len + 1) * prefix_len // 2
            yield pa.record_batch(
                {
                    "size": batch["size"],
                    "subsets": subsets,
                    "lists": prefix_len,
                    "entries": entries,
                }
            )

    light_candidates = sets.filter(f"size < {_ALWAYS_HEAVY_SIZE}").select(
        "size", "levels"
    )
    set_costs = light_candidates.mapInArrow(
        estimate_costs, "size BIGINT, subsets BIGINT, lists BIGINT, entries BIGINT"
    )
    costs_by_size = np.zeros((_ALWAYS_HEAVY_SIZE, 3), np.int64)
    for size, *totals in (
        set_costs.groupBy("size").sum("subsets", "lists", "entries").collect()
    ):
        costs_by_size[size] = totals
    cum_subsets, cum_lists, cum_entries = map(offsets_of, costs_by_size.T)
    min_indexed_size = min_overlap(np.arange(_ALWAYS_HEAVY_SIZE + 1), threshold)
    n_signatures = cum_subsets + cum_lists[-1] - cum_lists[min_indexed_size]
    return int(
        np.argmin(
            n_signatures + (cum_entries[-1] - cum_entries) / _ENTRIES_PER_SIGNATURE
        )
    )


def _build_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, dtype=bool)
    mask[indices] = True
    return mask
