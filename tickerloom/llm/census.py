"""Compute the corpus-wide frequency of each 64-bit hash and return it to every chunk that contains the hash.

A chunk reports its distinct hashes and their counts, one row per bucket, and each bucket replies with frequency levels.
When there are so many buckets that these rows would be nearly empty, a chunk addresses groups of buckets instead. A
relay then merges the reports of many chunks, forwards them, and routes the replies back. This keeps rows densely packed
and limits the fan-in of any task to a few thousand senders, even for a hash that occurs in every chunk.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import from_binary, run_length_encode, to_binary
from tickerloom.llm.parcels import FAN_OUT

REPORT_SCHEMA = "sender BIGINT, address BIGINT, tags BINARY, counts BINARY"

# A hash with count n has frequency level 4 log2(n), so level 0 means the hash is unique.
LEVELS_PER_DOUBLING = 4

_REPLY_SCHEMA = "sender BIGINT, address BIGINT, levels BINARY"


@dataclass(frozen=True)
class HashFrequencyCounter:
    """Distributed hash counter. A hash's upper 32 bits select one of the ``buckets``; the lower 32 bits are its tag.

    Tag collisions within a bucket overestimate frequency, and reported counts are capped at 65,535. Even so, every
    sender gets the same level for a hash, which is 0 only if it occurs once. A sender emits at most ``fan_out`` rows.
    """

    buckets: int
    fan_out: int = FAN_OUT

    def report(self, sender: int, hashes: np.ndarray) -> pa.RecordBatch:
        """Build the ``REPORT_SCHEMA`` rows from all of a sender's hashes, including duplicates."""
        distinct_hashes, offsets = run_length_encode(np.sort(hashes))
        return self._addressed(
            sender, distinct_hashes, np.diff(offsets), self._first_span()
        )

    def replies(self, reports: DataFrame) -> DataFrame:
        """Return one reply row per report row, with the same ``sender``."""
        return self._answer(reports, self._first_span())

    @staticmethod
    def levels(hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up each hash's level in a sender's full set of replies, which align with its sorted, distinct hashes."""
        return from_binary(replies.sort_by("address")["levels"])[0][
            np.unique(hashes, return_inverse=True)[1]
        ]

    def _first_span(self) -> int:
        """Return the number of buckets per address on the first hop."""
        span = 1
        while span * self.fan_out < self.buckets:
            span *= self.fan_out
        return span

    def _addressed(
        self, sender: int, distinct_hashes: np.ndarray, counts: np.ndarray, span: int
    ) -> pa.RecordBatch:
        addresses, offsets = run_length_encode(
            ((distinct_hashes >> 32) * self.buckets >> 32) // span
        )
        return pa.record_batch(
            {
                "sender": np.full(len(addresses), sender),
                "address": addresses.astype(np.int64),
                "tags": to_binary(
                    distinct_hashes.astype(np.uint32) if span == 1 else distinct_hashes,
                    offsets,
                ),
                "counts": to_binary(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
                ),
            }
        )

    def _answer(self, reports: DataFrame, span: int) -> DataFrame:
        if span == 1:
            return reports.groupBy("address").applyInArrow(_count_bucket, _REPLY_SCHEMA)
        next_span = span // self.fan_out

        def merge_reports(group: pa.Table) -> pa.Table:
            hashes, inverse = np.unique(
                from_binary(group["tags"], np.uint64)[0], return_inverse=True
            )
            return pa.table(
                self._addressed(
                    group["relay"][0].as_py(),
                    hashes,
                    _sum_counts(group, inverse),
                    next_span,
                )
            )

        def route_replies(group: pa.Table, replies: pa.Table) -> pa.Table:
            hashes, offsets = from_binary(group["tags"], np.uint64)
            return _build_reply(group, self.levels(hashes, replies), offsets)

        # Each bucket group has as many relays as buckets, so a relay handles about as much data as a bucket.
        relayed = reports.withColumn(
            "relay", F.expr(f"address * {span} + pmod(xxhash64(sender), {span})")
        )
        replies_df = self._answer(
            relayed.groupBy("relay").applyInArrow(merge_reports, REPORT_SCHEMA),
            next_span,
        )
        return (
            relayed.groupBy("relay")
            .cogroup(replies_df.groupBy("sender"))
            .applyInArrow(route_replies, _REPLY_SCHEMA)
        )


def _sum_counts(reports: pa.Table, inverse: np.ndarray) -> np.ndarray:
    return np.bincount(inverse, weights=from_binary(reports["counts"], np.uint16)[0])


def _count_bucket(reports: pa.Table) -> pa.Table:
    tags, offsets = from_binary(reports["tags"], np.uint32)
    inverse = np.unique(tags, return_inverse=True)[1]
    levels = (LEVELS_PER_DOUBLING * np.log2(_sum_counts(reports, inverse))).astype(
        np.uint8
    )
    return _build_reply(reports, levels[inverse], offsets)


def _build_reply(
    reports: pa.Table, levels: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return reports.select(["sender", "address"]).append_column(
        "levels", to_binary(levels, offsets)
    )
