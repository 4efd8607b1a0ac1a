from collections import Counter
from fractions import Fraction
from math import log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import GroupedData

from tests.llm.corpus import make_documents_df, random_text
from tickerloom.llm.census import LEVELS_PER_DOUBLING, HashFrequencyCounter
from tickerloom.llm.shingles import ordered_sets


@pytest.mark.parametrize("fan_out, hops", [(50, 1), (8, 2), (4, 3)])
def test_senders_receive_exact_frequency_levels_with_bounded_fan_in(
    spark, monkeypatch, fan_out, hops
):
    rng = np.random.default_rng(1)
    counter = HashFrequencyCounter(50, fan_out)
    group_counts = []
    hash_pool = np.append(
        rng.integers(0, 1 << 64, 20_000, np.uint64),
        np.array([0, (1 << 64) - 1], np.uint64),
    )
    hashes_by_sender = {
        sender: np.append(rng.choice(hash_pool, sender), hash_pool[-2:])
        for sender in range(200)
    }
    hashes_by_sender[200] = hash_pool[:0]
    reports = pa.Table.from_batches(
        [counter.report(sender, hashes) for sender, hashes in hashes_by_sender.items()]
    )
    original_apply_in_arrow = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped: GroupedData, *args):
        group_counts.append(grouped.count())
        return original_apply_in_arrow(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)

    replies = counter.replies(spark.createDataFrame(reports.combine_chunks())).toArrow()

    counts = Counter(np.concatenate(list(hashes_by_sender.values())).tolist())
    for sender, hashes in hashes_by_sender.items():
        levels = counter.levels(hashes, replies.filter(pc.field("sender") == sender))
        assert levels.tolist() == [
            int(LEVELS_PER_DOUBLING * log2(counts[value])) for value in hashes.tolist()
        ]
    assert len(group_counts) == hops
    assert max(Counter(reports["sender"].to_pylist()).values()) <= fan_out
    assert max(num_senders for _, num_senders in group_counts[-1].collect()) == (
        200 if hops == 1 else fan_out
    )


def test_multi_hop_aggregation_preserves_set_ordering(spark):
    rows = [
        (n, random_text(n % 7, 60) + " " + random_text(n, n % 9)) for n in range(120)
    ] + [(120, None), (121, " " * 3000)]

    def collect_ordered_sets(**options) -> list[dict]:
        with ordered_sets(
            make_documents_df(spark, rows), 4, Fraction(4, 5), **options
        ) as ordered_df:
            return ordered_df.orderBy("row_key").toArrow().to_pylist()

    single_hop_sets = collect_ordered_sets()

    assert sum(row["shared"] is not None for row in single_hop_sets) > 100
    assert collect_ordered_sets(chunk_bytes=1000, fan_out=6) == single_hop_sets
