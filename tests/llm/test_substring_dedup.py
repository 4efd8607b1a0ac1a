"""Compare anchor-based substring deduplication with a brute-force index of all word n-grams."""

import random
import re
from collections import Counter
from functools import partial
from itertools import groupby

import pytest

from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tickerloom.llm import substring_dedup
from tickerloom.llm.parcels import Route
from tickerloom.llm.substring_dedup import remove_repeated_words


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    def extract_ngrams(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        rank = float("inf") if doc_id is None else doc_id
        return [
            (tuple(words[pos : pos + length]), (rank, pos))
            for pos in range(len(words) - length + 1)
        ]

    first_occurrence, results = {}, Counter()
    for row in rows:
        for ngram, occurrence in extract_ngrams(*row):
            first_occurrence[ngram] = min(
                occurrence, first_occurrence.get(ngram, occurrence)
            )
    for doc_id, text in rows:
        starts = [
            occurrence[1]
            for ngram, occurrence in extract_ngrams(doc_id, text)
            if first_occurrence[ngram] < occurrence
        ]
        removed = {start + offset for start in starts for offset in range(length)}
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(
                enumerate(sorted(removed)), lambda pair: pair[1] - pair[0]
            )
        ]
        words = re.findall(r"(?a)\S+\s*", text or "")
        deduped_text = re.match(r"(?a)\s*", text or "")[0] + "".join(
            w for pos, w in enumerate(words) if pos not in removed
        )
        results[
            doc_id,
            len(words),
            len(removed),
            tuple((run[0], run[-1] + 1) for run in runs),
            deduped_text,
        ] += 1
    return results


def run_dedup(
    spark, rows: list[tuple], *args, partitions: int = 3, **kwargs
) -> Counter:
    deduped_df = remove_repeated_words(
        make_documents_df(spark, rows, partitions), *args, **kwargs
    )
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.text)
        for row in deduped_df.collect()
    )


def make_overlapping_documents(seed: int, count: int) -> list[tuple]:
    """Build documents from excerpts of a few source texts, with mixed whitespace and unordered IDs."""
    rng = random.Random(seed)
    sources = [
        random_text(seed + i, 90, vocab_size).split()
        for i, vocab_size in enumerate([1, 2, 3, 5000, 5000])
    ]

    def make_text() -> str:
        excerpts = [
            rng.choice(sources)[rng.randrange(60) :][: rng.randrange(45)]
            for _ in range(rng.randrange(6))
        ]
        return "".join(
            word + rng.choice([" ", " ", "\n", "\t \r\n", "\x0b"])
            for excerpt in excerpts
            for word in excerpt
        )

    return [
        (doc_id, make_text()[: rng.choice([None, -1])])
        for doc_id in rng.sample(range(-50, 10 * count), count)
    ]


def test_edge_case_rows_match_brute_force(spark):
    rows = edge_case_rows() + [
        (20, random_text(6, 60_000)[999:300_000]),
        (21, "la " * 70_000),
        (22, "la la di " * 30),
    ]

    assert run_dedup(spark, rows) == brute_force_dedup(rows, 20)


@pytest.mark.parametrize(
    ("length", "crowd"), [(20, 10**9), (20, 30), (20, 1), (7, 100), (2, 10**9), (1, 50)]
)
def test_matches_brute_force_across_ngram_lengths_and_hot_key_thresholds(
    spark, length, crowd
):
    rows = make_overlapping_documents(length, 150)

    assert run_dedup(spark, rows, length, crowd, chunk_bytes=4000) == brute_force_dedup(
        rows, length
    )


def test_minimum_match_length_is_twenty_words_at_every_alignment(spark):
    rows = []
    for case in range(200):
        passage = random_text(case, 19 + case % 2)
        for prefix_length in (case // 2 % 10, case // 20):
            unique_words = [
                f"w{len(rows)}-{pos}" for pos in range(prefix_length + case % 3)
            ]
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *unique_words[:prefix_length],
                            passage,
                            *unique_words[prefix_length:],
                        ]
                    ),
                )
            )

    result = run_dedup(spark, rows, partitions=7, chunk_bytes=1000)

    assert {row[0]: row[2] for row in result} == {
        doc_id: 20 * (doc_id % 4 == 3) for doc_id, _ in rows
    }


def test_falls_back_to_later_block_when_earliest_match_does_not_extend(spark):
    block = random_text(1, 10)
    suffix = random_text(2, 10)
    rows = [
        (1, f"{block} {random_text(3, 10)}"),
        (2, f"{block} {random_text(3, 10)}"),
        (3, f"{block} {suffix}"),
    ]
    rows.append((4, f"three own words {block} {suffix} end"))

    assert (4, 24, 20, ((3, 23),), "three own words end") in run_dedup(
        spark, rows, chunk_bytes=1
    )


def test_result_is_independent_of_shuffle_routing_and_batch_size(spark, monkeypatch):
    rows = make_overlapping_documents(5, 200)
    monkeypatch.setattr(substring_dedup, "Route", partial(Route, fan_out=3, load=40))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert run_dedup(spark, rows, crowd=25, chunk_bytes=3000) == brute_force_dedup(
            rows, 20
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_common_passage_does_not_skew_anchor_groups(spark, monkeypatch):
    rng = random.Random(4)
    passage = random_text(9, 14)
    max_group_sizes = []
    rows = [
        (n, " ".join([*rng.choices("abc", k=12), passage, *rng.choices("abc", k=12)]))
        for n in range(3000)
    ]
    rows = [(n, "x " * (n % 10) + text) for n, text in rows] + [
        (n, random_text(8, 50)) for n in range(3000, 6000)
    ]
    dataframe_cls = type(make_documents_df(spark, []))
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *keys):
        if keys == ("anchor",):
            max_group_sizes.append(
                df.groupBy("anchor").count().agg({"count": "max"}).first()[0]
            )
        return original_repartition(df, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)

    assert run_dedup(spark, rows, crowd=100) == brute_force_dedup(rows, 20)
    assert max(max_group_sizes) <= 100


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_with_no_ngrams(spark, rows):
    assert run_dedup(spark, rows) == brute_force_dedup(rows, 20)
