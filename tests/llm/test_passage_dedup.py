import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm import passage_dedup
from tickerloom.llm.passage_dedup import (
    SuffixIndex,
    remove_spans,
    remove_repeated_passages,
)
from tickerloom.llm.queries import repeated_passages
from tickerloom.llm.suffix_arrays import (
    ORIGIN_DTYPE,
    Excerpts,
    TieredSuffixIndex,
    WindowMatcher,
)


def brute_force_dedup(rows, length=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[offset : offset + length], doc_id)
    results = Counter()
    for doc_id, data in rows:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[offset : offset + length]] < doc_id:
                duplicate_mask[offset : offset + length] = b"x" * length
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[
            doc_id,
            len(data),
            tuple(run.span() for run in re.finditer(b"x+", duplicate_mask)),
            deduped_bytes,
        ] += 1
    return results


def collect_results(deduped_df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), row.kept)
        for row in deduped_df.collect()
    )


def overlapping_passage_rows():
    """Build rows with overlapping excerpts of varying length, periodic text, null bytes and a widely shared phrase."""
    rng = random.Random(11)
    source = random_text(30, 600)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(20, 140)]

    texts = [
        f"{sample_excerpt()}{random_text(n, 3, 9)} a phrase that nearly every text has {random_text(-n, 4, 9)}{sample_excerpt()}"
        for n in range(300)
    ]
    texts += ["".join(rng.choices("a\x00", [12, 1], k=400)) for _ in range(30)]
    texts += [
        unit * count
        for unit in ("a", "ab", "xyz ", random_text(1, 4), random_text(2, 6))
        for count in (13, 49, 50, 51, 700)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -100))


def test_minimum_match_length_is_fifty_bytes(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, f"1{passage}1{passage}"),
        (2, f"2{passage}2"),
        (3, passage[:49]),
        (4, passage[49:]),
        (5, passage * 2),
    ]

    assert set(
        to_multiset(
            remove_repeated_passages(make_documents_df(spark, rows, 1)).selectExpr(
                "doc_id", "size(spans)", "kept"
            )
        )
    ) == {
        (1, 0, rows[0][1].encode()),
        (2, 1, b"22"),
        (3, 0, passage[:49].encode()),
        (4, 0, b"r"),
        (5, 1, b""),
    }


@pytest.mark.parametrize(
    "length, passes, shard_entries", [(50, 2, 1 << 18), (50, 3, 400), (21, 1, 5000)]
)
def test_edge_case_and_overlapping_rows_match_brute_force(
    spark, monkeypatch, length, passes, shard_entries
):
    monkeypatch.setattr(passage_dedup, "FAN_OUT", 5)
    rows = edge_case_rows()[:-1] + overlapping_passage_rows()

    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, passes, shard_entries
    )

    assert collect_results(deduped_df) == brute_force_dedup(rows, length)


def test_matches_long_texts_across_chunk_boundaries(spark):
    text = random.Random(1).randbytes(2_200_000).hex()
    rows = [(1, text), (2, f"<{text}>"), (3, "z" * 300_000), (4, "z" * 200_000)]

    deduped_df = remove_repeated_passages(make_documents_df(spark, rows, 1), passes=1)

    assert dict(deduped_df.selectExpr("doc_id", "length(kept)").collect()) == {
        1: len(text),
        2: 2,
        3: 300_000,
        4: 0,
    }


def test_levels_are_sorted_and_merge_geometrically():
    matcher = WindowMatcher(50)
    index = TieredSuffixIndex(matcher)
    for doc_id in range(100):
        data = np.frombuffer(random_text(doc_id, 300).encode(), np.uint8)
        anchor_offsets, starts, ends = matcher.anchors(data, np.array([0, len(data)]))
        origins = np.zeros(len(anchor_offsets), ORIGIN_DTYPE)
        origins["doc_id"], origins["size"], origins["anchor"] = (
            doc_id,
            ends - starts,
            anchor_offsets - starts,
        )
        index.add(Excerpts.cut(data, starts, origins))

        size_classes = [len(level.suffixes).bit_length() for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    for (origins, texts), order, _ in index.levels:
        suffixes = [
            texts[n].as_py()[origins["anchor"][n] :][: matcher.key] for n in order
        ]
        assert suffixes == sorted(suffixes)


def test_persisted_index_accepts_out_of_order_batches(spark, tmp_path):
    rows = overlapping_passage_rows()
    index_dir = str(tmp_path / "index")

    first, second, third = (
        SuffixIndex(spark, index_dir).add(make_documents_df(spark, batch))
        for batch in (rows[40:-20], rows[:40], rows[-20:])
    )

    assert collect_results(
        remove_spans(make_documents_df(spark, rows), first.union(second).union(third))
    ) == brute_force_dedup(rows)
    level_counts_df = (
        spark.read.parquet(f"{index_dir}/batches/*")
        .filter("level IS NOT NULL")
        .groupBy("level")
        .count()
    )
    assert not level_counts_df.filter("count = 3").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, sample_corpus, sample_rows):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(
            sample_rows
        ).elements()
    )

    assert to_multiset(repeated_passages(spark, sample_corpus)) == expected
