"""Test the filter audit against a brute-force reference that applies the filters in every order."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm.arrays import offsets_of
from tickerloom.llm.filter_audit import (
    audit_filters,
    flag_documents,
    positional_popcount,
    with_labels,
)


def brute_force_audit(rows: list[dict], filters: str) -> Counter:
    records = []
    for part in {row["part"] or "" for row in rows}:
        part_rows = [row for row in rows if (row["part"] or "") == part]
        for order in permutations(filters):
            remaining = part_rows
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                failing = [row for row in part_rows if row[name]]
                num_redundant = sum(
                    any(row[earlier] for earlier in order[: step - 1])
                    for row in failing
                )
                num_exclusive = sum(
                    sum(bool(row[other]) for other in filters) == 1 for row in failing
                )
                removed_by_label = [
                    sum(bool(row[label]) for row in removed)
                    for label in ("good", "toxic")
                ]
                records.append(
                    (
                        name,
                        (
                            part,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            num_redundant,
                            num_exclusive,
                            *removed_by_label,
                        ),
                    )
                )
    totals = Counter()
    for name, record in records:
        totals[name, record[0]] += record[4]
    return Counter((*record, totals[name, record[0]], name) for name, record in records)


def expected_flags(doc_id, text, rows: list[tuple]) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    num_uppercase = len(re.findall("[A-Z]", text))
    is_duplicate = any(
        None not in (doc_id, other_id)
        and other_id < doc_id
        and (other_text or "") == text
        for other_id, other_text in rows
    )
    is_repetitive = 100 * len(set(words)) < 80 * len(words)
    has_excess_caps = 100 * num_uppercase > 10 * len(text)
    return (
        doc_id,
        len(words) < 100,
        is_repetitive,
        has_excess_caps,
        any(symbol in text for symbol in "#$%&*|"),
        is_duplicate,
    )


def test_positional_popcount_counts_every_bit_position():
    sizes = [1, 2, 3, 62, 63, 64, 126, 127, 5000]
    words = np.random.default_rng(2).integers(0, 2**32, sum(sizes), np.uint32)
    words[68:400] = 0xFFFFFFFF
    groups = np.split(words, np.cumsum(sizes)[:-1])

    expected = [
        [int(np.sum(group >> bit & 1)) for bit in range(32)] for group in groups
    ]
    assert positional_popcount(words, offsets_of(sizes)).tolist() == expected


@pytest.mark.parametrize("filters", ["ABCDE", "DBA", "C"])
def test_counts_match_brute_force_for_every_filter_order(spark, filters):
    rng = np.random.default_rng(3)
    flags = [*"ABCDE", "good", "toxic"]
    rows = [
        {
            "part": rng.choice(["en", "en", "de", "", None]),
            **{name: rng.choice([True, False, None]) for name in flags},
        }
        for _ in range(600)
    ]
    rows += [
        {"part": "clean", **dict.fromkeys(flags, False)},
        {"part": "junk", **dict.fromkeys(flags, True)},
    ] * 2
    flags_df = spark.createDataFrame(
        rows, ", ".join(["part STRING", *(f"{name} BOOLEAN" for name in flags)])
    )
    conflicting_df = flags_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("word", "labels", "counts", "step", "survivors")
        }
    )

    audit_df = audit_filters(
        conflicting_df,
        {name: name for name in filters},
        labels=["good", "toxic"],
        separator="",
    )

    assert to_multiset(audit_df) == brute_force_audit(rows, filters)


def test_flags_match_reference_on_edge_cases_and_threshold_boundaries(spark):
    vocab = [f"w{n}" for n in range(100)]
    texts = [
        " ".join(words)
        for words in (vocab, vocab[1:], vocab[20:] + ["w99"] * 20, vocab[21:] * 2)
    ]
    texts += [
        "a A a b c",
        "a a a b c",
        "A" + "😀" * 9,
        "A" + "😀" * 8,
        "ÄÖÜ",
        "a|b",
        "a a\x1fa",
        random_text(1, 80) + " ",
    ]
    rows = (
        edge_case_rows()
        + list(enumerate(texts * 2, 100))
        + [(doc_id, "one hot text") for doc_id in range(200, 400)]
    )

    flagged_df = flag_documents(make_documents_df(spark, rows), part="source")

    assert to_multiset(flagged_df.drop("part")) == Counter(
        expected_flags(*row, rows) for row in rows
    )


def test_handles_missing_duplicate_and_null_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")]
    ).withColumn("good", F.lit("mine"))
    labels_df = spark.createDataFrame(
        [(1, 0), (2, 0), (2, 1), (2, None), (9, 1), (None, 1)],
        "doc_id BIGINT, quality INT",
    )

    labelled_df = with_labels(docs_df, labels_df, good=F.expr("quality = 1"))

    assert to_multiset(labelled_df, "doc_id", "good") == Counter(
        [(1, False), (2, True), (2, True), (3, None), (None, None)]
    )


def test_empty_input_returns_no_rows_and_six_filters_are_rejected(spark):
    flagged_df = flag_documents(make_documents_df(spark, []), part="source")

    assert audit_filters(flagged_df, {"A": "short", "E": "copy"}).collect() == []
    with pytest.raises(ValueError, match="1 to 5"):
        audit_filters(flagged_df, dict.fromkeys("ABCDEF", "short"))
