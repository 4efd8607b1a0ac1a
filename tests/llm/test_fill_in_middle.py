"""Test fill-in-the-middle against plain string slicing, and its boundary sets against sorted arrays."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm.boundary_sets import (
    CONTAINER_SPAN,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tickerloom.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    restore_original_text,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}


def reference_fill_in_middle(
    doc_id,
    text,
    seed,
    unit,
    fim_percent=100,
    spm_percent=50,
    sentinels=("<P>", "<S>", "<M>"),
) -> tuple:
    text, digest = (
        text or "",
        hashlib.sha256(
            f"{seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest(),
    )
    units = re.findall(UNIT_PATTERNS[unit], text)
    hash_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or hash_values[2] % 100 >= fim_percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    p, s, m = (
        sentinel + part for sentinel, part in zip(sentinels, (prefix, suffix, middle))
    )
    form, fim_text = (
        ("spm", s + p + m) if hash_values[3] % 100 < spm_percent else ("psm", p + s + m)
    )
    return doc_id, len(units), form, len(prefix), len(middle), fim_text


def multiline_rows() -> list[tuple]:
    texts = [
        "\n",
        "\n\n\n",
        "a\n",
        "\na",
        "a\r\nb\rc d\n",
        "a <S> b\nc",
        "<M>",
        "<\nP>\n<S\n>M>\n<",
        "😀\né\n漢" * 9,
    ]
    texts += [random_text(seed, 40).replace("a ", "a\n") for seed in range(12)]
    long_texts = [
        "\n" * 200_000,
        "é\nab\n" * 60_000,
        "x" * 150_000 + "\n" + "y" * 70_000,
        "a line of text\n" * 300_000,
    ]
    return edge_case_rows() + list(enumerate(texts * 4 + long_texts, 100))


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(1)
    densities = [0.01, 0, 0.5, 1, 0.999, 0, 0, 4096 / CONTAINER_SPAN, 0.9]
    mask = np.concatenate(
        [rng.random(CONTAINER_SPAN) < density for density in densities]
    )[:-999]
    mask[4 * CONTAINER_SPAN : 4 * CONTAINER_SPAN + 3] = False
    boundaries = BoundarySet(mask)
    members = np.flatnonzero(mask)
    positions = rng.permutation(len(mask) + 2 * CONTAINER_SPAN)
    ranks = rng.permutation(len(members))

    assert [type(c) for c in boundaries.containers[:4]] == [
        ArrayContainer,
        BitmapContainer,
        *[RunContainer] * 2,
    ]
    assert np.array_equal(
        boundaries.rank(positions), np.searchsorted(members, positions)
    )
    assert np.array_equal(boundaries.select(ranks), members[ranks])


def test_empty_set_has_rank_zero_and_select_raises():
    boundaries = BoundarySet(np.zeros(10, bool))

    assert boundaries.rank(np.array([0, 5, 10**6])).tolist() == [0, 0, 0]
    with pytest.raises(IndexError):
        boundaries.select(np.array([0]))


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_match_reference_and_round_trip(spark, unit):
    rows = multiline_rows()
    fim_df = fill_in_middle(
        make_documents_df(spark, rows).withColumn("form", F.lit(1)), 7, unit
    )
    restored_df = fim_df.select(
        "doc_id", restore_original_text(F.col("text"), F.col("form"))
    )

    assert to_multiset(fim_df) == Counter(
        reference_fill_in_middle(*row, 7, unit) for row in rows
    )
    assert to_multiset(restored_df) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_rates_seed_and_sentinels_are_configurable(spark, sample_rows):
    sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    fim_df = fill_in_middle(
        make_documents_df(spark, sample_rows), 3, "character", 60, 25, sentinels
    )
    form_counts = to_multiset(fim_df, "form")

    assert to_multiset(fim_df) == Counter(
        reference_fill_in_middle(*row, 3, "character", 60, 25, sentinels)
        for row in sample_rows
    )
    assert form_counts["plain",] / len(sample_rows) == pytest.approx(0.4, abs=0.06)
    assert form_counts["spm",] / len(sample_rows) == pytest.approx(0.15, abs=0.05)


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks",
    [
        ("", "<S>", "<M>"),
        ("<P>", "<P>", "<M>"),
        ("##", "<S>", "<M>"),
        ("<P|", "|S>", "M"),
    ],
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="sentinel"):
        fill_in_middle(make_documents_df(spark, []), sentinels=Sentinels(*marks))
