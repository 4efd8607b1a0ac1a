import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm import jaccard
from tickerloom.llm.heavy_light import HeavyLightPlan, choose_size_boundary
from tickerloom.llm.jaccard import find_near_duplicates, find_similar_pairs
from tickerloom.llm.queries import near_copy_components
from tickerloom.operators.groups import map_groups


def shingles(text, size):
    words = [word.encode().lower() for word in re.findall("[^ \t-\r]+", text or "")]
    return frozenset(
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def links(sets, threshold):
    candidates = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and not sets[a].isdisjoint(sets[b])
    ]
    return [
        (a, b)
        for a, b in candidates
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    ]


def brute_force_groups(rows, shingle_size, threshold):
    sets = [shingles(text, shingle_size) for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in links(sets, Fraction(str(threshold))):
        labels[labels == labels[a]] = labels[b]
    component_ids = {}
    for label, doc_id in sorted(
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ):
        component_ids.setdefault(label, doc_id)
    return Counter(
        (row[0], len(shingle_set), component_ids.get(label))
        for row, shingle_set, label in zip(rows, sets, labels)
    )


def near_duplicate_rows():
    """Generate near duplicates around the threshold, a long transitive chain, and short texts of a few common words."""
    rng = random.Random(7)

    def replace_random_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_text(
                rng.random(), 1, vocabulary=30
            )
        return " ".join(words)

    chain_words = random_text(20, 400).split()
    texts = [replace_random_words(random_text(21, 90), n % 4) for n in range(150)]
    texts += [" ".join(chain_words[n : n + 60]) for n in range(0, 100, 4)]
    texts += [random_text(n, 1 + n % 14, vocabulary=2) for n in range(200)]
    texts += [random_text(22, 50) + " " + random_text(n, n % 20) for n in range(60)] + [
        "ÀB C",
        "Àb\tc",
        "àb c",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.frozensets(st.integers(1, 12), min_size=1), min_size=2, max_size=25),
    st.sampled_from([Fraction(1, 5), Fraction(1, 2), Fraction(17, 20), Fraction(1)]),
    st.integers(0, 14),
)
def test_finds_all_similar_pairs_for_any_size_boundary(sets, threshold, boundary):
    sets = sorted(sets, key=len, reverse=True)
    table = pa.table(
        {
            "size": list(map(len, sets)),
            "shared": [
                np.array(sorted(hashes), np.uint64).tobytes() for hashes in sets
            ],
        }
    )

    pairs = [
        (row, match)
        for row, matches, _ in HeavyLightPlan(threshold, boundary).links(table)
        for match in matches
    ]

    assert pairs == links(sets, threshold)
    row_indices, signatures, _, max_match_sizes = HeavyLightPlan(
        threshold, boundary
    ).signatures(table)
    for a, b in pairs:
        eligible_signatures = [
            signatures[(row_indices == i) & (max_match_sizes >= len(sets[j]))]
            for i, j in [(a, b), (b, a)]
        ]
        assert np.intersect1d(*eligible_signatures).size


def test_size_boundary_increases_with_posting_list_length(spark):
    def compute_boundary(level):
        sets_df = spark.createDataFrame(
            [(size, bytes([level] * size)) for size in range(1, 400)],
            "size LONG, levels BINARY",
        )
        return choose_size_boundary(sets_df, Fraction(4, 5))

    assert compute_boundary(level=4) < 10 < compute_boundary(level=40) < 200


@pytest.mark.parametrize(
    "size, threshold, boundary, block", [(4, 0.85, None, 1 << 16), (5, 0.8, 60, 700)]
)
def test_components_match_brute_force(spark, size, threshold, boundary, block):
    rows = edge_case_rows() + near_duplicate_rows() + [(10, random_text(6, 59_000))]

    groups_df = find_near_duplicates(
        make_documents_df(spark, rows), size, threshold, boundary, block
    )

    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_groups(rows, size, threshold)


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = near_duplicate_rows()
    id_by_set = {shingles(text, 3): doc_id for doc_id, text in reversed(rows)}
    sets = list(id_by_set)

    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, rows), 3, 0.75, block_shingles=2000
    )

    actual = Counter((frozenset(row[:2]), row.n_common) for row in pairs_df.collect())
    assert actual == Counter(
        (frozenset([id_by_set[sets[a]], id_by_set[sets[b]]]), len(sets[a] & sets[b]))
        for a, b in links(sets, Fraction(3, 4))
    )
    assert to_multiset(members_df) == Counter(
        (doc_id, id_by_set[shingles(text, 3)]) for doc_id, text in rows
    )


@pytest.mark.parametrize("excerpts", [0, 1], ids=["alone", "beside an excerpt"])
def test_pages_sharing_only_a_template_scale_linearly(spark, monkeypatch, excerpts):
    """No page matches another page or the excerpt, even though the excerpt shares their leading signatures."""
    template = random_text(1, 100)
    num_pages = 4000
    tile_row_counts = []
    rows = [
        (n, " ".join([template, *(f"own{n}-{position}" for position in range(10))]))
        for n in range(num_pages)
    ]
    rows += [
        (-1, " ".join(template.split()[:93])),
        (-2, " ".join(template.split()[90:])),
    ] * excerpts

    def spy_map_groups(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard, "map_groups", spy_map_groups)

    groups_df = find_near_duplicates(make_documents_df(spark, rows), 4, 0.85)

    assert to_multiset(groups_df, "doc_id", "component_id") == Counter(
        (n, n) for n, _ in rows
    )
    assert sum(tile_row_counts) <= 4 * num_pages * excerpts


def test_sample_documents_match_brute_force(spark, sample_corpus, sample_rows):
    assert to_multiset(
        near_copy_components(spark, sample_corpus)
    ) == brute_force_groups(sample_rows, 4, 0.85)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_documents_without_words(spark, rows):
    groups_df = find_near_duplicates(make_documents_df(spark, rows))

    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == Counter((n, 0, n, True) for n, _ in rows)
