import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm import queries
from tickerloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tickerloom.llm.frames import filter_by_row_key, read_corpus, row_key
from tickerloom.runtime import checkpoint

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def brute_force_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append((doc_id, text))
    return [
        sorted(group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0))
        for group in groups.values()
    ]


def brute_force_dedup(rows):
    groups = brute_force_groups(rows)
    return Counter(
        (row[0], group[0][0], len(group), n == 0)
        for group in groups
        for n, row in enumerate(group)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "a\tb"), (4, "A b"), (5, "a\u00a0b")]

    assert set(
        to_multiset(
            find_exact_duplicates(make_documents_df(spark, rows)), *RESULT_COLUMNS
        )
    ) == {
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    }


@pytest.mark.parametrize(
    "partitions, round_bits, run_length", [(1, 4, 256), (13, 1, 4), (40, 3, 16)]
)
def test_matches_brute_force_across_tree_configurations(
    spark, partitions, round_bits, run_length
):
    rows = edge_case_rows() + [
        (100 + n, random_text(n % 211 if n % 3 else 0, 5) + " " * (n % 4))
        for n in range(1500)
    ]

    groups_df = find_exact_duplicates(
        make_documents_df(spark, rows, partitions), round_bits, run_length
    )

    assert to_multiset(groups_df, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_sample_documents_and_digests_match_brute_force(
    spark, sample_corpus, sample_rows
):
    actual = queries.exact_copies(spark, sample_corpus).collect()

    assert Counter(row[:4] for row in actual) == brute_force_dedup(sample_rows)
    assert {row.doc_id: row.text_sha256 for row in actual} == {
        doc_id: hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        for doc_id, text in sample_rows
    }


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, random_text(n % 40, 4)) for n in range(200)]

    groups_df = find_exact_duplicates(
        make_documents_df(spark, rows, 5),
        digest=lambda text: F.unhex(F.substring(F.md5(text), 1, 1)),
    )

    assert to_multiset(groups_df, *RESULT_COLUMNS) == brute_force_dedup(rows)


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, edge_case_rows())

    deduplicated_df = drop_exact_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df, "doc_id", "text", "kept") == Counter(
        (*group[0], "mine") for group in brute_force_groups(edge_case_rows())
    )


def test_dedup_shuffles_texts_once(spark, sample_corpus, as_if_large, capsys):
    docs_df = read_corpus(spark, sample_corpus, "documents")
    keys_df = checkpoint(docs_df.select(row_key("text").alias("row_key")))

    filter_by_row_key(docs_df, row_key("text"), keys_df, once=True).explain()

    assert capsys.readouterr().out.count("Exchange") == len(["texts", "keys"])


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()
