"""Tests for each stage of the corpus pipeline. The email address is synthetic test data."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm.fragments import TOKEN_DTYPE

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "kept"]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, library_ids
):
    clean_texts = {
        doc_id: random_text(doc_id, 100 + 30 * doc_id) for doc_id in range(10, 40)
    }
    dirty_texts = {
        1: None,
        2: "too short",
        3: "again and " * 100,
        4: clean_texts[10].replace(" ", "  "),
        50: clean_texts[11],
        51: clean_texts[12] + " and one more line",
        52: random_text(52, 80) + " someone@mail.test",
    }
    rows = [
        (doc_id, text, "site") for doc_id, text in (clean_texts | dirty_texts).items()
    ] + [(13, clean_texts[13], "site")]
    docs = make_documents_df(spark, rows).withColumns(
        {"lang": F.lit("xx"), "n_chars": F.length("text").cast("bigint")}
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    sequences = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    doc_ids_by_stage = [to_multiset(df, "doc_id") for df in [docs, *stage_dfs]]
    assert all(df.columns == docs.columns for df in stage_dfs)
    assert [
        sorted(n for (n,) in before - after)
        for before, after in zip(doc_ids_by_stage, doc_ids_by_stage[1:])
    ] == [
        [1, 2, 3],
        [10, 13, 50],
        [51],
        [],
    ]
    expected_texts = {n: text for n, text in clean_texts.items() if n != 10} | {
        4: dirty_texts[4],
        52: random_text(52, 80) + " [EMAIL]",
    }
    assert to_multiset(stage_dfs[-1], *COLUMNS) == Counter(
        (n, text, "xx", "site", len(text), "mine") for n, text in expected_texts.items()
    )
    pieces = []
    for sequence in sequences:
        *piece_tokens, padding = np.split(
            np.frombuffer(sequence.token_ids, TOKEN_DTYPE), np.cumsum(sequence.lengths)
        )
        token_count = sum(sequence.lengths)
        assert padding.tolist() == [1] * (
            0 if token_count.bit_count() == 1 else 2048 - token_count
        )
        pieces += zip(sequence.doc_ids, sequence.starts, piece_tokens)
    for doc_id, text in expected_texts.items():
        packed = np.concatenate(
            [ids for piece_doc_id, _, ids in sorted(pieces) if piece_doc_id == doc_id]
        )
        assert packed.tolist() == [*library_ids(text), 1]


def test_near_dedup_keeps_one_full_row_per_cluster_of_edge_case_rows(spark):
    docs = make_documents_df(spark, edge_case_rows())

    deduped_df = corpus_pipeline.near_dedup(spark, docs, "")

    duplicates = Counter(
        [
            (None, random_text(1, 80)),
            (5, random_text(3, 70)),
            (7, random_text(5, 90) + "\n"),
        ]
    )
    assert deduped_df.columns == docs.columns
    assert (
        to_multiset(deduped_df, "doc_id", "text")
        == Counter(edge_case_rows()) - duplicates
    )


@pytest.mark.parametrize(
    ("name", "rows"), [("quality_rules", 9), ("exact_dedup", 9), ("personal_data", 15)]
)
def test_filter_stages_handle_edge_case_rows(spark, name, rows):
    docs = make_documents_df(spark, edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")

    assert (result.columns, len(result.collect())) == (docs.columns, rows)


def test_packing_handles_edge_case_rows(spark):
    sequences = corpus_pipeline.packing(
        spark, make_documents_df(spark, edge_case_rows()), ""
    ).collect()

    assert sum(sequence.starts.count(0) for sequence in sequences) == len(
        edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
