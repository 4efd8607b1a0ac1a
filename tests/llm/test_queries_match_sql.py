"""Compare corpus queries with their SQL equivalents, where available, and check that native operators avoid Python UDFs."""

import re

import duckdb
import pytest

from tests.llm.corpus import make_documents_df, make_pages_df
from tests.support import assert_same_rows
from tickerloom.llm import exact_dedup, quality, queries, url_filter
from tickerloom.runtime import checkpoint

QUERIES_WITH_SQL = [
    queries.exact_copies,
    queries.quality_verdicts,
    queries.infill_digests,
    queries.filter_interactions,
    queries.repeated_words,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, sample_corpus, query):
    with duckdb.connect() as conn:
        for table in ("documents", "labels"):
            conn.sql(f"CREATE VIEW {table} AS FROM '{sample_corpus}/{table}.parquet'")
        expected = conn.sql(queries.get_equivalent_sql(query.__name__)).to_arrow_table()

    actual = query(spark, sample_corpus).toArrow()

    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, tolerance=1e-7)


def test_dedup_and_filter_plans_have_no_python_udfs_or_cross_joins(
    spark, as_if_large, capsys, monkeypatch
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    for module in (exact_dedup, quality, url_filter):
        monkeypatch.setattr(module, "checkpoint", explain_and_checkpoint)
    docs = make_documents_df(spark, [(1, "a")])
    urls = make_pages_df(spark, [(1, "http://site.test/")])

    exact_dedup.drop_exact_duplicates(docs).explain()
    quality.drop_low_quality(docs).explain()
    url_filter.classify_urls(urls, urls).explain()

    plans = capsys.readouterr().out
    assert "ShuffledHashJoin [canonical_url" in plans
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plans)
