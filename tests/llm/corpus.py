"""Helpers for building small test corpora."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """kept keep_id digest row_key row row_no salt salts count copy lane claim host words windows lines
    spans token_ids start length offset sequence_id rank piece chunk node component_id shard block rule fit""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from uniformly sampled synthetic words, so that different texts have minimal overlap."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "nu", "per", "sta", "é", "vo", "ri", "den"]
    return " ".join(
        "".join(syllables[int(d)] for d in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows with nulls, whitespace, ties, duplicate rows and IDs, multibyte and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (None, None),
        (None, random_text(1, 80)),
        (None, random_text(2, 80)),
        (4, random_text(1, 80)),
        (5, random_text(3, 70)),
        (5, random_text(3, 70)),
        (6, random_text(4, 60)),
        (6, random_text(5, 90)),
        (7, random_text(5, 90) + "\n"),
        (-8, "😀 漢字\u00a0かな\u2003é\u0085x \x00 <|endoftext|> İ ß"),
        (2**62, "one"),
        (9, random_text(6, 60_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns with conflicting names."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return _make_df_with_conflicting_columns(spark, schema, rows, partitions)


def make_pages_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (page_id, url) or (page_id, url, html) rows, adding columns with conflicting names."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return _make_df_with_conflicting_columns(spark, schema, rows, partitions)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def _make_df_with_conflicting_columns(
    spark: SparkSession, schema: pa.Schema, rows: list[tuple], partitions: int
) -> DataFrame:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )
