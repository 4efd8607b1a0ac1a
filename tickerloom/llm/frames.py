"""Corpus table readers and join helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.operators.skew import hot_keys, add_salt

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

_MIN_ROWS_FOR_SALTING = 100


def read_corpus(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read ``<base_path>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can always decode the text."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words, defined as maximal runs of non-whitespace characters."""
    return F.regexp_extract_all(text, F.lit(r"\S++"), 0)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    spread_by: Column | str,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Run a many-to-one join of ``df`` to ``lookup_df``, tolerating arbitrary key skew in ``df``.

    Values of the first join key that would fill more than half a partition are salted by ``spread_by``.
    ``df`` is scanned three times, so it should be materialized or cheap to recompute.
    """
    skew_threshold = max(
        df.count() // (2 * shuffle_partitions(df)), _MIN_ROWS_FOR_SALTING
    )
    hot_keys_df = hot_keys(df, join_keys[0], skew_threshold)
    salt_values = F.explode(F.expr("sequence(0, coalesce(salts, 1) - 1)"))
    replicated = (
        lookup_df.join(hot_keys_df, join_keys[0], "left")
        .withColumn("salt", salt_values)
        .drop("salts")
    )
    hinted = replicated.hint(strategy) if strategy else replicated
    return (
        add_salt(df, hot_keys_df, spread_by)
        .join(hinted, [*join_keys, "salt"], how)
        .drop("salt")
    )


def row_key(*content_cols: Column | str) -> Column:
    """Build a key from the id and a content hash, to join results back to rows even if ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(*content_cols).alias("content"),
    )


def filter_by_row_key(
    docs: DataFrame, key: Column, keep_df: DataFrame, once: bool = False
) -> DataFrame:
    """Return the full rows whose ``key`` is in ``keep_df.row_key``. If ``once`` is set, keep one row per key.

    The rows to keep are determined on narrow rows, so this is the only shuffle of the full texts.
    """
    # Struct keys that differ in nullability get a cast, and the window and the join would each need a shuffle.
    df = docs.select(key.cast("string").alias("row_key"), F.struct("*").alias("row"))
    if once:
        dedup_window = Window.partitionBy("row_key").orderBy(
            F.xxhash64(F.col("row").cast("string"))
        )
        df = df.withColumn("copy", F.row_number().over(dedup_window)).filter("copy = 1")
    return df.join(
        keep_df.select(F.col("row_key").cast("string")).distinct(),
        "row_key",
        "left_semi",
    ).select("row.*")
