"""Read CSV files in parallel splits, tracking record order and supporting multiline quoted fields.

A line starts a record if it is preceded by an even number of quotes in its file. That count is not available within a
split, so each split counts its records for both parities. A window over one summary row per split then propagates the
quote parity across splits to select the correct count and assign record positions. Only the lines of multiline records
are grouped and concatenated.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.functions import text
from tickerloom.runtime import checkpoint

_SPLIT_KEY_COLUMNS = ["url", "split"]


def read_csv_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Return one row per CSV record with its file ``url``, zero-based ``position`` in the file, and string ``cells``.

    Records end in LF or CRLF, and blank lines between them are skipped. Quotes within a field are escaped by doubling.
    A file with an unclosed quote raises an error, since subsequent record boundaries cannot be determined.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("serial")
    file_window = Window.partitionBy("url").orderBy("split")
    raw_df = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("url"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
        F.regexp_count("value", F.lit('"')).alias("quotes"),
    )
    is_non_empty = ~F.col("line").isin("", "\r")
    counts_by_parity = [
        F.count_if(is_non_empty & (F.col("parity") == parity)).over(split_window)
        for parity in (0, 1)
    ]
    parity_df = raw_df.withColumn("parity", _before(F.col("quotes"), split_window) % 2)
    lines_df = checkpoint(parity_df.withColumn("opened", F.array(*counts_by_parity)))

    record_count = F.get("opened", F.col("carried").cast("int"))
    has_balanced_quotes = F.sum("quotes").over(Window.partitionBy("url")) % 2 == 0
    quote_error = F.raise_error(F.concat(F.lit("A quote is never closed in "), "url"))
    splits_df = checkpoint(
        lines_df.groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(F.sum("quotes").alias("quotes"), F.max("opened").alias("opened"))
        .withColumn(
            "carried",
            F.when(
                has_balanced_quotes, _before(F.col("quotes"), file_window) % 2
            ).otherwise(quote_error),
        )
        .select(
            *_SPLIT_KEY_COLUMNS,
            "carried",
            _before(record_count, file_window).alias("records_before")
        )
    )

    starts_outside_quotes = F.col("parity") == F.col("carried")
    is_single_line = starts_outside_quotes & (F.col("quotes") % 2 == 0)
    indexed_df = lines_df.join(splits_df, _SPLIT_KEY_COLUMNS).filter(
        is_non_empty | ~starts_outside_quotes
    )
    indexed_df = indexed_df.withColumn(
        "position", F.col("records_before") + record_count - 1
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "serial", "line")))
    multiline_df = (
        indexed_df.filter(~is_single_line)
        .groupBy("url", "position")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    records_df = (
        indexed_df.filter(is_single_line)
        .select(*multiline_df.columns)
        .union(multiline_df)
    )
    cells = F.transform(
        text.split_csv_line(F.regexp_replace("line", r"\r\z", "")), text.unquote
    )
    return records_df.select("url", "position", cells.alias("cells"))


def _before(count: Column, rows: WindowSpec) -> Column:
    return F.sum(count).over(rows) - count
