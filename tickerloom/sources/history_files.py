"""Read per-asset history CSV files from an archive table or a folder.

Both sources produce rows of (file_path, market, asset, flaw, header, line_no, line). An unrecognized ('stray'),
unreadable or empty file produces a single row with that error in ``flaw``. Lines are parsed independently, so a
malformed line does not affect the others and each stock file can have its own schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.functions import file_names, text
from tickerloom.runtime import checkpoint
from tickerloom.sources.folders import (
    UNREADABLE,
    coalesce_scan,
    get_file_listing,
    get_relative_path,
    read_with_retries,
    create_tolerant_reader,
    read_whole_files,
)

MARKETS = ("coin", "stock")
HISTORY_FOLDER_TEMPLATE = "data/{market}_histories"

# Rejection reason for the first line of a valid file.
HEADER = "header"

_FILE_KEY_COLUMNS = ["file_path", "market", "asset"]
_ARCHIVE_PATH_REGEX = r"\Adata/(coin|stock)_histories/\1_history_24h_([^/]+)\.csv\z"
_ANY_DEPTH_PATH_REGEX = r"(?:\A|/)(coin|stock)_history_24h_([^/]+)\.csv\z"

# Spark strips the byte order mark, so the bytes read can be this much less than the file size.
_BOM_BYTES = 3

# Files up to this size (about ten years of daily quotes) are read without splitting.
WHOLE_FILE_BYTES = 1 << 18


def get_file_pattern(market: str) -> str:
    return f"{market}_history_24h_?*.csv"


def add_market_and_asset(rows: DataFrame, folder: str) -> DataFrame:
    """Add ``market`` and ``asset`` from ``file_path``, restoring asset names that were encoded or shortened on export."""
    spark = rows.sparkSession
    parsed_df = _parse_file_path(rows, _ANY_DEPTH_PATH_REGEX).withColumn(
        "asset", file_names.decode_asset(F.col("asset"))
    )
    candidate_paths = [
        f"{base_dir}/{file_names.LONG_NAMES_DIR}/{market}"
        for market in MARKETS
        for base_dir in (
            folder,
            f"{folder}/{HISTORY_FOLDER_TEMPLATE.format(market=market)}",
        )
    ]
    if not (
        lookup_paths := [
            path for path in candidate_paths if Location(spark, path).exists()
        ]
    ):
        return parsed_df
    long_names_df = (
        spark.read.schema("asset STRING, in_full STRING")
        .parquet(*lookup_paths)
        .distinct()
    )
    return (
        parsed_df.join(long_names_df, "asset", "left")
        .withColumn("asset", F.coalesce("in_full", "asset"))
        .drop("in_full")
    )


def read_archive_lines(
    history_files: DataFrame, market: str | None = None
) -> DataFrame:
    """Return the lines of each file's latest version, optionally for one market. Null text marks a file as unreadable."""
    parsed_df = _parse_file_path(history_files, _ARCHIVE_PATH_REGEX)
    # Partitioning the window by market lets Spark push a later market filter below the shuffle.
    recency_window = Window.partitionBy("market", "file_path").orderBy(
        F.desc("written_at"), F.desc("file_id")
    )
    latest_df = (
        (parsed_df.filter(F.col("market") == market) if market else parsed_df)
        .withColumn(
            "flaw",
            _classify_file_error(
                is_unreadable=F.isnull("csv_text"), is_empty=F.col("csv_text") == ""
            ),
        )
        .withColumn("csv_text", F.expr("nvl2(flaw, '', csv_text)"))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter("recency = 1")
        .select(
            *_FILE_KEY_COLUMNS, "flaw", F.split("csv_text", r"\r?\n").alias("lines")
        )
        .withColumn("header", text.split_csv_line(F.get("lines", 0)))
    )
    lines = latest_df.select(
        *_FILE_KEY_COLUMNS,
        "flaw",
        "header",
        F.posexplode_outer("lines").alias("line_no", "line"),
    )
    return lines.withColumn("line_no", F.expr("line_no + 1"))


def read_folder_lines(
    spark: SparkSession, folder: str, market: str | None = None
) -> DataFrame:
    """Recursively read lines from ``<market>_history_24h_<asset>.csv`` files, or from all files if no market is given.

    Small files are read whole, so assigning line numbers and headers needs no shuffle. Large files are read as parallel
    splits, where a line's number is its position in the split plus the line count of the preceding splits.
    If the bytes read do not match the file size, the read is retried. A file that fails every attempt is marked
    unreadable and all of its lines are discarded. Unrecognized files are never opened.
    """
    listing_df = read_whole_files(
        spark, folder, get_file_pattern(market) if market else "*"
    )
    files_df = add_market_and_asset(get_file_listing(listing_df, folder), folder)
    small_files_df = files_df.filter(f"size <= {WHOLE_FILE_BYTES}")
    large_files_df = files_df.filter(f"size > {WHOLE_FILE_BYTES}")
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    small_scan_df, large_scan_df = (
        listing_df.filter(~is_large).withColumn(
            "file_path", get_relative_path(spark, folder)
        ),
        None,
    )
    if not listing_df.filter(is_large).select("length").isEmpty():
        scan_df = create_tolerant_reader(
            spark, get_file_pattern(market or "{coin,stock}")
        ).text(folder, lineSep="\n")
        large_scan_df = scan_df.filter(is_large).withColumn(
            "file_path", get_relative_path(spark, folder)
        )

    def attempt_read(file_filter: Column) -> tuple[DataFrame, DataFrame]:
        if large_scan_df is None:
            return _read_small_files(
                small_scan_df.filter(file_filter),
                small_files_df.filter(file_filter),
                folder,
            )
        large_lines_df, large_failed_df = _read_large_files(
            large_scan_df.filter(file_filter),
            large_files_df.filter(file_filter),
            folder,
        )
        small_lines_df, small_failed_df = _read_small_files(
            small_scan_df.filter(file_filter),
            small_files_df.filter(file_filter),
            folder,
        )
        return large_lines_df.unionByName(small_lines_df), large_failed_df.unionByName(
            small_failed_df
        )

    return read_with_retries(attempt_read)


def _read_small_files(
    scan_df: DataFrame, files_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Make one attempt to read small files. Return (rows of readable files, rows of unreadable files)."""
    complete_df = scan_df.filter(
        F.col("file_path").rlike(_ANY_DEPTH_PATH_REGEX)
    ).filter("length(content) = _metadata.file_size")
    strip_bom_sql = f"IF(startswith(content, X'EFBBBF'), substr(content, {_BOM_BYTES + 1}), content)"
    decoded_df = complete_df.selectExpr(
        "file_path", f"string({strip_bom_sql}) AS csv_text"
    ).filter("csv_text != ''")
    contents_df = checkpoint(add_market_and_asset(coalesce_scan(decoded_df), folder))

    is_empty = F.col("size") == 0
    errors_df = files_df.join(contents_df, "file_path", "left_anti").withColumn(
        "flaw", _classify_file_error(~is_empty, is_empty)
    )
    terminated_text = F.expr(
        r"IF(endswith(csv_text, '\n'), csv_text, concat(csv_text, '\n'))"
    )
    numbered_df = (
        contents_df.select(
            *_FILE_KEY_COLUMNS,
            F.split(F.replace(terminated_text, F.lit("\r\n"), F.lit("\n")), "\n").alias(
                "lines"
            ),
        )
        .withColumns(
            {
                "flaw": F.lit(None).cast("string"),
                "header": text.split_csv_line(F.get("lines", 0)),
            }
        )
        .selectExpr(
            *_FILE_KEY_COLUMNS,
            "flaw",
            "header",
            "posexplode(slice(lines, 1, size(lines) - 1)) AS (place, line)",
        )
        .selectExpr(
            *_FILE_KEY_COLUMNS, "flaw", "header", "place + 1L AS line_no", "line"
        )
    )
    return _split_failed_reads(
        numbered_df,
        checkpoint(errors_df.selectExpr(*_FILE_KEY_COLUMNS, "flaw", "1L AS line_no")),
    )


def _read_large_files(
    scan_df: DataFrame, files_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Make one attempt to read large files in splits. Return (rows of readable files, rows of unreadable files)."""
    lines = checkpoint(
        scan_df.select(
            F.expr("_metadata.file_path AS url"),
            F.expr("_metadata.file_block_start AS split"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
            F.expr("octet_length(value) + 1 AS bytes"),
        )
    )
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("split")
    is_complete = (
        F.sum("bytes")
        .over(file_window)
        .between(F.col("size") - _BOM_BYTES, F.col("size") + 1)
    )
    is_empty = F.col("size") == 0
    splits_df = checkpoint(
        lines.groupBy("url", "split")
        .agg(
            F.count("*").alias("lines"),
            F.sum("bytes").alias("bytes"),
            F.max("serial").alias("last_serial"),
            F.min_by("line", "serial").alias("first_line"),
        )
        .withColumn(
            "file_path", get_relative_path(files_df.sparkSession, folder, "url")
        )
        .join(files_df, "file_path", "right")
        .select(
            *_FILE_KEY_COLUMNS,
            _classify_file_error(~F.coalesce(is_complete, is_empty), is_empty).alias(
                "flaw"
            ),
            "url",
            "split",
            text.split_csv_line(F.first("first_line").over(ordered_window)).alias(
                "header"
            ),
            (F.sum("lines").over(ordered_window) - F.col("last_serial")).alias(
                "offset"
            ),
        )
    )
    errors_df = (
        splits_df.filter("flaw IS NOT NULL")
        .selectExpr(*_FILE_KEY_COLUMNS, "flaw", "1L AS line_no")
        .distinct()
    )
    valid_df = lines.join(splits_df.filter("flaw IS NULL"), ["url", "split"])
    numbered_df = valid_df.selectExpr(
        *_FILE_KEY_COLUMNS, "flaw", "header", "serial + offset AS line_no", "line"
    )
    return _split_failed_reads(numbered_df, errors_df)


def _split_failed_reads(
    numbered_df: DataFrame, errors_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    has_failed = F.col("flaw") == UNREADABLE
    return numbered_df.unionByName(
        errors_df.filter(~has_failed), allowMissingColumns=True
    ), errors_df.filter(has_failed)


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's sorted, comma-separated ``field_names``, record count and non-empty cell count."""
    is_record = F.expr("line_no > 1 AND line != ''")
    non_empty_count = F.size(
        F.array_remove(F.array_remove(text.split_csv_line("line"), ""), '""')
    )
    counts_df = lines.groupBy("file_path").agg(
        F.count_if(is_record).alias("row_count"),
        F.sum(F.when(is_record, non_empty_count).otherwise(0)).alias("filled_cells"),
    )
    header_names = F.transform(
        "header", lambda name: text.unescape_line_breaks(text.unquote(name))
    )
    field_names = F.array_join(F.sort_array(header_names), ",").alias("field_names")
    return (
        lines.filter("line_no = 1")
        .select("file_path", "asset", field_names)
        .join(counts_df, "file_path")
    )


def type_coin_lines(lines: DataFrame) -> DataFrame:
    """Parse coin lines into typed columns by position, ignoring the header names.

    ``reason`` is null for valid lines. For a file's first line it is 'header', or the file-level error if there is one.
    """
    fields_df = lines.filter("line_no = 1 OR line != ''").withColumn(
        "fields", F.split("line", ",")
    )
    typed_df = fields_df.withColumns(
        {
            "unix_ms": text.parse_integer(F.get("fields", 0)),
            "price": text.parse_decimal(F.get("fields", 1)),
            "market_cap": text.parse_decimal(F.get("fields", 2)),
            "volume": text.parse_decimal(F.get("fields", 3)),
            "date": text.parse_date_from_timestamp(F.get("fields", 4)),
        }
    )
    reason = (
        F.when(F.col("line_no") == 1, HEADER)
        .when(F.size("fields") != 5, "wrong_field_count")
        .when(F.isnull("unix_ms"), "bad_unix")
        .when(F.isnull("date"), "bad_time")
    )
    return _add_rejection_reason(typed_df, reason)


def type_stock_lines(lines: DataFrame) -> DataFrame:
    """Parse stock lines into typed columns by header name, adding ``reason`` as in ``type_coin_lines``.

    A file without a date or close column returns only its first line, with the reason 'missing_column'.
    """

    def find_column_position(name: str) -> Column:
        positions = [
            F.nullifzero(F.array_position("header", header_name))
            for header_name in (name, f'"{name}"')
        ]
        return F.least(*positions).cast("int")

    def get_field(position_column: str) -> Column:
        return text.unquote(F.try_element_at("fields", position_column))

    indexed_df = lines.withColumns(
        {
            "date_place": find_column_position("date"),
            "close_place": find_column_position("close"),
        }
    )
    has_required_columns = F.expr("date_place IS NOT NULL AND close_place IS NOT NULL")
    typed_df = (
        indexed_df.filter(
            (F.col("line_no") == 1) | (has_required_columns & (F.col("line") != ""))
        )
        .withColumn("fields", text.split_csv_line("line"))
        .withColumn("trade_date", text.parse_date(get_field("date_place")))
        .withColumn("close_price", text.parse_decimal(get_field("close_place")))
    )
    reason = (
        F.when(~has_required_columns, "missing_column")
        .when(F.col("line_no") == 1, HEADER)
        .when(F.size("fields") != F.size("header"), "wrong_field_count")
        .when(F.isnull("trade_date"), "bad_date")
    )
    return _add_rejection_reason(typed_df, reason).drop("date_place", "close_place")


def audit_files(
    coin_lines: DataFrame, stock_lines: DataFrame, strays: DataFrame
) -> DataFrame:
    """Return each file's ``status``, line counts and last date, given parsed lines and the rows of unrecognized files."""
    classified_df = (
        coin_lines.select(*_FILE_KEY_COLUMNS, "line_no", "reason", "date")
        .union(
            stock_lines.select(*_FILE_KEY_COLUMNS, "line_no", "reason", "trade_date")
        )
        .union(
            strays.selectExpr(
                *_FILE_KEY_COLUMNS, "line_no", "flaw", "CAST(NULL AS DATE)"
            )
        )
    )
    file_stats_df = classified_df.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.expr(f"max(IF(line_no = 1, nullif(reason, '{HEADER}'), NULL)) AS flaw"),
        F.expr("count_if(reason IS NULL) AS good"),
        F.expr("count_if(reason IS NOT NULL AND line_no > 1) AS bad"),
        F.expr("max(IF(reason IS NULL, date, NULL)) AS last_date"),
    )
    return file_stats_df.selectExpr(
        *_FILE_KEY_COLUMNS,
        "coalesce(flaw, IF(good > 0, 'loaded', 'no_rows')) AS status",
        "IF(flaw IS NULL, good, NULL) AS good_lines",
        "IF(flaw IS NULL, bad, NULL) AS bad_lines",
        "last_date",
    )


def _parse_file_path(files_df: DataFrame, pattern: str) -> DataFrame:
    """Extract ``market`` and ``asset`` from ``file_path``. Both are null if the path does not match the pattern."""
    market, asset = (
        F.nullif(F.regexp_extract("file_path", pattern, group), F.lit(""))
        for group in (1, 2)
    )
    return files_df.withColumns({"market": market, "asset": asset})


def _classify_file_error(is_unreadable: Column, is_empty: Column) -> Column:
    return (
        F.when(F.isnull("market"), "stray")
        .when(is_unreadable, UNREADABLE)
        .when(is_empty, "empty")
    )


def _add_rejection_reason(typed_df: DataFrame, reason: Column) -> DataFrame:
    """Add the ``reason`` column and keep the raw text only for rejected lines."""
    # The generator blocks predicate pushdown on the reason, which would split and parse each line again.
    classified_df = typed_df.withColumn(
        "reason", F.explode(F.array(F.coalesce("flaw", reason)))
    )
    return classified_df.withColumn("line", F.expr("nvl2(reason, line, NULL)")).drop(
        "flaw", "header", "fields"
    )
