"""Read the Parquet input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

_PAYLOAD_SCHEMA = "pull_id BIGINT, asset STRING, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"

SCHEMAS = {
    "coin_history": (
        "row_id BIGINT, asset STRING, unix_ms BIGINT, price DOUBLE, market_cap DOUBLE, volume DOUBLE, "
        "utc_text STRING, loaded_at TIMESTAMP_NTZ"
    ),
    "stock_history": (
        "row_id BIGINT, asset STRING, trade_date DATE, open_price DOUBLE, high_price DOUBLE, "
        "low_price DOUBLE, close_price DOUBLE, adj_close DOUBLE, volume DOUBLE, loaded_at TIMESTAMP_NTZ"
    ),
    "coin_payloads": _PAYLOAD_SCHEMA,
    "stock_payloads": _PAYLOAD_SCHEMA,
    "history_files": "file_id BIGINT, file_path STRING, written_at TIMESTAMP_NTZ, csv_text STRING",
    "assets": "asset STRING, market STRING, kind STRING",
    "page_assets": "page_name STRING, list_pos INT, asset STRING",
    "watchlists": "list_id BIGINT, list_pos INT, asset STRING",
    "anomaly_rules": (
        "rule_id BIGINT, metric STRING, feed STRING, asset STRING, series_label STRING, "
        "is_standard_threshold BOOLEAN, threshold DOUBLE, row_index INT, description STRING, "
        "recipients ARRAY<STRING>"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def get_table_fingerprint(spark: SparkSession, folder: str, name: str) -> str:
    """Return a hash that changes whenever a table file is added, removed or rewritten. Only file metadata is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{folder}/{name}.parquet")
    )
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file through a glob, so wrap the name in braces.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
