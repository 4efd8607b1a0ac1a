"""Shared helpers for coin and stock API responses: JSON parsing, pull status and latest-pull selection."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.times import utc_timestamp
from tickerloom.operators.skew import filter_by_keys, reduce_selected_keys
from tickerloom.runtime import checkpoint
from tickerloom.sources.folders import (
    UNREADABLE,
    get_relative_path,
    read_with_retries,
    create_tolerant_reader,
)

USABLE = "usable"
IS_USABLE = f"status = '{USABLE}'"

# Columns that identify a pull's asset and order the pulls of that asset.
PULL_KEY_COLUMNS = ["asset", "fetched_at", "pull_id"]

_SENTINEL_FIELD = f"seal_{secrets.token_hex(16)}"

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt'
)"""


def read_landed_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read files ``<folder>/<asset>/<any name>.json`` as rows of a payload table.

    The modification time is used as ``fetched_at``. A file that fails every read attempt becomes a pull with a null body,
    marked ``unreadable``. That pull gets a separate ID, so the file is still treated as new once it becomes readable.
    """
    files_df = (
        create_tolerant_reader(spark, "*.json").format("binaryFile").load(f"{folder}/*")
    )
    payloads = (
        files_df.withColumn("file_path", get_relative_path(spark, folder))
        .filter("size(split(file_path, '/')) = 2")
        .select(
            "file_path",
            F.xxhash64("path", "modificationTime").alias("pull_id"),
            F.element_at(F.split("path", "/"), -2).alias("asset"),
            utc_timestamp("unix_millis(modificationTime)").alias("fetched_at"),
            F.lit(None).cast("int").alias("http_status"),
            F.col("content").cast("string").alias("body"),
        )
    )

    def attempt_read(file_filter: Column) -> tuple[DataFrame, DataFrame]:
        loaded_df = checkpoint(
            payloads.filter(file_filter).withColumn(UNREADABLE, F.lit(False))
        )
        failed_df = (
            payloads.filter(file_filter)
            .drop("body")
            .join(loaded_df, "pull_id", "left_anti")
        )
        return loaded_df, failed_df.withColumns(
            {"pull_id": F.xxhash64("pull_id"), UNREADABLE: F.lit(True)}
        )

    return read_with_retries(attempt_read).drop("file_path")


def _parse_with_sentinel(body_sql: str, fields_ddl: str) -> str:
    """Build SQL that parses the body in an array followed by a sentinel, since from_json ignores trailing content.

    The sentinel is the second element only if the body is exactly one JSON value. The array and sentinel
    field names are random, so a body cannot spoof them.
    """
    envelope_sql = f"""concat('{{"{_SENTINEL_FIELD}":[', {body_sql}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    schema = f"{_SENTINEL_FIELD} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_FIELD}: BOOLEAN>>, corrupt STRING"
    return f"from_json({envelope_sql}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _unwrap_envelope(envelope_sql: str) -> str:
    items_sql = f"{envelope_sql}.{_SENTINEL_FIELD}"
    return f"IF({envelope_sql}.corrupt IS NULL AND get({items_sql}, 1).{_SENTINEL_FIELD}, get({items_sql}, 0), NULL)"


def parse_bodies(
    payloads: DataFrame,
    fields_ddl: str,
    is_valid_sql: str,
    invalid_status: str,
    body_sql: str = "body",
) -> DataFrame:
    """Parse each body into ``response`` using the ``fields_ddl`` schema, and add the pull's ``status``.

    The status is 'unreadable', 'no_body', 'bad_json', ``invalid_status`` for a JSON object that violates the schema
    or ``is_valid_sql``, or otherwise 'usable'. The HTTP status is ignored because errors can also return 200.
    """
    # The generator blocks predicate pushdown, so each body is parsed only once.
    parsed_df = payloads.withColumn(
        "envelope",
        F.expr(f"explode(array({_parse_with_sentinel(body_sql, fields_ddl)}))"),
    )
    any_object_sql = _parse_with_sentinel("body", "any_field: STRING")
    is_unreadable_sql = UNREADABLE if UNREADABLE in payloads.columns else "false"
    status_sql = f"""CASE
        WHEN {is_valid_sql} THEN '{USABLE}'
        WHEN {is_unreadable_sql} THEN '{UNREADABLE}'
        WHEN body IS NULL OR NOT body RLIKE r'(?U)\\S' THEN 'no_body'
        WHEN exists(array({any_object_sql}), whole -> {_unwrap_envelope("whole")} IS NOT NULL) THEN '{invalid_status}'
        ELSE 'bad_json'
    END"""
    responses_df = parsed_df.withColumn(
        "response", F.expr(_unwrap_envelope("envelope"))
    ).drop("envelope")
    return responses_df.withColumn("status", F.expr(status_sql))


def drop_successful_bodies(classified_df: DataFrame) -> DataFrame:
    """Return the metadata of classified pulls, keeping the body only for failed pulls."""
    return classified_df.selectExpr(
        "pull_id",
        "asset",
        "fetched_at",
        "http_status",
        "status",
        f"IF({IS_USABLE}, NULL, body) AS body",
    )


def get_latest_pulls(pulls: DataFrame) -> DataFrame:
    """Return the latest pull for each asset, ordered by (fetched_at, pull_id)."""
    latest_df = pulls.groupBy("asset").agg(
        F.max(F.struct("fetched_at", "pull_id")).alias("pull")
    )
    return latest_df.select("asset", "pull.*")


def get_newer_pulls(pulls: DataFrame, known_pulls: DataFrame) -> DataFrame:
    """Return each asset's latest pull if it is newer than all of that asset's ``known_pulls``."""
    latest_known_df = get_latest_pulls(known_pulls).select(
        "asset", F.struct("fetched_at", "pull_id").alias("known")
    )
    joined_df = get_latest_pulls(pulls).join(latest_known_df, "asset", "left")
    return joined_df.filter(
        "known IS NULL OR struct(fetched_at, pull_id) > known"
    ).drop("known")


def get_payloads_for_pulls(payloads: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return one payload row for each given pull. Payloads are pre-filtered by pull ID before deduplication."""
    return reduce_selected_keys(
        payloads, pulls.select("pull_id"), lambda df: df.dropDuplicates(["pull_id"])
    )


def exclude_known_pulls(payloads: DataFrame, known_pulls: DataFrame) -> DataFrame:
    """Return the payload rows that are not in ``known_pulls``, comparing only ``pull_id``."""
    return filter_by_keys(
        payloads,
        checkpoint(
            payloads.select("pull_id").join(known_pulls, "pull_id", "left_anti")
        ),
    )
