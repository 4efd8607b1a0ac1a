"""Test helpers for building small tables and comparing results."""

import csv
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators.daily import clean_quotes
from tickerloom.plans.catalog import load_equivalent_sql
from tickerloom.sinks.store import CommitLog
from tickerloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO-formatted UTC date or timestamp to epoch milliseconds."""
    return round(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing trailing columns are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_table(folder: Path, name: str, rows: list[tuple]) -> None:
    pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")


def make_df(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def quotes(spark: SparkSession, *rows: tuple, first_id: int = 1) -> DataFrame:
    """Build cleaned quotes from (asset, UTC time, price, market cap, volume) tuples, with ascending row IDs."""
    rows_with_ids = [
        (row_id, asset, epoch_ms(time), *values)
        for row_id, (asset, time, *values) in enumerate(rows, first_id)
    ]
    return clean_quotes(make_df(spark, "coin_history", rows_with_ids))


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run one of the library's SQL files in DuckDB against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(load_equivalent_sql(name)).to_arrow_table()


def sorted_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first and then by float values."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            repr(value) if not isinstance(value, float) else "" for value in row
        ], floats

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a relative tolerance."""

    def values_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(
                a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
            )
        return a == b

    actual, expected = sorted_tuples(actual), sorted_tuples(expected)
    differences = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_equal, a, b))
    ]
    assert differences[:3] == []
    assert len(actual) == len(expected)


def read_sheet_rows(folder: str) -> list[list[str]]:
    """Read the rows of a sheet's part files with the standard library CSV reader."""
    rows = []
    for part_file in sorted(Path(folder.removeprefix("file:")).glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.reader(csv_file)
    return rows


def measure_io_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the file bytes read and written by an action. In local mode, all tasks share one JVM's counters."""

    def get_byte_counts() -> list[int]:
        counters = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
                "file"
            )
        )
        return [counters.getLong(name) for name in ("bytesRead", "bytesWritten")]

    # Vectored reads bypass the counters, and a large read-ahead buffer would inflate them with unrequested bytes.
    fs_conf = spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        spark._jsc.hadoopConfiguration()
    ).getConf()
    original_buffer_size = fs_conf.get("io.file.buffer.size")
    fs_conf.set("io.file.buffer.size", "4096")
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    try:
        read_before, written_before = get_byte_counts()
        action()
        return get_byte_counts()[0] - read_before, get_byte_counts()[1] - written_before
    finally:
        fs_conf.set("io.file.buffer.size", original_buffer_size)
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


@contextmanager
def stopped_at(monkeypatch: pytest.MonkeyPatch, output_name: str) -> Iterator[None]:
    """Inject a failure just before the named output is committed, and expect the block to raise it."""
    original_commit = CommitLog._commit

    def commit_or_fail(output: CommitLog, **state) -> None:
        if output.path.endswith(f"/{output_name}"):
            raise OSError("stopped")
        original_commit(output, **state)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CommitLog, "_commit", commit_or_fail)
        yield
