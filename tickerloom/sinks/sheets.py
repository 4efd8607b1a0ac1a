"""CSV sheet writers for spreadsheets and the front end."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.functions.text import format_csv_line
from tickerloom.functions.times import utc_text
from tickerloom.runtime import create_small_dataframe

# Escape quotes by doubling and preserve whitespace, so free text round-trips through any standard CSV reader.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Writable(Protocol):
    def write(self, path: str) -> None: ...


@dataclass(frozen=True)
class Sheet:
    """Rows in output order. ``is_one_file`` marks a single-file sheet whose size is bounded by the date range."""

    rows: DataFrame
    header: bool = True
    is_one_file: bool = False

    def write(self, path: str) -> None:
        self.rows.write.options(header=self.header, **CSV_OPTIONS).csv(path)


@dataclass(frozen=True)
class RaggedSheet:
    """CSV rows with a variable number of ``cells``, partitioned into subfolders by ``split_by``."""

    rows: DataFrame
    split_by: str

    def write(self, path: str) -> None:
        # Spark's CSV writer pads all rows to the same width, so write preformatted lines as text.
        self.rows.select(self.split_by, format_csv_line("cells")).write.partitionBy(
            self.split_by
        ).text(path)
        Location(self.rows.sparkSession, path).change_endings(
            "*/part-*", ".txt", ".csv"
        )


@dataclass(frozen=True)
class SingleFileSheet:
    """A sheet of any size published as one file: a ``header`` row and data ``lines``, both with a ``cells`` column.

    Rows are sorted by ``place`` and formatted in parallel. Publishing then concatenates the part files.
    """

    header: DataFrame
    lines: DataFrame

    def write(self, path: str) -> None:
        combined_df = self.lines.unionByName(self.header, allowMissingColumns=True)
        combined_df.orderBy(F.asc_nulls_first("place")).select(
            format_csv_line("cells")
        ).write.text(path)


def is_one_file(sheet: Writable) -> bool:
    return isinstance(sheet, SingleFileSheet) or (
        isinstance(sheet, Sheet) and sheet.is_one_file
    )


def build_table_sheet(
    df: DataFrame, order_by: Sequence[str], headers: dict[str, str] | None = None
) -> SingleFileSheet:
    """Build a sheet of all rows. ``headers`` selects and labels the columns; the default is all columns by name."""
    headers = headers or dict(zip(df.columns, df.columns))
    header_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(list(headers.values())).alias("cells")
    )
    cells = F.array(*[F.col(name).cast("string") for name in headers])
    return SingleFileSheet(
        header_df, df.select(cells.alias("cells"), F.struct(*order_by).alias("place"))
    )


def build_series_sheet(
    series_df: DataFrame, dates_df: DataFrame, label_col: str, value_col: str
) -> SingleFileSheet:
    """Pivot to one labelled row per series and one column per date, ascending. Every series must cover every date."""

    def collect_cells(first_cell: Column, column: str) -> Column:
        sorted_values = F.sort_array(
            F.collect_list(F.struct("date", F.col(column).alias("value")))
        )["value"]
        return F.concat(F.array(first_cell), sorted_values.cast("array<string>")).alias(
            "cells"
        )

    lines_df = (
        series_df.groupBy(label_col)
        .agg(collect_cells(F.col(label_col), value_col))
        .withColumnRenamed(label_col, "place")
    )
    return SingleFileSheet(
        dates_df.agg(collect_cells(F.lit(label_col), "date")), lines_df
    )


def build_wide_sheet(
    df: DataFrame, headers: dict[str, str | None], order_by: str
) -> Sheet:
    """Build a single-file sheet with one row per date or metric and the columns listed in ``headers``.

    Headers come from asset names, which may differ only in case. Spark rejects these as duplicate column names,
    so the headers are written as the first data row.
    """
    header_df = create_small_dataframe(
        df.sparkSession,
        **{name: pa.array([header], "string") for name, header in headers.items()},
    )
    lines_df = df.selectExpr(
        *[f"CAST({name} AS STRING) AS {name}" for name in headers],
        f"{order_by} AS place",
    )
    combined_df = lines_df.unionByName(header_df, allowMissingColumns=True).repartition(
        1
    )
    sorted_df = combined_df.sortWithinPartitions(F.asc_nulls_first("place")).drop(
        "place"
    )
    return Sheet(sorted_df, header=False, is_one_file=True)


def last_updated(spark: SparkSession) -> dict[str, Sheet]:
    """Build the sheet that records when a page was generated, in UTC."""
    now = utc_text("unix_millis(current_timestamp())").alias("Last Updated")
    return {
        "last_updated": Sheet(
            spark.range(1, numPartitions=1).select(now), is_one_file=True
        )
    }
