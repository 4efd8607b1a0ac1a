"""Readers for published CSV sheets."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import text
from tickerloom.sources.csv_records import read_csv_records
from tickerloom.sources.folders import get_relative_path


class SheetFile(NamedTuple):
    """The path and series orientation of a CSV file with a header line.

    Series in 'columns' are labelled by the header, and those in 'rows' by their first cell. The first ``skip``
    columns, such as a date column, are ignored.
    """

    path: str
    series_in: Literal["columns", "rows"] = "columns"
    skip: int = 0


def read_series(spark: SparkSession, sheet: SheetFile) -> DataFrame:
    """Unpivot a sheet into one row per series cell: ``series_label``, zero-based ``position`` and ``value``.

    The value is null if the cell is empty, missing from a short line or not a finite number. If several series share
    a label, only the first is kept.
    """
    if sheet.series_in not in ("columns", "rows"):
        raise ValueError(
            f"Series lie in 'columns' or in 'rows', not in {sheet.series_in!r}."
        )
    lines = read_csv_records(spark, sheet.path).withColumn(
        "cells", F.slice("cells", sheet.skip + 1, F.size("cells"))
    )
    header_df = lines.filter("position = 0")
    data_df = lines.filter("position > 0")
    if sheet.series_in == "rows":
        series_df = data_df.groupBy(
            F.expr("coalesce(get(cells, 0), '') AS series_label")
        ).agg(F.expr("min_by(slice(cells, 2, size(cells)), position) AS cells"))
        cells_df = series_df.select(
            "series_label", F.posexplode("cells").alias("position", "cell")
        )
    else:
        column_names_df = header_df.select(
            F.posexplode("cells").alias("place", "title")
        )
        label_positions_df = column_names_df.groupBy(
            F.expr("coalesce(title, '') AS series_label")
        ).agg(F.min("place").alias("place"))
        with_width_df = data_df.withColumn(
            "width", header_df.select(F.size("cells")).scalar()
        )
        padded_cells = F.expr(
            "concat(cells, array_repeat(string(NULL), width - size(cells)))"
        )
        exploded_df = with_width_df.select(
            F.expr("position - 1 AS position"),
            F.posexplode(padded_cells).alias("place", "cell"),
        )
        # The labels come from a single header line, so they are small enough to broadcast.
        cells_df = exploded_df.join(F.broadcast(label_positions_df), "place")
    value = text.parse_decimal(F.col("cell"))
    return cells_df.select(
        "series_label", F.col("position").cast("bigint"), value.alias("value")
    )


def read_numeric_cells(
    spark: SparkSession, folder: str, text_columns: Mapping[str, list[int]]
) -> DataFrame:
    """Read the sheets ``<folder>/<sheet>.csv`` in a single scan, returning one row per numeric cell.

    ``text_columns`` maps each sheet to its non-numeric column indexes, with negative indexes counted from the end.
    The first listed column holds the row labels. Returns ``sheet``, ``row_no`` and ``column_no`` (zero-based over data
    rows and numeric columns), ``row_label``, ``column_name`` and ``cell_value``, which is null for an empty cell.
    """
    text_columns_map = F.create_map(
        *[F.lit(part) for entry in text_columns.items() for part in entry]
    )
    records = read_csv_records(
        spark, *[f"{folder}/{name}.csv" for name in text_columns]
    )
    lines = (
        records.withColumn(
            "sheet",
            F.regexp_replace(get_relative_path(spark, folder, "url"), r"\.csv\z", ""),
        )
        .withColumn(
            "texts",
            F.transform(
                text_columns_map[F.col("sheet")],
                lambda index: F.pmod(index, F.size("cells")),
            ),
        )
        .withColumn("row_label", F.expr("cells[texts[0]]"))
    )
    numeric_cells_sql = "posexplode(filter(cells, (cell, place) -> NOT array_contains(texts, place))) AS (column_no, cell)"
    cells_df = lines.selectExpr(
        "sheet", "position - 1 AS row_no", "row_label", numeric_cells_sql
    )
    # Each sheet has one header line, so the column names are small enough to broadcast.
    column_names_df = F.broadcast(
        cells_df.filter("row_no < 0").selectExpr(
            "sheet", "column_no", "cell AS column_name"
        )
    )
    return (
        cells_df.filter("row_no >= 0")
        .join(column_names_df, ["sheet", "column_no"])
        .selectExpr(
            "sheet",
            "row_no",
            "column_no",
            "row_label",
            "column_name",
            "try_cast(cell AS DOUBLE) AS cell_value",
        )
    )


def read_transposed(
    spark: SparkSession, path: str, labels: dict[str, str]
) -> DataFrame:
    """Transpose a sheet with metrics as rows and assets as columns into one row per asset.

    ``labels`` maps each output column to its row label. Asset names come from the header line;
    ``page_index`` is their zero-based position in it.
    """
    lines = read_csv_records(spark, path).withColumn(
        "label", F.expr("IF(position > 0, cells[0], NULL)")
    )
    cells_df = lines.selectExpr(
        "label", "posexplode(slice(cells, 2, size(cells))) AS (page_index, cell)"
    )
    metrics = [
        F.max(
            F.when(F.col("label") == row_label, F.col("cell").try_cast("double"))
        ).alias(column)
        for column, row_label in labels.items()
    ]
    assets = cells_df.groupBy("page_index").agg(
        F.expr("max(IF(label IS NULL, cell, '')) AS asset"), *metrics
    )
    return assets.select("asset", "page_index", *labels)
