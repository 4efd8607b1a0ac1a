"""Threshold rules on the series in CSV sheets.

A rule is a row of (sheet, series_label, row_index, is_standard_threshold, threshold). Sheets are in long format,
with one row per cell, so there is no limit on the number of series or their length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import sample_stddev

RULE_KEY_COLUMNS = ["sheet", "series_label", "row_index"]
_SERIES_KEY_COLUMNS = ["sheet", "series_label"]


def evaluate_sheet_rules(rules: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``threshold``, ``current_level`` and ``triggered`` flag.

    ``cells`` is the output of ``sources.sheets.read_series`` plus a ``sheet`` name column. The level is the cell at
    the zero-based ``row_index``; negative indices count from the end, and null defaults to -1. The level is null if
    the cell is empty or the cell, series or sheet does not exist. A standard rule instead reports the series' sample
    standard deviation, with twice that as its threshold. A rule triggers when its level is strictly above its
    threshold, and never if either value is null.
    """
    series_stats = cells.groupBy(*_SERIES_KEY_COLUMNS).agg(
        F.count("*").alias("length"), sample_stddev("value").alias("deviation")
    )
    with_stats = (
        rules.select(*RULE_KEY_COLUMNS, "is_standard_threshold", "threshold")
        .distinct()
        .join(series_stats, _SERIES_KEY_COLUMNS, "left")
    )
    with_positions = with_stats.withColumn(
        "position",
        F.expr("IF(row_index >= 0, row_index, length + coalesce(row_index, -1))"),
    )
    levels = with_positions.join(
        cells, [*_SERIES_KEY_COLUMNS, "position"], "left"
    ).selectExpr(
        *RULE_KEY_COLUMNS,
        "IF(is_standard_threshold, 2 * deviation, threshold) AS threshold",
        "IF(is_standard_threshold, deviation, value) AS current_level",
    )
    return levels.withColumn("triggered", F.expr("(current_level > threshold) IS TRUE"))


def build_series_rules(
    series: DataFrame, row_index: int = -1, threshold: float | None = None
) -> DataFrame:
    """Build one rule per distinct (sheet, series_label). Omitting ``threshold`` creates standard rules."""
    return (
        series.select(*_SERIES_KEY_COLUMNS)
        .distinct()
        .withColumns(
            {
                "row_index": F.lit(row_index),
                "is_standard_threshold": F.lit(threshold is None),
                "threshold": F.lit(threshold).cast("double"),
            }
        )
    )
