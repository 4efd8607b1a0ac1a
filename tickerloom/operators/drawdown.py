"""Drawdowns from the all-time high. All price inputs must have one row per asset and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import drawdown
from tickerloom.operators.daily import asset_date_window
from tickerloom.operators.lists import get_list_members
from tickerloom.operators.reshape import pivot_assets
from tickerloom.operators.skew import salted_join

# Metric -> row label on the drawdown page.
METRIC_LABELS = {
    "current_price": "current_price (usd)",
    "ath_price": "ath_price (usd)",
    "percent_drawdown": "percent_drawdown",
}
METRICS = tuple(METRIC_LABELS)


def compute_current_drawdowns(prices: DataFrame) -> DataFrame:
    """Return each asset's latest date, price on that date (even if null), all-time high and drawdown."""
    summary = prices.groupBy("asset").agg(
        F.max("date").alias("as_of"),
        F.max_by("price", "date").alias("current_price"),
        F.max("price").alias("ath_price"),
    )
    return summary.withColumn(
        "percent_drawdown", drawdown("current_price", "ath_price")
    )


def unpivot_metrics(drawdowns: DataFrame) -> DataFrame:
    """Unpivot the three metrics into rows of (asset, as_of, series_label, level)."""
    return drawdowns.unpivot(["asset", "as_of"], list(METRICS), "series_label", "level")


def drawdown_sheet(drawdowns: DataFrame, assets: Sequence[str]) -> DataFrame:
    """Build three labelled metric rows, with one ``level_<position>`` column per listed asset."""
    labels = F.create_map(
        *[F.lit(text) for entry in METRIC_LABELS.items() for text in entry]
    )
    row_keys = drawdowns.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(labels).alias("line_no", "series_label", "metric")
    )
    return pivot_assets(unpivot_metrics(drawdowns), row_keys, assets, ["level"]).drop(
        "series_label"
    )


def get_watchlist_drawdowns(drawdowns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each watchlist member's drawdown and list position. Unmatched assets get null metrics."""
    members = get_list_members(watchlists).selectExpr(
        "list_id", "asset", "CAST(position AS INT) AS page_index"
    )
    joined = salted_join(
        members,
        drawdowns,
        "asset",
        spread_by="list_id",
        how="left",
        rows_per_task=500_000,
    )
    return joined.select("list_id", "asset", "page_index", "as_of", *METRICS)


def drawdown_history(prices: DataFrame) -> DataFrame:
    """Compute the running all-time high, the date it was first reached and the drawdown for each asset and date."""
    all_time_high = F.max(
        F.expr("IF(price IS NULL, NULL, struct(price, -unix_date(date) AS earliness))")
    )
    return prices.withColumn("record", all_time_high.over(asset_date_window())).select(
        "asset",
        "date",
        "price",
        F.expr("record.price AS ath_price"),
        F.expr("date_from_unix_date(-record.earliness) AS ath_date"),
        drawdown("price", "record.price").alias("percent_drawdown"),
    )


def compute_running_drawdowns(prices: DataFrame) -> DataFrame:
    """Filter to positive prices and add the running ``high`` and the drawdown ``level``."""
    highs = prices.filter("price > 0").withColumn(
        "high", F.max("price").over(asset_date_window())
    )
    return highs.withColumn("level", drawdown("price", "high"))


def drawdown_episodes(prices: DataFrame) -> DataFrame:
    """Return one row per episode below a previous high. An episode ends when the price reaches that high again."""
    annotated = compute_running_drawdowns(prices).withColumns(
        {
            "peak_date": F.max(F.expr("IF(price = high, date, NULL)")).over(
                asset_date_window()
            ),
            "next_date": F.lead("date").over(asset_date_window()),
        }
    )
    episodes = (
        annotated.filter("price < high")
        .groupBy("asset", "peak_date", "high")
        .agg(
            F.min(F.struct("price", "date")).alias("trough"),
            F.max_by("next_date", "date").alias("recovery"),
        )
    )
    return episodes.selectExpr(
        "asset",
        "peak_date",
        "high AS peak_price",
        "trough.date AS trough_date",
        "trough.price AS trough_price",
        "(high - trough.price) / high AS depth",
        "recovery AS recovery_date",
    )


def compute_drawdown_breadth(
    prices: DataFrame, deep_threshold: float = 0.8
) -> DataFrame:
    """Count the coins at their high and in deep drawdown per date, and compute the exact median drawdown.

    Drawdowns have three decimals, so each date aggregates to a histogram of at most 1,001 rows.
    """
    histogram = (
        compute_running_drawdowns(prices)
        .groupBy("date", "level")
        .agg(F.count("*").alias("coins"), F.expr("count_if(price = high) AS at_high"))
    )
    return histogram.groupBy("date").agg(
        F.sum("coins").alias("coins"),
        F.sum("at_high").alias("at_high"),
        F.sum(
            F.when(F.col("level") > deep_threshold, F.col("coins")).otherwise(0)
        ).alias("deep"),
        F.percentile("level", 0.5, F.col("coins")).alias("median_drawdown"),
    )
