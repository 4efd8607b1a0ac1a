"""Circulating supply, supply changes and derived stablecoin metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import relative_change
from tickerloom.operators.daily import (
    QUOTE_VALUE_COLUMNS,
    asset_date_window,
    build_quote_struct,
)

# Metric -> column header suffix on the wide sheets, in sheet order.
METRIC_HEADER_SUFFIXES = {
    "price": "price",
    "market_cap": "mc",
    "volume": "vol",
    "supply": "supply",
    "supply_24h_change": "supply-24h-change",
    "vol_24h_change": "vol-24h-change",
}
METRICS = tuple(METRIC_HEADER_SUFFIXES)

# Sheet name -> keyword that a column header must contain to be included in that sheet.
KEYWORD_SHEETS = {
    f"{keyword}-time-history": keyword for keyword in ("mc", "price", "vol", "supply")
}


def to_daily_open_close(quotes: DataFrame) -> DataFrame:
    """Map each quote to a daily row that uses it as both the ``opening`` and the ``closing`` quote."""
    quote = build_quote_struct(*QUOTE_VALUE_COLUMNS)
    return quotes.select(
        "asset", "date", quote.alias("opening"), quote.alias("closing")
    )


def merge_day_edges(edges: DataFrame) -> DataFrame:
    """Return the earliest opening and latest closing quote per coin and date."""
    grouped = edges.groupBy("asset", "date")
    return grouped.agg(
        F.min("opening").alias("opening"), F.max("closing").alias("closing")
    )


def compute_supply_metrics(edges: DataFrame) -> DataFrame:
    """Compute the six metrics from each date's opening quote.

    Changes are relative to the previous quote, which is the closing quote of the coin's
    preceding date. Keeping each day's open and close avoids a window over raw quotes.
    """
    supply = F.try_divide("opening.market_cap", "opening.price")
    return edges.withColumn(
        "before", F.lag("closing").over(asset_date_window())
    ).select(
        "asset",
        "date",
        *[f"opening.{name}" for name in QUOTE_VALUE_COLUMNS],
        supply.alias("supply"),
        relative_change(
            supply, F.try_divide("before.market_cap", "before.price")
        ).alias("supply_24h_change"),
        relative_change("opening.volume", "before.volume").alias("vol_24h_change"),
    )


def supply_metrics(quotes: DataFrame) -> DataFrame:
    """Return price, market cap, volume, supply, and supply and volume changes per coin and date."""
    return compute_supply_metrics(merge_day_edges(to_daily_open_close(quotes)))


def filter_latest_dates(daily: DataFrame, count: int = 1) -> DataFrame:
    """Keep the rows for each asset's latest ``count`` dates."""
    recency = F.row_number().over(Window.partitionBy("asset").orderBy(F.desc("date")))
    return (
        daily.withColumn("recency", recency)
        .filter(f"recency <= {count}")
        .drop("recency")
    )


def build_wide_headers(assets: Sequence[str]) -> dict[str, str]:
    """Map the pivoted metric columns to ``<asset>-<suffix>`` headers."""
    return {
        f"{metric}_{index}": f"{asset}-{suffix}"
        for index, asset in enumerate(assets)
        for metric, suffix in METRIC_HEADER_SUFFIXES.items()
    }


def build_keyword_cells(
    aligned: DataFrame, sheet_names: Sequence[str] = tuple(KEYWORD_SHEETS)
) -> DataFrame:
    """Build the given keyword sheets in long format, one row per cell, to support any number of coins.

    A keyword matches anywhere in a header, even inside the coin's name.
    """
    values_by_suffix = F.create_map(
        *[
            expr
            for name, suffix in METRIC_HEADER_SUFFIXES.items()
            for expr in (F.lit(suffix), F.col(name))
        ]
    )
    keywords_by_sheet = F.create_map(
        *[F.lit(text) for name in sheet_names for text in (name, KEYWORD_SHEETS[name])]
    )
    return (
        aligned.select(
            "asset", "date", F.explode(values_by_suffix).alias("ending", "cell_value")
        )
        .withColumn("column_name", F.concat_ws("-", "asset", "ending"))
        .select("*", F.explode(keywords_by_sheet).alias("sheet", "keyword"))
        .filter("contains(column_name, keyword)")
        .select("sheet", "column_name", "date", "cell_value")
    )


def compute_supply_ratio(daily: DataFrame, anchor: str) -> DataFrame:
    """Divide the anchor's market cap by the total of all other coins in ``daily``, for each anchor date."""
    is_anchor = F.col("asset") == anchor
    basket_cap = F.when(~is_anchor, F.col("market_cap"))
    daily_totals = daily.groupBy("date").agg(
        F.bool_or(is_anchor).alias("has_anchor"),
        F.max(F.when(is_anchor, F.col("market_cap"))).alias("anchor_market_cap"),
        F.zeroifnull(F.sum(basket_cap)).alias("stablecoin_market_cap"),
        F.count(basket_cap).alias("basket_coins"),
    )
    ratio = F.try_divide("anchor_market_cap", "stablecoin_market_cap")
    return (
        daily_totals.filter("has_anchor")
        .drop("has_anchor")
        .withColumn("supply_ratio", ratio)
    )


def compute_ratio_oscillator(ratios: DataFrame, window_size: int = 90) -> DataFrame:
    """Compute the rolling z-score of the supply ratio over its last ``window_size`` values.

    The input has one row per date, so the unpartitioned window is bounded by the date range.
    """
    rolling_window = Window.orderBy("date").rowsBetween(1 - window_size, 0)
    deviation = F.col("supply_ratio") - F.avg("supply_ratio").over(rolling_window)
    z_score = F.try_divide(
        deviation, F.stddev_samp("supply_ratio").over(rolling_window)
    )
    return ratios.filter("supply_ratio IS NOT NULL").select(
        "date",
        "supply_ratio",
        F.when(F.count("*").over(rolling_window) == window_size, z_score).alias(
            "oscillator"
        ),
    )


def find_depeg_episodes(
    prices: DataFrame, low: float = 0.99, high: float = 1.01
) -> DataFrame:
    """Return one row per consecutive run of a coin's positive daily prices outside the same side of the peg band."""
    side = (
        F.when(F.col("price") < low, "below")
        .when(F.col("price") > high, "above")
        .otherwise("pegged")
    )
    classified = prices.filter("price > 0").withColumn("side", side)
    with_neighbors = classified.withColumns(
        {
            "side_before": F.lag("side").over(asset_date_window()),
            "next_date": F.lead("date").over(asset_date_window()),
        }
    )
    episode_start = F.max(F.expr("IF(side = side_before, NULL, date)")).over(
        asset_date_window()
    )
    episodes = (
        with_neighbors.withColumn("start_date", episode_start)
        .filter("side != 'pegged'")
        .groupBy("asset", "start_date", "side")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("days_off_peg"),
            F.expr("IF(side = 'below', min(price), max(price)) AS worst_price"),
            F.expr("bool_or(next_date IS NULL) AS is_open"),
        )
    )
    return episodes.select(
        "asset",
        "start_date",
        "end_date",
        "side",
        "days_off_peg",
        "worst_price",
        "is_open",
    )


def compute_monthly_issuance(daily: DataFrame) -> DataFrame:
    """Compute each coin's month-end supply, month-over-month change and share of total supply."""
    month_ends = (
        daily.filter("price > 0 AND market_cap > 0")
        .groupBy("asset", F.trunc("date", "month").alias("month_start"))
        .agg(F.expr("max_by(market_cap / price, date) AS end_supply"))
    )
    monthly_totals = month_ends.groupBy("month_start").agg(
        F.sum("end_supply").alias("total")
    )

    def lag_column(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy("asset").orderBy("month_start"))

    is_consecutive_month = F.add_months(lag_column("month_start"), 1) == F.col(
        "month_start"
    )
    return month_ends.join(F.broadcast(monthly_totals), "month_start").select(
        "asset",
        "month_start",
        "end_supply",
        F.when(
            is_consecutive_month, F.col("end_supply") - lag_column("end_supply")
        ).alias("net_issuance"),
        F.try_divide("end_supply", "total").alias("supply_share"),
    )
