"""Data quality checks for stored histories and their source pulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import DAY_MS, utc_timestamp
from tickerloom.operators.daily import asset_date_window
from tickerloom.sources.responses import IS_USABLE


def compute_quote_quality(quotes: DataFrame) -> DataFrame:
    """Count duplicates, restated timestamps, late-arriving rows, invalid prices and masked dates per coin.

    A date is masked if its first quote has a null price but a later quote has a price. Counts roll up
    from rows to timestamps to dates to coins, with partial aggregation before each shuffle.
    """
    flagged = quotes.select(
        "asset",
        "date",
        "unix_ms",
        "row_id",
        F.isnull("price").alias("missing"),
        F.expr("price <= 0 AS nonpositive"),
        (F.col("loaded_at") > utc_timestamp(f"try_add(unix_ms, {DAY_MS})")).alias(
            "late"
        ),
    )
    deduplicated = flagged.groupBy(*flagged.columns).count()
    timestamp_stats = deduplicated.groupBy("asset", "date", "unix_ms").agg(
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if("missing").alias("missing_prices"),
        F.count_if("nonpositive").alias("nonpositive_prices"),
        F.count_if("late").alias("late_rows"),
        F.min_by("missing", "row_id").alias("first_missing"),
    )

    def sum_columns(*names: str) -> list:
        return [F.sum(name).alias(name) for name in names]

    row_counts = sum_columns("raw_rows", "distinct_rows")
    issue_counts = sum_columns("missing_prices", "nonpositive_prices", "late_rows")
    daily_stats = timestamp_stats.groupBy("asset", "date").agg(
        *row_counts,
        *issue_counts,
        F.expr("count_if(distinct_rows > 1) AS restated_times"),
        F.expr(
            "min_by(first_missing, unix_ms) AND bool_or(missing_prices < distinct_rows) AS masked"
        ),
    )
    return daily_stats.groupBy("asset").agg(
        *row_counts,
        F.count("*").alias("dates"),
        *sum_columns("restated_times"),
        *issue_counts,
        F.count_if("masked").alias("masked_dates"),
    )


def find_history_gaps(quotes: DataFrame) -> DataFrame:
    """Find date ranges with no price, between each coin's first price and the latest date across all quotes."""
    priced_dates = quotes.filter("price IS NOT NULL").select("asset", "date").distinct()
    with_next_date = priced_dates.withColumns(
        {
            "next_date": F.lead("date").over(asset_date_window()),
            "end_date": quotes.agg(F.max("date")).scalar(),
        }
    )
    with_gap_end = with_next_date.withColumn(
        "gap_end", F.expr("coalesce(date_sub(next_date, 1), end_date)")
    )
    return with_gap_end.filter("gap_end > date").selectExpr(
        "asset",
        "date_add(date, 1) AS gap_start",
        "gap_end",
        "datediff(gap_end, date) AS missing_days",
        "next_date IS NULL AS is_stale",
    )


def validate_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and add ``reason``: the first failed validation rule, or null for valid bars."""
    restated_dates = (
        bars.groupBy("asset", "trade_date")
        .agg(F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
        # A separate shuffle on this side of the join lets Spark split a skewed date on the other side.
        .hint("rebalance")
    )
    reason = (
        F.when(F.expr("row_id > first_id"), "repeated_date")
        .when(F.isnull("close_price"), "missing_close")
        .when(F.expr("high_price < low_price"), "high_below_low")
        .when(
            F.expr("close_price < low_price OR close_price > high_price"),
            "close_outside_range",
        )
    )
    joined = bars.distinct().join(restated_dates, ["asset", "trade_date"], "left")
    return joined.select(*bars.columns, reason.alias("reason"))


def skipped_assets(
    requested: DataFrame, pulls: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the requested assets of one market that have no usable pull among the classified ``pulls``."""
    outcomes = pulls.selectExpr(
        "asset", "pull_id", "fetched_at", "http_status", f"{IS_USABLE} AS usable"
    )
    attempts = (
        outcomes.distinct()
        .groupBy("asset")
        .agg(
            F.bool_or("usable").alias("refreshed"),
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct("fetched_at", "pull_id")).alias(
                "last_http_status"
            ),
        )
    )
    stored_assets = (
        history.select("asset").distinct().withColumn("has_history", F.lit(True))
    )
    skipped = requested.join(attempts, "asset", "left").filter("refreshed IS NOT TRUE")
    return skipped.join(stored_assets, "asset", "left").selectExpr(
        "asset",
        "market",
        "coalesce(attempts, 0) AS attempts",
        "last_http_status",
        "has_history IS TRUE AS has_history",
    )
