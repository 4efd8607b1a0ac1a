"""Align assets to the anchor coin's dates.

Every DataFrame broadcast here has one row per anchor date, so its size is bounded by the calendar.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.daily import asset_date_window, group_by_asset


class MissingAnchorError(ValueError):
    """The anchor has no history, so there are no dates to align to."""


def require_anchor(history: DataFrame, anchor: str) -> None:
    """Raise if the anchor has no history, to avoid overwriting a page with empty output."""
    if history.filter(F.col("asset") == anchor).isEmpty():
        raise MissingAnchorError(
            f"The anchor coin {anchor!r} has no history, so the page has no dates."
        )


def get_anchor_dates(history: DataFrame, anchor: str) -> DataFrame:
    """Return the distinct dates in the anchor's history."""
    return history.filter(F.col("asset") == anchor).select("date").distinct()


def align_to_dates(daily: DataFrame, dates: DataFrame) -> DataFrame:
    """Reindex every asset to the given dates, filling missing rows with nulls.

    Padding happens after grouping by asset, so only existing rows are shuffled, never the full asset-date grid.
    """
    value_columns = [name for name in daily.columns if name not in ("asset", "date")]
    calendar = dates.agg(F.collect_list("date")).scalar()
    packed = group_by_asset(daily).agg(
        F.collect_list(F.struct("date", *value_columns)).alias("own")
    )
    # array_union keeps the asset's existing dates first, so arrays_zip pairs the added dates with nulls.
    padded = packed.withColumn("date", F.array_union("own.date", calendar))
    exploded = padded.select("asset", F.inline(F.arrays_zip("date", "own")))
    aligned = exploded.join(F.broadcast(dates), "date", "left_semi")
    return aligned.select("date", "asset", *[f"own.{name}" for name in value_columns])


def join_asset_value(
    daily: DataFrame, asset: str, value_column: str, name: str
) -> DataFrame:
    """Add one asset's ``value_column`` as ``name`` via an inner join on date."""
    series = daily.filter(F.col("asset") == asset).select(
        "date", F.col(value_column).alias(name)
    )
    return daily.join(F.broadcast(series), "date")


def fill_forward(
    prices: DataFrame, dates: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Forward-fill each asset's price onto the given dates, for at most ``max_age_days``."""
    days_until_next = F.datediff(F.lead("date").over(asset_date_window()), "date")
    non_null_prices = prices.filter("price IS NOT NULL").withColumn(
        "last_age", F.least(days_until_next - 1, F.lit(max_age_days))
    )
    exploded = non_null_prices.withColumn(
        "age_days", F.explode(F.expr("sequence(0, last_age)"))
    )
    filled = exploded.withColumn("date", F.date_add("date", "age_days"))
    return filled.join(F.broadcast(dates), "date", "left_semi").select(
        "asset", "date", "price", "age_days"
    )
