"""Change detection between consecutive pulls of an asset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.ranking import number_rows
from tickerloom.runtime import checkpoint, repartition_to_cores
from tickerloom.sources.coin_responses import parse_coin_pulls, explode_series
from tickerloom.sources.responses import IS_USABLE, PULL_KEY_COLUMNS


def find_price_revisions(payloads: DataFrame) -> DataFrame:
    """Find prices that changed between consecutive usable pulls of a coin.

    Each response body is parsed once, within its partition, and only its prices are kept. Partitioning these by coin
    and timestamp avoids skew from frequently pulled coins. Duplicate pulls are deduplicated like repeated timestamps.
    """
    usable_pulls = parse_coin_pulls(repartition_to_cores(payloads)).filter(IS_USABLE)
    pulls = checkpoint(
        usable_pulls.select(
            *PULL_KEY_COLUMNS, F.struct("response.prices").alias("response")
        )
    )
    pull_positions = number_rows(
        pulls.select(*PULL_KEY_COLUMNS).distinct(), ["asset"], ["fetched_at", "pull_id"]
    ).filter("group_size > 1")
    numbered_pulls = pulls.join(pull_positions.select("pull_id", "position"), "pull_id")
    prices = explode_series(numbered_pulls, ["pull_id", "asset", "position"], ["price"])
    pull_window = Window.partitionBy("unix_ms", "asset").orderBy("position")
    with_previous = prices.withColumn(
        "before", F.lag(F.struct("position", "pull_id", "price")).over(pull_window)
    )
    return with_previous.filter(
        "before.position = position - 1 AND NOT price <=> before.price"
    ).selectExpr(
        "pull_id",
        "unix_ms",
        "asset",
        "before.pull_id AS previous_pull_id",
        "before.price AS old_price",
        "price AS new_price",
    )


def build_close_versions(closes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from all pulls, with one row per close price version for each symbol and date."""
    pull_window = Window.partitionBy("trade_date", "asset").orderBy(
        "fetched_at", "pull_id"
    )
    with_previous = closes.withColumn(
        "before", F.lag(F.struct("close_price")).over(pull_window)
    )
    return with_previous.filter(
        "before IS NULL OR NOT close_price <=> before.close_price"
    ).select(
        "asset",
        "trade_date",
        F.row_number().over(pull_window).alias("version_no"),
        "close_price",
        F.col("pull_id").alias("from_pull_id"),
        F.lead("pull_id").over(pull_window).alias("to_pull_id"),
    )


def newest_closes(closes: DataFrame) -> DataFrame:
    """Return the close for each symbol and date from the latest pull that contains that date."""
    latest = F.max(F.struct("fetched_at", "pull_id", "close_price")).alias("newest")
    return (
        closes.groupBy("trade_date", "asset")
        .agg(latest)
        .select("asset", "trade_date", "newest.*")
    )


def classify_close_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Join each incoming close to the stored one and classify it as inserted, updated or unchanged."""
    existing = stored.selectExpr(
        "asset", "trade_date", "close_price AS old_close", "true AS was_stored"
    )
    action = (
        F.when(F.isnull("was_stored"), "inserted")
        .when(F.expr("close_price <=> old_close"), "unchanged")
        .otherwise("updated")
    )
    joined = incoming.join(existing, ["asset", "trade_date"], "left")
    return joined.select(
        "asset", "trade_date", "close_price", "old_close", action.alias("action")
    )
