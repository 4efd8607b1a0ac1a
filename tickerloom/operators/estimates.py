"""Approximate market-wide quantiles and distinct counts using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators.daily import deduplicate_quotes

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def _estimate_quantiles(
    df: DataFrame,
    group_keys: list[Column | str],
    value_column: str,
    quantiles: dict[str, float],
    rank_error: float,
) -> DataFrame:
    estimates = F.percentile_approx(
        value_column, list(quantiles.values()), int(1 / rank_error)
    )
    summary = df.groupBy(*group_keys).agg(
        F.count("*").alias("n"), estimates.alias("quantiles")
    )
    return summary.withColumns(
        {name: F.get("quantiles", i) for i, name in enumerate(quantiles)}
    ).drop("quantiles")


def estimate_return_quantiles(
    returns: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p05, p50 and p95 of daily returns per market and month."""
    group_keys = ["market", F.trunc("date", "month").alias("month_start")]
    non_null_returns = returns.filter("rate_of_return IS NOT NULL")
    return _estimate_quantiles(
        non_null_returns,
        group_keys,
        "rate_of_return",
        {"p05": 0.05, "p50": 0.5, "p95": 0.95},
        rank_error,
    )


def estimate_volume_quantiles(
    quotes: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the p50, p95 and p99 of each coin's positive volumes over its deduplicated quotes."""
    deduplicated = deduplicate_quotes(quotes.filter("volume > 0"), "volume")
    return _estimate_quantiles(
        deduplicated,
        ["asset"],
        "volume",
        {"p50": 0.5, "p95": 0.95, "p99": 0.99},
        rank_error,
    )


def active_coins(quotes: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Estimate the distinct count of coins traded in the last ``lookback`` calendar days, for each date with trades.

    Quotes are reduced to one HyperLogLog sketch per date before the shuffle. The calendar is then split
    into blocks of ``lookback`` days. Each sliding window is a suffix of one block plus a prefix of the next,
    so two running unions cover all windows regardless of length.
    """
    sketches = (
        quotes.filter("volume > 0")
        .groupBy(F.unix_date("date").alias("day"))
        .agg(F.hll_sketch_agg(F.xxhash64("asset"), _SKETCH_BITS).alias("sketch"))
        .withColumn("lookback", F.explode(F.lit(list(lookbacks))))
    )
    # Assign each date to its own block and replicate it into the next one, flagged as carried.
    replicated = sketches.withColumn(
        "carried", F.explode(F.expr("array(false, true)"))
    ).withColumns(
        {
            "block": F.expr("floor(day / lookback) + IF(carried, 1, 0)"),
            "offset": F.expr("pmod(day, lookback)"),
        }
    )
    block_window = Window.partitionBy("lookback", "block")
    prefix_union = F.hll_union_agg(F.expr("IF(carried, NULL, sketch)"), True).over(
        block_window.orderBy("offset")
    )
    suffix_union = F.hll_union_agg(F.expr("IF(carried, sketch, NULL)"), True).over(
        block_window.orderBy(F.desc("offset"), "carried")
    )
    partial_sketches = replicated.withColumns(
        {"head": prefix_union, "tail": suffix_union}
    ).filter("NOT carried")
    return partial_sketches.selectExpr(
        "date_from_unix_date(day) AS date",
        "lookback",
        "hll_sketch_estimate(hll_union(head, tail, true)) AS active_coins",
    )
