"""Correlations between each asset's returns and the anchor's returns.

The anchor has only one return per date, so it is broadcast. Each asset's rows then stay in the partition
where their returns were computed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.panels import rowwise_pearson
from tickerloom.functions.statistics import pearson
from tickerloom.operators.daily import with_returns
from tickerloom.operators.rolling import apply_per_asset, trailing_windows

_PAIRED_RETURN_EXPRS = [
    "nvl2(anchor_rate, rate_of_return, NULL) AS asset_return",
    "nvl2(rate_of_return, anchor_rate, NULL) AS anchor_return",
]


def _join_anchor_returns(
    returns: DataFrame, anchor: str, shifts: Sequence[int] = (0,)
) -> DataFrame:
    """Left join anchor returns to all other assets, once per shift. Both returns are null if either is missing."""
    is_anchor = F.col("asset") == anchor
    anchor_returns = returns.filter(is_anchor).selectExpr(
        "date AS anchor_date", "rate_of_return AS anchor_rate"
    )
    asset_returns = returns.filter(~is_anchor).withColumn(
        "shift_days", F.explode(F.lit(list(shifts)))
    )
    joined = asset_returns.join(
        F.broadcast(anchor_returns), F.expr("anchor_date = date - shift_days"), "left"
    )
    return joined.selectExpr("asset", "date", "shift_days", *_PAIRED_RETURN_EXPRS)


def _with_recency(df: DataFrame) -> DataFrame:
    running_pair_count = F.count("asset_return").over(
        Window.partitionBy("asset").orderBy(F.desc("date"))
    )
    return df.withColumn("recency", running_pair_count.cast("int"))


def get_paired_returns(returns: DataFrame, anchor: str, lookback: int) -> DataFrame:
    """Pair asset and anchor returns on the latest ``lookback`` shared dates. ``recency`` is 1 for the latest."""
    paired = _with_recency(
        _join_anchor_returns(returns, anchor).filter("asset_return IS NOT NULL")
    )
    return paired.filter(f"recency <= {lookback}").select(
        "asset", "date", "recency", "asset_return", "anchor_return"
    )


def compute_latest_correlations(
    returns: DataFrame, anchor: str, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute correlations per asset and lookback over the latest shared dates, keeping assets that share none."""
    ranked = _with_recency(_join_anchor_returns(returns, anchor))
    in_lookback = ranked.withColumn(
        "lookback", F.explode(F.lit(list(lookbacks)))
    ).filter("recency <= lookback")
    return in_lookback.groupBy("asset", "lookback").agg(
        F.count("asset_return").alias("n"),
        pearson("asset_return", "anchor_return").alias("correlation"),
    )


def correlation_tails(
    days: DataFrame, anchor_days: DataFrame, lookbacks: Sequence[int], spare: int
) -> DataFrame:
    """Compute each coin's ``correlations`` for all lookbacks, plus the state needed for incremental updates.

    ``days`` holds each coin's first quote per date: either the full history, or ``tails_to_daily_rows`` output plus any
    later rows. ``tail`` stores the prices needed for the latest ``max(lookbacks) + spare`` paired returns, and those not
    yet paired with the anchor. It starts on the date ``since``, which is null while it covers the full history, and ends
    with the quote ``last``. ``is_short`` flags a tail that no longer covers the longest lookback; its correlations are invalid.
    """
    anchor_returns = with_returns(anchor_days).selectExpr(
        "date", "rate_of_return AS anchor_rate"
    )
    daily = (
        days
        if "since" in days.columns
        else days.withColumn("since", F.lit(None).cast("date"))
    )
    paired = (
        with_returns(daily)
        .join(F.broadcast(anchor_returns), "date", "left")
        .selectExpr(*daily.columns, *_PAIRED_RETURN_EXPRS)
    )
    in_tail = F.col("recency") <= max(lookbacks) + spare + 1

    def build_correlation_struct(lookback: int) -> Column:
        x, y = (
            F.when(F.col("recency") <= lookback, F.col(name))
            for name in ("asset_return", "anchor_return")
        )
        return F.struct(
            F.lit(lookback).alias("lookback"),
            F.count(x).alias("n"),
            pearson(x, y).alias("correlation"),
        )

    return (
        _with_recency(paired)
        .groupBy("asset")
        .agg(
            F.array(*map(build_correlation_struct, lookbacks)).alias("correlations"),
            F.collect_list(F.when(in_tail, F.struct("date", "price"))).alias("tail"),
            F.when(F.every(in_tail), F.max("since"))
            .otherwise(F.min(F.when(in_tail, F.col("date"))))
            .alias("since"),
            F.max("date").alias("last_date"),
            F.max(F.struct("unix_ms", "row_id")).alias("last"),
            (F.max("since").isNotNull() & (F.max("recency") < max(lookbacks))).alias(
                "is_short"
            ),
        )
    )


def tails_to_daily_rows(tails: DataFrame) -> DataFrame:
    """Explode tails into input rows for ``correlation_tails``, which needs only each coin's last quote timestamp."""
    return tails.selectExpr(
        "asset", "since", "last.unix_ms", "last.row_id", "inline(tail)"
    )


def compute_rolling_correlations(
    returns: DataFrame, anchor: str, window_sizes: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute the correlation with the anchor on each shared date, over trailing windows of shared dates."""
    paired = _join_anchor_returns(returns, anchor).filter("asset_return IS NOT NULL")

    def correlate(
        asset_returns: np.ndarray, anchor_returns: np.ndarray
    ) -> list[np.ndarray]:
        return [
            rowwise_pearson(
                trailing_windows(asset_returns, n)[0],
                *trailing_windows(anchor_returns, n),
            )
            for n in window_sizes
        ]

    return apply_per_asset(
        paired,
        ["asset_return", "anchor_return"],
        [f"corr_{n}" for n in window_sizes],
        correlate,
    )


def compute_lead_lag(returns: DataFrame, anchor: str, max_shift: int = 3) -> DataFrame:
    """Correlate each asset with anchor returns lagged by ``shift_days``. A positive shift means the anchor leads."""
    shifted = _join_anchor_returns(returns, anchor, range(-max_shift, max_shift + 1))
    return shifted.groupBy("asset", "shift_days").agg(
        F.count("asset_return").alias("n"),
        pearson("asset_return", "anchor_return").alias("correlation"),
    )
