"""Standard deviations as a basis for anomaly thresholds."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import sample_stddev
from tickerloom.operators.daily import (
    QUOTE_VALUE_COLUMNS,
    deduplicate_quotes,
    build_quote_struct,
)
from tickerloom.operators.rolling import apply_per_asset, trailing_stddev


def compute_series_stats(quotes: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, two-sigma threshold and latest value of each coin's three raw series."""

    def build_stats_struct(name: str) -> Column:
        return F.struct(
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            sample_stddev(name).alias("sigma"),
        )

    grouped = deduplicate_quotes(quotes, *QUOTE_VALUE_COLUMNS).groupBy("asset")
    moments = grouped.agg(
        *[build_stats_struct(name).alias(name) for name in QUOTE_VALUE_COLUMNS]
    )
    # Computed separately, since aggregating a struct would force a sort-based aggregation for the moments too.
    latest = quotes.groupBy("asset").agg(
        F.max(build_quote_struct(*QUOTE_VALUE_COLUMNS)).alias("latest")
    )
    stack_args = ", ".join(
        f"'{name}', {name}, latest.{name}" for name in QUOTE_VALUE_COLUMNS
    )
    series_stats = moments.join(latest, "asset").selectExpr(
        "asset",
        f"stack({len(QUOTE_VALUE_COLUMNS)}, {stack_args}) AS (series_label, moments, latest_value)",
    )
    return series_stats.selectExpr(
        "asset",
        "series_label",
        "moments.n",
        "moments.mean AS mean_value",
        "moments.sigma",
        "2 * moments.sigma AS threshold",
        "latest_value",
    )


def two_sigma_moves(
    returns: DataFrame, window_size: int = 90, min_periods: int = 30
) -> DataFrame:
    """Find returns whose magnitude exceeds twice the standard deviation of up to ``window_size`` prior returns."""

    def with_thresholds(rates: np.ndarray) -> list[np.ndarray]:
        thresholds = np.roll(2 * trailing_stddev(rates, window_size), 1)
        thresholds[:min_periods] = np.nan
        return [rates, thresholds]

    valid_returns = returns.where("rate_of_return IS NOT NULL")
    evaluated = apply_per_asset(
        valid_returns,
        ["rate_of_return"],
        ["rate_of_return", "threshold"],
        with_thresholds,
    )
    return evaluated.where("abs(rate_of_return) > threshold")


def decayed_volatility(returns: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility, where ``decay`` is the weight of the previous variance."""

    def compute_volatility(rates: np.ndarray) -> list[np.ndarray]:
        return [
            np.sqrt(
                pd.Series(rates**2).ewm(alpha=1 - decay, adjust=False).mean().to_numpy()
            )
        ]

    return apply_per_asset(
        returns.where("rate_of_return IS NOT NULL"),
        ["rate_of_return"],
        ["volatility"],
        compute_volatility,
    )
