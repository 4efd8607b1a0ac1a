"""Forecasts of volume, volatility and drawdown risk.

Each forecast uses one model for all assets. It is trained only on examples whose label was known before the cutoff,
and scores the examples from the cutoff onwards. Features have no look-ahead.
"""

from datetime import date

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.models import linear
from tickerloom.operators.rolling import (
    apply_per_asset,
    shift_values,
    trailing_stddev,
    trailing_mean,
)
from tickerloom.runtime import checkpoint
from tickerloom.sinks.store import Table

# Avoids log(0) for a constant series.
_VOLATILITY_FLOOR = 0.0001


def _build_linear_regression() -> GeneralizedLinearRegression:
    # Fits in one pass over the data. The small L2 penalty keeps the system solvable with collinear features.
    return GeneralizedLinearRegression(family="gaussian", regParam=1e-6)


def _with_epoch_day(daily: DataFrame) -> DataFrame:
    return daily.withColumn("day", F.unix_date("date"))


def _filter_known_before(examples: DataFrame, cutoff: date) -> DataFrame:
    return examples.filter(F.col("known_on") < F.unix_date(F.lit(cutoff)))


def forecast_volume(model: Table, daily: DataFrame, cutoff: date) -> DataFrame:
    """Forecast ln(volume) from the previous day's value, mean reversion terms and the weekday."""
    reversion_windows = {"to_mean_2": 2, "to_mean_7": 7, "to_mean_28": 28}
    weekday_dummies = {
        f"weekday_{day}": F.expr(f"IF(weekday(date) = {day}, 1D, 0D)")
        for day in range(6)
    }

    def build_features(day: np.ndarray, volume: np.ndarray) -> list[np.ndarray]:
        log_volume = np.log(volume)
        baseline = np.where(
            shift_values(day) == day - 1, shift_values(log_volume), np.nan
        )
        return [
            log_volume,
            baseline,
            *(
                shift_values(trailing_mean(log_volume, window) - log_volume)
                for window in reversion_windows.values()
            ),
        ]

    traded_days = _with_epoch_day(daily.filter("volume > 0"))
    with_features = apply_per_asset(
        traded_days,
        ["day", "volume"],
        ["actual", "baseline", *reversion_windows],
        build_features,
    )
    examples = checkpoint(with_features.filter("baseline IS NOT NULL")).withColumns(
        weekday_dummies
    )
    training = examples.filter(F.col("date") < cutoff).withColumn(
        "label", F.expr("actual - baseline")
    )
    linear.fit(
        model,
        _build_linear_regression(),
        training,
        [*reversion_windows, *weekday_dummies],
    )
    predicted = (F.col("baseline") + linear.compute_linear_score(model)).alias(
        "predicted"
    )
    return examples.filter(F.col("date") >= cutoff).select(
        "asset", "date", "actual", "baseline", predicted
    )


def forecast_volatility(
    model: Table,
    returns: DataFrame,
    cutoff: date,
    horizon: int = 7,
    min_history: int = 30,
) -> DataFrame:
    """Forecast the standard deviation of the next ``horizon`` returns from short, medium and long lookback windows.

    All terms are on a log scale. Standard deviations are taken relative to the asset's typical absolute return
    and clipped, so that the weeks around one bad price do not dominate the fit.
    """
    features = ["usual", "deviation", "week", "month"]

    def build_features(day: np.ndarray, rate: np.ndarray) -> list[np.ndarray]:
        known_on = shift_values(day, -horizon)
        known_on[: min_history - 1] = np.nan
        baseline = trailing_stddev(rate, horizon)
        log_abs_return = np.log(np.abs(rate) + _VOLATILITY_FLOOR)
        actual = shift_values(baseline, -horizon)
        expanding_mean = trailing_mean(log_abs_return)
        label, deviation = (
            (np.log(stddev + _VOLATILITY_FLOOR) - expanding_mean).clip(-2, 2)
            for stddev in (actual, baseline)
        )
        return [
            known_on,
            actual,
            baseline,
            label,
            expanding_mean,
            deviation,
            trailing_mean(log_abs_return, 7),
            trailing_mean(log_abs_return, 30),
        ]

    valid_returns = _with_epoch_day(returns.filter("rate_of_return IS NOT NULL"))
    columns = ["known_on", "actual", "baseline", "label", *features]
    examples = checkpoint(
        apply_per_asset(
            valid_returns, ["day", "rate_of_return"], columns, build_features
        ).dropna()
    )
    linear.fit(
        model,
        _build_linear_regression(),
        _filter_known_before(examples, cutoff),
        features,
    )
    predicted = F.greatest(
        F.exp(F.col("usual") + linear.compute_linear_score(model)) - _VOLATILITY_FLOOR,
        F.lit(0.0),
    ).alias("predicted")
    return examples.filter(F.col("date") >= cutoff).select(
        "asset", "date", "actual", "baseline", predicted
    )


def forecast_drawdown_risk(
    model: Table,
    prices: DataFrame,
    cutoff: date,
    horizon: int = 30,
    floor_ratio: float = 0.8,
) -> DataFrame:
    """Estimate the probability that any of a coin's next ``horizon`` prices is below ``floor_ratio`` times its price.

    The features are the coin's volatility and how far its price is above its trailing mean.
    """
    features = ["recent_movement", "usual_movement", "stretch", "spike"]

    def build_features(day: np.ndarray, price: np.ndarray) -> list[np.ndarray]:
        known_on = shift_values(day, -horizon)
        known_on[:horizon] = np.nan
        min_future_price = sliding_window_view(
            np.append(price[1:], np.full(horizon, np.inf)), horizon
        ).min(axis=1)
        log_price = np.log(price)
        abs_log_return = np.minimum(
            np.abs(np.diff(log_price, prepend=log_price[0])), 0.25
        )
        log_volatilities = [
            np.log(trailing_mean(abs_log_return, window) + 10 * _VOLATILITY_FLOOR)
            for window in (horizon, None)
        ]
        excess = log_price - shift_values(trailing_mean(log_price, horizon))
        return [
            known_on,
            min_future_price < floor_ratio * price,
            *log_volatilities,
            excess.clip(-1, 1),
            (excess - 1).clip(0, 1),
        ]

    valid_prices = _with_epoch_day(prices.filter("price > 0"))
    examples = checkpoint(
        apply_per_asset(
            valid_prices,
            ["day", "price"],
            ["known_on", "label", *features],
            build_features,
        ).dropna()
    )
    classifier = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
    linear.fit(model, classifier, _filter_known_before(examples, cutoff), features)
    risk = (1 / (1 + F.exp(-linear.compute_linear_score(model)))).alias("risk")
    return examples.filter(F.col("date") >= cutoff).select(
        "asset", "date", F.expr("label = 1 AS fell"), risk
    )
