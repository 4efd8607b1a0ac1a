"""Queries that fit statistical and machine learning models to market data."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models import behaviour, exposures, factors, forecasts
from tickerloom.models.risk_parity import risk_parity
from tickerloom.operators import daily, supply
from tickerloom.plans.inputs import Inputs
from tickerloom.settings import ANCHOR_ASSET, MAIN_INDEX, TRAINING_CUTOFF
from tickerloom.sinks.store import Store


def benchmark_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each asset's returns into anchor, stock index and residual components.

    Fits one least-squares regression per asset with at least 60 dates in common with both benchmarks.
    """
    return exposures.benchmark_exposures(
        Inputs(spark, data_dir).returns(), ANCHOR_ASSET, MAIN_INDEX
    )


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each coin from its joint price and volume changes.

    Detects outliers that neither series would flag alone. Under a normal distribution, 0.1% of days are
    flagged.
    """
    return exposures.detect_anomalous_days(
        daily.get_daily_quotes(Inputs(spark, data_dir).quotes(), "price", "volume")
    )


def watchlist_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk parity weights for each watchlist, so that every asset contributes equal risk.

    Covariances are estimated from the last 90 days with 10% shrinkage. Weights sum to 1 per watchlist.
    """
    inputs = Inputs(spark, data_dir)
    series, calendar = inputs.recent_series(with_stocks=True)
    return risk_parity(series, inputs.table("watchlists"), calendar)


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure co-movement in the coin market using PCA.

    Returns each coin's loading on the first principal component over the last 90 days, and the explained
    variance ratio.
    """
    return factors.compute_market_factor(
        *Inputs(spark, data_dir).recent_series(with_stocks=False)
    )


def coin_sector_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster coins into sectors by their co-movement after removing the market factor.

    Returns one row per coin with its sector, or the reason it is unassigned. Sorting a correlation matrix by
    matrix_order reveals its block structure.
    """
    series = daily.pack_returns(
        daily.with_returns(Inputs(spark, data_dir).coin_prices())
    )
    return factors.discover_sectors(
        Store.open(spark, output).table("sector_model"), series
    )


def coin_behaviour_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group coins into five clusters by daily return magnitude, anchor correlation and drawdown.

    Clusters are numbered from least to most volatile. Centroids and scaling parameters are stored so that new
    coins can be assigned later.
    """
    returns = daily.with_returns(Inputs(spark, data_dir).coin_prices())
    return behaviour.cluster_by_behaviour(
        Store.open(spark, output).table("behaviour_model"), returns, ANCHOR_ASSET
    )


def market_regime_detection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each date as calm or stressed, so that thresholds can vary by market regime.

    Returns one row per date with the four input features and the regime's two-sigma coin return.
    That estimate clips daily returns to +/-25% to limit the effect of bad ticks.
    """
    inputs = Inputs(spark, data_dir)
    model_table = Store.open(spark, output).table("regime_model")
    return behaviour.detect_market_regimes(
        model_table, inputs.returns(), inputs.of_stablecoins(supply.supply_metrics)
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each coin's next-day log volume to distinguish real spikes from day-of-week seasonality.

    Returns one row per day from the training cutoff onward, with the actual and previous day's values.
    """
    daily_volumes = daily.get_daily_quotes(Inputs(spark, data_dir).quotes(), "volume")
    return forecasts.forecast_volume(
        Store.open(spark, output).table("volume_model"), daily_volumes, TRAINING_CUTOFF
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the standard deviation of each asset's next seven returns, for forward-looking thresholds.

    Returns one row per day from the training cutoff onward, with the realised volatility of the next seven
    and the trailing seven returns.
    """
    model_table = Store.open(spark, output).table("volatility_model")
    return forecasts.forecast_volatility(
        model_table, Inputs(spark, data_dir).returns(), TRAINING_CUTOFF
    )


def drawdown_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that a coin drops more than 20% at any point in its next 30 daily prices.

    Returns one row per day from the training cutoff onward, with the actual outcome.
    """
    model_table = Store.open(spark, output).table("fall_model")
    return forecasts.forecast_drawdown_risk(
        model_table, Inputs(spark, data_dir).coin_prices(), TRAINING_CUTOFF
    )
