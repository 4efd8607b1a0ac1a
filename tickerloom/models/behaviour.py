"""Behavioural clustering of coins and market regime detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import drawdown
from tickerloom.functions.statistics import pearson
from tickerloom.models import centres
from tickerloom.runtime import checkpoint
from tickerloom.sinks.store import Table

# Daily changes are clipped to this magnitude so that a bad price cannot trigger a stressed regime.
_MAX_ABS_RETURN = 0.25


def cluster_by_behaviour(
    model: Table, returns: DataFrame, anchor: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster coins by median absolute return, correlation with the anchor and drawdown."""
    anchor_returns = returns.filter(F.col("asset") == anchor).selectExpr(
        "date", "rate_of_return AS anchor_rate"
    )
    coin_rate = F.expr("nvl2(anchor_rate, rate_of_return, NULL)")
    anchor_rate = F.expr("nvl2(rate_of_return, anchor_rate, NULL)")
    features = {
        "movement": F.expr("ln(0.0001 + median(abs(rate_of_return)))"),
        "anchor_correlation": pearson(coin_rate, anchor_rate),
        "drawdown": drawdown(F.max_by("price", "date"), F.max("price")),
    }
    coin_features = checkpoint(
        returns.join(F.broadcast(anchor_returns), "date", "left")
        .groupBy("asset")
        .agg(
            F.count("rate_of_return").alias("n"),
            *[F.zeroifnull(expr).alias(name) for name, expr in features.items()],
        )
        .filter("n >= 30")
        .drop("n")
    )
    centres.fit(model, coin_features, list(features), num_clusters)
    return coin_features.withColumn(
        "cluster", centres.predict_cluster(model)["cluster"]
    )


def detect_market_regimes(
    model: Table,
    returns: DataFrame,
    stablecoin_metrics: DataFrame,
    window_days: int = 7,
) -> DataFrame:
    """Label each date that has coin returns as 'calm' or 'stressed', and add its regime's two-sigma threshold.

    Each date has four features, averaged over the last ``window_days`` days: the mean absolute return
    of coins and of stocks, the directional co-movement of coins, and the mean absolute change in stablecoin
    supply. The regime with larger absolute coin returns is the stressed one. All features and the threshold
    are estimated from changes clipped at 25%.
    """

    def clip_sql(column: str) -> str:
        return f"IF(abs({column}) > {_MAX_ABS_RETURN}, sign({column}) * {_MAX_ABS_RETURN}, {column})"

    coin_return, stock_return = (
        f"IF(market = '{market}', {clip_sql('rate_of_return')}, NULL)"
        for market in ("coin", "stock")
    )
    market_stats = returns.groupBy("date").agg(
        F.expr(f"avg(abs({coin_return})) AS coin_movement"),
        # The squared mean of the signs is the mean product of signs over all pairs of coins.
        F.expr(f"pow(avg(sign({coin_return})), 2) AS co_movement"),
        F.expr(f"avg(abs({stock_return})) AS stock_movement"),
        F.expr(f"avg(pow({coin_return}, 2)) AS mean_square"),
    )
    supply_stats = stablecoin_metrics.groupBy("date").agg(
        F.expr(f"avg(abs({clip_sql('supply_24h_change')})) AS supply_movement")
    )

    # There is only one row per date from here on, so these unpartitioned windows stay small.
    features = ["coin_movement", "co_movement", "stock_movement", "supply_movement"]
    trailing_window = Window.orderBy(F.unix_date("date")).rangeBetween(
        1 - window_days, 0
    )
    global_window = Window.partitionBy()
    smoothed = {
        name: F.coalesce(
            F.avg(name).over(trailing_window),
            F.avg(name).over(global_window),
            F.lit(0.0),
        )
        for name in features
    }
    daily_features = checkpoint(
        market_stats.filter("coin_movement IS NOT NULL")
        .join(supply_stats, "date", "left")
        .withColumns(smoothed)
    )

    centres.fit(model, daily_features, features, groups=2)
    regimes = daily_features.withColumn(
        "regime",
        F.when(centres.predict_cluster(model)["cluster"] == 1, "stressed").otherwise(
            "calm"
        ),
    )
    threshold = 2 * F.sqrt(F.avg("mean_square").over(Window.partitionBy("regime")))
    return regimes.select(
        "date", "regime", *features, threshold.alias("return_threshold")
    )
