"""Small per-asset models, solved in closed form from aggregated moments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.statistics import has_variance
from tickerloom.operators.daily import asset_date_window

# Two regressors count as collinear when 1 minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def benchmark_exposures(
    returns: DataFrame, anchor: str, index: str, min_dates: int = 60
) -> DataFrame:
    """Regress each non-benchmark asset's returns on the anchor and index returns by ordinary least squares."""
    is_benchmark = F.col("asset").isin(anchor, index)
    benchmark_returns = (
        returns.filter(is_benchmark)
        .groupBy("date")
        .agg(
            *[
                F.max(F.when(F.col("asset") == name, F.col("rate_of_return")))
                for name in (anchor, index)
            ]
        )
        .toDF("date", "a", "b")
        .dropna()
    )
    asset_returns = (
        returns.filter(~is_benchmark)
        .selectExpr("asset", "date", "rate_of_return AS y")
        .filter("y IS NOT NULL")
    )
    moments = (
        asset_returns.join(F.broadcast(benchmark_returns), "date")
        .groupBy("asset")
        .agg(
            F.count("*").alias("n"),
            (has_variance("a") & has_variance("b")).alias("benchmarks_vary"),
            has_variance("y").alias("y_varies"),
            *[F.avg(name).alias(f"mean_{name}") for name in "aby"],
            *[
                F.covar_pop(*pair).alias(pair)
                for pair in ("aa", "ab", "bb", "ay", "by", "yy")
            ],
        )
        .filter(f"n >= {min_dates}")
    )
    is_full_rank = (
        f"benchmarks_vary AND aa * bb - ab * ab > {_COLLINEARITY_TOLERANCE} * aa * bb"
    )
    betas = moments.withColumn(
        "determinant", F.expr(f"IF({is_full_rank}, aa * bb - ab * ab, NULL)")
    ).withColumns(
        {
            "beta_anchor": F.expr("(ay * bb - `by` * ab) / determinant"),
            "beta_index": F.expr("(`by` * aa - ay * ab) / determinant"),
        }
    )
    return betas.selectExpr(
        "asset",
        "n",
        "mean_y - beta_anchor * mean_a - beta_index * mean_b AS alpha",
        "beta_anchor",
        "beta_index",
        "IF(y_varies, try_divide(beta_anchor * ay + beta_index * `by`, yy), NULL) AS r_squared",
    )


def detect_anomalous_days(
    daily: DataFrame, min_points: int = 30, threshold: float = 13.8
) -> DataFrame:
    """Score each day's log price and volume changes by their squared Mahalanobis distance from the coin's mean.

    The default threshold is the 99.9th percentile of the chi-squared distribution with two degrees of freedom.
    """
    log_changes = {
        axis: F.log(F.col(name) / F.lag(name).over(asset_date_window()))
        for axis, name in (("x", "price"), ("y", "volume"))
    }
    points = (
        daily.filter("price > 0 AND volume > 0")
        .withColumns(log_changes)
        .filter("x IS NOT NULL")
    )
    asset_window = Window.partitionBy("asset")
    with_moments = points.select(
        "asset",
        "date",
        F.count("*").over(asset_window).alias("n"),
        *[
            (F.col(axis) - F.avg(axis).over(asset_window)).alias(f"d{axis}")
            for axis in log_changes
        ],
        *[
            F.covar_samp(*pair).over(asset_window).alias(pair)
            for pair in ("xx", "xy", "yy")
        ],
    )
    scored = with_moments.filter(
        f"n >= {min_points} AND xx > 0 AND yy > 0 AND xy * xy <= 0.999 * xx * yy"
    ).selectExpr(
        "asset",
        "date",
        "(dx * dx * yy - 2 * dx * dy * xy + dy * dy * xx) / (xx * yy - xy * xy) AS score",
    )
    return scored.withColumn("is_unusual", F.col("score") > threshold)
