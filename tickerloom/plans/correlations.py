"""Queries for correlations between asset returns."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import pages
from tickerloom.models import factors, matrix_repair
from tickerloom.operators import (
    anchor,
    correlation,
    graphs,
    lists,
    pair_search,
    peers,
    vectors,
)
from tickerloom.operators.reshape import column_name
from tickerloom.plans.inputs import Inputs
from tickerloom.settings import ANCHOR_ASSET, CORRELATION_SHEET_ASSETS, LOOKBACKS
from tickerloom.sinks.store import Store


def correlation_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and publish the return correlation matrices for each watchlist.

    Returns one row per watchlist, lookback and matrix cell. Each cell uses the latest dates common to its
    asset pair, and n is the number of observations.
    """
    inputs = Inputs(spark, data_dir)
    cells = pages.publish_correlations(
        Store.open(spark, output), inputs.returns(), inputs.table("watchlists")
    )
    return cells.drop("position_a", "position_b")


def correlation_sheet_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main correlation sheets in wide format: one row per lookback and asset, one column per asset."""
    sheets = correlation.build_matrix_sheets(
        Inputs(spark, data_dir).series(), CORRELATION_SHEET_ASSETS, LOOKBACKS
    )
    return sheets.toDF(
        "lookback", "asset", "list_pos", *map(column_name, CORRELATION_SHEET_ASSETS)
    )


def benchmark_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every asset with the benchmarks on the main correlation list.

    Returns one row per asset and benchmark, with one coefficient per lookback.
    """
    inputs = Inputs(spark, data_dir)
    benchmarks = (
        inputs.table("page_assets").filter("page_name = 'correlation'").select("asset")
    )
    return correlation.benchmark_correlations(inputs.series(), benchmarks, LOOKBACKS)


def anchor_pair_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paired returns used for each asset's anchor correlation, for plotting or validation.

    Covers the latest 365 dates on which both have a return; recency 1 is the most recent.
    """
    return anchor.get_paired_returns(
        Inputs(spark, data_dir).returns(), ANCHOR_ASSET, max(LOOKBACKS)
    )


def rolling_anchor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling correlation with the anchor.

    Each common date gets correlations over trailing windows of 30 and 90 common dates.
    """
    return anchor.compute_rolling_correlations(
        Inputs(spark, data_dir).returns(), ANCHOR_ASSET
    )


def anchor_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether each asset leads or lags the anchor.

    Returns seven cross-correlations per asset, with anchor returns shifted by -3 to +3 days.
    """
    return anchor.compute_lead_lag(Inputs(spark, data_dir).returns(), ANCHOR_ASSET)


def market_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs across the market to identify hedges and similar assets.

    Returns every pair with at least 50 common dates in the last 90 days and an absolute correlation of at
    least 0.8. The search is exact.
    """
    series, _ = Inputs(spark, data_dir).recent_series(with_stocks=True)
    return pair_search.find_correlated_pairs(series)


def correlation_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets that represent the same exposure, such as a coin and its wrapped tokens.

    Clusters are the connected components of a graph whose edges are recent correlations of at least 0.9.
    Each cluster is labelled by its first member.
    """
    inputs = Inputs(spark, data_dir)
    series, _ = inputs.recent_series(with_stocks=True)
    assets = (
        inputs.table("coin_history")
        .select("asset")
        .union(inputs.table("stock_history").select("asset"))
    )
    return pair_search.find_correlation_clusters(series, assets.distinct())


def approx_nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per coin, based on the last 90 days of returns.

    Similarity scores are exact and at least 0.7. Recall is about 99% for the least similar peers.
    """
    series, calendar = Inputs(spark, data_dir).recent_series(with_stocks=False)
    return peers.find_nearest_peers(
        vectors.build_unit_vectors(series, calendar, factors.MIN_RETURNS)
    )


def _compute_90_day_correlations(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    members = lists.get_list_members(inputs.table("watchlists"))
    pairs = correlation.correlate_list_pairs(inputs.series(), members, [90]).filter(
        "asset_a != asset_b"
    )
    return pairs.withColumnRenamed("corr_90", "correlation"), members


def watchlist_spanning_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a spanning forest of each watchlist's strongest correlations, for visualisation.

    Returns one row per selected edge of the 90-date matrix. An edge requires at least 30 common dates.
    """
    pairs, members = _compute_90_day_correlations(Inputs(spark, data_dir))
    edges = pairs.filter("shared_dates >= 30 AND correlation IS NOT NULL")
    return graphs.build_spanning_forests(edges, lists.get_max_list_size(members))


def correlation_matrix_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each watchlist's 90-date correlation matrix positive semidefinite, as risk models require.

    Correlations estimated over different dates can be mutually inconsistent. Returns one row per pair, with
    its value in the nearest valid correlation matrix.
    """
    return matrix_repair.repair_matrices(
        *_compute_90_day_correlations(Inputs(spark, data_dir))
    )
