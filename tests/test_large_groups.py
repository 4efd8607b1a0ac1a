"""Force the skew and large-list code paths with low limits and compare them with reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import kruskal
from tests.support import assert_same_rows, run_reference_sql, sorted_tuples
from tickerloom.operators import (
    correlation,
    graphs,
    lists,
    pair_search,
    performance,
    ranking,
    skew,
)
from tickerloom.plans.inputs import Inputs
from tickerloom.runtime import checkpoint
from tickerloom.settings import LOOKBACKS

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def inputs(spark, odd_market):
    return Inputs(spark, odd_market)


@pytest.fixture(scope="module")
def series(inputs):
    return checkpoint(inputs.series())


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0, and half of those share the same value."""
    return spark.range(2_000).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 37) AS key",
        "IF(id % 4 = 0, 0D, double(pmod(hash(id), 200) - 100)) AS value",
    )


def test_number_rows_matches_window_row_number(skewed):
    key_window = Window.partitionBy("key")
    expected = skewed.select(
        "*",
        F.row_number().over(key_window.orderBy("value", "id")) - 1,
        F.count("*").over(key_window),
    )

    assert_same_rows(
        ranking.number_rows(skewed, ["key"], ["value", "id"], rows_per_task=100),
        expected,
    )


def test_rank_descending_matches_window_rank(skewed):
    expected = skewed.select(
        "*", F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    )

    assert_same_rows(
        ranking.rank_descending(skewed, ["key"], "value", "id", rows_per_task=100),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(40).selectExpr("id DIV 2 AS key", "id AS payload")
    joined_df = skew.salted_join(skewed, lookup_df, "key", "id", how, rows_per_task=50)

    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        joined_df.select("key", F.spark_partition_id())
        .filter("key = 0")
        .distinct()
        .count()
        > 4
    )


def test_asset_filter_has_no_false_positives_on_hash_collisions(inputs, monkeypatch):
    monkeypatch.setattr(skew, "FILTER_SIZE", 2)

    assert sorted_tuples(
        inputs.stablecoin_days("price").select("asset").distinct()
    ) == [
        ("harbek",),
        ("mcash-vol",),
        ("plinth-usd",),
    ]


def test_tiled_list_correlations_match_reference_sql(spark, inputs, series):
    pairs_df = correlation.correlate_list_pairs(
        series,
        lists.get_list_members(inputs.table("watchlists")),
        LOOKBACKS,
        block_size=3,
    )
    cells_df = correlation.build_matrix_cells(pairs_df, LOOKBACKS).drop(
        "position_a", "position_b"
    )

    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        actual = checkpoint(cells_df)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert_same_rows(actual, run_reference_sql(inputs.folder, "correlation_page"))


def test_benchmark_correlations_above_broadcast_limit(inputs, series):
    benchmarks_df = (
        inputs.table("page_assets").filter("page_name = 'correlation'").select("asset")
    )
    actual = correlation.benchmark_correlations(
        series, benchmarks_df, LOOKBACKS, max_broadcast=2, block_size=2
    )

    assert_same_rows(actual, run_reference_sql(inputs.folder, "benchmark_correlations"))


def test_equal_weight_index_split_across_tasks(inputs):
    actual = performance.compute_equal_weight_index(
        inputs.prices(), inputs.table("watchlists"), members_per_task=3
    )

    assert_same_rows(
        actual, run_reference_sql(inputs.folder, "watchlist_equal_weight_index")
    )


def packed(spark, panel: np.ndarray):
    rows = [
        (
            f"c{index:03d}",
            np.flatnonzero(~np.isnan(row)).tolist(),
            row[~np.isnan(row)].tolist(),
        )
        for index, row in enumerate(panel)
    ]
    return spark.createDataFrame(
        rows, "asset STRING, days ARRAY<INT>, rates ARRAY<DOUBLE>"
    )


def test_pair_search_finds_all_pairs_despite_gaps_outliers_and_offsets(spark):
    rng = np.random.default_rng(1)
    panel = (
        rng.choice([-1, 1], (150, 1)) * rng.normal(size=90)
        + rng.normal(size=(150, 90)) * 0.5
    )
    panel[:30, 5] = 10.0 ** rng.integers(3, 40, 30)
    panel[30:45] += 1e6
    panel *= 10.0 ** rng.integers(-8, 3, (150, 1))
    panel[rng.random(panel.shape) < 0.2] = np.nan
    panel[60:110, 5] = np.nan
    expected = []
    for a, b in zip(*np.triu_indices(len(panel), 1)):
        overlap_mask = ~np.isnan(panel[a] + panel[b])
        coefficient = np.corrcoef(panel[a, overlap_mask], panel[b, overlap_mask])[0, 1]
        if overlap_mask.sum() >= 50 and abs(coefficient) >= 0.8:
            expected.append(
                (f"c{a:03d}", f"c{b:03d}", int(overlap_mask.sum()), float(coefficient))
            )

    assert len(expected) > 1_000
    for block_size in (40, 1_000):
        assert_same_rows(
            pair_search.find_correlated_pairs(
                packed(spark, panel), block_size=block_size
            ),
            expected,
            1e-8,
        )


def test_correlation_clusters_are_transitive_across_tiles(spark):
    rng = np.random.default_rng(2)
    angles = rng.permutation(40) * 0.075
    basis = np.linalg.qr(np.column_stack([np.ones(90), rng.normal(size=(90, 2))]))[0]
    chain = np.outer(np.cos(angles), basis[:, 1]) + np.outer(
        np.sin(angles), basis[:, 2]
    )
    series_df = packed(spark, np.vstack([chain, rng.normal(size=(1, 90))]))

    clusters_df = pair_search.find_correlation_clusters(
        series_df, series_df.select("asset"), threshold=0.995, block_size=10
    )

    assert sorted_tuples(clusters_df) == [
        (f"c{n:03d}", "c000", 40) for n in range(40)
    ] + [("c040", "c040", 1)]


@pytest.mark.parametrize("side", [3, 512])
def test_tiled_spanning_forests_match_kruskal(spark, side):
    rng = random.Random(3)
    positions = rng.sample(range(40), 40)
    edges = [
        (
            list_id,
            f"c{a:02d}",
            f"c{b:02d}",
            rng.randint(-3, 3) / 4 + rng.random() * 1e-12,
            positions[a],
            positions[b],
        )
        for list_id, density in enumerate([0.04, 0.8])
        for a in range(40)
        for b in range(a + 1, 40)
        if rng.random() < density
    ]
    schema = "list_id BIGINT, asset_a STRING, asset_b STRING, correlation DOUBLE, position_a BIGINT, position_b BIGINT"

    forests_df = graphs.build_spanning_forests(
        spark.createDataFrame(edges, schema), longest_list=40, side=side
    )

    assert_same_rows(forests_df, kruskal([edge[:4] for edge in edges]))
