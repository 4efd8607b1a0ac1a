"""Tests that approximate queries stay within their documented error bounds."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tickerloom.operators import estimates, peers
from tickerloom.plans import anomalies, comparisons, correlations
from tickerloom.settings import LOOKBACKS


def assert_quantiles(
    row, values, probabilities: dict[str, float], rank_error: float
) -> None:
    values, n = sorted(values), len(values)
    assert row.n == n
    for column, probability in probabilities.items():
        min_rank = math.floor((probability - rank_error) * n)
        max_rank = math.ceil((probability + rank_error) * n) + 1
        assert (
            values[max(min_rank, 1) - 1] <= row[column] <= values[min(max_rank, n) - 1]
        )


def test_return_quantiles(spark, market):
    returns = brute_force.sql_to_pandas(market, "parts/returns")
    returns_by_month = returns.groupby(
        ["market", returns.date.map(lambda date: date.replace(day=1))]
    ).r
    rows = comparisons.approx_return_quantiles(spark, market).collect()

    assert len(rows) == returns_by_month.ngroups
    for row in rows:
        values = returns_by_month.get_group((row.market, row.month_start))
        assert_quantiles(row, values, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.005)


def test_volume_quantiles(spark, market):
    volumes_by_coin = (
        brute_force.sql_to_pandas(market, "parts/quotes")
        .query("volume > 0")
        .groupby("asset")
        .volume
    )
    rows = anomalies.approx_volume_thresholds(spark, market).collect()

    assert len(rows) == volumes_by_coin.ngroups
    for row in rows:
        assert_quantiles(
            row,
            volumes_by_coin.get_group(row.asset),
            {"p50": 0.5, "p95": 0.95, "p99": 0.99},
            0.002,
        )


def test_volume_quantiles_from_merged_sketches(spark, as_if_large):
    quotes = spark.range(1, 300_001).selectExpr(
        "'a' AS asset",
        "DATE '2023-01-01' AS date",
        "id AS unix_ms",
        "id AS row_id",
        "double(id) AS volume",
    )

    row = estimates.estimate_volume_quantiles(quotes).first()

    assert_quantiles(
        row, range(1, 300_001), {"p50": 0.5, "p95": 0.95, "p99": 0.99}, 0.002
    )


def test_active_coins(spark, market):
    active_by_date = (
        brute_force.sql_to_pandas(market, "parts/quotes")
        .query("volume > 0")
        .groupby("date")
        .asset.agg(set)
        .to_dict()
    )
    rows = comparisons.approx_active_coins(spark, market).collect()

    assert sorted((row.date, row.lookback) for row in rows) == [
        (day, n) for day in sorted(active_by_date) for n in LOOKBACKS
    ]
    for row in rows:
        coins = set().union(
            *(
                active_by_date.get(row.date - timedelta(offset), ())
                for offset in range(row.lookback)
            )
        )
        assert row.active_coins == len(coins)


def test_active_coins_with_high_cardinality(spark):
    quotes = spark.range(400_000).selectExpr(
        "string(id) AS asset",
        "date_from_unix_date(int(id % 20)) AS date",
        "1D AS volume",
    )

    for row in estimates.active_coins(quotes, [7]).collect():
        assert row.active_coins == pytest.approx(
            20_000 * min(row.date.day, 7), rel=0.05
        )


def assert_peers(actual: pd.DataFrame, vectors: pd.DataFrame) -> None:
    expected_pairs = brute_force.exact_top_peers(vectors)
    exact_similarities = np.vecdot(
        vectors.loc[actual.asset].to_numpy(), vectors.loc[actual.peer].to_numpy()
    )

    assert expected_pairs and len(
        expected_pairs - set(zip(actual.asset, actual.peer))
    ) <= 0.1 * len(expected_pairs)
    assert (
        np.allclose(actual.similarity, exact_similarities, rtol=0, atol=1e-10)
        and actual.similarity.min() >= 0.7
    )
    assert actual.groupby("asset").size().max() <= 5
    assert (
        not (actual.asset == actual.peer).any()
        and not actual.duplicated(["asset", "peer"]).any()
    )


@pytest.mark.parametrize("coins", [0, 50, 4_096, 10**9])
def test_lsh_is_used_for_all_market_sizes(coins):
    num_bits, num_tables = peers.choose_lsh_params(
        coins, bucket_size=4_096, min_similarity=0.7, recall=0.99
    )

    assert 1 < num_tables < 2**num_bits and coins / 2**num_bits <= 4_096


def test_nearest_peers(spark, market):
    actual = correlations.approx_nearest_peers(spark, market).toArrow().to_pandas()

    assert_peers(
        actual,
        brute_force.normalize_rows(
            brute_force.build_recent_panel(market, ["coin"], 60)
        ),
    )


def test_lsh_nearest_peers_with_borderline_similarities_and_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    panel = (
        np.repeat(rng.normal(size=(200, 90)), 6, axis=0)
        + rng.normal(size=(1_200, 90)) * 0.6
    )
    panel = np.vstack([panel, np.repeat(panel[:1], 600, axis=0)])
    vectors = brute_force.normalize_rows(
        pd.DataFrame(panel, index=[f"c{n:04d}" for n in rng.permutation(len(panel))])
    )
    vectors_df = spark.createDataFrame(
        zip(vectors.index, vectors.values.tolist()),
        "asset STRING, vector ARRAY<DOUBLE>",
    )

    actual = peers.find_nearest_peers(vectors_df, bucket_size=20).toArrow().to_pandas()

    assert_peers(actual, vectors)
    borderline_vectors = vectors.iloc[6:1_200]
    assert_peers(
        actual[actual.asset.isin(borderline_vectors.index)], borderline_vectors
    )
