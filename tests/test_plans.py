"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tickerloom.operators import drawdown, quote_lookup, rules
from tickerloom.plans.catalog import QUERIES
from tickerloom.plans.inputs import Inputs
from tickerloom.runtime import checkpoint
from tickerloom.sources.responses import get_payloads_for_pulls
from tickerloom.sources.stock_responses import profile_record_fields


@pytest.fixture
def plan_of(spark, sample_market, capsys, as_if_large):
    def explain(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, sample_market).explain(mode)
        return capsys.readouterr().out

    return explain


def test_returns_prune_columns_and_partially_aggregate_before_shuffle(plan_of):
    assert re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("asset_daily_returns", "formatted")
    ) == [
        "row_id:bigint,asset:string,unix_ms:bigint,price:double",
        "row_id:bigint,asset:string,trade_date:date,close_price:double",
    ]
    operators = re.findall(
        r"Exchange|partial_min_by|FileScan", plan_of("asset_daily_returns")
    )
    assert operators == ["Exchange"] + ["Exchange", "partial_min_by", "FileScan"] * 2


@pytest.mark.parametrize(
    "name",
    ["drawdown_history", "drawdown_episodes", "two_sigma_moves", "decayed_volatility"],
)
def test_per_asset_operations_share_one_shuffle(plan_of, name):
    assert (
        len(re.findall(r"Exchange hashpartitioning\(asset#\d+, \d+\)", plan_of(name)))
        == 1
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.endswith("_sheet_wide")]
)
def test_wide_sheet_pushes_asset_filter_down_to_every_scan(plan_of, name):
    plan = plan_of(name, "formatted")

    assert (
        len(re.findall(r"PushedFilters: .*(In|EqualTo)\(asset,", plan))
        == plan.count("ReadSchema")
        > 0
    )


def operators_before_shuffle(plan: str, scan_marker: str) -> list[list[str]]:
    """For each scan containing ``scan_marker``, return its ancestor operators up to and including the first shuffle."""
    nodes = [
        (len(match[1]), match[2])
        for line in plan.splitlines()
        if (match := re.match(r"([ :]*[+:]- )(.*)", line))
    ]
    paths = []
    for scan_index in (
        index
        for index, (_, text) in enumerate(nodes)
        if text.startswith("FileScan") and scan_marker in text
    ):
        depth, path = nodes[scan_index][0], []
        for node_depth, text in reversed(nodes[:scan_index]):
            if node_depth < depth and not (path and path[-1].startswith("Exchange")):
                depth, path = node_depth, [*path, text]
        paths.append(path)
    return paths


def test_payloads_are_filtered_by_broadcast_join_before_shuffle(
    spark, sample_market, capsys, as_if_large
):
    payloads_df = Inputs(spark, sample_market).table("coin_payloads")

    get_payloads_for_pulls(payloads_df, spark.range(5).toDF("pull_id")).explain()

    (path,) = operators_before_shuffle(capsys.readouterr().out, "body#")
    assert "BroadcastHashJoin" in path[0] or "BroadcastHashJoin" in path[1]
    assert path[-1].startswith("Exchange")


def test_field_counts_are_partially_aggregated_before_shuffle(
    spark, sample_market, capsys, as_if_large
):
    profile_record_fields(
        Inputs(spark, sample_market).table("stock_payloads")
    ).explain()

    (path,) = operators_before_shuffle(capsys.readouterr().out, "body#")
    assert "partial_count" in path[-2]
    assert path[-1].startswith("Exchange")


def test_price_revisions_do_not_rescan_response_bodies(plan_of):
    assert "body#" not in plan_of("coin_price_revisions")


def test_rules_shuffle_raw_quotes_only_once(
    spark, sample_market, capsys, as_if_large, monkeypatch
):
    def explain_and_checkpoint(df):
        df.explain()
        return checkpoint(df)

    inputs = Inputs(spark, sample_market)
    drawdowns_df = checkpoint(drawdown.compute_current_drawdowns(inputs.coin_prices()))
    for module in (rules, quote_lookup):
        monkeypatch.setattr(module, "checkpoint", explain_and_checkpoint)

    rules.evaluate_rules(
        inputs.table("anomaly_rules"), drawdowns_df, inputs.quotes()
    ).explain()

    paths = operators_before_shuffle(capsys.readouterr().out, "row_id#")
    assert sorted(
        any("partial_max" in operator for operator in path) for path in paths
    ) == [False, True]


def test_market_cap_leaders_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*20, Partial", plan_of("market_cap_leaders"))


@pytest.mark.parametrize(
    "name",
    [
        "anchor_lead_lag",
        "calendar_filled_prices",
        "drawdown_alert_backtest",
        "watchlist_spanning_trees",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))
