"""Tests for the published directory of dashboard sheets that a front end reads."""

from pathlib import Path

import pytest

from tests.support import make_df, quotes, stopped_at, sorted_tuples
from tickerloom.jobs.sheet_set import publish_sheet_set, read_sheet_set
from tickerloom.operators.alignment import MissingAnchorError
from tickerloom.settings import ANCHOR_ASSET

SHEETS = [
    *("drawdown", "comparison", "summary", "anomaly-sheet"),
    *(f"correlation-matrix-{lookback}day" for lookback in (7, 30, 90, 365)),
    *(
        f"{keyword}-time-history"
        for keyword in ("full", "mc", "price", "vol", "supply")
    ),
]
MULTILINE_METRIC = 'two\r\n\nlines, "quoted"'


def publish(
    spark,
    store,
    price: float,
    assets_by_page: dict[str, list[str]],
    coin: str = ANCHOR_ASSET,
) -> None:
    publish_sheet_set(
        store,
        quotes(
            spark, (coin, "2023-01-01", 8.0, 16.0), (coin, "2023-01-02", price, 16.0)
        ),
        make_df(spark, "stock_history", [(1, "S", 0, 1.0, 1.0, 1.0, 1.0)]),
        make_df(
            spark,
            "page_assets",
            [
                (page, *entry)
                for page, assets in assets_by_page.items()
                for entry in enumerate(assets)
            ],
        ),
        make_df(
            spark,
            "anomaly_rules",
            [
                (
                    1,
                    MULTILINE_METRIC,
                    "history",
                    ANCHOR_ASSET,
                    "price",
                    False,
                    None,
                    None,
                    "1,2\n3,4",
                )
            ],
        ),
    )


def test_successful_run_replaces_all_sheets_and_interrupted_run_replaces_none(
    spark, store, monkeypatch
):
    assets_by_page = {
        "ath": ["S", ANCHOR_ASSET],
        "comparison": [ANCHOR_ASSET],
        "correlation": ["S", "?"],
        "stablecoins": ["?", ANCHOR_ASSET],
    }
    dashboard_dir = Path(store.root, "pages/dashboard")

    def read_files() -> dict[str, bytes]:
        return {path.stem: path.read_bytes() for path in dashboard_dir.glob("*.csv")}

    publish(spark, store, 4.0, {})
    initial_files = read_files()
    initial_cells = sorted_tuples(read_sheet_set(store))
    with stopped_at(monkeypatch, "dashboard"):
        publish(spark, store, 3.0, assets_by_page)
    assert read_files() == initial_files
    publish(spark, store, 2.0, assets_by_page)

    assert (
        sorted(read_files())
        == sorted(initial_files)
        == sorted([*SHEETS, "last_updated"])
    )
    assert initial_cells == [
        ("anomaly-sheet", 0, 0, MULTILINE_METRIC, "Threshold", None),
        ("anomaly-sheet", 0, 1, MULTILINE_METRIC, "Current Level", 4.0),
    ]
    (dashboard_dir / "comparison.csv").write_text("date,edited\n2020-01-01,7\n")
    assert set(sorted_tuples(read_sheet_set(store))) >= {
        ("anomaly-sheet", 0, 1, MULTILINE_METRIC, "Current Level", 2.0),
        ("comparison", 0, 0, "2020-01-01", "edited", 7.0),
        ("correlation-matrix-30day", 0, 0, "S", "S", 1.0),
        ("drawdown", 2, 0, "percent_drawdown", "S", None),
        ("drawdown", 2, 1, "percent_drawdown", ANCHOR_ASSET, 0.75),
        ("summary", 0, 4, ANCHOR_ASSET, "supply-24-change", 3.0),
        ("supply-time-history", 1, 0, "2023-01-02", f"{ANCHOR_ASSET}-supply", 8.0),
    }
    skipped_df = store.table("dashboard_skipped_assets").read()
    assert sorted_tuples(skipped_df) == [
        ("ath", "S"),
        ("correlation", "?"),
        ("stablecoins", "?"),
    ]


def test_missing_anchor_raises_and_publishes_nothing(spark, store):
    with pytest.raises(MissingAnchorError, match=ANCHOR_ASSET):
        publish(spark, store, 1.0, {"ath": ["other"]}, coin="other")

    assert store.outputs() == {}
