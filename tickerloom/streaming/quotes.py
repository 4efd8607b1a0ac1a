"""Incrementally update results from a stream of cleaned coin quotes (see ``daily.clean_quotes``).

Final results do not depend on batch boundaries, arrival order or duplicate deliveries.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.files import Location
from tickerloom.jobs import incremental
from tickerloom.operators import breaches, daily, lists, performance, supply
from tickerloom.operators.skew import filter_by_keys, reduce_selected_keys
from tickerloom.runtime import cached, run_in_parallel
from tickerloom.settings import ANCHOR_ASSET, LOOKBACKS
from tickerloom.sinks.current_rows import UpsertTable
from tickerloom.sinks.store import MergeOnReadTable, Store, Table
from tickerloom.streaming.batches import start_updates

CANDLES = "daily_candles"
DRAWDOWNS = "live_drawdown"
BREACHES = "rule_breaches"
STABLECOIN_SUMMARY = "live_stablecoin_summary"

_QUOTE_KEY_COLUMNS = ["asset", "date", "unix_ms", "row_id"]
_DAY_KEY_COLUMNS = ["asset", "date"]
_ACTIVE_RULES_TABLE = "watching_rules"


def start_candle_stream(
    store: Store, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream behind ``read_live_candles``. Each batch recomputes its candles to avoid counting duplicates."""

    def compute_candles(df: DataFrame) -> DataFrame:
        return performance.daily_candles(df.distinct())

    def process_batch(batch_df: DataFrame) -> None:
        quotes_table = store.journal(
            "candle_quotes", lambda df: df.distinct(), _DAY_KEY_COLUMNS
        )
        quotes_table.append(batch_df)
        with cached(batch_df.select(*_DAY_KEY_COLUMNS).distinct()) as batch_keys_df:
            candidates_df = filter_by_keys(
                quotes_table.rows_of(batch_keys_df.select("asset")),
                batch_keys_df.select("date"),
            )
            UpsertTable(store, CANDLES, _DAY_KEY_COLUMNS).put(
                reduce_selected_keys(candidates_df, batch_keys_df, compute_candles)
            )

    return start_updates(
        store,
        CANDLES,
        quotes.filter("price > 0").select(*_QUOTE_KEY_COLUMNS, "price"),
        process_batch,
        every,
    )


def read_live_candles(store: Store) -> DataFrame:
    return UpsertTable(store, CANDLES, _DAY_KEY_COLUMNS).read()


def start_drawdown_stream(
    store: Store, quotes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each coin's all-time high and drawdown for ``read_live_drawdowns``."""
    process_batch = partial(incremental.update_drawdowns, store, name=DRAWDOWNS)
    return start_updates(
        store,
        DRAWDOWNS,
        quotes.select(*_QUOTE_KEY_COLUMNS, "price"),
        process_batch,
        every,
    )


def read_live_drawdowns(store: Store) -> DataFrame:
    return incremental.read_drawdowns(store, DRAWDOWNS)


def start_breach_stream(
    store: Store,
    quotes: DataFrame,
    anomaly_rules: DataFrame,
    every: str | None = None,
    rules_stamp: str = "",
) -> StreamingQuery:
    """Start the stream behind ``read_live_breaches`` and ``read_live_alerts``, alerting once on each rule's first breach.

    The state holds the running highs of each monitored series, regardless of its number of rules. Rules are persisted
    by coin at startup, so each batch reads only the rules for its own coins. ``anomaly_rules`` is not read if its
    fingerprint, ``rules_stamp``, is unchanged since the last start.
    """
    rules_table = _persist_static_input(
        store,
        _ACTIVE_RULES_TABLE,
        breaches.filter_live_rules(anomaly_rules),
        rules_stamp,
    )

    def append_new_alerts(breaches_df: DataFrame) -> None:
        alerts_table = _get_alerts_table(store)
        with cached(
            breaches_df.selectExpr("rule_id", "first.unix_ms", "first.level")
        ) as candidates_df:
            existing_df = (
                alerts_table.rows_of(candidates_df.select("rule_id"))
                if alerts_table.exists()
                else candidates_df.limit(0)
            )
            alerts_table.append(
                candidates_df.join(existing_df, "rule_id", "left_anti").selectExpr(
                    "*", "current_timestamp() AS raised_at"
                )
            )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df.select("asset").distinct()) as batch_assets_df:
            rules_df = rules_table.rows_of(batch_assets_df)
            with cached(breaches.watched_highs(batch_df, rules_df)) as highs_df:
                breaches_df = breaches.find_first_breaches(rules_df, highs_df)
                run_in_parallel(
                    store.spark,
                    partial(_get_highs_table(store).append, highs_df),
                    partial(append_new_alerts, breaches_df),
                )

    return start_updates(
        store,
        BREACHES,
        quotes.select(*_QUOTE_KEY_COLUMNS, *daily.QUOTE_VALUE_COLUMNS),
        process_batch,
        every,
    )


def read_live_breaches(store: Store) -> DataFrame:
    return breaches.find_first_breaches(
        store.table(_ACTIVE_RULES_TABLE).read(), _get_highs_table(store).rows_of(None)
    )


def read_live_alerts(store: Store) -> DataFrame:
    return _get_alerts_table(store).read()


def start_stablecoin_stream(
    store: Store,
    quotes: DataFrame,
    assets: DataFrame,
    anchor: str = ANCHOR_ASSET,
    every: str | None = None,
    assets_stamp: str = "",
) -> StreamingQuery:
    """Start a stream that upserts the latest supply metrics for ``read_live_stablecoins``.

    The state holds the open and close of each coin's last two dates. The tracked coins are persisted at startup, so each
    batch reads and writes only the rows for its own coins. ``assets`` is not read if its fingerprint, ``assets_stamp``,
    is unchanged since the last start.
    """
    tracked_assets_df = lists.union_asset_names(lists.get_stablecoins(assets), anchor)
    tracked_table = _persist_static_input(
        store,
        "followed_stablecoins",
        tracked_assets_df,
        assets_stamp and f"{assets_stamp} {anchor}",
    )

    def keep_last_two_dates(open_close_df: DataFrame) -> DataFrame:
        return supply.filter_latest_dates(
            supply.merge_day_edges(open_close_df), count=2
        )

    def process_batch(batch_df: DataFrame) -> None:
        state_table = store.journal(
            "stablecoin_last_dates", keep_last_two_dates, _DAY_KEY_COLUMNS
        )
        with cached(batch_df.select("asset").distinct()) as batch_assets_df, cached(
            tracked_table.rows_of(batch_assets_df)
        ) as coins_df:
            state_table.append(
                reduce_selected_keys(
                    supply.to_daily_open_close(batch_df),
                    coins_df,
                    supply.merge_day_edges,
                )
            )
            metrics_df = supply.compute_supply_metrics(state_table.read(coins_df))
            UpsertTable(store, STABLECOIN_SUMMARY).put(
                supply.filter_latest_dates(metrics_df)
            )

    return start_updates(
        store,
        STABLECOIN_SUMMARY,
        quotes.select(*_QUOTE_KEY_COLUMNS, *daily.QUOTE_VALUE_COLUMNS),
        process_batch,
        every,
    )


def read_live_stablecoins(store: Store) -> DataFrame:
    return UpsertTable(store, STABLECOIN_SUMMARY).read()


def start_anchor_correlation_stream(
    store: Store,
    quotes: DataFrame,
    anchor: str = ANCHOR_ASSET,
    lookbacks: Sequence[int] = LOOKBACKS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates each coin's correlation with the anchor for ``read_live_anchor_correlations``."""
    process_batch = partial(
        incremental.update_correlations, store, anchor=anchor, lookbacks=lookbacks
    )
    return start_updates(
        store,
        incremental.CORRELATION_TABLE,
        quotes.select(*_QUOTE_KEY_COLUMNS, "price"),
        process_batch,
        every,
    )


def read_live_anchor_correlations(store: Store) -> DataFrame:
    return incremental.read_correlations(store)


def _persist_static_input(
    store: Store, name: str, df: DataFrame, fingerprint: str
) -> Table:
    """Persist a static input as a keyed table, skipping the overwrite if its fingerprint is non-empty and unchanged."""
    table = store.keyed_table(name)
    fingerprint_file = Location(store.spark, f"{table.path}/stamp.txt")
    if not (
        fingerprint
        and fingerprint_file.exists()
        and fingerprint_file.read_text() == fingerprint
    ):
        table.overwrite(df)
        fingerprint_file.publish(fingerprint)
    return table


def _get_highs_table(store: Store) -> MergeOnReadTable:
    return store.journal("watched_highs", breaches.new_highs, _DAY_KEY_COLUMNS)


def _get_alerts_table(store: Store) -> MergeOnReadTable:
    return store.journal("breach_alerts", lambda df: df.distinct(), ["rule_id"])
