"""Streaming ingestion of API responses. Each batch appends only its own rows, and the latest pull is selected on read.

Ingested pulls are immediately visible to the page jobs through ``History.read``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.jobs.history import coin_history, stock_history
from tickerloom.jobs.ingest import append_coin_pulls, append_stock_pulls
from tickerloom.sinks.store import Store
from tickerloom.sources.coin_responses import SERIES_FIELDS
from tickerloom.streaming.batches import start_updates


def start_coin_pull_stream(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that replaces a coin's history whenever a newer usable pull arrives."""
    history = coin_history(store)
    return start_updates(
        store,
        history.journal_name,
        payloads,
        lambda batch_df: append_coin_pulls(history, batch_df),
        every,
    )


def read_live_coin_history(store: Store) -> DataFrame:
    """Return the rows of each coin's latest pull ingested by the stream."""
    quotes = coin_history(store).journal().read().filter("unix_ms IS NOT NULL")
    return quotes.selectExpr(
        "asset", "unix_ms", *SERIES_FIELDS, "pull_id", "0L AS row_id"
    )


def start_stock_pull_stream(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``live_stock_closes`` from the latest pull containing each symbol and date."""
    history = stock_history(store)
    return start_updates(
        store,
        history.journal_name,
        payloads,
        lambda batch_df: append_stock_pulls(history, batch_df),
        every,
    )


def live_stock_closes(store: Store) -> DataFrame:
    closes_df = stock_history(store).journal().read().filter("trade_date IS NOT NULL")
    return closes_df.select("asset", "trade_date", "close_price", "pull_id")
