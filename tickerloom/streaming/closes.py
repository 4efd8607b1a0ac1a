"""Price stock closes in the anchor coin, using a stream of bars and a stream of quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.times import DAY_MS, HOUR_MS
from tickerloom.runtime import cached, run_in_parallel
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.current_rows import UpsertTable
from tickerloom.sinks.store import Store
from tickerloom.streaming.batches import start_updates

CLOSES_IN_ANCHOR = "closes_in_anchor"

CLOSING_HOUR_UTC = 21


def _explode_trade_dates(quotes: DataFrame) -> DataFrame:
    """Explode each quote into one row per trade date that closes within the following 24 hours.

    A quote exactly at closing time matches two dates.
    """
    closing_time_sql = (
        f"unix_date(trade_date) * {DAY_MS}L + {CLOSING_HOUR_UTC * HOUR_MS}"
    )
    candidates_df = quotes.withColumn(
        "trade_date", F.explode(F.array("date", F.date_add("date", 1)))
    )
    matched_df = candidates_df.filter(
        f"{closing_time_sql} - unix_ms BETWEEN 0 AND {DAY_MS}"
    )
    return matched_df.select(
        "trade_date", F.struct("unix_ms", "row_id", "price").alias("quote")
    )


def _get_latest_quotes(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy("trade_date").agg(F.max("quote").alias("quote"))


def start_closes_in_anchor_stream(
    store: Store,
    bars: DataFrame,
    quotes: DataFrame,
    anchor: str = ANCHOR_ASSET,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that prices each close using the anchor's latest quote as of closing time.

    A late quote must update rows already emitted, which a stream-stream join cannot do. Instead, both streams are
    unioned, and each batch prices its new closes and reprices the dates for which it contains the latest quote.
    """

    def process_batch(batch_df: DataFrame) -> None:
        closes_table = store.journal(
            "closes_seen", lambda df: df.distinct(), ["trade_date"]
        )
        closing_quotes_table = store.journal(
            "closing_quotes", _get_latest_quotes, ["trade_date"], share=0
        )
        new_closes_df = batch_df.filter("quote IS NULL").drop("quote")
        with cached(
            _get_latest_quotes(batch_df.filter("quote IS NOT NULL"))
        ) as new_quotes_df:
            closing_quotes_table.append(new_quotes_df)
            latest_quotes_df = closing_quotes_table.read()
            updated_dates_df = new_quotes_df.join(
                latest_quotes_df, new_quotes_df.columns, "left_semi"
            ).select("trade_date")
            affected_closes_df = (
                new_closes_df.unionByName(closes_table.rows_of(updated_dates_df))
                if closes_table.exists()
                else new_closes_df
            )
            priced_df = affected_closes_df.join(
                F.broadcast(latest_quotes_df), "trade_date"
            ).selectExpr(
                "row_id",
                "asset",
                "trade_date",
                "quote.unix_ms AS quote_unix_ms",
                "close_price / quote.price AS close_in_anchor",
            )
            run_in_parallel(
                store.spark,
                lambda: closes_table.append(new_closes_df),
                lambda: _get_priced_closes_table(store).put(priced_df),
            )

    closes_df = bars.filter("close_price IS NOT NULL").select(
        "row_id", "asset", "trade_date", "close_price"
    )
    anchor_quotes_df = _explode_trade_dates(
        quotes.filter((F.col("asset") == anchor) & (F.col("price") > 0))
    )
    combined_df = closes_df.unionByName(anchor_quotes_df, allowMissingColumns=True)
    return start_updates(store, CLOSES_IN_ANCHOR, combined_df, process_batch, every)


def read_live_closes_in_anchor(store: Store) -> DataFrame:
    return _get_priced_closes_table(store).read()


def _get_priced_closes_table(store: Store) -> UpsertTable:
    return UpsertTable(store, CLOSES_IN_ANCHOR, ["asset", "trade_date", "row_id"])
