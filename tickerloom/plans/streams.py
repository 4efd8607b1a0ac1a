"""Streaming queries that process all available input and return the stored result.

When rerun with the same ``output``, each query processes only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import daily
from tickerloom.sinks.store import Store
from tickerloom.sources.tables import read_table, stream_table, get_table_fingerprint
from tickerloom.streaming import closes, ingest, quotes


def _read_quote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.clean_quotes(stream_table(spark, data_dir, "coin_history"))


def stream_coin_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest coin histories from a stream of responses.

    Keeps the rows from each coin's latest valid pull, even if pulls arrive out of order.
    """
    store = Store.open(spark, output)
    ingest.start_coin_pull_stream(
        store, stream_table(spark, data_dir, "coin_payloads")
    ).awaitTermination()
    return ingest.read_live_coin_history(store).drop("row_id")


def stream_stock_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert one closing price per symbol and date from a stream of responses.

    Each close comes from the latest pull containing that date, so dates missing from later pulls are retained.
    """
    store = Store.open(spark, output)
    ingest.start_stock_pull_stream(
        store, stream_table(spark, data_dir, "stock_payloads")
    ).awaitTermination()
    return ingest.live_stock_closes(store)


def stream_daily_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one candle per coin and date from a stream of quotes.

    Late-arriving quotes update their candle, and duplicates are counted only once.
    """
    store = Store.open(spark, output)
    quotes.start_candle_stream(
        store, _read_quote_stream(spark, data_dir)
    ).awaitTermination()
    return quotes.read_live_candles(store)


def stream_ath_drawdown(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the drawdown table from a stream of quotes, with one row per coin.

    Results remain exact when a late-arriving quote replaces the price that set the all-time high.
    """
    store = Store.open(spark, output)
    quotes.start_drawdown_stream(
        store, _read_quote_stream(spark, data_dir)
    ).awaitTermination()
    return quotes.read_live_drawdowns(store)


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate live price, market cap and volume rules against every coin quote, including intraday quotes.

    Returns one row per breached rule, with its first breach, peak level and number of breach dates. Each rule
    alerts once.
    """
    store = Store.open(spark, output)
    rules = read_table(spark, data_dir, "anomaly_rules")
    fingerprint = get_table_fingerprint(spark, data_dir, "anomaly_rules")
    quotes.start_breach_stream(
        store, _read_quote_stream(spark, data_dir), rules, rules_stamp=fingerprint
    ).awaitTermination()
    return quotes.read_live_breaches(store).selectExpr(
        "rule_id",
        "first.unix_ms AS first_unix_ms",
        "first.level AS first_level",
        "peak_level",
        "breach_dates",
    )


def stream_stablecoin_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the stablecoin summary from a stream of quotes: latest price, supply and changes per coin."""
    store = Store.open(spark, output)
    assets = read_table(spark, data_dir, "assets")
    fingerprint = get_table_fingerprint(spark, data_dir, "assets")
    quotes.start_stablecoin_stream(
        store, _read_quote_stream(spark, data_dir), assets, assets_stamp=fingerprint
    ).awaitTermination()
    return quotes.read_live_stablecoins(store).drop("market_cap", "volume")


def stream_anchor_correlation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each coin's correlation with the anchor from a stream of quotes, with one row per lookback."""
    store = Store.open(spark, output)
    quotes.start_anchor_correlation_stream(
        store, _read_quote_stream(spark, data_dir)
    ).awaitTermination()
    return quotes.read_live_anchor_correlations(store)


def stream_closes_in_anchor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert stock closing prices to units of the anchor coin using the bar and quote streams.

    Each close is divided by the anchor's last price in the 24 hours ending at 21:00 UTC.
    """
    store = Store.open(spark, output)
    bars = daily.clean_bars(stream_table(spark, data_dir, "stock_history"))
    closes.start_closes_in_anchor_stream(
        store, bars, _read_quote_stream(spark, data_dir)
    ).awaitTermination()
    return closes.read_live_closes_in_anchor(store)
