"""Queries that ingest, load, export and validate asset histories."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import files, handoff, ingest
from tickerloom.operators import daily, quality, revisions
from tickerloom.plans.inputs import Inputs
from tickerloom.runtime import repartition_to_cores
from tickerloom.sinks.store import Store
from tickerloom.sources import coin_responses, stock_responses
from tickerloom.sources.history_files import read_archive_lines


def coin_history_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each coin's history from its latest valid pull.

    Returns one row per coin and timestamp present in all three series of the pull. Failed pulls are
    quarantined, so one bad response does not block other coins from refreshing.
    """
    history = ingest.ingest_coins(
        Store.open(spark, output), Inputs(spark, data_dir).table("coin_payloads")
    )
    return ingest.read_pulled_rows(history).drop("row_id")


def stock_history_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each symbol's daily bars from its latest valid pull.

    Returns one row per dated record, numbered oldest first. Unknown fields are preserved in the stored table;
    failed pulls and records without a date are quarantined.
    """
    history = ingest.ingest_stocks(
        Store.open(spark, output), Inputs(spark, data_dir).table("stock_payloads")
    )
    return ingest.read_pulled_rows(history).selectExpr(
        "asset",
        "CAST(row_id AS INT) AS seq",
        "trade_date",
        *daily.BAR_VALUE_COLUMNS,
        "pull_id",
    )


def coin_history_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the loaded coin histories from new pulls.

    A coin with a valid pull is fully overwritten, because the API also revises historical data. Other coins
    keep their existing rows, which have a null pull_id.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    ingest.import_coin_history(store, inputs.table("coin_history"))
    return ingest.ingest_coins(store, inputs.table("coin_payloads")).drop(
        "row_id", "utc_text"
    )


def stock_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each symbol's latest pull into the stored closing prices, without deleting rows.

    Returns one row per symbol and date, with the old close, new close and merge action.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    if not store.table("stock_closes").exists():
        ingest.import_stock_closes(store, inputs.table("stock_history"))
    return ingest.upsert_stock_closes(store, inputs.table("stock_payloads"))


def stock_close_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Record each version of a closing price, with the pulls that introduced and superseded it.

    Returns one row per symbol, date and version, to reconstruct what a page showed as of any pull.
    """
    payloads = Inputs(spark, data_dir).table("stock_payloads")
    return ingest.record_close_versions(Store.open(spark, output), payloads)


def coin_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that changed between consecutive valid pulls of a coin.

    These revisions explain changes to historical values on a page.
    """
    return revisions.find_price_revisions(
        Inputs(spark, data_dir).table("coin_payloads")
    )


def coin_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each coin's latest archived CSV file into typed rows.

    Columns are mapped by position and the coin is derived from the file name. Returns one row per valid line;
    invalid lines are quarantined.
    """
    lines = read_archive_lines(Inputs(spark, data_dir).table("history_files"), "coin")
    return files.load_coin_files(Store.open(spark, output), lines).drop("row_id")


def stock_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load dates and closing prices from each symbol's latest archived CSV file.

    Column positions are resolved from each file's header. Files missing either column are reported, and
    invalid lines are quarantined.
    """
    lines = read_archive_lines(Inputs(spark, data_dir).table("history_files"), "stock")
    closes = files.load_stock_files(Store.open(spark, output), lines)
    return closes.selectExpr(
        "asset", "CAST(row_id AS INT) AS line_no", "trade_date", "close_price"
    )


def history_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived files for both markets and report the load status of each.

    Returns one row per path, with its status (unrecognised, unreadable, empty, missing a column, no rows or
    loaded), valid and invalid line counts, and last date. Files are processed independently.
    """
    lines = read_archive_lines(Inputs(spark, data_dir).table("history_files"))
    return files.audit_history_files(Store.open(spark, output), lines)


def coin_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export quotes to one CSV per coin for file-based consumers.

    Reads the files back and returns one row per line, so the round trip can be checked for data loss.
    """
    return files.export_coin_files(
        Store.open(spark, output), Inputs(spark, data_dir).quotes()
    )


def stock_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export bars to one CSV per symbol for file-based consumers.

    Reads the files back and returns one row per line, so the round trip can be checked for data loss.
    """
    return files.export_stock_files(
        Store.open(spark, output), Inputs(spark, data_dir).bars()
    )


def csv_handoff_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh one CSV per asset from the landed responses, then compute metrics using only those files.

    Returns one row per file: its columns, records and non-empty cells, the asset's drawdown, and its anchor
    correlation over 365 common dates. If all pulls for an asset failed, its existing file is retained.
    """
    read_table = Inputs(spark, data_dir).table
    return handoff.run_csv_handoff(
        Store.open(spark, output),
        read_table("coin_payloads"),
        read_table("stock_payloads"),
    )


def coin_pull_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign a status to each coin pull to monitor API health.

    Valid pulls also include their data point count and the counts of timestamps present in all or only some
    of their series.
    """
    audit = coin_responses.audit_coin_pulls(
        repartition_to_cores(Inputs(spark, data_dir).table("coin_payloads"))
    )
    return Store.open(spark, output).table("coin_pull_audit").overwrite(audit)


def stock_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each symbol's records to detect schema drift.

    Returns one row per symbol and field name, with counts of present, null, numeric and missing values.
    """
    return stock_responses.profile_record_fields(
        Inputs(spark, data_dir).table("stock_payloads")
    )


def skipped_assets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report assets that have no valid pull.

    Returns one row per asset, with its pull attempts and whether the pages can fall back on a loaded history.
    """
    read_table = Inputs(spark, data_dir).table
    classifiers = {
        "coin": coin_responses.parse_coin_pulls,
        "stock": stock_responses.classify_stock_pulls,
    }
    coins, stocks = (
        quality.skipped_assets(
            read_table("assets").filter(f"market = '{market}'"),
            classify(read_table(f"{market}_payloads")),
            read_table(f"{market}_history"),
        )
        for market, classify in classifiers.items()
    )
    return coins.unionByName(stocks)


def coin_history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each coin's loaded quotes to assess the reliability of its pages.

    Counts duplicates, restated timestamps, missing and non-positive prices, quotes arriving over a day late,
    and dates whose first quote masks a known price.
    """
    return quality.compute_quote_quality(Inputs(spark, data_dir).quotes())


def coin_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the calendar date ranges in which a coin has no price, for planning backfills.

    A gap that extends to the table's last date marks the coin's feed as stale.
    """
    return quality.find_history_gaps(Inputs(spark, data_dir).quotes())


def stock_bar_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate stock bars and split them into clean and quarantine tables.

    Returns the quarantined bars: later duplicates for a date, and bars with a missing close or invalid range.
    """
    quarantine = files.validate_stock_bars(
        Store.open(spark, output), Inputs(spark, data_dir).bars()
    )
    return quarantine.select("row_id", "asset", "trade_date", "reason")


def price_spike_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine quotes priced more than 10x above or below both adjacent quotes, and store the rest.

    Returns one row per coin, with retained and quarantined row counts, and its high and drawdown before and
    after filtering.
    """
    return files.quarantine_spikes(
        Store.open(spark, output), Inputs(spark, data_dir).table("coin_history")
    )


def coin_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first quote per coin and date as the daily quote.

    The pages are built from these rows. Each row includes the quote count for its date.
    """
    return daily.get_daily_quotes_with_counts(Inputs(spark, data_dir).quotes())


def asset_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's and stock's daily price and its return since its previous available date.

    All correlations and volatilities are derived from these returns.
    """
    return Inputs(spark, data_dir).returns()
