"""Ingest landed API responses into the history tables.

Previously ingested pulls are skipped. New response bodies are classified without a shuffle, and only the small
classification results are shuffled to select each asset's latest usable pull. Only the selected bodies are then
shuffled, once, for deduplication. Failed pulls are quarantined and affect nothing else.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.jobs.history import Archive, HistoryStore, coin_history, stock_history
from tickerloom.operators import daily, revisions
from tickerloom.runtime import cached, run_in_parallel, repartition_to_cores
from tickerloom.sinks.store import Store
from tickerloom.sources import coin_responses, stock_responses
from tickerloom.sources.responses import (
    IS_USABLE,
    PULL_KEY_COLUMNS,
    get_latest_pulls,
    get_payloads_for_pulls,
    drop_successful_bodies,
)


def quarantine_pulls(store: Store, market: str, classified: DataFrame) -> None:
    """Quarantine each unusable pull once, with its response body and failure reason."""
    failed_pulls = classified.filter(f"NOT {IS_USABLE}").selectExpr(
        "pull_id", "asset", "fetched_at", "http_status", "status AS reason", "body"
    )
    store.dated_table(
        f"{market}_pull_quarantine", "CAST(fetched_at AS DATE)"
    ).append_new(failed_pulls, ["pull_id"])


def ingest_coins(
    store: Store,
    payloads: DataFrame,
    archive: DataFrame | None = None,
    archive_stamp: str | None = None,
) -> DataFrame:
    """Replace the stored history of every coin that has a new usable pull, and return the full table.

    Coins that have never had a usable pull fall back to deduplicated rows from ``archive``, if provided. The archive
    is not read if ``archive_stamp`` is unchanged since the last run.
    """
    history = coin_history(store)
    new_payloads = history.unseen(payloads)
    with cached(
        drop_successful_bodies(
            coin_responses.parse_coin_pulls(repartition_to_cores(new_payloads))
        )
    ) as classified:
        pulls = history.winning_pulls(classified)
        rows = coin_responses.parse_coin_history(
            get_payloads_for_pulls(new_payloads, pulls)
        )
        run_in_parallel(
            store.spark,
            partial(quarantine_pulls, store, "coin", classified),
            partial(
                history.refresh,
                pulls,
                rows,
                _deduplicated_archive(archive, archive_stamp),
            ),
        )
        history.record(classified)
    return history.table().read()


def ingest_stocks(
    store: Store,
    payloads: DataFrame,
    archive: DataFrame | None = None,
    archive_stamp: str | None = None,
) -> DataFrame:
    """Ingest stock payloads as in ``ingest_coins``. Records without a valid date are quarantined separately."""
    history = stock_history(store)
    new_payloads = history.unseen(payloads)
    with cached(
        drop_successful_bodies(
            stock_responses.classify_stock_pulls(repartition_to_cores(new_payloads))
        )
    ) as classified:
        pulls = history.winning_pulls(classified)
        with cached(
            stock_responses.parse_stock_records(
                get_payloads_for_pulls(new_payloads, pulls)
            )
        ) as records:
            undated_records = records.filter("trade_date IS NULL").drop("trade_date")
            rejected_records = undated_records.withColumn(
                "reason", F.expr("nvl2(date_field, 'bad_date', 'no_date')")
            )
            run_in_parallel(
                store.spark,
                partial(quarantine_pulls, store, "stock", classified),
                partial(
                    store.table("stock_record_quarantine").append_new,
                    rejected_records,
                    ["pull_id", "record_no"],
                ),
                partial(
                    history.refresh,
                    pulls,
                    stock_responses.build_stock_history(records),
                    _deduplicated_archive(archive, archive_stamp),
                ),
            )
        history.record(classified)
    return history.table().read()


def _deduplicated_archive(
    archive: DataFrame | None, stamp: str | None
) -> Archive | None:
    return (
        None
        if archive is None
        else Archive(archive, "distinct rows", lambda df: df.distinct(), stamp)
    )


def append_coin_pulls(history: HistoryStore, payloads: DataFrame) -> None:
    """Append each coin's latest usable pull to the history journal without reading or rewriting stored data."""
    with cached(
        drop_successful_bodies(
            coin_responses.parse_coin_pulls(repartition_to_cores(payloads))
        )
    ) as classified:
        pulls = get_latest_pulls(classified.filter(IS_USABLE))
        parsed_pulls = coin_responses.parse_coin_pulls(
            get_payloads_for_pulls(payloads, pulls)
        )
        rows = coin_responses.explode_series(
            parsed_pulls, PULL_KEY_COLUMNS, list(coin_responses.SERIES_FIELDS)
        )
        run_in_parallel(
            payloads.sparkSession,
            partial(quarantine_pulls, history.store, "coin", classified),
            partial(history.append, pulls, rows, is_reduced=True),
        )


def append_stock_pulls(history: HistoryStore, payloads: DataFrame) -> None:
    """Append the closes from all usable pulls to the history journal."""
    with cached(
        drop_successful_bodies(
            stock_responses.classify_stock_pulls(repartition_to_cores(payloads))
        )
    ) as classified:
        closes = stock_responses.extract_closes(repartition_to_cores(payloads))
        run_in_parallel(
            payloads.sparkSession,
            partial(quarantine_pulls, history.store, "stock", classified),
            partial(
                history.append, get_latest_pulls(classified.filter(IS_USABLE)), closes
            ),
        )


def import_coin_history(store: Store, loaded_quotes: DataFrame) -> None:
    """Import quotes for coins with no usable pull yet, keeping the lowest row_id per asset and timestamp."""

    def deduplicate_quotes(df: DataFrame) -> DataFrame:
        first_value_aggs = [
            F.min_by(name, "row_id").alias(name) for name in daily.QUOTE_VALUE_COLUMNS
        ]
        quotes = (
            daily.clean_quotes(df).groupBy("asset", "unix_ms").agg(*first_value_aggs)
        )
        return coin_responses.as_history(
            quotes.withColumn("pull_id", F.lit(None).cast("bigint"))
        )

    empty_history = deduplicate_quotes(loaded_quotes.limit(0))
    coin_history(store).refresh(
        empty_history,
        empty_history,
        Archive(loaded_quotes, "first of each time", deduplicate_quotes),
    )


def read_pulled_rows(history: DataFrame) -> DataFrame:
    """Return the history rows that came from pulls, excluding imported and archived rows."""
    return history.filter("pull_id IS NOT NULL")


def _first_daily_closes(bars: DataFrame) -> DataFrame:
    return daily.get_daily_bars(daily.clean_bars(bars), "close_price")


def import_stock_closes(store: Store, loaded_bars: DataFrame) -> None:
    """Initialize the closes table from loaded bars, keeping the lowest row_id per asset and date."""
    store.keyed_table("stock_closes").overwrite(_first_daily_closes(loaded_bars))


def upsert_stock_closes(store: Store, payloads: DataFrame) -> DataFrame:
    """Upsert each symbol's latest usable pull into the closes table. No rows are deleted.

    Returns every stored close with its ``old_close`` and the merge ``action``.
    """
    pulls = get_latest_pulls(
        stock_responses.classify_stock_pulls(payloads).filter(IS_USABLE)
    )
    incoming_closes = stock_responses.extract_closes(
        get_payloads_for_pulls(payloads, pulls)
    )
    closes_table = store.keyed_table("stock_closes")
    merge_keys = ["asset", "trade_date"]
    changes = store.table("stock_close_changes").overwrite(
        revisions.classify_close_changes(closes_table.read(), incoming_closes)
    )
    upserts = changes.filter("action != 'unchanged'")
    closes_table.replace(
        upserts.select(*merge_keys), upserts.select(*merge_keys, "close_price")
    )
    return (
        closes_table.read()
        .join(changes.drop("close_price"), merge_keys, "left")
        .selectExpr(
            *merge_keys,
            "close_price",
            "nvl2(action, old_close, close_price) AS old_close",
            "coalesce(action, 'kept') AS action",
        )
    )


def record_close_versions(store: Store, payloads: DataFrame) -> DataFrame:
    """Merge pulls, in any order, into the close price version history, and return it.

    Closes from all pulls are retained because a late-arriving pull can split an existing version's validity interval.
    """
    pulled_closes_table = store.keyed_table("stock_pulled_closes")
    affected_closes = pulled_closes_table.fold(
        stock_responses.extract_closes(payloads), lambda closes: closes.distinct()
    )
    versions_table = store.table(
        "stock_close_versions", pulled_closes_table.partitioning
    )
    versions_table.overwrite_partitions(revisions.build_close_versions(affected_closes))
    return versions_table.read()
