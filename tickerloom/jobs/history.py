"""Per-market history storage for the pages, with change detection to refresh only the affected assets.

All of an asset's rows come from one source: its latest usable pull, falling back to the loaded archive. Batch ingest
writes them to a table bucketed by asset. A stream must not rewrite buckets, so it appends its pulls to a journal.
``HistoryStore.read`` reads each asset from whichever of the two has the newer pull.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.operators.revisions import newest_closes
from tickerloom.operators.skew import filter_by_keys
from tickerloom.runtime import checkpoint
from tickerloom.sinks.store import (
    COMPACTION_RATIO,
    MergeOnReadTable,
    ReduceFn,
    Store,
    Table,
)
from tickerloom.sources.coin_responses import as_history
from tickerloom.sources.responses import (
    IS_USABLE,
    PULL_KEY_COLUMNS,
    get_latest_pulls,
    get_newer_pulls,
    exclude_known_pulls,
)


class Archive(NamedTuple):
    """Fallback ``rows`` for assets that have never had a usable pull.

    ``tidy`` transforms the selected assets' rows for storage, and ``form`` identifies that transformation. ``stamp``
    is any version string that changes whenever the rows do, or None if unavailable.
    """

    rows: DataFrame
    form: str
    tidy: ReduceFn
    stamp: str | None = None


@dataclass(frozen=True)
class HistoryStore:
    """Manages the tables prefixed with ``name`` and the journal of streamed pulls.

    ``time`` is the column that orders an asset's rows. In the journal, each pull also has a marker row with a null
    time, so an empty pull still supersedes older ones. ``as_stored`` converts journal rows to the table schema.
    """

    store: Store
    name: str
    time: str
    journal_name: str
    reduce_journal: ReduceFn
    as_stored: Callable[[DataFrame], DataFrame]

    def table(self) -> Table:
        return self.store.keyed_table(f"{self.name}_history", ["asset", self.time])

    def journal(self) -> MergeOnReadTable:
        return self.store.journal(
            self.journal_name, self.reduce_journal, ["asset", self.time]
        )

    def read(self, assets: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to ``assets`` with bucket and row group pruning."""
        table, journal = self.table(), self.journal()
        if not journal.exists():
            return table.rows_of(assets)
        journal_rows = journal.rows_of(assets)
        is_pull_marker = F.isnull(self.time)
        pulls = checkpoint(
            journal_rows.filter(is_pull_marker).select(*PULL_KEY_COLUMNS)
        )
        newer_pulls = checkpoint(self._outranking(pulls, assets))
        rows = filter_by_keys(
            journal_rows.filter(~is_pull_marker), newer_pulls.select("pull_id")
        )
        # Rows are unique within each journal folder, so duplicates occur only if a pull is duplicated.
        pulls_are_unique = (
            pulls.groupBy("pull_id").count().filter("count > 1").isEmpty()
        )
        stream_rows = self.as_stored(rows if pulls_are_unique else rows.distinct())
        if not table.exists():
            return stream_rows
        if assets is None:
            batch_rows = filter_by_keys(
                table.read(), newer_pulls.select("asset"), keep=False
            )
        else:
            batch_rows = table.rows_of(
                checkpoint(assets.join(newer_pulls, "asset", "left_anti"))
            )
        return batch_rows.unionByName(stream_rows, allowMissingColumns=True)

    def append(
        self, pulls: DataFrame, rows: DataFrame, is_reduced: bool = False
    ) -> None:
        """Append pulls and their rows to the journal. Out-of-order and repeated appends are safe.

        ``is_reduced`` means there is one pull per asset, and ``rows`` holds only those pulls' rows, deduplicated.
        """
        self.journal().append(
            rows.unionByName(pulls, allowMissingColumns=True), is_reduced
        )

    def unseen(self, payloads: DataFrame) -> DataFrame:
        """Return the payloads not yet recorded in the pull log."""
        return (
            exclude_known_pulls(payloads, pull_log.rows_of(None))
            if (pull_log := self._pull_log()).exists()
            else payloads
        )

    def winning_pulls(self, classified: DataFrame) -> DataFrame:
        """Return each asset's latest usable pull in ``classified``, if it is newer than any in the table."""
        return self._outranking(
            classified.filter(IS_USABLE), classified.select("asset")
        )

    def refresh(
        self, pulls: DataFrame, rows: DataFrame, archive: Archive | None = None
    ) -> None:
        """Overwrite pulled assets with ``rows`` and sync never-pulled assets from the archive, in one commit.

        The archive is skipped if its stamp is unchanged since the last refresh. Otherwise, it is aggregated to one
        fingerprint per asset without shuffling its rows, and only assets whose fingerprint changed are imported or
        dropped. Buckets with no changed assets are not rewritten.
        """
        pulled_assets = pulls.select("asset")
        table = self.table()
        stamp_file = Location(self.store.spark, f"{table.path}/archive.txt")
        stamp = f"{archive.form}: {archive.stamp}" if archive and archive.stamp else ""
        if not archive or (
            stamp and stamp_file.exists() and stamp_file.read_text() == stamp
        ):
            self._replace(table, pulled_assets, rows)
            return

        archive_rows = archive.rows.select(
            *[name for name in rows.columns if name in archive.rows.columns]
        )
        fingerprint_table = self.store.table(f"{self.name}_archive")
        fingerprints = _compute_fingerprints(archive_rows, archive.form)
        changed_assets = (
            _find_changed_assets(fingerprints, fingerprint_table.read())
            if fingerprint_table.exists()
            else fingerprints.select("asset")
        )
        all_pulled_assets = (
            self._usable_pulls().select("asset").union(pulled_assets)
            if self._pull_log().exists()
            else pulled_assets
        )
        assets_to_sync = checkpoint(
            changed_assets.join(all_pulled_assets, "asset", "left_anti")
        )
        rows_to_import = archive.tidy(filter_by_keys(archive_rows, assets_to_sync))
        self._replace(
            table,
            pulled_assets.union(assets_to_sync),
            rows.unionByName(rows_to_import, allowMissingColumns=True),
        )
        fingerprint_table.overwrite(fingerprints)
        stamp_file.publish(stamp)

    def record(self, classified: DataFrame) -> None:
        """Mark classified pulls as ingested. Call after ``refresh``, so a failure between the two loses no data."""
        pull_log = self._pull_log()
        if not (pull_log.exists() and classified.isEmpty()):
            pull_log.append(classified.select(*PULL_KEY_COLUMNS, "status"))

    @staticmethod
    def _replace(table: Table, assets: DataFrame, rows: DataFrame) -> None:
        if not (table.exists() and assets.isEmpty()):
            table.replace(assets, rows)

    def _pull_log(self) -> MergeOnReadTable:
        return self.store.journal(
            f"{self.name}_pulls", lambda pulls: pulls.distinct(), share=COMPACTION_RATIO
        )

    def _usable_pulls(self, assets: DataFrame | None = None) -> DataFrame:
        return self._pull_log().rows_of(assets).filter(IS_USABLE)

    def _outranking(self, pulls: DataFrame, assets: DataFrame | None) -> DataFrame:
        return (
            get_newer_pulls(pulls, self._usable_pulls(assets))
            if self._pull_log().exists()
            else get_latest_pulls(pulls)
        )


def coin_history(store: Store, name: str = "coin") -> HistoryStore:
    """Return the coin quote history. Pass a different ``name`` to keep a separate history in the same store."""
    return HistoryStore(
        store, name, "unix_ms", f"live_{name}_history", _filter_latest_pulls, as_history
    )


def stock_history(store: Store) -> HistoryStore:
    """Return the stock bar history. Pulls ingested only by the stream provide daily closes but no other values."""
    return HistoryStore(
        store,
        "stock",
        "trade_date",
        "live_stock_closes",
        newest_closes,
        _closes_to_bars,
    )


def _filter_latest_pulls(rows: DataFrame) -> DataFrame:
    latest_pull_ids = get_latest_pulls(rows.filter("unix_ms IS NULL")).select("pull_id")
    return rows.join(latest_pull_ids, "pull_id", "left_semi").distinct()


def _closes_to_bars(closes: DataFrame) -> DataFrame:
    return closes.selectExpr(
        "asset", "0L AS row_id", "trade_date", "close_price", "pull_id"
    )


def _compute_fingerprints(rows: DataFrame, transform_name: str) -> DataFrame:
    """Sum the row hashes per asset to get a fingerprint that is independent of row and file order."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(
        F.lit(transform_name), *rows.columns, *map(F.isnull, rows.columns)
    )
    return checkpoint(
        rows.groupBy("asset").agg(
            F.sum(row_hash.cast("decimal(28, 0)")).alias("fingerprint")
        )
    )


def _find_changed_assets(current: DataFrame, previous: DataFrame) -> DataFrame:
    joined = current.join(
        previous.withColumnRenamed("fingerprint", "before"), "asset", "full"
    )
    return joined.filter("NOT fingerprint <=> before").select("asset")
