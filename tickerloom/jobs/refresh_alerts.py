"""Incremental daily coin refresh, with a log of the alerts raised and cleared each day.

A run's cost scales with that day's new data. Pulls go to an append-only journal, so no stored row is rewritten. Only
the pulled coins are re-read, to update their drawdowns and quote rules. All other quote rules keep their previous
level. Drawdown rules need only the small drawdown table.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.jobs import ingest
from tickerloom.jobs.history import coin_history
from tickerloom.operators import daily, drawdown, rules
from tickerloom.operators.skew import filter_by_keys
from tickerloom.runtime import brief_checkpoint, checkpoint
from tickerloom.sinks.store import COMPACTION_RATIO, Store
from tickerloom.sources.responses import exclude_known_pulls

STATUS_LOG = "refresh_status_log"

# Columns that determine a rule's level. A rule is evaluated from scratch if it is new or any of these changed.
_RULE_DEFINITION_COLUMNS = [
    "feed",
    "asset",
    "series_label",
    "is_standard_threshold",
    "row_index",
]
_STATUS_COLUMNS = [
    "rule_id",
    "threshold",
    "current_level",
    "triggered",
    *_RULE_DEFINITION_COLUMNS,
]


class DailyRefresh:
    """Daily refresh job for one store. Keeps a separate history so later pulls cannot leak into earlier runs."""

    def __init__(self, store: Store, anomaly_rules: DataFrame):
        self.store = store
        self.rules = anomaly_rules.select(
            "rule_id", "threshold", *_RULE_DEFINITION_COLUMNS
        )
        self.history = coin_history(store, "refresh")
        self._receipts = Location(store.spark, f"{store.root}/runs/refresh")
        self._starting_status = store.table("refresh_starting_status")
        self._drawdowns = store.summary_table("refresh_drawdowns")
        self._log = store.table(STATUS_LOG, "unix_date(run_date)")
        self._taken = store.journal(
            "refresh_taken_pulls",
            lambda ids: ids.distinct(),
            ["pull_id"],
            COMPACTION_RATIO,
        )

    def start(self, initial_quotes: DataFrame) -> None:
        """Store the deduplicated initial quotes and each rule's initial status. Subsequent calls are no-ops."""
        if self._starting_status.exists():
            return
        stored_quotes = self.history.table().overwrite(
            initial_quotes.drop("loaded_at").distinct()
        )
        quotes = daily.clean_quotes(stored_quotes)
        status = rules.evaluate_rules(
            self.rules, self._drawdowns.overwrite(_compute_drawdowns(quotes)), quotes
        )
        self._starting_status.overwrite(status.select(*_STATUS_COLUMNS))

    def catch_up(self, payloads: DataFrame) -> DataFrame:
        """Run once per UTC date of ``fetched_at`` after the last completed run, and return the full status log.

        The log has one row per ``run_date`` and rule, with ``alert_change`` set to 'raised', 'cleared' or 'none'. Every
        step is idempotent, so an interrupted run is simply retried. Completed runs are never reprocessed:
        late-arriving pulls are included in the next run.
        """
        last_run_date = max(
            map(date.fromisoformat, self._receipts.names("????-??-??")), default=None
        )
        pending_payloads = (
            payloads.filter(_fetched_since(last_run_date + timedelta(1)))
            if last_run_date
            else payloads
        )
        run_dates = sorted(
            day
            for (day,) in pending_payloads.select(F.col("fetched_at").cast("date"))
            .distinct()
            .collect()
        )
        for run_date in run_dates:
            pulls = payloads.filter(
                _fetched_since(run_date) & ~_fetched_since(run_date + timedelta(1))
            )
            if last_run_date and run_date == run_dates[0]:
                pulls = pulls.union(
                    self._not_taken(payloads.filter(~_fetched_since(run_date)))
                )
            self._run(run_date, pulls, self._status_after(last_run_date))
            (self._receipts / run_date.isoformat()).create("")
            # Mark pulls as processed last: a failure before this point only makes the next run reprocess them.
            self._taken.append(pulls.select("pull_id"))
            last_run_date = run_date
        if self._log.exists():
            return self._log.read()
        empty_status = self._starting_status.read().limit(0)
        return _build_log_rows(date.max, empty_status, empty_status)

    def _status_after(self, run_date: date | None) -> DataFrame:
        if run_date is None:
            return self._starting_status.read()
        return self._log.read(
            near=self.store.spark.range(1, numPartitions=1).select(
                F.lit(run_date).alias("run_date")
            )
        )

    def _not_taken(self, payloads: DataFrame) -> DataFrame:
        return (
            exclude_known_pulls(payloads, self._taken.rows_of(None))
            if self._taken.exists()
            else payloads
        )

    def _run(
        self, run_date: date, pulls: DataFrame, previous_status: DataFrame
    ) -> None:
        ingest.append_coin_pulls(self.history, pulls)
        pull_markers = (
            self.history.journal()
            .rows_of(pulls.select("asset"))
            .filter("unix_ms IS NULL")
        )
        updated_assets = checkpoint(
            pull_markers.join(pulls, "pull_id", "left_semi").select("asset")
        )

        up_to_date_rules, stale_rules = self._split_rules(
            previous_status, updated_assets
        )
        required_assets = checkpoint(
            stale_rules.filter("feed = 'history'")
            .select("asset")
            .union(updated_assets)
            .distinct()
        )
        with brief_checkpoint(
            self.history.read(required_assets).drop("utc_text")
        ) as raw_quotes:
            quotes = daily.clean_quotes(raw_quotes)
            self._drawdowns.replace(required_assets, _compute_drawdowns(quotes))
            evaluated = rules.evaluate_rules(
                stale_rules, self._drawdowns.read(), quotes
            )
            status = evaluated.select(*_STATUS_COLUMNS).union(
                rules.with_trigger_status(up_to_date_rules).select(*_STATUS_COLUMNS)
            )
            self._log.overwrite_partitions(
                _build_log_rows(run_date, status, previous_status)
            )

    def _split_rules(
        self, previous_status: DataFrame, updated_assets: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rules into those whose ``current_level`` is still valid and those that need re-evaluation."""
        previous_levels = previous_status.select(
            "rule_id",
            "current_level",
            F.struct(*_RULE_DEFINITION_COLUMNS).alias("asked"),
        )
        is_unchanged = F.struct(*_RULE_DEFINITION_COLUMNS).eqNullSafe(
            F.col("asked")
        ) & F.expr("feed = 'history' AND asset IS NOT NULL")
        compared = checkpoint(
            self.rules.join(previous_levels, "rule_id", "left")
            .withColumn("is_same", is_unchanged)
            .drop("asked")
        )
        unchanged_rules = compared.filter("is_same")
        stale_rules = compared.filter("is_same IS NOT TRUE").union(
            filter_by_keys(unchanged_rules, updated_assets)
        )
        return filter_by_keys(
            unchanged_rules, updated_assets, keep=False
        ), stale_rules.select(*self.rules.columns)


def _fetched_since(day: date) -> Column:
    return F.col("fetched_at") >= F.lit(day).cast("timestamp_ntz")


def _compute_drawdowns(quotes: DataFrame) -> DataFrame:
    return drawdown.compute_current_drawdowns(daily.get_daily_quotes(quotes, "price"))


def _build_log_rows(
    run_date: date, status: DataFrame, previous_status: DataFrame
) -> DataFrame:
    previously_triggered = previous_status.filter("triggered").selectExpr(
        "rule_id", "true AS was_triggered"
    )
    change_expr = "CASE WHEN triggered = (was_triggered IS TRUE) THEN 'none' WHEN triggered THEN 'raised' ELSE 'cleared' END"
    return status.join(previously_triggered, "rule_id", "left").select(
        F.lit(run_date).alias("run_date"),
        *_STATUS_COLUMNS,
        F.expr(change_expr).alias("alert_change"),
    )
