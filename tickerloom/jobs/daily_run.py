"""The daily run: refresh the coin and stock histories, then rebuild every page from them."""

import logging
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.functions.numbers import finite_or_null
from tickerloom.jobs import ingest, pages
from tickerloom.jobs.history import coin_history, stock_history
from tickerloom.operators import daily, lists
from tickerloom.runtime import run_in_parallel
from tickerloom.settings import ANCHOR_ASSET
from tickerloom.sinks.store import Store
from tickerloom.sources.tables import SCHEMAS, read_table, get_table_fingerprint

log = logging.getLogger(__name__)

# Job name -> main value column of its output table. Each table is named after its job.
JOB_VALUE_COLUMNS = {
    "coin_history": "price",
    "stock_history": "close_price",
    pages.DRAWDOWN_PAGE: "percent_drawdown",
    pages.COMPARISON_PAGE: "price",
    pages.CORRELATION_PAGE: "correlation",
    pages.STABLECOIN_PAGE: "supply",
    pages.STABLECOIN_SUMMARY_PAGE: "supply",
    pages.ANOMALY_PAGE: "current_level",
}


class DailyRun:
    """Orchestrates the dashboard jobs, reading from a folder of input tables and writing to a store."""

    def __init__(self, input_folder: str, store: Store, anchor: str = ANCHOR_ASSET):
        self.input_folder = input_folder
        self.store = store
        self.anchor = anchor

    def run_all(self, run_id: str | None = None) -> DataFrame:
        """Run the jobs that are not yet complete under ``run_id``.

        If ``run_id`` is omitted, resume the last run regardless of its age. Start a new run if the last one is
        complete or the inputs have changed.
        """
        resume = partial(self._resume, run_id or self._open_run())
        run_in_parallel(
            self.store.spark,
            partial(resume, "coin_history"),
            partial(resume, "stock_history"),
        )
        run_in_parallel(
            self.store.spark,
            partial(resume, pages.DRAWDOWN_PAGE, pages.ANOMALY_PAGE),
            partial(resume, pages.COMPARISON_PAGE),
            partial(resume, pages.CORRELATION_PAGE),
            partial(resume, pages.STABLECOIN_PAGE),
            partial(resume, pages.STABLECOIN_SUMMARY_PAGE),
        )
        return self.report(*JOB_VALUE_COLUMNS)

    def run_job(self, job: str) -> None:
        """Run a single job against the data already stored by upstream jobs and ingest streams."""
        store = self.store
        read_input = self._input
        anchor = self.anchor
        match job:
            case "coin_history":
                ingest.ingest_coins(
                    store,
                    read_input("coin_payloads"),
                    read_input(job),
                    self._stamp(job),
                )
            case "stock_history":
                ingest.ingest_stocks(
                    store,
                    read_input("stock_payloads"),
                    read_input(job),
                    self._stamp(job),
                )
            case pages.DRAWDOWN_PAGE:
                pages.publish_drawdowns(store, self._quotes(), self._listed("ath"))
            case pages.COMPARISON_PAGE:
                anchor_quotes = self._quotes(
                    lists.create_assets_df(store.spark, anchor)
                )
                pages.publish_comparison(
                    store,
                    self._quotes(),
                    self._listed("comparison"),
                    anchor,
                    anchor_quotes,
                )
            case pages.CORRELATION_PAGE:
                bars = daily.clean_bars(stock_history(store).read())
                returns = daily.with_returns(
                    daily.get_daily_prices(self._quotes(), bars)
                )
                pages.publish_correlations(
                    store,
                    returns,
                    read_input("watchlists"),
                    self._listed("correlation"),
                )
            case pages.STABLECOIN_PAGE:
                page_assets = self._listed("stablecoins")
                pages.publish_stablecoins(
                    store,
                    self._stablecoin_quotes(*page_assets),
                    read_input("assets"),
                    page_assets,
                    anchor,
                )
            case pages.STABLECOIN_SUMMARY_PAGE:
                pages.publish_stablecoin_summary(
                    store, self._stablecoin_quotes(), read_input("assets"), anchor
                )
            case pages.ANOMALY_PAGE:
                pages.publish_anomalies(
                    store, self._quotes(), read_input("anomaly_rules")
                )
            case _:
                raise ValueError(
                    f"There is no job {job!r}. The jobs are: {', '.join(JOB_VALUE_COLUMNS)}."
                )

    def report(self, *jobs: str) -> DataFrame:
        """Return each job's output row count and the number of finite values in its main value column."""
        counts = [
            self.store.table(job)
            .read()
            .agg(
                F.lit(job).alias("output_name"),
                F.count("*").alias("row_count"),
                F.count(finite_or_null(JOB_VALUE_COLUMNS[job])).alias("filled_count"),
            )
            for job in jobs
        ]
        return reduce(lambda acc, df: acc.unionByName(df), counts)

    def _open_run(self) -> str:
        spark = self.store.spark
        runs_dir = Location(self.store.spark, f"{self.store.root}/runs")
        table_fingerprints = [
            Location(spark, f"{self.input_folder}/{name}.parquet").stamp()
            for name in SCHEMAS
        ]
        manifest = "\n".join([self.anchor, *table_fingerprints])
        manifest_path = "{:08d}/inputs.txt".format
        last_run = runs_dir.last_number(manifest_path)
        if last_run and (runs_dir / manifest_path(last_run)).read_text() == manifest:
            if not all(
                (runs_dir / f"{last_run:08d}/{job}.done").exists()
                for job in JOB_VALUE_COLUMNS
            ):
                return f"{last_run:08d}"
        (runs_dir / manifest_path(last_run + 1)).create(manifest)
        return f"{last_run + 1:08d}"

    def _resume(self, run_id: str, *jobs: str) -> None:
        for job in jobs:
            success_marker = Location(
                self.store.spark, f"{self.store.root}/runs/{run_id}/{job}.done"
            )
            if success_marker.exists():
                log.info("%s is already complete in run %s", job, run_id)
                continue
            self.run_job(job)
            success_marker.create(datetime.now(UTC).isoformat())
            log.info("%s is complete", job)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.store.spark, self.input_folder, name)

    def _stamp(self, name: str) -> str:
        return get_table_fingerprint(self.store.spark, self.input_folder, name)

    def _quotes(self, coins: DataFrame | None = None) -> DataFrame:
        return daily.clean_quotes(coin_history(self.store).read(coins))

    def _stablecoin_quotes(self, *extra_assets: str) -> DataFrame:
        return self._quotes(
            lists.union_asset_names(
                lists.get_stablecoins(self._input("assets")), self.anchor, *extra_assets
            )
        )

    def _listed(self, page_name: str) -> list[str]:
        return lists.page_list(self._input("page_assets"), page_name)
