"""Queries for anomaly rules, thresholds and alerts."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import alerts, pages, sheet_alerts
from tickerloom.jobs.refresh_alerts import DailyRefresh
from tickerloom.operators import breaches, drawdown, estimates, rules, volatility
from tickerloom.plans.inputs import Inputs
from tickerloom.sinks.store import Store


def anomaly_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the drawdowns that many rules monitor, then evaluate every rule against its current level.

    Returns one row per rule. Also writes the status sheet, the alerts and the rules with unresolved references.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    pages.store_drawdowns(store, inputs.quotes())
    evaluated = pages.publish_anomalies(
        store, inputs.quotes(), inputs.table("anomaly_rules")
    )
    return evaluated.select(
        "rule_id", "metric", "threshold", "current_level", "description", "triggered"
    )


def payloads_to_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline from raw coin payloads to drawdown alerts, skipping the other pages.

    Returns one row per triggered rule, with the as-of date of its level.
    """
    read_table = Inputs(spark, data_dir).table
    return alerts.run_alert_pipeline(
        Store.open(spark, output),
        read_table("coin_payloads"),
        read_table("anomaly_rules"),
    )


def daily_refresh_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run one incremental refresh per payload arrival date, and log each run's alert changes.

    Returns one row per run and rule, with its level after the run and whether its alert was raised or cleared. A run
    updates only the coins fetched that day. Rerunning with the same ``output`` adds only new dates. A payload that
    arrives after its date's run is included in the next run.
    """
    read_table = Inputs(spark, data_dir).table
    refresh = DailyRefresh(Store.open(spark, output), read_table("anomaly_rules"))
    refresh.start(read_table("coin_history"))
    alert_log = refresh.catch_up(read_table("coin_payloads"))
    return alert_log.select(
        "run_date", "rule_id", "threshold", "current_level", "triggered", "alert_change"
    )


def published_sheet_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the drawdown, comparison and stablecoin supply sheets, and evaluate rules against the files.

    Returns one row per rule. The rules cover the first two coins' drawdowns, each stablecoin's latest supply change,
    and an informational two-sigma threshold for each compared price. Also writes the status sheet and the alerts.
    """
    inputs = Inputs(spark, data_dir)
    store = Store.open(spark, output)
    sheets = sheet_alerts.publish_monitored_sheets(
        store,
        inputs.quotes(),
        inputs.table("assets"),
        inputs.page_list("ath"),
        inputs.page_list("comparison"),
    )
    return sheet_alerts.watch_sheets(store, sheets)


def alert_outbox(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue the triggered rules for a mailer, as numbered lines per recipient.

    Addresses are trimmed, lowercased and deduplicated. No email is sent.
    """
    inputs = Inputs(spark, data_dir)
    drawdowns = drawdown.compute_current_drawdowns(inputs.coin_prices())
    triggered = rules.get_triggered_rules(
        inputs.table("anomaly_rules"), drawdowns, inputs.quotes()
    )
    return alerts.write_outbox(Store.open(spark, output), triggered)


def drawdown_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how often each drawdown rule would have triggered, to help tune thresholds.

    Returns one row per rule and breach episode, with its duration and peak level.
    """
    inputs = Inputs(spark, data_dir)
    return breaches.backtest_drawdown_rules(
        inputs.table("anomaly_rules"), inputs.coin_prices()
    )


def series_two_sigma_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a default threshold of two standard deviations for each series that a rule can monitor.

    Returns three rows per coin (price, market cap and volume), computed over all its quotes.
    """
    return volatility.compute_series_stats(Inputs(spark, data_dir).quotes())


def two_sigma_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each asset's daily returns.

    A return is an outlier if its magnitude exceeds twice the standard deviation of the previous 30 to 90 returns.
    """
    return volatility.two_sigma_moves(Inputs(spark, data_dir).returns())


def decayed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's EWMA volatility, for thresholds that adapt quickly to the market.

    Each update weights the squared return by 6% and the previous variance by 94%.
    """
    return volatility.decayed_volatility(Inputs(spark, data_dir).returns())


def approx_volume_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate high-volume thresholds for each coin, as a starting point for rules.

    Returns the 50th, 95th and 99th percentiles of its positive volumes, with a rank error of at most 0.05%.
    """
    return estimates.estimate_volume_quantiles(Inputs(spark, data_dir).quotes())
