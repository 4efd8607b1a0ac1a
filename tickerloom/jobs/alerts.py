"""Generate alerts for a downstream mailer. This module does not send them."""

from pyspark.sql import DataFrame

from tickerloom.jobs import ingest
from tickerloom.operators import daily, drawdown, rules
from tickerloom.sinks.store import Store


def run_alert_pipeline(
    store: Store, payloads: DataFrame, anomaly_rules: DataFrame
) -> DataFrame:
    """Run the pipeline from coin responses to drawdown alerts. Each stage reads the previous stage's output.

    Every stage overwrites its output atomically, so restarting at any point does not duplicate alerts.
    Only pulled coins are included, so the pipeline keeps its drawdown page separate from the dashboard's.
    """
    quotes = daily.clean_quotes(
        ingest.read_pulled_rows(ingest.ingest_coins(store, payloads))
    )
    current_drawdowns = drawdown.compute_current_drawdowns(
        daily.get_daily_quotes(quotes, "price")
    )
    stored_drawdowns = store.table("pulled_drawdown_page").overwrite(current_drawdowns)
    return store.table("drawdown_alerts").overwrite(
        rules.drawdown_alerts(anomaly_rules, stored_drawdowns)
    )


def write_outbox(store: Store, alerts: DataFrame) -> DataFrame:
    """Overwrite the outbox with one ordered digest per recipient, so reruns do not queue duplicates."""
    return store.table("alert_outbox").overwrite(rules.build_outbox_rows(alerts))
