"""Anomaly rule evaluation and alert generation.

A popular coin has both many rules and many quotes, so rules are never joined directly to raw quotes.
Quotes are first reduced to the values the rules need, and each rule is joined to its value by a lookup key.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.statistics import sample_stddev
from tickerloom.operators import drawdown
from tickerloom.operators.daily import QUOTE_VALUE_COLUMNS
from tickerloom.operators.quote_lookup import (
    get_latest_quotes,
    number_quotes,
    get_quotes_at,
)
from tickerloom.operators.ranking import number_rows
from tickerloom.operators.skew import salted_join, bloom_prefilter
from tickerloom.runtime import checkpoint

_RULES_PER_TASK = 100_000


def _build_lookup_key() -> Column:
    """Build the join key that identifies a rule's level. Unused fields are null, so equivalent lookups match."""
    return F.expr("""struct(
            feed, series_label, is_standard_threshold,
            IF(feed != 'history' AND is_standard_threshold, NULL, asset) AS asset,
            IF(feed = 'history' AND NOT is_standard_threshold, coalesce(row_index, -1), NULL) AS row_index
        ) AS question""")


def _get_series_columns(values: DataFrame) -> list[str]:
    return [name for name, dtype in values.dtypes if dtype == "double"]


def _unpivot_levels(values: DataFrame, feed: str, is_standard: bool) -> DataFrame:
    """Unpivot a feed's series columns into rows of lookup key and ``current_level``."""
    null_defaults = {
        "asset": F.expr("CAST(NULL AS STRING)"),
        "row_index": F.expr("CAST(NULL AS INT)"),
    }
    with_defaults = values.withColumns(
        {
            name: default
            for name, default in null_defaults.items()
            if name not in values.columns
        }
    )
    levels = with_defaults.unpivot(
        list(null_defaults),
        _get_series_columns(values),
        "series_label",
        "current_level",
    )
    feed_levels = levels.withColumns(
        {"feed": F.lit(feed), "is_standard_threshold": F.lit(is_standard)}
    )
    return feed_levels.select(
        _build_lookup_key(), "current_level", F.lit(True).alias("answered")
    )


def _build_stddev_columns(values: DataFrame) -> list[Column]:
    return [sample_stddev(name).alias(name) for name in _get_series_columns(values)]


def _with_current_levels(
    rules: DataFrame, pages: Mapping[str, DataFrame], quotes: DataFrame, gauges: bool
) -> DataFrame:
    """Add each rule's ``current_level``. Levels for standard rules are computed only if ``gauges`` is true.

    Raw quotes are shuffled once, and only for coins whose rules need more than the latest quote.
    """
    history_rules = rules.filter("feed = 'history'")
    uses_latest = F.expr("NOT is_standard_threshold AND coalesce(row_index, -1) = -1")
    numbered = checkpoint(
        number_quotes(
            bloom_prefilter(quotes, history_rules.filter(~uses_latest).select("asset"))
        )
    )
    positions = (
        history_rules.filter("NOT is_standard_threshold AND row_index != -1")
        .select("asset", "row_index")
        .distinct()
    )
    level_dfs = [
        _unpivot_levels(
            get_latest_quotes(
                bloom_prefilter(
                    quotes, history_rules.filter(uses_latest).select("asset")
                )
            ),
            "history",
            False,
        ),
        _unpivot_levels(get_quotes_at(numbered, positions), "history", False),
        *(_unpivot_levels(page, feed, False) for feed, page in pages.items()),
    ]
    if gauges:
        level_dfs.append(
            _unpivot_levels(
                numbered.groupBy("asset").agg(*_build_stddev_columns(numbered)),
                "history",
                True,
            )
        )
        level_dfs += [
            _unpivot_levels(page.agg(*_build_stddev_columns(page)), feed, True)
            for feed, page in pages.items()
        ]
    levels = reduce(lambda acc, df: acc.unionByName(df), level_dfs)
    return salted_join(
        rules.select("*", _build_lookup_key()),
        levels,
        "question",
        "rule_id",
        "left",
        _RULES_PER_TASK,
    )


def evaluate_rules(
    rules: DataFrame,
    drawdowns: DataFrame,
    quotes: DataFrame,
    extra_pages: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return every rule with its ``current_level``, its ``triggered`` flag and any ``problem``.

    Valid feeds are 'history', 'drawdown' and the keys of ``extra_pages``. A page has one row per asset, and
    each of its double columns is a series. A standard rule reports its series' standard deviation as the level
    and twice that as the threshold, so it is informational and never triggers.
    """
    pages = {
        "drawdown": drawdowns.select("asset", *drawdown.METRICS),
        **(extra_pages or {}),
    }
    series_by_feed = {"history": list(QUOTE_VALUE_COLUMNS)} | {
        feed: _get_series_columns(page) for feed, page in pages.items()
    }
    is_known_series = F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.col("series_label").isin(labels))
            for feed, labels in series_by_feed.items()
        )
    )
    problem = (
        F.when(F.isnull(is_known_series), "unknown_feed")
        .when(~is_known_series, "unknown_series")
        .when(F.isnull("answered"), "no_such_asset_or_position")
    )
    evaluated = with_trigger_status(
        _with_current_levels(rules, pages, quotes, gauges=True)
    )
    return evaluated.withColumn("problem", problem).drop("question", "answered")


def with_trigger_status(rule_levels: DataFrame) -> DataFrame:
    """Add the effective ``threshold`` and the ``triggered`` flag to rules that have a ``current_level``."""
    with_thresholds = rule_levels.withColumn(
        "threshold", F.expr("IF(is_standard_threshold, 2 * current_level, threshold)")
    )
    return with_thresholds.withColumn(
        "triggered", F.expr("(current_level > threshold) IS TRUE")
    )


def get_triggered_rules(
    rules: DataFrame, drawdowns: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return only the triggered rules. Standard deviations are skipped, since standard rules cannot trigger."""
    fixed_rules = rules.filter("NOT is_standard_threshold AND threshold IS NOT NULL")
    levels = _with_current_levels(
        fixed_rules,
        {"drawdown": drawdowns.select("asset", *drawdown.METRICS)},
        quotes,
        gauges=False,
    )
    return levels.filter("current_level > threshold").drop("question", "answered")


def drawdown_alerts(rules: DataFrame, drawdowns: DataFrame) -> DataFrame:
    """Return the triggered rules of the drawdown feed, with the as-of date of each level."""
    series_key = F.struct("asset", "series_label").alias("series")
    drawdown_rules = rules.filter(
        "feed = 'drawdown' AND NOT is_standard_threshold"
    ).select("*", series_key)
    levels = drawdown.unpivot_metrics(drawdowns).select(
        series_key, "as_of", F.col("level").alias("current_level")
    )
    rule_levels = salted_join(
        drawdown_rules, levels, "series", "rule_id", rows_per_task=_RULES_PER_TASK
    )
    return rule_levels.filter("current_level > threshold").select(
        "rule_id", "metric", "asset", "as_of", "threshold", "current_level"
    )


def build_outbox_rows(alerts: DataFrame) -> DataFrame:
    """Build one numbered line per recipient and alert. Addresses are trimmed, lowercased and deduplicated."""
    addresses = F.expr(
        "array_distinct(transform(recipients, address -> lower(trim(address))))"
    )
    lines = alerts.select(
        F.explode(addresses).alias("recipient"),
        "rule_id",
        "metric",
        "threshold",
        "current_level",
    )
    return number_rows(
        checkpoint(lines.filter("recipient != ''")), ["recipient"], ["rule_id"]
    ).selectExpr(
        "recipient",
        "rule_id",
        "CAST(position + 1 AS INT) AS line_no",
        "CAST(group_size AS INT) AS line_count",
        "metric",
        "threshold",
        "current_level",
    )
