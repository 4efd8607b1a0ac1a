"""Detect rule threshold breaches, by backtesting on daily drawdowns or scanning raw quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.operators import drawdown
from tickerloom.operators.daily import QUOTE_VALUE_COLUMNS
from tickerloom.operators.ranking import ROWS_PER_TASK, running_totals
from tickerloom.operators.skew import salted_join, bloom_prefilter

_SERIES_KEYS = ["asset", "series_label"]


def backtest_drawdown_rules(rules: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per episode in which a drawdown rule would have fired.

    Levels have three decimals, so a coin's rules reduce to at most 1,002 distinct thresholds (``bar``).
    Each threshold is joined to an array of its coin's levels to find the indices where they cross it.
    These indices alternate between the start of an episode and its exclusive end.
    """
    drawdown_series = (
        drawdown.compute_running_drawdowns(prices)
        .groupBy("asset")
        .agg(F.sort_array(F.collect_list(F.struct("date", "level"))).alias("path"))
        .selectExpr("asset", "path.date AS dates", "path.level AS levels")
    )
    drawdown_rules = rules.filter(
        "feed = 'drawdown' AND series_label = 'percent_drawdown' AND NOT is_standard_threshold"
    )
    quantized_rules = (
        drawdown_rules.filter("threshold < 1")
        .withColumn("nearest", F.expr("rint(greatest(threshold * 1000, -1))"))
        .withColumn(
            "bar",
            F.expr(
                "greatest(IF(nearest / 1000 > threshold, nearest - 1, nearest), -1) / 1000"
            ),
        )
        .select("rule_id", F.struct("asset", "bar").alias("trial"))
    )
    crossings_sql = """filter(
        sequence(0, size(levels)),
        i -> ((get(levels, i) > trial.bar) IS TRUE) != ((get(levels, i - 1) > trial.bar) IS TRUE)
    )"""
    episodes_sql = """zip_with(
        filter(crossings, (_, k) -> k % 2 = 0),
        filter(crossings, (_, k) -> k % 2 = 1),
        (start, stop) -> struct(
            dates[start] AS fired_on,
            get(dates, stop) AS cleared_on,
            CAST(stop - start AS BIGINT) AS days_firing,
            array_max(slice(levels, start + 1, stop - start)) AS peak_level
        )
    )"""
    episodes = (
        drawdown_series.join(
            quantized_rules.selectExpr("trial", "trial.asset").distinct(), "asset"
        )
        .withColumn("crossings", F.expr(crossings_sql))
        .select("trial", F.expr(episodes_sql).alias("spells"))
    )
    # inline_outer stops Spark from inferring a filter that would compute the episodes twice.
    rule_episodes = salted_join(
        quantized_rules, episodes, "trial", spread_by="rule_id"
    ).select("rule_id", F.inline_outer("spells"))
    return rule_episodes.filter("fired_on IS NOT NULL")


def filter_live_rules(rules: DataFrame) -> DataFrame:
    """Return the rules that compare every quote of a coin against a fixed threshold."""
    quote_rules = rules.filter(
        f"feed = 'history' AND series_label IN {QUOTE_VALUE_COLUMNS} AND row_index IS NULL"
    )
    fixed_rules = quote_rules.filter(
        "NOT is_standard_threshold AND threshold IS NOT NULL AND asset IS NOT NULL"
    )
    return fixed_rules.select("rule_id", *_SERIES_KEYS, "threshold")


def watched_highs(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``new_highs`` for the series monitored by live rules, plus any Bloom filter false positives.

    A new high for a date is also one for its minute. Prefiltering by minute spreads a skewed date across tasks.
    """
    levels = quotes.unpivot(
        ["asset", "date", "unix_ms", "row_id"],
        list(QUOTE_VALUE_COLUMNS),
        "series_label",
        "level",
    )
    candidates = bloom_prefilter(
        levels.filter("level IS NOT NULL"), rules.select(*_SERIES_KEYS)
    )
    return new_highs(new_highs(candidates, F.expr("floor(unix_ms / 60000)")))


def new_highs(levels: DataFrame, period: Column | str = "date") -> DataFrame:
    """Keep rows that set a new running maximum per series and period. Only these can be a first breach or a peak."""
    window = Window.partitionBy(*_SERIES_KEYS, period).orderBy("unix_ms", "row_id")
    previous_max = F.max("level").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        levels.withColumn("before", previous_max)
        .filter("before IS NULL OR level > before")
        .drop("before")
    )


def find_first_breaches(
    rules: DataFrame, highs: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the ``first`` breaching quote, ``peak_level`` and ``breach_dates`` count for each breached live rule.

    Each series' thresholds, highs and daily peaks are unioned and sorted by descending level. Every row that breaches a
    rule then precedes it, so three running aggregates evaluate all rules. The cost scales with rules plus highs, and a
    series with many of either is split across tasks. ``highs`` may contain duplicates and levels that are not new highs.
    """
    thresholds = rules.selectExpr(*_SERIES_KEYS, "threshold AS level", "rule_id")
    quotes = highs.selectExpr(
        *_SERIES_KEYS, "level", "struct(unix_ms, row_id, level) AS first"
    )
    daily_max = highs.groupBy(*_SERIES_KEYS, "date").agg(F.max("level").alias("level"))
    peaks = daily_max.selectExpr(
        *_SERIES_KEYS, "level", "level AS peak_level", "1L AS breach_dates"
    )
    combined = thresholds.unionByName(quotes, allowMissingColumns=True).unionByName(
        peaks, allowMissingColumns=True
    )
    # Sort thresholds first on ties, since a level equal to the threshold is not a breach.
    sort_order = [F.desc("level"), F.asc_nulls_last("rule_id")]
    aggregations = {"first": "min", "peak_level": "max", "breach_dates": "sum"}
    cumulative = running_totals(
        combined, _SERIES_KEYS, sort_order, aggregations, rows_per_task
    )
    return cumulative.filter("rule_id IS NOT NULL AND first IS NOT NULL").select(
        "rule_id", *aggregations
    )
