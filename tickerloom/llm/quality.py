"""Host-level document quality filtering, using only built-in DataFrame functions.

Each document is checked against five rules. Each host's failure rate is shrunk towards the mean across hosts
using a fitted beta prior, so that a small site is not blocked over a couple of bad pages. The host's
classification then determines how its documents are filtered:

- ``trusted``: drop only documents that are too short or too repetitive (the two base rules);
- ``screened``: drop documents that fail any rule;
- ``blocked``: drop all documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import WHITESPACE_CHARS, filter_by_row_key, look_up, row_key
from tickerloom.runtime import checkpoint

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

BASE_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
}

# Minimum and maximum weight of the prior, as a pseudo-count of documents per host.
PRIOR_WEIGHTS = (2.0, 1000.0)

# Sorting a text's word trigrams makes duplicates adjacent, in O(n log n) for a text of any length.
_SORTED_WINDOWS_SQL = """
    sort_array(arrays_zip(
        slice(words, 1, n_windows), slice(words, 2, n_windows), slice(words, 3, n_windows),
        slice(sequence(0, n_windows), 1, n_windows)))
"""
_REPEATED_WORD_COUNT_SQL = """
    size(array_distinct(flatten(transform(
        filter(slice(sequence(0, n_windows), 2, greatest(n_windows - 1, 0)), i ->
            windows[i].`2` = windows[i - 1].`2` AND windows[i].`1` = windows[i - 1].`1`
            AND windows[i].`0` = windows[i - 1].`0`),
        i -> concat(
            sequence(windows[i].`3`, windows[i].`3` + 2), sequence(windows[i - 1].`3`, windows[i - 1].`3` + 2))))))
"""


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    screen_above: float = 0.1,
    block_above: float = 0.5,
) -> DataFrame:
    """Compute quality signals for each document, classify its host, and flag whether to keep it.

    Returns one row per input row: ``doc_id``, the ``SIGNALS``, ``base_failed``, ``kept``, ``failed_rules``
    (comma-separated), ``host``, ``host_rate``, ``host_verdict`` and ``row_key``. ``host`` is the column or expression
    that identifies a document's domain. See ``classify_hosts`` for the two thresholds.

    Null or blank text has no words and fails the base rules. Documents with a null or empty host are unrelated, so
    they are assigned the host '' and always screened. Duplicate rows are each counted and get the same result.
    Long text is processed in full. IDs, including nulls, are passed through. Extra columns are ignored, and empty
    input returns no rows.
    """
    host = _normalize_host(host)
    failed_rule_cols = [F.when(F.expr(rule), name) for name, rule in RULES.items()]
    signals_df = checkpoint(
        _compute_signals(
            docs.select(
                "text",
                "doc_id",
                host.alias("host"),
                row_key("text", host).alias("row_key"),
            )
        ).withColumns(
            {
                "base_failed": F.expr(" OR ".join(BASE_RULES.values())),
                "failed_rules": F.concat_ws(",", *failed_rule_cols),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    )
    n_failures = F.count_if(F.col("failed_rules") != "")
    host_stats_df = checkpoint(
        signals_df.groupBy("host").agg(
            F.count("*").alias("documents"), n_failures.alias("failures")
        )
    )
    classified_hosts_df = classify_hosts(host_stats_df, screen_above, block_above)
    joined_df = look_up(signals_df, classified_hosts_df, ["host"], spread_by="row_no")
    keep_sql = "CASE host_verdict WHEN 'trusted' THEN NOT base_failed WHEN 'screened' THEN failed_rules = '' ELSE false END"
    return joined_df.selectExpr(
        "doc_id",
        *SIGNALS,
        "base_failed",
        f"{keep_sql} AS kept",
        "failed_rules",
        *classified_hosts_df.columns,
        "row_key",
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", **thresholds: float
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` flags as ``kept``, with all columns unchanged."""
    return filter_by_row_key(
        docs,
        row_key("text", _normalize_host(host)),
        evaluate_document_quality(docs, host, **thresholds).filter("kept"),
    )


def classify_hosts(
    host_stats_df: DataFrame, screen_above: float = 0.1, block_above: float = 0.5
) -> DataFrame:
    """Derive ``host_rate`` (smoothed failure rate) and ``host_verdict`` from ``host``, ``documents`` and ``failures``.

    A host is screened when its rate exceeds ``screen_above``. Blocking also drops a host's good documents, so it is
    stricter: the rate must exceed both ``block_above`` and the prior mean by two posterior standard deviations.
    """
    alpha, beta = fit_beta_prior(host_stats_df.filter("host != ''"))
    posterior_weight = F.col("documents") + alpha + beta
    smoothed_rate = F.round((F.col("failures") + alpha) / posterior_weight, 9)
    lower_bound = smoothed_rate - 2 * F.sqrt(
        smoothed_rate * (1 - smoothed_rate) / (posterior_weight + 1)
    )
    classification = (
        F.when(F.col("host") == "", "screened")
        .when(lower_bound > max(block_above, alpha / (alpha + beta)), "blocked")
        .when(smoothed_rate > screen_above, "screened")
        .otherwise("trusted")
    )
    return host_stats_df.select(
        "host", smoothed_rate.alias("host_rate"), classification.alias("host_verdict")
    )


def fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Fit (alpha, beta) to the host failure rates using the beta-binomial method of moments.

    Rates also vary due to sampling noise, especially for small hosts. Only the excess variance weakens the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_stats_df.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    min_weight, max_weight = PRIOR_WEIGHTS
    if mean is None:
        return min_weight / 2, min_weight / 2
    weight = max_weight
    if (
        0 < mean < 1
        and sampling_noise < 1
        and (overdispersion := variance / (mean * (1 - mean)) - sampling_noise) > 0
    ):
        weight = min(
            max((1 - sampling_noise) / overdispersion - 1, min_weight), max_weight
        )
    return mean * weight, (1 - mean) * weight


def _normalize_host(host: Column | str) -> Column:
    return F.coalesce(F.lower(host), F.lit(""))


def _prevent_inlining(expr: Column) -> Column:
    """Evaluate an expensive expression in its own plan node, so Catalyst cannot inline it into a higher-order function."""
    return F.explode(F.array(expr))


def _compute_signals(rows: DataFrame) -> DataFrame:
    """Replace ``text`` with its quality signal columns, without a shuffle."""
    passthrough_cols = rows.drop("text").columns
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return (
        rows.withColumn(
            "words",
            _prevent_inlining(
                F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0)
            ),
        )
        .withColumns(
            {
                "n_words": F.size("words"),
                "n_windows": F.greatest(F.size("words") - 2, F.lit(0)),
                "word_chars": F.length(F.concat_ws("", "words")),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            }
        )
        .withColumn("windows", _prevent_inlining(F.expr(_SORTED_WINDOWS_SQL)))
        .withColumns(
            {"n_repeat_words": F.expr(_REPEATED_WORD_COUNT_SQL), "lines": lines}
        )
        .withColumns(
            {
                "n_lines": F.size("lines"),
                "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            }
        )
        .select(
            *passthrough_cols,
            *(F.col(name).cast("bigint") for name in [*SIGNALS, "n_lines"]),
        )
    )
