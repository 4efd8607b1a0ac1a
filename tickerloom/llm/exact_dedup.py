"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition maps to a *lane*, which holds its text digests as sorted runs, one per digest range.
Each round combines the lanes whose ids differ only in their lowest bits, as in a binomial tree. Their runs
are split on the next bits of the digest, shuffled, and merged per range. The lane count therefore shrinks
as fast as the range count grows, so runs are no longer at the root than at the leaves. Each merge keeps one
entry per distinct text, so large duplicate groups do not cause skew.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import WHITESPACE_CHARS, filter_by_row_key, look_up, row_key
from tickerloom.runtime import checkpoint

# Partitions beyond this limit share lanes, which caps the tree at three rounds of 16-way merges.
MAX_LANES = 4096

# Number of leading digest bits, read as an integer, used to assign an entry to a range.
_PREFIX_BITS = 60

# Entries sort by text key, then by claim (the ranking key), so each text's first entry identifies the row to keep.
_GROUP_STARTS_SQL = """
    filter(sequence(0, size(run)), i -> i IN (0, size(run))
        OR get(run, i).digest != get(run, i - 1).digest OR get(run, i).witness != get(run, i - 1).witness)
"""
_DEDUPLICATE_RUN_SQL = """
    transform(slice(firsts, 1, size(firsts) - 1), (first, i) -> struct(
        run[first].prefix AS prefix, run[first].digest AS digest, run[first].witness AS witness,
        run[first].claim AS claim,
        aggregate(sequence(first, firsts[i + 1] - 1), 0L, (total, j) -> total + run[j].copies) AS copies))
"""


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    round_bits: int = 4,
    run_length: int = 256,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``row_key``.
    Each group keeps the row with the most code points, breaking ties by smallest id. To guard against digest
    collisions, every merge also compares ``witness``, which holds the text's length and an independent hash.

    Each round merges up to ``2 ** round_bits`` runs into one of about ``run_length`` entries. Neither
    parameter affects the result.

    Null text is treated as empty, and long texts are compared in full. Null ids sort last when breaking ties.
    Duplicate rows are all counted, and exactly one row per group is ``kept``. Extra columns are ignored, and empty
    input returns no rows.
    """
    entries = checkpoint(_build_digest_entries(docs, digest))
    max_lane, max_lane_size = (
        entries.groupBy("lane").count().agg(F.max("lane"), F.max("count")).first()
    )
    lane_bits = (max_lane or 1).bit_length()
    range_bits = ((max_lane_size or 0) // run_length).bit_length()

    runs = _build_leaf_runs(entries, range_bits)
    while lane_bits:
        merge_bits = min(round_bits, lane_bits)
        lane_bits = lane_bits - merge_bits
        range_bits = range_bits + merge_bits
        runs = _merge_runs(_exchange_runs(runs, merge_bits, range_bits))

    groups = runs.select(F.inline("run")).select(
        "digest", "witness", F.col("claim").alias("best"), "copies"
    )
    return look_up(
        entries, groups, ["digest", "witness"], spread_by="claim.row_no"
    ).selectExpr(
        "claim.doc_id",
        "best.doc_id AS keep_id",
        "copies AS group_size",
        "claim.row_no = best.row_no AS kept",
        "digest",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps from each group, with all columns unchanged."""
    return filter_by_row_key(
        docs, row_key("text"), find_exact_duplicates(docs).filter("kept"), once=True
    )


def _build_digest_entries(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Build one narrow row per document. Among duplicates, the row with the smallest ``claim`` is the one to keep."""
    text = F.coalesce("text", F.lit(""))
    rank_key = F.struct(
        (-F.length(text)).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.monotonically_increasing_id().alias("row_no"),
    )
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE_CHARS, text
    )
    return docs.select(
        normalized.alias("bare"),
        rank_key.alias("claim"),
        row_key("text").alias("row_key"),
    ).select(
        (F.spark_partition_id() % MAX_LANES).alias("lane"),
        digest(F.col("bare")).alias("digest"),
        F.struct(
            F.octet_length("bare").alias("size"), F.xxhash64("bare").alias("hash")
        ).alias("witness"),
        "claim",
        "row_key",
    )


def _build_leaf_runs(entries: DataFrame, range_bits: int) -> DataFrame:
    grouped = entries.groupBy("lane", "digest", "witness")
    deduped = grouped.agg(F.min("claim").alias("claim"), F.count("*").alias("copies"))
    keyed = deduped.withColumn(
        "prefix",
        F.expr(f"bigint(conv(rpad(hex(digest), {_PREFIX_BITS // 4}, '0'), 16, 10))"),
    )
    run = F.sort_array(
        F.collect_list(F.struct("prefix", "digest", "witness", "claim", "copies"))
    )
    range_id = F.shiftright("prefix", _PREFIX_BITS - range_bits)
    return keyed.groupBy("lane", range_id.alias("range")).agg(run.alias("run"))


def _exchange_runs(runs: DataFrame, merge_bits: int, range_bits: int) -> DataFrame:
    """Split each run into the next level's subranges and assign the parts to the parent lane."""
    shift = _PREFIX_BITS - range_bits
    subranges_sql = f"explode(array_distinct(transform(run, entry -> shiftright(entry.prefix, {shift})))) AS range"
    return runs.selectExpr(
        f"shiftright(lane, {merge_bits}) AS lane", "run", subranges_sql
    ).withColumn(
        "run",
        F.expr(f"filter(run, entry -> shiftright(entry.prefix, {shift}) = range)"),
    )


def _merge_runs(parts: DataFrame) -> DataFrame:
    """Merge and deduplicate the runs of each lane and range. Spark's array sort merges the presorted runs it finds."""
    merged = parts.groupBy("lane", "range").agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
    )
    with_group_starts = merged.withColumn("firsts", F.expr(_GROUP_STARTS_SQL))
    return with_group_starts.select(
        "lane", "range", F.expr(_DEDUPLICATE_RUN_SQL).alias("run")
    )
