"""Joins for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Caps the hot key broadcast. Any key beyond the cap has under 1/10,000 of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

# Caps the Bloom filter broadcast, in 64-bit words. With 25 million keys it still rejects 98% of non-matching keys.
FILTER_SIZE = 1 << 22

# Key sets up to the count limit are pushed down to the scan. Larger sets are broadcast, up to the byte limit.
MAX_PUSHED_KEYS = 256
MAX_BROADCAST_BYTES = 64 << 20


def hot_keys(rows: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Return the keys with more than ``rows_per_task`` rows, and the number of ``salts`` each needs."""
    counts = rows.groupBy(key).count().filter(f"count > {rows_per_task}")
    top_keys = counts.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)
    return F.broadcast(
        top_keys.selectExpr(key, f"ceil(count / {rows_per_task}) AS salts")
    )


def add_salt(
    rows: DataFrame, salt_counts: DataFrame, spread_by: Column | str
) -> DataFrame:
    """Add a ``salt`` column, which is 0 for non-skewed keys. It is hash-based, so task retries are deterministic."""
    salt = F.pmod(F.xxhash64(spread_by), F.expr("coalesce(salts, 1)"))
    return (
        rows.join(salt_counts, salt_counts.columns[0], "left")
        .withColumn("salt", salt)
        .drop("salts")
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    rows_per_task: int = 20_000,
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``skewed_df``.

    A hot key's rows are distributed across tasks by ``spread_by``, and only the ``lookup_df`` rows of hot keys
    are replicated. ``skewed_df`` is read twice, so it should be materialized or cheap to recompute.
    """
    salt_counts = hot_keys(skewed_df, key, rows_per_task)
    all_salts = F.explode(F.expr("sequence(0, coalesce(salts, 1) - 1)"))
    replicated = (
        lookup_df.join(salt_counts, key, "left")
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    # A shuffle join repartitions anyway. This also distributes the replicas if Spark broadcasts ``skewed_df``.
    replicated = replicated.repartition(key, "salt")
    return (
        add_salt(skewed_df, salt_counts, spread_by)
        .join(replicated, [key, "salt"], how)
        .drop("salt")
    )


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to the given keys without shuffling them. Some false positives may remain.

    The key set grows with the market and cannot be broadcast, but its Bloom filter can. Each key sets four bits
    in a single word of the filter.
    """
    hash_sql = f"xxhash64({', '.join(keys.columns)})"
    word_index = F.expr(f"pmod({hash_sql}, {FILTER_SIZE})")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("word")).agg(
            F.expr(f"bit_or({mask_sql}) AS bits")
        )
    )
    return rows.join(
        bloom_filter,
        (word_index == F.col("word")) & F.expr(f"({mask_sql}) & ~bits = 0"),
        "left_semi",
    )


def reduce_selected_keys(
    df: DataFrame, keys: DataFrame, reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``reduce_func`` to the rows of the given distinct keys. It must process each key independently.

    A shuffle join would send all of a hot key's rows to one task, so rows are prefiltered map-side and the exact
    join runs after the reduction.
    """
    return reduce_func(bloom_prefilter(df, keys)).join(keys, keys.columns, "left_semi")


def filter_by_keys(df: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the rows whose key is in the single column of ``keys``, or exclude them if ``keep=False``.

    ``df`` is not shuffled unless the key set is too large to broadcast, in which case hot keys are salted. Keys in
    ``df`` must not be null. ``keys`` is read up to three times, so it should be materialized or cheap to recompute.
    """
    (key,), distinct_keys = keys.columns, keys.dropna().distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_PUSHED_KEYS + 1)]
    if len(key_values) <= MAX_PUSHED_KEYS:
        return df.filter(
            F.col(key).isin(key_values) if keep else ~F.col(key).isin(key_values)
        )
    how = "left_semi" if keep else "left_anti"
    if (
        distinct_keys.agg(
            F.sum(F.octet_length(F.col(key).cast("string")) + 32)
        ).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return df.join(F.broadcast(distinct_keys), key, how).select(*df.columns)
    serialized_row = F.struct(*df.columns).cast("string")
    return salted_join(
        bloom_prefilter(df, distinct_keys) if keep else df,
        distinct_keys,
        key,
        serialized_row,
        how,
    ).select(*df.columns)
