"""Measure filter overlap: what each filter removes under every possible ordering, in a single pass over the corpus.

Five filters have 32 subsets. Each document is encoded as a 32-bit mask, with a bit set for each subset whose filters
it all passes. Counting each bit position across all masks gives the number of surviving rows per subset, and the rows
kept or removed at any step of any ordering follow from these counts and their differences.

The positional popcount uses carry-save adders, as in Klarqvist, Muła and Lemire, "Efficient Computation of
Positional Population Counts Using SIMD Instructions" (2021). A task emits 32 sums per part and label, so a skewed part
that holds most of the corpus costs no more than any other.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import offsets_of, concat_ranges, run_length_encode
from tickerloom.llm.frames import sanitize_text, split_words
from tickerloom.runtime import checkpoint

MAX_FILTERS = 5
NUM_SUBSETS = 1 << MAX_FILTERS

# The adders reduce a block of this many words to six bit planes, one per binary digit of the counts.
_BLOCK_WORDS = 63


def flag_documents(
    docs: DataFrame,
    part: Column | str = "lang",
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_capital_percent: int = 10,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``part`` and a failure flag for each of five common filters.

    ``short`` checks the word count, ``repetitive`` the distinct word ratio, ``shouting`` the ratio of A-Z to all code
    points, ``symbols`` for any of ``#$%&*|``, and ``copy`` for a smaller id with the same text (by SHA-256).

    Null text is treated as empty, and long texts are evaluated in full. Null ids are excluded from id comparisons, and
    rows that share an id are not duplicates of each other. Extra columns are ignored; empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        _to_column(part).alias("part"),
        sanitize_text().alias("text"),
    )
    flagged = checkpoint(
        texts.withColumn("words", split_words("text")).selectExpr(
            "doc_id",
            "part",
            f"size(words) < {min_words} AS short",
            f"100L * size(array_distinct(words)) < {min_distinct_percent}L * size(words) AS repetitive",
            f"100L * regexp_count(text, '[A-Z]') > {max_capital_percent}L * length(text) AS shouting",
            "text RLIKE '[#$%&*|]' AS symbols",
            "unhex(sha2(text, 256)) AS digest",
        )
    )
    # Avoid skew: duplicates combine map-side before the first shuffle; the id in the join key spreads them in the next.
    min_ids = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_first")
    )
    joined = flagged.join(min_ids, ["digest", "doc_id"], "left")
    return joined.withColumn(
        "copy", F.expr("doc_id IS NOT NULL AND is_first IS NULL")
    ).drop("digest", "is_first")


def with_labels(rows: DataFrame, labels: DataFrame, **conditions: Column) -> DataFrame:
    """Add a column per condition: whether any ``labels`` row with the same ``doc_id`` meets it, null if unlabelled."""
    label_flags = labels.groupBy("doc_id").agg(
        *(F.bool_or(cond).alias(name) for name, cond in conditions.items())
    )
    base_df = rows.drop(*conditions)
    labelled = base_df.filter("doc_id IS NOT NULL").join(label_flags, "doc_id", "left")
    return labelled.unionByName(
        base_df.filter("doc_id IS NULL"), allowMissingColumns=True
    )


def audit_filters(
    rows: DataFrame,
    filters: Mapping[str, Column | str],
    part: Column | str = "part",
    labels: Sequence[str] = (),
    separator: str = " > ",
) -> DataFrame:
    """Return counts per ``part``, ``filter_order`` and ``step``, zeros included, for up to five failure conditions.

    The counts are ``kept`` (rows left after the step), ``removed`` (rows dropped by it), ``redundant`` (rows that fail
    its ``filter`` but were dropped earlier), ``unique_fails`` (rows that fail only that filter), ``<label>_lost``
    (removed rows whose boolean ``label`` column is true) and ``shapley`` (the filter's ``removed`` summed over orders).

    A null condition passes, a null label is false, and a null part becomes the empty string. All rows are counted,
    including duplicates. Extra columns are ignored, and empty input has no parts and so returns no rows.
    """
    survivors = count_subset_survivors(rows, list(filters.values()), part, labels)
    bits = {name: 1 << i for i, name in enumerate(filters)}
    full_mask = (1 << len(filters)) - 1
    steps = [
        {
            "filter_order": separator.join(order),
            "step": step,
            "filter": name,
            "own": bits[name],
            "applied": applied,
        }
        for order in permutations(filters)
        for step, (name, applied) in enumerate(
            zip(order, accumulate(map(bits.get, order))), 1
        )
    ]
    schema = "ARRAY<STRUCT<filter_order: STRING, step: INT, filter: STRING, own: INT, applied: INT>>"

    def count_removed(counts_col: str) -> Column:
        return F.get(counts_col, F.expr("applied - own")) - F.get(counts_col, "applied")

    step_counts = survivors.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), schema))
    ).select(
        "part",
        "filter_order",
        "step",
        F.expr("survivors[applied] AS kept"),
        count_removed("survivors").alias("removed"),
        (F.expr("survivors[0] - survivors[own]") - count_removed("survivors")).alias(
            "redundant"
        ),
        F.expr(
            f"survivors[{full_mask} - own] - survivors[{full_mask}] AS unique_fails"
        ),
        *(
            count_removed(f"{label}_survivors").alias(f"{label}_lost")
            for label in labels
        ),
        "filter",
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "filter"))
    return step_counts.select(
        *step_counts.columns[:-1], shapley.alias("shapley"), "filter"
    )


def count_subset_survivors(
    rows: DataFrame,
    failures: Sequence[Column | str],
    part: Column | str = "part",
    labels: Sequence[str] = (),
) -> DataFrame:
    """Return the count arrays ``survivors`` and ``<label>_survivors`` for each ``part``.

    Element s counts the rows that pass every filter whose bit is set in s, where the first filter is the lowest bit.
    """
    label_bits = sum(
        (F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(labels)),
        F.lit(0),
    )
    bitmasks = rows.select(
        F.coalesce(_to_column(part).cast("string"), F.lit(""))
        .cast("binary")
        .alias("part"),
        label_bits.cast("int").alias("labels"),
        survival_bitmask(failures).alias("word"),
    )
    counts = bitmasks.mapInArrow(
        _count_batches, "part BINARY, labels INT, counts ARRAY<BIGINT>"
    )

    def sum_counts(name: str, mask: int) -> Column:
        sums = (
            f"sum(IF(labels & {mask} = {mask}, counts[{subset}], 0))"
            for subset in range(1 << len(failures))
        )
        return F.expr(f"array({', '.join(sums)})").alias(name)

    label_totals = [
        sum_counts(f"{name}_survivors", 1 << bit) for bit, name in enumerate(labels)
    ]
    return counts.groupBy(F.col("part").cast("string").alias("part")).agg(
        sum_counts("survivors", 0), *label_totals
    )


def survival_bitmask(failures: Sequence[Column | str]) -> Column:
    """Build a bitmask with bit s set if the row passes every filter in subset s. Each failure clears half the bits."""
    if not 0 < len(failures) <= MAX_FILTERS:
        raise ValueError(
            f"A survival word holds the subsets of 1 to {MAX_FILTERS} filters, not of {len(failures)}."
        )
    masks = [
        sum(1 << subset for subset in range(NUM_SUBSETS) if not subset >> bit & 1)
        for bit in range(len(failures))
    ]
    mask_cols = [
        F.when(_to_column(condition), mask).otherwise(-1)
        for condition, mask in zip(failures, masks)
    ]
    return reduce(lambda acc, mask: acc.bitwiseAND(mask), mask_cols)


def positional_popcount(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set bits at each position for each group of 32-bit words. Groups must be non-empty."""
    sizes = np.diff(offsets)
    block_offsets = offsets_of(-(-sizes // _BLOCK_WORDS))
    padded = np.zeros(block_offsets[-1] * _BLOCK_WORDS, "<u4")
    padded[concat_ranges(block_offsets[:-1] * _BLOCK_WORDS, sizes)] = words

    counts = np.zeros((block_offsets[-1], NUM_SUBSETS), np.int64)
    addends = padded.reshape(-1, _BLOCK_WORDS).T
    for digit in range(_BLOCK_WORDS.bit_length()):
        bit_plane, addends = _carry_save_add(addends)
        counts += (
            np.unpackbits(bit_plane.view(np.uint8), bitorder="little").reshape(
                -1, NUM_SUBSETS
            )
            << digit
        )
    return np.add.reduceat(counts, block_offsets[:-1])


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add an odd number of rows bitwise, three at a time, and return the sum row and the carry rows."""
    carries = [addends[:0]]
    while n_triples := len(addends) // 3:
        a, b, c, remainder = np.split(
            addends, [n_triples, 2 * n_triples, 3 * n_triples]
        )
        carries.append(a & b | (a ^ b) & c)
        addends = np.concatenate([a ^ b ^ c, remainder])
    return np.ascontiguousarray(addends[0]), np.concatenate(carries)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        part_ids = batch["part"].dictionary_encode().indices.to_numpy()
        group_keys = part_ids.astype(np.int64) << 32 | batch["labels"].to_numpy()
        order = np.argsort(group_keys)
        offsets = run_length_encode(group_keys[order])[1]
        counts = positional_popcount(
            batch["word"].to_numpy().view(np.uint32)[order], offsets
        )
        count_lists = pa.FixedSizeListArray.from_arrays(
            counts.ravel(), NUM_SUBSETS
        ).cast(pa.list_(pa.int64()))
        yield batch.select(["part", "labels"]).take(order[offsets[:-1]]).append_column(
            "counts", count_lists
        )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
