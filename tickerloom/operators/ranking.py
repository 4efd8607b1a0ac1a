"""Row numbers, ranks and running totals within groups of any size.

A window function sends a whole group to one task, so a plain window is used only when every group is small
enough. Otherwise rows are range-partitioned by sort order, and a large group spans many partitions.
Each partition numbers its own rows, offset by the group's row count in the preceding partitions.

Checking group sizes costs an extra scan, so checkpoint expensive inputs first. Group columns must not be null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.runtime import checkpoint

ROWS_PER_TASK = 100_000

# Number of rows sampled per ``rows_per_task`` input rows to estimate block sizes.
_SAMPLES_PER_TASK = 100

# Null-safe functions for merging two partial aggregates.
_MERGE_FUNCTIONS = {
    "min": F.least,
    "max": F.greatest,
    "sum": lambda left, right: F.coalesce(left + right, left, right),
}


def get_max_group_size(df: DataFrame, group_cols: list[str]) -> int:
    """Return the row count of the largest group, or 0 if the input is empty."""
    largest = df.groupBy(*group_cols).count().orderBy(F.desc("count")).first()
    return largest["count"] if largest else 0


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add a zero-based ``position`` within the group, and ``group_size``. The sort order must have no ties."""
    if get_max_group_size(df, group_cols) <= rows_per_task:
        return _number_in_task(df, group_cols, order_cols)
    return _number_across_partitions(
        _range_partition(df, [*group_cols, *order_cols]), group_cols, order_cols
    ).drop("slice")


def rank_descending(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    unique: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a strictly greater value.

    ``unique`` is a column that distinguishes tied rows, so that even a very large tie is spread across partitions.
    """
    if get_max_group_size(df, group_cols) <= rows_per_task:
        return df.withColumn(
            "rank",
            F.rank()
            .over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))
            .cast("bigint"),
        )
    order_cols = [F.desc(value_col), unique]
    numbered_in_group = _number_across_partitions(
        _range_partition(df, [*group_cols, *order_cols]), group_cols, order_cols
    )
    numbered_in_tie = _number_across_partitions(
        numbered_in_group.withColumnRenamed("position", "place"),
        [*group_cols, value_col],
        [unique],
    )
    return numbered_in_tie.select(*df.columns, F.expr("place - position + 1 AS rank"))


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    agg_funcs: dict[str, str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Replace each column in ``agg_funcs`` with its cumulative 'min', 'max' or 'sum' per group, ignoring nulls."""
    aggregates = {
        name: F.call_function(func_name, F.col(name))
        for name, func_name in agg_funcs.items()
    }

    def build_running_aggs(
        partition_by: list[str],
        order_by: list[Column | str],
        frame_end: int = Window.currentRow,
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return {name: agg.over(window) for name, agg in aggregates.items()}

    if get_max_group_size(df, group_cols) <= rows_per_task:
        return df.withColumns(build_running_aggs(group_cols, order_cols))
    partitioned = _range_partition(df, [*group_cols, *order_cols])
    partition_keys = [*group_cols, "slice"]
    partial_aggs = partitioned.groupBy(*partition_keys).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    is_continuation = F.col("slice") > F.min("slice").over(
        Window.partitionBy(*group_cols)
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carryover = partial_aggs.withColumns(
        build_running_aggs(group_cols, ["slice"], frame_end=-1)
        | {"goes_on": is_continuation}
    ).filter("goes_on")
    prior_aggs = F.broadcast(
        carryover.select(*partition_keys, F.struct(*agg_funcs).alias("before"))
    )
    merged_aggs = {
        name: _MERGE_FUNCTIONS[func_name](F.col(name), F.col("before")[name])
        for name, func_name in agg_funcs.items()
    }
    return (
        partitioned.withColumns(build_running_aggs(partition_keys, order_cols))
        .join(prior_aggs, partition_keys, "left")
        .withColumns(merged_aggs)
        .select(*df.columns)
    )


def split_skewed_blocks(
    df: DataFrame,
    key_col: str,
    block_col: str,
    order_cols: list[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Split each (key, block) group whose row count exceeds both ``rows_per_task`` and the average partition size.

    ``block_col`` is a number that increases with ``order_cols``, such as an epoch hour. This ordering is preserved,
    and null blocks stay null. Rows that tie on ``order_cols`` are duplicates, and skewed blocks keep only one of them.
    Only skewed blocks are sorted and checkpointed. They are detected by sampling, which only affects work distribution.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_hash = F.xxhash64(key_col, block_col)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    sampled = (
        df.dropna(subset=block_col)
        .select(block_hash.alias("name"))
        .sample(fraction, seed=0)
    )
    block_sizes = (
        sampled.groupBy("name")
        .count()
        .filter(F.col("count") > fraction * rows_per_task)
    )
    largest_blocks = block_sizes.orderBy(F.desc("count")).take(num_partitions)
    samples_per_partition = sampled.count() / num_partitions if largest_blocks else 0
    if not (
        skewed_hashes := [
            hash_value
            for hash_value, size in largest_blocks
            if size > samples_per_partition
        ]
    ):
        return df
    unskewed = df.filter(~block_hash.isin(skewed_hashes)).withColumn(
        block_col, F.col(block_col) * num_partitions
    )
    partitioned = _range_partition(
        df.filter(block_hash.isin(skewed_hashes)).dropDuplicates(
            [key_col, *order_cols]
        ),
        [key_col, *order_cols],
    )
    return unskewed.union(
        partitioned.withColumn(
            block_col, F.col(block_col) * num_partitions + F.col("slice")
        ).drop("slice")
    )


def _number_in_task(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    position = (F.row_number().over(group_window.orderBy(*order_cols)) - 1).cast(
        "bigint"
    )
    return df.withColumns(
        {"position": position, "group_size": F.count("*").over(group_window)}
    )


def _range_partition(df: DataFrame, order_cols: list[Column | str]) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep them consistent for all downstream steps.
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn("slice", F.spark_partition_id())
    )


def _number_across_partitions(
    partitioned: DataFrame, group_cols: list[str], order_cols: list[Column | str]
) -> DataFrame:
    partition_keys = [*group_cols, "slice"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*partition_keys)
        .count()
        .withColumns(
            {
                "rows_before": F.sum("count").over(group_window.orderBy("slice"))
                - F.col("count"),
                "rows_in_all": F.sum("count").over(group_window),
            }
        )
    )
    # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per partition.
    spanning_offsets = F.broadcast(offsets.filter("rows_in_all > count").drop("count"))
    numbered = _number_in_task(partitioned, partition_keys, order_cols)
    adjusted = numbered.join(spanning_offsets, partition_keys, "left").withColumns(
        {
            "position": F.expr("position + coalesce(rows_before, 0)"),
            "group_size": F.coalesce("rows_in_all", "group_size"),
        }
    )
    return adjusted.select(*numbered.columns)
