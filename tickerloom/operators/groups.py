"""Grouped map operations optimized for a large number of small groups."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each group, like ``groupBy(*keys).applyInArrow``, for integer keys and bounded group sizes.

    Multiple groups share each Arrow batch. ``applyInArrow`` opens a stream per group, which costs more than
    processing a list of ten assets. Spark also sizes partitions by input volume, so pass ``num_partitions``
    when the input is small but expensive to process.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for group in _iter_complete_groups(batches, keys):
            for result in func(group):
                buffer.append(result)
                buffer_size += result.num_rows + 1
                if buffer_size >= _ROWS_PER_BATCH:
                    yield from pa.concat_tables(buffer).combine_chunks().to_batches()
                    buffer, buffer_size = [], 0
        if buffer:
            yield from pa.concat_tables(buffer).combine_chunks().to_batches()

    partitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(process_partition, schema)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    group_batches, current_key = [], None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in zip([0, *boundaries], [*boundaries, len(key_values)]):
            if group_batches and key_values[start].tolist() != current_key:
                yield pa.Table.from_batches(group_batches)
                group_batches = []
            group_batches.append(batch.slice(start, stop - start))
            current_key = key_values[start].tolist()
    if group_batches:
        yield pa.Table.from_batches(group_batches)
