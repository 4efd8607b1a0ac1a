"""Read and write histories as one CSV file per asset, following the history loader's naming convention."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.functions import file_names
from tickerloom.runtime import checkpoint
from tickerloom.sinks.sheets import CSV_OPTIONS
from tickerloom.sinks.store import Page
from tickerloom.sources.folders import get_relative_path
from tickerloom.sources.history_files import get_file_pattern, add_market_and_asset
from tickerloom.task_files import create_file

# Arrow batches hold 10,000 rows by default, so this block size gives the writer task batches of about 10 MB.
_BLOCK_BYTES = 1 << 10


@dataclass(frozen=True)
class AssetFiles:
    """Writer for per-asset CSV files of deduplicated, sorted rows. ``columns`` maps header names to expressions.

    Rows are range-partitioned for sorting and formatting, which spreads a skewed asset across many tasks. Only the
    serialised text is then shuffled to the task that streams it to the asset's file.
    """

    rows: DataFrame
    market: str
    columns: dict[str, Column | str]
    order_by: list[str]

    def write(self, path: str) -> None:
        sort_keys = ["asset", *self.order_by]
        sorted_df = (
            self.rows.distinct()
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        lines = sorted_df.select(
            *sort_keys,
            F.to_csv(F.struct(*self.columns.values()), CSV_OPTIONS).alias("text"),
        )
        blocks = lines.mapInArrow(
            partial(_concat_asset_lines, block_bytes=_BLOCK_BYTES), lines.schema
        )
        # Rows with equal sort keys share a range partition, so "serial" breaks ties and preserves block order.
        numbered_blocks = blocks.withColumn("serial", F.monotonically_increasing_id())
        header = ",".join(self.columns)
        write_asset_lines(
            numbered_blocks,
            self.rows,
            path,
            self.market,
            [*self.order_by, "serial"],
            header,
        )


def write_asset_lines(
    lines: DataFrame,
    assets: DataFrame,
    output_dir: str,
    market: str,
    order_by: list[str],
    header: str | None = None,
) -> DataFrame:
    """Stream ``text`` to one file per ``asset``, sorted by ``order_by`` (nulls first), after an optional ``header``.

    Each file is replaced atomically, and other files in the directory are left untouched. ``assets`` must include
    every asset in ``lines`` and should be cheaper to scan. Returns the rows of ``assets`` whose file was written.
    """
    target = Location(lines.sparkSession, output_dir)
    target.make_folder()
    prefix = f"{target.address()}/{market}_history_24h_"

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in _concat_asset_lines(batches)
            for block in zip(batch["asset"].to_pylist(), batch["text"])
        )
        for name, asset_blocks in groupby(blocks, key=lambda block: block[0]):
            with create_file(f"{prefix}{name}.csv") as sink:
                if header is not None:
                    sink.write(f"{header}\n".encode())
                for _, text in asset_blocks:
                    sink.writelines([text.as_buffer(), b"\n"])
            yield pa.record_batch({"name": [name]})

    # Write the mapping from shortened to full names first, so readers can always resolve a file to its asset.
    encoded_asset = file_names.asset_in_file_name(market).alias("asset")
    long_name_assets = (
        assets.select("asset")
        .distinct()
        .filter(file_names.is_file_name_too_long(market))
    )
    name_mapping = long_name_assets.select(
        encoded_asset, F.col("asset").alias("in_full")
    )
    if not name_mapping.isEmpty():
        name_mapping.write.mode("append").parquet(
            f"{output_dir}/{file_names.LONG_NAMES_DIR}/{market}"
        )

    sorted_lines = (
        lines.repartition("asset")
        .sortWithinPartitions("asset", *order_by)
        .select(encoded_asset, "text")
    )
    written_names = checkpoint(sorted_lines.mapInArrow(write_files, "name STRING"))
    return assets.join(
        written_names,
        file_names.asset_in_file_name(market) == written_names["name"],
        "left_semi",
    )


def _concat_asset_lines(
    batches: Iterator[pa.RecordBatch], block_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Concatenate the ``text`` of consecutive rows for the same asset, taking other columns from the first row.

    If ``block_bytes`` is set, split blocks at line boundaries so that each exceeds that size by at most one line.
    """
    for batch in batches:
        boundaries = np.append(0, pc.run_end_encode(batch["asset"]).run_ends)
        if block_bytes:
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
            boundaries = np.union1d(
                boundaries, np.flatnonzero(np.diff(cumulative_bytes // block_bytes)) + 1
            )
        offsets = pa.array(boundaries, pa.int32())
        blocks = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["text"]), "\n")
        yield batch.drop_columns("text").take(offsets[:-1]).append_column(
            "text", blocks
        )


def read_asset_files(page: Page, market: str, schema: str) -> DataFrame:
    """Read the page's history files, applying ``schema`` by position and deriving ``asset`` from the file path."""
    history_dir = page.sheet_path("histories")
    options = {
        "header": True,
        "mode": "FAILFAST",
        "pathGlobFilter": get_file_pattern(market),
        **CSV_OPTIONS,
    }
    records = page.spark.read.options(**options).csv(history_dir, schema)
    records_with_path = records.withColumn(
        "file_path", get_relative_path(page.spark, history_dir)
    )
    return add_market_and_asset(records_with_path, history_dir).select(
        "asset", *records.columns
    )
