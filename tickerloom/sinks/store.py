"""Parquet tables and CSV pages with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are in place, so a reader or a
restarted job can see partial output. Here every write goes to a new folder, and a small numbered commit
file then lists the folders that make up the output::

    <root>/<name>/data/<random id>/...
    <root>/<name>/commits/00000001.json

An interrupted job leaves the last commit intact. Nothing is ever deleted, so a DataFrame keeps reading
the snapshot it was created from. Each output supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerloom.files import Location
from tickerloom.operators.skew import filter_by_keys
from tickerloom.runtime import cached, run_in_parallel, create_temp_folder
from tickerloom.sinks.sheets import Writable, is_one_file
from tickerloom.task_files import concatenate_files

PartitionFolders = dict[str, list[str]]
ReduceFn = Callable[[DataFrame], DataFrame]

# Bucket count of a table with a few rows per key, as a fraction of a history table's bucket count.
COMPACTION_RATIO = 1 / 32

_COMMIT_FILE_FORMAT = "{:08d}.json"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"

# An append compacts the affected partitions once any of them spans this many folders.
_MAX_FOLDERS = 16

# A merge-on-read table compacts its newest folders once this many of them are of a similar size.
_MERGE_WIDTH = 4

# Sorted files use small row groups, pages and dictionaries, so predicate pushdown on the key skips nearly all other rows.
SORTED_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 17,
    "parquet.page.row.count.limit": 1 << 12,
    "parquet.page.size": 1 << 17,
    "parquet.dictionary.page.size": 1 << 15,
}


class CommitLog:
    """The commit history of one table or page. A commit maps each partition or sheet to its folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Location(spark, f"{path}/commits")
        self.version = self._commits.last_number(_COMMIT_FILE_FORMAT.format)
        self._state = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )

    def exists(self) -> bool:
        return self.version > 0

    def folders(self, parts: set[str] | None = None) -> list[str]:
        """Return the data folders of the current version, optionally limited to ``parts``."""
        if not self.exists():
            raise FileNotFoundError(
                f"{self.path} has not been written yet; run the job that makes it."
            )
        return [
            f"{self.path}/{folder}"
            for part, folders in self._state["parts"].items()
            if parts is None or part in parts
            for folder in folders
        ]

    def unused_folders(self) -> list[str]:
        """Return folders left by earlier versions and uncommitted writes, for a retention policy to expire."""
        referenced = {
            folder.split("/")[1]
            for folders in self._state.get("parts", {}).values()
            for folder in folders
        }
        data_dir = Location(self.spark, f"{self.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in sorted(data_dir.names())
            if name not in referenced
        ]

    def _new_folder(self) -> str:
        return f"data/{uuid.uuid4().hex}"

    def _commit_file(self, version: int) -> Location:
        return self._commits / _COMMIT_FILE_FORMAT.format(version)

    def _commit(self, **state) -> None:
        self._commit_file(self.version + 1).create(json.dumps(state))
        self.version += 1
        self._state = state


class Page(CommitLog):
    """A set of named CSV sheets that are replaced in a single commit.

    Front ends need not read the commit log: ``current.json`` always lists each sheet's folder, and a
    single-file sheet is also published at the fixed path ``<sheet>.csv``.
    """

    def publish(self, sheets: dict[str, Writable]) -> None:
        folder = self._new_folder()
        writes = [
            partial(sheet.write, f"{self.path}/{folder}/{name}")
            for name, sheet in sheets.items()
        ]
        run_in_parallel(self.spark, *writes)
        self._commit(parts={name: [f"{folder}/{name}"] for name in sheets})

        self._join_parts([name for name, sheet in sheets.items() if is_one_file(sheet)])
        manifest = json.dumps({name: f"{folder}/{name}" for name in sheets})
        Location(self.spark, f"{self.path}/current.json").publish(manifest)

    def fixed_path(self, name: str) -> str:
        """Return the path of a single-file sheet, which is stable across versions."""
        return f"{self.path}/{name}.csv"

    def sheet_path(self, name: str) -> str:
        """Return the folder that holds the current version of a sheet."""
        folders = self.folders({name})
        if not folders:
            raise KeyError(f"The page {self.path} has no sheet {name!r}.")
        return folders[0]

    def _join_parts(self, names: list[str]) -> None:
        """Concatenate each named sheet's part files to its fixed path, using one executor task per sheet."""
        copy_specs = []
        for name in names:
            folder = Location(self.spark, self.sheet_path(name))
            part_files = sorted(
                folder.names("part-*"), key=lambda filename: int(filename.split("-")[1])
            )
            source, target = (
                folder.address(),
                Location(self.spark, self.fixed_path(name)).address(),
            )
            copy_specs.append(
                ([f"{source}/{filename}" for filename in part_files], target)
            )

        def concatenate_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in batch["id"].to_pylist():
                    concatenate_files(*copy_specs[index])
                yield batch

        if copy_specs:
            tasks_df = self.spark.range(len(copy_specs), numPartitions=len(copy_specs))
            tasks_df.mapInArrow(concatenate_parts, tasks_df.schema).write.format(
                "noop"
            ).mode("append").save()


class PartitionedTable(CommitLog):
    """Partitioned Parquet files, each sorted by the ``order`` columns.

    ``partitioning`` is a low-cardinality SQL expression with path-safe values. The first write fixes it and the sort order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: str | None = None,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path)
        self.partitioning = (
            self._state.get("partitioning") if self.exists() else partitioning
        )
        self.order = self._state.get("order", list(order))

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value."""
        return (
            F.expr(self.partitioning)
            if self.partitioning
            else F.lit(_DEFAULT_PARTITION)
        )

    def rows_of(self, keys_df: DataFrame | None) -> DataFrame:
        """Read the stored rows for the given keys, or all rows if None. Prunes other partitions and row groups."""
        if keys_df is None:
            return self._read(self.folders())
        return filter_by_keys(
            self._read(self.folders(self._parts_of(keys_df))), keys_df
        )

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*folders)

    def _parts_of(self, rows: DataFrame) -> set[str]:
        if not self.partitioning:
            return {_DEFAULT_PARTITION}
        return {
            str(part) for (part,) in rows.select(self.partition).distinct().collect()
        }

    def _write_folder(self, rows: DataFrame, folder: str) -> None:
        writer = (
            rows.sortWithinPartitions(*self.order).write.options(
                **SORTED_PARQUET_OPTIONS
            )
            if self.order
            else rows.write
        )
        writer.parquet(f"{self.path}/{folder}")

    def _write_files(self, rows: DataFrame, folder: str) -> PartitionFolders:
        target = f"{self.path}/{folder}"
        options = SORTED_PARQUET_OPTIONS if self.order else {}
        if not self.partitioning:
            self._write_folder(rows, folder)
            return {_DEFAULT_PARTITION: [folder]}
        # Rebalancing writes a small partition as one file and spreads a skewed one over many tasks.
        rebalanced_df = rows.withColumn(_PARTITION_COLUMN, self.partition).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *self.order
        ).write.options(**options).partitionBy(_PARTITION_COLUMN).parquet(target)
        names = Location(self.spark, target).names(f"{_PARTITION_COLUMN}=*")
        return {name.partition("=")[2]: [f"{folder}/{name}"] for name in names}

    def _commit_parts(
        self, rows: DataFrame, parts: PartitionFolders, **extra_metadata
    ) -> None:
        layout = {
            "schema": rows.schema.jsonValue(),
            "partitioning": self.partitioning,
            "order": self.order,
        }
        self._commit(parts=parts, **layout, **extra_metadata)

    def _extended(self, new_parts: PartitionFolders) -> PartitionFolders:
        existing_parts = self._state.get("parts", {})
        return {
            part: existing_parts.get(part, []) + new_parts.get(part, [])
            for part in {**existing_parts, **new_parts}
        }


class Table(PartitionedTable):
    """A copy-on-write Parquet table. Updates read and rewrite only the affected partitions.

    Write methods return the rows they wrote, read back from the new files.
    """

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that the rows of ``near`` belong to."""
        return self._read(self.folders(None if near is None else self._parts_of(near)))

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table."""
        return self._write(rows, lambda new_parts: new_parts)

    def overwrite_apart(
        self, rows: DataFrame, flag_col: str, aside: "Table"
    ) -> DataFrame:
        """Overwrite two unpartitioned tables in one write, routing rows where ``flag_col`` is true to ``aside``.

        Neither table stores the flag, but the returned rows include it. Only the files for ``aside`` are moved.
        """
        if self.partitioning or aside.partitioning:
            raise ValueError("Only tables without partitions can be written together.")
        folder = self._new_folder()
        data_df = rows.drop(flag_col)
        rows.withColumn(flag_col, F.col(flag_col).eqNullSafe(True)).write.partitionBy(
            flag_col
        ).parquet(f"{self.path}/{folder}")
        for table, part_folder in [
            (aside, f"{folder}/{flag_col}=true"),
            (self, f"{folder}/{flag_col}=false"),
        ]:
            output_dir = Location(self.spark, f"{self.path}/{part_folder}")
            parts = {_DEFAULT_PARTITION: [part_folder]} if output_dir.exists() else {}
            if parts and table is aside:
                output_dir.move_to(Location(self.spark, f"{aside.path}/{part_folder}"))
            table._commit_parts(data_df, parts)
        return (
            self.read()
            .withColumn(flag_col, F.lit(False))
            .union(aside.read().withColumn(flag_col, F.lit(True)))
        )

    def overwrite_each(self, partitions: dict[str, DataFrame]) -> DataFrame:
        """Overwrite the whole table from one DataFrame per partition, keyed by partition value.

        Rows stream directly to their files, avoiding the shuffle and per-task sort of a partitioned write.
        """
        folder = self._new_folder()
        parts = {name: [f"{folder}/{_PARTITION_COLUMN}={name}"] for name in partitions}
        writes = [
            partial(self._write_folder, rows, *parts[name])
            for name, rows in partitions.items()
        ]
        run_in_parallel(self.spark, *writes)
        self._commit_parts(next(iter(partitions.values())), parts)
        return self.read()

    def overwrite_partitions(self, rows: DataFrame) -> DataFrame:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._write(
            rows, lambda new_parts: {**self._state.get("parts", {}), **new_parts}
        )

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Delete all rows for the given keys and insert ``rows``. A key may have no replacement rows."""
        if not self.exists():
            return self.overwrite(rows)
        parts = self._parts_of(keys_df)
        existing_df = self._read(self.folders(parts))
        retained_df = (
            existing_df.join(keys_df, keys_df.columns, "left_anti")
            if keys_df.columns[1:]
            else filter_by_keys(existing_df, keys_df, keep=False)
        )
        return self._rewrite(parts, rows.unionByName(retained_df))

    def upsert(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Insert rows, replacing any existing rows with the same keys."""
        if not self.exists():
            return self.overwrite(rows)
        with cached(rows):
            return self.replace(rows.select(*keys), rows)

    def fold(self, rows: DataFrame, reduce: ReduceFn) -> DataFrame:
        """Aggregate incrementally, keeping the table equal to ``reduce`` over all rows received so far.

        ``reduce`` must accept its own output and be unaffected by duplicates, like min and max.
        """
        reduced_df = reduce(rows)
        if not self.exists():
            return self.overwrite(reduced_df)
        with cached(reduced_df):
            parts = self._parts_of(reduced_df)
            return self._rewrite(
                parts, reduce(reduced_df.unionByName(self._read(self.folders(parts))))
            )

    def append_new(self, rows: DataFrame, keys: list[str]) -> None:
        """Deduplicate rows by key and append those whose key is not yet in the table."""
        deduplicated_df = rows.dropDuplicates(keys)
        if not self.exists():
            self.overwrite(deduplicated_df)
            return
        with cached(deduplicated_df):
            parts = self._parts_of(deduplicated_df)
            existing_parts = self._state["parts"]
            existing_df = self._read(self.folders(parts))
            new_df = deduplicated_df.join(existing_df, keys, "left_anti").select(
                *existing_df.columns
            )
            if any(len(existing_parts.get(part, [])) >= _MAX_FOLDERS for part in parts):
                self._rewrite(parts, existing_df.unionByName(new_df))
            else:
                self._write(new_df, self._extended)

    def _rewrite(self, parts: set[str], rows: DataFrame) -> DataFrame:
        unchanged_parts = {
            part: folders
            for part, folders in self._state["parts"].items()
            if part not in parts
        }
        return self._write(rows, lambda new_parts: {**unchanged_parts, **new_parts})

    def _write(
        self,
        rows: DataFrame,
        merge_parts: Callable[[PartitionFolders], PartitionFolders],
    ) -> DataFrame:
        """Write rows to a new folder and commit the result of applying ``merge_parts`` to the written partitions."""
        new_parts = self._write_files(rows, self._new_folder())
        self._commit_parts(rows, merge_parts(new_parts))
        return self._read(
            [f"{self.path}/{folders[0]}" for folders in new_parts.values()]
        )


class MergeOnReadTable(PartitionedTable):
    """A table for frequent small updates, where each batch writes only its own rows.

    Reads apply ``reduce`` to all appended rows. ``reduce`` must process each key independently, accept its
    own output and be unaffected by duplicates. Size-tiered compaction keeps both the number of folders
    and the number of times a row is rewritten logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reduce: ReduceFn,
        partitioning: str | None,
        order: Sequence[str],
    ):
        super().__init__(spark, path, partitioning, order)
        self._reduce = reduce

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to the given keys."""
        return self._reduce(self.rows_of(keys_df))

    def append(self, rows: DataFrame, is_reduced: bool = False) -> None:
        """Append rows and compact if needed. Set ``is_reduced`` to skip ``reduce`` when it would not change the rows."""
        self._add(rows if is_reduced else self._reduce(rows), in_place_of=[])
        sizes = self._state["sizes"]
        candidates = [*sizes][-1:]
        for folder in reversed([*sizes][:-1]):
            if sizes[folder] > 2 * sum(map(sizes.get, candidates)):
                break
            candidates.append(folder)
        if len(candidates) >= _MERGE_WIDTH:
            candidate_paths = tuple(f"{self.path}/{folder}" for folder in candidates)
            existing_df = self._read(
                [
                    folder
                    for folder in self.folders()
                    if folder.startswith(candidate_paths)
                ]
            )
            self._add(self._reduce(existing_df), candidates)

    def _add(self, reduced_df: DataFrame, in_place_of: list[str]) -> None:
        folder = self._new_folder()
        parts = {
            part: [name for name in folders if not name.startswith(tuple(in_place_of))]
            for part, folders in self._extended(
                self._write_files(reduced_df, folder)
            ).items()
        }
        sizes = {
            name: size
            for name, size in self._state.get("sizes", {}).items()
            if name not in in_place_of
        }
        self._commit_parts(
            reduced_df,
            parts,
            sizes=sizes
            | {folder: Location(self.spark, f"{self.path}/{folder}").size()},
        )


@dataclass(frozen=True)
class Store:
    """The root folder for the outputs of a deployment.

    ``buckets`` and ``period_days`` size the partitions of new tables. More buckets and shorter
    periods reduce write amplification; the default is one bucket per core.
    """

    spark: SparkSession
    root: str
    buckets: int | None = None
    period_days: int = 64

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> "Store":
        """Open the store at ``root``, or a temporary one in shared scratch space."""
        return cls(spark, str(root or create_temp_folder(spark, "store")).rstrip("/"))

    def table(self, name: str, partitioning: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/tables/{name}", partitioning)

    def keyed_table(
        self, name: str, order: Sequence[str] = ("asset",), share: float = 1.0
    ) -> Table:
        """Return a sorted table, hash-bucketed on the first ``order`` column, for reads and updates by key."""
        return Table(
            self.spark,
            f"{self.root}/tables/{name}",
            self._bucket_of(order[0], share),
            order,
        )

    def summary_table(self, name: str) -> Table:
        """Return a keyed table for a few rows per asset, which needs far fewer buckets than a history table."""
        return self.keyed_table(name, share=COMPACTION_RATIO)

    def dated_table(self, name: str, date: str = "date") -> Table:
        """Return a table partitioned by date range, for updates that affect only some dates."""
        return self.table(name, f"floor(unix_date({date}) / {self.period_days})")

    def journal(
        self,
        name: str,
        reduce: ReduceFn,
        order: Sequence[str] = ("asset",),
        share: float = 1.0,
    ) -> MergeOnReadTable:
        """Return a merge-on-read table that is bucketed and sorted like a keyed table."""
        return MergeOnReadTable(
            self.spark,
            f"{self.root}/journals/{name}",
            reduce,
            self._bucket_of(order[0], share),
            order,
        )

    def page(self, name: str) -> Page:
        return Page(self.spark, f"{self.root}/pages/{name}")

    def outputs(self) -> dict[str, CommitLog]:
        """Return the commit log of every table, journal and page, keyed by path relative to the root."""
        return {
            f"{kind}/{name}": CommitLog(self.spark, f"{self.root}/{kind}/{name}")
            for kind in ("tables", "journals", "pages")
            for name in sorted(Location(self.spark, f"{self.root}/{kind}").names())
        }

    def _bucket_of(self, key: str, share: float) -> str | None:
        num_buckets = int(
            share * (self.buckets or self.spark.sparkContext.defaultParallelism)
        )
        return f"pmod(xxhash64({key}), {num_buckets})" if num_buckets > 1 else None
