from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import read_sheet_rows, sorted_tuples
from tickerloom.files import Location
from tickerloom.operators import skew
from tickerloom.runtime import checkpoint, run_in_parallel, new_scratch_path
from tickerloom.sinks import store as store_module
from tickerloom.sinks.sheets import Sheet


def prices(spark, *rows):
    return spark.createDataFrame(list(rows), "asset STRING, price INT")


def with_failing_column(df):
    return df.withColumn(
        "price", F.when(F.col("asset") == "b", F.raise_error("stopped")).otherwise(0)
    )


def test_overwrite_apart_splits_rows_by_flag_and_allows_empty_outputs(spark, store):
    df = prices(spark, ("a", 1), ("b", 2), ("c", None))

    def split_and_read(flag_expr: str) -> tuple[list, list]:
        store.table("kept").overwrite_apart(
            df.withColumn("odd", F.expr(flag_expr)), "odd", store.table("aside")
        )
        return sorted_tuples(store.table("kept").read()), sorted_tuples(
            store.table("aside").read()
        )

    assert split_and_read("price = 2") == ([("a", 1), ("c", None)], [("b", 2)])
    assert split_and_read("true") == ([], sorted_tuples(df))
    assert split_and_read("false") == (sorted_tuples(df), [])
    assert (
        len(store.table("kept").unused_folders())
        == len(store.table("aside").unused_folders())
        == 2
    )


def test_failed_write_preserves_last_committed_version(spark, store):
    store.keyed_table("t").overwrite(prices(spark, ("a", 1), ("b", 2)))

    with pytest.raises(PySparkException, match="stopped"):
        store.keyed_table("t").overwrite(
            with_failing_column(prices(spark, ("a", 3), ("b", 4)))
        )

    assert sorted_tuples(store.table("t").read()) == [("a", 1), ("b", 2)]


def test_page_commits_only_after_all_sheets_are_written(spark, store):
    store.page("p").publish({"one": Sheet(prices(spark, ("a", 1)).coalesce(1))})

    with pytest.raises(PySparkException, match="stopped"):
        store.page("p").publish(
            {
                "one": Sheet(prices(spark, ("a", 2))),
                "two": Sheet(with_failing_column(prices(spark, ("b", 2)))),
            }
        )

    assert read_sheet_rows(store.page("p").sheet_path("one")) == [
        ["asset", "price"],
        ["a", "1"],
    ]
    with pytest.raises(KeyError):
        store.page("p").sheet_path("two")


def test_overwrite_preserves_reader_snapshot_and_old_files(spark, store):
    table = store.table("t")
    snapshot_df = table.overwrite(prices(spark, ("a", 1)))
    (old_folder,) = table.folders()
    table.overwrite(prices(spark, ("a", 2)))

    assert (sorted_tuples(snapshot_df), sorted_tuples(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert table.unused_folders() == [old_folder]


def test_replace_rewrites_only_affected_buckets_and_can_delete_a_key(spark, store):
    table = store.keyed_table("t")
    table.overwrite(
        prices(spark, *[(asset, price) for asset in "abcdefghijkl" for price in (1, 2)])
    )
    initial_folders = set(table.folders())

    table.replace(
        prices(spark, ("a", 0), ("b", 0)).select("asset"), prices(spark, ("a", 9))
    )

    assert sorted_tuples(table.read()) == [("a", 9)] + [
        (asset, price) for asset in "cdefghijkl" for price in (1, 2)
    ]
    assert len(initial_folders & set(table.folders())) >= 2


def test_first_write_determines_partitioning(spark, store):
    store.table("t", "pmod(hash(asset), 2)").overwrite(
        prices(spark, ("a", 1), ("b", 1), ("c", 1))
    )
    store.table("t", "pmod(hash(asset), 7)").upsert(
        prices(spark, ("a", 2), ("b", 2)), ["asset"]
    )

    assert sorted_tuples(store.table("t").read()) == [("a", 2), ("b", 2), ("c", 1)]


def test_append_new_deduplicates_by_key_and_compacts(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "_MAX_FOLDERS", 2)
    table = store.table("t")
    for price, asset in enumerate("abc"):
        table.append_new(
            prices(spark, ("a", price), (asset, price), (asset, price)), ["asset"]
        )

    assert sorted_tuples(table.read()) == [("a", 0), ("b", 1), ("c", 2)]
    assert len(table.folders()) == 1


def test_journal_merges_on_read_and_compacts(spark, store, monkeypatch):
    journal = store.journal(
        "j", lambda df: df.groupBy("asset").agg(F.max("price").alias("price"))
    )
    for price in (1, 5, 2, 4, 3):
        journal.append(prices(spark, ("a", price), (f"b{price % 2}", price)))

    assert sorted_tuples(journal.read()) == [("a", 5), ("b0", 4), ("b1", 5)]
    assert len({Path(folder).parent for folder in journal.folders()}) == 2
    for max_pushed_keys in (0, 10):
        monkeypatch.setattr(skew, "MAX_PUSHED_KEYS", max_pushed_keys)
        assert sorted_tuples(
            journal.read(prices(spark, ("b0", 0)).select("asset"))
        ) == [("b0", 4)]


def test_table_finds_latest_commit_without_directory_listing(store, monkeypatch):
    monkeypatch.delattr(Location, "names")
    commits_dir = Path(store.root, "tables", "t", "commits")
    commits_dir.mkdir(parents=True)
    for version in range(1, 35):
        assert store.table("t").version == version - 1
        (commits_dir / f"{version:08d}.json").write_text("{}")


def test_empty_partitioned_table_preserves_schema(spark, store):
    store.keyed_table("t").overwrite(prices(spark))

    assert store.table("t").read().columns == ["asset", "price"]
    assert store.table("t").read().isEmpty()


def test_second_writer_fails_on_commit_conflict(spark, store):
    first_writer = store.table("t")
    second_writer = store.table("t")
    first_writer.overwrite(prices(spark, ("a", 1)))

    with pytest.raises(FileExistsError):
        second_writer.overwrite(prices(spark, ("a", 2)))
    assert sorted_tuples(store.table("t").read()) == [("a", 1)]


def test_reading_unwritten_table_raises(store):
    with pytest.raises(FileNotFoundError, match="has not been written"):
        store.table("t").read()


def test_checkpoints_are_written_to_shared_directory(spark):
    shared_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent

    assert all(
        str(shared_dir) in path for path in checkpoint(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_directory_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "any")


def test_failed_parallel_action_does_not_cancel_others(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
