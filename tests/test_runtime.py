"""Test that shuffle files are cleaned up after a step completes."""

import time
from pathlib import Path

from tickerloom.runtime import checkpoint, prompt_shuffle_cleanup


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).rglob("shuffle_*")
    }


def test_checkpoint_removes_shuffle_files_without_gc_and_stays_readable(spark):
    initial_files = list_shuffle_files(spark)
    source_df = spark.range(1000).repartition(3)
    source_df.collect()
    source_files = list_shuffle_files(spark) - initial_files
    with prompt_shuffle_cleanup(spark):
        checkpointed_df = checkpoint(source_df)

    deadline = time.monotonic() + 10
    while (
        remaining_files := list_shuffle_files(spark) - initial_files - source_files
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert source_files and not remaining_files
    assert sorted(checkpointed_df.collect()) == sorted(source_df.collect())
