import os
from pathlib import Path

import pytest

from tests.odd_market import write_edge_case_market
from tickerloom.runtime import build_session
from tickerloom.sinks.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    """Return the directory of the medium-sized sample tables."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    """Return the directory of the largest sample tables, for accuracy tests that need many assets."""
    return _sample_data_dir("sf0.1")


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    """Write a small market dataset of edge cases and return its directory."""
    data_dir = tmp_path_factory.mktemp("odd_market")
    write_edge_case_market(data_dir)
    return str(data_dir)


@pytest.fixture(params=["odd_market", "sample_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"), buckets=4)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def small_splits(spark):
    """Reduce the input split size so that even small files are read by many tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def one_task(spark):
    """Use a single shuffle partition to simulate the per-task load of a large table."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def light_batches(spark, one_task, monkeypatch):
    """Limit Arrow batches to 500 rows and fail any job whose ``mapInArrow`` input batch exceeds 1 MB."""
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 1 << 20:
            raise MemoryError(f"A batch of {batch.nbytes} bytes reached Python.")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(df_class, "mapInArrow", checked_map_in_arrow)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
