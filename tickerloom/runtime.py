"""Utilities for Spark session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerloom.files import Location

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages, far more than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let AQE coalesce cached plans, which otherwise keep all their shuffle partitions, even empty ones.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these settings, so any session can be used."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("tickerloom").config(map=options).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        base_dir = tempfile.gettempdir()
    return f"{base_dir.rstrip('/')}/tickerloom-{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a directory for temporary output in shared scratch storage. It is deleted on application exit."""
    temp_dir = Location(spark, new_scratch_path(spark, label))
    temp_dir.make_folder()
    temp_dir.remove_on_exit()
    return temp_dir.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared scratch storage and truncate its lineage.

    The checkpoint survives executor loss. Its directory is created here and deleted on application exit.
    """
    return _write_scratch_table(rows)[0]


@contextmanager
def brief_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint a large DataFrame and delete the files on context exit. The result must not be read afterwards."""
    checkpointed_df, checkpoint_dir = _write_scratch_table(rows)
    try:
        yield checkpointed_df
    finally:
        checkpoint_dir.remove_now()


def _write_scratch_table(rows: DataFrame) -> tuple[DataFrame, Location]:
    spark = rows.sparkSession
    checkpoint_dir = Location(spark, new_scratch_path(spark, "checkpoint"))
    rows.write.parquet(checkpoint_dir.path)
    checkpoint_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(checkpoint_dir.path), checkpoint_dir


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files after each action instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with far fewer partitions than cores, to parallelise expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )


def create_small_dataframe(spark: SparkSession, **columns) -> DataFrame:
    """Create a single-partition DataFrame from small local data, such as model parameters."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within this context. Lineage is preserved, so blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
