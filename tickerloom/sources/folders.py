"""Fault-tolerant folder reads, where an unreadable file does not affect the others.

Spark can skip such a file, but does so silently and keeps the rows read before the failure. Readers built on this
module therefore reconcile their results against the folder listing. Spark also does not retry a task that
ignored a failure, so ``read_with_retries`` retries the failed files.
"""

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tickerloom.files import Location
from tickerloom.operators.skew import filter_by_keys
from tickerloom.runtime import create_small_dataframe

UNREADABLE = "unreadable"
MAX_READ_ATTEMPTS = 3

# Retries select failed files by hash bucket, which bounds the filter size however many files fail.
_SLOT = "pmod(xxhash64(file_path), 65536)"

_COALESCED_PARTITIONS = 32
_SCHEME_AND_HOST_REGEX = r"\A[^:/]+:(//[^/]*)?"


def create_tolerant_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    """Create a recursive reader for file names matching a glob, ignoring corrupt and missing files."""
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
    }
    return spark.read.options(pathGlobFilter=pattern, **options)


def get_relative_path(
    spark: SparkSession, folder: str, url_col: str = "_metadata.file_path"
) -> Column:
    """Return a file's URL-decoded path relative to ``folder``. Defaults to each row's source file."""
    prefix = re.sub(_SCHEME_AND_HOST_REGEX, "", Location(spark, folder).address()) + "/"
    path = F.regexp_replace(
        F.url_decode(F.replace(url_col, F.lit("+"), F.lit("%2B"))),
        _SCHEME_AND_HOST_REGEX,
        "",
    )
    return F.when(
        path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    ).otherwise(path)


def read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one row per non-empty matching file. Files are opened only if ``content`` is read."""
    return create_tolerant_reader(spark, pattern).format("binaryFile").load(folder)


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan of small files, since Spark assigns at most a few dozen files to each task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, df.rdd.getNumPartitions() // _COALESCED_PARTITIONS))


def get_file_listing(files_df: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_path`` and ``size`` of every file listed by ``read_whole_files``, without opening any."""
    spark = files_df.sparkSession
    sizes_df = coalesce_scan(
        files_df.selectExpr(
            "_metadata.file_path AS url", "_metadata.file_size AS length"
        )
    )
    # Scans omit empty files, so take their names from the file listing, which Spark already holds on the driver.
    listing_df = create_small_dataframe(
        spark, url=pa.array(files_df.inputFiles(), "string")
    ).withColumn("length", F.lit(0))
    grouped_by_path = sizes_df.unionByName(listing_df).groupBy(
        get_relative_path(spark, folder, "url").alias("file_path")
    )
    return grouped_by_path.agg(F.max("length").alias("size"))


def read_with_retries(
    read_fn: Callable[[Column], tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return each file's rows from its first complete read, plus one row per file that failed every attempt.

    ``read_fn`` takes a predicate on ``file_path`` and reads the matching files. It returns two DataFrames: the rows of
    fully read files, and one row per failed file. Both must have a ``file_path`` column, and neither may reopen a file.
    """
    result_df, failed_df = read_fn(F.lit(True))
    for _ in range(MAX_READ_ATTEMPTS - 1):
        if not (
            buckets := [
                str(bucket)
                for (bucket,) in failed_df.selectExpr(_SLOT).distinct().collect()
            ]
        ):
            break
        retry_paths_df = failed_df.select("file_path")
        recovered_df, failed_df = (
            filter_by_keys(df, retry_paths_df)
            for df in read_fn(F.expr(f"{_SLOT} IN ({', '.join(buckets)})"))
        )
        result_df = result_df.union(recovered_df)
    return result_df.unionByName(failed_df, allowMissingColumns=True)
