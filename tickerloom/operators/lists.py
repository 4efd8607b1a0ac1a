"""Helpers for the ordered asset lists used by dashboard pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.ranking import get_max_group_size, number_rows


def page_list(page_assets: DataFrame, page_name: str) -> list[str]:
    """Return the distinct assets of a main dashboard page, in list order. They become the columns of its sheets."""
    entries = (
        page_assets.filter(F.col("page_name") == page_name)
        .select("list_pos", "asset")
        .collect()
    )
    return list(dict.fromkeys(entry.asset for entry in sorted(entries)))


def get_list_members(watchlists: DataFrame) -> DataFrame:
    """Deduplicate each list's assets, adding ``position`` (by first occurrence) and ``group_size``."""
    first_occurrences = watchlists.groupBy("list_id", "asset").agg(
        F.min("list_pos").alias("list_pos")
    )
    return number_rows(first_occurrences, ["list_id"], ["list_pos"]).drop("list_pos")


def get_max_list_size(members: DataFrame) -> int:
    """Return the member count of the longest list, with a minimum of 1."""
    return max(get_max_group_size(members, ["list_id"]), 1)


def find_oversized_lists(members: DataFrame, max_members: int) -> DataFrame:
    """Return the lists that are too large for one task, with their entry ``count``."""
    return members.groupBy("list_id").count().filter(f"count > {max_members}")


def get_stablecoins(assets: DataFrame) -> DataFrame:
    """Return the names of all stablecoins."""
    return assets.filter("kind = 'stablecoin'").select("asset")


def create_assets_df(spark: SparkSession, *assets: str) -> DataFrame:
    """Create a single-column DataFrame from the given asset names."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(assets)).cast("array<string>")).alias("asset")
    )


def union_asset_names(assets: DataFrame, *extra_assets: str) -> DataFrame:
    """Return the distinct union of the names in ``assets`` and ``extra_assets``."""
    return assets.unionByName(
        create_assets_df(assets.sparkSession, *extra_assets)
    ).distinct()


def rows_of(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Filter ``df`` to the given assets with a semi join. Assumes ``df`` is not skewed by asset."""
    return df.join(assets.select("asset"), "asset", "left_semi")
