"""A stored result table whose updates write only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.sinks.store import Store


class UpsertTable:
    """A table with one row per key. Row versions are appended to ``journal``, and reads return the latest."""

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str] = ("asset",),
        share: float = 1.0,
    ):
        self._keys = keys
        self.journal = store.journal(name, self._newest, keys, share)

    def exists(self) -> bool:
        return self.journal.exists()

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the given values of the first key column."""
        return self.journal.read(keys_df).drop("version")

    def put(self, df: DataFrame) -> None:
        """Atomically upsert rows by key."""
        self.journal.append(df.withColumn("version", F.lit(self.journal.version + 1)))

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("version"))
        )
        return (
            df.withColumn("recency", version_rank).filter("recency = 1").drop("recency")
        )
