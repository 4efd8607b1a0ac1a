"""Access to the input tables in a directory and the base DataFrames shared by most queries."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import daily, lists
from tickerloom.operators.skew import reduce_selected_keys
from tickerloom.operators.vectors import get_epoch_days
from tickerloom.settings import ANCHOR_ASSET, RECENT_DAYS
from tickerloom.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def quotes(self) -> DataFrame:
        return daily.clean_quotes(self.table("coin_history"))

    def bars(self) -> DataFrame:
        return daily.clean_bars(self.table("stock_history"))

    def coin_prices(self) -> DataFrame:
        return daily.get_daily_quotes(self.quotes(), "price")

    def prices(self) -> DataFrame:
        return daily.get_daily_prices(self.quotes(), self.bars())

    def returns(self) -> DataFrame:
        return daily.with_returns(self.prices())

    def series(self) -> DataFrame:
        return daily.pack_returns(self.returns())

    def recent_series(
        self, with_stocks: bool, days: int = RECENT_DAYS
    ) -> tuple[DataFrame, np.ndarray]:
        """Return the packed returns and epoch days for the last ``days`` calendar dates of the coin history."""
        quotes = self.quotes()
        start_date, end_date = daily.get_recent_period(quotes, days)
        returns = daily.compute_returns_between(
            start_date, end_date, quotes, self.bars() if with_stocks else None
        )
        return daily.pack_returns(returns), get_epoch_days(start_date, end_date)

    def page_list(self, page_name: str) -> list[str]:
        return lists.page_list(self.table("page_assets"), page_name)

    def of_stablecoins(
        self, reduce_fn: Callable[[DataFrame], DataFrame], with_anchor: bool = False
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the quotes of all stablecoins, optionally including the anchor."""
        stablecoins = lists.get_stablecoins(self.table("assets"))
        return reduce_selected_keys(
            self.quotes(),
            (
                lists.union_asset_names(stablecoins, ANCHOR_ASSET)
                if with_anchor
                else stablecoins
            ),
            reduce_fn,
        )

    def stablecoin_days(self, *columns: str, with_anchor: bool = False) -> DataFrame:
        return self.of_stablecoins(
            lambda quotes: daily.get_daily_quotes(quotes, *columns), with_anchor
        )
