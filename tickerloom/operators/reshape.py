"""Long-to-wide pivoting with one column per asset, for presentation only."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_name(title: str) -> str:
    """Convert a title to a snake_case identifier: ``KX-Q.ZNB`` becomes ``kx_q_znb``."""
    return re.sub(r"\W+", "_", title).strip("_").lower()


def make_column_names(*titles: str) -> list[str]:
    """Convert a sheet's titles to unique column names, suffixing empty or duplicate names with their index."""
    names: dict[str, None] = {}
    for index, title in enumerate(titles):
        name = column_name(title)
        while not name or name in names:
            name = f"{name}_{index}"
        names[name] = None
    return list(names)


def get_list_position(assets: Sequence[str], asset_col: str = "asset") -> Column:
    """Return the zero-based index of each row's asset in ``assets``, or -1 if it is not listed."""
    return (
        F.array_position(F.lit(list(assets)).cast("array<string>"), F.col(asset_col))
        - 1
    ).cast("int")


def pivot_assets(
    df: DataFrame,
    base_df: DataFrame,
    assets: Sequence[str],
    value_cols: Sequence[str],
    across: str = "asset",
) -> DataFrame:
    """Pivot the listed assets' ``value_cols`` on the ``across`` column and left join them to ``base_df``.

    The join keys are the columns shared by ``df`` and ``base_df``. The new columns are named
    ``<value column>_<list index>``, since asset names are not safe column names. An asset without
    rows still gets its columns, filled with nulls.
    """
    if not assets:
        return base_df
    join_keys = [name for name in base_df.columns if name in df.columns]
    filtered = df.filter(F.col(across).isin(*assets))
    values_by_index = F.map_from_entries(
        F.collect_list(
            F.struct(get_list_position(assets, across), F.struct(*value_cols))
        )
    )
    joined = base_df.join(
        filtered.groupBy(*join_keys).agg(values_by_index.alias("by_place")),
        join_keys,
        "left",
    )
    pivot_exprs = [
        f"by_place[{index}].{name} AS {name}_{index}"
        for index in range(len(assets))
        for name in value_cols
    ]
    return joined.selectExpr(*base_df.columns, *pivot_exprs)
