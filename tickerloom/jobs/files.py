"""Load, audit and export history CSV files, and quarantine invalid rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import escape_line_breaks, unescape_line_breaks
from tickerloom.functions.times import utc_text
from tickerloom.operators import daily, quality, spikes
from tickerloom.runtime import checkpoint, run_in_parallel
from tickerloom.sinks.asset_files import AssetFiles, read_asset_files
from tickerloom.sinks.store import Store
from tickerloom.sources import history_files
from tickerloom.sources.stock_responses import BAR_FIELDS

# Market -> (line parser, value columns of a valid row).
_MARKET_LOAD_SPECS = {
    "coin": (
        history_files.type_coin_lines,
        ["unix_ms", *daily.QUOTE_VALUE_COLUMNS, "date"],
    ),
    "stock": (history_files.type_stock_lines, ["trade_date", "close_price"]),
}


def _overwrite_all(store: Store, tables: dict[str, DataFrame]) -> list[DataFrame]:
    writes = [partial(store.table(name).overwrite, df) for name, df in tables.items()]
    return run_in_parallel(store.spark, *writes)


def _load_market(store: Store, lines: DataFrame, market: str) -> DataFrame:
    """Write a market's valid rows, quarantined lines and skipped files, and return all its parsed lines."""
    parse_lines, value_columns = _MARKET_LOAD_SPECS[market]
    parsed_lines = checkpoint(parse_lines(lines.filter(F.col("market") == market)))
    invalid_lines = parsed_lines.filter("line_no > 1 AND reason IS NOT NULL")
    skipped_files = parsed_lines.filter(
        f"line_no = 1 AND reason != '{history_files.HEADER}'"
    )
    tables = {
        f"{market}_file_rows": parsed_lines.filter("reason IS NULL").selectExpr(
            "asset", "line_no AS row_id", *value_columns
        ),
        f"{market}_line_quarantine": invalid_lines.select(
            "file_path", "line_no", "line", "reason"
        ),
        f"{market}_files_skipped": skipped_files.selectExpr(
            "file_path", "line AS header", "reason"
        ),
    }
    _overwrite_all(store, tables)
    return parsed_lines


def load_coin_files(store: Store, lines: DataFrame) -> DataFrame:
    """Load valid coin file lines into a typed table, quarantine the rest, and return the table.

    The line number is used as row_id, so the table can serve as a history for the pages. Unreadable or empty
    files are reported as skipped.
    """
    _load_market(store, lines, "coin")
    return store.table("coin_file_rows").read()


def load_stock_files(store: Store, lines: DataFrame) -> DataFrame:
    """Load stock files as in ``load_coin_files``, also reporting files missing the date or close column."""
    _load_market(store, lines, "stock")
    return store.table("stock_file_rows").read()


def audit_history_files(store: Store, lines: DataFrame) -> DataFrame:
    """Load coin and stock files, then write and return an audit table with each file's load result."""
    coin_lines, stock_lines = run_in_parallel(
        store.spark,
        *[partial(_load_market, store, lines, market) for market in _MARKET_LOAD_SPECS],
    )
    audit = history_files.audit_files(
        coin_lines, stock_lines, strays=lines.filter("market IS NULL")
    )
    return store.table("history_file_audit").overwrite(audit)


def validate_stock_bars(store: Store, bars: DataFrame) -> DataFrame:
    """Split deduplicated bars into clean and quarantine tables, and return the quarantined bars."""
    validated_bars = checkpoint(quality.validate_bars(bars))
    tables = {
        "stock_bar_quarantine": validated_bars.filter("reason IS NOT NULL"),
        "stock_bars_clean": validated_bars.filter("reason IS NULL").drop("reason"),
    }
    return _overwrite_all(store, tables)[0]


def quarantine_spikes(store: Store, coin_history: DataFrame) -> DataFrame:
    """Split deduplicated quotes into clean and spike quarantine tables, and return the impact per coin."""
    clean_table = store.table("coin_history_clean")
    quarantine_table = store.table("coin_spike_quarantine")
    flagged_quotes = clean_table.overwrite_apart(
        spikes.flag_spikes(coin_history), "is_spike", quarantine_table
    )
    return store.table("coin_spike_effects").overwrite(
        spikes.summarize_spike_impact(flagged_quotes)
    )


def coin_file_columns() -> dict[str, Column]:
    """Map the coin CSV headers that downstream consumers expect to their column expressions."""
    return {
        "unix": F.col("unix_ms"),
        "price(usd)": F.col("price"),
        "market_cap(usd)": F.col("market_cap"),
        "volume(usd)": F.col("volume"),
        "utc": utc_text("unix_ms"),
    }


def export_coin_files(store: Store, quotes: DataFrame) -> DataFrame:
    """Write one CSV per coin in chronological order, and return the rows read back from the files."""
    page = store.page("coin_files")
    columns = coin_file_columns()
    sort_columns = ["unix_ms", "row_id"]
    page.publish(
        {
            "histories": AssetFiles(
                quotes.select("asset", *sort_columns, *daily.QUOTE_VALUE_COLUMNS),
                "coin",
                columns,
                sort_columns,
            )
        }
    )
    schema = "unix_ms BIGINT, price DOUBLE, market_cap DOUBLE, volume DOUBLE, utc_text STRING"
    return read_asset_files(page, "coin", schema)


def export_stock_files(
    store: Store, bars: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Write one CSV per symbol in chronological order, and return the rows read back from the files.

    ``extra_fields`` lists the keys of an ingested history's ``extra_fields`` map to export as string columns. Line
    breaks in their values are escaped in the files.
    """
    page = store.page("stock_files")
    extra_columns = {
        f"further_{index}": escape_line_breaks(
            F.try_parse_json(bars["extra_fields"][field]).try_cast("string")
        )
        for index, field in enumerate(extra_fields)
    }
    columns = {"date": "trade_date"} | {
        field: column for column, field in BAR_FIELDS.items()
    }
    sort_columns = ["trade_date", "row_id"]
    rows = bars.withColumns(extra_columns).select(
        "asset", *sort_columns, *BAR_FIELDS, *extra_columns
    )
    page.publish(
        {
            "histories": AssetFiles(
                rows,
                "stock",
                columns | dict(zip(extra_fields, extra_columns)),
                sort_columns,
            )
        }
    )
    schema_fields = [
        "trade_date DATE",
        *(f"{name} DOUBLE" for name in BAR_FIELDS),
        *(f"{name} STRING" for name in extra_columns),
    ]
    exported_rows = read_asset_files(page, "stock", ", ".join(schema_fields))
    unescaped_columns = [
        unescape_line_breaks(name).alias(field)
        for name, field in zip(extra_columns, extra_fields)
    ]
    return exported_rows.select(
        *exported_rows.drop(*extra_columns).columns, *unescaped_columns
    )
