"""CSV handoff: export landed responses as one history file per asset, then summarize those files.

Files have fixed paths under one root folder: ``data/<market>_histories/<market>_history_24h_<asset>.csv``.
Each is replaced atomically and never deleted, so an interrupted run leaves every asset with its old or new file.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions import text
from tickerloom.jobs.files import coin_file_columns
from tickerloom.operators import daily, drawdown
from tickerloom.operators.anchor import compute_latest_correlations
from tickerloom.operators.skew import filter_by_keys
from tickerloom.runtime import checkpoint, run_in_parallel, repartition_to_cores
from tickerloom.settings import ANCHOR_ASSET, LOOKBACKS
from tickerloom.sinks.asset_files import write_asset_lines
from tickerloom.sinks.sheets import build_table_sheet
from tickerloom.sinks.store import Store
from tickerloom.sources import coin_responses, history_files, stock_responses
from tickerloom.sources.responses import (
    IS_USABLE,
    get_latest_pulls,
    get_payloads_for_pulls,
)

HANDOFF_NAME = "csv_handoff"

_FILE_PATH_TEMPLATE = (
    history_files.HISTORY_FOLDER_TEMPLATE + "/{market}_history_24h_%s.csv"
)
_VALID_FILE_NAME_FILTER = "asset != '' AND NOT contains(asset, '/')"


def run_csv_handoff(
    store: Store,
    coin_payloads: DataFrame,
    stock_payloads: DataFrame,
    anchor: str = ANCHOR_ASSET,
) -> DataFrame:
    """Refresh the files under ``<store>/files``, then store, publish and return a summary of all files there.

    Assets whose file could not be refreshed are recorded in the ``csv_handoff_skipped`` table with the reason.
    """
    root = f"{store.root}/files"
    skipped_coins, skipped_stocks = run_in_parallel(
        store.spark,
        partial(write_coin_files, coin_payloads, root),
        partial(write_stock_files, stock_payloads, root),
    )
    summary, _ = run_in_parallel(
        store.spark,
        lambda: store.table(HANDOFF_NAME).overwrite(
            summarize_files(store.spark, root, anchor)
        ),
        lambda: store.table(f"{HANDOFF_NAME}_skipped").overwrite(
            skipped_coins.unionByName(skipped_stocks)
        ),
    )
    store.page(HANDOFF_NAME).publish(
        {"summary": build_table_sheet(summary, ["file_path"])}
    )
    return summary


def write_coin_files(payloads: DataFrame, root: str) -> DataFrame:
    """Write each coin's latest usable pull, oldest row first, and return (market, asset, reason) for skipped coins.

    A pull with no data points produces a header-only file.
    """
    columns = coin_file_columns()
    folder = _folder(root, "coin")
    header = ",".join(columns)
    # Numbers and timestamps never need CSV quoting.
    csv_line = F.concat_ws(
        ",",
        *[F.coalesce(value.cast("string"), F.lit("")) for value in columns.values()],
    )

    def write_pulls(pulls: DataFrame, known_usable: bool) -> DataFrame:
        quotes = daily.clean_quotes(
            coin_responses.parse_coin_history(get_payloads_for_pulls(payloads, pulls))
        )
        lines = quotes.select("asset", "unix_ms", csv_line.alias("text"))
        if not known_usable:
            return write_asset_lines(lines, pulls, folder, "coin", ["unix_ms"], header)
        lines_with_header = lines.unionByName(
            pulls.select("asset", F.lit(header).alias("text")), allowMissingColumns=True
        )
        return write_asset_lines(lines_with_header, pulls, folder, "coin", ["unix_ms"])

    return _write_latest_pulls(
        payloads, "coin", coin_responses.parse_coin_pulls, write_pulls
    )


def write_stock_files(payloads: DataFrame, root: str) -> DataFrame:
    """Write stock files as in ``write_coin_files``. Each file has one column per field in that symbol's pull."""

    def write_pulls(pulls: DataFrame, _known_usable: bool) -> DataFrame:
        lines = stock_responses.build_record_cells(
            get_payloads_for_pulls(payloads, pulls)
        ).withColumn("text", text.format_csv_line("cells"))
        return write_asset_lines(
            lines, pulls, _folder(root, "stock"), "stock", ["trade_date", "record_no"]
        )

    return _write_latest_pulls(
        payloads, "stock", stock_responses.classify_stock_pulls, write_pulls
    )


def summarize_files(
    spark: SparkSession,
    root: str,
    anchor: str = ANCHOR_ASSET,
    lookback: int = max(LOOKBACKS),
) -> DataFrame:
    """Return one row per file with its columns, size, drawdown and correlation with the anchor's returns.

    Only the files are read. Metrics are null for a file with no records, and all correlations are null if the
    anchor has no records. An unreadable file is reported with no records and no field names.
    """
    coin_lines, stock_lines = run_in_parallel(
        spark,
        *[
            partial(_read_history_lines, spark, root, market)
            for market in ("coin", "stock")
        ],
    )
    # Key each series by file path from here on, since it identifies both the market and the asset.
    key_exprs = ["file_path AS asset", "line_no AS row_id"]
    quotes = (
        history_files.type_coin_lines(coin_lines)
        .filter("reason IS NULL")
        .selectExpr(*key_exprs, "unix_ms", "date", "price")
    )
    bars = (
        history_files.type_stock_lines(stock_lines)
        .filter("reason IS NULL")
        .selectExpr(*key_exprs, "trade_date", "close_price")
    )
    prices = checkpoint(daily.get_daily_prices(quotes, bars))

    anchor_file = _FILE_PATH_TEMPLATE.format(market="coin") % anchor
    correlations = compute_latest_correlations(
        daily.with_returns(prices), anchor_file, [lookback]
    )
    metrics = (
        drawdown.compute_current_drawdowns(prices)
        .join(correlations, "asset", "left")
        .select(
            F.col("asset").alias("file_path"),
            *drawdown.METRICS,
            F.when(F.col("asset") == anchor_file, 1.0)
            .otherwise(F.col("correlation"))
            .alias("anchor_correlation"),
        )
    )
    return history_files.profile_files(coin_lines.unionByName(stock_lines)).join(
        metrics, "file_path", "left"
    )


def _write_latest_pulls(
    payloads: DataFrame,
    market: str,
    classify_pulls: Callable[[DataFrame], DataFrame],
    write_pulls: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Write each asset's latest usable pull, and return the skipped assets.

    ``write_pulls`` takes pulls and whether they are known to be usable, and returns those written to a file. It is
    first called with each asset's latest pull, so that pull is parsed only once. The full set of pulls is classified
    only for assets that this first pass does not write.
    """
    valid_name_payloads = payloads.filter(_VALID_FILE_NAME_FILTER)
    latest_pulls = checkpoint(get_latest_pulls(valid_name_payloads))
    unwritten_assets = checkpoint(
        payloads.select("asset")
        .distinct()
        .join(write_pulls(latest_pulls, False), "asset", "left_anti")
    )
    fallback_pulls = checkpoint(
        get_latest_pulls(
            classify_pulls(
                filter_by_keys(
                    repartition_to_cores(valid_name_payloads), unwritten_assets
                )
            ).filter(IS_USABLE)
        )
    )
    if not fallback_pulls.isEmpty():
        write_pulls(fallback_pulls, True)
    reason_expr = (
        f"IF({_VALID_FILE_NAME_FILTER}, 'no_usable_pull', 'bad_name') AS reason"
    )
    return unwritten_assets.join(fallback_pulls, "asset", "left_anti").selectExpr(
        f"'{market}' AS market", "asset", reason_expr
    )


def _folder(root: str, market: str) -> str:
    return f"{root}/{history_files.HISTORY_FOLDER_TEMPLATE.format(market=market)}"


def _read_history_lines(spark: SparkSession, root: str, market: str) -> DataFrame:
    lines = history_files.read_folder_lines(spark, _folder(root, market), market)
    prefix, suffix = map(F.lit, _FILE_PATH_TEMPLATE.format(market=market).split("%s"))
    return lines.withColumn("file_path", F.concat(prefix, "asset", suffix))
