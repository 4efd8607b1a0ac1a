"""Incremental drawdown and correlation updates whose cost scales with the number of new quotes.

Each coin has one state row, which is enough to process in-order quotes. A late-arriving quote can replace a date's
first quote, lowering a high or changing two past returns, which a running aggregate cannot undo. Each date's first
quote is therefore also appended to a journal, and only the affected coins are recomputed from it.

Every step is idempotent, so it is safe to replay the same quotes, either in full or after an interruption.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.numbers import drawdown
from tickerloom.operators import daily, lists
from tickerloom.operators.anchor import correlation_tails, tails_to_daily_rows
from tickerloom.runtime import cached
from tickerloom.settings import ANCHOR_ASSET, LOOKBACKS
from tickerloom.sinks.current_rows import UpsertTable
from tickerloom.sinks.store import MergeOnReadTable, Store

CORRELATION_TABLE = "anchor_correlation"

# Shared returns kept in a tail beyond the longest lookback, in case late anchor quotes invalidate some.
EXTRA_TAIL_RETURNS = 16

_DAILY_QUOTE_COLUMNS = ["date", "unix_ms", "row_id", "price"]


def first_quotes(quotes: DataFrame) -> DataFrame:
    """Return the first quote per asset and date, with the columns needed to compare it with later arrivals."""
    return daily.get_daily_quotes(quotes, "unix_ms", "row_id", "price")


def daily_quote_journal(store: Store, name: str) -> MergeOnReadTable:
    """Return the journal of first daily quotes that backs the output table ``name``."""
    return store.journal(f"{name}_days", first_quotes, ["asset", "date"])


def update_drawdowns(
    store: Store, quotes: DataFrame, name: str = "drawdown"
) -> DataFrame:
    """Merge new quotes into the drawdown table ``name``, and return the updated drawdowns.

    A coin's state holds the first daily quotes for its ``latest`` date and its all-time ``high``. Its history is
    read only if a quote replaces the high or would exceed it on a past date.
    """
    journal = daily_quote_journal(store, name)
    state_table = UpsertTable(store, name)
    if not state_table.exists():
        journal.append(quotes)
        state_table.put(_compute_drawdown_levels(journal.read()))
        return read_drawdowns(store, name)

    may_raise_high = (
        "date < latest.date AND price > coalesce(high.price, double('-inf'))"
    )
    may_lower_high = f"date = high.date AND {_precedes_expr('high')}"
    updates_latest = f"latest IS NULL OR date > latest.date OR date = latest.date AND {_precedes_expr('latest')}"
    with (
        cached(first_quotes(quotes)) as incoming_quotes,
        cached(
            _join_state(incoming_quotes, state_table, "latest", "high")
        ) as quotes_with_state,
    ):
        journal.append(incoming_quotes)
        assets_to_recompute = quotes_with_state.filter(
            f"{may_raise_high} OR {may_lower_high}"
        ).select("asset")
        incremental_updates = quotes_with_state.filter(updates_latest).join(
            assets_to_recompute, "asset", "left_anti"
        )
        candidate_quotes = incremental_updates.select(
            "asset",
            F.inline(
                F.array_compact(
                    F.array(F.struct(*_DAILY_QUOTE_COLUMNS), "latest", "high")
                )
            ),
        )
        state_table.put(
            _compute_drawdown_levels(
                first_quotes(
                    candidate_quotes.unionByName(journal.rows_of(assets_to_recompute))
                )
            )
        )
    return read_drawdowns(store, name)


def read_drawdowns(store: Store, name: str = "drawdown") -> DataFrame:
    """Read each coin's latest date, current price, all-time high and drawdown."""
    return UpsertTable(store, name).read().drop("latest", "high")


def update_drawdowns_since(
    store: Store, quotes: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Return the drawdowns before and after merging the quotes loaded on or after ``cutoff``.

    The baseline is stored once per cutoff date, so subsequent calls read only the increment.
    """
    name = f"drawdown_since_{cutoff}"
    baseline_table = store.table(f"drawdown_before_{cutoff}")
    is_new = F.col("loaded_at") >= F.lit(cutoff).cast("timestamp_ntz")
    if not baseline_table.exists():
        baseline_table.overwrite(update_drawdowns(store, quotes.filter(~is_new), name))
    return baseline_table.read(), update_drawdowns(store, quotes.filter(is_new), name)


def update_correlations(
    store: Store,
    quotes: DataFrame,
    anchor: str = ANCHOR_ASSET,
    lookbacks: Sequence[int] = LOOKBACKS,
    spare: int = EXTRA_TAIL_RETURNS,
) -> None:
    """Merge new quotes into every coin's correlations with the anchor.

    A coin's state is its tail: the trailing prices for its latest returns on dates shared with the anchor. A new coin
    date extends the tail, and a new anchor date re-evaluates the tails that end on or after it. A coin's history is
    read only if a late quote falls within its tail, or if late anchor quotes invalidate all its ``spare`` returns.
    """
    journal = daily_quote_journal(store, CORRELATION_TABLE)
    state_table = UpsertTable(store, CORRELATION_TABLE)
    is_non_anchor = F.col("asset") != anchor
    with ExitStack() as stack:
        incoming_quotes = stack.enter_context(cached(first_quotes(quotes)))
        journal.append(incoming_quotes)
        anchor_quotes = stack.enter_context(
            cached(journal.read(lists.create_assets_df(store.spark, anchor)))
        )
        compute_tails = partial(
            correlation_tails,
            anchor_days=anchor_quotes,
            lookbacks=lookbacks,
            spare=spare,
        )
        if not state_table.exists():
            state_table.put(compute_tails(journal.read().filter(is_non_anchor)))
            return

        quotes_with_state = stack.enter_context(
            cached(
                _join_state(
                    incoming_quotes.filter(is_non_anchor),
                    state_table,
                    "since",
                    "last_date",
                    "last",
                )
            )
        )
        late_quote_assets = quotes_with_state.filter(
            f"{_precedes_expr('last')} AND (since IS NULL OR date >= since)"
        ).select("asset")
        new_date_quotes = quotes_with_state.filter(
            "last IS NULL OR date > last_date"
        ).select(*incoming_quotes.columns)

        anchor_updates = anchor_quotes.join(
            incoming_quotes, ["asset", "unix_ms", "row_id"], "left_semi"
        )
        (first_updated_day,) = anchor_updates.agg(F.unix_date(F.min("date"))).first()
        # last_date never decreases, so this filter can be pushed down to the scan of all row versions.
        affected_tails = state_table.journal.rows_of(None).filter(
            F.col("last_date") >= F.date_from_unix_date(F.lit(first_updated_day))
        )
        affected_assets = new_date_quotes.select("asset").union(
            affected_tails.select("asset")
        )

        tail_quotes = tails_to_daily_rows(
            state_table.read(affected_assets)
        ).unionByName(new_date_quotes, allowMissingColumns=True)
        updated_tails = stack.enter_context(
            cached(
                compute_tails(tail_quotes.join(late_quote_assets, "asset", "left_anti"))
            )
        )
        recomputed_tails = compute_tails(
            journal.read(
                late_quote_assets.union(
                    updated_tails.filter("is_short").select("asset")
                )
            )
        )
        state_table.put(
            updated_tails.filter("NOT is_short").unionByName(recomputed_tails)
        )


def read_correlations(store: Store) -> DataFrame:
    """Read the shared date count and correlation per coin and lookback, without scanning the price tails."""
    return (
        UpsertTable(store, CORRELATION_TABLE)
        .read()
        .select("asset", F.inline("correlations"))
    )


def _compute_drawdown_levels(daily_quotes: DataFrame) -> DataFrame:
    quote_struct = F.struct(*_DAILY_QUOTE_COLUMNS)
    state = daily_quotes.groupBy("asset").agg(
        F.max(quote_struct).alias("latest"),
        F.max_by(quote_struct, "price").alias("high"),
    )
    levels = state.selectExpr(
        "*",
        "latest.date AS as_of",
        "latest.price AS current_price",
        "high.price AS ath_price",
    )
    return levels.withColumn("percent_drawdown", drawdown("current_price", "ath_price"))


def _join_state(
    daily_quotes: DataFrame, state_table: UpsertTable, *columns: str
) -> DataFrame:
    return daily_quotes.join(
        state_table.read(daily_quotes.select("asset")).select("asset", *columns),
        "asset",
        "left",
    )


def _precedes_expr(quote_col: str) -> str:
    return f"struct(unix_ms, row_id) < struct({quote_col}.unix_ms, {quote_col}.row_id)"
