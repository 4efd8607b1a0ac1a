"""Parse coin API responses, which contain three series of [unix_ms, value] points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import utc_text
from tickerloom.sources.responses import IS_USABLE, parse_bodies

# History column -> response field that holds its series.
SERIES_FIELDS = {
    "price": "prices",
    "market_cap": "market_caps",
    "volume": "total_volumes",
}


def parse_coin_pulls(payloads: DataFrame) -> DataFrame:
    """Parse and classify pulls. A pull is usable if all three series are arrays of points."""
    fields = ", ".join(f"{key}: ARRAY<ARRAY<DOUBLE>>" for key in SERIES_FIELDS.values())
    has_valid_points = " AND ".join(
        f"forall(response.{key}, point -> point IS NOT NULL AND size(point) <= 2)"
        for key in SERIES_FIELDS.values()
    )
    return parse_bodies(payloads, fields, has_valid_points, "bad_series")


def explode_series(pulls: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Explode each parsed pull into one row per timestamp present in all the requested series.

    Points without a timestamp are dropped, and duplicate timestamps keep their first point.
    A single aggregation replaces joins between the series. Points with the same array index and timestamp, which is
    nearly all of them, enter the aggregation as one row.
    """
    series_df = pulls.select(
        *keys,
        *[
            F.col(f"response.{SERIES_FIELDS[column]}").alias(column)
            for column in columns
        ],
    )
    timestamp_exprs = {
        f"{column}_ms": F.expr(f"try_cast(get(points.{column}, 0) AS BIGINT)")
        for column in columns
    }
    first_ts_col, *other_ts_cols = timestamp_exprs
    points_df = (
        series_df.select(
            *keys, F.posexplode(F.arrays_zip(*columns)).alias("point_no", "points")
        )
        .withColumns(
            timestamp_exprs
            | {column: F.get(f"points.{column}", 1) for column in columns}
        )
        .withColumn(
            "unix_ms",
            F.explode(
                F.array(
                    first_ts_col,
                    *[F.nullif(ts_col, first_ts_col) for ts_col in other_ts_cols],
                )
            ),
        )
        .filter("unix_ms IS NOT NULL")
    )
    first_values = [
        F.expr(
            f"min_by({column}, IF({column}_ms = unix_ms, point_no, NULL)) AS {column}"
        )
        for column in columns
    ]
    is_shared = F.expr(
        " AND ".join(f"bool_or({ts_col} <=> unix_ms)" for ts_col in timestamp_exprs)
    ).alias("is_shared")
    return (
        points_df.groupBy(*keys, "unix_ms")
        .agg(*first_values, is_shared)
        .filter("is_shared")
        .drop("is_shared")
    )


def as_history(rows: DataFrame) -> DataFrame:
    """Project rows to the history schema. Rows must be unique per coin and timestamp, so no tiebreaker is needed."""
    return rows.select(
        "asset",
        "unix_ms",
        *SERIES_FIELDS,
        utc_text("unix_ms").alias("utc_text"),
        "pull_id",
        F.expr("0L AS row_id"),
    )


def parse_coin_history(payloads: DataFrame) -> DataFrame:
    """Parse the usable pulls into history rows."""
    return as_history(
        explode_series(
            parse_coin_pulls(payloads).filter(IS_USABLE),
            ["pull_id", "asset"],
            list(SERIES_FIELDS),
        )
    )


def audit_coin_pulls(payloads: DataFrame) -> DataFrame:
    """Return each pull's status and its counts of matched and unmatched timestamps across the three series."""
    timestamp_exprs = {
        key: F.expr(
            f"IF({IS_USABLE}, transform(response.{key}, p -> try_cast(get(p, 0) AS BIGINT)), NULL)"
        )
        for key in SERIES_FIELDS.values()
    }
    all_timestamps = F.concat(*timestamp_exprs)
    shared_timestamps = F.array_intersect(
        F.array_intersect("prices", "market_caps"), "total_volumes"
    )
    counts_df = (
        parse_coin_pulls(payloads)
        .withColumns(timestamp_exprs)
        .select(
            "pull_id",
            "asset",
            "status",
            F.array_size(all_timestamps).cast("bigint").alias("points"),
            F.array_size(F.array_compact(shared_timestamps))
            .cast("bigint")
            .alias("joined_rows"),
            F.array_size(F.array_compact(F.array_distinct(all_timestamps))).alias(
                "timestamps"
            ),
        )
    )
    unmatched_count = F.expr("timestamps - joined_rows")
    return (
        counts_df.withColumn("lost_timestamps", unmatched_count)
        .drop("timestamps")
        .distinct()
    )
