"""Parse stock API responses, each an array of daily records with no fixed schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.text import escape_line_breaks, parse_date
from tickerloom.sources.responses import IS_USABLE, parse_bodies

# Maps each history column to its source record field.
BAR_FIELDS = {
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "adj_close": "adjClose",
    "volume": "volume",
}

# Values are parsed as strings so that an unexpected type cannot invalidate a pull. To still distinguish "1.5"
# from 1.5, every JSON string is first prefixed with "s", which no other JSON value starts with.
_JSON_STRING_TAIL_REGEX = r"""((?:[^"\\]++|\\.)*+"?)"""
_PREFIXED_BODY_SQL = f"""regexp_replace(body, r'"{_JSON_STRING_TAIL_REGEX}', '"s$1')"""

_HAS_RECORDS_SQL = "size(response.shistorical) > 0 AND forall(response.shistorical, record -> record IS NOT NULL)"


def classify_stock_pulls(payloads: DataFrame) -> DataFrame:
    """Parse and classify pulls. A pull is usable if ``historical`` is a non-empty array of objects."""
    return parse_bodies(
        payloads,
        "shistorical: ARRAY<MAP<STRING, STRING>>",
        _HAS_RECORDS_SQL,
        "bad_records",
        _PREFIXED_BODY_SQL,
    )


def _explode_records(payloads: DataFrame) -> DataFrame:
    usable_df = classify_stock_pulls(payloads).filter(IS_USABLE)
    return usable_df.select(
        "asset",
        "fetched_at",
        "pull_id",
        F.posexplode("response.shistorical").alias("record_no", "record"),
    )


def _get_field(name: str) -> Column:
    return F.col("record")[f"s{name}"]


def _strip_string_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(2))


def _to_json_text(value: Column) -> Column:
    string_json = F.to_json(_strip_string_prefix(value).cast("variant"))
    non_string_json = F.regexp_replace(value, f'"s{_JSON_STRING_TAIL_REGEX}', '"$1')
    return F.coalesce(
        F.when(value.startswith("s"), string_json).otherwise(non_string_json),
        F.lit("null"),
    )


def _parse_numeric_field(name: str) -> Column:
    return _get_field(name).try_cast("double")


def _parse_trade_date() -> Column:
    return parse_date(F.substring(_get_field("date"), 2, 10))


def parse_stock_records(payloads: DataFrame) -> DataFrame:
    """Parse each record of the usable pulls into a typed bar. ``trade_date`` is null if missing or invalid.

    Unknown fields are preserved in ``extra_fields``, with each value as JSON text.
    """
    known_keys = [f"s{name}" for name in ("date", *BAR_FIELDS.values())]
    extra_entries = F.transform(
        F.array_except(F.map_keys("record"), F.lit(known_keys)),
        lambda name: F.struct(
            _strip_string_prefix(name), _to_json_text(F.col("record")[name])
        ),
    )
    has_invalid_date = F.isnull(_parse_trade_date()) & F.map_contains_key(
        "record", "sdate"
    )
    return _explode_records(payloads).select(
        "asset",
        "pull_id",
        "record_no",
        F.when(has_invalid_date, _to_json_text(_get_field("date"))).alias("date_field"),
        _parse_trade_date().alias("trade_date"),
        *[
            _parse_numeric_field(field).alias(column)
            for column, field in BAR_FIELDS.items()
        ],
        F.map_from_entries(extra_entries).alias("extra_fields"),
    )


def build_stock_history(records: DataFrame) -> DataFrame:
    """Build history rows from each pull's dated records, numbered from 0 by date and then by array position."""
    date_window = Window.partitionBy("pull_id").orderBy("trade_date", "record_no")
    row_id = (F.row_number().over(date_window) - 1).cast("bigint")
    return records.filter("trade_date IS NOT NULL").select(
        "asset",
        row_id.alias("row_id"),
        "trade_date",
        *BAR_FIELDS,
        "pull_id",
        "extra_fields",
    )


def build_record_cells(payloads: DataFrame) -> DataFrame:
    """Format each usable pull as rows of string ``cells``: a header with a null ``trade_date``, and its dated records.

    The columns are the date, the numeric bar fields and then any extra fields, as found in any record. Extra fields keep
    strings as is and other values as JSON. Line breaks are escaped, since history files are read line by line.
    """
    numeric_keys = [f"s{name}" for name in BAR_FIELDS.values()]
    record_keys = F.expr(
        "flatten(transform(response.shistorical, record -> map_keys(record)))"
    )
    ordered_keys = F.array_union(
        F.array_prepend(F.array_intersect(F.lit(numeric_keys), record_keys), "sdate"),
        record_keys,
    )

    def format_cell(name: Column) -> Column:
        value = F.col("record")[name]
        return (
            F.when(F.isnull("record"), escape_line_breaks(_strip_string_prefix(name)))
            .when(name == "sdate", F.col("trade_date").cast("string"))
            .when(name.isin(numeric_keys), value.try_cast("double").cast("string"))
            .when(
                value.startswith("s"), escape_line_breaks(_strip_string_prefix(value))
            )
            .when(value.isNotNull(), escape_line_breaks(_to_json_text(value)))
        )

    header_and_records = F.expr("concat(array(NULL), response.shistorical)")
    return (
        classify_stock_pulls(payloads)
        .filter(IS_USABLE)
        .withColumn("names", ordered_keys)
        .select(
            "asset",
            "names",
            F.posexplode(header_and_records).alias("record_no", "record"),
        )
        .withColumn("trade_date", _parse_trade_date())
        .filter("record IS NULL OR trade_date IS NOT NULL")
        .select(
            "asset",
            "trade_date",
            "record_no",
            F.transform("names", format_cell).alias("cells"),
        )
    )


def extract_closes(payloads: DataFrame) -> DataFrame:
    """Return the close price of the first record for each usable pull and trade date."""
    return (
        _explode_records(payloads)
        .withColumns(
            {
                "trade_date": _parse_trade_date(),
                "close_price": _parse_numeric_field("close"),
            }
        )
        .filter("trade_date IS NOT NULL")
        .groupBy("pull_id", "asset", "fetched_at", "trade_date")
        .agg(F.min_by("close_price", "record_no").alias("close_price"))
    )


def profile_record_fields(payloads: DataFrame) -> DataFrame:
    """Count, per symbol and field name, the records in which the field is present, null, numeric or absent.

    To avoid shuffling bodies, duplicate pulls are counted too, and each pull's counts are divided by its number of copies.
    """
    # Add a null field name to every record to count records and pull copies in the same pass.
    field_names = F.expr("array_union(map_keys(record), array(CAST(NULL AS STRING)))")
    value = F.expr("record[name]")
    count_exprs = {
        "present": F.count("*"),
        "null_values": F.count_if(F.isnull(value)),
        "numeric_values": F.count_if(value.rlike(r'\A[-\d"]')),
    }
    counts_df = (
        _explode_records(payloads)
        .withColumn("name", F.explode(field_names))
        .groupBy(
            "pull_id", "asset", _strip_string_prefix(F.col("name")).alias("field_name")
        )
        .agg(
            F.expr("count_if(record_no = 0) AS in_first"),
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .withColumn("copies", F.max("in_first").over(Window.partitionBy("pull_id")))
        .groupBy("asset", "field_name")
        .agg(*[F.expr(f"sum({name} DIV copies) AS {name}") for name in count_exprs])
    )
    absent_count = F.max("present").over(Window.partitionBy("asset")) - F.col("present")
    return counts_df.withColumn("absent", absent_count).filter("field_name IS NOT NULL")
