"""Strict string parsers. Spark's built-in casts also accept padding, suffixes and partial dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Matches a comma and the following field. An unclosed quote extends to the end of the line.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'
_NEEDS_QUOTING_PATTERN = '[,"\r\n]'

_LINE_BREAK_ESCAPES = {"\r": r"\r", "\n": r"\n"}


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return _null_unless_matches(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent, returning null if invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    return _null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_date_from_timestamp(text: Column) -> Column:
    """Extract the date from a yyyy-MM-dd HH:mm:ss string, returning null if invalid."""
    return _null_unless_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}").try_cast(
        "date"
    )


def split_csv_line(line: Column | str) -> Column:
    """Split a line on commas outside double quotes. Fields keep their quotes and padding."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(F.contains(line, F.lit('"')), quote_aware_fields).otherwise(
        F.split(line, ",")
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing double quotes from a CSV field and unescape embedded quotes."""
    unquoted = F.replace(
        F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def format_csv_line(cells: Column | str) -> Column:
    """Format a string array as a CSV line, quoting only where needed. Nulls become empty cells."""
    cells_col = F.col(cells) if isinstance(cells, str) else cells

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike(_NEEDS_QUOTING_PATTERN), quoted).otherwise(cell)

    # Check the whole line first, so most lines skip the per-cell regex.
    needs_quotes = F.array_join(cells, "").rlike(_NEEDS_QUOTING_PATTERN)
    return F.array_join(
        F.when(needs_quotes, F.transform(cells, quote_if_needed)).otherwise(cells_col),
        ",",
        "",
    )


def escape_line_breaks(text: Column | str) -> Column:
    r"""Escape backslashes and replace line breaks with ``\r`` and ``\n``, so the string fits on one line."""
    for char, escaped in {"\\": r"\\", **_LINE_BREAK_ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def unescape_line_breaks(text: Column | str) -> Column:
    """Restore a string escaped by ``escape_line_breaks``."""

    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _LINE_BREAK_ESCAPES.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(char))
        return segment

    return F.array_join(F.transform(F.split(text, r"\\{2}"), unescape_segment), "\\")
