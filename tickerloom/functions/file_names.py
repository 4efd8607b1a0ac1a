"""Encode and decode the asset in history file names, ``<market>_history_24h_<asset>.csv``.

Asset names are left unchanged where possible. Names containing a slash, colon or NUL, which Spark's file systems
reject, are prefixed with ``~~`` and URL-encoded with ``~`` in place of ``%``. So are names that already look encoded.
Names that exceed the file name length limit are shortened, and the full name is stored in the ``_long_names`` lookup
table next to the files.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_NAMES_DIR = "_long_names"

_FORBIDDEN_CHARS_PATTERN = r"[/:\x00]"
_ENCODED_NAME_PATTERN = r"\A~~[\w.+~-]*~(00|2F|3A|7E)[\w.+~-]*\z"
_MAX_FILE_NAME_BYTES = 255


def encode_asset() -> Column:
    encoded = F.expr(
        "concat('~~', replace(replace(url_encode(asset), '*', '%2A'), '%', '~'))"
    )
    return F.when(
        F.col("asset").rlike(f"{_FORBIDDEN_CHARS_PATTERN}|{_ENCODED_NAME_PATTERN}"),
        encoded,
    ).otherwise(F.col("asset"))


def is_file_name_too_long(market: str) -> Column:
    return F.octet_length(encode_asset()) > _MAX_FILE_NAME_BYTES - len(
        f"{market}_history_24h_.csv"
    )


def asset_in_file_name(market: str) -> Column:
    shortened = F.concat(
        F.substring(F.regexp_replace("asset", r"[^\w.-]", ""), 1, 60),
        F.lit("~"),
        F.sha1("asset"),
    )
    return F.when(is_file_name_too_long(market), shortened).otherwise(encode_asset())


def decode_asset(encoded: Column) -> Column:
    """Decode the asset part of a file name. Shortened names are returned unchanged."""
    decoded = F.try_url_decode(
        F.replace(F.substr(encoded, F.lit(3)), F.lit("~"), F.lit("%"))
    )
    return F.coalesce(F.when(encoded.rlike(_ENCODED_NAME_PATTERN), decoded), encoded)
