"""Allow or block pages by URL, using only DataFrame functions.

A small set of host and path rules takes precedence. All other URLs are checked against a block list of any size. A
blocked Bloom filter of the list rules out nearly all of them without a shuffle. Only the candidate matches are
shuffled to an exact hash join, which removes the false positives.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.frames import look_up
from tickerloom.runtime import checkpoint

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word of its block.
_WORDS_PER_BLOCK = 8

# Caps the broadcast filter's bit array at 64 MB. A longer list sends more false positives to the join.
MAX_BLOCKS = 1 << 20

# Query parameters that only track the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|ref|fbclid|gclid|msclkid|mc_cid|mc_eid)(=|$)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def extract_url_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_url_path(url: Column | str) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default ports, fragment and tracking parameters, along with empty and
    dot path segments. The path is percent-decoded, and the remaining query parameters are sorted.
    """
    host = F.regexp_replace(
        extract_url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = F.coalesce(
        F.try_url_decode(F.replace(extract_url_path(url), F.lit("+"), F.lit("%2B"))),
        extract_url_path(url),
    )
    segments = F.filter(F.split(path, "/"), lambda segment: ~segment.isin("", "."))
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), _apply_path_segment
    )
    canonical_segments = F.when(path.contains(".."), resolved_segments).otherwise(
        segments
    )
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(
        host != "", F.concat_ws("?", F.concat_ws("/", host, canonical_segments), query)
    )


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: float = 16,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` for each page.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, a page is blocked
    when its canonical URL equals that of a ``url`` in ``block_list``. ``bits_per_url`` sizes the Bloom filter and
    never changes a verdict; 16 gives a false positive rate of about 0.1% before the exact join.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed; in the block list it is ignored.
    IDs are passed through, so null IDs and duplicate pages are preserved, and duplicate block list entries add no
    rows. Long URLs are compared in full, and the HTML is never read. Extra columns are ignored. Empty input gives
    empty output, and an empty block list blocks nothing.
    """
    listed = checkpoint(
        block_list.select(canonical_url("url").alias("canonical_url")).distinct()
    ).dropna()
    num_blocks = min(
        int(listed.count() * bits_per_url) // (64 * _WORDS_PER_BLOCK) + 1, MAX_BLOCKS
    )

    parsed = pages.select(
        "page_id",
        extract_url_host("url").alias("host"),
        extract_url_path("url").alias("path"),
        canonical_url("url").alias("canonical_url"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    probed = checkpoint(
        probe_bloom_filter(parsed, build_bloom_filter(listed, num_blocks), num_blocks)
    )
    block_list_lookup = listed.withColumn("listed", F.lit(True))
    candidates = look_up(
        probed.filter("possible"),
        block_list_lookup,
        ["canonical_url"],
        "row_no",
        "left",
        strategy="shuffle_hash",
    )
    checked = candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    ).fillna({"listed": False})
    return checked.withColumn("fit", _match_longest_rule(rules)).selectExpr(
        "page_id",
        "host",
        "path",
        "fit.rule",
        "coalesce(fit.verdict, IF(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "listed",
    )


def build_bloom_filter(listed: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter on ``canonical_url``, with one row of 64-bit words per non-empty block."""
    block, bit_masks = _hash_to_block_and_bits(num_blocks)
    return listed.groupBy(block.alias("block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add a ``possible`` column, which is false only if ``canonical_url`` is definitely not in the block list."""
    block, bit_masks = _hash_to_block_and_bits(num_blocks)
    all_bits_set = reduce(
        and_, (F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items())
    )
    might_contain = F.coalesce(all_bits_set, F.lit(False)) & F.isnotnull(
        "canonical_url"
    )
    probed = rows.join(F.broadcast(bloom_filter), block == F.col("block"), "left")
    return probed.select(*rows.columns, might_contain.alias("possible"))


def _hash_to_block_and_bits(num_blocks: int) -> tuple[Column, dict[str, Column]]:
    """Return the block index from one hash, and each word's bit mask from six bits of a second hash."""
    mask_template = (
        "shiftleft(1L, int(shiftright(xxhash64('bits', canonical_url), {}) & 63))"
    )
    bit_masks = {
        f"word_{word}": F.expr(mask_template.format(6 * word))
        for word in range(_WORDS_PER_BLOCK)
    }
    return F.pmod(F.xxhash64("canonical_url"), F.lit(num_blocks)), bit_masks


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _apply_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
    return F.when(segment == "..", parent).otherwise(F.array_append(path, segment))
