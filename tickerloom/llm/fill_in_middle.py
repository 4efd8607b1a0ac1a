"""Fill-in-the-middle (FIM): move a random span of each document to the end, so that a model learns to infill.

The two formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022)::

    psm   <P> prefix <S> suffix <M> middle
    spm   <S> suffix <P> prefix <M> middle

All randomness derives from a hash of the seed and the id, so output is deterministic across task retries and clusters.
Each task stores its unit boundaries in a ``BoundarySet``: two rank queries count a document's units, and two select
queries find its split points. Only these offsets return to the JVM, which assembles the text. No shuffle is needed.
"""

from collections.abc import Callable
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import SLICE_BYTES, from_binary, is_whitespace, row_slices
from tickerloom.llm.boundary_sets import BoundarySet
from tickerloom.llm.frames import sanitize_text

# Unit -> predicate marking the last byte of each unit in UTF-8 text. A word includes its trailing whitespace.
UNIT_END_PREDICATES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "line": lambda data: data == ord("\n"),
    "word": lambda data: is_whitespace(data) & ~is_whitespace(np.roll(data, -1)),
    "character": lambda data: np.roll(data, -1) & 0xC0 != 0x80,
}

FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLIT_COLUMNS = ("n_units", "prefix_chars", "middle_chars")


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` if sentinels contain or overlap one another, which would make parsing ambiguous."""
        is_nested = any(left in right for left, right in permutations(self, 2))
        pairs = product(self, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                f"No sentinel may contain another, or end as one begins: {tuple(self)}."
            )


def fill_in_middle(
    docs: DataFrame,
    seed: int = 0,
    unit: str = "line",
    fim_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split each text at two of its ``n_units`` + 1 boundaries, sampled uniformly, and reorder the three parts.

    Returns one row per input row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (in code
    points), and the new ``text``. ``fim_percent`` of the documents are transformed, and ``spm_percent`` of those use
    the 'spm' format. Untransformed documents are 'plain': their text is unchanged and both lengths are null.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Long texts are split as a
    whole, and parts may be empty. Rows with the same id, including null, get the same random draws, so duplicate rows
    produce identical results. Extra columns are ignored, and empty input returns no rows.
    """
    if unit not in UNIT_END_PREDICATES:
        raise ValueError(
            f"There is no unit {unit!r}. The units are: {', '.join(UNIT_END_PREDICATES)}."
        )
    sentinels.check()

    @F.arrow_udf(f"STRUCT<{', '.join(f'{name}: BIGINT' for name in _SPLIT_COLUMNS)}>")
    def compute_splits(texts: pa.Array, draw_a: pa.Array, draw_b: pa.Array) -> pa.Array:
        draws = np.stack([draw_a, draw_b])
        splits = np.empty((len(_SPLIT_COLUMNS), len(texts)), np.int64)
        for rows in row_slices(from_binary(texts)[1], SLICE_BYTES):
            splits[:, rows] = find_split_points(texts[rows], draws[:, rows], unit)
        return pa.StructArray.from_arrays(list(splits), _SPLIT_COLUMNS)

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    draw_a, draw_b, fim_draw, spm_draw = (
        F.conv(digest.substr(i, 8), 16, 10).cast("bigint") for i in range(1, 33, 8)
    )
    text = F.col("text")
    has_sentinel = F.greatest(*map(text.contains, sentinels))
    is_plain = (text == "") | has_sentinel | (fim_draw % 100 >= fim_percent)
    fim_format = (
        F.when(is_plain, "plain")
        .when(spm_draw % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    df = texts.withColumns(
        {"form": fim_format, "cuts": compute_splits(text, draw_a, draw_b)}
    ).select("*", "cuts.*")

    parts = {
        "prefix": F.expr("left(text, int(prefix_chars))"),
        "middle": F.expr("substr(text, int(prefix_chars + 1), int(middle_chars))"),
        "suffix": F.expr("substr(text, int(prefix_chars + middle_chars + 1))"),
    }

    def build_text(order: tuple[str, ...]) -> Column:
        return F.concat(
            *(
                segment
                for name in order
                for segment in (F.lit(getattr(sentinels, name)), parts[name])
            )
        )

    lengths = [
        F.expr(f"IF(form = 'plain', NULL, {name}) AS {name}")
        for name in _SPLIT_COLUMNS[1:]
    ]
    return df.select(
        "doc_id",
        "n_units",
        "form",
        *lengths,
        _switch_on_format(F.col("form"), build_text, text).alias("text"),
    )


def restore_original_text(
    text: Column, fim_format: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text using only the transformed text and its FIM format."""

    def restore_order(order: tuple[str, ...]) -> Column:
        parts, remaining = {}, text
        for name in reversed(order):
            parts[name] = F.substring_index(remaining, getattr(sentinels, name), -1)
            remaining = F.substring_index(remaining, getattr(sentinels, name), 1)
        return F.concat(parts["prefix"], parts["middle"], parts["suffix"])

    return _switch_on_format(fim_format, restore_order, text)


def find_split_points(
    texts: pa.Array, draws: np.ndarray, unit: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's unit count and prefix and middle lengths in code points, given two rows of random draws."""
    data, offsets = from_binary(texts)
    unit_bounds, char_bounds = (
        _unit_boundaries(data, offsets, unit_name) for unit_name in (unit, "character")
    )
    starts = unit_bounds.rank(offsets)
    n_units = np.diff(starts)
    split_offsets = unit_bounds.select(
        (starts[:-1] + np.sort(draws % (n_units + 1), axis=0)).ravel()
    )
    start, prefix_end, middle_end = char_bounds.rank(
        np.concatenate([offsets[:-1], split_offsets])
    ).reshape(3, -1)
    return n_units, prefix_end - start, middle_end - prefix_end


def _unit_boundaries(data: np.ndarray, offsets: np.ndarray, unit: str) -> BoundarySet:
    """Return the byte offsets of unit boundaries, including the start and end of every text."""
    is_boundary = np.append(True, UNIT_END_PREDICATES[unit](data))
    is_boundary[offsets] = True
    return BoundarySet(is_boundary)


def _switch_on_format(
    fim_format: Column, build: Callable[[tuple[str, ...]], Column], default: Column
) -> Column:
    return F.coalesce(
        *(
            F.when(fim_format == name, build(order))
            for name, order in FIM_FORMATS.items()
        ),
        default,
    )
