"""Pack documents into training sequences using shortest-pack-first histogram packing.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Sequences with the same
partial layout are stored as one pattern with a count, so the plan size is bounded by the sequence length
regardless of the number of documents. Each piece is then matched to the plan by its rank among pieces of the same
length. Token IDs are stored and shuffled as 16-bit integers when the vocabulary allows, and upcast in the last step.
"""

import heapq
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerloom.llm.arrays import offsets_of, slice_batches
from tickerloom.llm.fragments import TOKEN_DTYPE
from tickerloom.llm.tokens import (
    get_narrowest_id_type,
    read_tokenizer,
    cast_token_ids,
    tokenize,
)
from tickerloom.runtime import checkpoint, create_small_dataframe

# Approximate number of evenly sized hash buckets used to rank pieces, so frequent lengths do not cause task skew.
RANK_GROUPS = 1 << 14


class Placement(NamedTuple):
    """Assignment of same-length pieces ranked ``first_rank`` to ``last_rank`` to consecutive sequences."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def plan_packs(histogram: dict[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan by assigning lengths, longest first, to the currently shortest pattern.

    If that pattern has no room, create new sequences, each holding as many pieces of that length as fit.
    Each length adds at most three patterns: one from a split and two new ones.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    placements, patterns, num_sequences = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            if patterns and patterns[0][0] + length <= capacity:
                (offset, first_sequence, count), per_sequence = (
                    heapq.heappop(patterns),
                    1,
                )
                if count > remaining:
                    heapq.heappush(
                        patterns,
                        (offset, first_sequence + remaining, count - remaining),
                    )
                    count = remaining
            else:
                per_sequence = min(capacity // length, remaining)
                offset = 0
                first_sequence = num_sequences
                count = remaining // per_sequence
                num_sequences += count
            placements.append(
                Placement(
                    length,
                    rank,
                    rank + count * per_sequence - 1,
                    first_sequence,
                    offset,
                    per_sequence,
                )
            )
            heapq.heappush(
                patterns, (offset + per_sequence * length, first_sequence, count)
            )
            rank += count * per_sequence
    return placements


def split_into_pieces(
    tokenized_df: DataFrame, capacity: int = 2048, id_type: np.dtype = TOKEN_DTYPE
) -> DataFrame:
    """Split ``token_ids`` longer than ``capacity`` into full-length pieces and a remainder; keep the others whole.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``token_ids``. Rows without tokens
    produce no pieces.
    """
    counted_df = tokenized_df.selectExpr(
        "doc_id", "token_ids", f"length(token_ids) DIV {id_type.itemsize} AS doc_tokens"
    )
    piece_expr = f"""struct(
        start, least(doc_tokens - start, {capacity}) AS length,
        substring(token_ids, int(start * {id_type.itemsize}) + 1, {capacity * id_type.itemsize}) AS token_ids)"""
    starts_expr = (
        f"filter(sequence(0, doc_tokens, {capacity}), start -> start < doc_tokens)"
    )
    # Reading a binary column copies it. Bind it to a lambda variable to read it once per document, not per piece.
    inline_expr = f"inline(transform(array(token_ids), token_ids -> transform({starts_expr}, start -> {piece_expr}))[0])"
    pieces_df = counted_df.selectExpr("doc_id", "doc_tokens", inline_expr)
    return pieces_df.select("doc_id", "start", "length", "doc_tokens", "token_ids")


def place_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` on rows with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, and the pieces in each are contiguous from offset 0. Other columns are
    preserved and shuffled once. The layout is independent of the input partitioning, except among pieces with
    null or duplicate document IDs.
    """
    spark = pieces_df.sparkSession
    piece_struct = F.struct("*").alias("piece")
    checkpointed_df = checkpoint(
        pieces_df.drop("sequence_id", "offset").select(
            "length", piece_struct, F.monotonically_increasing_id().alias("row_no")
        )
    )
    histogram = dict(checkpointed_df.groupBy("length").count().take(capacity + 1))
    placements = plan_packs(histogram, capacity)

    # Bucket each length's ranks into as many bands as it has placements, turning the range lookup into an equi-join.
    total = sum(histogram.values())
    band_counts = Counter(placement.length for placement in placements)
    sizes = [
        (length, count * RANK_GROUPS // total + 1, count // band_counts[length])
        for length, count in histogram.items()
    ]
    lengths_df = F.broadcast(
        _create_integer_table(spark, sizes, ["length", "groups", "band_width"])
    )
    plan_df = (
        _create_integer_table(spark, placements, Placement._fields)
        .join(lengths_df, "length")
        .select(
            *Placement._fields,
            F.expr(
                "explode(sequence(first_rank DIV band_width, last_rank DIV band_width)) AS band"
            ),
        )
    )

    ranked_df = _with_rank(checkpointed_df.join(lengths_df, "length")).withColumn(
        "band", F.expr("rank DIV band_width")
    )
    return (
        ranked_df.join(F.broadcast(plan_df), ["length", "band"])
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def pack_documents(
    docs_df: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize, split and pack documents, returning the ``split_into_pieces`` columns plus ``sequence_id`` and ``offset``.

    Every token appears in exactly one piece, as a 32-bit ID. Null or empty text is packed as ``end_id`` alone, and
    long text is split into as many pieces as needed. Rows with null or duplicate document IDs are packed normally.
    Extra columns are ignored, and empty input returns no rows.
    """
    id_type = get_narrowest_id_type(
        read_tokenizer(docs_df.sparkSession, tokenizer_path), end_id
    )
    return _widen_token_ids(
        _tokenize_and_place(docs_df, tokenizer_path, end_id, capacity, id_type), id_type
    )


def pack_sequences(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int,
    capacity: int = 2048,
) -> DataFrame:
    """Pack documents as in ``pack_documents``, then build padded sequences with ``assemble_sequences``."""
    id_type = get_narrowest_id_type(
        read_tokenizer(docs_df.sparkSession, tokenizer_path), end_id, pad_id
    )
    placed_df = _tokenize_and_place(docs_df, tokenizer_path, end_id, capacity, id_type)
    return _widen_token_ids(
        assemble_sequences(placed_df, pad_id, capacity, id_type), id_type
    )


def assemble_sequences(
    placed_df: DataFrame,
    pad_id: int,
    capacity: int = 2048,
    id_type: np.dtype = TOKEN_DTYPE,
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id`` with ``token_ids``, ``doc_ids``, ``starts`` and ``lengths``.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    # A sequence's pieces rarely share a partition, so map-side aggregation before the shuffle would not help.
    grouped = placed_df.repartition("sequence_id").groupBy("sequence_id")
    sequences_df = grouped.agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("filled")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_size = F.expr(
        f"int(IF(bit_count(filled) = 1, filled, {capacity}) * {id_type.itemsize})"
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            token_ids, padded_size, F.lit(np.array(pad_id, id_type).tobytes())
        ).alias("token_ids"),
        *(
            F.col("parts")[name].alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ),
    )


def _tokenize_and_place(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    id_type: np.dtype,
) -> DataFrame:
    return place_pieces(
        split_into_pieces(
            tokenize(docs_df, tokenizer_path, end_id, id_type), capacity, id_type
        ),
        capacity,
    )


def _widen_token_ids(df: DataFrame, id_type: np.dtype) -> DataFrame:
    col_index = df.columns.index("token_ids")

    def widen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            yield batch.set_column(
                col_index,
                batch.field(col_index),
                cast_token_ids(batch["token_ids"], id_type, TOKEN_DTYPE),
            )

    return df if id_type == TOKEN_DTYPE else df.mapInArrow(widen_batches, df.schema)


def _create_integer_table(
    spark: SparkSession, rows: list[tuple], columns: list[str]
) -> DataFrame:
    return create_small_dataframe(
        spark,
        **dict(zip(columns, np.array(rows, np.int64).reshape(-1, len(columns)).T)),
    )


def _with_rank(pieces_df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the position within a hash bucket plus the size of all earlier buckets."""
    bucketed_df = pieces_df.withColumn(
        "group",
        F.expr("pmod(xxhash64(coalesce(piece.doc_id, row_no), piece.start), groups)"),
    )
    # Collects at most RANK_GROUPS rows, plus one per length.
    bucket_sizes = bucketed_df.groupBy("length", "group").count().toArrow()
    length, group, count = map(
        np.asarray,
        bucket_sizes.sort_by([("length", "ascending"), ("group", "ascending")]).columns,
    )
    starts = offsets_of(count)
    rank_offsets = starts[:-1] - starts[np.searchsorted(length, length)]
    offsets_df = F.broadcast(
        create_small_dataframe(
            pieces_df.sparkSession, length=length, group=group, before=rank_offsets
        )
    )
    window = Window.partitionBy("length", "group").orderBy(
        "piece.doc_id", "piece.start", "row_no"
    )
    row_number = F.row_number().over(window)
    return bucketed_df.join(offsets_df, ["length", "group"]).withColumn(
        "rank", F.col("before") + row_number - 1
    )
