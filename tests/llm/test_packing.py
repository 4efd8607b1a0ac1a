import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm.fragments import TOKEN_DTYPE
from tickerloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_sequences,
    place_pieces,
    plan_packs,
)
from tickerloom.llm.queries import packed_pieces
from tickerloom.llm.tokens import get_tokenizer_path


def reference_pack_sizes(lengths, capacity):
    """Return the sorted pack sizes from worst-fit decreasing bin packing, placing one piece at a time."""
    packs = []
    for length in sorted(lengths, reverse=True):
        packs.sort()
        if packs and packs[0] + length <= capacity:
            packs[0] += length
        else:
            packs.append(length)
    return sorted(packs)


def validated_sequence_lengths(pieces):
    """Assert that sequence IDs and offsets are contiguous and return the sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert set(sequence_lengths) == set(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
def test_histogram_plan_matches_reference_packing(histogram):
    sequence_lengths = Counter()
    for placement in plan_packs(histogram, 32):
        for i in range(placement.last_rank - placement.first_rank + 1):
            sequence_lengths[
                placement.first_sequence + i // placement.per_sequence
            ] += placement.length

    assert sorted(sequence_lengths.values()) == reference_pack_sizes(
        Counter(histogram).elements(), 32
    )


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(
            plan_packs(
                {length: 10**12 // (length + 300) for length in range(1, 2049)}, 2048
            )
        )
        < 30_000
    )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, library_ids):
    rows = (
        edge_case_rows()
        + [(100 + n, random_text(n % 3 and n, n % 3 and n % 40)) for n in range(600)]
        + [(99, " a" * 127)]
    )

    packed_df = pack_documents(
        make_documents_df(spark, rows), get_tokenizer_path(), end_id=1, capacity=64
    )

    pieces = packed_df.collect()
    expected = Counter(
        (
            doc_id,
            start,
            len(ids[start : start + 64]),
            len(ids),
            np.array(ids[start : start + 64], TOKEN_DTYPE).tobytes(),
        )
        for doc_id, ids in ((doc_id, [*library_ids(text), 1]) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    assert Counter(piece[:5] for piece in pieces) == expected
    assert validated_sequence_lengths(pieces) == reference_pack_sizes(
        [piece.length for piece in pieces], 64
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=0, capacity=64).collect()
    }
    assert all(
        sequences[p.sequence_id].token_ids[4 * p.offset :].startswith(p.token_ids)
        for p in pieces
    )


@pytest.mark.parametrize(
    "words, padded", [(3, [257] * 3 + [1]), (4, [257] * 4 + [1] + [9] * 11)]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, padded):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, " a" * words)]),
        get_tokenizer_path(),
        end_id=1,
        capacity=16,
    )

    assert (
        np.frombuffer(
            assemble_sequences(packed_df, pad_id=9, capacity=16).first().token_ids,
            TOKEN_DTYPE,
        ).tolist()
        == padded
    )


@pytest.mark.parametrize("pad_id, id_bytes", [(9, 2), (1 << 16, 4)])
def test_token_ids_are_shuffled_in_narrowest_dtype_and_output_as_32_bit(
    spark, monkeypatch, pad_id, id_bytes
):
    widths = []

    def spy_place_pieces(pieces, capacity):
        widths.extend(len(piece.token_ids) / piece.length for piece in pieces.collect())
        return place_pieces(pieces, capacity)

    monkeypatch.setattr("tickerloom.llm.packing.place_pieces", spy_place_pieces)
    docs = make_documents_df(spark, [(1, " a" * 19), (2, " a")])

    full_seq, padded_seq = sorted(
        pack_sequences(
            docs, get_tokenizer_path(), 0xFFFF, pad_id, capacity=16
        ).collect()
    )

    assert widths == [id_bytes] * 3
    assert np.frombuffer(full_seq.token_ids, TOKEN_DTYPE).tolist() == [257] * 16
    assert (
        np.frombuffer(padded_seq.token_ids, TOKEN_DTYPE).tolist()
        == [257] * 3 + [0xFFFF, 257, 0xFFFF] + [pad_id] * 10
    )
    assert (padded_seq.doc_ids, padded_seq.starts, padded_seq.lengths) == (
        [1, 2],
        [16, 0],
        [4, 2],
    )


def test_placement_is_independent_of_partitioning(spark):
    pieces = spark.range(50_000).selectExpr(
        "id AS doc_id", "0 AS start", "IF(id % 3 = 0, 7, 1 + id * id % 100) AS length"
    )

    assert to_multiset(place_pieces(pieces, 100)) == to_multiset(
        place_pieces(pieces.repartition(5), 100)
    )
    with pytest.raises(ValueError, match="length from 1 to 50"):
        place_pieces(pieces, 50)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        make_documents_df(spark, []), get_tokenizer_path(), end_id=1
    ).isEmpty()


def test_query_packs_token_ids_not_just_checksums(spark, sample_corpus, monkeypatch):
    input_columns = []

    def spy_place_pieces(pieces, capacity):
        input_columns.extend(pieces.columns)
        return place_pieces(pieces, capacity)

    monkeypatch.setattr("tickerloom.llm.packing.place_pieces", spy_place_pieces)

    pieces = packed_pieces(spark, sample_corpus)

    assert "token_ids" in input_columns
    assert pieces.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]


def test_sample_documents_pack_with_little_padding(
    spark, sample_corpus, sample_rows, library_ids
):
    ids = {
        doc_id: np.array([*library_ids(text), 1], TOKEN_DTYPE)
        for doc_id, text in sample_rows
    }

    pieces = packed_pieces(spark, sample_corpus).collect()

    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes())
        for p in pieces
    )
    assert sum(validated_sequence_lengths(pieces)) == sum(map(len, ids.values()))
    assert max(validated_sequence_lengths(pieces)) <= 2048
    assert np.mean(validated_sequence_lengths(pieces)) > 0.99 * 2048
