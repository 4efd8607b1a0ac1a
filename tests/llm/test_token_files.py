import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows, random_text
from tickerloom.llm.fragments import TOKEN_DTYPE
from tickerloom.llm.queries import token_file_digests
from tickerloom.llm.token_files import (
    TokenSequences,
    read_token_files,
    write_token_files,
)
from tickerloom.llm.tokens import get_tokenizer_path


@pytest.mark.parametrize(
    "end_id, length, shard_tokens, width",
    [(2, 7, 300, 16), (70_000, 2048, 1 << 27, 32)],
)
def test_round_trip_preserves_all_token_ids_in_order(
    spark, as_if_large, tmp_path, library_ids, end_id, length, shard_tokens, width
):
    rows = (
        edge_case_rows()
        + [(100 + n, random_text(n, n % 50)) for n in range(200)]
        + [(50, random_text(9, 250_000))]
    )
    output_dir = str(tmp_path / "token files")

    manifest = write_token_files(
        make_documents_df(spark, rows),
        output_dir,
        get_tokenizer_path(),
        end_id,
        length,
        shard_tokens,
    ).collect()

    loaded_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    ids = [np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist() for row in loaded_rows]
    assert [row.doc_id for row in loaded_rows] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in loaded_rows] == np.cumsum([0, *map(len, ids)])[
        :-1
    ].tolist()
    assert Counter(
        (row.doc_id, *doc_tokens) for row, doc_tokens in zip(loaded_rows, ids)
    ) == Counter((doc_id, *library_ids(text), end_id) for doc_id, text in rows)

    sequences = list(TokenSequences(output_dir))
    assert {(len(values), len(mask)) for values, mask in sequences} == {
        (length, length)
    }
    assert [
        token for values, mask in sequences for token in values.filter(mask).to_pylist()
    ] == sum(ids, [])
    assert 1 < len(manifest) >= sum(mask.false_count > 0 for _, mask in sequences)
    schema = pa.ipc.open_stream(f"{output_dir}/{manifest[0].file}").schema
    assert (
        schema.field("input_ids").type.list_size,
        schema.field("input_ids").type.value_type.bit_width,
    ) == (length, width)


def test_random_access_is_zero_copy_and_ignores_files_from_failed_tasks(
    spark, tmp_path, library_ids
):
    write_token_files(
        make_documents_df(spark, [(1, random_text(1, 5000))]),
        str(tmp_path),
        get_tokenizer_path(),
        2,
        sequence_length=64,
    )
    # Simulate a corrupt shard left behind by a failed task.
    (tmp_path / "shards" / "000000-0000-lost.arrows").write_bytes(b"half a file")
    sequences = TokenSequences(str(tmp_path))
    allocated_before = pa.total_allocated_bytes()

    ids, _ = sequences[100]

    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        ids.to_numpy(zero_copy_only=True).tolist()
        == library_ids(random_text(1, 5000))[6400:6464]
    )
    assert read_token_files(spark, str(tmp_path)).count() == 1


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    assert write_token_files(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert len(TokenSequences(str(tmp_path))) == 0
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 2
        )


def test_sample_documents_match_reference_tokenizer(
    spark, sample_corpus, sample_rows, library_ids
):
    expected, start = Counter(), 0
    for doc_id, text in sorted(sample_rows):
        ids = [*library_ids(text), 2]
        expected[
            doc_id, start, len(ids), zlib.crc32(np.array(ids, TOKEN_DTYPE).tobytes())
        ] += 1
        start += len(ids)

    assert to_multiset(token_file_digests(spark, sample_corpus)) == expected
