import hashlib
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import to_multiset, make_documents_df, edge_case_rows
from tickerloom.llm import bpe
from tickerloom.llm.fragments import TOKEN_DTYPE, FragmentCache
from tickerloom.llm.queries import bpe_round_trip
from tickerloom.llm.tokens import library_encoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"''  \n\t\r\x0b\x1c\x85\u00a0\u3000stdmS1²!.é漢😀\x00",
    "re",
    "ve",
    "ll",
    " the",
    "<|endoftext|>",
    "<|end",
    "aaaa",
]
TEXT_STRATEGY = st.one_of(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    st.text(max_size=30),
)


def packed(ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


@pytest.fixture(scope="module", params=[bpe.Encoder, library_encoder])
def encoder(request):
    return request.param(Path(get_tokenizer_path()).read_text())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_fragment_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        packed(library_ids(text)) for text in texts
    ]


def test_encodes_long_words_and_wide_unicode_range(encoder, library_ids):
    rng = random.Random(3)
    chars = [
        chr(code_point)
        for code_point in range(0x32000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "a" * 100_001,
        " " * 5000 + "x",
        "=" * 777,
        "".join(rng.choices("etaoinshr", k=50_000)),
        "a".join(chars),
    ]

    assert encoder(pa.array(texts)).to_pylist() == [
        packed(library_ids(text)) for text in texts
    ]


def test_forced_cuts_split_words_only_at_token_boundaries(library, library_ids):
    text = "天地玄黄宇宙洪荒日月盈昃qxzjqvkzqj"
    token_ends = set(
        np.cumsum(
            [len(library.id_to_token(token_id)) for token_id in library_ids(text)]
        )
    )

    cut_mask = bpe.Encoder(Path(get_tokenizer_path()).read_text()).forced_cuts(
        np.frombuffer(text.encode(), np.uint8)
    )

    assert cut_mask.sum() > 5
    assert set(np.flatnonzero(cut_mask) + 1) <= token_ends


def test_cache_eviction_does_not_change_results():
    cache_misses = []

    def encode_bytes_as_tokens(fragments):
        cache_misses.extend(fragments.to_pylist())
        return pa.array([packed(list(fragment)) for fragment in fragments.to_pylist()])

    cache = FragmentCache(encode_bytes_as_tokens, capacity_bytes=2000)
    rng = np.random.default_rng(1)
    for _ in range(50):
        data = rng.integers(0, 20, 100, dtype=np.uint8)
        assert cache.encode(
            data, np.array([0, 100]), np.arange(101) % 2 == 0
        ).to_pylist() == [packed(data)]
    assert len(set(cache_misses)) < len(cache_misses) < 50 * 50


def test_edge_case_rows_round_trip(spark, library_ids):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, edge_case_rows()), get_tokenizer_path()),
        get_tokenizer_path(),
    )

    assert to_multiset(decoded_df) == Counter(
        (doc_id, packed(library_ids(text)), text or "")
        for doc_id, text in edge_case_rows()
    )
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), get_tokenizer_path()),
        get_tokenizer_path(),
    ).isEmpty()


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, library):
    rng = random.Random(4)
    rows = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(n % 12)]
        for n in range(300)
    ]
    encoded_df = spark.createDataFrame(
        [*((n, packed(ids), "old") for n, ids in enumerate(rows)), (-1, None, "old")],
        "n INT, token_ids BINARY, text STRING",
    )

    decoded = dict(
        bpe.decode(encoded_df, get_tokenizer_path()).select("n", "text").collect()
    )

    assert decoded == {
        -1: "",
        **{
            n: library.decode(ids, skip_special_tokens=False)
            for n, ids in enumerate(rows)
        },
    }


def test_non_byte_level_tokenizers_require_library_encoder(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Two  Words, isn't it?"

    encoded = library_encoder(Path(path).read_text())(pa.array([text]))

    assert encoded.to_pylist() == [
        packed(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)
    ]
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(make_documents_df(spark, []), path)


def test_sample_documents_match_tokenizers_library(
    spark, sample_corpus, sample_rows, library_ids
):
    expected = Counter(
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample_rows
        for ids in [library_ids(text)]
    )

    assert to_multiset(bpe_round_trip(spark, sample_corpus)) == expected
