"""Convert documents to sets of word shingles, each ordered by ascending corpus frequency.

Texts are grouped into chunks. Each chunk sends its distinct shingles to a frequency counter once and receives their
corpus-wide frequencies. Shingles are therefore never shuffled with a document ID, and one that occurs in every
document costs a single entry per chunk. Approximate counts affect only set ordering, never the results.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tickerloom.llm.arrays import SLICE_BYTES, mix64, offsets_of, is_run_start
from tickerloom.llm.census import REPORT_SCHEMA, HashFrequencyCounter
from tickerloom.llm.chunks import pack_chunks, unpack_chunk
from tickerloom.llm.frames import row_key, sanitize_text
from tickerloom.llm.parcels import FAN_OUT
from tickerloom.runtime import brief_checkpoint, prompt_shuffle_cleanup

_CHUNKS_PER_BUCKET = 2

_SHINGLE_SETS_SCHEMA = """row_key STRUCT<doc_id: BIGINT, content: BIGINT>, size BIGINT,
    digest BINARY, shared BINARY, levels BINARY, mean_level BIGINT"""


def compute_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, along with the per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    indices = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[indices] > 0
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        indices[is_word]
    ]
    doc_offsets = offsets_of(is_word)[tokens.offsets.to_numpy()]

    words_remaining = np.repeat(doc_offsets[1:], np.diff(doc_offsets)) - np.arange(
        len(word_hashes)
    )
    shingles = word_hashes.copy()
    for step in range(1, words_per_shingle):
        np.copyto(
            shingles[:-step],
            mix64(shingles[:-step]) + word_hashes[step:],
            where=words_remaining[:-step] > step,
        )

    shingle_sets = []
    for start, stop in pairwise(doc_offsets.tolist()):
        doc_shingles = np.sort(
            shingles[start : max(stop - words_per_shingle + 1, min(start + 1, stop))]
        )
        shingle_sets.append(doc_shingles[is_run_start(doc_shingles)])
    return np.concatenate(shingle_sets), offsets_of(
        [len(doc_shingles) for doc_shingles in shingle_sets]
    )


@contextmanager
def ordered_sets(
    docs: DataFrame,
    words_per_shingle: int,
    threshold: Fraction,
    chunk_bytes: int = SLICE_BYTES,
    fan_out: int = FAN_OUT,
) -> Iterator[DataFrame]:
    """Yield a temporary DataFrame with one row per document: ``row_key``, ``size`` and the similarity join inputs.

    ``shared`` holds the shingles that may also occur in other documents, rarest first, and ``levels`` holds their
    frequency levels. Identical sets have the same ``digest``. All three are null if the document shares too few
    shingles to reach the similarity threshold.
    """
    texts_df = docs.select(
        row_key("text").alias("row_key"), sanitize_text().alias("text")
    )

    def emit_shingle_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, rows in zip(batch["chunk"].to_pylist(), batch["rows"]):
                yield counter.report(
                    chunk_id,
                    compute_shingle_sets(unpack_chunk(rows)["text"], words_per_shingle)[
                        0
                    ],
                )

    def order_shingles(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _build_ordered_sets(
            unpack_chunk(chunk["rows"][0]), frequencies, words_per_shingle, threshold
        )

    with ExitStack() as stack:
        with prompt_shuffle_cleanup(docs.sparkSession), brief_checkpoint(
            pack_chunks(texts_df, chunk_bytes)
        ) as chunks_df:
            text_bytes = chunks_df.agg(F.sum("text_bytes")).first()[0] or 0
            counter = HashFrequencyCounter(
                text_bytes // (_CHUNKS_PER_BUCKET * chunk_bytes) + 1, fan_out
            )
            frequencies_df = counter.replies(
                chunks_df.mapInArrow(emit_shingle_hashes, REPORT_SCHEMA)
            )
            ordered_df = (
                chunks_df.groupBy("chunk")
                .cogroup(frequencies_df.groupBy("sender"))
                .applyInArrow(order_shingles, _SHINGLE_SETS_SCHEMA)
            )
            shingle_sets_df = stack.enter_context(brief_checkpoint(ordered_df))
        yield shingle_sets_df


def _build_ordered_sets(
    rows: pa.RecordBatch,
    frequencies: pa.Table,
    words_per_shingle: int,
    threshold: Fraction,
) -> pa.Table:
    """Build a chunk's frequency-ordered shingle sets. Recomputing the shingles is cheaper than storing them."""
    hashes, offsets = compute_shingle_sets(rows["text"], words_per_shingle)
    levels = HashFrequencyCounter.levels(hashes, frequencies)
    sizes = np.diff(offsets)
    n_shared = np.diff(offsets_of(levels > 0)[offsets])
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    columns = {name: [None] * len(sizes) for name in ("digest", "shared", "levels")}
    for row in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[row], offsets[row + 1])
        rarest_first = np.argsort(levels[doc_slice], kind="stable")[-n_shared[row] :]
        columns["digest"][row] = xxh3_128_digest(hashes[doc_slice].tobytes())
        columns["shared"][row] = hashes[doc_slice][rarest_first].tobytes()
        columns["levels"][row] = levels[doc_slice][rarest_first].tobytes()
    return pa.table(
        {
            "row_key": rows["row_key"].cast(
                pa.struct({"doc_id": pa.int64(), "content": pa.int64()})
            ),
            "size": sizes,
            **{name: pa.array(values, pa.binary()) for name, values in columns.items()},
            "mean_level": np.diff(offsets_of(levels)[offsets]) // np.maximum(sizes, 1),
        }
    )
