"""Word-level substring deduplication using fixed-block anchors.

Documents are split into non-overlapping blocks of half the minimum repeat length, so the earlier occurrence of any
repeat contains a full block. The algorithm has three stages:

1. Probe. Blocks form a hash-sharded index, which is probed with the rolling hash of every block-length window.
   Each chunk of texts emits each of its distinct windows once, as a four-byte tag.
2. Extend. Hits and their matching blocks are shuffled together with their context and extended word by word in both
   directions. Hashes only group the candidates; matches are verified on the actual words.
3. Remove. Extensions of consecutive hits overlap. They are regrouped by chunk and merged into maximal repeats.

Candidate pairs are never materialized: identical hits are deduplicated within their chunk, and all hits on an anchor
are extended together. To limit skew, a hot anchor is widened to the minimum repeat length, which splits its hits by
context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from tickerloom.llm.arrays import (
    SLICE_BYTES,
    from_binary,
    is_whitespace,
    mix64,
    offsets_of,
    run_length_encode,
    to_binary,
)
from tickerloom.llm.chunks import assign_chunk_ids, pack_chunks, unpack_chunk
from tickerloom.llm.frames import sanitize_text
from tickerloom.llm.parcels import PAYLOAD_SCHEMA, Route
from tickerloom.runtime import brief_checkpoint, checkpoint, prompt_shuffle_cleanup

# Window states from an index lookup. No response is sent for a window that occurs only once.
_UNIQUE, _SHARED, _HIT, _CROWDED = range(4)

_PROBE_DTYPE = np.dtype(
    [
        ("to", "<u4"),
        ("tag", "<u4"),
        ("chunk", "<u4"),
        ("count", "u1"),
        ("is_block", "?"),
    ]
)
_RESPONSE_DTYPE = np.dtype(
    [("to", "<u4"), ("tag", "<u4"), ("shard", "<u4"), ("state", "u1")]
)

# A site is an occurrence of an anchor with its ``context``. It spans words ``first`` to ``end`` of its chunk, and the
# anchor starts at word ``position`` of its document. A null context marks a site already confirmed as a repeat.
_SITES_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "position": pa.int64(),
        "is_block": pa.bool_(),
    }
    | {
        "context": pa.binary(),
        "chunk": pa.int64(),
        "first": pa.int64(),
        "end": pa.int64(),
    }
)
_REPEATS_SCHEMA = pa.schema(list(_SITES_SCHEMA)[-3:])
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64()}
    | {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)

_SITES_PER_BATCH = 1 << 15
_INT64_MAX = np.iinfo(np.int64).max

# The rolling hash base is odd, so it is invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class _DedupPlan:
    min_words: int
    crowd: int
    probes: Route
    answers: Route

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    @property
    def slots(self) -> np.ndarray:
        """Word offsets from an anchor's start, covering every minimum-length repeat with it as the first full block."""
        return np.arange(1 - self.block, self.min_words)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 20,
    crowd: int = 1024,
    chunk_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` consecutive words that also occurs earlier in the corpus.

    Occurrences lie within one document and are ordered by id, then start position. Repeats are detected on the original
    input and may overlap their source. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the
    maximal removed ``spans`` (start and end word offsets), and the ``text`` without those words and their trailing
    whitespace. Anchors with more than ``crowd`` occurrences are treated as hot keys. Neither ``crowd`` nor
    ``chunk_bytes`` affects the result.

    Null text is treated as empty, and long texts are searched in full. Duplicate rows do not match each other and
    produce identical results. Null ids sort last. Extra columns are ignored, and empty input returns no rows.
    """
    if min_words < 1 or crowd < 1:
        raise ValueError("min_words and crowd must be at least 1.")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    chunks, n_chunks, text_bytes = assign_chunk_ids(
        checkpoint(pack_chunks(texts, chunk_bytes))
    )
    plan = _DedupPlan(
        min_words,
        crowd,
        Route(_PROBE_DTYPE, text_bytes // (2 * chunk_bytes) + 1),
        Route(_RESPONSE_DTYPE, n_chunks),
    )

    probes = chunks.mapInArrow(partial(_emit_probes, plan), PAYLOAD_SCHEMA)
    lookup_results = plan.probes.deliver(
        probes, partial(_lookup_probes, plan), PAYLOAD_SCHEMA
    )
    with prompt_shuffle_cleanup(docs.sparkSession), brief_checkpoint(
        lookup_results
    ) as responses:
        cogrouped = chunks.groupBy("chunk").cogroup(
            plan.answers.forward(responses).groupBy("address")
        )
        sites = cogrouped.applyInArrow(
            lambda chunk, payloads: _find_candidate_sites(plan, chunk, payloads),
            from_arrow_schema(_SITES_SCHEMA),
        )
        repeats = _find_repeats(plan, sites)
    return (
        chunks.groupBy("chunk")
        .cogroup(repeats.groupBy("chunk"))
        .applyInArrow(_remove_repeats, from_arrow_schema(_RESULT_SCHEMA))
    )


def _find_repeats(plan: _DedupPlan, sites: DataFrame) -> DataFrame:
    """Repartition sites by anchor and extend them into repeats, half of the anchors at a time.

    Sites overlap and compress well in text order but not once shuffled, so only half are shuffled at any time.
    """

    def shuffle_and_extend(subset: DataFrame) -> DataFrame:
        sorted_sites = subset.repartition("anchor").sortWithinPartitions(
            "anchor", "doc_id", "position"
        )
        return checkpoint(
            sorted_sites.mapInArrow(
                partial(_extend_hits, plan), from_arrow_schema(_REPEATS_SCHEMA)
            )
        )

    with brief_checkpoint(sites) as checkpointed:
        return shuffle_and_extend(checkpointed.where("anchor & 1 = 0")).union(
            shuffle_and_extend(checkpointed.where("anchor & 1 = 1"))
        )


class _ChunkWords:
    """A chunk's words, indexed consecutively across its documents. Document d starts at word ``borders[d]``."""

    def __init__(self, packed: pa.BinaryScalar):
        self.rows = unpack_chunk(packed)
        self.data, self.offsets = from_binary(self.rows["text"])
        in_word = np.concatenate([[False], ~is_whitespace(self.data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.borders = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows.num_rows), np.diff(self.borders))

    @cached_property
    def _pieces(self) -> pa.BinaryArray:
        """An empty value followed by alternating words and separators."""
        return to_binary(
            self.data,
            np.append(self.starts[0], np.column_stack([self.starts, self.ends])),
        )

    def spelled(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the words at the given indices, or an empty value for a negative index."""
        return self._pieces.take(np.maximum(2 * indices + 1, 0))

    def position(self, indices: np.ndarray) -> np.ndarray:
        return indices - self.borders[self.document[indices]]

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one document."""
        last_word_docs = self.document[length - 1 :]
        return np.flatnonzero(self.document[: len(last_word_docs)] == last_word_docs)

    def united(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word spans within each document and return them sorted."""
        starts, ends = np.sort(starts), np.sort(ends)
        gaps = np.flatnonzero(
            (starts[1:] > ends[:-1]) | (np.diff(self.document[starts]) > 0)
        )
        return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])

    def rolling_hashes(self, length: int) -> np.ndarray:
        """Compute the polynomial hash of every ``length``-word window as a difference of prefix sums."""
        if len(self) < length:
            return np.empty(0, np.uint64)
        encoded = self.spelled(np.arange(len(self))).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[encoded.indices.to_numpy()]
        powers, inverses = (
            np.cumprod(np.full(len(self), base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
        return mix64(
            (prefix_sums[length:] - prefix_sums[:-length])
            * inverses[: len(self) - length + 1]
        )


def _compute_index_keys(plan: _DedupPlan, hashes: np.ndarray) -> np.ndarray:
    """Pack each hash's shard and tag into an index key. Collisions are resolved during extension."""
    return (hashes >> 32) * plan.probes.destinations >> 32 << 32 | hashes & 0xFFFFFFFF


def _emit_probes(
    plan: _DedupPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one probe per distinct window in each chunk, with its count and whether any occurrence is a block."""
    for batch in batches:
        for chunk, packed in zip(batch["chunk"].to_pylist(), batch["rows"]):
            words = _ChunkWords(packed)
            window_starts = words.windows(plan.block)
            keys = _compute_index_keys(
                plan, words.rolling_hashes(plan.block)[window_starts]
            )
            flagged_keys = np.sort(
                keys << 1 | (words.position(window_starts) % plan.block == 0)
            )
            keys, run_offsets = run_length_encode(flagged_keys >> 1)
            count = np.minimum(np.diff(run_offsets), 255)
            is_block = flagged_keys[run_offsets[1:] - 1] & 1
            probes = plan.probes.records(
                to=keys >> 32, tag=keys, chunk=chunk, count=count, is_block=is_block
            )
            yield plan.probes.pack(probes)


def _lookup_probes(
    plan: _DedupPlan, loads: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Index a shard's blocks and look up its probes. Hot keys are flushed immediately so they never accumulate."""

    def build_responses(probes: np.ndarray, state: np.ndarray | int) -> pa.RecordBatch:
        responses = plan.answers.records(
            to=probes["chunk"], tag=probes["tag"], shard=probes["to"], state=state
        )
        return plan.answers.pack(responses)

    buffered, hot_tags = np.empty(0, _PROBE_DTYPE), np.empty(0, np.uint32)
    for batch in loads:
        buffered = np.concatenate([buffered, batch])
        buffered = buffered.take(np.argsort(buffered["tag"]))
        tags, run_offsets = run_length_encode(buffered["tag"])
        totals = np.add.reduceat(buffered["count"], run_offsets[:-1], dtype=np.int64)
        hot_tags = np.union1d(hot_tags, tags[totals > plan.crowd])
        is_hot, is_shared = (
            np.repeat(mask, np.diff(run_offsets))
            for mask in (np.isin(tags, hot_tags), totals > 1)
        )
        yield build_responses(buffered[is_hot], _CROWDED)
        buffered, shared = buffered.compress(~is_hot), buffered.compress(
            is_shared & ~is_hot
        )
    block_tags = np.unique(buffered["tag"][buffered["is_block"]])
    yield build_responses(
        shared, np.where(np.isin(shared["tag"], block_tags), _HIT, _SHARED)
    )


def _get_window_states(
    plan: _DedupPlan, words: _ChunkWords, hashes: np.ndarray, responses: np.ndarray
) -> np.ndarray:
    """Return the lookup state of the window starting at each word of a chunk."""
    window_starts = words.windows(plan.block)
    states = np.full(len(words), _UNIQUE, np.uint8)
    response_keys = pa.array(
        responses["shard"].astype(np.uint64) << 32 | responses["tag"]
    )
    response_indices = pc.index_in(
        _compute_index_keys(plan, hashes[window_starts]), response_keys
    ).fill_null(len(responses))
    states[window_starts] = np.append(responses["state"], _UNIQUE)[
        response_indices.to_numpy()
    ]
    return states


def _find_candidate_sites(
    plan: _DedupPlan, chunk: pa.Table, responses: pa.Table
) -> pa.Table:
    """Build sites for a chunk's hits and matched blocks, bounded by unique windows, which no repeat can contain."""
    words = _ChunkWords(chunk["rows"][0])
    hashes = words.rolling_hashes(plan.block)
    tail_length = plan.min_words - plan.block
    states = _get_window_states(
        plan, words, hashes, plan.answers.unpack(responses.to_pylist())
    )

    def contains_state(starts: np.ndarray, state: int, length: int) -> np.ndarray:
        prefix_counts = offsets_of(states == state)
        return prefix_counts[starts + length] > prefix_counts[starts]

    candidates = words.windows(plan.min_words)
    candidates = candidates[~contains_state(candidates, _UNIQUE, tail_length + 1)]
    hot_starts = candidates[contains_state(candidates, _CROWDED, plan.block)]
    hits = np.flatnonzero(states == _HIT)
    low, high = np.searchsorted(candidates, [hits - plan.block, hits], "right")
    hits, low, high = (values[low < high] for values in (hits, low, high))

    anchor_starts = np.concatenate([hits, hot_starts])
    anchors = np.concatenate(
        [hashes[hits], mix64(hashes[hot_starts]) + hashes[hot_starts + tail_length]]
    )
    sites = pa.record_batch(
        {
            "anchor": anchors.view(np.int64),
            "doc_id": words.rows["doc_id"]
            .fill_null(_INT64_MAX)
            .take(words.document[anchor_starts]),
            "position": words.position(anchor_starts),
            "is_block": np.concatenate(
                [words.position(hits) % plan.block == 0, np.ones(len(hot_starts), bool)]
            ),
            "place": anchor_starts,
            "chunk": np.full(len(anchor_starts), chunk["chunk"][0].as_py()),
            "first": np.concatenate([candidates[low], hot_starts]),
            "end": np.concatenate([candidates[high - 1], hot_starts]) + plan.min_words,
        }
    ).sort_by([(name, "ascending") for name in ("anchor", "doc_id", "position")])
    batches = (
        sites[start : start + _SITES_PER_BATCH]
        for start in range(0, len(sites), _SITES_PER_BATCH)
    )
    deduplicated = [
        rows for batch in batches for rows in _deduplicate_sites(plan, words, batch)
    ]
    return pa.Table.from_batches(deduplicated, _SITES_SCHEMA).sort_by("first")


def _deduplicate_sites(
    plan: _DedupPlan, words: _ChunkWords, sites: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Attach contexts (a word or empty value per slot) and mark later copies of identical sites as repeats."""
    starts, ends, anchor_starts = (
        sites[name].to_numpy() for name in ("first", "end", "place")
    )
    slots = anchor_starts[:, None] + plan.slots
    word_indices = np.where(
        (slots >= starts[:, None]) & (slots < ends[:, None]), slots, -1
    )
    context_words = pa.FixedSizeListArray.from_arrays(
        words.spelled(word_indices.ravel()), len(plan.slots)
    )
    contexts = pc.binary_join(context_words.cast(pa.list_(pa.binary())), b" ")

    classes = _refine_classes(_factorize(sites["anchor"]), _factorize(contexts))
    is_duplicate = _has_earlier_source(
        classes, _ranks(sites), np.ones(len(sites), bool)
    )
    is_block = (
        np.bincount(classes, sites["is_block"].to_numpy(zero_copy_only=False))[classes]
        > 0
    )
    columns = dict(zip(sites.schema.names, sites.columns)) | {
        "is_block": is_block,
        "context": contexts,
    }
    yield pa.record_batch(columns, schema=_SITES_SCHEMA).filter(~is_duplicate)

    starts, ends = words.united(starts[is_duplicate], ends[is_duplicate])
    chunk_ids = sites["chunk"].to_numpy()[: len(starts)]
    repeats = {
        "anchor": chunk_ids << 32 | starts,
        "chunk": chunk_ids,
        "first": starts,
        "end": ends,
    }
    yield pa.record_batch(
        {name: pa.nulls(len(starts)) for name in _SITES_SCHEMA.names} | repeats,
        schema=_SITES_SCHEMA,
    )


def _extend_hits(
    plan: _DedupPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend sorted sites into repeats. Only the last anchor's distinct blocks carry over to the next batch."""
    carryover = pa.RecordBatch.from_pylist([], _SITES_SCHEMA)
    for batch in batches:
        yield batch.filter(batch["context"].is_null()).select(_REPEATS_SCHEMA.names)
        sites = pa.concat_batches([carryover, batch.drop_null().cast(_SITES_SCHEMA)])
        if len(sites):
            yield _extended(plan, sites)
            blocks = sites.filter(
                pc.and_(
                    sites["is_block"], pc.equal(sites["anchor"], sites["anchor"][-1])
                )
            )
            carryover = blocks.take(
                np.unique(_factorize(blocks["context"]), return_index=True)[1]
            )


def _extended(plan: _DedupPlan, sites: pa.RecordBatch) -> pa.RecordBatch:
    """Return the span of each site covered by matches of at least ``min_words`` words around earlier blocks.

    Sites share an equivalence class while their words match, so each step extends every hit against all blocks at once.
    """
    encoded = pc.split_pattern(sites["context"], " ").flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy().reshape(len(sites), -1).T
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[word_ids] > 0
    anchor_slot = plan.block - 1

    left_classes, right_classes = (
        list(accumulate(steps, _refine_classes, initial=_factorize(sites["anchor"])))
        for steps in (word_ids[:anchor_slot][::-1], word_ids[anchor_slot:])
    )
    ranks = _ranks(sites)
    is_block = sites["is_block"].to_numpy(zero_copy_only=False)
    max_left, max_right = np.zeros((2, len(sites)), np.int64)
    for left, classes in enumerate(left_classes):
        right = plan.min_words - left
        matches = _has_earlier_source(
            _refine_classes(classes, right_classes[right]), ranks, is_block
        )
        matches &= is_word[anchor_slot - left] & is_word[anchor_slot + right - 1]
        max_left = np.maximum(max_left, left * matches)
        max_right = np.maximum(max_right, right * matches)
    anchor_starts = sites["first"].to_numpy() + is_word[:anchor_slot].sum(axis=0)
    return pa.record_batch(
        [sites["chunk"], anchor_starts - max_left, anchor_starts + max_right],
        _REPEATS_SCHEMA,
    ).filter(max_right > 0)


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _refine_classes(classes: np.ndarray, more: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(classes << 32 | more))


def _ranks(sites: pa.RecordBatch) -> np.ndarray:
    """Return ranks that increase along each anchor's sorted sites. Duplicate rows share a rank."""
    doc_ids = sites["doc_id"].to_numpy()
    positions = sites["position"].to_numpy()
    return offsets_of((doc_ids[1:] != doc_ids[:-1]) | (positions[1:] != positions[:-1]))


def _has_earlier_source(
    classes: np.ndarray, ranks: np.ndarray, is_source: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows whose class contains a source with a lower rank."""
    min_ranks = np.full(len(classes), _INT64_MAX)
    np.minimum.at(min_ranks, classes[is_source], ranks[is_source])
    return min_ranks[classes] < ranks


def _remove_repeats(chunk: pa.Table, repeats: pa.Table) -> pa.Table:
    words = _ChunkWords(chunk["rows"][0])
    starts, ends = words.united(repeats["first"].to_numpy(), repeats["end"].to_numpy())
    doc_indices = words.document[starts]
    span_offsets = np.searchsorted(doc_indices, np.arange(words.rows.num_rows + 1))
    spans = pa.StructArray.from_arrays(
        [bounds - words.borders[doc_indices] for bounds in (starts, ends)],
        ["start", "end"],
    )

    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], words.offsets[doc_indices + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    columns = [
        words.rows["doc_id"],
        np.diff(words.borders),
        np.diff(offsets_of(ends - starts)[span_offsets]),
        pa.ListArray.from_arrays(span_offsets, spans),
        to_binary(
            retained_bytes,
            words.offsets - offsets_of(byte_ends - byte_starts)[span_offsets],
        ),
    ]
    return pa.table(columns, schema=_RESULT_SCHEMA)
