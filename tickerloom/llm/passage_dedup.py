"""Deduplicate passages that appear in an earlier document, using a tiered suffix array index.

The index is sharded by a hash of the suffix key, so all matches of a suffix are in the same shard and each shard
fits in one task. Suffixes arrive at their shard in batches. Each batch is built into a suffix array, merge-scanned
against the shard's levels, and added as a new level; levels of equal size are merged (see ``suffix_arrays``).

Duplicates are collapsed before the shuffle. Hot keys, which are too frequent for one shard, are indexed per window
instead, with each window sharded by its own hash.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.files import Location
from tickerloom.llm.arrays import (
    from_binary,
    is_run_start,
    run_length_encode,
    to_binary,
)
from tickerloom.llm.frames import shuffle_partitions
from tickerloom.llm.suffix_arrays import (
    ORIGIN_DTYPE,
    SPAN_DTYPE,
    Excerpts,
    TieredSuffixIndex,
    SuffixArray,
    WindowMatcher,
    compute_hashes_at,
)
from tickerloom.runtime import checkpoint, prompt_shuffle_cleanup
from tickerloom.task_files import create_file, memory_map_file

SUFFIXES_PER_SHARD = 1 << 18
BATCHES_PER_SHARD = 8

# Number of excerpts a task buffers before flushing them as compressed payloads, one per destination.
_EXCERPTS_PER_FLUSH = 1 << 19
_CHUNK_BYTES = 1 << 20

# More destinations would make payloads too small to be efficient. Above this limit, shards are routed in groups.
FAN_OUT = 8192

# Caps the hot key list sent to tasks. Keys beyond the cap are still matched exactly and only enlarge their shard.
MAX_HOT_KEYS = 1 << 22

_ROUTED_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "count": pa.int64(),
        "parcel": pa.binary(),
        "spans": pa.binary(),
        "level": pa.string(),
    }
)
_SCANNED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "variant": pa.int64(), "spans": pa.binary()}
    | {"shard": pa.int64(), "count": pa.int64(), "level": pa.string()}
)


class ShardingPlan(NamedTuple):
    """Settings for assigning suffixes to shards. Sharding balances load and never affects which matches are found."""

    min_length: int
    shards: int
    batch_size: int
    hot_keys: list[int]


def remove_repeated_passages(
    docs_df: DataFrame,
    min_length: int = 50,
    passes: int = 2,
    shard_size: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller ID.

    Returns one row per input row, as in ``remove_spans``. Substrings are matched byte for byte against the original
    input and never cross document boundaries. Shards are processed in ``passes`` groups, which divides peak
    shuffle disk usage accordingly; each pass rereads the texts.

    Null text is treated as empty, and long text is indexed in full. Repeats within a document are kept. Rows with
    the same ID, including duplicate rows, are not deduplicated against each other. Null IDs are unordered, so those
    rows are left intact and cause no removals. Extra columns are ignored, and empty input returns no rows.
    """
    texts_df = _get_indexable_texts(docs_df)
    sharding = _plan_shards(texts_df, min_length, shard_size)
    scans = (
        _scan_shards(
            _route_excerpts(texts_df, sharding, number, passes), sharding, passes
        )
        for number in range(passes)
    )
    with prompt_shuffle_cleanup(docs_df.sparkSession):
        span_dfs = [checkpoint(scan) for scan in scans]
    return remove_spans(docs_df, reduce(DataFrame.union, span_dfs))


class SuffixIndex:
    """Suffix index persisted in a folder, for incremental deduplication of a corpus that arrives in batches.

    Adding a batch reads the stored levels and writes only new and merged ones. A batch is committed once its commit
    file exists, so an interrupted call can be retried. Superseded levels are never deleted. The first batch fixes
    the match length and the shards, which are sized for ``growth`` times that batch's text.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int = 50, growth: int = 16
    ):
        self._folder = Location(spark, folder)
        self._min_length = min_length
        self._growth = growth

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index documents and return the duplicate spans to pass to ``remove_spans``.

        If a new document matches a stored document with a larger ID, the span refers to the stored document.
        """
        spark = docs_df.sparkSession
        texts_df = _get_indexable_texts(docs_df)
        commits_dir = self._folder / "commits"
        if not (plan_file := self._folder / "sharding.json").exists():
            plan = _plan_shards(
                texts_df, self._min_length, SUFFIXES_PER_SHARD // self._growth
            )
            plan_file.create(
                json.dumps(
                    plan._replace(batch_size=SUFFIXES_PER_SHARD // BATCHES_PER_SHARD)
                )
            )
        sharding = ShardingPlan(*json.loads(plan_file.read_text()))

        routed_df = _route_excerpts(texts_df, sharding)
        if last_commit := commits_dir.last_number("{}.txt".format):
            latest_df = spark.read.parquet(
                (self._folder / (commits_dir / f"{last_commit}.txt").read_text()).path
            )
            levels_df = latest_df.select("shard", "count", "level").dropna()
            routed_df = routed_df.unionByName(levels_df, allowMissingColumns=True)
        batch_path = f"batches/{uuid.uuid4().hex}"
        _scan_shards(routed_df, sharding, folder=self._folder.address()).write.parquet(
            (self._folder / batch_path).path
        )
        (commits_dir / f"{last_commit + 1}.txt").create(batch_path)
        return (
            spark.read.parquet((self._folder / batch_path).path)
            .select("doc_id", "variant", "spans")
            .dropna()
        )


def remove_spans(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, merged removed ``spans`` (start, end) and ``kept`` bytes.

    ``kept`` is binary because a span may start or end inside a multibyte character.
    """
    result_type = pa.struct(
        {
            "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
            "kept": pa.binary(),
        }
    )

    @F.arrow_udf(
        "STRUCT<spans: ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept: BINARY>"
    )
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                _remove_covered_bytes(text, spans)
                for text, spans in zip(texts, span_lists)
            ],
            result_type,
        )

    doc_spans_df = spans_df.groupBy("doc_id", "variant").agg(
        F.collect_set("spans").alias("covered")
    )
    joined_df = _to_binary_texts(docs_df).join(
        doc_spans_df, ["doc_id", "variant"], "left"
    )
    return joined_df.withColumn(
        "cut",
        remove_spans_udf(F.when(F.isnotnull("covered"), F.col("text")), "covered"),
    ).selectExpr(
        "doc_id",
        "bigint(length(text)) AS n_bytes",
        "cut.spans",
        "coalesce(cut.kept, text) AS kept",
    )


def _remove_covered_bytes(
    text: pa.BinaryScalar, spans: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes | None]:
    if not spans.is_valid:
        return [], None
    packed = np.sort(
        np.frombuffer(b"".join(spans.values.to_numpy(zero_copy_only=False)), np.int64)
    )
    starts, ends = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
    gaps = starts[1:] > ends[:-1]
    starts, ends, data = (
        starts[np.append(True, gaps)].tolist(),
        ends[np.append(gaps, True)].tolist(),
        text.as_py(),
    )
    return list(zip(starts, ends)), b"".join(
        data[end:start] for end, start in zip([0, *ends], [*starts, len(data)])
    )


def _to_binary_texts(docs_df: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs_df.select(
        F.col("doc_id").cast("bigint"),
        F.crc32(text).alias("variant"),
        text.alias("text"),
    )


def _get_indexable_texts(docs_df: DataFrame) -> DataFrame:
    return _to_binary_texts(docs_df).where("doc_id IS NOT NULL")


def _iter_overlapping_chunks(
    batch: pa.RecordBatch, matcher: WindowMatcher
) -> Iterator[tuple[np.ndarray, np.ndarray, tuple]]:
    """Yield a batch's bytes in overlapping, bounded-size chunks, with chunk-relative text offsets and anchors."""
    data, offsets = from_binary(batch["text"])
    for start in range(0, len(data), _CHUNK_BYTES):
        chunk = data[start : start + _CHUNK_BYTES + matcher.length - 1]
        yield chunk, offsets - start, matcher.anchors(
            chunk, np.clip(offsets - start, 0, len(chunk))
        )


def _plan_shards(texts_df: DataFrame, min_length: int, shard_size: int) -> ShardingPlan:
    """Sample evenly spaced anchors from all texts to size the shards and find hot keys (over a quarter of a shard)."""
    matcher = WindowMatcher(min_length)
    stride = max(1, shard_size // 256)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, (positions, _, _) in _iter_overlapping_chunks(batch, matcher):
                yield pa.record_batch(
                    {
                        "key": compute_hashes_at(
                            data, positions[::stride], matcher.key
                        ).view(np.int64)
                    }
                )

    counts_df = checkpoint(
        texts_df.select("text")
        .mapInArrow(sample_keys, "key BIGINT")
        .groupBy("key")
        .count()
    )
    num_suffixes = stride * (counts_df.agg(F.sum("count")).first()[0] or 0)
    hot_keys_df = (
        counts_df.where(F.col("count") * stride > shard_size / 4)
        .orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
    )
    num_shards = max(
        num_suffixes // shard_size + 1,
        4 * texts_df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys = sorted(hot_keys_df.toArrow()["key"].to_pylist())
    return ShardingPlan(
        min_length,
        num_shards,
        num_suffixes // num_shards // BATCHES_PER_SHARD,
        hot_keys,
    )


def _route_excerpts(
    texts_df: DataFrame, sharding: ShardingPlan, number: int = 0, passes: int = 1
) -> DataFrame:
    """Return excerpt payloads for every ``passes``-th shard, plus the spans of duplicates collapsed map-side."""
    schema = from_arrow_schema(_ROUTED_SCHEMA)
    group = 1
    while sharding.shards > passes * group * FAN_OUT:
        group *= FAN_OUT
    # Map-side deduplication depends on adjacent rows. Sort so that a retried task emits the same rows.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "variant")
    routed_df = sorted_df.mapInArrow(
        partial(_partition_excerpts, sharding, number, passes, group), schema
    )
    while group > 1:
        # Salt the key to spread each group over as many tasks as it has shards.
        salted_df = routed_df.repartition(
            "shard", F.spark_partition_id() % group
        ).sortWithinPartitions("shard")
        group //= FAN_OUT
        routed_df = salted_df.mapInArrow(partial(_repartition_excerpts, group), schema)
    return routed_df


class _ShuffleBuffer:
    """Buffer of shard-assigned excerpts, flushed as one payload per ``group`` consecutive shards."""

    def __init__(self, group: int):
        self._group = group
        self._waiting = []
        self._count = 0

    def add(self, excerpts: Excerpts) -> Iterator[pa.RecordBatch]:
        # Sort while the excerpts are still in the CPU cache, so the flush can read them in long contiguous runs.
        order = np.argsort(excerpts.origins["shard"].astype(np.uint16), kind="stable")
        self._waiting.append(excerpts.take(order))
        self._count += len(excerpts.texts)
        if self._count >= _EXCERPTS_PER_FLUSH:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        if not self._count:
            return
        excerpts, self._waiting, self._count = Excerpts.joined(self._waiting), [], 0
        group_ids = excerpts.origins["shard"] // self._group
        order = np.argsort(group_ids, kind="stable")
        destinations, boundaries = run_length_encode(group_ids[order])
        payloads = (
            {
                "shard": destination,
                "count": stop - start,
                "parcel": excerpts.take(order[start:stop]).packed(),
            }
            for destination, (start, stop) in zip(
                destinations.tolist(), pairwise(boundaries.tolist())
            )
        )
        while chunk := list(islice(payloads, len(destinations) // 16 + 1)):
            yield pa.RecordBatch.from_pylist(chunk, _ROUTED_SCHEMA)


def _partition_excerpts(
    sharding: ShardingPlan,
    number: int,
    passes: int,
    group: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matcher = WindowMatcher(sharding.min_length)
    hot_keys = np.array(sharding.hot_keys, np.int64)
    buffer = _ShuffleBuffer(group)

    def deduplicate(excerpts: Excerpts) -> Excerpts:
        is_redundant, spans = excerpts.copies()
        duplicate_spans.extend(spans.tobytes())
        return excerpts.take(~is_redundant)

    for batch in batches:
        for data, offsets, anchors in _iter_overlapping_chunks(batch, matcher):
            keys, duplicate_spans = (
                compute_hashes_at(data, anchors[0], matcher.key),
                bytearray(),
            )
            shards, hot_mask = (keys % sharding.shards).astype(np.uint32), _isin_sorted(
                keys.view(np.int64), hot_keys
            )
            for is_hot, indices in enumerate(
                map(np.flatnonzero, [~hot_mask & (shards % passes == number), hot_mask])
            ):
                if not len(indices):
                    continue
                excerpts = _extract_excerpts(
                    batch,
                    data,
                    offsets,
                    *(values[indices] for values in (*anchors, shards)),
                )
                excerpts = deduplicate(excerpts.without_periods(matcher.length))
                if is_hot:
                    excerpts = matcher.singly(excerpts)
                    texts, starts = from_binary(excerpts.texts)
                    excerpts.origins["shard"] = (
                        compute_hashes_at(texts, starts[:-1], matcher.length)
                        % sharding.shards
                    )
                    excerpts = deduplicate(
                        excerpts.take(excerpts.origins["shard"] % passes == number)
                    )
                yield from buffer.add(excerpts)
            if duplicate_spans:
                target_shard = zlib.crc32(duplicate_spans) % sharding.shards
                yield pa.RecordBatch.from_pylist(
                    [{"shard": target_shard, "spans": duplicate_spans}], _ROUTED_SCHEMA
                )
    yield from buffer.send()


def _extract_excerpts(
    batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, *anchors: np.ndarray
) -> Excerpts:
    positions, starts, ends, shards = anchors
    row_indices = np.repeat(
        np.arange(batch.num_rows), np.diff(np.searchsorted(starts, offsets))
    )
    doc_keys = [batch[name].to_numpy()[row_indices] for name in ("doc_id", "variant")]
    fields = [
        *doc_keys,
        starts - offsets[row_indices],
        ends - offsets[row_indices],
        shards,
        ends - starts,
        positions - starts,
    ]
    return Excerpts.cut(
        data,
        starts,
        np.asarray(np.rec.fromarrays(fields, ORIGIN_DTYPE)).view(ORIGIN_DTYPE),
    )


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, keys), mode="clip") == keys


def _repartition_excerpts(
    group: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = _ShuffleBuffer(group)
    for row in _iter_rows(batches):
        if row["parcel"]:
            yield from buffer.add(Excerpts.unpacked(row["parcel"], row["count"]))
        else:
            yield pa.RecordBatch.from_pylist([row], _ROUTED_SCHEMA)
    yield from buffer.send()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (
        chunk
        for batch in batches
        for chunk in pa.table(batch).to_batches(max_chunksize=64)
    )
    return (row for chunk in chunks for row in chunk.to_pylist())


def _scan_shards(
    routed_df: DataFrame,
    sharding: ShardingPlan,
    passes: int = 1,
    folder: str | None = None,
) -> DataFrame:
    """Scan each shard's index and return duplicate spans per document, plus all level paths if ``folder`` is set."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(
            _iter_rows(batches), key=lambda row: row["shard"]
        ):
            yield from _scan_shard(shard, shard_rows, sharding, folder)

    # Assign shards round-robin. Hash partitioning so few large keys would cause task skew.
    num_partitions = min(shuffle_partitions(routed_df), sharding.shards // passes + 1)
    partitioned_df = routed_df.repartitionById(
        num_partitions, F.expr(f"int(shard DIV {passes} % {num_partitions})")
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", F.isnull("level"))
    return sorted_df.mapInArrow(scan_partition, from_arrow_schema(_SCANNED_SCHEMA))


def _scan_shard(
    shard: int, rows: Iterator[dict], sharding: ShardingPlan, folder: str | None
) -> Iterator[pa.RecordBatch]:
    """Scan one shard for duplicate spans. Stored levels must precede new excerpts in ``rows``."""
    matcher = WindowMatcher(sharding.min_length)
    index = TieredSuffixIndex(matcher)
    stored_levels = {}
    pending = []
    count = 0
    span_buffer = bytearray()
    for row in rows:
        if row["level"]:
            excerpts = Excerpts.unpacked(
                memory_map_file(f"{folder}/{row['level']}"), row["count"]
            )
            stored_levels[row["level"]] = SuffixArray.of_ordered(excerpts, matcher.key)
            index = TieredSuffixIndex(matcher, stored_levels.values())
        elif row["parcel"]:
            pending.append(Excerpts.unpacked(row["parcel"], row["count"]))
            if (count := count + row["count"]) >= sharding.batch_size:
                span_buffer += index.add(Excerpts.joined(pending)).tobytes()
                pending, count = [], 0
        span_buffer += row["spans"] or b""
        if len(span_buffer) >= SUFFIXES_PER_SHARD * SPAN_DTYPE.itemsize:
            yield _merge_spans_by_document(span_buffer)
            span_buffer = bytearray()
    if pending:
        span_buffer += index.add(Excerpts.joined(pending)).tobytes()
    if span_buffer:
        yield _merge_spans_by_document(span_buffer)
    for level in index.levels if folder else []:
        if not (
            level_path := next(
                (
                    path
                    for path, stored_level in stored_levels.items()
                    if stored_level is level
                ),
                None,
            )
        ):
            level_path = f"levels/{shard}-{uuid.uuid4().hex}"
            with create_file(f"{folder}/{level_path}") as sink:
                sink.write(level.excerpts.take(level.suffixes).packed())
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "count": len(level.keys), "level": level_path}],
            _SCANNED_SCHEMA,
        )


def _merge_spans_by_document(span_buffer: bytearray) -> pa.RecordBatch:
    """Return one row per document, with overlapping or adjacent spans merged and encoded as ``start << 32 | end``."""
    spans = np.frombuffer(span_buffer, SPAN_DTYPE)
    spans = spans.take(
        np.lexsort(
            (spans["variant"].astype(np.uint64) << 32 | spans["start"], spans["doc_id"])
        )
    )
    doc_prefix = (
        np.cumsum(is_run_start(spans["doc_id"]) | is_run_start(spans["variant"])) << 32
    )
    ends = np.maximum.accumulate(doc_prefix | spans["end"])
    run_starts = np.flatnonzero(
        np.append(True, (doc_prefix | spans["start"])[1:] > ends[:-1])
    )
    merged_spans = (
        spans["start"][run_starts].astype(np.int64) << 32
        | np.maximum.reduceat(ends, run_starts) & 0xFFFFFFFF
    )
    boundaries = run_length_encode(doc_prefix[run_starts])[1]
    doc_keys = [
        spans[name][run_starts[boundaries[:-1]]].astype(np.int64)
        for name in ("doc_id", "variant")
    ]
    null_columns = [
        pa.nulls(len(boundaries) - 1, dtype) for dtype in _SCANNED_SCHEMA.types[3:]
    ]
    return pa.record_batch(
        [*doc_keys, to_binary(merged_spans, boundaries), *null_columns], _SCANNED_SCHEMA
    )
