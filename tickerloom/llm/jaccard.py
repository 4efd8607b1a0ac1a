"""Exact n-gram Jaccard similarity self-join and near-duplicate clustering.

``shingles`` orders the sets and prunes those with too little overlap; identical sets collapse into one *node*.
``heavy_light`` generates each node's signatures and joins the nodes within a task. This module co-locates nodes
that share a signature in one task, without materializing a row per pair:

1. Each node is grouped under its *pivot*, the most representative node it shares any signature with. Groups are joined
   in bounded-size blocks that each include the pivot. This connects even a huge near-duplicate cluster in linear time.
2. If a signature still spans multiple components, their blocks are joined with each other.
   Only pairs within an already known component are skipped, so no connection is missed.

The smaller set of a similar pair is a *leader* on the pair's first signature (``reach >= size``). Only leaders generate
candidates, so pages that share a template but too little else to match are never compared, however many there are.

Signatures, pivots and components can be arbitrarily skewed, so joins on these keys are salted.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import slice_batches
from tickerloom.llm.frames import filter_by_row_key, look_up, row_key
from tickerloom.llm.heavy_light import (
    SETS_PER_BLOCK,
    HeavyLightPlan,
    choose_size_boundary,
)
from tickerloom.llm.shingles import ordered_sets
from tickerloom.operators.graphs import connected_components
from tickerloom.operators.groups import map_groups
from tickerloom.operators.skew import salted_join
from tickerloom.runtime import brief_checkpoint, checkpoint

SHINGLES_PER_BLOCK = 1 << 16

# A tile is the unit of work for one call: a block joined with itself or with another block.
_TILE_KEYS = ["group_a", "block_a", "group_b", "block_b"]

_IS_LEADER_FILTER = "reach >= size"


def find_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each input row.

    Text is split on whitespace with A-Z lowercased, and a text shorter than a shingle becomes a single shingle.
    Two documents match when their Jaccard similarity is at least ``threshold``, using integer arithmetic on sets of
    64-bit hashes. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``boundary`` defaults to a cost-based choice; neither it nor ``block_shingles`` affects the result.

    Null or blank text has no shingles and matches nothing; long text is not truncated. Rows with the same id are
    separate documents, with ties broken by the smaller hash. A row with a null id matches normally, but
    ``component_id`` is null only if the component has no other id. Extra columns are ignored; empty input returns
    no rows.
    """
    with _self_join(
        docs, words_per_shingle, threshold, boundary, block_shingles
    ) as join:
        labelled = checkpoint(
            _with_component_labels(
                join.nodes.select("node", "digest", "first"), join.components()
            )
        )
        canonical_keys = _with_group_aggregate(
            labelled, "label", F.min("first")["row_key"].alias("keeper")
        ).select("digest", "keeper")
        return checkpoint(
            join.per_document(canonical_keys).selectExpr(
                "row_key.doc_id",
                "size AS n_shingles",
                "keeper.doc_id AS component_id",
                "keeper = row_key AS kept",
                "row_key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words_per_shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per ``find_near_duplicates`` cluster, with all its columns. Identical rows are deduplicated."""
    canonical_docs = find_near_duplicates(docs, words_per_shingle, threshold).filter(
        "kept"
    )
    return filter_by_row_key(docs, row_key("text"), canonical_docs, once=True)


def find_similar_pairs(
    docs: DataFrame,
    words_per_shingle: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct sets and map documents to sets. See ``find_near_duplicates`` for the rules.

    Returns (``set_a``, ``set_b``, ``n_common``, ``jaccard``) and (``doc_id``, ``set_id``), where each set is identified
    by its smallest document id. The number of pairs is quadratic in the size of a near-duplicate cluster.
    """
    with _self_join(
        docs, words_per_shingle, threshold, boundary, block_shingles
    ) as join:
        members = join.per_document(
            join.nodes.select("digest", F.col("first.row_key").alias("keeper"))
        )
        return checkpoint(join.all_links()), checkpoint(
            members.selectExpr("row_key.doc_id", "keeper.doc_id AS set_id")
        )


@contextmanager
def _self_join(
    docs: DataFrame,
    words_per_shingle: int,
    threshold: float,
    boundary: int | None,
    block_shingles: int,
) -> Iterator["_SelfJoin"]:
    if words_per_shingle < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the threshold must lie in (0, 1]."
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    with ordered_sets(docs, words_per_shingle, min_jaccard) as sets:
        min_key = F.min(
            F.struct(F.isnull("row_key.doc_id").alias("nameless"), "row_key")
        ).alias("first")
        set_aggs = [
            F.first(name).alias(name)
            for name in ("size", "shared", "levels", "mean_level")
        ]
        distinct_sets = (
            sets.filter("digest IS NOT NULL").groupBy("digest").agg(min_key, *set_aggs)
        )
        # Sets with more frequent shingles get lower node ids, so a cluster's lowest node is close to its centre.
        node_id = (
            F.shiftleft(255 - F.col("mean_level"), 55) + F.monotonically_increasing_id()
        )
        with brief_checkpoint(distinct_sets.withColumn("node", node_id)) as nodes:
            plan = HeavyLightPlan(
                min_jaccard,
                (
                    choose_size_boundary(nodes, min_jaccard)
                    if boundary is None
                    else boundary
                ),
            )
            yield _SelfJoin(sets, nodes, plan, block_shingles)


class _SelfJoin:
    """Signature posting lists for all nodes and the joins over them. Valid only while its temporary tables exist."""

    def __init__(
        self,
        sets: DataFrame,
        nodes: DataFrame,
        plan: HeavyLightPlan,
        block_shingles: int,
    ):
        self.nodes = nodes
        self._sets = sets
        self._plan = plan
        # Each node uses one slot of a block's capacity, or more if its set is large.
        slots_expr = f"least(size * {SETS_PER_BLOCK} DIV {block_shingles} + 1, {SETS_PER_BLOCK // 8})"
        self._blocks = F.expr(f"ceil(sum({slots_expr}) / {SETS_PER_BLOCK})")
        schema = "signature BIGINT, node BIGINT, size BIGINT, reach BIGINT"
        raw_postings = nodes.select("node", "size", "shared").mapInArrow(
            partial(_build_postings, plan), schema
        )
        with brief_checkpoint(raw_postings) as postings:
            leader_size, leader_reach = (
                F.when(F.expr(_IS_LEADER_FILTER), F.col(name))
                for name in ("size", "reach")
            )
            stats = F.struct(
                F.min("node").alias("pivot"),
                F.min(leader_size).alias("size"),
                F.max(leader_reach).alias("reach"),
            )
            with_stats = _with_group_aggregate(
                postings, "signature", F.when(F.count("*") > 1, stats).alias("leaders")
            )
            candidates = with_stats.filter(
                "reach >= leaders.size AND size <= leaders.reach"
            )
            self._lists = checkpoint(
                candidates.select(*postings.columns, "leaders.pivot")
            )
        self._homes = checkpoint(
            self._lists.groupBy("node", "size").agg(F.min("pivot").alias("group"))
        )

    def components(self) -> DataFrame:
        """Return each ``node`` and its ``parent``, the lowest node in its component. Omitted nodes are their own parent."""
        non_pivots = self._in_blocks(self._homes.filter("node != group"))
        pivots = non_pivots.select(
            "group", "block", F.col("group").alias("node")
        ).distinct()
        tile_members = (
            non_pivots.select(*pivots.columns)
            .union(pivots)
            .selectExpr(
                "node",
                "node AS label",
                "0 AS side",
                *(f"{name[:-2]} AS {name}" for name in _TILE_KEYS),
            )
        )
        star_edges = self._merged_labels(self._with_sets(tile_members))

        # A component larger than one block becomes its own group, whose blocks are not compared with each other again.
        labelled = checkpoint(_with_component_labels(self._homes, star_edges))
        with_size_flag = _with_group_aggregate(
            labelled, "label", (self._blocks > 1).alias("large")
        )
        members = self._in_blocks(
            checkpoint(
                with_size_flag.withColumn("group", F.expr("IF(large, ~label, group)"))
            )
        )
        multi_block_groups = non_pivots.filter("blocks > 1").select("group").distinct()
        merged = self._merged_labels(
            self._open_tiles(members, unfinished=multi_block_groups)
        ).toDF("label", "root")
        relabelled = look_up(labelled, merged, ["label"], spread_by="node", how="left")
        return relabelled.selectExpr("node", "coalesce(root, label) AS parent")

    def all_links(self) -> DataFrame:
        members = self._in_blocks(self._homes.withColumn("label", F.col("node")))
        tiles = self._open_tiles(members, unfinished=members.select("group").distinct())
        return self._per_tile(
            tiles,
            _tile_similar_pairs,
            "set_a BIGINT, set_b BIGINT, n_common BIGINT, jaccard DOUBLE",
        )

    def per_document(self, canonical_keys: DataFrame) -> DataFrame:
        """Look up each document's canonical key (``keeper``) by ``digest``. Unmatchable documents use their own key."""
        docs = self._sets.select("row_key", "size", "digest")
        matchable = look_up(
            docs.filter("digest IS NOT NULL"),
            canonical_keys,
            ["digest"],
            spread_by="row_key",
        )
        return matchable.unionByName(
            docs.filter("digest IS NULL").withColumn("keeper", F.col("row_key"))
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Hash-partition each group, adding its block count (``blocks``) and each node's ``block``."""
        with_block_count = _with_group_aggregate(
            members, "group", self._blocks.alias("blocks")
        )
        return checkpoint(
            with_block_count.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
        )

    def _with_sets(self, members: DataFrame) -> DataFrame:
        return members.join(
            self.nodes.select("node", "size", "shared", "first.row_key.doc_id"), "node"
        )

    def _open_tiles(self, members: DataFrame, unfinished: DataFrame) -> DataFrame:
        """Return the sets of block pairs that may contain a new match. Only ``unfinished`` groups are self-joined."""
        postings = self._lists.select("signature", "node", "reach").join(
            members, "node"
        )
        min_max_exprs = [
            f"{agg}({name}) AS {agg}_{name}"
            for name in ("label", "size", "reach")
            for agg in ("min", "max")
        ]
        leader_stats = (
            postings.filter(_IS_LEADER_FILTER)
            .groupBy("signature", "group", "block")
            .agg(*map(F.expr, min_max_exprs))
        )
        group_stats = postings.groupBy("signature", "group", "blocks").agg(
            *map(F.expr, min_max_exprs)
        )
        a = checkpoint(leader_stats.select("signature", F.struct("*").alias("a")))
        b = group_stats.select("signature", F.struct("*").alias("b"))
        candidate_pairs = (
            salted_join(a, b, "signature", spread_by="a", rows_per_task=SETS_PER_BLOCK)
            .filter(
                "least(a.min_label, b.min_label) < greatest(a.max_label, b.max_label)"
            )
            .filter(
                "a.min_size <= least(b.max_size, b.max_reach) AND b.min_size <= a.max_reach"
            )
            .selectExpr("a.group", "a.block", "b.group AS other_group", "b.blocks")
            .distinct()
            .join(unfinished.withColumn("unfinished", F.lit(True)), "group", "left")
            .filter("group != other_group OR unfinished")
            .withColumn("other_block", F.expr("explode(sequence(0, blocks - 1))"))
        )
        tile_key = F.flatten(
            F.sort_array(
                F.array(
                    F.array("group", "block"), F.array("other_group", "other_block")
                )
            )
        )
        tiles = candidate_pairs.select(
            *(tile_key[i].alias(name) for i, name in enumerate(_TILE_KEYS))
        ).distinct()
        sides = tiles.withColumn(
            "side",
            F.expr(
                "explode(sequence(0, int(group_a != group_b OR block_a != block_b)))"
            ),
        )
        tile_blocks = sides.selectExpr(
            *_TILE_KEYS,
            "side",
            *(f"IF(side = 0, {n}_a, {n}_b) AS {n}" for n in ("group", "block")),
        )
        return self._with_sets(
            tile_blocks.join(
                members.select("group", "block", "node", "label"), ["group", "block"]
            )
        )

    def _merged_labels(self, tiles: DataFrame) -> DataFrame:
        return connected_components(
            self._per_tile(tiles, _tile_star_edges, "node BIGINT, parent BIGINT")
        )

    def _per_tile(
        self, tiles: DataFrame, func: Callable[..., Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        return map_groups(tiles, _TILE_KEYS, partial(func, self._plan), schema)


def _with_group_aggregate(nodes: DataFrame, key: str, total: Column) -> DataFrame:
    """Join a per-key aggregate back onto the nodes. A window function would process each key in a single task."""
    return look_up(nodes, nodes.groupBy(key).agg(total), [key], spread_by="node")


def _with_component_labels(nodes: DataFrame, star_edges: DataFrame) -> DataFrame:
    return (
        nodes.join(star_edges, "node", "left")
        .withColumn("label", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _build_postings(
    plan: HeavyLightPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for nodes in slice_batches(batches, "shared"):
        row_indices, signatures, _, reach = plan.signatures(nodes)
        node_columns = {
            name: nodes[name].take(row_indices) for name in ("node", "size")
        }
        yield pa.record_batch({"signature": signatures, **node_columns, "reach": reach})


def _sort_by_size_desc(tile: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the tile sorted in join order, plus each row's join side if the tile has two blocks."""
    tile = tile.sort_by([("size", "descending"), ("node", "ascending")])
    sides = tile["side"].to_numpy()
    return tile, (
        [sides]
        if tile["block_a"][0] != tile["block_b"][0]
        or tile["group_a"][0] != tile["group_b"][0]
        else []
    )


def _tile_star_edges(plan: HeavyLightPlan, tile: pa.Table) -> Iterator[pa.Table]:
    """Yield edges from each non-root label in the tile to the lowest label in its connected component."""
    tile, sides = _sort_by_size_desc(tile)
    old_labels = tile["label"].to_numpy()
    labels = old_labels.copy()
    for row, matches, _ in plan.links(tile, labels, *sides):
        matched_labels = labels[[row, *matches]]
        labels[np.isin(labels, matched_labels)] = matched_labels.min()
    yield pa.table(
        {"node": old_labels[labels < old_labels], "parent": labels[labels < old_labels]}
    )


def _tile_similar_pairs(plan: HeavyLightPlan, tile: pa.Table) -> Iterator[pa.Table]:
    tile, sides = _sort_by_size_desc(tile)
    ids = tile["doc_id"]
    sizes = tile["size"].to_numpy()
    for row, matches, overlap in plan.links(tile, *sides):
        jaccard = overlap / (sizes[row] + sizes[matches] - overlap)
        left_ids = ids.take(np.full(len(matches), row))
        yield pa.table(
            {
                "set_a": left_ids,
                "set_b": ids.take(matches),
                "n_common": overlap,
                "jaccard": jaccard,
            }
        )
