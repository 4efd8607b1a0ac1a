"""Approximate nearest-neighbour search for coins using random-hyperplane LSH (Charikar, 2002).

Coins are compared only within hash buckets. The number of bits keeps buckets near a fixed size as
the market grows, and the number of hash tables is derived from the target recall at the minimum
similarity. An oversized bucket is split into tiles, never truncated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions import panels
from tickerloom.operators.ranking import number_rows
from tickerloom.operators.skew import salted_join
from tickerloom.operators.tiles import Tile, map_tiles, assign_blocks_by_position
from tickerloom.runtime import checkpoint

# Similarities equal to this many decimals are ties, so floating-point summation order does not affect ranking.
_DECIMALS = 12

_ROWS_PER_STEP = 128

# Hash even small markets, so that the search behaves consistently at every scale.
_MIN_HASH_BITS = 5


def choose_lsh_params(
    num_coins: int, bucket_size: int, min_similarity: float, recall: float
) -> tuple[int, int]:
    """Return the hash bits and table count needed to find a pair at ``min_similarity`` with probability ``recall``."""
    num_bits = max(
        math.ceil(math.log2(max(num_coins, 1) / bucket_size)), _MIN_HASH_BITS
    )
    collision_probability = (1 - math.acos(min_similarity) / math.pi) ** num_bits
    return num_bits, math.ceil(
        math.log(1 - recall) / math.log(1 - collision_probability)
    )


def find_nearest_peers(
    vectors: DataFrame,
    k: int = 5,
    min_similarity: float = 0.7,
    recall: float = 0.99,
    bucket_size: int = 4_096,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` rows of (asset, peer, similarity) per unit vector. Similarities are exact."""
    vector_hash = F.expr(
        f"md5(CAST(transform(vector, x -> CAST(rint(x * 1e{_DECIMALS}) AS BIGINT)) AS STRING))"
    )
    coins = checkpoint(vectors.select("asset", "vector", vector_hash.alias("shape")))

    # Ties are broken by name, so among identical vectors only the first k + 1 assets can be selected as peers.
    duplicate_rank = F.row_number().over(Window.partitionBy("shape").orderBy("asset"))
    representatives = checkpoint(
        coins.withColumn("copy_no", duplicate_rank).filter(f"copy_no <= {k + 1}")
    )
    duplicate_groups = (
        representatives.groupBy("shape")
        .agg(F.sort_array(F.collect_list("asset")).alias("names"))
        .filter(f"size(names) > {k}")
    )
    duplicate_peers = (
        salted_join(
            coins.drop("vector"),
            duplicate_groups,
            "shape",
            spread_by="asset",
            rows_per_task=500_000,
        )
        .filter("asset > array_max(names)")
        .selectExpr(
            "asset", f"explode(slice(names, 1, {k})) AS peer", "1D AS similarity"
        )
    )

    num_bits, num_tables = choose_lsh_params(
        representatives.count(), bucket_size, min_similarity, recall
    )
    bucketed = number_rows(
        checkpoint(_assign_lsh_buckets(representatives, num_bits, num_tables, seed)),
        ["table", "bucket"],
        ["asset"],
    )
    candidates = map_tiles(
        bucketed.join(representatives.select("asset", "vector"), "asset"),
        ["table", "bucket"],
        assign_blocks_by_position(2 * bucket_size),
        lambda tile: _find_top_peers_in_tile(tile, k, min_similarity),
        "asset STRING, peer STRING, similarity DOUBLE",
    )
    similarity_window = Window.partitionBy("asset").orderBy(
        F.expr(f"-rint(similarity * 1e{_DECIMALS})"), "peer"
    )
    ranked = (
        candidates.groupBy("asset", "peer")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("peer_no", F.row_number().over(similarity_window))
    )
    return ranked.filter(f"peer_no <= {k}").drop("peer_no").unionByName(duplicate_peers)


def _assign_lsh_buckets(
    vectors: DataFrame, num_bits: int, num_tables: int, seed: int
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = panels.to_matrix(batch["vector"])
            for table in range(num_tables):
                hyperplanes = np.random.default_rng([seed, table]).standard_normal(
                    (matrix.shape[1], num_bits)
                )
                buckets = (matrix @ hyperplanes > 0) @ (1 << np.arange(num_bits))
                yield pa.record_batch(
                    {
                        "asset": batch["asset"],
                        "table": np.full(len(matrix), table),
                        "bucket": buckets,
                    }
                )

    return vectors.select("asset", "vector").mapInArrow(
        hash_vectors, "asset STRING, table BIGINT, bucket BIGINT"
    )


def _find_top_peers_in_tile(
    tile: Tile, k: int, min_similarity: float
) -> Iterator[dict]:
    matrix = panels.to_matrix(tile.rows["vector"])
    names = tile.rows["asset"]
    directions = (
        [(tile.left, tile.right)]
        if tile.is_diagonal
        else [(tile.left, tile.right), (tile.right, tile.left)]
    )
    for queries, candidates in directions:
        candidate_vectors = matrix[candidates].T
        for query_batch in np.array_split(
            queries, math.ceil(len(queries) / _ROWS_PER_STEP)
        ):
            scores = matrix[query_batch] @ candidate_vectors
            if tile.is_diagonal:
                scores[np.arange(len(query_batch)), query_batch] = -1
            i, j = _top_k_per_row(scores, k, min_similarity)
            yield {
                "asset": names.take(query_batch[i]),
                "peer": names.take(candidates[j]),
                "similarity": scores[i, j],
            }


def _top_k_per_row(
    scores: np.ndarray, k: int, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores of at least ``min_score``, breaking ties by lowest column."""
    thresholds = np.full(len(scores), min_score)
    exceeds_k = np.count_nonzero(scores >= min_score, axis=1) > k
    if exceeds_k.any():
        kth_scores = np.partition(scores[exceeds_k], -k, axis=1)[:, -k]
        thresholds[exceeds_k] = np.maximum(kth_scores - 10.0**-_DECIMALS, min_score)
    i, j = np.nonzero(scores >= thresholds[:, None])
    order = np.lexsort((j, -scores[i, j].round(_DECIMALS), i))
    i, j = i[order], j[order]
    in_top_k = np.arange(len(i)) - np.searchsorted(i, i) < k
    return i[in_top_k], j[in_top_k]
