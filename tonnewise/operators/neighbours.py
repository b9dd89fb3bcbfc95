"""Approximate nearest neighbour search in low dimensions, at a roughly constant cost per point.

Points are sorted along several randomly rotated and shifted Z-order curves, and each point is compared with the
block of points around it on each curve. Sorting adapts the blocks to the local density. Recall is estimated on a
small sample that is also searched by brute force, and curves are added until it reaches the target.
"""

from collections.abc import Iterator
from itertools import count as counting
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from tonnewise.operators.joins import join_skewed_lookup
from tonnewise.operators.picking import top_n_per_key
from tonnewise.operators.tasks import get_shuffle_partitions, register_pickle_by_value
from tonnewise.operators.vectors import to_matrix
from tonnewise.sources.folders import checkpointed

register_pickle_by_value(__name__)

TARGET_RECALL = 0.96
RECALL_SAMPLE_SIZE = 256
BLOCK_SIZE = 768
CURVES_PER_PASS = 8
# A Z-order key uses CURVE_BITS bits per dimension, for at most CURVE_DIRECTIONS dimensions.
CURVE_BITS = 48
CURVE_DIRECTIONS = 16
# Safe upper bound on the relative rounding error of a squared distance computed by matrix multiplication.
DOT_PRODUCT_TOLERANCE = 1e-12

NEIGHBOURS_SCHEMA = (
    "point bigint, nearest array<struct<squared: double, other: bigint>>"
)


def find_nearest_neighbours(
    points: DataFrame,
    count: int,
    recall: float = TARGET_RECALL,
    box_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours of each point, with their exact Euclidean distances.

    Args:
        points: rows with a unique ``id`` of any orderable type and a ``vector`` of finite doubles.
        count: number of neighbours per point; fewer are returned only if there are not enough points.
        recall: minimum fraction of the sampled points' neighbours that must be no farther than their true
            ``count``-th nearest neighbour.
        box_size: number of points in the block that each point is compared with on a curve.

    Returns:
        ``id, rank, neighbour, distance``, ranked from 1 by distance and then by the neighbour's id.
    """
    k = count + 1
    if box_size < 3 * k or not 0 <= recall <= 1:
        raise ValueError(
            "box_size must be at least 3 * (count + 1), and recall between 0 and 1"
        )
    points = checkpointed(points)
    # Duplicate vectors have the same neighbours, and no result needs more than count + 1 copies of a vector.
    capped_df = top_n_per_key(points, ["vector"], ["id"], k, "copy")
    capped_df = checkpointed(
        capped_df.selectExpr("*", "monotonically_increasing_id() AS point")
    )
    neighbours_df = _search_neighbours(
        capped_df.select("point", "vector"), k, recall, box_size
    )

    pairs_df = neighbours_df.selectExpr("point", "inline(nearest)")
    neighbours_by_vector_df = (
        join_skewed_lookup(
            pairs_df,
            capped_df.selectExpr("point AS other", "id AS neighbour"),
            ["other"],
        )
        .groupBy("point")
        .agg(
            expr(
                "sort_array(collect_list(struct(sqrt(squared) AS distance, neighbour))) AS nearest"
            )
        )
        .join(capped_df.where("copy = 1").select("point", "vector"), "point")
    )
    exclude_self_sql = (
        f"slice(filter(nearest, other -> other.neighbour != id), 1, {count})"
    )
    joined_df = join_skewed_lookup(points, neighbours_by_vector_df, ["vector"], "inner")
    ranked_df = joined_df.selectExpr(
        "id", f"posexplode({exclude_self_sql}) AS (position, other)"
    )
    return ranked_df.selectExpr(
        "id", "position + 1 AS rank", "other.neighbour", "other.distance"
    )


def _search_neighbours(
    points: DataFrame, k: int, recall: float, box_size: int
) -> DataFrame:
    """Return each point's ``k`` approximate nearest neighbours, including itself, with squared distances."""
    num_points = points.count()
    neighbours_df = points.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA).limit(0)
    k = min(k, num_points)
    if k < 2:
        return neighbours_df
    sample = (
        points.orderBy(xxhash64("vector", "point"))
        .limit(RECALL_SAMPLE_SIZE)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )

    def find_sample_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_nearest_in_block(candidates, sample, k)
            for candidates in _rebatch(batches, 8 * box_size)
        )

    distances_df = points.mapInArrow(
        find_sample_neighbours, NEIGHBOURS_SCHEMA
    ).selectExpr("point", "explode(nearest.squared) AS radius")
    radii_df = broadcast(
        checkpointed(
            top_n_per_key(distances_df, ["point"], ["radius"], k, "n").where(f"n = {k}")
        )
    )
    max_norm = points.selectExpr(
        "max(aggregate(vector, 0D, (total, x) -> total + abs(x)))"
    ).first()[0]
    hit_count_sql = "size(filter(nearest, other -> other.squared <= radius)) - 1"
    for first_curve in counting(step=CURVES_PER_PASS):
        curves_df = points.withColumn(
            "curve",
            explode(sequence(lit(first_curve), lit(first_curve + CURVES_PER_PASS - 1))),
        )
        num_partitions = min(
            ceil(num_points / box_size), get_shuffle_partitions(points)
        )
        keyed_df = curves_df.withColumn("place", _z_order_key(max_norm))
        sorted_df = keyed_df.repartitionByRange(
            num_partitions, "curve", "place"
        ).sortWithinPartitions("curve", "place")
        candidates_df = sorted_df.select("point", "vector").mapInArrow(
            lambda batches: _search_blocks(batches, k, box_size), NEIGHBOURS_SCHEMA
        )
        neighbours_df = checkpointed(
            _merge_neighbour_lists(candidates_df.union(neighbours_df), k)
        )
        if neighbours_df.join(radii_df, "point").selectExpr(
            f"avg({hit_count_sql})"
        ).first()[0] >= recall * (k - 1):
            return neighbours_df


def _merge_neighbour_lists(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Merge each point's per-curve neighbour lists, deduplicate them and keep the ``k`` nearest."""
    nearest_sql = f"slice(sort_array(array_distinct(flatten(collect_list(nearest)))), 1, {k}) AS nearest"
    return neighbours_df.groupBy("point").agg(expr(nearest_sql))


def _z_order_key(max_norm: float) -> Column:
    """Return the Z-order key of ``vector`` in the random basis of its ``curve``. ``max_norm`` must bound all vector norms."""

    def compute_keys(curve_ids: pa.Array, vectors: pa.Array) -> pa.Array:
        curve_ids = curve_ids.to_numpy()
        matrix = to_matrix(vectors) / (4 * max_norm or 1)
        coordinates = np.empty((len(matrix), min(matrix.shape[1], CURVE_DIRECTIONS)))
        for curve_id in np.unique(curve_ids):
            rng = np.random.default_rng(curve_id)
            basis = np.linalg.qr(
                rng.normal(size=(matrix.shape[1], coordinates.shape[1]))
            )[0]
            coordinates[curve_ids == curve_id] = matrix[
                curve_ids == curve_id
            ] @ basis + rng.uniform(0.26, 0.74, basis.shape[1])
        coordinate_bytes = (
            (coordinates * 2.0**64).astype(">u8")[..., None].view(np.uint8)
        )
        bits = (
            np.unpackbits(coordinate_bytes, axis=2, count=CURVE_BITS)
            .transpose(0, 2, 1)
            .reshape(len(matrix), -1)
        )
        return pa.array(map(bytes, np.packbits(bits, axis=1)), pa.binary())

    return arrow_udf(compute_keys, "binary")("curve", "vector")


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        full_batches_end = len(combined) - len(combined) % batch_size
        yield from (
            combined.slice(offset, batch_size)
            for offset in range(0, full_batches_end, batch_size)
        )
        remainder = [combined.slice(full_batches_end)]
    yield from filter(len, remainder)


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, box_size: int
) -> Iterator[pa.RecordBatch]:
    """Search a sliding block of three chunks, comparing each chunk with itself and the two adjacent chunks."""
    chunks = _rebatch(batches, box_size // 3)
    previous_chunk, current_chunk = None, next(chunks, None)
    while current_chunk is not None:
        next_chunk = next(chunks, None)
        block = pa.concat_batches(
            [
                chunk
                for chunk in (previous_chunk, current_chunk, next_chunk)
                if chunk is not None
            ]
        )
        # Deduplicate, because a block that spans two curves may contain the same point twice.
        yield _find_nearest_in_block(
            block.take(np.unique(block["point"], return_index=True)[1]),
            current_chunk,
            k,
        )
        previous_chunk, current_chunk = current_chunk, next_chunk


def _find_nearest_in_block(
    candidates: pa.RecordBatch, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest candidates: prune with a fast matrix product, then compute exact distances."""
    candidate_matrix = to_matrix(candidates["vector"])
    query_matrix = to_matrix(queries["vector"])
    k = min(k, len(candidates))
    candidate_offsets = candidate_matrix - candidate_matrix[0]
    query_offsets = query_matrix - candidate_matrix[0]
    candidate_sq_norms = np.square(candidate_offsets).sum(axis=1)
    query_sq_norms = np.square(query_offsets).sum(axis=1)
    approx_scores = np.column_stack(
        [query_offsets, np.ones(len(query_matrix))]
    ) @ np.vstack([-2 * candidate_offsets.T, candidate_sq_norms])
    thresholds = np.partition(approx_scores, k - 1)[
        :, k - 1
    ] + DOT_PRODUCT_TOLERANCE * (query_sq_norms + candidate_sq_norms.max())

    query_idx, candidate_idx = np.nonzero(approx_scores <= thresholds[:, None])
    sq_distances = np.square(
        query_matrix[query_idx] - candidate_matrix[candidate_idx]
    ).sum(axis=1)
    rank_in_query = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
    top_k_idx = np.lexsort((sq_distances, query_idx))[rank_in_query < k]
    entries = pa.StructArray.from_arrays(
        [sq_distances[top_k_idx], candidates["point"].take(candidate_idx[top_k_idx])],
        ["squared", "other"],
    )
    nearest = pa.ListArray.from_arrays(
        np.arange(len(queries) + 1, dtype=np.int32) * k, entries
    )
    return pa.record_batch({"point": queries["point"], "nearest": nearest})
