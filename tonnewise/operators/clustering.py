"""Deterministic k-means whose result depends only on the input points.

MLlib's k-means uses a single random initialization, which varies with the partitioning and may converge to a poor
local optimum. Here many runs are seeded from hashes of the points and iterate together: each step is one pass over
all points and one aggregation for all runs. Only the centroids are collected to the driver.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct, xxhash64

from tonnewise.operators.tasks import register_pickle_by_value
from tonnewise.operators.vectors import to_matrix
from tonnewise.sources.folders import checkpointed

register_pickle_by_value(__name__)

NUM_INITIALIZATIONS = 30
# A run has converged when an iteration lowers its sum of squared distances by less than this fraction.
MIN_GAIN = 1e-3
OFFSETS_PER_BATCH = 1 << 20

# A chunk of points: vectors, weights, hashes, and squared distances indexed by point, run and centroid.
Measured = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def assign_clusters(
    points: DataFrame, num_clusters: int, num_runs: int = NUM_INITIALIZATIONS
) -> DataFrame:
    """Add ``cluster_id``, ``cluster_size`` and the ``distance`` to the cluster's mean to rows with a ``vector``.

    Clusters are never empty and are numbered from 0 by descending size. With fewer distinct vectors than
    ``num_clusters``, each distinct vector forms its own cluster.
    """
    points = checkpointed(points)
    if points.isEmpty():
        return points.selectExpr(
            "*", "0 AS cluster_id", "0L AS cluster_size", "0D AS distance"
        )
    weighted = (
        points.groupBy("vector")
        .agg(F.count("*").alias("weight"))
        .withColumn("hash", xxhash64("vector"))
    )
    centroids, sizes, means = _fit_best_kmeans_run(
        checkpointed(weighted), num_clusters, num_runs
    )
    cluster_ids = np.argsort(np.argsort(-sizes, kind="stable")).astype(np.int32)

    def assign(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        nearest = _squared_distances(matrix, centroids[None])[:, 0].argmin(axis=1)
        columns = [
            cluster_ids[nearest],
            sizes[nearest].astype(np.int64),
            np.linalg.norm(matrix - means[nearest], axis=1),
        ]
        return pa.StructArray.from_arrays(
            columns, ["cluster_id", "cluster_size", "distance"]
        )

    cluster = arrow_udf(assign, "cluster_id int, cluster_size bigint, distance double")(
        "vector"
    )
    return points.withColumn("_cluster", cluster).select(*points.columns, "_cluster.*")


def _fit_best_kmeans_run(
    points: DataFrame, num_clusters: int, num_runs: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Iterate Lloyd's algorithm until all runs converge and return the best run's centroids, sizes and means.

    An empty centroid is represented by infinity. All start out empty, and one that loses its points is reseeded.
    """
    centroids = np.full((num_runs, num_clusters, len(points.first().vector)), np.inf)
    costs = np.full(num_runs, np.inf)
    rng_seeds = count()
    best = (0, np.inf, ())
    while len(centroids):
        while np.isinf(centroids).any() and _seed_empty_centres(
            points, centroids, next(rng_seeds)
        ):
            pass
        sums = _compute_cluster_sums(points, centroids)
        sizes = sums[..., 0]
        new_costs = sums[..., 1].sum(axis=1)
        means = np.divide(
            sums[..., 2:],
            sums[..., :1],
            out=np.full_like(centroids, np.inf),
            where=sums[..., :1] > 0,
        )
        for num_nonempty, cost, *state in zip(
            np.count_nonzero(sizes, axis=1), new_costs, centroids, sizes, means
        ):
            # The tolerance stops partition-dependent rounding error in the sums from deciding which run is best.
            if (num_nonempty, -cost) > (best[0], -best[1] * (1 - 1e-9)):
                best = (num_nonempty, cost, state)
        is_improving = (new_costs > 0) & (new_costs < costs * (1 - MIN_GAIN))
        centroids = means[is_improving]
        costs = new_costs[is_improving]
    return best[2]


def _seed_empty_centres(
    points: DataFrame, centroids: np.ndarray, rng_seed: int
) -> bool:
    """Seed one empty centroid per run with k-means++ (Arthur and Vassilvitskii, 2007); return whether any was seeded.

    Uses weighted random sampling: each point's key is an exponential variate derived from its hash and divided by
    its sampling weight, and the point with the smallest key is selected.
    """
    runs = np.flatnonzero(np.isinf(centroids).any(axis=(1, 2)))
    multipliers = (
        np.random.default_rng(rng_seed).integers(2**64, size=len(runs), dtype=np.uint64)
        | 1
    )

    def sample_candidates(chunks: Iterator[Measured]) -> pa.RecordBatch:
        min_keys = np.full(len(runs), np.inf)
        candidates = np.zeros((len(runs), centroids.shape[2]))
        for vectors, weights, hashes, sq_distances in chunks:
            scores = weights[:, None] * np.nan_to_num(
                sq_distances.min(axis=2), posinf=1
            )
            exponential = -np.log(((hashes[:, None] * multipliers >> 12) + 0.5) / 2**52)
            keys = np.log(exponential) - np.log(
                scores, out=np.full_like(scores, -np.inf), where=scores > 0
            )
            is_lower = keys.min(axis=0) < min_keys
            min_keys[is_lower], candidates[is_lower] = (
                keys.min(axis=0)[is_lower],
                vectors[keys.argmin(axis=0)[is_lower]],
            )
        return pa.record_batch(
            {"start": runs, "wait": min_keys, "vector": list(candidates)}
        ).filter(min_keys < np.inf)

    candidates_df = _summarise_partitions(
        points,
        centroids[runs],
        sample_candidates,
        "start bigint, wait double, vector array<double>",
    )
    selected = (
        candidates_df.groupBy("start")
        .agg(F.min(struct("wait", "vector"))["vector"])
        .collect()
    )
    for run, vector in selected:
        centroids[run, np.isinf(centroids[run, :, 0]).argmax()] = vector
    return bool(selected)


def _compute_cluster_sums(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the count, squared-distance sum and coordinate sums of the assigned points, per run and centroid."""
    num_runs, num_clusters, num_dimensions = centroids.shape

    def compute_partial_sums(chunks: Iterator[Measured]) -> pa.RecordBatch:
        sums = np.zeros((num_runs, num_clusters, 2 + num_dimensions))
        for vectors, weights, _, sq_distances in chunks:
            membership = (
                sq_distances.argmin(axis=2)[..., None] == np.arange(num_clusters)
            ) * weights[:, None, None]
            sums[..., 0] += membership.sum(axis=0)
            sums[..., 1] += np.einsum(
                "psc,ps->sc", membership, sq_distances.min(axis=2)
            )
            sums[..., 2:] += np.einsum("psc,pd->scd", membership, vectors)
        return pa.record_batch({"place": np.arange(sums.size), "sum": sums.ravel()})

    totals = (
        _summarise_partitions(
            points, centroids, compute_partial_sums, "place bigint, sum double"
        )
        .groupBy("place")
        .sum("sum")
        .toArrow()
    )
    return totals.sort_by("place")[1].to_numpy().reshape(num_runs, num_clusters, -1)


def _summarise_partitions(
    points: DataFrame,
    centroids: np.ndarray,
    summarise: Callable[[Iterator[Measured]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``summarise`` once per partition, computing the distances to the centroids in chunks."""
    chunk_size = max(OFFSETS_PER_BATCH // centroids.size, 1)

    def iter_distance_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Measured]:
        for chunk in (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            vectors = to_matrix(chunk["vector"])
            hashes = chunk["hash"].to_numpy().view(np.uint64)
            yield vectors, chunk["weight"].to_numpy().astype(
                float
            ), hashes, _squared_distances(vectors, centroids)

    return points.mapInArrow(
        lambda batches: iter([summarise(iter_distance_chunks(batches))]), schema
    )


def _squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        np.square(vectors[:, axis, None, None] - centroids[..., axis])
        for axis in range(vectors.shape[1])
    )
