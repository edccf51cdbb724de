"""Exact top-k inner product search, implemented as a Voronoi-partitioned kNN join.

Based on Lu, Shen, Chen and Ooi, "Efficient processing of k nearest neighbor joins using
MapReduce" (2012). An extra coordinate projects all vectors onto a sphere, where a higher inner
product means a shorter distance. Pivots partition the sphere into Voronoi cells. The vectors
closest to each pivot (the witnesses) give an upper bound on each query's search radius, which the
triangle inequality converts into a range of distances from each pivot. A vector is replicated only
to the query groups whose range contains it.

Floating-point distances are used only for partitioning and pruning, always with a tolerance.
Scores are exact integers.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.plans.ordering import top_n_per_group
from lendlake.plans.sizes import shuffle_partitions
from lendlake.plans.staging import run_concurrently, staged

# Well above the rounding error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-5
# Inner products cannot overflow int64 while squared norms stay below this limit.
_MAX_SQUARED_LENGTH = 2.0**63 * (1 - 1e-9)
# Number of rows compared against all pivots, witnesses or candidates in one matrix product.
_ROWS_PER_STEP = 256
_KMEANS_ITERATIONS = 5

_SCORED_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class PartitionConfig(NamedTuple):
    """Partitioning settings for the kNN join. These do not affect the result.

    Up to `max_pivots` pivots are fitted on `sample_rows` vectors. Each cogroup compares about
    `block_queries` queries with about `block_vectors` vectors.
    """

    max_pivots: int = 512
    sample_rows: int = 10_000
    block_queries: int = 4096
    block_vectors: int = 8192


class _SphereProjection(NamedTuple):
    dimensions: int
    squared_radius: int

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a matrix with one row per vector, zero-padding short vectors."""
        is_present = (
            np.arange(self.dimensions)
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix = np.zeros(is_present.shape, np.int64)
        matrix[is_present] = pc.list_flatten(vectors).to_numpy()
        return matrix

    def lift(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = self.matrix(vectors)
        extra_coordinate = np.sqrt(self.squared_radius - (matrix * matrix).sum(axis=1))
        return np.column_stack([matrix, extra_coordinate]) / np.sqrt(
            self.squared_radius
        )

    def lift_queries(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Append a zero coordinate and normalize, since a query's norm doesn't affect ranking."""
        augmented = np.column_stack([self.matrix(vectors), np.zeros(len(vectors))])
        return augmented / np.maximum(
            np.linalg.norm(augmented, axis=1, keepdims=True), 1
        )


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_PER_STEP)
            for start in range(0, len(batch), _ROWS_PER_STEP)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows that cannot be scored and deduplicate by `vec_id`."""
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return staged(
        valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _fit_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Compact cells give tighter distance bounds."""
    pivots = np.unique(points[:count], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _assign_vector_cells(
    sphere: _SphereProjection, pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _steps(batches):
        pivot_distances = _pairwise_distances(sphere.lift(batch["vector"]), pivots)
        with_cell = batch.append_column(
            "cell", pa.array(pivot_distances.argmin(axis=1))
        )
        yield with_cell.append_column("distance", pa.array(pivot_distances.min(axis=1)))


def _assign_query_cells(
    sphere: _SphereProjection,
    pivots: np.ndarray,
    witnesses: np.ndarray,
    enough: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each query's `cell` and `reach`, the radius covering its `enough` nearest witnesses."""
    for batch in _steps(batches):
        points = sphere.lift_queries(batch["vector"])
        radius = np.partition(
            _pairwise_distances(points, witnesses), enough - 1, axis=1
        )[:, enough - 1]
        with_cell = batch.append_column(
            "cell", pa.array(_pairwise_distances(points, pivots).argmin(axis=1))
        )
        yield with_cell.append_column("reach", pa.array(radius + _DISTANCE_TOLERANCE))


def _group_cells(
    pivots: np.ndarray, queries_per_cell: np.ndarray, block_queries: int
) -> np.ndarray:
    """Return each cell's group, or -1 for cells with no queries.

    Each group starts from the unassigned cell with the most queries and greedily adds the nearest
    unassigned cells while the total stays within `block_queries`.
    """
    cell_to_group = np.full(len(pivots), -1)
    pivot_distances = _pairwise_distances(pivots, pivots)
    while len(
        unassigned := np.flatnonzero((cell_to_group < 0) & (queries_per_cell > 0))
    ):
        nearest_cells = unassigned[
            np.argsort(
                pivot_distances[
                    unassigned[queries_per_cell[unassigned].argmax()], unassigned
                ]
            )
        ]
        n_cells = max(
            1,
            np.count_nonzero(
                np.cumsum(queries_per_cell[nearest_cells]) <= block_queries
            ),
        )
        cell_to_group[nearest_cells[:n_cells]] = cell_to_group.max() + 1
    return cell_to_group


def _compute_distance_bounds(
    queries: DataFrame,
    sphere: _SphereProjection,
    pivots: np.ndarray,
    cell_to_group: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on a candidate's distance to its pivot, by cell and group."""
    shape = len(pivots), cell_to_group.max() + 1

    def compute_partition_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        inner = np.full(shape, np.inf)
        outer = np.full(shape, -np.inf)
        for batch in _steps(batches):
            pivot_distances = _pairwise_distances(
                sphere.lift_queries(batch["vector"]), pivots
            )
            groups = cell_to_group[batch["cell"].to_numpy()]
            radius = batch["reach"].to_numpy()[:, None]
            np.minimum.at(inner.T, groups, pivot_distances - radius)
            np.maximum.at(outer.T, groups, pivot_distances + radius)
        populated = np.flatnonzero(outer >= 0)
        yield pa.record_batch(
            {
                "entry": populated,
                "low": inner.flat[populated],
                "high": outer.flat[populated],
            }
        )

    partition_bounds = queries.mapInArrow(
        compute_partition_bounds, "entry bigint, low double, high double"
    )
    flat_indices, low, high = (
        partition_bounds.groupBy("entry")
        .agg(F.min("low"), F.max("high"))
        .toArrow()
        .columns
    )
    inner, outer = np.empty(shape), np.empty(shape)
    inner.flat[flat_indices.to_numpy()], outer.flat[flat_indices.to_numpy()] = (
        low.to_numpy(),
        high.to_numpy(),
    )
    return inner, outer


def _replicate_to_groups(
    inner: np.ndarray, outer: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _steps(batches):
        cells = batch["cell"].to_numpy()
        distance = batch["distance"].to_numpy()[:, None]
        rows, groups = np.nonzero(
            (inner[cells] <= distance) & (distance <= outer[cells])
        )
        yield batch.take(rows).append_column("group_no", pa.array(groups))


def _find_block_top_k(
    sphere: _SphereProjection,
    pivots: np.ndarray,
    enough: int,
    queries: pa.Table,
    vectors: pa.Table,
) -> pa.Table:
    """Find each query's top `enough` vectors within a block, preferring smaller IDs on ties."""
    results = [_SCORED_SCHEMA.empty_table()]
    if not len(queries) or not len(vectors):
        return results[0]
    queries, vectors = queries.sort_by("cell"), vectors.sort_by("vec_id")
    # float64 multiplication is faster, and exact as long as no sum can exceed 2^53.
    dtype = np.float64 if sphere.squared_radius < 2**53 else np.int64
    matrix = sphere.matrix(vectors["vector"]).astype(dtype)
    ids, cells, distance = (
        vectors[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )

    for batch in _steps(queries.to_batches()):
        pivot_distances = _pairwise_distances(
            sphere.lift_queries(batch["vector"]), pivots
        )
        radius = batch["reach"].to_numpy()[:, None]
        inner = (pivot_distances - radius).min(axis=0)
        outer = (pivot_distances + radius).max(axis=0)
        candidates = np.flatnonzero(
            (inner[cells] <= distance) & (distance <= outer[cells])
        )
        if not len(candidates):
            continue
        scores = sphere.matrix(batch["vector"]).astype(dtype) @ matrix[candidates].T
        cutoff_index = max(len(candidates) - enough, 0)
        cutoff_scores = np.partition(scores, cutoff_index, axis=1)[:, [cutoff_index]]
        is_tied = scores == cutoff_scores
        first_ties = is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= enough)
        rows, columns = np.nonzero((scores > cutoff_scores) | first_ties)
        top_matches = [
            batch["vec_id"].take(rows),
            ids[candidates[columns]],
            scores[rows, columns].astype("i8"),
        ]
        results.append(pa.table(top_matches, schema=_SCORED_SCHEMA))
    return pa.concat_tables(results)


def _in_blocks(
    rows: DataFrame, own: str, other: str, counts: dict[str, list[int]]
) -> DataFrame:
    """Hash each group's rows by ID into `own` buckets and replicate across all `other` buckets."""
    own_count, other_count = (
        F.lit(counts[column])[F.col("group_no")] for column in (own, other)
    )
    return (
        rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_count).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), other_count - 1)))
        .repartition(shuffle_partitions(rows), "group_no", "block", "shard")
    )


def _count_rows_per_cell(df: DataFrame, n_cells: int) -> np.ndarray:
    counts = dict(df.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(n_cells)])


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each query's top k vectors by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. Ties are
    broken by ascending ID. If there are fewer than k candidates, all are returned. Short or empty
    vectors are zero-padded. Rows are dropped if their ID, vector or any component is null, or if
    their squared norm overflows int64. Rows are deduplicated by ID, keeping the lexicographically
    smallest vector. Identical vectors share a cell, which is split across tasks if it is large.
    """
    spark = vectors.sparkSession
    queries, vectors = run_concurrently(
        spark,
        partial(_filter_valid_vectors, queries),
        partial(_filter_valid_vectors, vectors),
    )
    combined = queries.withColumn("asks", F.lit(True)).union(
        vectors.withColumn("asks", F.lit(False))
    )
    n_queries, n_vectors, *sphere_params = combined.selectExpr(
        "count_if(asks)",
        "count_if(NOT asks)",
        "max(size(vector))",
        "greatest(1, max(aggregate(vector, 0L, (total, x) -> total + x * x)))",
    ).first()
    if not n_queries or not n_vectors:
        return spark.createDataFrame(
            [], "query_id bigint, rank int, vec_id bigint, score bigint"
        )
    sphere = _SphereProjection(*sphere_params)
    n_neighbors = min(k + skip_own_id, n_vectors)

    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(layout.sample_rows).toArrow()
    pivots = _fit_pivots(
        sphere.lift(sample["vector"]), min(layout.max_pivots, isqrt(n_vectors))
    )
    base_schema = "vec_id bigint, vector array<bigint>, cell bigint"
    vectors = vectors.mapInArrow(
        partial(_assign_vector_cells, sphere, pivots), f"{base_schema}, distance double"
    )
    nearest_to_pivots = top_n_per_group(
        vectors, ["cell"], ["distance", "vec_id"], n_neighbors, "place"
    )
    witnesses = sphere.lift(nearest_to_pivots.select("vector").toArrow()["vector"])
    assign_queries = partial(
        _assign_query_cells, sphere, pivots, witnesses, n_neighbors
    )
    queries = staged(
        queries.mapInArrow(assign_queries, f"{base_schema}, reach double"), "queries"
    )

    queries_per_cell = _count_rows_per_cell(queries, len(pivots))
    cell_to_group = _group_cells(pivots, queries_per_cell, layout.block_queries)
    inner, outer = _compute_distance_bounds(queries, sphere, pivots, cell_to_group)
    cell_stats = vectors.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    max_vectors_per_group = sum(
        size * (inner[cell] <= radius) for cell, size, radius in cell_stats
    )
    queries_per_group = np.bincount(
        cell_to_group[cell_to_group >= 0], queries_per_cell[cell_to_group >= 0]
    )
    counts = {
        "block": [ceil(n / layout.block_queries) for n in queries_per_group],
        "shard": [ceil(n / layout.block_vectors) for n in max_vectors_per_group],
    }

    queries = queries.withColumn(
        "group_no", F.lit(cell_to_group.tolist())[F.col("cell")].cast("bigint")
    )
    vectors = vectors.mapInArrow(
        partial(_replicate_to_groups, inner, outer),
        f"{base_schema}, distance double, group_no bigint",
    )
    cogroup_keys = ["group_no", "block", "shard"]
    scored = (
        _in_blocks(queries, "block", "shard", counts)
        .groupBy(cogroup_keys)
        .cogroup(_in_blocks(vectors, "shard", "block", counts).groupBy(cogroup_keys))
        .applyInArrow(
            partial(_find_block_top_k, sphere, pivots, n_neighbors),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    if skip_own_id:
        scored = scored.filter("query_id != vec_id")
    top_k = top_n_per_group(
        scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
