"""Exact top-k inner-product search over integer vectors, with a pivot-distance index (Jagadish et al. 2005).

Each vector is keyed by its nearest pivot and its distance from it. A pivot's vectors are split into segments of
bounded size, and each segment is sorted by distance and divided into annuli. The triangle inequality gives an upper
bound on a query's score in an annulus, so annuli are scanned best first and pruned once they cannot change the result.

A query first searches one segment of its nearest pivot. The k-th best score there becomes its threshold (the
``floor`` column), and the query is then routed to the remaining segments of every pivot whose upper bound meets that
threshold. Queries are shuffled and streamed, never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.frames import broadcast_model, sample_training_rows
from fleetcast.operators.partitioning import repartition_by_keys
from fleetcast.session import materialize

QUERY_BLOCK_SIZE = 1024

# Squared-norm limits: scores fit in a long up to the first, and are exact as doubles up to the second.
MAX_SQUARED_NORM, _EXACT_DOUBLE = 2.0**62, 2.0**52

_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class IndexConfig:
    """Index sizes, which affect speed and memory use but not results. Pivots are fitted on ``sample`` vectors."""

    pivots: int = 64
    sample: int = 4096
    segment: int = 16_384
    annulus: int = 256


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``; non-finite or out-of-range components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = scale * value.cast("double")
        return F.when(F.abs(scaled) < MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert the vectors to a matrix of doubles, zero-padding each row to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _find_nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)


def _fit_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Run a few k-means iterations, initialized from the first points of a randomly ordered sample."""
    pivots = np.unique(sample[:num_pivots], axis=0)
    for _ in range(8):
        nearest = _find_nearest_pivots(sample, pivots)
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def score_bounds(
    queries: np.ndarray, pivot: np.ndarray, annuli: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus, given as (inner radius, outer radius, max norm).

    With d the minimum distance that the triangle inequality allows, 2 q.x <= |q|^2 + |x|^2 - d^2. Also, q.x exceeds
    the pivot's own score by at most |q| times the outer radius. A small tolerance is added for rounding error.
    """
    inner, outer, max_norm = annuli.T
    norms, pivot_dist = (
        np.linalg.norm(points, axis=1, keepdims=True)
        for points in (queries, queries - pivot)
    )
    min_dist = np.maximum(0, np.maximum(pivot_dist - outer, inner - pivot_dist))
    bounds = np.minimum(
        (norms**2 + max_norm**2 - min_dist**2) / 2,
        (queries @ pivot)[:, None] + norms * outer,
    )
    return bounds + 1e-9 * (norms + max_norm + outer) ** 2


class Segment:
    """Vectors assigned to one pivot, sorted by distance from it and split into annuli."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, pivot: np.ndarray, annulus: int
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.pivot = pivot
        distances = np.linalg.norm(vectors - pivot, axis=1)
        norms = np.linalg.norm(vectors, axis=1)
        # Sort the rows of each annulus by id so that ties go to the smallest id.
        self.rows = [
            start + np.argsort(ids[start : start + annulus])
            for start in range(0, len(ids), annulus)
        ]
        self.annuli = np.array(
            [
                (distances[r].min(), distances[r].max(), norms[r].max())
                for r in self.rows
            ]
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top k vectors that score at least its threshold, excluding self-matches."""
        bounds = score_bounds(queries, self.pivot, self.annuli)
        top_scores, top_ids = np.full((2, len(queries), k), _NO_SCORE)
        fits_double = (
            np.linalg.norm(queries, axis=1).max() * self.annuli[:, 2].max()
            < _EXACT_DOUBLE
        )
        dtype = np.float64 if fits_double else np.int64

        for annulus in np.argsort(-bounds.max(axis=0), kind="stable"):
            cutoffs = np.maximum(thresholds, top_scores[:, -1])
            if bounds[:, annulus].max() < cutoffs.min():
                break
            active = np.flatnonzero(bounds[:, annulus] >= cutoffs)
            rows = self.rows[annulus]
            scores = (
                queries[active].astype(dtype) @ self.vectors[rows].T.astype(dtype)
            ).astype(np.int64)
            scores[query_ids[active, None] == self.ids[rows]] = _NO_SCORE
            can_improve = scores.max(axis=1) >= cutoffs[active]
            active = active[can_improve]
            top_scores[active], top_ids[active] = _merge_top_k(
                top_scores[active], top_ids[active], scores[can_improve], self.ids[rows]
            )

        query_idx, rank_idx = np.nonzero(
            (top_scores > _NO_SCORE) & (top_scores >= thresholds[:, None])
        )
        hits = {
            "query_id": query_ids[query_idx],
            "vec_id": top_ids[query_idx, rank_idx],
            "score": top_scores[query_idx, rank_idx],
        }
        return pa.record_batch(hits)


def _merge_top_k(
    top_scores: np.ndarray, top_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> list[np.ndarray]:
    """Merge new scores into each row's top-k scores and ids. The columns of ``scores`` must be sorted by id."""
    k = top_scores.shape[1]
    rows = np.arange(len(scores))
    all_scores, all_ids = [top_scores], [top_ids]
    for _ in range(min(k, len(ids))):
        columns = scores.argmax(axis=1)
        all_scores.append(scores[rows, columns])
        all_ids.append(ids[columns])
        scores[rows, columns] = _NO_SCORE
    scores, ids = np.column_stack(all_scores), np.column_stack(all_ids)
    order = np.lexsort((ids, ~scores))[:, :k]
    return [np.take_along_axis(values, order, axis=1) for values in (scores, ids)]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    df = df.filter(F.col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM))
    return materialize(df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _assign_pivots(vectors: DataFrame, pivots: Broadcast) -> DataFrame:
    """Add each vector's nearest ``pivot``, its ``distance`` from it, and its ``norm``."""

    @F.arrow_udf("pivot long, distance double, norm double")
    def compute_pivot_key(values: pa.Array) -> pa.Array:
        points = _to_padded_matrix(values, pivots.value.shape[1])
        nearest = _find_nearest_pivots(points, pivots.value)
        norms = [
            np.linalg.norm(offsets, axis=1)
            for offsets in (points - pivots.value[nearest], points)
        ]
        return pa.StructArray.from_arrays(
            [nearest, *norms], ["pivot", "distance", "norm"]
        )

    return vectors.withColumn("key", compute_pivot_key("vector")).select(
        "vec_id", "vector", "key.*"
    )


def _search_segments(
    index: DataFrame, queries: DataFrame, pivots: Broadcast, k: int, annulus: int
) -> DataFrame:
    """Search the segments that the queries are routed to. A task loads one segment at a time and streams its queries."""
    keys = ["pivot", "segment", "visiting"]

    def split_by_key(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        values = np.column_stack([batch[key] for key in keys])
        boundaries = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        return (
            (values[start].tolist(), batch[start:stop])
            for start, stop in pairwise([0, *boundaries, len(batch)])
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dim = pivots.value.shape[1]
        segment_key = None
        segment = None
        for (*key, is_query), group in groupby(
            (run for batch in batches for run in split_by_key(batch)),
            lambda run: run[0],
        ):
            chunks = (chunk for _, chunk in group)
            if not is_query:
                table = pa.Table.from_batches(chunks)
                segment_key = key
                points = _to_padded_matrix(table["vector"], dim)
                segment = Segment(
                    table["vec_id"].to_numpy(), points, pivots.value[key[0]], annulus
                )
            elif key == segment_key:
                for block in (
                    chunk[i : i + QUERY_BLOCK_SIZE]
                    for chunk in chunks
                    for i in range(0, len(chunk), QUERY_BLOCK_SIZE)
                ):
                    thresholds = block["floor"].fill_null(_NO_SCORE).to_numpy()
                    yield segment.search(
                        block["vec_id"].to_numpy(),
                        _to_padded_matrix(block["vector"], dim),
                        thresholds,
                        k,
                    )

    combined_df = index.withColumn("visiting", F.lit(0)).unionByName(
        queries.withColumn("visiting", F.lit(1)), True
    )
    partitioned_df = repartition_by_keys(
        combined_df.select(*keys, "distance", "vec_id", "vector", "floor"), keys[:2]
    )
    return partitioned_df.sortWithinPartitions(*keys, "distance").mapInArrow(
        search_partition, _HITS_SCHEMA
    )


def _route_to_remaining_segments(
    queries: DataFrame,
    pivots: Broadcast,
    extents: dict[int, tuple],
    num_segments: Column,
) -> DataFrame:
    """Return one row per query and unsearched segment in which the query could meet its score threshold."""

    @F.arrow_udf("array<long>")
    def find_candidate_pivots(values: pa.Array, thresholds: pa.Array) -> pa.Array:
        points = _to_padded_matrix(values, pivots.value.shape[1])
        pivot_ids = np.array(list(extents))
        bounds = np.hstack(
            [
                score_bounds(points, pivots.value[p], np.array([extents[p]]))
                for p in extents
            ]
        )
        is_candidate = bounds >= thresholds.fill_null(_NO_SCORE).to_numpy()[:, None]
        return pa.array(
            [pivot_ids[mask] for mask in is_candidate], pa.list_(pa.int64())
        )

    return (
        queries.withColumn("home", F.array("pivot", "segment"))
        .withColumn("pivot", F.explode(find_candidate_pivots("vector", "floor")))
        .withColumn(
            "segment", F.explode(F.sequence(F.lit(0).cast("long"), num_segments - 1))
        )
        .filter(F.array("pivot", "segment") != F.col("home"))
    )


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to k highest inner products per query.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored. A query never matches
    its own id, and ties go to the smaller id. Shorter vectors are zero-padded. A row is dropped if its id, its vector
    or any component is null, or if its squared norm exceeds ``MAX_SQUARED_NORM``. Rows are deduplicated by id,
    keeping the lexicographically greatest vector.
    """
    spark = vectors.sparkSession
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    if vectors.isEmpty():
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )
    dim = max(1, vectors.union(queries).agg(F.max(F.size("vector"))).first()[0])
    sample = sample_training_rows(
        vectors, config.sample, F.xxhash64("vec_id")
    ).toArrow()["vector"]
    centroids = (
        _fit_pivots(_to_padded_matrix(sample, dim), config.pivots)
        if len(sample)
        else np.zeros((1, dim))
    )
    pivots = broadcast_model(spark, centroids)

    index = materialize(_assign_pivots(vectors, pivots))
    pivot_stats = (
        index.groupBy("pivot")
        .agg(F.count("*"), F.min("distance"), F.max("distance"), F.max("norm"))
        .collect()
    )
    sizes = {row[0]: row[1] for row in pivot_stats}
    extents = {row[0]: row[2:] for row in pivot_stats}
    num_segments = F.get(
        F.lit([sizes.get(p, 0) // config.segment + 1 for p in range(len(centroids))]),
        "pivot",
    )
    segment_id = F.pmod(F.xxhash64("vec_id"), num_segments)
    index = index.withColumn("segment", segment_id)
    queries = _assign_pivots(queries, pivots).withColumn("segment", segment_id)

    initial_hits = materialize(
        _search_segments(
            index,
            queries.withColumn("floor", F.lit(None).cast("long")),
            pivots,
            k,
            config.annulus,
        )
    )
    threshold = F.when(F.count("*") == k, F.min("score")).alias("floor")
    queries = queries.join(
        initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(threshold),
        "vec_id",
        "left",
    )
    remaining_hits = _search_segments(
        index,
        _route_to_remaining_segments(queries, pivots, extents, num_segments),
        pivots,
        k,
        config.annulus,
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        initial_hits.union(remaining_hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
