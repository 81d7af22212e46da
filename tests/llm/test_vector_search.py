import numpy as np
import pyarrow.parquet as pq

from fleetcast.llm import queries
from fleetcast.llm.vector_search import (
    IndexConfig,
    Segment,
    quantize,
    score_bounds,
    top_k,
)
from tests.helpers import make_df
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, query_ids, k):
    expected = []
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], v)), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(expected)


def test_top_k_matches_brute_force_on_sample_embeddings(spark, corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pylist()
    quantized = {
        row["vec_id"]: np.floor(256 * np.array(row["embedding"], float)) for row in rows
    }
    vectors = {
        vec_id: values.astype(int).tolist()
        for vec_id, values in quantized.items()
        if np.isfinite(values).all()
    }
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert sorted(queries.nearest_vectors(spark, corpus_dir).collect()) == expected


def test_top_k_matches_brute_force_with_unequal_cluster_norms_and_duplicate_vectors(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.integers(-300, 300, (12, 6))[rng.integers(0, 12, 900)] + rng.integers(
        -4, 5, (900, 6)
    )
    points[::3], points[7] = points[0], 0
    vectors = dict(zip(rng.permutation(900).tolist(), points.tolist()))
    vectors_df = make_df(spark, SCHEMA, vectors.items())
    result = top_k(
        vectors_df,
        vectors_df.filter("vec_id % 4 = 0"),
        7,
        IndexConfig(pivots=9, segment=50, annulus=6),
    )
    assert sorted(result.collect()) == brute_force_top_k(vectors, range(0, 900, 4), 7)


def test_score_upper_bounds_hold_and_prune_distant_cluster():
    rng = np.random.default_rng(1)
    pivot = np.full(8, 100.0)
    points = pivot + rng.integers(-9, 10, (200, 8))
    points = points[np.linalg.norm(points - pivot, axis=1).argsort()]
    segment = Segment(np.arange(200), points, pivot, 20)
    query_vectors = np.vstack([-pivot, rng.normal(0, 80, (50, 8))])
    bounds = score_bounds(query_vectors, pivot, segment.annuli)
    assert (bounds >= (query_vectors @ points.T).reshape(51, 10, 20).max(axis=2)).all()
    assert bounds[0].max() < 0


def test_handles_edge_case_rows(spark):
    large_value = 2.0**29 + 1
    valid_vectors = {
        0: [1.0, 2.0],
        1: [3.0],
        2: [],
        3: [large_value, 1.0],
        4: [large_value, 0.0],
        5: [0.0, 1.0, 9.0],
    }
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [np.nan]),
        (9, [np.inf, 1.0]),
        (10, [1e300]),
        (None, [9.0, 9.0]),
    ]
    raw_df = make_df(
        spark,
        "vec_id long, vector array<double>",
        [*valid_vectors.items(), *invalid_rows, (1, [3.0]), (1, [-3.0])],
    )
    vectors_df = with_conflicting_columns(
        raw_df.withColumn("vector", quantize("vector", 1))
    )
    vectors = {
        vec_id: [int(value) for value in vector]
        for vec_id, vector in valid_vectors.items()
    }
    assert sorted(top_k(vectors_df, vectors_df, 9).collect()) == brute_force_top_k(
        vectors, vectors, 9
    )


def test_top_k_returns_no_rows_for_empty_or_self_only_input(spark):
    empty_df = make_df(spark, SCHEMA, [])
    single_row_df = make_df(spark, SCHEMA, [(0, [1])])
    assert (
        collect_sorted_rows(top_k(empty_df, single_row_df, 5))
        == collect_sorted_rows(top_k(single_row_df, empty_df, 5))
        == collect_sorted_rows(top_k(single_row_df, single_row_df, 5))
        == []
    )
