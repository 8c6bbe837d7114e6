from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakecourier.llm import queries, vector_codes
from lakecourier.llm.tables import SCHEMAS
from tests.llm.corpus import read
from tests.support import to_multiset


def brute_force(
    rows: list[tuple], n_subspaces: int = 16, n_centroids: int = 64
) -> Counter:
    """Compute reference product quantization results using Lloyd's algorithm with exhaustive search."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvectors = (
        np.array([row[1] for row in valid_rows])
        .reshape(len(valid_rows), n_subspaces, -1)
        .transpose(1, 0, 2)
    )
    codebooks = subvectors[:, :n_centroids].copy()
    for iterations_left in (2, 1, 0):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, centroid_id in (
            np.ndindex(codebooks.shape[:2]) if iterations_left else ()
        ):
            if len(
                cluster_points := subvectors[subspace, codes[subspace] == centroid_id]
            ):
                codebooks[subspace, centroid_id] = cluster_points.sum(axis=0) // len(
                    cluster_points
                )
    errors = distances.min(axis=2).sum(axis=0).tolist()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return Counter(
        (vec_id, bytes(code.tolist()).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(valid_rows, codes.T, errors)
    )


def make_vectors_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMAS["embeddings"]).repartition(3)


def run_compression_query(spark, tmp_path, rows: list[tuple]) -> Counter:
    make_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    return to_multiset(queries.compressed_vectors(spark, str(tmp_path)))


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 20), st.integers(1, 4), st.booleans())
def test_finds_nearest_centroid_from_any_initial_assignment(
    seed, n_centroids, n_dims, warm_start
):
    """Use a small coordinate range so that distance ties and duplicate centroids are common."""
    rng = np.random.default_rng(seed)
    points = rng.integers(-3, 4, (200, n_dims))
    centroids = rng.integers(-3, 4, (n_centroids, n_dims))
    initial_assignments = rng.integers(0, n_centroids, 200) if warm_start else None
    assignments, min_distances, _ = vector_codes.find_nearest_centroids(
        points, centroids, initial_assignments
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (assignments == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


def test_pruning_limits_distance_computations_to_assigned_and_neighbouring_centroids():
    centroids = np.arange(64)[:, None] * 100
    initial_assignments = np.arange(64)
    assert (
        vector_codes.find_nearest_centroids(
            centroids + 49, centroids, initial_assignments
        )[2]
        == 64
    )
    assignments, _, n_distances = vector_codes.find_nearest_centroids(
        centroids + 51, centroids, initial_assignments
    )
    assert assignments.tolist() == [*range(1, 64), 63] and n_distances == 64 + 2 * 63


def test_query_matches_brute_force(spark, given_tables):
    rows = [tuple(row.values()) for row in read(given_tables, "embeddings")]
    assert to_multiset(queries.compressed_vectors(spark, given_tables)) == brute_force(
        rows
    )


@pytest.mark.parametrize("n_rows", [3, 300])
def test_edge_case_rows_match_brute_force(spark, tmp_path, n_rows):
    points = (np.random.default_rng(3).integers(-5, 5, (n_rows, 32)) / 512).tolist()
    rows = [
        (n - 5, points[n * (n % 3 > 0)], [None, 1, 2][n % 3]) for n in range(n_rows)
    ]
    rows += [
        rows[1],
        (rows[1][0], points[2], 7),
        (None, points[1], None),
        (-9, None, 1),
    ]
    rows += [
        (-8, [invalid_value, *points[0][1:]], 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    assert run_compression_query(spark, tmp_path, rows) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_returns_no_rows_without_valid_vectors(spark, tmp_path, rows):
    assert not run_compression_query(spark, tmp_path, rows)


def test_compression_preserves_extra_columns_and_round_trips(spark):
    conflicting_columns = {
        name: F.lit("extra") for name in ("row", "grid", "code", "a.b", "c`d", "part")
    }
    input_df = make_vectors_df(
        spark, [(n, [n / 8, -n / 8, 1.0, n / 4], n) for n in range(6)]
    )
    compressed_df, codebooks = vector_codes.compress_vectors(
        input_df.withColumns(conflicting_columns), n_parts=2
    )
    assert compressed_df.columns == [
        *input_df.columns,
        *conflicting_columns,
        "compressed",
    ]
    reencoded_df = vector_codes.with_codes(input_df, codebooks)
    assert to_multiset(reencoded_df, "vec_id", "compressed") == to_multiset(
        compressed_df, "vec_id", "compressed"
    )
    for vector, decoded in reencoded_df.select(
        "embedding", codebooks.decode(reencoded_df.compressed.code)
    ).collect():
        assert decoded == pytest.approx(vector, abs=1 / 256)


@pytest.mark.parametrize("last", [[1.0] * 3, [1.0] * 4, [1e30, 1.0]])
def test_raises_on_dimension_mismatch_or_out_of_range_values(spark, last):
    input_df = make_vectors_df(spark, [(1, [0.0, 0.0], 1), (2, last, 1)])
    with pytest.raises(PySparkException, match="component"):
        vector_codes.compress_vectors(input_df, n_parts=2, n_entries=1)
