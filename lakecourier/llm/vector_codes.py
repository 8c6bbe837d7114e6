"""Product quantization with one byte per subvector and codebooks trained by ball k-means.

Training uses all vectors. Components are quantized to an integer grid, so distances and means are
exact and results are independent of partitioning. Each centroid is the centre of a ball containing
its assigned subvectors. By the triangle inequality, another centroid can be closer to a subvector
only if it lies within twice the subvector's distance from its current centroid. The ball's radius
therefore determines its neighbours, points less than halfway to the nearest neighbour (the stable
area) are skipped, and each further annulus adds one candidate. See Xia et al., "Ball k-Means: Fast
Adaptive Clustering With No Bounds" (2022).
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecourier.llm import batches, tables
from lakecourier.llm.expressions import quote_identifier
from lakecourier.runtime import tasks

_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Per-subspace codebooks. `entries[subspace, index]` is a centroid in units of `1 / scale`."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each centroid's grid cell."""
        lookup_table = F.lit(((self.entries + 0.5) / self.scale).ravel())
        n_parts, n_entries, sub_dim = self.entries.shape

        def decode_subvector(subspace: Column) -> Column:
            index = F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast(
                "int"
            )
            return F.slice(
                lookup_table, (subspace * n_entries + index) * sub_dim + 1, sub_dim
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), decode_subvector)
        )


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    n_rounds: int = 2,
    scale: int = 256,
    output: str = "compressed",
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on the `embedding` column and add a `struct<code, error>` column.

    Each component x is quantized to floor(scale * x), and each vector is split into `n_parts`
    subvectors. Centroids are initialised from the `n_entries` rows with the smallest `vec_id`, or
    from all rows if there are fewer; null ids sort last, and duplicate ids are ordered by vector.
    Each iteration assigns every subvector to its nearest centroid, breaking ties by lower index,
    and updates each non-empty cluster's centroid to the floor of its mean. `code` holds the final
    centroid indexes, and `error` the total squared distance in grid units.

    Rows whose vector is null or contains a null or non-finite value are dropped. Duplicate rows
    each count, other columns pass through, and empty input returns no rows and empty codebooks. The
    job fails if vectors differ in length or are too large for exact 64-bit distances. No vectors
    are shuffled: sums are aggregated map-side, so skewed clusters add no cost.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code's byte can tell 1 to 256 entries apart")
    valid_df = _filter_valid_vectors(vectors)
    df = valid_df.select(
        F.struct("*").alias("row"), _quantize_embedding(scale).alias("grid")
    )
    seeds = df.select("row.vec_id", "grid").orderBy(F.asc_nulls_last("vec_id"), "grid")
    seeds = [seed.grid for seed in seeds.take(n_entries)]
    if any(len(seed) != len(seeds[0]) or len(seed) % n_parts for seed in seeds):
        raise ValueError(
            f"all vectors must have one length that is a multiple of {n_parts}"
        )
    shape = (len(seeds), n_parts, len(seeds[0]) // n_parts if seeds else 0)
    centroids = np.array(seeds, np.int64).reshape(shape).transpose(1, 0, 2)

    df = df.withColumn("code", F.lit(b""))
    for _ in range(n_rounds if centroids.size else 0):
        assignment = _assign_codes(df, centroids, F.col("grid"), F.col("code"))
        df = tables.save(df.withColumn("code", assignment["code"]))
        centroids = _update_centroids(df, centroids)
    final_assignment = _assign_codes(df, centroids, F.col("grid"), F.col("code"))
    result = df.select(
        F.col("row").withField(quote_identifier(output), final_assignment).alias("row")
    )
    return result.select("row.*"), Codebooks(centroids, scale)


def with_codes(
    vectors: DataFrame, codebooks: Codebooks, output: str = "compressed"
) -> DataFrame:
    """Encode new vectors with trained codebooks, following the same rules as `compress_vectors`."""
    assignment = _assign_codes(
        vectors, codebooks.entries, _quantize_embedding(codebooks.scale), F.lit(b"")
    )
    return _filter_valid_vectors(vectors).withColumn(output, assignment)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, initial_labels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each point's nearest centroid and squared distance, and the distance evaluation count.

    `initial_labels` are the points' current cluster assignments. They do not affect the nearest
    centroid, but closer ones prune more candidates. By default each point starts at the nearest of
    the first few centroids.
    """
    n_evaluations = len(points)
    if initial_labels is None:
        pivots = centroids[: math.isqrt(len(centroids))]
        initial_labels = np.argmin(
            [_squared_norm(points - pivot) for pivot in pivots], axis=0
        )
        n_evaluations *= len(pivots)
    labels = initial_labels.copy()
    min_dists = _squared_norm(points - centroids[initial_labels])
    # Distances are squared, so the 2x triangle inequality bound becomes 4x.
    point_bounds = 4 * min_dists
    ball_bounds = np.zeros(len(centroids), np.int64)
    np.maximum.at(ball_bounds, initial_labels, point_bounds)
    centroid_dists = _squared_norm(centroids[:, None] - centroids)
    centroid_dists[
        (centroid_dists > ball_bounds[:, None]) | np.eye(len(centroids), dtype=bool)
    ] = _MAX_DISTANCE
    neighbours = np.argsort(centroid_dists, axis=1).T
    neighbour_dists = np.sort(centroid_dists, axis=1).T

    active = np.arange(len(points))
    for neighbour, neighbour_dist in zip(neighbours, neighbour_dists):
        if not len(
            active := active[
                neighbour_dist[initial_labels[active]] <= point_bounds[active]
            ]
        ):
            break
        candidates = neighbour[initial_labels[active]]
        dists = _squared_norm(
            points.take(active, axis=0) - centroids.take(candidates, axis=0)
        )
        is_better = dists - (candidates < labels[active]) < min_dists[active]
        labels[active[is_better]], min_dists[active[is_better]] = (
            candidates[is_better],
            dists[is_better],
        )
        n_evaluations += len(active)
    return labels, min_dists, n_evaluations


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite vectors. Spark orders NaN above infinity, so one comparison excludes both."""
    return vectors.filter(F.forall("embedding", lambda x: F.abs(x) < math.inf))


def _quantize_embedding(scale: int) -> Column:
    return F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))


def _assign_codes(
    df: DataFrame, centroids: np.ndarray, quantized: Column, previous_code: Column
) -> Column:
    """Return each vector's `struct<code, error>`, warm-starting from `previous_code` if non-empty.

    Ball radii are computed per batch. They never exceed the global radii and avoid an extra pass
    over the data.
    """
    tasks.ship_package(df.sparkSession)
    n_parts, _, sub_dim = centroids.shape
    max_component = math.isqrt(_MAX_DISTANCE // (16 * max(n_parts * sub_dim, 1)))

    def assign(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        components = vectors.flatten().to_numpy()
        if (vectors.value_lengths().to_numpy() != n_parts * sub_dim).any():
            raise ValueError(f"all vectors must have {n_parts * sub_dim} components")
        if ((components > max_component) | (components < -max_component)).any():
            raise ValueError(
                "a component is too large for exact distances; lower the scale"
            )
        points = components.reshape(len(vectors), n_parts, sub_dim)
        previous_labels = batches.flatten(codes)[0].astype(np.intp).reshape(-1, n_parts)
        labels = np.empty(points.shape[:2], np.uint8)
        errors = np.zeros(len(points), np.int64)
        for subspace, codebook in enumerate(centroids):
            initial_labels = (
                previous_labels[:, subspace] if len(previous_labels) else None
            )
            labels[:, subspace], dists, _ = find_nearest_centroids(
                points[:, subspace].copy(), codebook, initial_labels
            )
            errors += dists
        offsets = np.arange(len(points) + 1) * n_parts
        packed_codes = batches.binary_slices(
            labels.ravel(), offsets[:-1], offsets[1:]
        ).cast(pa.binary())
        return pa.StructArray.from_arrays([packed_codes, errors], ["code", "error"])

    return F.arrow_udf(assign, "code binary, error bigint")(quantized, previous_code)


def _update_centroids(df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute centroids as floored cluster means, collecting one row per centroid to the driver."""
    sub_dim = centroids.shape[2]
    hex_indexes = F.regexp_extract_all(F.hex("code"), F.lit(".."), 0)
    assignments = df.select("grid", F.posexplode(hex_indexes).alias("part", "index"))
    sums = [
        F.sum(F.col("grid")[F.col("part") * sub_dim + dim]) for dim in range(sub_dim)
    ]
    totals = assignments.groupBy("part", "index").agg(F.count("*"), *sums)
    updated = centroids.copy()
    for subspace, hex_index, count, *component_sums in totals.collect():
        updated[subspace, int(hex_index, 16)] = [
            total // count for total in component_sums
        ]
    return updated
