"""Principal component analysis (PCA) of the cohort's genotypes.

The genotype matrix stays sparse and distributed: centring is applied only to the small aggregated results.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    struct,
    zip_with,
)

from genosieve.errors import ConvergenceError
from genosieve.models.linear import gram_matrix, vector_sum
from genosieve.models.markers import MarkerPanel
from genosieve.operators.joins import skew_join
from genosieve.storage.working import materialize

# Up to this many markers, the covariance matrix (72 MB) is built in one pass and decomposed exactly.
MAX_DIRECT_MARKERS = 3000
# Larger panels use subspace iteration, with this many vectors in addition to the requested components.
OVERSAMPLING_VECTORS = 13
MAX_ITERATIONS = 300
# Maximum relative residual of a converged eigenpair. Guarantees an eigenvalue within 1% of a true one, and a
# correlation above 0.99 with the true eigenvector if no other eigenvalue is within 10%.
TOLERANCE = 0.01
# Variances below this are rounding error, so their components are set to zero.
VARIANCE_EPSILON = 1e-10


def compute_principal_components(
    panel: MarkerPanel,
    samples: DataFrame,
    n_components: int = 3,
    direct_markers: int = MAX_DIRECT_MARKERS,
) -> DataFrame:
    """Return each sample's `markers_carried` and scores `pc1`, `pc2`, ... in order of decreasing variance.

    Raises `ConvergenceError` if the components do not converge to within `TOLERANCE`.
    """
    is_small = panel.markers.count() <= direct_markers
    loadings = (
        _compute_loadings_directly(panel, n_components)
        if is_small
        else _compute_loadings_iteratively(panel, n_components)
    )
    projected_mean = loadings.agg(vector_sum("vector", n_components, "mean")).first()[0]
    projected = _project(panel, loadings, n_components)
    scores = (
        f"coalesce(vector[{k}], 0) - {projected_mean[k] or 0.0!r}D AS pc{k + 1}"
        for k in range(n_components)
    )
    return samples.join(projected, "biospecimen_id", "left").selectExpr(
        "biospecimen_id", "coalesce(markers_carried, 0) AS markers_carried", *scores
    )


def _project(panel: MarkerPanel, loadings: DataFrame, width: int) -> DataFrame:
    """Multiply the uncentred genotype matrix by `loadings`, which has one `vector` per marker."""
    return (
        skew_join(panel.genotypes, loadings, ["marker"])
        .groupBy("biospecimen_id")
        .agg(
            vector_sum("vector", width, "copies").alias("vector"),
            count("*").alias("markers_carried"),
        )
    )


def _compute_loadings_directly(panel: MarkerPanel, n_components: int) -> DataFrame:
    spark = panel.markers.sparkSession
    markers = (
        panel.markers.selectExpr("marker", "2 * allele_frequency AS mean")
        .toArrow()
        .sort_by("marker")
    )
    loadings = np.zeros((markers.num_rows, n_components))
    if markers.num_rows:
        marker_index = spark.createDataFrame(
            pa.table({"marker": markers["marker"], "place": range(markers.num_rows)})
        )
        sparse_rows = (
            panel.genotypes.join(broadcast(marker_index), "marker")
            .groupBy("biospecimen_id")
            .agg(collect_list(struct("place", "copies")).alias("entries"))
        )
        gram = gram_matrix(
            sparse_rows, "entries.copies", markers.num_rows, "entries.place"
        )
        means = markers["mean"].to_numpy()
        _, axes = _compute_principal_axes(
            gram / panel.cohort_size - np.outer(means, means)
        )
        loadings[:, : axes.shape[1]] = axes[:, :n_components]
    return spark.createDataFrame(
        markers.append_column(
            "vector", pa.array(list(loadings), pa.list_(pa.float64()))
        )
    )


def _compute_loadings_iteratively(panel: MarkerPanel, n_components: int) -> DataFrame:
    """Run subspace iteration using joins. Collected matrices scale with the block width, not the marker count."""
    width = n_components + OVERSAMPLING_VECTORS
    initial_vector = f"transform(sequence(1, {width}), k -> xxhash64(marker, k) / pow(2, 63)) AS vector"
    block = panel.markers.selectExpr(
        "marker", "2 * allele_frequency AS mean", initial_vector
    )
    for _ in range(MAX_ITERATIONS):
        with_product = materialize(_with_covariance_product(panel, block, width))
        gram = gram_matrix(with_product, "concat(vector, image)", 2 * width)
        basis = _orthonormalisation_matrix(gram[:width, :width])
        variances, axes = _compute_principal_axes(
            basis.T @ gram[:width, width:] @ basis
        )
        top_axes = basis @ axes[:, :n_components]
        variances = variances[:n_components]
        squared_residuals = (top_axes * (gram[width:, width:] @ top_axes)).sum(
            axis=0
        ) - variances**2
        if np.all(
            squared_residuals <= (TOLERANCE * variances) ** 2 + VARIANCE_EPSILON**2
        ):
            return materialize(_multiply_by_matrix(with_product, "vector", top_axes))
        block = materialize(
            _multiply_by_matrix(
                with_product, "image", _orthonormalisation_matrix(gram[width:, width:])
            )
        )
    raise ConvergenceError(
        f"the principal components did not settle in {MAX_ITERATIONS} passes"
    )


def _with_covariance_product(
    panel: MarkerPanel, block: DataFrame, width: int
) -> DataFrame:
    """Add `image`, the product of the covariance matrix and the block, computed as X'(X V) / n - mean (mean' V)."""
    projected_mean = lit(block.agg(vector_sum("vector", width, "mean")).first()[0])
    uncentred_product = (
        skew_join(panel.genotypes, _project(panel, block, width), ["biospecimen_id"])
        .groupBy("marker")
        .agg(vector_sum("vector", width, "copies").alias("image"))
    )
    image = zip_with(
        "image",
        projected_mean,
        lambda total, offset: total / panel.cohort_size - col("mean") * offset,
    )
    return block.join(uncentred_product, "marker").withColumn("image", image)


def _compute_principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order and sign-normalised eigenvectors, zeroed where variance is negligible."""
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return variances, axes * signs * (variances > VARIANCE_EPSILON)


def _orthonormalisation_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalises vectors with this Gram matrix, mapping linearly dependent ones to 0."""
    eigenvalues, eigenvectors = _compute_principal_axes(gram)
    is_independent = eigenvalues > VARIANCE_EPSILON * max(1.0, eigenvalues[0])
    return (
        eigenvectors
        * is_independent
        / np.sqrt(np.where(is_independent, eigenvalues, 1.0))
    )


def _multiply_by_matrix(block: DataFrame, column: str, matrix: np.ndarray) -> DataFrame:
    vectors = block.selectExpr("marker", "mean", f"{column} AS vector")
    return vectors.mapInArrow(
        partial(_multiply_batches, matrix),
        "marker long, mean double, vector array<double>",
    )


def _multiply_batches(
    matrix: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy().reshape(-1, len(matrix)) @ matrix
        yield batch.set_column(
            2, "vector", pa.array(list(vectors), pa.list_(pa.float64()))
        )
