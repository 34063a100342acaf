"""Vector sums and Gram matrices over the rows of a DataFrame."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Number of rows converted to a dense matrix at a time.
_BLOCK_ROWS = 1024


def vector_sum(vector: str, width: int, scale: str = "1") -> Column:
    """Return an aggregate column for the element-wise sum of `scale` times `vector`, both given as SQL expressions."""
    return expr(
        f"array({', '.join(f'sum({scale} * {vector}[{i}])' for i in range(width))})"
    )


def gram_matrix(
    rows: DataFrame, values: str, width: int, places: str | None = None
) -> np.ndarray:
    """Sum the outer products v v' of the vectors in `values`. For sparse vectors, `places` gives the indices.

    Each task computes a partial matrix, and a shuffle sums these by row index. Only the final result is collected.
    """
    vectors = rows.selectExpr(
        f"{places or f'sequence(0, {width - 1})'} AS places", f"{values} AS values"
    )
    partial_sums = vectors.mapInArrow(
        partial(_partial_gram, width), "line int, products array<double>"
    )
    totals = (
        partial_sums.repartition("line")
        .mapInArrow(_sum_gram_rows, partial_sums.schema)
        .toArrow()
    )
    gram = np.zeros((width, width))
    gram[totals["line"].to_numpy()] = (
        totals["products"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return gram


def _partial_gram(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((width, width))
    for batch in batches:
        for offset in range(0, batch.num_rows, _BLOCK_ROWS):
            block = batch.slice(offset, _BLOCK_ROWS)
            dense = np.zeros((block.num_rows, width))
            row_indices = np.repeat(
                np.arange(block.num_rows), block["places"].value_lengths().to_numpy()
            )
            dense[row_indices, block["places"].flatten().to_numpy()] = (
                block["values"].flatten().to_numpy()
            )
            gram += dense.T @ dense
    yield _to_record_batch(
        {row_index: gram[row_index] for row_index in np.flatnonzero(gram.diagonal())}
    )


def _sum_gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = {}
    for batch in batches:
        for row_index, products in zip(batch["line"].to_pylist(), batch["products"]):
            sums[row_index] = sums.get(row_index, 0) + products.values.to_numpy()
    yield _to_record_batch(sums)


def _to_record_batch(rows_by_index: dict[int, np.ndarray]) -> pa.RecordBatch:
    products = pa.array(list(rows_by_index.values()), pa.list_(pa.float64()))
    return pa.record_batch(
        {"line": pa.array(list(rows_by_index), pa.int32()), "products": products}
    )
