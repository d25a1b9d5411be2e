"""Embedding preprocessing and matrix helpers for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, lit, pmod, when, xxhash64


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one (``vec_id``, ``vector``) row per id, with a null vector if none is valid.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component.
    Rows with a null id are dropped. For duplicate ids, the valid vector that sorts last is kept.
    """
    vector = col("embedding")
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    # Spark orders NaN above infinity.
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_vector = when(is_finite & exists(vector, lambda x: x != 0), vector)
    vectors_df = embeddings.select(
        col("vec_id").cast("long"), valid_vector.alias("vector")
    )
    return (
        vectors_df.dropna(subset="vec_id")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int, dim: int
) -> np.ndarray:
    """Sample at most ``sample_size`` of the ``n_rows`` vectors deterministically by id hash."""
    id_hash = xxhash64("vec_id")
    sampled_df = vectors.filter(
        pmod(id_hash, lit(max(n_rows // (2 * sample_size), 1))) == 0
    )
    return lists_to_matrix(
        sampled_df.orderBy(id_hash)
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"],
        dim,
    )


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list, zero-padded to ``width``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    matrix = np.zeros((len(lists), width), dtype)
    has_value = np.arange(width) < lists.value_lengths().to_numpy()[:, None]
    matrix[has_value] = lists.flatten().to_numpy()
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid over- or underflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    matrix = rescale_rows(matrix)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def paired_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each given pair of rows.

    Unlike matrix multiplication, identical vectors give identical results regardless of position.
    """
    products = np.empty(len(left_rows))
    chunk_size = max(2**15 // left.shape[1], 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        operands = left.take(left_rows[chunk], axis=0), right.take(
            right_rows[chunk], axis=0
        )
        products[chunk] = np.einsum("ij,ij->i", *operands)
    return products
