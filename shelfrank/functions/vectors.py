"""Expressions over vector columns. Spark's higher-order array functions are interpreted, so these use NumPy."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfrank.functions.arrays import (
    row_norms,
    to_matrix,
    to_numpy,
    to_packed,
    to_vectors,
    normalize_rows,
)

_ARRAY_TYPES = {np.float32: "array<float>", np.float64: "array<double>"}


def _apply_matrix_udf(
    func: Callable[..., pa.Array], return_type: str, dtype: type, *vectors: Column | str
) -> Column:
    def apply(*columns: pa.Array) -> pa.Array:
        return func(*(to_matrix(column, dtype) for column in columns))

    return arrow_udf(apply, return_type)(*vectors)


def dot(left: Column | str, right: Column | str) -> Column:
    return _apply_matrix_udf(
        lambda a, b: pa.array(np.einsum("ij,ij->i", a, b)),
        "double",
        np.float64,
        left,
        right,
    )


def norm(vector: Column | str) -> Column:
    return _apply_matrix_udf(
        lambda matrix: pa.array(row_norms(matrix)), "double", np.float64, vector
    )


def l2_normalize(vector: Column | str) -> Column:
    """Scale the vector to unit length in double precision. Zero vectors stay zero."""
    return _apply_matrix_udf(
        lambda matrix: to_vectors(normalize_rows(matrix)),
        "array<double>",
        np.float64,
        vector,
    )


def pack_vector(vector: Column | str, dtype: type = np.float32) -> Column:
    """Serialise an array to raw bytes, the format used to transfer and store vectors during training."""
    return _apply_matrix_udf(to_packed, "binary", dtype, vector)


def unpack_vector(vector: Column | str, dtype: type = np.float32) -> Column:
    return _apply_matrix_udf(to_vectors, _ARRAY_TYPES[dtype], dtype, vector)


def random_normal_vector(seed: Column, dimensions: int, std: float) -> Column:
    """Generate a vector of independent normal samples, deterministic given the row's 64-bit ``seed``."""

    @arrow_udf("array<float>")
    def sample_normal(seeds: pa.Array) -> pa.Array:
        # Generate a SplitMix64 sequence per row, then convert it to normal samples with the Box-Muller transform.
        increments = np.arange(1, 2 * dimensions + 1, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = to_numpy(seeds).view(np.uint64)[:, None] + increments
        bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
        u1, u2 = np.hsplit(((bits ^ bits >> 31) >> 11) / 2.0**53, 2)
        return to_vectors(
            (std * np.sqrt(-2 * np.log1p(-u1)) * np.cos(2 * np.pi * u2)).astype(
                np.float32
            )
        )

    return sample_normal(seed)
