"""Dense vectors as ``array<double>`` columns: dot products, norms and validity checks.

Arrays (rather than MLlib's vector type) keep the arithmetic in Spark SQL, so it runs in
the JVM next to the joins and aggregations that feed it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zeros(dim: int) -> Column:
    """An array of ``dim`` zeros."""
    return F.array_repeat(F.lit(0.0), dim)


def array_dot(a: str | Column, b: str | Column) -> Column:
    """Sum of element-wise products of two equally long arrays (the cosine of unit vectors)."""
    products = F.zip_with(_col(a), _col(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def l2_norm(a: str | Column) -> Column:
    """Euclidean length of an array."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x))


def scale_to_unit(a: str | Column) -> Column:
    """Divide each element by the Euclidean length; an all-zero or empty array is unchanged."""
    arr = _col(a)
    norm = l2_norm(arr)
    # Squares of very small or large elements leave the range of doubles; dividing by the largest first keeps them in.
    peak = F.array_max(F.transform(arr, F.abs))
    scaled = F.transform(arr, lambda x: x / peak)
    return (
        F.when((norm > 1e-140) & (norm < 1e140), F.transform(arr, lambda x: x / norm))
        .when(peak > 0, F.transform(scaled, lambda x: x / l2_norm(scaled)))
        .otherwise(F.transform(arr, lambda x: x * F.lit(0.0)))
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def vector_problem(a: str | Column, dim: int | None) -> Column:
    """The first failing rule of a supplied vector, or NULL when it is usable.

    'null_vector' when the array is NULL, 'wrong_length' when ``dim`` is given and the
    array does not have exactly ``dim`` elements, 'non_finite' when an element is NULL,
    NaN or infinite.
    """
    arr = _col(a)
    check = F.when(arr.isNull(), F.lit("null_vector"))
    if dim is not None:
        check = check.when(F.size(arr) != dim, F.lit("wrong_length"))
    return check.when(~F.forall(arr, _finite), F.lit("non_finite"))


def valid_vector(a: str | Column, dim: int | None) -> Column:
    """True when :func:`vector_problem` finds nothing wrong."""
    return vector_problem(a, dim).isNull()
