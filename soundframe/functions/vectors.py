"""Array-of-double vector expressions evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dot(u: str | Column, v: str | Column) -> Column:
    """Dot product of two equal-length double arrays."""
    products = F.zip_with(_col(u), _col(v), lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(u: str | Column) -> Column:
    """Euclidean length of a double array."""
    return F.sqrt(dot(u, u))


def cosine(u: str | Column, v: str | Column) -> Column:
    """Cosine similarity; NULL when either vector is all zeros."""
    return F.try_divide(dot(u, v), norm(u) * norm(v))
