"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """The value, or null where it is NaN or +/-Infinity."""
    v = _col(c)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def magnitude(x, y, z) -> Column:
    """Euclidean norm of a 3-vector; null if any component is null."""
    x, y, z = _col(x), _col(y), _col(z)
    return F.sqrt(x * x + y * y + z * z)


def double_to_bigint(c) -> Column:
    """Bigint equal to a double's value, null where there is none (a fraction, not finite, out of range)."""
    v = _col(c)
    whole = v.try_cast("long")
    return F.when((whole.cast("double") == v) & (v < F.lit(float(1 << 63))), whole)
