"""Column expressions for shares and keyed sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_half_up(cases: str | Column, total: str | Column) -> Column:
    """100 x cases / total, rounded half up to 2 decimals on the exact fraction.

    Integer arithmetic keeps the rounding exact: 23 of 4,000 gives 0.58, where
    rounding the floating-point quotient can give 0.57. NULL when total is 0.
    """
    c = _col(cases).cast("decimal(38,0)")
    t = _col(total).cast("decimal(38,0)")
    hundredths = F.call_function("div", c * F.lit(20000) + t, t * F.lit(2))
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))


def keyed_hash32(key: str | Column, seed: int | str) -> Column:
    """The first 8 hex digits of MD5(seed ':' key) as an unsigned 32-bit number."""
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def keyed_sample(key: str | Column, fraction: float, seed: int | str) -> Column:
    """True for keys in a repeatable sample of ``fraction`` of all keys.

    The decision depends on the key alone, so all rows of one key are kept or
    dropped together and the sample does not change with the partitioning.
    """
    return keyed_hash32(key, seed) < F.lit(float(fraction) * 4294967296.0)
