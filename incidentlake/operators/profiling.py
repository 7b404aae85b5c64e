"""Profiling operators: frequencies, repeated rows, missing values, lookups and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlake.functions.stats import keyed_sample
from incidentlake.schemas import COORDINATE_SENTINEL, STRING_SENTINEL


def value_counts(df: DataFrame, column: str, name: str = "counted") -> DataFrame:
    """Frequency of each value of ``column``, NULL included, most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc_nulls_last())
    )


def duplicate_rows(df: DataFrame, columns=None, name: str = "count") -> DataFrame:
    """Whole rows that occur more than once, with their number of occurrences.

    NULL equals NULL and -0.0 equals 0.0, as in any Spark grouping.
    """
    columns = list(columns or df.columns)
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
        .orderBy(F.col(name).desc(), F.col(columns[0]).asc_nulls_last())
    )


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows as a one-row table (column ``rows``)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def _missing(df: DataFrame, c: str, sentinels: bool):
    col = F.col(c)
    if not sentinels:
        return col.isNull()
    kind = dict(df.dtypes)[c]
    if kind == "string":
        return col.isNull() | (col == F.lit(STRING_SENTINEL))
    if kind in ("double", "float"):
        # -0.0 equals 0.0, so a real zero coordinate counts too: the placeholder is lossy.
        return col.isNull() | (col == F.lit(COORDINATE_SENTINEL))
    return col.isNull()


def missing_counts(df: DataFrame, table: str, columns=None, sentinels: bool = False) -> DataFrame:
    """One row per column: (table, column, missing, rows), missing counting NULLs.

    With ``sentinels`` the placeholder of the column's own type counts as
    missing too ('null' for text, -0.0 for coordinates); each column is
    compared only with a value of its type. All counts come from one aggregate.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(_missing(df, c, sentinels)).alias(f"__m{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __m{i}" for i, c in enumerate(columns))
    return wide.select(
        F.lit(table).alias("table"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column, missing)"),
        F.col("__rows").alias("rows"),
    )


def lookup_by_key(df: DataFrame, column: str, value) -> DataFrame:
    """All rows whose ``column`` equals ``value`` exactly; a filter Parquet can push down."""
    return df.where(F.col(column) == F.lit(value))


def rows_of_top_key(df: DataFrame, column: str) -> DataFrame:
    """All rows of the most frequent non-NULL value of ``column``, ties to the smallest.

    The value is found with a top-1 aggregate and applied with a semi-join, so
    nothing passes through the driver.
    """
    top = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
        .limit(1)
        .select(column)
    )
    return df.join(top, column, "left_semi")


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Spark's Bernoulli sample; it changes when the partitioning changes."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """A repeatable sample of whole keys: the same rows whatever the partitioning."""
    return df.where(keyed_sample(key, fraction, seed))


def top_rows(df: DataFrame, order, n: int = 20, rank: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``, optionally numbered from 1 in ``rank``.

    ``orderBy().limit()`` plans as a distributed top-k; the numbering then runs
    over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    if rank is None:
        return top
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)
