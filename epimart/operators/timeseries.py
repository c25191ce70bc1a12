"""Window operators over daily series.

A series is one area (and age band); its length is bounded by the reporting calendar, which does not grow with the
data — growth adds areas, i.e. more series. Windows therefore partition by the series key, and the hash exchange
spreads the many series across tasks; no task ever holds more than whole series.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .transform import expand_copies


def _ordered(order: Sequence[str | Column]) -> list[Column]:
    """Ascending with NULLs first, which is Spark's default ascending order."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def previous_value(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], columns: dict[str, str]
) -> DataFrame:
    """Adds, per series, the values of the preceding row: ``columns`` maps source column to output name.

    Exact repeats are counted first and windowed once (see :func:`_windowed_once`): the first copy takes the
    previous distinct row's values, every further copy has its twin as predecessor. ``order`` must make rows that
    tie in it identical, as it does when it lists every column that is not a key.
    """
    w = Window.partitionBy(*keys).orderBy(*_ordered(order))
    first = {out: F.lag(F.col(src)).over(w) for src, out in columns.items()}
    repeat = {out: F.col(src) for src, out in columns.items()}
    return _windowed_once(df, first, repeat)


def cumulative_to_incremental(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: dict[str, str],
    copies: str | None = None,
) -> DataFrame:
    """Turn running totals into increments: value minus the previous row's value of the series.

    The previous value counts as 0 when there is none or it is NULL, so the first increment is the whole total and
    the row after a NULL total gets its whole total; a NULL total gives NULL; revisions go negative. ``order`` must
    contain the value columns (rows tying in it then carry equal values), so a repeated row gets 0. All columns
    share one window specification, so Spark sorts each series once. ``copies`` names a column of an input that is
    already counted (one row per distinct row, see :func:`~epimart.operators.transform.align_counted`).
    """
    w = Window.partitionBy(*keys).orderBy(*_ordered(order))
    first = {out: F.col(src) - F.coalesce(F.lag(F.col(src)).over(w), F.lit(0)) for src, out in columns.items()}
    repeat = {out: F.col(src) - F.coalesce(F.col(src), F.lit(0)) for src, out in columns.items()}
    return _windowed_once(df, first, repeat, copies)


def _windowed_once(
    df: DataFrame, first: dict[str, Column], repeat: dict[str, Column], copies: str | None = None
) -> DataFrame:
    """Evaluate window expressions once per distinct row and expand the copies back, in one pass.

    Rows are first counted per distinct value (partial aggregation, so a row repeated a third of the table costs one
    entry per task before the shuffle), the window runs over distinct rows only — a series' window partition is then
    bounded by its distinct days — and the copies are regenerated afterwards: the first copy with the ``first``
    expressions, the others with ``repeat`` (their predecessor is an identical copy). Every input row yields exactly
    one output row.
    """
    if copies is None:
        cols = df.columns
        counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    else:
        cols = [c for c in df.columns if c != copies]
        counted = df.withColumnRenamed(copies, "_copies")
    windowed = counted.select(
        *cols,
        *[e.alias(f"_first_{k}") for k, e in first.items()],
        "_copies",
    )
    rows = expand_copies(windowed, "_copies", first="_is_first")
    chosen = [
        F.when(F.col("_is_first"), F.col(f"_first_{k}")).otherwise(repeat[k]).alias(k) for k in first
    ]
    return rows.select(*cols, *chosen)


def trailing_day_sum(df: DataFrame, keys: Sequence[str], day: str, value: str, days: int, out: str) -> DataFrame:
    """Sum of ``value`` over the ``days`` calendar days ending on each row's day (one row per key and day)."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(day))).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.sum(value).over(w))


def running_total(df: DataFrame, keys: Sequence[str], order: str, columns: dict[str, str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({out: F.sum(F.col(src)).over(w) for src, out in columns.items()})


def date_series(spark: SparkSession, start: dt.date, end: dt.date, name: str = "dt") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with ``offset`` = days after ``start``.

    Generated on the executors with ``range``; nothing is built on the driver.
    """
    n = (end - start).days + 1
    return spark.range(n).select(
        F.col("id").alias("offset"), F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )
