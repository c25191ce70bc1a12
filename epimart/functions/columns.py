"""Column expressions shared by the operators: label rules, casts, verdicts and calendar parts.

Everything here builds JVM-side Catalyst expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

# Label the warehouse gives any area or region whose name mentions Yorkshire.
YORKSHIRE_LABEL = "Yorkshire and Humber"
# The lookup's name for the region that the education figures call "East".
EAST_OF_ENGLAND = "East of England"

PASSED = "Passed"
FAILED = "Failed"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Remove leading and trailing spaces from every string column (or the listed ones); NULL stays NULL."""
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType) and (wanted is None or field.name in wanted):
            out.append(F.trim(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def canonical_label(column: str | Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Apply ordered ``(kind, pattern, replacement)`` rules, kind ``equals`` or ``contains``.

    The first matching rule replaces the whole value; other values and NULL pass through unchanged.
    """
    c = col_of(column)
    expr = None
    for kind, pattern, replacement in rules:
        if kind == "equals":
            cond = c == F.lit(pattern)
        elif kind == "contains":
            cond = c.contains(pattern)
        else:
            raise ValueError(f"unknown rule kind {kind!r}")
        expr = F.when(cond, F.lit(replacement)) if expr is None else expr.when(cond, F.lit(replacement))
    return c if expr is None else expr.otherwise(c)


# The renaming rule the load applies to area and region names of the daily feeds and the education file.
YORKSHIRE_RULES = (("contains", "Yorkshire", YORKSHIRE_LABEL),)
# The lookup additionally shortens the East of England region so it matches the education file.
REGION_RULES = (("equals", EAST_OF_ENGLAND, "East"), ("contains", "Yorkshire", YORKSHIRE_LABEL))


def yorkshire_rule(column: str | Column) -> Column:
    return canonical_label(column, YORKSHIRE_RULES)


def to_percent(column: str | Column) -> Column:
    """A float percentage as DECIMAL(5,2), rounded half up; NULL for NULL, NaN or values that do not fit."""
    c = col_of(column)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c.try_cast(DecimalType(5, 2)))


def verdict(violations: str | Column) -> Column:
    """``Passed`` when the violation count is zero, otherwise ``Failed``."""
    return F.when(col_of(violations) == 0, F.lit(PASSED)).otherwise(F.lit(FAILED))


def date_parts(df: DataFrame, column: str) -> DataFrame:
    """Adds day of month, month, calendar quarter and year of a date column."""
    c = F.col(column)
    return df.withColumns(
        {"day": F.dayofmonth(c), "month": F.month(c), "quarter": F.quarter(c), "year": F.year(c)}
    )


def stamp_load_time(df: DataFrame, at: dt.datetime | None = None, name: str = "load_datetime") -> DataFrame:
    """Adds one load time to every row: ``at`` when given (repeatable runs), otherwise the query start time."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(name, value)


def derive_measures(df: DataFrame, expressions: dict[str, Column]) -> DataFrame:
    """Adds measures computed from others, e.g. ``{"totalcases": col("malecases") + col("femalecases")}``;
    NULL inputs give NULL."""
    return df.withColumns(expressions)
