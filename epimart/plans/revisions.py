"""Merging a newer snapshot of a daily feed into a stored table: revised figures replace old ones, or join their history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.transform import union_all
from ..sources.catalog import overwrite_table, replace_parts, table_exists

KEYS = ("areacode", "reported_date")
# Column by which merged tables are stored.
MONTH = "month"


def reduce_deaths(feed: DataFrame) -> DataFrame:
    """One row per (area, day) of a deaths feed: the greatest count (NULL only if all are NULL) and the first name
    in ascending order."""
    return feed.groupBy(F.col("areacode"), F.col("date").alias("reported_date")).agg(
        F.min("areaname").alias("areaname"), F.max("newdeathsbydeathdate").alias("newdeaths")
    )


def merged_rows(stored: DataFrame, snapshot: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The snapshot's row for every key it has, the stored row for every other key."""
    kept = stored.join(snapshot.select(*keys), list(keys), "left_anti")
    return snapshot.unionByName(kept.select(*snapshot.columns))


def _by_month(df: DataFrame, day: str) -> DataFrame:
    return df.withColumn(MONTH, F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none")))


def merge_snapshot(table: str, snapshot: DataFrame, keys: Sequence[str] = KEYS, day: str = "reported_date") -> DataFrame:
    """Upsert a reduced snapshot (one row a key, ``day`` among the keys) into ``table`` and return the table's rows.

    The table is stored by month. Only months in which the snapshot revises or adds a figure are written again, each to
    a new folder, and a month is switched to its new folder when all are complete: a reader sees a month before or after
    the merge, never in between. Merging the same snapshot again writes nothing.
    """
    spark = snapshot.sparkSession
    new = _by_month(snapshot, day)
    if not table_exists(spark, table):
        replace_parts(new, table, MONTH)
    else:
        stored = spark.table(table).select(*new.columns)
        same = reduce(and_, [stored[c].eqNullSafe(new[c]) for c in new.columns])
        months = [r[MONTH] for r in new.join(stored, same, "left_anti").select(MONTH).distinct().collect()]
        if months:
            touched = F.col(MONTH).isin(months)
            replace_parts(merged_rows(stored.where(touched), new.where(touched), keys), table, MONTH)
    return spark.table(table).select(*snapshot.columns)


def extended_history(history: DataFrame, snapshot: DataFrame, number: int) -> DataFrame:
    """``history`` after one more snapshot: a row for every unbroken run of snapshots that give a key the same values.

    ``first_snapshot`` and ``last_snapshot`` are the ends of the run; the last is NULL while the run goes on.
    """
    columns = snapshot.columns
    given = snapshot.select(*[F.col(c).alias(f"_{c}") for c in columns], F.lit(True).alias("_given"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    running = history.where(F.col("last_snapshot").isNull())
    ended = F.when(F.col("_given").isNull(), F.lit(number - 1)).cast("int")
    followed = running.drop("last_snapshot").join(given, same, "left").withColumn("last_snapshot", ended)
    known = running.select(*[F.col(c).alias(f"_{c}") for c in columns])
    new = snapshot.join(known, same, "left_anti").select(
        *columns, F.lit(number).alias("first_snapshot"), F.lit(None).cast("int").alias("last_snapshot")
    )
    return union_all(history.where(F.col("last_snapshot").isNotNull()), followed.select(*history.columns), new)


def merge_history(snapshot: DataFrame, table: str, number: int) -> DataFrame:
    """Add snapshot ``number`` (one row a key) to the stored history ``table`` and return it.

    Every snapshot can be read back: it is the rows whose run includes its number. Merging the latest snapshot again changes
    nothing.
    """
    spark = snapshot.sparkSession
    if not table_exists(spark, table):
        runs = {"first_snapshot": F.lit(number), "last_snapshot": F.lit(None).cast("int")}
        overwrite_table(snapshot.withColumns(runs), table)
    else:
        overwrite_table(extended_history(spark.table(table), snapshot, number), table)
    return spark.table(table)
