"""Dimensions whose members keep their ids, so that facts stored earlier still point at the right ones.

The stored dimension is the register of ids: members that it knows keep theirs, new members take the next ones, and members
that are gone stay with ``active`` false. No id is ever changed or used again, and a member that comes back gets its old one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.dimensional import dimension_key
from ..sources.catalog import overwrite_table, table_exists


def merged_members(stored: DataFrame, edition: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """The stored members and those of a newer ``edition``, each with its lasting id and whether the edition has it.

    Members compare over all columns of the edition, NULL equal to NULL. Ids of new members follow the highest stored one
    without gaps, in the given order.
    """
    columns = edition.columns
    known = stored.select(key, *[F.col(c).alias(f"_{c}") for c in columns])
    here = edition.distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    kept = known.join(here.withColumn("_here", F.lit(True)), same, "left").select(
        key, *[F.col(f"_{c}").alias(c) for c in columns], F.col("_here").isNotNull().alias("active")
    )
    highest = stored.agg(F.max(key)).first()[0] or 0
    new = dimension_key(here.join(known, same, "left_anti"), order, key)
    return kept.unionByName(new.withColumns({key: (F.col(key) + highest).cast("int"), "active": F.lit(True)}))


def refresh_members(edition: DataFrame, table: str, key: str, order: Sequence[str | Column]) -> DataFrame:
    """Bring the stored dimension ``table`` up to date with an edition of its members; returns the stored table.

    The first edition numbers its members in the given order. The table is replaced at once, so a broken-off refresh leaves
    all ids as they were, and loading an edition again changes nothing.
    """
    spark = edition.sparkSession
    if table_exists(spark, table):
        overwrite_table(merged_members(spark.table(table), edition, key, order), table)
    else:
        overwrite_table(dimension_key(edition.distinct(), order, key).withColumn("active", F.lit(True)), table)
    return spark.table(table)
