"""Sorting the rows of the daily feeds before staging: clean rows pass, all others are kept aside with the reason.

The load's own checks report on whole tables. Here the same checks decide on single rows, so that one bad row holds up
neither its feed nor the load. Clean and quarantined rows together are exactly the feed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import trim_strings
from ..operators.transform import expand_copies, union_all
from ..schemas import BANDED_FEEDS, DAILY_FEEDS, FEED_SCHEMAS
from ..session import bounded_broadcast
from ..sources.catalog import ensure_database, overwrite_table
from .feed_health import CODE_LIST_BROADCAST_ROWS, FEED_LEVELS
from .warehouse import run_concurrently

# The count that each daily feed reports.
FEED_MEASURES = {
    "deaths_nation_feed": "newdeathsbydeathdate",
    "deaths_utla_feed": "newdeathsbydeathdate",
    "dose_first_feed": "numberofvaccines",
    "dose_second_feed": "numberofvaccines",
    "cases_male_feed": "value",
    "cases_female_feed": "value",
    "cases_age_feed": "cases",
}
CLEAN, MISSING, UNKNOWN_AREA, DUPLICATE = "clean", "null", "unknown area", "duplicate"


def judged_rows(feed: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    """The distinct rows of a feed (strings trimmed) with their number of ``copies`` and the ``outcome`` of the first one.

    A row is held back for a missing name, type, age band or count, or else for an area code that the lookup doesn't have
    at the feed's level. Rates may be missing.
    """
    rows = trim_strings(feed)
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    needed = ["areaname", "areatype", FEED_MEASURES[name], *(["age"] if name in BANDED_FEEDS else [])]
    codes = lookup.select(F.trim(FEED_LEVELS[name]).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    known = counted.join(bounded_broadcast(codes, CODE_LIST_BROADCAST_ROWS), F.col("areacode") == F.col("_code"), "left")
    outcome = (
        F.when(reduce(or_, [F.col(c).isNull() for c in needed]), MISSING)
        .when(F.col("areacode").isNotNull() & F.col("_code").isNull(), UNKNOWN_AREA)
        .otherwise(CLEAN)
    )
    return known.select(*rows.columns, "copies", outcome.alias("outcome"))


def quarantined_rows(judged: DataFrame) -> DataFrame:
    """Every row that may not pass, with its ``outcome``: all copies of a faulty row, and all but one of a sound one."""
    clean = F.col("outcome") == CLEAN
    held = judged.withColumn("copies", F.col("copies") - clean.cast("int")).where("copies > 0")
    return expand_copies(held.withColumn("outcome", F.when(clean, DUPLICATE).otherwise(F.col("outcome"))), "copies")


def quarantine_feeds(spark: SparkSession, feeds: Mapping[str, DataFrame], db: str, location: str) -> DataFrame:
    """Write the tables ``<feed>_clean`` and ``<feed>_quarantine`` of every daily feed into the database ``db``.

    Each feed is judged once, into files beside its tables, and several feeds are split at a time. Returns how many rows of
    each feed and area had which outcome, counted in the stored tables.
    """
    ensure_database(spark, db, location)

    def split(name: str) -> None:
        stored = f"{location}/{name}_judged/v-{uuid.uuid4().hex[:12]}"
        judged = judged_rows(feeds[name], name, feeds["la_lookup"])
        judged.write.mode("errorifexists").parquet(stored)
        judged = spark.read.schema(judged.schema).parquet(stored)
        overwrite_table(judged.where(F.col("outcome") == CLEAN).drop("copies", "outcome"), f"{db}.{name}_clean")
        overwrite_table(quarantined_rows(judged), f"{db}.{name}_quarantine")

    run_concurrently(partial(split, name) for name in DAILY_FEEDS)
    return quarantine_report(spark, db)


def quarantine_report(spark: SparkSession, db: str) -> DataFrame:
    """Rows of the stored clean and quarantined tables by feed, area and outcome."""
    parts = []
    for name in DAILY_FEEDS:
        clean = spark.table(f"{db}.{name}_clean").select("areacode", F.lit(CLEAN).alias("outcome"))
        both = clean.unionByName(spark.table(f"{db}.{name}_quarantine").select("areacode", "outcome"))
        parts.append(both.select(F.lit(name).alias("feed"), "*"))
    return union_all(*parts).groupBy("feed", "areacode", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def clean_feeds(spark: SparkSession, feeds: Mapping[str, DataFrame], db: str) -> dict[str, DataFrame]:
    """``feeds`` with the clean rows of the daily ones in their place, ready for the warehouse load."""
    return {**feeds, **{name: spark.table(f"{db}.{name}_clean") for name in DAILY_FEEDS}}


def _feed_sql(name: str) -> str:
    columns = ", ".join(f"trim({f.name}) AS {f.name}" if f.dataType.simpleString() == "string" else f.name for f in FEED_SCHEMAS[name].fields)
    band = " OR age IS NULL" if name in BANDED_FEEDS else ""
    return f"""
SELECT '{name}' AS feed, areacode, CASE
    WHEN areaname IS NULL OR areatype IS NULL OR {FEED_MEASURES[name]} IS NULL{band} THEN 'null'
    WHEN areacode NOT IN (SELECT trim({FEED_LEVELS[name]}) FROM la_lookup WHERE {FEED_LEVELS[name]} IS NOT NULL) THEN 'unknown area'
    WHEN copy > 1 THEN 'duplicate' ELSE 'clean' END AS outcome
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(FEED_SCHEMAS[name].fieldNames())}) AS copy FROM (SELECT {columns} FROM {name}))"""


QUARANTINE_SQL = f"""
SELECT feed, areacode, outcome, count(*) AS rows FROM ({" UNION ALL ".join(map(_feed_sql, DAILY_FEEDS))}) GROUP BY ALL
"""
