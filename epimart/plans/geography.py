"""The geography lookup as data: member lists, naming and hierarchy conflicts, and code successions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import trim_strings
from ..operators.transform import union_all
from ..session import cut_lineage

# Levels of the lookup as (label, code column, name column).
MEMBER_LEVELS = (
    ("District", "ladcd", "ladnm"),
    ("Authority", "utlacd", "utlanm"),
    ("Combined Authority", "cauthcd", "cauthnm"),
    ("Region", "rgncd", "rgnnm"),
    ("Country", "ctrycd", "ctrynm"),
)
NAMED_LEVELS = tuple(level for level in MEMBER_LEVELS if level[0] != "Combined Authority")
CURRENT_FLAG = "True"


def geography_members(lookup: DataFrame) -> DataFrame:
    """Distinct ``(name, type, code)`` members of every level; pairs with a NULL code are left out."""
    t = trim_strings(lookup)
    parts = [
        t.select(F.col(name).alias("name"), F.lit(label).alias("type"), F.col(code).alias("code"))
        .where(F.col("code").isNotNull())
        for label, code, name in MEMBER_LEVELS
    ]
    return union_all(*parts).distinct()


def code_name_conflicts(lookup: DataFrame) -> DataFrame:
    """Codes listed under two or more distinct names, level by level, with the smallest and largest name."""
    t = trim_strings(lookup)
    pairs = union_all(
        *[
            t.select(F.lit(label).alias("level"), F.col(code).alias("code"), F.col(name).alias("name"))
            for label, code, name in NAMED_LEVELS
        ]
    ).where(F.col("code").isNotNull() & F.col("name").isNotNull())
    out = pairs.groupBy("level", "code").agg(
        F.count_distinct("name").alias("names"), F.min("name").alias("first_name"), F.max("name").alias("last_name")
    )
    return out.where(F.col("names") >= 2).select("level", "code", F.col("names").cast("bigint"), "first_name", "last_name")


def _distinct_with_null(column: str):
    """Number of distinct values of a column, a NULL counting as one more value."""
    return F.count_distinct(column) + F.max(F.when(F.col(column).isNull(), 1).otherwise(0))


def hierarchy_conflicts(lookup: DataFrame) -> DataFrame:
    """Authorities that the lookup places in more than one region or country."""
    t = trim_strings(lookup.select("utlacd", "rgncd", "ctrycd")).where(F.col("utlacd").isNotNull())
    out = t.groupBy("utlacd").agg(
        _distinct_with_null("rgncd").cast("bigint").alias("regions"),
        _distinct_with_null("ctrycd").cast("bigint").alias("countries"),
    )
    return out.where((F.col("regions") > 1) | (F.col("countries") > 1))


def resolve_code_successions(lookup: DataFrame) -> DataFrame:
    """Follow each district code's successor links to the current code it has become.

    A walk stops at a current code, at a code with no (or a self-referencing) successor, or after moving to a code the
    lookup does not have; a walk that revisits a code is a cycle and gets NULL. Every round, each open walk takes over how
    far the code it has reached has come, so its length doubles and few rounds reach the end of the longest chain. A chain
    that is longer still has codes further on whose walks end in this round. So once none ends, all open walks are cycles.
    """
    t = trim_strings(lookup.select("ladcd", "ladcd_active", "current"))
    stays = (F.col("current") == CURRENT_FLAG) | F.col("ladcd_active").isNull() | (F.col("ladcd_active") == F.col("ladcd"))
    moves = ~F.coalesce(stays, F.lit(False))
    walks = t.select(
        "ladcd", F.when(moves, F.col("ladcd_active")).otherwise(F.col("ladcd")).alias("final_code"),
        moves.cast("int").alias("hops"), moves.alias("open"),
    )
    before, still_open = None, walks.where("open").count()
    while still_open and still_open != before:
        ahead = walks.select(*[F.col(c).alias(f"_{c}") for c in walks.columns])
        joined = walks.where("open").join(ahead, F.col("final_code") == F.col("_ladcd"), "left")
        further = joined.select(
            "ladcd", F.coalesce("_final_code", "final_code").alias("final_code"),
            (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"), F.coalesce("_open", F.lit(False)).alias("open"),
        )
        walks = cut_lineage(walks.where("not open").unionByName(further))
        before, still_open = still_open, walks.where("open").count()
    return walks.select("ladcd", *[F.when(~F.col("open"), F.col(c)).alias(c) for c in ("final_code", "hops")])


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

GEOGRAPHY_MEMBERS_SQL = "\nUNION\n".join(
    f"SELECT trim({name}) AS name, '{label}' AS type, trim({code}) AS code FROM la_lookup WHERE {code} IS NOT NULL"
    for label, code, name in MEMBER_LEVELS
)

CODE_NAME_CONFLICTS_SQL = (
    "SELECT level, code, count(DISTINCT name) AS names, min(name) AS first_name, max(name) AS last_name FROM ("
    + "\nUNION ALL ".join(
        f"SELECT '{label}' AS level, trim({code}) AS code, trim({name}) AS name FROM la_lookup"
        for label, code, name in NAMED_LEVELS
    )
    + ") WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY level, code HAVING count(DISTINCT name) >= 2"
)

HIERARCHY_CONFLICTS_SQL = """
SELECT utlacd, regions, countries FROM (
  SELECT trim(utlacd) AS utlacd,
         count(DISTINCT trim(rgncd)) + max(CASE WHEN rgncd IS NULL THEN 1 ELSE 0 END) AS regions,
         count(DISTINCT trim(ctrycd)) + max(CASE WHEN ctrycd IS NULL THEN 1 ELSE 0 END) AS countries
  FROM la_lookup WHERE utlacd IS NOT NULL GROUP BY trim(utlacd))
WHERE regions > 1 OR countries > 1
"""

RESOLVE_CODE_SUCCESSIONS_SQL = """
WITH RECURSIVE l AS (
  SELECT trim(ladcd) AS code,
         CASE WHEN trim(current) = 'True' OR ladcd_active IS NULL OR trim(ladcd_active) = trim(ladcd) THEN NULL
              ELSE trim(ladcd_active) END AS nxt
  FROM la_lookup),
walk(start, cur, hops, path, active, cyc) AS (
  SELECT code, code, 0, [code], true, false FROM l
  UNION ALL
  SELECT w.start,
         CASE WHEN l.code IS NOT NULL AND l.nxt IS NOT NULL THEN l.nxt ELSE w.cur END,
         CASE WHEN l.code IS NOT NULL AND l.nxt IS NOT NULL THEN w.hops + 1 ELSE w.hops END,
         list_append(w.path, l.nxt),
         l.code IS NOT NULL AND l.nxt IS NOT NULL AND NOT list_contains(w.path, l.nxt),
         l.code IS NOT NULL AND l.nxt IS NOT NULL AND list_contains(w.path, l.nxt)
  FROM walk w LEFT JOIN l ON w.cur = l.code WHERE w.active)
SELECT start AS ladcd, CASE WHEN cyc THEN NULL ELSE cur END AS final_code,
       CAST(CASE WHEN cyc THEN NULL ELSE hops END AS INTEGER) AS hops
FROM walk WHERE NOT active
"""
