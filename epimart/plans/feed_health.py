"""Profiling of the raw feeds and of what the load loses: NULLs, repeats, unknown codes, gaps, freshness, revisions.

These read raw feeds (or staging tables built from them) and aggregate early: every job groups rows down to one row
per code, series or day before any join, so joins and final steps work on small intermediate tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import trim_strings
from ..operators.quality import duplicate_groups, null_profile
from ..operators.transform import union_all
from ..schemas import BANDED_FEEDS, DAILY_FEEDS, FEED_NAMES, FEED_SCHEMAS
from ..session import bounded_broadcast
from .mart import mart_ctes
from .sqltext import with_ctes

# Geography level of the lookup that each daily feed's area codes refer to.
FEED_LEVELS = {
    "deaths_nation_feed": "ctrycd",
    "deaths_utla_feed": "utlacd",
    "dose_first_feed": "rgncd",
    "dose_second_feed": "rgncd",
    "cases_male_feed": "rgncd",
    "cases_female_feed": "rgncd",
    "cases_age_feed": "rgncd",
}
# Bound on the distinct code list of the lookup under which it is broadcast to the feeds.
CODE_LIST_BROADCAST_ROWS = 500_000


def feed_null_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count of every column of every raw feed, one scan per feed."""
    return union_all(*[null_profile(feeds[name], name) for name in FEED_NAMES])


def repeated_rows(feed: DataFrame) -> DataFrame:
    """Rows occurring more than once (exact comparison, NULL equal to NULL) with their number of copies."""
    return duplicate_groups(feed, feed.columns, "copies")


def orphan_area_codes(feeds: Mapping[str, DataFrame], lookup: DataFrame) -> DataFrame:
    """Area codes of the daily feeds unknown to the lookup at the matching level, with their row counts."""
    used = union_all(
        *[
            feeds[name]
            .select(F.trim("areacode").alias("areacode"))
            .where(F.col("areacode").isNotNull())
            .groupBy("areacode")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("feed"), F.lit(level).alias("level"), "areacode", "rows")
            for name, level in FEED_LEVELS.items()
        ]
    )
    levels = sorted(set(FEED_LEVELS.values()))
    known = union_all(
        *[lookup.select(F.lit(level).alias("level"), F.trim(level).alias("code")) for level in levels]
    ).distinct()
    known = bounded_broadcast(known, CODE_LIST_BROADCAST_ROWS)
    cond = (used["level"] == known["level"]) & (used["areacode"] == known["code"])
    return used.join(known, cond, "left_anti").select("feed", "areacode", F.col("rows").cast("bigint"))


def fact_row_loss(staged: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """Rows of the four daily staging tables that find no dimension partner, by their first failing reason."""
    days = F.broadcast(dims["dim_date"].select(F.col("dt").alias("_dt"), F.lit(True).alias("_has_day")))
    codes = bounded_broadcast(
        dims["dim_location"].select(F.col("code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
        .withColumn("_has_loc", F.lit(True)),
        CODE_LIST_BROADCAST_ROWS,
    )
    bands = F.broadcast(dims["dim_agegrp"].select(F.col("age_group").alias("_band"), F.lit(True).alias("_has_band")))
    parts = []
    for table in ("cov_deaths_nation", "cov_deaths_yorkshire", "cov_vaccinations", "cov_cases_reg_age_gen"):
        df = staged[table]
        with_age = "age" in df.columns
        keys = ["reported_date", "areacode"] + (["age"] if with_age else [])
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        j = grouped.join(days, grouped["reported_date"] == days["_dt"], "left")
        j = j.join(codes, j["areacode"] == codes["_code"], "left")
        reason = F.when(F.col("_has_day").isNull(), F.lit("date")).when(F.col("_has_loc").isNull(), F.lit("location"))
        if with_age:
            j = j.join(bands, j["age"] == bands["_band"], "left")
            reason = reason.when(F.col("_has_band").isNull(), F.lit("age_group"))
        parts.append(j.select(F.lit(table).alias("table_name"), reason.alias("reason"), "_n"))
    lost = union_all(*parts).where(F.col("reason").isNotNull())
    return lost.groupBy("table_name", "reason").agg(F.sum("_n").cast("bigint").alias("lost_rows"))


def _series_key(name: str) -> list:
    return [F.col("areacode"), F.col("age") if name in BANDED_FEEDS else F.lit(None).cast("string").alias("age")]


def series_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """First and last reported day of every daily series, the days reported and the days missing in between."""
    parts = []
    for name in DAILY_FEEDS:
        days = (
            feeds[name].where(F.col("date").isNotNull()).select(*_series_key(name), "date").distinct()
            .groupBy("areacode", "age")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days_reported"))
        )
        parts.append(days.select(F.lit(name).alias("feed"), "*"))
    out = union_all(*parts)
    span = F.datediff("last_date", "first_date") + 1
    return out.withColumn("missing_days", (span - F.col("days_reported")).cast("bigint"))


def feed_latest_dates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Latest day of each daily feed, how many areas it has, and how many areas and rows fall on the latest day."""
    parts = []
    for name in DAILY_FEEDS:
        per_day = (
            feeds[name].where(F.col("date").isNotNull()).groupBy("areacode", "date").agg(F.count(F.lit(1)).alias("_n"))
        )
        latest = per_day.agg(F.max("date").alias("latest_date"))
        j = per_day.crossJoin(F.broadcast(latest))
        on_latest = F.col("date") == F.col("latest_date")
        parts.append(
            j.groupBy("latest_date").agg(
                F.count_distinct("areacode").alias("areas"),
                F.count_distinct(F.when(on_latest, F.col("areacode"))).alias("areas_on_latest"),
                F.sum(F.when(on_latest, F.col("_n")).otherwise(0)).alias("rows_on_latest"),
            ).select(
                F.lit(name).alias("feed"), "latest_date", F.col("areas").cast("bigint"),
                F.col("areas_on_latest").cast("bigint"), F.col("rows_on_latest").cast("bigint"),
            )
        )
    return union_all(*parts)


def downward_revisions(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Days on which a cumulative total falls below the total of the series' latest earlier day."""
    parts = []
    for name in ("cases_male_feed", "cases_female_feed"):
        daily = (
            feeds[name].where(F.col("value").isNotNull()).groupBy("areacode", "age", "date")
            .agg(F.max("value").alias("total"))
        )
        w = Window.partitionBy("areacode", "age").orderBy("date")
        prev = daily.withColumn("previous_total", F.lag("total").over(w))
        parts.append(
            prev.where(F.col("total") < F.col("previous_total")).select(
                F.lit(name).alias("feed"), "areacode", "age", "date", "previous_total", "total",
                (F.col("previous_total") - F.col("total")).alias("decrease"),
            )
        )
    return union_all(*parts)


def alignment_loss(male: DataFrame, female: DataFrame) -> DataFrame:
    """Per region and band, days reported by one cumulative cases feed and missing from the other."""
    def marks(df: DataFrame, m: int, f: int) -> DataFrame:
        t = trim_strings(df.select("areacode", "age", "date"))
        return t.select("areacode", "age", "date", F.lit(m).alias("_m"), F.lit(f).alias("_f"))

    days = union_all(marks(male, 1, 0), marks(female, 0, 1)).groupBy("areacode", "age", "date").agg(
        F.max("_m").alias("_m"), F.max("_f").alias("_f")
    )
    out = days.groupBy("areacode", "age").agg(
        F.count_if((F.col("_m") == 1) & (F.col("_f") == 0)).alias("male_only_days"),
        F.count_if((F.col("_f") == 1) & (F.col("_m") == 0)).alias("female_only_days"),
    )
    return out.where((F.col("male_only_days") > 0) | (F.col("female_only_days") > 0))


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

NULL_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{field.name}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {field.name} IS NULL) AS BIGINT) AS nulls FROM {name}"
    for name in FEED_NAMES
    for field in FEED_SCHEMAS[name].fields
)

DUPLICATE_GROUPS_SQL = """
SELECT areacode, areaname, areatype, date, newdeathsbydeathdate, count(*) AS copies
FROM deaths_utla_feed GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_AREA_CODES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS feed, trim(areacode) AS areacode, count(*) AS rows FROM {name} "
    f"WHERE areacode IS NOT NULL AND trim(areacode) NOT IN (SELECT trim({level}) FROM la_lookup WHERE {level} IS NOT NULL) "
    f"GROUP BY trim(areacode)"
    for name, level in FEED_LEVELS.items()
)

FACT_ROW_LOSS_SQL = with_ctes(
    mart_ctes("stg_deaths_nation", "stg_deaths_yorkshire", "stg_vaccinations", "stg_cases"),
    """
SELECT table_name, reason, count(*) AS lost_rows FROM (
  SELECT t.table_name,
         CASE WHEN t.reported_date IS NULL OR t.reported_date NOT IN (SELECT dt FROM dim_date) THEN 'date'
              WHEN t.areacode IS NULL OR t.areacode NOT IN (SELECT code FROM dim_location WHERE code IS NOT NULL) THEN 'location'
              WHEN t.has_age AND (t.age IS NULL OR t.age NOT IN (SELECT age_group FROM dim_agegrp)) THEN 'age_group'
         END AS reason
  FROM (SELECT 'cov_deaths_nation' AS table_name, reported_date, areacode, NULL AS age, false AS has_age FROM stg_deaths_nation
        UNION ALL SELECT 'cov_deaths_yorkshire', reported_date, areacode, NULL, false FROM stg_deaths_yorkshire
        UNION ALL SELECT 'cov_vaccinations', reported_date, areacode, NULL, false FROM stg_vaccinations
        UNION ALL SELECT 'cov_cases_reg_age_gen', reported_date, areacode, age, true FROM stg_cases) t)
WHERE reason IS NOT NULL GROUP BY table_name, reason
""",
)

SERIES_GAPS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS feed, areacode, {'age' if name in BANDED_FEEDS else 'CAST(NULL AS VARCHAR)'} AS age, "
    "min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_reported, "
    "CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS missing_days "
    f"FROM {name} WHERE date IS NOT NULL GROUP BY ALL"
    for name in DAILY_FEEDS
)

FEED_LATEST_DATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS feed, (SELECT max(date) FROM {name}) AS latest_date, "
    f"(SELECT count(DISTINCT areacode) FROM {name} WHERE date IS NOT NULL) AS areas, "
    f"(SELECT count(DISTINCT areacode) FROM {name} WHERE date = (SELECT max(date) FROM {name})) AS areas_on_latest, "
    f"(SELECT count(*) FROM {name} WHERE date = (SELECT max(date) FROM {name})) AS rows_on_latest"
    for name in DAILY_FEEDS
)

DOWNWARD_REVISIONS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS feed, areacode, age, date, previous_total, total, previous_total - total AS decrease
FROM (SELECT areacode, age, date, total, lag(total) OVER (PARTITION BY areacode, age ORDER BY date) AS previous_total
      FROM (SELECT areacode, age, date, max(value) AS total FROM {name} WHERE value IS NOT NULL GROUP BY ALL))
WHERE total < previous_total"""
    for name in ("cases_male_feed", "cases_female_feed")
)

ALIGNMENT_LOSS_SQL = """
WITH m AS (SELECT DISTINCT trim(areacode) AS areacode, trim(age) AS age, date FROM cases_male_feed),
     f AS (SELECT DISTINCT trim(areacode) AS areacode, trim(age) AS age, date FROM cases_female_feed),
     k AS (SELECT areacode, age FROM m UNION SELECT areacode, age FROM f)
SELECT * FROM (SELECT k.areacode, k.age,
  (SELECT count(*) FROM m WHERE m.areacode IS NOT DISTINCT FROM k.areacode AND m.age IS NOT DISTINCT FROM k.age
     AND NOT EXISTS (SELECT 1 FROM f WHERE f.areacode IS NOT DISTINCT FROM m.areacode AND f.age IS NOT DISTINCT FROM m.age
                     AND f.date IS NOT DISTINCT FROM m.date)) AS male_only_days,
  (SELECT count(*) FROM f WHERE f.areacode IS NOT DISTINCT FROM k.areacode AND f.age IS NOT DISTINCT FROM k.age
     AND NOT EXISTS (SELECT 1 FROM m WHERE m.areacode IS NOT DISTINCT FROM f.areacode AND m.age IS NOT DISTINCT FROM f.age
                     AND m.date IS NOT DISTINCT FROM f.date)) AS female_only_days
FROM k) WHERE male_only_days > 0 OR female_only_days > 0
"""


def approx_distinct_areas(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct area codes per daily feed and distinct geography codes of the ethnicity feed.

    Counted exactly: every task first reduces its rows to the few codes in them, so nothing large is shuffled.
    """
    parts = [
        feeds[name].agg(F.count_distinct("areacode").cast("double").alias("areas")).select(F.lit(name).alias("feed"), "areas")
        for name in DAILY_FEEDS
    ]
    parts.append(
        feeds["ethnicity_feed"].agg(F.count_distinct("geography_code").cast("double").alias("areas"))
        .select(F.lit("ethnicity_feed").alias("feed"), "areas")
    )
    return union_all(*parts)
