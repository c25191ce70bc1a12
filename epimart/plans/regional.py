"""Reports that put cases, deaths, doses and people of a region side by side, and cleaned series behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import trim_strings
from ..operators.transform import union_all
from ..session import bounded_broadcast
from .analytics import daily_cases, regional_population
from .mart import mart_ctes
from .sqltext import with_ctes
from .staging import AUTHORITY_LIST_ROWS, TOP_BAND, TOP_BAND_RAW, staging_ctes

PER_PEOPLE = 100_000
MEASURES = ("new_cases", "deaths", "first_doses", "second_doses")
OUTCOMES = ("cases", "deaths", "doses")
INDICATORS = ("Asian", "Black", "Mixed", "White", "Other", "no_qual", "nqf4_above")


def day_counts(feed: DataFrame, measure: str, name: str) -> DataFrame:
    """One row for every area and day: the greatest count reported for it, or 0 if none was."""
    return feed.groupBy(F.trim("areacode").alias("areacode"), "date").agg(F.coalesce(F.max(measure), F.lit(0)).alias(name))


def weekly_region_report(
    cases: DataFrame, deaths: DataFrame, first_doses: DataFrame, second_doses: DataFrame, lookup: DataFrame, ethnicity_feed: DataFrame
) -> DataFrame:
    """Cases, deaths and doses of every region by week (its Monday), with rates per 100,000 people.

    ``cases`` is the staged table, the others are raw feeds. A region's deaths are those of its authorities. A measure is
    NULL in weeks for which its feed has no row.
    """
    regions = lookup.select(F.trim("utlacd").alias("_authority"), F.trim("rgncd").alias("_region")).where(F.col("_region").isNotNull())
    regions = bounded_broadcast(regions.distinct(), AUTHORITY_LIST_ROWS, sized=lookup)
    by_authority = day_counts(deaths, "newdeathsbydeathdate", "deaths").join(regions, F.col("areacode") == F.col("_authority"))
    sources = [
        daily_cases(cases).select("areacode", F.col("reported_date").alias("date"), F.col("daily_cases").alias("new_cases")),
        by_authority.select(F.col("_region").alias("areacode"), "date", "deaths"),
        day_counts(first_doses, "numberofvaccines", "first_doses"),
        day_counts(second_doses, "numberofvaccines", "second_doses"),
    ]
    days = sources[0]
    for source in sources[1:]:
        days = days.unionByName(source, allowMissingColumns=True)
    weeks = days.groupBy("areacode", F.trunc("date", "week").alias("week_start")).agg(*[F.sum(m).cast("bigint").alias(m) for m in MEASURES])
    rates = [(F.col(m) * PER_PEOPLE / F.col("population")).alias(name) for m, name in (("new_cases", "cases_per_100k"), ("deaths", "deaths_per_100k"))]
    return weeks.join(regional_population(ethnicity_feed), "areacode", "left").select("areacode", "week_start", *MEASURES, *rates)


def outcomes_vs_region_profile(
    profile: DataFrame, dim_location: DataFrame, weeks: DataFrame, uptake: DataFrame, ethnicity_feed: DataFrame
) -> DataFrame:
    """How closely cases, deaths and first doses per head go along with each figure of the regional profile.

    ``weeks`` is the weekly regional report and ``uptake`` the vaccination uptake by day. Returns a row for every outcome and
    indicator, with the number of ``points`` and their Pearson ``correlation``; NULL below three points or if one side is constant.
    """
    totals = weeks.groupBy("areacode").agg(F.sum("new_cases").alias("cases"), F.sum("deaths").alias("deaths"))
    people = regional_population(ethnicity_feed)
    rates = totals.join(people, "areacode").select("areacode", *[(F.col(c) / F.col("population")).alias(c) for c in ("cases", "deaths")])
    doses = uptake.groupBy("areacode").agg(F.max_by("first_share", "date").alias("doses"))
    outcomes = rates.join(doses, "areacode", "full").unpivot(["areacode"], list(OUTCOMES), "outcome", "y").where("y is not null")

    figures = [profile.select("dim_location_id", F.col("ethnicity").alias("indicator"), F.col("ethnic_percent").alias("x"))]
    figures += [profile.select("dim_location_id", F.lit(name).alias("indicator"), F.col(name).alias("x")) for name in INDICATORS[-2:]]
    points = union_all(*figures).where("x is not null").distinct().join(dim_location.select("dim_location_id", "code"), "dim_location_id")
    paired = points.join(outcomes, F.col("code") == F.col("areacode")).select("outcome", "indicator", F.col("x").cast("double").alias("x"), "y")
    varied = (F.count("*") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = paired.groupBy("outcome", "indicator").agg(
        F.count("*").alias("points"), F.when(varied, F.greatest(F.least(F.corr("x", "y"), F.lit(1.0)), F.lit(-1.0))).alias("correlation")
    )
    grid = profile.sparkSession.createDataFrame([(o, i) for o in OUTCOMES for i in INDICATORS], "outcome string, indicator string")
    return grid.join(found, ["outcome", "indicator"], "left").select(
        "outcome", "indicator", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "correlation"
    )


def clean_case_series(male: DataFrame, female: DataFrame) -> DataFrame:
    """New cases of every day by region, age band and sex, from running totals with gaps and downward corrections.

    A later, smaller total corrects those before it. Days without a total share the rise up to the next one evenly. So no day
    but the first can be missing or negative, and every series adds up to its last total.
    """
    both = union_all(*[trim_strings(feed).withColumn("sex", F.lit(sex)) for feed, sex in ((male, "male"), (female, "female"))])
    age = F.when(F.col("age") == TOP_BAND_RAW, TOP_BAND).otherwise(F.col("age"))
    series = ("sex", "areacode", "age")
    known = both.where("value is not null").groupBy("sex", "areacode", age.alias("age"), "date").agg(F.max("value").alias("total"))
    days = Window.partitionBy(*series).orderBy("date")
    later = days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    corrected = known.withColumn("total", F.min("total").over(later).cast("double"))
    steps = corrected.select(*series, "date", "total", F.lag("date").over(days).alias("_date"), F.lag("total").over(days).alias("_total"))
    begin = F.coalesce(F.date_add("_date", 1), "date")
    rise = (F.col("total") - F.coalesce("_total", F.lit(0.0))) / (F.datediff("date", begin) + 1)
    filled = steps.select(*series, F.col("date").alias("_known"), rise.alias("new_cases"), F.explode(F.sequence(begin, "date")).alias("date"))
    return filled.select(*series, "date", "new_cases", (F.col("date") == F.col("_known")).alias("reported"))


# --- reference SQL (DuckDB) --------------------------------------------------------------------------------------

_PEOPLE = """
  SELECT trim(geography_code) AS code, max({'t': trim(time), 'v': CAST(value AS DOUBLE)}).v AS population FROM ethnicity_feed
  WHERE trim(measure) = 'Number of people in this ethnic group' AND trim(ethnicity_type) = 'ONS 2011 5+1'
    AND trim(ethnicity) = 'All' AND trim(geography_type) = 'Region' AND isfinite(value) AND value > 0 GROUP BY 1
"""


def _days_sql(feed: str, measure: str) -> str:
    return f"SELECT trim(areacode) AS areacode, date, coalesce(max({measure}), 0) AS n FROM {feed} GROUP BY 1, 2"


_WEEKLY_CTES = {
    "people": _PEOPLE,
    "authority_days": _days_sql("deaths_utla_feed", "newdeathsbydeathdate"),
    "days": f"""
SELECT areacode, reported_date AS date, sum(coalesce(malecases, 0) + coalesce(femalecases, 0)) AS c, NULL AS d, NULL AS f, NULL AS s FROM stg_cases GROUP BY 1, 2
UNION ALL SELECT rgncd, date, NULL, n, NULL, NULL FROM authority_days
  JOIN (SELECT DISTINCT trim(utlacd) AS utlacd, trim(rgncd) AS rgncd FROM la_lookup WHERE rgncd IS NOT NULL) ON areacode = utlacd
UNION ALL SELECT areacode, date, NULL, NULL, n, NULL FROM ({_days_sql("dose_first_feed", "numberofvaccines")})
UNION ALL SELECT areacode, date, NULL, NULL, NULL, n FROM ({_days_sql("dose_second_feed", "numberofvaccines")})
""",
    "weeks": """
SELECT areacode, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(sum(c) AS BIGINT) AS new_cases, CAST(sum(d) AS BIGINT) AS deaths,
       CAST(sum(f) AS BIGINT) AS first_doses, CAST(sum(s) AS BIGINT) AS second_doses FROM days GROUP BY 1, 2
""",
}

WEEKLY_REGION_REPORT_SQL = with_ctes(
    {**staging_ctes("stg_cases"), **_WEEKLY_CTES},
    """
SELECT weeks.*, new_cases * 100000 / population AS cases_per_100k, deaths * 100000 / population AS deaths_per_100k
FROM weeks LEFT JOIN people ON areacode = code
""",
)


def outcomes_sql(profile_sql: str, uptake_sql: str) -> str:
    """Reference SQL of the comparison, from that of the profile fact and the vaccination uptake."""
    grid = " UNION ALL ".join(f"SELECT '{o}' AS outcome, '{i}' AS indicator" for o in OUTCOMES for i in INDICATORS)
    return with_ctes(
        {
            **mart_ctes(), **staging_ctes("stg_cases"), **_WEEKLY_CTES,
            "profile": profile_sql,
            "outcomes": f"""
SELECT areacode, 'cases' AS outcome, sum(new_cases) / any_value(population) AS y FROM weeks JOIN people ON areacode = code GROUP BY 1
UNION ALL SELECT areacode, 'deaths', sum(deaths) / any_value(population) FROM weeks JOIN people ON areacode = code GROUP BY 1
UNION ALL SELECT areacode, 'doses', max_by(coalesce(first_share, -1), date) FROM ({uptake_sql}) GROUP BY 1
""",
            "figures": """
SELECT dim_location_id, ethnicity AS indicator, ethnic_percent AS x FROM profile
UNION SELECT dim_location_id, 'no_qual', no_qual FROM profile UNION SELECT dim_location_id, 'nqf4_above', nqf4_above FROM profile
""",
            "points": """
SELECT outcome, indicator, CAST(x AS DOUBLE) AS x, y FROM figures JOIN dim_location USING (dim_location_id) JOIN outcomes ON code = areacode
WHERE x IS NOT NULL AND y >= 0
""",
        },
        f"""
SELECT outcome, indicator, count(x) AS points,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM ({grid}) LEFT JOIN points USING (outcome, indicator) GROUP BY 1, 2
""",
    )


CLEAN_CASE_SERIES_SQL = """
WITH feeds AS (SELECT 'male' AS sex, * FROM cases_male_feed UNION ALL SELECT 'female', * FROM cases_female_feed),
known AS (SELECT sex, trim(areacode) AS areacode, CASE trim(age) WHEN '90' THEN '90+' ELSE trim(age) END AS age, date, max(value) AS total
          FROM feeds WHERE value IS NOT NULL GROUP BY ALL),
fixed AS (SELECT * EXCLUDE total, min(total) OVER (PARTITION BY sex, areacode, age ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS total FROM known),
steps AS (SELECT *, lag(date) OVER w AS before, total - coalesce(lag(total) OVER w, 0) AS rise
          FROM fixed WINDOW w AS (PARTITION BY sex, areacode, age ORDER BY date))
SELECT sex, areacode, age, CAST(day AS DATE) AS date, rise / coalesce(date - before, 1) AS new_cases, day = date AS reported
FROM (SELECT *, unnest(generate_series(coalesce(before + 1, date), date, INTERVAL 1 DAY)) AS day FROM steps)
"""
