"""Reports over the warehouse: cases, deaths and doses by place and time, and cross-checks between feeds.

Reports read the staging tables and facts (without their surrogate ids, which no report needs) and aggregate with
partial aggregation; windows run per area over daily rows whose length the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import trim_strings
from ..operators.dimensional import distinct_members
from ..operators.timeseries import running_total, trailing_day_sum
from ..session import bounded_broadcast
from .mart import LOCATION_BROADCAST_ROWS, mart_ctes
from .sqltext import with_ctes
from .staging import staging_ctes

TOP_AUTHORITIES = 10
ROLLING_DAYS = 7


def _with_dims(fact: DataFrame, dims: dict[str, DataFrame], band: bool) -> DataFrame:
    days = F.broadcast(dims["dim_date"].select("dim_date_id", "year", "month"))
    locs = bounded_broadcast(
        dims["dim_location"].select("dim_location_id", "type", "code", "name"), LOCATION_BROADCAST_ROWS,
        sized=dims["dim_location"],
    )
    out = fact.join(days, "dim_date_id").join(locs, "dim_location_id")
    if band:
        out = out.join(F.broadcast(dims["dim_agegrp"]), "dim_agegrp_id")
    return out


def new_cases_by_region_month_band(fact_cases: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """New cases per location member, calendar month and age band (sums may be negative after revisions)."""
    j = _with_dims(fact_cases, dims, band=True)
    return j.groupBy("code", "name", "year", "month", "age_group").agg(
        F.sum("malecases").alias("male_cases"), F.sum("femalecases").alias("female_cases"),
        F.sum("totalcases").alias("new_cases"),
    )


def deaths_by_location_month(fact_deaths_and_vaccines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Monthly deaths and doses per location member; Country and Area rows overlap and must not be added up."""
    j = _with_dims(fact_deaths_and_vaccines, dims, band=False)
    return j.groupBy("type", "code", "name", "year", "month").agg(
        F.sum("newdeaths").alias("deaths"), F.sum("firstdose").alias("first_doses"),
        F.sum("seconddose").alias("second_doses"),
    )


def daily_cases(cases: DataFrame) -> DataFrame:
    """Per region and day: the sum of all non-NULL male and female increments over the bands (0 if none)."""
    day_value = F.coalesce(F.col("malecases"), F.lit(0)) + F.coalesce(F.col("femalecases"), F.lit(0))
    return cases.groupBy("areacode", "reported_date").agg(F.sum(day_value).cast("bigint").alias("daily_cases"))


def rolling_7day_cases(cases: DataFrame) -> DataFrame:
    """Daily new cases per region and their sum over the seven calendar days ending that day."""
    return trailing_day_sum(daily_cases(cases), ["areacode"], "reported_date", "daily_cases", ROLLING_DAYS, "rolling_7day")


def peak_case_day_by_region(cases: DataFrame) -> DataFrame:
    """Each region's day with the most new cases, the earliest one on a tie (one grouped max, no window)."""
    daily = daily_cases(cases)
    best = daily.groupBy("areacode").agg(
        F.max(F.struct(F.col("daily_cases"), (-F.unix_date("reported_date")).alias("neg_day"))).alias("_best")
    )
    return best.select(
        "areacode", F.date_from_unix_date(-F.col("_best.neg_day")).alias("peak_date"),
        F.col("_best.daily_cases").alias("peak_cases"),
    )


def age_band_share(cases: DataFrame) -> DataFrame:
    """Each age band's share of its region's cases over the whole period (NULL when the region total is 0)."""
    value = F.coalesce(F.col("malecases"), F.lit(0)) + F.coalesce(F.col("femalecases"), F.lit(0))
    bands = cases.groupBy("areacode", "age").agg(F.sum(value).cast("bigint").alias("cases"))
    region_total = F.sum("cases").over(Window.partitionBy("areacode"))
    share = F.when(region_total != 0, F.col("cases") / region_total)
    return bands.withColumn("share", share.cast("double"))


def yorkshire_deaths_by_utla_month(deaths_yorkshire: DataFrame) -> DataFrame:
    """Monthly deaths per focus authority, every staged row counted, with the number of distinct days."""
    d = deaths_yorkshire.withColumns(
        {"year": F.year("reported_date").cast("int"), "month": F.month("reported_date").cast("int")}
    )
    return d.groupBy("areacode", "year", "month").agg(
        F.sum("newdeaths").alias("deaths"), F.count_distinct("reported_date").cast("bigint").alias("days")
    )


def authority_day_deaths(feed: DataFrame, trim: bool) -> DataFrame:
    """One figure per (area, day): the greatest non-NULL count among its rows, 0 if all are NULL."""
    f = trim_strings(feed, ("areacode",)) if trim else feed
    return f.groupBy("areacode", "date").agg(
        F.coalesce(F.max("newdeathsbydeathdate"), F.lit(0)).cast("bigint").alias("deaths")
    )


def top_utla_deaths(feed: DataFrame, k: int = TOP_AUTHORITIES) -> DataFrame:
    """Authorities with the most deaths over the whole period, ties at the cut included.

    A distributed top-k finds the k-th largest total; only authorities at or above it are ranked, so the final
    ranking window sees about k rows however many authorities there are.
    """
    totals = authority_day_deaths(feed, trim=False).groupBy("areacode").agg(F.sum("deaths").alias("total_deaths"))
    cut = totals.orderBy(F.col("total_deaths").desc()).limit(k).agg(F.min("total_deaths").alias("_cut"))
    top = totals.crossJoin(F.broadcast(cut)).where(F.col("total_deaths") >= F.col("_cut")).drop("_cut")
    ranked = top.withColumn("rank_no", F.rank().over(Window.orderBy(F.col("total_deaths").desc())).cast("int"))
    return ranked.where(F.col("rank_no") <= k)


def cumulative_doses_by_region(vaccinations: DataFrame) -> DataFrame:
    """Running totals of first and second doses per region and day (a NULL day value counts as 0)."""
    daily = vaccinations.groupBy("areacode", "reported_date").agg(
        F.sum(F.coalesce("firstdose", F.lit(0))).alias("_first"),
        F.sum(F.coalesce("seconddose", F.lit(0))).alias("_second"),
    )
    out = running_total(daily, ["areacode"], "reported_date", {"_first": "first_cumulative", "_second": "second_cumulative"})
    return out.select("areacode", "reported_date", F.col("first_cumulative").cast("bigint"),
                      F.col("second_cumulative").cast("bigint"))


def whole_number(text) -> F.Column:
    """Text read as a whole number (``1285.0`` gives 1285); NULL when it is not one."""
    d = F.col(text).try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.cast("bigint"))


def flu_vs_covid_deaths(fludeaths: DataFrame, deaths_nation: DataFrame) -> DataFrame:
    """Annual influenza deaths beside annual deaths from the daily national feed, per country."""
    flu = trim_strings(fludeaths).select(
        F.col("year").try_cast("int").alias("year"), "country", whole_number("deaths").alias("flu_deaths")
    )
    covid = trim_strings(deaths_nation).groupBy(
        F.year("reported_date").cast("int").alias("year"), F.col("areaname").alias("country")
    ).agg(F.sum("newdeaths").alias("covid_deaths"))
    return flu.join(covid, ["year", "country"], "full_outer").select("year", "country", "flu_deaths", "covid_deaths")


def cases_vs_region_profile(fact_cases: DataFrame, fact_profile: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Total cases per region beside its qualification rates, for regions present in both facts."""
    totals = fact_cases.groupBy("dim_location_id").agg(F.sum("totalcases").alias("total_cases"))
    profile = fact_profile.select("dim_location_id", "no_qual", "nqf4_above").distinct()
    locs = dim_location.select("dim_location_id", "code", "name")
    return profile.join(totals, "dim_location_id").join(locs, "dim_location_id").select(
        "dim_location_id", "code", "name", "total_cases", "no_qual", "nqf4_above"
    )


def country_of_authority(lookup: DataFrame) -> DataFrame:
    """Distinct (authority, country) pairs of all lookup rows, codes trimmed."""
    return distinct_members(trim_strings(lookup.select("utlacd", "ctrycd")), ("utlacd", "ctrycd")).where(
        F.col("utlacd").isNotNull()
    )


def deaths_reconciliation(nation: DataFrame, utla: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each country's daily deaths beside the sum of its authorities' daily deaths."""
    n = authority_day_deaths(nation, trim=True).select(
        F.col("areacode").alias("ctrycd"), "date", F.col("deaths").alias("nation_deaths")
    )
    pairs = bounded_broadcast(country_of_authority(lookup), 1_000_000)
    a = authority_day_deaths(utla, trim=True)
    a = a.join(pairs, a["areacode"] == pairs["utlacd"]).groupBy("ctrycd", "date").agg(
        F.sum("deaths").alias("authority_deaths")
    )
    j = n.join(a, ["ctrycd", "date"], "full_outer")
    return j.select(
        "ctrycd", "date", "nation_deaths", "authority_deaths",
        (F.col("nation_deaths") - F.col("authority_deaths")).alias("difference"),
    )


def age_gender_reconciliation(cases_by_age: DataFrame, cases: DataFrame) -> DataFrame:
    """Daily cases by age label beside male plus female increments of the same region, day and band."""
    keys = ["areacode", "reported_date", "age"]
    left = cases_by_age.groupBy(*keys).agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("by_age"))
    pair = F.coalesce(F.col("malecases") + F.col("femalecases"), F.lit(0))
    right = cases.groupBy(*keys).agg(F.sum(pair).cast("bigint").alias("by_gender"))
    j = left.join(right, keys, "full_outer")
    return j.select(*keys, "by_age", "by_gender", (F.col("by_age") - F.col("by_gender")).alias("difference"))


def ethnicity_coverage(england_codes: DataFrame, ethnicity: DataFrame) -> DataFrame:
    """Per English region, its distinct authorities and how many of them have staged ethnicity figures."""
    auth = distinct_members(england_codes, ("rgncd", "rgnnm", "utlacd"))
    covered_codes = ethnicity.select(F.col("geo_code").alias("_code")).where(F.col("_code").isNotNull()).distinct()
    covered_codes = covered_codes.withColumn("_covered", F.lit(1))
    j = auth.join(covered_codes, auth["utlacd"] == covered_codes["_code"], "left")
    return j.groupBy("rgncd", "rgnnm").agg(
        F.count("utlacd").alias("authorities"),
        F.count(F.when(F.col("_covered").isNotNull() & F.col("utlacd").isNotNull(), F.col("utlacd"))).alias("covered"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FACT_CASES_ROWS = """
SELECT d.dim_date_id, l.dim_location_id, a.dim_agegrp_id, c.malecases, c.femalecases,
       CAST(c.malecases + c.femalecases AS INTEGER) AS totalcases
FROM stg_cases c JOIN dim_date d ON d.dt = c.reported_date JOIN dim_location l ON l.code = c.areacode
JOIN dim_agegrp a ON a.age_group = c.age
"""

NEW_CASES_BY_REGION_MONTH_BAND_SQL = with_ctes(
    {**mart_ctes("stg_cases"), "fact_cases": _FACT_CASES_ROWS},
    """
SELECT l.code, l.name, d.year, d.month, a.age_group, sum(f.malecases) AS male_cases,
       sum(f.femalecases) AS female_cases, sum(f.totalcases) AS new_cases
FROM fact_cases f JOIN dim_date d USING (dim_date_id) JOIN dim_location l USING (dim_location_id)
JOIN dim_agegrp a USING (dim_agegrp_id)
GROUP BY l.code, l.name, d.year, d.month, a.age_group
""",
)

DEATHS_BY_LOCATION_MONTH_SQL = with_ctes(
    {
        **mart_ctes("stg_deaths_nation", "stg_deaths_yorkshire", "stg_vaccinations"),
        "fact": """
SELECT d.dim_date_id, l.dim_location_id, s.newdeaths, 0 AS firstdose, 0 AS seconddose
FROM (SELECT reported_date, areacode, newdeaths FROM stg_deaths_nation
      UNION ALL SELECT reported_date, areacode, newdeaths FROM stg_deaths_yorkshire) s
JOIN dim_date d ON d.dt = s.reported_date JOIN dim_location l ON l.code = s.areacode
UNION ALL
SELECT d.dim_date_id, l.dim_location_id, 0, v.firstdose, v.seconddose
FROM stg_vaccinations v JOIN dim_date d ON d.dt = v.reported_date JOIN dim_location l ON l.code = v.areacode
""",
    },
    """
SELECT l.type, l.code, l.name, d.year, d.month, sum(f.newdeaths) AS deaths, sum(f.firstdose) AS first_doses,
       sum(f.seconddose) AS second_doses
FROM fact f JOIN dim_date d USING (dim_date_id) JOIN dim_location l USING (dim_location_id)
GROUP BY l.type, l.code, l.name, d.year, d.month
""",
)

_DAILY_CASES = """
SELECT areacode, reported_date, CAST(sum(coalesce(malecases, 0) + coalesce(femalecases, 0)) AS BIGINT) AS daily_cases
FROM stg_cases GROUP BY areacode, reported_date
"""

ROLLING_7DAY_CASES_SQL = with_ctes(
    {**staging_ctes("stg_cases"), "daily": _DAILY_CASES},
    """
SELECT a.areacode, a.reported_date, a.daily_cases,
       (SELECT sum(b.daily_cases) FROM daily b WHERE b.areacode = a.areacode
          AND b.reported_date BETWEEN a.reported_date - 6 AND a.reported_date) AS rolling_7day
FROM daily a
""",
)

PEAK_CASE_DAY_BY_REGION_SQL = with_ctes(
    {**staging_ctes("stg_cases"), "daily": _DAILY_CASES},
    """
SELECT areacode, reported_date AS peak_date, daily_cases AS peak_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY areacode ORDER BY daily_cases DESC, reported_date ASC) AS rn FROM daily)
WHERE rn = 1
""",
)

AGE_BAND_SHARE_SQL = with_ctes(
    {
        **staging_ctes("stg_cases"),
        "bands": """SELECT areacode, age, CAST(sum(coalesce(malecases, 0) + coalesce(femalecases, 0)) AS BIGINT) AS cases
                    FROM stg_cases GROUP BY areacode, age""",
    },
    """
SELECT areacode, age, cases,
       CASE WHEN sum(cases) OVER (PARTITION BY areacode) = 0 THEN NULL
            ELSE cases / sum(cases) OVER (PARTITION BY areacode) END AS share
FROM bands
""",
)

YORKSHIRE_DEATHS_BY_UTLA_MONTH_SQL = with_ctes(
    staging_ctes("stg_deaths_yorkshire"),
    """
SELECT areacode, CAST(year(reported_date) AS INTEGER) AS year, CAST(month(reported_date) AS INTEGER) AS month,
       sum(newdeaths) AS deaths, count(DISTINCT reported_date) AS days
FROM stg_deaths_yorkshire GROUP BY ALL
""",
)

TOP_UTLA_DEATHS_SQL = """
WITH d AS (SELECT areacode, date, coalesce(max(newdeathsbydeathdate), 0) AS deaths FROM deaths_utla_feed GROUP BY ALL),
     t AS (SELECT areacode, CAST(sum(deaths) AS BIGINT) AS total_deaths FROM d GROUP BY areacode),
     r AS (SELECT areacode, total_deaths, CAST(rank() OVER (ORDER BY total_deaths DESC) AS INTEGER) AS rank_no FROM t)
SELECT * FROM r WHERE rank_no <= 10
"""

CUMULATIVE_DOSES_BY_REGION_SQL = with_ctes(
    staging_ctes("stg_vaccinations"),
    """
SELECT areacode, reported_date,
       CAST(sum(f) OVER (PARTITION BY areacode ORDER BY reported_date) AS BIGINT) AS first_cumulative,
       CAST(sum(s) OVER (PARTITION BY areacode ORDER BY reported_date) AS BIGINT) AS second_cumulative
FROM (SELECT areacode, reported_date, sum(coalesce(firstdose, 0)) AS f, sum(coalesce(seconddose, 0)) AS s
      FROM stg_vaccinations GROUP BY ALL)
""",
)

FLU_VS_COVID_DEATHS_SQL = with_ctes(
    {
        **staging_ctes("stg_fludeaths", "stg_deaths_nation"),
        "flu": """SELECT TRY_CAST(year AS INTEGER) AS year, country,
                         CASE WHEN TRY_CAST(deaths AS DECIMAL(38,6)) = floor(TRY_CAST(deaths AS DECIMAL(38,6)))
                              THEN CAST(TRY_CAST(deaths AS DECIMAL(38,6)) AS BIGINT) END AS flu_deaths
                  FROM stg_fludeaths""",
        "cov": """SELECT CAST(year(reported_date) AS INTEGER) AS year, areaname AS country,
                         sum(newdeaths) AS covid_deaths FROM stg_deaths_nation GROUP BY ALL""",
    },
    """
SELECT coalesce(flu.year, cov.year) AS year, coalesce(flu.country, cov.country) AS country, flu.flu_deaths,
       cov.covid_deaths
FROM flu FULL OUTER JOIN cov ON flu.year = cov.year AND flu.country = cov.country
""",
)

CASES_VS_REGION_PROFILE_SQL = with_ctes(
    {
        **mart_ctes("stg_cases", "stg_ethnicity", "stg_england_codes", "stg_education"),
        "fact_cases": _FACT_CASES_ROWS,
        "profile": """
SELECT DISTINCT l.dim_location_id, e.no_qual, e.nqf4_above
FROM (SELECT DISTINCT c.rgncd, s.ethnicity FROM stg_ethnicity s
      JOIN (SELECT DISTINCT utlacd, utlanm, rgncd, rgnnm FROM stg_england_codes) c ON s.geo_code = c.utlacd) m
JOIN dim_location l ON l.code = m.rgncd JOIN stg_education e ON e.region = l.name
""",
    },
    """
SELECT p.dim_location_id, l.code, l.name, t.total_cases, p.no_qual, p.nqf4_above
FROM profile p JOIN (SELECT dim_location_id, sum(totalcases) AS total_cases FROM fact_cases GROUP BY ALL) t
  USING (dim_location_id)
JOIN dim_location l USING (dim_location_id)
""",
)

DEATHS_RECONCILIATION_SQL = """
WITH n AS (SELECT trim(areacode) AS ctrycd, date, CAST(coalesce(max(newdeathsbydeathdate), 0) AS BIGINT) AS nation_deaths
           FROM deaths_nation_feed GROUP BY ALL),
     u AS (SELECT trim(areacode) AS areacode, date, coalesce(max(newdeathsbydeathdate), 0) AS deaths
           FROM deaths_utla_feed GROUP BY ALL),
     p AS (SELECT DISTINCT trim(utlacd) AS utlacd, trim(ctrycd) AS ctrycd FROM la_lookup WHERE utlacd IS NOT NULL),
     a AS (SELECT p.ctrycd, u.date, CAST(sum(u.deaths) AS BIGINT) AS authority_deaths
           FROM u JOIN p ON u.areacode = p.utlacd GROUP BY ALL)
SELECT coalesce(n.ctrycd, a.ctrycd) AS ctrycd, coalesce(n.date, a.date) AS date, n.nation_deaths, a.authority_deaths,
       n.nation_deaths - a.authority_deaths AS difference
FROM n FULL OUTER JOIN a ON n.ctrycd = a.ctrycd AND n.date = a.date
"""

AGE_GENDER_RECONCILIATION_SQL = with_ctes(
    {
        **staging_ctes("stg_cases"),
        "l": """SELECT trim(areacode) AS areacode, date AS reported_date,
                       CASE WHEN trim(age) = '00_04' THEN '0_to_4' WHEN trim(age) = '05_09' THEN '5_to_9'
                            ELSE regexp_replace(trim(age), '_', '_to_', 'g') END AS age, cases FROM cases_age_feed""",
        "lsum": """SELECT areacode, reported_date, age, CAST(coalesce(sum(cases), 0) AS BIGINT) AS by_age FROM l
                   WHERE age IS NOT NULL AND age NOT IN ('unassigned', '60+', '00_to_59') GROUP BY ALL""",
        "rsum": """SELECT areacode, reported_date, age, CAST(sum(coalesce(malecases + femalecases, 0)) AS BIGINT) AS by_gender
                   FROM stg_cases GROUP BY ALL""",
    },
    """
SELECT coalesce(lsum.areacode, rsum.areacode) AS areacode, coalesce(lsum.reported_date, rsum.reported_date) AS reported_date,
       coalesce(lsum.age, rsum.age) AS age, lsum.by_age, rsum.by_gender, lsum.by_age - rsum.by_gender AS difference
FROM lsum FULL OUTER JOIN rsum
  ON lsum.areacode = rsum.areacode AND lsum.reported_date = rsum.reported_date AND lsum.age = rsum.age
""",
)

ETHNICITY_COVERAGE_SQL = with_ctes(
    staging_ctes("stg_england_codes", "stg_ethnicity"),
    """
SELECT rgncd, rgnnm, count(DISTINCT utlacd) AS authorities,
       count(DISTINCT CASE WHEN utlacd IN (SELECT geo_code FROM stg_ethnicity WHERE geo_code IS NOT NULL) THEN utlacd END)
         AS covered
FROM stg_england_codes GROUP BY rgncd, rgnnm
""",
)


def approx_case_quantiles(cases: DataFrame) -> DataFrame:
    """Per age band: the number of complete daily increments and their approximate median and 90th percentile."""
    from ..operators.sketches import approx_quantiles

    value = F.col("malecases") + F.col("femalecases")
    out = cases.groupBy("age").agg(F.count(value).alias("n"), approx_quantiles(value, [0.5, 0.9]).alias("_q"))
    return out.select(
        "age", F.col("n").cast("bigint"), F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def weighted_ethnic_share(ethnicity_feed: DataFrame, england_codes: DataFrame) -> DataFrame:
    """Population-weighted share of each major ethnic group per English region and census year.

    Sums the feed's numerators (people of the group) and denominators (population) over the region's authorities,
    instead of averaging authority percentages as the regional profile fact does. Rows whose numerator or
    denominator is not a number (suppressed as ``c``, or missing) are left out and not counted.
    """
    from .staging import major_group_rows

    rows = major_group_rows(ethnicity_feed).select(
        F.col("geography_code").alias("geo_code"), "time", "ethnicity",
        F.col("numerator").try_cast("double").alias("num"), F.col("denominator").try_cast("double").alias("den"),
    ).where(F.col("num").isNotNull() & F.col("den").isNotNull())
    figure = F.max(F.struct("den", "num"))  # repeated rows of an authority, year and group count once
    rows = rows.groupBy("geo_code", "time", "ethnicity").agg(figure.alias("_f")).select("geo_code", "time", "ethnicity", "_f.*")
    regions = bounded_broadcast(distinct_members(england_codes, ("utlacd", "rgncd", "rgnnm")), 1_000_000)
    j = rows.join(regions, rows["geo_code"] == regions["utlacd"])
    out = j.groupBy("rgncd", "rgnnm", "time", "ethnicity").agg(
        F.count(F.lit(1)).alias("rows_used"), F.sum("num").alias("people"), F.sum("den").alias("population")
    )
    return out.withColumn(
        "share", F.when(F.col("population") != 0, 100 * F.col("people") / F.col("population"))
    )


def weekly_deaths_by_country(deaths_nation: DataFrame) -> DataFrame:
    """National deaths per country and week (weeks start on Monday), with the number of reported days.

    Repeated and revised rows of a day count once, with the greatest figure.
    """
    week = F.date_trunc("week", F.col("reported_date")).cast("date")
    days = deaths_nation.groupBy("areacode", "reported_date").agg(F.max("newdeaths").alias("newdeaths"))
    return days.groupBy("areacode", week.alias("week_start")).agg(
        F.sum("newdeaths").alias("deaths"), F.count_distinct("reported_date").cast("bigint").alias("days")
    )


POPULATION_MEASURE = "Number of people in this ethnic group"


def area_population(ethnicity_feed: DataFrame, geography_type: str) -> DataFrame:
    """People of each area of a level (``areacode``, ``population``): the newest usable total of the ethnicity statistics."""
    # The first filter is implied by the second, but reaches the Parquet scan.
    people = trim_strings(ethnicity_feed.where(F.col("measure").contains(POPULATION_MEASURE) & F.col("geography_type").contains(geography_type)))
    people = people.where(
        (F.col("measure") == POPULATION_MEASURE) & (F.col("ethnicity_type") == "ONS 2011 5+1") & (F.col("ethnicity") == "All")
        & (F.col("geography_type") == geography_type) & (F.col("value") > 0) & (F.col("value") < float("inf"))
    )
    newest = F.max(F.struct("time", F.col("value").cast("double").alias("population")))
    return people.groupBy(F.col("geography_code").alias("areacode")).agg(newest.alias("_p")).select("areacode", "_p.population")


def regional_population(ethnicity_feed: DataFrame) -> DataFrame:
    """People of each region."""
    return area_population(ethnicity_feed, "Region")


def vaccination_uptake_by_region(first_doses: DataFrame, second_doses: DataFrame, ethnicity_feed: DataFrame) -> DataFrame:
    """Share of each region's population given a first and a second dose, day by day.

    Repeated rows of a day count once, with the greatest figure. Without a population the shares are NULL. Doses without a
    date come after all days.
    """
    doses = trim_strings(first_doses).select("areacode", "date", F.col("numberofvaccines").alias("first"), F.lit(None).cast("int").alias("second"))
    doses = doses.union(trim_strings(second_doses).select("areacode", "date", F.lit(None).cast("int"), "numberofvaccines"))
    days = doses.groupBy("areacode", "date").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("first", "second")])
    so_far = Window.partitionBy("areacode").orderBy(F.col("date").asc_nulls_last())
    people = regional_population(ethnicity_feed)
    totals = days.select("areacode", "date", *[F.sum(c).over(so_far).alias(f"{c}_cumulative") for c in ("first", "second")])
    return totals.join(people, "areacode", "left").select(
        "*", *[(F.col(f"{c}_cumulative") / F.col("population")).alias(f"{c}_share") for c in ("first", "second")]
    )


VACCINATION_UPTAKE_BY_REGION_SQL = """
WITH doses AS (
  SELECT trim(areacode) AS areacode, date, numberofvaccines AS f, NULL AS s FROM dose_first_feed
  UNION ALL SELECT trim(areacode), date, NULL, numberofvaccines FROM dose_second_feed),
days AS (SELECT areacode, date, coalesce(max(f), 0) AS f, coalesce(max(s), 0) AS s FROM doses GROUP BY areacode, date),
people AS (
  SELECT trim(geography_code) AS code, max({'t': trim(time), 'v': CAST(value AS DOUBLE)}).v AS population FROM ethnicity_feed
  WHERE trim(measure) = 'Number of people in this ethnic group' AND trim(ethnicity_type) = 'ONS 2011 5+1'
    AND trim(ethnicity) = 'All' AND trim(geography_type) = 'Region' AND isfinite(value) AND value > 0 GROUP BY 1),
totals AS (
  SELECT areacode, date, CAST(sum(f) OVER w AS BIGINT) AS first_cumulative, CAST(sum(s) OVER w AS BIGINT) AS second_cumulative
  FROM days WINDOW w AS (PARTITION BY areacode ORDER BY date NULLS LAST))
SELECT t.*, population, first_cumulative / population AS first_share, second_cumulative / population AS second_share
FROM totals t LEFT JOIN people ON areacode = code
"""

WEIGHTED_ETHNIC_SHARE_SQL = with_ctes(
    staging_ctes("stg_england_codes"),
    """
SELECT c.rgncd, c.rgnnm, e.time, e.ethnicity, count(*) AS rows_used, sum(e.num) AS people, sum(e.den) AS population,
       CASE WHEN sum(e.den) = 0 THEN NULL ELSE 100 * sum(e.num) / sum(e.den) END AS share
FROM (SELECT geo_code, time, ethnicity, max({'d': den, 'n': num}).d AS den, max({'d': den, 'n': num}).n AS num
      FROM (SELECT trim(geography_code) AS geo_code, trim(time) AS time, trim(ethnicity) AS ethnicity, measure, ethnicity_type,
             TRY_CAST(trim(numerator) AS DOUBLE) AS num, TRY_CAST(trim(denominator) AS DOUBLE) AS den
      FROM ethnicity_feed)
      WHERE trim(measure) = '% of local population in this ethnic group' AND trim(ethnicity_type) = 'ONS 2011 5+1'
        AND ethnicity IN ('Asian', 'Black', 'Mixed', 'White', 'Other') AND num IS NOT NULL AND den IS NOT NULL
      GROUP BY geo_code, time, ethnicity) e
JOIN (SELECT DISTINCT utlacd, rgncd, rgnnm FROM stg_england_codes) c ON e.geo_code = c.utlacd
GROUP BY c.rgncd, c.rgnnm, e.time, e.ethnicity
""",
)

WEEKLY_DEATHS_BY_COUNTRY_SQL = with_ctes(
    staging_ctes("stg_deaths_nation"),
    """
SELECT areacode, CAST(date_trunc('week', reported_date) AS DATE) AS week_start, sum(newdeaths) AS deaths,
       count(DISTINCT reported_date) AS days
FROM (SELECT areacode, reported_date, max(newdeaths) AS newdeaths FROM stg_deaths_nation GROUP BY ALL) GROUP BY ALL
""",
)
