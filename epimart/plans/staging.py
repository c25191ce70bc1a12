"""Staging tables: the raw feeds cleaned, aligned and renamed into the warehouse's staging layer.

Each builder takes the raw feed DataFrames and returns the staging table; writing is left to the caller
(:mod:`epimart.plans.warehouse`). Strings are trimmed first, because feeds carry stray spaces and names are later
matched exactly across tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import REGION_RULES, YORKSHIRE_LABEL, canonical_label, to_percent, trim_strings, yorkshire_rule
from ..operators.dimensional import distinct_members
from ..operators.timeseries import cumulative_to_incremental
from ..operators.transform import align_counted, expand_copies, restrict_to_members
from .sqltext import with_ctes, yorkshire

# Ethnicity figures kept for staging: one measure, one classification and its five major groups.
LOCAL_SHARE_MEASURE = "% of local population in this ethnic group"
MAJOR_GROUP_TYPE = "ONS 2011 5+1"
MAJOR_GROUPS = ("Asian", "Black", "Mixed", "White", "Other")

# Age labels of the age-label feed that overlap the five-year bands and are dropped, after relabelling.
OVERLAPPING_AGE_LABELS = ("unassigned", "60+", "00_to_59")
# The two age labels whose leading zeros the relabelling removes.
AGE_LABEL_FIXES = (("00_04", "0_to_4"), ("05_09", "5_to_9"))
# Top band as some regions write it, and the warehouse label for it.
TOP_BAND_RAW = "90"
TOP_BAND = "90+"
MISSING_MARKER = "N/A"
# Bound on authority code lists (one region's authorities, or all English ones) below which they are broadcast.
AUTHORITY_LIST_ROWS = 1_000_000


def major_group_rows(feed: DataFrame) -> DataFrame:
    """Ethnicity feed rows (strings trimmed) of the local-share measure for the five major groups."""
    # Implied by the exact tests on trimmed text below, but unlike them pushed into the Parquet scan, where
    # dictionary filtering can skip row groups of other measures and classifications.
    raw = feed.where(
        F.col("measure").contains(LOCAL_SHARE_MEASURE) & F.col("ethnicity_type").contains(MAJOR_GROUP_TYPE)
    )
    f = trim_strings(raw)
    return f.where(
        (F.col("measure") == LOCAL_SHARE_MEASURE)
        & (F.col("ethnicity_type") == MAJOR_GROUP_TYPE)
        & F.col("ethnicity").isin(list(MAJOR_GROUPS))
    )


def stg_ethnicity(feed: DataFrame) -> DataFrame:
    """Local population shares of the five major ethnic groups, one row per kept feed row."""
    kept = major_group_rows(feed)
    return kept.select(
        "ethnicity",
        F.col("geography_name").alias("geo_name"),
        F.col("geography_code").alias("geo_code"),
        to_percent("value").alias("value"),
    )


def stg_education(feed: DataFrame) -> DataFrame:
    """Qualification percentages per region, region names trimmed and the Yorkshire rule applied."""
    f = trim_strings(feed)
    return f.select(
        yorkshire_rule("region").alias("region"),
        to_percent("no_qual").alias("no_qual"),
        to_percent("nqf_level2_above").alias("nqf2_above"),
        to_percent("nqf_level3_above").alias("nqf3_above"),
        to_percent("nqf_level4_above").alias("nqf4_above"),
    )


def stg_fludeaths(feed: DataFrame) -> DataFrame:
    """The influenza feed as text, with the ``N/A`` marker turned into NULL and everything else kept as written."""
    f = trim_strings(feed)

    def unmark(c: str):
        return F.when(F.col(c) == MISSING_MARKER, F.lit(None).cast("string")).otherwise(F.col(c))

    return f.select(unmark("year").alias("year"), unmark("country").alias("country"),
                    unmark("influenza_deaths").alias("deaths"))


def _daily(feed: DataFrame, measure: str, out: str) -> DataFrame:
    f = trim_strings(feed)
    return f.select("areacode", "areaname", "areatype", F.col("date").alias("reported_date"), F.col(measure).alias(out))


def stg_deaths_nation(feed: DataFrame) -> DataFrame:
    """National daily deaths under warehouse column names; repeats and NULLs kept."""
    return _daily(feed, "newdeathsbydeathdate", "newdeaths")


def _renamed_daily(feed: DataFrame) -> DataFrame:
    return trim_strings(feed).withColumn("areaname", yorkshire_rule("areaname"))


def stg_cases(male: DataFrame, female: DataFrame) -> DataFrame:
    """Male and female running totals aligned by region, day and band, then turned into daily increments.

    The order of the steps is part of the definition: the inner join first drops days missing from either feed (their
    cases fall on the next surviving day), then increments are taken per region and band, then ``90`` becomes ``90+``.
    """
    both = align_counted(
        _renamed_daily(male),
        _renamed_daily(female),
        keys=("areacode", "date", "age"),
        left_columns=("areacode", "areaname", "areatype", "date", "age"),
        measures={"male_total": "l.value", "female_total": "r.value"},
    )
    inc = cumulative_to_incremental(
        both,
        keys=("areacode", "age"),
        order=("date", "male_total", "female_total"),
        columns={"male_total": "malecases", "female_total": "femalecases"},
        copies="_copies",
    )
    return inc.select(
        "areacode",
        "areaname",
        "areatype",
        F.col("date").alias("reported_date"),
        F.when(F.col("age") == TOP_BAND_RAW, F.lit(TOP_BAND)).otherwise(F.col("age")).alias("age"),
        F.col("malecases").cast("int"),
        F.col("femalecases").cast("int"),
    )


def stg_vaccinations(first: DataFrame, second: DataFrame) -> DataFrame:
    """First and second daily doses side by side per region and day (inner join; repeated keys multiply).

    Each side is joined as distinct rows with counts and expanded afterwards, so repeated rows never multiply
    inside the join.
    """
    counted = align_counted(
        _renamed_daily(first),
        _renamed_daily(second),
        keys=("areacode", "date"),
        left_columns=("areacode", "areaname", "areatype", "date"),
        measures={"firstdose": "l.numberofvaccines", "seconddose": "r.numberofvaccines"},
    )
    both = expand_copies(counted, "_copies")
    return both.select(
        "areacode", "areaname", "areatype", F.col("date").alias("reported_date"), "firstdose", "seconddose"
    )


def stg_country_codes(lookup: DataFrame) -> DataFrame:
    """Distinct (country code, name) pairs of every lookup row."""
    return distinct_members(trim_strings(lookup, ("ctrycd", "ctrynm")), ("ctrycd", "ctrynm"))


def stg_england_codes(lookup: DataFrame) -> DataFrame:
    """Authority, region and country of every English lookup row, region names cleaned; not de-duplicated."""
    cols = ("utlacd", "utlanm", "rgncd", "rgnnm", "ctrycd", "ctrynm")
    f = trim_strings(lookup.select(*cols))
    eng = f.where(F.col("ctrynm") == "England")
    return eng.withColumn("rgnnm", canonical_label("rgnnm", REGION_RULES)).select(*cols)


def stg_yorkshire_codes(england_codes: DataFrame) -> DataFrame:
    """Distinct upper-tier authorities of the Yorkshire and Humber region."""
    return distinct_members(england_codes.where(F.col("rgnnm") == YORKSHIRE_LABEL), ("utlacd", "utlanm"))


def stg_deaths_yorkshire(feed: DataFrame, yorkshire_codes: DataFrame) -> DataFrame:
    """Authority deaths restricted to the focus authorities; a semi-join, so no feed row is ever doubled."""
    kept = restrict_to_members(trim_strings(feed), yorkshire_codes, {"areacode": "utlacd"}, AUTHORITY_LIST_ROWS)
    return _daily(kept, "newdeathsbydeathdate", "newdeaths")


def stg_cases_by_age(feed: DataFrame) -> DataFrame:
    """Daily cases by region and age band from the age-label feed, labels mapped to the band names."""
    f = _renamed_daily(feed)
    age = F.col("age")
    relabel = F.when(age == AGE_LABEL_FIXES[0][0], F.lit(AGE_LABEL_FIXES[0][1]))
    relabel = relabel.when(age == AGE_LABEL_FIXES[1][0], F.lit(AGE_LABEL_FIXES[1][1]))
    relabel = relabel.otherwise(F.regexp_replace(age, "_", "_to_"))
    out = f.withColumn("age", relabel).where(
        F.col("age").isNotNull() & ~F.col("age").isin(list(OVERLAPPING_AGE_LABELS))
    )
    return out.select("areacode", "areaname", "areatype", F.col("date").alias("reported_date"), "age", "cases")


def staging_tables(feeds) -> dict[str, DataFrame]:
    """The ten staging tables by their warehouse names, from a mapping of raw feed frames."""
    england = stg_england_codes(feeds["la_lookup"])
    yorkshire_codes = stg_yorkshire_codes(england)
    return {
        "ethnicity": stg_ethnicity(feeds["ethnicity_feed"]),
        "education": stg_education(feeds["education_feed"]),
        "fludeaths": stg_fludeaths(feeds["flu_feed"]),
        "cov_deaths_nation": stg_deaths_nation(feeds["deaths_nation_feed"]),
        "cov_cases_reg_age_gen": stg_cases(feeds["cases_male_feed"], feeds["cases_female_feed"]),
        "cov_vaccinations": stg_vaccinations(feeds["dose_first_feed"], feeds["dose_second_feed"]),
        "cov_deaths_yorkshire": stg_deaths_yorkshire(feeds["deaths_utla_feed"], yorkshire_codes),
        "country_codes": stg_country_codes(feeds["la_lookup"]),
        "england_codes": england,
        "yorkshire_codes": yorkshire_codes,
    }


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for each staging table, over views named after the raw feeds.

STG_ETHNICITY_SQL = f"""
SELECT trim(ethnicity) AS ethnicity, trim(geography_name) AS geo_name, trim(geography_code) AS geo_code,
       CASE WHEN isnan(value) THEN NULL ELSE TRY_CAST(value AS DECIMAL(5,2)) END AS value
FROM ethnicity_feed
WHERE trim(measure) = '{LOCAL_SHARE_MEASURE}' AND trim(ethnicity_type) = '{MAJOR_GROUP_TYPE}'
  AND trim(ethnicity) IN ('Asian', 'Black', 'Mixed', 'White', 'Other')
"""

STG_EDUCATION_SQL = f"""
SELECT {yorkshire('trim(region)')} AS region,
       CASE WHEN isnan(no_qual) THEN NULL ELSE TRY_CAST(no_qual AS DECIMAL(5,2)) END AS no_qual,
       CASE WHEN isnan(nqf_level2_above) THEN NULL ELSE TRY_CAST(nqf_level2_above AS DECIMAL(5,2)) END AS nqf2_above,
       CASE WHEN isnan(nqf_level3_above) THEN NULL ELSE TRY_CAST(nqf_level3_above AS DECIMAL(5,2)) END AS nqf3_above,
       CASE WHEN isnan(nqf_level4_above) THEN NULL ELSE TRY_CAST(nqf_level4_above AS DECIMAL(5,2)) END AS nqf4_above
FROM education_feed
"""

STG_FLUDEATHS_SQL = """
SELECT nullif(trim(year), 'N/A') AS year, nullif(trim(country), 'N/A') AS country,
       nullif(trim(influenza_deaths), 'N/A') AS deaths
FROM flu_feed
"""

STG_DEATHS_NATION_SQL = """
SELECT trim(areacode) AS areacode, trim(areaname) AS areaname, trim(areatype) AS areatype,
       date AS reported_date, newdeathsbydeathdate AS newdeaths
FROM deaths_nation_feed
"""

STG_CASES_SQL = with_ctes(
    {
        "m": f"""SELECT trim(areacode) AS areacode, {yorkshire('trim(areaname)')} AS areaname,
                        trim(areatype) AS areatype, date, trim(age) AS age, value FROM cases_male_feed""",
        "f": "SELECT trim(areacode) AS areacode, date, trim(age) AS age, value FROM cases_female_feed",
        "j": """SELECT m.areacode, m.areaname, m.areatype, m.date, m.age, m.value AS mv, f.value AS fv
                FROM m JOIN f ON m.areacode = f.areacode AND m.date = f.date AND m.age = f.age""",
    },
    """
SELECT areacode, areaname, areatype, date AS reported_date,
       CASE WHEN age = '90' THEN '90+' ELSE age END AS age,
       CAST(mv - coalesce(lag(mv) OVER w, 0) AS INTEGER) AS malecases,
       CAST(fv - coalesce(lag(fv) OVER w, 0) AS INTEGER) AS femalecases
FROM j
WINDOW w AS (PARTITION BY areacode, age ORDER BY date ASC NULLS FIRST, mv ASC NULLS FIRST, fv ASC NULLS FIRST)
""",
)

STG_VACCINATIONS_SQL = with_ctes(
    {
        "a": f"""SELECT trim(areacode) AS areacode, {yorkshire('trim(areaname)')} AS areaname,
                        trim(areatype) AS areatype, date, numberofvaccines FROM dose_first_feed""",
        "b": "SELECT trim(areacode) AS areacode, date, numberofvaccines FROM dose_second_feed",
    },
    """
SELECT a.areacode, a.areaname, a.areatype, a.date AS reported_date,
       a.numberofvaccines AS firstdose, b.numberofvaccines AS seconddose
FROM a JOIN b ON a.areacode = b.areacode AND a.date = b.date
""",
)

STG_COUNTRY_CODES_SQL = "SELECT DISTINCT trim(ctrycd) AS ctrycd, trim(ctrynm) AS ctrynm FROM la_lookup"

STG_ENGLAND_CODES_SQL = """
SELECT trim(utlacd) AS utlacd, trim(utlanm) AS utlanm, trim(rgncd) AS rgncd,
       CASE WHEN trim(rgnnm) = 'East of England' THEN 'East'
            WHEN contains(trim(rgnnm), 'Yorkshire') THEN 'Yorkshire and Humber'
            ELSE trim(rgnnm) END AS rgnnm,
       trim(ctrycd) AS ctrycd, trim(ctrynm) AS ctrynm
FROM la_lookup WHERE trim(ctrynm) = 'England'
"""

STG_YORKSHIRE_CODES_SQL = with_ctes(
    {"stg_england_codes": STG_ENGLAND_CODES_SQL},
    "SELECT DISTINCT utlacd, utlanm FROM stg_england_codes WHERE rgnnm = 'Yorkshire and Humber'",
)

STG_DEATHS_YORKSHIRE_SQL = with_ctes(
    {
        "stg_england_codes": STG_ENGLAND_CODES_SQL,
        "yc": "SELECT DISTINCT utlacd FROM stg_england_codes WHERE rgnnm = 'Yorkshire and Humber'",
    },
    """
SELECT trim(areacode) AS areacode, trim(areaname) AS areaname, trim(areatype) AS areatype,
       date AS reported_date, newdeathsbydeathdate AS newdeaths
FROM deaths_utla_feed WHERE trim(areacode) IN (SELECT utlacd FROM yc)
""",
)

STG_CASES_BY_AGE_SQL = with_ctes(
    {
        "r": f"""SELECT trim(areacode) AS areacode, {yorkshire('trim(areaname)')} AS areaname,
                        trim(areatype) AS areatype, date,
                        CASE WHEN trim(age) = '00_04' THEN '0_to_4' WHEN trim(age) = '05_09' THEN '5_to_9'
                             ELSE regexp_replace(trim(age), '_', '_to_', 'g') END AS age, cases
                 FROM cases_age_feed""",
    },
    """
SELECT areacode, areaname, areatype, date AS reported_date, age, cases
FROM r WHERE age IS NOT NULL AND age NOT IN ('unassigned', '60+', '00_to_59')
""",
)

# Staging table name -> the SELECT that defines it, usable as CTEs by downstream reference SQL.
STAGING_SQL = {
    "stg_ethnicity": STG_ETHNICITY_SQL,
    "stg_education": STG_EDUCATION_SQL,
    "stg_fludeaths": STG_FLUDEATHS_SQL,
    "stg_deaths_nation": STG_DEATHS_NATION_SQL,
    "stg_cases": STG_CASES_SQL,
    "stg_vaccinations": STG_VACCINATIONS_SQL,
    "stg_country_codes": STG_COUNTRY_CODES_SQL,
    "stg_england_codes": STG_ENGLAND_CODES_SQL,
    "stg_yorkshire_codes": "SELECT DISTINCT utlacd, utlanm FROM stg_england_codes WHERE rgnnm = 'Yorkshire and Humber'",
    "stg_deaths_yorkshire": """
SELECT trim(areacode) AS areacode, trim(areaname) AS areaname, trim(areatype) AS areatype,
       date AS reported_date, newdeathsbydeathdate AS newdeaths
FROM deaths_utla_feed WHERE trim(areacode) IN (SELECT utlacd FROM stg_yorkshire_codes)
""",
}


def staging_ctes(*names: str) -> dict[str, str]:
    """CTE bodies for the named staging tables plus what they depend on, in dependency order."""
    needs = {"stg_yorkshire_codes": ["stg_england_codes"], "stg_deaths_yorkshire": ["stg_yorkshire_codes"]}
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in needs.get(n, []):
            visit(dep)
        if n not in order:
            order.append(n)

    for n in names:
        visit(n)
    return {n: STAGING_SQL[n] for n in order}
