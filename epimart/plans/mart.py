"""Mart layer: calendar, age-band and location dimensions, and the three fact tables.

Dimensions are small and bounded: the calendar by its date range, the bands by definition, the locations by the
geography (countries, English regions and one region's authorities). Facts join them from the fact side with
broadcasts whose size is known or checked. Fact ids are gap-free ranks computed without a single-task window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from ..functions.columns import date_parts, derive_measures
from ..operators.dimensional import (
    DimensionLookup,
    attach_parent,
    dimension_key,
    distinct_members,
    fact_key,
    join_by_name_and_code,
    mean_by_parent,
    resolve_dimension_keys,
)
from ..operators.timeseries import date_series
from ..operators.transform import flatten_hierarchy, restrict_to_members, stack_measures
from .registry import refresh_members
from .sqltext import with_ctes
from .staging import AUTHORITY_LIST_ROWS, staging_ctes

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)
BAND_COUNT = 18  # five-year bands 0_to_4 ... 85_to_89, then the open top band
TOP_BAND = "90+"
# Location dimension is bounded by the geography; above this it is joined without a broadcast hint.
LOCATION_BROADCAST_ROWS = 200_000


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day; ``dim_date_id`` = days after the day before ``start`` (1 is the first day)."""
    days = date_series(spark, start, end)
    parts = date_parts(days, "dt")
    return parts.select(
        (F.col("offset") + 1).cast("int").alias("dim_date_id"),
        "dt",
        *[F.col(c).cast("int").alias(c) for c in ("day", "month", "quarter", "year")],
    )


def calendar_rows(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> int:
    return (end - start).days + 1


def dim_agegrp(spark: SparkSession) -> DataFrame:
    """Five-year bands ``0_to_4`` … ``85_to_89`` (ids 1–18) and ``90+`` (id 19)."""
    k = F.col("id")
    label = F.concat((5 * (k - 1)).cast("string"), F.lit("_to_"), (5 * k - 1).cast("string"))
    return spark.range(1, BAND_COUNT + 2).select(
        k.cast("int").alias("dim_agegrp_id"),
        F.when(k == BAND_COUNT + 1, F.lit(TOP_BAND)).otherwise(label).alias("age_group"),
    )


def location_members(country_codes: DataFrame, england_codes: DataFrame, yorkshire_codes: DataFrame) -> DataFrame:
    """Countries, English regions and focus authorities as one ``(name, type, code)`` member list."""
    return flatten_hierarchy(
        [
            (country_codes, "ctrynm", "ctrycd", "Country"),
            (england_codes, "rgnnm", "rgncd", "Region"),
            (yorkshire_codes, "utlanm", "utlacd", "Area"),
        ]
    )


def location_order() -> list[Column]:
    """By code descending, NULL codes last, then by name and type."""
    return [F.col("code").desc_nulls_last(), F.col("name").asc_nulls_first(), F.col("type").asc_nulls_first()]


def refresh_locations(staged: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Bring a stored location dimension up to date without changing any id, so that stored facts stay valid."""
    members = location_members(staged["country_codes"], staged["england_codes"], staged["yorkshire_codes"])
    return refresh_members(members, table, "dim_location_id", location_order())


def dim_location(country_codes: DataFrame, england_codes: DataFrame, yorkshire_codes: DataFrame) -> DataFrame:
    """Location members numbered by code descending (NULL codes last), ties by name then type ascending."""
    members = location_members(country_codes, england_codes, yorkshire_codes)
    return dimension_key(members, location_order(), "dim_location_id").select("dim_location_id", "name", "type", "code")


def _lookups(dims: dict[str, DataFrame], with_band: bool) -> list[DimensionLookup]:
    out = [
        DimensionLookup(dims["dim_date"], "reported_date", "dt", "dim_date_id", calendar_rows(), proven=True),
        DimensionLookup(dims["dim_location"], "areacode", "code", "dim_location_id", LOCATION_BROADCAST_ROWS),
    ]
    if with_band:
        out.append(DimensionLookup(dims["dim_agegrp"], "age", "age_group", "dim_agegrp_id", BAND_COUNT + 1, True))
    return out


def _numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    out = fact_key(df, order, name)
    return out.withColumn(name, F.col(name).cast(IntegerType()))


def fact_deaths_and_vaccines(
    deaths_nation: DataFrame,
    deaths_yorkshire: DataFrame,
    vaccinations: DataFrame,
    dims: dict[str, DataFrame],
    numbered: bool = True,
) -> DataFrame:
    """National and focus-authority deaths stacked with regional doses, keyed by date and location.

    Deaths rows carry 0 doses and dose rows 0 deaths; a NULL measure stays NULL. The three sources are stacked
    first, so the dimensions are joined once. ``numbered=False`` skips the id (for checks that do not need it).
    """
    measures = {"newdeaths": IntegerType(), "firstdose": IntegerType(), "seconddose": IntegerType()}
    keys = ("reported_date", "areacode")
    stacked = stack_measures(
        [deaths_nation.select(*keys, "newdeaths"), deaths_yorkshire.select(*keys, "newdeaths"),
         vaccinations.select(*keys, "firstdose", "seconddose")],
        keys,
        measures,
    )
    keyed = resolve_dimension_keys(stacked, _lookups(dims, False), list(measures))
    if not numbered:
        return keyed
    order = ["dim_date_id", "dim_location_id", "newdeaths", "firstdose", "seconddose"]
    return _numbered(keyed, order, "fact_cov_deaths_and_vaccines_id")


def fact_cases(cases: DataFrame, dims: dict[str, DataFrame], numbered: bool = True) -> DataFrame:
    """Daily male, female and total new cases per day, region and age band."""
    keyed = resolve_dimension_keys(cases, _lookups(dims, True), ["malecases", "femalecases"])
    keyed = derive_measures(keyed, {"totalcases": F.col("malecases") + F.col("femalecases")})
    if not numbered:
        return keyed
    order = ["dim_date_id", "dim_location_id", "dim_agegrp_id", "malecases", "femalecases"]
    return _numbered(keyed, order, "fact_cov_cases_id")


def fact_deaths(deaths_nation: DataFrame, deaths_yorkshire: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Deaths-only fact: national and focus-authority daily deaths keyed by date and location."""
    keys = ("reported_date", "areacode")
    stacked = deaths_nation.select(*keys, "newdeaths").unionByName(deaths_yorkshire.select(*keys, "newdeaths"))
    keyed = resolve_dimension_keys(stacked, _lookups(dims, False), ["newdeaths"])
    return _numbered(keyed, ["dim_date_id", "dim_location_id", "newdeaths"], "fact_covid_deaths_id")


def fact_vaccines(vaccinations: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Doses-only fact: regional daily first and second doses keyed by date and location."""
    keyed = resolve_dimension_keys(vaccinations, _lookups(dims, False), ["firstdose", "seconddose"])
    return _numbered(keyed, ["dim_date_id", "dim_location_id", "firstdose", "seconddose"], "fact_covid_vaccines_id")


def regional_ethnic_means(ethnicity: DataFrame, england_codes: DataFrame) -> DataFrame:
    """Plain mean authority share per (region code, region name, ethnic group); not population-weighted.

    Authorities come from the distinct authority/region tuples, so an authority under two names counts twice.
    """
    hierarchy = distinct_members(england_codes, ("utlacd", "utlanm", "rgncd", "rgnnm"))
    joined = attach_parent(ethnicity, hierarchy, "geo_code", "utlacd", ("utlanm", "rgncd", "rgnnm"), 1_000_000)
    return mean_by_parent(joined, ("rgncd", "rgnnm", "ethnicity"), "value", "ethnic_percent")


def fact_region_profile(
    ethnicity: DataFrame, england_codes: DataFrame, education: DataFrame, dim_loc: DataFrame, numbered: bool = True
) -> DataFrame:
    """Mean authority share per region and group, with the region's no-qualification and level-4 rates.

    Means reach education through the location dimension: code to ``rgncd``, name to the education region.
    """
    means = regional_ethnic_means(ethnicity, england_codes)
    edu = education.select("region", "no_qual", "nqf4_above")
    j = join_by_name_and_code(dim_loc, edu, ("name", "region"), means, ("code", "rgncd"))
    rows = j.select("d.dim_location_id", "c.ethnicity", "c.ethnic_percent", "n.no_qual", "n.nqf4_above")
    if not numbered:
        return rows
    order = ["dim_location_id", "ethnicity", "ethnic_percent", "no_qual", "nqf4_above"]
    return _numbered(rows, order, "fact_regn_miscellaneous_id")


def dim_region_education(education: DataFrame) -> DataFrame:
    """One id per staged education row, ordered by region (NULLs first), ties by the four rates."""
    order = ["region", "no_qual", "nqf2_above", "nqf3_above", "nqf4_above"]
    return dimension_key(education, order, "id").select("id", "region")


def dim_region_ethnicity(england_codes: DataFrame, ethnicity: DataFrame) -> DataFrame:
    """English regions holding at least one authority with staged ethnicity figures, ids by code then name."""
    codes = distinct_members(england_codes, ("utlacd", "utlanm", "rgncd", "rgnnm"))
    figures = restrict_to_members(ethnicity.select("geo_code"), codes, {"geo_code": "utlacd"}, AUTHORITY_LIST_ROWS).distinct()
    covered = codes.join(figures, codes["utlacd"] == figures["geo_code"], "left_semi")
    regions = distinct_members(covered, ("rgncd", "rgnnm"))
    return dimension_key(regions, ["rgncd", "rgnnm"], "id").select("id", "rgncd", "rgnnm")


def dimensions(spark: SparkSession, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_date": dim_date(spark),
        "dim_agegrp": dim_agegrp(spark),
        "dim_location": dim_location(staged["country_codes"], staged["england_codes"], staged["yorkshire_codes"]),
    }


FACT_TABLES = ("fact_cov_deaths_and_vaccines", "fact_cov_cases", "fact_regn_miscellaneous")


def build_fact(name: str, staged: dict[str, DataFrame], dims: dict[str, DataFrame], numbered: bool = True) -> DataFrame:
    """One fact table by its mart name, from staging tables and dimensions."""
    if name == "fact_cov_deaths_and_vaccines":
        return fact_deaths_and_vaccines(
            staged["cov_deaths_nation"], staged["cov_deaths_yorkshire"], staged["cov_vaccinations"], dims, numbered
        )
    if name == "fact_cov_cases":
        return fact_cases(staged["cov_cases_reg_age_gen"], dims, numbered)
    if name == "fact_regn_miscellaneous":
        return fact_region_profile(
            staged["ethnicity"], staged["england_codes"], staged["education"], dims["dim_location"], numbered
        )
    raise KeyError(name)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

DIM_DATE_SQL = """
SELECT CAST(d - DATE '2009-12-31' AS INTEGER) AS dim_date_id, d AS dt,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year
FROM (SELECT CAST(s AS DATE) AS d FROM generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2050-12-31', INTERVAL 1 DAY) t(s))
"""

DIM_AGEGRP_SQL = """
SELECT CAST(k AS INTEGER) AS dim_agegrp_id,
       CASE WHEN k = 19 THEN '90+' ELSE CAST(5 * (k - 1) AS VARCHAR) || '_to_' || CAST(5 * k - 1 AS VARCHAR) END AS age_group
FROM range(1, 20) t(k)
"""

DIM_LOCATION_BODY = """
SELECT CAST(row_number() OVER (ORDER BY code DESC NULLS LAST, name ASC NULLS FIRST, type ASC NULLS FIRST) AS INTEGER)
         AS dim_location_id, name, type, code
FROM (SELECT DISTINCT ctrynm AS name, 'Country' AS type, ctrycd AS code FROM stg_country_codes
      UNION ALL SELECT DISTINCT rgnnm, 'Region', rgncd FROM stg_england_codes
      UNION ALL SELECT DISTINCT utlanm, 'Area', utlacd FROM stg_yorkshire_codes)
"""

DIM_LOCATION_SQL = with_ctes(
    staging_ctes("stg_country_codes", "stg_yorkshire_codes"), "SELECT * FROM (" + DIM_LOCATION_BODY + ")"
)


def mart_ctes(*staging: str) -> dict[str, str]:
    """CTEs for the dimensions plus the named staging tables."""
    ctes = staging_ctes("stg_country_codes", "stg_yorkshire_codes", *staging)
    ctes.update({"dim_date": DIM_DATE_SQL, "dim_agegrp": DIM_AGEGRP_SQL, "dim_location": DIM_LOCATION_BODY})
    return ctes


FACT_DEATHS_AND_VACCINES_BODY = """
SELECT CAST(row_number() OVER (ORDER BY dim_date_id, dim_location_id, newdeaths NULLS FIRST, firstdose NULLS FIRST,
                                        seconddose NULLS FIRST) AS INTEGER) AS fact_cov_deaths_and_vaccines_id,
       dim_date_id, dim_location_id, newdeaths, firstdose, seconddose
FROM (
  SELECT d.dim_date_id, l.dim_location_id, s.newdeaths, 0 AS firstdose, 0 AS seconddose
  FROM (SELECT reported_date, areacode, newdeaths FROM stg_deaths_nation
        UNION ALL SELECT reported_date, areacode, newdeaths FROM stg_deaths_yorkshire) s
  JOIN dim_date d ON d.dt = s.reported_date JOIN dim_location l ON l.code = s.areacode
  UNION ALL
  SELECT d.dim_date_id, l.dim_location_id, 0, v.firstdose, v.seconddose
  FROM stg_vaccinations v JOIN dim_date d ON d.dt = v.reported_date JOIN dim_location l ON l.code = v.areacode)
"""

FACT_DEATHS_AND_VACCINES_SQL = with_ctes(
    mart_ctes("stg_deaths_nation", "stg_deaths_yorkshire", "stg_vaccinations"), FACT_DEATHS_AND_VACCINES_BODY
)

FACT_CASES_BODY = """
SELECT CAST(row_number() OVER (ORDER BY dim_date_id, dim_location_id, dim_agegrp_id, malecases NULLS FIRST,
                                        femalecases NULLS FIRST) AS INTEGER) AS fact_cov_cases_id,
       dim_date_id, dim_location_id, dim_agegrp_id, malecases, femalecases,
       CAST(malecases + femalecases AS INTEGER) AS totalcases
FROM (SELECT d.dim_date_id, l.dim_location_id, a.dim_agegrp_id, c.malecases, c.femalecases
      FROM stg_cases c JOIN dim_date d ON d.dt = c.reported_date JOIN dim_location l ON l.code = c.areacode
      JOIN dim_agegrp a ON a.age_group = c.age)
"""

FACT_CASES_SQL = with_ctes(mart_ctes("stg_cases"), FACT_CASES_BODY)

FACT_REGION_PROFILE_BODY = """
SELECT CAST(row_number() OVER (ORDER BY dim_location_id, ethnicity NULLS FIRST, ethnic_percent NULLS FIRST,
                                        no_qual NULLS FIRST, nqf4_above NULLS FIRST) AS INTEGER)
         AS fact_regn_miscellaneous_id,
       dim_location_id, ethnicity, ethnic_percent, no_qual, nqf4_above
FROM (
  SELECT l.dim_location_id, m.ethnicity, m.ethnic_percent, e.no_qual, e.nqf4_above
  FROM (SELECT c.rgncd, c.rgnnm, s.ethnicity,
               CASE WHEN count(s.value) = 0 THEN NULL ELSE
                 CAST((2 * sum(CAST(s.value * 100 AS BIGINT)) + count(s.value)) // (2 * count(s.value)) AS DECIMAL(18,0))
                 / 100 END AS ethnic_percent
        FROM stg_ethnicity s JOIN (SELECT DISTINCT utlacd, utlanm, rgncd, rgnnm FROM stg_england_codes) c
          ON s.geo_code = c.utlacd
        GROUP BY c.rgncd, c.rgnnm, s.ethnicity) m
  JOIN dim_location l ON l.code = m.rgncd
  JOIN stg_education e ON e.region = l.name)
"""

FACT_REGION_PROFILE_SQL = with_ctes(
    mart_ctes("stg_ethnicity", "stg_england_codes", "stg_education"),
    "SELECT fact_regn_miscellaneous_id, dim_location_id, ethnicity, CAST(ethnic_percent AS DECIMAL(5,2)) AS ethnic_percent,"
    " no_qual, nqf4_above FROM (" + FACT_REGION_PROFILE_BODY + ")",
)

FACT_DEATHS_SQL = with_ctes(
    mart_ctes("stg_deaths_nation", "stg_deaths_yorkshire"),
    """
SELECT CAST(row_number() OVER (ORDER BY dim_date_id, dim_location_id, newdeaths NULLS FIRST) AS INTEGER)
         AS fact_covid_deaths_id, dim_date_id, dim_location_id, newdeaths
FROM (SELECT d.dim_date_id, l.dim_location_id, s.newdeaths
      FROM (SELECT reported_date, areacode, newdeaths FROM stg_deaths_nation
            UNION ALL SELECT reported_date, areacode, newdeaths FROM stg_deaths_yorkshire) s
      JOIN dim_date d ON d.dt = s.reported_date JOIN dim_location l ON l.code = s.areacode)
""",
)

FACT_VACCINES_SQL = with_ctes(
    mart_ctes("stg_vaccinations"),
    """
SELECT CAST(row_number() OVER (ORDER BY dim_date_id, dim_location_id, firstdose NULLS FIRST, seconddose NULLS FIRST)
            AS INTEGER) AS fact_covid_vaccines_id, dim_date_id, dim_location_id, firstdose, seconddose
FROM (SELECT d.dim_date_id, l.dim_location_id, v.firstdose, v.seconddose
      FROM stg_vaccinations v JOIN dim_date d ON d.dt = v.reported_date JOIN dim_location l ON l.code = v.areacode)
""",
)

DIM_REGION_EDUCATION_SQL = with_ctes(
    staging_ctes("stg_education"),
    """
SELECT CAST(row_number() OVER (ORDER BY region NULLS FIRST, no_qual NULLS FIRST, nqf2_above NULLS FIRST,
                                        nqf3_above NULLS FIRST, nqf4_above NULLS FIRST) AS INTEGER) AS id, region
FROM stg_education
""",
)

DIM_REGION_ETHNICITY_SQL = with_ctes(
    staging_ctes("stg_england_codes", "stg_ethnicity"),
    """
SELECT CAST(row_number() OVER (ORDER BY rgncd NULLS FIRST, rgnnm NULLS FIRST) AS INTEGER) AS id, rgncd, rgnnm
FROM (SELECT DISTINCT rgncd, rgnnm FROM (SELECT DISTINCT utlacd, utlanm, rgncd, rgnnm FROM stg_england_codes) c
      WHERE c.utlacd IN (SELECT geo_code FROM stg_ethnicity))
""",
)
