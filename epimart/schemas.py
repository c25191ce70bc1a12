"""Feed and warehouse schemas.

Column order matters: text landings are headerless and read back by position, so each feed schema lists its
columns in the order the publisher delivers them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    """Build a nullable StructType from ``"name type, name type"`` text."""
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "float": FloatType(),
        "date": DateType(),
        "timestamp": TimestampType(),
        "dec": DecimalType(5, 2),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


_DAILY = "areacode string, areaname string, areatype string, date date"

FEED_SCHEMAS: dict[str, StructType] = {
    "la_lookup": _struct(
        ", ".join(
            f"{c} string"
            for c in (
                "ladcd ladnm ladcd_active ladnm_active utlacd utlanm cauthcd cauthnm rgncd rgnnm ctrycd ctrynm "
                "ewcd ewnm gbcd gbnm ukcd uknm current lad20cd lad20nm"
            ).split()
        )
    ),
    "ethnicity_feed": _struct(
        "measure string, time string, ethnicity string, ethnicity_type string, geography_name string, "
        "geography_code string, geography_type string, value float, numerator string, denominator string"
    ),
    "education_feed": _struct(
        "region string, no_qual float, nqf_level2_above float, nqf_level3_above float, nqf_level4_above float"
    ),
    "flu_feed": _struct("year string, country string, influenza_deaths string"),
    "deaths_nation_feed": _struct(f"{_DAILY}, newdeathsbydeathdate int"),
    "deaths_utla_feed": _struct(f"{_DAILY}, newdeathsbydeathdate int"),
    "dose_first_feed": _struct(f"{_DAILY}, numberofvaccines int"),
    "dose_second_feed": _struct(f"{_DAILY}, numberofvaccines int"),
    "cases_male_feed": _struct(f"{_DAILY}, age string, rate string, value int"),
    "cases_female_feed": _struct(f"{_DAILY}, age string, rate string, value int"),
    "cases_age_feed": _struct(f"{_DAILY}, age string, cases int, rollingsum int, rollingrate string"),
}

FEED_NAMES: tuple[str, ...] = tuple(FEED_SCHEMAS)

# Feeds with one row per area and reporting day.
DAILY_FEEDS: tuple[str, ...] = (
    "deaths_nation_feed",
    "deaths_utla_feed",
    "dose_first_feed",
    "dose_second_feed",
    "cases_male_feed",
    "cases_female_feed",
    "cases_age_feed",
)

# Feeds whose daily series are split by age band as well as by area.
BANDED_FEEDS: tuple[str, ...] = ("cases_male_feed", "cases_female_feed", "cases_age_feed")

_STAGED_DAILY = "areacode string, areaname string, areatype string, reported_date date"

STAGING_SCHEMAS: dict[str, StructType] = {
    "ethnicity": _struct("ethnicity string, geo_name string, geo_code string, value dec"),
    "education": _struct("region string, no_qual dec, nqf2_above dec, nqf3_above dec, nqf4_above dec"),
    "fludeaths": _struct("year string, country string, deaths string"),
    "cov_deaths_nation": _struct(f"{_STAGED_DAILY}, newdeaths int"),
    "cov_cases_reg_age_gen": _struct(f"{_STAGED_DAILY}, age string, malecases int, femalecases int"),
    "cov_vaccinations": _struct(f"{_STAGED_DAILY}, firstdose int, seconddose int"),
    "cov_deaths_yorkshire": _struct(f"{_STAGED_DAILY}, newdeaths int"),
    "country_codes": _struct("ctrycd string, ctrynm string"),
    "england_codes": _struct("utlacd string, utlanm string, rgncd string, rgnnm string, ctrycd string, ctrynm string"),
    "yorkshire_codes": _struct("utlacd string, utlanm string"),
}

MART_SCHEMAS: dict[str, StructType] = {
    "dim_date": _struct("dim_date_id int, dt date, day int, month int, quarter int, year int"),
    "dim_agegrp": _struct("dim_agegrp_id int, age_group string"),
    "dim_location": _struct("dim_location_id int, name string, type string, code string"),
    "fact_cov_deaths_and_vaccines": _struct(
        "fact_cov_deaths_and_vaccines_id int, dim_date_id int, dim_location_id int, newdeaths int, "
        "firstdose int, seconddose int"
    ),
    "fact_cov_cases": _struct(
        "fact_cov_cases_id int, dim_date_id int, dim_location_id int, dim_agegrp_id int, malecases int, "
        "femalecases int, totalcases int"
    ),
    "fact_regn_miscellaneous": _struct(
        "fact_regn_miscellaneous_id int, dim_location_id int, ethnicity string, ethnic_percent dec, "
        "no_qual dec, nqf4_above dec"
    ),
}

# Audit logs exist in both the staging and the mart database.
VALIDITY_LOG_SCHEMA = _struct(
    "batch_id int, layer string, type string, name string, records_count bigint, load_datetime timestamp"
)
QUALITY_LOG_SCHEMA = _struct(
    "batch_id int, database_name string, table_name string, dq_type string, result string, load_datetime timestamp"
)
# Which version of every table each refresh published, and which refreshes were withdrawn.
VERSION_LOG_SCHEMA = _struct(
    "refresh_id int, event string, table_name string, location string, load_datetime timestamp"
)
VERSION_LOG = "refresh_versions"
VALIDITY_LOG = "data_validity_audit"
QUALITY_LOG = "data_quality_audit"
