"""Runnable jobs: each takes a ``SparkSession`` and the folder holding the feed snapshots and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls. They only wire feeds to the library's builders; all
logic lives in :mod:`epimart.plans`, :mod:`epimart.operators` and :mod:`epimart.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from .plans import analytics, audits, export, feed_health, geography, mart, peers, quarantine, regional, series, staging, warehouse
from .plans.sqltext import with_ctes
from .schemas import FEED_SCHEMAS, VALIDITY_LOG, VALIDITY_LOG_SCHEMA
from .session import run_folder, unique_name
from .sources import catalog, text
from .sources.feeds import Feeds


class Warehouse:
    """The staging tables, dimensions and facts of one feed folder, computed lazily and at most once each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.feeds = Feeds(spark, folder)
        self._staged: dict[str, DataFrame] | None = None
        self._dims: dict[str, DataFrame] | None = None
        self._facts: dict[tuple[str, bool], DataFrame] = {}

    @property
    def staged(self) -> dict[str, DataFrame]:
        if self._staged is None:
            self._staged = staging.staging_tables(self.feeds)
        return self._staged

    @property
    def dims(self) -> dict[str, DataFrame]:
        if self._dims is None:
            self._dims = mart.dimensions(self.spark, self.staged)
        return self._dims

    def fact(self, name: str, numbered: bool = True) -> DataFrame:
        """A fact table by its mart name; ``numbered=False`` leaves out the id (cheaper, for checks and reports)."""
        key = (name, numbered)
        if key not in self._facts:
            self._facts[key] = mart.build_fact(name, self.staged, self.dims, numbered)
        return self._facts[key]


# --- staging -----------------------------------------------------------------------------------------------------


def stg_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_ethnicity(Feeds(spark, folder)["ethnicity_feed"])


def stg_education(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_education(Feeds(spark, folder)["education_feed"])


def stg_fludeaths(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_fludeaths(Feeds(spark, folder)["flu_feed"])


def stg_deaths_nation(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_deaths_nation(Feeds(spark, folder)["deaths_nation_feed"])


def stg_cases(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return staging.stg_cases(f["cases_male_feed"], f["cases_female_feed"])


def stg_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return staging.stg_vaccinations(f["dose_first_feed"], f["dose_second_feed"])


def stg_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_country_codes(Feeds(spark, folder)["la_lookup"])


def stg_england_codes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_england_codes(Feeds(spark, folder)["la_lookup"])


def stg_yorkshire_codes(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_yorkshire_codes(staging.stg_england_codes(Feeds(spark, folder)["la_lookup"]))


def stg_deaths_yorkshire(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).staged["cov_deaths_yorkshire"]


def stg_cases_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stg_cases_by_age(Feeds(spark, folder)["cases_age_feed"])


# --- mart --------------------------------------------------------------------------------------------------------


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).dims["dim_location"]


def fact_deaths_and_vaccines(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact("fact_cov_deaths_and_vaccines")


def fact_cases(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact("fact_cov_cases")


def fact_region_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).fact("fact_regn_miscellaneous")


def fact_deaths(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return mart.fact_deaths(w.staged["cov_deaths_nation"], w.staged["cov_deaths_yorkshire"], w.dims)


def fact_vaccines(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return mart.fact_vaccines(w.staged["cov_vaccinations"], w.dims)


def dim_region_education(spark: SparkSession, folder: str) -> DataFrame:
    return mart.dim_region_education(Warehouse(spark, folder).staged["education"])


def dim_region_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return mart.dim_region_ethnicity(w.staged["england_codes"], w.staged["ethnicity"])


# --- audits ------------------------------------------------------------------------------------------------------


def _unnumbered_facts(w: Warehouse) -> dict[str, DataFrame]:
    return {name: w.fact(name, numbered=False) for name in mart.FACT_TABLES}


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return audits.row_count_audit(
        w.feeds.all(), w.staged, w.fact("fact_cov_deaths_and_vaccines", numbered=False),
        w.fact("fact_cov_cases", numbered=False), w.dims["dim_location"],
    )


def duplicate_check(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return audits.duplicate_verdicts(w.staged, _unnumbered_facts(w))


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return audits.null_verdicts(w.staged, _unnumbered_facts(w))


def integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return audits.integrity_verdicts(_unnumbered_facts(w), w.dims)


def constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return audits.constraint_check(w.dims, {name: w.fact(name) for name in mart.FACT_TABLES})


# --- feed health -------------------------------------------------------------------------------------------------


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return feed_health.feed_null_profile(Feeds(spark, folder).all())


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    return feed_health.repeated_rows(Feeds(spark, folder)["deaths_utla_feed"])


def orphan_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return feed_health.orphan_area_codes(f.all(), f["la_lookup"])


def fact_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return feed_health.fact_row_loss(w.staged, w.dims)


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return feed_health.series_gaps(Feeds(spark, folder).all())


def feed_latest_dates(spark: SparkSession, folder: str) -> DataFrame:
    return feed_health.feed_latest_dates(Feeds(spark, folder).all())


def downward_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return feed_health.downward_revisions(Feeds(spark, folder).all())


def alignment_loss(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return feed_health.alignment_loss(f["cases_male_feed"], f["cases_female_feed"])


# --- reports -----------------------------------------------------------------------------------------------------


def new_cases_by_region_month_band(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return analytics.new_cases_by_region_month_band(w.fact("fact_cov_cases", numbered=False), w.dims)


def deaths_by_location_month(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return analytics.deaths_by_location_month(w.fact("fact_cov_deaths_and_vaccines", numbered=False), w.dims)


def rolling_7day_cases(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_7day_cases(stg_cases(spark, folder))


def peak_case_day_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.peak_case_day_by_region(stg_cases(spark, folder))


def age_band_share(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.age_band_share(stg_cases(spark, folder))


def yorkshire_deaths_by_utla_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.yorkshire_deaths_by_utla_month(stg_deaths_yorkshire(spark, folder))


def top_utla_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_utla_deaths(Feeds(spark, folder)["deaths_utla_feed"])


def cumulative_doses_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_doses_by_region(stg_vaccinations(spark, folder))


def flu_vs_covid_deaths(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.flu_vs_covid_deaths(stg_fludeaths(spark, folder), stg_deaths_nation(spark, folder))


def cases_vs_region_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return analytics.cases_vs_region_profile(
        w.fact("fact_cov_cases", numbered=False), w.fact("fact_regn_miscellaneous", numbered=False),
        w.dims["dim_location"],
    )


def deaths_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return analytics.deaths_reconciliation(f["deaths_nation_feed"], f["deaths_utla_feed"], f["la_lookup"])


def age_gender_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.age_gender_reconciliation(stg_cases_by_age(spark, folder), stg_cases(spark, folder))


def ethnicity_coverage(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return analytics.ethnicity_coverage(w.staged["england_codes"], w.staged["ethnicity"])


# --- geography ---------------------------------------------------------------------------------------------------


def geography_members(spark: SparkSession, folder: str) -> DataFrame:
    return geography.geography_members(Feeds(spark, folder)["la_lookup"])


def code_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return geography.code_name_conflicts(Feeds(spark, folder)["la_lookup"])


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return geography.hierarchy_conflicts(Feeds(spark, folder)["la_lookup"])


def resolve_code_successions(spark: SparkSession, folder: str) -> DataFrame:
    return geography.resolve_code_successions(Feeds(spark, folder)["la_lookup"])


# --- series windows ----------------------------------------------------------------------------------------------


def previous_value(spark: SparkSession, folder: str) -> DataFrame:
    return series.deaths_with_previous(Feeds(spark, folder)["deaths_utla_feed"])


def cumulative_to_incremental(spark: SparkSession, folder: str) -> DataFrame:
    return series.feed_increments(Feeds(spark, folder)["cases_female_feed"])


def gapless_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return series.numbered_cases_by_age(Feeds(spark, folder)["cases_age_feed"])


# --- sketches ----------------------------------------------------------------------------------------------------


def approx_distinct_areas(spark: SparkSession, folder: str) -> DataFrame:
    return feed_health.approx_distinct_areas(Feeds(spark, folder).all())


def approx_case_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_case_quantiles(stg_cases(spark, folder))


# --- landings and the warehouse load -----------------------------------------------------------------------------

# Fixed run time of the warehouse jobs, so that reruns and comparisons are repeatable.
RUN_AT = dt.datetime(2024, 1, 1)


def fresh_layout(spark: SparkSession, label: str) -> warehouse.Layout:
    """A warehouse in a new folder under the shared checkpoint folder, with database names no other run uses."""
    return warehouse.Layout(
        root=run_folder(spark, label), staging_db=unique_name("staging"), mart_db=unique_name("mart")
    )


def land_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.land_feeds(spark, Feeds(spark, folder).all(), run_folder(spark, "landing"))


def land_feed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'round-trip')}/deaths_utla_feed"
    text.land_csv(Feeds(spark, folder)["deaths_utla_feed"], path)
    return text.read_csv_typed(spark, path, FEED_SCHEMAS["deaths_utla_feed"])


def lookup_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'lookup')}/la_lookup"
    text.land_delimited(Feeds(spark, folder)["la_lookup"], path, sep="~", header=True, parts=3)
    return text.read_csv_header(spark, path, sep="~").select(*FEED_SCHEMAS["la_lookup"].fieldNames())


def stage_feeds(spark: SparkSession, folder: str) -> DataFrame:
    layout = fresh_layout(spark, "stage")
    warehouse.land_feeds(spark, Feeds(spark, folder).all(), layout.landing)
    return warehouse.stage_feeds(spark, layout, RUN_AT)


def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    layout = fresh_layout(spark, "dimensions")
    warehouse.stage_codes(spark, layout, Feeds(spark, folder)["la_lookup"])
    return warehouse.build_dimensions(spark, layout)


def build_facts(spark: SparkSession, folder: str) -> DataFrame:
    layout = fresh_layout(spark, "facts")
    warehouse.land_feeds(spark, Feeds(spark, folder).all(), layout.landing)
    warehouse.stage_feeds(spark, layout, RUN_AT)
    warehouse.build_dimensions(spark, layout)
    return warehouse.build_facts(spark, layout, RUN_AT)


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    layout = fresh_layout(spark, "refresh")
    return warehouse.refresh_warehouse(spark, Feeds(spark, folder).all(), layout, RUN_AT)


def export_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse and export its dimensions and facts as CSV folders."""
    layout = fresh_layout(spark, "export")
    warehouse.refresh_warehouse(spark, Feeds(spark, folder).all(), layout, RUN_AT)
    return export.export_mart(spark, layout, f"{layout.root}/export")


def quarantine_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split the daily feeds into stored clean and quarantined rows."""
    root, db = run_folder(spark, "quarantine"), unique_name("quarantine")
    return quarantine.quarantine_feeds(spark, Feeds(spark, folder).all(), db, f"{root}/{db}.db")


def log_audit_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Two runs' staging row counts appended to an empty staging validity log, one batch per run."""
    root = run_folder(spark, "audit-log")
    db = unique_name("staging")
    catalog.ensure_database(spark, db, f"{root}/{db}.db")
    log = f"{db}.{VALIDITY_LOG}"
    catalog.ensure_table(spark, log, VALIDITY_LOG_SCHEMA)
    w = Warehouse(spark, folder)
    results = audits.staging_row_counts(w.feeds.all(), w.staged).select("layer", "type", "name", "records_count")
    for at in (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)):
        warehouse.log_audit_batch(spark, results, log, at)
    return spark.table(log)


# --- reference SQL (DuckDB) for the landing and warehouse jobs ----------------------------------------------------


def _trimmed_select(feed: str) -> str:
    cols = [
        f"trim({f.name}) AS {f.name}" if f.dataType.simpleString() == "string" else f.name
        for f in FEED_SCHEMAS[feed].fields
    ]
    return f"SELECT {', '.join(cols)} FROM {feed}"


LAND_FEED_ROUND_TRIP_SQL = _trimmed_select("deaths_utla_feed")
LOOKUP_ROUND_TRIP_SQL = _trimmed_select("la_lookup")
LAND_FEEDS_SQL = "\nUNION ALL ".join(f"SELECT '{n}' AS feed, count(*) AS rows FROM {n}" for n in FEED_SCHEMAS)

_STAGING_VIEWS = {
    "ethnicity": "stg_ethnicity", "education": "stg_education", "fludeaths": "stg_fludeaths",
    "cov_deaths_nation": "stg_deaths_nation", "cov_cases_reg_age_gen": "stg_cases",
    "cov_vaccinations": "stg_vaccinations", "cov_deaths_yorkshire": "stg_deaths_yorkshire",
    "country_codes": "stg_country_codes", "england_codes": "stg_england_codes", "yorkshire_codes": "stg_yorkshire_codes",
}

STAGE_FEEDS_SQL = with_ctes(
    staging.staging_ctes(*_STAGING_VIEWS.values()),
    "\nUNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS rows FROM {v}" for t, v in _STAGING_VIEWS.items()),
)

BUILD_DIMENSIONS_SQL = with_ctes(
    mart.mart_ctes(),
    "SELECT 'dim_date' AS dimension, count(*) AS rows FROM dim_date UNION ALL "
    "SELECT 'dim_agegrp', count(*) FROM dim_agegrp UNION ALL SELECT 'dim_location', count(*) FROM dim_location",
)

BUILD_FACTS_SQL = (
    f"SELECT 'fact_cov_deaths_and_vaccines' AS table_name, count(*) AS rows FROM ({mart.FACT_DEATHS_AND_VACCINES_SQL})"
    f"\nUNION ALL SELECT 'fact_cov_cases', count(*) FROM ({mart.FACT_CASES_SQL})"
    f"\nUNION ALL SELECT 'fact_regn_miscellaneous', count(*) FROM ({mart.FACT_REGION_PROFILE_SQL})"
)

EXPORT_MART_SQL = f"SELECT dimension AS table_name, rows FROM ({BUILD_DIMENSIONS_SQL}) UNION ALL SELECT * FROM ({BUILD_FACTS_SQL})"


def refresh_rows_sql(at: str, batches: dict[str, int] | None = None) -> str:
    """The audit rows of one refresh at ``at``, with the batch id of each log (1 when not given)."""
    b = {"staging.v": 1, "staging.q": 1, "mart.v": 1, "mart.q": 1, **(batches or {})}
    return (
        f"SELECT 'data_validity_audit' AS audit, log, layer, type, name, records_count, CAST(NULL AS VARCHAR) AS result,"
        f" CAST(CASE WHEN log = 'staging' THEN {b['staging.v']} ELSE {b['mart.v']} END AS INTEGER) AS batch_id,"
        f" TIMESTAMP '{at}' AS load_datetime FROM ({audits.ROW_COUNT_AUDIT_SQL})"
        "\nUNION ALL "
        f"SELECT 'data_quality_audit', database_name, CAST(NULL AS VARCHAR), dq_type, table_name, CAST(NULL AS BIGINT),"
        f" result, CAST(CASE WHEN database_name = 'staging' THEN {b['staging.q']} ELSE {b['mart.q']} END AS INTEGER),"
        f" TIMESTAMP '{at}' FROM (SELECT * FROM ({audits.DUPLICATE_CHECK_SQL}) UNION ALL SELECT * FROM"
        f" ({audits.NULL_CHECK_SQL}) UNION ALL SELECT * FROM ({audits.INTEGRITY_CHECK_SQL}))"
    )


REFRESH_WAREHOUSE_SQL = refresh_rows_sql("2024-01-01 00:00:00")

LOG_AUDIT_BATCH_SQL = (
    f"SELECT CAST(b AS INTEGER) AS batch_id, layer, type, name, records_count, TIMESTAMP '2024-01-01' + (b - 1) * INTERVAL 1 DAY"
    f" AS load_datetime FROM ({audits.ROW_COUNT_AUDIT_SQL}) r, (VALUES (1), (2)) t(b) WHERE r.log = 'staging'"
)


# --- further reports ---------------------------------------------------------------------------------------------


def weighted_ethnic_share(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return analytics.weighted_ethnic_share(f["ethnicity_feed"], staging.stg_england_codes(f["la_lookup"]))


def weekly_deaths_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_deaths_by_country(stg_deaths_nation(spark, folder))


def vaccination_uptake_by_region(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return analytics.vaccination_uptake_by_region(f["dose_first_feed"], f["dose_second_feed"], f["ethnicity_feed"])


def weekly_region_report(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return regional.weekly_region_report(
        stg_cases(spark, folder), f["deaths_utla_feed"], f["dose_first_feed"], f["dose_second_feed"], f["la_lookup"], f["ethnicity_feed"]
    )


def outcomes_vs_region_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = Warehouse(spark, folder)
    return regional.outcomes_vs_region_profile(
        w.fact("fact_regn_miscellaneous", numbered=False), w.dims["dim_location"], weekly_region_report(spark, folder),
        vaccination_uptake_by_region(spark, folder), w.feeds["ethnicity_feed"],
    )


def authority_deaths_vs_peers(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return peers.authority_deaths_vs_peers(f["deaths_utla_feed"], f["ethnicity_feed"])


def clean_case_series(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return regional.clean_case_series(f["cases_male_feed"], f["cases_female_feed"])


OUTCOMES_VS_REGION_PROFILE_SQL = regional.outcomes_sql(mart.FACT_REGION_PROFILE_SQL, analytics.VACCINATION_UPTAKE_BY_REGION_SQL)
