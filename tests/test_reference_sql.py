"""Each job equals its reference SQL (run by DuckDB over the same Parquet feeds), as a multiset of rows."""

import pytest

from conftest import data_dir
from epimart import jobs
from epimart.plans import analytics, audits, feed_health, geography, mart, peers, quarantine, regional, series, staging
from oracle import compare

PAIRS = {
    "stg_ethnicity": (jobs.stg_ethnicity, staging.STG_ETHNICITY_SQL),
    "stg_education": (jobs.stg_education, staging.STG_EDUCATION_SQL),
    "stg_fludeaths": (jobs.stg_fludeaths, staging.STG_FLUDEATHS_SQL),
    "stg_deaths_nation": (jobs.stg_deaths_nation, staging.STG_DEATHS_NATION_SQL),
    "stg_cases": (jobs.stg_cases, staging.STG_CASES_SQL),
    "stg_vaccinations": (jobs.stg_vaccinations, staging.STG_VACCINATIONS_SQL),
    "stg_country_codes": (jobs.stg_country_codes, staging.STG_COUNTRY_CODES_SQL),
    "stg_england_codes": (jobs.stg_england_codes, staging.STG_ENGLAND_CODES_SQL),
    "stg_yorkshire_codes": (jobs.stg_yorkshire_codes, staging.STG_YORKSHIRE_CODES_SQL),
    "stg_deaths_yorkshire": (jobs.stg_deaths_yorkshire, staging.STG_DEATHS_YORKSHIRE_SQL),
    "stg_cases_by_age": (jobs.stg_cases_by_age, staging.STG_CASES_BY_AGE_SQL),
    "dim_location": (jobs.dim_location, mart.DIM_LOCATION_SQL),
    "fact_deaths_and_vaccines": (jobs.fact_deaths_and_vaccines, mart.FACT_DEATHS_AND_VACCINES_SQL),
    "fact_cases": (jobs.fact_cases, mart.FACT_CASES_SQL),
    "fact_region_profile": (jobs.fact_region_profile, mart.FACT_REGION_PROFILE_SQL),
    "fact_deaths": (jobs.fact_deaths, mart.FACT_DEATHS_SQL),
    "fact_vaccines": (jobs.fact_vaccines, mart.FACT_VACCINES_SQL),
    "dim_region_education": (jobs.dim_region_education, mart.DIM_REGION_EDUCATION_SQL),
    "dim_region_ethnicity": (jobs.dim_region_ethnicity, mart.DIM_REGION_ETHNICITY_SQL),
    "row_count_audit": (jobs.row_count_audit, audits.ROW_COUNT_AUDIT_SQL),
    "duplicate_check": (jobs.duplicate_check, audits.DUPLICATE_CHECK_SQL),
    "null_check": (jobs.null_check, audits.NULL_CHECK_SQL),
    "integrity_check": (jobs.integrity_check, audits.INTEGRITY_CHECK_SQL),
    "constraint_check": (jobs.constraint_check, audits.CONSTRAINT_CHECK_SQL),
    "null_profile": (jobs.null_profile, feed_health.NULL_PROFILE_SQL),
    "duplicate_groups": (jobs.duplicate_groups, feed_health.DUPLICATE_GROUPS_SQL),
    "orphan_area_codes": (jobs.orphan_area_codes, feed_health.ORPHAN_AREA_CODES_SQL),
    "fact_row_loss": (jobs.fact_row_loss, feed_health.FACT_ROW_LOSS_SQL),
    "series_gaps": (jobs.series_gaps, feed_health.SERIES_GAPS_SQL),
    "feed_latest_dates": (jobs.feed_latest_dates, feed_health.FEED_LATEST_DATES_SQL),
    "downward_revisions": (jobs.downward_revisions, feed_health.DOWNWARD_REVISIONS_SQL),
    "alignment_loss": (jobs.alignment_loss, feed_health.ALIGNMENT_LOSS_SQL),
    "previous_value": (jobs.previous_value, series.PREVIOUS_VALUE_SQL),
    "cumulative_to_incremental": (jobs.cumulative_to_incremental, series.CUMULATIVE_TO_INCREMENTAL_SQL),
    "gapless_row_numbers": (jobs.gapless_row_numbers, series.GAPLESS_ROW_NUMBERS_SQL),
    "geography_members": (jobs.geography_members, geography.GEOGRAPHY_MEMBERS_SQL),
    "code_name_conflicts": (jobs.code_name_conflicts, geography.CODE_NAME_CONFLICTS_SQL),
    "hierarchy_conflicts": (jobs.hierarchy_conflicts, geography.HIERARCHY_CONFLICTS_SQL),
    "resolve_code_successions": (jobs.resolve_code_successions, geography.RESOLVE_CODE_SUCCESSIONS_SQL),
    "new_cases_by_region_month_band": (jobs.new_cases_by_region_month_band, analytics.NEW_CASES_BY_REGION_MONTH_BAND_SQL),
    "deaths_by_location_month": (jobs.deaths_by_location_month, analytics.DEATHS_BY_LOCATION_MONTH_SQL),
    "rolling_7day_cases": (jobs.rolling_7day_cases, analytics.ROLLING_7DAY_CASES_SQL),
    "peak_case_day_by_region": (jobs.peak_case_day_by_region, analytics.PEAK_CASE_DAY_BY_REGION_SQL),
    "age_band_share": (jobs.age_band_share, analytics.AGE_BAND_SHARE_SQL),
    "yorkshire_deaths_by_utla_month": (jobs.yorkshire_deaths_by_utla_month, analytics.YORKSHIRE_DEATHS_BY_UTLA_MONTH_SQL),
    "top_utla_deaths": (jobs.top_utla_deaths, analytics.TOP_UTLA_DEATHS_SQL),
    "cumulative_doses_by_region": (jobs.cumulative_doses_by_region, analytics.CUMULATIVE_DOSES_BY_REGION_SQL),
    "flu_vs_covid_deaths": (jobs.flu_vs_covid_deaths, analytics.FLU_VS_COVID_DEATHS_SQL),
    "cases_vs_region_profile": (jobs.cases_vs_region_profile, analytics.CASES_VS_REGION_PROFILE_SQL),
    "deaths_reconciliation": (jobs.deaths_reconciliation, analytics.DEATHS_RECONCILIATION_SQL),
    "age_gender_reconciliation": (jobs.age_gender_reconciliation, analytics.AGE_GENDER_RECONCILIATION_SQL),
    "ethnicity_coverage": (jobs.ethnicity_coverage, analytics.ETHNICITY_COVERAGE_SQL),
    "weighted_ethnic_share": (jobs.weighted_ethnic_share, analytics.WEIGHTED_ETHNIC_SHARE_SQL),
    "weekly_deaths_by_country": (jobs.weekly_deaths_by_country, analytics.WEEKLY_DEATHS_BY_COUNTRY_SQL),
    "vaccination_uptake_by_region": (jobs.vaccination_uptake_by_region, analytics.VACCINATION_UPTAKE_BY_REGION_SQL),
    "land_feed_round_trip": (jobs.land_feed_round_trip, jobs.LAND_FEED_ROUND_TRIP_SQL),
    "lookup_round_trip": (jobs.lookup_round_trip, jobs.LOOKUP_ROUND_TRIP_SQL),
    "land_feeds": (jobs.land_feeds, jobs.LAND_FEEDS_SQL),
    "log_audit_batch": (jobs.log_audit_batch, jobs.LOG_AUDIT_BATCH_SQL),
    "stage_feeds": (jobs.stage_feeds, jobs.STAGE_FEEDS_SQL),
    "build_dimensions": (jobs.build_dimensions, jobs.BUILD_DIMENSIONS_SQL),
    "build_facts": (jobs.build_facts, jobs.BUILD_FACTS_SQL),
    "weekly_region_report": (jobs.weekly_region_report, regional.WEEKLY_REGION_REPORT_SQL),
    "outcomes_vs_region_profile": (jobs.outcomes_vs_region_profile, jobs.OUTCOMES_VS_REGION_PROFILE_SQL),
    "authority_deaths_vs_peers": (jobs.authority_deaths_vs_peers, peers.AUTHORITY_DEATHS_VS_PEERS_SQL),
    "clean_case_series": (jobs.clean_case_series, regional.CLEAN_CASE_SERIES_SQL),
    "export_mart": (jobs.export_mart, jobs.EXPORT_MART_SQL),
    "quarantine_feed_rows": (jobs.quarantine_feed_rows, quarantine.QUARANTINE_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse, jobs.REFRESH_WAREHOUSE_SQL),
}

# The tables with planted NULLs, repeats and repeated keys exercise every row-level rule.
ODD_ROWS = [
    "stg_ethnicity", "stg_education", "stg_cases", "stg_vaccinations", "stg_deaths_yorkshire", "stg_cases_by_age",
    "dim_location", "fact_deaths_and_vaccines", "fact_cases", "fact_region_profile", "duplicate_check", "null_check",
    "constraint_check", "fact_row_loss", "downward_revisions", "alignment_loss", "resolve_code_successions",
    "code_name_conflicts", "deaths_reconciliation", "age_gender_reconciliation", "land_feed_round_trip",
    "lookup_round_trip", "null_profile", "series_gaps", "weighted_ethnic_share", "previous_value",
    "cumulative_to_incremental", "vaccination_uptake_by_region", "export_mart", "quarantine_feed_rows",
    "weekly_region_report", "outcomes_vs_region_profile", "clean_case_series",
    "authority_deaths_vs_peers",
]


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_sql(spark, name):
    job, sql = PAIRS[name]
    folder = data_dir("sf0.001")
    assert compare(job(spark, folder), sql, folder) is None


@pytest.mark.parametrize("name", ODD_ROWS)
def test_matches_reference_sql_on_odd_rows(spark, name):
    job, sql = PAIRS[name]
    folder = data_dir("odd")
    assert compare(job(spark, folder), sql, folder) is None
