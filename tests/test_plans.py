"""Physical plans: the properties the jobs rely on to scale."""

import pytest

from conftest import data_dir
from epimart import jobs

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "stg_ethnicity", "stg_cases", "stg_vaccinations", "stg_deaths_yorkshire", "new_cases_by_region_month_band",
    "deaths_by_location_month", "rolling_7day_cases", "null_profile", "duplicate_check", "null_check",
    "orphan_area_codes", "series_gaps", "feed_latest_dates", "deaths_reconciliation", "age_gender_reconciliation",
    "approx_distinct_areas", "approx_case_quantiles", "top_utla_deaths", "weighted_ethnic_share",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, name):
    plan = executed_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_null_profile_scans_each_feed_once(spark):
    plan = executed_plan(jobs.null_profile(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 11


def test_ethnicity_filters_reach_the_scan(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = executed_plan(jobs.stg_ethnicity(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    pushed = plan[plan.index("PushedFilters"):]
    assert "StringContains(measure" in pushed and "StringContains(ethnicity_type" in pushed


def test_star_join_broadcasts_the_dimensions(spark):
    w = jobs.Warehouse(spark, data_dir("sf0.001"))
    plan = executed_plan(w.fact("fact_cov_cases", numbered=False))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_fact_numbering_has_no_single_partition_exchange(spark):
    plan = executed_plan(jobs.fact_cases(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def scans_of(spark, df, feed):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return executed_plan(df).count(f"{feed}.parquet")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_integrity_check_builds_each_fact_once(spark):
    folder = data_dir("sf0.001")
    assert scans_of(spark, jobs.integrity_check(spark, folder), "cases_male_feed") == 1


def test_row_count_audit_counts_each_staging_table_once(spark):
    # Once as a feed, once staged, once in the fact.
    assert scans_of(spark, jobs.row_count_audit(spark, data_dir("sf0.001")), "cases_male_feed") == 3
