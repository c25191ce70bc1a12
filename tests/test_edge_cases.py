"""Hand-written inputs for the load's less obvious rules. All rows here are made up for the tests."""

import datetime as dt
import gzip
import threading

import pytest
from pyspark.sql import functions as F

from epimart.functions.columns import to_percent
from epimart.operators.dimensional import gapless_row_numbers, mean_by_parent
from epimart.operators.quality import dimension_keys, labelled_count, next_batch_id, orphan_counts, orphan_keys
from epimart.operators.timeseries import cumulative_to_incremental
from epimart.operators.transform import conform_schema, expand_copies, stack_measures
from epimart.plans import analytics, audits, mart, quarantine, staging
from epimart.schemas import FEED_SCHEMAS, STAGING_SCHEMAS, VALIDITY_LOG_SCHEMA
from epimart.session import run_folder, unique_name
from epimart.sources import catalog

D = dt.date


def feed(spark, name, rows):
    """A raw feed frame from partial rows (missing columns are NULL)."""
    schema = FEED_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def test_increments_keep_nulls_and_revisions(spark):
    days = [D(2021, 1, 1), D(2021, 1, 2), D(2021, 1, 4), D(2021, 1, 5), D(2021, 1, 6)]
    totals = [10, 15, 14, None, 20]
    df = spark.createDataFrame([("R", d, v) for d, v in zip(days, totals)], "k string, d date, v int")
    out = cumulative_to_incremental(df, ["k"], ["d"], {"v": "inc"}).orderBy("d").collect()
    assert [r.inc for r in out] == [10, 5, -1, None, 20]


def test_alignment_drops_days_before_differencing(spark):
    base = {"areacode": "E1", "areaname": "Region", "areatype": "region", "age": "0_to_4"}
    male = feed(spark, "cases_male_feed", [dict(base, date=D(2021, 1, d), value=v) for d, v in ((1, 1), (2, 3), (3, 6))])
    female = feed(spark, "cases_female_feed", [dict(base, date=D(2021, 1, d), value=v) for d, v in ((1, 2), (3, 9))])
    out = staging.stg_cases(male, female).orderBy("reported_date").collect()
    assert [(r.reported_date.day, r.malecases, r.femalecases) for r in out] == [(1, 1, 2), (3, 5, 7)]


def test_top_band_relabelled_after_differencing(spark):
    base = {"areacode": "E1", "areaname": "North Yorkshire", "areatype": "region", "age": "90"}
    male = feed(spark, "cases_male_feed", [dict(base, date=D(2021, 1, 1), value=4)])
    female = feed(spark, "cases_female_feed", [dict(base, date=D(2021, 1, 1), value=5)])
    (row,) = staging.stg_cases(male, female).collect()
    assert (row.age, row.areaname) == ("90+", "Yorkshire and Humber")


def test_calendar_ids_and_out_of_range_days(spark):
    dims = {"dim_date": mart.dim_date(spark)}
    ids = dict((r.dt, r.dim_date_id) for r in dims["dim_date"].collect())
    assert len(ids) == 14975 and ids[D(2010, 1, 1)] == 1 and ids[D(2050, 12, 31)] == 14975
    assert D(2009, 12, 31) not in ids
    assert ids[D(2020, 3, 1)] == (D(2020, 3, 1) - D(2009, 12, 31)).days


def test_age_bands(spark):
    bands = [r.age_group for r in mart.dim_agegrp(spark).orderBy("dim_agegrp_id").collect()]
    assert bands[0] == "0_to_4" and bands[1] == "5_to_9" and bands[17] == "85_to_89" and bands[18] == "90+"


def test_location_ids_rank_codes_descending(spark):
    countries = spark.createDataFrame([("W92", "Wales")], "ctrycd string, ctrynm string")
    england = spark.createDataFrame(
        [("E06", "Town", "E12", "North", "E92", "England")],
        "utlacd string, utlanm string, rgncd string, rgnnm string, ctrycd string, ctrynm string",
    )
    york = spark.createDataFrame([("E06", "Town")], "utlacd string, utlanm string")
    ids = {r.code: r.dim_location_id for r in mart.dim_location(countries, england, york).collect()}
    assert ids == {"W92": 1, "E12": 2, "E06": 3}


def test_education_names_trimmed_and_renamed(spark):
    edu = feed(spark, "education_feed", [{"region": "London ", "no_qual": 1.0}, {"region": "Yorkshire & Humberside "}])
    names = sorted(r.region for r in staging.stg_education(edu).collect())
    assert names == ["London", "Yorkshire and Humber"]


def test_plain_mean_rounds_half_up(spark):
    df = spark.createDataFrame([("R", 1.00), ("R", 1.01)], "k string, v double").select(
        "k", F.col("v").cast("decimal(5,2)").alias("v")
    )
    (row,) = mean_by_parent(df, ["k"], "v", "m").collect()
    assert str(row.m) == "1.01"


def test_absent_measure_is_zero_but_null_stays_null(spark):
    deaths = spark.createDataFrame([(D(2021, 1, 1), "E1", None)], "reported_date date, areacode string, newdeaths int")
    from pyspark.sql.types import IntegerType

    out = stack_measures([deaths], ["reported_date", "areacode"],
                         {"newdeaths": IntegerType(), "firstdose": IntegerType(), "seconddose": IntegerType()}).collect()
    assert (out[0].newdeaths, out[0].firstdose, out[0].seconddose) == (None, 0, 0)


def test_fact_duplicates_ignore_the_surrogate_id(spark):
    fact = spark.createDataFrame(
        [(1, 5, 7, 0, 1, 2, 3), (2, 5, 7, 0, 1, 2, 3)],
        "fact_cov_cases_id int, dim_date_id int, dim_location_id int, dim_agegrp_id int, malecases int, "
        "femalecases int, totalcases int",
    )
    facts = {"fact_cov_deaths_and_vaccines": fact.limit(0), "fact_cov_cases": fact, "fact_regn_miscellaneous": fact.limit(0)}
    result = {r.table_name: r.result for r in audits.duplicate_verdicts(None, facts).collect()}
    assert result["fact_cases"] == "Failed" and result["fact_deaths_and_vaccines"] == "Passed"


def test_batch_ids(spark):
    empty = spark.createDataFrame([], VALIDITY_LOG_SCHEMA)
    assert next_batch_id(empty).first().batch_id == 1
    log = spark.createDataFrame([(2, "x"), (1, "y")], "batch_id int, dq_type string")
    assert next_batch_id(log).first().batch_id == 3


def test_orphans_found_even_when_dimension_has_null_key(spark):
    fact = spark.createDataFrame([(1,), (2,), (None,)], "fk int")
    dim = spark.createDataFrame([(1,), (None,)], "pk int")
    assert [r.fk for r in orphan_keys(fact, "fk", dim, "pk").collect()] == [2]


def test_orphans_of_all_keys_are_counted_in_one_pass(spark):
    fact = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (None, 9)], "a int, b int")
    keys = {"a": dimension_keys(spark.createDataFrame([(1,), (1,), (None,)], "pk int"), "pk"),
            "b": dimension_keys(spark.createDataFrame([(7,), (8,)], "pk int"), "pk")}
    assert orphan_counts(fact, keys).collect() == [(2, 1)]
    assert orphan_counts(fact.limit(0), keys).collect() == [(0, 0)]


def test_empty_dataset_counts_zero(spark):
    empty = spark.createDataFrame([], "a int")
    (row,) = labelled_count(empty, {"name": "x"}).collect()
    assert row.records_count == 0


def test_flu_marker_becomes_null(spark):
    flu = feed(spark, "flu_feed", [{"year": "2010", "country": "Wales", "influenza_deaths": "5"},
                                   {"year": "2010", "country": "Northern Ireland", "influenza_deaths": "N/A"},
                                   {"year": "2011", "country": "England", "influenza_deaths": "1285.0"}])
    assert sorted((r.deaths or "") for r in staging.stg_fludeaths(flu).collect()) == ["", "1285.0", "5"]


def test_conform_schema_matches_by_name_and_nulls_what_does_not_fit(spark):
    df = spark.createDataFrame(
        [(4.5, 1000.0, "East", 3.25, 2.0)],
        "nqf4_above double, no_qual double, region string, nqf3_above double, nqf2_above double",
    )
    out = conform_schema(df, STAGING_SCHEMAS["education"])
    assert out.columns == ["region", "no_qual", "nqf2_above", "nqf3_above", "nqf4_above"]
    (row,) = out.collect()
    assert row.region == "East" and row.no_qual is None and str(row.nqf3_above) == "3.25"


def test_percent_cast(spark):
    df = spark.createDataFrame([(12.345,), (float("nan"),), (4500.0,), (None,)], "v float")
    assert [r.p for r in df.select(to_percent("v").alias("p")).collect()][1:] == [None, None, None]


def test_integrity_checks_the_band_key(spark):
    dims = {"dim_date": mart.dim_date(spark), "dim_agegrp": mart.dim_agegrp(spark),
            "dim_location": spark.range(1, 30).select(F.col("id").cast("int").alias("dim_location_id"))}
    schema = "dim_date_id int, dim_location_id int, dim_agegrp_id int"
    bad = spark.createDataFrame([(1, 5, 99)], schema)
    good = spark.createDataFrame([(1, 25, 1)], schema)
    empty_dv = spark.createDataFrame([], "dim_date_id int, dim_location_id int")
    empty_r = spark.createDataFrame([], "dim_location_id int")

    def verdict(cases):
        facts = {"fact_cov_deaths_and_vaccines": empty_dv, "fact_cov_cases": cases, "fact_regn_miscellaneous": empty_r}
        return {r.table_name: r.result for r in audits.integrity_verdicts(facts, dims).collect()}["fact_cases"]

    assert verdict(bad) == "Failed" and verdict(good) == "Passed"


def test_deaths_of_focus_authorities_not_doubled_by_two_names(spark):
    lookup = feed(spark, "la_lookup", [
        {"ladcd": "E1", "utlacd": "U1", "utlanm": "Leeds", "rgnnm": "Yorkshire and The Humber", "ctrynm": "England"},
        {"ladcd": "E2", "utlacd": "U1", "utlanm": "Leeds City", "rgnnm": "Yorkshire and The Humber", "ctrynm": "England"},
    ])
    deaths = feed(spark, "deaths_utla_feed", [{"areacode": "U1", "areaname": "Leeds", "date": D(2021, 1, 1),
                                               "newdeathsbydeathdate": 3}])
    codes = staging.stg_yorkshire_codes(staging.stg_england_codes(lookup))
    assert codes.count() == 2
    assert staging.stg_deaths_yorkshire(deaths, codes).count() == 1


def test_provisioning_twice_keeps_rows(spark):
    root = run_folder(spark, "test-provision")
    catalog.provision_layer(spark, "prov_test_db", root, {"log": VALIDITY_LOG_SCHEMA})
    spark.createDataFrame([(1, "L", "T", "N", 5, None)], VALIDITY_LOG_SCHEMA).write.insertInto("prov_test_db.log")
    catalog.provision_layer(spark, "prov_test_db", root, {"log": VALIDITY_LOG_SCHEMA})
    assert spark.table("prov_test_db.log").count() == 1


def test_failed_overwrite_keeps_previous_version(spark):
    root = run_folder(spark, "test-atomic")
    catalog.ensure_database(spark, "atomic_test_db", root)
    catalog.overwrite_table(spark.range(5), "atomic_test_db.t")
    failing = spark.range(10).select(
        F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("write fails midway"))).alias("id")
    )
    with pytest.raises(Exception):
        catalog.overwrite_table(failing, "atomic_test_db.t")
    assert sorted(r.id for r in spark.table("atomic_test_db.t").collect()) == [0, 1, 2, 3, 4]
    catalog.overwrite_table(spark.table("atomic_test_db.t").where("id > 2"), "atomic_test_db.t")
    assert sorted(r.id for r in spark.table("atomic_test_db.t").collect()) == [3, 4]


@pytest.mark.parametrize("n,parts", [(0, 3), (1, 4), (57, 3), (500, 7)])
def test_gapless_numbers_equal_a_global_row_number(spark, n, parts):
    df = spark.range(n).select((F.col("id") % 7).alias("a"), ((F.col("id") * 13) % 5).alias("b"))
    got = gapless_row_numbers(df, ["a", "b"], "rid", partitions=parts).collect()
    expected = sorted((r.a, r.b) for r in df.collect())
    assert [r.rid for r in sorted(got, key=lambda r: r.rid)] == list(range(1, n + 1))
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.rid)] == expected


def test_gapless_numbers_of_heavily_repeated_rows(spark):
    # Made-up rows, one of which is repeated far more often than all others together.
    rows = [("b", None)] * 3000 + [("a", 1), ("a", None), ("c", 2), ("c", 2), (None, 5)]
    got = gapless_row_numbers(spark.createDataFrame(rows, "k string, v int"), ["k"], "rid", partitions=3).collect()
    expected = [(None, 5), ("a", None), ("a", 1)] + [("b", None)] * 3000 + [("c", 2)] * 2
    assert sorted((r.rid, r.k, r.v) for r in got) == [(i + 1, *row) for i, row in enumerate(expected)]


def test_gapless_numbering_never_moves_all_rows_to_one_task(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("a"))
    out = gapless_row_numbers(df, ["a"], "rid", partitions=4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_expand_copies_splits_hot_rows_into_chunks(spark):
    from epimart.operators.transform import expand_copies

    df = spark.createDataFrame([("hot", 10), ("cold", 2), ("one", 1)], "k string, n long")
    out = expand_copies(df, "n", first="f", chunk=3)
    counts = out.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.count_if("f").alias("firsts")).collect()
    assert {r.k: (r.n, r.firsts) for r in counts} == {"hot": (10, 1), "cold": (2, 1), "one": (1, 1)}


def test_increments_with_a_heavily_repeated_row(spark):
    # A made-up series where one row is repeated far more often than all others together.
    rows = [("R", D(2021, 1, 1), 5)] + [("R", D(2021, 1, 2), 9)] * 2500 + [("R", D(2021, 1, 3), None)] * 3 + [
        ("R", D(2021, 1, 4), 12)
    ]
    df = spark.createDataFrame(rows, "k string, d date, v int")
    out = cumulative_to_incremental(df, ["k"], ["d", "v"], {"v": "inc"})
    got = sorted(((r.d, r.inc) for r in out.collect()), key=lambda x: (x[0], x[1] is not None, x[1] or 0))
    expected = sorted(
        [(D(2021, 1, 1), 5), (D(2021, 1, 2), 4)] + [(D(2021, 1, 2), 0)] * 2499 + [(D(2021, 1, 3), None)] * 3
        + [(D(2021, 1, 4), 12)],
        key=lambda x: (x[0], x[1] is not None, x[1] or 0),
    )
    assert got == expected


def test_repeated_keys_multiply_across_the_alignment(spark):
    base = {"areacode": "E1", "areaname": "Region", "areatype": "region", "age": "0_to_4"}
    male = feed(spark, "cases_male_feed", [dict(base, date=D(2021, 1, 1), value=4)] * 3
                + [dict(base, date=D(2021, 1, 2), value=6)])
    female = feed(spark, "cases_female_feed", [dict(base, date=D(2021, 1, 1), value=1)] * 2
                  + [dict(base, date=D(2021, 1, 2), value=5)])
    out = sorted((r.reported_date.day, r.malecases, r.femalecases) for r in staging.stg_cases(male, female).collect())
    assert out == sorted([(1, 4, 1)] + [(1, 0, 0)] * 5 + [(2, 2, 4)])
    first = feed(spark, "dose_first_feed", [dict(base, date=D(2021, 1, 1), numberofvaccines=3)] * 2)
    second = feed(spark, "dose_second_feed", [dict(base, date=D(2021, 1, 1), numberofvaccines=None)] * 3)
    pairs = staging.stg_vaccinations(first, second).collect()
    assert len(pairs) == 6 and {(r.firstdose, r.seconddose) for r in pairs} == {(3, None)}


def _landed_files(spark, path):
    """Size and rows of every file of a landing."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").collect()
    return [(f.length, spark.read.text(f.path).count()) for f in files]


def test_copies_of_a_hot_row_are_made_by_several_tasks(spark):
    counted = spark.createDataFrame([("hot", 2_000_000)] + [(f"k{i}", 3) for i in range(500)], "k string, n long")
    made = expand_copies(counted, "n").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in made) == 2_001_500 and max(r["count"] for r in made) < 0.45 * 2_001_500


def test_repeated_rows_count_once_in_weekly_deaths(spark):
    rows = [("E92", D(2021, 1, 4), 5), ("E92", D(2021, 1, 4), 5), ("E92", D(2021, 1, 4), 7), ("E92", D(2021, 1, 10), 1), ("E92", D(2021, 1, 11), 2)]
    out = analytics.weekly_deaths_by_country(spark.createDataFrame(rows, "areacode string, reported_date date, newdeaths int"))
    assert sorted((r.week_start, r.deaths, r.days) for r in out.collect()) == [(D(2021, 1, 4), 8, 2), (D(2021, 1, 11), 2, 1)]


def test_several_feeds_are_quarantined_at_a_time(spark, monkeypatch):
    together = threading.Barrier(2, timeout=60)  # opens only when two feeds are judged at the same time
    monkeypatch.setattr(quarantine, "DAILY_FEEDS", ("deaths_nation_feed", "deaths_utla_feed"))
    judge = quarantine.judged_rows
    monkeypatch.setattr(quarantine, "judged_rows", lambda *given: (together.wait(), judge(*given))[1])
    row = {"areacode": "E1", "areaname": "Area", "areatype": "utla", "date": D(2021, 1, 1), "newdeathsbydeathdate": 1}
    feeds = {name: feed(spark, name, [row] * 3) for name in quarantine.DAILY_FEEDS}
    feeds["la_lookup"] = feed(spark, "la_lookup", [{"utlacd": "E1", "ctrycd": "E1"}])
    db = unique_name("quarantine")
    out = quarantine.quarantine_feeds(spark, feeds, db, f"{run_folder(spark, 'test-quarantine')}/{db}.db").collect()
    assert sorted((r.feed, r.outcome, r.rows) for r in out) == [
        (name, outcome, n) for name in quarantine.DAILY_FEEDS for outcome, n in (("clean", 1), ("duplicate", 2))
    ]
