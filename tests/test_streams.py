"""Stream jobs over files arriving in a folder, with restarts between arrivals. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from epimart.operators.timeseries import cumulative_to_incremental
from epimart.schemas import FEED_SCHEMAS
from epimart.session import run_folder, unique_name
from epimart.sources import catalog
from epimart.streaming import feeds as streams

D = dt.date


def _result_table(spark, root):
    db = unique_name("streams")
    catalog.ensure_database(spark, db, f"{root}/{db}.db")
    return f"{db}.result"


def _parts(spark, table):
    """The folder that holds each part of a table."""
    files = spark.table(table).select("part", F.regexp_extract(F.input_file_name(), "(v-[^/]*)/", 1)).distinct()
    return {part: version for part, version in files.collect()}


def _arrive(spark, folder, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_increments_revised_by_late_and_repeated_rows(spark):
    root = run_folder(spark, "test-stream-inc")
    arrivals, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    schema = FEED_SCHEMAS["cases_male_feed"]

    def row(day, value, age="0_to_4"):
        return ("E1", "Region", "region", D(2021, 1, day), age, None, value)

    batches = [
        [row(1, 10), row(3, 30)],
        [row(2, 15), row(3, 30), row(3, 30)],  # a late day and two repeats of day 3
        [row(4, None), row(5, 50), row(1, 3, "5_to_9")],
    ]
    table = _result_table(spark, root)
    seen, versions = [], []
    result = None
    for batch in batches:
        _arrive(spark, arrivals, schema, batch)
        seen += batch
        result = streams.stream_increments(spark, arrivals, schema, sink, ckpt, table)  # each call restarts the query
        assert result.count() == len(seen)
        versions.append(_parts(spark, table))
    expected = cumulative_to_incremental(
        spark.createDataFrame(seen, schema).select("areacode", "age", "date", "value"),
        ["areacode", "age"], ["date", "value"], {"value": "increment"},
    )
    def key(r):
        return r.age, r.date, r.value is None, r.value or 0, r.increment is None, r.increment or 0

    assert sorted(result.collect(), key=key) == sorted(expected.select(*result.columns).collect(), key=key)

    _arrive(spark, arrivals, schema, [row(2, 4, "5_to_9")])  # only this series is written again
    late = streams.stream_increments(spark, arrivals, schema, sink, ckpt, table).where("age = '5_to_9'").orderBy("date")
    assert [r.increment for r in late.collect()] == [3, 1]
    after = _parts(spark, table)
    assert len(after) == 2 and len(set(after.items()) - set(versions[-1].items())) == 1
    streams.stream_increments(spark, arrivals, schema, sink, ckpt, table)
    assert _parts(spark, table) == after  # nothing arrived, nothing was written


def test_many_small_files_are_one_batch(spark):
    root, schema = run_folder(spark, "test-stream-batches"), FEED_SCHEMAS["deaths_utla_feed"]
    rows = [("E1", "Area", "utla", D(2021, 1, 1 + i), i) for i in range(20)]
    spark.createDataFrame(rows, schema).repartition(20, "date").write.option("maxRecordsPerFile", 1).parquet(f"{root}/in")
    stored = streams.append_arrivals(spark, f"{root}/in", schema, f"{root}/out", f"{root}/ckpt")
    assert sorted(stored.collect()) == rows
    assert spark.read.format("binaryFile").load(f"{root}/ckpt/commits").count() == 1


def test_streams_before_anything_arrived(spark):
    root = run_folder(spark, "test-stream-empty")
    schema = FEED_SCHEMAS["cases_male_feed"]
    _arrive(spark, f"{root}/in", schema, [])
    table = _result_table(spark, root)
    assert streams.stream_increments(spark, f"{root}/in", schema, f"{root}/out", f"{root}/ckpt", table).count() == 0


def test_country_deaths_count_exact_repeats_once(spark):
    root = run_folder(spark, "test-stream-country")
    arrivals, sink, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    schema = FEED_SCHEMAS["deaths_utla_feed"]
    lookup = spark.createDataFrame(
        [("U1", "C1"), ("U2", "C1"), ("U3", None)], "utlacd string, ctrycd string"
    ).select(*[F.col(c) if c in ("utlacd", "ctrycd") else F.lit(None).cast("string").alias(c)
               for c in FEED_SCHEMAS["la_lookup"].fieldNames()])
    table = _result_table(spark, root)
    day = D(2021, 2, 1)
    _arrive(spark, arrivals, schema, [("U1", "A", "utla", day, 2), ("U2", "B", "utla", day, 3)])
    streams.stream_deaths_by_country(spark, arrivals, schema, lookup, sink, ckpt, table)
    _arrive(spark, arrivals, schema, [("U1", "A", "utla", day, 2), ("U1", "A", "utla", day, 4)])
    out = streams.stream_deaths_by_country(spark, arrivals, schema, lookup, sink, ckpt, table).collect()
    assert [(r.ctrycd, r.date, r.deaths, r.authorities) for r in out] == [("C1", day, 9, 2)]


def test_dose_pairs_complete_when_a_partner_arrives_late(spark):
    root = run_folder(spark, "test-stream-doses")
    first, second, sink, ckpt = f"{root}/first", f"{root}/second", f"{root}/out", f"{root}/ckpt"
    schema, table = FEED_SCHEMAS["dose_first_feed"], _result_table(spark, root)
    _arrive(spark, first, schema, [("E1", "North Yorkshire", "region", D(2021, 3, 1), 5)])
    _arrive(spark, second, schema, [("E1", "x", "region", D(2021, 3, 2), 1)])
    assert streams.stream_dose_alignment(spark, first, second, schema, sink, ckpt, table).count() == 0
    _arrive(spark, second, schema, [("E1", "x", "region", D(2021, 3, 1), 7)])
    out = streams.stream_dose_alignment(spark, first, second, schema, sink, ckpt, table).collect()
    assert [(r.areaname, r.firstdose, r.seconddose) for r in out] == [("Yorkshire and Humber", 5, 7)]
