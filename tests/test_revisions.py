"""Merging revised figures into a table stored by month. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from epimart.plans.revisions import merge_snapshot
from epimart.session import run_folder, unique_name
from epimart.sources import catalog

SCHEMA = "areacode string, reported_date date, areaname string, newdeaths int"


def day(month: int, n: int) -> dt.date:
    return dt.date(2021, month, n)


def files(spark, table: str) -> dict[str, set[str]]:
    """The files of every month."""
    rows = spark.table(table).select("month", F.input_file_name().alias("file")).distinct().collect()
    return {month: {r.file for r in rows if r.month == month} for month in {r.month for r in rows}}


def test_a_revision_rewrites_only_its_month(spark):
    db = unique_name("revisions")
    catalog.ensure_database(spark, db, run_folder(spark, "test-revisions"))
    table = f"{db}.deaths"
    first = [("A", day(1, 5), "a", 1), ("A", day(2, 5), "a", 2), ("B", day(2, 5), None, None), ("A", day(3, 5), "a", 3)]
    assert sorted(merge_snapshot(table, spark.createDataFrame(first, SCHEMA)).collect()) == sorted(first)
    before = files(spark, table)
    assert set(before) == {"2021-01", "2021-02", "2021-03"}

    # One figure is revised and one day is new; the other stored days are not in this snapshot, or are unchanged in it.
    revised = [("A", day(2, 5), "a", 7), ("A", day(3, 5), "a", 3), ("A", day(4, 1), "a", 4)]
    merged = merge_snapshot(table, spark.createDataFrame(revised, SCHEMA))
    expected = {("A", day(1, 5), 1), ("A", day(2, 5), 7), ("B", day(2, 5), None), ("A", day(3, 5), 3), ("A", day(4, 1), 4)}
    assert {(r.areacode, r.reported_date, r.newdeaths) for r in merged.collect()} == expected and merged.count() == 5
    after = files(spark, table)
    assert {m for m in after if after[m] != before.get(m)} == {"2021-02", "2021-04"}

    merge_snapshot(table, spark.createDataFrame(revised, SCHEMA))
    assert files(spark, table) == after
