"""What stays the same, and what changes, when data arrive again: ids, versions, histories, exports and conversions."""

import csv
import datetime as dt
import decimal
import glob
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from epimart import jobs
from epimart.plans import  registry, revisions, warehouse
from epimart.session import run_folder, unique_name
from epimart.sources import catalog, convert
from epimart.sources.feeds import Feeds

AT = dt.datetime(2024, 1, 1)


def new_table(spark, name):
    db = unique_name("changing")
    catalog.ensure_database(spark, db, run_folder(spark, db))
    return f"{db}.{name}"


def test_members_keep_their_ids_when_they_leave_and_return(spark):
    table = new_table(spark, "members")

    def load(*names):
        edition = spark.createDataFrame([(n, "x") for n in names], "name string, type string")
        return {r.name: (r.id, r.active) for r in registry.refresh_members(edition, table, "id", ["name"]).collect()}

    assert load("b", "d", None) == {None: (1, True), "b": (2, True), "d": (3, True)}
    assert load("a", "b", "c") == {None: (1, False), "b": (2, True), "d": (3, False), "a": (4, True), "c": (5, True)}
    again = load("d", "e", None)
    assert again == {None: (1, True), "b": (2, False), "d": (3, True), "a": (4, False), "c": (5, False), "e": (6, True)}
    assert load("d", "e", None) == again


def test_history_gives_back_every_snapshot(spark):
    table = new_table(spark, "history")
    snapshots = [{("E1", 1): 5, ("E1", 2): None}, {("E1", 1): 6, ("E1", 2): None, ("E2", 1): 1}, {("E1", 1): 5}, {("E1", 1): 5, ("E2", 1): 1}]
    for number, figures in enumerate([*snapshots, snapshots[-1]], 1):
        rows = [(area, dt.date(2021, 1, day), n) for (area, day), n in figures.items()]
        snapshot = spark.createDataFrame(rows, "areacode string, reported_date date, newdeaths int")
        history = revisions.merge_history(snapshot, table, min(number, 4)).collect()
        if number == 4:
            stored = sorted(history, key=str)
    assert sorted(history, key=str) == stored and len(history) == 6
    for n, figures in enumerate(snapshots, 1):
        within = [r for r in history if r.first_snapshot <= n and (r.last_snapshot is None or r.last_snapshot >= n)]
        assert {(r.areacode, r.reported_date.day): r.newdeaths for r in within} == figures and len(within) == len(figures)


@pytest.fixture(scope="module")
def refreshed(spark):
    """A warehouse that was refreshed from two countries' and then from all national deaths, and from the same feeds again."""
    layout, feeds = jobs.fresh_layout(spark, "test-versions"), Feeds(spark, data_dir("sf0.001")).all()
    fewer = feeds["deaths_nation_feed"].where(F.col("areacode") < "N")
    for arrived in (feeds | {"deaths_nation_feed": fewer}, feeds, feeds):
        warehouse.refresh_warehouse(spark, arrived, layout, AT)
    return layout


def test_values_are_converted_or_null(spark):
    table = new_table(spark, "typed")
    catalog.overwrite_table(spark.createDataFrame([(1, decimal.Decimal(1), "x")], "Number int, share decimal(12,2), only_here string"), table)
    numbers = {"7": 7, " +007\t": 7, "-0": 0, " 5 ": 5, "c": None, "1.5": None, "1 2": None, "": None, "9999999999": None, "٣": None, None: None}
    shares = {0.125: "0.13", -0.125: "-0.13", 2.675: "2.67", 1e12: None, math.nan: None, math.inf: None, None: None, 0.0: "0.00"}
    rows = [(None, k, "left out") for k in numbers] + [(k, None, "left out") for k in shares]
    got = convert.publish_into(spark.createDataFrame(rows, "SHARE float, number string, other string"), table)
    assert [(f.name, f.dataType.simpleString()) for f in got.schema.fields] == [("Number", "int"), ("share", "decimal(12,2)"), ("only_here", "string")]
    expected = [(n, None, None) for n in numbers.values()] + [(None, s and decimal.Decimal(s), None) for s in shares.values()]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
