"""Reports on small hand-written feeds, with every expected row stated. All rows here are made up for the tests."""

import datetime as dt

from epimart.plans import analytics, feed_health, geography
from epimart.schemas import FEED_SCHEMAS


def day(n):
    return dt.date(2021, 1, n)


def feed(spark, name, rows):
    schema = FEED_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_top_authorities_include_ties_and_count_revised_days_once(spark):
    totals = {"A": 9, "B": 7, "C": 7, "D": 1}
    rows = [{"areacode": code, "date": day(1), "newdeathsbydeathdate": n} for code, n in totals.items()]
    rows += [{"areacode": "A", "date": day(1), "newdeathsbydeathdate": 4}, {"areacode": "D", "date": day(2)}]
    top = analytics.top_utla_deaths(feed(spark, "deaths_utla_feed", rows), k=2).collect()
    assert sorted((r.rank_no, r.areacode, r.total_deaths) for r in top) == [(1, "A", 9), (2, "B", 7), (2, "C", 7)]


def test_rolling_cases_cover_seven_calendar_days(spark):
    rows = [("R", day(1), 1, 1), ("R", day(7), 3, None), ("R", day(8), 4, 1), ("S", day(8), 6, 0)]
    cases = spark.createDataFrame(rows, "areacode string, reported_date date, malecases int, femalecases int")
    found = analytics.rolling_7day_cases(cases).collect()
    assert sorted((r.areacode, r.reported_date, r.daily_cases, r.rolling_7day) for r in found) == [
        ("R", day(1), 2, 2), ("R", day(7), 3, 5), ("R", day(8), 5, 8), ("S", day(8), 6, 6),
    ]


def test_series_gaps_count_missing_days_once(spark):
    feeds = {name: feed(spark, name, []) for name in feed_health.DAILY_FEEDS}
    days = [1, 1, 2, 5]
    feeds["dose_first_feed"] = feed(spark, "dose_first_feed", [{"areacode": "R", "date": day(n)} for n in days] + [{"areacode": "S"}])
    (row,) = feed_health.series_gaps(feeds).collect()
    assert (row.feed, row.areacode, row.age) == ("dose_first_feed", "R", None)
    assert (row.first_date, row.last_date, row.days_reported, row.missing_days) == (day(1), day(5), 3, 2)


def test_downward_revisions_skip_days_without_a_total(spark):
    totals = [(1, 10), (2, None), (3, 8), (4, 8), (5, 9)]
    male = feed(spark, "cases_male_feed", [{"areacode": "R", "age": "90", "date": day(n), "value": v} for n, v in totals])
    feeds = {"cases_male_feed": male, "cases_female_feed": male.limit(0)}
    (row,) = feed_health.downward_revisions(feeds).collect()
    assert (row.date, row.previous_total, row.total, row.decrease) == (day(3), 10, 8, 2)


def test_successions_end_at_current_unknown_or_no_code(spark):
    links = {"A": "B", "B": "C", "C": "C", "X": "Y", "Y": "X", "M": "gone", "N": None}
    rows = [{"ladcd": code, "ladcd_active": to, "current": str(code == "C")} for code, to in links.items()]
    found = geography.resolve_code_successions(feed(spark, "la_lookup", rows)).collect()
    assert {r.ladcd: (r.final_code, r.hops) for r in found} == {
        "A": ("C", 2), "B": ("C", 1), "C": ("C", 0), "X": (None, None), "Y": (None, None), "M": ("gone", 1), "N": ("N", 0),
    }


def test_long_succession_chains_beside_cycles(spark):
    """Codes made up for the test: one chain of eleven moves, one that ends outside the lookup, one that runs into a cycle."""
    chain = [(f"C{n:02d}", f"C{n + 1:02d}", "False") for n in range(11)] + [("C11", "C11", "True")]
    away = [("A1", "A2", "False"), ("A2", "gone", "False")]
    cycle = [("X0", "X1", "False"), ("X1", "X2", "False"), ("X2", "X3", "False"), ("X3", "X1", "False")]
    lookup = spark.createDataFrame(chain + away + cycle, "ladcd string, ladcd_active string, current string")
    found = {r.ladcd: (r.final_code, r.hops) for r in geography.resolve_code_successions(lookup).collect()}
    expected = {f"C{n:02d}": ("C11", 11 - n) for n in range(12)} | {"A1": ("gone", 2), "A2": ("gone", 1)}
    assert found == expected | {code: (None, None) for code, _, _ in cycle}
