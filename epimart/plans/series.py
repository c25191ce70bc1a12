"""Standalone series jobs over whole raw feeds: predecessors, increments and gap-free numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dimensional import gapless_row_numbers
from ..operators.timeseries import cumulative_to_incremental, previous_value

CASES_AGE_ORDER = ("date", "areacode", "age", "areaname", "areatype", "cases", "rollingsum", "rollingrate")


def deaths_with_previous(feed: DataFrame) -> DataFrame:
    """Each authority deaths row with the date and count of the row before it in the authority's series."""
    out = previous_value(
        feed,
        keys=["areacode"],
        order=["date", "newdeathsbydeathdate", "areaname", "areatype"],
        columns={"date": "prev_date", "newdeathsbydeathdate": "prev_deaths"},
    )
    return out.select("areacode", "areaname", "date", "newdeathsbydeathdate", "prev_date", "prev_deaths")


def feed_increments(feed: DataFrame) -> DataFrame:
    """A cumulative cases feed as daily increments per region and band, one row per feed row (repeats kept)."""
    out = cumulative_to_incremental(feed, keys=["areacode", "age"], order=["date", "value"], columns={"value": "increment"})
    return out.select("areacode", "age", "date", "value", F.col("increment").cast("int"))


def numbered_cases_by_age(feed: DataFrame) -> DataFrame:
    """Every row of the age-label cases feed numbered 1..n in a fixed order over all its columns."""
    return gapless_row_numbers(feed, list(CASES_AGE_ORDER), "row_id")


PREVIOUS_VALUE_SQL = """
SELECT areacode, areaname, date, newdeathsbydeathdate,
       lag(date) OVER w AS prev_date, lag(newdeathsbydeathdate) OVER w AS prev_deaths
FROM deaths_utla_feed
WINDOW w AS (PARTITION BY areacode ORDER BY date NULLS FIRST, newdeathsbydeathdate NULLS FIRST,
             areaname NULLS FIRST, areatype NULLS FIRST)
"""

CUMULATIVE_TO_INCREMENTAL_SQL = """
SELECT areacode, age, date, value,
       CAST(value - coalesce(lag(value) OVER (PARTITION BY areacode, age ORDER BY date NULLS FIRST, value NULLS FIRST), 0)
            AS INTEGER) AS increment
FROM cases_female_feed
"""

GAPLESS_ROW_NUMBERS_SQL = f"""
SELECT row_number() OVER (ORDER BY {', '.join(c + ' NULLS FIRST' for c in CASES_AGE_ORDER)}) AS row_id,
       areacode, areaname, areatype, date, age, cases, rollingsum, rollingrate
FROM cases_age_feed
"""
