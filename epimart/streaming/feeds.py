"""Structured Streaming jobs over feed files arriving in a folder.

Every job writes to a Parquet file sink with a checkpoint folder, so a stopped query resumes from its last committed
micro-batch and each arriving file is applied exactly once. Results that late rows can revise are kept in a table of parts
(series or months). After every run, the batch operators compute those parts again that got rows, so no row is too late, no
series is held in streaming state, and untouched parts cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.columns import trim_strings
from ..operators.timeseries import cumulative_to_incremental
from ..operators.transform import union_all
from ..plans.staging import stg_vaccinations
from ..session import bounded_broadcast
from ..sources.catalog import replace_parts, table_exists

# Size of the files that one micro-batch takes. A batch costs seconds whatever it holds, so their number must not follow the
# number of files.
BYTES_PER_BATCH = 1 << 30
# Parts that the series of a feed are dealt into. A late row has the increments of its whole part computed again.
SERIES_PARTS = 16
PART = "part"
# Column that tells how many stored rows a part of a result was computed from.
ARRIVED = "arrived"


def read_arrivals(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``folder``, oldest first, in batches of ``files_per_batch`` files or else of
    ``BYTES_PER_BATCH``."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    return spark.readStream.schema(schema).format("parquet").options(**limit).load(folder)


def run_to_completion(df: DataFrame, sink: str, checkpoint: str, parts: tuple[str, ...] = ()) -> None:
    """Process everything that has arrived (in as many micro-batches as the source allows), then stop."""
    query = (
        df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .partitionBy(*parts).outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- exactly-once append -----------------------------------------------------------------------------------------


def append_arrivals(spark: SparkSession, folder: str, schema: StructType, sink: str, checkpoint: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Append the rows of every arrived file to the table at ``sink`` once; returns the table."""
    run_to_completion(read_arrivals(spark, folder, schema, files_per_batch), sink, checkpoint)
    return spark.read.schema(schema).parquet(sink)


# --- results that late rows revise -------------------------------------------------------------------------------


def _month(day: str) -> Column:
    return F.concat(F.lit("month-"), F.coalesce(F.date_format(day, "yyyy-MM"), F.lit("none")))


def _append_parts(spark: SparkSession, folder: str, schema: StructType, part: Column, sink: str, checkpoint: str,
                  files_per_batch: int | None) -> DataFrame:
    """:func:`append_arrivals` into a table stored by ``part``, a text column made from each row."""
    arrived = read_arrivals(spark, folder, schema, files_per_batch).withColumn(PART, part)
    run_to_completion(arrived, sink, checkpoint, (PART,))
    return spark.read.schema(arrived.schema).parquet(sink)


def revise_result(rows: DataFrame, table: str, compute: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the result ``table`` up to date with the stored ``rows``, and return it.

    ``compute`` turns the rows of some parts into their results, and keeps the column ``part``. Only parts that have other
    than the rows they were computed from are computed and written again. A run that stops midway leaves whole parts, and
    the next one does the rest.
    """
    spark = rows.sparkSession
    counts = rows.groupBy(PART).agg(F.count("*").alias(ARRIVED))
    if table_exists(spark, table):
        counts = counts.join(spark.table(table).select(PART, ARRIVED).distinct(), [PART, ARRIVED], "left_anti")
    touched = {r[PART]: r[ARRIVED] for r in counts.collect()}  # one row for each of a few parts
    if touched or not table_exists(spark, table):
        revised = compute(rows.where(F.col(PART).isin(list(touched))))
        sizes = spark.createDataFrame(list(touched.items()), f"{PART} string, {ARRIVED} long")
        replace_parts(revised.join(F.broadcast(sizes), PART), table, PART)
    return spark.table(table).drop(PART, ARRIVED)


def stream_increments(spark: SparkSession, folder: str, schema: StructType, sink: str, checkpoint: str, table: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Daily increments of a cumulative feed whose rows arrive as a stream, late ones included.

    Arrived rows are stored at ``sink`` and their increments in ``table``: one row per arrived feed row (areacode, age, date,
    value, increment). A late row revises the increments of its series.
    """
    part = F.concat(F.lit("series-"), F.pmod(F.xxhash64("areacode", "age"), F.lit(SERIES_PARTS)).cast("string"))
    rows = _append_parts(spark, folder, schema, part, sink, checkpoint, files_per_batch)

    def increments(of: DataFrame) -> DataFrame:
        of = of.select("areacode", "age", "date", "value", PART)
        return cumulative_to_incremental(of, ["areacode", "age"], ["date", "value"], {"value": "increment"})

    return revise_result(rows, table, increments).select("areacode", "age", "date", "value", "increment")


def stream_deaths_by_country(spark: SparkSession, folder: str, schema: StructType, lookup: DataFrame, sink: str,
                             checkpoint: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Daily deaths and reporting authorities per country from authority rows arriving as a stream.

    Authorities map to countries through the lookup's distinct (authority, country) pairs. An exact repeat of a row
    never counts twice, however late it arrives. Arrived rows are stored at ``sink`` and the result in ``table``, both by
    month; a late row revises its month.
    """
    rows = _append_parts(spark, folder, schema, _month("date"), sink, checkpoint, files_per_batch)
    pairs = trim_strings(lookup.select("utlacd", "ctrycd")).where(F.col("utlacd").isNotNull()).distinct()
    pairs = bounded_broadcast(pairs, 1_000_000)

    def by_country(of: DataFrame) -> DataFrame:
        of = of.withColumn("areacode", F.trim("areacode")).distinct()
        return of.join(pairs, of["areacode"] == pairs["utlacd"]).groupBy("ctrycd", "date", PART).agg(
            F.coalesce(F.sum("newdeathsbydeathdate"), F.lit(0)).alias("deaths"),
            F.count_distinct("areacode").alias("authorities"),
        )

    return revise_result(rows, table, by_country).select("ctrycd", "date", "deaths", "authorities")


# --- pairing two dose streams ------------------------------------------------------------------------------------


def stream_dose_alignment(spark: SparkSession, first_folder: str, second_folder: str, schema: StructType, sink: str,
                          checkpoint: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Pair first- and second-dose rows by region and day while both feeds arrive as streams.

    Arrived rows of both feeds are stored under ``sink`` and their pairs in ``table``, by month, so a row pairs whenever its
    partner arrives and nothing is held in streaming state. Returns the pairs in the staging table's shape.
    """
    sides = {"first": first_folder, "second": second_folder}
    rows = union_all(*[
        _append_parts(spark, folder, schema, _month("date"), f"{sink}/{side}", f"{checkpoint}/{side}", files_per_batch)
        .withColumn("side", F.lit(side)) for side, folder in sides.items()
    ])

    def pairs(of: DataFrame) -> DataFrame:
        first, second = (of.where(F.col("side") == side) for side in sides)
        return stg_vaccinations(first, second).withColumn(PART, _month("reported_date"))

    return revise_result(rows, table, pairs)
