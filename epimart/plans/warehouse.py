"""The warehouse load as Spark jobs: land feeds as text, rebuild staging tables, dimensions and facts, and log
row counts and quality verdicts per run.

Every published table is replaced atomically (new version folder, then repoint), so a run that stops at any point
leaves each table on a complete version, and a rerun simply replaces everything again. Checks read the stored tables,
not the plans that produced them. Each run appends one batch per audit log, its id fixed once on the driver before
the append, so a batch is never split or reused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import FAILED, PASSED, stamp_load_time
from ..operators.transform import union_all
from ..schemas import (
    FEED_NAMES,
    FEED_SCHEMAS,
    MART_SCHEMAS,
    QUALITY_LOG,
    QUALITY_LOG_SCHEMA,
    STAGING_SCHEMAS,
    VALIDITY_LOG,
    VALIDITY_LOG_SCHEMA,
    VERSION_LOG,
    VERSION_LOG_SCHEMA,
)
from ..session import frees_shuffles
from ..sources.catalog import append_table, ensure_database, ensure_table, overwrite_table
from ..sources.text import land_csv, land_delimited, read_csv_header, read_csv_typed
from . import audits, mart, staging, versions

# The lookup is landed with its own delimiter and a header line; every other feed comma-separated without one.
LOOKUP_FEED = "la_lookup"
LOOKUP_SEP = "~"


@dataclass(frozen=True)
class Layout:
    """Where one warehouse lives: a root folder for landings and tables, and its two database names."""

    root: str
    staging_db: str = "staging"
    mart_db: str = "mart"

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    def staging_table(self, name: str) -> str:
        return f"{self.staging_db}.{name}"

    def mart_table(self, name: str) -> str:
        return f"{self.mart_db}.{name}"


WriteHook = Callable[[str], None]

# Independent writes of one phase (landings, staging tables, dimensions, facts) are submitted as concurrent Spark
# jobs from this many driver threads, so small jobs overlap instead of queueing; phases stay in order.
CONCURRENT_WRITES = 4


def _noop(_: str) -> None:
    return None


def run_concurrently(work: Iterable[Callable[[], object]], threads: int = CONCURRENT_WRITES) -> list:
    """Run independent actions as concurrent Spark jobs; results in submission order, first failure re-raised."""
    tasks = list(work)
    if threads <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=threads) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def provision(spark: SparkSession, layout: Layout) -> None:
    """Create both databases and their audit logs unless they exist; existing rows are kept."""
    ensure_database(spark, layout.staging_db, f"{layout.root}/{layout.staging_db}.db")
    ensure_database(spark, layout.mart_db, f"{layout.root}/{layout.mart_db}.db")
    for db in (layout.staging_db, layout.mart_db):
        ensure_table(spark, f"{db}.{VALIDITY_LOG}", VALIDITY_LOG_SCHEMA)
        ensure_table(spark, f"{db}.{QUALITY_LOG}", QUALITY_LOG_SCHEMA)
    ensure_table(spark, layout.mart_table(VERSION_LOG), VERSION_LOG_SCHEMA)


# --- landing -----------------------------------------------------------------------------------------------------


def land_feeds(spark: SparkSession, feeds: Mapping[str, DataFrame], landing: str, on_write: WriteHook = _noop,
               lookup_parts: int = 3) -> DataFrame:
    """Land every feed in its own folder (replacing it) and return ``(feed, rows)`` with the rows written.

    Row counts are observed during the writes, so no feed is read twice. The lookup is written as at least
    ``lookup_parts`` files, each with its header line.
    """
    def land(name: str):
        def run() -> tuple[str, int]:
            obs = Observation(f"land_{name}")
            df = feeds[name].observe(obs, F.count(F.lit(1)).alias("rows"))
            if name == LOOKUP_FEED:
                land_delimited(df, f"{landing}/{name}", sep=LOOKUP_SEP, header=True, parts=lookup_parts)
            else:
                land_csv(df, f"{landing}/{name}")
            on_write(f"landing/{name}")
            return name, int(obs.get["rows"])

        return run

    counts = run_concurrently(land(name) for name in FEED_NAMES)
    return spark.createDataFrame(counts, "feed string, rows bigint")


def read_landings(spark: SparkSession, landing: str) -> dict[str, DataFrame]:
    """The landed feeds read back: by position with their types, the lookup by its header."""
    out = {}
    for name in FEED_NAMES:
        path = f"{landing}/{name}"
        if name == LOOKUP_FEED:
            out[name] = read_csv_header(spark, path, sep=LOOKUP_SEP).select(*FEED_SCHEMAS[name].fieldNames())
        else:
            out[name] = read_csv_typed(spark, path, FEED_SCHEMAS[name])
    return out


# --- audit logs --------------------------------------------------------------------------------------------------


def next_batch(spark: SparkSession, log: str) -> int:
    """Highest batch id in the log plus one (1 for an empty log), fixed once per run on the driver."""
    current = spark.table(log).agg(F.max("batch_id")).first()[0]
    return (current or 0) + 1


def log_audit_batch(spark: SparkSession, results: DataFrame, log: str, at: dt.datetime) -> int:
    """Append the distinct result rows as one new batch stamped with ``at``; returns the batch id."""
    batch = next_batch(spark, log)
    # A few dozen rows in one file, so that the batch appears at once.
    rows = stamp_load_time(results.distinct().coalesce(1).select(F.lit(batch).cast("int").alias("batch_id"), "*"), at)
    append_table(rows, log)
    return batch


def _publish(df: DataFrame, table: str, schema, on_write: WriteHook) -> Callable[[], None]:
    def run() -> None:
        overwrite_table(df, table, schema)
        on_write(table)

    return run


def _publish_built(build: Callable[[], DataFrame], table: str, schema, on_write: WriteHook) -> Callable[[], None]:
    """Like :func:`_publish`, for tables whose building runs jobs itself (fact numbering)."""
    def run() -> None:
        overwrite_table(build(), table, schema)
        on_write(table)

    return run


def _validity_rows(counts: DataFrame, log: str) -> DataFrame:
    return counts.where(F.col("log") == log).select("layer", "type", "name", "records_count")


def _verdict_rows(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("database_name", "table_name", "dq_type", "result")


# --- staging -----------------------------------------------------------------------------------------------------


@frees_shuffles
def stage_feeds(spark: SparkSession, layout: Layout, at: dt.datetime, on_write: WriteHook = _noop) -> DataFrame:
    """Rebuild the ten staging tables from the landings, then log staging counts and verdicts on the stored tables.

    Returns ``(table_name, rows)`` per staging table.
    """
    provision(spark, layout)
    landed = read_landings(spark, layout.landing)
    built = staging.staging_tables(landed)
    run_concurrently(
        _publish(built[name], layout.staging_table(name), schema, on_write) for name, schema in STAGING_SCHEMAS.items()
    )
    stored = {name: spark.table(layout.staging_table(name)) for name in STAGING_SCHEMAS}
    counts = audits.staging_row_counts(landed, stored)
    log_audit_batch(spark, _validity_rows(counts, "staging"), layout.staging_table(VALIDITY_LOG), at)
    on_write(layout.staging_table(VALIDITY_LOG))
    verdicts = audits.duplicate_verdicts(stored, None).unionByName(audits.null_verdicts(stored, None))
    log_audit_batch(spark, _verdict_rows(verdicts), layout.staging_table(QUALITY_LOG), at)
    on_write(layout.staging_table(QUALITY_LOG))
    return _row_counts(spark, {name: layout.staging_table(name) for name in STAGING_SCHEMAS}, "table_name")


# Staging tables that come from the geography lookup alone, all that the dimensions need.
CODE_TABLES = ("country_codes", "england_codes", "yorkshire_codes")


def stage_codes(spark: SparkSession, layout: Layout, lookup: DataFrame) -> None:
    """Rebuild only the staging tables of the geography lookup, for a refresh of the dimensions."""
    provision(spark, layout)
    england = staging.stg_england_codes(lookup)
    built = (staging.stg_country_codes(lookup), england, staging.stg_yorkshire_codes(england))
    run_concurrently(
        _publish(df, layout.staging_table(name), STAGING_SCHEMAS[name], _noop) for name, df in zip(CODE_TABLES, built, strict=True)
    )


def _row_counts(spark: SparkSession, tables: Mapping[str, str], label: str) -> DataFrame:
    parts = [
        spark.table(t).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(k).alias(label), "rows")
        for k, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_staging(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {name: spark.table(layout.staging_table(name)) for name in STAGING_SCHEMAS}


# --- mart --------------------------------------------------------------------------------------------------------

DIMENSIONS = ("dim_date", "dim_agegrp", "dim_location")


@frees_shuffles
def build_dimensions(spark: SparkSession, layout: Layout, on_write: WriteHook = _noop) -> DataFrame:
    """Rebuild the three dimensions from the stored staging tables; returns ``(dimension, rows)``.

    Facts must be rebuilt afterwards: location ids are ranks recomputed on every run.
    """
    provision(spark, layout)
    dims = mart.dimensions(spark, {name: spark.table(layout.staging_table(name)) for name in CODE_TABLES})
    run_concurrently(
        _publish(dims[name], layout.mart_table(name), MART_SCHEMAS[name], on_write) for name in DIMENSIONS
    )
    return _row_counts(spark, {name: layout.mart_table(name) for name in DIMENSIONS}, "dimension")


def stored_dimensions(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    return {name: spark.table(layout.mart_table(name)) for name in DIMENSIONS}


@frees_shuffles
def build_facts(spark: SparkSession, layout: Layout, at: dt.datetime, on_write: WriteHook = _noop) -> DataFrame:
    """Rebuild the three facts from stored staging tables and dimensions, then log mart counts and verdicts
    computed on the stored facts; returns ``(table_name, rows)`` per fact."""
    provision(spark, layout)
    staged = stored_staging(spark, layout)
    dims = stored_dimensions(spark, layout)
    run_concurrently(
        _publish_built(lambda n=name: mart.build_fact(n, staged, dims), layout.mart_table(name), MART_SCHEMAS[name],
                       on_write)
        for name in mart.FACT_TABLES
    )
    facts = {name: spark.table(layout.mart_table(name)) for name in mart.FACT_TABLES}
    counts = audits.mart_row_counts(
        staged, facts["fact_cov_deaths_and_vaccines"], facts["fact_cov_cases"], dims["dim_location"]
    )
    log_audit_batch(spark, _validity_rows(counts, "mart"), layout.mart_table(VALIDITY_LOG), at)
    on_write(layout.mart_table(VALIDITY_LOG))
    verdicts = union3(
        audits.duplicate_verdicts(None, facts), audits.null_verdicts(None, facts), audits.integrity_verdicts(facts, dims)
    )
    log_audit_batch(spark, _verdict_rows(verdicts), layout.mart_table(QUALITY_LOG), at)
    on_write(layout.mart_table(QUALITY_LOG))
    return _row_counts(spark, {name: layout.mart_table(name) for name in mart.FACT_TABLES}, "table_name")


def union3(a: DataFrame, b: DataFrame, c: DataFrame) -> DataFrame:
    return a.unionByName(b).unionByName(c)


# --- whole refresh -----------------------------------------------------------------------------------------------


def audit_rows(spark: SparkSession, layout: Layout) -> DataFrame:
    """The rows of all four audit logs in one shape."""
    parts = []
    for log, db in (("staging", layout.staging_db), ("mart", layout.mart_db)):
        parts.append(spark.table(f"{db}.{VALIDITY_LOG}").select(
            F.lit(VALIDITY_LOG).alias("audit"), F.lit(log).alias("log"), "layer", "type", "name", "records_count",
            F.lit(None).cast("string").alias("result"), "batch_id", "load_datetime",
        ))
        parts.append(spark.table(f"{db}.{QUALITY_LOG}").select(
            F.lit(QUALITY_LOG).alias("audit"), F.lit(log).alias("log"),
            F.lit(None).cast("string").alias("layer"), F.col("dq_type").alias("type"), F.col("table_name").alias("name"),
            F.lit(None).cast("bigint").alias("records_count"), "result", "batch_id", "load_datetime",
        ))
    return union_all(*parts)


def latest_batches(rows: DataFrame, count: int = 1) -> DataFrame:
    """The rows of the last ``count`` batches of every log, numbered back from the latest one (1) in ``age``."""
    age = F.dense_rank().over(Window.partitionBy("audit", "log").orderBy(F.desc("batch_id")))
    return rows.withColumn("age", age).where(F.col("age") <= count)


def compare_audit_batches(spark: SparkSession, layout: Layout) -> DataFrame:
    """What the latest batch of every audit log says beside the batch before it, and whether it got ``worse``.

    An entry is worse if its count fell, its check no longer passes, or it is missing from the latest batch.
    """
    entry = ("audit", "log", "layer", "type", "name")
    sides = [
        F.max(F.when(F.col("age") == age, F.col(value))).alias(f"{side}_{out}")
        for value, out in (("records_count", "count"), ("result", "result")) for side, age in (("previous", 2), ("latest", 1))
    ]
    rows = latest_batches(audit_rows(spark, layout), 2).groupBy(*entry).agg(*sides, F.min("age").alias("_newest"))
    fell = F.coalesce(F.col("latest_count") < F.col("previous_count"), F.lit(False))
    failed = F.coalesce((F.col("previous_result") == PASSED) & (F.col("latest_result") == FAILED), F.lit(False))
    return rows.withColumn("worse", fell | failed | (F.col("_newest") == 2)).drop("_newest")


def refresh_warehouse(spark: SparkSession, feeds: Mapping[str, DataFrame], layout: Layout, at: dt.datetime,
                      on_write: WriteHook = _noop) -> DataFrame:
    """Whole load in one run: land, stage, dimensions, facts and audits; returns the audit rows this run appended.

    ``on_write`` is called after every completed write with the name of what was written (progress reporting).
    Rerunning after a failure at any point converges to the same tables and appends one new batch per log. A complete
    refresh is logged with the version of every table, see :mod:`epimart.plans.versions`.
    """
    provision(spark, layout)
    land_feeds(spark, feeds, layout.landing, on_write)
    stage_feeds(spark, layout, at, on_write)
    build_dimensions(spark, layout, on_write)
    build_facts(spark, layout, at, on_write)
    versions.record_refresh(spark, layout, at)
    return latest_batches(audit_rows(spark, layout)).drop("age")
