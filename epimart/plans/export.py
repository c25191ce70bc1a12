"""Exporting the star schema as plain CSV folders that a relational database can load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import MART_SCHEMAS
from ..sources.folders import beside, move_in
from . import audits, versions
from .mart import FACT_TABLES

# NULL is nothing between two commas, empty text a pair of quotes; quotes inside a value are doubled.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n", "nullValue": "", "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def check_declared_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise an error that names every declared primary or foreign key which the tables break."""
    facts = {name: tables[name] for name in FACT_TABLES}
    checks = audits.constraint_check({name: df for name, df in tables.items() if name not in facts}, facts)
    broken = checks.where((F.col("rule") != "unique") & (F.col("violations") > 0)).collect()
    if broken:
        raise ValueError("broken keys: " + ", ".join(f"{r.table_name}.{r.column_name} ({r.rule}, {r.violations} rows)" for r in broken))


def export_tables(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write every mart table to ``target/<table>``, replacing that folder; returns ``(table_name, rows)``.

    ``tables`` hold dimensions and facts of one refresh. Nothing is replaced before all keys are checked and all files are
    written. Every file starts with a header line.
    """
    check_declared_keys(tables)
    written = []
    for name, schema in MART_SCHEMAS.items():
        counted = Observation(f"export_{name}")
        new = beside(f"{target}/{name}", "new")
        rows = tables[name].select(*schema.fieldNames()).observe(counted, F.count(F.lit(1)).alias("rows"))
        rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(new)
        written.append((name, new, counted.get["rows"]))
    spark = rows.sparkSession
    for name, new, _ in written:
        move_in(spark, new, f"{target}/{name}")
    return spark.createDataFrame([(name, n) for name, _, n in written], "table_name string, rows bigint")


def read_exported(spark: SparkSession, target: str, name: str) -> DataFrame:
    """An exported table, with its declared types."""
    options = CSV_OPTIONS | {"nullValue": "\\N", "emptyValue": "", "multiLine": "true"}  # so that Spark tells them apart
    return spark.read.schema(MART_SCHEMAS[name]).options(**options).csv(f"{target}/{name}")


def export_mart(spark: SparkSession, layout, target: str) -> DataFrame:
    """Export the mart as the latest complete refresh published it, whatever a running refresh has replaced since."""
    return export_tables(versions.refreshed_tables(spark, layout, versions.refreshes(spark, layout)[-1]), target)
