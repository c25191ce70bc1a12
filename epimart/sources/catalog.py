"""Catalog sinks: databases, published tables that readers always see whole, append-only logs and external tables.

Every table is external (it has an explicit location), so dropping a table never deletes data. A published table is
replaced by writing the new contents to a fresh version folder and only then pointing the table at it: a write that
fails at any point leaves the table on its previous complete version, and readers never see a partial one.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.transform import conform_schema


def quote_ident(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, db: str, location: str) -> None:
    """Create the database at ``location`` unless it exists (repeatable)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(db)} LOCATION '{location}'")


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def ensure_table(spark: SparkSession, table: str, schema: StructType, fmt: str = "parquet", path: str | None = None,
                 options: Mapping[str, str] | None = None) -> None:
    """Declare ``table`` with ``schema`` at ``path`` (default: an initial version folder under the database) unless
    it exists; an existing table and its rows are kept."""
    if table_exists(spark, table):
        return
    db, name = table.split(".")
    location = path or f"{database_location(spark, db)}/{name}/v-{uuid.uuid4().hex[:12]}"
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_ident(table)} ({_ddl_columns(schema)}) USING {fmt}{opts} LOCATION '{location}'"
    )


def provision_layer(spark: SparkSession, db: str, location: str, tables: Mapping[str, StructType],
                    reset: bool = False) -> None:
    """Create a layer's database and tables if absent, keeping existing rows; ``reset`` first drops the tables
    (their files stay, since every table is external)."""
    ensure_database(spark, db, location)
    for name, schema in tables.items():
        qualified = f"{db}.{name}"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {quote_ident(qualified)}")
        ensure_table(spark, qualified, schema)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that ``table`` reads."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_ident(table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def point_table(spark: SparkSession, table: str, location: str) -> None:
    """Let ``table`` read another folder; its declared columns stay."""
    spark.sql(f"ALTER TABLE {quote_ident(table)} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def overwrite_table(df: DataFrame, table: str, schema: StructType | None = None) -> str:
    """Replace the contents of ``table`` atomically; returns the new version's location.

    The rows are written to a new version folder first (the old version is untouched, so ``df`` may read the table
    it replaces); only after the write succeeded is the table pointed at the new folder.
    """
    spark = df.sparkSession
    db, name = table.split(".")
    out = df if schema is None else conform_schema(df, schema, strict=schema.fieldNames())
    version = f"{database_location(spark, db)}/{name}/v-{uuid.uuid4().hex[:12]}"
    out.write.mode("errorifexists").parquet(version)
    if table_exists(spark, table):
        point_table(spark, table, version)
    else:
        spark.sql(f"CREATE TABLE {quote_ident(table)} USING parquet LOCATION '{version}'")
    return version


def replace_parts(df: DataFrame, table: str, part: str) -> None:
    """Replace those parts of ``table`` (one for each value of the text column ``part``) of which ``df`` has rows.

    All rows are written to a new version folder first; then each part is pointed at its new sub-folder. Other parts keep
    their files. The table is created if it doesn't exist. ``part`` must have few values, such as months. A large part is
    written by several tasks.
    """
    spark = df.sparkSession
    db, name = table.split(".")
    version = f"{database_location(spark, db)}/{name}/v-{uuid.uuid4().hex[:12]}"
    df.hint("rebalance", part).write.mode("errorifexists").partitionBy(part).parquet(version)
    if not table_exists(spark, table):
        spark.sql(
            f"CREATE TABLE {quote_ident(table)} ({_ddl_columns(df.schema)}) USING parquet PARTITIONED BY (`{part}`) "
            f"LOCATION '{database_location(spark, db)}/{name}/parts'"
        )
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {quote_ident(table)}").collect()}
    for row in spark.read.schema(df.schema).parquet(version).select(F.col(part).alias("value")).distinct().collect():
        spec, folder = f"PARTITION (`{part}` = '{row.value}')", f"'{version}/{part}={row.value}'"
        change = f"{spec} SET LOCATION {folder}" if f"{part}={row.value}" in known else f"ADD {spec} LOCATION {folder}"
        spark.sql(f"ALTER TABLE {quote_ident(table)} {change}")
    spark.catalog.refreshTable(table)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows to ``table`` by column name. One write job: its files become visible together at job commit."""
    target = df.sparkSession.table(table)
    df.select(*target.columns).write.insertInto(table, overwrite=False)
    df.sparkSession.catalog.refreshTable(table)


def delimited_table(spark: SparkSession, table: str, schema: StructType, path: str, sep: str = "~",
                    header: bool = False) -> DataFrame:
    """Declare a typed external table over delimited text at ``path`` and return a scan of it.

    Declaring it again after another landing there makes the new rows visible. Dropping the table leaves the files in place.
    """
    from .text import NULL_MARKER, unescape_marker

    options = {"sep": sep, "header": str(header).lower(), "nullValue": NULL_MARKER.replace("\\", "\\\\"),
               "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if table_exists(spark, table):
        point_table(spark, table, path)
    else:
        spark.sql(
            f"CREATE TABLE {quote_ident(table)} ({_ddl_columns(schema)}) USING csv "
            "OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + f") LOCATION '{path}'"
        )
    return unescape_marker(spark.table(table))
