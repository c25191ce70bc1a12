"""Warehouse audits: row counts per layer, duplicate, NULL and referential verdicts, and declared constraints.

Each check is one aggregation over the table it checks. The labels are the ones the audit logs have always used, so
earlier batches and new ones line up; several of them differ from the table names.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.quality import (
    count_by_dimension,
    dimension_keys,
    duplicate_violations,
    labelled_count,
    null_violations,
    orphan_counts,
    verdict_rows,
)
from ..operators.transform import union_all
from .mart import mart_ctes
from .sqltext import with_ctes

# Labels of the source-side counts and the raw feed each one counts. The two "Both_*" labels count only the
# first-dose and the male feed, as the log always has.
SOURCE_COUNTS = (
    ("Ethnicity", "ethnicity_feed"),
    ("Education", "education_feed"),
    ("Fludeaths", "flu_feed"),
    ("LA_Codes_All", "la_lookup"),
    ("Deaths_Nation", "deaths_nation_feed"),
    ("Deaths_Regions_All", "deaths_utla_feed"),
    ("Both_Vaccines", "dose_first_feed"),
    ("Both_Cases", "cases_male_feed"),
)
# Labels of the staging-table counts and the staging table each one counts.
STAGING_COUNTS = (
    ("Ethnicity", "ethnicity"),
    ("Education", "education"),
    ("Fludeaths", "fludeaths"),
    ("LA_Codes_England", "england_codes"),
    ("Deaths_Nation", "cov_deaths_nation"),
    ("Deaths_Region_Yorkshire", "cov_deaths_yorkshire"),
    ("Both_Vaccines", "cov_vaccinations"),
    ("Both_Cases", "cov_cases_reg_age_gen"),
)
# The mart run re-counts the four daily staging tables, then the fact rows of each location type.
MART_STAGING_COUNTS = STAGING_COUNTS[4:]
MART_TYPE_COUNTS = (("Deaths_Nation", "Country"), ("Deaths_Region_Yorkshire", "Area"), ("Both_Vaccines", "Region"))

# Tables the duplicate and NULL checks cover: (log label, stored table, id column left out of duplicate tests).
CHECKED_STAGING = (
    ("cov_deaths_nation", "cov_deaths_nation"),
    ("cov_deaths_yorkshire", "cov_deaths_yorkshire"),
    ("cov_vaccinations", "cov_vaccinations"),
    ("cov_cases_reg_age_gen", "cov_cases_reg_age_gen"),
)
CHECKED_FACTS = (
    ("fact_deaths_and_vaccines", "fact_cov_deaths_and_vaccines", "fact_cov_deaths_and_vaccines_id"),
    ("fact_cases", "fact_cov_cases", "fact_cov_cases_id"),
    ("fact_regn_miscellaneous", "fact_regn_miscellaneous", "fact_regn_miscellaneous_id"),
)
# Declared keys of the star schema.
FOREIGN_KEYS = (
    ("fact_cov_deaths_and_vaccines", "dim_date_id", "dim_date", "dim_date_id"),
    ("fact_cov_deaths_and_vaccines", "dim_location_id", "dim_location", "dim_location_id"),
    ("fact_cov_cases", "dim_date_id", "dim_date", "dim_date_id"),
    ("fact_cov_cases", "dim_location_id", "dim_location", "dim_location_id"),
    ("fact_cov_cases", "dim_agegrp_id", "dim_agegrp", "dim_agegrp_id"),
    ("fact_regn_miscellaneous", "dim_location_id", "dim_location", "dim_location_id"),
)
PRIMARY_KEYS = (
    ("dim_date", "dim_date_id"),
    ("dim_agegrp", "dim_agegrp_id"),
    ("dim_location", "dim_location_id"),
    ("fact_cov_deaths_and_vaccines", "fact_cov_deaths_and_vaccines_id"),
    ("fact_cov_cases", "fact_cov_cases_id"),
    ("fact_regn_miscellaneous", "fact_regn_miscellaneous_id"),
)
UNIQUE_KEYS = (("dim_location", "code"), ("dim_date", "dt"), ("dim_agegrp", "age_group"))

DUPLICATE_CHECK = "Duplicate Check"
NULL_CHECK = "Null Check"
INTEGRITY_CHECK = "Integrity Check"


def _counts(frames: Mapping[str, DataFrame], labels, log: str, layer: str, kind: str) -> list[DataFrame]:
    return [
        labelled_count(frames[table], {"log": log, "layer": layer, "type": kind, "name": label})
        for label, table in labels
    ]


def staging_row_counts(feeds: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]) -> DataFrame:
    """The 16 counts of a staging run: raw feeds (``SOURCING``) and staging tables (``STAGING``)."""
    return union_all(
        *_counts(feeds, SOURCE_COUNTS, "staging", "SOURCING", "HDFS FILES"),
        *_counts(staged, STAGING_COUNTS, "staging", "STAGING", "HIVE TABLE"),
    )


def _fact_row_counts(deaths_and_vaccines: DataFrame, cases: DataFrame, dim_location: DataFrame) -> DataFrame:
    by_type = count_by_dimension(
        deaths_and_vaccines, "dim_location_id", dim_location, "dim_location_id", "type",
        [t for _, t in MART_TYPE_COUNTS], "dim_location_id",
    )
    labels = deaths_and_vaccines.sparkSession.createDataFrame(
        [(label, t) for label, t in MART_TYPE_COUNTS], "name string, type string"
    )
    typed = labels.join(by_type, "type").select(
        F.lit("mart").alias("log"), F.lit("MART").alias("layer"), F.lit("HIVE TABLE").alias("type"), "name",
        "records_count",
    )
    cases_count = labelled_count(cases, {"log": "mart", "layer": "MART", "type": "HIVE TABLE", "name": "Both_Cases"})
    return union_all(typed, cases_count)


def mart_row_counts(
    staged: Mapping[str, DataFrame], deaths_and_vaccines: DataFrame, cases: DataFrame, dim_location: DataFrame
) -> DataFrame:
    """The 8 counts of a mart run: four staging tables, then fact rows per location type and the cases fact."""
    return union_all(
        *_counts(staged, MART_STAGING_COUNTS, "mart", "STAGING", "HIVE TABLE"),
        _fact_row_counts(deaths_and_vaccines, cases, dim_location),
    )


def row_count_audit(feeds, staged, deaths_and_vaccines, cases, dim_location) -> DataFrame:
    """All 24 row counts of a full refresh, with the log each one goes to.

    The staging tables that both logs list are counted once and labelled twice.
    """
    in_both = (F.col("layer") == "STAGING") & F.col("name").isin([label for label, _ in MART_STAGING_COUNTS])
    logs = F.when(in_both, F.array(F.lit("staging"), F.lit("mart"))).otherwise(F.array("log"))
    counted = staging_row_counts(feeds, staged).select(
        F.explode(logs).alias("log"), "layer", "type", "name", "records_count"
    )
    return union_all(counted, _fact_row_counts(deaths_and_vaccines, cases, dim_location))


def _without(df: DataFrame, column: str) -> DataFrame:
    return df.drop(column) if column in df.columns else df


def duplicate_verdicts(staged: Mapping[str, DataFrame] | None, facts: Mapping[str, DataFrame] | None) -> DataFrame:
    """``Duplicate Check`` per staging table and per fact; a fact's own id is left out of the comparison."""
    checks = []
    for label, table in CHECKED_STAGING if staged else ():
        checks.append(("staging", label, DUPLICATE_CHECK, duplicate_violations(staged[table])))
    for label, table, key in CHECKED_FACTS if facts else ():
        checks.append(("mart", label, DUPLICATE_CHECK, duplicate_violations(_without(facts[table], key))))
    return verdict_rows(checks)


def null_verdicts(staged: Mapping[str, DataFrame] | None, facts: Mapping[str, DataFrame] | None) -> DataFrame:
    """``Null Check`` per table: fails on any NULL cell. NaN and empty strings are values."""
    checks = []
    for label, table in CHECKED_STAGING if staged else ():
        checks.append(("staging", label, NULL_CHECK, null_violations(staged[table])))
    for label, table, _ in CHECKED_FACTS if facts else ():
        checks.append(("mart", label, NULL_CHECK, null_violations(facts[table])))
    return verdict_rows(checks)


# Dimensions whose size is bounded by construction: the calendar's length and the fixed band list.
PROVEN_SMALL = ("dim_date", "dim_agegrp")


def _key_lists(dims: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each referenced dimension's key list, prepared (and size-checked) once for all facts."""
    wanted = {(dim, pk) for _, _, dim, pk in FOREIGN_KEYS}
    return {dim: dimension_keys(dims[dim], pk, dim in PROVEN_SMALL) for dim, pk in sorted(wanted)}


def _orphans(table: str, fact: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    return orphan_counts(fact, {fk: keys[dim] for t, fk, dim, _ in FOREIGN_KEYS if t == table})


def integrity_verdicts(facts: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """``Integrity Check`` per fact: fails when a non-NULL foreign key matches no dimension key."""
    keys = _key_lists(dims)
    checks = []
    for label, table, _ in CHECKED_FACTS:
        orphans = _orphans(table, facts[table], keys)
        total = orphans.select(reduce(add, [F.col(fk) for fk in orphans.columns]).alias("violations"))
        checks.append(("mart", label, INTEGRITY_CHECK, total))
    return verdict_rows(checks)


def _key_violations(df: DataFrame, column: str, count_nulls: bool) -> DataFrame:
    groups = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    if count_nulls:
        extra = F.when(F.col(column).isNull(), F.col("_n")).otherwise(F.col("_n") - 1)
    else:
        extra = F.when(F.col(column).isNull(), F.lit(0)).otherwise(F.col("_n") - 1)
    return groups.agg(F.coalesce(F.sum(extra), F.lit(0)).cast("bigint").alias("violations"))


def constraint_check(dims: Mapping[str, DataFrame], facts: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every declared primary key, foreign key and unique dimension code (0 when none)."""
    tables = {**dims, **facts}
    rows = []

    def tag(v: DataFrame, table: str, column: str, rule: str) -> DataFrame:
        return v.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
            F.col("violations").cast("bigint"),
        )

    for table, column in PRIMARY_KEYS:
        rows.append(tag(_key_violations(tables[table], column, True), table, column, "primary key"))
    keys = _key_lists(dims)
    for table in facts:
        orphans = _orphans(table, facts[table], keys)
        rows.append(
            orphans.unpivot([], orphans.columns, "column_name", "violations").select(
                F.lit(table).alias("table_name"), "column_name", F.lit("foreign key").alias("rule"), "violations"
            )
        )
    for table, column in UNIQUE_KEYS:
        rows.append(tag(_key_violations(tables[table], column, False), table, column, "unique"))
    return union_all(*rows)


# ---------------------------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FACT_ROWS = {
    "fact_dv": """
SELECT d.dim_date_id, l.dim_location_id, s.newdeaths, 0 AS firstdose, 0 AS seconddose
FROM (SELECT reported_date, areacode, newdeaths FROM stg_deaths_nation
      UNION ALL SELECT reported_date, areacode, newdeaths FROM stg_deaths_yorkshire) s
JOIN dim_date d ON d.dt = s.reported_date JOIN dim_location l ON l.code = s.areacode
UNION ALL
SELECT d.dim_date_id, l.dim_location_id, 0, v.firstdose, v.seconddose
FROM stg_vaccinations v JOIN dim_date d ON d.dt = v.reported_date JOIN dim_location l ON l.code = v.areacode
""",
    "fact_c": """
SELECT d.dim_date_id, l.dim_location_id, a.dim_agegrp_id, c.malecases, c.femalecases,
       CAST(c.malecases + c.femalecases AS INTEGER) AS totalcases
FROM stg_cases c JOIN dim_date d ON d.dt = c.reported_date JOIN dim_location l ON l.code = c.areacode
JOIN dim_agegrp a ON a.age_group = c.age
""",
    "fact_r": """
SELECT l.dim_location_id, m.ethnicity,
       CAST(m.ethnic_percent AS DECIMAL(5,2)) AS ethnic_percent, e.no_qual, e.nqf4_above
FROM (SELECT c.rgncd, c.rgnnm, s.ethnicity,
             CASE WHEN count(s.value) = 0 THEN NULL ELSE
               CAST((2 * sum(CAST(s.value * 100 AS BIGINT)) + count(s.value)) // (2 * count(s.value)) AS DECIMAL(18,0))
               / 100 END AS ethnic_percent
      FROM stg_ethnicity s JOIN (SELECT DISTINCT utlacd, utlanm, rgncd, rgnnm FROM stg_england_codes) c
        ON s.geo_code = c.utlacd GROUP BY c.rgncd, c.rgnnm, s.ethnicity) m
JOIN dim_location l ON l.code = m.rgncd JOIN stg_education e ON e.region = l.name
""",
}

_ALL_STAGING = (
    "stg_ethnicity", "stg_education", "stg_fludeaths", "stg_deaths_nation", "stg_cases", "stg_vaccinations",
    "stg_england_codes", "stg_deaths_yorkshire",
)


def _audit_ctes() -> dict[str, str]:
    ctes = mart_ctes(*_ALL_STAGING)
    ctes.update(_FACT_ROWS)
    return ctes


def _count_sql(log, layer, kind, name, source) -> str:
    return f"SELECT '{log}' AS log, '{layer}' AS layer, '{kind}' AS type, '{name}' AS name, count(*) AS records_count FROM {source}"


_STAGED_VIEW = {
    "ethnicity": "stg_ethnicity", "education": "stg_education", "fludeaths": "stg_fludeaths",
    "england_codes": "stg_england_codes", "cov_deaths_nation": "stg_deaths_nation",
    "cov_deaths_yorkshire": "stg_deaths_yorkshire", "cov_vaccinations": "stg_vaccinations",
    "cov_cases_reg_age_gen": "stg_cases",
}

ROW_COUNT_AUDIT_SQL = with_ctes(
    _audit_ctes(),
    "\nUNION ALL ".join(
        [_count_sql("staging", "SOURCING", "HDFS FILES", n, t) for n, t in SOURCE_COUNTS]
        + [_count_sql("staging", "STAGING", "HIVE TABLE", n, _STAGED_VIEW[t]) for n, t in STAGING_COUNTS]
        + [_count_sql("mart", "STAGING", "HIVE TABLE", n, _STAGED_VIEW[t]) for n, t in MART_STAGING_COUNTS]
        + [
            f"SELECT 'mart', 'MART', 'HIVE TABLE', '{n}', count(*) FROM fact_dv f JOIN dim_location l "
            f"ON f.dim_location_id = l.dim_location_id WHERE l.type = '{t}'"
            for n, t in MART_TYPE_COUNTS
        ]
        + ["SELECT 'mart', 'MART', 'HIVE TABLE', 'Both_Cases', count(*) FROM fact_c"]
    ),
)

_CHECK_VIEWS = (
    ("staging", "cov_deaths_nation", "stg_deaths_nation"),
    ("staging", "cov_deaths_yorkshire", "stg_deaths_yorkshire"),
    ("staging", "cov_vaccinations", "stg_vaccinations"),
    ("staging", "cov_cases_reg_age_gen", "stg_cases"),
    ("mart", "fact_deaths_and_vaccines", "fact_dv"),
    ("mart", "fact_cases", "fact_c"),
    ("mart", "fact_regn_miscellaneous", "fact_r"),
)
_CHECK_COLUMNS = {
    "stg_deaths_nation": "areacode, areaname, areatype, reported_date, newdeaths",
    "stg_deaths_yorkshire": "areacode, areaname, areatype, reported_date, newdeaths",
    "stg_vaccinations": "areacode, areaname, areatype, reported_date, firstdose, seconddose",
    "stg_cases": "areacode, areaname, areatype, reported_date, age, malecases, femalecases",
    "fact_dv": "dim_date_id, dim_location_id, newdeaths, firstdose, seconddose",
    "fact_c": "dim_date_id, dim_location_id, dim_agegrp_id, malecases, femalecases, totalcases",
    "fact_r": "dim_location_id, ethnicity, ethnic_percent, no_qual, nqf4_above",
}

DUPLICATE_CHECK_SQL = with_ctes(
    _audit_ctes(),
    "\nUNION ALL ".join(
        f"SELECT '{db}' AS database_name, '{label}' AS table_name, 'Duplicate Check' AS dq_type, "
        f"CASE WHEN (SELECT count(*) FROM (SELECT {_CHECK_COLUMNS[v]} FROM {v} GROUP BY ALL HAVING count(*) > 1)) = 0 "
        f"THEN 'Passed' ELSE 'Failed' END AS result"
        for db, label, v in _CHECK_VIEWS
    ),
)

NULL_CHECK_SQL = with_ctes(
    _audit_ctes(),
    "\nUNION ALL ".join(
        f"SELECT '{db}' AS database_name, '{label}' AS table_name, 'Null Check' AS dq_type, "
        f"CASE WHEN (SELECT count(*) FROM {v} WHERE "
        + " OR ".join(f"{c.strip()} IS NULL" for c in _CHECK_COLUMNS[v].split(","))
        + ") = 0 THEN 'Passed' ELSE 'Failed' END AS result"
        for db, label, v in _CHECK_VIEWS
    ),
)

INTEGRITY_CHECK_SQL = with_ctes(
    _audit_ctes(),
    """
SELECT 'mart' AS database_name, 'fact_deaths_and_vaccines' AS table_name, 'Integrity Check' AS dq_type,
  CASE WHEN EXISTS (SELECT 1 FROM fact_dv f WHERE (f.dim_date_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM dim_date d WHERE d.dim_date_id = f.dim_date_id))
       OR (f.dim_location_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM dim_location l WHERE l.dim_location_id = f.dim_location_id)))
  THEN 'Failed' ELSE 'Passed' END AS result
UNION ALL
SELECT 'mart', 'fact_cases', 'Integrity Check',
  CASE WHEN EXISTS (SELECT 1 FROM fact_c f WHERE (f.dim_date_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM dim_date d WHERE d.dim_date_id = f.dim_date_id))
       OR (f.dim_location_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM dim_location l WHERE l.dim_location_id = f.dim_location_id))
       OR (f.dim_agegrp_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM dim_agegrp a WHERE a.dim_agegrp_id = f.dim_agegrp_id)))
  THEN 'Failed' ELSE 'Passed' END
UNION ALL
SELECT 'mart', 'fact_regn_miscellaneous', 'Integrity Check',
  CASE WHEN EXISTS (SELECT 1 FROM fact_r f WHERE f.dim_location_id IS NOT NULL AND NOT EXISTS
          (SELECT 1 FROM dim_location l WHERE l.dim_location_id = f.dim_location_id))
  THEN 'Failed' ELSE 'Passed' END
""",
)


def _violations_sql(table: str, column: str, rule: str, count_nulls: bool) -> str:
    extra = "n" if count_nulls else "0"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"CAST(coalesce(sum(CASE WHEN k IS NULL THEN {extra} ELSE n - 1 END), 0) AS BIGINT) AS violations "
        f"FROM (SELECT {column} AS k, count(*) AS n FROM {table} GROUP BY {column})"
    )


def _constraint_ctes() -> dict[str, str]:
    from .mart import FACT_CASES_BODY, FACT_DEATHS_AND_VACCINES_BODY, FACT_REGION_PROFILE_BODY

    ctes = mart_ctes(*_ALL_STAGING)
    ctes.update(
        {
            "fact_cov_deaths_and_vaccines": FACT_DEATHS_AND_VACCINES_BODY,
            "fact_cov_cases": FACT_CASES_BODY,
            "fact_regn_miscellaneous": FACT_REGION_PROFILE_BODY,
        }
    )
    return ctes


CONSTRAINT_CHECK_SQL = with_ctes(
    _constraint_ctes(),
    "\nUNION ALL ".join(
        [_violations_sql(t, c, "primary key", True) for t, c in PRIMARY_KEYS]
        + [
            f"SELECT '{t}', '{fk}', 'foreign key', CAST(count(*) AS BIGINT) FROM {t} f "
            f"WHERE f.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{pk} = f.{fk})"
            for t, fk, d, pk in FOREIGN_KEYS
        ]
        + [_violations_sql(t, c, "unique", False) for t, c in UNIQUE_KEYS]
    ),
)
