"""URL filtering by host and path rules, looked up through short hash prefixes.

Each URL is expanded into host suffixes with path prefixes, of just those lengths that occur in the rules. The
expressions are joined with the rules on a short prefix of their digest. The full digest confirms a match, and the
longest matching rule decides.

Defined cases: a URL that is null or has no ``://`` has an empty host and path. Hosts are compared without regard to
the case of A-Z, paths as they are. Of two equal rules that disagree, ``block`` wins. Repeated rows each get their
verdict. Only ``page_id`` and ``url`` are read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.session import bounded_broadcast

PREFIX_DIGITS = 8
BROADCAST_RULES = 1_000_000
#: Host, path and verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part between ``://`` and the next ``/``, ``?``, ``#`` or end in lower case, and from there to ``?``, ``#`` or end."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.regexp_replace(rest, r"^[^/?#]*", ""), r"^[^?#]*", 0)
    return _lower(host), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, deciding ``rule`` (or null) and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the path starts with
    its own; ``default`` holds where none fits.
    """
    host, path = host_and_path(F.col("_url"))
    urls = pages.select("page_id", F.col("url").alias("_url")).select("page_id", host.alias("host"), path.alias("path"))
    known = rules.select(_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    known = known.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("digest", F.sha2("rule", 256))
    known = known.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    labels = F.size(F.split("rule_host", r"\."))
    shapes = known.select(labels.alias("labels"), F.length("rule_path").alias("length")).distinct()
    shapes = [(row["labels"], row["length"]) for row in shapes.collect()]
    expressions = [
        F.when(F.length("path") >= length, F.concat(F.substring_index("host", ".", -count), F.substring("path", 1, length)))
        for count, length in shapes
    ]
    distinct = urls.select("host", "path").distinct()
    wanted = distinct.select("host", "path", F.explode(F.array_compact(F.array(*expressions) if expressions else F.array(F.lit(None).cast("string")))).alias("part"))
    wanted = wanted.withColumn("own", F.sha2("part", 256)).withColumn("short", F.substring("own", 1, PREFIX_DIGITS))
    fits = wanted.join(bounded_broadcast(known, BROADCAST_RULES), "short").where("own = digest")
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.when(F.col("rule_verdict") == "block", 1).otherwise(0), "rule", "rule_verdict")
    best = fits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standard rules on every page of the folder."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)
