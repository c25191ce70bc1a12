"""Fetching feed snapshots listed in a manifest, in parallel on the executors.

Each manifest row ``(feed, location)`` becomes one task, which streams the location (``http(s)://``, ``file://`` or a
plain path) into the run's landing folder. The landed files are then parsed by Spark's CSV reader with each feed's
fixed column order and types, by many tasks for a large file, also where values hold line breaks.
Nothing is buffered whole: bytes are copied in fixed-size chunks.
"""

from __future__ import annotations

import urllib.parse
import uuid
import urllib.request
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.transform import union_all

_CHUNK = 1 << 20
# Ending of files that are published, and kept, gzip-compressed.
PACKED = ".gz"


def _open_source(location: str):
    scheme = urllib.parse.urlparse(location).scheme
    if scheme in ("", "file") and not location.startswith("file:"):
        return open(location, "rb")
    return urllib.request.urlopen(location, timeout=600)


def _open_target(path: str):
    scheme = urllib.parse.urlparse(path).scheme
    if scheme in ("", "file"):
        import os

        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        return open(local, "wb")
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(path)
    return fs.open_output_stream(inner)


def _fetcher(landing: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for feed, location in zip(batch["feed"], batch["location"]):
                packed = PACKED if urllib.parse.urlparse(location).path.endswith(PACKED) else ""
                target = f"{landing}/{feed}/{feed}-{uuid.uuid4().hex[:12]}.csv{packed}"
                try:
                    with _open_source(location) as src, _open_target(target) as dst:
                        copied = 0
                        while True:
                            chunk = src.read(_CHUNK)
                            if not chunk:
                                break
                            dst.write(chunk)
                            copied += len(chunk)
                except Exception as exc:
                    raise RuntimeError(f"cannot fetch feed {feed!r} from {location!r}: {exc}") from exc
                out.append((feed, target, copied))
            yield pd.DataFrame(out, columns=["feed", "path", "bytes"])

    return fetch


def fetch_feeds(manifest: DataFrame, landing: str) -> DataFrame:
    """Copy every manifest location into a new file under ``landing/<feed>/`` on the executors, one task per row;
    returns ``(feed, path, bytes)``. No existing file is overwritten. An unreadable location fails the job with the
    feed's name in the error."""
    n = max(manifest.count(), 1)
    spread = manifest.select("feed", "location").repartition(n)
    return spread.mapInPandas(_fetcher(landing), "feed string, path string, bytes long")


def _running(rows: list, key: str, value: str) -> list[tuple[int, int]]:
    """For each row in order of ``key``, the sum of ``value`` over the rows before it."""
    rows = sorted(rows, key=lambda r: r[key])
    before = accumulate((r[value] for r in rows[:-1]), initial=0)
    return [(r[key], total) for r, total in zip(rows, before)]


def read_fetched(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """Parse one fetched CSV by position with the feed's column names and types, by many tasks if it is large.

    Spark's CSV reader can split a file only if no value holds a line break. One pass over the lines tells: a record ends
    where the quotes so far are even in number, so a line with an odd number belongs to a longer record. A file with such
    lines has them put together first: sums of quotes per block of the file tell in which state each block begins. As
    in every well-formed CSV, quotes inside a value are doubled and the value is quoted; a file whose quotes don't pair up is
    left to one task of the CSV reader, which judges them by their place.
    """
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    reader = spark.read.schema(schema).options(header=str(header).lower(), **options)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = lines.withColumn("quotes", quotes.cast("long"))
    broken = F.max((F.col("quotes") % 2 == 1) | F.col("value").rlike("\r.")).alias("broken")
    blocks = lines.groupBy("block").agg(F.sum("quotes").alias("quotes"), broken).collect()
    if not any(b["broken"] for b in blocks):
        return reader.csv(path)
    if sum(b["quotes"] for b in blocks) % 2:
        return reader.option("multiLine", "true").csv(path)
    return _whole_records(lines, _running(blocks, "block", "quotes"), header).select(
        F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "), options).alias("r")
    ).select("r.*")


def _whole_records(lines: DataFrame, quotes_before: list[tuple[int, int]], header: bool) -> DataFrame:
    """Lines of a file put together to records, without the header and without blank ones."""
    spark = lines.sparkSession
    so_far = Window.partitionBy("block").orderBy("line")
    before = spark.createDataFrame(quotes_before, "block long, before long")
    opened = F.col("before") + F.sum("quotes").over(so_far) - F.col("quotes")
    starts = lines.join(F.broadcast(before), "block").withColumn("starts", (opened % 2 == 0).cast("long"))
    counts = starts.groupBy("block").agg(F.sum("starts").alias("starts")).collect()
    records = spark.createDataFrame(_running(counts, "block", "starts"), "block long, first long")
    number = F.col("first") + F.sum("starts").over(so_far)
    numbered = starts.join(F.broadcast(records), "block").withColumn("number", number)
    if header:
        numbered = numbered.where("number > 1")
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    whole = numbered.groupBy("number").agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record"))
    return whole.select(F.regexp_replace("record", "\r$", "").alias("record")).where(F.trim("record") != "")


def read_files(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """All fetched files of one feed, each with a header. A compressed file can't be split and is parsed by one task."""
    packed = [path for path in paths if path.endswith(PACKED)]
    frames = [read_fetched(spark, path, schema) for path in paths if path not in packed]
    if packed:
        options = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true"}
        frames.append(spark.read.schema(schema).options(**options).csv(packed))
    return union_all(*frames)


def ingest_feeds(
    spark: SparkSession, manifest: DataFrame, schemas: Mapping[str, StructType], landing: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Fetch all manifest feeds in parallel and bind each one to its schema. A feed may be published as several files.

    Returns the row count per feed (data lines, header excluded, repeats kept) and the parsed feeds by name.
    """
    files: dict[str, list[str]] = {}
    for r in fetch_feeds(manifest, landing).collect():  # one small row per file: where it landed
        files.setdefault(r.feed, []).append(r.path)
    frames = {feed: read_files(spark, paths, schemas[feed]) for feed, paths in files.items()}
    counts = union_all(
        *[df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("feed"), "rows") for name, df in frames.items()]
    )
    return counts, frames
