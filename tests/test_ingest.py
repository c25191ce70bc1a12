"""Parsing fetched CSV files by several tasks."""

import pytest
from pyspark.sql.types import DateType, IntegerType, StringType, StructType

from epimart.session import run_folder
from epimart.sources.ingest import ingest_feeds, read_fetched

SCHEMA = StructType().add("id", IntegerType()).add("day", DateType()).add("name", StringType())


def _file(spark, lines: list[str], end: str = "\n") -> str:
    """Write one file through Spark's own text writer, so that it lies where all tasks can read it."""
    folder = run_folder(spark, "test-ingest")
    spark.createDataFrame([(end.join(lines),)], "value string").coalesce(1).write.text(folder + "/file")
    return folder + "/file"


@pytest.fixture
def small_blocks(spark):
    """Blocks of 500 bytes, so that a short file is read by many tasks."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in old:
        spark.conf.set(key, "500")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [False, True])
def test_large_files_are_parsed_by_several_tasks(spark, small_blocks, end, breaks):
    # Made-up names: some with quotes and commas, and in one case line breaks, one of them longer than two blocks.
    names = {i: f'name "{i}", first' if i % 3 else f"plain {i}" for i in range(300)}
    if breaks:
        names |= {7: "two\nlines", 8: "\n", 20: "long\n" * 300 + '"', 299: "last\r\nline\r"}
    quoted = ['"' + name.replace('"', '""') + '"' for name in names.values()]
    path = _file(spark, ["id,day,name", *[f"{i},2021-03-0{1 + i % 9},{q}" for i, q in enumerate(quoted)], "x,,", ""], end)
    out = read_fetched(spark, path, SCHEMA)
    rows = out.collect()
    assert {r.id: r.name for r in rows if r.id is not None} == names and len(rows) == 301
    assert all(r.day.day == 1 + r.id % 9 for r in rows if r.id is not None)
    assert breaks or out.rdd.getNumPartitions() > 5


def test_a_quote_without_partner_does_not_swallow_records(spark):
    path = _file(spark, ["id,day,name", '1,2021-03-01,5" pipe', "2,2021-03-02,b"])
    assert [(r.id, r.name) for r in read_fetched(spark, path, SCHEMA).collect()] == [(1, '5" pipe'), (2, "b")]


def test_a_file_with_only_a_header_has_no_rows(spark):
    assert read_fetched(spark, _file(spark, ["id,day,name"]), SCHEMA).collect() == []


def test_a_feed_in_several_compressed_files_is_read_whole(spark):
    root = run_folder(spark, "test-ingest-packed")
    names = [(i, None, f'two\nlines "{i}"') for i in range(30)]  # made-up names
    options = {"header": "true", "escape": '"', "compression": "gzip"}
    spark.createDataFrame(names, SCHEMA).repartition(3).write.options(**options).csv(f"{root}/published")
    published = [(f.path,) for f in spark.read.format("binaryFile").load(f"{root}/published").select("path").collect()]
    manifest = spark.createDataFrame([("feed", path) for path, in published], "feed string, location string")
    counts, frames = ingest_feeds(spark, manifest, {"feed": SCHEMA}, f"{root}/fetched")
    assert len(published) == 3 and [tuple(r) for r in counts.collect()] == [("feed", 30)]
    assert sorted(frames["feed"].collect()) == names
