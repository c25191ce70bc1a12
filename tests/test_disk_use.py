"""What jobs leave on disk, and what they send through it."""

import os
import re
import time

from pyspark.sql import functions as F

from conftest import data_dir
from epimart import jobs
from epimart.operators.dimensional import gapless_row_numbers
from epimart.operators.timeseries import cumulative_to_incremental
from epimart.plans import warehouse
from epimart.session import checkpoint_root
from epimart.sources.feeds import Feeds


def shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_a_finished_load_phase_keeps_no_shuffle_files(spark):
    layout = jobs.fresh_layout(spark, "disk")
    warehouse.stage_codes(spark, layout, Feeds(spark, data_dir("sf0.001"))["la_lookup"])
    before = shuffle_files(spark)
    warehouse.build_dimensions(spark, layout)
    until = time.time() + 20
    while (left := shuffle_files(spark) - before) and time.time() < until:  # files are removed in the background
        time.sleep(0.2)
    assert not left
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"


def test_numbering_stores_its_rows_compressed(spark):
    def stored() -> int:
        root = checkpoint_root(spark).removeprefix("file:")
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    rows = spark.range(200_000).select((F.col("id") % 1000).alias("day"), F.floor(F.col("id") / 1000).alias("area"))
    before = stored()
    gapless_row_numbers(rows, ["day", "area"], "rid", partitions=4)
    assert 0 < stored() - before < 10 * 200_000


def test_increments_shuffle_only_what_copies_are_made_from(spark):
    totals = spark.createDataFrame([("R", 1, 5), ("R", 2, 9)], "k string, day int, total int")
    out = cumulative_to_incremental(totals, ["k"], ["day", "total"], {"total": "new"})
    plan = out._jdf.queryExecution().executedPlan().toString()
    (shuffled,) = re.findall(r"hashpartitioning\(([^)]*), \d+\), REPARTITION_BY_NUM", plan)
    assert {c.split("#")[0] for c in shuffled.split(", ")} == {"k", "day", "total", "_first_new", "_chunk"}
