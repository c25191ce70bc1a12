"""Session-level helpers: the shared work folder and bounded broadcasts.

Jobs that write (landings, catalog tables, stream checkpoints, lineage cuts) place their files under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach. A fresh sub-folder is taken per run, so
runs never share or delete each other's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session first. Only a local session without one gets a private temporary folder, so that tests
    and single-machine runs work; a cluster session without the setting is an error, because a machine-local folder
    would not be visible to the executors.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # sessions without a JVM-side context (remote clients) only expose the setting
        root = spark.conf.get(_CHECKPOINT_KEY, None)
        if root:
            return root.rstrip("/")
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the whole cluster") from None
    root = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by the whole cluster")
    root = tempfile.mkdtemp(prefix="epimart-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = checkpoint_root(spark)
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder path for one run of one job (created by the first write into it)."""
    return f"{checkpoint_root(spark)}/epimart/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder so later stages read it back instead of recomputing.

    The rows are persisted while the checkpoint is written, so the plan runs once (not once to count and once more
    to write). The partitioning and the row order inside each partition are preserved.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def store_rows(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder shared by the cluster and read it from there, so that later steps don't compute it again.

    The files are compressed by column, far smaller than those of :func:`cut_lineage`, and nothing is cached. Partitions and the
    order of rows are not kept.
    """
    path = run_folder(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frees_shuffles(job: Callable) -> Callable:
    """Let ``job(spark, ...)`` give back the disk of each of its actions when that action is done.

    Otherwise Spark keeps shuffle files until the driver's garbage collection finds them unused, so a job of many writes may
    hold those of all its writes at once. The session's setting is put back at the end.
    """
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(_FREE_SHUFFLES_KEY, "false")
        spark.conf.set(_FREE_SHUFFLES_KEY, "true")
        try:
            return job(spark, *args, **kwargs)
        finally:
            spark.conf.set(_FREE_SHUFFLES_KEY, before)

    return run


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for the small tables it is meant for, and its answer
    is remembered on the DataFrame object, so a dimension shared by several joins of one job is sized once.
    """
    known = df.__dict__.setdefault("_epimart_fits", {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def bounded_broadcast(df: DataFrame, max_rows: int, sized: DataFrame | None = None) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows; otherwise leave the join to the
    planner (sort-merge, or a broadcast that adaptive execution picks from runtime sizes).

    ``sized`` names a frame with at least as many rows as ``df`` (the table ``df`` was selected or de-duplicated
    from) whose check answers for it, so several projections of one dimension share one check.
    """
    return F.broadcast(df) if fits(df if sized is None else sized, max_rows) else df
