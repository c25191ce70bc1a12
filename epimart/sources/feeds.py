"""Reading the raw feed snapshots.

Feeds are stored one Parquet dataset per feed, named after the feed, inside one folder. Reads are lazy: Catalyst
prunes columns and pushes filters into the Parquet scan of whatever a job selects.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..schemas import FEED_NAMES


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed snapshot as a DataFrame."""
    return spark.read.parquet(feed_path(folder, name))


class Feeds:
    """Lazily opened feeds of one snapshot folder, opened at most once each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_feed(self.spark, self.folder, name)
        return self._frames[name]

    def all(self, names: Iterable[str] = FEED_NAMES) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}
