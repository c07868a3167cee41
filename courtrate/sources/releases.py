"""Releases: sets of tables that are published together and stay readable.

Every table of a release is written to a folder of its own attempt. A single
entry in the list of commits then makes the whole set visible, so a reader sees
all tables of a release or none, and a run that stops midway changes nothing.
Publishing a release again replaces it the same way.

Tables that grow with the input are stored by season: an attempt holds only the
seasons that changed, and its index names the attempt that holds each season.
So every version of a season is stored once, in however many releases it stands.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.schema import SEASON_KEYS

COMMIT = "release int, attempt string, published_at timestamp"
SEASON_INDEX = "season_index"


class Releases:
    """The releases below one folder.

    ``by_season`` names the tables that are stored by season, each with a function
    that completes its stored rows when they are read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, by_season: dict[str, Callable[[DataFrame], DataFrame]] | None = None
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.by_season = by_season or {}

    def commits(self) -> DataFrame:
        """The newest attempt of every published release: ``release, attempt``."""
        try:
            rows = self.spark.read.schema(COMMIT).json(f"{self.folder}/commits")
        except AnalysisException:  # nothing published yet
            rows = self.spark.createDataFrame([], COMMIT)
        return rows.groupBy("release").agg(F.max_by("attempt", "published_at").alias("attempt"))

    def write(self, attempt: str, name: str, rows: DataFrame) -> DataFrame:
        """Store a table, or the changed seasons of one, and return what was stored."""
        path = f"{self.folder}/{attempt}/{name}"
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, release: int, attempt: str) -> None:
        """Make all tables of an attempt visible at once."""
        commit = self.spark.range(1).select(
            F.lit(release).alias("release"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("published_at")
        )
        # One row is one file, which appears whole or not at all.
        commit.coalesce(1).write.mode("append").json(f"{self.folder}/commits")

    def publish(self, release: int, tables: dict[str, DataFrame]) -> None:
        """Write all tables, then make them visible at once."""
        attempt = uuid.uuid4().hex
        for name, table in tables.items():
            self.write(attempt, name, table)
        self.commit(release, attempt)

    def read(self, attempt: str, name: str) -> DataFrame:
        """A table of an attempt, with the seasons that it shares with earlier ones."""
        if name not in self.by_season:
            return self.spark.read.parquet(f"{self.folder}/{attempt}/{name}")
        try:
            index = self.spark.read.parquet(f"{self.folder}/{attempt}/{SEASON_INDEX}").select(*SEASON_KEYS, "attempt")
        except AnalysisException:  # published with whole tables
            return self.spark.read.parquet(f"{self.folder}/{attempt}/{name}")
        # One attempt for each release at most. An empty table has its columns from the attempt itself.
        holders = {attempt} | {row["attempt"] for row in index.select("attempt").distinct().collect()}
        stored = []
        for holder in sorted(holders):
            rows = self.spark.read.parquet(f"{self.folder}/{holder}/{name}")
            held = index.filter(F.col("attempt") == holder)
            stored.append(rows.join(held, list(SEASON_KEYS), "left_semi").select(*rows.columns))
        return self.by_season[name](reduce(DataFrame.unionByName, stored))

    def table(self, name: str, release: int | None = None) -> DataFrame:
        """A table of a release, by default of the one with the largest number."""
        known = self.commits()
        if release is not None:
            known = known.filter(F.col("release") == release)
        found = known.orderBy(F.desc("release")).first()
        if found is None:
            raise LookupError(f"release {release or ''} is not published below {self.folder}")
        return self.read(found["attempt"], name)
