"""The shared intermediates of one data folder, built lazily and reused.

Every query over a data folder starts from the same chain: current deliveries,
staged lines, parsed rows, scored rows, career deltas.  ``Panel`` builds each
step once per instance.  Parsed rows are written once as Parquet in the shared
checkpoint folder, so the scoring passes read them back (only the columns
they need) instead of re-parsing raw text.  Scores are worked out from these
rows and the season statistics whenever they are read: storing all score
columns takes many times the space of the input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.operators import careers, cleaning, deliveries, scoring
from courtrate.plans.joins import write_intermediate
from courtrate.schema import rated_columns
from courtrate.sources.tables import Landing, read_landing


def landing_fingerprint(landing: Landing) -> str:
    """Identity of a landing snapshot: its manifest, as deliveries are immutable, and its rating categories."""
    row = landing.files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("delivery_id", "file_name", "delivered_at").cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    return f"{row['n']}:{row['h']}:{landing.categories()}"


class Panel:
    """Intermediates of one landing folder, or of given landing tables (``landing=``).

    ``Panel.of(spark, folder)`` returns the panel already built in this session
    for the folder when its deliveries and categories are unchanged, so a suite of
    reports over one landing snapshot parses and scores it once.
    """

    _built: dict = {}

    def __init__(self, spark: SparkSession, data_dir: str | None = None, landing=None):
        self.spark = spark
        self.data_dir = data_dir
        if landing is not None:
            self.__dict__["landing"] = landing

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Panel":
        fresh = cls(spark, data_dir)
        fingerprint = landing_fingerprint(fresh.landing)
        key = (spark.sparkContext.applicationId, data_dir)
        known = cls._built.get(key)
        if known is not None and known[0] == fingerprint:
            return known[1]
        cls._built[key] = (fingerprint, fresh)
        return fresh

    @cached_property
    def landing(self):
        return read_landing(self.spark, self.data_dir)

    @cached_property
    def categories(self):
        return self.landing.categories()

    @cached_property
    def current(self) -> DataFrame:
        """Lines of each file's current delivery, with file name and year."""
        return deliveries.current_lines(self.landing.files, self.landing.lines)

    @cached_property
    def staged(self) -> DataFrame:
        return cleaning.stage_lines(self.current)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed rows, written once as Parquet; the scoring passes read only the columns they need."""
        return write_intermediate(cleaning.parse_lines(self.staged), "parsed")

    @cached_property
    def rejects(self) -> DataFrame:
        return cleaning.reject_lines(self.staged)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score_seasons(self.parsed, self.categories)

    @cached_property
    def rated(self) -> DataFrame:
        return self.scored.select(*rated_columns(self.categories))

    @cached_property
    def deltas(self) -> DataFrame:
        return careers.career_deltas(self.rated)
