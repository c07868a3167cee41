"""Raw season CSV files as landing tables.

Season files named ``leagues_<league>_<year>_per_game_per_game<suffix>.csv``
are read from a folder (local or any Hadoop file system) into the same
``season_files`` / ``season_lines`` shape the jobs take, so a folder of raw
files runs through every job.  Each file becomes one delivery, delivered at
its modification time.  Files are read whole (season files are small) so
line numbers stay exact; many files are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.functions.text import season_year_from_file_name
from courtrate.sources.tables import Landing

SEASON_FILE_GLOB = "leagues_*_[0-9][0-9][0-9][0-9]_*.csv"
_NAME = r"^leagues_(.+?)_([0-9]{4})_.*\.csv$"


def league_of_file() -> Column:
    """The league code of a season file.

    It is the name of the file's folder where the file name repeats it, so a code
    may itself look like ``A_1999_B``. In other folders the name alone must tell.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder, name = F.element_at(F.split(path, "/"), -2), F.col("_metadata.file_name")
    repeated = F.startswith(name, F.concat(F.lit("leagues_"), folder, F.lit("_")))
    return F.when(repeated, folder).otherwise(F.regexp_extract(name, _NAME, 1))


def read_raw_lines(spark: SparkSession, folder: str, pattern: str = SEASON_FILE_GLOB) -> DataFrame:
    """One row per text line: ``file_name, league, delivered_at, size_bytes, line_no, line``, numbered from 1."""
    whole = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .text(folder, wholetext=True)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            league_of_file().alias("league"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.col("_metadata.file_size").alias("size_bytes"),
            "value",
        )
    )
    lines = whole.select(
        "file_name", "league", "delivered_at", "size_bytes",
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
    )
    return lines.select("file_name", "league", "delivered_at", "size_bytes", (F.col("pos") + 1).alias("line_no"), "line")


def read_season_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of all season files below a folder: ``line_id, league, year, line``.

    Large files are split over tasks, so ``line_id`` only tells lines of one read
    apart; store the result before it is used twice.
    """
    lines = spark.read.option("pathGlobFilter", SEASON_FILE_GLOB).option("recursiveFileLookup", True).text(folder)
    tagged = lines.select(
        F.monotonically_increasing_id().alias("line_id"),
        league_of_file().alias("league"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
    year = season_year_from_file_name(F.col("file_name"), F.col("league"))
    return tagged.select("line_id", "league", year.alias("year"), "line")


def landing_from_files(spark: SparkSession, folder: str, pattern: str = SEASON_FILE_GLOB) -> Landing:
    """Landing tables built from a folder of raw season files.

    ``delivery_id`` and ``line_id`` are hashes of the file name (and modification
    time, and line number), stable across reads of unchanged files.
    """
    raw = read_raw_lines(spark, folder, pattern).withColumn("delivery_id", F.xxhash64("file_name", "delivered_at"))
    files = raw.groupBy("delivery_id", "file_name", "league", "delivered_at", "size_bytes").agg(
        F.count(F.lit(1)).cast("int").alias("expected_lines")
    ).withColumn("uploader", F.lit(None).cast("string"))
    lines = raw.select(
        F.xxhash64("file_name", "delivered_at", "line_no").alias("line_id"),
        "delivery_id", "league", F.col("line_no").cast("int").alias("line_no"), "line",
    )
    return Landing(files=files, lines=lines)
