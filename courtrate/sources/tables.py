"""Readers of the landing tables.

``season_files`` has one row per delivery of a season file, ``season_lines`` one
row per text line of a delivery, and ``rating_categories`` the rated categories.
All readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from courtrate.schema import BASKETBALL_CATEGORIES, categories_from_table

SEASON_FILES = "season_files"
SEASON_LINES = "season_lines"
RATING_CATEGORIES = "rating_categories"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass
class Landing:
    """The landing tables of one data folder."""

    files: DataFrame
    lines: DataFrame
    categories_table: DataFrame | None = None

    def categories(self):
        if self.categories_table is None:
            return BASKETBALL_CATEGORIES
        return categories_from_table(self.categories_table)


def read_landing(spark: SparkSession, data_dir: str, with_categories: bool = True) -> Landing:
    """Load ``season_files``, ``season_lines`` and (optionally) ``rating_categories``."""
    return Landing(
        files=read_table(spark, data_dir, SEASON_FILES),
        lines=read_table(spark, data_dir, SEASON_LINES),
        categories_table=read_table(spark, data_dir, RATING_CATEGORIES) if with_categories else None,
    )
