"""Data-quality reports over deliveries and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtrate.functions.text import (
    count_filled_fields,
    is_blank,
    is_header,
    is_kept,
    season_file_name_ok,
    strip_marker,
)
from courtrate.operators import cleaning, deliveries


def duplicate_lines(current: DataFrame) -> DataFrame:
    """Kept lines repeated verbatim inside a file's current content."""
    kept = current.filter(is_kept(F.col("line")))
    g = kept.groupBy("file_name", "line").agg(
        F.count(F.lit(1)).cast("int").alias("copies"), F.min("line_no").alias("first_line_no")
    )
    return g.filter(F.col("copies") > 1)


def file_quality_report(files: DataFrame, current: DataFrame) -> DataFrame:
    """Per current delivery in ``files``: kinds of lines, parse outcome and the repairs cleaning made.

    ``current`` holds their lines. A file without any has zeros.
    """
    line = F.col("line")
    blank = is_blank(line)
    header = ~blank & is_header(line)
    data = ~blank & ~header
    staged_line = F.concat(F.col("year").cast("string"), F.lit(","), cleaning.clean_line(line))
    rows = current.select(
        "file_name", "league", "year", "line_id", "line",
        blank.alias("_blank"), header.alias("_header"), data.alias("_data"),
        F.when(data, staged_line).alias("_staged"),
        F.when(data, count_filled_fields(strip_marker(line))).otherwise(0).alias("_filled"),
    )
    judged = cleaning.accepted_flag(
        rows.select("file_name", "league", "year", "line_id", "_blank", "_header", "_data", "_filled",
                    F.col("line").alias("_raw"), F.col("_staged").alias("line"))
    )
    d = F.col("_data")
    counts = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("int").alias("lines"),
        F.count(F.when(F.col("_blank"), 1)).cast("int").alias("blank_lines"),
        F.count(F.when(F.col("_header"), 1)).cast("int").alias("header_lines"),
        F.count(F.when(d, 1)).cast("int").alias("data_lines"),
        F.count(F.when(d & F.col("accepted"), 1)).cast("int").alias("accepted"),
        F.count(F.when(d & ~F.col("accepted"), 1)).cast("int").alias("rejected"),
        F.count(F.when(d & F.col("_raw").contains("*"), 1)).cast("int").alias("starred_lines"),
        F.sum("_filled").cast("int").alias("filled_fields"),
        F.count_distinct(F.when(d, F.col("_raw"))).cast("int").alias("_distinct_data"),
    )
    g = files.select("file_name", "league", "year").join(counts, "file_name", "left").fillna(0, counts.columns[1:])
    return g.select(
        "file_name", "league", "year", "lines", "blank_lines", "header_lines", "data_lines",
        "accepted", "rejected", "starred_lines", "filled_fields",
        (F.col("data_lines") - F.col("_distinct_data")).alias("repeated_lines"),
    )


def validate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Check every delivery against its manifest row, judging its lines as if it were current."""
    dl = deliveries.delivery_lines(files, lines)
    line = F.col("line")
    data = is_kept(line)
    staged_line = F.concat(F.col("year").cast("string"), F.lit(","), cleaning.clean_line(line))
    judged = cleaning.accepted_flag(
        dl.select("delivery_id", "league", "year", "line_id", data.alias("_data"),
                  line.startswith("Rk,Player,").alias("_hdr"), F.when(data, staged_line).alias("line"))
    )
    per = judged.groupBy("delivery_id").agg(
        F.count(F.lit(1)).cast("int").alias("received_lines"),
        F.max("_hdr").alias("has_header"),
        F.count(F.when(F.col("_data"), 1)).cast("int").alias("data_lines"),
        F.count(F.when(F.col("_data") & ~F.col("accepted"), 1)).cast("int").alias("rejected_lines"),
    )
    current = deliveries.current_deliveries(files).select("delivery_id", F.lit(True).alias("_cur"))
    base = files.join(current, "delivery_id", "left")
    out = base.join(per, "delivery_id", "left")
    received = F.coalesce(F.col("received_lines"), F.lit(0))
    return out.select(
        "delivery_id", "file_name", "league",
        received.alias("received_lines"),
        "expected_lines",
        F.when(F.col("expected_lines").isNotNull(), received == F.col("expected_lines")).alias("complete"),
        F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header"),
        F.coalesce(F.col("data_lines"), F.lit(0)).alias("data_lines"),
        F.coalesce(F.col("rejected_lines"), F.lit(0)).alias("rejected_lines"),
        F.coalesce(F.col("_cur"), F.lit(False)).alias("is_current"),
        season_file_name_ok(F.col("file_name"), F.col("league")).alias("name_ok"),
    )


def season_summary(current: DataFrame, staged: DataFrame, rated: DataFrame) -> DataFrame:
    """One overview row per season with current content."""
    files = current.groupBy("league", "year").agg(F.count_distinct("file_name").cast("int").alias("files"))
    judged = cleaning.accepted_flag(staged)
    lines = judged.groupBy("league", "year").agg(
        F.count(F.lit(1)).alias("staged_lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted_rows"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected_rows"),
    )
    people = rated.groupBy("league", "year").agg(
        F.count_distinct("name").alias("players"),
        F.count_distinct(F.when(F.col("team") != F.lit("TOT"), F.col("team"))).alias("teams"),
        F.count("nTOT").alias("rated_rows"),
        F.avg("nTOT").alias("mean_nTOT"),
    )
    out = files.join(lines, ["league", "year"], "left").join(people, ["league", "year"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "league", "year", "files",
        F.coalesce("staged_lines", zero).alias("staged_lines"),
        F.coalesce("accepted_rows", zero).alias("accepted_rows"),
        F.coalesce("rejected_rows", zero).alias("rejected_rows"),
        F.coalesce("players", zero).alias("players"),
        F.coalesce("teams", zero).alias("teams"),
        F.coalesce("rated_rows", zero).alias("rated_rows"),
        "mean_nTOT",
    )
