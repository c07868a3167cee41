"""Delivery bookkeeping: which delivery of a file is current, and its lines.

A file name can be delivered several times; the delivery with the latest
``delivered_at`` (ties: the larger ``delivery_id``) is the file's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtrate.functions.text import season_year_from_file_name
from courtrate.plans.joins import join_small


def file_seasons(files: DataFrame) -> DataFrame:
    """Add ``year``, read from the file name, to each delivery row."""
    return files.withColumn("year", season_year_from_file_name(F.col("file_name"), F.col("league")))


def current_deliveries(files: DataFrame) -> DataFrame:
    """One row per file name: its current delivery, with league and season year.

    A grouped ``max_by`` keeps the aggregation partial (map-side), so a file
    name delivered many times never concentrates rows in one task.
    """
    order = F.struct(F.col("delivered_at"), F.col("delivery_id"))
    current = files.groupBy("file_name").agg(
        F.max_by(F.struct("delivery_id", "league", "delivered_at"), order).alias("c")
    )
    return file_seasons(
        current.select(
            "file_name",
            F.col("c.delivery_id").alias("delivery_id"),
            F.col("c.league").alias("league"),
            F.col("c.delivered_at").alias("delivered_at"),
        )
    )


def delivery_order(files: DataFrame) -> DataFrame:
    """Number each file's deliveries in arrival order and link each to its predecessor.

    Adds ``delivery_rank`` (1 = first) and ``previous_delivery_id``.  Deliveries
    of one file are few, so the window over file name is small per key.
    """
    w = Window.partitionBy("file_name").orderBy("delivered_at", "delivery_id")
    return files.withColumn("delivery_rank", F.row_number().over(w)).withColumn(
        "previous_delivery_id", F.lag("delivery_id").over(w)
    )


def current_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of every file's current delivery, tagged with file name and season year.

    Columns: ``line_id, delivery_id, file_name, league, year, line_no, line``.
    The per-file table is joined by size check: broadcast while it is small,
    a shuffle join beyond.
    """
    current = current_deliveries(files).select("delivery_id", "file_name", "year")
    return join_small(
        lines.select("line_id", "delivery_id", "league", "line_no", "line"), current, "delivery_id"
    ).select("line_id", "delivery_id", "file_name", "league", "year", "line_no", "line")


def delivery_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every delivered line with its delivery's file name and season year (all deliveries)."""
    meta = file_seasons(files).select("delivery_id", "file_name", "year")
    return join_small(lines.select("line_id", "delivery_id", "league", "line_no", "line"), meta, "delivery_id")


def line_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of each exact line text per delivery (partial aggregation)."""
    return lines.groupBy("delivery_id", "line").agg(F.count(F.lit(1)).alias("n"))


def multiset_diff(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (delivery_id, previous_delivery_id) pair, line texts whose counts differ.

    ``pairs`` has ``delivery_id`` and ``previous_delivery_id``.  Returns
    ``delivery_id, line, n_cur, n_prev`` for every text whose count differs.
    Counts are aggregated per delivery first, so the join carries one row per
    distinct text, never the raw lines.
    """
    counts = line_counts(lines)
    cur = join_small(counts, pairs.select("delivery_id"), "delivery_id").withColumnRenamed("n", "n_cur")
    prev = join_small(
        counts.withColumnRenamed("delivery_id", "previous_delivery_id"),
        pairs.select("delivery_id", "previous_delivery_id"),
        "previous_delivery_id",
    ).select("delivery_id", "line", F.col("n").alias("n_prev"))
    both = cur.join(prev, ["delivery_id", "line"], "full_outer")
    both = both.select(
        "delivery_id", "line",
        F.coalesce("n_cur", F.lit(0)).alias("n_cur"), F.coalesce("n_prev", F.lit(0)).alias("n_prev"),
    )
    return both.filter(F.col("n_cur") != F.col("n_prev"))


def delivery_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines each re-delivery added or removed relative to the delivery before it."""
    pairs = delivery_order(files).filter(F.col("previous_delivery_id").isNotNull()).select(
        "delivery_id", "previous_delivery_id", "file_name"
    )
    diff = multiset_diff(pairs, lines)
    diff = join_small(diff, pairs, "delivery_id")
    change = F.when(F.col("n_cur") > F.col("n_prev"), F.lit("added")).otherwise(F.lit("removed"))
    copies = F.abs(F.col("n_cur") - F.col("n_prev")).cast("int")
    return diff.select("file_name", "delivery_id", "previous_delivery_id", change.alias("change"), "line", copies.alias("copies"))


def upsert_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file name: deliveries, current and previous delivery, and what replacing changed.

    ``status`` is ``new`` (one delivery), ``identical`` (same lines in the same
    order as the previous delivery) or ``replaced``; ``lines_added`` and
    ``lines_removed`` compare the two as multisets of exact text.
    """
    ordered = delivery_order(files)
    w_count = files.groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("deliveries"))
    ranked = ordered.join(w_count, "file_name")
    latest = ranked.filter(F.col("delivery_rank") == F.col("deliveries")).select(
        "file_name", "league", "deliveries",
        F.col("delivery_id").alias("current_delivery_id"),
        "previous_delivery_id",
    )
    pairs = latest.filter(F.col("previous_delivery_id").isNotNull()).select(
        F.col("current_delivery_id").alias("delivery_id"), "previous_delivery_id"
    )
    diff = multiset_diff(pairs, lines)
    sums = diff.groupBy("delivery_id").agg(
        F.sum(F.greatest(F.col("n_cur") - F.col("n_prev"), F.lit(0))).cast("int").alias("lines_added"),
        F.sum(F.greatest(F.col("n_prev") - F.col("n_cur"), F.lit(0))).cast("int").alias("lines_removed"),
    )
    # Same text at the same line_no on both sides, and the same number of lines.
    cur_seq = join_small(lines.select("delivery_id", "line_no", "line"), pairs.select("delivery_id"), "delivery_id")
    prev_seq = join_small(
        lines.select(F.col("delivery_id").alias("previous_delivery_id"), "line_no", F.col("line").alias("prev_line")),
        pairs,
        "previous_delivery_id",
    ).select("delivery_id", "line_no", "prev_line")
    seq = cur_seq.join(prev_seq, ["delivery_id", "line_no"], "full_outer")
    mismatch = seq.groupBy("delivery_id").agg(
        F.count(F.when(~F.coalesce(F.col("line") == F.col("prev_line"), F.lit(False)), 1)).alias("_diff")
    )
    report = (
        latest.join(sums, latest.current_delivery_id == sums.delivery_id, "left").drop("delivery_id")
        .join(mismatch, latest.current_delivery_id == mismatch.delivery_id, "left").drop("delivery_id")
    )
    status = (
        F.when(F.col("previous_delivery_id").isNull(), F.lit("new"))
        .when(F.coalesce(F.col("_diff"), F.lit(0)) == 0, F.lit("identical"))
        .otherwise(F.lit("replaced"))
    )
    return report.select(
        "file_name", "league", "deliveries", "current_delivery_id", "previous_delivery_id",
        status.alias("status"),
        F.coalesce("lines_added", F.lit(0)).alias("lines_added"),
        F.coalesce("lines_removed", F.lit(0)).alias("lines_removed"),
    )


def season_coverage(files: DataFrame) -> DataFrame:
    """Per league, the seasons missing strictly between its first and last delivered season."""
    seasons = file_seasons(files).select("league", "year").filter(F.col("year").isNotNull()).distinct()
    span = seasons.groupBy("league").agg(F.min("year").alias("lo"), F.max("year").alias("hi"))
    every = span.select("league", F.explode(F.sequence("lo", "hi")).alias("year"))
    return every.join(seasons, ["league", "year"], "left_anti")
