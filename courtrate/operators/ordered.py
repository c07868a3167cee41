"""Ordered calculations within keys, exact and spread over tasks at every size.

A window over a whole key puts all of its rows in one task. Here rows are
ordered inside smaller groups of their key, and a table with one row per group
carries counts, sums and last values from each group to the next. A career's
groups are its seasons; a season's ranks are grouped by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrate.plans.joins import write_intermediate

# Groups per unit of a ranked value. Rating totals lie between -9 and 9.
BINS_PER_UNIT = 1000


def _ascending(columns) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _attach(rows: DataFrame, table: DataFrame, on) -> DataFrame:
    """Add the other columns of ``table``, which has one row for each value of ``on``, NULLs included."""
    table = table.withColumnsRenamed({c: f"_on_{c}" for c in on})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in on])
    return rows.join(table, same).drop(*[f"_on_{c}" for c in on])


def previous_values(df: DataFrame, keys, groups, order, values) -> DataFrame:
    """Add ``_prev_<v>`` for each value and ``_first``, whether a row is the first of its key.

    Rows of a key are ordered by ``groups``, then by ``order``, which must make
    rows unique within a group. Only the first and last row of each group are
    ordered along the whole key; all others find their predecessor in the group.
    """
    part = [*keys, *groups]
    inside = Window.partitionBy(*part).orderBy(*_ascending(order))
    rows = df.withColumns(
        {
            "_at": F.row_number().over(inside),
            "_ends": F.lead(F.lit(True)).over(inside).isNull(),
            **{f"_prev_{v}": F.lag(v).over(inside) for v in values},
        }
    )
    starts = F.col("_at") == 1
    rows = rows.withColumn("_within", F.when(~starts & ~F.col("_ends"), F.struct(*groups)))
    along = Window.partitionBy(*keys, "_within").orderBy(*_ascending(groups), "_at")
    return rows.withColumns(
        {
            **{f"_prev_{v}": F.when(starts, F.lag(v).over(along)).otherwise(F.col(f"_prev_{v}")) for v in values},
            "_first": starts & F.lag(F.lit(True)).over(along).isNull(),
        }
    ).drop("_at", "_ends", "_within")


def rank_in_groups(df: DataFrame, keys, value: str) -> DataFrame:
    """Add ``_smaller``, the rows of the key with a smaller value, and ``_n``, all rows of the key.

    Equal values are counted before they are ordered, so ties cost nothing.
    """
    keys = list(keys)
    last_bin = F.lit(1 << 62)  # NaN sorts behind all numbers
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_rows")).withColumn(
        "_bin", F.when(F.isnan(value), last_bin).otherwise(F.floor(F.col(value) * BINS_PER_UNIT))
    )
    earlier = (Window.unboundedPreceding, -1)
    bins = counts.groupBy(*keys, "_bin").agg(F.sum("_rows").alias("_rows"))
    below = bins.select(
        *keys, "_bin",
        F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_bin").rowsBetween(*earlier)).alias("_below"),
        F.sum("_rows").over(Window.partitionBy(*keys)).alias("_n"),
    )
    in_bin = Window.partitionBy(*keys, "_bin").orderBy(value).rowsBetween(*earlier)
    ranks = _attach(counts.withColumn("_inside", F.sum("_rows").over(in_bin)), below, [*keys, "_bin"])
    smaller = F.coalesce("_below", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return _attach(df, ranks.select(*keys, value, smaller.alias("_smaller"), "_n"), [*keys, value])


def running_in_order(df: DataFrame, keys, groups, order, sum_col: str, avg_col: str, span: int = 3) -> DataFrame:
    """Add ``_row`` (from 1), ``_running`` and ``_rolling`` per key, ordered as in ``previous_values``.

    ``_running`` is the sum of ``sum_col`` so far, ``_rolling`` the mean of
    ``avg_col`` over the last ``span`` rows. Both skip NULLs.
    """
    part = [*keys, *groups]
    inside = Window.partitionBy(*part).orderBy(*_ascending(order))
    recent = F.collect_list(F.struct(F.col(avg_col).alias("v"))).over(inside.rowsBetween(1 - span, 0))
    so_far = F.sum(sum_col).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    rows = df.withColumns({"_at": F.row_number().over(inside), "_sum": so_far, "_recent": recent})
    totals = rows.groupBy(*part).agg(
        F.count("*").alias("_rows"), F.sum(sum_col).alias("_total"), F.max_by("_recent", "_at").alias("_tail")
    )
    along = Window.partitionBy(*keys).orderBy(*_ascending(groups))
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *part,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_total").over(before).alias("_sum_before"),
        # Every group has a row, so the last span - 1 groups hold enough of them.
        F.flatten(F.collect_list("_tail").over(along.rowsBetween(1 - span, -1))).alias("_tails"),
    )
    joined = _attach(rows, carried, part).withColumn("_recent", F.concat("_tails", "_recent"))
    window = F.slice("_recent", F.greatest(F.size("_recent") - span + 1, F.lit(1)), span)
    known = F.filter(F.transform(window, lambda x: x["v"]), lambda v: v.isNotNull())
    return (
        joined.withColumn("_known", known)
        .withColumns(
            {
                "_row": (F.col("_rows_before") + F.col("_at")).cast("int"),
                "_running": F.coalesce(F.col("_sum_before") + F.col("_sum"), "_sum_before", "_sum"),
                "_rolling": F.try_divide(F.aggregate("_known", F.lit(0.0), lambda total, v: total + v), F.size("_known")),
            }
        )
        .drop("_at", "_sum", "_recent", "_rows_before", "_sum_before", "_tails", "_known")
    )


def rank_from_top(df: DataFrame, keys, value: str) -> DataFrame:
    """Add ``rank``: one more than the rows of the key with a larger value. Equal values share it.

    Values may have any range: Spark samples them and cuts them into ranges of
    similar size, so even the rows of a single key are ranked by many tasks.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("_rows"))
    ranges = counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id())
    ranges = write_intermediate(ranges, "value-ranges")  # read twice, and sampled ranges can differ
    earlier = (Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*keys, "_range").agg(F.sum("_rows").alias("_rows"))
    above = sizes.select(
        *keys, "_range", F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.desc("_range")).rowsBetween(*earlier)).alias("_above")
    )
    inside = F.sum("_rows").over(Window.partitionBy(*keys, "_range").orderBy(F.desc(value)).rowsBetween(*earlier))
    ranked = _attach(ranges.withColumn("_inside", inside), above, [*keys, "_range"])
    rank = (F.coalesce("_above", F.lit(0)) + F.coalesce("_inside", F.lit(0)) + 1).alias("rank")
    return _attach(df, ranked.select(*keys, value, rank), [*keys, value])
