"""Put records into shards through a fixed number of virtual slots.

A record's slot depends only on its key. A small versioned table maps slots to
shards: to rebalance or to add a shard, the map is edited and only the moved
slots' records change place. Slot sizes are summed on the cluster; the packing
works on one row per slot, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtrate.llm.text import let

SLOTS = 4096
# Bytes a record takes besides its text: its length field.
RECORD_OVERHEAD = 8


def record_size(text: Column) -> Column:
    """Bytes of a record: its UTF-8 text, if any, and the length field."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("bigint")


def slot_of(key: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Rows and bytes of each virtual slot, from ``virtual_slot`` and ``size``."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def edit_slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """The next version of the slot map: ``version, virtual_slot, shard, bytes, rows``.

    While all shards lie within ``slack`` of the mean size, every slot stays in
    its shard. Otherwise slots are taken from the largest to the smallest: one
    stays while its shard is not above the mean, or else goes to the smallest
    shard, as do slots without a shard. Without a current map this packs all
    slots anew as version 1. With an empty corpus the map is empty.
    """
    if current is None:
        slots = sizes.withColumn("shard", F.lit(None).cast("int")).withColumn("version", F.lit(0))
    else:
        slots = sizes.join(current.select("virtual_slot", "shard", "version"), "virtual_slot", "left")
    load = F.sum("bytes").over(Window.partitionBy("shard"))
    slots = slots.withColumn("load", F.when(F.col("shard").isNotNull(), load))
    mean = F.sum("bytes") / shards
    even = (F.max("load") <= (1 + slack) * mean) & (F.min("load") >= (1 - slack) * mean)
    even &= (F.count_distinct("shard") == shards) & (F.max("shard") < shards)
    state = slots.agg(
        F.array_sort(
            F.collect_list(F.struct((-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "rows", "shard"))
        ).alias("slots"),
        F.when(even, F.sum("bytes")).otherwise(mean).alias("limit"),
        (F.coalesce(F.max("version"), F.lit(0)) + 1).alias("version"),
    )
    start = F.struct(
        F.array_repeat(F.lit(0).cast("bigint"), shards).alias("loads"),
        F.array().cast("array<int>").alias("placed"),
    )

    def place(done: Column, slot: Column) -> Column:
        smallest = F.array_position(done.loads, F.array_min(done.loads)).cast("int") - 1
        stays = (slot.shard < shards) & (F.get(done.loads, slot.shard) + slot.bytes <= F.col("limit"))
        return let(
            F.when(stays, slot.shard).otherwise(smallest),
            lambda to: F.struct(
                F.transform(done.loads, lambda load, i: load + F.when(i == to, slot.bytes).otherwise(0)).alias("loads"),
                F.concat(done.placed, F.array(to)).alias("placed"),
            ),
        )

    placed = state.withColumn("placed", F.aggregate("slots", start, place, lambda done: done.placed))
    return placed.select("version", F.explode(F.arrays_zip("slots", "placed")).alias("x")).select(
        "version", "x.slots.virtual_slot", F.col("x.placed").alias("shard"), "x.slots.bytes", "x.slots.rows"
    )


def next_slot_map(sizes: DataFrame, shards: int, path: str) -> DataFrame:
    """Edit the latest version of the slot map stored at ``path``, and store the result as the next one.

    All versions stay in the folder. The first call starts the map.
    """
    spark = sizes.sparkSession
    schema = "version int, virtual_slot int, shard int, bytes bigint, rows bigint"

    def latest() -> DataFrame | None:
        try:
            versions = spark.read.schema(schema).parquet(path)
        except AnalysisException:  # no map yet
            return None
        return versions.filter(F.col("version") == (versions.agg(F.max("version")).first()[0] or 0))

    # One task writes a version, as one file that appears whole or not at all.
    edit_slot_map(sizes, shards, latest()).coalesce(1).write.mode("append").parquet(path)
    return latest()


def assign_shards(records: DataFrame, slot_map: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless position in its shard from 0.

    Positions follow the virtual slots and, within them, the key. Each task
    numbers the records of single virtual slots, never of a whole shard. Columns
    of the records named ``shard`` or ``slot`` are replaced; all others are kept.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct("shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    starts = slot_map.select("virtual_slot", place.alias("_place"))
    within = Window.partitionBy("virtual_slot").orderBy(key)
    return (
        records.drop("shard", "slot")
        .withColumn("_number", F.row_number().over(within))
        .join(starts, "virtual_slot")
        .withColumns({"shard": F.col("_place.shard"), "slot": F.col("_place.start") + F.col("_number") - 1})
        .drop("_place", "_number")
    )
