"""Turn raw documents into sharded training data.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, works
on every document that the step before kept, and returns a DataFrame. All but
the last return the columns of the documents. ``run`` stores each result and
reads it back, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.llm import contamination, mixing, near_duplicates, ranking, sharding
from courtrate.llm.tables import read_table, stored
from courtrate.session import source_tag, state_path

SHARDS = 24


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that rank below the cut learned from quality labels."""
    return ranking.keep_good(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with similar five-word shingles."""
    return near_duplicates.remove_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return contamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, until the mix has its weights."""
    whole = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    return mixing.draw_documents(whole, mixing.plan_mix(docs)).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``size``, ``virtual_slot``, ``shard`` and ``slot``, its place there.

    A column that the documents have under one of these names is kept as ``document_<name>``.
    """
    records = docs.select(
        "doc_id",
        sharding.record_size(F.col("text")).alias("size"),
        sharding.slot_of(F.col("doc_id")).alias("virtual_slot"),
        F.struct("*").alias("document"),
    )
    path = state_path(spark, "corpus", f"pipeline-slot-map-{source_tag(folder)}")
    slot_map = sharding.next_slot_map(sharding.slot_sizes(records), SHARDS, path)
    added = ["size", "virtual_slot", "shard", "slot"]
    kept = [F.col(f"document.`{c}`").alias(f"document_{c}" if c in added else c) for c in docs.columns]
    return sharding.assign_shards(records, slot_map).select(*kept, *added)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
