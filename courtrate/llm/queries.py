"""The corpus operators applied to a folder of corpus tables.

Every function takes ``(spark, folder)`` and returns a DataFrame with one row
per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtrate.llm import (
    contamination,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality_rules,
    ranking,
    repeats,
    sharding,
    token_files,
    whitening,
)
from courtrate.llm.tables import read_table, scratch_path
from courtrate.llm.vectors import is_finite
from courtrate.session import source_tag, state_path

SHARDS = 24


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat ten or more consecutive words of a benchmark item.

    ``items_sha256`` is the digest of the item ids found, sorted as text and
    joined by commas.
    """
    found = contamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = contamination.count_covered(F.col("spans")).cast("bigint")
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count text defects and keep documents that read like the trusted ones.

    Trusted are the documents labelled as good and not toxic.
    """
    labels = read_table(spark, folder, "labels")
    trusted = labels.filter("quality = 1 AND toxic = 0")
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents"), trusted)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place documents in 24 shards of near-equal bytes through fixed virtual slots.

    The slot map of a folder is stored: later runs edit it, so that few documents
    change their shard when the folder has grown.
    """
    docs = read_table(spark, folder, "documents")
    records = docs.select(
        "doc_id",
        sharding.record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        sharding.slot_of(F.col("doc_id")).alias("virtual_slot"),
    )
    path = state_path(spark, "corpus", f"slot-map-{source_tag(folder)}")
    slot_map = sharding.next_slot_map(sharding.slot_sizes(records), SHARDS, path)
    placed = sharding.assign_shards(records, slot_map)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are at least 85 % alike."""
    found = near_duplicates.find_near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)
    return found.withColumn("n_shingles", F.col("n_shingles").cast("bigint"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of 3-word shingles differ in at most three bits."""
    found = fingerprints.group_by_fingerprint(read_table(spark, folder, "documents"), shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The stream of documents that mixes all sources, one row per document and pass.

    Small sources are read up to twice, and every document at least once.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs)
    return mixing.draw_documents(docs, plan).select(
        "doc_id", "source", mixing.count_tokens(F.col("text")).alias("n_tokens"), "mix_pass", "mix_order", "mix_block"
    )


def document_fold(folds: int) -> Column:
    """The fold of a document for held-out judgement, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = document_fold(4) == 2
    model = language.learn_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; labels of a fifth of the documents are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = document_fold(5) == 0
    learned = ranking.learn_ranking(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), learned.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ranking.CUT_SCORE).cast("int"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document, and their labels.

    ``score`` is 1 where a phrase stands in the text, else the best containment
    of a notice in it.
    """
    found = licenses.scan_licenses(read_table(spark, folder, "documents"))
    labels = F.array_union("phrase_labels", F.transform("notices", lambda n: n.label))
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n.containment)), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").cast("bigint").alias("first_word"),
        F.array_max("places").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )


def token_file_index(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenise all documents into files and report each one's place and checksum in them.

    ``tokenizer`` is the path of a tokenizer file, by default byte_bpe_50k.json in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, vocabulary)
    found = token_files.ids_checksum(token_files.read_tokens(spark, path))
    return found.withColumn("n_tokens", F.col("n_tokens").cast("bigint"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after 50-byte strings of earlier documents are cut out."""
    found = repeats.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select(
        "doc_id",
        "n_bytes",
        removed.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 leading components of the distinct ones, one row per component.

    Components are taken in steps of 1/64 above a million, so that all are positive
    whole numbers.
    """
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000)
    rows = read_table(spark, folder, "embeddings").filter(is_finite(F.col("embedding")))
    return whitening.whiten(rows.select("vec_id", steps.alias("vector")))
