"""Find benchmark passages in documents by winnowed fingerprints.

A *window* is ``window`` consecutive words of a benchmark item, or the whole
item where it is shorter. Every window is represented by the smallest hash of
the word ``gram``-grams inside it, so a document that contains the window has
the same fingerprint. That gives a guarantee: no shared window is missed.

1. Document fingerprints are joined with benchmark fingerprints.
2. In documents with a hit, the windows behind the shared fingerprints are
   compared word for word with the benchmark's windows.

Texts without words, and null texts, have no windows. Rows that share a
document id are reported as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.llm.tables import stored
from courtrate.llm.text import ALPHANUMERIC, let, lower_ascii, ngram_hashes, run_at, starts, words

WINDOW = 10
GRAM = 5


def window_fingerprints(items: Column, length: int, gram: int) -> Column:
    """For each start of a ``length``-word window, the smallest gram hash inside it."""
    gram = min(gram, length)
    grams = length - gram + 1
    return let(
        ngram_hashes(items, gram),
        lambda hashes: F.transform(starts(hashes, grams), lambda s: F.array_min(F.array(*run_at(hashes, s, grams)))),
    )


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Distinct windows of the benchmark: ``length, phrase, fingerprint, items``."""
    items = benchmark.select("item_id", words(lower_ascii(F.col("text")), ALPHANUMERIC).alias("words"))
    whole = F.array("words")
    windows = let(
        F.col("words"), lambda w: F.transform(starts(w, window), lambda s: F.array(*run_at(w, s, window)))
    )
    phrases = items.filter(F.size("words") > 0).select(
        "item_id", F.explode(F.when(F.size("words") < window, whole).otherwise(windows)).alias("window")
    ).withColumn("length", F.size("window"))
    fingerprint = F.coalesce(
        *[
            F.when(F.col("length") == n, F.element_at(window_fingerprints(F.col("window"), n, gram), 1))
            for n in range(1, window + 1)
        ]
    )
    return phrases.groupBy("length", "window").agg(F.collect_set("item_id").alias("items")).select(
        "length", F.array_join("window", " ").alias("phrase"), fingerprint.alias("fingerprint"), "items"
    )


def split_words(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", words(lower_ascii(F.col("text")), ALPHANUMERIC).alias("words"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Per document that holds a benchmark window: ``doc_id, spans, items``, as in ``find_contamination``."""
    known = benchmark_windows(benchmark, window, gram)
    # At most one value for each possible window length.
    lengths = sorted(r.length for r in known.select("length").distinct().collect())
    texts = split_words(docs)
    if not lengths:
        return texts.filter(F.lit(False)).select(
            "doc_id",
            F.array().cast("array<struct<start:int,length:int>>").alias("spans"),
            F.array().cast(known.schema["items"].dataType).alias("items"),
        )

    def tagged(length: int) -> Column:
        distinct = let(F.col("words"), lambda w: F.array_distinct(window_fingerprints(w, length, gram)))
        return F.transform(distinct, lambda h: F.struct(F.lit(length).alias("length"), h.alias("fingerprint")))

    prints = texts.select("doc_id", F.explode(F.concat(*[tagged(n) for n in lengths])).alias("print"))
    shared = (
        prints.select("doc_id", "print.length", "print.fingerprint")
        .join(known.select("length", "fingerprint").distinct(), ["length", "fingerprint"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("length", "fingerprint")).alias("shared"))
    )
    # Once stored, Spark knows how few documents these are, and moves only their texts.
    shared = stored(shared, "shared-windows")

    def candidates(length: int) -> Column:
        """Windows of the document whose fingerprint the benchmark shares."""
        hits = F.transform(
            F.filter("shared", lambda p: p["length"] == length), lambda p: p["fingerprint"]
        )
        return let(
            F.struct(F.col("words").alias("words"), hits.alias("hits")),
            lambda x: F.filter(
                F.transform(
                    window_fingerprints(x.words, length, gram),
                    lambda h, i: F.when(
                        F.array_contains(x.hits, h),
                        F.struct(
                            i.alias("start"),
                            F.lit(length).alias("length"),
                            F.concat_ws(" ", *run_at(x.words, i, length)).alias("phrase"),
                        ),
                    ),
                ),
                lambda c: c.isNotNull(),
            ),
        )

    windows = texts.join(shared, "doc_id").select(
        "doc_id", F.explode(F.concat(*[candidates(n) for n in lengths])).alias("w")
    )
    return (
        windows.select("doc_id", "w.*")
        .join(known.select("length", "phrase", "items"), ["length", "phrase"])
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Per document: ``doc_id, n_words, spans, items``.

    ``spans`` lists the matching windows as (start, length) in words from 0,
    ``items`` the ids of the benchmark items they belong to.
    """
    hits = stored(benchmark_hits(docs, benchmark, window, gram), "benchmark-hits")
    counts = split_words(docs).groupBy("doc_id").agg(F.max(F.size("words")).alias("n_words"))
    nothing = [F.array().cast(hits.schema[c].dataType) for c in ("spans", "items")]
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("spans", nothing[0]).alias("spans"), F.coalesce("items", nothing[1]).alias("items")
    )


def count_covered(spans: Column) -> Column:
    """The number of distinct words that (start, length) spans cover."""
    return F.size(
        F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s.start, s.start + s["length"] - 1))))
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with their columns unchanged."""
    dirty = stored(benchmark_hits(docs, benchmark, window).select("doc_id"), "contaminated-documents")
    return docs.join(dirty, "doc_id", "left_anti").select(docs.columns)
