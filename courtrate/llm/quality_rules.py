"""Rule-based text quality: counted defects and an n-gram likelihood ratio.

The likelihood ratio compares two multinomials over hashed word 1- and 2-grams:
one of trusted documents, one of the whole corpus. A document's score is the
mean log ratio of its n-grams, so its length does not matter. The least score to
keep a document follows from the scores of all trusted documents. Texts without
words, and null texts, have no score and fail the rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.llm.tables import stored
from courtrate.llm.text import WHITESPACE, let, ngram_hashes, words

BUCKETS = 1 << 14
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# The share of trusted documents that counts as outliers when the least score is set.
OUTLIERS = 0.001


def repeated_words(items: Column, n: int = 3) -> Column:
    """How many words lie in an ``n``-word window that occurs twice or more."""

    def covered(hashes: Column) -> Column:
        # Windows sorted by hash: equal neighbours are the repeated ones.
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        repeated = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, i: (x.hash == F.get(s, i - 1).hash) | (x.hash == F.get(s, i + 1).hash),
            ),
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.sequence(x["at"], x["at"] + n - 1))))
        )

    return let(
        ngram_hashes(items, n),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)),
    )


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def rule_counts(docs: DataFrame) -> DataFrame:
    """Add ``words`` and the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("words", words(F.col("text"), WHITESPACE)).withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.char_length(F.array_join("words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_dup_lines": repeated_lines(F.col("text")).cast("bigint"),
            "n_repeat_words": let(F.transform("words", lambda w: F.xxhash64(w)), lambda w: repeated_words(w)).cast("bigint"),
        }
    )


def breaks_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def ngram_buckets(text: Column, buckets: int = BUCKETS) -> Column:
    """The hash bucket of every word of a text and of every pair of neighbouring words."""
    hashes = F.transform(words(text, WHITESPACE), lambda w: F.xxhash64(w))
    grams = let(hashes, lambda h: F.concat(h, ngram_hashes(h, 2)))
    return F.transform(grams, lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Log ratio of trusted to corpus frequency for each of the n-gram buckets.

    ``trusted`` holds the ``doc_id`` of trusted documents. Counts cover all
    documents, and add-one smoothing covers buckets that trusted documents lack.
    Without trusted documents all ratios are 0.
    """
    # Labels grow with the corpus, so this is a shuffle join at every size.
    marks = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True)).hint("merge")
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    grams = marked.select("trusted", F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("trusted").alias("target")).collect()
    corpus, target = sum(r.corpus for r in counts), sum(r.target for r in counts)
    ratios = [0.0] * buckets
    for r in counts if target else []:
        share = (r.target + 1) / (target + buckets)
        ratios[r.bucket] = math.log(share / ((r.corpus + 1) / (corpus + buckets)))
    return ratios


def least_score(judged: DataFrame, trusted: DataFrame) -> float:
    """The score a document needs, from all trusted documents that break no rule.

    It lies as far below their lowest scores, without ``OUTLIERS``, as those lie
    below the median: unseen good documents may score lower than trusted ones.
    Without trusted documents every score is enough.
    """
    marks = trusted.select("doc_id").distinct().hint("merge")
    scores = judged.filter("NOT base_failed").select("doc_id", "score").join(marks, "doc_id", "left_semi")
    found = scores.agg(F.percentile_approx("score", [OUTLIERS, 0.5], 100_000).alias("at")).first()["at"]
    return 2 * found[0] - found[1] if found else -math.inf


def judge_quality(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per document: ``doc_id``, the rule counts, ``base_failed``, ``score`` and ``kept``.

    A document is kept when it breaks no rule and reaches the ``least_score``.
    Every input row gives one row.
    """
    ratios = likelihood_ratios(docs, trusted, buckets)
    # One constant of a fixed number of values, folded into the plan once.
    model = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    score = let(
        ngram_buckets(F.col("text"), buckets),
        lambda grams: F.try_divide(
            F.aggregate(grams, F.lit(0.0), lambda total, b: total + F.get(model, b)), F.size(grams)
        ),
    )
    judged = stored(
        rule_counts(docs.select("doc_id", "text"))
        .withColumns({"base_failed": breaks_rules(), "score": score})
        .drop("text", "words"),
        "quality-scores",
    )
    enough = F.coalesce(F.col("score") >= least_score(judged, trusted), F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & enough)
