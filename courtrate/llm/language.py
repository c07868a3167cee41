"""Identify languages with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, forwards and backwards,
and gives every position a probability for each language. A document's
probabilities are the means over all its positions. It is trained here by
backpropagation through time on windows of labelled documents.

Texts without a letter, and null texts, are undetermined (``und``, score 0), and
so is every text when no document has a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 64
HIDDEN = 8
# Labelled documents to learn from, at most, for each language, and characters of each.
SAMPLE = 1500
EXCERPT = 256
STEPS = 300
BATCH = 256
RATE = 0.02
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """Weights of one reading direction; columns are update gate, reset gate and candidate."""

    bytes: np.ndarray  # 256 x 3H
    state: np.ndarray  # H x 3H
    output: np.ndarray  # H x languages

    def read(self, windows: np.ndarray, tape: list | None = None) -> np.ndarray:
        """The states after each byte, for ``windows`` of shape time x batch."""
        size = len(self.state)
        h = np.zeros((windows.shape[1], size), np.float32)
        states = np.empty((*windows.shape, size), np.float32)
        for t, column in enumerate(windows):
            x = self.bytes[column]
            s = h @ self.state
            gates = _sigmoid(x[:, : 2 * size] + s[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            candidate = np.tanh(x[:, 2 * size :] + reset * s[:, 2 * size :])
            if tape is not None:
                tape.append((h, update, reset, candidate, s[:, 2 * size :]))
            h = candidate + update * (h - candidate)
            states[t] = h
        return states

    def slopes(self, windows: np.ndarray, tape: list, by_state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: slopes of ``bytes`` and ``state``."""
        by_bytes, by_weights = np.zeros_like(self.bytes), np.zeros_like(self.state)
        later = np.zeros_like(by_state[0])
        for t in range(len(windows) - 1, -1, -1):
            h, update, reset, candidate, s = tape[t]
            total = by_state[t] + later
            by_candidate = total * (1 - update) * (1 - candidate**2)
            by_update = total * (h - candidate) * update * (1 - update)
            by_reset = by_candidate * s * reset * (1 - reset)
            by_x = np.concatenate([by_update, by_reset, by_candidate], axis=1)
            by_s = np.concatenate([by_update, by_reset, by_candidate * reset], axis=1)
            np.add.at(by_bytes, windows[t], by_x)
            by_weights += h.T @ by_s
            later = total * update + by_s @ self.state.T
        return by_bytes, by_weights


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Per time, window and language, for byte windows of shape time x batch."""
        logits = self.forward.read(windows) @ self.forward.output + self.bias
        logits += (self.backward.read(windows[::-1]) @ self.backward.output)[::-1]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True)

    def document_probabilities(self, texts: pa.Array, batch: int = 4096) -> np.ndarray:
        """Mean position probabilities of whole texts, which are not empty."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        # Short texts are padded by the bytes behind them, which are blanked below.
        data = np.concatenate([np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]], np.full(WINDOW, 32, np.uint8)])
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        # The last window ends with its text and overlaps the one before.
        start = offsets[owner] + np.minimum(number * WINDOW, np.maximum(sizes[owner] - WINDOW, 0))
        totals = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(owner), batch):
            at = start[i : i + batch] + np.arange(WINDOW)[:, None]
            part = owner[i : i + batch]
            windows = np.where(at < offsets[part + 1], data[at], 32)
            np.add.at(totals, part, self.position_probabilities(windows).mean(axis=0))
        return totals / counts[:, None]


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], seed: int = 0) -> LanguageModel:
    """Fit the network to byte windows (windows x time) with Adam."""
    rng = np.random.default_rng(seed)
    n = len(languages)

    def weights(*shape: int, scale: float = 0.3) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    def direction() -> Direction:
        return Direction(weights(256, 3 * HIDDEN), weights(HIDDEN, 3 * HIDDEN), weights(HIDDEN, n))

    model = LanguageModel(languages, direction(), direction(), np.zeros(n, np.float32))
    sides = [model.forward, model.backward]
    learned = [w for d in sides for w in (d.bytes, d.state, d.output)] + [model.bias]
    first, second = [np.zeros_like(w) for w in learned], [np.zeros_like(w) for w in learned]
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(windows), BATCH)
        forwards = windows[chosen].T
        tapes: list[list] = [[], []]
        read = [forwards, forwards[::-1]]
        states = [d.read(x, tape) for d, x, tape in zip(sides, read, tapes)]
        logits = states[0] @ sides[0].output + (states[1] @ sides[1].output)[::-1] + model.bias
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        error = odds / odds.sum(axis=2, keepdims=True)
        error[:, np.arange(BATCH), labels[chosen]] -= 1
        error /= error.shape[0] * BATCH
        slopes = []
        for d, x, tape, s, e in zip(sides, read, tapes, states, [error, error[::-1]]):
            slopes += [*d.slopes(x, tape, e @ d.output.T), np.einsum("tbh,tbl->hl", s, e)]
        slopes.append(error.sum(axis=(0, 1)))
        rate = RATE * (1 - step / (STEPS + 1))
        for w, g, m, v in zip(learned, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def first_excerpts(excerpts: DataFrame, sample: int) -> DataFrame:
    """The first ``sample`` rows of each language by ``draw``, a number that is spread evenly over its range.

    Only draws low enough for about twice the sample are ranked, so that a
    language of any size moves and sorts a few thousand rows. Rows with the same
    draw, as of repeated documents, count as one there.
    """
    share = F.least(F.lit(1.0), F.lit(2.0 * sample) / F.approx_count_distinct("draw"))
    least, most = F.min("draw").cast("double"), F.max("draw").cast("double")
    cut = F.when(share < 1, least + share * (most - least)).otherwise(F.lit(float("inf")))
    highest = excerpts.groupBy("lang").agg(cut.alias("highest"))
    # One row for each language.
    low = excerpts.join(F.broadcast(highest), "lang").filter("draw <= highest").drop("highest")
    # Ranked in parts first, so that no task sorts all low rows of a language.
    for part in (["lang", F.pmod("draw", F.lit(64))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy("draw", "excerpt"))
        low = low.withColumn("place", place).filter(F.col("place") <= sample).drop("place")
    return low


def learn_languages(labelled: DataFrame, sample: int = SAMPLE, seed: int = 0) -> LanguageModel | None:
    """Train on ``doc_id, text, lang``: an excerpt of up to ``sample`` documents for each language."""
    draw = F.xxhash64(F.lit(seed), "doc_id")
    room = F.greatest(F.char_length("text") - EXCERPT, F.lit(0)) + 1
    excerpts = labelled.filter("lang IS NOT NULL AND text RLIKE '[^ ]'").select(
        "lang", draw.alias("draw"), F.substring("text", F.pmod(draw, room) + 1, F.lit(EXCERPT)).alias("excerpt")
    )
    rows = first_excerpts(excerpts, sample).orderBy("lang", "draw", "excerpt").collect()
    if not rows:
        return None
    languages = sorted({r.lang for r in rows})
    windows, labels = [], []
    for r in rows:
        data = r.excerpt.encode()
        for i in range(0, max(len(data) - WINDOW // 2, 1), WINDOW):
            windows.append(np.frombuffer(data[i : i + WINDOW].ljust(WINDOW), np.uint8))
            labels.append(languages.index(r.lang))
    return train(np.array(windows), np.array(labels), languages, seed)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row of ``docs``: ``doc_id, lang_pred, score``, from the text alone."""
    kind = docs.schema["doc_id"].dataType

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                found = model.document_probabilities(batch.column("text"))
                names = np.array(model.languages, object)[found.argmax(axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(found.max(axis=1))],
                    names=["doc_id", "lang_pred", "score"],
                )

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
    texts = docs.select("doc_id", "text")
    others = texts.filter(~readable).select(
        "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    schema = T.StructType().add("doc_id", kind).add("lang_pred", T.StringType()).add("score", T.DoubleType())
    return texts.filter(readable).mapInArrow(predict, schema).union(others) if model else others
