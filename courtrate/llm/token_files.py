"""Store tokenised documents as Parquet files that support selective reads.

Every row holds a document's token ids as a list column. Rows are in ascending
document id order over all files, row groups and pages have a fixed size, and
Parquet's page indexes are written, so a reader of some ids or of the metadata
alone skips the other pages. Ids are delta or dictionary encoded.

Every row also says how many tokens its part of the files holds before it. So
the place of a document among all tokens follows from one small row per part,
and no ids are moved to find it.

A null text is an empty one, and a long one is encoded whole. Every document ends
with ``END``. Repeated rows are stored as often as they come, those without an id
first. An empty table gives files without rows. No other column than ``doc_id``
and ``text`` is read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from courtrate.llm.tables import stored

END = 0
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Bytes of text that a task encodes at a time, and of pieces that it remembers before it starts anew.
SLICE_BYTES = 1 << 20
REMEMBERED_BYTES = 4 << 20
PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


class PieceEncoder:
    """Encode texts by encoding every distinct piece once.

    Byte-level tokenizers split text into words before they merge bytes, and
    always start a new word at a space that is followed by a character other
    than white space, and at a mark that follows a letter. So the ids of a text are
    those of its pieces between such places, and pieces repeat a great deal.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def learn(self, pieces: list[bytes]) -> np.ndarray:
        """The number of every piece; new ones are encoded first."""
        new = [p for p in pieces if p not in self.known]
        if new:
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)
            ids = [e.ids for e in encoded]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.held += sum(map(len, new))
            ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))) + self.starts[-1]
            self.starts = np.concatenate([self.starts, ends])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.int32)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text, each with ``END`` behind it."""
        if self.held > REMEMBERED_BYTES:
            self.forget()
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
        # Bytes that begin a visible character in any case: printable ASCII and two-byte letters.
        follows = ((data[1:] > 0x20) & (data[1:] < 0x7F)) | ((data[1:] >= 0xC3) & (data[1:] < 0xE0))
        cut = np.zeros(len(data) + 1, bool)
        letter = ((data[:-1] | 0x20) >= 0x61) & ((data[:-1] | 0x20) <= 0x7A)
        cut[offsets[0] : len(data) - 1] = ((data[:-1] == 0x20) & follows)[offsets[0] :]
        cut[offsets[0] + 1 : len(data)] |= (letter & PUNCTUATION[data[1:]])[offsets[0] :]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        numbers = self.learn(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]

        lengths = (self.starts[1:] - self.starts[:-1])[numbers]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], lengths)
        bounds = ends[np.searchsorted(cuts, offsets)]
        ids = np.insert(self.ids[at], bounds[1:], END)
        return pa.ListArray.from_arrays(pa.array((bounds + np.arange(len(bounds))).astype(np.int32)), pa.array(ids))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``SLICE_BYTES`` of text, at least one row each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, append=-1)) + 1
    for first, end in zip([0, *ends[:-1]], ends):
        yield batch.slice(first, end - first)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, delta: bool = False) -> None:
    """Write ``doc_id, part, before, n_tokens, ids`` in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a tokenizer file. ``part`` numbers the ranges
    of ids that single tasks wrote, and ``before`` counts the tokens of the part
    that come before the document. With ``delta`` the ids are stored as
    differences, otherwise by a dictionary for each column chunk.
    """
    kind = docs.schema["doc_id"].dataType
    schema = T.StructType().add("doc_id", kind).add("part", T.IntegerType())
    schema = schema.add("before", T.LongType()).add("n_tokens", T.IntegerType()).add("ids", T.ArrayType(T.IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark keeps all cores busy, and the memory of the library's own threads grows from task to task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, written = PieceEncoder(tokenizer), 0
        for batch in (part for whole in batches for part in slices(whole)):
            ids = encoder.encode(batch.column("text"))
            ends = ids.offsets.to_numpy().astype(np.int64) + written
            written = int(ends[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(ends[:-1]), pa.array(np.diff(ends).astype(np.int32)), ids],
                names=schema.names,
            )

    # The texts are sorted rather than their ids, which take more space in a shuffle.
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, schema)
        .write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", str(not delta).lower())
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, low=None, high=None) -> DataFrame:
    """The stored documents: ``doc_id, start, n_tokens, ids``.

    ``start`` is the number of tokens in all documents before. ``low`` and ``high``
    bound the document ids, both included; only their pages are read. Ids that are
    not selected are not read either.
    """
    rows = spark.read.parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = stored(totals.select("part", F.coalesce(earlier, F.lit(0)).alias("earlier")), "token-parts")
    if low is not None:
        rows = rows.filter(F.col("doc_id") >= low)
    if high is not None:
        rows = rows.filter(F.col("doc_id") <= high)
    return rows.join(parts, "part").select("doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids")


def ids_checksum(ids: DataFrame) -> DataFrame:
    """Replace the column ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""
    names = [c for c in ids.columns if c != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.values.to_numpy().astype("<u4"))
            bounds = lists.offsets.to_pylist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(sums, pa.int64())], names=[*names, "ids_crc32"]
            )

    schema = T.StructType([ids.schema[c] for c in names]).add("ids_crc32", T.LongType())
    return ids.mapInArrow(check, schema)
