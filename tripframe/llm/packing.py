"""Packing token ids into training sequences of one length.

Lengths are dealt into classes that divide the capacity: a piece of class k fills
exactly one k-th of a sequence.  Every document is cut into the powers of two that make
up its length, so each class's sequences hold a fixed number of pieces and are full.
Each worker cuts its documents and numbers their pieces within the classes by itself;
only the numbers of pieces per worker and class, a short table, are added up afterwards.

Classes follow each other from the largest pieces down, so a piece's position among all
ids follows from its number alone, and no piece crosses the border of a sequence.  The
ids after the last full sequence make up at most one shorter sequence for each power of
two below the capacity, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.llm.storage import saved
from tripframe.llm.tokens import encode_batches

PIECE = "piece struct<start:long,length:long,ids_crc32:long,doc_tokens:long,token_ids:array<int>>, class int, worker int, number long"


def cut_lengths(totals: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and length of each piece, in order: whole sequences, then falling powers of two."""
    bits = 1 << np.arange(capacity.bit_length() - 2, -1, -1)
    full = np.repeat(np.arange(len(totals)), totals // capacity)
    part, bit = np.nonzero(totals[:, None] % capacity & bits)
    docs = np.concatenate((full, part))
    order = np.argsort(docs, kind="stable")
    return docs[order], np.concatenate((np.full(len(full), capacity), bits[bit]))[order]


def _cut(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, numbers = TaskContext.get().partitionId(), np.zeros(capacity.bit_length(), np.int64)
        for batch in encode_batches(path)(batches):
            kept, ids = batch.column("kept"), batch.column("token_ids")
            borders = ids.offsets.to_numpy().astype(np.int64)
            flat = np.insert(ids.values.to_numpy(), borders[1:], end_id).astype("<u4")
            totals = np.diff(borders) + 1
            docs, lengths = cut_lengths(totals, capacity)
            ends = np.cumsum(lengths)
            first = np.cumsum(totals) - totals
            raw = memoryview(flat).cast("B")
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
            classes = np.log2(lengths).astype(np.int32)
            number = np.empty(len(docs), np.int64)
            for c in np.unique(classes):
                own = np.flatnonzero(classes == c)
                number[own] = numbers[c] + np.arange(len(own))
                numbers[c] += len(own)
            pieces = pa.StructArray.from_arrays(
                [pa.array(ends - lengths - first[docs]), pa.array(lengths), pa.array(sums, pa.int64()), pa.array(totals[docs]),
                 pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(flat.view(np.int32)))],
                ["start", "length", "ids_crc32", "doc_tokens", "token_ids"])
            yield pa.RecordBatch.from_arrays(
                [kept.take(pa.array(docs)), pieces, pa.array(classes), pa.array(np.full(len(docs), worker, np.int32)), pa.array(number)],
                ["kept", "piece", "class", "worker", "number"])
    return run


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and pack them into sequences of
    ``capacity`` ids, a power of two.

    One row for each piece of a document: the columns of ``docs`` other than ``text``,
    then start (the document's ids before it), length, ids_crc32 (checksum of its ids as
    little-endian 32-bit numbers, for readers to check), doc_tokens, token_ids,
    sequence_id and offset.  A sequence's pieces follow each other without a gap.  All
    are full, but for at most one of each smaller power of two.

    A null or blank text is one piece with the end id alone.  Repeated rows are packed
    like others; columns of ``docs`` named like the new ones are replaced.
    """
    if capacity < 2 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    new = ("start", "length", "ids_crc32", "doc_tokens", "token_ids", "sequence_id", "offset")
    own = [c for c in docs.columns if c != "text" and c not in new]
    rows = docs.select((F.struct(*[F.col(f"`{c}`") for c in own]) if own else F.struct(F.lit(0))).alias("kept"), F.col("text").cast("string").alias("text"))
    kept = rows.schema["kept"].dataType.simpleString()
    pieces = saved(rows.mapInArrow(_cut(tokenizer_path, capacity, end_id), f"kept {kept}, {PIECE}"), "pieces")
    # A row for each task of the encoding and class.
    size = F.expr("shiftleft(1L, class)")
    counts = saved(pieces.groupBy("class", "worker").agg(F.count(F.lit(1)).alias("pieces")).withColumn("ids", F.col("pieces") * size), "counts")
    before = Window.orderBy(F.col("class").desc(), "worker").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("class", "worker", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    full, rest = divmod(counts.agg(F.coalesce(F.sum("ids"), F.lit(0))).first()[0], capacity)
    placed = pieces.join(bases, ["class", "worker"]).withColumn("at", F.col("base") + F.col("number") * size)
    place = F.col("at") % capacity
    # After the full sequences, the highest bit in which place and rest differ is the size of the piece's sequence.
    bit = F.floor(F.log2(place.bitwiseXOR(F.lit(rest)).cast("double"))).cast("int")
    placed = placed.withColumn("bit", F.when(F.col("at") >= full * capacity, bit)).withColumn(
        "begin", F.coalesce(F.expr(f"shiftleft(shiftright({rest}L, bit + 1), bit + 1)"), F.lit(0)))
    sequence = F.expr(f"at div {capacity}") + F.expr("bit_count(begin)")
    return placed.select(*(["kept.*"] if own else []), "piece.*", sequence.alias("sequence_id"), (place - F.col("begin")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document stands in sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(docs, path).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
