"""Groups of near-duplicate documents by SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.components import components
from tripframe.llm.key_filter import key_filter, may_have
from tripframe.llm.storage import saved
from tripframe.llm.words import chunks, find_words, mix, shingles

#: A signature has so many bands of so many slots.  Texts at the least similarity
#: of 0.8 share a band with a probability of 0.99994, at 0.85 of 0.9999997.
BANDS, ROWS = 32, 6
#: A set's parity has 64 times so many bits.  Each shingle flips the bit that its hash names.
PARITY_WORDS = 32


def super_minhash(text: np.ndarray, hashes: np.ndarray, n_texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` numbers for each text.

    Each element draws a random order of the slots.  In pass j it offers j plus a
    random fraction to the j-th slot of its order, and a slot keeps the least
    offer.  As later passes offer more, a text is done once all its slots are
    filled: long texts after one pass, a text of one element after all."""
    signature = np.full(n_texts * slots, np.inf)
    rows = np.arange(len(hashes))
    order = None
    for j in range(slots):
        if j:
            open_texts = np.isinf(signature.reshape(n_texts, slots)).any(axis=1)
            keep = open_texts[text]
            if not keep.any():
                break
            if order is None:
                text, hashes = text[keep], hashes[keep]
                order = np.tile(np.arange(slots, dtype=np.min_scalar_type(slots)), (len(text), 1))
                rows = np.arange(len(text))
                np.put_along_axis(order, picked[keep, None], 0, axis=1)
                order[:, 0] = picked[keep]
            elif keep.mean() < 0.7:
                text, hashes, order = text[keep], hashes[keep], order[keep]
                rows = np.arange(len(text))
        draw = mix(hashes + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        picked = (j + (draw & np.uint64(0xFFFFFFFF)) % np.uint64(slots - j)).astype(np.int64)
        slot = picked
        if j:
            slot = order[rows, picked].astype(np.int64)
            order[rows, picked] = order[:, j]
            order[:, j] = slot
        np.minimum.at(signature, text * slots + slot, j + (draw >> np.uint64(32)).astype(np.float64) / 2.0**32)
    return signature.reshape(n_texts, slots)


def parity(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """The parities of all texts, ``PARITY_WORDS`` numbers for each."""
    words = np.zeros(n_texts * PARITY_WORDS, np.uint64)
    at = text * PARITY_WORDS + ((hashes >> np.uint64(6)) % np.uint64(PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(words, at, np.uint64(1) << (hashes & np.uint64(63)))
    return words


def _sketch(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.int64()), ("bands", pa.list_(pa.int64())), ("parity", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(batch.column("text")):
                n = len(offsets) - 1
                text, hashes = shingles(find_words(data, offsets), size, n)
                counts = np.bincount(text, minlength=n)
                key = np.zeros(n + 1, np.uint64)
                ends = np.concatenate(([0], np.cumsum(counts)))
                sums = np.concatenate((key[:1], np.cumsum(mix(hashes + np.uint64(7)), dtype=np.uint64)))
                key = mix(sums[ends[1:]] - sums[ends[:-1]] + counts.astype(np.uint64))
                slots = super_minhash(text, hashes, n).view(np.uint64).reshape(n, BANDS, ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
                for k in range(ROWS):
                    band = mix(band + slots[:, :, k])
                band = band.view(np.int64).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(band))
                flips = pa.array(parity(text, hashes, n).view(np.int64))
                part = batch.slice(rows.start, n)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), pa.array(counts),
                                                  pa.array(key.view(np.int64)), lists,
                                                  pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * PARITY_WORDS, flips)],
                                                 schema=schema)
    return run


def _possible(percent: int) -> Column:
    """Whether two sets of ``n`` and ``n_b`` shingles can be alike: at least as many
    shingles lie in only one of them as bits differ between their parities."""
    differ = sum((F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_WORDS)), F.lit(0))
    both = F.col("n") + F.col("n_b")
    return 100 * (both - differ) >= percent * (both + differ)


def _confirm(size: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = pa.chunked_array([batch.column("text_a"), batch.column("text_b")]).combine_chunks()
            n = len(batch)
            order = np.arange(2 * n).reshape(2, n).T.ravel()  # both texts of a pair side by side
            pairs = sides.take(pa.array(order))
            similar = []
            row = 0
            while row < n:  # whole pairs only: two texts each
                part = pairs.slice(2 * row, 2 * min(64, n - row))
                sizes, hashed = [], []
                for _, data, offsets in chunks(part):
                    text, hashes = shingles(find_words(data, offsets), size, len(offsets) - 1)
                    counts = np.bincount(text, minlength=len(offsets) - 1)
                    sizes.append(counts)
                    hashed.append(hashes)
                counts, hashes = np.concatenate(sizes), np.concatenate(hashed)
                ends = np.concatenate(([0], np.cumsum(counts)))
                for k in range(0, len(part), 2):
                    total = ends[k + 2] - ends[k]
                    union = len(np.unique(hashes[ends[k]:ends[k + 2]]))
                    similar.append(100 * (total - union) >= percent * union)
                row += len(part) // 2
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], schema=schema).filter(pa.array(similar))
    return run


def _with_keys(bits):
    """Keep the rows whose text_key a filter may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_have(bits.value, batch.column("text_key").to_numpy())))
    return run


def _links(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the given pairs of sets (a, b), those whose full shingle sets are alike."""
    a = texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(size, percent), "a long, b long")


def _pairs(candidates: DataFrame) -> DataFrame:
    return candidates.select(F.least("set_key", "y").alias("a"), F.greatest("set_key", "y").alias("b")).where(
        "a <> b").distinct()


def _labelled(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more, directly or over other documents.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns a row for each input row: doc_id, text_key (a hash of the text),
    n_shingles, component_id (the smallest doc_id of the group), kept (whether
    the row has that id) and root (a key that only the group's rows have, as ids may
    be null or shared by different texts; null without shingles).

    Texts with equal sets become one node first, so copies cost nothing later.
    Nodes that share a band are candidates.  First each bucket's members are compared
    with the bucket's leader, and groups are formed.  The leader is the member that
    shares its buckets with the most others: among edited copies, the one nearest to
    all.  Then only the pairs are compared that still lie in one bucket but in different
    groups, each in the first band that both share.  Pairs that can't be alike by their
    sets' sizes and parities are dropped within these joins, before any text is
    fetched; this loses no link.  A large group of copies so costs
    a few comparisons for each member, and yet no link is lost.  Until buckets of one
    member are dropped, rows hold only keys and sizes, as there is one for each band.

    Null and blank texts have no shingles and link with nothing.  A text of fewer
    words than ``size`` has its whole sequence as its one shingle.  Rows that repeat
    a doc_id are kept as rows; a null doc_id never names a group unless all its
    ids are null, and then component_id is null and kept is true.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = saved(docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        _sketch(size), "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, parity array<long>"), "sketches")
    full = rows.where("n_shingles > 0")
    nodes = full.groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    banded = nodes.select("set_key", "n", F.posexplode("bands").alias("band", "key"))
    shared = banded.groupBy("band", "key").agg(F.count("n").alias("c")).where("c > 1")  # with n, both uses of nodes share one shuffle
    members = saved(banded.join(shared, ["band", "key"]), "buckets")
    chosen = saved(members.select("set_key").distinct().join(full.select("set_key", "text_key"), "set_key").groupBy(
        "set_key").agg(F.min("text_key").alias("text_key")), "chosen")
    # Only rows of chosen texts are shuffled; grouping by the joined keys moves none of them again.
    with_keys = _with_keys(docs.sparkSession.sparkContext.broadcast(key_filter(chosen.select(F.col("text_key").alias("key")))))
    texts = saved(docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(with_keys, "text_key long, text string").join(
        chosen, "text_key").groupBy("text_key", "set_key").agg(F.first("text").alias("text")).drop("text_key"), "candidates")
    shapes = saved(full.select("set_key", "text_key", "parity", "bands").mapInArrow(
        with_keys, "set_key long, text_key long, parity array<long>, bands array<long>").join(chosen, ["set_key", "text_key"]).groupBy(
        "set_key", "text_key").agg(F.first("parity").alias("parity"), F.first("bands").alias("bands")).drop("text_key"), "shapes")
    parities = shapes.select("set_key", "parity")

    alike = f"100 * least(n, n_b) >= {int(percent)} * greatest(n, n_b)"
    central = members.groupBy("set_key").agg(F.sum("c").alias("neighbours"))
    leaders = members.select("set_key", "n", "band", "key").join(central, "set_key").groupBy("band", "key").agg(F.max_by(
        F.struct(F.col("set_key").alias("y"), F.col("n").alias("n_b")),
        F.struct("neighbours", "set_key")).alias("leader")).select("band", "key", "leader.*")
    led = members.join(leaders, ["band", "key"]).where(alike).where("set_key <> y").select("set_key", "n", "y", "n_b").distinct()
    led = led.join(parities, "set_key").join(parities.toDF("y", "parity_b"), "y").where(_possible(percent))
    links = saved(_links(_pairs(led), texts, size, percent), "links")
    groups = components(links)

    current = _labelled(members, groups)
    mixed = current.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low <> high").select("band", "key")
    left = current.join(mixed, ["band", "key"]).join(shapes, "set_key")
    right = left.select("band", "key", F.col("set_key").alias("y"), F.col("n").alias("n_b"), F.col("root").alias("root_b"),
                        F.col("bands").alias("bands_b"), F.col("parity").alias("parity_b"))
    first = F.array_position(F.zip_with("bands", "bands_b", lambda a, b: a == b), True) == F.col("band") + 1
    rest = left.join(right, ["band", "key"]).where("root < root_b").where(alike).where(_possible(percent)).where(first)
    more = saved(_links(_pairs(rest), texts, size, percent), "links")
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))

    names = _labelled(full.groupBy("set_key").agg(F.min("doc_id").alias("low_id")), groups)
    roots = names.groupBy("root").agg(F.min("low_id").alias("component_id"))
    named = names.join(roots, "root").select("set_key", "component_id", "root")
    out = rows.drop("bands", "parity").join(named, "set_key", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return out.select("doc_id", "text_key", "n_shingles", "component_id",
                      F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "root")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on two-word shingles:
    doc_id, n_shingles, component_id and kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=2).select(
        "doc_id", "n_shingles", "component_id", "kept")
