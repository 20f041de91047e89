"""Benchmark passages in training documents, found with an index of the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.words import ALPHANUMERIC, buffers, find_words

#: Documents indexed together, and benchmark text searched in one pass, in bytes.
SHARD_BYTES, BLOCK_BYTES = 1 << 24, 1 << 25
_SPANS = "array<struct<first_word:long,end_word:long,start:long,end:long>>"


class FMIndex:
    """Full-text index of a row of symbols, numbered from 2.

    Holds the Burrows-Wheeler transform as a wavelet matrix (a bit table with
    running sums for each bit of a symbol) and every ``STEP``-th text position."""

    STEP = 16

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0)  # 0 ends the text and is there once; 1 parts passages
        n = len(text)
        rank, width = np.unique(text, return_inverse=True)[1], 1
        while rank.max() < n - 1:  # order the suffixes by their first 1, 2, 4, ... symbols
            after = np.zeros(n, np.int64)
            after[:max(n - width, 0)] = rank[width:] + 1
            rank, width = np.unique(rank * (n + 1) + after, return_inverse=True)[1], 2 * width
        suffixes = np.argsort(rank)
        column = text[suffixes - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.levels, self.bits = [], int(text.max()).bit_length()
        for bit in reversed(range(self.bits)):
            ones = (column >> bit & 1).astype(bool)
            sums = np.concatenate(([0], np.cumsum(ones)))
            self.levels.append((bit, sums, n - int(sums[-1])))
            column = np.concatenate((column[~ones], column[ones]))
        self.sampled = suffixes % self.STEP == 0
        self.rows = np.concatenate(([0], np.cumsum(self.sampled)))
        self.positions = suffixes[self.sampled]

    def _rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before ``at``."""
        low = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - low

    def _back(self, row: np.ndarray) -> np.ndarray:
        """Row of the suffix that is one symbol longer."""
        at, low, symbol = row, np.zeros_like(row), np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            low = np.where(one, zeros + ones[low], low - ones[low])
            at = np.where(one, zeros + ones[at], at - ones[at])
            symbol |= one.astype(np.int64) << bit
        return self.before[symbol] + at - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases of one length: row of the phrase, position."""
        known = (phrases < len(self.before) - 1).all(axis=1)
        which = np.flatnonzero(known)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.before[-1])
        for k in reversed(range(phrases.shape[1])):
            symbol = phrases[which, k]
            low = self.before[symbol] + self._rank(symbol, low)
            high = self.before[symbol] + self._rank(symbol, high)
            found = high > low
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        position, steps = np.full(len(row), -1), 0
        left = np.arange(len(row))
        while len(left):
            done = self.sampled[row]
            position[left[done]] = self.positions[self.rows[row[done]]] + steps
            left, row, steps = left[~done], self._back(row[~done]), steps + 1
        return np.repeat(which, counts), position


class Phrases:
    """Windows of benchmark items as rows of word numbers, by length."""

    def __init__(self, items: list[tuple], window: int):
        words = find_words(*buffers(pa.array([text for _, text in items], pa.string())), ALPHANUMERIC)
        self.vocabulary, numbers = np.unique(words.hash, return_inverse=True)
        borders = np.searchsorted(words.text, np.arange(len(items) + 1))
        windows: dict[int, list] = {}
        for (item, _), a, b in zip(items, borders[:-1].tolist(), borders[1:].tolist()):
            if b > a:
                size = min(window, b - a)
                rows = np.lib.stride_tricks.sliding_window_view(numbers[a:b] + 2, size)
                windows.setdefault(size, []).append((rows, [item] * len(rows)))
        self.by_size = {}
        for size, parts in windows.items():
            phrases, which = np.unique(np.concatenate([r for r, _ in parts]), axis=0, return_inverse=True)
            items_of = [set() for _ in phrases]
            for phrase, item in zip(which.ravel().tolist(), (i for _, x in parts for i in x)):
                if item is not None:
                    items_of[phrase].add(str(item))
            self.by_size[size] = phrases, items_of


def _joined(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["first_word"]):
        if out and span["first_word"] <= out[-1]["end_word"]:
            if span["end_word"] > out[-1]["end_word"]:
                out[-1] |= {"end_word": span["end_word"], "end": span["end"]}
        else:
            out.append(dict(span))
    return out


def _shard(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, dict[int, tuple[list, set]]]:
    """Word counts of the texts; for those with hits, spans and item ids."""
    words = find_words(data, offsets, ALPHANUMERIC)
    counts = np.bincount(words.text, minlength=len(offsets) - 1)
    if not phrases.by_size or not len(words.hash):
        return counts, {}
    number = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[number] == words.hash
    # Only runs of benchmark words can hold a phrase; runs shorter than the shortest phrase can't.
    place = np.flatnonzero(known)
    fresh = np.ones(len(place), bool)
    fresh[1:] = (np.diff(place) > 1) | (words.text[place[1:]] != words.text[place[:-1]])
    run = np.cumsum(fresh) - 1
    long_enough = np.bincount(run, minlength=1)[run] >= min(phrases.by_size)
    place, fresh = place[long_enough], fresh[long_enough]
    if not len(place):
        return counts, {}
    at = np.arange(len(place)) + np.cumsum(fresh)  # a parting symbol stands before each run
    symbols, source = np.ones(at[-1] + 1, np.int64), np.zeros(at[-1] + 1, np.int64)
    symbols[at], source[at] = number[place] + 2, place
    index, first_word = FMIndex(symbols), np.searchsorted(words.text, np.arange(len(offsets)))
    hits: dict[int, tuple[list, set]] = {}
    for size, (rows, items_of) in phrases.by_size.items():
        which, position = index.search(rows)
        for phrase, word in zip(which.tolist(), source[position].tolist()):
            text = int(words.text[word])
            spans, items = hits.setdefault(text, ([], set()))
            items |= items_of[phrase]
            spans.append({"first_word": word - int(first_word[text]), "end_word": word - int(first_word[text]) + size,
                          "start": int(words.start[word] - offsets[text]), "end": int(words.end[word + size - 1] - offsets[text])})
    return counts, hits


def _find(phrases, keep: list[str]):
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "start", "end")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            row = 0
            while row < len(batch):
                end = min(max(int(np.searchsorted(offsets, offsets[row] + SHARD_BYTES, "right")) - 1, row + 1), len(batch))
                part = batch.slice(row, end - row)
                counts, hits = _shard(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], phrases.value)
                spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
                for text, (new, ids) in hits.items():
                    spans[text] = _joined(spans[text] + new)
                    items[text] = sorted({*items[text], *ids})
                columns = {c: part.column(c) for c in keep}
                columns |= {"n_words": pa.array(counts), "spans": pa.array(spans, kind),
                            "items": pa.array(items, pa.list_(pa.string()))}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
                row = end
    return run


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``; at least one block."""
    block, size = [], 0
    for item, text in benchmark.select("item_id", F.col("text").cast("string")).where("text is not null").toLocalIterator():
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, keep_text: bool = True) -> DataFrame:
    """Find every window of ``window`` consecutive words of a benchmark item in
    the documents.  Words are letters and digits; case doesn't matter in A-Z.

    Each task indexes its documents in shards (``FMIndex``), looks up all windows
    of a block of the benchmark at once, and merges the places where they occur.
    Words that no item holds part the indexed text, so the index stays small.  A
    block of the benchmark has a bounded size; a larger benchmark takes more steps
    over the same documents, in the same stage, and no step needs a shuffle.

    Adds to the columns of ``docs``: n_words, spans (merged; word numbers from 0 and
    byte offsets in UTF-8, ends exclusive) and items (ids of the items found, as
    sorted strings).  Columns with these names are replaced.  ``text`` is dropped
    without ``keep_text``.  An item of fewer words is one window; one without words
    has none.  Null texts have no words.  Items without an id count for spans only.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "spans", "items").withColumn("text", F.col("text").cast("string")).withColumn(
        "spans", F.expr(f"cast(array() as {_SPANS})")).withColumn("items", F.expr("cast(array() as array<string>)"))
    base = [f for f in docs.schema if f.name not in ("spans", "items")]
    for block in _blocks(benchmark):
        phrases = spark.sparkContext.broadcast(Phrases(block, window))
        fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in base)
        docs = docs.drop("n_words").mapInArrow(_find(phrases, [f.name for f in base]),
                                               f"{fields}n_words long, spans {_SPANS}, items array<string>")
    return docs if keep_text else docs.drop("text")


def without_passages(found: DataFrame) -> DataFrame:
    """Cut the spans of ``benchmark_passages`` out of ``text``; the rest stays as it is."""
    return found.withColumn("text", F.when(F.size("spans") == 0, F.col("text")).otherwise(F.expr("""
        array_join(transform(sequence(0, size(spans)), i -> cast(substring(cast(text as binary),
            cast(if(i = 0, 0, get(spans, i - 1).end) + 1 as int),
            cast(if(i = size(spans), octet_length(text), get(spans, i).start) - if(i = 0, 0, get(spans, i - 1).end) as int))
            as string)), '')""")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of which benchmark items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), keep_text=False)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end_word - s.first_word)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
