"""Log-probabilities of whole texts under a probabilistic suffix tree of words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.key_filter import key_filter, may_have
from tripframe.llm.quality import held_out
from tripframe.llm.storage import saved
from tripframe.llm.words import buffers, find_words, mix

#: A token enters a context's distribution once it has followed so often; each such
#: count is lowered by DISCOUNT, which leaves weight for the shorter context.  A context
#: seen less often has no such token, so all others are tested.
LEAST_COUNT, DISCOUNT = 2, 0.75
#: Least gain in nats, over all its occurrences, for which a context is kept.
LEAST_GAIN = 4.0
#: Words that are at least this share of all tokens are sent to every task with their
#: counts: 1 / COMMON_SHARE of them at most, for any corpus, and about 400,000 in usual text.
#: They take few bytes in a shuffle.
COMMON_SHARE = 1e-7
#: Tokens are dealt by the word before them to parts of about so many.  What follows a
#: context that is more frequent than this is counted beforehand and dealt to several parts.
PART_TOKENS = 3 << 19
#: A part is scored in slices of about so many tokens, which bounds a task's memory.
SLICE_TOKENS = 1 << 18
#: What contexts change in a text's score leaves a part as a whole number of such fractions.
SCORE_UNIT = 1 << 20
#: Texts of one block are counted together.
BLOCK_BYTES, BLOCK_TEXTS = 1 << 22, 60_000
#: Key of the empty context, and of the end of a text.
_EMPTY, _END = 0, 1
#: Codes of words that can't be in a repeated sequence, and of rare words, whose keys
#: are dealt too.  Higher codes are those of common words.
_ONCE, _RARE = 0, 1
#: ``head`` marks the row that has a block's ids and its sums over common words.
_DEALT = "part long, block long, head boolean, tokens long, codes binary, rare binary"


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of each word and each text's end, in order."""
    words = find_words(data, offsets)
    n = len(offsets) - 1
    text = np.concatenate((words.text, np.arange(n)))
    order = np.argsort(text, kind="stable")
    return text[order], np.concatenate((words.hash.view(np.int64), np.full(n, _END)))[order]


def _gram_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A hash of each word after its context, which is also the key of both as a context."""
    return (mix(context.astype(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys in a sorted table, -1 for those it lacks."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key the place of one such key, and for each key its number among the distinct ones."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = np.diff(keys[order]) != 0
    of = np.empty(len(keys), np.int32)
    of[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], of


def _packed(values: np.ndarray) -> bytes:
    """Rows of 32-bit values, compressed with their high bytes apart from the low ones."""
    values = np.ascontiguousarray(values, "<u4")
    return pa.compress(values.view(np.uint8).reshape(*values.shape, 4).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, rows: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * rows * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(rows, 4, n).transpose(0, 2, 1)).view("<u4")[..., 0]


def _before(values: np.ndarray, first, steps: int) -> np.ndarray:
    """For each token of a block the value of the token some steps before."""
    return np.concatenate((np.full(steps, first, values.dtype), values))[:len(values)]


def _contexts(before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the contexts of one and two tokens, given the two tokens before each token;
    an end only stands first in them, and ``_EMPTY`` is where there is no such context."""
    none = np.full(len(last), _EMPTY)
    return _gram_keys(none, last), np.where((last == _END) | (before == _EMPTY), _EMPTY, _gram_keys(_gram_keys(none, before), last))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts, with the text and key of each token and whether each text is learned."""
    for batch in batches:
        data, offsets = buffers(batch.column("text"))
        row = 0
        while row < len(batch):
            stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
            stop = min(max(stop, row + 1), row + BLOCK_TEXTS, len(batch))
            part = batch.slice(row, stop - row)
            yield (part, *_tokens(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]),
                   ~part.column("held_out").to_numpy(zero_copy_only=False))
            row = stop


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, text, keys, learned in _blocks(batches):
        distinct, counts = np.unique(keys[learned[text]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(counts)], ["key", "n"])


class Common(NamedTuple):
    """Common words: their sorted keys with their codes, and keys and counts by code."""

    sorted: np.ndarray
    codes: np.ndarray
    keys: np.ndarray
    n: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Common:
        """The most frequent words get the lowest codes, so that high bytes are mostly zero."""
        keys, n = (table.column(c).to_numpy() for c in ("key", "n"))
        by_count = np.argsort(-n, kind="stable")
        keys, n = keys[by_count], n[by_count]
        order = np.argsort(keys)
        return cls(keys[order], np.append(order + _RARE + 1, _RARE).astype(np.uint32),
                   np.concatenate((np.zeros(_RARE + 1, np.int64), keys)), np.concatenate((np.zeros(_RARE + 1, np.int64), n)))

    def code(self, keys: np.ndarray) -> np.ndarray:
        return self.codes[_find(self.sorted, keys)]


class Frequent(NamedTuple):
    """Contexts that are dealt to several parts: sorted keys, how often each was seen, and
    the weight it leaves to the shorter context, nan if it isn't kept."""

    keys: np.ndarray
    total: np.ndarray
    rest: np.ndarray


def _count_followers(length: int, contexts: np.ndarray):
    """Tokens of training texts after the given contexts, with their key after the shorter context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, keys, learned in _blocks(batches):
            one, two = _contexts(_before(keys, _END, 2), _before(keys, _END, 1))
            context = two if length == 2 else one
            use = np.flatnonzero(learned[text] & (_find(contexts, context) >= 0))
            grams, first, counts = np.unique(_gram_keys(context[use], keys[use]), return_index=True, return_counts=True)
            at = use[first]
            shorter = _gram_keys(one[at], keys[at]) if length == 2 else keys[at]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (grams, context[at], shorter, keys[at] == _END, counts)],
                                             ["key", "context", "shorter", "ends", "n"])
    return run


def frequent_contexts(docs: DataFrame, vocabulary: DataFrame, size: float, least: int) -> tuple[Frequent, list[DataFrame]]:
    """Contexts seen ``least`` times or more, and tables of what repeatedly follows them: key, n."""
    spark = docs.sparkSession
    found = vocabulary.where(F.col("n") >= least).select("key", "n").toArrow()
    contexts, totals = _gram_keys(np.full(len(found), _EMPTY), found.column("key").to_numpy()), found.column("n").to_numpy()
    shorter = vocabulary.select(F.col("key").alias("shorter"), ((F.col("n") + 1) / F.lit(size)).alias("q"))
    all_found, followers = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], []
    for length in (1, 2):
        if not len(contexts):
            break
        order = np.argsort(contexts)
        contexts, totals = contexts[order], totals[order]
        names = ["key", "context", "shorter", "ends"]
        grams = saved(docs.mapInArrow(_count_followers(length, contexts), "key long, context long, shorter long, ends boolean, n long")
                      .groupBy(*names).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "followers")
        seen = spark.createDataFrame(pa.table({"context": contexts, "total": totals}))
        rows = grams.join(seen, "context").join(shorter, "shorter").withColumn("own", (F.col("n") - DISCOUNT) / F.col("total"))
        rests = rows.groupBy("context", "total").agg((1 - F.sum("own")).alias("rest"), F.sum("n").alias("often"),
                                                     F.sum(F.col("n") * F.log(F.col("own") / F.col("q"))).alias("gain"))
        kept = rests.where(F.col("gain") + (F.col("total") - F.col("often")) * F.log("rest") >= LEAST_GAIN).select("context", "rest").toArrow()
        rest = np.full(len(contexts), np.nan)
        rest[_find(contexts, kept.column("context").to_numpy())] = kept.column("rest").to_numpy()
        all_found.append((contexts, totals, rest))
        followers.append(grams.select("key", "n"))
        shorter = rows.join(spark.createDataFrame(kept), "context", "left").select(
            F.col("key").alias("shorter"), F.coalesce(F.col("own") + F.col("rest") * F.col("q"), F.col("q")).alias("q"))
        longer = grams.where((F.col("n") >= least) & ~F.col("ends")).select("key", "n").toArrow()
        contexts, totals = (longer.column(c).to_numpy() for c in ("key", "n"))
    keys, totals, rest = (np.concatenate(a) for a in zip(*all_found))
    order = np.argsort(keys)
    return Frequent(keys[order], totals[order], rest[order]), followers


class Deal(NamedTuple):
    """How tokens are dealt: all with the same last word before them to one part.  A frequent
    word has several parts, chosen by both words before a token, or by its text if they are frequent too."""

    parts: int
    part_tokens: int
    frequent: np.ndarray
    total: np.ndarray

    def part(self, text: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        part = mix(one.view(np.uint64)) % np.uint64(self.parts)
        at = _find(self.frequent, one)
        often = np.flatnonzero(at >= 0)
        by = np.where((two[often] == _EMPTY) | (_find(self.frequent, two[often]) >= 0), text[often], two[often])
        part[often] += mix(by.view(np.uint64)) % (2 * self.total[at[often]] // self.part_tokens + 1).astype(np.uint64)
        return (part % np.uint64(self.parts)).astype(np.int64)


def _ask_counts(common, counted, deal: Deal):
    """Which counts of rare words, and of tokens after frequent contexts, each part needs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, keys, learned in _blocks(batches):
            one, two = _contexts(_before(keys, _END, 2), _before(keys, _END, 1))
            part = deal.part(text, one, two)
            split, split_two = (_find(deal.frequent, c) >= 0 for c in (one, two))
            for key, use in ((keys, (common.value.code(keys) == _RARE) & (learned[text] | split)),
                             (_gram_keys(one, keys), split), (_gram_keys(two, keys), split_two)):
                use = np.flatnonzero(use & may_have(counted.value, key))
                use = use[np.unique(_gram_keys(part[use], key[use]), return_index=True)[1]]
                yield pa.RecordBatch.from_arrays([pa.array(part[use]), pa.array(key[use])], ["part", "key"])
    return run


def _deal_tokens(common, counted, deal: Deal):
    """For each block and part a row of tokens with the two tokens before them, and for each
    block one row with its ids and the sums over common words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text, keys, learned in _blocks(batches):
            block, n = rows.column("row")[0].as_py(), len(rows)
            code = common.value.code(keys)
            repeated = np.where((code == _RARE) & ~may_have(counted.value, keys), _ONCE, code)
            end = common.value.code(np.array([_END]))[0]
            words = np.array([_before(keys, _END, 2), _before(keys, _END, 1), keys])
            codes = np.array([np.where(words[1] == _END, _ONCE, _before(repeated, end, 2)), _before(code, end, 1), repeated])
            part = deal.part(text, *_contexts(*words[:2]))
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(deal.parts + 1))
            is_common, ids = code > _RARE, rows.column("doc_id")
            head = np.array([np.bincount(text, minlength=n), np.bincount(text[is_common], minlength=n),
                             np.bincount(text, np.where(is_common, np.log10(common.value.n[code] + 1.0), 0), n)])
            head = np.vstack((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), head.view(np.int64)))
            out = [(block % deal.parts, block, True, 0, head.tobytes(), b"")]
            for k in np.flatnonzero(np.diff(bounds)).tolist():
                at = order[bounds[k]:bounds[k + 1]]
                place = 2 * np.diff(text[at], prepend=0) + learned[text[at]]
                coded = codes[:, at]
                out.append((k, block, False, len(at), _packed(np.vstack((place, coded))), words[:, at][coded == _RARE].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], [c.split()[0] for c in _DEALT.split(", ")])
    return run


def _after(context: np.ndarray, word: np.ndarray, learned: np.ndarray, q: np.ndarray, frequent: Frequent,
           counts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each token after its context, if that is kept, and how often the context was seen.

    ``q`` is the probability after the shorter context.  A context is kept if what follows it
    diverges so far from what follows the shorter one that its occurrences gain
    ``LEAST_GAIN`` nats.  The weight that discounts leave in it goes to the shorter context's
    distribution."""
    first, of = _groups(context)
    contexts = context[first]
    first, gram = _groups(_gram_keys(context, word))
    total, n, owner = np.bincount(of, learned), np.bincount(gram, learned), of[first]
    at = _find(frequent.keys, contexts)
    split = at >= 0
    total[split] = frequent.total[at[split]]
    elsewhere = split[owner]
    n[elsewhere] = np.append(counts[1], 0)[_find(counts[0], _gram_keys(context[first[elsewhere]], word[first[elsewhere]]))]
    n[(n < LEAST_COUNT) | (word[first] == _EMPTY)] = 0
    often = np.flatnonzero(n)
    own = np.zeros(len(n))
    own[often] = (n[often] - DISCOUNT) / total[owner[often]]
    rest = 1 - np.bincount(owner, own)
    gain = np.bincount(owner[often], n[often] * np.log(own[often] / q[first[often]]), len(total))
    kept = (gain + (total - np.bincount(owner, n)) * np.log(rest) >= LEAST_GAIN) & (contexts != _EMPTY)
    rest[split] = frequent.rest[at[split]]
    kept[split] = ~np.isnan(rest[split])
    at = np.flatnonzero(kept[of])
    p = q.copy()
    p[at] = own[gram[at]] + rest[of[at]] * q[at]
    return p, total[of]


def _slices(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Places of all tokens, those with equal keys in the same slice."""
    order = np.argsort(keys)
    start = 0
    while start < len(order):
        last = keys[order[min(start + SLICE_TOKENS, len(order)) - 1]]
        stop = int(np.searchsorted(keys, last, "right", sorter=order))
        yield order[start:stop]
        start = stop


def _score_part(common, frequent, size: float):
    """What the tokens of a part add to the sums of their texts: for rare words whether they are known
    and their base score, and for all what their contexts change."""
    def run(dealt: pa.Table, counts: pa.Table) -> pa.Table:
        heads = dealt.filter(dealt.column("head"))
        out = [(block, True, 0, head) for block, head in zip(heads.column("block").to_pylist(), heads.column("codes").to_pylist())]
        rows = dealt.filter(pc.invert(dealt.column("head"))).drop_columns(["part", "head"]).to_pylist()
        order = np.argsort(counts.column("key").to_numpy())
        counts = tuple(counts.column(c).to_numpy()[order] for c in ("key", "n"))
        starts = np.cumsum([0] + [row["tokens"] for row in rows])
        # Rare words get codes after the common ones.
        rare, code = np.unique(np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(row.pop("rare"), np.int64) for row in rows)]), return_inverse=True)
        least, code = len(common.value.keys), (code + len(common.value.keys)).astype("<u4")
        keys, n = np.append(common.value.keys, rare), np.append(common.value.n, np.append(counts[1], 0)[_find(counts[0], rare)])
        places, codes, used = np.empty(starts[-1], "<u4"), np.empty((3, starts[-1]), "<u4"), 0
        for row, i, j in zip(rows, starts, starts[1:]):
            coded = _unpacked(row["codes"], 4, row["tokens"])
            is_rare = coded[1:] == _RARE
            coded[1:][is_rare] = code[used:used + is_rare.sum()]
            used += is_rare.sum()
            places[i:j], codes[:, i:j] = coded[0], coded[1:]
        new = places > 1
        new[starts[:-1]] = True
        spots = np.cumsum(new, dtype=np.int32) - 1  # one for each text of each row
        sums = np.zeros((3, spots[-1] + 1 if len(spots) else 0))
        for at in _slices(codes[1]):
            before, last, word = keys[codes[:, at]]
            alone, learned = (n[codes[2, at]] + 1) / size, places[at] & 1
            one, two = _contexts(before, last)
            del before, last  # a very common word's slice is large
            p, seen = _after(one, word, learned, alone, frequent.value, counts)
            del one
            p, _ = _after(two, word, learned, p, frequent.value, counts)
            np.add.at(sums[2], spots[at], np.log10(p / alone))
            is_rare = codes[1, at] >= least
            at, seen = spots[at[is_rare]], seen[is_rare]
            np.add.at(sums[0], at, seen > 0)
            np.add.at(sums[1], at, np.log10(seen + 1))
        steps = np.where(new, places >> 1, 0)[new]
        more = np.rint(sums[2] * SCORE_UNIT).astype("<i8").view("<u4").reshape(-1, 2).T
        packed = np.vstack((steps, sums[0].astype("<u4"), sums[1].astype("<f4").view("<u4"), more))
        ends = np.append(spots[starts[:-1]], len(steps))
        out += [(row["block"], False, int(j - i), _packed(packed[:, i:j])) for row, i, j in zip(rows, ends, ends[1:])]
        types = (pa.int64(), pa.bool_(), pa.int64(), pa.binary())
        return pa.table([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], ["block", "head", "texts", "sums"])
    return run


def _add_up(size: float):
    """Token counts and scores of each text of a block."""
    def run(block: pa.Table) -> pa.Table:
        head = np.frombuffer(block.filter(block.column("head")).column("sums")[0].as_py(), np.int64).reshape(5, -1)
        tokens, known, base = head[2:].view(np.float64).copy()
        more = np.zeros(len(tokens))
        parts = block.filter(pc.invert(block.column("head")))
        for n, sums in zip(parts.column("texts"), parts.column("sums")):
            sums = _unpacked(sums.as_py(), 5, n.as_py())
            texts = np.cumsum(sums[0], dtype=np.int64)
            known[texts] += sums[1]
            base[texts] += sums[2].view("<f4")
            more[texts] += np.ascontiguousarray(sums[3:].T).view("<i8")[:, 0] / SCORE_UNIT
        base -= tokens * np.log10(size)
        return pa.table({"doc_id": pa.array(head[0], mask=head[1].astype(bool)), "n_tokens": tokens.astype(np.int64),
                         "n_known": known.astype(np.int64), "base_score": base, "score": base + more})
    return run


def text_scores(docs: DataFrame, common_share: float = COMMON_SHARE, part_tokens: int = PART_TOKENS) -> DataFrame:
    """Score every text by a model learned from the texts that aren't held out.

    ``docs`` needs doc_id (long), text and held_out (boolean, null counts as false).
    A text's tokens are its words, with A-Z lower-cased, and one end.  Returns a row
    for each text: doc_id, n_tokens, n_known (tokens seen in learning),
    train_tokens, base_score (log10 probability by add-one token frequencies) and
    score (that of the suffix tree: each token after the longest kept context of up to two
    tokens).  Null and blank texts have the end only.

    Each token is shuffled once, with the two tokens before it, to the part of the word before
    it.  There all its contexts are counted and tested, and the token is scored at once; only
    the sums of each text go back.  No context is left out for being rare.  Common words
    take about two bytes each in this shuffle.  Contexts of more than ``part_tokens`` tokens
    are counted beforehand, so that no part gets much more than that.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"), F.monotonically_increasing_id().alias("row"))
    spread = docs.sparkSession.sparkContext.broadcast
    vocabulary = saved(docs.mapInArrow(_count_tokens, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "vocabulary")
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = float(tokens + kinds + 1)
    is_common = F.col("n") >= common_share * tokens
    common = spread(Common.of(vocabulary.where(is_common).toArrow()))
    frequent, followers = frequent_contexts(docs, vocabulary, size, part_tokens)
    counts = vocabulary.where(~is_common & (F.col("n") >= LEAST_COUNT))
    for table in followers:
        counts = counts.unionByName(table)
    counted = spread(key_filter(counts))
    deal = Deal(tokens // part_tokens + 1, part_tokens, frequent.keys, frequent.total)
    asked = docs.mapInArrow(_ask_counts(common, counted, deal), "part long, key long").distinct().join(counts, "key")
    dealt = docs.mapInArrow(_deal_tokens(common, counted, deal), _DEALT)
    sums = dealt.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(
        _score_part(common, spread(frequent), size), "block long, head boolean, texts long, sums binary")
    scores = sums.groupBy("block").applyInArrow(_add_up(size), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scores.withColumn("train_tokens", F.lit(tokens).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of those outside a held-out seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out(7).alias("held_out"))
    return text_scores(docs).select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score")
