"""Token ids, decoded texts and token counts of whole documents.

Tokenizers are public vocabulary files, given by path; nothing is trained here.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.words import NOT_SPACE, buffers, find_words, hash_spans

#: Texts handled together.
GROUP_BYTES = 1 << 22
#: Encoded fragments that a worker keeps from one group of texts to the next.
KEPT_FRAGMENTS = 1_000_000
_SAME = np.arange(256, dtype=np.uint8)
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _alphabet() -> dict[str, int]:
    """Byte of each character that byte-level vocabularies write for bytes:
    printable Latin-1 characters stand for themselves, the rest follow from 256."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(4)
def _vocabulary(path: str) -> dict[bytes, int]:
    """Ids by the bytes of the token, without special tokens and end-of-word marks."""
    letters, tokenizer = _alphabet(), _tokenizer(path)
    return {bytes(letters[c] for c in token): i
            for token, i in ((t.removesuffix("</w>"), i) for t, i in tokenizer.get_vocab(with_added_tokens=False).items())}


@lru_cache(4)
def forced_cuts(path: str) -> np.ndarray:
    """Flags of the byte pairs between which every encoding has a token border.

    These are pairs that no vocabulary token contains, special tokens included, of
    two ASCII bytes of different kinds (letter, digit, other) or two digits.  The
    kinds matter because the tokenizer splits words there too: a cut inside a word
    would give its first part a wrong end-of-word mark."""
    tokenizer = _tokenizer(path)
    inside = np.zeros((256, 256), bool)
    special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]
    for token in [*_vocabulary(path), *special]:
        pair = np.frombuffer(token, np.uint8)
        inside[pair[:-1], pair[1:]] = True
    kind = np.array([0 if chr(b).isalpha() else 1 if chr(b).isdigit() else 2 for b in range(128)])
    cuts = np.zeros((256, 256), bool)
    cuts[:128, :128] = (kind[:, None] != kind) | (kind[:, None] + kind == 2) & (kind == 1)
    lower = np.arange(256)
    lower[0x41:0x5B] += 32
    return cuts & ~inside[lower][:, lower] & ~inside


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    data, offsets = buffers(batch.column("text"))
    row = 0
    while row < len(batch):
        end = min(max(int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES, "right")) - 1, row + 1), len(batch))
        yield batch.slice(row, end - row), data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _encode_all(tokenizer, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all fragments in a row, and how many each has.  Many are encoded as
    one text, with spaces between them, which is faster than one by one."""
    flat, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for i in range(0, len(fragments), 1000):
        some = fragments[i:i + 1000]
        encoded = tokenizer.encode(" ".join(some), add_special_tokens=False)
        begin = np.cumsum([0, *(len(f) + 1 for f in some)])
        at = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded))
        flat.append(np.array(encoded.ids, np.int32))
        sizes.append(np.bincount(np.searchsorted(begin, at, "right") - 1, minlength=len(some)))
    return np.concatenate(flat), np.concatenate(sizes)


class EncodedFragments:
    """Ids of the fragments met so far, found by hash, so that each is encoded once.

    When the table is full, it starts anew with the fragments of the current texts."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def of(self, hashes: np.ndarray, raw: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of some fragments, sorted by hash, stand in ``ids``, and how many each has."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            flat, sizes = _encode_all(self.tokenizer, [raw[s:e].decode() for s, e in zip(start[new].tolist(), end[new].tolist())])
            begin = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate((self.ids, flat))
            self.begin, self.sizes = np.insert(self.begin, at[new], begin), np.insert(self.sizes, at[new], sizes)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            at = np.searchsorted(self.hashes, hashes)
        begin, sizes = self.begin[at], self.sizes[at]
        if len(self.hashes) > KEPT_FRAGMENTS:
            self.ids = self.ids[ranges(begin, sizes)]
            begin = np.cumsum(sizes, dtype=np.int64) - sizes
            self.hashes, self.begin, self.sizes = hashes, begin, sizes
        return begin, sizes


def ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of each range, one range after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_batches(path: str, decode: bool = False):
    """A function that replaces the texts of Arrow batches by their ids; see ``encode``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cuts, known = _tokenizer(path), forced_cuts(path), EncodedFragments(path)
        for batch in batches:
            for part, data, offsets in _groups(batch):
                words = find_words(data, offsets, NOT_SPACE, cuts, _SAME)
                hashes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
                begin, sizes = known.of(hashes, data.tobytes(), words.start[first], words.end[first])
                begin, counts = begin[which], sizes[which]
                tokens = known.ids[ranges(begin, counts)]
                per_text = np.bincount(words.text, weights=counts, minlength=len(part)).astype(np.int64)
                borders = np.concatenate(([0], np.cumsum(per_text))).astype(np.int32)
                columns = [part.column(c) for c in part.schema.names if c != "text"]
                names = [c for c in part.schema.names if c != "text"]
                columns.append(pa.ListArray.from_arrays(pa.array(borders), pa.array(tokens)))
                names.append("token_ids")
                if decode:
                    texts = [tokenizer.decode(tokens[a:b].tolist(), skip_special_tokens=False)
                             for a, b in zip(borders[:-1].tolist(), borders[1:].tolist())]
                    columns.append(pa.array(texts, pa.string()))
                    names.append("decoded")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def encode(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """Token ids of each whole text, equal to those of the tokenizers library
    without added special tokens, truncation or padding.

    Texts are cut where no token can reach across: at white space, and between
    byte pairs that occur inside no vocabulary token (``forced_cuts``).  Equal
    fragments are encoded once for a group of texts, and a text's ids are those of
    its fragments in order.  This suits word-level vocabularies that drop white space.

    Column ``text`` is replaced by ``token_ids`` (array of int) and, with
    ``decode``, the text that the ids decode to (``decoded``).  Other columns stay;
    ones named like the new columns are replaced.  Null and blank texts have no ids.
    """
    docs = docs.drop("token_ids", "decoded").withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    schema = (fields + ", " if fields else "") + "token_ids array<int>" + (", decoded string" if decode else "")
    return docs.mapInArrow(encode_batches(tokenizer_path, decode), schema)


class PrefixCounts:
    """Token counts of every prefix of a word under byte-pair encoding.

    The tokens of a prefix are those of a shorter prefix and one more token.  That
    token is the only one that ends there and encodes next to the token before it
    unchanged, so one scan over a word finds the counts of all its prefixes."""

    #: Pairs are kept between words; the table starts anew when it holds so many.
    PAIRS = 400_000
    #: Words of up to so many bytes are scanned together, longer ones one by one.
    SHORT = 48

    def __init__(self, path: str):
        self.model = _tokenizer(path).model
        self.ids = _vocabulary(path)
        self.characters = {i: t for t, i in _tokenizer(path).get_vocab(with_added_tokens=False).items()}
        self.longest = max(map(len, self.ids))
        self.special = [t.content for t in _tokenizer(path).get_added_tokens_decoder().values()]
        self.around = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[int, bool] = {}
        tokens = [t for t in self.ids if len(t) <= self.SHORT]
        hashes = self._hashes(tokens)
        order = np.argsort(hashes)
        self.hashes, self.tokens = hashes[order], np.array([self.ids[t] for t in tokens])[order]

    @staticmethod
    def _hashes(words: list[bytes]) -> np.ndarray:
        ends = np.cumsum([0, *map(len, words)])
        return hash_spans(np.frombuffer(b"".join(words), np.uint8), ends[:-1], ends[1:], _SAME)

    def _fits(self, last: int, token: int) -> bool:
        """Whether the two tokens' joined text (last is -1 at the start) encodes to them."""
        pair = (last + 1 << 32) + token
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= self.PAIRS:
                self.pairs.clear()
            want = [token] if last < 0 else [last, token]
            got = self.model.tokenize("".join(self.characters[i] for i in want))
            known = self.pairs[pair] = [t.id for t in got] == want
        return known

    def of_word(self, word: bytes) -> list[int]:
        """Token counts of the prefixes of 0, 1, 2, ... bytes."""
        counts, last, ids = [0], [-1], self.ids
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ids.get(word[start:end])
                if token is not None and self._fits(last[start], token):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
        return counts

    def of_words(self, words: list[bytes]) -> np.ndarray:
        """Prefix counts of many words of at most ``SHORT`` bytes, a row for each
        word: the scan of ``of_word``, with one step for all words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        sizes, width = sizes[order], int(sizes.max(initial=0))
        text = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in order.tolist()), np.uint8).reshape(len(words), width)
        counts, last = np.zeros((len(words), width + 1), np.int64), np.full((len(words), width + 1), -1)
        for end in range(1, width + 1):
            open_words = np.arange(np.searchsorted(-sizes, -end, "right"))
            for start in range(end):
                if not len(open_words):
                    break
                part = text[open_words, start:end].ravel()
                at = np.arange(len(open_words)) * (end - start)
                hashes = hash_spans(part, at, at + end - start, _SAME)
                found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                here = np.flatnonzero(self.hashes[found] == hashes)
                rows, token = open_words[here], self.tokens[found[here]]
                pairs, which = np.unique((last[rows, start] + 1 << 32) + token, return_inverse=True)
                fits = np.array([self._fits((p >> 32) - 1, p & 0xFFFFFFFF) for p in pairs.tolist()], bool)[which]
                rows, token = rows[fits], token[fits]
                counts[rows, end], last[rows, end] = counts[rows, start] + 1, token
                left = np.ones(len(open_words), bool)
                left[here[fits]] = False
                open_words = open_words[left]
        out = np.empty_like(counts)
        out[order] = counts
        return out

    def of_fragments(self, fragments: list[bytes]) -> np.ndarray:
        """Tokens of pieces of text, each white space and the word after it, which
        may hold special tokens."""
        totals, owner, words = np.zeros(len(fragments), np.int64), [], []
        for i, fragment in enumerate(fragments):
            text = fragment.decode()
            parts = self.around.split(text) if self.around and any(s in text for s in self.special) else (text,)
            for part in parts:
                if part in self.special:
                    totals[i] += 1
                    continue
                for word in _SPLIT.findall(part):
                    word = word.encode()
                    if len(word) > self.SHORT:
                        totals[i] += self.of_word(word)[-1]
                    else:
                        owner.append(i)
                        words.append(word)
        counts = self.of_words(words)
        np.add.at(totals, np.array(owner, np.int64), counts[np.arange(len(words)), list(map(len, words))])
        return totals


#: Counts of fragments that a worker keeps between groups of texts.
KEPT = 300_000


def _count(path: str, budget: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes, known = PrefixCounts(path), {}
        for batch in batches:
            for part, data, offsets in _groups(batch):
                n = len(part)
                words = find_words(data, offsets, NOT_SPACE, None, _SAME)
                # A fragment is a word with the white space before it; what follows the last word is one too.
                start = np.concatenate((words.end, offsets[:-1]))
                texts = np.concatenate((words.text, np.arange(n)))
                order = np.lexsort((start, texts))
                start, texts = start[order], texts[order]
                end = np.append(start[1:], 0)
                final = np.append(texts[1:] != texts[:-1], True)
                end[final] = offsets[texts[final] + 1]
                joined = words.end  # fragments end with their word
                at = np.searchsorted(joined, start, "right")
                has = at < len(joined)
                stop = np.where(has, joined[np.minimum(at, len(joined) - 1)] if len(joined) else 0, end)
                end = np.where(final, end, np.minimum(stop, offsets[texts + 1]))
                use = end > start
                start, end, texts = start[use], end[use], texts[use]
                hashes, first, which = np.unique(hash_spans(data, start, end, _SAME), return_index=True, return_inverse=True)
                keys = hashes.tolist()
                counts = np.fromiter((known.get(h, -1) for h in keys), np.int64, len(keys))
                new = np.flatnonzero(counts < 0)
                raw = data.tobytes()
                counts[new] = prefixes.of_fragments(
                    [raw[s:e] for s, e in zip(start[first[new]].tolist(), end[first[new]].tolist())])
                if len(known) + len(new) > KEPT:
                    known.clear()
                known.update(zip(hashes[new].tolist(), counts[new].tolist()))
                sums = np.concatenate(([0], np.cumsum(counts[which])))  # the prefix table: tokens up to each fragment's end
                borders = np.searchsorted(texts, np.arange(n + 1))
                fit = np.searchsorted(sums, sums[borders[:-1]] + budget, "right") - 1
                fit = np.minimum(fit, borders[1:])
                fit_end = np.where(fit > borders[:-1], np.append(end, 0)[fit - 1], offsets[:-1])
                columns = {c: part.column(c) for c in part.schema.names if c != "text"}
                columns |= {"n_bytes": pa.array(np.diff(offsets)), "n_tokens": pa.array(np.diff(sums[borders])),
                            "fit_bytes": pa.array(fit_end - offsets[:-1])}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
    return run


def token_counts(docs: DataFrame, tokenizer_path: str, budget: int = 1024) -> DataFrame:
    """Exact token counts of whole texts under a byte-level BPE vocabulary, and
    where to cut a text that must fit a budget, without encoding it again.

    A table of the tokens up to the end of each word is built per text from the
    prefix counts of its distinct words (``PrefixCounts``).  Column ``text`` is
    replaced by n_bytes, n_tokens and fit_bytes: the bytes of the longest prefix
    ending with a word (or the text) that has at most ``budget`` tokens.  Other
    columns stay; ones named like the new columns are replaced.  Null is empty.
    """
    docs = docs.drop("n_bytes", "n_tokens", "fit_bytes").withColumn("text", F.col("text").cast("string"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(_count(tokenizer_path, budget), fields + "n_bytes long, n_tokens long, fit_bytes long")


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(docs, path, decode=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(docs, path, 1024).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "fit_bytes")
