"""Main text of web pages: the contiguous part with the best score."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from math import tanh

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# As in browsers, a quote opens a value only after an equals sign; a stray one is part of the tag.
_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
#: Elements that hold other parts of a page; a word belongs to all that enclose it.
HOLDERS = frozenset("article aside body button details dialog div dl fieldset figure footer form header main menu nav ol section "
                    "select table ul".split())
#: Holders that may stand anywhere say little by themselves: ``div`` and ``section``
#: nothing, and the others never weigh less than this, so a list in an article stays
#: although most lists are menus.
LEAST_PLAIN = -0.5
#: Elements and names that mark other parts than the main text before anything is learned.
AROUND = frozenset("aside button dialog footer form header menu nav select ad ads advert advertisement banner comment comments cookie "
                   "newsletter notice promo related respond share sidebar social sponsored".split())
#: Elements that a form only holds when it is wrapped around the whole page.
PARTS = frozenset("article footer header main nav".split())
#: So many class names and ids have a weight: those that hold the most words.  This bounds the table of weights.
MOST_NAMES = 1 << 17
#: Names in AROUND start with this weight, as if it came from so many words.
START, START_WORDS = -4.0, 100
#: What a tag costs where holders speak for the main text, and elsewhere, against
#: about 1 for a word in the main text.
TAG_COSTS = 0.05, 1.0
#: The most that an unwanted block, such as an advert, costs between two stretches of
#: text.  Within an element that clearly holds the main text it costs nothing.
BLOCK_COST = 10.0


class Holder:
    """An open element of ``HOLDERS`` with its class names and ids, and the one around it."""

    __slots__ = ("outer", "tag", "names", "words", "value", "speaks", "vetoed", "parts", "block", "left")

    def __init__(self, outer: Holder | None, tag: str, names: tuple[str, ...]):
        self.outer, self.tag, self.names, self.words = outer, tag, names, 0
        self.parts = False


def _feature(name: str) -> str:
    return f".{name}" if name in AROUND else f"#{name}"


def _names(attributes: str) -> tuple[str, ...]:
    names = {n for m in _NAMES.finditer(attributes) for n in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if n}
    return tuple(sorted(set(map(_feature, names))))


def _drop_frame_names(holders: list[Holder], loose: int) -> None:
    """Forget the names of holders that frame the main text: they tell what else is
    there, as in ``<body class="has-sidebar">``.

    These are ``body``, and the main element with all around it: ``main``, or an
    ``article`` with over half of the words.  Without one, all that hold over nine tenths
    of the words count.  Words in elements such as ``nav`` are left out; ``loose`` words
    are in no holder.  A form that holds such parts of a page as ``PARTS`` is wrapped around
    the page, and counts as a plain ``div``."""
    for holder in reversed(holders):
        if holder.tag == "form" and holder.parts:
            holder.tag = "div"
        if holder.outer:
            holder.outer.parts |= holder.parts or holder.tag in PARTS
        if holder.outer and holder.tag not in AROUND:
            holder.outer.words += holder.words
    total = loose + sum(h.words for h in holders if not h.outer and h.tag not in AROUND)
    named = [h for h in holders if h.tag == "main" or h.tag == "article" and 2 * h.words > total]
    frame = max(named, key=lambda h: h.words, default=None)
    for holder in holders:
        if holder.tag == "body" or frame is None and 10 * holder.words > 9 * total:
            holder.names = ()
    while frame:
        frame.names, frame = (), frame.outer


def read_pieces(page: str) -> tuple[list[tuple[str, str, int, Holder | None]], list[Holder]]:
    """Tags and texts of a page in order: tag name ("" for text), text, its number of
    words, and the innermost holder; and all holders, outer ones first."""
    pieces, holders = [], []
    inner: Holder | None = None
    loose = 0
    for piece in _PIECE.finditer(page):
        if piece[5]:
            n = len(piece[5].split())
            if inner:
                inner.words += n
            else:
                loose += n
            pieces.append(("", piece[5], n, inner))
        elif piece[3]:
            tag = piece[3].lower()
            if tag in HOLDERS:
                if piece[2]:
                    closed = inner
                    while closed and closed.tag != tag:
                        closed = closed.outer
                    inner = closed.outer if closed else inner
                else:
                    inner = Holder(inner, tag, _names(piece[4]))
                    holders.append(inner)
            pieces.append((tag, "", 0, inner))
    _drop_frame_names(holders, loose)
    return pieces, holders


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words inside and outside the named main element, by feature of the holders."""
    for batch in batches:
        counts: dict[str, list[int]] = {}
        for page in batch.column("html").to_pylist():
            if not page or not re.search(r"<(?:article|main)\b", page, re.I):
                continue
            for tag, _, n, inner in read_pieces(page)[0]:
                if tag or not n or not inner:
                    continue
                tags, features = set(), set()
                while inner:
                    tags.add(inner.tag)
                    features.update(inner.names)
                    inner = inner.outer
                inside = not tags.isdisjoint(("article", "main")) and tags.isdisjoint(AROUND)
                for feature in tags | features:
                    counts.setdefault(feature, [0, 0])[inside] += n
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c[1] for c in counts.values()], pa.int64()),
                                          pa.array([c[0] for c in counts.values()], pa.int64())], ["feature", "inside", "outside"])


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Log-odds of the main text for each kind of holder, from all pages whose
    markup names the main element (``article`` or ``main``); these are the labelled
    pages.  Elements known to mark other parts never weigh more than ``START``; such
    class names and ids start there, and what is learned can outweigh it."""
    counts = pages.select(F.col("html").cast("string").alias("html")).mapInArrow(
        _count, "feature string, inside long, outside long").groupBy("feature").agg(
        F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    most = len(HOLDERS) + len(AROUND) + MOST_NAMES
    rows = counts.orderBy(F.col("feature").startswith("#"), (F.col("inside") + F.col("outside")).desc(), "feature").limit(most).collect()
    total = {r.feature: (r.inside, r.outside) for r in rows}
    inside, outside = total.get("body", (1, 1))
    weights = {f: START for f in [*(HOLDERS & AROUND), *map(_feature, AROUND)]}
    share = (inside + 1) / (inside + outside + 2)
    for feature, (a, b) in total.items():
        if feature in ("div", "section"):
            continue
        if feature.startswith("."):
            a, b = a + START_WORDS * share * np.exp(START), b + START_WORDS * (1 - share)
            weights[feature] = float(np.clip(np.log(a / b) - np.log(share / (1 - share)), -6, 6))
        elif feature != "body":
            learned = float(np.clip(np.log((a + 1) / (inside + 2)) - np.log((b + 1) / (outside + 2)), -6, 6))
            if feature in weights:
                learned = min(learned, weights[feature])
            elif feature in HOLDERS:
                learned = max(learned, LEAST_PLAIN)
            weights[feature] = learned
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum, found in one scan."""
    best, start, total, top = (0, 0), 0, 0.0, 0.0
    for at, score in enumerate(scores):
        if total <= 0:
            start, total = at, 0.0
        total += score
        if total > top:
            top, best = total, (start, at + 1)
    return best


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best contiguous region of a page, one a line.

    Words score about 1 where holders speak for the main text and below 0 where
    they speak against it; each tag costs ``TAG_COSTS``.  The region of the largest sum
    is taken, and texts of negative score within it are left out.  An unwanted block
    costs at most ``BLOCK_COST``, however long, so an advert doesn't cut an article in two."""
    pieces, scores = [], []
    found, holders = read_pieces(page or "")
    for holder in holders:
        own = weights.get(holder.tag, 0.0) + sum(weights.get(f, 0.0) for f in holder.names)
        outer = holder.outer
        holder.speaks = own + (outer.speaks if outer else 0.0)
        holder.vetoed = own <= -2 or bool(outer and outer.vetoed)
        holder.value = -1.0 if holder.vetoed else tanh(1 + holder.speaks)
        holder.block = outer.block if outer and outer.vetoed else holder
        holder.left = 0.0 if outer and outer.value > 0.95 else BLOCK_COST
    for tag, text, n, inner in found:
        value = inner.value if inner else tanh(1)
        if tag:
            score = -TAG_COSTS[value <= 0]
        else:
            score = value * n
            text = text if value > 0 else ""
        if inner and inner.vetoed:
            score = max(score, -inner.block.left)
            inner.block.left += score
        pieces.append((tag, text))
        scores.append(score)
    start, end = best_region(scores)
    blocks, line = [], []
    for tag, text in [*pieces[start:end], ("p", "")]:
        if not tag:
            line.append(text)
        elif tag == "br":
            line.append(" ")
        elif tag not in INLINE:
            blocks.append(" ".join(html.unescape("".join(line)).split()))
            line = []
    return "\n".join(b for b in blocks if b)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, to all pages.

    Weights are learned from the same pages in a pass before.  Scripts, styles,
    comments and markup are never text.  Character references are decoded, white
    space within a block becomes one space, and blocks are joined by line breaks.
    Null and empty pages, and pages without words, have an empty text.  A column
    named ``text`` is replaced; the others stay."""
    weights = pages.sparkSession.sparkContext.broadcast(learn_weights(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, weights.value) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(texts, pa.string())], [*names, "text"])

    pages = pages.drop("text").withColumn("html", F.col("html").cast("string"))
    names = [c for c in pages.columns if c != "html"]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "html")
    return pages.mapInArrow(run, fields + "text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
