"""Quality scores of documents, learned from pairs of better and worse ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.storage import saved
from tripframe.llm.words import ALPHANUMERIC, byte_set, chunks, find_words

#: Width of the groups of scores that pairs are summed up by, and the greatest distance
#: from the mean score that is told apart.
SCORE_STEP, MAX_SCORE = 0.02, 20.0
FEATURES = ("symbols", "capitals", "bare_symbols", "repeats", "distinct", "word_length", "digits", "log_words")
_SYMBOLS = byte_set((0x21, 0x21), (0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_UPPER, _DIGITS = byte_set((0x41, 0x5A)), byte_set((0x30, 0x39))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in chunks(batch.column("text")):
            n = len(offsets) - 1
            words = find_words(data, offsets)
            count = np.bincount(words.text, minlength=n)
            total = np.maximum(count, 1)

            def share(flags: np.ndarray, least: int = 1) -> np.ndarray:
                """Of each text's words, the share that has so many flagged bytes."""
                sums = np.concatenate(([0], np.cumsum(flags[data])))
                return np.bincount(words.text[sums[words.end] - sums[words.start] >= least], minlength=n) / total

            named = np.concatenate(([0], np.cumsum(ALPHANUMERIC[data])))
            bare = np.bincount(words.text[named[words.end] == named[words.start]], minlength=n) / total
            same = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
            order = np.lexsort((words.hash, words.text))
            text, hashes = words.text[order], words.hash[order]
            fresh = np.ones(len(text), bool)
            fresh[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
            distinct = np.bincount(text[fresh], minlength=n)
            length = np.bincount(words.text, weights=words.end - words.start, minlength=n) / total
            values = (share(_SYMBOLS), share(_UPPER, 2), bare, np.bincount(words.text[1:][same], minlength=n) / total,
                      np.log(np.maximum(distinct, 1)) / np.log(total + 1), np.log1p(length), share(_DIGITS), np.log1p(count))
            part = batch.slice(rows.start, n)
            columns = {c: part.column(c) for c in part.schema.names if c != "text"}
            columns |= {f: pa.array(v.astype(np.float64)) for f, v in zip(FEATURES, values)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def text_features(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its ``FEATURES``: shares of words with odd symbols, with
    two capitals, without letters, equal to the word before, and so on."""
    docs = docs.drop(*FEATURES).withColumn("text", F.col("text").cast("string"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(_measure, fields + ", ".join(f"{f} double" for f in FEATURES))


def _pair_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the mean log-likelihood over all pairs of a good and a
    bad row.  Each side has a line for every group of rows with about the same score:
    their number, the sums of their features and those of the features' products."""
    k = len(weights)
    (n, x, xx), (m, y, yy) = ((t[:, 0], t[:, 1:k + 1], t[:, k + 1:]) for t in (good, bad))
    p = 1 / (1 + np.exp(np.clip((x @ weights / n)[:, None] - y @ weights / m, -30, 30)))
    slope = x.T @ (p @ m) - y.T @ (n @ p)
    q = p * (1 - p)
    curve = np.zeros((k, k))
    curve[np.triu_indices(k)] = xx.T @ (q @ m) + yy.T @ (n @ q)
    curve += np.triu(curve, 1).T - x.T @ q @ y - y.T @ q.T @ x
    pairs = n.sum() * m.sum()
    return slope / pairs, curve / pairs


def fit_ranking(rows: DataFrame) -> tuple[np.ndarray, float]:
    """Bradley-Terry weights from all preference pairs, and the score that parts the
    share of bad rows.  ``rows`` has the ``FEATURES`` and ``good``.

    Each good row is preferred to each bad one with a probability that is logistic in the
    difference of their scores, so the weights maximise the logistic likelihood of
    feature differences (Newton's method, with a small ridge).  In each step Spark sums
    up the rows by score, in groups ``SCORE_STEP`` wide; pairs of groups then stand for
    all pairs of rows.  Without rows of both kinds all weights are 0."""
    n_good, n_bad, *moments = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *map(F.avg, FEATURES), *map(F.stddev_pop, FEATURES)).first()
    k = len(FEATURES)
    if not n_good or not n_bad:
        return np.zeros(k), 0.0
    scale = np.array(moments[k:]) + 1e-9
    x = [(F.col(f) - mean) / s for f, mean, s in zip(FEATURES, moments[:k], scale.tolist())]
    sums = [F.count("*"), *map(F.sum, x), *(F.sum(x[i] * x[j]) for i, j in zip(*np.triu_indices(k)))]
    weights = np.zeros(k)
    for _ in range(25):
        score = sum((c * w for c, w in zip(x, weights.tolist())), F.lit(0.0))
        group = F.rint(F.greatest(F.least(score, F.lit(MAX_SCORE)), F.lit(-MAX_SCORE)) / SCORE_STEP)
        found = np.array(rows.groupBy("good", group.alias("group")).agg(*sums).drop("group").collect(), float)
        slope, curve = _pair_sums(found[found[:, 0] == 1, 1:], found[found[:, 0] == 0, 1:], weights)
        step = np.linalg.solve(curve + 1e-3 * np.eye(k), slope - 1e-3 * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    weights = np.round(weights / scale, 9)  # sums differ in their last digits by the order of rows
    ranks = [(n_bad + r) / (n_good + n_bad) for r in (-0.5, 0.5)]
    return weights, float(np.mean(rows.agg(F.percentile_approx(_score(weights), ranks, 100_000)).first()[0]))


def _score(weights: np.ndarray) -> Column:
    return sum((F.col(f) * w for f, w in zip(FEATURES, weights.tolist())), F.lit(0.0))


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Score every document between 0 and 1; good ones have ``least`` or more.

    ``labels`` has doc_id and quality (1 good, 0 bad) of the documents to learn
    from.  All are learned from but those without an id or label.  The cut lies at the
    quantile of the scores that is the share of bad labels, and gets the score ``least``.

    Returns the columns of ``docs`` but for ``text``, with ``score``; a column of
    that name is replaced.  Null and blank texts have a score like others.  With
    labels of one kind or none, all documents have the score ``least``.
    """
    names = [c for c in docs.columns if c not in ("text", "score", *FEATURES)]
    measured = saved(text_features(docs.select(*names, "text")), "features")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = measured.select("doc_id", *FEATURES).join(known, "doc_id").select(*FEATURES, (F.col("quality") > 0).alias("good"))
    weights, cut = fit_ranking(saved(rows, "labelled"))
    score = _score(weights) - cut + float(np.log(least / (1 - least)))
    return measured.select(*names, (1 / (1 + F.exp(-score))).alias("score"))


def held_out(divisor: int, remainder: int = 2) -> Column:
    """Rows kept from learning: by the CRC-32 of the id as text.  Never null."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside a held-out quarter."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(4))
    return quality_scores(docs, labels).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
