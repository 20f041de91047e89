"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tripframe.llm import near_duplicates as near_duplicates_module
from tripframe.llm.key_filter import key_filter, may_have
from tripframe.llm.near_duplicates import _possible, near_duplicates, parity, super_minhash
from tripframe.llm.storage import saved
from tripframe.llm.words import mix

SCHEMA = "doc_id long, text string, bands string, root long"


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows, size):
    sets = [_shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[find(i)] = find(j)
    low = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            low[find(i)] = min(r[0], low.get(find(i), r[0]))
    return sorted(((r[0], len(sets[i]), low.get(find(i))) for i, r in enumerate(rows)), key=str)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_those_of_all_pairs(spark, size):
    rng = random.Random(7)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "É é", "one  two\n", "x " * 9000]
    for _ in range(25):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice((4, 30, 60, 900)))]
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"e{rng.randrange(99)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(1000 - i, t, "x", None) for i, t in enumerate(texts)] + [(None, "one", None, 1), (5, "one", None, 1), (5, "one", None, 1)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), size).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == _expected(rows, size)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for n in (1, 12, 200, 5000):
        shared, own = mix(rng.integers(0, 2**63, 4 * n).astype(np.uint64)), mix(rng.integers(0, 2**63, n).astype(np.uint64))
        a, b = super_minhash(np.repeat([0, 1], [4 * n, 5 * n]), np.concatenate((shared, shared, own)), 2)
        assert np.isfinite(a).all()
        assert abs((a == b).mean() - 0.8) < 0.15


def test_parities_drop_only_pairs_that_cannot_be_alike(spark):
    rng = np.random.default_rng(6)
    pairs = []
    for size in [*rng.integers(1, 400, 300), 9000, 9000]:
        a = set(rng.integers(0, 1 << 40, size).tolist())
        b = set(list(a)[:int(len(a) * rng.random() * 1.2)]) | set(rng.integers(0, 1 << 40, rng.integers(0, 60)).tolist())
        pairs.append((a, b))

    def bits(s):
        return parity(np.zeros(len(s), np.int64), np.array(list(s), np.uint64), 1).view(np.int64).tolist()
    rows = [(i, len(a), len(b), bits(a), bits(b)) for i, (a, b) in enumerate(pairs)]
    table = spark.createDataFrame(rows, "i long, n long, n_b long, parity array<long>, parity_b array<long>")
    kept = {r.i for r in table.where(_possible(80)).collect()}
    alike = {i for i, (a, b) in enumerate(pairs) if 100 * len(a & b) >= 80 * len(a | b)}
    assert alike and alike <= kept and len(kept) < len(alike) + 20


def test_texts_without_candidates_are_not_shuffled(spark, monkeypatch):
    plans = {}

    def noted(table, name):
        plans[name] = table._jdf.queryExecution().executedPlan().toString()
        return saved(table, name)
    monkeypatch.setattr(near_duplicates_module, "saved", noted)
    monkeypatch.setattr(near_duplicates_module, "key_filter", lambda keys: filters.append(key_filter(keys)) or filters[-1])
    filters = []
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i:i + 20]) for i in range(0, 400, 20)] + [" ".join(words[:19])]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = near_duplicates(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA), 2).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.doc_id for r in rows if not r.kept} == {20}
    keys = {r.doc_id: may_have(filters[0], np.array([r.text_key]))[0] for r in rows}
    assert keys[0] and keys[20] and sum(keys.values()) < 6
    for name in ("candidates", "shapes"):  # filtered before the join's two shuffles, and not shuffled again after it
        assert "MapInArrow" in plans[name] and plans[name].count("Exchange hashpartitioning") == 2
