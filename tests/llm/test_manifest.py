"""The dataset manifest against trees built one node at a time."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tripframe.llm.manifest import checked_documents, dataset_manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, received_text string, digest string, proof int"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(digests):
    """Root, and the siblings of each leaf from its own level up."""
    proofs, groups = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        up, merged = [], []
        for i in range(0, len(digests), 3):
            run = digests[i:i + 3]
            for s, members in enumerate(groups[i:i + 3]):
                for m in members:
                    proofs[m].append((run[:s], run[s + 1:]))
            up.append(_sha(*run))
            merged.append(sum(groups[i:i + 3], []))
        digests, groups = up, merged
    return digests[0], proofs


def _plain(rows):
    by_source = {}
    for r in rows:
        by_source.setdefault(r[1], []).append(r)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        members = sorted(by_source[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((members, *_tree([_leaf(r) for r in members])))
    root, above = _tree([t[1] for t in trees]) if trees else (None, [])
    out = []
    for (members, subroot, proofs), top in zip(trees, above):
        for r, proof in zip(members, proofs):
            path, node = proof + top, _leaf((*r[:4], r[5]))
            for before, after in path:
                node = _sha(*before, node, *after)
            out.append((r[0], _leaf(r), subroot, root, _sha(*[d for b, a in path for d in b + a]), node, node == root))
    return out


@pytest.mark.parametrize("sizes", [{}, {"a": 1}, {None: 4, "": 1, "é": 3, "z": 10, "b": 27, "Z": 28}, {"hot": 2200, "a": 2, "c": 730}])
def test_equals_a_tree_built_node_by_node(spark, sizes):
    rng, rows = random.Random(3), []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "a\nb", "é\n", "x" * 50])
            rows.append((len(rows), source, rng.choice([None, "en"]), rng.choice([None, 7]), text, rng.choice([text, "changed"]), "own", 1))
    rng.shuffle(rows)
    got = [tuple(r) for r in checked_documents(spark.createDataFrame(rows, DOCS)).collect()]
    assert sorted(got) == sorted(_plain(rows))


def test_repeated_rows_and_rows_without_id(spark):
    rows = [(None, "a", None, None, "x", "x", None, None)] * 3 + [(5, "a", "en", 1, "y", "y", None, None)] * 4 + [(5, "a", "en", 1, "z", "z", None, None)]
    got = checked_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 8 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _plain(rows)))


def test_kept_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "x", "own", 7)], DOCS).withColumnRenamed("proof", "tree.id")
    row = dataset_manifest(docs, keep=("digest", "tree.id")).first()
    assert (row.digest, row["tree.id"], row.proof) == ("own", 7, []) and row.leaf == row.subroot == row.root
    assert dataset_manifest(docs.where(F.lit(False))).columns == ["doc_id", "leaf", "subroot", "root", "proof"]
