"""A Merkle manifest of a dataset: one root digest for all documents, and for each
document the digests that prove it belongs to the root.

Documents are the leaves of one tree for each source, and the sources' roots are the
leaves of a last tree.  Whoever trusts the root can check one document with its proof
alone, without the other documents.

A node's children are spread into one column for each slot by conditional aggregates;
the columns together give the parent's digest, and those other than a node's own slot
are its siblings.  Six levels are built in one pass: 729 consecutive leaves share a
window, so a source of any size is split over all tasks, and each level needs neither a
shuffle nor a sort of its own.  Every pass leaves one row in 729 for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.storage import saved
from tripframe.operators.common import global_seq

#: Children of a node, and levels built in one pass.
FANOUT, LEVELS = 3, 6
BLOCK = FANOUT**LEVELS
CONTENT = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of some values in order.  Each is written as its length in UTF-8
    bytes, a colon and its text, and null as ``-``, so no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by a proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _one_pass(nodes: DataFrame) -> DataFrame:
    """Add each node's ancestor ``LEVELS`` levels up (or its tree's root) as ``up``, and
    the siblings on the way as ``steps``."""
    parents = [f"_p{level}" for level in range(LEVELS, 0, -1)]
    out = nodes.withColumn("_p6", F.expr(f"place div {BLOCK}")).repartition("tree", "_p6").withColumns(
        {f"_p{level}": F.expr(f"place div {FANOUT**level}") for level in range(1, LEVELS)} | {"up": F.col("digest")})
    steps = []
    for level in range(1, LEVELS + 1):
        # The keys of each window begin with those of the next, so one sort serves all.
        family = Window.partitionBy("tree", *parents[:LEVELS - level + 1])
        slot = F.expr(f"place div {FANOUT**(level - 1)} % {FANOUT}")
        joins = F.col("nodes") > FANOUT**(level - 1)  # a single node is the root already
        out = out.withColumns({f"_c{s}": F.coalesce(F.max(F.when(slot == s, F.col("up"))).over(family), F.lit("")) for s in range(FANOUT)})
        slots = [F.col(f"_c{s}") for s in range(FANOUT)]
        before = F.concat(*[F.when(slot > s, c).otherwise("") for s, c in enumerate(slots)])
        after = F.concat(*[F.when(slot < s, c).otherwise("") for s, c in enumerate(slots)])
        out = out.withColumns({f"_s{level}": F.when(joins, F.struct(before.alias("before"), after.alias("after"))),
                               "up": F.when(joins, F.sha2(F.concat(*slots), 256)).otherwise(F.col("up"))})
        steps.append(f"_s{level}")
    return out.withColumn("steps", F.array_compact(F.array(*steps))).drop(*steps, *parents[1:], *[f"_c{s}" for s in range(FANOUT)])


def _with_proofs(nodes: DataFrame, most: int, over_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``proof`` to nodes of trees, and what ``over_roots`` adds to the trees' roots.

    ``nodes`` holds tree, place (from 0), nodes (of the tree) and digest; no tree has
    over ``most`` nodes.  ``over_roots`` gets tree and digest of each root."""
    if most <= 1:
        return nodes.join(over_roots(nodes.select("tree", "digest")), "tree")
    climbed = _one_pass(nodes)
    blocks = climbed.groupBy("tree", F.col("_p6").alias("place")).agg(
        F.expr(f"(max(nodes) + {BLOCK - 1}) div {BLOCK}").alias("nodes"), F.max("up").alias("digest"))
    above = _with_proofs(saved(blocks, "manifest"), -(-most // BLOCK), over_roots).drop("nodes", "digest")
    above = above.withColumnsRenamed({"place": "_p6", "proof": "_above"})
    return climbed.join(above, ["tree", "_p6"]).withColumn("proof", F.concat("steps", "_above")).drop("_p6", "steps", "_above", "up")


def dataset_manifest(docs: DataFrame, content: tuple[str, ...] = CONTENT, source: str = "source", key: str = "doc_id",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row for each document: the ``keep`` columns, leaf, subroot (of its source),
    root (of all) and proof.

    ``content`` names the columns that the leaf covers.  Leaves are ordered by ``key``
    within a source, and sources by their name, nulls first.  ``proof`` has an entry for
    each level, from the leaf up: the siblings ``before`` and ``after`` the node, joined.

    Repeated rows and rows without a key are leaves like any others; leaves tied on the
    key are ordered by their digest.  Columns that are not named play no part.  An empty
    table gives an empty manifest.  Kept columns may have any name but the five new ones.
    """
    leaves = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.col(f"`{source}`").alias("source"),
                         F.col(f"`{key}`").alias("key"), leaf_digest(*[F.col(f"`{c}`") for c in content]).alias("digest"))
    leaves = global_seq(leaves, ["source", "key", "digest"], "seq")
    sources = saved(leaves.groupBy("source").agg(F.min("seq").alias("tree"), F.count(F.lit(1)).alias("nodes")), "sources")
    most, trees = sources.agg(F.coalesce(F.max("nodes"), F.lit(0)), F.count(F.lit(1))).first()
    # A source's first number stands for it: it is never null and keeps the sources' order.
    placed = leaves.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "kept", "tree", (F.col("seq") - F.col("tree")).alias("place"), "nodes", "digest")

    def over_sources(subroots: DataFrame) -> DataFrame:
        ranked = global_seq(subroots.withColumnsRenamed({"tree": "source_tree"}), ["source_tree"], "seq").select(
            "source_tree", F.lit(0).cast("long").alias("tree"), (F.col("seq") - 1).alias("place"), F.lit(trees).cast("long").alias("nodes"),
            "digest")
        proven = _with_proofs(ranked, trees, lambda top: top.select(
            "tree", F.col("digest").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("proof")))
        return proven.select(F.col("source_tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")

    return _with_proofs(placed, most, over_sources).select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def checked_documents(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check received texts against the manifest of the original documents.

    ``docs`` has the columns of documents and the received text.  Returns for each
    document doc_id, leaf, subroot, root, the digest of its proof, the root that the
    received text leads to (``folded_root``), and whether that is the manifest's root
    (``verified``)."""
    got = leaf_digest(*[F.col(received if c == "text" else c) for c in CONTENT])
    manifest = dataset_manifest(docs.withColumn("received", got), keep=("doc_id", "received"))
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return manifest.withColumn("folded_root", folded_root(F.col("received"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
