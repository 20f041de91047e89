"""Repaired conversations against all possible edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from tripframe.llm.conversations import Audits, Repair, conversation_audits, repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string, place int"


def _every_repair(faults, roles):
    """All audits with up to two insertions between turns: cost, audit, resulting initials."""
    gaps = [[(2 * n, "I" * n, p) for n in range(3) for p in map("".join, itertools.product("ua", repeat=n))]]
    options = []
    for fault, role in zip(faults, roles):
        some = [(3, "D", "")]
        if fault not in ("blank", "duplicate"):
            late = fault == "truncated"
            some += [(late, "K", role[:1] or "?"), (2 + late, "R", "u"), (2 + late, "R", "a")]
        options += [some, gaps[0]]
    for parts in itertools.product(gaps[0], *options):
        initials = "".join(p[2] for p in parts)
        if re.fullmatch("(s?(ua)+)?", initials):
            yield sum(p[0] for p in parts), "".join(p[1] for p in parts)


def test_cheapest_audit_equals_all_possible_edits():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randrange(4)
        roles = [rng.choice(["user", "assistant", "system", "tool", ""]) for _ in range(n)]
        faults = [rng.choice([None, None, "truncated", "blank"]) for _ in range(n)]
        repair = Repair()
        for role, fault in zip(roles, faults):
            repair.turn(role[:1], fault == "blank", fault == "truncated")
        assert repair.cheapest() == min(_every_repair(faults, roles))


def test_linked_sequences_sort_like_texts_whatever_the_hashes():
    rng = random.Random(4)
    for modulus in (3, 1 << 61):  # with three hashes, nearly all collide
        audits, texts = Audits(modulus), {0: ""}
        for _ in range(600):
            node, letter = rng.choice(list(texts)[-40:]), rng.choice("DK")
            texts[audits.add(node, letter)] = texts[node] + letter
        assert len(set(texts.values())) == len(texts)
        for _ in range(2000):
            a, b = rng.choices(list(texts), k=2)
            assert audits.before(a, b) == (texts[a] < texts[b]) and audits.text(a) == texts[a]


def _rows(spark, conversations):
    return spark.createDataFrame([(c, *turn, "own", 1) for c, turns in conversations.items() for turn in turns], TURNS).repartition(3)


def test_faults_and_repaired_turns(spark):
    turns = _rows(spark, {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello!")],
        2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (5, "assistant", "Well \n"), (6, "assistant", "Bye.")],
        None: [(None, None, None), (None, "user", " \t")],
        4: [(3, "user", "A.\n"), (4, "user", "B.")],
    })
    got = {r.conv_id: tuple(r)[1:] for r in conversation_audits(turns).collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (4, 0, 1, 1, 2, 6, "KDDK"), None: (0, 2, 0, 0, 1, 6, "DD"),
                   4: (0, 0, 0, 0, 1, 2, "KR")}
    rows = {}
    for r in sorted(repaired_turns(turns).collect(), key=lambda r: r.place):
        rows.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert rows == {1: [("K", "system", "Be kind."), ("K", "user", "Hi?"), ("K", "assistant", "Hello!")],
                    2: [("K", "user", "Hi?"), ("K", "assistant", "Bye.")], 4: [("K", "user", "A.\n"), ("R", "assistant", "B.")]}
    for r in repair_reports(turns).collect():
        text = "\n".join(f"{role}:{text}" for _, role, text in rows.get(r.conv_id, []))
        assert r.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(30000).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"),
                                      F.when(F.col("id") % 3 == 0, "user").otherwise("assistant").alias("role"),
                                      F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    row = repair_reports(turns).first()
    assert len(row.audit.replace("I", "")) == 30000 and row.cost == 20000 and row.illegal == 10000
    assert repair_reports(turns.where("turn < 0")).count() == 0 and repaired_turns(turns.where("turn < 0")).count() == 0
