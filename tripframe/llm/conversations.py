"""Repair the structure of chat conversations with the fewest edits.

A well-formed conversation starts with an optional system turn, then user and
assistant turns take turns, and an assistant has the last word.  Turns are kept (K),
get another role (R), are deleted (D), or empty ones are inserted (I).  The letters of
the edits in order are the conversation's audit.

The cheapest audit is found turn by turn: for each of the four positions in that
pattern, the best audit that leads there is kept.  Audits share their beginnings as
linked nodes, so a turn adds a few nodes and never copies an audit.

A worker keeps a few numbers for each turn of one conversation, never its texts:
conversations are read as sorted streams, once without texts to find the audits and
once with them to apply the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.storage import saved

#: What the edits cost; a turn that breaks off costs 1 more unless it is deleted.
DELETE, REROLE, INSERT, BROKEN_OFF = 3, 2, 2, 1
#: Position in the pattern after a turn: 0 is the start, then after a system, user or assistant turn.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ACCEPTED = (0, 3)
#: ASCII white space.
SPACE = " \t\n\x0b\x0c\r"
_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Audits:
    """Sequences of letters that share their beginnings as linked nodes.

    A node is one letter after its parent's sequence.  Nodes are found again by a
    rolling hash of their sequence, and a hash is only trusted after parent and letter
    were compared; so equal sequences are one node, and comparing nodes is exact.  Each
    node also links to an ancestor further up, at distances that grow like powers of
    two, by which any ancestor is a few steps away."""

    def __init__(self, modulus: int = _MODULUS):
        self.modulus = modulus
        self.parent, self.far, self.depth, self.letter, self.hash = [0], [0], [0], [""], [0]
        self.nodes = {0: 0}

    def add(self, node: int, letter: str) -> int:
        key = (self.hash[node] * _BASE + ord(letter)) % self.modulus
        while (known := self.nodes.get(key)) is not None:
            if known and self.parent[known] == node and self.letter[known] == letter:
                return known
            key += self.modulus  # another sequence has this hash
        new = self.nodes[key] = len(self.parent)
        up = self.far[node]
        even = self.depth[node] - self.depth[up] == self.depth[up] - self.depth[self.far[up]]
        self.parent.append(node)
        self.far.append(self.far[up] if even else node)
        self.depth.append(self.depth[node] + 1)
        self.letter.append(letter)
        self.hash.append(key % self.modulus)
        return new

    def _ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.far[node] if self.depth[self.far[node]] >= depth else self.parent[node]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the sequence of ``a`` sorts before that of ``b``, by the letter after
        their longest common beginning."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self._ancestor(a, depth), self._ancestor(b, depth)
        if x == y:
            return self.depth[a] < self.depth[b]
        while self.parent[x] != self.parent[y]:
            # At equal depths the far links are equally long.
            far = self.far[x] != self.far[y]
            x, y = (self.far[x], self.far[y]) if far else (self.parent[x], self.parent[y])
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return "".join(reversed(letters))


class Repair:
    """The cheapest audits of one conversation so far, by position in the pattern."""

    def __init__(self):
        self.audits = Audits()
        self.best: dict[int, tuple[int, int]] = {0: (0, 0)}
        self._insert()

    def _offer(self, best: dict, to: int | None, cost: int, node: int, letter: str) -> None:
        if to is None or to in best and best[to][0] < cost:
            return
        new = self.audits.add(node, letter)
        if to not in best or cost < best[to][0] or self.audits.before(new, best[to][1]):
            best[to] = (cost, new)

    def _insert(self) -> None:
        for initial in "ua":  # two in a row suffice: more lead back to where they began
            for position, (cost, node) in list(self.best.items()):
                self._offer(self.best, AFTER[initial].get(position), cost + INSERT, node, "I")

    def turn(self, initial: str, delete: bool, broken_off: bool) -> None:
        """Go on by one turn; ``delete`` says that it must not stay."""
        best: dict[int, tuple[int, int]] = {}
        for position, (cost, node) in self.best.items():
            self._offer(best, position, cost + DELETE, node, "D")
            if not delete:
                self._offer(best, AFTER.get(initial, {}).get(position), cost + broken_off * BROKEN_OFF, node, "K")
                for role in "ua":
                    self._offer(best, AFTER[role].get(position), cost + REROLE + broken_off * BROKEN_OFF, node, "R")
        self.best = best
        self._insert()

    def cheapest(self) -> tuple[int, str]:
        cost, node = min(self.best[p] for p in ACCEPTED if p in self.best)
        for p in ACCEPTED:
            if p in self.best and self.best[p][0] == cost and self.audits.before(self.best[p][1], node):
                node = self.best[p][1]
        return cost, self.audits.text(node)


def _conversations(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    """Rows of sorted batches, each with a flag that is set where a conversation begins."""
    last = object()
    for batch in batches:
        for row in zip(*(batch.column(n).to_pylist() for n in names)):
            yield row[0] != last, *row
            last = row[0]


def _report(turns: Iterator[tuple]) -> Iterator[tuple]:
    repair = None
    for starts, conversation, turn, role, digest, last in turns:
        if starts:
            if repair:
                yield done()
            repair, seen, numbers, counts, previous = Repair(), set(), [], dict.fromkeys(REPORT, 0), None

            def done(conversation=conversation, repair=repair, numbers=numbers, counts=counts):
                cost, audit = repair.cheapest()
                gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
                return conversation, *(counts | {"gaps": gaps, "cost": cost}).values(), audit
        if turn is not None:  # least, greatest, different
            numbers[:] = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
        initial = (role or "")[:1]
        fault = "blank" if not last else "duplicate" if (role, digest) in seen else "truncated" if last not in ".!?" else None
        if fault:
            counts[fault] += 1
        if previous is not None and previous + initial not in ("su", "ua", "au"):
            counts["illegal"] += 1
        seen.add((role, digest))
        previous = initial
        repair.turn(initial, fault in ("blank", "duplicate"), fault == "truncated")
    if repair:
        yield done()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with what their order and faults need: a digest of the text and its last
    character that is no white space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
                        text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"), F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1)).alias("last"))


ORDER = ["turn", "role", "digest"]


def conversation_audits(turns: DataFrame) -> DataFrame:
    """One row for each conversation with its faults and the cheapest audit.

    ``turns`` has conv_id, turn, role and text; a conversation's rows are taken by turn,
    nulls first, then by role and text.  Returns conv_id and:

    * gaps: numbers missing between the least and the greatest turn;
    * blank, duplicate, truncated: turns by their first fault: no text, role and text of
      an earlier turn, or a last character other than ``.``, ``!`` and ``?``;
    * illegal: neighbours whose roles don't follow each other in the pattern;
    * cost and audit: blank and duplicate turns are always deleted; of equally cheap
      audits, the first in ASCII order is taken.

    A null text is blank, and a null or unknown role can't be kept.  Turns with a null
    conv_id are one conversation.  Other columns are ignored; an empty table gives none.
    """
    light = _ordered(turns).drop("text").repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    kind = light.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.column("conv_id").type), *((c, pa.int64()) for c in REPORT), ("audit", pa.string())])

        def every():
            yield first
            yield from batches
        yield from _batches(_report(_conversations(every(), ["conv_id", *ORDER, "last"])), schema)
    return light.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in REPORT)}, audit string")


def _edited(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Conversation, edit, role and text of each turn after its audit, which comes first."""
    audit, at, position, conversation = "", 0, 0, None

    def inserted():
        nonlocal at, position
        while at < len(audit) and audit[at] == "I":
            role = "assistant" if position == 2 else "user"
            at, position = at + 1, AFTER[role[0]][position]
            yield conversation, "I", role, ""
    for starts, key, new_audit, role, text in turns:
        if starts:
            yield from inserted()
            audit, at, position, conversation = new_audit, 0, 0, key
            yield conversation, None, None, None
            continue
        yield from inserted()
        edit = audit[at]
        at += 1
        if edit == "R":
            role = "assistant" if position == 2 else "user"
        if edit != "D":
            position = AFTER[role[0]][position]
            yield conversation, edit, role, text
    yield from inserted()


def _turn_rows(edited: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, edit, role, text in edited:
        if edit is None:
            place = 0
        else:
            yield conversation, place, edit, role, text
            place += 1


def _digest_rows(edited: Iterator[tuple]) -> Iterator[tuple]:
    digest = None
    for conversation, edit, role, text in edited:
        if edit is None:
            if digest:
                yield last, digest.hexdigest()
            last, digest, between = conversation, hashlib.sha256(), ""
        else:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    if digest:
        yield last, digest.hexdigest()


def _replayed(turns: DataFrame, audits: DataFrame, rows: Callable, fields: list[tuple[str, pa.DataType, str]]) -> DataFrame:
    """Stream each conversation's audit, then its turns in order, through ``rows``."""
    heads = audits.select("conv_id", "audit")
    both = heads.unionByName(_ordered(turns).withColumn("audit", F.lit(None).cast("string")).drop("last"), allowMissingColumns=True)
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    kind = both.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.column("conv_id").type), *((n, t) for n, t, _ in fields)])

        def every():
            yield first
            yield from batches
        yield from _batches(rows(_edited(_conversations(every(), ["conv_id", "audit", "role", "text"]))), schema)
    return both.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{n} {t}' for n, _, t in fields)}")


def repaired_turns(turns: DataFrame, audits: DataFrame | None = None) -> DataFrame:
    """The turns of the repaired conversations: conv_id, place (from 0), edit (K, R or I),
    role and text.  Conversations of which nothing is left have no rows."""
    audits = saved(conversation_audits(turns), "audits") if audits is None else audits
    return _replayed(turns, audits, _turn_rows, [("place", pa.int64(), "long"), ("edit", pa.string(), "string"),
                                                 ("role", pa.string(), "string"), ("text", pa.string(), "string")])


def repair_reports(turns: DataFrame) -> DataFrame:
    """The audits with a checksum of each repaired conversation, written as one
    ``role:text`` after the other with newlines between them."""
    audits = saved(conversation_audits(turns), "audits")
    digests = _replayed(turns, audits, _digest_rows, [("repaired_sha256", pa.string(), "string")])
    match = audits["conv_id"].eqNullSafe(digests["conv_id"])
    return audits.join(digests, match).select(audits["conv_id"], *REPORT, "audit", "repaired_sha256")
