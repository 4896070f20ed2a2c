"""Repair the order of roles in conversations with the fewest, cheapest edits.

A repaired conversation is empty or has a system turn at most at its start,
then user and assistant in turn, the assistant last. Ways to get there form a
graph: a node is the role kept last and the number of turns inserted. Every way
is one whole number. Its high digits are the cost; below them stands a letter
for each edit, the first one highest, with zeros after the last. The smallest
number at a node is therefore the cheapest way and, among equals, the one whose
letters come first, so nothing else has to be compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}  # delete, insert, keep, change the role; 0 stands for no letter
DIGIT = 3  # bits of a letter
DELETE, INSERT, CHANGE_ROLE, TRUNCATED = 2, 5, 1, 5
# An inserted turn and its partner can always go for less than the insert costs, so no cheapest way has a second one.
MOST_INSERTS = 1
# The cheapest way can take up any other one's future for two inserts and a deletion at most.
MARGIN = 2 * INSERT + DELETE
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": b"user", "a": b"assistant"}
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class Repair:
    """The cheapest ways through one conversation, read turn by turn.

    Each way carries the running hash of the conversation that it leaves, so
    no text is kept. Letters on which all ways agree are written down from time
    to time, which keeps the numbers short in a long conversation.
    """

    def __init__(self) -> None:
        self.width, self.read, self.agreed = 16, 0, []
        self.ways = {("", 0): (0, hashlib.sha256())}

    def _step(self, cost: int, letter: str, inserts: int) -> int:
        place = self.width - 1 - self.read - inserts
        return (cost << DIGIT * self.width) + (LETTERS[letter] << DIGIT * place)

    def _move(self, edges: Iterator[tuple], ways: dict) -> dict:
        """Smallest number for every node that an edge (node, value, way before, last role, role, text) leads to."""
        best = {}
        for edge in edges:
            if edge[0] not in best or edge[1] < best[edge[0]][1]:
                best[edge[0]] = edge
        for node, value, digest, last, role, text in best.values():
            if node in ways and ways[node][0] < value:
                continue
            if role is not None:
                digest = digest.copy()
                digest.update(b"%s%s:%s" % (b"\n" if last else b"", role, text))
            ways[node] = value, digest
        return ways

    def _insert(self) -> None:
        edges = (((now, inserts + 1), value + self._step(INSERT, "I", inserts), digest, last, ROLES[now], b"")
                 for (last, inserts), (value, digest) in self.ways.items() if inserts < MOST_INSERTS
                 for now in FOLLOWERS[last] if now in ROLES)
        self._move(edges, self.ways)

    def add(self, role: bytes, text: bytes, must_go: bool, truncated: bool) -> None:
        """Read the next turn."""
        if self.read + 2 * MOST_INSERTS + 2 > self.width:
            self._settle()
        self._insert()
        initial, extra = role[:1].decode("latin-1"), TRUNCATED if truncated else 0

        def edges() -> Iterator[tuple]:
            for (last, inserts), (value, digest) in self.ways.items():
                yield (last, inserts), value + self._step(DELETE, "D", inserts), digest, last, None, b""
                for now in () if must_go else FOLLOWERS[last]:
                    if now == initial:
                        yield (now, inserts), value + self._step(extra, "K", inserts), digest, last, role, text
                    elif now in ROLES:
                        yield (now, inserts), value + self._step(extra + CHANGE_ROLE, "R", inserts), digest, last, ROLES[now], text

        self.ways = self._move(edges(), {})
        self.read += 1

    def _letters(self, value: int, count: int) -> str:
        return "".join("\0DIKR"[value >> DIGIT * (self.width - 1 - i) & 7] for i in range(count)).rstrip("\0")

    def _settle(self) -> None:
        """Take the letters that all ways share out of the numbers; make these wider if that frees too little.

        Ways that can no longer win go first: those far dearer than the
        cheapest, and those dearer than another one with the same last role.
        """
        bits, least = DIGIT * self.width, {}
        for (last, _), (value, _) in self.ways.items():
            least[last] = min(value >> bits, least.get(last, value >> bits))
        limit = min(least.values()) + MARGIN
        self.ways = {node: way for node, way in self.ways.items() if way[0] >> bits <= min(limit, least[node[0]])}
        first = next(iter(self.ways.values()))[0]
        apart = 0
        for value, _ in self.ways.values():
            apart |= (value ^ first) & ((1 << bits) - 1)
        same = min(self.width - -(-apart.bit_length() // DIGIT), self.read + min(inserts for _, inserts in self.ways))
        self.agreed.append(self._letters(first, same))
        wider = max(self.width, 2 * (self.read - same) + 16)
        rest = (1 << DIGIT * (self.width - same)) - 1
        self.ways = {node: ((value >> bits << DIGIT * wider) | (value & rest) << DIGIT * (wider - self.width + same), digest)
                     for node, (value, digest) in self.ways.items()}
        self.read, self.width = self.read - same, wider

    def result(self) -> tuple[int, str, str]:
        """Cost, letters and hash of the cheapest way to a complete conversation."""
        self._insert()
        value, digest = min((way for (last, _), way in self.ways.items() if last in ("", "a")), key=lambda way: way[0])
        return value >> DIGIT * self.width, "".join(self.agreed) + self._letters(value, self.width), digest.hexdigest()


def _faults(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, all turns of a conversation in one partition and in order."""
    text = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ends = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(ends == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~ends.isin(".", "!", "?"), "truncated"))
    return (turns.select("conv_id", "turn", text("role"), text("text")).repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("binary").alias("role"),
                    F.col("text").cast("binary").alias("text"), "fault"))


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the hash of what they leave.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are read by number, those without one first, equal ones by
    role and text. A null role or text counts as one space. A turn's first
    fault counts: ``blank``, ``duplicate`` (role and text came earlier) or
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``gaps`` counts turn
    numbers missing between the lowest and highest, ``illegal`` neighbours
    whose roles may not follow each other. ``audit`` has a letter for each edit:
    keep costs 0, a changed role 1, deletion 2 (a must for blank and duplicate
    turns), an inserted empty turn 5; a truncated turn that stays costs 5 more.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.

    An empty table gives no rows. The hash needs one conversation's turns one
    after the other: a task streams them from its sorted partition and never
    holds a whole conversation.
    """
    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, current, done = RESULT.replace(",", "").split()[::2], None, []

        def flush() -> pa.RecordBatch:
            types = [pa.int64()] * 7 + [pa.string()] * 2
            columns = [pa.array(list(c), t) for c, t in zip(zip(*done), types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        def close() -> None:
            numbers = 0 if low is None else high - low + 1 - distinct
            done.append((current, numbers, count["blank"], count["duplicate"], count["truncated"], illegal, *repair.result()))

        for batch in batches:
            for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if repair_needed := (current is None or conv != current):
                    if current is not None:
                        close()
                    current, repair, before, illegal = conv, Repair(), None, 0
                    count, low, high, distinct = {"blank": 0, "duplicate": 0, "truncated": 0}, None, None, 0
                if turn is not None and turn != high:
                    low, high, distinct = turn if low is None else low, turn, distinct + 1
                if fault is not None:
                    count[fault] += 1
                if not repair_needed and before + role[:1] not in (b"su", b"ua", b"au"):
                    illegal += 1
                before = role[:1]
                repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
            if len(done) >= 1000:
                yield flush()
        if current is not None:
            close()
        if done:
            yield flush()

    return _faults(turns).mapInArrow(repaired, RESULT)
