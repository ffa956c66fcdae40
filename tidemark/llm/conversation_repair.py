"""Repair conversations so that their roles form an optional system turn and then pairs of user and assistant.

The roles are parsed by a generalised LR parser that may also edit: it keeps a turn, gives
it another role, deletes it, or inserts an empty turn, each at a cost. All parses of a
conversation share one graph-structured stack. Where two parses reach the same stack top,
the one with the smaller cost stays, on a tie the one whose edits come first in ASCII order.
That loses nothing, as what may follow depends on the stack top alone.

* :func:`find_edits` gives one row per conversation: its faults and its cheapest edits;
* :func:`repaired_turns` applies the edits to the turns.

The edits are found on rows without their texts, so texts are shuffled once. A task reads a
conversation as a sorted stream and keeps four bytes a turn, however long its texts are.

Defined cases: a blank turn and a repeated one are always deleted; a null role is none of the
three; a null text is blank. Turns are taken by ``turn``, nulls first, then by role and by
digest of text. A row with neither role nor text is no turn: it only names its conversation,
which gets a row even if it has no turns. Rows without a ``conv_id`` are one conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tidemark.llm.corpus import arrow_type, text_batches, with_id
from tidemark.session import checkpoint_dir

#: The stack top that a role's initial leads to. A user and an assistant turn are reduced to a pair at once.
SHIFT = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("pair", "u"): "user", ("user", "a"): "pair"}
COMPLETE = ("start", "pair")
ROLES = {"u": "user", "a": "assistant"}

REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: A stack top that costs more than the cheapest by over this much can't win: the cheapest can follow it by one insertion and one deletion.
SLACK = INSERT + DELETE

SOUND, BLANK, REPEATED, TRUNCATED = range(4)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

#: Per stack top: its cost above the cheapest, and the rank of its edits in ASCII order.
Tops = tuple[tuple[str, int, int], ...]
#: Per stack top: the top that it came from and the edits since.
Links = dict[str, tuple[str, str]]

START: Tops = (("start", 0, 0),)
VISIBLE = r"[^\x20\x09-\x0D]"


def with_insertions(tops: Tops) -> dict[str, tuple[int, int, str, str]]:
    """The cheapest way to each stack top by insertions alone: cost, rank, edits and the top it began at."""
    ways = {top: (cost, rank, "", top) for top, cost, rank in tops}
    for _ in ROLES:
        for top, (cost, rank, edits, begin) in list(ways.items()):
            for initial in ROLES:
                if after := SHIFT.get((top, initial)):
                    way = (cost + INSERT, rank, edits + "I", begin)
                    ways[after] = min(way, ways.get(after, way))
    return ways


@lru_cache(maxsize=1 << 16)
def advance(tops: Tops, initial: str, fault: int) -> tuple[int, Tops, Links]:
    """Move every stack over one turn: the cost added to all, the new tops and their links. Equal tops are merged."""
    ways: dict[str, tuple[int, int, str, str]] = {}

    def offer(top: str | None, cost: int, rank: int, edits: str, begin: str) -> None:
        if top:
            way = (cost, rank, edits, begin)
            ways[top] = min(way, ways.get(top, way))

    for top, (cost, rank, edits, begin) in with_insertions(tops).items():
        offer(top, cost + DELETE, rank, edits + "D", begin)
        if fault in (SOUND, TRUNCATED):
            kept = cost + (UNFINISHED if fault == TRUNCATED else 0)
            offer(SHIFT.get((top, initial)), kept, rank, edits + "K", begin)
            for other in ROLES:
                offer(SHIFT.get((top, other)), kept + REROLE, rank, edits + "R", begin)
    least = min(cost for cost, *_ in ways.values())
    ways = {top: way for top, way in ways.items() if way[0] <= least + SLACK}
    ranks = {audit: k for k, audit in enumerate(sorted(way[1:3] for way in ways.values()))}
    after = tuple(sorted((top, way[0] - least, ranks[way[1:3]]) for top, way in ways.items()))
    return least, after, {top: (way[3], way[2]) for top, way in ways.items()}


class Conversation:
    """The faults of one conversation's turns, given in order, and the stacks after them."""

    def __init__(self) -> None:
        self.turns: list[int] = []
        self.distinct = 0
        self.faults = [0, 0, 0, 0]
        self.illegal = self.cost = 0
        self.initial: str | None = None
        self.tops = START
        self.steps: list[Links] = []
        self.numbers: dict[int, int] = {}
        self.path = array("I")

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None:
            if not self.turns:
                self.turns, self.distinct = [turn, turn], 1
            elif turn != self.turns[1]:
                self.turns[1] = turn
                self.distinct += 1
        self.faults[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        cost, self.tops, links = advance(self.tops, initial, fault)
        self.cost += cost
        number = self.numbers.get(id(links))
        if number is None:
            number = self.numbers[id(links)] = len(self.steps)
            self.steps.append(links)
        self.path.append(number)

    def result(self) -> list:
        """The counts, the cost and the edits, as :func:`find_edits` returns them."""
        ways = with_insertions(self.tops)
        cost, _, edits, top = min(ways[top] for top in COMPLETE if top in ways)
        audit = [edits]
        for number in reversed(self.path):
            top, edits = self.steps[number][top]
            audit.append(edits)
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return [gaps, *self.faults[1:], self.illegal, self.cost + cost, "".join(reversed(audit))]


#: Sorts the turns of one conversation.
IN_ORDER = ("turn", "role", "digest")


def is_turn() -> F.Column:
    return F.col("role").isNotNull() | F.col("text").isNotNull()


def find_edits(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``; ``gaps``, the numbers missing between its first and last turn;
    the turns that are ``blank``, else ``duplicate``, else ``truncated`` (without an end mark);
    ``illegal``, the neighbours whose roles can't follow each other; ``cost`` and ``audit``,
    the edits in order: K keep, R rerole, D delete, I insert.
    """
    text = F.coalesce("text", F.lit(""))
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    light = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        "role",
        F.unhex(F.md5(text)).alias("digest"),
        is_turn().alias("said"),
        F.when(~text.rlike(VISIBLE), BLANK).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    repeated = (F.col("fault") != BLANK) & (F.row_number().over(earlier) > 1)
    judged = light.repartition("conv_id").withColumn("fault", F.when(repeated, REPEATED).otherwise(F.col("fault")))
    rows = judged.sortWithinPartitions("conv_id", *IN_ORDER).select(
        "conv_id", "turn", F.coalesce(F.left("role", F.lit(1)), F.lit("")).alias("initial"), "fault", "said"
    )
    schema = with_id(turns, "conv_id", [*(StructField(c, LongType()) for c in COUNTS), StructField("audit", StringType())])
    types = [arrow_type(f) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, talk, done = None, None, []

        def flush() -> pa.RecordBatch:
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for batch in batches:
            for conv_id, turn, initial, fault, said in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if talk is None or conv_id != current:
                    if talk is not None:
                        done.append([current, *talk.result()])
                    current, talk = conv_id, Conversation()
                if said:
                    talk.add(turn, initial, fault)
            if done:
                yield flush()
                done = []
        if talk is not None:
            done.append([current, *talk.result()])
            yield flush()

    return rows.mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns left after ``edits`` (``conv_id`` and ``audit``): ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    The turns of a conversation lie in one partition, one after the other in their order.
    """
    digest = F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("digest")
    said = turns.where(is_turn()).select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", digest, F.lit(None).cast("string").alias("audit"))
    both = said.unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)
    rows = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *IN_ORDER).select("conv_id", "role", "text", "audit")
    schema = with_id(turns, "conv_id", [StructField("place", LongType()), StructField("role", StringType()), StructField("text", StringType())])
    types = [arrow_type(f) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, due, out = "", 0, 0, "u", []

        def put(conv_id: object, role: str, text: str) -> None:
            nonlocal place, due
            out.append((conv_id, place, role, text))
            place, due = place + 1, "a" if role[0] == "u" else "u"

        for batch in batches:
            for conv_id, role, text, script in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if script is not None:
                    audit, at, place, due = script, 0, 0, "u"
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        put(conv_id, role if edit == "K" else ROLES[due], text)
                while audit[at : at + 1] == "I":
                    put(conv_id, ROLES[due], "")
                    at += 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=schema.names)
                out.clear()

    return text_batches(rows).mapInArrow(run, schema)


def digest_talks(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation of :func:`repaired_turns`: its ``role:text`` lines, joined by line feeds."""
    schema = with_id(repaired, "conv_id", [StructField("repaired_sha256", StringType())])
    types = [arrow_type(f) for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((ids, digests), types, strict=True)], names=schema.names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(([current], [digest.hexdigest()]), types, strict=True)], names=schema.names)

    return repaired.mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The rows of :func:`find_edits` with ``repaired_sha256``, the digest of what :func:`repaired_turns` leaves."""
    checkpoint_dir(turns.sparkSession)
    edits = find_edits(turns).checkpoint()
    digests = digest_talks(repaired_turns(turns, edits)).withColumnRenamed("conv_id", "__conv")
    joined = edits.join(digests, edits["conv_id"].eqNullSafe(digests["__conv"]), "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return joined.select(*edits.columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
