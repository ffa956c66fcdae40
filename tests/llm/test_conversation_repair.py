"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm.conversation_repair import find_edits, repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest int"
LEGAL = re.compile(r"(s?(ua)+)?\Z")


def faults(turns):
    """Each turn's first fault, by the plain definition."""
    seen, out = set(), []
    for role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        if not visible:
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Try every series of edits with at most two insertions in a row."""
    found = []
    choices = [
        [("D", 3, None)] + ([] if f in ("blank", "duplicate") else [("K", f == "truncated", (r, t)), *(("R", 2 + (f == "truncated"), (x, t)) for x in ("user", "assistant"))])
        for (r, t), f in zip(turns, faults(turns), strict=True)
    ]
    gaps = [[], [("I", 2, ("user", ""))], [("I", 2, ("assistant", ""))]]
    gaps += [[a[0], b[0]] for a, b in itertools.permutations(gaps[1:], 2)]
    for edits in itertools.product(*choices):
        for extra in itertools.product(gaps, repeat=len(turns) + 1):
            steps = [*extra[0], *(s for e, g in zip(edits, extra[1:], strict=True) for s in [e, *g])]
            left = [turn for _, _, turn in steps if turn]
            if LEGAL.match("".join((r or " ")[:1] or " " for r, _ in left)):
                found.append((sum(c for _, c, _ in steps), "".join(s for s, _, _ in steps), left))
    return min(found, key=lambda x: x[:2])


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Perhaps", " \t", None, "So? ", "…"]
    out = {n: [(rng.choice(roles[: rng.choice([2, 3, 6])]), rng.choice(texts)) for _ in range(n % 4)] for n in range(60)}
    return {n: [(r, t) for r, t in turns if r is not None or t is not None] for n, turns in out.items()}


def test_edits_are_the_cheapest(spark, talks):
    rows = [(n, 2 * i, r, t, "x", 7) for n, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows += [(n, None, None, None, None, None) for n in talks]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert got.keys() == talks.keys()
    for n, turns in talks.items():
        cost, audit, left = cheapest(turns)
        initials = [(r or "")[:1] for r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
        found = faults(turns)
        want = (n, max(0, len(turns) - 1), *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        assert tuple(got[n]) == want, turns


def test_long_conversation_is_repaired_in_order(spark):
    """One conversation over many batches, with its turns shuffled, a missing user turn and two nulls as turn."""
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None, None) for i in range(30_000) if i != 20_000]
    turns += [(1, None, "system", "Be kind.", None, None), (None, 1, "user", "Hello.", None, None)]
    df = spark.createDataFrame(random.Random(1).sample(turns, len(turns)), SCHEMA)
    edits = {r.conv_id: r for r in find_edits(df).collect()}
    assert (edits[1].gaps, edits[1].illegal, edits[1].cost, edits[1].audit.index("I")) == (1, 1, 2, 20_001)
    left = repaired_turns(df, find_edits(df)).where("conv_id = 1").orderBy("place").collect()
    assert [r.text for r in left] == ["Be kind.", *("" if i == 20_000 else f"Turn {i}." for i in range(30_000))]
    assert edits[None].audit == "KI"


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
