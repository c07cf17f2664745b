"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from sitepulse.llm import conversations as chat

SHAPE = re.compile(r"(s?(ua)+)?")


def by_search(rows):
    """Faults, illegal neighbours, and the cheapest, ASCII-least edits by trying edits in order of cost."""
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(chat.SPACE)
        faults.append("b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, shape, made = heapq.heappop(queue)
        if at == len(rows) and SHAPE.fullmatch(shape):
            text = "\n".join(f"{r}:{t}" for r, t in made)
            return *(faults.count(f) for f in "bdt"), illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()
        tail = (at, shape[-1:], len(shape) > 0)
        if tail in done:
            continue
        done.add(tail)

        def push(extra, letter, step, role, text, cost=cost, edits=edits, at=at, shape=shape, made=made):
            longer = shape + role[:1]
            if re.fullmatch(r"s?(ua)*u?", longer):
                heapq.heappush(queue, (cost + extra, edits + letter, at + step, longer, (*made, (role, text))))

        for role in ("user", "assistant"):
            push(3, "I", 0, role, "")
        if at < len(rows):
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, shape, made))
            if faults[at] in ("", "t"):
                extra = 3 if faults[at] else 0
                push(extra, "K", 1, rows[at][1] or "?", rows[at][2])
                for role in ("user", "assistant"):
                    push(3 + extra, "R", 1, role, rows[at][2])


def some_conversations(n, longest):
    rng = random.Random(11)
    texts = ["", " \n", "Yes.", "No! ", "Why?", "cut off", "é", "So it goes.\t", *(f"Answer {i}." for i in range(30))]
    roles = ["user", "assistant"] * 4 + ["system", "tool", ""]
    return [(c, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts)) for c in range(n) for _ in range(rng.randint(1, longest))]


@pytest.mark.parametrize("piece", [1 << 16, 3])
def test_equals_a_search_over_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(chat, "PIECE", piece)
    rows = some_conversations(150, 14)
    got = {r.conv_id: tuple(r)[1:] for r in chat.repair_conversations(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")).collect()}
    assert len(got) == 150
    for conv, found in got.items():
        mine = sorted(((t, r, x) for c, t, r, x in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        numbers = {t for t, _, _ in mine} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert found == (gaps, *by_search(mine)), mine


def test_nulls_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = spark.createDataFrame([(None, None, "user", "Hi."), (None, 2, "assistant", "Hello."), (1, 0, None, None)], schema)
    got = {r.conv_id: (r.gaps, r.blank, r.cost, r.audit, r.repaired_sha256) for r in chat.repair_conversations(rows).collect()}
    whole, nothing = (hashlib.sha256(t).hexdigest() for t in (b"user:Hi.\nassistant:Hello.", b""))
    assert got == {None: (0, 0, 0, "KK", whole), 1: (0, 1, 4, "D", nothing)}
    assert chat.repair_conversations(rows.where("false")).count() == 0


def test_a_long_conversation_is_repaired_without_all_its_costs():
    turns = "BC" * 50_000 + "F" + "B"
    assert chat.cheapest_edits(turns) == (7, "KK" * 50_000 + "DKI")
