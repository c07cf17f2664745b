"""Structure repair of chat conversations by the cheapest edits.

A sound conversation is empty or has an optional system turn, then user and assistant
turns by turns, an assistant turn last. Blank and repeated turns must go. For each
conversation the cheapest edits are found by dynamic programming over its turns:

    K  keep a turn                                     0
    R  give a turn the role user or assistant          3
    D  delete a turn                                   4
    I  insert an empty user or assistant turn          3
       every truncated turn that is not deleted        3

The costs of finishing from a turn are kept only at about every square root of the
length; the stretches between are worked out again while walking forward. So besides
one letter per turn a task holds few numbers, however long a conversation is. Texts
are never gathered per conversation: they are streamed past the edits in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.stored import stored

SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

# What has been written so far: nothing, a system turn, a user turn last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
# The only user or assistant turn that may come next.
NEXT = (USER, USER, ASSISTANT, USER)
WRITTEN = {USER: "u", ASSISTANT: "a"}

# A turn in one letter: its role's initial (s, u, a or another) within its fault (none, blank, duplicate, truncated).
LETTERS = "ABCDEFGHIJKLMNOP"
TURNS = {letter: ("sua?"[i % 4], i // 4) for i, letter in enumerate(LETTERS)}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# Turns of one piece of a conversation when its letters are first gathered.
PIECE = 1 << 16

FOUND = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits possible at or before a turn, in ASCII order: letter, cost, next state."""
    initial, fault = TURNS[turn]
    yield "D", 4, state
    yield "I", 3, NEXT[state]
    if fault in (SOUND, TRUNCATED):
        extra = 3 if fault == TRUNCATED else 0
        if (initial, state) in KEPT:
            yield "K", extra, KEPT[initial, state]
        yield "R", 3 + extra, NEXT[state]


EDITS = {turn: [list(_edits(turn, state)) for state in range(4)] for turn in LETTERS}


def _before(turn: str, after: list[int]) -> list[int]:
    """Least cost of finishing from each state before a turn, given those after it."""
    costs = [min(cost + after[to] for letter, cost, to in EDITS[turn][state] if letter != "I") for state in range(4)]
    for _ in range(3):  # at most three inserts in a row can pay
        costs = [min(costs[state], 3 + costs[NEXT[state]]) for state in range(4)]
    return costs


# Least cost of finishing after the last turn: inserts until an assistant turn is last.
END = [0, 6, 3, 0]


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of repairing a conversation and the ASCII-least edits of that cost."""
    step = isqrt(len(turns)) + 1
    costs, checkpoints = END, {}
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % step == 0:
            checkpoints[at + 1] = costs
        costs = _before(turns[at], costs)
    least, state, edits = costs[NOTHING], NOTHING, []
    for first in range(0, len(turns), step):
        end = min(first + step, len(turns))
        block = [checkpoints.get(end, END)]
        for at in range(end - 1, first - 1, -1):
            block.append(_before(turns[at], block[-1]))
        block.reverse()
        for at in range(first, end):
            here, after = block[at - first], block[at - first + 1]
            letter = "I"
            while letter == "I":
                tight = (e for e in EDITS[turns[at]][state] if e[1] + (here if e[0] == "I" else after)[e[2]] == here[state])
                letter, _, to = next(tight)
                edits.append(letter)
                state = to
    while END[state]:
        edits.append("I")
        state = NEXT[state]
    return least, "".join(edits)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            faults = [sum(map(turns.count, LETTERS[4 * f : 4 * f + 4])) for f in (BLANK, DUPLICATE, TRUNCATED)]
            initials = turns.translate({ord(t): initial for t, (initial, _) in TURNS.items()})
            illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:], strict=False)))
            rows.append((*faults, illegal, *cheapest_edits(turns)))
        columns = list(zip(*rows, strict=True)) if rows else [()] * 6
        kinds = [pa.int64()] * 5 + [pa.string()]
        arrays = [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Store the turns with their `place`, which ascends with conversation and turn."""
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    order = ["conv_id", "turn", "role", "text"]
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = turns.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return stored(ranged.withColumn("place", F.monotonically_increasing_id()))


def audit_turns(turns: DataFrame) -> DataFrame:
    """Per conversation of `ordered_turns`: faults, illegal neighbours, least cost and edits."""
    trimmed = F.rtrim("text", F.lit(SPACE))
    judged = turns.select(
        "conv_id",
        "place",
        F.sha2(F.concat_ws("\x00", "role", "text"), 256).alias("content"),
        (F.instr(F.lit("sua"), F.substring("role", 1, 1)) * (F.length("role") > 0).cast("int")).alias("initial"),
        (trimmed == "").alias("blank"),
        (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("truncated"),
    )
    # The first of equal turns is found by its unique place, so many equal turns don't meet in one task.
    first = judged.groupBy("conv_id", "content").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("is_first").isNull(), DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    letter = F.substring(F.lit(LETTERS), fault * 4 + F.when(F.col("initial") == 0, 4).otherwise(F.col("initial")), F.lit(1))
    coded = judged.join(first, "place", "left").select("conv_id", "place", letter.alias("letter"))

    def joined(rows: DataFrame, *keys: str) -> DataFrame:
        in_order = F.sort_array(F.collect_list(F.struct("place", "letter")))
        return rows.groupBy(*keys).agg(F.min("place").alias("place"), F.array_join(in_order.getField("letter"), "").alias("letter"))

    pieces = joined(coded.withColumn("piece", F.floor(F.col("place") / PIECE)), "conv_id", "piece")
    return joined(pieces, "conv_id").select("conv_id", F.col("letter").alias("turns")).mapInArrow(_audits, FOUND)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns, to the turns."""
    conversation, edits, at, state, place = None, "", 0, NOTHING, 0
    for batch in batches:
        rows = []

        def written(role: str, text: str) -> None:
            nonlocal place
            rows.append((conversation, place, role, text))
            place += 1

        for conv_id, edited, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if edited is not None:
                conversation, edits, at, state, place = conv_id, edited, 0, NOTHING, 0
            else:
                letter, at = edits[at], at + 1
                if letter == "K":
                    state = KEPT[role[0], state]
                    written(role, text)
                elif letter == "R":
                    state = NEXT[state]
                    written(ROLES[WRITTEN[state]], text)
            while edits.startswith("I", at):
                state, at = NEXT[state], at + 1
                written(ROLES[WRITTEN[state]], "")
        columns = list(zip(*rows, strict=True)) if rows else [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0 within the conversation), role and text."""
    edits = audits.select("conv_id", F.lit(-1).cast("long").alias("place"), "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    rows = turns.select("conv_id", "place", F.lit(None).cast("string").alias("audit"), "role", "text")
    return edits.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_repaired, "conv_id long, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(conversation: int | None, digest: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([digest])], ["conv_id", "sha256"])

    conversation, running = None, None
    for batch in batches:
        for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
            if place == 0:
                if running:
                    yield done(conversation, running.hexdigest())
                conversation, running = conv_id, hashlib.sha256()
            running.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
    if running:
        yield done(conversation, running.hexdigest())


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, taken while they stream by in order."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_digests, "conv_id long, sha256 string")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Audit and repair every conversation.

    `conversations` needs conv_id and turn (integers), role and text; other columns are
    ignored. Turns stand in the order of turn (null first), then role and text. A turn's
    first fault counts: blank (white space only), duplicate (role and text seen earlier
    in the conversation) or truncated (its last character but white space is none of
    `.!?`). Returns per conversation: conv_id, gaps (turn numbers missing between the
    least and the greatest), blank, duplicate, truncated, illegal (neighbours other than
    system-user, user-assistant, assistant-user, by initials), cost, audit (the edits'
    letters) and repaired_sha256 (of its repaired `role:text` lines; of nothing when no
    turn is left).

    Null roles and texts count as empty. Rows with a null conv_id are one conversation.
    An empty table gives an empty result.
    """
    turns = ordered_turns(conversations)
    audits = stored(audit_turns(turns))
    spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(spread, F.lit(0)).alias("gaps")).withColumnRenamed("conv_id", "gap_id")
    digests = conversation_digests(repaired_turns(turns, audits)).withColumnRenamed("conv_id", "digest_id")
    whole = audits.join(gaps, F.col("conv_id").eqNullSafe(F.col("gap_id"))).join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left")
    sha = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return whole.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", sha)
