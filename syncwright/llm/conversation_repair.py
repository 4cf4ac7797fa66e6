"""Repair conversations with the cheapest edits, so that user and assistant take turns.

A sound conversation may open with a system message, and goes on in pairs of a user's and an
assistant's message. Each message is kept, given another role or deleted, and empty
messages are inserted where one lacks. Between two messages a conversation is in one of four
states: at its start, or after a system, user or assistant message.

The cheapest edits are found by divide and conquer. Costs carried forward from the start and
backward from the end meet in the middle, for each state; the cheapest state there is fixed, and
both halves are solved alone. So no more than a few numbers are held beside the messages.
Of equally cheap edits, those whose initials come first in ASCII order win.

Messages are stored in order and cut into blocks, wherever a conversation ends. A block's piece
of a long conversation is reduced to its costs from each state to each other; the pieces
are then joined up by the same search as single messages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncwright.llm.documents import saved

BLOCK_BITS = 16
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = ("", "system", "user", "assistant")
#: The state after the message that fits next.
NEXT = (USER, USER, ASSISTANT, USER)
#: Messages that lack at the end.
LACKING = (0, 2, 1, 0)
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FAR = 1 << 50
BLANKS = " \t\n\x0b\x0c\r"

AT_END = tuple(INSERT * n for n in LACKING)

#: For each state before and each state after: the cost, and a mark that orders equally costly ways.
Step = tuple[tuple[tuple[int, str | int], ...], ...]


@lru_cache
def message_step(kind: str) -> Step:
    """The ways past one message: s, u, a or o by its role, upper case if truncated, x if it must go."""
    role = "-sua".find(kind.lower())
    late = TRUNCATED if kind.isupper() else 0
    table = []
    for before in STATES:
        best: list[tuple[int, str]] = [(FAR, "")] * 4
        state = before
        for added in ("", "I", "II"):
            ways = [(state, DELETE, "D")]
            if kind != "x":
                ways.append((NEXT[state], REROLE + late, "R"))
                if role == NEXT[state] or (role, state) == (SYSTEM, START):
                    ways.append((role, late, "K"))
            for after, cost, letter in ways:
                best[after] = min(best[after], (INSERT * len(added) + cost, added + letter), key=lambda way: (way[0], way[1]))
            state = NEXT[state]
        table.append(tuple(best))
    return tuple(table)


def only(state: int) -> tuple[tuple[int, int], ...]:
    return tuple((0 if s == state else FAR, s) for s in STATES)


@lru_cache(100_000)
def forward(ahead: tuple[tuple[int, int], ...], step: Step) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Carry the costs of reaching each state past a step. The second number orders the audits that lead there."""
    reached = [min((ahead[s][0] + step[s][t][0], ahead[s][1], step[s][t][1]) for s in STATES if ahead[s][0] < FAR) for t in STATES]
    order = sorted(STATES, key=lambda t: reached[t][1:])
    least = min(cost for cost, *_ in reached)
    return least, tuple((min(reached[t][0] - least, FAR), order.index(t)) for t in STATES)


@lru_cache(100_000)
def backward(behind: tuple[int, ...], step: Step) -> tuple[int, ...]:
    """Carry the costs of getting from each state to the end back over a step, less the smallest."""
    costs = [min(step[s][t][0] + behind[t] for t in STATES) for s in STATES]
    return tuple(min(cost - min(costs), FAR) for cost in costs)


def states_passed(steps: list[Step], first: int, behind: tuple[int, ...]) -> list[int]:
    """The state after each step on the cheapest way from ``first`` on; ``behind`` holds the costs after the last step."""
    if len(steps) == 1:
        return [min(STATES, key=lambda t: (steps[0][first][t][0] + behind[t], steps[0][first][t][1]))]
    half = len(steps) // 2
    left, right = only(first), behind
    for step in steps[:half]:
        left = forward(left, step)[1]
    for step in reversed(steps[half:]):
        right = backward(right, step)
    meet = min(STATES, key=lambda s: (left[s][0] + right[s], left[s][1]))
    there = tuple(cost for cost, _ in only(meet))
    return states_passed(steps[:half], first, there) + states_passed(steps[half:], meet, behind)


def piece_step(kinds: str) -> Step:
    """All messages of a piece as one step."""
    table = []
    for before in STATES:
        total, ahead = 0, only(before)
        for kind in kinds:
            least, ahead = forward(ahead, message_step(kind))
            total += least
        table.append(tuple((min(total + cost, FAR), rank) for cost, rank in ahead))
    return tuple(table)


def pieces(block: pa.Table) -> Iterator[tuple[int | None, int, str]]:
    """The conversations in a block, in order: id, number of messages and their kinds."""
    for conv_id, rows in groupby(zip(block["conv_id"].to_pylist(), block["kind"].to_pylist()), itemgetter(0)):
        kinds = "".join(kind for _, kind in rows)
        yield conv_id, len(kinds), kinds


def outer_pieces(block: pa.Table) -> pa.Table:
    """The first and the last conversation of a block, which may go on in others, each as one step."""
    block = block.sort_by("place")
    found = list(pieces(block))
    rows = [(block["block"][0].as_py(), conv_id, piece_step(kinds)) for conv_id, _, kinds in ([found[0], found[-1]] if len(found) > 1 else found)]
    flat = [[[way[i] for before in step for way in before] for _, _, step in rows] for i in range(2)]
    return pa.table({"block": [r[0] for r in rows], "conv_id": pa.array([r[1] for r in rows], pa.int64()), "costs": flat[0], "marks": flat[1]})


def joined_up(conversation: pa.Table) -> pa.Table:
    """The state before and after each piece of one conversation; none after the last, which is open."""
    conversation = conversation.sort_by("block")
    ways = [list(zip(*row)) for row in zip(conversation["costs"].to_pylist(), conversation["marks"].to_pylist())]
    steps = [tuple(tuple(way[s * 4 : s * 4 + 4]) for s in STATES) for way in ways]
    after = states_passed(steps, START, AT_END)
    ends = pa.array([*after[:-1], None], pa.int64())
    return pa.table({"block": conversation["block"], "conv_id": conversation["conv_id"], "enters": [START, *after[:-1]], "leaves": ends})


def block_edits(block: pa.Table, bounds: pa.Table) -> pa.Table:
    """The edits of all messages of a block, in order; inserted messages belong to the one after, or at the end before."""
    block = block.sort_by("place")
    known = {row["conv_id"]: (row["enters"], row["leaves"]) for row in bounds.to_pylist()}
    row, edit, role, nth = [], [], [], []
    at = 0
    for conv_id, size, kinds in pieces(block):
        state, leaves = known[conv_id] if conv_id in known else (START, None)
        steps = [message_step(kind) for kind in kinds]
        after = states_passed(steps, state, AT_END if leaves is None else tuple(cost for cost, _ in only(leaves)))
        for i, (step, then) in enumerate(zip(steps, after)):
            letters = step[state][then][1]
            if i == size - 1 and leaves is None:
                letters += "I" * LACKING[then]
            for n, letter in enumerate(letters):
                if letter in "IR":
                    state = NEXT[state]
                    role.append(ROLES[state])
                else:
                    role.append(None)
                    state = then if letter == "K" else state
                row.append(at)
                edit.append(letter)
                nth.append(n)
            state = then
            at += 1
    held = block.select(["place", "fault"]).take(pa.array(row, pa.int64()))
    return held.append_column("nth", pa.array(nth, pa.int32())).append_column("edit", pa.array(edit)).append_column("new_role", pa.array(role, pa.string()))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit the messages in ``turns`` (conv_id, turn, role, text) so that every conversation is sound.

    Returns conv_id, place (orders all messages), nth, turn, old_role, fault, edit, role and
    text, a row for each edit: K keeps, R gives another role, D deletes and I inserts. The
    rows that are not deleted, by place and nth, are the repaired conversations.

    Messages stand in the order of turn (null first), role, the beginning of the text, and arrival. The
    fault is blank (no text, or null), duplicate (role and text occurred before in the
    conversation), truncated (no end of a sentence) or null. Blank and duplicate messages are
    always deleted. Roles count by their first letter, a null role fits nowhere. Rows with
    a null conv_id are one conversation. Other columns are ignored; an empty table gives no rows.
    """
    order = ["conv_id", "turn", "role", "_beginning", "_copy"]
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    rows = rows.withColumn("_beginning", F.substring("text", 1, 100)).withColumn("_copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_beginning", "_copy")
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "messages")

    visible = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    content = F.md5(F.to_json(F.struct("conv_id", "role", "text")))
    facts = rows.select("place", "conv_id", F.substring("role", 1, 1).alias("initial"), F.substring(visible, -1, 1).alias("last"), content.alias("content"))
    repeated = facts.where("last <> ''").groupBy("content").agg(F.min("place").alias("first"), F.count("place").alias("n")).where("n > 1")
    fault = F.expr("case when last = '' then 'blank' when place > first then 'duplicate' when last not in ('.', '!', '?') then 'truncated' end")
    marked = facts.join(repeated, "content", "left").withColumn("fault", fault)
    kind = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    marked = marked.select(F.expr(f"shiftright(place, {BLOCK_BITS})").alias("block"), "place", "conv_id", "fault", kind.alias("kind"))
    marked = saved(marked, "marked_messages")

    outer = marked.groupBy("block").applyInArrow(outer_pieces, "block long, conv_id long, costs array<long>, marks array<long>")
    bounds = outer.groupBy("conv_id").applyInArrow(joined_up, "block long, conv_id long, enters long, leaves long")
    edits = marked.groupBy("block").cogroup(bounds.groupBy("block"))
    edits = edits.applyInArrow(block_edits, "place long, fault string, nth int, edit string, new_role string")
    inserted = F.col("edit") == "I"
    return rows.join(edits, "place").select(
        "conv_id",
        "place",
        "nth",
        "turn",
        F.col("role").alias("old_role"),
        "fault",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def conversation_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation in ``turns``, and how it was repaired.

    Returns conv_id; gaps, the turns that lack between the first and the last; the numbers of
    blank, duplicate and truncated messages; illegal, the neighbours whose roles may not
    follow each other; the cost and the initials of all edits; and the checksum of the
    repaired conversation, one ``role:text`` a line. Odd rows count as in
    ``repair_conversations``. A checksum needs its conversation in order, so one
    task reads it message by message; it holds no more than the initials.
    """
    text = F.when(F.col("edit") != "D", F.concat_ws(":", "role", "text"))
    rows = repair_conversations(turns).select("conv_id", "place", "nth", "turn", "old_role", "fault", "edit", text.alias("line"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth").drop("place", "nth")

    def summary(conv_id: int | None, edits: Iterator[tuple]) -> tuple:
        counts = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
        first = last = before = None
        turns = illegal = cost = 0
        audit, digest, between = bytearray(), sha256(), b""
        for _, turn, role, fault, edit, line in edits:
            audit += edit.encode()
            if edit != "D":
                digest.update(between + line.encode())
                between = b"\n"
            cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit == "I":
                continue
            cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            counts[fault] += 1
            initial = (role or " ")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
        gaps = last - first + 1 - turns if turns else 0
        return conv_id, gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit.decode(), digest.hexdigest()

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (summary(conv_id, edits) for conv_id, edits in groupby(every, itemgetter(0)))
        names = [field.split()[0] for field in REPORT.split(", ")]
        kinds = [pa.int64()] * 7 + [pa.string()] * 2
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*some), kinds)], names)

    return rows.mapInArrow(summaries, REPORT)
