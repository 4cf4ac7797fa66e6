"""All conversations here are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import groupby, product

import pytest

from syncwright.llm import conversation_repair
from syncwright.llm.conversation_repair import conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, score double"
WHITE = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, found = set(), []
    for _, _, role, text in rows:
        text = text or ""
        if not text.strip(WHITE):
            found.append("blank")
        elif (role, text) in seen:
            found.append("duplicate")
        else:
            found.append(None if text.rstrip(WHITE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """Every way to edit the rows, the sound ones compared by cost and audit."""
    ways = []
    for (_, _, role, text), fault in zip(rows, found):
        late = 5 if fault == "truncated" else 0
        edits = [(2, "D", [])]
        if fault not in ("blank", "duplicate"):
            edits += [(late, "K", [(role or " ", text)])] + [(1 + late, "R", [(r, text)]) for r in ("user", "assistant")]
        ways.append(edits)
    added = [(5 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in product(["user", "assistant"], repeat=n)]
    reached = {"": (0, "", [])}  # the best way to each sequence of initials
    for choices in [step for way in ways for step in (added, way)] + [added]:
        further = {}
        for initials, (cost, audit, kept) in reached.items():
            for more, letters, messages in choices:
                now = initials + "".join(role[0] for role, _ in messages)
                if re.fullmatch("(s?(ua)*u?)?", now):
                    option = (cost + more, audit + letters, kept + messages)
                    further[now] = min(further.get(now, option), option, key=lambda o: o[:2])
        reached = further
    return min((way for initials, way in reached.items() if re.fullmatch("(s?(ua)+)?", initials)), key=lambda o: o[:2])


def expected(rows):
    result = []
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] is not None, r[2], r[3] is not None, r[3]))
    for conv_id, own in groupby(rows, key=lambda r: r[0]):
        own = list(own)
        found = faults(own)
        cost, audit, kept = cheapest(own, found)
        turns = [r[1] for r in own if r[1] is not None]
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        initials = [(r[2] or " ")[0] for r in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        digest = sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        counts = [found.count(fault) for fault in ("blank", "duplicate", "truncated")]
        result.append((conv_id, gaps, *counts, illegal, cost, audit, digest))
    return sorted(result, key=repr)


def random_rows(rng, conversations, longest):
    texts = ["Yes.", "No! ", "Why?\n", "and then", "", " \t", None, "Ünd 漢."]
    for conv_id in range(conversations):
        turn = rng.randint(-2, 3)
        for _ in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", "tool", None])
            yield conv_id or None, rng.choice([turn, turn, None]), role, rng.choice(texts[:4] if rng.random() < 0.7 else texts)
            turn += rng.choice([0, 1, 1, 1, 3])


@pytest.mark.parametrize("bits", [16, 2])
def test_edits_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)  # 2: blocks of four messages
    rows = list(random_rows(random.Random(bits), 150, 7))
    turns = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)
    assert sorted(map(tuple, conversation_report(turns).collect()), key=repr) == expected(rows)


def test_long_conversation_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 3)
    rng = random.Random(2)
    rows = [(7, i, rng.choice(["user", "assistant"]), rng.choice([f"Message {i}.", f"cut {i}", "Again."])) for i in range(120)]
    (found,) = conversation_report(spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)).collect()
    assert [tuple(found)] == expected(rows)


def test_repaired_messages(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (2, 0, "user", "Hi."), (2, 1, "user", "cut")]
    rows += [(3, 0, "system", "Be kind."), (3, 1, "user", "Hi."), (3, 2, "assistant", "Yes."), (3, 3, "user", "Why?"), (3, 4, "user", "How?")]
    found = repair_conversations(spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA)).orderBy("place", "nth").collect()
    assert [(r.conv_id, r.edit, r.role, r.text) for r in found] == [
        (1, "R", "user", "Be kind."),
        (1, "K", "assistant", "Hello."),
        (1, "D", "assistant", "Hello."),
        (2, "D", "user", "Hi."),
        (2, "D", "user", "cut"),
        (3, "K", "system", "Be kind."),
        (3, "K", "user", "Hi."),
        (3, "K", "assistant", "Yes."),
        (3, "K", "user", "Why?"),
        (3, "R", "assistant", "How?"),
    ]


def test_empty_table(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0
