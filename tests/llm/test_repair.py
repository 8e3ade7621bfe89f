"""Repair of conversations against a plain search over all edits."""

import hashlib
import random
import re

from gaffer.llm import repair

ROLE = {"u": "user", "a": "assistant"}
SPACE = " \t\n\x0b\x0c\r"


def best(rows):
    """Least (cost, edits) to make ``rows`` of (role, fault) end well, found backwards from the last row."""
    step = {"": "su", "s": "u", "u": "a", "a": "u"}
    after = {"": (0, ""), "a": (0, "")}
    for at in range(len(rows), -1, -1):
        here = {}
        for said in step:
            options = [after[said]] if at == len(rows) and said in after else []
            if at < len(rows):
                role, fault = rows[at]
                follow = {s: after[s] for s in after}
                if said in follow:
                    options.append((follow[said][0] + 3, "D" + follow[said][1]))
                if fault not in ("blank", "duplicate"):
                    extra, due = fault == "truncated", "a" if said == "u" else "u"
                    if due in follow:
                        options.append((follow[due][0] + 2 + extra, "R" + follow[due][1]))
                    if role[:1] and role[:1] in step[said] and role[:1] in follow:
                        options.append((follow[role[:1]][0] + extra, "K" + follow[role[:1]][1]))
            if options:
                here[said] = min(options)
        for _ in range(4):  # turns inserted here
            for said in step:
                due = "a" if said == "u" else "u"
                if due in here:
                    option = (here[due][0] + 2, "I" + here[due][1])
                    here[said] = min(option, here.get(said, option))
        after = here
    return after[""]


def expected(rows):
    """The whole result for rows of (turn, role, text)."""
    rows = sorted([(t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows])
    seen, faults = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    cost, edits = best([(r[2], f) for r, f in zip(rows, faults)])
    said, left, at = "", [], 0
    for edit in edits:
        due = "a" if said == "u" else "u"
        if edit == "I":
            left.append(ROLE[due] + ":")
            said = due
            continue
        _, _, role, text = rows[at]
        at += 1
        if edit != "D":
            left.append((role if edit == "K" else ROLE[due]) + ":" + text)
            said = role[0] if edit == "K" else due
    assert re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in left))
    turns = [t for has, t, _, _ in rows if has]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, edits,
            hashlib.sha256("\n".join(left).encode()).hexdigest())


def conversations(seed):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "Ähm. ", "x" * 20_000 + "."]
    out = {i: [(rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                rng.choice(texts) if rng.random() < 0.4 else f"word {rng.random()}.") for _ in range(rng.randrange(1, 12))] for i in range(150)}
    return out | {None: [(1, "user", "Hi."), (1, "user", "Hi.")]}


def compare(spark, made):
    rows = [(c, *row, 1) for c, turns in made.items() for row in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int")
    got = {r[0]: tuple(r[1:]) for r in repair.repair(frame).collect()}
    assert got == {c: expected(turns) for c, turns in made.items()}


def test_repairs_equal_a_plain_search(spark):
    compare(spark, conversations(1))


def test_long_conversations_are_joined_from_segments(spark, monkeypatch):
    monkeypatch.setattr(repair, "SEGMENT", 3)
    compare(spark, conversations(2))
    rng = random.Random(3)
    compare(spark, {7: [(i, rng.choice(["user", "assistant"]), f"{i} {rng.choice(['.', '', '!'])}") for i in range(200)]})


def test_conversations_without_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    named = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    assert repair.repair(none).count() == 0
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert {r[0]: tuple(r[1:]) for r in repair.repair(none, named).collect()} == {4: empty, None: empty}
