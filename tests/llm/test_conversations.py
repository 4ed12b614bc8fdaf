"""Conversation repair against trying all edits.  All turns here are made up for the tests."""

import hashlib
import random
from itertools import product

from lakeshape.llm import conversation_repair as repair

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def sound(turns, edits):
    """Whether the edits turn the initials into an optional s and pairs of u and a."""
    at, said = 0, []
    for edit in edits:
        if edit in "KR" and turns[at] == "-":
            return False
        if edit != "D":
            said.append(turns[at].lower() if edit == "K" else "?")
        at += edit != "I"
    said = said[1:] if said[:1] == ["s"] and len(said) > 1 else said
    return len(said) % 2 == 0 and all(role in ("?", "ua"[i % 2]) for i, role in enumerate(said))


def every_edit(turns):
    """The least cost and letters over all edits with up to two insertions in each place."""
    best = None
    for choice in product("DKR", repeat=len(turns)):
        for added in product(["", "I", "II"], repeat=len(turns) + 1):
            edits = "".join(a + c for a, c in zip(added, [*choice, ""]))
            cost = sum(map(COSTS.get, edits)) + sum(t.isupper() and c != "D" for t, c in zip(turns, choice))
            if (best is None or (cost, edits) < best) and sound(turns, edits):
                best = cost, edits
    return best


def test_edits_equal_the_best_of_all():
    for size in range(4):
        for turns in product("suaxUA-", repeat=size):
            assert repair.best_edits("".join(turns)) == every_edit("".join(turns))
    draw = random.Random(1)
    for _ in range(12):
        turns = "".join(draw.choice("ssuuuaaaxSUA-") for _ in range(5))
        assert repair.best_edits(turns) == every_edit(turns)


def test_long_conversations():
    assert repair.best_edits("ua" * 3000) == (0, "K" * 6000)
    cost, edits = repair.best_edits("u" * 2001)
    assert cost == 2002 and edits.count("I") + edits.count("R") == 1001


def plain_report(rows):
    """Report, repaired turns and digest of one conversation, turn by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    seen, codes, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        ends = text.strip(" \t\n\x0b\f\r")[-1:]
        fault = "blank" if not ends else "duplicate" if (role, text) in seen else "" if ends in ".!?" else "truncated"
        if fault:
            counts[fault] += 1
            code = code.upper() if fault == "truncated" else "-"
        seen.add((role, text))
        codes += code
    cost, edits = repair.best_edits(codes)
    at, said = 0, []
    for edit in edits:
        role, text = rows[at][1:] if edit != "I" else ("", "")
        if edit in "IR":
            role = "assistant" if said and said[-1][0][:1] == "u" else "user"
        if edit != "D":
            said.append((role, text))
        at += edit != "I"
    numbers = {r[0] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *counts.values(), illegal, cost, edits), said


def test_reports_and_repaired_turns(spark):
    draw = random.Random(7)
    said = ["Hello.", "And then", "", " \n", "Yes!  ", "日本?", "x" * 200_000]
    talks = {}
    for key in [None, *range(60)]:
        numbers = draw.sample(range(1, 15), draw.randint(1, 9))
        talks[key] = [(n, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), draw.choice(said)) for n in numbers]
    talks[99] = [(None, "user", "Hi."), (4, "assistant", "Ho."), (4, "assistant", "Ho.")]
    rows = [(key, *turn, "x") for key, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place string")
    report, repaired = repair.repair_conversations(turns)
    expected = {key: plain_report(turns) for key, turns in talks.items()}
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {key: counts for key, (counts, _) in expected.items()}
    found = sorted(((r.conv_id, r.place, r.role, r.text) for r in repaired.collect()), key=lambda r: (str(r[0]), r[1]))
    assert found == [(key, i, *t) for key in sorted(expected, key=str) for i, t in enumerate(expected[key][1], 1)]
    others = spark.createDataFrame([(1,), (1234,)], "conv_id bigint")
    digests = {r.conv_id: r for r in repair.repair_report(turns, others).collect()}
    assert len(digests) == len(talks) + 1
    for key, (_, turns) in expected.items():
        assert digests[key].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    assert tuple(digests[1234]) == (1234, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_null_and_missing_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None)], "conv_id bigint, turn int, role string, text string")
    report, repaired = repair.repair_conversations(turns)
    assert [tuple(r) for r in report.collect()] == [(1, 0, 1, 0, 0, 0, 3, "D")] and repaired.collect() == []
    report, repaired = repair.repair_conversations(turns.limit(0))
    assert report.collect() == repaired.collect() == []
