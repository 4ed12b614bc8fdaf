"""Repairing the structure of conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Faulty turns are blank, repeated or cut off.  Turns may be
kept, given another role or deleted, and empty ones inserted.

The best edits are found from the last turn to the first.  A whole plan is one
integer: its cost in the high digits, the letters of its edits in the low ones.
Each letter takes one digit, the first letter the highest, and unused digits at
the end are zero.  So the smaller integer is the cheaper plan, or of equally
cheap plans the one whose letters come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshape.llm.batches import map_rows
from lakeshape.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
#: Bits of a digit, and the digit of each edit in alphabetical order.
DIGIT = 3
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = " DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
#: What has been said so far, and where the next role leads: nothing, the system turn, a user turn, a pair.
NOTHING, SYSTEM, USER, PAIR = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}


def best_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound.

    ``turns`` has one character a turn: the initial of its role, in upper case
    if the turn is truncated, or ``-`` if it must go.
    """
    # an insertion stands between two turns at most once, and twice after a lone system turn
    size = (2 * len(turns) + 2) * DIGIT
    digits = (1 << size) - 1

    def put(edit: int, plan: int, more: int = 0) -> int:
        """The plan with an edit in front: its letters move one digit down."""
        return (((plan >> size) + COSTS[edit] + more) << size) | (edit << (size - DIGIT)) | ((plan & digits) >> DIGIT)

    def with_insertions(plans: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            for said, following in NEXT.items():
                options = [put(INSERT, plans[to]) for role, to in following.items() if role in ROLES and to in plans]
                if said in plans:
                    options.append(plans[said])
                if options:
                    plans[said] = min(options)
        return plans

    plans = with_insertions({NOTHING: 0, PAIR: 0})
    for turn in reversed(turns):
        initial, more = turn.lower(), TRUNCATED_COST * turn.isupper()
        now = {}
        for said, following in NEXT.items():
            options = [put(DELETE, plans[said])]
            if turn != "-":
                options += [put(REROLE, plans[to], more) for role, to in following.items() if role in ROLES]
                if initial in following:
                    options.append(put(KEEP, plans[following[initial]], more))
            now[said] = min(options)
        plans = with_insertions(now)
    plan = plans[NOTHING]
    letters = (LETTERS[plan >> at & 7] for at in range(size - DIGIT, -1, -DIGIT))
    return plan >> size, "".join(letters).rstrip()


remembered_edits = lru_cache(maxsize=100_000)(best_edits)


def _inspect(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One row a conversation (place 0) with its report, and one for each turn of its repaired form."""
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        seen, said, codes, numbers, before = {}, [], [], set(), None
        blank = duplicate = truncated = illegal = 0
        for _, turn, initial, last, content in turns:
            if turn is not None:
                numbers.add(turn)
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            known = initial if initial in ("s", "u", "a") else "x"
            if not last:
                blank, known = blank + 1, "-"
            elif content in seen:
                duplicate, known = duplicate + 1, "-"
            elif last not in ".!?":
                truncated, known = truncated + 1, known.upper()
            seen[content] = True
            codes.append(known)
            said.append(content)
        code = "".join(codes)
        cost, audit = remembered_edits(code) if len(code) <= 64 else best_edits(code)
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        yield conversation, 0, None, None, gaps, blank, duplicate, truncated, illegal, cost, audit
        place, at, role = 1, 0, None
        for edit in audit:
            if edit != "D":
                kept = edit == "K" and codes[at].lower() == "s"
                role = None if kept else "assistant" if role == "user" else "user"
                new_role = None if edit == "K" else role
                yield conversation, place, None if edit == "I" else said[at], new_role, *[None] * 7
                place += 1
            at += edit != "I"


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and its repaired turns.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored.
    Turns are taken by number, null first, then by role and content.  Null roles
    and texts count as empty, and a null conv_id as a conversation of its own.
    A repeated row is a duplicate turn.  Only the initial of a role matters.

    The report has ``conv_id``, ``gaps`` (turn numbers left out), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (the first fault counts) and
    of ``illegal`` neighbours, and the ``cost`` and letters (``audit``) of the
    edits: K keep, R other role, D delete, I insert.  The second table has
    ``conv_id, place, role, text``, places counted from 1.

    Texts stay out of the search for edits: each conversation passes through one
    task with a digest for each turn.  Its time grows with the square of the
    number of turns, since a plan holds a letter for each.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    conversation = F.col("conv_id").cast("string")
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.length(conversation), F.lit(-1)), F.length(role), conversation, role, text), 256)).alias("content"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "content"]
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    brief = turns.select("conv_id", "turn", "role", last.alias("last"), "content").repartition("conv_id").sortWithinPartitions(*order)
    brief = brief.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "last", "content")
    schema = StructType([turns.schema["conv_id"]]).add("place", "long").add("content", "binary").add("new_role", "string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    for name in counts:
        schema.add(name, "long")
    plans = materialize(map_rows(brief, _inspect, schema.add("audit", "string")))
    report = plans.where("place = 0").select("conv_id", *counts, "audit")
    edits = plans.where("place > 0").select("conv_id", "place", "content", "new_role")
    texts = turns.groupBy("content").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    kept = edits.where("content is not null").join(texts, "content").select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    added = edits.where("content is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(added)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: lowercase hex digest of the ``role:text`` of all turns, one a line.

    Turns are fed to the digest one by one, so no conversation is held whole.
    """

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, key=itemgetter(0)):
            digest, mark = hashlib.sha256(), ""
            for _, role, text in turns:
                digest.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
            yield conversation, digest.hexdigest()

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
    return map_rows(ordered, work, StructType([repaired.schema["conv_id"]]).add("repaired_sha256", "string"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired conversation.

    ``conversations`` holds the ids (``conv_id``) to report on besides those of
    ``turns``; without turns they have zeros, no edits and the digest of no text.
    """
    report, repaired = repair_conversations(turns)
    rows = report.unionByName(conversation_digests(repaired), allowMissingColumns=True)
    rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    found = [F.coalesce(F.max(c), F.lit(nothing.get(c, 0))).alias(c) for c in rows.columns if c != "conv_id"]
    return rows.groupBy("conv_id").agg(*found)
