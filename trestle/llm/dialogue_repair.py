"""Cheapest repairs that make damaged conversations alternate between user and assistant again.

A sound conversation is an optional system message followed by pairs of a user
message and an answer.  Messages may be kept, given another role or deleted,
and empty ones inserted.  After each message a conversation is in one of four
states: nothing said yet, or last spoken by system, user or assistant.

The edits are found by Hirschberg's method.  A forward pass over the first half
gives, for each state, the least cost of reaching it; a backward pass over the
second half, the least cost of going on from it.  The cheapest crossing splits
the conversation into two independent halves, and so on, with memory for a few
costs beside the messages.  Of equally cheap edits those whose initials come
first in ASCII order are taken.  Halves end with the edit of a message, so no
half's initials begin another's, and the order of the first halves decides;
the forward pass keeps that order for its four states.

A conversation's repair is one row of the result, so it is made in one task,
which holds the messages of one conversation at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.llm.groups import whole_groups

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Who speaks next, by state, if a role may be chosen.
NEXT = (USER, USER, ASSISTANT, USER)
SPEAKERS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
LEGAL = {"su", "ua", "au"}
# Stands for the end of a conversation, where some answers may still have to be inserted.
END = "$"
REMEMBERED = 64


def _may_speak(state: int, speaker: int | None) -> bool:
    return speaker == NEXT[state] or (speaker == SYSTEM and state == NOTHING)


@cache
def _steps(code: str) -> tuple[dict[int, tuple[int, str]], ...]:
    """From each state, the cheapest edits of one message by the state they lead to: cost and initials.

    ``code`` is the initial of the message's role, in upper case if its text is
    truncated, or ``x`` if it must be deleted.
    """
    found: tuple[dict[int, tuple[int, str]], ...] = ({}, {}, {}, {})
    for state, steps in enumerate(found):
        now = state
        for inserted in range(3):
            cost, initials = INSERT * inserted, "I" * inserted
            if code == END:
                options = [(cost, initials, NOTHING)] if now in (NOTHING, ASSISTANT) else []
            else:
                options = [(cost + DELETE, initials + "D", now)]
                if code != "x":
                    cost += TRUNCATED if code.isupper() else 0
                    options.append((cost + REROLE, initials + "R", NEXT[now]))
                    speaker = SPEAKERS.get(code.lower())
                    if _may_speak(now, speaker):
                        options.append((cost + KEEP, initials + "K", speaker))
            for price, letters, then in options:
                steps[then] = min(steps.get(then, (price, letters)), (price, letters))
            now = NEXT[now]
    return found


def _forward(codes: Sequence[str], start: int) -> dict[int, tuple[int, int]]:
    """Cost of reaching each state, and the place of its edits in ASCII order among those of all four."""
    reached = {start: (0, 0)}
    for code in codes:
        best: dict[int, tuple[int, int, str]] = {}
        for state, (cost, place) in reached.items():
            for then, (price, letters) in _steps(code)[state].items():
                way = (cost + price, place, letters)
                best[then] = min(best.get(then, way), way)
        order = sorted(best, key=lambda state: best[state][1:])
        reached = {state: (best[state][0], place) for place, state in enumerate(order)}
    return reached


def _backward(codes: Sequence[str], end: int) -> dict[int, int]:
    """Cost of getting from each state to ``end``."""
    ahead = {end: 0}
    for code in reversed(codes):
        ways = [(state, price + ahead[then]) for state, steps in enumerate(_steps(code)) for then, (price, _) in steps.items() if then in ahead]
        ahead = {state: min(cost for s, cost in ways if s == state) for state in {s for s, _ in ways}}
    return ahead


def _edits(codes: Sequence[str], start: int, end: int) -> list[str]:
    """Initials of the edits at each message."""
    if len(codes) == 1:
        return [_steps(codes[0])[start][end][1]]
    half = len(codes) // 2
    before, after = _forward(codes[:half], start), _backward(codes[half:], end)
    crossing = min(before.keys() & after.keys(), key=lambda state: (before[state][0] + after[state], before[state][1]))
    return _edits(codes[:half], start, crossing) + _edits(codes[half:], crossing, end)


def cheapest_edits(codes: str) -> tuple[int, tuple[str, ...]]:
    """Least cost, and the edits' initials at each message and at the end; see ``_steps`` for the codes."""
    return _remembered(codes) if len(codes) <= REMEMBERED else _solve(codes)


def _solve(codes: str) -> tuple[int, tuple[str, ...]]:
    codes += END
    return _forward(codes, NOTHING)[NOTHING][0], tuple(_edits(codes, NOTHING, NOTHING))


_remembered = lru_cache(maxsize=50_000)(_solve)


def _apply(edits: Sequence[str], roles: Sequence[str], texts: Sequence[str]) -> list[dict[str, str]]:
    state, repaired = NOTHING, []
    for place, letters in enumerate(edits):
        for letter in letters:
            if letter == "D":
                continue
            state = SPEAKERS[roles[place][0]] if letter == "K" else NEXT[state]
            role = roles[place] if letter == "K" else ROLES[state]
            repaired.append({"role": role, "text": "" if letter == "I" else texts[place]})
    return repaired


def repair(turns: Sequence[int | None], roles: Sequence[str], texts: Sequence[str]) -> dict:
    """Faults of one conversation, its messages in order, and the repaired messages."""
    codes, seen = [], set()
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts, strict=True):
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in SPEAKERS else "o"
        codes.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    cost, edits = cheapest_edits("".join(codes))
    known = {t for t in turns if t is not None}
    return counts | {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:], strict=False)),
        "cost": cost,
        "audit": "".join(edits),
        "messages": _apply(edits, roles, texts),
    }


_FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "messages")
_SCHEMA = ", ".join(["conv_id long", *[f"{c} long" for c in _FIELDS[:6]], "audit string", "messages array<struct<role: string, text: string>>"])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired ``messages``.

    Messages are taken by turn, those without a turn first, then by role and
    text.  Returns ``conv_id``, ``gaps`` (turns missing between the first and
    the last), the messages that are ``blank``, ``duplicate`` (role and text
    occur before) or else ``truncated`` (no closing mark at the end), ``illegal``
    (neighbours whose roles may not follow each other), ``cost`` and ``audit``:
    K, R, D and I for messages kept, given another role, deleted and inserted.

    Blank messages and duplicates are always deleted.  A null text is blank, a
    null role is none of the known ones, repeated rows are duplicates, and
    messages without ``conv_id`` form a conversation.
    """
    known = F.coalesce("conv_id", F.lit(-(1 << 63)))
    blank = lambda column: F.coalesce(column, F.lit(" ")).alias(column)
    rows = conversations.select(known.alias("key"), "conv_id", F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "key"):
            turns, roles, texts = (table[c].to_pylist() for c in ("turn", "role", "text"))
            found = [repair(turns[a:b], roles[a:b], texts[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = {"conv_id": table["conv_id"].take(pa.array(np.asarray(bounds[:-1]))).combine_chunks()}
            columns |= {c: pa.array([f[c] for f in found], pa.int64()) for c in _FIELDS[:6]}
            columns["audit"] = pa.array([f["audit"] for f in found], pa.string())
            message = pa.struct([("role", pa.string()), ("text", pa.string())])
            columns["messages"] = pa.array([f["messages"] for f in found], pa.list_(message))
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, _SCHEMA)
