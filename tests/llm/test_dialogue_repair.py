"""Repairs of conversations equal the least of all possible edits."""

from __future__ import annotations

import heapq
import random
import re
from itertools import product

from trestle.llm.dialogue_repair import cheapest_edits, repair, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def direct_edits(codes):
    """Cheapest and first in ASCII order of all edits, tried by rising cost and letters."""
    ways = [(0, "", 0, "")]
    while ways:
        cost, audit, place, roles = heapq.heappop(ways)
        if place == len(codes) and SOUND.fullmatch(roles):
            return cost, audit
        after = [(cost + 2, audit + "I", place, roles + r) for r in "ua"]
        if place < len(codes):
            code = codes[place]
            after.append((cost + 3, audit + "D", place + 1, roles))
            if code != "x":
                more = code.isupper()
                after.append((cost + more, audit + "K", place + 1, roles + code.lower()))
                after += [(cost + 2 + more, audit + "R", place + 1, roles + r) for r in "ua"]
        # Only beginnings of sound conversations can become sound ones.
        for way in after:
            if re.fullmatch(r"s?(ua)*u?", way[3]):
                heapq.heappush(ways, way)


def test_edits_are_the_least_of_all():
    for length in range(4):
        for codes in product("suaoSUAx", repeat=length):
            cost, edits = cheapest_edits("".join(codes))
            assert (cost, "".join(edits)) == direct_edits(codes)
            assert len(edits) == length + 1
    pick = random.Random(3)
    for _ in range(150):
        codes = pick.choices("suaoSUAx", (1, 4, 4, 1, 1, 2, 2, 2), k=pick.randrange(4, 8))
        cost, edits = cheapest_edits("".join(codes))
        assert (cost, "".join(edits)) == direct_edits(codes)


def test_long_conversations_are_sound_after_repair():
    # Made-up roles in random order.
    pick = random.Random(4)
    roles = pick.choices(["system", "user", "assistant", "tool"], (1, 9, 9, 1), k=5000)
    texts = [f"{i}{pick.choice(['.', '!', ' ', ''])}" for i in range(5000)]
    found = repair(range(5000), roles, texts)
    assert SOUND.fullmatch("".join(m["role"][0] for m in found["messages"]))
    kept = sum(found["audit"].count(c) for c in "KR")
    assert kept == sum(m["text"] != "" for m in found["messages"])
    truncated = sum(not m["text"].strip().endswith((".", "!")) for m in found["messages"] if m["text"])
    assert found["cost"] == 2 * found["audit"].count("R") + 3 * found["audit"].count("D") + 2 * found["audit"].count("I") + truncated


def test_rows_with_nulls_repeats_and_clashing_columns(spark):
    # Made-up dialogues.
    rows = [
        (1, 3, "assistant", "Fine."), (1, 0, "user", "How are you?"), (1, 3, "assistant", "Fine."), (1, 4, "user", "Good"),
        (2, None, None, None), (2, None, "system", "Be brief."),
        (None, 7, "user", "Hello!"),
    ]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, key int, audit string")
    found = {r.conv_id: r for r in repair_conversations(frame).collect()}
    numbers = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert numbers(found[1]) == (2, 0, 1, 1, 1, 6, "KKDD")
    assert numbers(found[2]) == (0, 1, 0, 0, 1, 6, "DD") and found[2].messages == []
    assert numbers(found[None]) == (0, 0, 0, 0, 0, 2, "KI")
    assert [tuple(m) for m in found[None].messages] == [("user", "Hello!"), ("assistant", "")]
    assert [tuple(m) for m in found[1].messages] == [("user", "How are you?"), ("assistant", "Fine.")]
    assert repair_conversations(frame.limit(0)).count() == 0
