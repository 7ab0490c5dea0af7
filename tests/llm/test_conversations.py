"""Conversation repair against a shortest-path search, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tideline.llm import conversations

NAMES = {"u": "user", "a": "assistant"}


def expected(rows: list[tuple]) -> tuple:
    """The columns after the conversation's, for its rows (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last[0] in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, *_ in rows if t is not None}
    initials = [r[:1] or " " for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    ways, done = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(ways)
        if not re.fullmatch("s?(ua)*u?", roles) or (at, roles[-1:], roles == "") in done:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        done.add((at, roles[-1:], roles == ""))
        ways_on = [(2, "I", 0, r, [f"{NAMES[r]}:"]) for r in "ua"]
        if at < len(rows):
            _, role, text = rows[at]
            ways_on.append((3, "D", 1, "", []))
            if faults[at] not in ("blank", "duplicate"):
                more = faults[at] == "truncated"
                ways_on.append((more, "K", 1, initials[at], [f"{role}:{text}"]))
                ways_on += [(2 + more, "R", 1, r, [f"{NAMES[r]}:{text}"]) for r in "ua"]
        for price, edit, step, role, line in ways_on:
            heapq.heappush(ways, (cost + price, audit + edit, at + step, roles + role, lines + line))
    text = "\n".join(lines)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest(), text)


def chats() -> dict[int | None, list[tuple]]:
    """Rows (turn, role, text) by conversation."""
    pick = random.Random(4)
    roles, said = ["user", "user", "assistant", "assistant", "system", "tool", None], ["Yes.", "No!", "Why?", "and", " ", "", None]
    made = {i: [(pick.choice([None, *range(30)]), pick.choice(roles), pick.choice(said + [f"Text {pick.random()}."] * 6))
                for _ in range(pick.choice([1, 4, 8, 30]))] for i in [None, *range(150)]}
    made[151] = [(t, "user" if t % 2 else "assistant", f"{t}.") for t in range(1, 3000)]
    made[152] = [(1, "system", "Only this.")]
    return made


def test_cheapest_repairs(spark):
    df = spark.createDataFrame([(i, *row, "x") for i, rows in chats().items() for row in rows],
                               "id long, turn long, role string, text string, cost string").repartition(4)
    got = conversations.repaired(df, "id", "turn", "role", "text")
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {i: expected(rows) for i, rows in chats().items()}
    without = conversations.repaired(df.withColumnRenamed("id", "audit"), "audit", "turn", "role", "text", with_text=False)
    assert without.columns == ["audit", *(c for c in got.columns[1:] if c not in ("audit", "repaired"))]
    assert conversations.repaired(df.limit(0), "id", "turn", "role", "text").count() == 0


def test_blocks_of_any_size_give_the_same(monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 3)
    for rows in chats().values():
        chat, seen = conversations.Conversation(0, True), set()
        for t, r, x in sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r)):
            chat.add(t, r, x, (r, x) in seen)
            seen.add((r, x))
        assert chat.row()[1:] == expected(rows)
