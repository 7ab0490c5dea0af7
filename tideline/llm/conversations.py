"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or it is an optional system message followed by pairs of a user's and
an assistant's message. The cheapest edits that make it so are searched by iterative deepening:
depth-first, edits in alphabetical order, under a cost bound that grows until a path fits. The
first path found is the answer. A bound on what the messages still to come cost at least cuts off
hopeless branches, and places that failed with some budget are not tried again with less.

A long conversation is searched in short blocks, from each state it can be in before a block to each
state after it, and the blocks' answers are added up. It is read as a stream in the order of its
turns: only its edits are kept, however long it is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.llm.arrow import map_batches, pieces

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
#: States of a conversation: nothing yet, after the system message, after a pair, after a user's message.
NOTHING, SYSTEM, PAIR, ASKED = range(4)
NEXT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): ASKED, (SYSTEM, "u"): ASKED, (PAIR, "u"): ASKED, (ASKED, "a"): PAIR}
SOUND = (NOTHING, PAIR)
DELETE, INSERT, REROLE, CUT_SHORT = 3, 2, 2, 1
ROLES = {"u": "user", "a": "assistant"}
ANY = (NOTHING, SYSTEM, PAIR, ASKED)
#: No state saves so much later on that a way to it may cost more than this above the cheapest one.
SPREAD = 2 * DELETE + INSERT
#: Messages searched in one go.
BLOCK = 8


def due(state: int) -> str:
    """Initial of the role that an inserted or changed message takes in a state."""
    return "a" if state == ASKED else "u"


@lru_cache(maxsize=100_000)
def cheapest(messages: tuple[str, ...], start: int, goals: tuple[int, ...], last: bool,
             most: int) -> tuple[int, str, int] | None:
    """Cost, edits and final state of the cheapest way from `start` to one of `goals`, for `most` at most.

    A message is the initial of its role and its fault: b(lank), d(uplicate), t(runcated) or none.
    Messages are only inserted after the last one if nothing follows (`last`).
    """
    least = [0]  # what the messages from each place on cost at least
    for message in reversed(messages):
        least.append(least[-1] + {"b": DELETE, "d": DELETE, "t": CUT_SHORT}.get(message[-1:] if len(message) > 1 else "", 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}
    beyond = 0

    def search(place: int, state: int, budget: int) -> tuple[str, int] | None:
        nonlocal beyond
        if budget < least[place]:
            beyond = min(beyond, least[place] - budget)
            return None
        ended = place == len(messages)
        if ended and state in goals:
            return "", state
        if failed.get((place, state), -1) >= budget:
            return None
        edits = []
        if not ended:
            role, fault = messages[place][0], messages[place][1:]
            edits.append(("D", place + 1, state, DELETE))
        if not ended or last:
            edits.append(("I", place, NEXT[state, due(state)], INSERT))
        if not ended and fault not in ("b", "d"):
            more = CUT_SHORT if fault else 0
            if (state, role) in NEXT:
                edits.append(("K", place + 1, NEXT[state, role], more))
            edits.append(("R", place + 1, NEXT[state, due(state)], REROLE + more))
        for edit, then, after, cost in edits:
            if found := search(then, after, budget - cost):
                return edit + found[0], found[1]
        failed[place, state] = budget
        return None

    budget = least[0]
    while budget <= most:
        beyond = most + 1
        if found := search(0, start, budget):
            return budget, *found
        failed.clear()
        budget += beyond
    return None


@dataclass
class Path:
    """The cheapest edits that lead to a state, and the digest of the messages they leave."""

    cost: int = 0
    edits: str = ""
    digest: object = field(default_factory=hashlib.sha256)
    lines: tuple | None = None

    def then(self, start: int, block: list[tuple[str, str]], cost: int, edits: str, keep: bool) -> Path:
        """This path and `edits` of the next messages, from the state `start`."""
        digest, lines, state, at = self.digest.copy(), self.lines, start, 0
        for edit in edits:
            if edit != "D":
                role, text = block[at] if edit == "K" else (ROLES[due(state)], "" if edit == "I" else block[at][1])
                line = f"{role}:{text}"
                digest.update(("\n" * (state != NOTHING) + line).encode())
                lines = (lines, line) if keep else None
                state = NEXT[state, role[0]]
            at += edit != "I"
        return Path(self.cost + cost, self.edits + edits, digest, lines)


class Conversation:
    """One conversation, read message by message."""

    def __init__(self, key, keep: bool):
        self.key, self.keep = key, keep
        self.paths = {NOTHING: Path()}
        self.block: list[tuple[str, str]] = []
        self.codes: list[str] = []
        self.settled: list[str] = []
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.final = self.role = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if len(self.block) == BLOCK:
            self.go_on(False)
        if turn is not None and turn != self.final:
            self.first = turn if self.first is None else self.first
            self.turns, self.final = self.turns + 1, turn
        end = text.rstrip(SPACES)[-1:]
        fault = "b" if not end else "d" if repeated else "" if end in ".!?" else "t"
        self.blank += fault == "b"
        self.duplicate += fault == "d"
        self.truncated += fault == "t"
        initial = role[:1] or " "
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        self.block.append((role, text))
        self.codes.append(initial + fault)

    def go_on(self, last: bool) -> None:
        """Moves all paths past the messages read so far."""
        codes, paths = tuple(c if c[0] in "sua" else "x" + c[1:] for c in self.codes), {}
        best: dict[int, tuple] = {}
        most = DELETE * len(codes) + 2 * INSERT + min(p.cost for p in self.paths.values()) + SPREAD
        if not last:
            most = SPREAD + min(path.cost + cheapest(codes, start, ANY, False, DELETE * len(codes))[0]
                                for start, path in self.paths.items())
        for start, path in self.paths.items():
            for goals in [SOUND] if last else [(state,) for state in ANY]:
                if found := cheapest(codes, start, goals, last, most - path.cost):
                    cost, edits, end = found
                    way = (path.cost + cost, path.edits + edits, start, cost, edits)
                    end = PAIR if last else end
                    best[end] = min(best.get(end, way), way)
        for end, (_, _, start, cost, edits) in best.items():
            paths[end] = self.paths[start].then(start, self.block, cost, edits, self.keep)
        self.paths, self.block, self.codes = paths, [], []
        if len(min(p.edits for p in paths.values())) > 1000:
            same = len(os.path.commonprefix([p.edits for p in paths.values()]))
            self.settled.append(paths[min(paths)].edits[:same])
            for path in paths.values():
                path.edits = path.edits[same:]

    def row(self) -> tuple:
        self.go_on(True)
        path, = self.paths.values()
        lines, chain = [], path.lines
        while chain:
            chain, line = chain
            lines.append(line)
        gaps = self.final - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, self.blank, self.duplicate, self.truncated, self.illegal, path.cost,
                "".join(self.settled) + path.edits, path.digest.hexdigest(), "\n".join(lines[::-1]) if self.keep else None)


def repaired(df: DataFrame, conversation: str, turn: str, role: str, text: str, with_text: bool = True) -> DataFrame:
    """One row for each conversation: what is wrong with it, and the edits that mend it.

    Columns: the conversation; `gaps` in its turns; messages that are `blank`, `duplicate` (role and
    text as before) or `truncated` (without a final `.`, `!` or `?`), by their first fault; `illegal`
    neighbours; `cost` and `audit`, the initials of Delete, Insert, Keep and Rerole in order; the
    `repaired` messages as lines `role:text`, and their SHA-256 `repaired_sha256`. Without
    `with_text` the messages are only hashed, so a conversation may be longer than a column can hold.

    Messages without a turn come first; those of one turn are ordered by role and text. Missing
    roles and texts count as empty, rows without a conversation form one of their own, and other columns
    play no part. A new column with the name of the conversation's is left out. A conversation is one stream for one task, as its digest has to be.
    """
    rows = df.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                     *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    earlier = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    # Both sorts run inside the partitions of the one shuffle.
    rows = (rows.repartition("conversation").withColumn("repeated", F.row_number().over(earlier) > 1)
            .sortWithinPartitions("conversation", "turn", "role", "text", "repeated"))
    key = rows.schema["conversation"]
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([key, *(T.StructField(n, T.LongType()) for n in numbers),
                           *(T.StructField(n, T.StringType()) for n in ("audit", "repaired_sha256", "repaired"))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, found = None, []
        for batch in pieces(batches, "text"):
            kind = batch.schema.field("conversation").type
            for key, *message in zip(*(c.to_pylist() for c in batch.columns)):
                if now is None or key != now.key:
                    if now:
                        found.append(now.row())
                    now = Conversation(key, with_text)
                now.add(*message)
            if found:
                yield table(found, kind)
                found = []
        if now:
            yield table([now.row()], kind)

    def table(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, *[pa.int64()] * len(numbers), *[pa.string()] * 3]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=schema.names)

    made = map_batches(rows, read, schema)
    kept = [c for c in made.columns[1:] if c != conversation and (c != "repaired" or with_text)]
    return made.select(F.col("conversation").alias(conversation), *kept)
