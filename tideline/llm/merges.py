"""Byte-pair merges of all words of a block at once.

Such tokenizers join the two neighbouring symbols whose pair ranks best, the leftmost first,
until no two can be joined. Here every word takes its next steps in the same round: the best
pair of each word is found in flat arrays, all places of that pair are joined, and words without a
pair drop out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from tideline.llm.rolling import changes

#: Rank of two symbols that cannot be joined.
NEVER = np.iinfo(np.int32).max


#: Bytes of a text that are worked on at a time.
BLOCK = 1_000_000


def in_blocks(texts: list[bytes], blocks: Callable[[bytes], Iterable[bytes]],
              encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts, one after another, and how many each has.

    `blocks` cuts a long text where that changes none of its ids. `encode` gets up to about
    twice `BLOCK` bytes at a time and where each text in them starts and the last one ends.
    """
    cut = [(i, block) for i, text in enumerate(texts) for block in blocks(text)]
    found, sizes = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
    ends = np.cumsum([len(block) for _, block in cut])
    for group in np.split(np.arange(len(cut)), np.flatnonzero(np.diff(ends // (2 * BLOCK))) + 1):
        rows, group = [cut[i][0] for i in group], [cut[i][1] for i in group]
        ids, n = encode(np.frombuffer(b"".join(group), np.uint8), np.cumsum([0, *map(len, group)]))
        found.append(ids)
        np.add.at(sizes, rows, n)
    return np.concatenate(found), sizes


class Merges:
    """What each pair of symbols makes, and its rank; the lowest comes first."""

    def __init__(self, found: dict[tuple[int, int], tuple[int, int]]):
        """`found` gives (rank, symbol) for a pair of symbols."""
        table = sorted((left << 32 | right, *made) for (left, right), made in found.items())
        self.pairs = np.array([t[0] for t in table], np.int64)
        self.rank = np.array([*(t[1] for t in table), NEVER], np.int32)
        self.into = np.array([t[2] for t in table], np.int32)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pair that two symbols are; -1 for one that cannot be joined."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, at, -1)

    def merged(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Joins the symbols of each word in place and tells which of them are left.

        `word` numbers the word of each symbol, in order.
        """
        left_over = np.ones(len(symbols), bool)
        at = np.arange(len(symbols))  # symbols of words that are still at work
        pair = np.full(len(at), -1)  # the pair that each is with the next one
        same = word[1:] == word[:-1]
        pair[:-1][same] = self.join(symbols[:-1][same], symbols[1:][same])
        while len(at):
            own = word[at]
            heads = np.flatnonzero(changes(own))
            sizes = np.diff(np.r_[heads, len(at)])
            rank = self.rank[pair]
            best = np.minimum.reduceat(rank, heads)
            going = np.repeat(best < NEVER, sizes)
            if not going.all():
                at, pair, rank, own = at[going], pair[going], rank[going], own[going]
                best, sizes = best[best < NEVER], sizes[best < NEVER]
                if not len(at):
                    break
            chosen = self.leftmost(np.flatnonzero(rank == np.repeat(best, sizes)), symbols[at], pair, own)
            symbols[at[chosen]] = self.into[pair[chosen]]
            left_over[at[chosen + 1]] = False
            keep = np.ones(len(at), bool)
            keep[chosen + 1] = False
            place = np.cumsum(keep) - 1
            at, pair, own = at[keep], pair[keep], own[keep]
            new = np.zeros(len(at) + 1, bool)  # the pairs that a new symbol is part of
            new[place[chosen]] = new[place[chosen] - 1] = True
            new = np.flatnonzero(new[:-1])
            inside = new[new + 1 < len(at)]
            inside = inside[own[inside] == own[inside + 1]]
            pair[new] = -1
            pair[inside] = self.join(symbols[at[inside]], symbols[at[inside + 1]])
        return left_over

    def leftmost(self, places: np.ndarray, symbols: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Those of a word's best pairs that would be joined before any other pair is.

        Of pairs that overlap every second one counts. A new symbol may make a pair that is as
        good as this one or better with a neighbour. That pair comes next, so the word's later
        places wait for another round.
        """
        several = np.zeros(len(places), bool)
        several[1:] = word[places[1:]] == word[places[:-1]]
        several[:-1] |= several[1:]
        if not several.any():
            return places
        start = np.r_[True, np.diff(places) > 1]
        run = np.flatnonzero(start)
        odd = (np.arange(len(places)) - np.repeat(run, np.diff(np.r_[run, len(places)]))) % 2 == 1
        places, several = places[~odd], several[~odd]
        made, rank, own = self.into[pair[places]], self.rank[pair[places]], word[places]
        better = np.zeros(len(places), bool)
        i = np.flatnonzero(several)
        before, after = places[i] - 1, places[i] + 2
        # The symbol before may itself have been made by the place just before this one.
        previous = np.where((i > 0) & (places[i - 1] == places[i] - 2), made[i - 1], symbols[before])
        for side, two in ((before, (previous, made[i])), (after, (made[i], symbols[np.minimum(after, len(symbols) - 1)]))):
            there = (side >= 0) & (side < len(word))
            there[there] = word[side[there]] == own[i[there]]
            better[i[there]] |= self.rank[self.join(two[0][there], two[1][there])] <= rank[i[there]]
        first = changes(own)
        seen = np.cumsum(better) - better
        return places[seen == np.repeat(seen[first], np.diff(np.r_[np.flatnonzero(first), len(places)]))]
