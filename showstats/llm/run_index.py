"""Longest matches of every position with any other, from a run-length compressed Burrows-Wheeler transform.

Positions of all texts are sorted by what follows them, and each is tagged with the
byte before it. Among copies that byte is mostly the same for neighbours, so the
tags form long runs. Inside a run, the match of two neighbours is the tail of the
match one byte earlier in the text. Match lengths are therefore sampled at the ends
of runs only, and all others follow in one pass along the texts.
"""

from __future__ import annotations

import numpy as np

#: Bytes of the first comparison; each later one doubles them.
FIRST = 7


def _refined(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Order the tied positions by a key that ascends with their rank; returns those that remain tied.

    A position's rank is 1 more than the number of positions before its group, so
    that splitting a group leaves all other ranks as they are.
    """
    order = np.argsort(key)
    tied, key = tied[order], key[order]
    old, place = rank[tied], np.arange(len(tied))
    group = np.ones(len(tied), dtype=bool)
    group[1:] = old[1:] != old[:-1]
    part = np.ones(len(tied), dtype=bool)
    part[1:] = key[1:] != key[:-1]
    begin = np.maximum.accumulate(np.where(group, place, 0))
    rank[tied] = np.maximum(old, 1) + np.maximum.accumulate(np.where(part, place, 0)) - begin
    alone = part & np.append(part[1:], True)
    return tied[~alone]


def _heads(data: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The next FIRST bytes of the same text, and how many there are, as one sortable number."""
    padded = np.append(data, np.zeros(8, dtype=np.uint8))
    value = np.ndarray(len(data), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    held = np.minimum(rest, FIRST).astype(np.uint64)
    unused = np.uint64(64) - held * np.uint64(8)
    return (value >> unused << unused) | held


class RunIndex:
    """The index of several texts, given as their joined bytes and offsets; texts are not empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.rest = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        self.levels: list[tuple[int, np.ndarray]] = []
        size, rank = FIRST, np.zeros(len(data), dtype=np.int64)
        tied = _refined(rank, np.arange(len(data)), _heads(data, self.rest))
        while True:
            self.levels.append((size, rank.astype(np.int32)))
            if size >= self.rest.max() or not len(tied):
                break
            follows = np.where(self.rest[tied] > size, rank[np.minimum(tied + size, len(data) - 1)], 0)
            size, tied = 2 * size, _refined(rank, tied, rank[tied] * (len(data) + 1) + follows)
        order = np.argsort(rank * len(data) + np.arange(len(data)))
        before = data[order - 1].astype(np.int16)
        opens = np.zeros(len(data), dtype=bool)
        opens[offsets[:-1]] = True
        before[opens[order]] = -1
        #: Neighbours at which a run ends and the next begins.
        turns = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
        self.ends, self.begins = order[turns], order[turns + 1]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the texts share from positions a and b on."""
        most, found = np.minimum(self.rest[a], self.rest[b]), np.zeros(len(a), dtype=np.int64)
        last = len(self.data) - 1
        for size, rank in reversed(self.levels):
            same = (found < most) & (rank[np.minimum(a + found, last)] == rank[np.minimum(b + found, last)])
            found = np.where(same, np.minimum(found + size, most), found)
        going = np.ones(len(a), dtype=bool)
        for _ in range(FIRST - 1):
            going &= (found < most) & (self.data[np.minimum(a + found, last)] == self.data[np.minimum(b + found, last)])
            found += going
        return found

    def matches(self) -> np.ndarray:
        """For every position the length of its longest match with another position, within its text."""
        place = np.arange(len(self.data))
        sampled = np.zeros(len(self.data), dtype=np.int64)
        length = self.common(self.ends, self.begins)
        sampled[self.begins] = length
        sampled[self.ends] = np.maximum(sampled[self.ends], length)
        return np.maximum(np.maximum.accumulate(sampled + place) - place, 0)
