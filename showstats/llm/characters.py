"""Smoothed variable-order Markov models over characters.

Text is mapped to 32 symbols (letters without case, digit, dot, slash, hyphen,
other, and one for white space and text ends), so that all counts up to three
characters of context fit one array of 32**4 cells whatever the corpus size.
"""

from __future__ import annotations

import numpy as np

from showstats.llm.words import SPACE, Texts

N, END = 32, 31
SYMBOL = np.full(256, 30, dtype=np.int32)
SYMBOL[97:123] = SYMBOL[65:91] = np.arange(26)
SYMBOL[48:58] = 26
for _at, _byte in enumerate(b"./-"):
    SYMBOL[_byte] = 27 + _at
SYMBOL[SPACE] = END


def cells(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Cell (three symbols of context, then the symbol) of each character and each text's end, and its text.

    Text starts count as three ends.
    """
    size = np.diff(t.offsets)
    padded = np.full(len(t.data) + 4 * len(t) + 3, END, dtype=np.int32)
    row = np.repeat(np.arange(len(t)), size)
    padded[np.arange(len(t.data)) + 4 * row + 3] = SYMBOL[t.data]
    row = np.repeat(np.arange(len(t)), size + 1)
    at = np.arange(len(row)) + 3 * row + 3
    return ((padded[at - 3] * N + padded[at - 2]) * N + padded[at - 1]) * N + padded[at], row


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Natural log probability of each cell's symbol after its context, from the cells' counts.

    Witten-Bell smoothing: a context's counts are interpolated with those of
    the context one symbol shorter, down to equal shares. Contexts that were
    never seen thus use the longest suffix that was.
    """
    n = counts.reshape(N, N, N, N).astype(np.float64)
    p = np.full(N, 1 / N)
    for order in range(4):
        seen = n.sum(axis=tuple(range(3 - order)))
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        total = seen.sum(axis=-1, keepdims=True) + kinds
        p = np.where(total > 0, (seen + kinds * p) / np.maximum(total, 1), p)
    return np.log(p).ravel()
