"""Texts as arrays of folded code points, for vectorised matching."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

import numpy as np


@cache
def folding(keep: Callable[[str], bool]) -> np.ndarray:
    """Lower-case code point of every character that ``keep`` accepts, 0 for all others."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if keep(chr(code)):
            table[code] = ord(chr(code).lower()[0])
    return table


def folded(text: str, keep: Callable[[str], bool]) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters of ``text`` and where they stand in it.

    Each run of other characters becomes one 0, and a 0 stands at both ends;
    both arrays are empty if no character is kept.
    """
    codes = folding(keep)[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    places = np.flatnonzero(np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)]))
    if len(places) < 2:
        return codes[:0], places[:0]
    return codes[places], places - 1
