"""Counts that the quality operators take of a whole text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"


class Measures(NamedTuple):
    """A word is a run of characters other than ASCII white space; a line ends at a line break."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_exclaims: int
    n_stops: int
    n_digits: int


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three words found twice or more."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(word, len(known)) for word in words], np.int64)
    pairs = np.unique(codes[:-2] * len(known) + codes[1:-1], return_inverse=True)[1]
    _, runs, counts = np.unique(pairs * len(known) + codes[2:], return_inverse=True,
                                return_counts=True)
    again = counts[runs] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def measure(text: str) -> Measures:
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return Measures(
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated_words(words), len(lines), text.count("!"),
        sum(map(text.count, ".,;:?")), sum(map(text.count, "0123456789")))
