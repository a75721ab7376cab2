"""Split and hash the words of whole text batches with numpy.

Jobs on word sequences need no word strings, only equal hashes for equal words.
A batch is handled as one array of code points, so the work per character is a
few vector operations; `pieces` bounds the arrays' memory however large a batch is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

PIECE_CHARS = 1_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, _BASE))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _table(is_word, cased: bool = False) -> np.ndarray:
    """Value of each code point below 128 in a word's hash, A-Z as a-z unless cased; 0 between words."""
    values = mix(np.arange(1, 129, dtype=np.uint64))
    if not cased:
        values[65:91] = values[97:123]
    return np.where([is_word(i) for i in range(128)], values, np.uint64(0))


#: Words of ASCII letters, digits and anything that isn't ASCII.
ALNUM = _table(lambda i: chr(i).isalnum())
#: Words of ASCII letters and anything that isn't ASCII.
LETTERS = _table(lambda i: chr(i).isalpha())
#: Words between ASCII white space.
SPACED = _table(lambda i: i != 32 and not 9 <= i <= 13)
#: The same, with capitals told apart.
SPACED_CASED = _table(lambda i: i != 32 and not 9 <= i <= 13, cased=True)


@dataclass
class Words:
    """The words of several texts; those of text i lie from first[i] up to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # each word's first code point, counted over the texts joined by one separator
    length: np.ndarray  # in code points

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def pieces(texts: Sequence[str | None], chars: int = PIECE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole texts (None as empty) of about `chars` characters, with the first one's place."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "") + 1
        if held >= chars or i == len(texts) - 1:
            yield begin, [t or "" for t in texts[begin : i + 1]]
            begin, held = i + 1, 0


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' code points, a line break after each text, and where each text starts."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


def char_values(points: np.ndarray, table: np.ndarray) -> np.ndarray:
    values = table[np.minimum(points, 127)]
    wide = np.flatnonzero(points > 127)
    values[wide] = mix(points[wide].astype(np.uint64) + np.uint64(1))
    return values


def hash_words(texts: Sequence[str], table: np.ndarray = ALNUM) -> Words:
    points, starts = code_points(texts)
    values = char_values(points, table)
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # a text ends in a separator, so edges come in pairs
    start, end = edges[::2], edges[1::2]
    length = end - start
    values = values[inside]
    begins = np.cumsum(length) - length
    place = np.arange(len(values)) - np.repeat(begins, length)
    values *= powers(int(length.max(initial=1)))[place]
    hashes = mix(np.add.reduceat(values, begins)) if len(begins) else np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(start, starts), start, length)


def powers(n: int) -> np.ndarray:
    return _POWERS[:n] if n <= len(_POWERS) else np.cumprod(np.full(n, _BASE))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each n consecutive words, and first[] for them; a shorter text's words make one."""
    counts = np.diff(words.first)
    hashes = words.hashes
    run = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        run += hashes[k : k + len(run)] * powers(n)[k]
    held = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(held)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], held)
    short = np.flatnonzero((counts > 0) & (counts < n))
    out = run[np.minimum(at, max(0, len(run) - 1))] if len(run) else np.zeros(first[-1], np.uint64)
    for i in short:
        own = hashes[words.first[i] : words.first[i + 1]]
        out[first[i]] = np.sum(own * powers(n)[: len(own)], dtype=np.uint64) + np.uint64(len(own))
    return mix(out), first
