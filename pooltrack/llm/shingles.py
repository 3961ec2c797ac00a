"""Hashes of word shingles, computed on whole texts at array speed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns the six white-space bytes into spaces.
SPACED = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))

#: Odd multiplier of the rolling hash modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

#: Texts are hashed in parts of about this many bytes, cut between words.
PART = 1 << 16

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _part_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(data, np.uint8)
    edge = np.diff(np.concatenate([[True], letters == 32, [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * _powers_of(BASE, len(letters)), out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers_of(INVERSE, len(letters))[starts]), starts


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word."""
    at, parts = 0, [(np.empty(0, np.uint64), np.empty(0, np.int64))]
    while at < len(data):
        cut = data.find(b" ", at + PART) if len(data) - at > PART else -1
        cut = len(data) if cut < 0 else cut
        hashes, starts = _part_words(data[at:cut])
        parts.append((hashes, starts + at))
        at = cut
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word; words lie between white space, A-Z count as a-z."""
    return _words(text.encode().translate(SPACED))[0]


def joined_word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of all texts in a row, and the number of each word's text: faster than one text at a time."""
    data = [(text or "").encode() for text in texts]
    hashes, starts = _words(b" ".join(data).translate(SPACED))
    return hashes, np.searchsorted(np.cumsum([len(d) + 1 for d in data]), starts, "right")


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs = mixed(runs * np.uint64(BASE) + words[i:i + count])
    return np.unique(runs)


def most_common(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (sorted) and counts of the most frequent rows of ``(gram, n)``.

    Takes all rows above the lowest power of two that leaves at most
    ``limit`` of them, so what reaches the driver is bounded.
    """
    level = F.floor(F.log2("n"))
    least, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > limit:
            break
        least = row.level
    if least is None:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found = counts.where(level >= least).select("gram", "n").toArrow()
    grams, n = found["gram"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(grams)
    return grams[order], n[order]


def finder(grams: np.ndarray, counts: np.ndarray, bits: int = 20) -> Callable[[np.ndarray], np.ndarray]:
    """Tells the count of each value, 0 where ``grams`` (sorted) lacks it.

    Hashes are spread evenly, so their first ``bits`` tell almost where to look.
    """
    first = 1 << bits - 1
    starts = np.searchsorted(grams, np.arange(-first, first) << 64 - bits)
    steps = int(np.diff(starts, append=len(grams)).max())
    grams, counts = np.append(grams, np.iinfo(np.int64).max), np.append(counts, 0)

    def find(values: np.ndarray) -> np.ndarray:
        at = starts.take((values >> 64 - bits) + first)
        for _ in range(steps):
            at += grams.take(at) < values
        return np.where(grams.take(at) == values, counts.take(at), 0)

    return find
