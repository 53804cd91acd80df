"""Words of many texts as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# One random odd number for each byte, and the factor between the places of a word.
CODES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys with every bit depending on all others (the finaliser of splitmix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words start (one more entry than texts).

    Words are runs without ASCII white space, with A-Z in lower case.  Null
    and empty texts have none.
    """
    encoded = [(text or "").encode("utf-8") for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    begins = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in encoded], out=begins[1:])
    space = SPACE[data]
    first = np.flatnonzero(~space & np.concatenate(([True], space[:-1]))) if len(data) else np.zeros(0, np.int64)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(encoded) + 1, np.int64)
    letters = LOWER[data[~space]]
    last = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    sizes = last - first
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    powers = np.cumprod(np.full(int(sizes.max()), FACTOR))
    place = np.arange(len(letters)) - np.repeat(starts, sizes)
    return mixed(np.add.reduceat(CODES[letters] * powers[place], starts)), np.searchsorted(first, begins)


def spans(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes sum to about ``most``; a larger row has a range of its own."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield start, end
            start, total = end, 0
    if start < end:
        yield start, end
