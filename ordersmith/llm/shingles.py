"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are the runs of characters other than ASCII white space, with A-Z in
lower case.  A text's set holds its distinct runs of ``width`` words; a text
with fewer words has its whole word sequence as the only member, and a text
without words has an empty set.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0xD6E8FEB86659FD93)
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible xor-shift-multiply scramble)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(LOWER + BASE)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts in order, and the number of words per text."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    space = IS_SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))
    starts, stops = edge[0::2], edge[1::2]
    if len(starts) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # A polynomial in an odd base: sum of code * BASE**position within the word.
    longest = int((stops - starts).max())
    powers = np.cumprod(np.full(longest, BASE), dtype=np.uint64)
    terms = BYTE_CODES[data] * powers[np.minimum(_positions(starts, len(data)), longest - 1)]
    terms[space] = 0
    hashes = mix(np.add.reduceat(terms, starts))
    ends = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def _positions(starts: np.ndarray, n: int) -> np.ndarray:
    """Distance of every index to the last start at or before it (0 before the first)."""
    at = np.arange(n)
    at[starts[0]:] -= np.repeat(starts, np.diff(np.append(starts, n)))
    at[:starts[0]] = 0
    return at


def shingle_sets(texts: list[str], width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, text after text, and the size of each set."""
    words, counts = word_hashes(texts)
    n = len(texts)
    if not len(words):
        return words, np.zeros(n, np.int64)
    first = np.cumsum(counts) - counts
    sizes = np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))
    owner = np.repeat(np.arange(n), sizes)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    last = first[owner] + counts[owner]
    found = np.full(len(owner), BASE)
    for k in range(width):
        inside = start + k < last
        word = words[np.minimum(start + k, len(words) - 1)]
        found = np.where(inside, mix(found * STEP + word), found)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=n)
