"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of characters other than space and the ASCII controls 9 to 13;
A-Z are lower-cased.  Texts are hashed as UTF-8 bytes in numpy, block by block,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


def blocks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Texts as UTF-8 in lists of about ``BLOCK_BYTES``; a longer text is a list of its own."""
    out: list[bytes] = []
    size = 0
    for text in texts:
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if out and size + len(data) + 1 > BLOCK_BYTES:
            yield out
            out, size = [], 0
        out.append(data)
        size += len(data) + 1
    if out:
        yield out


def word_hashes(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the block in order, and where each text's words begin (one more entry at the end)."""
    data = np.frombuffer(b" ".join(block) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    change = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        change = np.concatenate(([0], change))
    starts, ends = change[::2], change[1::2]
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[data] * up[: len(data)], dtype=np.uint64)))
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in block])))
    return hashes, np.searchsorted(starts, text_starts)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    factors = np.random.default_rng(7).integers(1, 2**63, width, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for block in blocks(texts):
        words, begin = word_hashes(block)
        padded = np.concatenate((words, np.zeros(width, np.uint64)))
        shingles = np.zeros(len(words), np.uint64)
        for k, factor in enumerate(factors):
            shingles += padded[k : k + len(words)] * factor
        shingles = mixed(shingles)
        for first, last in zip(begin[:-1], begin[1:], strict=True):
            if last - first >= width:
                yield np.unique(shingles[first : last - width + 1])
            elif last > first:
                short = words[first:last] * factors[: last - first]
                yield mixed(short.sum(keepdims=True) + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)
