"""Words and word shingles as 64-bit hashes, computed on the bytes of a text.

A word is a run of bytes other than the ASCII blanks ``\\x20`` and
``\\x09``-``\\x0D``.  Hashes depend only on the bytes, so every worker and
every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5

_BLANKS = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15
_JOIN = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random value per byte; blanks count as nothing, A-Z as a-z when case is folded."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    values[_BLANKS] = 0
    return values


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[_BLANKS] = True
_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def parts_of(text: bytes, limit: int = _BLOCK) -> Iterator[bytes]:
    """Cut a text behind spaces and line feeds into parts of at most ``limit`` bytes; no word is cut.

    Texts are hashed with several times their size in memory, so long ones are
    better hashed in parts.  Only a longer word makes a longer part.
    """
    start = 0
    while len(text) - start > limit:
        end = max(text.rfind(blank, start, start + limit) for blank in (b" ", b"\n"))
        if end < start:
            after = (text.find(blank, start + limit) for blank in (b" ", b"\n"))
            end = min((at for at in after if at >= 0), default=len(text))
        yield text[start : end + 1]
        start = end + 1
    yield text[start:]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions of the first byte of each word."""
    blank = _IS_BLANK[data]
    first = ~blank
    first[1:] &= blank[:-1]
    return np.flatnonzero(first)


def word_hashes(text: bytes, fold_case: bool = True) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts = word_starts(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    values = _VALUES[fold_case][data]
    n = len(data)
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    # A polynomial of each word's bytes, moved back to start at power zero.
    return mix(np.add.reduceat(values * up[:n], starts) * down[starts])


def prefix_hashes(text: bytes, lengths: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word and of its first bytes, in lower case, with where each word starts.

    A word has a prefix of each of ``lengths`` that it is longer than.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, n = word_starts(data), len(data)
    up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n))
    until = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_VALUES[True][data] * up[:n], dtype=np.uint64)])
    blank = np.append(_IS_BLANK[data], True)
    sizes = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1 - starts
    found, places = [mix((until[starts + sizes] - until[starts]) * down[starts])], [starts]
    for length in lengths:
        longer = starts[sizes > length]
        found.append(mix((until[longer + length] - until[longer]) * down[longer] + np.uint64(length)))
        places.append(longer)
    return np.concatenate(places), np.concatenate(found)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; none when there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total *= _JOIN
        total += words[k : k + n]
    return mix(total)


def shingles(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The hashes of a text's word shingles in order, repeats included, in lower case.

    A text with words, but fewer than ``size``, is one shingle; a text
    without words has none.
    """
    words = word_hashes(text)
    return windows(words, min(size, len(words)) or size)


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    return np.unique(shingles(text, size))
