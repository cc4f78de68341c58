"""Words and word shingles of whole texts, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Everything here works on one Arrow batch inside a task: the texts are
laid end to end in one byte buffer, and each step is one pass over that buffer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHINGLE_WORDS = 5

# Odd multipliers of the polynomial hashes and of the final mixing step.
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_MIX = 0xFF51AFD7ED558CCD

_BYTE_VALUES = np.random.default_rng(20210701).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes hashed in one pass: bounds the scratch arrays (about 50 bytes each) of a task.
PASS_BYTES = 1 << 20


@dataclass
class Words:
    """The words of several texts: ``first[i]:first[i + 1]`` are those of text ``i``.

    ``starts`` and ``ends`` are their places in ``buffer``, the texts joined by spaces.
    """

    hashes: np.ndarray
    first: np.ndarray
    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any order or range of them looks random."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(_MIX)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BYTE_BASE, PASS_BYTES + 1)
_DOWN = _powers(pow(_BYTE_BASE, -1, 2**64), PASS_BYTES + 1)


def _hash_slice(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of each ``buf[start:end]`` from one running sum over the buffer."""
    if len(buf) > PASS_BYTES:  # a single word longer than a pass
        up = _powers(_BYTE_BASE, len(buf) + 1)
        down = _powers(pow(_BYTE_BASE, -1, 2**64), len(buf) + 1)
    else:
        up, down = _UP, _DOWN
    total = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(values[buf] * up[: len(buf)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def hash_words(texts: list[bytes], fold_case: bool = False, gaps: np.ndarray = _IS_SPACE) -> Words:
    """64-bit hashes of every word of every text; ``fold_case`` treats A-Z as a-z.

    ``gaps`` says for each byte value whether it separates words; a space always has to.
    """
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    buf = np.frombuffer(b" ".join([*texts, b""]) or b" ", dtype=np.uint8)
    space = gaps[buf]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edge[0::2], edge[1::2]
    text_starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, text_starts)
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PASS_BYTES, side="right")))
        low = starts[i]
        out[i:j] = _hash_slice(buf[low : ends[j - 1]], starts[i:j] - low, ends[i:j] - low, values)
        i = j
    return Words(out, first, buf, starts, ends)


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``width`` words, in text order.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    n = len(words)
    if not n:
        return words
    width = min(width, n)
    out = np.full(n - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = out * np.uint64(_WORD_BASE) + words[k : n - width + 1 + k]
    return mix(out)
