"""Hashes of words and word shingles, computed on whole byte buffers with NumPy.

The hashes depend only on the bytes, so tasks on different machines agree.
Unsigned 64-bit arithmetic wraps around, which is what the mixing relies on.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_PRIME = np.uint64(0x100000001B3)
ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(31))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _PRIME, np.uint64))


_SHORT_POWERS = _powers(1024)


def word_hashes(text: bytes, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Hash of every white-space separated word, in order.

    The first array covers whole words. One more array follows for each length in
    ``prefixes``, with the hashes of the words longer than it, cut to that many bytes.
    """
    data = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    lengths = edges[1::2] - edges[0::2]
    if not len(lengths):
        return [np.zeros(0, np.uint64)] * (1 + len(prefixes))
    first = np.cumsum(lengths) - lengths
    data = data[inside]
    place = np.arange(len(data)) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _SHORT_POWERS if longest <= len(_SHORT_POWERS) else _powers(longest)
    values = _BYTE_VALUE[data] * powers[place]
    hashed = [mix(np.add.reduceat(values, first))]
    if prefixes:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        for length in prefixes:
            longer = first[lengths > length]
            hashed.append(mix((sums[longer + length] - sums[longer]) + np.uint64(length)))
    return hashed


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words make one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * _ODD + words[k:k + count]
    return np.unique(mix(total))
