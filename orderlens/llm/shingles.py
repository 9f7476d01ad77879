"""Hashes of words and of word runs, computed on whole texts at once and equal on every machine."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 1 << 64))
_powers = np.ones(1, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text, and where its words (between ASCII white space) start and end."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[::2], edges[1::2]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order."""
    global _powers
    data, starts, ends = word_spans(text)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    if lengths.max() > len(_powers):
        _powers = np.cumprod(np.full(2 * int(lengths.max()), _STEP, dtype=np.uint64), dtype=np.uint64)
    letters = data[~_SPACE[data]].astype(np.uint64) + np.uint64(1)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    within = np.arange(len(letters)) - np.repeat(first, lengths)
    return mix(np.add.reduceat(letters * _powers[within], first))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of `size` words; of the whole text if it is shorter."""
    size = min(size, len(words))
    count = len(words) - size + 1 if size else 0
    value = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        value = mix(value * _STEP + words[i : i + count])
    return value


def long_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of exactly `size` words, at a cost that does not depend on `size`."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    powers = np.cumprod(np.full(len(words), _STEP, dtype=np.uint64), dtype=np.uint64)
    inverse = np.cumprod(np.full(len(words) - size + 1, _UNSTEP, dtype=np.uint64), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    return mix((sums[size:] - sums[:-size]) * inverse)


def labelled(values: np.ndarray) -> np.ndarray:
    """The values with their occurrence: the first, second, ... copy of a value become distinct."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if new.all():
        return values
    place = np.arange(len(values))
    nth = place - np.maximum.accumulate(np.where(new, place, 0))
    out = np.empty_like(values)
    out[order] = np.where(nth > 0, mix(ranked + nth.astype(np.uint64)), ranked)
    return out
