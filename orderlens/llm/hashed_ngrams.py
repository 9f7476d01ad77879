"""Word n-grams of whole texts as CRC-32 buckets, computed for many texts at once.

The checksum of two joined byte strings follows from their own checksums and the length of the second
one, so every word is read once and the checksums of longer runs are put together from it.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np

#: Bytes of a word from here on are left to zlib; shorter words are hashed side by side.
LONG_WORD = 64


def _lower_word_bytes() -> np.ndarray:
    """For each byte: itself inside a word, with A-Z lowered, or 0 outside."""
    kept = np.arange(256, dtype=np.uint8)
    kept[65:91] += 32
    for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
        kept[first : last + 1] = 0
    return kept


_WORD_BYTES = _lower_word_bytes()


@cache
def _byte_steps() -> np.ndarray:
    """What the checksum register becomes when a zero byte follows, for each value of its low byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, (steps >> 1) ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


@cache
def _skip_tables(bit: int) -> np.ndarray:
    """The effect of 2**bit zero bytes on a checksum, for each value of each of its four bytes."""
    if bit == 0:
        register = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        return _byte_steps()[register & 0xFF] ^ (register >> 8)
    half = _skip_tables(bit - 1)
    return _skipped_by(half, half)


def _skipped_by(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return (
        tables[0][sums & 0xFF] ^ tables[1][(sums >> 8) & 0xFF] ^ tables[2][(sums >> 16) & 0xFF] ^ tables[3][sums >> 24]
    )


def skipped(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The part of the checksums that stays when `lengths` more bytes follow."""
    out = sums.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> bit & 1)
        out[at] = _skipped_by(_skip_tables(bit), out[at])
    return out


def _word_sums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = starts[order], lengths[order]
    sums = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    steps = _byte_steps()
    first = int(np.searchsorted(-sizes, -LONG_WORD, side="right"))
    for place in range(int(sizes[first]) if first < len(sizes) else 0):
        last = int(np.searchsorted(-sizes, -place, side="left"))
        now = sums[first:last]
        sums[first:last] = steps[(now ^ data[starts[first:last] + place]) & 0xFF] ^ (now >> 8)
    sums = ~sums
    for i in range(first):
        sums[i] = zlib.crc32(data[starts[i] : starts[i] + sizes[i]])
    out = np.empty_like(sums)
    out[order] = sums
    return out


def ngram_buckets(texts: list[str], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to `longest` words, the text that it lies in, and the words per text.

    Words are runs of digits, letters and non-ASCII characters, with only A-Z lowered. A run is its
    words joined by one space, and its bucket is the CRC-32 of its UTF-8 bytes modulo `buckets`.
    """
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = _WORD_BYTES[np.frombuffer(b"\n".join([b"", *raw, b""]), dtype=np.uint8)]
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(r) + 1 for r in raw])
    owner = np.searchsorted(ends, starts, side="right")
    words = np.bincount(owner, minlength=len(texts))

    single = _word_sums(data, starts, lengths)
    space = np.full(len(single), zlib.crc32(b" "), dtype=np.uint32)
    spaced = skipped(space, lengths) ^ single
    sums, owners, runs = [single], [owner], single
    for n in range(1, longest):
        runs = skipped(runs[:-1], lengths[n:] + 1) ^ spaced[n:]
        whole = owner[n:] == owner[: len(runs)]
        sums.append(runs[whole])
        owners.append(owner[n:][whole])
    return np.concatenate(sums) % np.uint32(buckets), np.concatenate(owners), words
