"""Hashes of all words in a batch of texts, computed in flat arrays, and a compact filter for keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

FILTER_BITS, _BUCKET = 1 << 24, 32768


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * FACTOR
    return x ^ (x >> np.uint64(29))


def distinct(x: np.ndarray) -> np.ndarray:
    """Sorted distinct values; plain sorting beats ``numpy.unique`` on such arrays."""
    x = np.sort(x)
    return x[np.r_[True, x[1:] != x[:-1]]] if len(x) else x


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each; grown when needed."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts in order: its hash, its text's number and its line's number in the text.

    Words are what lies between ASCII white space, with A-Z in lower case.
    Each hash comes from a running sum over all bytes, so no word is handled alone.
    """
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    space = _SPACE[data]
    begin = np.flatnonzero(~space & np.r_[True, space[:-1]]) if len(data) else np.zeros(0, np.int64)
    end = np.flatnonzero(space & np.r_[False, ~space[:-1]]) if len(data) else begin
    power, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    hashed = mix((total[end] - total[begin]) * inverse[begin] + (end - begin).astype(np.uint64))
    text_begin = np.cumsum([0, *(len(e) + 1 for e in encoded)])[:-1]
    text = np.searchsorted(text_begin, begin, side="right") - 1
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, begin) - np.searchsorted(breaks, text_begin)[text]
    return hashed, text, line


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A bitmap of fixed size that has the bit of every long in column ``key`` set, to look keys up in tasks.

    It may also pass other keys, so an exact join has to follow.
    """
    bit = F.pmod(F.col(key), F.lit(FILTER_BITS)) + 1
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    out = np.zeros(FILTER_BITS, bool)
    for bucket, bits in rows:
        start = (bucket - 1) * _BUCKET
        out[start:start + _BUCKET] = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little")
    return np.packbits(out)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in a ``key_filter``."""
    bit = keys % FILTER_BITS
    return (bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)
