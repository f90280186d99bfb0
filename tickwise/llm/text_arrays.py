"""Vectorised views of text columns: UTF-8 bytes, word spans and hashes as numpy arrays.

Operators that scan whole corpora in Python work on the bytes of many texts at
once. Nothing here keeps state between batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy pass handles; only a single longer text exceeds it.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MASK = (1 << 64) - 1


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with at most ``limit`` bytes each, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, n)
        first = last


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the blank and the control characters from tab to carriage return.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.where(byte_set((0x41, 0x5A)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of bytes in ``table``, and each text's first word (n + 1 indexes)."""
    inside = table[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # a word never crosses into the next text
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, _MASK, 256, np.uint64, endpoint=True)


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to n, kept for the next block."""
    if not _powers or len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        _powers.clear()
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all of theirs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums (n + 1) from which ``span_hashes`` gets the hash of any span."""
    power = _power_tables(len(data) + 1)[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * power[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes in each span; equal bytes have equal hashes wherever they stand."""
    inverse = _power_tables(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def sums_by_text(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Sum of ``values[first:last]`` for each text; 0 where that range is empty."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    last = np.maximum(first, last)
    out = np.add.reduceat(padded, np.stack([first, last], 1).ravel(), axis=0)[::2]
    out[first == last] = 0
    return out
