"""Hashes of the words of whole texts, computed on byte arrays instead of Python strings.

A word is a longest run of bytes other than ASCII white space (space and
0x09 to 0x0D).  Its 64-bit hash depends on its bytes alone, so equal words
hash alike in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUES = np.random.default_rng(20150716).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if len(have) <= 2 * BLOCK_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets of the texts in it; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of one block."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _VALUES)[raw] * _power(_MULTIPLIER, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(raw) + 1)[starts] + (ends - starts).astype(np.uint64))


def _next_space(raw: np.ndarray, at: int) -> int:
    step = 4096
    while at < len(raw):
        found = np.flatnonzero(_SPACE[raw[at:at + step]])
        if len(found):
            return at + int(found[0])
        at += step
    return len(raw)


def word_hashes(texts: pa.Array, lower: bool = True, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and n + 1 positions: text i has the words [first[i], first[i + 1]).

    With ``prefixes`` the result has a column for the word and one for each
    prefix of so many bytes, or suffix for a negative number (the whole word,
    where it is shorter).
    Bytes are taken block by block, cut between words, so memory beyond the
    result does not depend on the length of a text.
    """
    raw, offsets = text_bytes(texts)
    heads = np.zeros(len(raw) + 1, bool)
    heads[offsets] = True
    found, places, at = [], [], 0
    while at < len(raw):
        end = _next_space(raw, at + BLOCK_BYTES) if at + BLOCK_BYTES < len(raw) else len(raw)
        block = raw[at:end]
        solid = ~_SPACE[block]
        before = np.concatenate(([False], solid[:-1])) & ~heads[at:end]
        after = np.concatenate((solid[1:], [False])) & ~heads[at + 1:end + 1]
        starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
        h = span_hashes(block, starts, ends, lower)
        if prefixes:
            h = np.column_stack([h, *(
                span_hashes(block, *((starts, np.minimum(ends, starts + p)) if p > 0 else (np.maximum(starts, ends + p), ends)), lower)
                for p in prefixes)])
        found.append(h)
        places.append(starts + at)
        at = end
    shape = (0, 1 + len(prefixes)) if prefixes else (0,)
    hashes = np.concatenate(found) if found else np.zeros(shape, np.uint64)
    place = np.concatenate(places) if places else np.zeros(0, np.int64)
    return hashes, np.searchsorted(place, offsets)


def slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of at most so many bytes, or one row."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield start, min(end, len(texts))
        start = end
