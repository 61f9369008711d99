"""Byte-level BPE in NumPy: encoding by rank files and exact decoding.

Texts are split by character classes, equal pieces are encoded once, and
pieces of similar length share a padded matrix of token ids.  In every round
each row merges its leftmost pair of the lowest rank; pair ranks come from a
hash table, and finished rows leave the matrix.
"""

from __future__ import annotations

import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.vocabulary import load_ranks
from sparkstats.llm.words import slices, span_hashes, text_bytes

LETTER, NUMBER, OTHER, SPACE, EDGE = range(5)
NONE = np.int64(1 << 40)
LONG_PIECE = 512
#: endings that an apostrophe joins to a piece of their own
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    major = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)], np.uint8)
    kinds[major == ord("L")], kinds[major == ord("N")] = LETTER, NUMBER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split_points(points: np.ndarray, heads: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character of the joined texts; ``heads`` marks the texts' first characters.

    A run of letters, digits or other marks is a piece, with one blank before
    it.  Of white space before such a run the last character stands alone or
    is that blank.  An apostrophe right before one of the endings joins it.
    """
    kinds = character_classes()[points]
    before = np.where(heads, EDGE, np.concatenate(([EDGE], kinds[:-1])))
    after = np.concatenate((np.where(heads[1:], EDGE, kinds[1:]), [EDGE]))
    blank_before = np.concatenate(([False], points[:-1] == 0x20)) & ~heads
    start = np.where(kinds == SPACE, (before != SPACE) | (after < SPACE), (before != kinds) & ~blank_before)
    marks = np.flatnonzero((points == 0x27) & start & (after == LETTER))
    for ending in ENDINGS:
        at = marks[marks + len(ending) < len(points)]
        fits = np.ones(len(at), bool)
        for k, letter in enumerate(ending, 1):
            fits &= (points[at + k] == ord(letter)) & ~heads[at + k]
        at = at[fits]
        start[at + 1] = False
        rest = at + len(ending) + 1
        rest = rest[rest < len(points)]
        start[rest[(kinds[rest] == LETTER) & ~heads[rest]]] = True
    return start


class PairEncoder:
    """Encoder for one vocabulary: ranks by token bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        self.bits = max(16, (8 * len(pairs)).bit_length())
        self.keys, self.merged = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE)
        keys, merged = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            _, one = np.unique(slot[free], return_index=True)
            put = free[one]
            self.keys[slot[put]], self.merged[slot[put]] = keys[put], merged[put]
            left = np.setdiff1d(np.arange(len(keys)), put)
            keys, merged, slot = keys[left], merged[left], (slot[left] + 1) & ((1 << self.bits) - 1)
        order = sorted(ranks, key=ranks.get)
        size = np.zeros(max(ranks.values(), default=0) + 2, np.int64)
        size[[ranks[t] + 1 for t in order]] = [len(t) for t in order]
        self.token_at, self.token_bytes = np.cumsum(size), np.frombuffer(b"".join(order), np.uint8)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id of each merged pair; NONE where there is no such token or no right neighbour."""
        keys = np.where((left >= 0) & (right >= 0), left << 20 | right, -2)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.merged[slot], NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1) & (keys >= 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        return found

    def encode_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge each row of byte ids, padded at the right with -1, to the end."""
        out = np.full_like(ids, -1)
        rows = np.arange(len(ids))
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            ended = best == NONE
            if ended.any():
                out[rows[ended], :ids.shape[1]] = ids[ended]
                rows, ids, ranks, at, best = (x[~ended] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            if ids.shape[1] == 1:
                out[rows, :1] = ids
                break
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            for place in (at - 1, at):
                ok = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                ranks[ok, place[ok]] = self.pair_ranks(ids[ok, place[ok]], ids[ok, place[ok] + 1])
        return out

    def encode_long(self, piece: bytes) -> list[int]:
        """One long piece by a heap of its pairs, in time n log n."""
        ids, n = [int(self.bytes[b]) for b in piece], len(piece)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        text = [bytes([b]) for b in piece]
        heap = [(r, k, k + 1, 2) for k in range(n - 1) if (r := self.ranks.get(piece[k:k + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, k, j, size = heapq.heappop(heap)
            if ids[k] < 0 or after[k] != j or len(text[k]) + len(text[j]) != size:
                continue
            ids[k], text[k], ids[j] = rank, text[k] + text[j], -1
            after[k] = after[j]
            if after[k] >= 0:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0 and (r := self.ranks.get(text[a] + text[b])) is not None:
                    heapq.heappush(heap, (r, a, b, len(text[a]) + len(text[b])))
        return [x for x in ids if x >= 0]

    def encode_pieces(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all byte spans one after another, and where each span's ids start."""
        size = ends - starts
        parts, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        low = 0
        while low < LONG_PIECE:
            high = max(low + 2, low * 3 // 2)
            rows = np.flatnonzero((size > low) & (size <= min(high, LONG_PIECE)))
            if len(rows):
                width = int(size[rows].max())
                place = np.arange(width)
                inside = place < size[rows, None]
                ids = np.where(inside, self.bytes[raw[np.minimum(starts[rows, None] + place, len(raw) - 1)]], -1)
                done = self.encode_rows(ids) if width > 1 else ids
                kept = done >= 0
                parts.append(done[kept])
                owners.append(np.repeat(rows, kept.sum(1)))
            low = high
        for k in np.flatnonzero(size > LONG_PIECE):
            ids = self.encode_long(raw[starts[k]:ends[k]].tobytes())
            parts.append(np.array(ids))
            owners.append(np.full(len(ids), k))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(parts)[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(size)))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the n + 1 positions where each text's ids start."""
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        place = np.flatnonzero((raw & 0xC0) != 0x80)
        heads = np.zeros(len(points), bool)
        heads[np.searchsorted(place, offsets[offsets < len(raw)])] = True
        starts = place[split_points(points, heads)]
        ends = np.append(starts[1:], len(raw))
        _, one, each = np.unique(span_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        ids, at = self.encode_pieces(raw, starts[one], ends[one])
        size = np.diff(at)[each]
        stop = np.cumsum(size)
        spread = np.repeat(at[each] - stop + size, size) + np.arange(stop[-1])
        return ids[spread].astype("<u4"), np.concatenate(([0], stop))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        start = self.token_at[ids]
        size = self.token_at[ids.astype(np.int64) + 1] - start
        stop = np.cumsum(size)
        return self.token_bytes[np.repeat(start - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    return PairEncoder(load_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text): token ids as unsigned little-endian 32-bit integers.

    Null and empty texts have no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), 1 << 19):
                ids, at = encoder(ranks_path).encode(batch.column(1)[a:b])
                lists = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for."""
    def decode(column: pa.Array) -> pa.Array:
        decoder = encoder(ranks_path)
        return pa.array([decoder.decode(np.frombuffer(x.as_buffer(), "<u4")) if x.is_valid else None for x in column], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)
