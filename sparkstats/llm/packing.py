"""Best-fit packing of tokenized documents into sequences of a fixed length.

The plan depends on the histogram of piece lengths alone, which has as many
entries as a sequence has tokens.  Patterns of two or three lengths that fill
a sequence exactly are fitted to the histogram by non-negative least squares;
their rounded repeat counts place most pieces, and the rest is packed
best-fit, longest first.  Pieces then find their place by their rank among
those of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstats.llm.vocabulary import encoding

SEQUENCE_TOKENS = 2048
END_ID = 0
RANK_GROUPS = 1024
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, ranks_path: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids): each text's token ids and a final ``end_id``, in pieces of at most ``most``.

    All pieces but the first have exactly ``most`` tokens.  ids are unsigned
    little-endian 32-bit integers.  Null and empty texts have the end alone.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_path).encode_ordinary
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                rows += [(doc_id.as_py(), k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += len(ids)
                if held > 4_000_000:
                    yield _piece_batch(rows)
                    rows, held = [], 0
            yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = list(zip(*rows)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])


def exact_patterns(present: np.ndarray, most: int) -> np.ndarray:
    """All pairs and triples of the present lengths that add up to ``most``; rows padded with 0."""
    have = np.zeros(most + 1, bool)
    have[present] = True
    found = []
    for a in (x for x in present if 2 * x <= most):
        if have[most - a]:
            found.append(np.array([[a, most - a, 0]]))
        b = present[(present >= a) & (2 * present <= most - a)]
        b = b[have[most - a - b]]
        found.append(np.column_stack([np.full(len(b), a), b, most - a - b]))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def fit_patterns(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Non-negative least squares of the patterns' repeats against the histogram, by accelerated projected gradient.

    A miss counts in proportion to the length, as short pieces fit elsewhere.
    """
    most = len(counts) - 1
    weight = np.arange(len(counts)) / most
    weight[0] = 0
    use = lambda x: sum(np.bincount(patterns[:, k], x, len(counts)) for k in range(3))
    busiest = use(np.ones(len(patterns)))
    step = 1 / max(3 * (weight ** 2 * busiest).max(), 1e-9)
    x = last = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(rounds):
        nxt = (1 + (1 + 4 * momentum ** 2) ** 0.5) / 2
        y = x + (momentum - 1) / nxt * (x - last)
        slope = weight ** 2 * (use(y) - counts)
        last, x, momentum = x, np.maximum(0, y - step * sum(slope[patterns[:, k]] for k in range(3))), nxt
    return x


def _best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: (lengths in one sequence, number of such sequences)."""
    most = len(counts) - 1
    free: list[int] = []
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(room: int, lengths: tuple[int, ...], n: int) -> None:
        if room not in groups:
            groups[room] = []
            insort(free, room)
        groups[room].append((lengths, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left and (at := bisect_left(free, length)) < len(free):
            room = free[at]
            lengths, n = groups[room].pop()
            if not groups[room]:
                del groups[room]
                free.pop(at)
            taken = min(n, left)
            if n > taken:
                put(room, lengths, n - taken)
            put(room - length, (*lengths, length), taken)
            left -= taken
        each = most // length
        if left >= each:
            put(most - each * length, (length,) * each, left // each)
        if left % each:
            put(most - left % each * length, (length,) * (left % each), 1)
    return [g for at in groups.values() for g in at]


def _round_and_fill(patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """The patterns with whole repeats, as far as the counts go, and the rest packed best-fit."""
    left, groups = counts.copy(), []
    for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
        lengths = tuple(int(x) for x in patterns[k] if x)
        n = min(int(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths))
        if n:
            groups.append((lengths, n))
            for x in lengths:
                left[x] -= n
    return groups + _best_fit(left)


@dataclass(frozen=True)
class PackingPlan:
    """Places by length and rank: entry i covers the ranks from first[i] (over all lengths) on."""

    length_start: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.length_start[length] + rank
        k = np.searchsorted(self.first, at, side="right") - 1
        return self.sequence[k] + at - self.first[k], self.offset[k]


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Plan for ``counts[length]`` pieces of each length up to the last index, the length of a sequence."""
    counts = counts.astype(np.int64)
    most, left = len(counts) - 1, counts.copy()
    left[most] = 0
    patterns = exact_patterns(np.flatnonzero(left), most)
    repeats = fit_patterns(patterns, left) if len(patterns) else np.zeros(0)
    groups = min((_round_and_fill(patterns, rounded, left) for rounded in (np.floor(repeats), np.rint(repeats))),
                 key=lambda found: sum(n for _, n in found))
    if counts[most]:
        groups.append(((most,), int(counts[most])))
    slots, sequence = [], 0
    for lengths, n in groups:
        offset = 0
        for x in lengths:
            slots.append((x, n, sequence, offset))
            offset += x
        sequence += n
    table = np.array(slots, np.int64).reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    return PackingPlan(np.concatenate(([0], np.cumsum(counts)[:-1])), np.cumsum(table[:, 1]) - table[:, 1], table[:, 2], table[:, 3], sequence)


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length of 1 to ``most``, further columns) with sequence_id and offset.

    ``pieces`` is read more than once, so it should be a stored table.  Its
    rows are ranked within groups of one length and one hash group, so a very
    common length spreads over many tasks.  Repeated rows get places of their own.
    """
    counts = np.zeros(most + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(counts))
    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)))
    before = (keyed.groupBy("length", "_group").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count")).drop("count"))
    ranked = (keyed.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1)
              .join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.value.place(length.to_numpy(), rank.to_numpy()))))

    placed = ranked.withColumn("_place", place("length", "_rank"))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
