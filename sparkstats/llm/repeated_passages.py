"""Passages of 50 or more bytes that an earlier document already holds, found on suffix arrays and removed.

Two equal passages hold the same 24-byte string of least hash in every
50-byte window, so text is cut into short runs of windows that share this
anchor.  Runs whose anchor occurs in several documents are dealt to blocks by
the anchor.  A block sorts the suffixes of its runs, and a breadth-first
backward extension on their Burrows-Wheeler transform finds the common
prefixes of neighbours by increasing length, up to the minimum length; what
is not told apart by then is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.storage import discard, stored, stored_by
from sparkstats.llm.words import mix, slices, text_bytes

PASSAGE_BYTES = 50
ANCHOR_BYTES = 24
#: windows of a passage's length that can share one anchor
RUN_WINDOWS = PASSAGE_BYTES - ANCHOR_BYTES + 1
#: does not occur in UTF-8
END = 0xFF
CACHED_BYTES = 1 << 15
SLICE_BYTES = 6 << 20
#: texts worked on at a time, for the size of index arrays
PART_BYTES = 1 << 18
BUCKET_BYTES = 48 << 20
BLOCK_RUNS = 8_000
_rng = np.random.default_rng(50)
_VALUES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 63, 5, dtype=np.uint64) | np.uint64(1)


def anchors(raw: np.ndarray) -> np.ndarray:
    """For every window of 50 bytes, the least hash of the 24-byte strings in it."""
    if len(raw) > CACHED_BYTES + PASSAGE_BYTES:
        return np.concatenate([anchors(raw[k:k + CACHED_BYTES + PASSAGE_BYTES - 1]) for k in range(0, len(raw) - PASSAGE_BYTES + 1, CACHED_BYTES)])
    if len(raw) < PASSAGE_BYTES:
        return np.zeros(0, np.uint64)
    h = _VALUES[raw]
    for k, size in enumerate((1, 2, 4, 8)):
        eight = h
        h = h[:-size] * _FACTORS[k]
        h += eight[size:]
    h = h[:-8] * _FACTORS[4]
    h += eight[16:]
    for size in (1, 2, 4, 8, RUN_WINDOWS - 16):
        h = np.minimum(h[:-size], h[size:])
    return h


def window_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, windows, anchor) of all runs of neighbouring windows with one anchor, at most 27 windows each.

    start is counted from the first byte of all texts.
    """
    raw, offsets = text_bytes(texts)
    least = anchors(raw)
    begins, ends = offsets[:-1], np.maximum(offsets[1:] - PASSAGE_BYTES + 1, offsets[:-1])
    heads = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, begins, ends]))
    heads = heads[heads < len(least)]
    sizes = np.diff(np.append(heads, len(least)))
    own = np.searchsorted(offsets, heads, side="right") - 1
    whole = heads < ends[own]
    heads, sizes, own = heads[whole], sizes[whole], own[whole]
    parts = -(-sizes // RUN_WINDOWS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    own, heads, sizes = np.repeat(own, parts), np.repeat(heads, parts) + nth * RUN_WINDOWS, np.repeat(sizes, parts) - nth * RUN_WINDOWS
    return own, heads, np.minimum(sizes, RUN_WINDOWS), mix(least[heads])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes of under 2**21 bytes of text, sorted by their first 72 bytes."""
    n = len(text)
    padded = np.concatenate([text, np.full(8, END, np.uint8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + n]
    for size in (8, 24):
        order = np.argsort(key)
        ranked = key[order]
        rank = np.zeros(n + 2 * size, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ranked[1:] != ranked[:-1])))
        key = (rank[:n] << np.uint64(42)) | (rank[size:size + n] << np.uint64(21)) | rank[2 * size:]
    return np.argsort(key)


def prefix_ends(text: np.ndarray, order: np.ndarray, least: int = PASSAGE_BYTES) -> np.ndarray:
    """Whether each sorted suffix shares fewer than ``least`` bytes with the one before it.

    An interval holds the suffixes that begin with some string.  Each step
    puts every possible byte in front of the strings of the newest intervals;
    where such an interval ends at a place not yet known, the neighbours there
    share as many bytes as steps were made.  Strings do not extend over END.
    """
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable").astype(np.int32)
    to = np.zeros(n, np.int32)
    to[by_byte] = np.arange(n, dtype=np.int32)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    earlier, later = np.full(n, -1, np.int32), np.full(n, n, np.int32)
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    later[by_byte[:-1][same]] = by_byte[1:][same]
    open_text = before != END
    ended = np.zeros(n + 1, bool)
    ended[0] = True
    low, high = np.array([0], np.int32), np.array([n], np.int32)
    for _ in range(least):
        sizes = high - low
        inside = np.arange(sizes.sum(), dtype=np.int32) + np.repeat(low - np.cumsum(sizes, dtype=np.int32) + sizes, sizes)
        kept = open_text[inside]
        inside, left, right = inside[kept], np.repeat(low, sizes)[kept], np.repeat(high, sizes)[kept]
        low, high = np.sort(to[inside[earlier[inside] < left]]), np.sort(to[inside[later[inside] >= right]]) + 1
        new = ~ended[high]
        low, high = low[new], high[new]
        ended[high] = True
        if not len(low):
            break
    return ended[:n]


def earliest_owners(anchor: np.ndarray, runs: pa.Array, owner: np.ndarray) -> np.ndarray:
    """For each run a number whose bit k is set if its window k also lies in a run with a smaller owner.

    Equal windows have equal anchors, so runs that are alone with their
    anchor have no bit set and are left out of the sorted text.
    """
    found = np.zeros(len(runs), np.int64)
    _, group, size = np.unique(anchor, return_inverse=True, return_counts=True)
    several = np.flatnonzero(size[group] > 1)
    several = several[np.argsort(group[several], kind="stable")]
    first = 0
    while first < len(several):
        # Whole anchors, up to the size of a block.
        last = np.searchsorted(group[several], group[several[min(first + BLOCK_RUNS, len(several)) - 1]], side="right")
        rows = several[first:last]
        raw, offsets = text_bytes(runs.take(pa.array(rows)))
        sizes = np.diff(offsets)
        place = np.arange(len(raw)) + np.repeat(np.arange(len(rows)), sizes)
        text = np.full(len(raw) + len(rows), END, np.uint8)
        text[place] = raw
        order = suffix_order(text)
        heads = np.flatnonzero(prefix_ends(text, order))
        least = np.full(len(text), np.iinfo(np.int64).max)
        within = np.arange(len(raw)) - np.repeat(offsets[:-1], sizes)
        whole = within <= np.repeat(sizes, sizes) - PASSAGE_BYTES
        own = np.repeat(owner[rows], sizes)
        least[place[whole]] = own[whole]
        least[order] = np.repeat(np.minimum.reduceat(least[order], heads), np.diff(np.append(heads, len(text))))
        earlier = whole & (least[place] < own)
        np.add.at(found, np.repeat(rows, sizes)[earlier], np.int64(1) << within[earlier])
        first = last
    return found


def _cut(raw: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The byte strings at the given places."""
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    data = raw[np.arange(offsets[-1], dtype=np.int32) + np.repeat((starts - offsets[:-1]).astype(np.int32), sizes)]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _anchor_lists(n_buckets: int):
    """The anchors of each batch's documents by slice and bucket, those of several documents twice."""
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_row = batch.column("slice").to_numpy()
            for piece in np.unique(of_row):
                texts = batch.column("text").filter(pa.array(of_row == piece))
                runs = [(own + a, anchor) for a, b in slices(texts, PART_BYTES) for own, _, _, anchor in [window_runs(texts[a:b])]]
                own, anchor = (np.concatenate(x) for x in zip(*runs))
                bucket = (anchor % np.uint64(n_buckets)).astype(np.int64)
                order = np.lexsort((own, anchor, bucket))
                own, anchor, bucket = own[order], anchor[order], bucket[order]
                new = np.concatenate(([True], anchor[1:] != anchor[:-1]))[:len(anchor)]
                # The first row of an anchor, and the first one of its second document.
                first_own = own[np.flatnonzero(new)][np.cumsum(new) - 1]
                other = own != first_own
                kept = new | (other & ~np.concatenate(([False], (other & ~new)[:-1]))[:len(anchor)])
                anchor, bucket = (anchor[kept] >> np.uint64(32)).astype("<u4"), bucket[kept]
                cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))[:len(bucket)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(cuts), piece, np.int32)), pa.array(bucket[cuts].astype(np.int32)),
                     _cut(anchor.view(np.uint8), 4 * cuts, 4 * np.diff(np.append(cuts, len(bucket))))], ["slice", "bucket", "anchors"])

    return lists


def _met_again(table: pa.Table) -> pa.Table:
    """Of one bucket's lists, the anchors that occur more than once."""
    raw, offsets = text_bytes(table["anchors"])
    values, place, times = np.unique(raw.view("<u4"), return_inverse=True, return_counts=True)
    again = times[place] > 1
    ends = np.concatenate(([0], np.cumsum(again)))[offsets // 4] * 4
    kept = pa.Array.from_buffers(pa.binary(), len(table), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values[place[again]])])
    return pa.table([table["slice"], table["bucket"], kept], ["slice", "bucket", "anchors"])


def _shared_runs(n_buckets: int):
    """The runs of one slice whose anchor is listed."""
    schema = pa.schema([("slice", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()),
                        ("anchor", pa.int64()), ("run", pa.binary())])

    def runs(texts: pa.Table, listed: pa.Table) -> pa.Table:
        raw, offsets = text_bytes(listed["anchors"])
        known = np.sort((np.repeat(listed["bucket"].to_numpy().astype(np.uint64), np.diff(offsets) // 4) << np.uint64(32)) | raw.view("<u4"))
        parts = [schema.empty_table()]
        if len(texts) and len(known):
            texts = texts.combine_chunks()
            column = texts["text"].combine_chunks() if isinstance(texts["text"], pa.ChunkedArray) else texts["text"]
            for a, b in slices(column, PART_BYTES):
                own, start, windows, anchor = window_runs(column[a:b])
                key = ((anchor % np.uint64(n_buckets)) << np.uint64(32)) | (anchor >> np.uint64(32))
                kept = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
                own, start, windows, anchor = own[kept], start[kept], windows[kept], anchor[kept]
                raw, offsets = text_bytes(column[a:b])
                rows = texts.select(["slice", "row", "doc_id"]).slice(a, b - a).take(pa.array(own))
                parts.append(pa.table([rows["slice"], rows["row"], rows["doc_id"], pa.array((start - offsets[own]).astype(np.int32)),
                                       pa.array(windows.astype(np.int32)), pa.array(anchor.view(np.int64)), _cut(raw, start, windows + PASSAGE_BYTES - 1)], schema=schema))
        return pa.concat_tables(parts)

    return runs


SPANS = "array<struct<start:int,end:int>>"


def _without(texts: pa.Table, repeated: pa.Table) -> pa.Table:
    """The texts of one slice without the bytes of the repeated windows."""
    texts = texts.combine_chunks()
    column = texts["text"].combine_chunks() if isinstance(texts["text"], pa.ChunkedArray) else texts["text"]
    rows, order = texts["row"].to_numpy(), np.argsort(texts["row"].to_numpy())
    own = order[np.searchsorted(rows, repeated["row"].to_numpy(), sorter=order)] if len(repeated) else np.zeros(0, np.int64)
    start, bits = repeated["start"].to_numpy(), repeated["bits"].to_numpy()
    by_text = np.argsort(own, kind="stable")
    own, start, bits = own[by_text], start[by_text], bits[by_text]
    parts = []
    for a, b in slices(column, PART_BYTES):
        raw, offsets = text_bytes(column[a:b])
        here = slice(*np.searchsorted(own, (a, b)))
        at = offsets[own[here] - a] + start[here]
        windows = np.concatenate([at[bits[here] >> k & 1 == 1] + k for k in range(RUN_WINDOWS)])
        change = np.bincount(windows, minlength=len(raw) + 1) - np.bincount(windows + PASSAGE_BYTES, minlength=len(raw) + 1)
        gone = np.cumsum(change)[:len(raw)] > 0
        edge = np.zeros(len(raw) + 1, bool)
        edge[offsets] = True
        before, after = np.concatenate(([False], gone[:-1]))[:len(raw)], np.concatenate((gone[1:], [False]))[:len(raw)]
        begins, ends = np.flatnonzero(gone & (~before | edge[:-1])), np.flatnonzero(gone & (~after | edge[1:])) + 1
        first = offsets[np.searchsorted(offsets, begins, side="right") - 1]
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets).astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array((begins - first).astype(np.int32)), pa.array((ends - first).astype(np.int32))], ["start", "end"]))
        left = np.concatenate(([0], np.cumsum(~gone)))[offsets].astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(left), pa.py_buffer(raw[~gone])])
        parts.append(pa.table([texts["doc_id"].slice(a, b - a), pa.array(np.diff(offsets)), spans, kept], ["doc_id", "n_bytes", "removed", "kept"]))
    return pa.concat_tables(parts)


def _by_slice(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """The texts dealt to slices, stored so that later steps find a slice in one place, with the number of slices and bytes."""
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SLICE_BYTES))
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int").alias("slice"), F.monotonically_increasing_id().alias("row"),
                        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return stored_by(texts.repartition(n, "slice"), "slice", n, "texts"), n, size


def _in_single_windows(runs: DataFrame) -> DataFrame:
    """(anchor, run, owner, earlier) for runs of anchors too common for one block, by counting every window on its own."""
    windows = runs.select("anchor", "run", "owner", F.explode(F.sequence(F.lit(0), F.octet_length("run") - PASSAGE_BYTES)).alias("k"))
    windows = windows.withColumn("window", F.expr(f"substring(run, k + 1, {PASSAGE_BYTES})"))
    least = windows.groupBy("window").agg(F.min("owner").alias("least"))
    bit = F.when(F.col("least") < F.col("owner"), F.expr("shiftleft(1L, k)")).otherwise(0)
    return windows.join(least, "window").groupBy("anchor", "run", "owner").agg(F.sum(bit).alias("earlier"))


def remove_repeats(docs: DataFrame, most_runs: int = 4 * BLOCK_RUNS) -> DataFrame:
    """(doc_id, n_bytes, removed, kept) for every row of ``docs`` (doc_id, text).

    A byte is removed if a string of 50 bytes that covers it also starts in a
    document of smaller doc_id.  removed lists the start and end of the
    removed stretches in bytes, kept holds the other bytes joined.  Passages
    never cross documents, and what repeats only within one document stays.
    Rows of one doc_id count as one document; null texts are empty; rows
    without doc_id neither lose anything nor make others lose it.

    Equal runs are compared once, for the smallest document that has them.
    Anchors with more than ``most_runs`` different runs, as at the end of a
    passage that is followed by another text each time, are compared by
    single windows.
    """
    texts, n_slices, size = _by_slice(docs)
    n_buckets = max(n_slices, -(-size // BUCKET_BYTES))
    listed = (texts.where("doc_id is not null").select("slice", "text").mapInArrow(_anchor_lists(n_buckets), "slice int, bucket int, anchors binary")
              .groupBy("bucket").applyInArrow(_met_again, "slice int, bucket int, anchors binary").where(F.octet_length("anchors") > 0))
    listed = stored(listed, "anchors")
    runs = stored(texts.where("doc_id is not null").groupBy("slice").cogroup(listed.groupBy("slice")).applyInArrow(
        _shared_runs(n_buckets), "slice int, row long, doc_id long, start int, windows int, anchor long, run binary"), "runs", "zstd")
    discard(listed)
    distinct = stored(runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("owner")), "distinct-runs", "zstd")
    common = stored(distinct.groupBy("anchor").count().where(F.col("count") > most_runs).select("anchor"), "common-anchors")
    n_blocks = max(1, distinct.count() // (4 * BLOCK_RUNS))

    def compare(table: pa.Table) -> pa.Table:
        runs = table["run"].combine_chunks()
        return table.drop_columns("block").append_column("earlier", pa.array(earliest_owners(table["anchor"].to_numpy(), runs, table["owner"].to_numpy())))

    columns = "anchor long, run binary, owner long, earlier long"
    found = (distinct.join(common, "anchor", "left_anti").withColumn("block", F.pmod("anchor", F.lit(n_blocks)))
             .groupBy("block").applyInArrow(compare, columns))
    if not common.isEmpty():
        found = found.unionByName(_in_single_windows(distinct.join(common, "anchor")))
    mark = F.xxhash64("run").alias("mark")
    found = stored(found.select("anchor", mark, "owner", "earlier"), "compared-runs")
    discard(distinct)
    every = F.expr("shiftleft(1L, windows) - 1")
    repeated = (runs.select("slice", "row", "doc_id", "start", "windows", "anchor", mark).join(found, ["anchor", "mark"])
                .select("slice", "row", "start", F.when(F.col("doc_id") > F.col("owner"), every).otherwise(F.col("earlier")).alias("bits")).where("bits != 0"))
    repeated = stored(repeated, "repeated-windows")
    discard(runs)
    discard(found)
    return texts.groupBy("slice").cogroup(repeated.groupBy("slice")).applyInArrow(
        _without, f"doc_id long, n_bytes long, removed {SPANS}, kept binary")
