"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles.  Two small
collections of half keys are computed, each half key from a few minhashes;
every pair of a left and a right half is the key of a table.  So a few dozen
half keys give hundreds of tables.  Candidates share a table key, and only
those whose full sets overlap enough are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.components import connected_components
from sparkstats.llm.storage import stored
from sparkstats.llm.words import mix, slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
HALVES = 16
HASHES = 3
#: Of the 96 minhashes, those whose last four bits may differ between candidates.  Sets of
#: similarity 0.75 differ in 22 on average, and in more than 38 once in ten thousand pairs.
MOST_DIFFERENT = 38
#: Shingles whose frequency is known when they are ranked; a bound on memory that no result depends on.
COMMON_SHINGLES = 1 << 16
BIT_WORDS = 2 * HALVES * HASHES // 16
_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_MASKS = _rng.integers(0, 1 << 32, 2 * HALVES * HASHES, dtype=np.uint64).astype(np.uint32)
_SPREAD = _rng.integers(0, 1 << 32, 2 * HALVES * HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; shorter texts have their whole word sequence as one shingle."""
    words, first = word_hashes(texts)
    size = SHINGLE_WORDS
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        runs += words[k:k + len(runs)] * _FACTORS[k]
    runs = mix(runs)
    sets = []
    for a, b in zip(first.tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b > a:
            sets.append(mix(np.array([(words[a:b] * _FACTORS[size:size + b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def half_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The left and then the right half keys of each non-empty set, and the last four bits of all its minhashes."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = (values >> np.uint64(32)).astype(np.uint32)
    keys, bits = (np.zeros((len(sets), n), np.uint64) for n in (2 * HALVES, BIT_WORDS))
    for k in range(2 * HALVES * HASHES):
        least = np.minimum.reduceat((low ^ _MASKS[k]) * _SPREAD[k], starts).astype(np.uint64)
        keys[:, k // HASHES] += least * _FACTORS[k % HASHES]
        bits[:, k // 16] |= (least & np.uint64(15)) << np.uint64(4 * (k % 16))
    return mix(keys + np.arange(1, 2 * HALVES + 1, dtype=np.uint64) * _FACTORS[-1]), bits


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, same, also, halves, bits): set size, two fingerprints of the set, half keys and minhash bits."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), 2 << 20):
                sets = shingle_sets(batch.column(1)[a:b])
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                marks = np.zeros((2, len(sets)), np.uint64)
                found = half_keys([sets[k] for k in full]) if len(full) else (np.zeros(0, np.uint64),) * 2
                for k in full:
                    marks[:, k] = sets[k].sum(), mix(sets[k]).sum()
                at = np.concatenate(([0], np.cumsum(size > 0)))
                lists = [pa.ListArray.from_arrays(pa.array((at * n).astype(np.int32)), pa.array(x.ravel().view(np.int64)))
                         for n, x in zip((2 * HALVES, BIT_WORDS), found)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(size), *(pa.array(m.view(np.int64)) for m in marks), *lists],
                                                 ["doc_id", "n_shingles", "same", "also", "halves", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, same long, also long, halves array<long>, bits array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents with the given ids; the set as bytes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1), 2 << 20):
                found = [s.tobytes() for s in shingle_sets(batch.column(1)[a:b])]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(found, pa.binary())], ["doc_id", "shingles"])

    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "left_semi")
    return chosen.mapInArrow(sets, "doc_id long, shingles binary")


def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in zip(left, right):
        a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
        both = len(a) + len(b) - len(np.union1d(a, b))
        found.append(100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both))
    return pa.array(found, pa.bool_())


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").where(F.arrow_udf(_similar, "boolean")("set_a", "set_b")).select("a", "b")


def _sized(low: str, high: str):
    """Whether sets of these sizes can be similar at all."""
    return F.least(low, high) * 100 >= F.greatest(low, high) * SIMILARITY_PERCENT


def _enough_left():
    """Whether two sets whose first common shingle has these places can still be similar.

    What they share lies at or after those places.  A similar pair passes at
    its first common shingle, whatever becomes of it at later ones.
    """
    shared = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return shared * (100 + SIMILARITY_PERCENT) >= (F.col("n_a") + F.col("n_b")) * SIMILARITY_PERCENT


def _alike(low: str, high: str):
    """Whether so few minhashes differ that the sets may be similar."""
    def different(k: int):
        x = F.get(low, F.lit(k)).bitwiseXOR(F.get(high, F.lit(k)))
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        return F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))

    return sum((different(k) for k in range(1, BIT_WORDS)), different(0)) <= MOST_DIFFERENT


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id reachable by links, kept whether that
    is the document itself.  Texts without words link with nothing.  Rows of
    one doc_id count as one document with the links of all of them; rows
    without doc_id link with nothing and are kept.

    Equal sets are first reduced to one representative.  The documents of
    every left half key are then compared with one of them picked by hash,
    another one for each key, which joins large groups without comparing all
    pairs.  The same follows at the right half keys for documents that are
    still in different groups.
    Table keys are formed only where half keys still hold several components.
    Documents of tables that mix components are compared across these
    wherever they share a rare shingle.
    """
    all_rows = stored(sketches(docs), "sketches")
    equal = stored(all_rows.where("n_shingles > 0 and doc_id is not null").groupBy("same", "also", "n_shingles")
                   .agg(F.min("doc_id").alias("doc"), F.first("halves").alias("halves"), F.first("bits").alias("bits")), "distinct-sets")
    halves = equal.select("doc", F.col("n_shingles").alias("n"), F.posexplode("halves").alias("place", "half"))
    chance = F.xxhash64("half", "doc")
    several = stored(halves.groupBy("half").agg(F.min_by("doc", chance).alias("other"), F.count("*").alias("docs"))
                     .where("docs > 1").drop("docs"), "shared-halves")
    shared = stored(halves.join(several, "half").withColumn("right", F.col("place") >= HALVES), "shared-halves")
    ids = (shared.groupBy(F.col("doc").alias("doc_id")).agg((F.min("right") != F.max("right")).alias("both"))
           .where("both").select("doc_id"))
    sets = stored(_sets_of(docs, ids), "shingles")

    size_a, size_b = (equal.select(F.col("doc").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")

    def compared(partners: DataFrame) -> tuple[DataFrame, DataFrame]:
        met = stored(partners.where("doc != other").select(F.greatest("doc", "other").alias("a"), F.least("doc", "other").alias("b")).distinct(), "pairs")
        tried = stored(met.join(size_a, "a").join(size_b, "b").where(_sized("n_a", "n_b") & _alike("bits_a", "bits_b")).select("a", "b"), "pairs")
        return tried, stored(_confirm(tried, sets), "links")

    left_tried, left_links = compared(shared.where("not right"))
    groups = connected_components(left_links)
    of_doc, of_other = (groups.select(F.col("node").alias(x), F.col("component").alias(f"component_{x}")) for x in ("doc", "other"))
    apart = F.coalesce("component_doc", "doc") != F.coalesce("component_other", "other")
    right_tried, right_links = compared(shared.where("right").join(of_doc, "doc", "left").join(of_other, "other", "left").where(apart))
    stars, links = left_tried.union(right_tried), left_links.union(right_links)
    groups = connected_components(links).withColumnRenamed("node", "doc")
    open_docs = _mixed(_table_keys(shared, groups)).select("doc", "n", "component").distinct()
    rare = _rare_shingles(sets, stored(open_docs.join(equal.select("doc", "bits"), "doc"), "open-documents"))
    tables = _mixed(rare)
    # Every pair between the largest component at a shingle and the rest, and within the rest.
    rest, every = (rows.select("key", F.col("doc").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "place", "component", "bits")))
                   for x, rows in (("a", tables.where("component != main")), ("b", tables)))
    met = (rest.join(every, "key").where("component_a != component_b").where(_enough_left()).where(_alike("bits_a", "bits_b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    more = stored(_confirm(stored(met, "pairs").join(stars, ["a", "b"], "left_anti"), sets), "links")
    final = connected_components(links.union(more)).withColumnRenamed("node", "doc")

    found = (equal.join(final, "doc", "left").select("same", "also", "n_shingles", F.coalesce("component", "doc").alias("component")))
    ids = all_rows.drop("halves", "bits").join(stored(found, "components"), ["same", "also", "n_shingles"], "left")
    return ids.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                      F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _table_keys(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (key, doc, n, component) of all tables, from the half keys that hold several components."""
    marked = stored(shared.select("half", "right", "doc", "n").join(groups, "doc", "left")
                    .withColumn("component", F.coalesce("component", "doc")), "shared-halves")
    mixed = stored(marked.groupBy("half").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low != high").select("half"), "mixed-halves")
    lists = (marked.join(mixed, "half").groupBy("doc", "n", "component")
             .agg(F.collect_set(F.when(~F.col("right"), F.col("half"))).alias("l"), F.collect_set(F.when(F.col("right"), F.col("half"))).alias("r")))
    return stored(lists.select("doc", "n", "component", F.explode("l").alias("left"), "r")
                  .select("doc", "n", "component", F.explode(F.transform("r", lambda x: F.xxhash64("left", x))).alias("key")), "table-keys")


def _mixed(keys: DataFrame) -> DataFrame:
    """The rows of keys that hold several components, with the commonest of these as main."""
    counted = keys.groupBy("key", "component").count().groupBy("key").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("parts"))
    return stored(keys.join(stored(counted.where("parts > 1").select("key", F.col("most.component").alias("main")), "mixed-keys"), "key"), "mixed-keys")


def _rare_shingles(sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``docs`` with a row for each of its rarest shingles, as key, and its place among all of them, rarest first.

    Two sets of similarity 0.75 share at least one of the rarest quarter (and
    one more) of either, whatever fixed order ranks the shingles.  Here those
    found common in many documents come last, so that documents which share
    no more than a well-known passage do not meet.
    """
    chosen = stored(sets.withColumnRenamed("doc_id", "doc").join(docs, "doc"), "open-sets")

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = np.unique(np.frombuffer(b"".join(x.as_py() for x in batch.column(0)), np.uint64), return_counts=True)
            top = np.argsort(-counts, kind="stable")[:COMMON_SHINGLES]
            top = top[counts[top] > 1]
            yield pa.RecordBatch.from_arrays([pa.array(values[top].view(np.int64)), pa.array(counts[top])], ["shingle", "n"])

    counts = (chosen.select("shingles").mapInArrow(common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow())
    order = np.argsort(counts["shingle"].to_numpy().view(np.uint64))
    known = docs.sparkSession.sparkContext.broadcast((counts["shingle"].to_numpy().view(np.uint64)[order], counts["n"].to_numpy()[order]))

    def rarest(column: pa.Array) -> pa.Array:
        shingles, times = known.value
        found = []
        for item in column:
            own = np.frombuffer(item.as_buffer(), np.uint64)
            rank = np.zeros(len(own), np.int64)
            if len(shingles):
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                rank = np.where(shingles[at] == own, times[at], 0)
            size = len(own) - -(-SIMILARITY_PERCENT * len(own) // 100) + 1
            found.append(own[np.lexsort((own, rank))[:size]].view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    rows = chosen.select("doc", "n", "component", "bits", F.arrow_udf(rarest, "array<long>")("shingles").alias("keys"))
    return stored(rows.select("doc", "n", "component", "bits", F.posexplode("keys").alias("place", "key")), "rare-shingles")
