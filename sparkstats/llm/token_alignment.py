"""Alignment of two tokenizers' ids over the same text.

Both tokenizers cut the same bytes.  The places where a token of either ends
are keys of two dictionaries; their common keys, in order, slice both id
lists into groups that cover the same bytes.  Within a group every end closes
one link between the two tokens that meet before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.storage import stored, stored_by
from sparkstats.llm.vocabulary import encoding, load_ranks
from sparkstats.llm.words import text_bytes

CHUNK_LINKS = 4 << 20
FIELDS = "doc_id long, chunk long, n_a long, n_b long, n_groups long, groups string, links binary, pairs binary, times binary"


@lru_cache(maxsize=2)
def piece_model(path: str):
    """A sentencepiece model and the bytes of each of its pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(model.id_to_piece(k)[3:-1], 16)]) if model.is_byte(k) else model.id_to_piece(k).replace("▁", " ").encode()
              for k in range(model.get_piece_size())]
    return model, pieces


class Aligner:
    """The two vocabularies, with what alignments look up for each id."""

    def __init__(self, ranks_path: str, model_path: str):
        self.first = encoding(ranks_path)
        self.model, self.pieces = piece_model(model_path)
        ranks = load_ranks(ranks_path)
        n_a, n_b = max(ranks.values()) + 1, len(self.pieces)
        self.size_a, self.size_b = np.zeros(n_a, np.int64), np.array([len(p) for p in self.pieces])
        for token, rank in ranks.items():
            self.size_a[rank] = len(token)
        self.n_a, self.n_b = n_a, n_b
        ids_a, ids_b = [str(k) for k in range(n_a)], [str(k) for k in range(n_b)]
        self.words = [f"{k}," for k in ids_a] + [f"{k}|" for k in ids_a] + [f"{k}," for k in ids_b] + [f"{k};" for k in ids_b]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text by both; none if the text is empty or the pieces do not spell it."""
        plain = f" {text}"
        b = self.model.encode(text) if text else []
        if not b or b"".join(map(self.pieces.__getitem__, b)) != plain.encode():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.array(self.first.encode_ordinary(plain)), np.array(b)

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each group the places after its last a and b token; and of all links a * n_b + b."""
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        index_a, index_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
        common = sorted(index_a.keys() & index_b.keys())
        last_a, last_b = (np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (index_a, index_b))
        # A group of m and n tokens has m + n - 1 different ends, each of which closes a link.
        alone = np.delete(np.arange(len(b)), last_b - 1)
        links = [a * self.n_b + b[np.searchsorted(ends_b, ends_a)], a[np.searchsorted(ends_a, ends_b[alone])] * self.n_b + b[alone]]
        return last_a, last_b, np.concatenate(links)

    def spell(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The groups as a1,a2|b1;a3|b2,b3."""
        words_a, words_b = a.copy(), b + 2 * self.n_a
        words_a[last_a - 1] += self.n_a
        words_b[last_b - 1] += self.n_b
        merged = np.empty(len(a) + len(b), np.int64)
        sizes_a, sizes_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        merged[np.arange(len(a)) + np.repeat(last_b - sizes_b, sizes_a)] = words_a
        merged[np.arange(len(b)) + np.repeat(last_a, sizes_b)] = words_b
        return "".join(map(self.words.__getitem__, merged.tolist()))[:-1]


@lru_cache(maxsize=1)
def _aligner(ranks_path: str, model_path: str) -> Aligner:
    return Aligner(ranks_path, model_path)


def _chunk(rows: list[tuple], number: int) -> pa.RecordBatch:
    """The documents of one chunk; their links are places in the chunk's list of id pairs, which the first row carries."""
    doc_id, n_a, n_b, n_groups, groups, links = zip(*rows)
    pairs, times = np.unique(np.concatenate(links), return_counts=True)
    common = np.argsort(-times, kind="stable")  # small numbers for frequent pairs
    place = np.empty(len(pairs), "<u4")
    place[common] = np.arange(len(pairs))
    lists = [place[np.searchsorted(pairs, own)].tobytes() for own in links]
    rest = [None] * (len(rows) - 1)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_id, pa.int64()), pa.array([number] * len(rows)), *(pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
         pa.array(lists, pa.binary()), pa.array([pairs[common].tobytes(), *rest], pa.binary()), pa.array([times[common].tobytes(), *rest], pa.binary())],
        [f.split()[0] for f in FIELDS.split(", ")])


def align_texts(docs: DataFrame, ranks_path: str, model_path: str, chunk_links: int = CHUNK_LINKS) -> DataFrame:
    """Alignment of every text of ``docs`` (doc_id, text) under a byte-level rank file and a sentencepiece model.

    Columns: doc_id, n_a, n_b, n_groups, groups (as a1,a2|b1;a3|b2,b3, ids in
    order), and for ``rate_links`` chunk, links, pairs and times.  Texts that
    are null or empty, or that the model does not spell byte for byte, have
    no tokens and no groups.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, rows, size = _aligner(ranks_path, model_path), [], 0
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                a, b = aligner.encode(text.as_py() or "")
                last_a, last_b, links = aligner.align(a, b)
                rows.append((doc_id.as_py(), len(a), len(b), len(last_a), aligner.spell(a, b, last_a, last_b), links))
                size += len(links)
                if size >= chunk_links:
                    yield _chunk(rows, number)
                    rows, size, number = [], 0, number + 1
        if rows:
            yield _chunk(rows, number)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, FIELDS)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, pairs, times in zip(*batch.columns):
            ids = np.frombuffer(pairs.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), chunk.as_py())), pa.array(np.arange(len(ids), dtype=np.int32)), pa.array(ids),
                                              pa.array(np.frombuffer(times.as_buffer(), np.int64))], ["chunk", "place", "pair", "times"])


def _rate(rows: pa.Table, rated: pa.Table) -> pa.Table:
    """Links of each document of a chunk: how many, how many of the best for their b id, and the sum of their counts."""
    count, best = np.zeros((2, len(rated)), np.int64)
    count[rated["place"].to_numpy()], best[rated["place"].to_numpy()] = rated["count"].to_numpy(), rated["best"].to_numpy()
    found = []
    for links in rows["links"]:
        own = np.frombuffer(links.as_buffer(), "<u4")
        found.append((len(own), int(best[own].sum()), int(count[own].sum())))
    columns = [pa.array(x, pa.int64()) for x in zip(*found)] if found else [pa.array([], pa.int64())] * 3
    kept = rows.drop_columns(["chunk", "links"])
    return pa.table([*kept.columns, *columns], [*kept.column_names, "n_links", "n_best", "count_sum"])


def rate_links(aligned: DataFrame, n_b: int) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of its link columns.

    A pair's count is how many links of all documents hold it; n_best counts
    the links whose pair is the most frequent one of its b id, ties included;
    count_sum adds the counts over the links.  ``n_b`` is the size of the
    second vocabulary.
    """
    spark = aligned.sparkSession
    aligned = stored_by(aligned, "chunk", max(int(spark.conf.get("spark.sql.shuffle.partitions")), aligned.rdd.getNumPartitions()), "alignments")
    pairs = stored(aligned.where("pairs is not null").select("chunk", "pairs", "times").mapInArrow(_pairs, "chunk long, place int, pair long, times long"), "pairs")
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.col("pair") % n_b)
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    known = stored(pairs.select("chunk", "place", "pair").join(rated, "pair").select("chunk", "place", "count", "best"), "rated-pairs")
    rows = aligned.drop("pairs", "times")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name not in ("chunk", "links"))
    return rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(_rate, f"{schema}, n_links long, n_best long, count_sum long")
