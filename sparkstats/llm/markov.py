"""Hidden Markov language model over whole texts.

States emit word classes: each of the commonest words is a class of its own,
and all other words share classes by their first and last bytes.  Within a
class a word has its share of the training tokens, and unseen words have the
class's share of words seen once, so the probabilities of all known words
and of "an unseen word of this class" add up to one in every state.  The
states are trained by Baum-Welch with counts summed over all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.storage import stored
from sparkstats.llm.words import mix, slices, word_hashes

STATES = 16
OWN_CLASSES = 1 << 14
SHARED_CLASSES = 1 << 12
LOOKUP_WORDS = 1 << 18
SEGMENT = 256
START_ROWS = 2_000
END = np.uint64(0)
CLASS_BYTES = (3, -1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, their shared classes, and each text's first token."""
    columns, first = word_hashes(texts, prefixes=CLASS_BYTES)
    shared = (mix(columns[:, 1] ^ (columns[:, 2] >> np.uint64(1))) % np.uint64(SHARED_CLASSES)).astype(np.int64)
    words = np.insert(columns[:, 0] | np.uint64(1), first[1:], END)
    return words, np.insert(shared, first[1:], 0), first + np.arange(len(first))


@dataclass
class WordCounts:
    """Training counts: the commonest words by hash, and totals of the shared classes."""

    table: DataFrame
    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    total: int
    distinct: int
    known_base: np.ndarray
    unseen: np.ndarray

    def classes(self, words: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of every token, and its place in the lookup table or -1."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        at = np.where(self.hashes[at] == words, at, -1)
        own = self.own[at]
        return np.where((at >= 0) & (own >= 0), own, OWN_CLASSES + shared), at


def count_words(texts: DataFrame) -> WordCounts:
    """Count the tokens of all training ``texts`` (column text)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            for a, b in slices(column, 16 << 20):
                words, shared, _ = _tokens(column[a:b])
                words, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(shared[at]), pa.array(n)], ["word", "shared", "n"])

    table = stored(texts.select("text").mapInArrow(partial, "word long, shared long, n long")
                   .groupBy("word").agg(F.first("shared").alias("shared"), F.sum("n").alias("n")), "word-counts")
    top = table.orderBy(F.col("word") != 0, F.desc("n"), "word").limit(LOOKUP_WORDS).toArrow()
    hashes, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    own = np.where(np.arange(len(hashes)) < OWN_CLASSES, np.arange(len(hashes)), -1)
    taken = own >= 0
    mass, once = np.zeros(SHARED_CLASSES), np.zeros(SHARED_CLASSES)
    total = distinct = 0
    for c, n, v, s in table.groupBy("shared").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).collect():
        mass[c], once[c], total, distinct = n, s, total + n, distinct + v
    np.subtract.at(mass, top["shared"].to_numpy()[taken], counts[taken])
    np.subtract.at(once, top["shared"].to_numpy()[taken], counts[taken] == 1)
    unseen = np.where(mass > 0, (once + 0.5) / (mass + 1), 1.0)
    with np.errstate(divide="ignore"):
        known = np.where(mass > 0, np.log10((1 - unseen) / np.maximum(mass, 1)), 0.0)
    order = np.argsort(hashes)
    if not len(order):
        order, hashes, counts, own = np.zeros(1, int), np.ones(1, np.uint64) * np.uint64(2), np.zeros(1, np.int64), -np.ones(1, np.int64)
    return WordCounts(table, hashes[order], counts[order], own[order], total, distinct, known, np.log10(unseen))


@dataclass
class States:
    """Start, transition and emission probabilities; emission has a row for each class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def counts(self, classes: np.ndarray, first: np.ndarray) -> States:
        """Expected counts of one Baum-Welch pass over texts cut into segments of ``SEGMENT`` tokens.

        A segment inside a text starts from the states' overall shares.
        """
        cuts = [np.arange(a, b, SEGMENT) for a, b in zip(first, first[1:])]
        at = np.concatenate(cuts) if cuts else np.zeros(0, int)
        ends = np.minimum(at + SEGMENT, np.repeat(first[1:], [len(c) for c in cuts]))
        heads = np.isin(at, first[:-1])
        found = States(np.zeros_like(self.start), np.zeros_like(self.move), np.zeros_like(self.emit))
        share = np.linalg.matrix_power(self.move, 64).mean(0)
        order = np.argsort(at - ends, kind="stable")
        for rows in (order[k:k + 1024] for k in range(0, len(order), 1024)):
            self._segment_counts(classes, at[rows], (ends - at)[rows], heads[rows], share, found)
        return found

    def _segment_counts(self, classes, at, size, heads, share, found) -> None:
        active = [int(np.searchsorted(-size, -t, side="left")) for t in range(size[0] + 1)]
        alpha, scale, seen = [], [], []
        state = np.where(heads[:, None], self.start, share).astype(np.float32)
        move = self.move.astype(np.float32)
        for t in range(size[0]):
            n = active[t]
            seen.append(classes[at[:n] + t])
            state = (state[:n] if t == 0 else state[:n] @ move) * self.emit[seen[t]]
            scale.append(state.sum(1, keepdims=True))
            state = state / scale[t]
            alpha.append(state)
        behind = np.ones((0, len(self.start)), np.float32)
        for t in range(size[0] - 1, -1, -1):
            n = active[t]
            behind = np.concatenate([behind, np.ones((n - len(behind), len(self.start)), np.float32)])
            state = alpha[t] * behind
            if t:
                behind = behind * self.emit[seen[t]] / scale[t]
                found.move += alpha[t - 1][:n].T @ behind
                behind = behind @ move.T
            alpha[t] = state
        found.start += alpha[0][heads].sum(0)
        tokens, weight = np.concatenate(seen), np.concatenate(alpha)
        for k in range(len(self.start)):
            found.emit[:, k] += np.bincount(tokens, weight[:, k], len(self.emit))

    def refit(self, found: States, shares: np.ndarray, prior: float = 50.0) -> States:
        """New probabilities from expected counts; every class keeps a small chance by its overall share."""
        start, move = found.start + 0.1, found.move * self.move + 0.1
        emit = found.emit + prior * shares[:, None]
        return States(start / start.sum(), move / move.sum(1, keepdims=True), (emit / emit.sum(0)).astype(np.float32))

    def log10_likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each text's class sequence, by the scaled forward recursion.

        Texts advance together, longest first, each over its whole length.
        """
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        at, ordered = first[:-1][order], -size[order]
        total, state = np.zeros(len(size)), np.tile(self.start, (len(size), 1))
        emit = self.emit.astype(np.float64)
        for t in range(int(size.max(initial=0))):
            n = int(np.searchsorted(ordered, -t, side="left"))
            state = (state[:n] if t == 0 else state[:n] @ self.move) * emit[classes[at[:n] + t]]
            scale = state.sum(1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
        out = np.empty(len(size))
        out[order] = total
        return out


def _first_states(shares: np.ndarray, states: int, classes: np.ndarray, first: np.ndarray, rounds: int = 25) -> States:
    """Starting point of the training: Baum-Welch from noisy shares on a few texts."""
    rng = np.random.default_rng(11)
    emit = shares[:, None] * rng.gamma(2.0, 0.5, (len(shares), states))
    found = States(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), (emit / emit.sum(0)).astype(np.float32))
    for _ in range(rounds):
        found = found.refit(found.counts(classes, first), shares)
    return found


def train_states(texts: DataFrame, words: WordCounts, states: int = STATES, passes: int = 2, start_rows: int = START_ROWS) -> States:
    """Baum-Welch over all ``texts`` (doc_id, text), ``passes`` times.

    The first guess comes from at most ``start_rows`` texts, those of the
    smallest id hash; every pass then sums the expected counts of all texts.
    """
    lookup = WordCounts(None, *(getattr(words, k) for k in ("hashes", "counts", "own", "total", "distinct", "known_base", "unseen")))
    n_classes = OWN_CLASSES + SHARED_CLASSES
    some = texts.orderBy(F.xxhash64("doc_id"), "doc_id").limit(start_rows).select("text").toArrow()["text"].combine_chunks()
    tokens, shared, first = _tokens(some)
    classes, _ = lookup.classes(tokens, shared)
    shares = np.full(n_classes, 0.5)
    taken = lookup.own >= 0
    shares[lookup.own[taken]] += lookup.counts[taken]
    shares[OWN_CLASSES:] += np.where(lookup.unseen < 0, 10.0 ** -lookup.known_base, 0)
    shares /= shares.sum()
    found = _first_states(shares, states, classes, first)
    columns = [f"s{k}" for k in range(states)]
    for _ in range(passes):
        shared_states = texts.sparkSession.sparkContext.broadcast((lookup, found))

        def partial(batches: Iterator[pa.RecordBatch], given=shared_states) -> Iterator[pa.RecordBatch]:
            lookup, now = given.value
            total = None
            for batch in batches:
                column = batch.column(0)
                for a, b in slices(column, 8 << 20):
                    tokens, shared, first = _tokens(column[a:b])
                    part = now.counts(lookup.classes(tokens, shared)[0], first)
                    total = part if total is None else States(total.start + part.start, total.move + part.move, total.emit + part.emit)
            if total is not None:
                values = np.concatenate([total.emit, total.move, total.start[None]]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), *map(pa.array, values.T)], ["row", *columns])

        sums = (texts.select("text").mapInArrow(partial, ", ".join(["row long", *(f"{c} double" for c in columns)]))
                .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).orderBy("row").toArrow())
        if not len(sums):
            break
        values = np.column_stack([sums[c].to_numpy() for c in columns])
        found = found.refit(States(values[-1], values[n_classes:-1], values[:n_classes]), shares)
    return found


def score_texts(docs: DataFrame, words: WordCounts, states: States) -> DataFrame:
    """Every document (doc_id, text) with n_tokens, n_known, base_score and score, both in log10.

    base_score is that of single words with add-one counts.  Words outside
    the lookup table are joined with the full count table.
    """
    n_all = np.log10(words.total + words.distinct + 1)
    lookup = WordCounts(None, *(getattr(words, k) for k in ("hashes", "counts", "own", "total", "distinct", "known_base", "unseen")))
    given = docs.sparkSession.sparkContext.broadcast((lookup, states))
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, states = given.value
        row = TaskContext.get().partitionId() << 33
        with np.errstate(divide="ignore"):
            log_count = np.log10(lookup.counts)
        for batch in batches:
            for a, b in slices(batch.column(1), 8 << 20):
                tokens, shared, first = _tokens(batch.column(1)[a:b])
                classes, at = lookup.classes(tokens, shared)
                sums = lambda x: np.add.reduceat(x, first[:-1])
                found = at >= 0
                base = np.where(found, np.log10(lookup.counts[at] + 1), 0.0)
                inside = np.where(classes < OWN_CLASSES, 0.0, np.where(found, lookup.known_base[shared] + log_count[at], lookup.unseen[shared]))
                rare = np.flatnonzero(~found)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), pa.array(tokens[rare].view(np.int64)))
                size = np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + b - a)), batch.column(0)[a:b], pa.array(size), pa.array(sums(found.astype(np.int64))),
                     pa.array(sums(base) - size * n_all), pa.array(sums(inside) + states.log10_likelihood(classes, first)), lists], names)
                row += b - a

    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "scores")
    known, unseen = F.lit(words.known_base), F.lit(words.unseen)
    gains = words.table.select("word", F.log10(F.col("n") + 1).alias("base"),
                               (F.get(known, "shared") + F.log10("n") - F.get(unseen, "shared")).alias("gain"))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(gains, "word")
            .groupBy("row").agg(F.count("*").alias("n"), F.sum("base").alias("base"), F.sum("gain").alias("gain")))
    more = lambda column, part: (F.col(column) + F.coalesce(part, F.lit(0))).alias(column)
    return scored.join(rare, "row", "left").select("doc_id", "n_tokens", more("n_known", "n"), more("base_score", "base"), more("score", "gain"))
