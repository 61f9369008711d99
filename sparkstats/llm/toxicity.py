"""Toxic text classifier: a small convolutional network over hashed word embeddings, trained on every labelled text.

A word's embedding is the sum of the rows of its hash and of the hashes of
its first few bytes, so inflected forms share most of it.  Filters of several
widths slide over the whole text, the highest response of each filter is
kept, and a logistic unit turns them into a probability.  Scores see the text
alone; the language only selects the calibrated threshold.

The texts are dealt into parts of bounded size.  In each epoch every part
trains a copy of the network in a task of its own, and the copies are
averaged; the driver holds one network, however many texts there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm.words import slices, word_hashes

PREFIXES = (3, 4, 5, 6)
BUCKETS = 1 << 17
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
PART_BYTES = 32 << 20
BLOCK_WORDS = 1 << 17
BATCH_TEXTS = 32
MARGIN_STEPS = 1 << 12


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of each word, and the first word of each text (n + 1 positions)."""
    hashes, first = word_hashes(texts, prefixes=PREFIXES)
    return (hashes % np.uint64(BUCKETS)).astype(np.int32), first


@dataclass
class ToxicityModel:
    """Network weights, the calibration of its output, and a threshold for each language."""

    table: np.ndarray
    filters: dict[int, np.ndarray]
    out: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.3
    thresholds: dict[str, float] = field(default_factory=dict)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Filter responses at every word; windows past the end see zeros."""
        words = sum(self.table[rows[:, k]] for k in range(rows.shape[1]))
        padded = np.concatenate([words, np.zeros((max(WIDTHS) - 1, words.shape[1]), np.float32)])
        each = padded @ np.concatenate([part for w in WIDTHS for part in self.filters[w]], axis=1)
        found, at = np.empty((len(words), len(WIDTHS) * FILTERS), np.float32), 0
        for n, w in enumerate(WIDTHS):
            own = found[:, n * FILTERS:(n + 1) * FILTERS]
            own[:] = each[:len(words), at:at + FILTERS]
            for k in range(1, w):
                own += each[k:k + len(words), at + k * FILTERS:at + (k + 1) * FILTERS]
            at += w * FILTERS
        return found

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Highest response of each filter in each text, at least 0; memory does not grow with a text's length.

        Windows that would reach past the end of a text give no response.
        """
        best = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), np.float32)
        reach = max(WIDTHS) - 1
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for at in range(0, len(rows), BLOCK_WORDS):
            stop = min(at + BLOCK_WORDS, len(rows))
            seen = self.responses(rows[at:stop + reach])[:stop - at]
            own = owner[at:stop]
            ends = first[own + 1] - np.arange(at, stop)
            for k, w in enumerate(WIDTHS):
                seen[ends < w, k * FILTERS:(k + 1) * FILTERS] = 0
            heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
            texts = own[heads]
            best[texts] = np.maximum(best[texts], np.maximum.reduceat(seen, heads, axis=0))
        return best

    def margin(self, texts: pa.Array) -> np.ndarray:
        parts = [self.pooled(*word_rows(texts[a:b])) @ self.out for a, b in slices(texts)]
        return np.concatenate([*parts, np.zeros(0)]).astype(float) + self.bias

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * margin + self.shift, -40, 40)))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxic, 0 to 1; empty and null texts get that of a text without any response."""
        return self.probability(self.margin(texts))


@dataclass
class Training:
    """A network in training: its weights and, of the same shapes, the squared slopes so far (one for each table row)."""

    model: ToxicityModel
    past: dict

    def dense(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Weights and squared slopes of everything but the table."""
        return [(self.model.out, self.past["out"]), *((self.model.filters[w], self.past[w]) for w in WIDTHS)]

    def rows(self, moved: np.ndarray) -> pa.RecordBatch:
        """The given table rows and all other weights, one row each, to be averaged with those of other parts."""
        others = [(self.model.bias, self.past["bias"]), *((x, y) for pair in self.dense() for x, y in zip(pair[0].flat, pair[1].flat))]
        weights = np.zeros((len(moved) + len(others), DIMENSIONS), np.float32)
        weights[:len(moved)] = self.model.table[moved]
        weights[len(moved):, 0] = [x for x, _ in others]
        past = np.concatenate([self.past["table"][moved], [y for _, y in others]])
        place = np.concatenate([moved, BUCKETS + np.arange(len(others))])
        return pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), *map(pa.array, weights.T), pa.array(past)], ["place", *WEIGHTS, "past"])

    def take(self, found: pa.Table) -> None:
        """Put averaged ``rows`` in place."""
        found = found.sort_by("place")
        place, past = found["place"].to_numpy(), found["past"].to_numpy()
        weights = np.column_stack([found[w].to_numpy() for w in WEIGHTS])
        n = int(np.searchsorted(place, BUCKETS))
        self.model.table[place[:n]], self.past["table"][place[:n]] = weights[:n], past[:n]
        self.model.bias, self.past["bias"] = float(weights[n, 0]), float(past[n])
        at = n + 1
        for own, squares in self.dense():
            own.flat, squares.flat = weights[at:at + own.size, 0], past[at:at + own.size]
            at += own.size


WEIGHTS = [f"w{k}" for k in range(DIMENSIONS)]


def _labelled_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, int]]:
    """Word rows and label of each text."""
    for batch in batches:
        texts, toxic = batch["text"], batch["toxic"].to_pylist()
        for a, b in slices(texts):
            rows, first = word_rows(texts[a:b])
            yield from ((rows[i:j], label) for i, j, label in zip(first, first[1:], toxic[a:b]))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of either class each bucket occurs."""
    seen = np.zeros((2, BUCKETS), np.int64)
    for own, label in _labelled_texts(batches):
        seen[label, np.unique(own)] += 1
    place = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(seen[0, place]), pa.array(seen[1, place])], ["place", "clean", "toxic"])


def _start_table(texts: DataFrame, sizes: tuple[int, int], rng: np.random.Generator) -> np.ndarray:
    """Small random embeddings whose first dimension starts at the bucket's log odds of occurring in toxic texts."""
    counts = texts.select("text", "toxic").mapInArrow(_bucket_counts, "place int, clean long, toxic long")
    found = counts.groupBy("place").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    seen = np.full((2, BUCKETS), 0.5)
    seen[:, found["place"].to_numpy()] += [found["clean"].to_numpy(), found["toxic"].to_numpy()]
    share = seen / (np.array(sizes)[:, None] + 1.0)
    table = rng.normal(0, 0.02, (BUCKETS, DIMENSIONS)).astype(np.float32)
    table[:, 0] = np.clip(np.log(share[1] / share[0]), -3, 3) / (1 + len(PREFIXES)) * (seen.sum(0) > 3)
    return table


def train(texts: DataFrame, sizes: tuple[int, int], epochs: int = 5, rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Fit the network by Adagrad to ``texts`` (doc_id, text, toxic), of which ``sizes`` are clean and toxic.

    Every partition goes through its texts in another order each epoch,
    starting from the average of all partitions after the epoch before.  A
    table row is averaged over the partitions that changed it.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(_start_table(texts, sizes, rng),
                          {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS},
                          rng.normal(0.3, 0.1, len(WIDTHS) * FILTERS).astype(np.float32))
    for w in WIDTHS:
        model.filters[w][0, 0] = np.abs(model.filters[w][0, 0]) + 0.5
    state = Training(model, {"table": np.full(BUCKETS, 1e-3), "out": np.full(len(model.out), 1e-3), "bias": 1e-3,
                             **{w: np.full(model.filters[w].shape, 1e-3) for w in WIDTHS}})
    schema = ", ".join(["place int", *(f"{w} float" for w in WEIGHTS), "past double"])
    for epoch in range(1, epochs + 1):
        shared = texts.sparkSession.sparkContext.broadcast(state)

        def train_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, found = deepcopy(shared.value), _labelled_texts(batches)
            before = own.past["table"].copy()
            n = 0
            while batch := list(islice(found, BATCH_TEXTS)):
                _step(own.model, own.past, [rows for rows, _ in batch], np.array([label for _, label in batch]), rate)
                n += len(batch)
            if n:
                yield own.rows(np.flatnonzero(own.past["table"] != before))

        ordered = texts.sortWithinPartitions(F.xxhash64("doc_id", F.lit(epoch)), "doc_id").select("text", "toxic")
        state.take(ordered.mapInArrow(train_part, schema).groupBy("place").agg(*(F.avg(c).alias(c) for c in [*WEIGHTS, "past"])).toArrow())
        shared.destroy()
    return model


def _step(model: ToxicityModel, past: dict, texts: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
    """One gradient step; only the windows with the highest responses take part."""
    n_filters, reach = len(model.out), max(WIDTHS)
    pooled = np.zeros((len(texts), n_filters), np.float32)
    windows = np.zeros((len(texts), n_filters, reach, 1 + len(PREFIXES)), np.int32)  # table rows of each filter's best window
    for k, rows in enumerate(texts):
        if len(rows):
            seen = model.responses(rows)
            for n, w in enumerate(WIDTHS):
                seen[max(0, len(rows) - w + 1):, n * FILTERS:(n + 1) * FILTERS] = 0
            places = seen.argmax(0)
            pooled[k] = seen[places, np.arange(n_filters)]
            windows[k] = rows[np.minimum(places[:, None] + np.arange(reach), len(rows) - 1)]
    alive = pooled > 0
    pooled *= alive
    error = (1 / (1 + np.exp(-(pooled @ model.out + model.bias))) - toxic) / len(texts)
    back = (error[:, None] * model.out) * alive
    slopes, at, pull = {}, [], []
    for n, w in enumerate(WIDTHS):
        own = slice(n * FILTERS, (n + 1) * FILTERS)
        used, share = windows[:, own, :w], back[:, own]
        slopes[w] = np.einsum("kj,kjwd->wdj", share, model.table[used].sum(3))
        at.append(used[alive[:, own]].ravel())
        pulls = (share[:, :, None, None] * model.filters[w].transpose(2, 0, 1))[alive[:, own]]
        pull.append(np.repeat(pulls.reshape(-1, DIMENSIONS), used.shape[3], axis=0))
    moves = [("out", model.out, error @ pooled), *((w, model.filters[w], slopes[w]) for w in WIDTHS)]
    for name, weights, slope in moves:
        past[name] += slope ** 2
        weights -= (rate * slope / np.sqrt(past[name])).astype(np.float32)
    past["bias"] += error.sum() ** 2
    model.bias -= rate * error.sum() / past["bias"] ** 0.5
    if alive.any():
        buckets, own = np.unique(np.concatenate(at), return_inverse=True)
        slope = np.column_stack([np.bincount(own, x, len(buckets)) for x in np.concatenate(pull).T])
        past["table"][buckets] += (slope ** 2).sum(1)
        model.table[buckets] -= (rate * slope / np.sqrt(past["table"][buckets])[:, None]).astype(np.float32)


def calibrate(model: ToxicityModel, margin: np.ndarray, langs: np.ndarray, clean: np.ndarray, toxic: np.ndarray,
              weights: tuple[float, float] = (1.0, 1.0), least_toxic: int = 20) -> None:
    """Fit the logistic scale and shift of the output, then a threshold for each language.

    ``clean`` and ``toxic`` count the texts of a language with the network's
    output ``margin``; ``weights`` restore the classes' true shares.  A
    language's threshold is the one of highest F1; languages with under
    ``least_toxic`` toxic texts keep the general one.
    """
    hit = toxic * weights[1]
    total = clean * weights[0] + hit
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -40, 40)))
        slope = np.array([((total * p - hit) * margin).sum() + 1e-2 * (a - 1), (total * p - hit).sum()])
        v = total * p * (1 - p)
        curve = np.array([[(v * margin ** 2).sum() + 1e-2, (v * margin).sum()], [(v * margin).sum(), v.sum() + 1e-3]])
        step = np.clip(np.linalg.solve(curve, slope), -1, 1)
        a, b = a - step[0], b - step[1]
    model.scale, model.shift = float(max(a, 1e-3)), float(b)
    scores = model.probability(margin)
    for lang in {x for x in langs if x is not None}:
        own = langs == lang
        if toxic[own].sum() < least_toxic:
            continue
        order = np.argsort(-scores[own], kind="stable")
        hits, taken = np.cumsum(hit[own][order]), np.cumsum(total[own][order])
        f1 = 2 * hits / (taken + hits[-1])
        best = int(f1.argmax())
        below = scores[own][order][best + 1] if best + 1 < len(order) else 0.0
        model.thresholds[lang] = float((scores[own][order][best] + below) / 2)


def fit_toxicity(docs: DataFrame, labels: DataFrame, part_bytes: int = PART_BYTES) -> ToxicityModel:
    """Fit on all labelled texts: ``docs`` (doc_id, text, lang) and ``labels`` (doc_id, toxic 0/1).

    A fifth of the texts, by id hash, calibrates the output and the
    thresholds; the others train the network, in parts of about
    ``part_bytes``.  Without texts of both classes the model gives every text
    the share of toxic labels.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    is_held = (F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5)) == 0).alias("held")
    lengths = docs.select("doc_id", F.octet_length("text").alias("size")).join(labels, "doc_id")
    groups = lengths.groupBy(is_held, "toxic").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).collect()
    sizes = {(r["held"], r["toxic"]): r["n"] for r in groups}
    used = [sum(n for (_, toxic), n in sizes.items() if toxic == k) for k in (0, 1)]
    if min(totals.get(0, 0), totals.get(1, 0), *used) == 0:
        share = totals.get(1, 0) / max(1, sum(totals.values()))
        empty = ToxicityModel(np.zeros((BUCKETS, DIMENSIONS), np.float32), {w: np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS},
                              np.zeros(len(WIDTHS) * FILTERS, np.float32))
        empty.shift = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return empty
    parts = sum(r["size"] or 0 for r in groups) // part_bytes + 1
    # Both sides are dealt alike before the join, so that texts move once.
    dealt = docs.select("doc_id", "text", "lang").repartition(parts, "doc_id").join(labels.repartition(parts, "doc_id"), "doc_id")
    texts = dealt.select("doc_id", "text", "lang", "toxic", is_held).persist(StorageLevel.DISK_ONLY)
    apart = len(sizes) == 4  # both classes on either side
    fitted, held = (texts.where("not held"), texts.where("held")) if apart else (texts, texts)
    model = train(fitted, (sizes[False, 0], sizes[False, 1]) if apart else tuple(used))

    # Outputs are counted in narrow steps, so that the calibration sees every text in a table of bounded size.
    outputs = held.select("lang", "toxic", _margin(F.col("text"), model).alias("margin"))
    known = outputs.groupBy("lang", F.round(F.col("margin") * MARGIN_STEPS).alias("step")).agg(
        F.avg("margin").alias("margin"), F.count_if(F.col("toxic") == 0).alias("clean"), F.sum("toxic").alias("toxic"))
    known = known.orderBy("lang", "step").toPandas()
    texts.unpersist()
    calibrate(model, known.margin.to_numpy(), known.lang.to_numpy(object), known.clean.to_numpy(), known.toxic.to_numpy(),
              (totals[0] / used[0], totals[1] / used[1]))
    return model


def _margin(text: Column, model: ToxicityModel) -> Column:
    """The network's output for every text."""
    @F.arrow_udf("double")
    def margin(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.margin(texts), pa.float64())

    shared = SparkSession.active().sparkContext.broadcast(model)
    return margin(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability of toxic for every text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts), pa.float64())

    return score(text)


def language_threshold(lang: Column, model: ToxicityModel) -> Column:
    """The calibrated threshold of a language; the general one for others and null."""
    pairs = [F.when(lang == k, F.lit(v)) for k, v in sorted(model.thresholds.items())]
    return F.coalesce(*pairs, F.lit(model.threshold))
