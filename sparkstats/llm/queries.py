"""The text-preparation jobs over the tables ``documents``, ``labels`` and ``embeddings`` of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm import byte_pairs, embedding_groups as embeddings, markov, near_duplicates as near, packing
from sparkstats.llm import personal_data, repeated_passages, secret_scan as secrets, token_alignment, toxicity
from sparkstats.llm.storage import stored
from sparkstats.llm.vocabulary import vocabulary_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, a digest of their places, and all places."""
    found = secrets.find_secrets(_table(spark, sf_dir, "documents"))
    kinds = F.transform("known", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("known")), 256).alias("base_sha256"),
                        _span_list(F.sort_array(F.concat("known", "added"))).alias("spans"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens, placed in sequences of 2048 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, vocabulary_path("byte_bpe_50k.tiktoken"))
    slim = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(slim)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones outside the held-out quarter."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"),
                         toxicity.language_threshold(F.col("lang"), model).alias("threshold"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                         (F.col("score") >= F.col("threshold")).alias("flagged"))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a hidden Markov model that six sevenths of them train."""
    docs = _table(spark, sf_dir, "documents")
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    training = docs.where(~held_out()).select("doc_id", "text")
    words = markov.count_words(training)
    scored = markov.score_texts(docs, words, markov.train_states(training, words))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(words.total).cast("long").alias("train_tokens"),
                         "base_score", "score")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by three quarters or more."""
    return near.near_duplicates(_table(spark, sf_dir, "documents"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(_table(spark, sf_dir, "documents"), path)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_pairs.decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"))


def personal_data_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the certain places, and all places."""
    found = _table(spark, sf_dir, "documents").select("doc_id", personal_data.find_personal_data(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("email", "ip", "card", "phone")]
    certain = F.filter("found", lambda x: x["rank"] < 4)
    return found.select("doc_id", *counts, F.sha2(_span_list(certain), 256).alias("base_sha256"), _span_list(F.col("found")).alias("spans"))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors of one label whose cosine is 0.98 or more."""
    return embeddings.embedding_groups(_table(spark, sf_dir, "embeddings"))


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that documents of smaller id hold."""
    kept = repeated_passages.remove_repeats(_table(spark, sf_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return kept.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level vocabulary and a piece vocabulary cut every document, and how usual their links are."""
    model = vocabulary_path("piece_bpe_32k.model")
    aligned = token_alignment.align_texts(_table(spark, sf_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"), model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    slim = aligned.select("doc_id", "chunk", "n_a", "n_b", "n_groups", digest, "links", "pairs", "times")
    rated = token_alignment.rate_links(slim, len(token_alignment.piece_model(model)[1]))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
