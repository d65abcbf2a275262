"""Hierarchical empirical-Bayes quality: a document's own words together with those of its site.

A classifier learnt from labelled documents gives each document a first probability of being bad.
Hosts and the paths within them get the mean over their documents, shrunk towards the level above in
proportion to how few documents they have. A document's final odds are its own, moved by how much
its path differs from the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.words import Words, hash_spans, mix, split_words, text_chunks
from linesmith.session import scratch_path

BUCKET_BITS = 20
#: Labelled documents used for training, drawn by a hash of ``doc_id``. One half finds hints, the
#: other shows how much they say.
TRAINING_DOCS = 40_000
#: Documents of no information that each hint, path and host counts for.
WORD_PRIOR, SITE_PRIOR = 5.0, 50.0
#: A hint occurs in mostly bad documents, by this many standard errors more than by chance.
HINT_RATE, CLEAR = 0.5, 5.0
#: Hints beyond this many are not told apart.
MOST_HINTS = 8
_REPEATED = 0  # the bucket of words that repeat the one before them


def _features(words: Words) -> np.ndarray:
    """Buckets of each word's features: the word, its first 5 and 7 and last 2 bytes, repetition."""
    data = words.data | ((words.data >= 65) & (words.data <= 90)).astype(np.uint8) << 5
    hashes = hash_spans(data, words.start, words.end)
    spans = [(words.start, np.minimum(words.start + 5, words.end)),
             (words.start, np.minimum(words.start + 7, words.end)),
             (np.maximum(words.end - 2, words.start), words.end)]
    parts = [hashes, *(mix(hash_spans(data, a, b) + np.uint64(k + 1)) for k, (a, b) in enumerate(spans))]
    buckets = np.stack([(h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for h in (*parts, hashes)])
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (np.diff(words.doc) == 0))[:len(hashes)]
    buckets[-1] = np.where(again, _REPEATED, buckets[0])
    return buckets


@dataclass
class Evidence:
    """Which feature buckets are hints at bad documents, and how likely bad each number of hints is."""

    hints: np.ndarray
    chance: np.ndarray

    def count(self, buckets: np.ndarray, words: Words) -> np.ndarray:
        """Words of each document that hold a hint, up to ``MOST_HINTS``."""
        found = np.append(0, np.cumsum(self.hints[buckets].any(axis=0)))
        return np.minimum(np.diff(found[words.first]), MOST_HINTS)


def _bad_and_all(labelled: DataFrame, count, size: int) -> DataFrame:
    """``bucket``, ``bad`` and ``n``: bad and all documents by the buckets that ``count`` gives them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size), np.int64)
        for chunk in text_chunks(batches, "text"):
            words = split_words(chunk.column("text"))
            bad = chunk.column("bad").to_numpy(zero_copy_only=False).astype(bool)
            doc, bucket = count(words)
            total += [np.bincount(bucket[bad[doc]], minlength=size), np.bincount(bucket, minlength=size)]
        used = np.flatnonzero(total[1])
        yield pa.record_batch([pa.array(used), *map(pa.array, total[:, used])], ["bucket", "bad", "n"])

    return (labelled.select("text", "bad").mapInArrow(sums, "bucket long, bad long, n long")
            .groupBy("bucket").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")))


def train(labelled: DataFrame) -> Evidence:
    """Learn from columns ``doc_id``, ``text`` and ``bad`` (boolean); rows with a null are skipped."""
    labelled = labelled.where("text is not null and bad is not null").withColumn(
        "half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))
    totals = labelled.agg(F.count("*"), F.sum(F.col("bad").cast("int"))).first()
    mean = ((totals[1] or 0) + 0.5) / (totals[0] + WORD_PRIOR)  # 0.1 without any label
    size = 1 << BUCKET_BITS

    def by_feature(words: Words) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.unique(words.doc << BUCKET_BITS | _features(words))
        return pairs >> BUCKET_BITS, pairs & (size - 1)

    bad, n = F.col("bad"), F.col("n")
    # Only the hints themselves come to the driver, not the counts of all features.
    hints = _bad_and_all(labelled.where("half = 0"), by_feature, size).where(
        ((bad + WORD_PRIOR * mean) / (n + WORD_PRIOR) > HINT_RATE)
        & (bad - n * mean > CLEAR * F.sqrt(F.greatest(n * (mean * (1 - mean)), F.lit(0.25))))).select("bucket").collect()
    evidence = Evidence(np.zeros(size, bool), np.zeros(MOST_HINTS + 1))
    evidence.hints[[row["bucket"] for row in hints]] = True

    def by_hints(words: Words) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(words.counts)), evidence.count(_features(words), words)

    counts = np.zeros((2, MOST_HINTS + 1))
    for row in _bad_and_all(labelled.where("half = 1"), by_hints, MOST_HINTS + 1).collect():
        counts[:, row["bucket"]] = row["bad"], row["n"]
    evidence.chance = np.maximum.accumulate((counts[0] + WORD_PRIOR * mean) / (counts[1] + WORD_PRIOR))
    return evidence


def own_evidence(docs: DataFrame, models: dict[str, Evidence]) -> DataFrame:
    """``docs`` without ``text`` but with a probability for each model."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    names = list(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words = split_words(chunk.column("text"))
            buckets = _features(words)
            rest = [c for c in chunk.schema.names if c != "text"]
            yield pa.record_batch(
                [*map(chunk.column, rest),
                 *(pa.array(m.chance[m.count(buckets, words)]) for m in shared.value.values())],
                [*rest, *names])

    schema = docs.drop("text").schema
    for name in names:
        schema = schema.add(name, "double")
    return docs.select("text", *schema.names[:-len(names)]).mapInArrow(score, schema)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_posteriors(rows: DataFrame, evidence: str) -> DataFrame:
    """``host``, ``path`` and the shrunk mean of ``evidence`` as ``path_mean``, with ``corpus_mean``."""
    paths = rows.groupBy("host", "path").agg(F.sum(evidence).alias("s"), F.count("*").alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("s").alias("host_s"), F.sum("n").alias("host_n"))
    corpus = hosts.agg(F.sum("host_s").alias("s"), F.sum("host_n").alias("n")).first()
    mean = (corpus["s"] or 0.0) / max(corpus["n"] or 0, 1)
    host_mean = (F.col("host_s") + SITE_PRIOR * mean) / (F.col("host_n") + SITE_PRIOR)
    return (paths.join(hosts.withColumnRenamed("host", "_host"), F.col("host").eqNullSafe(F.col("_host")))
            .select("host", "path", ((F.col("s") + SITE_PRIOR * host_mean) / (F.col("n") + SITE_PRIOR))
                    .alias("path_mean"), F.lit(mean).alias("corpus_mean")))


def judge_sites(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``host``, ``path``, ``p_toxic``, ``p_poor`` and ``kept`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text``, ``host`` and ``path``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic`` (0, 1 or null). A document is kept if both probabilities are below one half. Null
    hosts and paths are sites of their own; without labels nothing is known and all rows are kept.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "host", "path")
    sample = (labels.where("doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS))
    # Written once, as each model reads its texts twice.
    path = scratch_path(spark, "labelled")
    docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").write.parquet(path)
    labelled = spark.read.parquet(path)
    models = {"toxic": train(labelled.withColumn("bad", F.col("toxic") == 1)),
              "poor": train(labelled.withColumn("bad", F.col("quality") == 0))}
    path = scratch_path(spark, "evidence")
    own_evidence(docs, models).write.parquet(path)
    rows = spark.read.parquet(path)
    for name in models:
        sites = site_posteriors(rows, name).withColumnsRenamed({"host": "_host", "path": "_path"})
        rows = rows.join(sites, rows["host"].eqNullSafe(sites["_host"]) & rows["path"].eqNullSafe(
            sites["_path"]), "left").drop("_host", "_path")
        odds = _logit(F.col(name)) + _logit(F.col("path_mean")) - _logit(F.col("corpus_mean"))
        rows = rows.withColumn(f"p_{name}", 1 / (1 + F.exp(-odds))).drop("path_mean", "corpus_mean")
    return rows.select("doc_id", "host", "path", "p_toxic", "p_poor",
                       ((F.col("p_toxic") < 0.5) & (F.col("p_poor") < 0.5)).alias("kept"))
