"""Near-duplicate documents by order MinHash, confirmed by banded alignment.

A document's shingles are its runs of five words, labelled with how often each has occurred before.
Each of several hash functions samples the few shingles with the smallest values and keeps them in
text order; documents that agree on one such sample are candidates. Since order counts, the chance
to agree follows edit similarity rather than mere overlap.

Documents that share a sample are not paired with one another but with one of them. The pick is the
same in every sample that holds it, and at first each document is compared only with the pick it
shares most samples with, so a group of copies costs as many comparisons as it has members. Rounds
with several other picks follow between documents still apart, as long as many comparisons succeed.
What is left then shares samples across classes, as texts from one template do. There every pair that
may have enough shingles in common is compared. The rarest shingle that two texts share tells how many
they can share at most, which rules out nearly all pairs of a template before they are formed.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linesmith.llm.words import mix, ngrams, split_words, text_chunks
from linesmith.operators.components import connected_components
from linesmith.session import scratch_path

SHINGLE, SIMILARITY = 5, 0.8
#: With 24 samples of 5 shingles, documents at the least similarity agree on one in 9999 of 10000.
SAMPLES, SAMPLE_SIZE = 24, 5
#: Members that each sample's documents are compared with in later rounds.
LATER_PICKS = 8
#: Share of similar pairs from which another such round is worth it; the rest is compared in full.
FRUITFUL = 0.1
_MULTIPLIERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles with their occurrence number, and where each document's begin.

    A document of fewer than five words has one shingle of all its words.
    """
    hashes, whole = ngrams(words, first, SHINGLE)
    counts = np.diff(first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    for d in short:
        hashes[first[d]] = np.bitwise_xor.reduce(mix(words[first[d]:first[d + 1]]
                                                     + np.arange(counts[d], dtype=np.uint64)))
    whole[first[short]] = True
    doc = np.repeat(np.arange(len(counts)), counts)[whole]
    hashes = hashes[whole]
    order = np.lexsort((hashes, doc))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(hashes[order]) != 0) | (np.diff(doc[order]) != 0)
    at = np.arange(len(order))
    earlier = np.empty(len(order), np.uint64)
    earlier[order] = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return mix(hashes + earlier * np.uint64(0x9E3779B97F4A7C15)), np.searchsorted(
        doc, np.arange(len(counts) + 1))


def order_samples(shingles: np.ndarray) -> np.ndarray:
    """One hash for each function: its smallest shingles in text order."""
    size = min(SAMPLE_SIZE, len(shingles))
    out = []
    for part in np.array_split(_MULTIPLIERS, min(SAMPLES, 1 + SAMPLES * len(shingles) // 1_000_000)):
        values = mix(shingles[None, :] * part[:, None]) if len(shingles) < 64 else shingles * part[:, None]
        picked = np.sort(np.argpartition(values, size - 1, axis=1)[:, :size], axis=1)
        total = np.zeros(len(part), np.uint64)
        for column in shingles[picked].T:
            total = mix(total + column)
        out.append(total)
    # A text of 4 shingles is similar to one of 5 that has them all, and else only to equal ones.
    if len(shingles) in (SAMPLE_SIZE - 1, SAMPLE_SIZE):
        total = np.zeros(SAMPLE_SIZE, np.uint64)
        fours = [np.delete(shingles, i) if len(shingles) == SAMPLE_SIZE else shingles for i in range(SAMPLE_SIZE)]
        for column in np.array(fours).T:
            total = mix(total + column)
        out.append(total)
    return np.concatenate(out)


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles of two documents, where shared ones must align in order.

    Only shingles whose positions differ by no more than similar documents allow are aligned.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (len(a) + len(b)) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1
    order = np.argsort(at_a)
    at_b = at_b[order][np.abs(at_a[order] - at_b[order]) <= band]
    shared = len(at_b)
    if np.any(np.diff(at_b) < 0):
        tails: list[int] = []  # smallest end of an increasing run of each length
        for x in at_b.tolist():
            i = bisect_left(tails, x)
            tails[i:i + 1] = [x]
        shared = len(tails)
    return shared / (len(a) + len(b) - shared)


def _kept(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to the shared scratch folder."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _candidates(apart: DataFrame, seeds: range) -> DataFrame:
    """Pairs ``(a, b)`` of a text and a pick from another class, one pick per sample and seed.

    Texts whose numbers of shingles rule out enough similarity are left out. ``n`` is the number of
    samples and seeds that led to the pair.
    """
    seed = F.explode(F.array(*map(F.lit, seeds))).alias("seed")
    picked = apart.select("*", seed).groupBy("function", "sample", "seed").agg(
        F.min(F.struct(F.xxhash64("text_hash", "seed"), F.col("text_hash").alias("b"),
                       F.col("class").alias("class"), F.col("size").alias("size"))).alias("pick"))
    return (apart.join(picked, ["function", "sample"]).where("class != pick.class")
            .where(F.least("size", "pick.size") >= SIMILARITY * F.greatest("size", "pick.size"))
            .groupBy(F.col("text_hash").alias("a"), F.col("pick.b").alias("b")).agg(F.count("*").alias("n")))


def _common_shingles(texts: DataFrame) -> DataFrame:
    """``text_hash``, ``class``, ``size``, ``shingle`` and ``reach`` of shingles that several classes have.

    All shingles are put in one order, the rarest first. If a shingle is the first that two texts share,
    they share no more than either has from there on. ``reach`` is the size of the largest text that this
    is enough for; shingles whose reach is below every similar text's size are left out.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words = split_words(chunk.column("text"))
            shingles, first = labelled_shingles(words.hashes(), words.first)
            size = np.diff(first)
            doc = np.repeat(np.arange(len(size)), size)
            at = pa.array(doc)
            yield pa.record_batch([chunk.column("text_hash").take(at), chunk.column("class").take(at),
                                   pa.array(size[doc]), pa.array(shingles.view(np.int64))],
                                  ["text_hash", "class", "size", "shingle"])

    rows = _kept(texts.select("text_hash", "class", "text").mapInArrow(
        shingle, "text_hash long, class long, size long, shingle long"), "shingles")
    # Shingles of one class only come before all others, so they need no place in the order.
    mixed = rows.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                        F.count("*").alias("n")).where("low < high").select("shingle", "n")
    from_there_on = F.row_number().over(Window.partitionBy("text_hash").orderBy(F.desc("n"), F.desc("shingle")))
    # The margin keeps rounding from lowering a whole number.
    reach = F.floor(from_there_on * ((1 + SIMILARITY) / SIMILARITY) + 1e-6) - F.col("size")
    return (rows.join(mixed, "shingle").withColumn("reach", reach).drop("n")
            .where(F.col("reach") >= _least_similar_size("size")))


def _least_similar_size(size: str) -> Column:
    return F.ceil(F.col(size) * SIMILARITY - 1e-6)


def _band(size: Column) -> Column:
    """Sizes within about 2 % of each other share a band."""
    return F.floor(F.log(size) / math.log(1.02))


def _remaining(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs ``(a, b)`` of texts from different classes with enough shingles in common to be similar."""
    common = _kept(_common_shingles(apart.select("text_hash", "class").distinct().join(texts, "text_hash")),
                   "common-shingles")

    def members(rows: DataFrame, band: Column, side: str) -> DataFrame:
        # Members of one class stay together, so that they are not paired with one another.
        return rows.select("*", band.alias("band")).groupBy("shingle", "band", F.col("class").alias(f"{side}_class")).agg(
            F.collect_list(F.struct("text_hash", "size", "reach")).alias(side), F.min("size").alias(f"{side}_least"),
            F.max("size").alias(f"{side}_most"), F.max("reach").alias(f"{side}_reach"))

    shorter = members(common.where("reach >= size"), _band(F.col("size")), "x")
    longer = members(common, F.explode(F.sequence(_band(_least_similar_size("size")), _band(F.least("size", "reach")))), "y")
    return (shorter.join(longer, ["shingle", "band"])
            .where("x_class != y_class and x_least <= y_most and x_least <= y_reach and y_least <= x_reach")
            .select(F.explode(F.expr("""flatten(transform(x, s -> transform(
                filter(y, l -> s.size <= l.size and s.size <= l.reach and l.size <= s.reach),
                l -> struct(greatest(s.text_hash, l.text_hash) as a, least(s.text_hash, l.text_hash) as b))))""")).alias("pair"))
            .select("pair.a", "pair.b").distinct())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of text hashes whose texts are similar enough."""
    both = (pairs.join(texts.withColumnsRenamed({"text_hash": "a", "text": "text_a"}), "a")
            .join(texts.withColumnsRenamed({"text_hash": "b", "text": "text_b"}), "b"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text_a"):
            sides = []
            for column in ("text_a", "text_b"):
                words = split_words(chunk.column(column))
                sides.append(labelled_shingles(words.hashes(), words.first))
            (a, fa), (b, fb) = sides
            similar = [aligned_similarity(a[fa[i]:fa[i + 1]], b[fb[i]:fb[i + 1]]) >= SIMILARITY
                       for i in range(chunk.num_rows)]
            yield chunk.select(["a", "b"]).filter(pa.array(similar))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _without(pairs: DataFrame, tried: list[DataFrame]) -> DataFrame:
    for earlier in tried:
        pairs = pairs.join(earlier, ["a", "b"], "left_anti")
    return pairs


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` (xxhash64 of the text) and ``class_id`` for each row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` of the class: documents linked by a chain of equal or
    similar texts. Texts without words are similar only to equal ones. A null text is in no class
    (``class_id`` null). Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"],
                       F.when(docs["text"].isNotNull(), F.xxhash64(docs["text"])).alias("text_hash"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words = split_words(chunk.column("text"))
            shingles, first = labelled_shingles(words.hashes(), words.first)
            found = [order_samples(shingles[a:b]).view(np.int64) if b > a else []
                     for a, b in zip(first, first[1:])]
            yield pa.record_batch([chunk.column("doc_id"), chunk.column("text_hash"),
                                   pa.array(np.diff(first)), pa.array(found, pa.list_(pa.int64()))],
                                  ["doc_id", "text_hash", "size", "samples"])

    path = scratch_path(spark, "samples")
    docs.mapInArrow(sample, "doc_id long, text_hash long, size long, samples array<long>").write.parquet(path)
    sampled = spark.read.parquet(path)
    distinct = (sampled.where("text_hash is not null").groupBy("text_hash")
                .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"),
                     F.first("samples").alias("samples")))
    entries = distinct.select("text_hash", "size", F.posexplode("samples").alias("function", "sample"))
    shared = (entries.groupBy("function", "sample").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    apart = _kept(entries.join(shared, ["function", "sample"]).withColumn("class", F.col("text_hash")), "shared-samples")
    # Only texts with a candidate are compared; the first document that has one provides it.
    wanted = distinct.join(apart.select("text_hash").distinct(), "text_hash").select("doc_id", "text_hash")
    texts = _kept(docs.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
                  .select("text_hash", "text"), "texts")

    # First each text's likeliest pick alone; most groups are whole after that.
    likeliest = (_candidates(apart, range(1)).groupBy("a").agg(F.max(F.struct("n", "b")).alias("pick"))
                 .select("a", "pick.b"))
    classes = connected_components(_confirmed(likeliest, texts), "a", "b")
    seed, tried, fruitful = 0, [], True
    while True:
        placed = apart.drop("class").join(classes, apart["text_hash"] == classes["node"], "left").select(
            *apart.drop("class").columns, F.coalesce("component", "text_hash").alias("class"))
        mixed = (placed.groupBy("function", "sample").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                 .where("low < high").select("function", "sample"))
        apart = _kept(placed.join(mixed, ["function", "sample"]), "shared-samples")
        if not fruitful or apart.isEmpty():
            break
        pairs = (_candidates(apart, range(seed, seed + LATER_PICKS))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        tried.append(_kept(_without(pairs, tried), "pairs"))
        links = _kept(_confirmed(tried[-1], texts), "links")
        joined = links.count()
        fruitful = joined > 0 and joined >= FRUITFUL * tried[-1].count()
        if joined:
            classes = connected_components(classes.union(links), "node", "component")
        seed += LATER_PICKS
    if not apart.isEmpty():
        links = _kept(_confirmed(_without(_remaining(apart, texts), tried), texts), "links")
        classes = connected_components(classes.union(links), "node", "component")

    named = (distinct.join(classes, distinct["text_hash"] == classes["node"], "left")
             .select("text_hash", "doc_id", F.coalesce("component", "text_hash").alias("class")))
    smallest = named.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return sampled.select("doc_id", "text_hash").join(
        named.select("text_hash", "class").join(smallest, "class").drop("class"), "text_hash", "left").select(
        "doc_id", "text_hash", "class_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class: that of its smallest ``doc_id``.

    Rows with a null text stay. Rows that repeat both ``doc_id`` and text count as one. If a class
    has no ``doc_id`` at all, its texts are reduced to distinct ones.
    """
    names = ["_doc", "_hash"]
    while set(names) & set(docs.columns):  # columns of the documents may have these names
        names = [name + "_" for name in names]
    doc, text_hash = names
    first = near_duplicate_classes(docs).where("doc_id <=> class_id and text_hash is not null").groupBy("class_id").agg(
        F.min("text_hash").alias(text_hash)).withColumnRenamed("class_id", doc)
    hashed = docs.where("text is not null")
    kept = hashed.join(first, hashed["doc_id"].eqNullSafe(first[doc])
                       & (F.xxhash64(hashed["text"]) == first[text_hash]))
    return kept.dropDuplicates(names).select(docs.columns).union(docs.where("text is null"))
