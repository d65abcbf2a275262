"""Importance resampling: draw the documents whose n-grams look most like a target text collection.

Features are a text's runs of one to three words, hashed into buckets. Each bucket's gain is the log
ratio of its share in the target and in the corpus; a document weighs the sum of its gains. Adding
Gumbel noise to the weights and taking the highest draws without replacement in proportion to the
likelihood ratios.

Texts are worked on in batches: all texts of a batch are joined with a separator byte, one regular
expression finds all words and separators, and n-grams that cross a separator are masked out.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.words import text_chunks
from linesmith.operators.ordering import position_rows
from linesmith.session import scratch_path

BUCKETS, LONGEST = 10_000, 3
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Separates texts in a batch; this byte is in no UTF-8 text.
_BETWEEN = b"\xff"
#: Digits, lower-case ASCII letters and every character beyond ASCII make up words.
_TOKENS = re.compile(rb"[0-9a-z\x80-\xf7]+|\xff")


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(0xEDB88320), table >> np.uint32(1))
    return table


_CRC = _byte_table()
#: Words up to this long are hashed together, byte by byte.
_SHORT = 64


def _zero_tables(longest: int) -> np.ndarray:
    """``tables[n, k, b]``: what byte k of a checksum, if it is b, becomes after n more zero bytes."""
    state = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [state]
    for _ in range(longest):
        state = (state >> np.uint32(8)) ^ _CRC[state & 255]
        tables.append(state)
    return np.array(tables)


_ZEROS = _zero_tables(_SHORT + 1)


def _followed(crc: np.ndarray, by: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of joined byte strings, from those of both parts and the second part's length."""
    out = by.copy()
    near = np.minimum(size, _SHORT + 1)
    for k in range(4):
        out ^= _ZEROS[near, k, (crc >> np.uint32(8 * k)) & 255]
    for i in np.flatnonzero(size > _SHORT + 1):
        shifted = zlib.crc32(bytes(int(size[i])), int(crc[i])) ^ zlib.crc32(bytes(int(size[i])))
        out[i] = by[i] ^ np.uint32(shifted)
    return out


def _word_checksums(words: list[bytes], size: np.ndarray) -> np.ndarray:
    """The CRC-32 of each word."""
    data = np.frombuffer(b"".join(words), np.uint8)
    at = np.cumsum(size) - size
    crc = np.full(len(words), 0xFFFFFFFF, np.uint32)
    left = np.flatnonzero(size <= _SHORT)
    for j in range(_SHORT):
        left = left[size[left] > j]
        if not len(left):
            break
        crc[left] = (crc[left] >> np.uint32(8)) ^ _CRC[(crc[left] ^ data[at[left] + j]) & 255]
    crc ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > _SHORT):
        crc[i] = zlib.crc32(words[i])
    return crc


def feature_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every feature, and the number of words of every text."""
    bodies = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    words = _TOKENS.findall(_BETWEEN.join(bodies).lower())
    size = np.fromiter(map(len, words), np.int64, len(words))
    crc = _word_checksums(words, size)
    ends = np.flatnonzero((size == 1) & (crc == np.uint32(zlib.crc32(_BETWEEN))))
    text = np.searchsorted(ends, np.arange(len(words)), side="right")
    real = np.ones(len(words), bool)
    real[ends] = False
    spaced = _followed(np.full(len(words), zlib.crc32(b" "), np.uint32), crc, size)
    buckets, owners, run = [crc[real] % BUCKETS], [text[real]], crc
    for n in range(1, LONGEST):
        run = _followed(run[:-1], spaced[n:], size[n:] + 1)
        whole = real[:len(run)] & (text[:len(run)] == text[n:])
        buckets.append(run[whole] % BUCKETS)
        owners.append(text[:len(run)][whole])
    return (np.concatenate(buckets).astype(np.int64), np.concatenate(owners),
            np.bincount(text[real], minlength=len(texts)))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for chunk in text_chunks(batches, "text"):
            total += np.bincount(feature_buckets(chunk.column("text"))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in (texts.select(texts["text"]).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):  # a row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Each bucket's log ratio of its shares in target and corpus, in thousandths, rounded down."""
    t_all, s_all = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of gains over a text's features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)  # one number for each bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            bucket, text, words = feature_buckets(chunk.column("text"))
            weight = np.bincount(text, weights=shared.value[bucket], minlength=chunk.num_rows)
            yield pa.record_batch(
                [chunk.column("doc_id"), pa.array(words), pa.array(np.bincount(text, minlength=chunk.num_rows)),
                 pa.array(weight.astype(np.int64))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Weigh all ``docs`` by their likeness to ``target`` and draw ``percent`` of those long enough.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` (weight with noise that depends on ``seed``
    and ``doc_id`` alone), ``rank`` (1 for the best; null if not drawn) and ``n_words`` for each row.
    A null text has no words and weighs 0; a null ``doc_id`` counts as empty text in the noise. Rows
    that repeat a ``doc_id`` are drawn one by one. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("long")
    # Written first, since finding range bounds would weigh all texts once more.
    path = scratch_path(docs.sparkSession, "weights")
    weigh(docs, gains).withColumn("score", F.col("weight") + noise).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    # Short documents come last, so one order ranks the rest.
    ordered = position_rows(scored.select("*", (F.col("n_words") < LEAST_WORDS).alias("short"),
                                          (-F.col("score")).alias("descending")),
                            ["short", "descending", "doc_id"])
    drawn = ordered.where("not short").count() * percent // 100
    return ordered.select("doc_id", "n_features", "weight", "score",
                          F.when(F.col("position") <= drawn, F.col("position")).alias("rank"), "n_words")
