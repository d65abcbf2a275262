"""Benchmark items in documents, also paraphrased, by the words that both share.

Documents are compared with each item in overlapping windows of two to four times its length. A bit
for each word of the item tells whether the window has it, so a window with too few of them is ruled
out whatever the order, and no window that could match is missed. In the others a longest common
subsequence must cover most of the item, and its answer (the last words) must be there too. Shared
words must also carry enough of the item's weight, by inverse document frequencies: common words
alone don't make a find of a question about something rare.

The benchmark is searched for in blocks of bounded size, so no part of the work depends on it being
small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.words import Words, split_words, text_chunks

TERM_BITS = 18
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 2500
#: A window is this many steps long; an item has two to four steps.
WINDOW_STEPS = 8
#: Least share of an item's words in common order, of its last words, and of its weight.
SHARED, ANSWER_WORDS, ANSWER_SHARED, WEIGHT_SHARED = 0.6, 5, 0.6, 0.5
#: A shorter item is found, but having it doesn't make a document contaminated.
TELLING_WORDS = 5
#: Weight of a word that every document has.
LEAST_WEIGHT = 0.01


def _lower(words: Words) -> Words:
    data = words.data.copy()
    data[(data >= 65) & (data <= 90)] |= 32
    return Words(data, words.start, words.end, words.first)


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """A weight for each term bucket, from all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(1 << TERM_BITS, np.int64), 0
        for chunk in text_chunks(batches, "text"):
            words = _lower(split_words(chunk.column("text")))
            term = _terms(words.hashes())
            # Counts a term at its last place in a document.
            seen = np.full(1 << TERM_BITS, -1)
            for a, b in zip(words.first, words.first[1:]):
                seen[term[a:b]] = np.arange(a, b)
                counts[term[a:b][seen[term[a:b]] == np.arange(a, b)]] += 1
            total += chunk.num_rows
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(counts[used], total))],
                              ["term", "n"])

    rows = (docs.select("text").mapInArrow(count, "term long, n long").groupBy("term")
            .agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << TERM_BITS)
    counts[rows.term[rows.term >= 0]] = rows.n[rows.term >= 0]
    total = int(rows.n[rows.term < 0].sum())
    return np.log((total + 1) / (counts + 0.5)).clip(LEAST_WEIGHT)


class _Index:
    """Items with a common step: their words, and a bit for each place that a word has in them."""

    def __init__(self, items: list[tuple[int, str]], step: int, idf: np.ndarray):
        self.ids, self.step = [i for i, _ in items], step
        words = _lower(split_words(pa.array([t for _, t in items])))
        hashes, self.size = words.hashes(), words.counts
        self.words = [hashes[a:b].tolist() for a, b in zip(words.first, words.first[1:])]
        self.weights = [idf[_terms(hashes[a:b])].tolist() for a, b in zip(words.first, words.first[1:])]
        self.needed = np.ceil(SHARED * self.size).astype(np.int64)
        # An item has a column for every 64 words.
        columns = -(-self.size // 64)
        self.column = np.cumsum(columns) - columns
        place = np.arange(len(hashes)) - np.repeat(words.first[:-1], self.size)
        column = np.repeat(self.column, self.size) + place // 64
        bit = np.uint64(1) << (place % 64).astype(np.uint64)
        used, row = np.unique(_terms(hashes), return_inverse=True)
        # The last row is for words that no item has.
        self.row = np.full(1 << TERM_BITS, len(used), np.int32)
        self.row[used] = np.arange(len(used))
        self.bits = np.zeros((len(used) + 1, int(columns.sum())), np.uint64)
        np.bitwise_or.at(self.bits, (row, column), bit)


def build_indexes(items: list[tuple[int, str]], idf: np.ndarray) -> list[_Index]:
    """The items in groups of similar length, small enough for a short row of bits per word."""
    groups: dict[int, list[tuple[int, str]]] = {}
    counts = split_words(pa.array([t for _, t in items])).counts.tolist()
    for item, n in zip(items, counts):
        groups.setdefault(1 << max(n.bit_length() - 2, 0), []).append(item)
    return [_Index(group[i:i + 64], step, idf) for step, group in sorted(groups.items())
            for i in range(0, len(group), 64)]


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        both = row & places.get(word, 0)
        row = (row + both | row - both) & full
    return len(item) - row.bit_count()


def _windows(words: Words, row: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window begins, its document, and the bits of the item words it has."""
    step = index.step
    per_doc = -(-words.counts // step)
    doc = np.repeat(np.arange(len(per_doc)), per_doc)
    at = words.first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)) * step
    place = at[:, None] + np.arange(step)
    entry = np.where(place < words.first[doc + 1][:, None], row[np.minimum(place, len(row) - 1)],
                     len(index.bits) - 1)
    there = np.empty((len(at), index.bits.shape[1]), np.uint64)
    for i in range(0, len(at), 256):  # few enough at once for the processor's cache
        part = there[i:i + 256]
        np.take(index.bits, entry[i:i + 256, 0], axis=0, out=part, mode="clip")
        for column in entry[i:i + 256, 1:].T:
            part |= index.bits.take(column, axis=0, mode="clip")
    reach = 1
    while reach < WINDOW_STEPS:
        # A window doesn't go on in the next document.
        more = there[reach:] * (doc[reach:] == doc[:-reach])[:, None]
        there[:-reach] |= more
        reach *= 2
    return at, doc, there


def _matches(words: Words, hashes: np.ndarray, index: _Index) -> Iterator[tuple[int, int, int]]:
    """Document, item and shared words of confirmed windows."""
    if not len(hashes):
        return
    at, doc, there = _windows(words, index.row[_terms(hashes)], index)
    shared = np.bitwise_count(there)
    if shared.shape[1] > len(index.ids):
        shared = np.add.reduceat(shared, index.column, axis=1, dtype=np.int64)
    found = np.flatnonzero(shared >= index.needed.astype(shared.dtype))
    best: dict[tuple[int, int], int] = {}
    for p, i in zip(*(x.tolist() for x in np.divmod(found, len(index.ids)))):
        item, weights, d = index.words[i], index.weights[i], int(doc[p])
        if best.get((d, i)) == len(item):
            continue
        text = hashes[at[p]:min(at[p] + WINDOW_STEPS * index.step, words.first[d + 1])].tolist()
        answer, known = item[-ANSWER_WORDS:], set(text)
        # Words that are there at all bound those in common order.
        if (sum(w in known for w in answer) >= ANSWER_SHARED * len(answer)
                and sum(x for w, x in zip(item, weights) if w in known) >= WEIGHT_SHARED * sum(weights)
                and common_subsequence(answer, text) >= ANSWER_SHARED * len(answer)
                and (n := common_subsequence(item, text)) >= SHARED * len(item)):
            best[d, i] = max(best.get((d, i), 0), n)
    for (d, i), n in best.items():
        yield d, i, n


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item_id``, ``item_words`` and ``shared_words`` of each find.

    One row for each row of ``docs`` (``doc_id``, ``text``) and item of ``benchmark`` (``item_id``,
    ``text``) that it holds. Letter case doesn't matter. Null texts and items without words match
    nothing; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).where("text is not null")
    schema = "doc_id long, text_hash long, item_id long, item_words long, shared_words long"
    found = spark.createDataFrame([], schema)
    rows = ((r[0], r[1]) for r in benchmark.select(benchmark["item_id"].cast("long"), "text")
            .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).toLocalIterator())
    idf = None
    while items := list(islice(rows, BLOCK_ITEMS)):
        idf = inverse_document_frequencies(docs) if idf is None else idf
        shared = spark.sparkContext.broadcast(build_indexes(items, idf))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, "text", 2 << 20):
                words = _lower(split_words(chunk.column("text")))
                hashes = words.hashes()
                hits = [(d, index.ids[i], len(index.words[i]), n) for index in shared.value
                        for d, i, n in _matches(words, hashes, index)]
                doc, *rest = zip(*hits) if hits else [[]] * 4
                rows = pa.array(doc, pa.int64())
                yield pa.record_batch(
                    [chunk.column("doc_id").take(rows), chunk.column("text_hash").take(rows),
                     *(pa.array(x, pa.int64()) for x in rest)],
                    ["doc_id", "text_hash", "item_id", "item_words", "shared_words"])

        found = found.union(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(search, schema))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item of at least ``TELLING_WORDS`` words.

    Shorter items, such as a one-word answer, occur in clean documents too. Null texts stay.
    """
    found = find_benchmark_items(docs, benchmark).where(F.col("item_words") >= TELLING_WORDS).select(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_doc"])
                     & (F.xxhash64(docs["text"]) == found["_hash"]), "left_anti")
