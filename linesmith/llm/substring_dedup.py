"""Removal of word passages that an earlier document already has.

A window is a run of consecutive words of one document. A word goes if a window over it also starts
in a document with a smaller ``doc_id``. Comparing every window of a corpus would be wasteful, so:

1. Each document names a few phrases: in every window the one with the smallest hash. Equal windows
   name equal phrases, so whatever recurs has a phrase that two documents name.
2. Recurring phrases go, by their hashes alone, to the documents that named them. For each portion of
   documents an Aho-Corasick automaton is compiled from the texts of its phrases, and the portion's text
   is streamed through it to locate every occurrence. Together the portions are the shards: each document
   passes one automaton, and none is larger than its portion.
3. Only windows over such an occurrence are compared, by 64-bit hashes of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.llm.words import Words, mix, ngrams, ragged, split_words, text_chunks
from linesmith.session import scratch_path

WINDOW, PHRASE = 50, 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``width`` values; has ``width - 1`` fewer values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:])


def _room(words: Words) -> np.ndarray:
    """How many words each document has from each word on."""
    return np.repeat(words.first[1:], words.counts) - np.arange(len(words.start))


def named_phrases(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and hashes of the phrases that are the smallest in some window."""
    if len(words.start) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, _ = ngrams(words.hashes(), words.first, phrase)
    width = window - phrase + 1
    smallest = _sliding(hashes[:len(hashes) - phrase + 1], width, np.minimum)
    smallest[_room(words)[:len(smallest)] < window] = 0
    edge = np.zeros(width - 1, np.uint64)
    held = _sliding(np.concatenate([edge, smallest, edge]), width, np.maximum)
    at = np.flatnonzero(held == hashes[:len(held)])
    return words.doc[at], hashes[at]


def phrase_examples(words: Words, wanted: np.ndarray, phrase: int) -> np.ndarray:
    """A position in the text for each phrase whose hash is ``wanted``."""
    hashes, inside = ngrams(words.hashes(), words.first, phrase)
    at = np.flatnonzero(inside)
    known = np.isin(hashes[at], wanted)
    return at[known][np.unique(hashes[at[known]], return_index=True)[1]]


def window_hashes(words: Words, window: int) -> np.ndarray:
    """Hash of the ``window`` words from each word on (meaningless across documents)."""
    n = len(words.start)
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64)), dtype=np.uint64)
                        for b in (_BASE, _INVERSE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes() * powers[:n],
                                                              dtype=np.uint64)])
    return mix((sums[window:] - sums[:-window]) * inverses[:n - window + 1])


def occurrences(words: Words, at: np.ndarray, phrase: int) -> np.ndarray:
    """Positions at which any of the phrases that begin at the words ``at`` occurs in the text."""
    length = words.end - words.start + 1
    text = np.zeros(int(length.sum()), np.uint8)
    text[:] = np.append(words.data, np.uint8(32))[ragged(words.start, length)]
    ends = np.cumsum(length)
    text[ends - 1] = 32
    begins = ends - length
    plain = text.tobytes().decode("latin-1")  # one character per byte
    automaton = ahocorasick.Automaton()
    for a, b in zip(begins[at].tolist(), ends[at + phrase - 1].tolist()):
        automaton.add_word(plain[a:b], b - a)
    automaton.make_automaton()
    found = np.array([e + 1 - size for e, size in automaton.iter(plain)], np.int64)
    word = np.minimum(np.searchsorted(begins, found), len(begins) - 1)
    return word[begins[word] == found]


def text_tag(text: Column) -> Column:
    """24 bits that tell apart the texts of rows with the same ``doc_id``."""
    return F.shiftrightunsigned(F.xxhash64(text), 40)


def repeated_windows(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``at`` (word positions) of windows that an earlier document has."""
    spark = docs.sparkSession
    docs = (docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
            .where("doc_id is not null and text is not null")
            .withColumn("text_hash", text_tag(F.col("text"))))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words = split_words(chunk.column("text"))
            doc, hashes = named_phrases(words, window, phrase)
            rows = pa.array(doc)
            yield pa.record_batch(
                [chunk.column("doc_id").take(rows), chunk.column("text_hash").take(rows),
                 pa.array(hashes.view(np.int64))], ["doc_id", "text_hash", "phrase"])

    path = scratch_path(spark, "phrases")
    docs.mapInArrow(name, "doc_id long, text_hash long, phrase long").write.parquet(path)
    named = spark.read.parquet(path)
    recurring = (named.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
                 .where("a < b").select("phrase"))
    to_find = (named.join(recurring, "phrase").groupBy("doc_id", "text_hash")
               .agg(F.collect_set("phrase").alias("phrases")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            words = split_words(chunk.column("text"))
            wanted = chunk.column("phrases").flatten().to_numpy().view(np.uint64)
            hits = occurrences(words, phrase_examples(words, wanted, phrase), phrase)
            n = len(words.start)
            near = np.zeros(n + 1, np.int64)
            np.add.at(near, np.maximum(hits + phrase - window, 0), 1)
            np.add.at(near, hits + 1, -1)
            start = np.flatnonzero((np.cumsum(near)[:n] > 0) & (_room(words) >= window))
            doc = words.doc[start]
            rows = pa.array(doc)
            yield pa.record_batch(
                [chunk.column("doc_id").take(rows), chunk.column("text_hash").take(rows),
                 pa.array((start - words.first[doc]).astype(np.int32)),
                 pa.array(window_hashes(words, window)[start].view(np.int64))],
                ["doc_id", "text_hash", "at", "words"])

    path = scratch_path(spark, "windows")
    (docs.join(to_find, ["doc_id", "text_hash"]).select("doc_id", "text_hash", "text", "phrases")
     .mapInArrow(windows, "doc_id long, text_hash long, at int, words long").write.parquet(path))
    compared = spark.read.parquet(path)
    first = compared.groupBy("words").agg(F.min("doc_id").alias("first"))
    return compared.join(first, "words").where("doc_id > first").select("doc_id", "text_hash", "at")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller ``doc_id`` has.

    Adds ``n_words`` and ``n_removed``. Texts that lose words have the others joined by one space;
    the rest stay as they are. Rows without ``doc_id`` or text are kept and never compared, and
    documents with the same ``doc_id`` don't count as earlier than one another. Other columns
    pass through.
    """
    windows = "_windows"
    while windows in docs.columns:
        windows += "_"
    gone = (repeated_windows(docs, window, phrase).groupBy("doc_id", "text_hash")
            .agg(F.collect_set("at").alias(windows))
            .withColumnsRenamed({"doc_id": "_doc", "text_hash": "_hash"}))
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    joined = docs.join(
        gone, (docs["doc_id"] == gone["_doc"]) & (text_tag(docs["text"]) == gone["_hash"]), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            texts = chunk.column("text")
            words = split_words(texts)
            gone = chunk.column(windows)
            per_doc = pc.fill_null(pc.list_value_length(gone), 0).to_numpy(zero_copy_only=False)
            at = gone.flatten().to_numpy() + np.repeat(words.first[:-1], per_doc)
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            covered = np.cumsum(change)[:-1] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
            rows = np.flatnonzero(removed)
            new = [b" ".join(words.data[words.start[i]:words.end[i]].tobytes()
                             for i in np.flatnonzero(~covered[a:b]) + a).decode()
                   for a, b in zip(words.first[rows], words.first[rows + 1])]
            source = np.arange(len(texts))
            source[rows] = len(texts) + np.arange(len(rows))
            text = pa.concat_arrays([texts, pa.array(new, texts.type)]).take(pa.array(source))
            columns = [text if c == "text" else chunk.column(c) for c in kept]
            yield pa.record_batch([*columns, pa.array(words.counts), pa.array(removed)],
                                  [*kept, "n_words", "n_removed"])

    schema = docs.select(*kept).schema.add("n_words", "long").add("n_removed", "long")
    return joined.select(*[docs[c] for c in kept], windows).mapInArrow(cut, schema)
