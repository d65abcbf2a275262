"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class in context times that of the word within its class.
Classes follow from the word's last letters. The class model is a softmax over hashed features of
the words before: the last one, the last two together, and the one before last alone (a skip
feature). Within a class, known words share by frequency what unknown words leave, and these get the
share of training tokens that occurred only once.

Training goes over all training documents in a few rounds. In each round every task starts from the
current weights, takes gradient steps over its documents, and sends its weights; their mean starts
the next round. Scoring needs the count of every word in its documents, and a corpus has too many
words for one process. Documents are therefore grouped into portions, and each portion gets the
counts of its own words only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.words import HashIndex, Words, hash_spans, mix, split_words, text_chunks
from linesmith.session import scratch_path

FEATURE_BITS, CLASSES, ROUNDS = 14, 32, 2
BATCH_TOKENS, RATE = 1 << 16, 0.5
#: Text bytes of a portion.
PORTION_BYTES = 48 << 20
_SUM_PARTS = 16
_END = np.uint64(3)  # stands for the end of a text; class 0 is its own


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, an end token after each text, and where each text begins."""
    words = split_words(texts)
    data = words.data | ((words.data >= 65) & (words.data <= 90)).astype(np.uint8) << 5
    words = Words(data, words.start, words.end, words.first)
    tails = hash_spans(data, np.maximum(words.end - 2, words.start), words.end)
    kinds = (1 + tails % np.uint64(CLASSES - 1)).astype(np.int8)
    ends = words.first[1:]
    return (np.insert(words.hashes(), ends, _END), np.insert(kinds, ends, 0),
            words.first + np.arange(len(words.first)))


def _features(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Three feature rows for each token, from the two tokens before it in its text."""
    before = np.zeros((2, len(tokens)), np.uint64)
    before[0, 1:], before[1, 2:] = tokens[:-1], tokens[:-2]
    begins = first[:-1]
    before[:, begins] = 1
    before[1, np.minimum(begins + 1, len(tokens) - 1)] = 1
    last, older = before
    both = mix(last * np.uint64(3) + older)
    return np.stack([(mix(x + np.uint64(k)) >> np.uint64(64 - FEATURE_BITS)).astype(np.uint16)
                     for k, x in enumerate((last, both, older))])


def _log_classes(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Log probability of each class for each token."""
    scores = weights[features[0]] + weights[features[1]] + weights[features[2]]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _descend(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, kinds: np.ndarray) -> None:
    """One gradient step with a step size for each weight."""
    error = np.exp(_log_classes(weights, features))
    error[np.arange(len(kinds)), kinds] -= 1
    gradient = np.zeros_like(weights)
    for feature in features:
        order = np.argsort(feature, kind="stable")
        rows, at = np.unique(feature[order], return_index=True)
        gradient[rows] += np.add.reduceat(error[order], at, axis=0)
    gradient /= len(kinds)
    squares += gradient ** 2
    weights -= RATE * gradient / (np.sqrt(squares) + 1e-6)


def train_classes(docs: DataFrame) -> np.ndarray:
    """Weights of the class model, learnt from all texts of ``docs`` (null: empty)."""
    shape = (1 << FEATURE_BITS, CLASSES)
    weights = np.zeros(shape, np.float32)
    sc = docs.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = sc.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, squares, seen = shared.value.copy(), np.zeros(shape, np.float32), 0
            for chunk in text_chunks(batches, "text"):
                tokens, kinds, first = _tokens(chunk.column("text"))
                features = _features(tokens, first)
                for i in range(0, len(tokens), BATCH_TOKENS):
                    _descend(own, squares, features[:, i:i + BATCH_TOKENS], kinds[i:i + BATCH_TOKENS])
                seen += len(tokens)
            if seen:
                parts = [(p * seen).tobytes() for p in np.split(own.astype(np.float64), _SUM_PARTS)]
                yield pa.record_batch([pa.array(range(_SUM_PARTS), pa.int32()), pa.array([seen] * _SUM_PARTS),
                                       pa.array(parts, pa.binary())], ["part", "n", "weights"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, list] = {}
            for row in (r for b in batches for r in b.to_pylist()):
                total = sums.setdefault(row["part"], [0, 0.0])
                total[0] += row["n"]
                total[1] = total[1] + np.frombuffer(row["weights"])
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([n for n, _ in sums.values()], pa.int64()),
                                   pa.array([w.tobytes() for _, w in sums.values()], pa.binary())],
                                  ["part", "n", "weights"])

        schema = "part int, n long, weights binary"
        share = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn).select("text")
        parts = share.mapInArrow(learn, schema).repartition(_SUM_PARTS, "part").mapInArrow(add, schema).collect()
        if parts:
            weights = np.concatenate([np.frombuffer(p["weights"]) / p["n"] for p in sorted(
                parts, key=lambda p: p["part"])]).reshape(shape).astype(np.float32)
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``, boolean ``train``; null text: empty).

    Learns from the rows with ``train``. Returns ``doc_id``, ``train``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word frequencies) and ``score`` (that under the model). Letter case A-Z doesn't
    matter; other columns are ignored. Without training rows every token is unknown.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "train")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = size // PORTION_BYTES + 1
    docs = docs.withColumn("portion", F.pmod(F.xxhash64("doc_id", "text"), F.lit(portions)))
    weights = train_classes(docs.where("train"))

    def count(table: pa.Table) -> pa.Table:
        words, kinds, counts = [], [], []
        for chunk in text_chunks(table.to_batches(), "text"):
            tokens, kind, first = _tokens(chunk.column("text"))
            train = np.repeat(chunk.column("train").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
            word, at, which = np.unique(tokens, return_index=True, return_inverse=True)
            words.append(word)
            kinds.append(kind[at])
            counts.append(np.bincount(which[train], minlength=len(word)))
        word, at, which = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
        n = np.bincount(which, np.concatenate(counts), len(word)).astype(np.int64)
        return pa.table({"portion": np.full(len(word), table["portion"][0].as_py()),
                         "word": word.view(np.int64), "kind": np.concatenate(kinds)[at].astype(np.int32), "n": n})

    path = scratch_path(spark, "portion-words")
    docs.groupBy("portion").applyInArrow(count, "portion long, word long, kind int, n long").write.parquet(path)
    by_portion = spark.read.parquet(path)
    path = scratch_path(spark, "word-counts")
    (by_portion.groupBy("word", "kind").agg(F.sum("n").alias("count")).where("count > 0").write.parquet(path))
    counts = spark.read.parquet(path)
    once, all_tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES), 0
    for kind, n, ones, words in counts.groupBy("kind").agg(
            F.sum("count"), F.count_if(F.col("count") == 1), F.count("*")).collect():
        all_tokens[kind], once[kind], distinct = n, ones, distinct + words
    train_tokens = int(all_tokens.sum())
    # Unknown words get at least half a token's share; the end of a text is always known.
    unknown = np.minimum((once + 0.5) / (all_tokens + 1), 0.999)
    unknown[0] = 1e-9 if all_tokens[0] else 0.999
    shared = spark.sparkContext.broadcast((weights, np.maximum(all_tokens, 1), unknown))

    def score(table: pa.Table, own: pa.Table) -> pa.Table:
        weights, per_class, unknown = shared.value
        index = HashIndex()
        index.add(own["word"].to_numpy().view(np.uint64))
        known = np.append(own["count"].to_numpy(), 0)
        out = []
        for chunk in text_chunks(table.to_batches(), "text"):
            tokens, kinds, first = _tokens(chunk.column("text"))
            n = known[index.find(tokens)]
            features = _features(tokens, first)
            model = np.where(n > 0, np.log(np.maximum(n, 1) / per_class[kinds] * (1 - unknown[kinds])),
                             np.log(unknown[kinds]))
            for i in range(0, len(tokens), BATCH_TOKENS):
                part = kinds[i:i + BATCH_TOKENS]
                model[i:i + BATCH_TOKENS] += _log_classes(weights, features[:, i:i + BATCH_TOKENS])[
                    np.arange(len(part)), part]
            base = np.log10((n + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
            begins = first[:-1]
            out.append(pa.record_batch(
                [chunk.column("doc_id"), chunk.column("train"), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(n > 0, begins, dtype=np.int64)),
                 pa.array(np.full(chunk.num_rows, train_tokens)), pa.array(np.add.reduceat(base, begins)),
                 pa.array(np.add.reduceat(model, begins) / np.log(10))], names))
        return pa.Table.from_batches(out, schema) if out else schema.empty_table()

    names = ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.bool_(), *[pa.int64()] * 3, *[pa.float64()] * 2])))
    needed = by_portion.select("portion", "word").join(counts.select("word", "count"), "word")
    return (docs.withColumn("doc_id", F.col("doc_id").cast("long")).groupBy("portion")
            .cogroup(needed.groupBy("portion")).applyInArrow(
                score, "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, "
                       "base_score double, score double"))
