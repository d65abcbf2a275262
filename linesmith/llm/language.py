"""Language identification by known words first, then by ever shorter character n-grams.

The model holds how often each language uses the words that it repeats, and the n-grams of all its
words. A word that the model knows is scored by its log frequency in each language. Any other word is scored
by its 4-character n-grams, by 3-character ones if none of those is known, and so on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesmith.llm.words import HashIndex, split_words, text_chunks
from linesmith.session import scratch_path

#: Training documents per language; beyond that, a share of them is drawn by a hash of ``doc_id``.
TRAINING_DOCS = 3_000
#: A word is known if a language has it at least this often in training.
LEAST_COUNT = 2
LONGEST = 4
UNKNOWN = "und"
#: The evidence of a longer text is scaled down to this many words, so scores stay comparable.
SCORED_WORDS = 30
_REMEMBERED = 1_000_000
_RUN = re.compile(r"[^\W\d_]+")


class Frequencies:
    """Log frequency of each key in each language, with half an occurrence for none."""

    def __init__(self, rows: list[tuple[str, str, int]], languages: list[str]):
        place = {lang: i for i, lang in enumerate(languages)}
        self.row: dict[str, int] = {}
        at = [(self.row.setdefault(key, len(self.row)), place[lang]) for key, lang, _ in rows]
        counts = np.full((len(self.row), len(languages)), 0.5)
        if at:
            np.add.at(counts, tuple(np.array(at).T), [n for *_, n in rows])
        self.logs = np.log(counts / np.maximum(counts.sum(axis=0), 1)).astype(np.float32)

    def of(self, keys: list[str]) -> np.ndarray:
        """Log frequencies of those keys that are known."""
        return self.logs[[r for k in keys if (r := self.row.get(k)) is not None]]


@dataclass
class LanguageModel:
    """How often each language uses whole ``words`` and the ``ngrams`` in them."""

    languages: list[str]
    words: Frequencies
    ngrams: Frequencies
    #: Scores of the words met so far in this process.
    index: HashIndex = field(default_factory=HashIndex, repr=False)
    scores: np.ndarray | None = field(default=None, repr=False)

    def score(self, word: str) -> np.ndarray:
        """Log score of a lower-case word in each language."""
        known = self.words.of([word])
        if len(known):
            return known[0]
        marked = f"^{word}$"
        for n in range(LONGEST, 0, -1):
            found = self.ngrams.of([marked[i:i + n] for i in range(len(marked) - n + 1)])
            if len(found):
                return found.sum(axis=0) / len(found)
        return np.zeros(len(self.languages))

    def _entry(self, word: str) -> np.ndarray:
        """Scores of a word as it stands in a text, and whether it has a letter."""
        runs = _RUN.findall(word.lower())
        total = sum(map(self.score, runs), np.zeros(len(self.languages)))
        return np.append(total, any(map(str.isalpha, word)))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; ``und`` and 0 if it has no letter."""
        words = split_words(texts)
        hashes = words.hashes()
        if self.scores is None or self.index.size > _REMEMBERED:
            self.index, self.scores = HashIndex(), np.zeros((0, len(self.languages) + 1), np.float32)
        row = self.index.find(hashes)
        new = np.flatnonzero(row < 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            learnt = np.array([self._entry(words.text(i)) for i in new[at]], np.float32)
            self.scores = np.concatenate([self.scores, learnt])
            self.index.add(distinct)
            row[new] = self.index.find(hashes[new])
        sums = np.zeros((len(texts), len(self.languages) + 1))
        filled = np.flatnonzero(words.counts)
        if len(filled):
            sums[filled] = np.add.reduceat(self.scores[row], words.first[filled], axis=0, dtype=float)
        total, lettered = sums[:, :-1], sums[:, -1]
        total = total * np.minimum(1, SCORED_WORDS / np.maximum(lettered, 1))[:, None]
        total -= total.max(axis=1, keepdims=True)
        share = 1 / np.exp(total).sum(axis=1)
        best = [self.languages[i] if n else UNKNOWN for i, n in zip(total.argmax(axis=1), lettered)]
        return best, np.where(lettered > 0, share, 0.0)


def train(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows without either are skipped.

    Up to about ``training_docs`` documents per language are used, drawn by a hash of ``doc_id`` and
    text, which bounds the model: it has all n-grams of their words and every word found again.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], Frequencies([], []), Frequencies([], []))
    share = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(min(1, training_docs / n)))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    path = scratch_path(spark, "language-words")
    (docs.where(draw < share[F.col("lang")])
     .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
     .where("word != ''").groupBy("word", "lang").agg(F.count("*").alias("n")).write.parquet(path))
    words = spark.read.parquet(path)
    marked = F.concat(F.lit("^"), "word", F.lit("$"))
    # A look-ahead finds overlapping runs in one pass; half of a surrogate pair starts none.
    runs = [F.regexp_extract_all(marked, F.lit(r"(?=(\P{Cs}{%d}))" % n), F.lit(1)) for n in range(1, LONGEST + 1)]
    ngrams = (words.select(F.explode(F.flatten(F.array(*runs))).alias("ngram"), "lang", "n")
              .groupBy("ngram", "lang").agg(F.sum("n").alias("n")))
    known = words.where(F.col("n") >= LEAST_COUNT).select("word", "lang", "n")
    return LanguageModel(languages, *(Frequencies([tuple(r) for r in rows.collect()], languages)
                                      for rows in (known, ngrams)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole text alone.

    A null text and one without letters get ``und`` and 0, as does every text if the model has no
    language. Columns of these two names are replaced; others pass through.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            if shared.value.languages:
                languages, scores = shared.value.predict(chunk.column("text"))
            else:
                languages, scores = [UNKNOWN] * chunk.num_rows, np.zeros(chunk.num_rows)
            yield pa.record_batch([*chunk.columns, pa.array(languages, pa.string()), pa.array(scores)],
                                  [*kept, "lang_pred", "score"])

    schema = docs.select(*kept).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*kept).mapInArrow(predict, schema)
