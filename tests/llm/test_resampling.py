"""Importance resampling against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from linesmith.llm.resampling import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, weight long, position int, n_words string"


def features(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(rows, target) -> dict:
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in rows:
        corpus.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(corpus.values()) + 10000, sum(wanted.values()) + 10000
    out, eligible = {}, []
    for doc, text, *_ in rows:
        n, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if n >= 20:
            eligible.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[:len(eligible) * 5 // 100], 1):
        out[doc][3] = rank
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    vocabulary = "The Cat sat ON größe 検索 x1 don't a-b end. É".split(" ")
    texts = [" ".join(pick.choice(vocabulary) for _ in range(pick.randrange(60))) for _ in range(300)]
    texts += [None, "", "\x00\x7f", "w" * 70 + " und " + "ß" * 90 + " Z", "same " * 30, "same " * 30, "long text " * 20_000]
    return [(i, t, 1, 2, "n") for i, t in enumerate(texts)]


def test_weights_scores_and_ranks_equal_plain_python(spark, rows):
    target = ["the cat sat", "größe 検索 x1 größe", None]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()}
    assert got == expected(rows, target)


def test_words_do_not_run_from_one_text_into_the_next(spark):
    docs = spark.createDataFrame([(i, "word", 1, 1, "") for i in range(50)], SCHEMA).coalesce(1)
    assert {r["n_features"] for r in resample(docs, docs).collect()} == {1}


def test_repeated_rows_null_ids_and_empty_tables(spark, rows):
    docs = spark.createDataFrame([*rows[:2], rows[0], (None, "a text", None, None, None)], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert resample(docs, empty).count() == 4
    assert resample(empty, docs).count() == 0
