"""Corpus operators against plain Python versions, and each pipeline stage on made-up documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linesmith.llm import decontaminate, language, maxent_lm, near_dedup, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("ab cd ef gh ij kl".split()) + str(pick.randrange(400)) for _ in range(n))


def test_language_scores_back_off_like_plain_python(spark):
    texts = [("en", "the house and the horse, 𝐚𝐛𝐜 once"), ("en", "The End and the house"),
             ("de", "das Haus und das Pferd"), ("de", "das Ende und " + "x" * 300 + "yz"), (None, "no label"), ("de", None)]
    model = language.train(spark.createDataFrame(
        [(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string"))
    words = {lang: Counter(w for k, t in texts if k == lang and t for w in re.findall(r"[^\W\d_]+", t.lower()))
             for lang in ("de", "en")}
    grams = {lang: Counter() for lang in words}
    for lang, counts in words.items():
        for word, n in counts.items():
            marked = f"^{word}$"
            for size in range(1, 5):
                for i in range(len(marked) - size + 1):
                    grams[lang][marked[i:i + size]] += n
    known = {lang: Counter({w: n for w, n in c.items() if n > 1}) for lang, c in words.items()}

    def logs(tables: dict[str, Counter], key: str) -> list[float] | None:
        keys = set().union(*tables.values())
        return [math.log((t[key] + 0.5) / sum(t[k] + 0.5 for k in keys)) for t in tables.values()] if key in keys else None

    def expected(word: str) -> list[float]:
        if whole := logs(known, word):
            return whole
        marked = f"^{word}$"
        for size in range(4, 0, -1):
            found = [x for i in range(len(marked) - size + 1) if (x := logs(grams, marked[i:i + size]))]
            if found:
                return [sum(c) / len(found) for c in zip(*found)]
        return [0.0, 0.0]

    assert model.languages == ["de", "en"]
    for word in ("the", "das", "house", "horses", "hound", "𝐛𝐜", "xyz", "q", "once", "qqqqe"):
        assert model.score(word).tolist() == pytest.approx(expected(word), abs=1e-4), word


def test_near_duplicate_classes_equal_all_pairs(spark):
    texts = []
    for i in range(240):
        pick, text = random.Random(i), prose(10_000 + i % 8, 90).split()
        for at in pick.sample(range(90), pick.randrange(6)):
            text[at] = f"own{i}" if pick.random() < 0.7 else "shared"
        texts.append(" ".join(text))
    shingles = []
    for text in texts:
        w, seen = text.split(), Counter()
        for run in zip(*(w[k:] for k in range(5))):
            seen[run] += 1
        shingles.append({(run, k) for run, n in seen.items() for k in range(n)})
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        shared = len(shingles[i] & shingles[j])
        if shared >= 0.8 * (len(shingles[i]) + len(shingles[j]) - shared):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    expected = {i: root(i) for i in range(len(texts))}
    assert 8 < len(set(expected.values())) < 200
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), TEXTS)).collect()
    assert {r.doc_id: r.class_id for r in got} == expected


def test_word_frequency_scores_equal_plain_python(spark):
    texts = ["The cat the hat", "", None, "a\tb\x0bC c", "unseen words the", "THE é É", "cat cat"]
    train = [True, True, True, True, False, True, False]
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for t in texts]
    counts = Counter(t for ts, learn in zip(tokens, train) if learn for t in ts)
    total, distinct = sum(counts.values()), len(counts)
    rows = maxent_lm.score_documents(spark.createDataFrame(
        list(zip(range(7), texts, train)), "doc_id long, text string, train boolean")).collect()
    assert len(rows) == 7
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own))


def test_symbols_and_repeated_lines_are_counted(spark):
    lines = "one #two* 3$ %\n\none #two* 3$ %\n \n&|<> end\none #two* 3$ %"
    docs = spark.createDataFrame([(1, lines), (2, "a b c d e f g h i"), (3, prose(1, 10)), (4, "x y z w v " * 4)], TEXTS)
    got = {r.doc_id: r for r in quality_rules.judge_documents(docs, docs).collect()}
    assert (got[1].n_symbols, got[1].n_dup_lines) == (16, 2)
    assert [got[i].base_failed for i in (2, 3, 4)] == [True, False, True]


def test_one_word_items_condemn_no_document(spark):
    docs = spark.createDataFrame([(1, prose(1, 50) + " Paris", 0), (2, prose(2, 30), 0), (3, None, 0)],
                                 TEXTS + ", _doc int")
    items = spark.createDataFrame([(1, "paris"), (2, prose(2, 30)), (3, None)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, items).collect()} == {(1, 1), (2, 2)}
    kept = decontaminate.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of made-up documents: a near copy, a repeated passage, a benchmark item and odd texts."""
    base = str(tmp_path_factory.mktemp("tables"))
    english, german = "the house and with of ", "das haus und mit von "
    near = prose(20, 200).split()
    near[50] = "changed"
    passage, item = prose(21, 70), prose(22, 25)
    texts = [english * 3 + prose(20, 200), english * 3 + " ".join(near), german * 2 + prose(23, 60) + " " + passage,
             english * 2 + prose(24, 90) + " " + passage, german * 2 + prose(25, 90) + " " + item, None, "12 34", "",
             german * 2 + prose(26, 3000)]
    rows = [(i, t, "de" if t and t.startswith("das") else "en", "s", len(t or ""), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _hash string")
    docs.write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


@pytest.mark.parametrize("name, kept", [
    ("language", {0, 1, 2, 3, 4, 8}), ("near duplicates", {0, 2, 3, 4, 5, 6, 7, 8}),
    ("repeated passages", set(range(9))), ("benchmark passages", set(range(9)) - {4}), ("packing", set(range(9)))])
def test_each_stage_keeps_what_it_should(spark, folder, name, kept):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    got = stage(spark, docs, folder)
    assert {r.doc_id for r in got.select("doc_id").collect()} == kept
    assert stage(spark, docs.limit(0), folder).count() == 0
    if name != "packing":
        assert got.columns == docs.columns
    if name == "repeated passages":
        changed = got.alias("g").join(docs.alias("d"), "doc_id").where("not g.text <=> d.text").select(
            "doc_id", F.expr("d.n_chars - g.n_chars > 200").alias("shorter"), F.expr("g.n_chars = length(g.text)"))
        assert {tuple(r) for r in changed.collect()} == {(1, True, True), (3, True, True)}


def test_the_pipeline_packs_what_all_stages_keep(spark, folder):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {0, 2, 3, 8}
