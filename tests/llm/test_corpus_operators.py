"""Corpus operators on small rows, against brute force, exact round trips or held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesmith.llm import (
    decontaminate, language, maxent_lm, near_dedup, packing, quality_rules, site_quality,
    substring_dedup, token_codec, token_files, warc,
)
from linesmith.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, text_hash string, _gone int"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("ab cd ef gh ij kl".split()) + str(pick.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    long = prose(1, 300)
    near = long.split()
    near[40] = near[200] = "changed"
    return [long, long, " ".join(near), prose(2, 80) + "\n" + " ".join(long.split()[100:170]), None, "",
            " \t\r\n", "x", "x" * 5000, "a b c d e f " * 30, prose(3, 20_000), "Ünïcode 検索 ß\x1fend"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows: nulls, repeats, and columns named like the operators' own."""
    rows = [(i, t, "en", "h", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[0], None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_quality_rules_count_like_plain_python(docs, empty):
    rows = quality_rules.judge_documents(docs, docs).collect()
    expected = Counter()
    for row in docs.collect():
        text, w = row.text or "", words(row.text)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)} if len(w) < 5000 else ()
        lines = [x for x in text.split("\n") if words(x)]
        expected[row.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                 len(lines) - len(set(lines)), len(again)] += 1
    assert Counter(tuple(r[:6]) for r in rows) == expected
    assert all(not r.kept for r in rows if r.base_failed)
    assert quality_rules.judge_documents(empty, empty).count() == 0


def test_language_of_held_out_texts(spark, empty):
    vocabulary = {"en": "the and house with", "de": "und der haus mit"}
    rows = [(i, " ".join(random.Random(i).choices(vocabulary[lang].split(), k=20)), lang, None, None)
            for i, lang in enumerate(["en", "de"] * 20)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    odd = [(1, "Haus und Mit", None, None, 1), (2, None, None, None, 1), (3, "12 !?", None, None, 1),
           (4, "housewith", None, None, 1)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(odd, SCHEMA), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["de", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.identify(empty, language.train(empty)).count() == 0


def test_near_duplicates_form_one_class(docs, empty):
    rows = near_dedup.near_duplicate_classes(docs).collect()
    classes = {r.doc_id: r.class_id for r in rows if r.doc_id is not None}
    assert len(rows) == docs.count()
    assert [classes[i] for i in range(8)] == [0, 0, 0, 3, None, 5, 6, 7]
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_a_large_group_of_near_copies_stays_together(spark):
    base = prose(5, 120).split()
    copies = []
    for i in range(150):
        copy = list(base)
        copy[i % 120] = f"edit{i}"
        copies.append((i, " ".join(copy), None, None, None))
    rows = near_dedup.near_duplicate_classes(spark.createDataFrame(copies, SCHEMA)).collect()
    assert {r.class_id for r in rows} == {0}


def test_a_word_added_to_a_short_text_keeps_it_similar(spark):
    texts = []
    for i in range(20):
        text = prose(800 + i, 8)
        texts += [text, text + " more" if i % 2 else "more " + text]
    rows = near_dedup.near_duplicate_classes(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i // 2 * 2 for i in range(40)}


def test_similar_texts_of_one_template_are_linked(spark):
    """Two texts each change the same three places; other texts share one of them at most."""
    template, texts = prose(6, 200).split(), []
    for i in range(2 * 169):
        x, y = divmod(i // 2, 13)
        text = list(template)
        for place in (x, 13 + y, 26 + (x + y) % 13):
            text[5 * place + 4] = f"own{i}at{place}"
        texts.append(" ".join(text))
    rows = near_dedup.near_duplicate_classes(spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i // 2 * 2 for i in range(2 * 169)}


def test_a_text_is_not_paired_with_parts_of_it_that_differ_too_much(spark):
    """Of the parts, each four fifths of the text, only the unchanged one is similar to it."""
    whole = prose(7, 200).split()
    texts = [whole, whole[:166]]
    for i in range(20):
        part = whole[:166] if i % 2 else whole[34:]
        texts.append([*part[:50 + i], f"own{i}", *part[51 + i:100 + i], f"other{i}", *part[101 + i:]])
    rows = spark.createDataFrame([(i, i, " ".join(text)) for i, text in enumerate(texts)],
                                 "text_hash long, class long, text string")
    pairs = near_dedup._remaining(rows.select("text_hash", "class"), rows.select("text_hash", "text")).collect()
    assert [p.a for p in pairs if p.b == 0] == [1]


def test_repeated_passages_go(docs, empty):
    first: dict[tuple, int] = {}
    rows = docs.collect()
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - 49 if r.doc_id is not None else 0):
            first[tuple(w[i:i + 50])] = min(first.get(tuple(w[i:i + 50]), r.doc_id), r.doc_id)
    expected = []
    for r in rows:
        w, gone = words(r.text), set()
        for i in range(len(w) - 49 if r.doc_id is not None else 0):
            if first[tuple(w[i:i + 50])] < r.doc_id:
                gone.update(range(i, i + 50))
        expected.append((r.doc_id, len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    got = substring_dedup.remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert sorted(map(str, expected)) == sorted(
        str((r.doc_id, r.n_words, r.n_removed, words(r.text))) for r in got.collect())
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_archives_come_back_whole(spark):
    page = "<p>made-up page é</p>" * 10
    rows = [(3, "http://a/3", page), (1, "http://a/1", page), (2, None, None), (4, "http://a/4", "short"),
            (5, "http://a/ 5", "short"), (None, "http://a/n", page), (6, "u", "x\r\n\r\nWARC/1.1\r\n" * 99)]
    path = scratch_path(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {c.metadata.fields.get("page-id"): c for c in warc.assemble_captures(warc.read_records(spark, path)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        c = got[None if page_id is None else str(page_id)]
        revisit = html == page and page_id != 1
        assert c.response.record_type == ("revisit" if revisit else "response")
        assert c.metadata.fields.get("refers-to-page-id") == ("1" if revisit else None)
        assert c.response.payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert revisit or bytes(c.response.payload) == (html or "").encode()
        assert c.request is not None


@pytest.mark.parametrize("ids", [[], [5], [7] * 3000, list(range(900)) * 4,
                                 np.random.default_rng(1).zipf(1.3, 20_000) % 900])
def test_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert np.array_equal(token_codec.decode(token_codec.encode(ids, 900), len(ids), 900), ids)


def test_coder_learns_what_follows_two_ids():
    ids = [1, 2]
    while len(ids) < 40_000:
        ids.append((3 * ids[-1] + 5 * ids[-2] + 1) % 31)
    ids = np.array(ids, np.uint32)
    coded = token_codec.encode(ids, 900)
    assert len(coded) < len(ids) / 8  # their counts alone would take five bits an id
    assert np.array_equal(token_codec.decode(coded, len(ids), 900), ids)


def library_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, 1]


def test_token_files_round_trip(spark, docs, empty):
    path = scratch_path(spark, "test-tokens")
    token_files.write_token_files(docs, path, TOKENIZER, 1)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, 12)]
    expected = {r.doc_id: library_ids(r.text) for r in docs.collect()}
    place = 0
    for r in rows:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (place, expected[r.doc_id])
        place += len(expected[r.doc_id])


def test_pieces_cover_documents_and_fill_sequences(docs, empty):
    rows = packing.pack_documents(docs, TOKENIZER, 1).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window))
    for pieces in sequences.values():
        place = 0
        for offset, length, window in sorted(pieces):
            assert offset == place
            place += length
        assert place <= window
    total = sum(len(library_ids(r.text)) for r in docs.collect())
    assert sum(r.length for r in rows) == total
    long = sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in rows if r.doc_id == 10)
    assert sum((ids for _, ids in long), []) == library_ids(docs.where("doc_id = 10").first().text)
    assert packing.pack_documents(empty, TOKENIZER, 1).count() == 0


def test_packing_leaves_little_open():
    lengths = np.random.default_rng(0).integers(1, 5000, 2000)
    p = packing.pack_lengths(lengths)
    assert p["window"].sum() - lengths.sum() < 2 * 2048


def test_site_quality_finds_marked_documents(spark, empty):
    marks = ["zonk", "blarg", "fnord"]  # made-up insults
    rows = [(i, prose(i, 40) + (" " + " ".join(marks) if i % 5 == 0 else ""), f"host{i % 2}") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None)], "doc_id long, text string, host string").withColumn(
        "path", F.lit(None).cast("string"))
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.kept for r in site_quality.judge_sites(docs, labels).collect()}
    assert len(got) == 601
    assert sum(got[i] == (i % 5 != 0) for i in range(400, 600)) >= 198
    assert site_quality.judge_sites(docs, labels.limit(0)).where("kept").count() == 601


def test_benchmark_items_are_found_paraphrased_too(spark):
    items = [(i, prose(100 + i, 30)) for i in range(20)] + [(90, None), (91, " ")]
    changed = items[3][1].split()
    del changed[5], changed[11]
    texts = [(1, prose(7, 500) + " " + items[2][1].upper() + " " + prose(8, 90)), (2, " ".join(changed)),
             (3, prose(9, 2000)), (4, None), (5, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 2), (2, 3)}
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_of_frequent_words_are_found(spark):
    common = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(240):
        shuffled = random.Random(i).sample(common, 60)
        texts.append((i, " ".join(shuffled * 2)))
    item = " ".join(random.Random(999).sample(common, 24))
    texts[7] = (7, texts[7][1] + " " + item + " " + texts[8][1])
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = decontaminate.find_benchmark_items(
        docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.shared_words) for r in got] == [(7, 24)]


def test_short_benchmark_items_are_found_in_long_texts(spark):
    items = [(i, prose(500 + i, 1 + i % 9)) for i in range(45)]
    texts = [(i, f"{prose(600 + i, 40 + i)} {item} {prose(700 + i, 60)}") for i, item in items]
    got = decontaminate.find_benchmark_items(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    whole = {(r.doc_id, r.item_id) for r in got if r.shared_words == r.item_words}
    assert {(i, i) for i, _ in items} <= whole


def test_language_model_beats_word_frequencies(spark, docs, empty):
    rows = [(i, " ".join(["ga bu", "zo meu"][k % 2] for k in range(i % 7 + 20)), i % 4 != 0) for i in range(200)]
    scores = maxent_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, train boolean"))
    held_out = scores.where("not train").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]
    odd = maxent_lm.score_documents(docs.withColumn("train", F.lit(False))).collect()
    assert len(odd) == docs.count() and all(r.n_known == 0 and np.isfinite(r.score) for r in odd)
    assert maxent_lm.score_documents(empty.withColumn("train", F.lit(True))).count() == 0


def test_one_of_each_class_with_clashing_column_names(spark, texts):
    rows = [(i, t, 1, "h") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, _doc int, _hash string")
    kept = near_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    # text 1 is a copy of text 0, and text 2 differs from it in two words of 300
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, *range(4, len(texts))]
