"""Rule counts and a hashed n-gram likelihood ratio for every document, in DataFrame expressions only.

Two multinomials over hashed words and word pairs are fitted: one to trusted documents, one to the
whole corpus. A document's score is the mean log ratio of the two over its n-grams; text unlike
anything trusted scores well below zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: What the corpus adds to the trusted counts, as n-grams for each bucket: with little trusted text
#: the ratio stays near one.
PRIOR = 16
#: Lowest mean log ratio of a document that is kept.
THRESHOLD = -0.045
MIN_WORDS, MAX_REPEATED_PERCENT, REPEAT = 10, 20, 5
_SPACE = r"[\x20\x09-\x0D]+"


def _windows(hashes: Column, size: int) -> Column:
    """A hash of each run of ``size`` words."""
    last = F.size(hashes) - size
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))).otherwise(
        F.array().cast("array<bigint>"))


def _word_hashes(text: Column) -> Column:
    return F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), ""),
                       lambda w: F.xxhash64(w))


def _grams(hashes: Column) -> Column:
    """Buckets of all words and word pairs."""
    return F.transform(F.concat(hashes, _windows(hashes, 2)),
                       lambda h: F.shiftrightunsigned(h, 64 - BUCKET_BITS).cast("int"))


def _bucket_counts(docs: DataFrame, name: str) -> DataFrame:
    hashed = docs.select(_word_hashes(docs["text"]).alias("_h"))
    return (hashed.select(F.explode(_grams(F.col("_h"))).alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias(name)))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """A constant array: log of trusted over corpus share for each of the ``BUCKETS`` buckets."""
    corpus, good = _bucket_counts(docs, "corpus"), _bucket_counts(trusted, "trusted")
    counts = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
              .join(corpus, "bucket", "left").join(good, "bucket", "left")
              .select("bucket", (F.coalesce("corpus", F.lit(0)) + 0.5).alias("c"),
                      F.coalesce("trusted", F.lit(0)).alias("t")))
    rows = counts.agg(F.sum("c").alias("all_c"), F.sum("t").alias("all_t"),
                      F.sort_array(F.collect_list(F.struct("bucket", "c", "t"))).alias("rows"))
    prior = float(PRIOR * BUCKETS)
    ratios = rows.select(F.transform("rows", lambda r: F.round(F.log(
        (r["t"] * F.col("all_c") / r["c"] + prior) / (F.col("all_t") + prior)), 4)).alias("ratios"))
    text = ratios.select(F.array_join(F.col("ratios").cast("array<string>"), ",")).first()[0]
    return F.split(F.lit(text), ",").cast("array<double>")


def judge_documents(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rule counts and verdict for each row of ``docs``.

    ``trusted`` has a ``text`` column. Returns ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words within a run of five that occurs again
    in the document), ``base_failed``, ``kept`` and ``log_ratio`` (0 for a text without words, which
    fails the rules). A null text counts as empty; other columns are ignored.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], text.alias("_text")).select(
        "doc_id", _word_hashes(F.col("_text")).alias("_h"),
        F.length(F.regexp_replace("_text", _SPACE, "")).cast("long").alias("word_chars"),
        (F.size(F.split("_text", r"[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split("_text", "\n", -1), lambda line: F.length(F.btrim(
            line, F.lit(" \t\n\x0b\x0c\r"))) > 0).alias("_lines"))
    rows = rows.select("*", _windows(F.col("_h"), REPEAT).alias("_runs"))
    # Only texts in which a run recurs are sorted to find where.
    recurring = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.select("*", F.when(recurring, F.sort_array(F.transform(
        "_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))

    def same(i: Column, x: Column) -> Column:
        return F.coalesce(F.get(F.col("_sorted"), i)["h"] == x["h"], F.lit(False))

    rows = rows.select("*", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["i"])).alias("_at"))
    covered = F.aggregate(
        F.transform("_at", lambda x, i: F.least(F.lit(REPEAT), F.coalesce(
            F.get(F.col("_at"), i + 1) - x, F.lit(REPEAT)))), F.lit(0), lambda a, x: a + x)
    ratios = log_ratios(docs, trusted)
    rows = rows.select(
        "doc_id", F.size("_h").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.coalesce(F.try_divide(F.aggregate(_grams(F.col("_h")), F.lit(0.0),
                                            lambda a, b: a + F.get(ratios, b)),
                                F.greatest(2 * F.size("_h") - 1, F.lit(0))), F.lit(0.0)).alias("log_ratio"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"),
                       (~failed & (F.col("log_ratio") >= threshold)).alias("kept"), "log_ratio")
