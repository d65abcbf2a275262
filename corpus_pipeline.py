"""Training-corpus pipeline: from raw documents to packed sequences.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result to the
shared checkpoint folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm import decontaminate, language, near_dedup, queries, substring_dedup
from linesmith.session import scratch_path
from linesmith.sources.tables import read_table

#: Documents whose language is less certain than this are rejected.
LEAST_LANGUAGE_SCORE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with text in a language that the corpus labels, learnt from its labelled ones."""
    rows = language.identify(docs, language.train(docs))
    return rows.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
                      ).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_dedup.keep_one_of_each(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages of earlier ones; those of which nothing is left go.

    ``n_chars`` is counted anew where the text changed.
    """
    rows = substring_dedup.remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, base, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences, one row per piece of a document, with its token ids."""
    return queries.pack(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", fresh_passages),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
