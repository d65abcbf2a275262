"""Each corpus operator applied to the tables of a folder, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linesmith.llm import (
    decontaminate, language, maxent_lm, near_dedup, packing, page_diff, quality_rules, resampling,
    site_quality, substring_dedup, token_files, warc,
)
from linesmith.session import scratch_path
from linesmith.sources.tables import read_table

END_ID = 1
#: Good documents that stand for trusted text; drawn by a hash of their id.
TRUSTED_DOCS = 30_000


def fold() -> Column:
    """A document's fold, 0 to 4."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read back, as counts and sums."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, base, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def pack(docs: DataFrame) -> DataFrame:
    """``docs`` packed with the word tokenizer."""
    return packing.pack_documents(docs, tokenizer_file(), END_ID)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    pieces = pack(read_table(spark, base, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def archived_captures(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to WARC archives, read back and assembled, one row per page."""
    path = scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, base, "pages"), path)
    captures = warc.assemble_captures(warc.read_records(spark, path))
    field = F.col("metadata.fields")
    return captures.select(
        field["page-id"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", field["payload-length"].cast("long")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        field["refers-to-page-id"].cast("long").alias("refers_to"))


def documents_without_repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 50-word passages that earlier documents have."""
    rows = substring_dedup.remove_repeated_passages(read_table(spark, base, "documents"))
    one_space = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(one_space, 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules and likelihood-ratio verdict for all documents."""
    docs = read_table(spark, base, "documents")
    good = (read_table(spark, base, "labels").where("quality = 1").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id")).limit(TRUSTED_DOCS))
    return quality_rules.judge_documents(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of all documents, learnt from four folds of five."""
    docs = read_table(spark, base, "documents")
    model = language.train(docs.where(fold() != 0))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class of all documents, named by its smallest id."""
    return near_dedup.near_duplicate_classes(read_table(spark, base, "documents")).select(
        "doc_id", "class_id")


def site_quality_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality verdict for all documents from their words and their site.

    The source stands for the host, and the language for the path within it.
    """
    docs = read_table(spark, base, "documents").select(
        "doc_id", "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    return site_quality.judge_sites(docs, read_table(spark, base, "labels"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document holds, as it stands or paraphrased."""
    return decontaminate.find_benchmark_items(
        read_table(spark, base, "documents"), read_table(spark, base, "benchmark")).select(
        "doc_id", "item_id", "item_words", "shared_words")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of all documents, learnt from four folds of five."""
    docs = read_table(spark, base, "documents").withColumn(
        "train", F.coalesce(fold() != 1, F.lit(True)))
    scores = maxent_lm.score_documents(docs)
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts; the best 5 % are drawn."""
    return resampling.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of all pages."""
    return page_diff.main_texts(read_table(spark, base, "pages"))
