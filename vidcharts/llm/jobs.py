"""Jobs over a folder of corpus tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcharts.llm import contamination, html, jaccard, language, licenses, lines, passages, pieces, quality, rules, vectors
from vidcharts.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fold(modulus: int):
    """A document's fold, for which a model learns from some documents and is measured on others."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(modulus))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score; every fifth document is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_quality_model(docs, labels.where(_fold(5) != 0))
    scored = quality.score_quality(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count and digests of its ids and of the text that they decode to."""
    return pieces.tokens_by_document(read_table(spark, data_dir, "documents"), tokenizer_file())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words stand in passages of benchmark items, and which items these are."""
    found = contamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit, ids = contamination.hit_words(), F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.size("hit_from") > 0).alias("contaminated")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document's notices name, and where the best-known phrases stand."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrase_at").cast("bigint").alias("n_base"), F.array_min("phrase_at").alias("first_word"), F.array_max("phrase_at").alias("last_word"),
        joined(F.col("phrase_labels")).alias("base_labels"), joined(F.concat("phrase_labels", "rule_labels")).alias("labels"), "score",
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a third of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language_model(docs.where(_fold(3) != 1))
    found = language.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each web page's main text and its length."""
    found = html.extract_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's number of near duplicates and its group; the group's smallest id is kept."""
    found = vectors.link_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies: runs of three words, nine tenths of them shared."""
    return jaccard.link_sets(read_table(spark, data_dir, "documents"), words=3, percent=90)


def passage_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that nearly repeat an earlier document's, with both places."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that came before, in it or in an earlier document, and how many lines went."""
    return lines.drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_deleted", "text")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measurements, and whether the quality rules keep it."""
    ledger = rules.rule_ledger(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", (~rules.passes(rules.BASE)).alias("base_failed"), rules.passes(rules.WEB_TEXT).alias("kept"), "failed"
    )
