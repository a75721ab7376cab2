"""Turn raw documents into training tokens: filter by language, delete repeats and test items, then encode.

`STAGES` lists the stages in order.  Each takes the session, the documents that
the stage before it kept and the data folder, and returns a table of the same
columns, but for the last one, which returns tokens.  `run` applies them all and
keeps each result as Parquet in the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidcharts.llm.contamination import find_passages
from vidcharts.llm.jaccard import link_sets
from vidcharts.llm.jobs import tokenizer_file
from vidcharts.llm.language import fit_language_model, identify_language
from vidcharts.llm.lines import drop_repeated_lines
from vidcharts.llm.pieces import encode_and_decode
from vidcharts.session import work_dir
from vidcharts.sources.tables import read_table

#: A document is of its language if that one takes at least this share of the belief.
LEAST_SURE = 0.5
#: A benchmark item counts as leaked if at least so many of its words stand in a row.
LEAKED_WORDS = 10


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one struct beside its key and text, so that no new column can clash with it."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no labelled language fits clearly."""
    found = identify_language(_packed(docs), fit_language_model(docs), keep=["document"])
    return found.where(F.col("score") >= LEAST_SURE).select("document.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines that came before, in the document or an earlier one; documents left without text go."""
    left = drop_repeated_lines(_packed(docs)).where("n_deleted = 0 or trim(text) <> ''")
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("bigint")}
    return left.select(*(new[c].alias(c) if c in new else F.col(f"document.`{c}`") for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, keep the one with the smallest id."""
    copies = link_sets(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(_packed(docs), read_table(spark, sf_dir, "benchmark"), length=LEAKED_WORDS, keep=["document"])
    leaked = F.exists(F.arrays_zip("hit_from", "hit_to"), lambda x: x["hit_to"] - x["hit_from"] >= LEAKED_WORDS)
    return found.where(~leaked).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    return encode_and_decode(docs, tokenizer_file(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", delete_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the tokens."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(os.path.join(folder, name))
        docs = spark.read.parquet(os.path.join(folder, name))
    return docs
