"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, documents, folder of tables) and returns what it keeps.  Between
stages the rows are stored as Parquet and read again, so a stage never repeats earlier work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.common import read_rows
from clientele.llm.language import UNKNOWN, fit_languages, label_languages
from clientele.llm.leaks import drop_leaks
from clientele.llm.lines import drop_shared_lines
from clientele.llm.pieces import encode_texts, read_model, token_array
from clientele.llm.simhash import simhash_groups
from clientele.session import job_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without any text in a language; the others keep all columns.

    A text with letters stays, also if no document has a label to learn languages from.
    """
    labelled = label_languages(docs, "text", fit_languages(docs, "text", "lang"))
    return labelled.where((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(*docs.columns)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes lines that an earlier document holds; n_chars follows the text."""
    kept = drop_shared_lines(docs, "doc_id", "text").drop("lines_removed")
    return kept.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    groups = simhash_groups(docs, "doc_id", "text", words=3, distance=3)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_leaks(docs, "doc_id", "text", read_rows(spark, folder, "benchmark"), "item_id", "text").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_texts(docs.select("doc_id", "text"), "text", read_model())
    return encoded.select("doc_id", "n_tokens", token_array("token_ids").alias("tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", cut_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; every stage's rows stay in the shared folder."""
    docs, place = read_rows(spark, folder, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(place, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
