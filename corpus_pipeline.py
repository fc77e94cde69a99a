"""Prepare a document table for language-model training, stage by stage.

Each stage is a function of (spark, docs, data_dir). Its result is written
as Parquet and read back as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotwise.llm.decontaminate import drop_leaks, question_and_answer
from ballotwise.llm.exact_dedup import DigestIndex, find_exact_copies
from ballotwise.llm.language import identify_languages, learn_profiles
from ballotwise.llm.near_dedup import find_near_copies
from ballotwise.llm.packing import pack_documents
from ballotwise.llm.queries import word_tokenizer_path
from ballotwise.llm.rows import keep_documents
from ballotwise.sources.stages import new_run_dir, write_and_reload

#: A text that is less like every known language than this is no prose. Labelled documents
#: score 0.33 or more, their first two words alone 0.25; ten or more words of random letters
#: stay below 0.25, and so does a language without a profile.
LEAST_LANGUAGE_SCORE = 0.25


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that read like one of the table's languages."""
    # The documents may have columns with the names that the language step adds.
    names = [c if c == "text" else f"c{k}" for k, c in enumerate(docs.columns)]
    found = identify_languages(docs.toDF(*names), learn_profiles(docs), least_score=LEAST_LANGUAGE_SCORE)
    return found.select(names).toDF(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    found = find_exact_copies(docs, DigestIndex(spark, new_run_dir(spark, "digest-index")))
    return keep_documents(docs, found.where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_documents(docs, find_near_copies(docs).where("first"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return drop_leaks(docs, question_and_answer(benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2048 ids."""
    return pack_documents(docs, word_tokenizer_path())


STAGES = [
    ("language", known_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES[:-1]:
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
