"""Prepares a training corpus from the table ``documents``, stage by stage.

Each stage takes the documents that the one before it kept and is written to the
shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import decontamination, simhash_dedup, source_mix, suffix_dedup, toxicity
from shelfcast.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxic sentence go."""
    return toxicity.without_toxic(docs, toxicity.fitted_on_labels(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash_dedup.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Long strings that occur earlier in the corpus are cut out."""
    return suffix_dedup.with_repeats_removed(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark go."""
    return decontamination.without_overlaps(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources are mixed to their target weights."""
    return source_mix.mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("benchmark", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed corpus with the words that the mix takes of each document."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
