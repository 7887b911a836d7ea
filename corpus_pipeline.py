"""The training-corpus pipeline: documents in, a clean and mixed corpus out.

Each stage takes (spark, docs, tables_folder) and returns a DataFrame. `run`
writes every stage's result as Parquet and gives the next stage what it reads
back, so a lost executor costs a stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import decontaminate, language_id, line_templates, mixing, simhash_dedup
from transitlake.llm.storage import saved
from transitlake.plans.workspace import run_folder
from transitlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told, by a model learned from those that are labelled."""
    return language_id.with_known_language(docs, language_id.train(docs))


def distinct_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that earlier ones have, their character counts brought up to date."""
    return line_templates.drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash_dedup.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that leak no benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, root, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that every source has the same share, in random order."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table `documents` of the folder `root`."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"{folder}/{name}")
    return docs
