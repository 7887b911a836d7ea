"""Corpus jobs over a folder of tables: each is job(spark, tables_folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import (decontaminate, filter_audit, hamming_search, language_id, language_model, licences, line_templates,
                             mixing, sequence_packing, simhash_dedup, token_counts, warc_packages)
from transitlake.plans.workspace import run_folder
from transitlake.sources.tables import read_table


def fold(parts: int) -> Column:
    """A document's fold for training and held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return simhash_dedup.near_duplicate_groups(read_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds out of four."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    told = language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return told.select("doc_id", "held_out", "lang_pred", "score")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without the lines that earlier ones have."""
    return line_templates.drop_recurring_lines(read_table(spark, root, "documents")).select("doc_id", "text")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that every source has the same share, in random order."""
    return mixing.mix_sources(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item that it leaks."""
    return decontaminate.leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under a model of six folds out of seven."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "lm.n_tokens", "lm.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                         "lm.base_score", "lm.score")


def token_counts_per_document(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, counted in flat token files."""
    return token_counts.tokens_per_document(read_table(spark, root, "documents"), run_folder(spark, "token_files"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the archive packages tells it."""
    pages = read_table(spark, root, "pages")
    records = warc_packages.read_packages(warc_packages.write_packages(pages, run_folder(spark, "archive")))
    page = lambda column: F.nullif(F.regexp_replace(column, "^urn:x-page:", ""), F.lit("")).cast(pages.schema["page_id"].dataType)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every twentieth one."""
    return hamming_search.nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the documents that is a licence notice, with its family."""
    return licences.find_notices(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return sequence_packing.pack_documents(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five filters remove from each language, in every order, and how many good and toxic documents go with it."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = filter_audit.document_failures(docs, run_folder(spark, "filter_interactions"))
    fails = {letter: F.col("fails")[name] for letter, name in zip("ABCDE", ["few_words", "repetitive", "capitals", "symbols", "copy"])}
    return filter_audit.audit_filters(judged.join(labels, F.col("doc.doc_id") == labels["doc_id"], "left"), fails, F.col("doc.lang"),
                                      {"good": F.col("good"), "toxic": F.col("toxic")})
