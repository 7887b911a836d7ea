"""Finds the schedule route of a feed line by its signs, where codes don't match.

Names are compared as sets of words. To share enough words, two sets must share
one of their rarest, so only names that have such a word in common are compared:
frequent words like 'terminal' bring no pairs together."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")


def name_words(text: str | None) -> list[str]:
    """The distinct runs of letters and digits in a text, without case and diacritics."""
    plain = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.combining(c))
    return sorted(set(WORD.findall(plain.casefold())))


def words_of(text: Column) -> Column:
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(name_words)

    return words(text)


def rarest_words(names: DataFrame, frequency: DataFrame, least: float) -> DataFrame:
    """(key, words, word): the rarest words of each name, so many that any name similar enough has one of them among its own."""
    order = (names.select("key", "words", F.explode("words").alias("word")).join(frequency, "word").groupBy("key", "words")
             .agg(F.array_sort(F.collect_list(F.struct("n", "word"))).alias("by_rarity")))
    enough = F.floor((1 - least) * F.size("words") + 1e-9).cast("int") + 1
    return order.select("key", "words", F.explode(F.slice("by_rarity", F.lit(1), enough)).alias("r")).select("key", "words", "r.word")


def suggest_routes(lines: DataFrame, routes: DataFrame, least: float = 0.5) -> DataFrame:
    """(line_code, route_id, similarity) of every line and route whose names share enough words.

    The words of both signs of a line are compared with those of the route's long
    name: words in common, divided by words in either. A line's best pair of
    signs counts. Names without words resemble nothing. `least` is above 0."""
    signs = lines.where("line_code is not null").select("line_code", "origin_sign", "destination_sign").distinct()
    feed = signs.select(F.col("line_code").alias("key"), words_of(F.concat_ws(" ", "origin_sign", "destination_sign")).alias("words")).distinct()
    named = routes.select(F.col("route_id").alias("key"), words_of(F.col("route_long_name")).alias("words"))
    frequency = feed.unionByName(named).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    a, b = (rarest_words(names, frequency, least).withColumnsRenamed({"key": key, "words": words})
            for names, key, words in ((feed, "line_code", "signs"), (named, "route_id", "name")))
    pairs = a.join(b, "word").select("line_code", "signs", "route_id", "name").distinct()
    common = F.size(F.array_intersect("signs", "name"))
    return (pairs.withColumn("similarity", common / (F.size("signs") + F.size("name") - common)).where(F.col("similarity") >= least)
            .groupBy("line_code", "route_id").agg(F.max("similarity").alias("similarity")))
