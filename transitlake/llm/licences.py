"""Licence notices in documents, by a trained paragraph classifier.

A sparse multinomial logistic regression over one- and two-word n-grams says
which licence family a paragraph belongs to, or none. It learns from the
notices below and from a bounded sample of ordinary paragraphs. A second, one-
variable regression on paragraphs that the first has not seen turns its margin
over "unknown" into a probability, and only paragraphs above one half count.
A prediction stands when the paragraph holds at least four fifths of the
five-word shingles of one of the family's notices.

Notices are often wrapped over several lines or set between other words, so
the classifier judges windows as well as single lines: runs of words in a
paragraph that are as long as a notice and hold that part of its shingles.

Everything runs in DataFrame expressions and Spark's own learners."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
FEATURES = 1 << 14
WORDS_AROUND = 5      # ordinary words on each side of a notice in the examples

# Usual notices of each licence family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache License 2.0.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU General Public License, version 2.",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
}


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Letters and digits in lower case, split at everything else."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles_of(words: Column) -> Column:
    """The distinct runs of five words; fewer words are one run."""
    def runs(w: Column) -> Column:
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.array_join(F.slice(w, i + 1, SHINGLE_WORDS), " "))

    return F.array_distinct(with_value(words, runs))


def notices(spark: SparkSession) -> DataFrame:
    """(family, words) of all notices."""
    rows = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(t).alias("paragraph")) for f, own in NOTICES.items() for t in own])
    return spark.range(1).select(F.inline(rows)).select("family", words_of(F.col("paragraph")).alias("words"))


def paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, line, paragraph, words) of every line with a word."""
    lines = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("line", "paragraph"))
    return lines.withColumn("words", words_of(F.col("paragraph"))).where(F.size("words") > 0)


def split_notice(text: str) -> tuple[list[str], list[str]]:
    """A notice's words and its distinct shingles."""
    words = re.findall(r"[^\W_]+", text.lower())
    return words, sorted({" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))})


def telling_words() -> list[str]:
    """A few words of which every text that holds LEAST_SHARE of a notice's shingles has one."""
    chosen: list[str] = []
    for _, runs in (split_notice(t) for own in NOTICES.values() for t in own):
        while sum(any(c in r for c in chosen) for r in runs) <= (1 - LEAST_SHARE) * len(runs) + 1e-9:
            chosen.append(max(sorted({w for r in runs for w in r.split()} - {*chosen}), key=len))
    return chosen


def notice_windows(lines: Column) -> Column:
    """An array of (line, last_line, family, words) for the runs of words in a text's lines that hold a notice.

    A run is as long as the notice, begins with one of its shingles and lies between two lines without a word.
    Of runs of one family that overlap, the one that holds most shingles is kept."""
    split = [(f, *split_notice(t)) for f, own in NOTICES.items() for t in own]
    known = F.lit(sorted({r for _, _, runs in split for r in runs}))
    templates = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(len(w)).alias("size"), F.lit(r).alias("runs")) for f, w, r in split])
    marked = F.flatten(F.transform(lines, lambda text, i: F.transform(
        with_value(words_of(text), lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(F.lit("")))),
        lambda w: F.struct(i.alias("line"), w.alias("word")))))

    def held(words: Column, runs: Column, starts: Column) -> Column:
        def of_template(t: Column) -> Column:
            window = lambda p: F.struct(t["family"].alias("family"), p.alias("first"), t["size"].alias("size"), F.size(
                F.array_intersect(F.slice(runs, p + 1, t["size"]), t["runs"])).alias("held"))
            own = F.transform(F.filter(starts, lambda p: F.array_contains(t["runs"], F.get(runs, p))), window)
            return F.filter(own, lambda w: (w["held"] >= LEAST_SHARE * F.size(t["runs"]))
                            & ~F.array_contains(F.slice(words, w["first"] + 1, w["size"]), ""))

        return F.array_sort(F.flatten(F.transform(templates, of_template)))

    def add(kept: Column, w: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = F.coalesce((last["family"] != w["family"]) | (last["first"] + last["size"] <= w["first"]), F.lit(True))
        return (F.when(apart, F.concat(kept, F.array(w))).when(last["held"] >= w["held"], kept)
                .otherwise(F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(w))))

    def found(marked: Column, words: Column, runs: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(runs) - 1), lambda p: F.array_contains(known, F.get(runs, p)))
        windows = with_value(starts, lambda p: held(words, runs, p))
        none = F.array().cast("array<struct<family: string, first: int, size: int, held: int>>")
        line = lambda p: F.get(marked, F.least(p, F.size(marked) - 1))["line"]
        return F.transform(F.aggregate(windows, none, add), lambda w: F.struct(
            line(w["first"]).alias("line"), line(w["first"] + w["size"] - 1).alias("last_line"), w["family"].alias("family"),
            F.slice(words, w["first"] + 1, w["size"]).alias("words")))

    runs_of = lambda words: F.transform(words, lambda _, p: F.array_join(F.slice(words, p + 1, SHINGLE_WORDS), " "))
    return with_value(marked, lambda m: with_value(m["word"], lambda w: with_value(runs_of(w), lambda r: found(m, w, r))))


def passages(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, line, paragraph, family, words): the windows that hold a notice of a family, with the lines they lie in,
    and every other line with a word, whose family is null."""
    def of_text(lines: Column, windows: Column) -> Column:
        taken = F.flatten(F.transform(windows, lambda w: F.sequence(w["line"], w["last_line"])))
        others = F.filter(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), taken),
                          lambda i: F.get(lines, i).rlike(r"[\p{L}\p{N}]"))
        row = lambda line, text, family, words: F.struct(
            line.alias("line"), text.alias("paragraph"), family.cast("string").alias("family"), words.cast("array<string>").alias("words"))
        return F.concat(
            F.transform(windows, lambda w: row(w["line"], F.array_join(F.slice(lines, w["line"] + 1, w["last_line"] - w["line"] + 1), "\n"),
                                               w["family"], w["words"])),
            F.transform(others, lambda i: row(i, F.get(lines, i), F.lit(None), F.lit(None))))

    text = F.col(text_column)
    promising = with_value(F.lower(text), lambda t: reduce(or_, [F.contains(t, F.lit(w)) for w in telling_words()]))
    none = F.array().cast("array<struct<line: int, last_line: int, family: string, words: array<string>>>")
    windows = lambda lines: F.when(promising, notice_windows(lines)).otherwise(none)
    rows = with_value(F.split(text, "\n"), lambda lines: with_value(windows(lines), lambda w: of_text(lines, w)))
    return (docs.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.inline(rows))
            .withColumn("words", F.coalesce("words", words_of(F.col("paragraph")))))


def held_notice(shingles: Column, templates: list[Column]) -> Column:
    """Whether a paragraph's shingles hold at least LEAST_SHARE of those of one of the templates."""
    share = lambda own, t: F.size(F.array_intersect(own, t)) / F.size(t)
    return with_value(shingles, lambda own: F.greatest(*[share(own, t) for t in templates], F.lit(0.0)) >= LEAST_SHARE)


def templates_of(family: str) -> list[Column]:
    """The distinct shingles of each of the family's notices, as literals."""
    return [F.lit(split_notice(t)[1]) for t in NOTICES[family]]


def confirmed(family: Column, shingles: Column) -> Column:
    """Whether a paragraph's shingles hold a notice of the given family."""
    out = F.lit(False)
    for name in NOTICES:
        out = F.when(family == name, held_notice(shingles, templates_of(name))).otherwise(out)
    return out


def examples(ordinary: DataFrame) -> DataFrame:
    """(words, label, fold): every notice whole, without each fifth of its words, and between ordinary words; and
    the ordinary paragraphs. Labels are places in the list of families, and one more for unknown."""
    families = list(NOTICES)
    known = notices(ordinary.sparkSession)
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    thinned = F.filter("words", lambda w, i: (F.col("drop") >= 5) | (i % 5 != F.col("drop")))
    others = ordinary.select(F.pmod(F.xxhash64("words"), F.lit(10)).cast("int").alias("fold"), "words",
                             F.lit(len(families)).cast("long").alias("label"))
    around = others.groupBy("fold").agg(F.min_by(F.slice("words", 1, 2 * WORDS_AROUND), F.struct(
        F.size("words") < 2 * WORDS_AROUND, F.xxhash64("words"))).alias("around"))
    between = F.concat(F.slice("around", 1, WORDS_AROUND), "words", F.slice("around", WORDS_AROUND + 1, WORDS_AROUND))
    ours = (known.select(label.alias("label"), "words", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("drop"))
            .select(F.explode(F.sequence(F.lit(0), F.lit(9))).alias("fold"), "drop", thinned.alias("words"), "label")
            .join(around, "fold", "left")
            .select("fold", F.when((F.col("drop") == 6) & F.col("around").isNotNull(), between).otherwise(F.col("words")).alias("words"), "label"))
    return ours.unionByName(others)


def features() -> list:
    """Stages that turn words into sparse counts of their one- and two-word n-grams."""
    return [NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
            HashingTF(numFeatures=FEATURES, inputCol="grams", outputCol="counts")]


def margin(p: Column) -> Column:
    """Log odds of the likeliest family against unknown, from an array of probabilities."""
    return F.ln(F.array_max(F.slice(p, 1, len(NOTICES))) + 1e-12) - F.ln(F.element_at(p, -1) + 1e-12)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          ordinary_texts: int = 500) -> tuple[PipelineModel, float, float]:
    """The classifier, and the slope and offset that calibrate its margin.

    About `ordinary_texts` documents, chosen by a hash of their id, give the
    paragraphs of the unknown class; those that hold a notice are left out."""
    total = docs.count()
    share = min(1.0, ordinary_texts / total) if total else 1.0
    sample = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share * 1_000_000)
    every = [t for f in NOTICES for t in templates_of(f)]
    ordinary = (paragraphs(sample, id_column, text_column).withColumn("shingles", shingles_of(F.col("words")))
                .where(~held_notice(F.col("shingles"), every)).select("words").cache())
    rows = examples(ordinary).coalesce(1).cache()
    learner = LogisticRegression(featuresCol="counts", labelCol="label", family="multinomial", regParam=0.001, maxIter=40)
    model = Pipeline(stages=[*features(), learner]).fit(rows.where("fold < 7"))
    judged = model.transform(rows.where("fold >= 7")).select(
        with_value(vector_to_array("probability"), margin).alias("margin"), (F.col("label") < len(NOTICES)).cast("double").alias("known"))
    calibration = Pipeline(stages=[VectorAssembler(inputCols=["margin"], outputCol="x"),
                                   LogisticRegression(featuresCol="x", labelCol="known", regParam=0.01)]).fit(judged).stages[-1]
    rows.unpersist()
    ordinary.unpersist()
    return model, float(calibration.coefficients[0]), float(calibration.intercept)


def find_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, line, family, probability, paragraph) for each licence notice in the documents.

    Lines are numbered from 0. A notice over several lines has the number of the
    first and the text of all. Null and empty texts have none; repeated rows
    report theirs each. Notices of unknown or unconfirmed family aren't returned."""
    model, slope, offset = train(docs, id_column, text_column)

    def judge(p: Column) -> Column:
        families = F.slice(p, 1, len(NOTICES))
        return F.struct(F.element_at(F.lit([*NOTICES]), F.array_position(families, F.array_max(families)).cast("int")).alias("family"),
                        (1 / (1 + F.exp(-(slope * margin(p) + offset)))).alias("probability"))

    held = F.when(F.col("family").isNotNull(), F.col("judged.family") == F.col("family")).otherwise(
        confirmed(F.col("judged.family"), shingles_of(F.col("words"))))
    return (model.transform(passages(docs, id_column, text_column))
            .withColumn("judged", with_value(vector_to_array("probability"), judge))
            .where((F.col("judged.probability") > 0.5) & held)
            .select(F.col("id").alias(id_column), "line", "judged.*", "paragraph"))
