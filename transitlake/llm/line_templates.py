"""Line deduplication with a log-template tree.

A line is a sequence of words; words with a digit are variable fields. The
tree has a fixed depth: lines are told apart by their number of words, then by
their first three words. Within such a leaf, lines whose remaining words agree
at four places out of five or more share a template, which has variable fields
where they differ. A template that occurs in several documents is dropped
everywhere but in the document with the smallest id. A line without variable
fields equals another by its words alone, however few; one with such fields
needs three fixed words to be told from others.

A line travels as a signature of two bytes a word, never as text, and equal
lines are counted before a leaf is put together, so a line that half the corpus
repeats is one row there. A leaf is then read as a sorted stream, holding only
the templates found so far."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import saved
from transitlake.llm.word_hashes import U, mixed, powers, word_hashes
from transitlake.plans.workspace import run_folder

LEADING_WORDS = 3
LEAST_FIXED_WORDS = 3
LEAST_AGREEMENT = 0.8
LEAST_TEMPLATE_WORDS = 8      # with fewer, four in five remaining words leave no room for a difference
VARIABLE = U(0)


@dataclass
class Lines:
    """The lines of a text that can be told from others, by fixed words only or by enough of them: their numbers and
    64-bit keys, the leaves they belong to, the codes of all the text's words and where each line's begin and end."""
    number: np.ndarray
    key: np.ndarray
    leaf: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    last: np.ndarray


def lines_of(text: bytes) -> Lines:
    """Parse all lines at once. A word's code is two bytes of its hash, or 0 for a variable field."""
    words, starts = word_hashes(text)
    letters = np.frombuffer(text, np.uint8)
    digits = np.flatnonzero((letters >= 48) & (letters <= 57))
    words[np.searchsorted(starts, digits, "right") - 1] = VARIABLE
    codes = np.where(words == VARIABLE, 0, words % U(65535) + U(1)).astype(np.uint16)
    number = np.searchsorted(np.flatnonzero(letters == 10), starts)
    first = np.flatnonzero(np.diff(number, prepend=-1))
    last = np.append(first[1:], len(words))
    place = np.arange(len(words)) - np.repeat(first, last - first)
    weighted = words * powers(len(words))[0][place]
    total = lambda values: np.add.reduceat(values, first) if len(first) else values[:0]
    fixed, size = total((codes > 0).astype(np.int64)), last - first
    told = (fixed >= LEAST_FIXED_WORDS) | (fixed == size)
    leading = total(np.where(place < LEADING_WORDS, weighted, U(0)))
    leaf = mixed(leading + size.astype(U))
    return Lines(number[first][told], mixed(total(weighted) + size.astype(U))[told].view(np.int64), leaf[told].view(np.int64), codes,
                 first[told], last[told])


def parse_lines(docs: DataFrame) -> DataFrame:
    """(id, leaf, line, signature): the distinct lines of each of the documents (id, text). Lines too short to share a
    template unless they are equal have an empty signature."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, leaves, keys, signatures = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
            for i, text in enumerate(batch.column(1)):
                lines = lines_of(text.as_py() or b"")
                key, own = np.unique(lines.key, return_index=True)
                at += [i] * len(own)
                keys.append(key)
                leaves.append(lines.leaf[own])
                signatures += [lines.codes[a:b].tobytes() if b - a >= LEAST_TEMPLATE_WORDS else b""
                               for a, b in zip(lines.first[own].tolist(), lines.last[own].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(np.concatenate(leaves)),
                 pa.array(np.concatenate(keys)), pa.array(signatures, pa.binary())], ["id", "leaf", "line", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.select("id", F.col("text").cast("binary"))
            .mapInArrow(parse, f"id {kind}, leaf long, line long, signature binary"))


def grow_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From lines sorted by leaf, (line, template) for each line that joins an earlier line's template."""
    leaf, keys, templates = None, [], np.empty((0, 0), np.uint16)
    for batch in batches:
        lines, joined = [], []
        for at, line, s in zip(*(batch.column(i).to_pylist() for i in range(3))):
            own = np.frombuffer(s, np.uint16)[LEADING_WORDS:]
            if at != leaf or templates.shape[1] != len(own):
                leaf, keys, templates = at, [line], own[None]
                continue
            same = templates[:len(keys)] == own
            agreement = np.where(own == 0, False, same).sum(axis=1)
            best = int(agreement.argmax())
            if agreement[best] >= LEAST_AGREEMENT * len(own):
                if not templates.flags.writeable:
                    templates = templates.copy()
                templates[best, ~same[best]] = 0
                lines.append(line)
                joined.append(keys[best])
            else:
                if len(keys) == len(templates):
                    templates = np.concatenate((templates, np.zeros_like(templates)))
                templates[len(keys)] = own
                keys.append(line)
        yield pa.RecordBatch.from_arrays([pa.array(lines, pa.int64()), pa.array(joined, pa.int64())], ["line", "template"])


def recurring_lines(lines: DataFrame) -> DataFrame:
    """(line, keeper): lines whose template occurs in several documents, with the one that keeps them."""
    joined = (lines.where(F.octet_length("signature") > 0).select("leaf", "line", "signature").distinct()
              .repartition("leaf").sortWithinPartitions("leaf", "line")
              .mapInArrow(grow_templates, "line long, template long"))
    seen = lines.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    families = seen.join(joined, "line", "left").withColumn("template", F.coalesce("template", "line"))
    spread = (families.groupBy("template").agg(F.min("first").alias("keeper"), F.max("last").alias("last"))
              .where("keeper != last"))
    return families.join(spread, "template").select("line", "keeper")


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines whose template an earlier document has.

    The document with the smallest id keeps a recurring line, all its repeats
    included; lines repeated within one document only stay. Lines with variable
    fields and fewer than three fixed words are never dropped. A document left without any line
    is a copy of earlier ones and goes; null and empty texts stay as they are.
    A row with a null id keeps no recurring line that a numbered one has. Rows
    that share an id count as one document. Columns stay as they are."""
    folder = run_folder(docs.sparkSession, "drop_recurring_lines")
    lines = saved(parse_lines(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))),
                  f"{folder}/lines")
    recurring = saved(recurring_lines(lines), f"{folder}/recurring")
    unwanted = saved(lines.select("id", "line").join(recurring, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
                     .groupBy("id").agg(F.collect_set("line").alias("_unwanted")), f"{folder}/unwanted")

    @F.arrow_udf("string")
    def without(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
        out = []
        for text, drop in zip(texts, unwanted):
            if text.is_valid and drop.is_valid:
                lines = lines_of(text.as_py())
                gone = set(lines.number[np.isin(lines.key, drop.as_py())].tolist())
                left = [x for i, x in enumerate(text.as_py().split(b"\n")) if i not in gone]
                out.append(b"\n".join(left).decode() if b"".join(left).strip() else None)
            else:
                out.append(text.as_py())
        return pa.array(out, pa.string())

    without = without.asNondeterministic()  # else the filter below runs it a second time
    packed = docs.select(F.struct("*").alias("_doc"), F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    cleaned = (packed.join(unwanted, packed["_id"].eqNullSafe(unwanted["id"]), "left")
               .withColumn("_left", F.when(F.col("_unwanted").isNull(), F.col("_text"))
                           .otherwise(without(F.col("_text").cast("binary"), F.col("_unwanted"))))
               .where(F.col("_left").isNotNull() | F.col("_text").isNull()))
    return cleaned.select(*[F.col("_left").alias(c) if c == text_column else F.col("_doc")[c].alias(c) for c in docs.columns])
