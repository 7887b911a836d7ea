"""Hard negatives: for each anchor vector and each of its best matches of the
same label, the best-scoring vectors of other labels just below that match.

Scores are exact integer inner products, computed in the manner of the Four
Russians. An anchor's numbers are taken in groups of eight, and the sums of all
256 subsets of a group are tabulated once. The other vectors are kept as bit
planes: for every binary digit, one byte holds that digit of the group's eight
numbers. A byte looked up in the table is the group's sum for one digit, so a
score is a few lookups, shifted and added, for many anchors at a time.

Every anchor meets every vector. Vectors are dealt by a hash of their id into
slices of bounded size, anchors into parts of bounded size, and each cell of
this grid is one task that returns only its best few rows; the best of all
cells are then taken per anchor. No task grows with a label or an anchor."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import saved
from transitlake.plans.workspace import run_folder

GROUP = 8
CELL_NUMBERS = 1 << 24          # numbers that a cell holds of either side
BLOCK_ANCHORS, BLOCK_ROWS = 128, 2048
LARGEST = 1 << 24               # scaled components stay below this, so that scores fit in 64 bits


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(groups, 256, anchors): for each group of eight columns, the sum of every subset of them."""
    groups = anchors.reshape(len(anchors), -1, GROUP).transpose(1, 2, 0)
    table = np.zeros((len(groups), 1 << GROUP, len(anchors)), anchors.dtype)
    for i in range(GROUP):
        table[:, 1 << i:2 << i] = table[:, :1 << i] + groups[:, i, None]
    return table


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """(digits, groups, rows): the two's complement digits of eight columns in a byte, the sign digit last."""
    digits = 1 + int(max(rows.max(initial=0), ~rows.min(initial=0))).bit_length()
    return np.stack([np.packbits((rows >> d & 1).astype(np.uint8), axis=1, bitorder="little").T for d in range(digits)])


def inner_products(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(rows, anchors): every score, from the sign digit down, doubling the sum before each further digit."""
    total = np.zeros((planes.shape[2], table.shape[2]), table.dtype)
    looked_up = np.empty_like(total)
    for place, plane in enumerate(planes[::-1]):
        total *= 2
        for group, codes in zip(table, plane):
            np.take(group, codes, axis=0, out=looked_up, mode="clip")
            total += looked_up
        if place == 0:
            np.negative(total, out=total)
    return total


def score_blocks(anchors: np.ndarray, rows: np.ndarray):
    """Blocks of anchors with their scores: (index of the first, array of (anchors, rows))."""
    planes = bit_planes(rows)
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << len(planes)
    anchors = anchors.astype(np.int32 if largest < 1 << 31 else np.int64)
    for at in range(0, len(anchors), BLOCK_ANCHORS):
        table = subset_sums(anchors[at:at + BLOCK_ANCHORS])
        scores = np.empty((table.shape[2], len(rows)), table.dtype)
        for start in range(0, len(rows), BLOCK_ROWS):
            scores[:, start:start + BLOCK_ROWS] = inner_products(table, planes[:, :, start:start + BLOCK_ROWS]).T
        yield at, scores


def first_best(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the n highest scores, highest first, equal ones in the order they have."""
    if len(scores) <= n:
        return np.argsort(-scores, kind="stable")
    least = np.partition(scores, len(scores) - n)[len(scores) - n]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above[np.argsort(-scores[above], kind="stable")], np.flatnonzero(scores == least)[:n - len(above)]))


def matrix(table: pa.Table, columns: int) -> np.ndarray:
    """The column `values` as rows of equal length, shorter ones filled up with zeros."""
    lists = table.column("values").combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), columns), np.int64)
    out[np.arange(columns) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def sides(anchors: pa.Table, rows: pa.Table):
    """Ids, labels as numbers and values of both sides of a cell, rows in order of their ids."""
    rows = rows.sort_by("id")
    longest = max(pc.max(pc.list_value_length(t.column("values"))).as_py() for t in (anchors, rows))
    columns = max(1, math.ceil(longest / GROUP)) * GROUP
    labels = pa.chunked_array(anchors.column("label").chunks + rows.column("label").chunks, anchors.schema.field("label").type)
    codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    ids = [t.column("id").to_numpy() for t in (anchors, rows)]
    return ids, (codes[:len(anchors)], codes[len(anchors):]), (matrix(anchors, columns), matrix(rows, columns))


def result(schema: str, found: list[tuple]) -> pa.Table:
    """Arrays of long columns, joined and named as in the schema."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = [np.concatenate(parts) for parts in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    return pa.table([pa.array(c.astype(np.int64)) for c in columns], names)


MATCHES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def best_matches(n: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor of a cell, its n best other rows of the same label."""
    def cell(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return result(MATCHES, [])
        (anchor_ids, ids), (anchor_labels, labels), (anchor_values, values) = sides(anchors, rows)
        by_label, found = np.argsort(labels, kind="stable"), []
        for label in np.unique(anchor_labels):
            mine = np.flatnonzero(anchor_labels == label)
            own = by_label[slice(*np.searchsorted(labels[by_label], (label, label + 1)))]
            for at, scores in score_blocks(anchor_values[mine], values[own]):
                for anchor, row in zip(anchor_ids[mine[at:]], scores):
                    best = first_best(row, n + 1)
                    best = best[ids[own[best]] != anchor][:n]
                    found.append((np.full(len(best), anchor), ids[own[best]], row[best]))
        return result(MATCHES, found)

    return cell


def best_below(n: int, percent: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each anchor of a cell and each of its matches, the n best rows of other labels within `percent` of its score."""
    def cell(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(anchors) or not len(rows):
            return result(NEGATIVES, [])
        (anchor_ids, ids), (anchor_labels, labels), (anchor_values, values) = sides(anchors, rows)
        matches, found = anchors.column("matches").to_pylist(), []
        for at, scores in score_blocks(anchor_values, values):
            for i, row in enumerate(scores, at):
                bounds = [(-(-percent[0] * m["score"] // 100), percent[1] * m["score"] // 100) for m in matches[i]]
                near = np.flatnonzero((row >= min(low for low, _ in bounds)) & (row <= max(high for _, high in bounds)) & (labels != anchor_labels[i]))
                for m, (low, high) in zip(matches[i], bounds):
                    fit = near[(row[near] >= low) & (row[near] <= high)]
                    best = fit[first_best(row[fit], n)]
                    known = (np.full(len(best), v) for v in (anchor_ids[i], m["id"], m["score"]))
                    found.append((*known, ids[best], row[best]))
        return result(NEGATIVES, found)

    return cell


def meet(anchors: DataFrame, rows: DataFrame, parts: int, slices: int, cell: Callable, schema: str) -> DataFrame:
    """Apply `cell` to every part of the anchors with every slice of the rows."""
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda df: (df.withColumn("cell", F.col("slice") * parts + F.col("part")).drop("slice", "part")
                       .repartition(parts * slices, "cell").groupBy("cell"))
    return (deal(anchors.select("*", own(parts).alias("part"), every(slices).alias("slice")))
            .cogroup(deal(rows.select("*", own(slices).alias("slice"), every(parts).alias("part"))))
            .applyInArrow(cell, schema))


def scaled_vectors(vectors: DataFrame, is_anchor: Column, id_column: str, label_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, label, values, anchor) of the rows that take part, one for each id."""
    usable = F.forall(vector_column, lambda x: F.abs(x * F.lit(float(scale))) < LARGEST)
    values = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.struct(F.col(label_column).alias("label"), values.alias("values"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100),
                   scale: int = 256, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component x counts as floor(scale * x), a score is the inner product with
    the anchor, and equal scores are ordered by the smaller id. An anchor's
    positives are its best `positives` other rows of the same label. Each gets
    the best `negatives` rows of other labels whose score lies within `percent`
    of the positive's; where there are none, the pair gives no row.

    Rows take no part if their id, label or vector is null or a component is
    null, not finite, or 2^24 or more when scaled. Shorter vectors count as
    filled up with zeros. Of several rows with one id, the one with the
    smallest label, then vector, counts. Other columns are ignored."""
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard_negatives")
    rows = saved(scaled_vectors(vectors, is_anchor, id_column, label_column, vector_column, scale), f"{folder}/rows")
    sizes = rows.agg(F.sum(F.size("values")).alias("all"), F.sum(F.when(F.col("anchor"), F.size("values"))).alias("anchors")).first()
    parts = max(1, math.ceil((sizes["anchors"] or 0) / CELL_NUMBERS))
    slices = max(4 * spark.sparkContext.defaultParallelism, math.ceil((sizes["all"] or 0) / CELL_NUMBERS))
    anchors, others = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    def first(found: DataFrame, keys: list[str], side: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{side}_score"), f"{side}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    matched = first(meet(anchors, others, parts, slices, best_matches(positives), MATCHES), ["anchor_id"], "positive", positives)
    matches = matched.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("matches"))
    with_matches = saved(anchors.join(matches, "id"), f"{folder}/matches")
    found = meet(with_matches, others, parts, slices, best_below(negatives, percent), NEGATIVES)
    return (first(found, ["anchor_id", "positive_id"], "negative", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
