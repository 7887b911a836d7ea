"""Exact nearest neighbours among binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments, each with a table of the codes by the
segment's value. A query looks up its own segment values, then all values one
bit away, then two, and so on. After radius s every code within 4s + 3 bits has
been met, since such a code differs by s bits or less in some segment; a query
is finished when its kth nearest code so far is within that distance.

Equal vectors share a code and are searched once. Blocks of query codes meet
blocks of indexed codes, each meeting is one task's work, and the k nearest of
all blocks are merged."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import saved
from transitlake.plans.workspace import run_folder

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_BLOCK, QUERY_BLOCK, CHUNK = 250_000, 10_000, 64


def sign_codes(vectors: pa.Array) -> pa.Array:
    """One bit per dimension, set where the value is positive; dimensions beyond 64 are added to the first ones."""
    lengths = np.array([len(v) if v.is_valid else 0 for v in vectors])
    values = np.nan_to_num(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.bincount(row * 64 + place % 64, values, 64 * len(vectors)).reshape(-1, 64)
    return pa.array(np.packbits(sums > 0, axis=1, bitorder="little").view(np.int64).ravel(), mask=lengths == 0)


class SegmentTables:
    """The codes' places by the value of each segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = [self.part(codes, s) for s in range(SEGMENTS)]
        self.order = [np.argsort(p, kind="stable") for p in parts]
        self.first = [np.concatenate(([0], np.cumsum(np.bincount(p, minlength=1 << SEGMENT_BITS)))) for p in parts]

    @staticmethod
    def part(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(segment * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def at_radius(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, code) places of all pairs with a segment that differs in exactly `radius` bits, once for each segment."""
        flips = np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT_BITS), radius)], np.int64)
        found = []
        for s in range(SEGMENTS):
            values = (self.part(queries, s)[:, None] ^ flips).ravel()
            first, n = self.first[s][values], self.first[s][values + 1] - self.first[s][values]
            offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            code = self.order[s][np.repeat(first, n) + offset]
            found.append(np.repeat(np.arange(len(values)) // len(flips), n) * len(self.codes) + code)
        return np.divmod(np.concatenate(found), len(self.codes))

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) of the k nearest codes of each query; equally near ones in the codes' order."""
        query, code, distance = (np.empty(0, np.int64) for _ in range(3))
        open_, farthest = np.arange(len(queries)), np.full(len(queries), 64)
        for radius in range(SEGMENT_BITS + 1):
            q, c = self.at_radius(queries[open_], radius)
            q = open_[q]
            near = np.bitwise_count(queries[q] ^ self.codes[c]).astype(np.int64)
            useful = near <= farthest[q]
            q, c, near = q[useful], c[useful], near[useful]
            key = np.unique(np.concatenate(((query * 65 + distance) * len(self.codes) + code,
                                            (q * 65 + near) * len(self.codes) + c)))
            rest, code = np.divmod(key, len(self.codes))
            query, distance = np.divmod(rest, 65)
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            kept = rank < k
            query, code, distance, rank = query[kept], code[kept], distance[kept], rank[kept]
            full = rank == k - 1
            farthest[query[full]] = distance[full]
            covered = SEGMENTS * (radius + 1) - 1
            open_ = np.setdiff1d(open_, query[full & (distance <= covered)])
            if not len(open_):
                break
        return query, code, distance


def nearest_in_block(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        order = np.argsort(index.column("first_id").to_numpy(), kind="stable")
        codes = index.column("code").to_numpy()[order].view(np.uint64)
        wanted = queries.column("query").to_numpy().view(np.uint64)
        tables = SegmentTables(codes) if len(codes) and len(wanted) else None
        parts = [(wanted[at:at + CHUNK], *tables.nearest(wanted[at:at + CHUNK], k))
                 for at in range(0, len(wanted), CHUNK)] if tables else []
        join = lambda arrays, kind: np.concatenate([np.empty(0, kind), *arrays])
        return pa.table({"query": join([w[q] for w, q, _, _ in parts], np.uint64).view(np.int64),
                         "code": join([codes[c] for _, _, c, _ in parts], np.uint64).view(np.int64),
                         "distance": join([d for *_, d in parts], np.int64)})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, id, distance): the k nearest rows of each row for which `is_query` holds.

    Distance is the number of differing bits of the vectors' sign codes; ties go
    to the smaller id. A row is no neighbour of its own, nor is one with the same
    id. Rows without id or vector are left out; ids must be whole numbers. With k
    rows or fewer, all others are returned."""
    folder = run_folder(vectors.sparkSession, "nearest_vectors")
    coded = saved(vectors.select(F.col(id_column).cast("long").alias("id"), F.arrow_udf(sign_codes, "long")(F.col(vector_column)).alias("code"),
                                 F.coalesce(is_query, F.lit(False)).alias("asks")).where("id is not null and code is not null")
                  .distinct(), f"{folder}/coded")
    of_code = Window.partitionBy("code").orderBy("id")
    index = saved(coded.select("id", "code").distinct().withColumn("r", F.row_number().over(of_code)).where(F.col("r") <= k + 1)
                  .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")), f"{folder}/index")
    asked = coded.where("asks").select(F.col("code").alias("query")).distinct()
    across, down = math.ceil(index.count() / INDEX_BLOCK) or 1, math.ceil(asked.count() / QUERY_BLOCK) or 1
    block = lambda code, n: F.pmod(F.xxhash64(code), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = index.select("code", F.col("ids")[0].alias("first_id"), block("code", across).alias("a"), every(down).alias("b"))
    right = asked.select("query", every(across).alias("a"), block("query", down).alias("b"))
    found = (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
             .applyInArrow(nearest_in_block(k + 1), "query long, code long, distance long"))
    of_query = Window.partitionBy("query").orderBy("distance", "id")
    nearest = saved(found.join(index, "code").select("query", "distance", F.explode("ids").alias("id"))
                    .withColumn("r", F.row_number().over(of_query)).where(F.col("r") <= k + 1)
                    .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")),
                    f"{folder}/nearest")
    queries = coded.where("asks").select(F.col("id").alias("query_id"), F.col("code").alias("query"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (queries.join(nearest, "query").select("query_id", F.posexplode(others).alias("at", "n"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias(id_column), "n.distance"))
