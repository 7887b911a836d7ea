"""Packs tokenised documents into sequences of a fixed length with little waste.

Only documents longer than a sequence are cut. Pieces above a third of a
sequence go at most two to a sequence, so they are matched greedily: the
longest left with the longest that still fits beside it. Shorter pieces then
fill the gaps, longest first, each into the smallest gap that holds it, and
new sequences are begun only where no gap is left.

How many pieces have each length is all that this needs to know, so it is
worked out on at most one count per length, in runs of equal sequences, however
many documents there are. Every piece then finds its place by its number among
the pieces of its length."""

from __future__ import annotations

import base64
import math
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import saved
from transitlake.llm.token_counts import PATTERN
from transitlake.plans.workspace import run_folder

END_OF_TEXT, END_ID = "<|endoftext|>", 0
CHUNK_PIECES = 1_000_000
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """A vocabulary with its end-of-text marker, whose text in a document becomes that one token."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut(ids: np.ndarray, capacity: int) -> list[dict]:
    """The pieces of one document: all of full length but the first, which has the rest."""
    edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    return [{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())} for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pieces(text: Column, capacity: int, ranks_file: str) -> Column:
    """The tokens of a text and an end id, cut into pieces."""
    @F.arrow_udf(PIECES)
    def tokenise(texts: pa.Array) -> pa.Array:
        encode = encoding(ranks_file).encode
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        return pa.array([cut(np.array([*encode(t.as_py() or "", allowed_special="all"), END_ID], "<u4"), capacity) for t in texts], kind)

    return tokenise(text)


class Plan:
    """Where the pieces of each length go.

    A placement covers pieces of one length with successive numbers: so many
    to a sequence, in successive sequences, from the same offset on."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.left, self.sequences = capacity, dict(counts), 0
        self.taken: dict[int, int] = defaultdict(int)
        self.placements: list[tuple[int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.gap_sizes: list[int] = []
        by_length = sorted(counts, reverse=True)
        self._match([n for n in by_length if 3 * n > capacity])
        self._fill([n for n in by_length if 3 * n <= capacity])

    def _place(self, length: int, each: int, first: int, sequences: int, gap: int) -> None:
        """Put `each` pieces into each of some successive sequences with the same gap."""
        self.placements.append((length, self.taken[length], each, first, self.capacity - gap))
        self.taken[length] += each * sequences
        self.left[length] -= each * sequences

    def _open(self, gap: int, first: int, sequences: int) -> None:
        """Note a gap that successive sequences have."""
        if gap and sequences:
            if not self.gaps[gap]:
                insort(self.gap_sizes, gap)
            self.gaps[gap].append((first, sequences))

    def _match(self, lengths: list[int]) -> None:
        for long in lengths:
            while self.left[long]:
                partner = next((n for n in lengths if n <= self.capacity - long and self.left[n] > (n == long)), 0)
                sequences = self.left[long] // 2 if partner == long else min(self.left[long], self.left.get(partner, self.left[long]))
                self._place(long, 2 if partner == long else 1, self.sequences, sequences, self.capacity)
                if partner and partner != long:
                    self._place(partner, 1, self.sequences, sequences, self.capacity - long)
                self._open(self.capacity - long - partner, self.sequences, sequences)
                self.sequences += sequences

    def _fill(self, lengths: list[int]) -> None:
        for length in lengths:
            while self.left[length]:
                at = bisect_left(self.gap_sizes, length)
                if at == len(self.gap_sizes):
                    new = math.ceil(self.left[length] / (self.capacity // length))
                    self._open(self.capacity, self.sequences, new)
                    self.sequences += new
                gap = self.gap_sizes[at]
                first, sequences = self.gaps[gap].pop()
                if not self.gaps[gap]:
                    self.gap_sizes.pop(at)
                each = min(gap // length, self.left[length])
                filled = min(sequences, self.left[length] // each)
                self._place(length, each, first, filled, gap)
                self._open(gap - each * length, first, filled)
                self._open(gap, first + filled, sequences - filled)

    def places(self, length: Column, number: Column) -> Column:
        """The sequence and offset of the piece with this number (from 0) among those of its length."""
        length_of, first, each, sequence, offset = np.array(sorted(self.placements), np.int64).reshape(-1, 5).T

        @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
        def find(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
            n, k = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
            at = np.searchsorted(length_of << 44 | first, n << 44 | k, "right") - 1
            row, place = np.divmod(k - first[at], each[at])
            return pa.StructArray.from_arrays([pa.array(sequence[at] + row), pa.array(offset[at] + place * n)], ["sequence_id", "offset"])

        return find(length, number)


def numbered(packed: DataFrame, chunks: int, id_column: str) -> DataFrame:
    """Number the pieces of each length from 0, in chunks, so that no task holds all of one length."""
    rows = packed.withColumn("chunk", F.pmod(F.xxhash64(id_column, "piece"), F.lit(chunks)))
    earlier = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("length", "chunk").agg(F.count(F.lit(1)).alias("n"))
              .select("length", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "chunk").orderBy(id_column, "piece", "ids_crc32")
    return (rows.withColumn("place", F.row_number().over(within)).join(before, ["length", "chunk"])
            .withColumn("number", F.col("before") + F.col("place") - 1))


def pack_documents(docs: DataFrame, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text",
                   ranks_file: str | None = None) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece of a document.

    A document is its tokens and the id 0. `start` counts its ids before the
    piece, `offset` those before the piece in its sequence; pieces of a sequence
    follow each other without gaps. Null and empty texts are one id long.
    Repeated rows and null ids are packed like any other. `ranks_file` is a
    vocabulary of ranks, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    folder = run_folder(docs.sparkSession, "sequence_packing")
    found = saved(docs.select(F.col(id_column), F.explode(pieces(F.col(text_column), capacity, ranks_file)).alias("p"))
                  .select(F.col(id_column).alias("id"), "p.*"), f"{folder}/pieces")
    counts = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}      # at most `capacity` rows
    chunks = max(1, math.ceil(sum(counts.values()) / CHUNK_PIECES))
    place = Plan(counts, capacity).places(F.col("length"), F.col("number"))
    return (numbered(found, chunks, "id").withColumn("at", place)
            .select(F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))
