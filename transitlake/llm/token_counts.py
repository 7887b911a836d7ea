"""Token counts per document from flat token files, by a scan for separators.

A flat token file is nothing but 16-bit token ids, each document followed by
an end-of-document id; no index says where documents begin. Files are cut into
equal blocks that tasks read by range, each searching its ids for separators at
once. A block reports the documents that end in it and the tokens after its
last separator; a running sum over a file's blocks then tells each block how
many documents came before it and how many tokens its first document already
has."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import file_system, saved, write_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 50256
FILE_TOKENS = 32_000_000
BLOCK_TOKENS = 4_000_000


@lru_cache(maxsize=2)
def encoding(ranks_file: str) -> tiktoken.Encoding:
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def write_token_files(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                      ranks_file: str | None = None) -> DataFrame:
    """Tokenise the texts into flat token files in `folder`; (file, tokens, ids) with each file's ids in order.

    Null and empty texts become a lone separator. `ranks_file` is a vocabulary of
    up to 50,256 ranks, by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks_file).encode_ordinary
        parts, ids, size = [], [], 0

        def finish() -> pa.RecordBatch:
            path = write_file(folder, "tokens", parts)
            row = pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size], pa.int64()),
                                              pa.ListArray.from_arrays([0, sum(map(len, ids))], pa.concat_arrays(ids))],
                                             ["file", "tokens", "ids"])
            parts.clear()
            ids.clear()
            return row

        for batch in batches:
            for at, text in enumerate(batch.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), END_OF_DOCUMENT], np.uint16)
                parts.append(tokens.tobytes())
                ids.append(batch.column(0).slice(at, 1))
                size += len(tokens)
                if size >= FILE_TOKENS:
                    yield finish()
                    size = 0
        if parts:
            yield finish()

    kind = docs.schema[id_column].dataType.simpleString()
    files = docs.select(id_column, text_column).mapInArrow(write, f"file string, tokens long, ids array<{kind}>")
    return saved(files, f"{folder}/files")


def scan_separators(block_tokens: int):
    """For each (file, block): the tokens of each document up to its separator in the block, and those after the last."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(*(batch.column(i).to_pylist() for i in range(2))):
                fs, inner = file_system(file)
                with fs.open_input_file(inner) as f:
                    ids = np.frombuffer(f.read_at(2 * block_tokens, 2 * block_tokens * block), np.uint16)
                ends = np.flatnonzero(ids == END_OF_DOCUMENT)
                counts = np.diff(ends, prepend=-1) - 1
                rest = len(ids) - (int(ends[-1]) + 1 if len(ends) else 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block]), pa.array([counts.tolist()], pa.list_(pa.int64())), pa.array([rest])],
                    ["file", "block", "counts", "rest"])

    return scan


def count_tokens(files: DataFrame, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, place, n_tokens) for each document of flat token files, given as (file, tokens).

    Separators aren't counted. Tokens after a file's last separator belong to no
    document. An empty file has no documents."""
    blocks = files.where("tokens > 0").select(
        "file", F.explode(F.sequence(F.lit(0), F.ceil(F.col("tokens") / block_tokens) - 1)).alias("block"))
    tasks = max(1, math.ceil((files.agg(F.sum("tokens")).first()[0] or 0) / block_tokens / 4))
    scanned = (blocks.repartition(max(tasks, files.sparkSession.sparkContext.defaultParallelism))
               .mapInArrow(scan_separators(block_tokens), "file string, block long, counts array<long>, rest long"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ended = F.size("counts") > 0
    stitched = (scanned
                .withColumn("before", F.coalesce(F.sum(F.size("counts")).over(earlier), F.lit(0)))
                .withColumn("total", F.coalesce(F.sum("rest").over(earlier), F.lit(0)))
                .withColumn("closed", F.coalesce(F.max(F.when(ended, F.col("total"))).over(earlier), F.lit(0))))
    return (stitched.select("file", "before", F.col("total").alias("open"), "closed", F.posexplode("counts").alias("at", "n"))
            .select("file", (F.col("before") + F.col("at")).alias("place"),
                    (F.col("n") + F.when(F.col("at") == 0, F.col("open") - F.col("closed")).otherwise(0)).alias("n_tokens")))


def tokens_per_document(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                        ranks_file: str | None = None) -> DataFrame:
    """(id, n_tokens) for every row of `docs`, by way of token files written to `folder`."""
    files = write_token_files(docs, folder, id_column, text_column, ranks_file)
    ids = files.select("file", F.posexplode("ids").alias("place", id_column))
    # the packed ids look small enough to broadcast, but there is one for each document
    return count_tokens(files.select("file", "tokens")).join(ids.hint("merge"), ["file", "place"]).select(id_column, "n_tokens")
