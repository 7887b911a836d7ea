"""Near-duplicate groups by SimHash and meet-in-the-middle ball hashing.

A fingerprint has one bit per bit position of its word shingles' hashes, set
where more than half the shingles have it. Two fingerprints that differ in at
most 2r bits have a common neighbour within r bits of each. So every distinct
fingerprint emits all its variants within r flipped bits, variants meet by
value in a shuffle, and fingerprints that meet are linked after their
distance is checked. No pair within the distance is missed.

All members of one meeting are within 2r bits of each other, so a star of
links replaces the pairs; distinct fingerprints bound a meeting to the size of
one ball, however many copies a text has. The variants are far more than the
documents, so they are made and shuffled in eight equal slices, each finished
and its shuffle files dropped before the next."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import saved, shuffles_dropped
from transitlake.operators.graph import connected_components
from transitlake.plans.workspace import run_folder

SEED = 42
SLICE_BITS = 3
VARIANTS_PER_BUCKET = 4_000_000
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """XXH64 of every run of `width` space-joined words; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    ends = ends[min(width, len(words)) - 1:] - 1
    digest = xxhash.xxh64_intdigest
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit value with the bits set that over half of `hashes` have."""
    columns = hashes.view(np.uint8).reshape(-1, 8)
    value = 0
    for i in range(8):
        ones = np.bincount(columns[:, i], minlength=256) @ BYTE_BITS
        value |= int(np.packbits(2 * ones > len(hashes), bitorder="little")[0]) << 8 * i
    return value


def simhash(text: Column, width: int) -> Column:
    """The SimHash of a text as a signed 64-bit number; 0 if it is null or has no word."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (majority_bits(shingle_hashes(t.as_py().lower().split(), width)) if t.is_valid else 0 for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text.cast("binary"))


def flip_masks(radius: int) -> np.ndarray:
    """Every 64-bit mask with at most `radius` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)],
                    np.uint64)


def slice_of(values: np.ndarray) -> np.ndarray:
    """A slice number that is linear: slice_of(a ^ b) == slice_of(a) ^ slice_of(b)."""
    out = np.zeros(len(values), np.uint8)
    for b in range(SLICE_BITS):
        chosen = np.uint64(sum(1 << i for i in range(64) if i >> b & 1))
        out |= (np.bitwise_count(values & chosen) & 1) << b
    return out


def emit_variants(fingerprints: DataFrame, radius: int, part: int, buckets: int) -> DataFrame:
    """Variants of one slice in packed arrays: (bucket, variants, masks), masks by index."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = flip_masks(radius)
        by_slice = [np.flatnonzero(slice_of(masks) == s).astype(np.uint16) for s in range(1 << SLICE_BITS)]
        for batch in batches:
            for at in range(0, len(batch), 8192):
                own = batch.column(0).slice(at, 8192).to_numpy(zero_copy_only=False).view(np.uint64)
                slices, variants, used = slice_of(own), [], []
                for s, mine in enumerate(by_slice):
                    of = own[slices == s ^ part]
                    variants.append((of[:, None] ^ masks[mine]).ravel())
                    used.append(np.tile(mine, len(of)))
                v, m = np.concatenate(variants), np.concatenate(used)
                bucket = (v * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
                found, first = np.unique(bucket[order], return_index=True)
                runs = np.split(order, first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array([v[r].tobytes() for r in runs], pa.binary()),
                     pa.array([m[r].tobytes() for r in runs], pa.binary())], ["bucket", "variants", "masks"])

    return fingerprints.mapInArrow(pack, "bucket long, variants binary, masks binary")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the graph with edges (a, b): each node but the smallest of its component, with that smallest."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (root[x], root[y], x, y):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    inner = root != np.arange(len(nodes))
    return nodes[root[inner]], nodes[inner]


def linked_in_bucket(max_distance: int, radius: int):
    """Links among the fingerprints whose variants meet in one bucket."""
    def link(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        v, m = join("variants", np.uint64), join("masks", np.uint16)
        ordered = np.sort(v)
        met = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        if not len(met):
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        at = np.minimum(np.searchsorted(met, v), len(met) - 1)
        hit = np.flatnonzero(met[at] == v)
        group, own = at[hit], v[hit] ^ flip_masks(radius)[m[hit]]
        order = np.lexsort((own, group))
        group, own = group[order], own[order]
        lead = own[np.searchsorted(group, group)]
        true = (lead != own) & (np.bitwise_count(lead ^ own) <= max_distance)
        src, dst = spanning_links(lead[true], own[true])
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)})

    return link


def spanning_forest(links: DataFrame, path: str) -> DataFrame:
    """For the graph with links (src, dst): each node but the smallest of its component, with that smallest; saved at `path`."""
    with shuffles_dropped(links.sparkSession):
        nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        found = connected_components(nodes.withColumn("label", F.col("id")), links)
        return saved(found.where("component != id").select(F.col("component").alias("src"), F.col("id").alias("dst")), path)


def between_trees(links: DataFrame, forest: DataFrame) -> DataFrame:
    """Distinct links between the trees of a forest, each tree named by its smallest node; links within a tree say nothing new."""
    root = lambda end: forest.select(F.col("dst").alias(end), F.col("src").alias(f"{end}_root"))
    return (links.distinct().join(root("src"), "src", "left").join(root("dst"), "dst", "left")
            .select(F.coalesce("src_root", "src").alias("src"), F.coalesce("dst_root", "dst").alias("dst"))
            .where("src != dst").distinct())


def fingerprint_links(fingerprints: DataFrame, max_distance: int, folder: str) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within `max_distance` bits of each other, each to the smallest it can reach.

    Every bucket of every slice reports the same near fingerprints again. So the
    links of the first slice become a forest, later slices add only what joins
    its trees, and in the end all are one forest."""
    spark, radius = fingerprints.sparkSession, max_distance // 2
    per_slice = fingerprints.count() * len(flip_masks(radius)) >> SLICE_BITS
    buckets = max(spark.sparkContext.defaultParallelism, math.ceil(per_slice / VARIANTS_PER_BUCKET))

    def found(part: int) -> DataFrame:
        return (emit_variants(fingerprints, radius, part, buckets).groupBy("bucket")
                .applyInArrow(linked_in_bucket(max_distance, radius), "src long, dst long"))

    forest = spanning_forest(saved(found(0).distinct(), f"{folder}/first"), f"{folder}/forest")
    for part in range(1, 1 << SLICE_BITS):
        saved(between_trees(found(part), forest), f"{folder}/more/part={part}")
    more = spark.read.schema(forest.schema).parquet(f"{folder}/more").select("src", "dst")
    return spanning_forest(forest.unionByName(more), f"{folder}/links")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    Texts are linked when their fingerprints differ in at most `max_distance`
    bits (an even number); `component_id` is the smallest id reachable over
    links. Texts without a word, null ones included, have fingerprint 0 and are
    linked like any other. Repeated rows stay repeated. A row with a null id
    joins its group but never names it; a group of such rows alone has a null
    component. Other columns of `docs` are ignored, whatever their names."""
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that all texts that meet are within it")
    folder = run_folder(docs.sparkSession, "near_duplicate_groups")
    prints = saved(docs.select(F.col(id_column).alias("id"), simhash(F.col(text_column), shingle_words).alias("fp")),
                   f"{folder}/fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min("id").alias("first_id")), f"{folder}/distinct")
    links = fingerprint_links(distinct.select("fp"), max_distance, f"{folder}/links")
    rooted = distinct.join(links.withColumnRenamed("dst", "fp"), "fp", "left").withColumn("root", F.coalesce("src", "fp"))
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = saved(rooted.join(names, "root").select("fp", "component_id"), f"{folder}/named")
    return (prints.join(named, "fp")
            .select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents whose id names their near-duplicate group, with all their columns.

    Rows repeated in id and text are kept once. A row with a null id can't name
    a group, so it is kept only where its group has no id at all."""
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_distance)
    keep = (groups.where(F.col(id_column).eqNullSafe(F.col("component_id")))
            .select(F.col(id_column).alias("_kept")).distinct())
    return (docs.join(keep, docs[id_column].eqNullSafe(keep["_kept"]), "left_semi")
            .dropDuplicates([id_column, text_column]))
