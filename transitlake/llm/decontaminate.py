"""Benchmark decontamination by SimHash windows.

A document leaks a benchmark item when some run of its words, as long as the
item, has a similarity of 0.8 or more to it: the shared part of their five-word
shingles, each weighted by how often it occurs. A document shorter than the item
is one window, if it is long enough for that similarity. Windows of an item's size are
compared by SimHash first. The 64 bits are cut into one block more than the
allowed distance, so any window within that distance of an item equals it in a
block at least; those pairs are then measured exactly.

Two lists have that similarity only if they share eight ninths of their mean
length, so fingerprints are made only for windows of which that many
occur somewhere in the benchmark."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from transitlake.llm.word_hashes import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
LEAST_KNOWN = 2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) - 1e-9   # the part of two lists' mean length that must be shared
MAX_DISTANCE = 24     # a window at the least similarity differs in about 9 bits, rarely in more than 15
ITEMS_PER_BLOCK = 20_000


@dataclass
class Items:
    """Benchmark items with equally wide shingles and equally many of them."""
    width: int
    size: int
    ids: list
    shingles: np.ndarray      # one sorted row per item
    fingerprints: np.ndarray


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Row i: how many of the first i hashes have each of the 64 bits."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


def window_fingerprints(counts: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the `size` hashes from each start, given their bit counts."""
    ones = 2 * (counts[starts + size] - counts[starts]) > size
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64).ravel()


def group_items(rows: list[tuple]) -> list[Items]:
    """Items from (id, text) rows; those without a word are left out."""
    groups: dict[tuple[int, int], list] = {}
    for key, text in rows:
        words = word_hashes((text or "").encode().lower())[0]
        if len(words):
            width = min(SHINGLE_WORDS, len(words))
            hashes = shingle_hashes(words, width)
            groups.setdefault((width, len(hashes)), []).append((key, hashes))
    return [Items(width, size, [k for k, _ in own], np.sort([h for _, h in own], axis=1),
                  np.concatenate([window_fingerprints(bit_counts(h), np.array([0]), size) for _, h in own]))
            for (width, size), own in sorted(groups.items(), key=lambda x: x[0])]


def within_distance(windows: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (window, item) index pairs that differ in at most MAX_DISTANCE bits, by blocks that are equal."""
    edges = np.linspace(0, 64, MAX_DISTANCE + 2).astype(int)
    pairs = []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        cut = lambda x: x >> np.uint64(low) & np.uint64((1 << high - low) - 1)
        order = np.argsort(cut(items), kind="stable")
        known, wanted = cut(items)[order], cut(windows)
        first, last = np.searchsorted(known, wanted, "left"), np.searchsorted(known, wanted, "right")
        window = np.repeat(np.arange(len(windows)), last - first)
        offset = np.arange(len(window)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
        item = order[np.repeat(first, last - first) + offset]
        near = np.bitwise_count(windows[window] ^ items[item]) <= MAX_DISTANCE
        pairs.append(window[near] * len(items) + item[near])
    return np.divmod(np.unique(np.concatenate(pairs)), len(items))


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight of two shingle lists; a shingle weighs as often as it occurs."""
    values, n = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = np.bincount(n[:len(a)], minlength=len(values)), np.bincount(n[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def leaks_in(text: bytes, groups: list[Items], known: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[tuple]:
    """(item id, first word, similarity) of the best window for each item that the text leaks. `known` has the
    items' shingles by width, and which last 16 bits occur among them."""
    words, best = word_hashes(text.lower())[0], {}
    for width, (shingles, ends) in known.items():
        hashes = shingle_hashes(words, width)
        hits = np.flatnonzero(ends[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
        hits = hits[shingles[np.minimum(np.searchsorted(shingles, hashes[hits]), len(shingles) - 1)] == hashes[hits]]
        if not len(hits):
            continue
        reach = max(g.size for g in groups if g.width == width)
        for part in np.split(hits, np.flatnonzero(np.diff(hits) >= 2 * reach) + 1):
            base = max(0, int(part[0]) - reach + 1)
            near = hashes[base:int(part[-1]) + reach]
            counts = bit_counts(near)
            inside = np.zeros(len(near) + 1, np.int32)
            inside[part - base + 1] = 1
            inside = np.cumsum(inside)
            for g in groups:
                size = min(g.size, len(near))   # less than the item's only if the whole text is shorter
                if g.width != width or size < LEAST_SIMILARITY * g.size - 1e-9:
                    continue
                starts = np.flatnonzero(inside[size:] - inside[:-size] >= LEAST_KNOWN * (size + g.size) / 2)
                if not len(starts):
                    continue
                for w, i in zip(*within_distance(window_fingerprints(counts, starts, size), g.fingerprints)):
                    s = int(starts[w])
                    similarity = shingle_similarity(near[s:s + size], g.shingles[i])
                    if similarity >= LEAST_SIMILARITY and similarity > best.get((g.ids[i],), (0, 0))[1]:
                        best[(g.ids[i],)] = (base + s, similarity)
    return [(key, at, similarity) for (key,), (at, similarity) in best.items()]


def leaks(text: Column, benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Column:
    """An array of (item_id, word, similarity) for the items of `benchmark` that a text leaks.

    Null and empty texts leak nothing; items without a word are never leaked; an
    item of fewer than five words is one shingle. Repeated item ids are reported
    once, with their most similar window. The benchmark reaches the tasks in
    blocks of about 20,000 items, each applied to every text."""
    blocks = math.ceil(benchmark.count() / ITEMS_PER_BLOCK)
    kind = benchmark.schema[id_column].dataType
    found = []
    for b in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)) == b)
        groups = group_items([tuple(r) for r in own.select(id_column, text_column).collect()])
        found.append(leaks_of_block(groups, kind)(text.cast("binary")))
    empty = F.array().cast(f"array<struct<item_id: {kind.simpleString()}, word: int, similarity: double>>")
    return F.concat(empty, *found)


def leaks_of_block(groups: list[Items], kind):
    known = {}
    for w in sorted({g.width for g in groups}):
        shingles = np.unique(np.concatenate([g.shingles.ravel() for g in groups if g.width == w]))
        known[w] = shingles, np.isin(np.arange(1 << 16), (shingles & np.uint64(0xFFFF)).astype(np.int64))
    item = pa.struct([("item_id", to_arrow_type(kind)), ("word", pa.int32()), ("similarity", pa.float64())])

    @F.arrow_udf(f"array<struct<item_id: {kind.simpleString()}, word: int, similarity: double>>")
    def search(texts: pa.Array) -> pa.Array:
        rows = [leaks_in(t.as_py(), groups, known) if t.is_valid else [] for t in texts]
        return pa.array([[dict(zip(("item_id", "word", "similarity"), x)) for x in r] for r in rows], pa.list_(item))

    return search


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, item_id, word, similarity) for each document and benchmark item it leaks."""
    found = docs.select(F.col(id_column), F.explode(leaks(F.col(text_column), benchmark)).alias("leak"))
    return found.select(id_column, "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that leak no benchmark item, with their columns as they are."""
    return docs.where(F.size(leaks(F.col(text_column), benchmark)) == 0)
