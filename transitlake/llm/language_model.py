"""Corpus-wide trigram language model in memory-mapped Elias-Fano tries.

A text is its words in lower case and one end mark. The vocabulary is a sorted
list of word hashes with counts; a word's id is its place there. The trie's
second level lists each word's successors: pointers say where a word's
successors begin, and the successors are numbered relative to their word. The
third level lists the successors of each pair, numbered by their rank among the
successors of the pair's second word, which are few. Each entry has a quantised
probability. All lists are monotone and kept as Elias-Fano lists in files of the
cluster's shared folder, one set for each range of words; the third level of a
range with many tokens is spread over several sets. Scoring tasks map the files,
so a model may exceed their memory.

The probability of a word w after v is max(c(vw) - D, 0) / c(v), plus the
discounted rest of v times the probability of w alone. After u and v it is
(c(uvw) + K P(w after v)) / (c(uv) + K). Counting, building and scoring go by
blocks of texts or ranges of words and see the whole corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.elias_fano import EliasFano, U
from transitlake.llm.storage import mapped_array, saved, write_file
from transitlake.llm.word_hashes import mixed, word_hashes
from transitlake.plans.workspace import run_folder

END = np.uint64(1)            # stands for the end mark among the words' hashes
BLOCK_BYTES = 8_000_000
VOCABULARY_RANGE, TRIE_RANGE = 4_000_000, 6_000_000
DISCOUNT = 0.75
PRIOR = 2.0                   # K: how many occurrences the pairs' word counts for, beside a pair's own successors
CODES_PER_DECADE = 6_000      # of the 16-bit codes for probabilities down to 1e-10


@dataclass
class Block:
    """Some texts: the hashes of their distinct words, all tokens as places in that list, tokens per text."""
    words: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


def token_blocks(texts: pa.Array) -> Iterator[Block]:
    """The texts in blocks of about BLOCK_BYTES; the first word of each block's list is the end mark."""
    def block(own: list[bytes]) -> Block:
        hashes, starts = word_hashes(b"\n".join(own).lower())
        first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in own]))
        tokens = np.insert(hashes, first[1:], END)
        codes, words = pd.factorize(np.concatenate(([END], tokens)))
        return Block(words, codes[1:], np.diff(first) + 1)

    own, size = [], 0
    for text in texts:
        own.append(text.as_py() or b"")
        size += len(own[-1])
        if size > BLOCK_BYTES:
            yield block(own)
            own, size = [], 0
    if own:
        yield block(own)


@dataclass
class LanguageModel:
    """File paths and totals; small whatever the corpus. Ranges are sorted and start with their first id."""
    tokens: int
    distinct: int
    vocabulary: list[tuple]   # (first hash, first id, hashes file, counts file)
    tries: list[tuple]        # (first id, words, pairs, tokens, most successors, pointers' low bits, successors' low bits, 10 files)
    sets: np.ndarray          # for each trie, the first set of its third level and how many it has
    triples: dict[int, tuple]     # by set: (low bits, 5 files)

    @property
    def widest(self) -> int:
        """The most successors that a word has."""
        return max(t[4] for t in self.tries)


@lru_cache(maxsize=4096)
def _list(low_bits: int, low: str, high: str, ones: str, zeros: str) -> EliasFano:
    return EliasFano(low_bits, mapped_array(low, U), mapped_array(high, U), mapped_array(ones, np.int64),
                     mapped_array(zeros, np.int64))


@lru_cache(maxsize=4096)
def _array(path: str, dtype: type) -> np.ndarray:
    return mapped_array(path, dtype)


def look_up(model: LanguageModel, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of words by hash; id -1 and count 0 for unknown ones."""
    ids, counts = np.full(len(hashes), -1, np.int64), np.zeros(len(hashes), np.int64)
    starts = np.array([r[0] for r in model.vocabulary], U)
    order = np.argsort(hashes)
    bounds = np.append(np.searchsorted(hashes[order], starts), len(hashes))
    for (_, first, words, numbers), a, b in zip(model.vocabulary, bounds[:-1], bounds[1:]):
        own = order[a:b]
        if len(own):
            known = _array(words, U)
            at = np.minimum(np.searchsorted(known, hashes[own]), len(known) - 1)
            hit = np.flatnonzero(known[at] == hashes[own])
            ids[own[hit]], counts[own[hit]] = first + at[hit], _array(numbers, np.int64)[at[hit]]
    return ids, counts


def save_array(folder: str, name: str, values: np.ndarray) -> str:
    return write_file(folder, name, [np.ascontiguousarray(values).tobytes()])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): each word's hash and how often it occurs; texts is a column of bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in token_blocks(batch.column(0)):
                n = np.bincount(block.tokens, minlength=len(block.words))
                yield pa.RecordBatch.from_arrays([pa.array(block.words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def write_vocabulary(words: DataFrame, distinct: int, folder: str) -> list[tuple]:
    """Files of sorted hashes and their counts, by ranges of the hash."""
    ranges = min(1 << 16, math.ceil(distinct / VOCABULARY_RANGE))
    part = F.floor(F.shiftrightunsigned("word", 48) * ranges / (1 << 16))

    def write(table: pa.Table) -> pa.Table:
        hashes = table.column("word").to_numpy().view(U)
        order = np.argsort(hashes)
        return pa.table({"part": table.column("part").slice(0, 1), "first": [str(hashes[order[0]])], "size": [len(order)],
                         "words": [save_array(folder, "words", hashes[order])],
                         "counts": [save_array(folder, "counts", table.column("n").to_numpy()[order])]})

    written = saved(words.withColumn("part", part).groupBy("part")
                    .applyInArrow(write, "part long, first string, size long, words string, counts string"),
                    f"{folder}/vocabulary").orderBy("part").collect()
    starts = np.cumsum([0] + [r["size"] for r in written]).tolist()
    return [(int(r["first"]), at, r["words"], r["counts"]) for r, at in zip(written, starts)]


def pair_keys(model: LanguageModel, block: Block, ids: np.ndarray) -> np.ndarray:
    """For each token, its predecessor's id and its own in one number. The end mark precedes a text."""
    own = ids[block.tokens]
    before = np.concatenate((ids[:1], own[:-1]))
    return before.astype(U) << U(32) | own.astype(U) & U(0xFFFFFFFF)


def packed(values: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unpacked(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """The numbers of each value of a column of packed numbers."""
    width = np.dtype(dtype).itemsize
    return [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(width, -1).T).view(dtype).ravel() for x in column.to_pylist()]


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's numbers."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(n, first)


def code_of(probabilities: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit codes."""
    return np.round(-np.log10(probabilities) * CODES_PER_DECADE).clip(0, 65535).astype(np.uint16)


def save_list(folder: str, values: EliasFano) -> list[str]:
    return [save_array(folder, name, getattr(values, name)) for name in ("low", "high", "ones", "zeros")]


def write_tries(texts: DataFrame, model: LanguageModel, folder: str) -> list[tuple]:
    """Count all word pairs, gather them by ranges of the first word and write each range's trie."""
    ranges = math.ceil(model.tokens / TRIE_RANGE)
    bounds = np.array([model.distinct * i // ranges for i in range(ranges + 1)], np.int64)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in token_blocks(batch.column(0)):
                keys, n = np.unique(pair_keys(model, block, look_up(model, block.words)[0]), return_counts=True)
                cuts = np.searchsorted(keys, bounds.astype(U) << U(32))
                rows = [(i, keys[a:b], n[a:b]) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()),
                     pa.array([packed(np.diff(r[1] >> U(32), prepend=U(0)).astype(np.uint32)) for r in rows], pa.binary()),
                     pa.array([packed(r[1].astype(np.uint32)) for r in rows], pa.binary()),
                     pa.array([packed(r[2].astype(np.uint32)) for r in rows], pa.binary())],
                    ["part", "before", "word", "n"])

    def build(table: pa.Table) -> pa.Table:
        before, word, n = (unpacked(table.column(c), np.uint32) for c in ("before", "word", "n"))
        keys, n = summed(np.concatenate([np.cumsum(x, dtype=U) for x in before]) << U(32) | np.concatenate(word), np.concatenate(n))
        part = table.column("part")[0].as_py()
        low, size = int(bounds[part]), int(bounds[part + 1] - bounds[part])
        before = (keys >> U(32)).astype(np.int64) - low
        totals = np.bincount(before, n, size)
        followers = np.bincount(before, minlength=size)
        pointers = EliasFano.of(np.concatenate(([0], np.cumsum(followers))).astype(U), len(keys) + 1)
        successors = EliasFano.of(before.astype(U) * U(model.distinct) + (keys & U(0xFFFFFFFF)), size * model.distinct)
        files = [*save_list(folder, pointers), *save_list(folder, successors), save_array(folder, "codes", code_of((n - DISCOUNT) / totals[before])),
                 save_array(folder, "rests", code_of(PRIOR / (n + PRIOR)))]
        return pa.table({"first": [low], "size": [size], "pairs": [len(keys)], "tokens": [n.sum()], "most": [followers.max()],
                         "pointer_bits": [pointers.low_bits], "successor_bits": [successors.low_bits], "files": [files]})

    kind = "first long, size long, pairs long, tokens long, most long, pointer_bits long, successor_bits long, files array<string>"
    written = saved(texts.mapInArrow(pairs, "part long, before binary, word binary, n binary")
                    .groupBy("part").applyInArrow(build, kind), f"{folder}/tries").orderBy("first").collect()
    return [tuple(r) for r in written]


@dataclass
class Pairs:
    """For each token with the one before it: the range of words that holds the pair (-1: none does), its place there, its
    rank among the first word's successors, their number, the pair's discounted probability, and which part of a third
    word's probability comes from shorter contexts."""
    part: np.ndarray
    place: np.ndarray
    rank: np.ndarray
    followers: np.ndarray
    probability: np.ndarray
    rest: np.ndarray


def find_pairs(model: LanguageModel, block: Block, ids: np.ndarray) -> Pairs:
    """Look up all pairs of a block. An unknown word's id has all bits set, so unknown first words come last."""
    keys = pair_keys(model, block, ids)
    order = np.argsort(keys)
    keys = keys[order]
    before = (keys >> U(32)).astype(np.int64)
    known = np.searchsorted(before, model.distinct)
    found = Pairs(np.full(len(keys), -1), *np.zeros((3, len(keys)), np.int64), np.zeros(len(keys)), np.ones(len(keys)))
    cuts = np.append(np.searchsorted(before[:known], [t[0] for t in model.tries]), known)
    for part, ((first, *_, pointer_bits, successor_bits, files), a, b) in enumerate(zip(model.tries, cuts[:-1], cuts[1:])):
        if a == b:
            continue
        own, word, token = before[a:b] - first, keys[a:b] & U(0xFFFFFFFF), order[a:b]
        pointers, successors = _list(pointer_bits, *files[:4]), _list(successor_bits, *files[4:8])
        words, at = np.unique(own, return_inverse=True)
        start, end = pointers.get(words).astype(np.int64), pointers.get(words + 1).astype(np.int64)
        found.followers[token] = (end - start)[at]
        seen = np.flatnonzero(word < U(model.distinct))
        place = successors.find(own[seen].astype(U) * U(model.distinct) + word[seen])
        seen, place = seen[place >= 0], place[place >= 0]
        token = token[seen]
        found.part[token], found.place[token], found.rank[token] = part, place, place - start[at[seen]]
        found.probability[token] = 10.0 ** (_array(files[8], np.uint16)[place] / -CODES_PER_DECADE)
        found.rest[token] = 10.0 ** (_array(files[9], np.uint16)[place] / -CODES_PER_DECADE)
    return found


def triple_keys(model: LanguageModel, block: Block, pairs: Pairs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens that may end a known triple within a text, the set of the third level for each, and its key there."""
    third = 1 + np.flatnonzero((block.tokens[:-1] != 0) & (pairs.part[:-1] >= 0) & (pairs.part[1:] >= 0))
    keys = pairs.place[third - 1].astype(U) * U(model.widest) + pairs.rank[third].astype(U)
    first, sets = model.sets[pairs.part[third - 1]].T
    return third, first + (mixed(keys) % sets.astype(U)).astype(np.int64), keys


def by_set(sets: np.ndarray, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each set that occurs, and the places of its keys in ascending order of the keys."""
    order = np.argsort(keys)
    order = order[np.argsort(sets[order], kind="stable")]
    starts = np.flatnonzero(np.diff(sets[order], prepend=-1))
    for own in np.split(order, starts[1:]) if len(order) else []:
        yield int(sets[own[0]]), own


def write_triples(texts: DataFrame, model: LanguageModel, folder: str) -> dict[int, tuple]:
    """Count all word triples and write the third level, its sets being about equally large however frequent a word is."""
    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in token_blocks(batch.column(0)):
                _, sets, keys = triple_keys(model, block, find_pairs(model, block, look_up(model, block.words)[0]))
                rows = [(number, *np.unique(keys[own], return_counts=True)) for number, own in by_set(sets, keys)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([packed(np.diff(r[1], prepend=U(0))) for r in rows], pa.binary()),
                     pa.array([packed(r[2].astype(np.uint32)) for r in rows], pa.binary())], ["number", "keys", "n"])

    def build(table: pa.Table) -> pa.Table:
        keys, n = summed(np.concatenate([np.cumsum(x, dtype=U) for x in unpacked(table.column("keys"), U)]),
                         np.concatenate(unpacked(table.column("n"), np.uint32)))
        number = table.column("number")[0].as_py()
        trie = model.tries[int(np.searchsorted(model.sets[:, 0], number, "right")) - 1]
        rest = 10.0 ** (_array(trie[-1][9], np.uint16)[(keys // U(model.widest)).astype(np.int64)] / -CODES_PER_DECADE)
        held = EliasFano.of(keys, trie[2] * model.widest)
        return pa.table({"number": [number], "bits": [held.low_bits],
                         "files": [[*save_list(folder, held), save_array(folder, "codes", code_of(n * rest / PRIOR))]]})

    written = saved(texts.mapInArrow(triples, "number long, keys binary, n binary").groupBy("number")
                    .applyInArrow(build, "number long, bits long, files array<string>"), f"{folder}/triples").collect()
    return {r["number"]: (r["bits"], r["files"]) for r in written}


def train(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Learn from all texts of `docs`; a null text counts as an empty one. Other columns are ignored."""
    folder = run_folder(docs.sparkSession, "language_model")
    texts = docs.select(F.col(text_column).cast("binary").alias("text"))
    words = saved(count_words(texts), f"{folder}/words")
    distinct, tokens = words.agg(F.count("word"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if distinct >= 1 << 32:
        raise ValueError("the vocabulary exceeds 32-bit word ids")
    model = LanguageModel(tokens, distinct, [], [], np.empty((0, 2), np.int64), {})
    if tokens:
        model.vocabulary = write_vocabulary(words, distinct, folder)
        model.tries = write_tries(texts, model, folder)
        sizes = np.array([math.ceil(t[3] / TRIE_RANGE) for t in model.tries])
        model.sets = np.stack((np.cumsum(sizes) - sizes, sizes), axis=1)
        model.triples = write_triples(texts, model, folder)
    return model


def score_block(model: LanguageModel, block: Block) -> list[np.ndarray]:
    """Per text: tokens, known tokens, log10 probability by single words, log10 probability by the model."""
    ids, counts = look_up(model, block.words)
    alone = (counts + 1) / (model.tokens + model.distinct + 1)
    starts = np.concatenate(([0], np.cumsum(block.lengths)[:-1]))
    likely = alone[block.tokens]
    if model.tokens:
        pairs = find_pairs(model, block, ids)
        before = counts[np.concatenate(([0], block.tokens[:-1]))]
        likely = likely * np.where(before > 0, DISCOUNT * pairs.followers / np.maximum(before, 1), 1) + pairs.probability
        likely[1:] *= np.where(block.tokens[:-1] != 0, pairs.rest[:-1], 1)
        third, sets, keys = triple_keys(model, block, pairs)
        for number, own in by_set(sets, keys):
            if number in model.triples:
                bits, files = model.triples[number]
                at = _list(bits, *files[:4]).find(keys[own])
                likely[third[own[at >= 0]]] += 10.0 ** (_array(files[4], np.uint16)[at[at >= 0]] / -CODES_PER_DECADE)
    total = lambda values: np.add.reduceat(values, starts)
    return [block.lengths, total((counts > 0).astype(np.int64)[block.tokens]),
            total(np.log10(alone)[block.tokens]), total(np.log10(likely))]


def score(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """`docs` with n_tokens, n_known, base_score and score in the struct column `lm`.

    Scores are log10 probabilities of the whole text and its end; a null text
    counts as an empty one. With a model learned from nothing they are 0."""
    kind = "struct<n_tokens: long, n_known: long, base_score: double, score: double>"

    @F.arrow_udf(kind)
    def scores(texts: pa.Array) -> pa.Array:
        blocks = [score_block(model, b) for b in token_blocks(texts)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in zip(*blocks)],
                                          ["n_tokens", "n_known", "base_score", "score"])

    return docs.withColumn("lm", scores(F.col(text_column).cast("binary")))
