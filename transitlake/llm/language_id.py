"""Language identification by unigram pieces, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary. The
probability of a word is the sum, over every way to cut it into pieces, of the
product of their probabilities; the forward algorithm gets it in one pass from
left to right. A text's score adds up its words' log probabilities.

The forward pass runs over all distinct words of a few thousand texts at
once, one column of letters after another, so its memory is bounded by the
number of words in such a block and each word is worked out once per block."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")        # letters, and signs such as ² that count as numbers
UNDETERMINED = "und"
WORD_START = "▁"  # how the vocabulary marks a word's first piece
LONGEST_WORD = 40      # longer runs of letters are cut, so that words can be worked on in columns
TINY = 1e-100          # probabilities below this are scaled up, and their logarithms down again
BLOCK_WORDS = 200_000
STEP = np.uint64(0x100000001B3)


@dataclass
class LanguageModel:
    """Piece probabilities: `hashes[n]` are sorted hashes of the n-letter pieces, `probabilities[n]` a row
    for each with a column per language, `unseen` each language's probability of a letter that is no piece."""
    languages: list[str]
    hashes: dict[int, np.ndarray]
    probabilities: dict[int, np.ndarray]
    unseen: np.ndarray


def letter_words(text: str) -> list[str]:
    """A text's runs of letters in lower case, with the mark of a word's start, cut at LONGEST_WORD."""
    found = WORD.findall(text.lower())
    if not all(map(str.isalpha, found)):
        found = [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]
    return [WORD_START + w[i:i + LONGEST_WORD] for w in found for i in range(0, len(w), LONGEST_WORD)]


def codes(words: list[str], length: int) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).reshape(-1, length).astype(np.uint64)


def piece_counts(docs: DataFrame, text: Column, language: Column, vocabulary: str) -> DataFrame:
    """(language, piece, n): how often the vocabulary's own segmentation uses each piece."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
        found: Counter = Counter()
        for batch in batches:
            for lang, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = " ".join(w[1:] for w in letter_words(t))
                found.update((lang, p) for p in pieces.encode(words))
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.int32()),
             pa.array(list(found.values()), pa.int64())], ["language", "piece", "n"])

    used = docs.select(language.alias("language"), text.alias("text")).where("language is not null and text is not null")
    return (used.mapInArrow(count, "language string, piece int, n long")
            .groupBy("language", "piece").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
          vocabulary: str | None = None, texts_per_language: int = 2000) -> LanguageModel:
    """Learn piece probabilities from labelled documents.

    About `texts_per_language` texts of each language are used, chosen by a hash
    of their id; all of them where there are fewer. Rows without text or label
    teach nothing. The model holds one number per piece and language, whatever
    the size of `docs`. `vocabulary` is a sentencepiece model file, by default
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    text, language = F.col(text_column), F.col(language_column)
    labelled = docs.where(text.isNotNull() & language.isNotNull())
    sizes = {r["l"]: r["n"] for r in labelled.groupBy(language.alias("l")).agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.lit(1.0)
    for lang, n in sizes.items():
        share = F.when(language == lang, min(1.0, texts_per_language / n)).otherwise(share)
    chosen = labelled.where(F.pmod(F.xxhash64(F.col(id_column)), F.lit(1_000_000)) < share * 1_000_000)
    rows = piece_counts(chosen, text, language, vocabulary).collect()

    pieces = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    languages = sorted({r["language"] for r in rows})
    counts = np.full((pieces.get_piece_size(), len(languages)), 0.01)
    for r in rows:
        counts[r["piece"], languages.index(r["language"])] += r["n"]
    probabilities = counts / counts.sum(axis=0)
    model = LanguageModel(languages, {}, {}, probabilities.min(axis=0, initial=1.0) / 100)
    by_length: dict[int, list[int]] = {}
    for i in range(pieces.get_piece_size()):
        p = pieces.id_to_piece(i)
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)):
            by_length.setdefault(len(p), []).append(i)
    for length, ids in by_length.items():
        hashes = span_hashes(codes([pieces.id_to_piece(i) for i in ids], length), length)[:, 0]
        order = np.argsort(hashes)
        model.hashes[length], model.probabilities[length] = hashes[order], probabilities[np.array(ids)[order]]
    return model


def span_hashes(letters: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of each run of `length` letters in each row."""
    runs = letters.shape[1] - length + 1
    value = np.zeros((len(letters), runs), np.uint64)
    for i in range(length):
        value = value * STEP + letters[:, i:i + runs] + np.uint64(1)
    return value


def word_log_probabilities(words: list[str], model: LanguageModel) -> np.ndarray:
    """Row per word, column per language: log of the probability summed over all segmentations."""
    out = np.zeros((len(words), len(model.languages)))
    lengths, longest = np.array([len(w) for w in words]), max(model.hashes, default=1)
    for n in np.unique(lengths).tolist():
        own = np.flatnonzero(lengths == n)
        letters = codes([words[i] for i in own], n)
        forward = np.zeros((n + 1, len(own), len(model.languages)))
        forward[0] = 1
        scaled = np.zeros(forward.shape[1:])
        spans = {k: span_hashes(letters, k) for k in model.hashes if k <= n}
        for end in range(1, n + 1):
            forward[end] = forward[end - 1] * model.unseen
            for k, hashes in spans.items():
                if k <= end:
                    wanted, known = hashes[:, end - k], model.hashes[k]
                    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                    hit = np.flatnonzero(known[at] == wanted)
                    forward[end, hit] += forward[end - k, hit] * model.probabilities[k][at[hit]]
            small = forward[end] < TINY
            if small.any():
                forward[max(0, end + 1 - longest):end + 1, small] /= TINY
                scaled[small] += np.log(TINY)
        out[own] = np.log(forward[n]) + scaled
    return out


def text_scores(texts: pa.Array, model: LanguageModel) -> Iterator[tuple[str, float]]:
    """(language, posterior) of each text, by blocks of texts that share their words' scores."""
    index: dict[str, int] = {}
    block: list[np.ndarray] = []

    def finish() -> Iterator[tuple[str, float]]:
        scores = word_log_probabilities(list(index), model)
        for ids in block:
            if not len(ids) or not model.languages:
                yield UNDETERMINED, 0.0
                continue
            total = scores[ids].sum(axis=0)
            best = int(total.argmax())
            yield model.languages[best], float(1 / np.exp(total - total[best]).sum())
        index.clear()
        block.clear()

    for t in texts:
        words = letter_words(t.as_py() or "")
        block.append(np.array([index.setdefault(w, len(index)) for w in words], np.int32))
        if len(index) > BLOCK_WORDS:
            yield from finish()
    yield from finish()


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """`docs` with the columns lang_pred and score, the language's share of the probability.

    A text that is null or has no letter is `und` with score 0, as is every text
    when the model knows no language. Of equally probable languages the first by
    name is taken. Only the text is looked at."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = list(text_scores(texts, model))
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return (docs.withColumn("_language", predict(F.col(text_column)))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")})
            .drop("_language"))


def with_known_language(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                        least_score: float = 0.3) -> DataFrame:
    """The documents whose language can be told: not `und`, and at least `least_score`. Columns stay as they are."""
    told = identify(docs.select(F.struct("*").alias("_doc"), F.col(text_column).alias("_text")), model, "_text")
    return told.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_score)).select("_doc.*")
