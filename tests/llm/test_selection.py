"""Hard negatives, packing and filter audits against brute force, and languages of odd texts. All texts and vectors are made up."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlake.llm import filter_audit, language_id, sequence_packing, simhash_dedup
from transitlake.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, label string, embedding array<double>, id string, rank int"


def mined(rows, anchors):
    """The definition, over all pairs."""
    own = {}
    for i, label, v, *_ in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e4 for x in v):
            own[i] = min(own.get(i, (label, [math.inf])), (label, [math.floor(256 * x) for x in v]))
    out = []
    for a in filter(anchors, own):
        scores = sorted((-sum(x * y for x, y in zip(own[a][1], v)), i, label) for i, (label, v) in own.items())
        for p, positive, _ in [s for s in scores if s[2] == own[a][0] and s[1] != a][:5]:
            fits = [s for s in scores if s[2] != own[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:5], 1)]
    return Counter(out)


def test_hard_negatives_equal_all_pairs(spark):
    r = random.Random(1)
    rows = [(i, r.choice(["a", "a", "b", "c"]), [round(r.gauss(0.2, 0.4), 1) for _ in range(r.choice([11, 11, 8]))], "x", None) for i in range(300)]
    rows += [(400 + i, "b", rows[20][2], "x", None) for i in range(30)]                    # ties
    rows += [(500, None, [1.0], "", 1), (510, "a", None, "", 1), (520, "a", [None, 1.0], "", 1), (530, "a", [math.nan], "", 1), (540, "a", [1e300], "", 1),
             (550, "lonely", [9.0] * 11, "", 1), (None, "a", [1.0], "", 1), (560, "a", [], "", 1), (20, "a", [0.5] * 11, "", 1), rows[3]]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("vec_id") % 10 == 0)
    want = mined(rows, lambda i: i % 10 == 0)
    assert Counter(map(tuple, got.collect())) == want and len(want) > 300
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def fewest(counts, capacity):
    """A number of sequences that no packing can do with less than (Martello and Toth)."""
    total = lambda least, most: sum(n * k for n, k in counts.items() if least <= n <= most)
    number = lambda least, most: sum(k for n, k in counts.items() if least <= n <= most)
    half = capacity // 2
    return max(number(half + 1, capacity) + max(0, math.ceil((total(k, half) + total(half + 1, capacity - k)) / capacity) - number(half + 1, capacity - k))
               for k in range(half + 1))


def test_packing_wastes_little_and_loses_nothing(spark):
    r = random.Random(2)
    texts = ["".join(r.choices(["a", " the", " Haus", "\n", "é", "12", "!", "<|endoftext|>"], k=r.choice([3, 40, 150, 700]))) for _ in range(200)]
    rows = [(i, t, "x", 1) for i, t in enumerate([*texts, None, "", " " * 3000, texts[0]])] + [(None, "a", "x", 1), (5, texts[5], "x", 1)]
    got = sequence_packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece string, length int").repartition(3), capacity=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 64 or 64
        for piece, (a, b) in enumerate(zip([0, *range(first, len(ids), 64)], range(first, len(ids) + 1, 64))):
            want[i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter(x[:5] for x in got) == want
    ends = Counter()
    for x in sorted(got, key=lambda x: (x.sequence_id, x.offset)):
        assert x.offset == ends[x.sequence_id]
        ends[x.sequence_id] += x.length
    assert max(ends.values()) <= 64 and len(ends) <= fewest(Counter(x.length for x in got), 64) + 1
    assert sequence_packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_packing_plan_places_every_length_once():
    r = random.Random(3)
    for _ in range(150):
        capacity = r.randint(1, 60)
        counts = {n: r.choice([1, 2, 7, 1000]) for n in range(1, capacity + 1) if r.random() < 0.4}
        plan = sequence_packing.Plan(counts, capacity)
        filled, seen = Counter(), Counter()
        for length, first, each, sequence, offset in sorted(plan.placements, key=lambda p: p[4]):
            number = next((p[1] for p in sorted(plan.placements) if p[0] == length and p[1] > first), counts[length]) - first
            assert number % each == 0
            for row in range(number // each):
                assert filled[sequence + row] == offset
                filled[sequence + row] += each * length
            seen[length] += number
        assert seen == Counter(counts) and max(filled.values(), default=0) <= capacity
        assert not counts or set(filled) == set(range(plan.sequences))


def test_filter_audit_equals_applying_the_filters(spark):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefgh", k=r.randint(1, 4)))
    texts = [" ".join([word() for _ in range(r.choice([5, 99, 100, 130]))] + ["A" * r.choice([0, 9, 60])] + r.choices(["", "#", " x"], k=1)) for _ in range(60)]
    rows = [(i, r.choice(texts[:40] + [None, "", "  \n "]), r.choice(["de", "en", None, ""]), r.random() < 0.3) for i in range(150)]
    rows += [(None, texts[0], "de", None), rows[7]]
    judged = filter_audit.document_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string, fails boolean").repartition(3),
                                            f"{spark.sparkContext.getCheckpointDir()}/judged-{r.random()}")
    fails = {k: F.col("fails")[n] for k, n in zip("ABCDE", ["few_words", "repetitive", "capitals", "symbols", "copy"])}
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in filter_audit.audit_filters(judged, fails, F.col("doc.lang"), {"good": F.col("doc.fails")}).collect()}

    masks = []
    for i, text, lang, good in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        smaller = any((u or "") == t and j is not None and (i is None or j < i) for j, u, *_ in rows)
        masks.append((lang or "", bool(good), {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                                               "D": bool(re.search(r"[#$%&*|]", t)), "E": smaller}))
    want, shapley = {}, Counter()
    for part in {m[0] for m in masks}:
        for order in map("".join, permutations("ABCDE")):
            left = [m for m in masks if m[0] == part]
            for step, f in enumerate(order, 1):
                gone, kept = [m for m in left if m[2][f]], [m for m in left if not m[2][f]]
                failing = [m for m in masks if m[0] == part and m[2][f]]
                want[part, order, step] = [len(kept), len(gone), len(failing) - len(gone), sum(sum(m[2].values()) == 1 for m in failing), sum(m[1] for m in gone)]
                shapley[part, f] += len(gone)
                left = kept
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_links_form_one_forest_whatever_the_buckets(spark, tmp_path, monkeypatch):
    r = random.Random(5)
    centre = r.getrandbits(62)
    near = {centre ^ sum(1 << b for b in r.sample(range(62), r.choice([0, 1, 2]))) for _ in range(300)}
    prints = spark.createDataFrame([(p,) for p in near | {r.getrandbits(62) for _ in range(100)}], "fp long")
    for size in (4_000_000, 3_000):
        monkeypatch.setattr(simhash_dedup, "VARIANTS_PER_BUCKET", size)
        links = simhash_dedup.fingerprint_links(prints, 4, f"{tmp_path}/{size}").collect()
        assert sorted(x.dst for x in links) == sorted(near - {min(near)}) and {x.src for x in links} == {min(near)}


@pytest.fixture(scope="module")
def languages(spark):
    letters = {"xx": "abcde", "yy": "fghij"}
    r = random.Random(6)
    rows = [(i, " ".join("".join(r.choices(letters[lang], k=5)) for _ in range(50)), lang) for i, lang in enumerate(["xx", "yy"] * 20)]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_of_odd_texts(spark, languages):
    texts = ["ᏣᎳᎩ" * 40, "Ꮳ" * 5000, "abcab ceda", "FGHI²jif", "²", "½ ①", "12 _ !", "", None, "日本語" * 30, "abcde" * 400]
    got = {r.text: r for r in language_id.identify(spark.createDataFrame([(t,) for t in texts], "text string"), languages).collect()}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {t for t, r in got.items() if r.lang_pred == "und"} == {"²", "½ ①", "12 _ !", "", None}
    assert [got[t].lang_pred for t in ("abcab ceda", "FGHI²jif", "abcde" * 400)] == ["xx", "yy", "xx"]
