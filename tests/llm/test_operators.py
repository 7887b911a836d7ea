"""Corpus operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import io
import math
import random
import tempfile
import zipfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from transitlake.llm import (decontaminate, hamming_search, language_id, language_model, licences, line_templates, mixing,
                             simhash_dedup, token_counts, warc_packages)
from transitlake.llm.elias_fano import EliasFano

DOCS = "doc_id long, text string, lang string, source string, id string, line string"


def sentence(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Words made up for the test."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """Rows with null columns, and with columns named like the operators' own."""
    rows = [(i, t, None, None if (i or 0) % 3 == 0 else f"s{i % 2}", "x", None) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


ODD = [(1, None), (2, ""), (3, " \n "), (4, "one"), (4, "one"), (None, "one"), (None, None), (5, sentence(5, 40_000)), (6, "é\0 ß")]


def simhash(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    base = sentence(1, 300)
    near = [(10 + i, base + " " + sentence(i, i % 4)) for i in range(30)]
    texts = ODD + near + [(100 + i, sentence(i, 60)) for i in range(40)]
    got = simhash_dedup.near_duplicate_groups(documents(spark, texts)).collect()
    prints = [simhash(t) for _, t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    first = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in set(group)}
    assert Counter(map(tuple, got)) == Counter((t[0], f"{p:016x}", first[g]) for t, p, g in zip(texts, prints, group))
    kept = simhash_dedup.keep_one_per_group(documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({f for f in first.values()})
    assert kept.columns == documents(spark, texts).columns


def test_recurring_lines_stay_in_the_first_document(spark):
    shared, number = sentence(2, 60), "call the office on %d before noon please"
    long = sentence(3, 20).split()
    other = " ".join([*long[:10], "different", *long[11:]])
    texts = ODD + [(11, f"{sentence(11, 9)}\n{shared}\n{shared}"), (12, f"{shared}\n{sentence(12, 9)}"), (13, shared),
                   (14, f"{number % 5}\n{sentence(14, 9)}"), (15, f"{number % 77}\n{sentence(15, 9)}\nso it"),
                   (16, f"{' '.join(long)}\nso it"), (17, f"{other}\n{sentence(17, 9)}")]
    got = line_templates.drop_recurring_lines(documents(spark, texts))
    want = dict(texts[len(ODD):]) | {12: sentence(12, 9), 15: f"{sentence(15, 9)}\nso it", 16: " ".join(long), 17: sentence(17, 9)}
    del want[13]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(ODD) + Counter(want.items())
    assert got.columns == documents(spark, texts).columns


def test_short_lines_recur_by_their_exact_words(spark):
    texts = [(1, "Les.\n窓を開けてください。\npage 7\nso it is"), (2, f"{sentence(2, 9)}\nLes."), (3, f"窓を開けてください。\n{sentence(3, 9)}"),
             (4, f"page 7\n{sentence(4, 9)}\nles."), (5, f"so it is 7\n{sentence(5, 9)}")]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, texts)).collect()}
    assert got == dict(texts) | {2: sentence(2, 9), 3: sentence(3, 9)}


def test_leaks_are_found_and_others_left(spark):
    items = [(i, sentence(200 + i, 15 + 3 * i)) for i in range(12)] + [(20, None), (21, ""), (22, "two words")]
    edited = items[11][1].split()
    edited[-1] = "changed"
    texts = ODD + [(10 + i, f"{sentence(i, 50)} {t.upper()}\n{sentence(90 + i, 30)}") for i, t in items[:11]]
    texts += [(30, " ".join(edited)), (31, " ".join(items[3][1].split()[:12])), (32, "with two words in it")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.leaked_items(documents(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(10 + i, i) for i in range(11)} | {(30, 11), (32, 22)}
    assert all(r.similarity == 1 and r.word == 50 for r in got if r.doc_id < 30)
    kept = decontaminate.without_leaks(documents(spark, texts), bench)
    assert kept.count() == len(texts) - len(got)
    assert decontaminate.leaked_items(documents(spark, texts), bench.limit(0)).count() == 0


def test_texts_shorter_than_an_item_leak_it():
    item = sentence(1, 34).split()
    groups = decontaminate.group_items([(7, " ".join(item))])
    known = {5: (groups[0].shingles[0], np.ones(1 << 16, bool))}
    found = {n: decontaminate.leaks_in(" ".join(item[:n]).encode(), groups, known) for n in (33, 28, 27)}
    assert found == {33: [(7, 0, 29 / 30)], 28: [(7, 0, 24 / 30)], 27: []}


def test_windows_at_the_least_similarity_are_found():
    for i in range(1000):
        item = sentence(i, 13).split()
        groups = decontaminate.group_items([(i, " ".join(item))])
        known = {5: (groups[0].shingles[0], np.ones(1 << 16, bool))}
        assert decontaminate.leaks_in(" ".join([*item[:-1], "changed"]).encode(), groups, known) == [(i, 0, 0.8)]


def test_mixing_reaches_target_shares(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("word " * 5).alias("text"),
                                    F.when(F.col("id") % 10 == 0, "b").when(F.col("id") % 10 == 1, None).otherwise("a").alias("source"))
    n = {r.source: r["count"] for r in mixing.mix_sources(rows, {"a": 1, "b": 3}).groupBy("source").count().collect()}
    assert None not in n and abs(n["a"] - 1500) < 150 and abs(n["b"] - 4500) < 270
    equal = {r.source: r["count"] for r in mixing.mix_sources(rows).groupBy("source").count().collect()}
    assert all(abs(equal[s] - 2000) < 200 for s in ("a", "b", None))
    copies = mixing.mix_sources(rows, {"b": 1}).groupBy("doc_id").count().collect()
    assert max(r["count"] for r in copies) > 12 and copies == mixing.mix_sources(rows, {"b": 1}).groupBy("doc_id").count().collect()
    assert mixing.mix_sources(documents(spark, ODD)).columns == documents(spark, ODD).columns


def test_poisson_steps_are_the_distribution_function(spark):
    steps = mixing.poisson_steps(spark.createDataFrame([("a", 0.0), ("b", 2.5), ("c", 900.0)], "source string, rate double"))
    for r in steps.collect():
        rate = {"a": 0.0, "b": 2.5, "c": 900.0}[r.source]
        term = lambda k: math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) if rate else float(k == 0)
        assert np.allclose(r.steps, np.cumsum([term(k) for k in range(len(r.steps))])) and r.steps[-1] > 1 - 1e-9


def test_token_counts_equal_the_tokenizer(spark):
    texts = ODD + [(10 + i, sentence(i, 7 * i)) for i in range(60)]
    folder = tempfile.mkdtemp(prefix="tokens-")
    files = token_counts.write_token_files(documents(spark, texts), folder)
    names = {(r.file, i): x for r in files.collect() for i, x in enumerate(r.ids)}
    import os
    encode = token_counts.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    want = Counter((i, len(encode(t or ""))) for i, t in texts)
    for block in (64, 100_000):
        got = token_counts.count_tokens(files.select("file", "tokens"), block).collect()
        assert Counter((names[r.file, r.place], r.n_tokens) for r in got) == want


def test_packages_round_trip(spark):
    big, other = "<p>é" * 400, "<i>" * 700
    pages = [(1, "http://a/ b\r\n", big), (2, None, big), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", other), (None, "u", big)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc_packages.read_packages(warc_packages.write_packages(rows, tempfile.mkdtemp(prefix="warc-"))).collect()
    got = {r.record_id.rpartition(":")[2]: r for r in records}
    assert len(records) == len(pages)
    for page, _, html in pages:
        r, payload = got["" if page is None else str(page)], (html or "").encode()
        revisit = html == big and page != 2
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:x-page:2") if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)


def test_directory_reads_zip64_and_refuses_packed_members(tmp_path):
    import pyarrow as pa
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("archive/a", "w", force_zip64=True) as member:
            member.write(b"content")
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    f = pa.PythonFile(io.BytesIO(out.getvalue()), "r")
    stored, packed = warc_packages.directory(f)
    assert f.read_at(stored.size, warc_packages.member_start(f, stored)) == b"content"
    with pytest.raises(ValueError):
        warc_packages.member_start(f, packed)


def test_search_equals_all_distances(spark):
    r = np.random.default_rng(5)
    vectors = [(i, r.normal(size=64).tolist()) for i in range(300)] + [(1000 + i, [1.0] * 64) for i in range(50)]
    rows = spark.createDataFrame([*vectors, (None, [1.0]), (7777, None)], "vec_id long, embedding array<double>")
    got = hamming_search.nearest_vectors(rows, F.col("vec_id") % 20 == 0, 7).collect()
    ids = np.array([v[0] for v in vectors])
    bits = np.array([v[1] for v in vectors]) > 0
    want = set()
    for i in np.flatnonzero(ids % 20 == 0):
        distance = (bits != bits[i]).sum(axis=1)
        near = [j for j in np.lexsort((ids, distance)) if j != i][:7]
        want |= {(int(ids[i]), n + 1, int(ids[j]), int(distance[j])) for n, j in enumerate(near)}
    assert {tuple(x) for x in got} == want and len(got) == len(want)
    assert hamming_search.nearest_vectors(rows.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_licence_notices_are_confirmed(spark):
    texts = ODD + [(10, f"{sentence(1, 30)}\nReleased under the MIT License."), (11, "Licensed under CC BY-NC 4.0.\nMore words."),
                   (12, "the license of the driver was released under pressure")] + [(20 + i, sentence(i, 30)) for i in range(60)]
    got = {(r.doc_id, r.line, r.family) for r in licences.find_notices(documents(spark, texts)).collect()}
    assert got == {(10, 1, "MIT"), (11, 0, "CC-BY-NC")}


def test_wrapped_licence_notices_are_found(spark):
    """File headers made up for the test, wrapped as usual and set between other words."""
    headers = {}
    for i, family in enumerate(["MIT", "BSD", "GPL", "LGPL", "MPL"]):
        words = max(licences.NOTICES[family], key=len).split()
        lines = [" ".join(words[k:k + 6]) for k in range(0, len(words), 6)]
        headers[10 + i] = family, f"{sentence(i, 20)}\n\n# Copyright of somebody\n# " + "\n# ".join(lines) + f" {sentence(50 + i, 8)}\n{sentence(70 + i, 9)}", len(lines)
    inside = f"{sentence(1, 60)} Licensed under the Mozilla Public License 2.0. {sentence(2, 60)}"
    apart = "Licensed under the Apache\n\nLicense, Version 2.0."
    texts = ODD + [(i, t) for i, (_, t, _) in headers.items()] + [(30, inside), (31, apart)] + [(40 + i, sentence(i, 30)) for i in range(60)]
    got = licences.find_notices(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.line, r.family) for r in got) == Counter([(i, 3, f) for i, (f, _, _) in headers.items()] + [(30, 0, "MPL")])
    assert all(r.paragraph.count("\n") == headers[r.doc_id][2] - 1 for r in got if r.doc_id < 30)


def test_language_is_told_on_held_out_texts(spark):
    alphabet = {"aa": "abcde", "bb": "defgh", "cc": "ijklm"}
    rows = [(i, sentence(i, 12, alphabet[k]), k, None, None, None) for i in range(90) for k in alphabet]
    model = language_id.train(spark.createDataFrame(rows, DOCS))
    tests = ODD + [(100 + i, sentence(1000 + i, 12, alphabet[k])) for i, k in enumerate(alphabet)]
    told = {r.doc_id: r for r in language_id.identify(documents(spark, tests), model).collect()}
    assert [told[100 + i].lang_pred for i in range(3)] == list(alphabet)
    assert all(told[i].lang_pred == "und" and told[i].score == 0 for i in (1, 2, 3)) and 0 < told[5].score <= 1
    nothing = language_id.train(documents(spark, ODD))
    assert {r.lang_pred for r in language_id.identify(documents(spark, ODD), nothing).collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.15, "ab": 0.3, "▁a": 0.05}
    model = language_id.LanguageModel(["x"], {}, {}, np.array([1e-9]))
    for n in (1, 2):
        own = [p for p in pieces if len(p) == n]
        hashes = language_id.span_hashes(language_id.codes(own, n), n)[:, 0]
        order = np.argsort(hashes)
        model.hashes[n], model.probabilities[n] = hashes[order], np.array([[pieces[own[i]]] for i in order])

    def total(word):
        return 1.0 if not word else sum(pieces.get(word[:n], 0) * total(word[n:]) for n in (1, 2) if len(word) >= n)

    words = ["▁ab", "▁aabb", "▁ba"]
    assert np.allclose(np.exp(language_id.word_log_probabilities(words, model))[:, 0], [total(w) for w in words])


@pytest.mark.parametrize("tokens", [6_000_000, 3_000])
def test_language_model_equals_counts(spark, monkeypatch, tokens):
    monkeypatch.setattr(language_model, "TRIE_RANGE", tokens)       # one trie, or several with a third level in parts
    train = ODD + [(10 + i, sentence(i % 7, 30, "ab")) for i in range(40)]
    tests = ODD + [(100 + i, sentence(50 + i, 30, "ab") + " unseen") for i in range(20)]
    model = language_model.train(documents(spark, train))
    assert (len(model.triples) > len(model.tries) > 1) == (tokens < 6_000_000)
    scored = language_model.score(documents(spark, tests), model).select("text", "lm.*").collect()
    split = lambda t: [*(t or "").encode().lower().split(), b" "]
    one, two, three = Counter(), Counter(), Counter()
    for _, t in train:
        one.update(split(t))
        two.update(zip([b" ", *split(t)], split(t)))
        three.update(zip([b" ", *split(t)], split(t), split(t)[1:]))
    after, n = Counter(a for a, _ in two), sum(one.values())
    alone = lambda w: (one[w] + 1) / (n + len(one) + 1)
    pair = lambda v, w: max(two[v, w] - 0.75, 0) / one[v] + 0.75 * after[v] / one[v] * alone(w) if one[v] else alone(w)
    triple = lambda u, v, w: (three[u, v, w] + 2 * pair(v, w)) / (two[u, v] + 2)
    for r in scored:
        words = split(r.text)
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in one for w in words))
        assert math.isclose(r.base_score, sum(math.log10(alone(w)) for w in words), rel_tol=1e-9)
        expected = math.log10(pair(b" ", words[0])) + sum(math.log10(triple(*t)) for t in zip([b" ", *words], words, words[1:]))
        assert abs(r.score - expected) < 1e-3 * len(words)
    empty = language_model.score(documents(spark, ODD), language_model.train(documents(spark, []))).select("lm.*").collect()
    assert {r.score for r in empty} == {0.0}


@pytest.mark.parametrize("n, universe", [(0, 5), (1, 1), (5, 7), (1000, 10 ** 6), (3000, 2 ** 50)])
def test_elias_fano_lists(n, universe):
    r = np.random.default_rng(n)
    values = np.unique(r.integers(0, universe, n).astype(np.uint64))
    held = EliasFano.of(values, universe)
    assert (held.get(np.arange(len(values))) == values).all()
    asked = np.concatenate((values, r.integers(0, universe, 500).astype(np.uint64)))
    place = {int(v): i for i, v in enumerate(values)}
    assert held.find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_empty_tables(spark):
    none, bench = documents(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert simhash_dedup.near_duplicate_groups(none).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == 0
    assert decontaminate.leaked_items(none, bench).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert licences.find_notices(none).count() == 0
    assert token_counts.tokens_per_document(none, tempfile.mkdtemp(prefix="tokens-")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc_packages.read_packages(warc_packages.write_packages(pages, tempfile.mkdtemp(prefix="warc-"))).count() == 0
