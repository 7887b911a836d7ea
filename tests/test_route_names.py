"""Lines and routes matched by the words of their names, equal to comparing all pairs. Names are made up."""

from __future__ import annotations

import random

from transitlake.operators.route_names import name_words, suggest_routes


def test_words_ignore_case_and_diacritics():
    assert name_words("PÇA. da Sé_2") == name_words("sé (Pca) DA 2") == ["2", "da", "pca", "se"]
    assert name_words(None) == name_words(" - ") == []


def test_equals_comparing_all_pairs(spark):
    r = random.Random(7)
    words = ["Term.", "TERM", "Sé", "se", "Pça", "Lapa", "Vila", "Nova", "Jd.", "Ana", "São", "João", "2", "Centro"]
    name = lambda: r.choice([None, "", *[" ".join(r.choices(words, k=r.randint(1, 5))) for _ in range(8)]])
    lines = [(r.choice(["A", "B", "C", "D", None]), name(), name()) for _ in range(60)]
    routes = [(f"r{i}", name()) for i in range(80)]
    feed = spark.createDataFrame(lines + lines[:9], "line_code string, origin_sign string, destination_sign string")
    for least in (0.5, 0.6, 1.0):
        want: dict = {}
        for code, a, b in lines:
            for route, long_name in routes:
                x, y = set(name_words(f"{a or ''} {b or ''}")), set(name_words(long_name))
                if code and x & y and len(x & y) / len(x | y) >= least:
                    want[code, route] = max(want.get((code, route), 0), len(x & y) / len(x | y))
        got = suggest_routes(feed, spark.createDataFrame(routes, "route_id string, route_long_name string"), least).collect()
        assert {(x.line_code, x.route_id): x.similarity for x in got} == want and len(got) == len(want)
