"""Attribute extraction from stored registry pages. The pages below are made
up for the test; they vary attribute order, case, quoting and entities."""

from __future__ import annotations

from transitlake.operators.registry import extract_line_attributes, first_values_by_id

IDS = ("areCod", "consorcio", "empresa")

PAGES = [
    ('<html><body><input id="areCod" value="5"><input value="NORTE &amp; SUL" type="text" id="consorcio">'
     '<INPUT ID=empresa VALUE="VIA&Ccedil;&#195;O"/></body></html>', ["5", "NORTE & SUL", "VIAÇÃO"]),
    ("<html><body><p>Erro 500</p></body></html>", [None, None, None]),
    ("<input id='areCod' value=''><input id='consorcio'><input id='empresa' value='  X  '>"
     "<input id='areCod' value='9'>", ["", None, "  X  "]),
    ('<input id="AREcod" value="1"><input id="areCod" value="2"><input id="consorcio" value="C">'
     '<input id="empresa" value="E">', ["2", "C", "E"]),
]


def test_first_values_by_id():
    for html, want in PAGES:
        assert first_values_by_id(html, IDS) == want
    assert first_values_by_id(None, IDS) == [None, None, None]


def test_extract_line_attributes_job(spark):
    df = spark.createDataFrame([(f"L{i}", None, h) for i, (h, _) in enumerate(PAGES)],
                               "line_code string, fetched_at timestamp, html string")
    got = {r.line_code: [r.area_code, r.consortium, r.company] for r in extract_line_attributes(df).collect()}
    assert got == {f"L{i}": want for i, (_, want) in enumerate(PAGES)}
