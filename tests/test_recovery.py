"""Documents cut short anywhere give the line entries that were complete there."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.compare import normalise
from transitlake import jobs
from transitlake.operators import recovery, silver

# Made up for the test: nested arrays, escapes, numbers and literals before, in and after the entries.
ENTRY = [{"c": 'a"]}\\', "cl": 12, "vs": [{"p": 1, "a": True, "py": -2.5e-3}, {}]}, {"c": "\u00e9\n", "qv": None, "vs": []}, {}]
POLL = json.dumps({"x": [[1], {"l": [{}]}], "l": ENTRY, "hr": "12:00", "n": 10})


def entries_complete_at(cut: int) -> int:
    """Brute force: how many entries, written one by one, end at or before the cut."""
    end, complete = POLL.index('"l": [{"c"') + len('"l": ['), 0
    for entry in ENTRY:
        end += len(json.dumps(entry))
        complete += end <= cut
        end += 2
    return complete


def test_every_cut_keeps_the_complete_entries():
    for cut in range(1, len(POLL)):
        closed = json.loads(recovery.closed_after_last_entry(POLL[:cut]))
        assert closed.get("l", []) == ENTRY[:entries_complete_at(cut)], POLL[:cut]
        assert closed.get("hr") == ("12:00" if cut >= POLL.index("12:00") + 6 else None)


def test_other_corrupt_text_is_not_cut_short():
    for text in ["", " ", "x", "[", "null", POLL, POLL + " x", '{"l":[{}] x', '{"l":[{}}', '{"l":[{},]', '{,', '{"a" 1', '{1',
                 '{"a":01', '{"a":tru ', '{"a":1.e', '{"a":"\\x', '{"l":[{}],"a":<html>']:
        assert recovery.closed_after_last_entry(text) is None, text


def test_cut_documents_give_the_first_entries_of_sound_ones(spark, sf001):
    docs = silver.polls(jobs.bronze(spark, sf001)).where(F.size("l") > 0).select("extract_date", "doc")
    last = F.expr("length(doc) - instr(reverse(doc), '}]}')")     # the end of the last vehicle's object
    whole = recovery.entries_before_the_cut(docs.withColumn("doc", F.expr("substring(doc, 1, length(rtrim(doc)) - 1)")))
    want = silver.polls(docs).select("extract_date", F.col("hr").alias("api_time"), F.explode("l").alias("e")).select(
        "extract_date", "api_time", "e.c", "e.cl", "e.sl", "e.qv", F.greatest(F.size("e.vs"), F.lit(0)).cast("long"))
    assert normalise(whole.collect()) == normalise(want.collect())
    shorter = recovery.entries_before_the_cut(docs.withColumn("doc", F.col("doc").substr(F.lit(1), last.cast("int"))))
    assert shorter.count() < want.count()


def test_corrupt_documents_are_kept_unchanged(spark, odd):
    bronze = jobs.bronze(spark, odd)
    corrupt = recovery.corrupt_documents(bronze)
    assert corrupt.count() == bronze.count() - silver.polls(bronze).count()
    assert jobs.recover_truncated_snapshots(spark, odd).columns == [
        "extract_date", "api_time", "line_code", "line_id", "direction", "vehicle_count", "listed"]
