"""What can be saved from poll documents that were cut short: the line entries
that were complete before the cut.

Spark's JSON parser gives nothing for such a text, so a small scanner first
closes it after its last complete entry; the usual parser then reads it. Only
documents that are no polls get there.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.silver import parse_snapshots, polls

_STRING = r'"(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+'
_SPACE = r"[ \t\r\n]*+"
# A number counts once something follows it: at the end of a text, digits may be missing.
_TOKEN = re.compile(_SPACE + rf'(?:(?P<string>{_STRING}")'
                    r"|(?P<scalar>-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=[ \t\r\n,\]}])|true|false|null)"
                    r"|(?P<mark>[][{}:,]))", re.ASCII)
_CUT_TOKEN = re.compile(_SPACE + rf"(?:(?P<string>{_STRING}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?)"
                        r"|(?P<scalar>-?(?:0|[1-9]\d*)(?:\.\d*)?(?:(?<=\d)[eE][-+]?\d*)?|-|t(?:ru?)?|f(?:a(?:ls?)?)?|n(?:ul?)?))?",
                        re.ASCII)


def closed_after_last_entry(text: str, array: str = "l") -> str | None:
    """The object that `text` begins, closed after the last complete field or
    element of its field `array`. None unless the text is an object cut short."""
    opened, expected, field, at = "", {"value"}, None, 0     # opened: the brackets around this place
    end, closing = 0, ""
    while token := _TOKEN.match(text, at):
        kind, at = token.lastgroup, token.end()
        mark = token[kind] if kind == "mark" else ""
        if kind == "string" and "key" in expected:
            field = json.loads(token[kind]) if opened == "{" else field
            expected = {":"}
        elif mark in (":", ",") and mark in expected:
            expected = {"key"} if mark == "," and opened[-1] == "{" else {"value"}
        elif mark and mark in "[{" and "value" in expected and (opened or mark == "{"):
            opened += mark
            expected = {"key", "}"} if mark == "{" else {"value", "]"}
        elif kind != "mark" and opened and "value" in expected or mark in ("]", "}") and mark in expected:
            opened = opened[:-1] if mark else opened
            if not opened:
                return None                                  # a whole object, whatever follows
            expected = {",", "}" if opened[-1] == "{" else "]"}
        else:
            return None
        if expected & {"}", "]"} and (opened == "{" or opened == "{[" and field == array):
            end, closing = at, "}" if opened == "{" else "]}"
    cut = _CUT_TOKEN.fullmatch(text, at)
    fits = cut and (cut.lastgroup is None or "value" in expected or cut.lastgroup == "string" and "key" in expected)
    return text[:end] + closing if opened and fits else None


def corrupt_documents(bronze: DataFrame) -> DataFrame:
    """The bronze rows whose text is no poll, unchanged."""
    parsed = parse_snapshots(bronze, header_only=True)
    return parsed.where(~F.coalesce("is_poll", F.lit(False))).select(*bronze.columns)


def entries_before_the_cut(corrupt: DataFrame) -> DataFrame:
    """One row per line entry that was complete when its document was cut
    short; a feed time cut short is null. Other corrupt texts give no rows."""
    @F.pandas_udf("string")
    def closed(texts: pd.Series) -> pd.Series:
        return texts.map(closed_after_last_entry, na_action="ignore")

    entry = F.col("entry")
    return (polls(corrupt.select("extract_date", closed("doc").alias("doc")))
            .select("extract_date", F.col("hr").alias("api_time"), F.explode("l").alias("entry"))
            .select("extract_date", "api_time", entry["c"].alias("line_code"), entry["cl"].alias("line_id"),
                    entry["sl"].alias("direction"), entry["qv"].alias("vehicle_count"),
                    F.coalesce(F.when(entry["vs"].isNotNull(), F.size(entry["vs"])), F.lit(0)).cast("bigint").alias("listed")))
