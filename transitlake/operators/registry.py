"""Line registry: attribute extraction from stored web pages, and audits of
the registry against itself and against the feed.

Page parsing is the one step Spark has no built-in for (HTML with varying
attribute order, case, quoting and character references). It runs as an
Arrow-batched pandas UDF over the standard library's HTML parser; Spark
distributes the pages, and each call handles one batch of them.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.schemas import REGISTRY_WIRE_COLUMNS

# Element ids of the registry page fields: area code, consortium, company.
DEFAULT_FIELD_IDS = ("areCod", "consorcio", "empresa")

_MISSING = object()


class _AllFound(Exception):
    """Stops parsing once every wanted id has been seen."""


class _FirstValueById(HTMLParser):
    """Collects the `value` attribute of the first element carrying each wanted id.

    Attribute names are matched in any case (the parser lowers them); id text
    matches exactly; character references in values are decoded by the parser.
    """

    def __init__(self, ids):
        super().__init__(convert_charrefs=True)
        self.wanted = set(ids)
        self.found: dict[str, str | None] = {}

    def parse_marked_section(self, i, report=1):
        """Skip `<![...>` of any kind as browsers do, up to the next `>`."""
        return self.rawdata.find(">", i) + 1 or -1

    def handle_starttag(self, tag, attrs):
        ident = _MISSING
        value = _MISSING
        for name, val in attrs:
            if name == "id" and ident is _MISSING:
                ident = val
            elif name == "value" and value is _MISSING:
                value = val
        if ident is _MISSING or ident not in self.wanted or ident in self.found:
            return
        self.found[ident] = None if value is _MISSING else (value if value is not None else "")
        if len(self.found) == len(self.wanted):
            raise _AllFound


def first_values_by_id(html: str | None, ids) -> list[str | None]:
    """Value attribute of the first element with each id, or None."""
    if html is None:
        return [None] * len(ids)
    parser = _FirstValueById(ids)
    try:
        parser.feed(html)
        parser.close()
    except _AllFound:
        pass
    return [parser.found.get(i) for i in ids]


def page_attributes(html: Column, ids=DEFAULT_FIELD_IDS, names=None) -> Column:
    """A struct column with the value of the first element carrying each id."""
    ids = tuple(ids)
    names = list(names) if names is not None else list(ids)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])

    @F.pandas_udf(schema)
    def extract(pages: pd.Series) -> pd.DataFrame:
        rows = [first_values_by_id(h, ids) for h in pages]
        return pd.DataFrame(rows, columns=names, dtype=object)

    return extract(html)


def extract_line_attributes(pages: DataFrame, ids=DEFAULT_FIELD_IDS) -> DataFrame:
    """Area code, consortium and company from every stored page, one row per page."""
    attrs = page_attributes(F.col("html"), ids, ["area_code", "consortium", "company"])
    return (pages.select("line_code", "fetched_at", attrs.alias("a"))
            .select("line_code", "fetched_at", "a.area_code", "a.consortium", "a.company"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The most recently fetched page of each line; of several fetched at that
    time, the one whose text comes last."""
    return (pages.groupBy("line_code")
            .agg(F.max_by("html", F.struct("fetched_at", "html")).alias("html")))


def trimmed(text) -> Column:
    """A text without outer white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def clean_registry(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per registered line, whatever the spellings and repeats: LINHA, CODIGO_AREA, CONSOCIO, EMPRESA and source.

    The latest complete page of a line gives its attributes (source 'page'; at
    equal times the one whose html comes last). Without one, each attribute is
    what all its registry rows agree on, null included, and null if they
    disagree (source 'registry')."""
    names, key = REGISTRY_WIRE_COLUMNS[1:], lambda c: F.upper(trimmed(c)).alias("LINHA")
    attributes = page_attributes(F.col("html"), names=names)
    page = (pages.select(key("line_code"), "fetched_at", "html", attributes.alias("a")).where("LINHA is not null")
            .select("LINHA", "fetched_at", "html", F.struct(*[trimmed(F.col("a")[n]).alias(n) for n in names]).alias("a"))
            .where(" and ".join(f"a.{n} <> ''" for n in names))
            .groupBy("LINHA").agg(F.max_by("a", F.struct("fetched_at", "html")).alias("page")))
    agreed = lambda n: F.when(F.min(n).eqNullSafe(F.max(n)) & ((F.count(n) == 0) | (F.count(n) == F.count(F.lit(1)))), F.min(n)).alias(n)
    rows = (registry.where("LINHA is not null").select(key("LINHA"), *[trimmed(n).alias(n) for n in names])
            .groupBy("LINHA").agg(*[agreed(n) for n in names]))
    return rows.join(page, "LINHA", "left").select(
        "LINHA", *[F.when(F.col("page").isNotNull(), F.col("page")[n]).otherwise(F.col(n)).alias(n) for n in names],
        F.when(F.col("page").isNotNull(), F.lit("page")).otherwise(F.lit("registry")).alias("source"))


def disputed_lines(registry: DataFrame, clean: DataFrame) -> DataFrame:
    """Lines of the clean registry that lack an attribute which some of their registry rows have."""
    names = REGISTRY_WIRE_COLUMNS[1:]
    known = (registry.where("LINHA is not null").groupBy(F.upper(trimmed("LINHA")).alias("LINHA"))
             .agg(*[F.max(n).alias(f"some_{n}") for n in names]))
    return clean.join(known, "LINHA").where(" or ".join(f"({n} is null and some_{n} is not null)" for n in names)).select(*clean.columns)


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Registry keys (trimmed, upper-cased) with several rows or spellings."""
    keyed = (registry.where(F.col("LINHA").isNotNull())
             .withColumn("line_key", F.upper(trimmed("LINHA"))))
    triple = F.struct("CODIGO_AREA", "CONSOCIO", "EMPRESA")
    out = keyed.groupBy("line_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("LINHA").alias("spellings"),
        F.size(F.collect_set(triple)).cast("bigint").alias("variants"),
        F.array_sort(F.collect_set("EMPRESA")).alias("companies"))
    return out.where((F.col("rows") >= 2) | (F.col("spellings") >= 2))


def registry_coverage(feed_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Line codes of the feed and of the registry side by side: feed entries
    and counts, registry rows and distinct attribute variants."""
    feed = (feed_lines.where(F.col("line_code").isNotNull()).groupBy("line_code")
            .agg(F.count(F.lit(1)).alias("feed_rows"), F.sum("vehicle_count").alias("feed_vehicle_count")))
    triple = F.struct("CODIGO_AREA", "CONSOCIO", "EMPRESA")
    reg = (registry.where(F.col("LINHA").isNotNull())
           .groupBy(F.col("LINHA").alias("line_code"))
           .agg(F.count(F.lit(1)).alias("registry_rows"),
                F.size(F.collect_set(triple)).cast("bigint").alias("registry_variants")))
    zero = F.lit(0).cast("bigint")
    return (feed.join(reg, "line_code", "full_outer")
            .select("line_code", F.coalesce("feed_rows", zero).alias("feed_rows"), "feed_vehicle_count",
                    F.coalesce("registry_rows", zero).alias("registry_rows"),
                    F.coalesce("registry_variants", zero).alias("registry_variants")))
