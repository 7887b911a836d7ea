"""How document filters interact: what each removes, repeats and costs, for every order of applying them.

Filters that run one after the other hide each other's work: what the first
removes, the second never sees. Each document has a mask of the filters that
it fails, and the counts of masks say everything about every order. For each
part of the corpus they become a decision diagram: one level per filter, two
branches per node (passes, fails), and at the bottom the counts. The path of
documents that pass everything, from the top down, gives an order's steps: at
each level, what branches off is removed by that filter. Swapping two
neighbouring levels turns a diagram into that of another order, and a sequence
of such swaps visits all orders.

The corpus is read once; only counts per part and mask go further."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import saved

WORD_SEPARATORS = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Node:
    """A set of documents at one level of a diagram, split by whether they pass that level's filter."""
    __slots__ = ("passes", "fails", "total")

    def __init__(self, passes: Node | None, fails: Node | None, total: tuple[int, ...]) -> None:
        self.passes, self.fails, self.total = passes, fails, total


class Diagram:
    """The counts of all failure masks, shared between equal branches.

    Bit i of a mask is set where filter i is failed; each count is a tuple of
    numbers that are added up alike."""

    def __init__(self, filters: int, counts: dict[int, tuple[int, ...]]) -> None:
        zero = (0,) * len(next(iter(counts.values()), (0,)))
        leaves = {total: Node(None, None, total) for total in {zero, *counts.values()}}
        level = [leaves[counts.get(mask, zero)] for mask in range(1 << filters)]
        self.order, self.levels = list(range(filters)), []
        for _ in range(filters):        # from the bottom up, each filter's bit is the lowest one left
            known: dict = {}
            level = [self._node(known, *pair) for pair in zip(level[::2], level[1::2])]
            self.levels.insert(0, list(known.values()))
        self.order.reverse()
        self.root = level[0]

    @staticmethod
    def _node(known: dict, passes: Node, fails: Node) -> Node:
        key = id(passes), id(fails)
        if key not in known:
            known[key] = Node(passes, fails, tuple(map(sum, zip(passes.total, fails.total))))
        return known[key]

    def swap(self, level: int) -> None:
        """Exchange a level with the one below it. Its nodes stay the same sets, so nothing above changes."""
        known: dict = {}
        for node in self.levels[level]:
            p, f = node.passes, node.fails
            node.passes, node.fails = self._node(known, p.passes, f.passes), self._node(known, p.fails, f.fails)
        self.levels[level + 1] = list(known.values())
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """(filter, counts kept, counts removed) for each filter in turn."""
        node = self.root
        for which in self.order:
            yield which, node.passes.total, node.fails.total
            node = node.passes


def neighbour_swaps(n: int) -> Iterator[int]:
    """Levels to swap, one after the other, to pass through every order of n filters once."""
    if n > 1:
        for turn, inner in enumerate([*neighbour_swaps(n - 1), None]):
            yield from range(n - 2, -1, -1) if turn % 2 == 0 else range(n - 1)
            if inner is not None:
                yield inner + (turn % 2 == 0)


def audit_part(names: str, counts: dict[int, tuple[int, ...]]) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique fails, further counts removed, shapley) for every order."""
    diagram = Diagram(len(names), counts)
    orders = {tuple(diagram.order): list(diagram.steps())}
    for level in neighbour_swaps(len(names)):
        diagram.swap(level)
        orders[tuple(diagram.order)] = list(diagram.steps())
    failing, alone, share = {}, {}, dict.fromkeys(range(len(names)), 0)
    for steps in orders.values():
        failing[steps[0][0]], alone[steps[-1][0]] = steps[0][2][0], steps[-1][2][0]
        for which, _, removed in steps:
            share[which] += removed[0]
    return [("".join(names[i] for i in order), step, kept[0], removed[0], failing[which] - removed[0], alone[which], *removed[1:], share[which])
            for order, steps in sorted(orders.items()) for step, (which, kept, removed) in enumerate(steps, 1)]


def audit_filters(docs: DataFrame, failures: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step, with counts of documents.

    `failures` gives each filter's letter and whether a row fails it (null: it
    passes), `lost` names conditions whose removed rows are counted as well.
    Columns: part (null becomes the empty string), filter_order, step, kept
    (after this step), removed (by it), redundant (they fail its filter, but an
    earlier one removed them), unique_fails (they fail only its filter), one
    <name>_lost for each of `lost`, and shapley (removed by its filter, summed
    over all orders). Repeated rows count each. An empty table gives no rows."""
    names = "".join(failures)
    if len(names) != len(failures):
        raise ValueError("each filter is named by one letter")
    mask = sum((F.when(fails, F.lit(1 << i)).otherwise(F.lit(0)) for i, fails in enumerate(failures.values())), F.lit(0))
    masks = (docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), *[c.alias(f"lost_{i}") for i, c in enumerate(lost.values())])
             .groupBy("part", "mask").agg(F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col(f"lost_{i}"), F.lit(1))).alias(f"n_{i}") for i in range(len(lost))]))
    totals = F.array("n", *[f"n_{i}" for i in range(len(lost))])
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", totals.alias("totals"))).alias("counts"))
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{name}_lost" for name in lost], "shapley"]

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for which, counts in zip(*(batch.column(i).to_pylist() for i in range(2))):
                rows = audit_part(names, {c["mask"]: tuple(c["totals"]) for c in counts})
                order, step, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([which] * len(rows)), pa.array(order), pa.array(step, pa.int32()), *map(pa.array, numbers)],
                                                 ["part", "filter_order", "step", *columns])

    return parts.mapInArrow(audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns))


def text_failures(text: Column, least_words: int = 100, least_distinct: int = 80, most_capitals: int = 10, symbols: str = r"[#$%&*|]") -> dict[str, Column]:
    """Whether a text has too few words, repeats its words, has too many capitals (A-Z), or holds a symbol.

    The limits on distinct words and capitals are percentages of all words and characters; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_SEPARATORS), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {"few_words": F.size(words) < least_words,
            "repetitive": 100 * F.size(F.array_distinct(words)) < least_distinct * F.size(words),
            "capitals": 100 * capitals > most_capitals * F.length(text),
            "symbols": text.rlike(symbols)}


def document_failures(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, fails): every row without its text, and what `text_failures` says of it, with one more
    field `copy`: whether a row with a smaller id has the same text.

    Null texts count as empty, null ids as larger than all others. The texts
    are read once, and compared by their SHA-256 values."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    judged = saved(docs.select(F.struct(*[c for c in docs.columns if c != text_column]).alias("doc"), F.unhex(F.sha2(text, 256)).alias("digest"),
                               F.struct(*[c.alias(name) for name, c in text_failures(text).items()]).alias("fails")), folder)
    first = judged.groupBy(F.col("digest").alias("same")).agg(F.min(F.col("doc")[id_column]).alias("first"))
    # joined on text and id together, so that the copies of one text are dealt over all tasks
    found = judged.join(first, (F.col("digest") == F.col("same")) & F.col("doc")[id_column].eqNullSafe(F.col("first")), "left")
    return found.select("doc", F.col("fails").withField("copy", F.col("same").isNull()).alias("fails"))
