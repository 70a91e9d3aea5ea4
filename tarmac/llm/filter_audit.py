"""How text filters interact: what each one removes under every order of applying them.

Documents are first reduced to counts per part and set of failed filters. The counts of a part form a
decision diagram: a level per filter, where documents that pass take the low branch and those that fail
the high one, with equal subdiagrams held once. Exchanging two adjacent levels gives the next order, and
the path on which all filters pass gives what each step keeps and removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import keep, schema_with, small

FEWEST_WORDS = 200
DISTINCT_PERCENT = 50  # of all words
CAPITALS_PERCENT = 3  # of all characters
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

TEXT_FILTERS = ["few_words", "repetitive", "capitals", "symbols", "copy"]

STEPS = ("part string, filter_order array<string>, step int, filter string, kept long, removed long, "
         "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")


class Node:
    """Counts of the documents below: all, good ones and toxic ones."""

    __slots__ = ("low", "high", "total")

    def __init__(self, low: Node | None, high: Node | None, total: tuple[int, ...]):
        self.low, self.high, self.total = low, high, total


class Diagram:
    """Counts per set of failed filters; ``order`` names the filter of each level."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: list[str]):
        self.order = list(filters)
        ends: dict[tuple[int, ...], Node] = {}
        below = [ends.setdefault(total, Node(None, None, total))
                 for total in (counts.get(mask, (0, 0, 0)) for mask in range(1 << len(filters)))]
        self.levels: list[list[Node]] = []
        while len(below) > 1:  # the last filter is the lowest bit of a mask
            found: dict[tuple[int, int], Node] = {}
            below = [self._node(found, low, high) for low, high in zip(below[::2], below[1::2])]
            self.levels.insert(0, list(found.values()))
        self.root = below[0]

    @staticmethod
    def _node(found: dict[tuple[int, int], Node], low: Node, high: Node) -> Node:
        key = id(low), id(high)
        if key not in found:
            found[key] = Node(low, high, tuple(map(sum, zip(low.total, high.total))))
        return found[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one; all other levels stay as they are."""
        found: dict[tuple[int, int], Node] = {}
        for node in self.levels[level]:
            low, high = node.low, node.high
            node.low = self._node(found, low.low, high.low)
            node.high = self._node(found, low.high, high.high)
        self.levels[level + 1] = list(found.values())
        self.order[level : level + 2] = reversed(self.order[level : level + 2])

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """(filter, kept, removed) for each level of the path on which all filters pass."""
        node = self.root
        for name in self.order:
            yield name, node.low.total, node.high.total
            node = node.low


def swaps(n: int) -> Iterator[int]:
    """Adjacent levels to exchange, one after the other, to pass through all orders of ``n`` filters."""
    others = list(swaps(n - 1)) if n > 2 else []
    for turn in range(len(others) + 1 if n > 1 else 0):
        leftwards = turn % 2 == 0
        yield from reversed(range(n - 1)) if leftwards else range(n - 1)
        if turn < len(others):
            yield others[turn] + leftwards


def audit_part(counts: dict[int, tuple[int, ...]], filters: list[str]) -> list[dict]:
    """The STEPS rows of one part, without its name."""
    diagram = Diagram(counts, filters)
    orders = [(list(diagram.order), list(diagram.steps()))]
    for level in swaps(len(filters)):
        diagram.swap(level)
        orders.append((list(diagram.order), list(diagram.steps())))
    fails, alone, everywhere = {}, {}, dict.fromkeys(filters, 0)
    for order, steps in orders:
        fails[order[0]] = steps[0][2][0]  # the first filter removes all that fail it
        alone[order[-1]] = steps[-1][2][0]  # the last one those that fail no other
        for name, _, removed in steps:
            everywhere[name] += removed[0]
    return [{"filter_order": order, "step": at, "filter": name, "kept": kept[0], "removed": removed[0],
             "redundant": fails[name] - removed[0], "unique_fails": alone[name],
             "good_lost": removed[1], "toxic_lost": removed[2], "shapley": everywhere[name]}
            for order, steps in orders for at, (name, kept, removed) in enumerate(steps, 1)]


def audit_filters(checked: DataFrame, filters: list[str]) -> DataFrame:
    """What each of ``filters`` removes per part, under every order of applying them.

    ``checked`` has a row per document: ``part``, a boolean column per filter (true: fails), ``good`` and
    ``toxic``. Null parts count as the empty string, null flags as false. Every order has a row per step,
    so keep the number of filters small. Returns per ``part``, ``filter_order`` and ``step``:

    * ``kept`` after the step and ``removed`` by it, of which ``good_lost`` and ``toxic_lost``;
    * ``redundant``: documents that fail this filter but were removed earlier;
    * ``unique_fails``: documents that fail no other filter;
    * ``shapley``: what the filter removes, summed over all orders.

    An empty table has no parts and gives no rows.
    """
    failed = [F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(reversed(filters))]
    counts = (checked.groupBy(F.coalesce("part", F.lit("")).alias("part"), sum(failed, F.lit(0)).alias("mask"))
              .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
              .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("counts")))
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.list_(pa.string())), ("step", pa.int32()),
                        ("filter", pa.string()), *((name, pa.int64()) for name in (
                            "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))])

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = {c["mask"]: (c["n"], c["good"], c["toxic"]) for c in row["counts"]}
                steps = audit_part(found, filters)
                yield pa.RecordBatch.from_pylist([{"part": row["part"], **s} for s in steps], schema)

    return counts.mapInArrow(run, STEPS)


def _check(at: int):
    def run(batches):
        for batch in small(batches):
            rows = []
            for text in batch.column(at).to_pylist():
                text = text or b""
                words = text.split()  # at spaces, tabs and line ends
                rows.append({
                    "few_words": len(words) < FEWEST_WORDS,
                    "repetitive": 100 * len(set(words)) < DISTINCT_PERCENT * len(words),
                    "capitals": 100 * (len(text) - len(text.translate(None, CAPITALS)))
                    > CAPITALS_PERCENT * len(text.decode("utf-8", "replace")),
                    "symbols": len(text.translate(None, SYMBOLS)) < len(text),
                    "digest": blake2b(text, digest_size=16).digest()})
            found = pa.RecordBatch.from_pylist(rows, pa.schema(
                [*((f, pa.bool_()) for f in TEXT_FILTERS[:4]), ("digest", pa.binary())]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:at], *found.columns],
                                             [*batch.schema.names[:at], *found.schema.names])

    return run


def check_texts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Which of TEXT_FILTERS each document fails, ready for ``audit_filters``.

    * ``few_words``: under FEWEST_WORDS words (runs of anything but white space);
    * ``repetitive``: the distinct words are under DISTINCT_PERCENT of all;
    * ``capitals``: A-Z make up more than CAPITALS_PERCENT of the characters;
    * ``symbols``: any of SYMBOLS occurs;
    * ``copy``: a document with a smaller doc_id has the same text.

    Null texts are empty. Rows without a doc_id are never copies, nor are rows that repeat the smallest one.
    ``good`` and ``toxic`` tell whether any row of ``labels`` marks the doc_id so.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(part).cast("string").alias("part"))
    texts = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(part).cast("string").alias("part"),
                             F.col("text").cast("binary").alias("text"))
                 .mapInArrow(_check(2), schema_with(named, ", ".join(f"{f} boolean" for f in TEXT_FILTERS[:4])
                                                    + ", digest binary")), "checked-texts")
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Joined on the doc_id too, so that many copies of one text are spread over all tasks.
    return (texts.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .withColumn("copy", F.col("first").isNull() & F.col("doc_id").isNotNull())
            .select("doc_id", "part", *TEXT_FILTERS, "good", "toxic"))
