"""Find passages of test sets in documents by Wu-Manber multi-pattern search.

Texts are reduced to lower-case words separated by single spaces, and every run of ``window`` words
of a test item becomes a search string. Scanning jumps: a table says for each block of bytes how far
the scan may move on before any string could end there. Where it may not move, the strings with that
block and the same beginning are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import keep, schema_with, small

WINDOW = 10
BLOCK = 8  # bytes looked up at once; strings of under 14 bytes use shorter blocks
PART_CHARS = 1_000_000  # test text searched for in one pass
PASS_CHARS = 100_000_000  # test text that every task can hold; more takes several passes over the documents

# Words are runs of digits, ASCII letters (A-Z in lower case) and non-ASCII characters.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127
                   else 32 for c in range(256))


def spaced(text: bytes | None) -> bytes:
    """The words of ``text``, each between single spaces."""
    found = b" ".join((text or b"").translate(WORD_BYTES).split())
    return b" " + found + b" " if found else b""


class Strings:
    """Search tables for strings of similar length."""

    def __init__(self, strings: list[bytes]):
        self.reach = min(map(len, strings))
        self.block = min(BLOCK, self.reach // 2 + 1)
        self.furthest = self.reach - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, dict[bytes, list[bytes]]] = {}
        for string in strings:
            for end in range(self.block, self.reach + 1):
                part = string[end - self.block : end]
                self.shift[part] = min(self.reach - end, self.shift.get(part, self.furthest))
            same_end = self.buckets.setdefault(string[self.reach - self.block : self.reach], {})
            same_end.setdefault(string[: self.block], []).append(string)

    def search(self, text: bytes):
        """Yield (start, string) for every occurrence."""
        shift, block, furthest, reach = self.shift.get, self.block, self.furthest, self.reach
        end, size = reach, len(text)
        while end <= size:
            part = text[end - block : end]
            step = shift(part, furthest)
            if step:
                end += step
                continue
            start = end - reach
            for string in self.buckets[part].get(text[start : start + block], ()):
                if text.startswith(string, start):
                    yield start, string
            end += 1


class TestSet:
    """All windows of a list of (item, text), with search tables by length."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.items: dict[bytes, set[str]] = {}
        for item, text in items:
            found = spaced(text)[1:-1].split(b" ")
            if found == [b""]:
                continue
            for i in range(max(1, len(found) - window + 1)):
                string = b" " + b" ".join(found[i : i + window]) + b" "
                self.items.setdefault(string, set()).add(item)
        by_length: dict[int, list[bytes]] = {}
        for string in self.items:
            by_length.setdefault(len(string).bit_length(), []).append(string)
        self.tables = [Strings(strings) for strings in by_length.values()]

    def search(self, text: bytes) -> tuple[set[str], list[tuple[int, int]]]:
        """The items with a window in ``text`` and the byte ranges of the occurrences."""
        items, ranges = set(), []
        for table in self.tables:
            for start, string in table.search(text):
                items |= self.items[string]
                ranges.append((start, start + len(string)))
        return items, ranges


def joined(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Ranges that overlap as one, in order."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def passages(text: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that share words as one, each as (first word, word after the last)."""
    found, at, word = [], 0, 0
    for start, end in joined(ranges):
        word += text.count(b" ", at, start)
        after = word + text.count(b" ", start, end) - 1
        found.append((word, after))
        at, word = end - 1, after
    return found


@lru_cache(maxsize=1)
def _loaded(part: Broadcast, window: int) -> TestSet:
    return TestSet(part.value, window)


def _search(parts: list[Broadcast], window: int, at: int):
    """Search the last column, and add to the items and passages in the two before it, which start at ``at``."""
    def run(batches):
        for batch in small(batches, 2_000 if len(parts) == 1 else 100_000):
            texts = [spaced(t) for t in batch.column(at + 2).to_pylist()]
            items, ranges = [set(i) for i in batch.column(at).to_pylist()], [[] for _ in texts]
            earlier = [[(p["start"], p["end"]) for p in found] for found in batch.column(at + 1).to_pylist()]
            for part in parts:
                loaded = _loaded(part, window)
                for i, text in enumerate(texts):
                    more, places = loaded.search(text)
                    items[i] |= more
                    ranges[i] += places
            spans = [[{"start": a, "end": b} for a, b in joined(e + passages(t, r))]
                     for t, r, e in zip(texts, ranges, earlier)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array([max(0, t.count(b" ") - 1) for t in texts], pa.int64()),
                 pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                [*batch.schema.names[:at], "n_words", "items", "passages"])

    return run


def _parts(benchmark: DataFrame) -> Iterator[list[Broadcast]]:
    """For each pass, its test items in lists of about PART_CHARS characters, each sent to every task."""
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")
                            .alias("text")).filter("item_id IS NOT NULL AND text IS NOT NULL")
    send, sent, part, held, total = benchmark.sparkSession.sparkContext.broadcast, [], [], 0, 0
    for item, text in rows.toLocalIterator():
        if held > PART_CHARS or total + held > PASS_CHARS:
            sent.append(send(part))
            part, held, total = [], 0, total + held
        if total > PASS_CHARS:
            yield sent
            sent, total = [], 0
        part.append((item, bytes(text)))
        held += len(text)
    yield [*sent, send(part)]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Which words of each document belong to passages of test items.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. A passage is ``window`` words in a
    row that an item holds too; an item of fewer words occurs as a whole.

    Returns ``docs`` with three columns, new or replaced: ``n_words``, ``items`` (ids as sorted strings)
    and ``passages`` (ranges of word numbers, from 0, without the end). Null and empty texts have no
    words and no passages. Items without an id or without words are never found; items that repeat an id
    count as one.
    """
    docs = docs.drop("n_words", "items", "passages")
    places = "array<struct<start: long, end: long>>"
    schema = schema_with(docs, f"n_words long, items array<string>, passages {places}")
    source = docs.withColumns({"items": F.array().cast("array<string>"), "passages": F.array().cast(places)})
    found, sent = None, []
    for parts in _parts(benchmark):
        if found:  # one pass at a time holds its test items
            source = keep(found, "passages").drop("n_words")
            for part in sent:
                part.destroy()
        found, sent = source.withColumn("text to search", F.col("text").cast("binary")).mapInArrow(
            _search(parts, window, len(docs.columns)), schema), parts
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: words, words inside test passages, and the test items found."""
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"])
    return find_passages(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))
