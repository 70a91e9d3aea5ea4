"""Remove passages that an earlier document holds too, by suffix trees over words.

A suffix is the text from some word on. In the tree of all suffixes, a node as deep as a passage is long
has below it every place where that passage starts. The tree is built in parts: prefixes, each of as many
words as it takes, cut the suffixes into groups that fit a task. A group's subtree is held as its sorted
suffixes, where neighbours that part only after a passage's length lie below the same deep node; shallower
nodes and longer edges are never needed.

Three steps keep the trees small. Of documents with the same text only the first enters. Every passage
contains an anchor, its run of ANCHOR words with the lowest hash, and equal passages have equal anchors; only
suffixes whose anchor occurs in several documents enter. And each task first builds the tree of its own
documents: there, all but the first document of a node are repeats already, so a passage that many documents
share sends one suffix per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import U, run_hashes, word_hashes
from tarmac.llm.storage import keep, small

WIDTH = 13  # words in the shortest repeated passage
ANCHOR = 5
HELD = 1 << 20  # anchors or suffixes that a task compares at once
GROUP = 1 << 21  # suffixes in a group, if all entered
SAMPLED = 1 << 14  # one in so many suffixes is sampled to find the groups' prefixes
FEWEST_BITS, MOST_BITS = 1 << 15, 1 << 28  # size of a bitmap; 32 MB at most
BITS_EACH = 16
ALL = 1 << 30  # more words than any text has

SUFFIXES = "part int, head long, passage long, doc_id long, text_key long, start int, size int"


def anchors_of(words: np.ndarray, width: int) -> np.ndarray:
    """The lowest hash of ANCHOR words within each run of ``width`` words."""
    length = min(ANCHOR, width)
    runs = run_hashes(words, length)
    size = len(words) - width + 1
    lowest = runs[:size].copy()
    for i in range(1, width - length + 1):
        np.minimum(lowest, runs[i : i + size], out=lowest)
    return lowest


def heads(words: np.ndarray, width: int) -> np.ndarray:
    """The first words, eight at most, of each run of ``width`` words, in one byte each."""
    codes, size = words >> U(56), len(words) - width + 1
    found = np.zeros(size, dtype=np.uint64)
    for i in range(min(8, width)):
        found = found << U(8) | codes[i : i + size]
    return found


def nodes(*keys: np.ndarray) -> np.ndarray:
    """Where each deep node begins among suffixes sorted by ``keys``: where neighbours part too early."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def bitmap(values: DataFrame) -> np.ndarray:
    """Bits set at the hashes in the first column. Where hashes meet in it, it lets more through."""
    wanted = BITS_EACH * values.count()
    bits = min(MOST_BITS, max(FEWEST_BITS, 1 << wanted.bit_length()))
    spot = F.pmod(F.col(values.columns[0]), F.lit(bits)) + 1
    found = np.zeros(bits // 8, dtype=np.uint8)
    for row in (values.groupBy(F.bitmap_bucket_number(spot).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("bits")).toLocalIterator()):
        part = np.frombuffer(row["bits"], np.uint8)
        found[(row["part"] - 1) * len(part) :][: len(part)] = part
    return found


def is_in(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in a bitmap."""
    spots = hashes.view(np.int64) % (8 * len(found))
    return (found[spots >> 3] >> (spots & 7) & 1).astype(bool)


def _texts(batches: Iterable[pa.RecordBatch], firsts: np.ndarray, width: int
           ) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, text_key, word hashes) of the first document of each text of ``width`` words or more."""
    for batch in small(batches):
        for row in batch.filter(pa.array(is_in(firsts, batch.column(3).to_numpy()))).to_pylist():
            words = word_hashes(row["text"], lower=False)
            if len(words) >= width:
                yield row["doc_id"], row["text_key"], words


def _find_anchors(firsts, width: int) -> Callable:
    """Each anchor with the lowest and highest doc_id, for about HELD anchors at a time; sampled heads."""
    def run(batches):
        held, ids, count, sampled, seen = [], [], 0, [], 0

        def found():
            anchors, docs = np.concatenate(held), np.repeat(*map(np.array, zip(*ids)))
            order = np.argsort(anchors, kind="stable")
            anchors, docs = anchors[order], docs[order]
            starts = nodes(anchors)
            some = np.concatenate(sampled)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([False, True], [len(starts), len(some)])),
                 *(pa.array(np.concatenate([c, some.view(np.int64)])) for c in (
                     anchors[starts].view(np.int64), np.minimum.reduceat(docs, starts),
                     np.maximum.reduceat(docs, starts)))], ["is_head", "value", "low", "high"])

        for doc_id, _, words in _texts(batches, firsts.value, width):
            anchors = anchors_of(words, width)
            sampled.append(heads(words, width)[-seen % SAMPLED :: SAMPLED])
            seen += len(anchors)
            held.append(anchors[nodes(anchors)])  # neighbouring passages mostly have the same one
            ids.append((doc_id, len(held[-1])))
            count += len(held[-1])
            if count >= HELD:
                yield found()
                held, ids, count, sampled = [], [], 0, []
        if count:
            yield found()

    return run


def prefixes(sampled: np.ndarray) -> np.ndarray:
    """Where groups of about GROUP suffixes begin: the shortest prefixes that part sampled neighbours."""
    sampled = np.sort(sampled)
    step = max(1, GROUP // SAMPLED)
    before, after = sampled[step - 1 : -1 : step], sampled[step::step]
    shared = sum((before >> U(64 - 8 * n) == after >> U(64 - 8 * n)).astype(np.uint64) for n in range(1, 8))
    rest = U(56) - U(8) * shared  # bits after the first word that differs
    return np.unique(after >> rest << rest)


def _local_trees(firsts, anchors, starts_at: np.ndarray, width: int) -> Callable:
    """The suffixes that other documents may share, with the number of their group.

    Of equal ones among about HELD suffixes, those of the first document have size 0: whether they repeat
    an earlier document is open. All others do; they come as runs of ``size`` neighbouring suffixes.
    """
    def run(batches):
        held, count = [], 0

        def found():
            head, passage, doc, key, start = (np.concatenate(c) for c in zip(*held))
            order = np.lexsort((doc, passage, head))
            head, passage, doc, key, start = (c[order] for c in (head, passage, doc, key, start))
            firsts = nodes(head, passage)
            lowest = np.repeat(doc[firsts], np.diff(np.append(firsts, len(doc))))
            repeats = np.flatnonzero(doc > lowest)
            is_open = np.flatnonzero(doc == lowest)
            repeats = repeats[np.lexsort((start[repeats], key[repeats], doc[repeats]))]
            d, k, s = doc[repeats], key[repeats], start[repeats]
            runs = nodes(d, k, s - np.arange(len(s))) if len(s) else np.zeros(0, dtype=np.int64)
            sizes = np.diff(np.append(runs, len(s)))
            none = np.zeros(len(runs), dtype=np.int64)
            part = np.searchsorted(starts_at, head[is_open], side="right").astype(np.int32)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (
                (part, (d[runs] % (len(starts_at) + 1)).astype(np.int32)), (head[is_open].view(np.int64), none), (passage[is_open].view(np.int64), none),
                (doc[is_open], d[runs]), (key[is_open], k[runs]), (start[is_open], s[runs].astype(np.int32)),
                (np.zeros(len(is_open), dtype=np.int32), sizes.astype(np.int32)))],
                ["part", "head", "passage", "doc_id", "text_key", "start", "size"])

        for doc_id, text_key, words in _texts(batches, firsts.value, width):
            at = np.flatnonzero(is_in(anchors.value, anchors_of(words, width)))
            if len(at):
                held.append((heads(words, width)[at], run_hashes(words, width)[at], np.full(len(at), doc_id),
                             np.full(len(at), text_key), at.astype(np.int32)))
                count += len(at)
            if count >= HELD:
                yield found()
                held, count = [], 0
        if count:
            yield found()

    return run


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of suffixes sorted by head, passage and doc_id: those below a deep node with an earlier document.

    Runs that are known to repeat one pass through.
    """
    last = None  # head, passage and lowest doc_id of the node that the batch before ended in
    for batch in batches:
        known = batch.column(5).to_numpy() > 0
        head, passage, doc = (batch.column(i).to_numpy()[~known] for i in range(3))
        below = np.zeros(len(head), dtype=bool)
        if len(head):
            starts = nodes(head, passage)
            lowest = doc[starts].copy()
            if last and last[:2] == (head[0], passage[0]):
                lowest[0] = last[2]
            last = head[-1], passage[-1], lowest[-1]
            below = doc > np.repeat(lowest, np.diff(np.append(starts, len(doc))))
        chosen = known.copy()
        chosen[~known] = below
        found = batch.filter(pa.array(chosen))
        yield pa.RecordBatch.from_arrays(
            [*found.columns[2:5], pa.array(np.maximum(1, found.column(5).to_numpy()))],
            ["doc_id", "text_key", "start", "size"])


def repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Where documents repeat ``width`` words or more of a document with a smaller doc_id.

    Returns ``doc_id``, ``text_key`` (``xxhash64`` of the text) and ``repeats``: sorted (start, size) of
    neighbouring repeated runs of ``width`` words, so one covers the words start to start + size + width - 1.
    A text that an earlier document has as a whole comes as one run of ALL. Documents without repeats have
    no row. Rows without a doc_id take no part; rows that share one never repeat each other. Words, passages
    and texts are compared by 64-bit hashes.
    """
    send = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("binary").alias("text")).filter("doc_id IS NOT NULL AND text IS NOT NULL")
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text_key"))
    first = keep(texts.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")), "first-of-text")
    copies = (texts.select("doc_id", "text_key").join(first, ["doc_id", "text_key"], "left_anti")
              .select("doc_id", "text_key", F.lit(0).alias("start"), F.lit(ALL).alias("size")))
    firsts = send(bitmap(first.select(F.xxhash64("doc_id", "text_key").alias("row_key"))))

    found = keep(texts.mapInArrow(_find_anchors(firsts, width), "is_head boolean, value long, low long, high long")
                 .groupBy("is_head", "value").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                 .filter("is_head OR low < high").select("is_head", "value"), "anchors")
    anchors = send(bitmap(found.filter("NOT is_head").select("value")))
    sampled = found.filter("is_head").select("value").toPandas()["value"].to_numpy(dtype=np.int64)

    suffixes = texts.mapInArrow(_local_trees(firsts, anchors, prefixes(sampled.view(np.uint64)), width), SUFFIXES)
    repeats = (suffixes.repartition("part").drop("part").sortWithinPartitions("head", "passage", "doc_id")
               .mapInArrow(_subtrees, "doc_id long, text_key long, start int, size int"))
    return repeats.union(copies).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "size"))).alias("repeats"))


def _kept(text: bytes | None, repeats: list[dict] | None, width: int) -> tuple[int, list[bytes]]:
    """The number of words, and those outside ``repeats``."""
    words, kept, at = (text or b"").split(), [], 0
    for repeat in repeats or () if len(words) >= width else ():
        kept += words[at : repeat["start"]]
        at = max(at, repeat["start"] + repeat["size"] + width - 1)
    return len(words), kept + words[at:]


def remove_repeats(docs: DataFrame, width: int = WIDTH, digest: bool = False) -> DataFrame:
    """Cut every word that lies in ``width`` or more words which a smaller doc_id's text holds too.

    Reads ``doc_id`` and ``text``; words are runs of anything but white space. All texts are judged as
    given, not as cut. Returns a row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the words left with one space between them (or, with ``digest``, its SHA-256 in hex). Null,
    empty and short texts lose nothing, and neither do rows without a doc_id.
    """
    found = repeated_passages(docs, width).withColumnRenamed("doc_id", "of")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("key"),
                        F.col("text").cast("binary").alias("text"))
    joined = texts.join(found, (F.col("doc_id") == F.col("of")) & (F.col("key") == F.col("text_key")), "left")

    def run(batches):
        for batch in small(batches):
            rows = []
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                n_words, kept = _kept(text, repeats, width)
                left = b" ".join(kept)
                rows.append((n_words, n_words - len(kept), sha256(left).hexdigest() if digest else left.decode()))
            n_words, removed, left = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(left, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.select("doc_id", "text", "repeats").mapInArrow(
        run, "doc_id long, n_words long, n_removed long, kept string")
