"""Draw the documents that resemble a target text collection, by importance resampling.

Words, or runs of words, are hashed to buckets. A bucket gains where the target holds more of it than the
documents do, and a document's weight is the mean gain of its features. Adding Gumbel noise to the weights
and taking the highest sums draws without replacement, with chances in proportion to exp(weight).

The draw needs the exact key at the cut-off, not a sort of all rows. Each block of rows names the median of
its remaining keys; the median of these, weighted by how many keys remain in each block, has at least a
quarter of all remaining keys on either side, so every pass discards that many or more. Only the winners are sorted.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.decontamination import WORD_BYTES
from tarmac.llm.storage import keep, small

BUCKETS = 10_000
LONGEST = 1  # words in the longest run that counts as a feature
SCALE = 1000  # gains, weights and noise are whole thousandths
FEWEST_WORDS = 20  # shorter documents are never drawn
PERCENT = 10
SEED = 2024
BLOCK = 1 << 20  # keys whose median is taken at once
FEW = 10_000  # once no more keys are left, they are sorted

KEY = ["first", "second", "third"]


def features(text: bytes | None, longest: int = LONGEST) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = [words, *([b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]
                     for n in range(2, longest + 1))]
    found = [np.fromiter(map(crc32, run), np.uint32, len(run)) % BUCKETS for run in runs]
    return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, longest: int = LONGEST) -> np.ndarray:
    """How many features all values of the column ``text`` have in each bucket."""
    def run(batches):
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in small(batches):
            for text in batch.column(0).to_pylist():
                counts += np.bincount(features(text, longest)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(counts)], ["bucket", "n"])

    total = np.zeros(BUCKETS, dtype=np.int64)
    for row in (texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket int, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[row["bucket"]] = row["n"]
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of target and source frequency of each bucket, each count raised by one."""
    ratio = (target + 1.0) * (source.sum() + float(BUCKETS)) / ((source + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def score_documents(docs: DataFrame, target: DataFrame, longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight plus noise) per row of ``docs``.

    Both tables have ``text``. The noise depends on ``seed`` and the doc_id only. Texts without words weigh 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_counts(docs, longest), bucket_counts(target, longest)))

    def run(batches):
        for batch in small(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                n_words, found = features(text, longest)
                rows.append((n_words, len(found), int(sent.value[found].sum()) // max(1, len(found))))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-SCALE * F.log(-F.log((draw + 0.5) / F.lit(4294967296.0))))
    return weighed.withColumn("score", F.col("weight") + noise)


def _medians(pivot: tuple[int, int, int] | None):
    """Per block and side of ``pivot``: how many keys it has and the median one."""
    def run(batches):
        held, rows = [], 0

        def block():
            keys = np.concatenate(held, axis=1)
            if pivot is None:
                before = np.zeros(keys.shape[1], dtype=bool)
                after = ~before
            else:
                before, equal = np.zeros(keys.shape[1], dtype=bool), np.ones(keys.shape[1], dtype=bool)
                for column, value in zip(keys, pivot):
                    before |= equal & (column < value)
                    equal &= column == value
                after = ~before & ~equal
            found = []
            for is_before, side in ((True, keys[:, before]), (False, keys[:, after])):
                if side.shape[1]:
                    middle = side[:, np.lexsort(side[::-1])[side.shape[1] // 2]]
                    found.append({"before": is_before, "n": side.shape[1], **dict(zip(KEY, middle.tolist()))})
            return pa.RecordBatch.from_pylist(found, pa.schema(
                [("before", pa.bool_()), ("n", pa.int64()), *((k, pa.int64()) for k in KEY)]))

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            rows += len(batch)
            if rows >= BLOCK:
                yield block()
                held, rows = [], 0
        if rows:
            yield block()

    return run


def key_at(keys: DataFrame, place: int) -> tuple[int, int, int] | None:
    """The key (KEY columns) at ``place``, from 1, in ascending order; keys must be distinct."""
    if place < 1:
        return None
    pivot, size = None, None
    while True:
        sides = {True: [], False: []}
        for row in keys.select(KEY).mapInArrow(_medians(pivot), "before boolean, n long, " + ", ".join(
                f"{k} long" for k in KEY)).collect():
            sides[row["before"]].append((tuple(row[k] for k in KEY), row["n"]))
        n_before = sum(n for _, n in sides[True])
        if pivot is not None and place == n_before + 1:
            return pivot
        here = place <= n_before
        if pivot is not None:
            key, edge = F.struct(KEY), F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(KEY, pivot)))
            keys = keys.filter(key < edge if here else key > edge)
            place -= 0 if here else n_before + 1
        medians = sorted(sides[here])
        left = sum(n for _, n in medians)
        if size is not None and 8 * left < size:  # later passes read only what is left
            keys, size = keep(keys.select(KEY), "keys"), left
        size = size or left
        if left <= FEW:
            return tuple(keys.select(KEY).orderBy(KEY).take(place)[-1])
        half = left / 2
        for pivot, n in medians:
            half -= n
            if half <= 0:
                break


def draw(scored: DataFrame, percent: int = PERCENT, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """Number the highest scores: ``percent`` of the documents with ``fewest_words`` words or more.

    Takes the rows of ``score_documents`` and adds ``rank``, from 1, or null where a document is not drawn.
    Ties go to the smaller doc_id, then to rows with one, then to either of rows that repeat it.
    """
    rows = keep(scored.withColumns({
        "first": -F.col("score"), "second": F.coalesce("doc_id", F.lit((1 << 63) - 1)),
        "third": F.monotonically_increasing_id()}), "scored")
    able = rows.filter(F.col("n_words") >= fewest_words)
    last = key_at(able, percent * able.count() // 100)
    if last is None:
        return rows.drop(*KEY).withColumn("rank", F.lit(None).cast("long"))
    edge = F.struct(*(F.lit(v).cast("long").alias(k) for k, v in zip(KEY, last)))
    drawn = (F.col("n_words") >= fewest_words) & (F.struct(KEY) <= edge)
    # Sorted rows are numbered within their part; the parts before it are counted once.
    winners = keep(rows.filter(drawn).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
                   .withColumn("at", F.monotonically_increasing_id()), "winners")
    part = F.shiftright("at", 33)
    earlier, before = [], 0
    for row in winners.groupBy(part.alias("part")).count().orderBy("part").collect():
        earlier.append((row["part"], before))
        before += row["count"]
    offsets = scored.sparkSession.createDataFrame(earlier, "part long, before long")
    ranked = winners.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    return ranked.select(*scored.columns, "rank").union(
        rows.filter(~drawn).select(*scored.columns, F.lit(None).cast("long")))
