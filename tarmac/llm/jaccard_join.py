"""Exact self-join of texts on the Jaccard similarity of their word shingles.

A size-aware heavy-light join. Two sets of sizes a and b are similar exactly when they share
``needed(a, b)`` shingles. Small sets are light: each enumerates all its subsets of that many
shingles, and sets with a subset in common are linked without further checks. Large sets are
heavy: they scan inverted lists, kept only for the shingles that come first in one order of all
shingles, since similar sets must share some of these. The boundary between small and large is the
size at which both ways together cost least over the sizes at hand.

The order puts the corpus' most frequent shingles last, which keeps the lists short. It decides
the cost only: any order gives the same links.

Groups of copies stay cheap. Equal sets count once; within the lists every set is first compared
with the best connected ones, and after that only pairs not yet connected are compared. Members of a group
of near copies are found by how they differ from a common centre, not by what they share.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.shingles import U, distinct, mix, shingle_set
from tarmac.llm.storage import keep, small

WIDTH = 5
PERCENT = 80

LARGEST_SMALL = 24  # sizes above are never enumerated
LIST_COST = 8  # cost of a list entry, which is also paired and compared, in enumerated subsets
CENTRES = 3  # sets of each list that others may be compared with first
COUNTED = 1_000_000  # shingles counted at a time
FREQUENT = 20  # occurrences that make a shingle frequent
MOST_FREQUENT = 500_000  # frequent shingles told to every task (4 MB); the rest count as rare
BITS = 1 << 26  # a bitmap of texts to read again (8 MB)

SETS = "doc_id long, text_key long, set_key long, size int, listed array<long>, subsets array<struct<key: long, lower: boolean>>"


def needed(a: int, b: int, percent: int = PERCENT) -> int:
    """Shingles that sets of ``a`` and ``b`` shingles must share: 100 i >= percent (a + b - i)."""
    return -(-percent * (a + b) // (100 + percent))


def partners(size: int, limit: int, percent: int = PERCENT) -> range:
    """Sizes up to ``limit`` that a set similar to one of ``size`` shingles can have."""
    return range(-(-percent * size // 100), min(limit, 100 * size // percent) + 1)


def boundary(sizes: dict[int, int], percent: int = PERCENT) -> int:
    """Largest size to enumerate, given the number of sets of each size up to LARGEST_SMALL.

    The cost of a boundary is all subsets of the sets up to it, and LIST_COST for each list entry
    of the sets above it or close enough below it to be similar to one above.
    """
    def cost(limit: int) -> int:
        light = sum(n * comb(s, needed(s, p, percent))
                    for s, n in sizes.items() if s <= limit for p in partners(s, limit, percent))
        heavy = sum(n * (s - -(-percent * s // 100) + 1)
                    for s, n in sizes.items() if 100 * s // percent > limit)
        return light + LIST_COST * heavy

    return min(range(LARGEST_SMALL + 1), key=cost)


def subset_keys(values: np.ndarray, limit: int, percent: int = PERCENT) -> list[dict]:
    """A key for each subset that a set up to ``limit`` could share with a similar one.

    A key also names both sizes; ``lower`` marks the keys of the smaller (or equal) size.
    """
    total, keys, size = values.sum(dtype=np.uint64), [], len(values)
    for other in partners(size, limit, percent):
        low, high = sorted((size, other))
        left_out = size - needed(low, high, percent)
        if left_out < 0:
            continue
        rest = np.array([sum(map(int, c)) % (1 << 64) for c in combinations(values, left_out)],
                        dtype=np.uint64)
        subsets = mix((total - rest) ^ mix(np.array([low << 32 | high], dtype=np.uint64)))
        keys += [{"key": k, "lower": size == low} for k in subsets.view(np.int64).tolist()]
    return keys


def set_key(values: np.ndarray) -> int:
    """A hash of a whole set."""
    return int(mix(values.sum(dtype=np.uint64, keepdims=True) + U(len(values))).view(np.int64)[0])


def _texts(batches, column: int):
    for batch in small(batches):
        yield batch, batch.column(column).to_pylist()


def _count_shingles(width: int):
    """Emit the shingles seen more than once among about COUNTED, and the sizes of small sets."""
    def run(batches):
        sets, held = [], 0

        def counts():
            values = np.sort(np.concatenate(sets))
            starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
            times = np.diff(np.append(starts, len(values)))
            again = times > 1
            sizes = np.bincount([len(s) for s in sets if len(s) <= LARGEST_SMALL],
                                minlength=LARGEST_SMALL + 1)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([values[starts[again]].view(np.int64),
                                          np.arange(len(sizes))])),
                 pa.array(np.concatenate([times[again], sizes]).astype(np.int64)),
                 pa.array([False] * int(again.sum()) + [True] * len(sizes))],
                ["value", "times", "is_size"])

        for _, texts in _texts(batches, 0):
            for text in texts:
                values = shingle_set(text, width)
                if len(values):
                    sets.append(values)
                    held += len(values)
                if held >= COUNTED:
                    yield counts()
                    sets, held = [], 0
        if sets:
            yield counts()

    return run


def _make_sets(frequent, limit: int, width: int, percent: int):
    """The SETS row of each text."""
    def run(batches):
        common = np.frombuffer(frequent.value, dtype=np.uint64)
        for batch, texts in _texts(batches, 2):
            set_keys, sizes, listed, subsets = [], [], [], []
            for text in texts:
                values = shingle_set(text, width)
                size = len(values)
                set_keys.append(set_key(values) if size else None)
                sizes.append(size)
                subsets.append(subset_keys(values, limit, percent) if 0 < size <= limit else [])
                if 100 * size // percent > limit and size:
                    if len(common):
                        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                        last = common[at] == values
                        values = np.concatenate([values[~last], values[last]])
                    first = size - -(-percent * size // 100) + 1
                    listed.append(values[:first].view(np.int64))
                else:
                    listed.append(np.zeros(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(set_keys, pa.int64()),
                 pa.array(sizes, pa.int32()), pa.array(listed, pa.list_(pa.int64())),
                 pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()),
                                                       ("lower", pa.bool_())])))],
                ["doc_id", "text_key", "set_key", "size", "listed", "subsets"])

    return run


def _whole_sets(texts: DataFrame, sets: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """``set_key`` and all ``shingles`` of the sets in ``pairs`` (a, b), made anew from their texts.

    A bitmap of text hashes tells which texts to read, so that only the sets are shuffled. Where hashes
    meet in the bitmap, it lets more texts through.
    """
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    spot = F.pmod("text_key", F.lit(BITS)) + 1
    rows = (sets.join(keys, "set_key", "left_semi").groupBy("set_key").agg(F.min("text_key").alias("text_key"))
            .select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect())
    bitmap = np.zeros(BITS // 8, dtype=np.uint8)
    for row in rows:
        part = np.frombuffer(row["bits"], np.uint8)
        bitmap[(row["part"] - 1) * len(part) :][: len(part)] = part
    sent = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches):
        for batch in small(batches):
            spots = batch.column(0).to_numpy() % BITS
            wanted = np.flatnonzero(sent.value[spots >> 3] >> (spots & 7) & 1)
            found = [shingle_set(text, width) for text in batch.column(1).take(pa.array(wanted)).to_pylist()]
            found = [values for values in found if len(values)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_key(v) for v in found], pa.int64()),
                 pa.array([v.view(np.int64) for v in found], pa.list_(pa.int64()))], ["set_key", "shingles"])

    return keep(texts.select("text_key", "text").mapInArrow(run, "set_key long, shingles array<long>")
                .dropDuplicates(["set_key"]), "whole-sets")


def _may_be_similar(met: str, percent: int) -> Column:
    """Whether sets of ``size_a`` and ``size_b`` shingles that meet in ``met`` lists can be similar.

    They share all they need to in lists, but for what lies beyond the listed part of one of them.
    """
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    all_shared = F.ceil(percent * (smaller + larger) / (100 + percent))
    unlisted = F.ceil(percent * larger / 100) - 1
    return (100 * smaller >= percent * larger) & (F.col(met) >= all_shared - unlisted)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with their sets (of_a, of_b) and ``similar``."""
    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(left, "a").join(right, "b").withColumn(
        "similar", 100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole sets are similar."""
    return _compared(pairs, sets, percent).filter("similar").select("a", "b")


def _pairs_by_difference(placed: DataFrame, homes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with the same home, in different components, that can be similar.

    ``homes`` has each set's ``difference`` from its home: the shingles that only one of both has. Two sets x
    and y are similar when they differ in at most r (|x| + |y|) shingles, with r = (100 - p) / (100 + p), so when
    their differences dx and dy from the home c share (dx + dy - r (|x| + |y|)) / 2 shingles or more.

    Of two sets in different components one, x, is not similar to c: dx > r (|x| + |c|). With |y| <= |c| + dy it
    follows that they share more than dy (1 - r) / 2, and at least (dx - r (|x| + |c|)) / (1 + r). As in any
    prefix filter, each side may leave out one shingle less than that, its most frequent ones, and similar sets
    still meet. Copies with edits of their own share few, however many there are.
    """
    p = percent
    changes = (placed.select("set_key", "size", "component").distinct().join(homes, "set_key")
               .select("set_key", "size", "component", "home", "similar", F.size("difference").alias("n"), "sizes",
                       F.explode("difference").alias("shingle")))
    changes = changes.join(changes.groupBy("home", "shingle").agg(F.count("*").alias("times")), ["home", "shingle"])
    rarest = Window.partitionBy("set_key").orderBy("times", "shingle")
    changes = keep(changes.withColumns({
        "place": F.row_number().over(rarest), "spared_b": F.floor(F.col("n") * p / (100 + p)),
        "spared_a": F.greatest(F.lit(0), F.ceil(((100 + p) * F.col("n") - (100 - p) * F.col("sizes")) / 200) - 1)}),
        "changes")

    def side(name: str) -> DataFrame:
        return changes.filter(F.col("place") <= F.col("n") - F.col(f"spared_{name}")).select(
            "home", "shingle", F.col("set_key").alias(name), F.struct("component", "size", "n", "similar", F.col(
                f"spared_{name}").alias("spared")).alias(f"of_{name}"))

    shared = F.ceil(((100 + p) * (F.col("of_a.n") + F.col("of_b.n"))
                     - (100 - p) * (F.col("of_a.size") + F.col("of_b.size"))) / (2 * (100 + p)))
    return (side("a").filter("NOT of_a.similar").join(side("b"), ["home", "shingle"])
            .filter("of_a.component <> of_b.component AND (of_b.similar OR a < b)")
            .groupBy("a", "b", "of_a", "of_b").agg(F.count("*").alias("met"))
            .filter(F.col("met") >= shared - F.greatest("of_a.spared", "of_b.spared"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def _pairs_by_list(placed: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) in a common list, with different homes and components, that can be similar."""
    def main(of: str) -> DataFrame:
        return placed.groupBy("shingle", of).count().groupBy("shingle").agg(
            F.max_by(of, F.struct("count", of)).alias(f"main_{of}"), F.count("*").alias(f"n_{of}"),
            (F.sum("count") - F.max("count")).alias(f"other_{of}"))

    # In such a pair, one set has another home than most in the list, and one another component. Either will do.
    split = placed.join(main("home").join(main("component"), "shingle").filter("n_home > 1 AND n_component > 1"), "shingle")
    is_other = F.when(F.col("other_home") < F.col("other_component"), F.col("home") != F.col("main_home")).otherwise(
        F.col("component") != F.col("main_component"))
    split = split.select("shingle", "set_key", "size", "home", "component", is_other.alias("other"))
    left, right = (split.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in split.columns[1:])) for side in "ab")
    apart = ("home_a <> home_b AND component_a <> component_b AND (NOT other_b OR set_key_a < set_key_b) AND "
             f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
    smaller_first = F.col("set_key_a") < F.col("set_key_b")
    return (left.filter("other_a").join(right, "shingle").filter(apart)
            .select(F.least("set_key_a", "set_key_b").alias("a"), F.greatest("set_key_a", "set_key_b").alias("b"),
                    F.when(smaller_first, F.col("size_a")).otherwise(F.col("size_b")).alias("size_a"),
                    F.when(smaller_first, F.col("size_b")).otherwise(F.col("size_a")).alias("size_b"))
            .groupBy("a", "b", "size_a", "size_b").agg(F.count("*").alias("met"))
            .filter(_may_be_similar("met", percent)).select("a", "b"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents that similar texts connect.

    Reads ``doc_id`` and ``text``. Words are runs of anything but white space, with A-Z in lower
    case; a document's set holds its distinct runs of ``width`` words, or all its words as one run
    if they are fewer. Documents are linked when their sets' Jaccard similarity is at least
    ``percent`` / 100, whole texts compared and no link lost.

    Returns a row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id that links reach) and ``text_key`` (a hash of the text). Null, empty and blank texts have
    no shingles and stay alone. Rows may repeat; those without a doc_id are linked like others but
    name no component. Sets are identified by 64-bit hashes.
    """
    return grouped_documents(docs, width, percent).drop("is_first")


def grouped_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """As ``similar_documents``, with ``is_first``: whether the row has its group's first doc_id and text.

    The order is by doc_id, rows without one last, then by the text's hash. Documents that stay alone are first.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"),
                        F.col("text").cast("binary").alias("text"))
    counted = keep(texts.select("text").mapInArrow(_count_shingles(width),
                                                   "value long, times long, is_size boolean")
                   .groupBy("is_size", "value").agg(F.sum("times").alias("times"))
                   .filter(F.col("is_size") | (F.col("times") >= FREQUENT)), "counts")
    limit = boundary({r["value"]: r["times"] for r in counted.filter("is_size").collect()}, percent)
    top = (counted.filter("NOT is_size").orderBy(F.desc("times"), "value").limit(MOST_FREQUENT)
           .select("value").toPandas()["value"].to_numpy(dtype=np.int64))
    frequent = spark.sparkContext.broadcast(distinct(top.view(np.uint64)).tobytes())
    sets = keep(texts.mapInArrow(_make_sets(frequent, limit, width, percent), SETS), "sets")

    # Light: sets that share a subset are linked to the smallest set of the lower size there.
    subsets = sets.select("set_key", F.explode("subsets").alias("subset")).select(
        "set_key", "subset.*")
    centres = (subsets.groupBy("key")
               .agg(F.min(F.when(F.col("lower"), F.col("set_key"))).alias("b"),
                    F.min("set_key").alias("low"), F.max("set_key").alias("high"))
               .filter("b IS NOT NULL AND low < high").select("key", "b"))
    light = subsets.join(centres, "key").select(F.col("set_key").alias("a"), "b").distinct()

    # Heavy: the inverted lists that hold more than one set. Equal sets enter once.
    entries = (sets.filter(F.size("listed") > 0).select("set_key", "size", "listed").dropDuplicates(["set_key"])
               .select("set_key", "size", F.explode("listed").alias("shingle")))
    shared = entries.groupBy("shingle").count().filter("count > 1").select("shingle")
    lists = keep(entries.join(shared, "shingle"), "lists")

    # Every set against the centres that it meets in most lists. The members of a list that appear in most
    # lists are its centres: the texts that the others were copied from, or the nearest. The best connected of
    # these is a set's home, which its neighbours mostly share.
    popular = lists.groupBy("set_key").agg(F.count("*").alias("lists"))
    foremost = Window.partitionBy("shingle").orderBy(F.desc("lists"), "set_key")
    centres = (lists.join(popular, "set_key").withColumn("place", F.row_number().over(foremost))
               .filter(F.col("place") <= CENTRES)
               .select("shingle", F.col("set_key").alias("b"), F.col("size").alias("size_b"), "lists"))
    of_a = Window.partitionBy("a")
    # A home is as long as similar sets are and shares some lists; most texts with only a passage in common are none.
    near = ((30 * F.col("met") >= F.col("size_a") * (100 - percent) / 100) & (2 * F.col("met") >= F.max("met").over(of_a))
            & (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")))
    met = (lists.select("shingle", F.col("set_key").alias("a"), F.col("size").alias("size_a")).join(centres, "shingle")
           .groupBy("a", "b", "size_a", "size_b", "lists").agg(F.count("*").alias("met"))
           .withColumn("near", near)
           .withColumns({"is_closest": F.row_number().over(of_a.orderBy(F.col("a") == F.col("b"), F.desc("met"), "b")) == 1,
                         "is_home": F.col("near") & (F.row_number().over(
                             of_a.orderBy(F.desc("near"), F.desc("lists"), "b")) == 1)}))
    best = keep(met.filter((F.col("a") != F.col("b")) & (F.col("is_home") | F.col("is_closest")
                                                         & _may_be_similar("met", percent)))
                .select("a", "b", "is_home"), "pairs")
    compared = _compared(best, _whole_sets(texts, sets, best, width), percent)
    difference = F.array_union(F.array_except("of_a", "of_b"), F.array_except("of_b", "of_a"))
    compared = keep(compared.select("a", "b", "similar", F.when(F.col("is_home"), difference).alias("difference"),
                                    (F.size("of_a") + F.size("of_b")).alias("sizes")), "compared")
    links = keep(light.union(compared.filter("similar").select("a", "b")), "links")
    homes = (compared.filter(F.size("difference") * 3 <= F.col("sizes"))  # half alike; others are their own home
             .select(F.col("a").alias("set_key"), F.col("b").alias("home"), "similar", "difference", "sizes"))

    # Then all pairs still apart: by their differences from a common home, or else by their lists.
    groups = connected_components(links)
    placed = (lists.join(groups, lists["set_key"] == groups["node"], "left").drop("node")
              .join(homes.select("set_key", "home"), "set_key", "left")
              .select("shingle", "set_key", "size", F.coalesce("component", "set_key").alias("component"),
                      F.coalesce("home", "set_key").alias("home")))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = keep(placed.join(mixed.filter("low < high").select("shingle"), "shingle"), "apart")
    pairs = keep(_pairs_by_difference(placed, homes, percent).union(_pairs_by_list(placed, percent)).distinct(), "pairs")
    more = _similar(pairs, _whole_sets(texts, sets, pairs, width), percent)
    groups = connected_components(links.union(more))

    keyed = sets.select("doc_id", F.col("size").cast("long").alias("n_shingles"), "set_key",
                        "text_key")
    lowest = keyed.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("lowest"))
    named = lowest.join(groups, lowest["set_key"] == groups["node"], "left").select(
        "set_key", "lowest", F.coalesce("component", "set_key").alias("component"))
    ids = named.groupBy("component").agg(F.min("lowest").alias("first"))
    found = named.join(ids, "component").select("set_key", "first")
    return keyed.join(found, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first.doc_id"))
        .alias("component_id"), "text_key",
        ((F.col("n_shingles") == 0) | F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
         & (F.col("text_key") == F.col("first.text_key"))).alias("is_first"))
