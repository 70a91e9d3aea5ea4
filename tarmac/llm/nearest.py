"""Exact search for the vectors with the largest inner products, through M-trees.

An extra coordinate gives all indexed vectors the same length, which makes the largest inner product
the smallest distance. Vectors are held in trees of pages. A page's entry for the page below keeps that
page's pivot, the radius that covers everything under it and the distance to the entry's own page's
pivot. A search first opens the leaf that could hold the smallest distance, then those that could hold
one below that of the k-th best found; the kept distances rule out entries before any is computed.
"""

from __future__ import annotations

from heapq import heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import keep

TREE = 16_384  # vectors in a tree, which one task holds
PAGE = 128  # entries of a page
QUERIES = 1_024  # queries that one task answers from one tree

PAGES = ("tree int, page int, leaf boolean, below array<int>, radius array<double>, "
         "to_pivot array<double>, vectors binary, ids array<array<long>>")
FOUND = "query_id long, vec_id long, score long"


def build_pages(vectors: np.ndarray, ids: list[list[int]]) -> list[dict]:
    """The pages of an M-tree over ``vectors`` (whole numbers), the root first.

    Vectors go to the nearest of some pivots, again and again, until each part fits in a page.
    """
    norms = (vectors.astype(float) ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(norms.max(initial=0) - norms)])
    pages: list[dict] = [{}]
    waiting = [(0, np.arange(len(points)), points[0])]
    while waiting:
        page, members, pivot = waiting.pop()
        row = {"page": page, "leaf": len(members) <= PAGE, "below": [], "radius": [], "ids": []}
        if row["leaf"]:
            held = points[members]
            row["ids"] = [ids[i] for i in members]
        else:
            # Evenly spread members are pivots; equal shares where distances can't part them.
            picked = members[np.linspace(0, len(members) - 1, min(PAGE, -(-len(members) // PAGE) * 2)).astype(int)]
            far = (points[members] ** 2).sum(axis=1)[:, None] + (points[picked] ** 2).sum(axis=1) \
                - 2 * points[members] @ points[picked].T
            nearest = far.argmin(axis=1)
            if np.bincount(nearest).max() > 0.9 * len(members):
                nearest = np.arange(len(members)) * len(picked) // len(members)
            parts = [(points[picked[i]], members[nearest == i]) for i in np.unique(nearest)]
            held = np.array([p for p, _ in parts])
            for centre, part in parts:
                row["below"].append(len(pages))
                row["radius"].append(float(np.linalg.norm(points[part] - centre, axis=1).max()))
                waiting.append((len(pages), part, centre))
                pages.append({})
        row["to_pivot"] = np.linalg.norm(held - pivot, axis=1).tolist()
        row["vectors"] = np.vstack([pivot, held]).tobytes()
        pages[page] = row
    return pages


class Tree:
    """An M-tree read from its pages."""

    def __init__(self, pages: list[dict], size: int):
        self.pages = {}
        for page in pages:
            vectors = np.frombuffer(page["vectors"]).reshape(-1, size + 1)
            self.pages[page["page"]] = (page["leaf"], page["below"], np.array(page["radius"]),
                                        np.array(page["to_pivot"]), vectors[1:], page["ids"])
            if page["page"] == 0:
                self.pivot = vectors[0]
        self.square = float((self.pivot ** 2).sum())  # the same for all vectors in the tree

    def search(self, queries: np.ndarray, own: list[int], k: int) -> list[list[tuple[int, int]]]:
        """For each row of ``queries`` the k best (score, -vec_id), without its id in ``own``; fewer if the tree has fewer.

        A page is opened for all queries that need it at once: first for those to which it is the nearest leaf,
        then for those that may still find better ones in it.
        """
        targets = np.column_stack([queries.astype(float), np.zeros(len(queries))]).T
        squares = (targets ** 2).sum(axis=0)
        slack = 1e-9 * (1 + squares + self.square)
        best: list[list[tuple[int, int]]] = [[] for _ in own]
        least_score = np.full(len(own), np.iinfo(np.int64).min)  # of the k best
        limit = np.full(len(own), np.inf)  # distance of the k-th best

        leaves = []
        waiting = [(0, np.linalg.norm(targets - self.pivot[:, None], axis=0), np.zeros(len(own)))]
        while waiting:
            page, to_pivot, least = waiting.pop()
            leaf, below, radius, known, vectors, ids = self.pages[page]
            if leaf:
                leaves.append((known, vectors, ids, to_pivot, least))
            else:
                far = np.sqrt(np.maximum(squares + self.square - 2 * vectors @ targets, 0))
                waiting += zip(below, far, np.maximum(far - radius[:, None] - 1e-6, least))

        nearest = np.argmin([least for *_, least in leaves], axis=0)
        for is_first in (True, False):
            for i, (known, vectors, ids, to_pivot, least) in enumerate(leaves):
                asking = np.flatnonzero(nearest == i if is_first else (nearest != i) & (least <= limit))
                bound = np.abs(to_pivot[asking] - known[:, None])
                near = np.flatnonzero((bound <= limit[asking]).any(axis=1))
                scores = np.rint(vectors[near] @ targets[:, asking]).astype(np.int64)
                rows, columns = np.nonzero(scores >= least_score[asking])
                for vector, query, score in zip(near[rows].tolist(), asking[columns].tolist(),
                                                scores[rows, columns].tolist()):
                    found = best[query]
                    if len(found) == k and score < found[0][0]:
                        continue
                    for vec_id in ids[vector]:
                        entry = (score, -vec_id)
                        if vec_id == own[query]:
                            continue
                        if len(found) < k:
                            heappush(found, entry)
                        elif entry > found[0]:
                            heapreplace(found, entry)
                full = np.array([q for q in np.unique(asking[columns]).tolist() if len(best[q]) == k], dtype=int)
                least_score[full] = [best[q][0][0] for q in full]
                distance = squares[full] + self.square - 2 * least_score[full] + slack[full]
                limit[full] = np.sqrt(np.maximum(distance, 0)) + 1e-6
        return best


def matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """A row for each list of whole numbers, filled up with 0 to ``size``."""
    lists = vectors.combine_chunks()
    rows = np.zeros((len(lists), size), dtype=np.int64)
    rows[np.arange(size) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return rows


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * x) of each component, for complete finite vectors."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(
        usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
            "embedding", lambda x: F.floor(scale * x.cast("double"))).alias("vector"))


def build_index(vectors: DataFrame, k: int, size: int) -> DataFrame:
    """The pages of M-trees over all distinct vectors, each with its k + 1 smallest ids."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = keep(vectors.distinct().withColumn("place", place).filter(F.col("place") <= k + 1)
                    .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    trees = 1 + distinct.count() // TREE

    def build(key, table):
        rows = matrix(table.column("vector"), size)
        order = np.lexsort(rows.T)
        ids = table.column("ids").to_pylist()
        pages = build_pages(rows[order], [ids[i] for i in order])
        return pa.Table.from_pylist([{"tree": key[0].as_py(), **p} for p in pages], schema)

    schema = pa.schema([("tree", pa.int32()), ("page", pa.int32()), ("leaf", pa.bool_()),
                        ("below", pa.list_(pa.int32())), ("radius", pa.list_(pa.float64())),
                        ("to_pivot", pa.list_(pa.float64())), ("vectors", pa.binary()),
                        ("ids", pa.list_(pa.list_(pa.int64())))])
    tree = F.pmod(F.xxhash64("vector"), F.lit(trees)).cast("int")
    return keep(distinct.withColumn("tree", tree).groupBy("tree").applyInArrow(build, PAGES), "trees")


def top_products(embeddings: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query.

    ``embeddings`` has ``vec_id`` and ``embedding``; the rows for which the column ``is_query`` holds
    are the queries. Every other vector is a candidate for them. Components are compared as
    floor(``scale`` * x).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Equal scores rank by the smaller
    vec_id. Vectors that are null or hold null or non-finite components take no part; shorter ones count
    as filled up with 0. Repeated rows count once. Scores must stay below 2^53.
    """
    vectors = whole_vectors(embeddings, scale)
    size = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    index = build_index(vectors, k, size)
    last_tree = index.agg(F.coalesce(F.max("tree"), F.lit(0))).first()[0]
    queries = whole_vectors(embeddings.filter(is_query), scale).distinct()
    blocks = 1 + queries.count() // QUERIES
    # Blocks of queries meet trees: both are sent to each pair of a block and a tree.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = queries.withColumn("block", block).withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(last_tree))))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(pages, asked):
        found = []
        if len(pages) and len(asked):
            tree = Tree(pages.to_pylist(), size)
            own = asked.column("vec_id").to_pylist()
            for query_id, best in zip(own, tree.search(matrix(asked.column("vector"), size), own, k)):
                found += [(query_id, -i, s) for s, i in best]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (held.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block"))
            .applyInArrow(search, FOUND).withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
