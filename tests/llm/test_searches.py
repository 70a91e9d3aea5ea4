"""Joins and searches over all documents or vectors, against brute force; the whole pipeline."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import jaccard_join, nearest


def groups_by_brute_force(rows):
    """(set size, smallest linked id) for each id."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        width = min(5, len(words))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    lowest = {i: i for i in sets}
    links = []
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
            links.append((a, b))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return {i: (len(s), lowest[i]) for i, s in sets.items()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("aB") for _ in range(rng.randint(0, 25)))) for i in range(400)]
    base = [str(rng.random())[2:8] for _ in range(80)]
    for i in range(400, 800):  # a large group of near copies, of many lengths
        words = base[: rng.randint(5, 80)]
        if rng.random() < 0.7:
            words[rng.randrange(len(words))] = f"x{rng.randint(0, 9)}"
        rows.append((i, " ".join(words)))
    rows += [(800, None), (801, " \n"), (802, rows[500][1])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == groups_by_brute_force(rows)


@pytest.mark.parametrize("with_original", [True, False])
def test_large_group_of_near_copies(spark, monkeypatch, with_original):
    """Copies about as far from each other as similar texts may be; few are paired to find the links."""
    rng, compared = random.Random(8), []
    original = [f"w{rng.randrange(10 ** 6)}" for _ in range(150)]
    rows = [(0, " ".join(original))] if with_original else []
    for i in range(1, 300):
        words = list(original)
        for at in rng.sample(range(150), rng.randint(1, 5)):
            words[at] = f"x{rng.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    similar = jaccard_join._similar
    monkeypatch.setattr(jaccard_join, "_similar", lambda pairs, *more: compared.append(pairs.count()) or similar(pairs, *more))
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == groups_by_brute_force(rows)
    assert sum(compared) < 3 * len(rows)  # of 44,850 pairs


def test_groups_of_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "A b  c"), (9, "a b c"), (None, "d")],
                                 "doc_id long, text string")
    rows = jaccard_join.similar_documents(docs).collect()
    assert len(rows) == 5 and sorted(str(r["component_id"]) for r in rows) == ["5", "5", "5", "5", "None"]
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("sizes, expected", [({5: 100}, 6), ({}, 0), ({24: 10 ** 6}, 0), ({3: 10, 4: 10}, 5)])
def test_boundary_enumerates_where_subsets_cost_less(sizes, expected):
    assert jaccard_join.boundary(sizes) == expected


def test_best_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PAGE", 4)
    monkeypatch.setattr(nearest, "TREE", 100)
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(700)]  # with many ties
    rows += [(700, None), (800, [1.0, None, 0.0]), (801, [float("nan"), 0.0, 0.0]), (802, [float("inf"), 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.top_products(table, F.col("vec_id") % 100 == 0, k=10)
    vectors = 1024 * np.array([v for i, v in rows[:700]])
    expected = set()
    for query in range(0, 700, 100):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert set(map(tuple, got.collect())) == expected
    assert nearest.top_products(table.limit(0), F.lit(True)).count() == 0


def test_a_page_is_opened_once_for_all_queries(monkeypatch):
    class Pages(dict):
        def __getitem__(self, page):
            opened.append(page)
            return super().__getitem__(page)

    monkeypatch.setattr(nearest, "PAGE", 8)
    opened, vectors = [], np.random.default_rng(1).integers(-9, 10, (500, 4))
    tree = nearest.Tree(nearest.build_pages(vectors, [[i] for i in range(500)]), 4)
    tree.pages = Pages(tree.pages)
    found = tree.search(vectors[:50], list(range(50)), 3)
    for query, best in enumerate(found):
        scores = [(int(vectors[query] @ v), -i) for i, v in enumerate(vectors) if i != query]
        assert sorted(best) == sorted(scores)[-3:]
    assert len(opened) == len(set(opened)) > 1


def test_short_vectors_are_filled_up():
    column = pa.chunked_array([[[7], [1, 2, 3]], [], [[], [4, 5]]], pa.list_(pa.int64()))
    assert nearest.matrix(column, 3).tolist() == [[7, 0, 0], [1, 2, 3], [0, 0, 0], [4, 5, 0]]
    assert nearest.matrix(column.slice(1, 2), 4).tolist() == [[1, 2, 3, 0], [0, 0, 0, 0]]
    assert nearest.matrix(column.slice(4), 2).shape == (0, 2)


def test_repeated_and_empty_vectors_are_found(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [1.0, 0.0]), (3, []), (4, [2.0, 5.0]), (None, [9.0]), (5, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.top_products(table, F.col("vec_id").isin(1, 3), k=2, scale=1)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 4, 2), (1, 2, 2, 1), (3, 1, 1, 0), (3, 2, 2, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pipeline_keeps_one_clean_document_of_each_group(spark, data_dir, folder):
    source = spark.read.parquet(str(data_dir / folder / "documents.parquet"))
    docs = source
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(data_dir / folder))
        assert kept.columns == source.columns and 0 < kept.count() <= docs.count()
        docs = kept.checkpoint()
    groups = jaccard_join.similar_documents(docs).filter("n_shingles > 0 AND doc_id IS NOT NULL")
    assert groups.filter("component_id <> doc_id").count() == 0
    assert corpus_pipeline.encode_documents(spark, docs, "").count() == docs.count()


def test_one_of_each_group_stays_without_or_with_shared_ids(spark):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(None, "alone " * 3), (None, text), (None, text), (None, text + " more"), (None, ""), (None, ""),
            (7, text.upper() + " A"), (7, text.upper() + " B"), (8, "other words here"), (8, "other words here")]
    for some, expected in ((rows, [None, None, None, 7, 8]), (rows[:6], [None] * 4)):
        docs = spark.createDataFrame(some, "doc_id long, text string")
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
        assert sorted((r["doc_id"] for r in kept), key=lambda i: (i is not None, i)) == expected
