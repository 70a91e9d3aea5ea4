"""Filter audits, resampling and repeated passages against plain single-process versions."""

from __future__ import annotations

import math
import random
import re
from hashlib import sha256
from itertools import permutations
from zlib import crc32

import pytest

from tarmac.llm import filter_audit, repeats, resampling

# Made-up texts: missing, empty, blank, long, with symbols, and repeated.
ODD = [None, "", " \n", "a", "ÉTÉ ete #1", "LOUD WORDS " * 150, "the same words " * 100, "x" * 30_000, "a", None]


@pytest.fixture
def odd(spark):
    """Rows with columns that the operators also make, a missing doc_id and repeated rows."""
    rows = [(i, text, "en" if i % 2 else None, 0) for i, text in enumerate(ODD)]
    rows += [(None, "a", "en", 0), (3, "a", "en", 0), (3, "a", "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size int")


def test_swaps_pass_through_all_orders():
    for n in range(1, 6):
        order = list(range(n))
        seen = {tuple(order)}
        for at in filter_audit.swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            assert tuple(order) not in seen
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n)


def test_audit_equals_applying_the_filters(spark):
    rng, filters = random.Random(4), ["p", "q", "r", "s"]
    rows = [(rng.choice(["x", "y", None]), *(rng.random() < 0.3 for _ in range(6))) for _ in range(500)]
    rows.append(("z", None, None, None, None, None, None))
    checked = spark.createDataFrame(rows, "part string, p boolean, q boolean, r boolean, s boolean, good boolean, "
                                          "toxic boolean")
    expected = set()
    for part in {r[0] or "" for r in rows}:
        docs = [r[1:] for r in rows if (r[0] or "") == part]
        removed, steps = dict.fromkeys(filters, 0), []
        for order in permutations(filters):
            left = docs
            for step, name in enumerate(order, 1):
                at = filters.index(name)
                out, left = [d for d in left if d[at]], [d for d in left if not d[at]]
                removed[name] += len(out)
                steps.append((part, order, step, name, len(left), len(out), sum(bool(d[at]) for d in docs) - len(out),
                              sum(bool(d[at]) and sum(map(bool, d[:4])) == 1 for d in docs),
                              sum(bool(d[4]) for d in out), sum(bool(d[5]) for d in out)))
        expected |= {(*s, removed[s[3]]) for s in steps}
    got = filter_audit.audit_filters(checked, filters).collect()
    assert len(got) == len(expected) == 24 * 4 * 4
    assert {(r[0], tuple(r[1]), *r[2:]) for r in got} == expected
    assert filter_audit.audit_filters(checked.limit(0), filters).count() == 0


def test_text_filters_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.check_texts(odd, labels).collect()
    assert len(rows) == len(ODD) + 3
    failed = {r["doc_id"]: {f for f in filter_audit.TEXT_FILTERS if r[f]} for r in rows}
    short = {"few_words"}
    assert failed == {0: short, 1: short | {"copy"}, 2: short, 3: short, 4: short | {"capitals", "symbols"},
                      5: {"repetitive", "capitals"}, 6: {"repetitive"}, 7: short, 8: short | {"copy"},
                      9: short | {"copy"}, None: short}
    assert {(r["good"], r["toxic"]) for r in rows if r["doc_id"] == 3} == {(True, True)}
    assert filter_audit.check_texts(odd.limit(0), labels).count() == 0


@pytest.mark.parametrize("few", [0, 10_000])
def test_draw_equals_sorting_all_scores(spark, monkeypatch, few):
    monkeypatch.setattr(resampling, "FEW", few)
    monkeypatch.setattr(resampling, "BLOCK", 50)
    rng = random.Random(5)
    text = lambda most: " ".join(rng.choice(["Ab", "b", "c-d", "é", "1"]) for _ in range(rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(900)] + [(900, None), (901, "")]
    target = [("t", text(90)) for _ in range(20)] + [("t", None)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    buckets = lambda t: [crc32(w.encode()) % 10_000 for w in words(t)]
    held, wanted = ([b for _, t in rows for b in buckets(t)] for rows in (docs, target))
    gain = {b: math.floor(1000 * math.log((wanted.count(b) + 1) * (len(held) + 10_000)
                                          / ((held.count(b) + 1) * (len(wanted) + 10_000)))) for b in set(held)}
    expected = []
    for doc_id, t in docs:
        found = buckets(t)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected.append([doc_id, len(found), len(found), weight,
                         weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    able = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[: len(able) // 10], 1):
        row[5] = rank
    scored = resampling.score_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                        spark.createDataFrame(target, "item_id string, text string"))
    assert sorted(map(list, resampling.draw(scored).collect())) == expected


def test_draws_of_odd_and_empty_tables(spark, odd):
    scored = resampling.score_documents(odd, odd.limit(0), longest=3)
    assert scored.filter("doc_id = 3").first()["n_features"] == 1
    assert scored.filter("doc_id = 6").first()["n_features"] == 300 + 299 + 298
    rows = resampling.draw(scored, percent=100, fewest_words=0).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(ODD) + 4))
    assert resampling.draw(scored).filter("rank IS NOT NULL").count() == 0
    assert resampling.draw(resampling.score_documents(odd.limit(0), odd)).count() == 0


def without_repeats(rows, width):
    """(doc_id, words, words removed, text left) of each row."""
    first, found = {}, []
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for doc_id, words in split:
        for at in range(len(words) - width + 1) if doc_id is not None else ():
            run = tuple(words[at : at + width])
            first[run] = min(doc_id, first.get(run, doc_id))
    for doc_id, words in split:
        hit = set()
        for at in range(len(words) - width + 1) if doc_id is not None else ():
            if first[tuple(words[at : at + width])] < doc_id:
                hit |= set(range(at, at + width))
        kept = b" ".join(w for at, w in enumerate(words) if at not in hit)
        found.append((doc_id, len(words), len(hit), kept.decode()))
    return found


@pytest.mark.parametrize("held", [300, 1 << 20])
@pytest.mark.parametrize("width", [3, 13])
def test_cut_texts_equal_a_plain_search(spark, monkeypatch, width, held):
    monkeypatch.setattr(repeats, "HELD", held)
    monkeypatch.setattr(repeats, "SAMPLED", 16)
    monkeypatch.setattr(repeats, "GROUP", 2 * held)
    rng = random.Random(6)
    passages = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(5, 40))) for _ in range(15)]
    rows = [(rng.randint(0, 250), "\t".join(rng.choice([*passages, str(i), "É  É"]) for _ in range(rng.randint(0, 9))))
            for i in range(300)]
    rows += [(999, "z " * 40), (998, "z " * 40), (None, passages[0]), (997, None), (996, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    key = lambda r: (r[0] is None, *map(str, r))
    got = sorted(map(tuple, repeats.remove_repeats(docs, width).collect()), key=key)
    assert got == sorted(without_repeats(rows, width), key=key)


def test_repeats_in_odd_and_empty_tables(spark, odd):
    rows = repeats.remove_repeats(odd).collect()
    assert len(rows) == len(ODD) + 3 and not any(r["n_removed"] for r in rows)
    assert repeats.remove_repeats(odd.limit(0)).count() == 0
