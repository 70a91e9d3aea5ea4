"""Language of a text by kernel ridge regression on the letter sequences that it contains.

Two texts are alike as far as they contain the same sequences of 1, 2 and 3 letters, however often
(a blended spectrum of presence kernels). Each text is compared with a few landmark texts only
(Nyström's method), and one ridge regression per language turns these likenesses into scores.

The regression only tells the known languages apart: a text unlike all of them scores in the middle. Whether a
text is in one of them at all is judged by how many of its sequences the landmarks of one language hold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import keep, schema_with, small

SAMPLE = 400  # texts per language learnt from, or fewer
TEXTS = 20_000  # texts learnt from in all; many languages share them equally
LANDMARKS = 16  # texts per language compared with, or fewer
MOST_LANDMARKS = 3_200  # in all, but one per language at least
RIDGE = 1e-2
ROWS = 256  # texts in one matrix product
UNKNOWN = "und"
HELD_OUT = 5  # every so many-th text of a language sets the limits of a first model that is not fitted to it
START = 3  # words; so short a beginning of each of these texts counts too

# Bytes as 64 symbols: 0 for all but letters, 1-26 for ASCII letters in either case, then the rest.
SYMBOLS = np.array([c & 31 if chr(c).isalpha() and c < 128 else 32 + c % 32 if c > 127 else 0
                    for c in range(256)], dtype=np.int64)
SIZES = (64, 64 ** 2, 64 ** 3)
STARTS = np.cumsum([0, *SIZES])


def sequences(text: bytes, seen: np.ndarray) -> np.ndarray:
    """The numbers of all sequences in ``text``, ascending. ``seen``: scratch, all False."""
    one = SYMBOLS[np.frombuffer(text, np.uint8)]
    two = one[:-1] * 64 + one[1:]
    codes = np.concatenate([one, two + STARTS[1], two[:-1] * 64 + one[2:] + STARTS[2]])
    seen[codes] = True
    found = np.flatnonzero(seen)
    seen[codes] = False
    return found


@dataclass
class Model:
    languages: list[str]
    column: np.ndarray  # of each sequence that a landmark has; others -1
    landmarks: np.ndarray  # sequences x landmarks, of unit length for each sequence size
    weights: np.ndarray  # landmarks x languages
    held: np.ndarray  # sequences x languages: whether a landmark of the language has it
    least_score: float = 0.35  # of texts in a known language
    least_share: float = 0.5

    def vectors(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each set's known sequences, of unit length for each size, and the share of its longest in each language."""
        rows, shares = np.zeros((len(sets), len(self.held)), np.float32), np.zeros((len(sets), self.held.shape[1]))
        for row, share, found in zip(rows, shares, sets):
            ends = np.searchsorted(found, STARTS)
            for a, b in zip(ends, ends[1:]):
                columns = self.column[found[a:b]]
                columns = columns[columns >= 0]
                row[columns] = (max(b - a, 1) * len(SIZES)) ** -0.5
                if b > a:
                    share[:] = self.held[columns].sum(axis=0) / (b - a)
        return rows, shares

    def likeness(self, sets: list[np.ndarray]) -> np.ndarray:
        """The kernel of each set with each landmark."""
        return np.concatenate([self.vectors(sets[i : i + ROWS])[0] @ self.landmarks for i in range(0, len(sets), ROWS)])

    def predict(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text's sequences the best language's number, its score (0 to 1), and the shares as in ``vectors``."""
        rows, shares = self.vectors(sets)
        scores = rows @ self.landmarks @ self.weights
        return scores.argmax(axis=1), np.clip((scores.max(axis=1) + 1) / 2, 0, 1), shares


def fit(texts: list[np.ndarray], starts: list[np.ndarray], languages: list[str]) -> Model:
    """Learn from the sequences of texts with their languages, and set the limits by texts that a first model has not seen.

    ``starts`` has the sequences of each text's first words.
    """
    places: dict[str, int] = {}
    held_out = []
    for name in languages:
        places[name] = places.get(name, 0) + 1
        held_out.append(places[name] % HELD_OUT == 0)
    model = regress(texts, languages)
    if any(held_out):
        first = regress([t for t, out in zip(texts, held_out) if not out],
                        [n for n, out in zip(languages, held_out) if not out])
        model.least_score, model.least_share = limits(first, *(
            [x for x, out in zip(values, held_out) if out] for values in (texts, starts, languages)))
    return model


def limits(model: Model, texts: list[np.ndarray], starts: list[np.ndarray], languages: list[str]
           ) -> tuple[float, float]:
    """The least score and share of texts in a known language, from labelled texts that ``model`` has not seen.

    The score's limit lies a tenth below the lowest. The share's lies between what texts have in common with
    the languages that they are not in and what they have in common with their own, nearer to the former, so that
    unusual texts stay.
    """
    found = [model.predict(part[i : i + ROWS]) for part in (texts, starts) for i in range(0, len(part), ROWS)]
    shares = np.concatenate([s for _, _, s in found])
    own = np.quantile(shares.max(axis=1), 0.01)
    others = np.where(np.array(languages)[:, None] == np.array(model.languages), 0, shares[: len(texts)]).max(axis=1)
    usual = min(np.median(others), own) if len(model.languages) > 1 else own / 4
    return 0.9 * min(s.min() for _, s, _ in found), usual + (own - usual) / 3


def regress(texts: list[np.ndarray], languages: list[str]) -> Model:
    """Learn from the sequences of texts with their languages; the first of each language are landmarks."""
    by_name: dict[str, list[np.ndarray]] = {}
    for text, name in zip(texts, languages):
        by_name.setdefault(name, []).append(text)
    names = sorted(by_name)
    number = {name: i for i, name in enumerate(names)}
    each = max(1, min(LANDMARKS, MOST_LANDMARKS // max(1, len(names))))
    chosen = [(number[name], text) for name in names for text in by_name[name][:each]]
    column = np.full(STARTS[-1], -1)
    used = np.unique(np.concatenate([np.zeros(0, np.int64), *(text for _, text in chosen)]))
    column[used] = np.arange(len(used))
    held = np.zeros((len(used), len(names)), dtype=bool)
    model = Model(names, column, np.zeros((len(used), 0), np.float32), np.zeros((0, 0)), held)
    if not names:
        return model
    for owner, some in chosen:
        held[column[some], owner] = True
    landmarks = [text for _, text in chosen]
    model.landmarks = model.vectors(landmarks)[0].T.copy()
    values, vectors = np.linalg.eigh(model.likeness(landmarks).astype(float))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    rows = model.likeness(texts) @ root
    owners = np.array([number[n] for n in languages])
    targets = np.where(owners[:, None] == np.arange(len(names)), 1.0, -1.0)
    balance = (1 / np.bincount(owners))[owners, None] * len(texts) / len(names)
    solved = np.linalg.solve(rows.T @ (balance * rows) + RIDGE * len(texts) / 100 * np.eye(rows.shape[1]),
                             rows.T @ (balance * targets))
    model.weights = root @ solved
    return model


def train(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn the languages in ``lang`` from ``text``.

    Every language is learnt, from at most ``sample`` texts each and about TEXTS in all, chosen by a hash of the
    text. Null languages and texts without letters teach nothing.
    """
    usable = docs.select("lang", "text").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = usable.select("lang", F.xxhash64("text").alias("hash")).distinct()
    counts = keep(hashed.groupBy("lang").agg(F.count("*").alias("texts")), "languages")
    each = max(1, min(sample, TEXTS // max(1, counts.count())))
    # The lowest hashes of each language. Those above twice the share needed are left out before they are put in order.
    share = (F.col("hash").cast("double") + 2.0 ** 63) / 2.0 ** 64
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    hashes = (hashed.join(counts, "lang").filter(share * F.col("texts") <= 2 * each + 50)
              .withColumn("place", place).filter(F.col("place") <= each).select("lang", "hash"))

    def run(batches):
        seen = np.zeros(STARTS[-1], dtype=bool)
        for batch in small(batches):
            texts = batch.column(2).to_pylist()
            starts = [b" ".join(t.split(None, START)[:START]) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], *(pa.array([sequences(t, seen).astype(np.int32) for t in some], pa.list_(pa.int32()))
                                       for some in (texts, starts))], ["lang", "hash", "found", "start"])

    rows = (usable.withColumn("hash", F.xxhash64("text")).join(F.broadcast(hashes), ["lang", "hash"])
            .dropDuplicates(["lang", "hash"]).select("lang", "hash", F.col("text").cast("binary"))
            .mapInArrow(run, "lang string, hash long, found array<int>, start array<int>").orderBy("lang", "hash")
            .toArrow())
    found, starts = ([np.asarray(value.values) for value in rows.column(name)] for name in ("found", "start"))
    return fit(found, starts, rows.column("lang").to_pylist())


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_known`` of each whole text, new or replaced.

    ``lang_pred`` is the likeliest of the languages learnt, and ``lang_known`` tells whether the text is like texts
    in one of them. Texts that are null or hold no letter get ``und``, 0 and false, as all do if the model knows no
    language.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_known")
    at = len(docs.columns)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        known, seen = sent.value, np.zeros(STARTS[-1], dtype=bool)
        for batch in small(batches):
            texts = batch.column(at).to_pylist()
            names, scores, sure = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            real = [i for i, t in enumerate(texts) if t is not None and known.languages]
            for start in range(0, len(real), ROWS):
                some = real[start : start + ROWS]
                best, scores[some], shares = known.predict([sequences(texts[i], seen) for i in some])
                sure[some] = (scores[some] >= known.least_score) & (shares.max(axis=1) >= known.least_share)
                for i, number in zip(some, best):
                    names[i] = known.languages[number]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:at], pa.array(names, pa.string()), pa.array(scores), pa.array(sure)],
                [*batch.schema.names[:at], "lang_pred", "lang_score", "lang_known"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("binary"))
    return docs.withColumn("text with letters", lettered).mapInArrow(
        run, schema_with(docs, "lang_pred string, lang_score double, lang_known boolean"))
