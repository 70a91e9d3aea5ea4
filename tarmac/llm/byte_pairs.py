"""Byte-level BPE by replaying merges over all distinct words at once.

An index leads from each mergeable pair to its positions in the words. Merges are applied in rank
order, each at all its positions, and only the pairs next to a merged one are looked up anew.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import schema_with, small
from tarmac.llm.tokenizers import WordEncoder, read_ranks, vocabulary_file

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ROWS = 2_000  # texts in a batch of results
NONE = np.iinfo(np.int64).max  # rank of a pair that doesn't merge


class MergeReplay:
    """Encodes and decodes with a vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank)
                       for token, rank in ranks.items() for i in range(1, len(token))
                       if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array(pairs or [(-1, 0)], dtype=np.int64).T.copy()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that each pair makes, or NONE. Tokens below 0 make none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0), self.merged[at], NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of the tokens of each word; words stay apart from each other."""
        if not words:
            return []
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes + 1)
        # All words in one row; -1 stands after each, and where a token went into its left neighbour.
        tokens = self.bytes[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]
        tokens[np.cumsum(sizes + 1) - 1] = -1
        before = np.arange(-1, len(tokens) - 1, dtype=np.int32)
        after = np.arange(1, len(tokens) + 1, dtype=np.int32)
        after[-1] = len(tokens) - 1

        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def add(places: np.ndarray) -> None:
            ranks = self._rank(tokens[places], tokens[after[places]])
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist()]
            for rank, start, stop in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank == NONE:
                    break
                if rank not in index:
                    index[rank] = []
                    heappush(queue, rank)
                index[rank].append(places[start:stop])

        for start in range(0, len(tokens), 1 << 18):
            add(np.arange(start, min(start + (1 << 18), len(tokens)), dtype=np.int32))
        while queue:
            rank = heappop(queue)
            places = index.pop(rank)
            places = np.sort(np.concatenate(places)) if len(places) > 1 else places[0]
            places = places[self._rank(tokens[places], tokens[after[places]]) == rank]
            if not len(places):
                continue
            # One merge in each word: it may make a pair that comes before the word's next one.
            first = np.ones(len(places), dtype=bool)
            np.not_equal(word[places[1:]], word[places[:-1]], out=first[1:])
            if not first.all():
                index[rank] = [places[~first]]
                heappush(queue, rank)
                places = places[first]
            right = after[places]
            tokens[places], tokens[right] = rank, -1
            after[places] = after[right]
            before[after[places]] = places
            left = before[places]
            add(np.concatenate([left[left >= 0], places]))
        left = tokens >= 0
        ids = tokens[left].astype("<u4").tobytes()
        stops = 4 * np.cumsum(np.bincount(word[left], minlength=len(words)))
        starts = [0, *stops[:-1].tolist()]
        return [ids[a:b] for a, b in zip(starts, stops.tolist())]

    def encode(self, matches: list[str]) -> list[bytes]:
        """Ids of each match of the pattern, as little-endian unsigned 32-bit integers."""
        found = [m.encode() for m in matches]
        whole = [self.ranks.get(m) for m in found]
        merged = iter(self.merge([m for m, rank in zip(found, whole) if rank is None]))
        return [next(merged) if rank is None else rank.to_bytes(4, "little") for rank in whole]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(content: Broadcast) -> MergeReplay:
    return MergeReplay(read_ranks(content.value))


def _map_column(content: Broadcast, column: int, name: str, kind: pa.DataType, change):
    """Add a column made from another by ``change(replay)``, which maps iterables."""
    def run(batches):
        work = change(_loaded(content))
        for batch in small(batches, ROWS):
            yield batch.append_column(name, pa.array(work(batch.column(column).to_pylist()), kind))

    return run


def encode(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """The token ids of each text: ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers. Text that looks like a special
    token is ordinary text; null counts as empty and has no tokens. Rows may repeat.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, folder))
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = texts.mapInArrow(_drop_text(_map_column(
        content, 1, "token_ids", pa.binary(), lambda replay: WordEncoder(replay.encode))),
        f"doc_id {kind}, token_ids binary")
    return found.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        "token_ids")


def _drop_text(run):
    return lambda batches: (batch.drop_columns(["text"]) for batch in run(batches))


def decode(encoded: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """``encoded`` with the column ``decoded``, new or replaced: the bytes that ``token_ids`` stand for.

    Null ids decode to nothing.
    """
    encoded = encoded.drop("decoded")
    content = encoded.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, folder))
    at = encoded.columns.index("token_ids")
    return encoded.mapInArrow(_map_column(
        content, at, "decoded", pa.binary(),
        lambda replay: lambda values: (replay.decode(v or b"") for v in values)), schema_with(encoded, "decoded binary"))
