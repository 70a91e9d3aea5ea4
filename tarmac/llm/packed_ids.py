"""Token ids in the fewest bits that the vocabulary needs, for training readers.

A packed table has one row per block. A block holds whole documents one after the other:

* ``part`` and ``start``: the file part, in document order, and the ids of this part before the block;
* ``doc_ids`` and ``offsets``: its documents and where each begins, in ids from the block's start,
  with the block's length as the last offset;
* ``bits`` and ``ids``: the width of an id and all ids, lowest bit first, without gaps.

It is stored as Parquet, so any store that Spark writes to can hold it, a lost task leaves nothing
behind, and a reader finds a document's block by the ranges of doc_id in the file footers.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from tarmac.llm.storage import keep, small
from tarmac.llm.tokenizers import PATTERN, split_at_spaces, vocabulary_file

VOCABULARY = "byte_bpe_50k.json"
END = 2  # id after each document
LINES = 100  # matches encoded as one text, and such texts at a time
KNOWN = 3_000_000  # ids whose matches are kept for later texts (about 100 MB)
BLOCK_IDS = 1 << 18  # a block is closed once it holds so many ids
PART_CHARS = 1 << 24  # text for one part, whose packed ids a reader may hold at once
GROUP_BYTES = 1 << 23  # text whose distinct words are encoded together

# A space next to other white space or at either end of a text.
UNUSUAL_SPACE = r"^ | $| [\s\v\x1c-\x1f\x{85}\p{Z}]|[\s\v\x1c-\x1f\x{85}\p{Z}] "
LAST_ALIKE = "\u0557"  # up to here, the regex and tokenizers libraries class all characters alike

BLOCKS = ("part int, start long, first_doc long, doc_ids array<long>, offsets array<long>, "
          "bits int, ids binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids``, each in ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = ids[:, None] >> np.arange(bits, dtype=np.uint32) & 1
    return np.packbits(each.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of packed data, without unpacking the others."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}")[start:stop].astype(np.uint32)
    first = start * bits // 8
    part = np.frombuffer(data, np.uint8)[first : -(-stop * bits // 8)]
    each = np.unpackbits(part, bitorder="little")[start * bits - first * 8 :][: (stop - start) * bits]
    return (each.reshape(-1, bits).astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(
        axis=1, dtype=np.uint32)


def _rows(values: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The ``wanted`` rows, joined, of a table whose row i is ``values[starts[i]:starts[i + 1]]``."""
    sizes = starts[wanted + 1] - starts[wanted]
    ends = np.cumsum(sizes)
    return values[np.arange(sizes.sum()) + np.repeat(starts[wanted] - ends + sizes, sizes)]


def _alike(text: str) -> bool:
    return text.isascii() or max(text) <= LAST_ALIKE


class TextEncoder:
    """Encodes texts as the tokenizer of ``content`` does, but each distinct match of its pattern once.

    Matches stay known for later texts, until they have KNOWN ids together.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.of_lines = Tokenizer.from_buffer(content)  # for matches, one a line
        self.of_lines.encode_special_tokens = True
        self.of_lines.pre_tokenizer = Sequence([Split("\n", "isolated"), ByteLevel(False, use_regex=False)])
        (self.line_end,) = self.of_lines.encode("\n", add_special_tokens=False).ids
        self.split = regex.compile(PATTERN).findall
        self.bits = max(self.tokenizer.get_vocab_size() - 1, END).bit_length()
        self._forget()

    def _forget(self) -> None:
        self.numbers = {}  # the row of each known piece in the table of ids
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, which are matches or words in rarer scripts, to the table."""
        plain = np.array([_alike(p) and not p.isspace() for p in pieces], bool)
        found, sizes = [self.ids[:0]], np.zeros(len(pieces), np.int64)
        lines = list(compress(pieces, plain))
        lines = ["\n".join(lines[i : i + LINES]) + "\n" for i in range(0, len(lines), LINES)]
        for at in range(0, len(lines), LINES):
            found += [np.array(e.ids, np.uint32) for e in
                      self.of_lines.encode_batch_fast(lines[at : at + LINES], add_special_tokens=False)]
        ids = np.concatenate(found)
        stops = np.flatnonzero(ids == self.line_end)
        sizes[plain] = np.diff(stops, prepend=-1) - 1
        others = [self.tokenizer.encode(p, add_special_tokens=False).ids for p in compress(pieces, ~plain)]
        sizes[~plain] = [len(o) for o in others]
        others = np.fromiter(chain.from_iterable(others), np.uint32)
        is_plain = np.repeat(plain, sizes)
        new = np.empty(len(is_plain), np.uint32)
        new[is_plain], new[~is_plain] = ids[ids != self.line_end], others
        self.ids = np.concatenate([self.ids, new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def _encode_words(self, words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, joined, and where each word's begin, with the end of the last."""
        if len(self.ids) > KNOWN:
            self._forget()
        numbers, rows, stops = self.numbers, [], [0]
        before = len(numbers)
        for word in words:
            if not _alike(word) or word[:1] == " " and word[1:].isalpha():
                rows.append(numbers.setdefault(word, len(numbers)))
            else:
                rows += [numbers.setdefault(m, len(numbers)) for m in self.split(word)]
            stops.append(len(rows))
        self._learn(list(islice(numbers, before, None)))
        rows = np.array(rows, np.int64)
        ends = np.cumsum(np.append(0, self.starts[rows + 1] - self.starts[rows]))
        return _rows(self.ids, self.starts, rows), ends[stops]

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null text is empty."""
        texts = texts.fill_null("")
        parts = pc.split_pattern(texts, " ")
        unusual = pc.match_substring_regex(texts, UNUSUAL_SPACE).to_numpy(zero_copy_only=False)
        if unusual.any():
            split = pa.array([split_at_spaces(t) for t in texts.filter(pa.array(unusual)).to_pylist()], parts.type)
            place = np.where(unusual, len(texts) + np.cumsum(unusual) - 1, np.arange(len(texts)))
            parts = pa.concat_arrays([parts, split]).take(pa.array(place))
        stops = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))
        words = parts.flatten().dictionary_encode()
        # All words but a text's first follow a space, which belongs to their first match.
        keys = words.indices.to_numpy().astype(np.int64) * 2 + 1
        keys[stops[:-1]] -= 1
        seen = np.zeros(2 * len(words.dictionary), bool)
        seen[keys] = True
        known = words.dictionary.to_pylist()
        ids, starts = self._encode_words(" " + known[k >> 1] if k & 1 else known[k >> 1]
                                         for k in np.flatnonzero(seen).tolist())
        del words, parts, known
        keys = (np.cumsum(seen) - 1)[keys]
        for start, stop in zip(stops, stops[1:]):
            yield _rows(ids, starts, keys[start:stop])


@lru_cache(maxsize=1)
def _encoder(content: Broadcast) -> TextEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; each thread would hold memory of its own
    return TextEncoder(content.value)


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, pa.Array]]:
    """The doc_ids and texts of the batches, in groups of about GROUP_BYTES."""
    group, held = [], 0
    for batch in small(batches):
        group.append(batch)
        held += pc.sum(pc.binary_length(batch.column(1))).as_py() or 0
        if held >= GROUP_BYTES:
            yield _joined(group)
            group, held = [], 0
    if group:
        yield _joined(group)


def _joined(group: list[pa.RecordBatch]) -> tuple[list, pa.Array]:
    return (pa.concat_arrays([b.column(0) for b in group]).to_pylist(),
            pa.concat_arrays([b.column(1) for b in group]))


def _blocks(content: Broadcast):
    def run(batches):
        encoder = _encoder(content)
        end, part = np.array([END], np.uint32), TaskContext.get().partitionId()
        docs, texts, held, start = [], [], 0, 0

        def block():
            offsets = np.cumsum([0, *map(len, texts)])
            ends = np.arange(1, len(texts) + 1)
            ids = np.insert(np.concatenate(texts), offsets[1:], end)
            offsets[1:] += ends
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "first_doc": docs[0], "doc_ids": docs,
                "offsets": offsets.tolist(), "bits": encoder.bits, "ids": pack(ids, encoder.bits)}], schema)

        schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("first_doc", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                            ("bits", pa.int32()), ("ids", pa.binary())])
        for doc_ids, found in _groups(batches):
            for doc_id, ids in zip(doc_ids, encoder(found)):
                docs.append(doc_id)
                texts.append(ids)
                held += len(ids) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    docs, texts, held, start = [], [], 0, start + held
        if docs:
            yield block()
        pa.default_memory_pool().release_unused()

    return run


def write_packed(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Encode every text, append END to each, and write the packed table in doc_id order.

    Returns the table as read back. Null texts are empty and have only the end id. Rows without a
    doc_id come first; rows that share one stay next to each other.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_file(vocabulary, folder))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    ordered = (texts.repartitionByRange(1 + size // PART_CHARS, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return keep(ordered.mapInArrow(_blocks(content), BLOCKS), "packed-ids")


def _documents(read):
    """A row per document of each block: doc_id, part, start in the part, and ``read(ids)``."""
    def run(batches):
        for batch in small(batches, 1):
            (block,) = batch.to_pylist()
            stops = block["offsets"]
            ids = [unpack(block["ids"], block["bits"], a, b) for a, b in zip(stops, stops[1:])]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "part": pa.array([block["part"]] * len(ids), pa.int32()),
                "start": pa.array([block["start"] + a for a in stops[:-1]], pa.int64()),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "value": read(ids)})

    return run


def read_ids(packed: DataFrame) -> DataFrame:
    """The documents of a packed table: ``doc_id``, ``part``, ``start``, ``n_tokens``, ``value``.

    ``value`` holds the ids, with the end id. Filter ``packed`` by part or first_doc to read less.
    """
    return packed.mapInArrow(_documents(lambda ids: pa.array(ids, pa.list_(pa.uint32())).cast(
        pa.list_(pa.int64()))), "doc_id long, part int, start long, n_tokens long, value array<long>")


def checksums(packed: DataFrame) -> DataFrame:
    """Per document of a packed table: where it starts among all ids, its length and a CRC-32."""
    found = packed.mapInArrow(
        _documents(lambda ids: pa.array([crc32(i.astype("<u4").tobytes()) for i in ids], pa.int64())),
        "doc_id long, part int, start long, n_tokens long, value long")
    # One row per file part, so the running total needs one small task.
    ends = packed.groupBy("part").agg(F.max(F.col("start") + F.element_at("offsets", -1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = ends.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return found.join(bases, "part").select("doc_id", (F.col("base") + F.col("start")).alias("start"),
                                            "n_tokens", F.col("value").alias("ids_crc32"))
