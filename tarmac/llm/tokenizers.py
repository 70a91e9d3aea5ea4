"""Vocabulary files and the encoding of whole texts through their distinct words.

Byte-level vocabularies encode the matches of a pattern one by one, and no match goes on past a
single space between other characters. So a text can be cut at these, and each distinct match be
encoded once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import regex

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
OTHER_SPACE = re.compile(r" \s|\s ")

GROUP_CHARS = 6_000_000  # text whose distinct words are encoded together


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """The content of a file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 token and rank."""
    pairs = map(bytes.split, content.splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def split_at_spaces(text: str) -> list[str]:
    """Parts of ``text`` around the single spaces between other characters."""
    if text[:1] == " " or text[-1:] == " " or OTHER_SPACE.search(text):
        return SINGLE_SPACE.split(text)
    return text.split(" ")


class WordEncoder:
    """Encodes texts with ``encode``, which gets each distinct match of PATTERN once a group of texts."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        self.encode = encode
        self.split = regex.compile(PATTERN).findall

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        first, later = set(), set()
        for text in texts:
            word, *words = split_at_spaces(text)
            first.add(word)
            later.update(words)
        first = {word: self.split(word) for word in first}
        later = {word: self.split(" " + word) for word in later}
        matches = list({m for known in (first, later) for found in known.values() for m in found})
        ids = dict(zip(matches, self.encode(matches)))
        for known in first, later:
            for word, found in known.items():
                known[word] = b"".join([ids[m] for m in found])
        del matches, ids
        for text in texts:
            word, *words = split_at_spaces(text)
            yield first[word] + b"".join(map(later.__getitem__, words))

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The encoded words of each text, joined; a null text is empty."""
        group, held = [], 0
        for text in texts:
            group.append(text or "")
            held += len(group[-1])
            if held >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, held = [], 0
        yield from self._encode_group(group)
