"""Conversations as token ids with a loss mask.

Each turn is assembled from segments that are encoded on their own, with reserved ids between them:

    <|im_start|> role <|im_sep|> text <|im_end|>

Only reserved ids mark turns, and text never encodes to them. So that the template is also safe as a
string, control strings inside a role or text get a backslash after their first character.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tarmac.llm.storage import schema_with
from tarmac.llm.tokenizers import PATTERN, read_ranks, vocabulary_file

VOCABULARY = "byte_bpe_50k.tiktoken"
CONTROLS = ["<|im_start|>", "<|im_sep|>", "<|im_end|>"]  # reserved ids follow the vocabulary
LEARNT = "assistant"  # the role whose texts count in the loss

OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


class Template:
    """Turns to ids and back."""

    def __init__(self, content: bytes):
        ranks = read_ranks(content)
        self.text = tiktoken.Encoding("turns", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.start, self.separator, self.end = range(max(ranks.values()) + 1, max(ranks.values()) + 4)

    def format(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a turn and which of them count in the loss."""
        segments = [[self.start], self.text.encode_ordinary(escape(role)), [self.separator],
                    self.text.encode_ordinary(escape(text)), [self.end]]
        stops = np.cumsum([len(s) for s in segments])
        steps = np.zeros(stops[-1] + 1, dtype=np.int8)
        if role == LEARNT:
            steps[stops[2]] += 1
            steps[stops[3]] -= 1
        return np.concatenate(segments).astype(np.int32), np.cumsum(steps[:-1]) > 0

    def read(self, ids: np.ndarray, mask: np.ndarray) -> tuple[str, str, str, int]:
        """Role, text, text under the mask, and the length of the turn as a string."""
        middle = int(np.flatnonzero(ids == self.separator)[0])
        role, text = (self.text.decode(part.tolist()) for part in (ids[1:middle], ids[middle + 1 : -1]))
        learnt = self.text.decode(ids[mask].tolist())
        return (unescape(role), unescape(text), unescape(learnt),
                len(role) + len(text) + sum(map(len, CONTROLS)))


@lru_cache(maxsize=2)
def _template(content: Broadcast) -> Template:
    return Template(content.value)


def _send(df: DataFrame, folder: str | None) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vocabulary_file(VOCABULARY, folder))


def format_turns(conversations: DataFrame, folder: str | None = None) -> DataFrame:
    """``conv_id``, ``turn``, ``token_ids`` and ``loss_mask`` of every turn.

    A conversation is its rows in the order of turn, then role, then ids. Null roles and texts are
    empty; a row repeated is a turn repeated. Turns are formatted where they lie, without a shuffle.
    """
    content = _send(conversations, folder)

    def run(batches):
        template = _template(content)
        for batch in batches:
            turns = [template.format(r or "", t or "") for r, t in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([i for i, _ in turns], pa.list_(pa.int32())),
                 pa.array([m for _, m in turns], pa.list_(pa.bool_()))],
                ["conv_id", "turn", "token_ids", "loss_mask"])

    source = conversations.select("conv_id", "turn", "role", "text")
    return source.mapInArrow(run, schema_with(source.select("conv_id", "turn"),
                                              "token_ids array<int>, loss_mask array<boolean>"))


DIGEST = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """Read formatted turns back and summarise each conversation.

    ``turns_sha256`` covers role, line end, text and line end of each turn, ``loss_sha256`` the text
    under the loss mask, of which ``loss_chars`` counts the characters; ``formatted_chars`` is the
    length of the conversation as a string. Turns are read in order and never held together, so a
    conversation may have any number of them.
    """
    content = _send(turns, folder)

    def run(batches):
        template, now, state = _template(content), None, None

        def row():
            count, whole, learnt_chars, learnt, chars = state
            return pa.RecordBatch.from_arrays(
                [pa.array([now[0]], kind), *(pa.array([v]) for v in (
                    count, whole.hexdigest(), learnt_chars, learnt.hexdigest(), chars))], names)

        for batch in batches:
            for conv_id, ids, mask in zip(*(batch.column(c).to_pylist() for c in (0, 1, 2))):
                if now != (conv_id,):
                    if now:
                        yield row()
                    now, state = (conv_id,), [0, sha256(), 0, sha256(), 0]
                role, text, learnt, chars = template.read(np.array(ids), np.array(mask))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += chars
        if now:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[
        turns.schema["conv_id"].dataType.simpleString()]
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
            .select("conv_id", "token_ids", "loss_mask")
            .mapInArrow(run, schema_with(turns.select("conv_id"), DIGEST)))
