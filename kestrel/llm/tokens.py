"""Token counts from a byte-pair tokenizer compiled into a finite-state transducer.

The transducer reads a piece of text byte by byte and keeps the number of
tokens of what it has read so far: each transition carries the change of that
number, so no merging is done at run time.  A state stands for everything
that later bytes can depend on: the positions at which a longer token may
still have begun, the last token before each, and the count there.  States
and transitions are built when a text first needs them and then reused.

The tokenizer cuts a text into pieces before it merges bytes, and every piece
starts and ends the machine in its start state.  What a piece does to the
count is therefore one number whatever came before it, and the counts of all
pieces of a batch are composed by one running sum.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_strings, map_texts, text_column

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# The machine and the table of known pieces start anew beyond these sizes.
MAX_STATES = 200_000
MAX_PIECES = 400_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The tokenizer's own way to cut a text into pieces, with its white space spelled out.
_PIECE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class TokenCounter:
    """Counts the tokens of texts; built from the content of a tokenizer file."""

    def __init__(self, definition: bytes):
        tokenizer = json.loads(definition)
        letters = _byte_letters()
        self.ranks = {}
        for rank, pair in enumerate(tokenizer["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[bytes(map(letters.get, left)), bytes(map(letters.get, right))] = rank
        self.tokens = {bytes([byte]) for byte in range(256)} | {left + right for left, right in self.ranks}
        self.openings = {token[:end] for token in self.tokens for end in range(len(token))}
        special = [token["content"] for token in tokenizer["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pieces = regex.compile(_PIECE)
        self.counts: dict[str, int] = {}
        self.stands: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        # A state: its open positions as (bytes since, token before, count there less count now).
        start = ((b"", b"", 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def merge(self, text: bytes) -> list[bytes]:
        """The tokens of a piece by repeated merging, lowest rank first."""
        parts = [bytes([byte]) for byte in text]
        while len(parts) > 1:
            ranked = [(self.ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in self.ranks]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: bytes, token: bytes) -> bool:
        """Whether merging leaves ``token`` whole and apart from the token before it."""
        key = (before, token)
        if key not in self.stands:
            if len(self.stands) > MAX_PIECES:
                self.stands.clear()
            self.stands[key] = self.merge(before + token) == ([before, token] if before else [token])
        return self.stands[key]

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition of a state on a byte: the next state and the change of the count."""
        read = [(since + bytes([byte]), before, count) for since, before, count in self.states[state]]
        # Exactly one token can end here, given what stands before it.
        last, change = next(
            (since, count + 1) for since, before, count in read if since in self.tokens and self._follows(before, since)
        )
        still_open = [(since, before, count - change) for since, before, count in read if since in self.openings]
        following = (*still_open, (b"", last, 0))
        if following not in self.numbers:
            self.numbers[following] = len(self.states)
            self.states.append(following)
            self.moves.append({})
        self.moves[state][byte] = move = (self.numbers[following], change)
        return move

    def count_piece(self, piece: str) -> int:
        if len(self.states) > MAX_STATES:
            self._restart()
        state = total = 0
        for byte in piece.encode():
            state, change = self.moves[state].get(byte) or self._move(state, byte)
            total += change
        return total

    def _piece_counts(self, text: str) -> list[int]:
        counts = self.counts
        found = []
        for piece in self.pieces.findall(text):
            count = counts.get(piece)
            if count is None:
                if len(counts) > MAX_PIECES:
                    counts.clear()
                counts[piece] = count = self.count_piece(piece)
            found.append(count)
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts, ends = [], []
        for text in texts:
            if self.special and self.special.search(text):
                # Special tokens inside a text are one token each, and cut it.
                parts = self.special.split(text)
                counts.append(len(parts) - 1)
                for part in parts:
                    counts += self._piece_counts(part)
            else:
                counts += self._piece_counts(text)
            ends.append(len(counts))
        so_far = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[[0, *ends]]
        return np.diff(so_far)


@lru_cache(maxsize=1)
def _counter(definition: bytes) -> TokenCounter:
    return TokenCounter(definition)


def read_tokenizer(folder: str | None = None) -> bytes:
    """The content of the tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (without begin and end
    tokens) and ``over_limit``.  One row per input row, repeated rows and rows
    without ``doc_id`` included; a NULL or empty text has no bytes and no
    tokens.  Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_dir))

    def count(batch: pa.RecordBatch) -> dict[str, list]:
        texts = as_strings(batch, TEXT)
        tokens = _counter(definition.value).count(texts)
        return {
            DOC_ID: batch.column(batch.schema.get_field_index(DOC_ID)),
            "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            "n_tokens": pa.array(tokens, pa.int64()),
            "over_limit": pa.array(tokens > limit, pa.bool_()),
        }

    texts = docs.select(F.col(DOC_ID).cast("bigint").alias(DOC_ID), text_column())
    return map_texts(texts, count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
