"""Secrets in texts: known forms, and random strings found by how badly they tokenize.

A byte-pair vocabulary learned from ordinary text covers ordinary words with
few tokens.  Random strings (keys, passwords, session ids) share no pieces
with it and need a token for every character or two.  A long unbroken string
of letters and digits is reported when its characters-per-token ratio is low,
unless it is the digest of something (hexadecimal of a digest's length, or a
UUID), a time or an identifier (words joined by ``_`` and ``-``).

A key at the end of a path would be averaged with the path's words, so a
string that isn't reported whole is looked at again part by part.

Three forms are reported wherever they occur: a value assigned to a name such
as ``password`` or ``api_key``, access key ids, and long hexadecimal runs.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_strings, map_texts, text_column

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# How that vocabulary cuts a text into pieces before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_CHARS_PER_TOKEN = 2.0

# Kinds of span in the order they are listed at equal starts.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Letters alone are often a word and need more length to stand out than letters with digits.
MIN_LETTERS = 20
MIN_MIXED = 12

_UNBROKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_MIXED},}}")
_PART = re.compile(r"[^/=]+")
_LETTERS = re.compile(r"[A-Za-z]+")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
_TIME = re.compile(r"[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}([+-][0-9]{2,4}|Z)?")
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# Hexadecimal digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST = re.compile(r"[0-9a-fA-F]+")
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
_NAME_PARTS = re.compile(r"([A-Za-z]+|[0-9]{1,4})([_/-]+([A-Za-z]+|[0-9]{1,4}))+")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The content of the vocabulary file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _is_known(string: str) -> bool:
    """A digest, a UUID, a time, or an identifier made of words and small numbers."""
    if _UUID.fullmatch(string) or _TIME.fullmatch(string) or _NAME_PARTS.fullmatch(string):
        return True
    return len(string) in _DIGEST_LENGTHS and _DIGEST.fullmatch(string) is not None


def _random_strings(
    text: str, start: int, end: int, vocabulary: bytes, is_free: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """The random strings within one unbroken string: all of it, or some of its parts, where ``is_free``."""

    def is_random(start: int, end: int, least: int) -> bool:
        string = text[start:end]
        if end - start < least or _is_known(string) or not is_free(start, end):
            return False
        return end - start <= MAX_CHARS_PER_TOKEN * len(_encoding(vocabulary).encode_ordinary(string))

    if _MIXED.match(text[start:end]) and is_random(start, end, MIN_LETTERS):
        return [(start, end)]
    found = []
    for part in _PART.finditer(text, start, end):
        if _MIXED.match(part[0]) and is_random(*part.span(), MIN_MIXED):
            found.append(part.span())
        elif not _UUID.fullmatch(part[0]):
            found += [m.span() for m in _LETTERS.finditer(text, *part.span()) if is_random(*m.span(), MIN_LETTERS)]
    return found


def find_secrets(text: str, vocabulary: bytes) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret in order; ``kind`` is an index into :data:`KINDS`."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found.sort()
    starts = [start for start, _, _ in found]
    reach = list(accumulate((end for _, _, end in found), max))

    def is_free(start: int, end: int) -> bool:
        # Of the spans that start before this string ends, does any reach into it?
        earlier = bisect_left(starts, end)
        return not earlier or reach[earlier - 1] <= start

    for m in _UNBROKEN.finditer(text):
        found += [(start, 3, end) for start, end in _random_strings(text, *m.span(), vocabulary, is_free)]
    return sorted(found)


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_spans(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Report the secrets of every whole text.

    Returns ``doc_id``, the numbers ``n_assign``, ``n_access`` and ``n_hex`` of the
    three known forms, ``base_sha256`` (digest of their spans, for comparing
    runs), ``spans`` (all spans as ``kind:start:end``, in code points with the
    end exclusive) and ``n_random``.

    One row per input row, repeated rows and rows without ``doc_id`` included;
    a NULL or empty text has no spans.  Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def report(batch: pa.RecordBatch) -> dict[str, list]:
        spans = [find_secrets(text, vocabulary.value) for text in as_strings(batch, TEXT)]
        counts = [[sum(kind == k for _, kind, _ in found) for found in spans] for k in range(len(KINDS))]
        base = [_joined([span for span in found if span[1] < 3]) for found in spans]
        return {
            DOC_ID: batch.column(batch.schema.get_field_index(DOC_ID)),
            "n_assign": pa.array(counts[0], pa.int64()),
            "n_access": pa.array(counts[1], pa.int64()),
            "n_hex": pa.array(counts[2], pa.int64()),
            "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
            "spans": pa.array([_joined(found) for found in spans], pa.string()),
            "n_random": pa.array(counts[3], pa.int64()),
        }

    return map_texts(
        docs.select(F.col(DOC_ID).cast("bigint").alias(DOC_ID), text_column()),
        report,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint",
    )


def redact(text: str, vocabulary: bytes, mark: str = "[secret]") -> str:
    """``text`` with every secret replaced by ``mark``; overlapping spans become one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text, vocabulary):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by a mark; every row and column stays.

    A NULL text stays NULL.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(TEXT)
            texts = [None if x is None else redact(x, vocabulary.value) for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)
