"""Document scores from a masked language model: how well each word follows from both sides.

A small network sees two words on either side of a position and predicts the
word in between.  Words are hashed into 1024 buckets; a bucket's number is
predicted as two digits of base 32, so the network has 64 outputs.  The score
of a document is the sum of the log-probabilities of all its words, each
predicted with that word masked (its pseudo-likelihood).

Training runs where the data is.  In every round each task starts from the
shared weights, trains on the masked positions of all its documents, and
returns its weights; Spark averages them by the number of positions.  The
weights have a fixed size, so they can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_bytes, id_and_text, map_texts
from kestrel.llm.words import mix, word_hashes

DIGIT = 32
BUCKETS = DIGIT * DIGIT
EDGE = BUCKETS
OFFSETS = (-2, -1, 1, 2)
HIDDEN = 32
# One position in MASKED_EVERY is masked and learned from; all are scored.
MASKED_EVERY = 6
ROUNDS = 2
LEARNING_RATE = 0.5
STEP = 512
# Positions that go through the network together.
SLICE = 1 << 14

# The weights as rows of HIDDEN numbers: the inputs' vectors, the outputs' vectors, the outputs' offsets.
_INPUTS = len(OFFSETS) * (BUCKETS + 1)
_ROWS = _INPUTS + 2 * DIGIT + 2 * DIGIT // HIDDEN


def starting_weights() -> np.ndarray:
    """Small random numbers, the same for every caller."""
    drawn = mix(np.arange(1, _ROWS * HIDDEN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    weights = ((drawn >> np.uint64(40)).astype(np.float32) / (1 << 24) - 0.5).reshape(_ROWS, HIDDEN)
    weights[_INPUTS + 2 * DIGIT :] = 0
    return weights * np.float32(0.2)


def buckets(text: bytes) -> np.ndarray:
    """The bucket of each word of a text, between edge marks."""
    words = (word_hashes(text) % np.uint64(BUCKETS)).astype(np.int64)
    return np.concatenate([np.full(2, EDGE), words, np.full(2, EDGE)])


def _inputs(row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of the weights that the words around each position select."""
    return np.stack([row[at + offset] + k * (BUCKETS + 1) for k, offset in enumerate(OFFSETS)], axis=1)


def _forward(weights: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer, and the log-probabilities of both digits."""
    hidden = weights[inputs[:, 0]]
    for k in range(1, len(OFFSETS)):
        hidden = hidden + weights[inputs[:, k]]
    hidden = np.tanh(hidden)
    scores = hidden @ weights[_INPUTS : _INPUTS + 2 * DIGIT].T + weights[_INPUTS + 2 * DIGIT :].reshape(-1)
    scores = scores.reshape(-1, 2, DIGIT)
    scores -= scores.max(axis=2, keepdims=True)
    return hidden, scores - np.log(np.exp(scores).sum(axis=2, keepdims=True))


def _digits(words: np.ndarray) -> np.ndarray:
    return np.stack([words // DIGIT, words % DIGIT], axis=1)


def train_step(weights: np.ndarray, inputs: np.ndarray, words: np.ndarray) -> None:
    """One step of gradient descent on some masked positions, in place."""
    hidden, logs = _forward(weights, inputs)
    error = np.exp(logs)
    np.put_along_axis(error, _digits(words)[:, :, None], np.take_along_axis(error, _digits(words)[:, :, None], 2) - 1, 2)
    error = error.reshape(len(words), -1) * np.float32(LEARNING_RATE / len(words))
    outputs = slice(_INPUTS, _INPUTS + 2 * DIGIT)
    back = (error @ weights[outputs]) * (1 - hidden * hidden)
    weights[outputs] -= error.T @ hidden
    weights[outputs.stop :] -= error.sum(axis=0).reshape(-1, HIDDEN)
    # An input's vector is touched by few positions of a step, so it moves by their sum, not their mean.
    np.subtract.at(weights, inputs.reshape(-1), np.repeat(back * np.float32(len(words) / 16), len(OFFSETS), axis=0))


def log_likelihood(weights: np.ndarray, text: bytes) -> tuple[int, float]:
    """The number of words of a text and the sum of their log-probabilities."""
    row = buckets(text)
    total = 0.0
    for start in range(2, len(row) - 2, SLICE):
        at = np.arange(start, min(start + SLICE, len(row) - 2))
        _, logs = _forward(weights, _inputs(row, at))
        total += float(np.take_along_axis(logs, _digits(row[at])[:, :, None], 2).sum(dtype=np.float64))
    return len(row) - 4, total


def fit_weights(docs: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Train on all documents; the starting weights come back when there is nothing to learn from."""
    texts = id_and_text(docs)
    names = [f"w{k}" for k in range(HIDDEN)]
    schema = ", ".join(["row int", "positions bigint", *[f"{name} float" for name in names]])
    weights = starting_weights()
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, positions = shared.value.copy(), 0
            for batch in batches:
                rows = [buckets(text) for text in as_bytes(batch, TEXT)]
                row = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int64)
                at = np.flatnonzero(row != EDGE)
                at = at[mix(at.astype(np.uint64) + np.uint64(positions)) % np.uint64(MASKED_EVERY) == 0]
                positions += len(at)
                for start in range(0, len(at), STEP):
                    some = at[start : start + STEP]
                    train_step(own, _inputs(row, some), row[some])
            if positions:
                columns = [pa.array(np.arange(_ROWS), pa.int32()), pa.array(np.full(_ROWS, positions), pa.int64())]
                columns += [pa.array(np.ascontiguousarray(column)) for column in own.T]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "positions", *names])

        trained = texts.mapInArrow(train, schema)
        means = [(F.sum(F.col(name) * F.col("positions")) / F.sum("positions")).alias(name) for name in names]
        rows = trained.groupBy("row").agg(*means).collect()
        if not rows:
            break
        weights = np.array([row[1:] for row in sorted(rows)], dtype=np.float32)
    return weights


def pseudo_likelihoods(docs: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Score every document with a model trained on all of them, or with given ``weights``.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` (sum over all words, natural
    logarithm) and ``per_word`` (its mean, NULL without words).  NULL and empty
    texts have no words and score 0.  Rows without ``doc_id`` are left out,
    repeated rows are scored as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit_weights(docs) if weights is None else weights)

    def score(batch: pa.RecordBatch) -> dict[str, list]:
        found = [log_likelihood(shared.value, text) for text in as_bytes(batch, TEXT)]
        return {
            DOC_ID: batch.column(batch.schema.get_field_index(DOC_ID)),
            "n_words": pa.array([n for n, _ in found], pa.int64()),
            "log_likelihood": pa.array([total for _, total in found], pa.float64()),
            "per_word": pa.array([total / n if n else None for n, total in found], pa.float64()),
        }

    schema = "doc_id bigint, n_words bigint, log_likelihood double, per_word double"
    return map_texts(id_and_text(docs), score, schema)
