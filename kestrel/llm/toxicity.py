"""Toxicity scores learned from confirmed toxic texts and texts that nobody has judged.

Confirmed examples of toxic text exist; a reliable set of harmless text doesn't,
as unlabelled text holds toxic text too.  A classifier that took it all for
harmless would learn to overlook what it was never told about.  Here the
unlabelled texts count as the mixture that they are: their risk of being called
toxic, less the share of it that toxic texts cause (known from the confirmed
ones and the share of toxic texts), is the risk on harmless text.  That
difference can't really be negative, so when it is, the model has begun to
learn the unlabelled texts by heart and takes a step back (non-negative
positive-unlabelled learning).

The classifier is a logistic regression over words and beginnings of words,
trained in numpy on a bounded sample; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, TEXT, as_bytes, map_texts, text_column
from kestrel.llm.words import mix, parts_of, prefix_hashes
from kestrel.storage import ensure_checkpoint_dir

# Most confirmed and most unjudged texts to learn from.
MAX_TEXTS = 10_000
MAX_FEATURES = 100_000
# Bytes of the beginnings of words that are looked at, besides whole words.
PREFIX_BYTES = tuple(range(3, 11))
FEATURE_BITS = 22
# A feature counts when so many confirmed texts have it, at least this share of them, and
# more than its share among unjudged texts explains, by this many standard deviations.
MIN_TEXTS = 3
MIN_SHARE = 0.01
MIN_DEVIATIONS = 3.0

ROUNDS = 300
STEP = 0.05
WEIGHT_DECAY = 1e-4
ASSUMED_PRIOR = 0.05
CERTAIN = 0.5

_LETTERS = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))
_CHUNK_BYTES = 1 << 16


def _features(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(text number, feature)`` of the words in ``texts`` and their beginnings, part by part."""
    gathered, owners, length = [], [], 0

    def found() -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum([len(part) + 1 for part in gathered])
        starts, hashes = prefix_hashes(b" ".join(gathered), PREFIX_BYTES)
        numbers = np.array(owners)[np.searchsorted(ends, starts, side="right")]
        return numbers, (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)

    for number, text in enumerate(texts):
        for part in parts_of(text.translate(_LETTERS), _CHUNK_BYTES):
            if length + len(part) > _CHUNK_BYTES and gathered:
                yield found()
                gathered, owners, length = [], [], 0
            gathered.append(part)
            owners.append(number)
            length += len(part) + 1
    if gathered:
        yield found()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter, by feature number, and a bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text to be toxic; each feature counts once."""
        total = np.full(len(texts), self.bias)
        known = []
        for numbers, features in _features(texts):
            matter = self.weights[features] != 0
            known.append((numbers[matter] << FEATURE_BITS) | features[matter])
        if known:
            once = np.unique(np.concatenate(known))
            weights = self.weights[once & ((1 << FEATURE_BITS) - 1)]
            total += np.bincount(once >> FEATURE_BITS, weights=weights, minlength=len(texts))
        return _sigmoid(total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class _Texts:
    """Texts as lists of feature positions, for the sums that training needs."""

    def __init__(self, texts: list[np.ndarray]):
        self.n = len(texts)
        self.text = np.repeat(np.arange(self.n), [len(features) for features in texts])
        self.feature = np.concatenate(texts)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, weights=weights[self.feature], minlength=self.n) + weights[-1]

    def gradient(self, of_logits: np.ndarray, size: int) -> np.ndarray:
        """The mean over the texts; the last place is the bias."""
        sums = np.bincount(self.feature, weights=of_logits[self.text], minlength=size)
        sums[-1] = of_logits.sum()
        return sums / self.n


def train(confirmed: list[np.ndarray], unjudged: list[np.ndarray], n_features: int, prior: float) -> np.ndarray:
    """Weights of the features and the bias, from texts given as arrays of feature positions."""
    toxic, mixed = _Texts(confirmed), _Texts(unjudged)
    weights = np.zeros(n_features + 1)
    weights[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, ROUNDS + 1):
        on_toxic, on_mixed = toxic.logits(weights), mixed.logits(weights)
        # What calling harmless text toxic costs, by the mixture less its toxic part.
        harmless_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_toxic).mean()
        as_toxic = _sigmoid(on_toxic)
        harmless = mixed.gradient(_sigmoid(on_mixed), len(weights)) - prior * toxic.gradient(as_toxic, len(weights))
        if harmless_risk >= 0:
            step = prior * toxic.gradient(as_toxic - 1, len(weights)) + harmless
        else:
            step = -harmless
        step[:-1] += WEIGHT_DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * step
        square = 0.999 * square + 0.001 * step**2
        weights -= STEP * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return weights


def _sampled(labels: DataFrame, confirmed: bool, most: int) -> DataFrame:
    """At most ``most`` ids, the same in every run."""
    rows = labels.filter("toxic = 1") if confirmed else labels
    rows = rows.orderBy(F.xxhash64(DOC_ID), DOC_ID).limit(most)
    return rows.select(DOC_ID, F.lit(confirmed).alias("confirmed"))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(feature, toxic, mixed)``: how many texts of each kind have a feature."""
    for batch in batches:
        confirmed = np.array(batch.column(0).to_pylist(), dtype=bool)
        lists = [np.frombuffer(features, dtype=np.int32) for features in as_bytes(batch, "features")]
        if lists:
            owner = np.repeat(confirmed, [len(features) for features in lists])
            distinct, at = np.unique(np.concatenate(lists), return_inverse=True)
            toxic = np.bincount(at, weights=owner, minlength=len(distinct))
            counts = [toxic, np.bincount(at, minlength=len(distinct)) - toxic]
            columns = [pa.array(column.astype(np.int64)) for column in (distinct, *counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["feature", "toxic", "mixed"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, prior: float | None = None, most: int = MAX_TEXTS
) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)``: rows with ``toxic = 1`` are confirmed.

    All rows of ``labels`` together, their labels unread, are the unlabelled
    texts, so rows that nobody has judged (NULL) belong there too.  At most ``most``
    texts of either kind are read.  ``prior`` is the share of toxic texts; without
    it, the share among the judged rows is taken.  With nothing confirmed, every
    text gets the prior as its score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.filter(F.col(DOC_ID).isNotNull()).groupBy(DOC_ID).agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = labels.agg(F.avg(F.when(F.col("toxic").isNotNull(), (F.col("toxic") == 1).cast("int")))).first()[0]
        prior = min(max(prior or ASSUMED_PRIOR, 0.001), 0.999)

    def extract(batch: pa.RecordBatch) -> dict[str, list]:
        texts = as_bytes(batch, TEXT)
        pairs = [(numbers << FEATURE_BITS) | features for numbers, features in _features(texts)]
        once = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, dtype=np.int64)
        ends = np.searchsorted(once, np.arange(1, len(texts) + 1) << FEATURE_BITS)
        features = (once & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
        return {
            "confirmed": batch.column(batch.schema.get_field_index("confirmed")),
            "features": [part.tobytes() for part in np.split(features, ends)[:-1]],
        }

    # Two samples of at most ``most`` ids, so they fit every task.
    sample = _sampled(labels, True, most).unionByName(_sampled(labels, False, most))
    texts = docs.select(F.col(DOC_ID).cast("bigint").alias(DOC_ID), text_column())
    texts = texts.join(F.broadcast(sample), DOC_ID).select("confirmed", TEXT)
    known = map_texts(texts, extract, "confirmed boolean, features binary").checkpoint()

    sizes = {row["confirmed"]: row["count"] for row in known.groupBy("confirmed").count().collect()}
    n_toxic, n_mixed = sizes.get(True, 0), sizes.get(False, 0)
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not n_toxic:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    counts = known.mapInArrow(_feature_counts, "feature bigint, toxic bigint, mixed bigint")
    counts = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("mixed").alias("mixed"))
    frequent = F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * n_toxic)
    by_chance = F.col("mixed") * (n_toxic / max(n_mixed, 1))
    telling = F.col("toxic") - by_chance > MIN_DEVIATIONS * F.sqrt(by_chance)
    chosen = counts.filter(frequent & telling).orderBy(F.desc("toxic"), "feature").limit(MAX_FEATURES)
    chosen = np.sort(chosen.select("feature").toPandas()["feature"].to_numpy(np.int64))
    places = docs.sparkSession.sparkContext.broadcast(chosen)

    def choose(batch: pa.RecordBatch) -> dict[str, list]:
        lists = [np.frombuffer(features, dtype=np.int32) for features in as_bytes(batch, "features")]
        kept = [np.flatnonzero(np.isin(places.value, features)).astype(np.int32).tobytes() for features in lists]
        return {"confirmed": batch.column(0), "features": kept}

    rows = map_texts(known, choose, "confirmed boolean, features binary").collect()
    lists = {kind: [np.frombuffer(r["features"], dtype=np.int32) for r in rows if r["confirmed"] == kind] for kind in sizes}
    found = train(lists[True], lists[False], len(chosen), prior)
    weights[chosen] = found[:-1]
    return ToxicityModel(weights, float(found[-1]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column | None = None) -> DataFrame:
    """Score every document's whole text with a model learned from ``labels(doc_id, toxic)``.

    Labels of documents for which ``held_out``, a condition on ``doc_id``, holds
    aren't learned from.  Only the text is scored.  Returns, per row of ``docs``,
    ``doc_id``, ``held_out``, ``score`` (0 to 1, higher for toxic) and ``predicted``
    (1 from a score of 0.5 on).

    NULL and empty texts get the score of a text without any telling word.
    Repeated rows and rows without ``doc_id`` are scored like others; the latter are
    never held out.  See :func:`fit_toxicity` for missing labels.
    """
    apart = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False))
    labels = labels.select(F.col(DOC_ID).cast("bigint").alias(DOC_ID), "toxic")
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels.filter(~apart)))

    def score(batch: pa.RecordBatch) -> dict[str, list]:
        scores = model.value.scores(as_bytes(batch, TEXT))
        return {
            DOC_ID: batch.column(0),
            "held_out": batch.column(1),
            "score": pa.array(scores, pa.float64()),
            "predicted": pa.array(scores >= CERTAIN).cast(pa.int32()),
        }

    texts = docs.select(F.col(DOC_ID).cast("bigint").alias(DOC_ID), text_column())
    texts = texts.select(DOC_ID, apart.alias("held_out"), TEXT)
    return map_texts(texts, score, "doc_id bigint, held_out boolean, score double, predicted int")
