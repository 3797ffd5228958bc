"""Phrases whose words stand together far more often than chance would have it.

Phrases are counted length by length.  A phrase of ``k`` words is a pair of
neighbours of ``k - 1`` words that overlap, so every length is one round of
pair counting over the frequent phrases of the round before, and nothing
longer than a frequent phrase is ever looked at.

Most pairs are rare, and there are about as many of them as words.  A round
therefore first counts how many pairs fall into each of many buckets, which
takes few bytes a pair.  A pair whose bucket stays below the limit can't be
frequent, so only the pairs of the other buckets are counted for themselves.

For that, a round ranks the frequent phrases by their counts.  Pairs of the
first ranks are counted by direct address: the table of all such pairs is cut
into square tiles, and a tile that a task's pairs fill well is one dense array
of counters.  The pairs of all other tiles are sorted and run together as
coordinates with a count.  Both leave a task as ``(left, right, count)`` and
are added up by Spark.  A frequent pair occurs in nearly every part of a corpus,
so it would leave each of many tasks.  Pairs are therefore counted by one task
for each core, which adds up what it finds and sends on a pair once.

Words and phrases go by 64-bit codes that contain the language, so no task
needs a dictionary.  Two things are sent to all tasks, both of a fixed size:
the codes of the first ranks, and for each length bitmaps of the frequent
buckets and phrases.  A rare phrase may pass a bitmap by chance; it is then counted
and dropped, so counts stay exact however large the corpus is.  (That two
different words get the same code is possible, at odds of one in 2 ** 64 for a
pair.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.columns import TEXT, as_bytes, as_strings, text_column
from kestrel.llm.words import mix, parts_of, word_hashes, word_starts
from kestrel.storage import ensure_checkpoint_dir

MAX_WORDS = 5
MIN_COUNT = 100
# A phrase goes when a longer one around it is at least this frequent, in per cent.
COVERED_PERCENT = 100
PHRASES_PER_LANG = 2000
UNKNOWN_LANG = "und"

# Directly addressed ranks, and the side of a tile of their pairs.
HEADS = 1 << 16
TILE = 1 << 10
# A tile is dense when its pairs are at least this share of its counters.
DENSE_SHARE = 1 / 16
_HEAD_SLOT_BITS = 20
# The first bits of a code are its bucket; buckets are added up in parts, and several parts by one task.
BUCKET_BITS = 28
_PART_BITS = 16  # of a bucket's number within its part
_TOGETHER_BITS = 4
# Bits of the map of frequent codes: 2 ** 26 bits are 8 MB.
FILTER_BITS = 26
_BITMAP_BITS = 15  # of Spark's own bitmaps, of which the map is put together
# Bytes hashed together, and words or buckets that a task gathers before it counts them.
PART_BYTES = 1 << 16
GATHERED = 3_000_000
# Pairs that a task gathers before it counts them, and counts of pairs that it keeps to add up.
PAIRS_KEPT = 1_500_000

_JOIN = np.uint64(0xC2B2AE3D27D4EB4F)
# Lower case; everything that ends a piece is a line feed, and everything else between words a space.
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n"
)


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The code of the phrase that two neighbours make."""
    return mix(left * _JOIN + right)


def _lang_texts(batch: pa.RecordBatch) -> Iterator[tuple[str, np.uint64, list[bytes]]]:
    """The folded texts of a batch by language: short ones put together, a long one in parts."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(as_strings(batch, "lang"), as_bytes(batch, TEXT), strict=True):
        texts.setdefault(lang, []).append(text.translate(_FOLD))
    for lang, folded in texts.items():
        salt = np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
        short, length = [], 0
        for text in folded:
            if len(text) > PART_BYTES:
                yield lang, salt, list(parts_of(text + b"\n", PART_BYTES))
                continue
            if length + len(text) > PART_BYTES:
                yield lang, salt, [b"\n".join([*short, b""])]
                short, length = [], 0
            short.append(text)
            length += len(text) + 1
        yield lang, salt, [b"\n".join([*short, b""])]


def _word_codes(parts: list[bytes], salt: np.uint64) -> np.ndarray:
    return mix(np.concatenate([word_hashes(part, fold_case=False) for part in parts]) ^ salt)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(lang, word, code, n)``; the number of all words of a language has no word."""

    def counted(lang: str, texts: list[bytes], codes: list[np.ndarray]) -> pa.RecordBatch:
        text, codes = b"".join(texts), np.concatenate(codes)
        data = np.frombuffer(text, dtype=np.uint8)
        starts = word_starts(data)
        blank = (data == 32) | (data == 10)
        ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
        # Words and the gaps between them, as one array over the text itself.
        offsets = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
        spans = pa.Array.from_buffers(
            pa.string(), max(len(offsets) - 1, 0), [None, pa.py_buffer(offsets), pa.py_buffer(text)]
        )
        distinct, first, counts = np.unique(codes, return_index=True, return_counts=True)
        words = pa.concat_arrays([spans.take(pa.array(2 * first)), pa.nulls(1, pa.string())])
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(words), pa.string()),
                words,
                pa.array(np.append(distinct, np.uint64(0)).view(np.int64)),
                pa.array(np.append(counts, len(codes)).astype(np.int64)),
            ],
            names=["lang", "word", "code", "n"],
        )

    gathered: dict[str, tuple[list[bytes], list[np.ndarray]]] = {}
    held = 0
    for batch in batches:
        for lang, salt, parts in _lang_texts(batch):
            texts, codes = gathered.setdefault(lang, ([], []))
            texts += parts
            codes.append(_word_codes(parts, salt))
            held += len(codes[-1])
            if held >= GATHERED:
                yield from (counted(name, *words) for name, words in gathered.items())
                gathered, held = {}, 0
    yield from (counted(name, *words) for name, words in gathered.items())


@dataclass(frozen=True)
class FrequentCodes:
    """A bitmap of the codes of the frequent phrases of one length; some others pass it too."""

    bits: np.ndarray

    def passing(self, codes: np.ndarray) -> np.ndarray:
        at = codes >> np.uint64(64 - FILTER_BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


class PairCounter:
    """Counts pairs of codes: dense tiles for pairs of the first ranks, sorted coordinates for the others."""

    def __init__(self, heads: np.ndarray):
        """``heads``: codes by rank, the most frequent one first."""
        self.heads = heads if len(heads) else np.zeros(1, dtype=np.uint64)
        self.ranks = np.zeros(1 << _HEAD_SLOT_BITS, dtype=np.int32)
        # Of codes that share a slot, the most frequent one is addressed.
        self.ranks[self._slot(heads[::-1])] = np.arange(len(heads), dtype=np.int32)[::-1]

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return codes & np.uint64((1 << _HEAD_SLOT_BITS) - 1)

    def count(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs and how often each occurs."""
        a, b = self.ranks[self._slot(left)], self.ranks[self._slot(right)]
        headed = (self.heads[a] == left) & (self.heads[b] == right)
        tiles = np.where(headed, a // TILE * (HEADS // TILE) + b // TILE, -1)
        filled = np.bincount(tiles[headed], minlength=1)
        found = []
        for tile in np.flatnonzero(filled >= DENSE_SHARE * TILE * TILE):
            inside = tiles == tile
            counters = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
            cells = np.flatnonzero(counters)
            row, column = np.divmod(tile, HEADS // TILE)
            pairs = self.heads[row * TILE + cells // TILE], self.heads[column * TILE + cells % TILE]
            found.append((*pairs, counters[cells]))
            headed &= ~inside
            tiles[inside] = -2
        sparse = tiles != -2
        left, right = left[sparse], right[sparse]
        _, first, counts = np.unique(pair_codes(left, right), return_index=True, return_counts=True)
        found.append((left[first], right[first], counts))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _add_up(counted: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs, from several such counts."""
    left, right, counts = (np.concatenate(column) for column in zip(*counted, strict=True))
    codes = pair_codes(left, right)
    order = np.argsort(codes)
    first = np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]))
    return left[order[first]], right[order[first]], np.add.reduceat(counts[order], first) if len(first) else counts


def _places(parts: list[bytes]) -> np.ndarray:
    """Word numbers, with a gap between pieces so that no phrase crosses it."""
    pieces, ended = [], 0
    for part in parts:
        data = np.frombuffer(part, dtype=np.uint8)
        ends = np.flatnonzero(data == 10)
        pieces.append(np.searchsorted(ends, word_starts(data)) + ended)
        ended += len(ends)
    pieces = np.concatenate(pieces)
    return pieces + np.arange(len(pieces))


def _together(at: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two phrases overlap in all but a word each, and the codes of both."""
    follow = at[1:] == at[:-1] + 1
    return at[:-1][follow], codes[:-1][follow], codes[1:][follow]


def _longer(at: np.ndarray, codes: np.ndarray, frequent: list[FrequentCodes]) -> tuple[np.ndarray, np.ndarray]:
    """The frequent phrases that are longer by a word for each of ``frequent``: places and codes."""
    for known in frequent:
        at, left, right = _together(at, codes)
        codes = pair_codes(left, right)
        keep = known.passing(codes)
        at, codes = at[keep], codes[keep]
    return at, codes


def _frequent_in_texts(batch: pa.RecordBatch, frequent: list[FrequentCodes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The frequent phrases in texts, as long as ``frequent`` goes."""
    words, *longer = frequent
    for _, salt, parts in _lang_texts(batch):
        at, codes = _places(parts), _word_codes(parts, salt)
        keep = words.passing(codes)
        yield _longer(at[keep], codes[keep], longer)


def _save_pairs(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """The frequent pairs of words in texts, a row of places and codes for each part of the texts."""
    known = [bits.value for bits in frequent]
    for batch in batches:
        found = [(at.astype(np.int64).tobytes(), codes.tobytes()) for at, codes in _frequent_in_texts(batch, known)]
        columns = [pa.array(column, pa.binary()) for column in zip(*found, strict=True)]
        if columns:
            yield pa.RecordBatch.from_arrays(columns, names=["at", "codes"])


def _saved_pairs(batch: pa.RecordBatch, frequent: list[FrequentCodes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The frequent phrases in saved pairs, longer than those by a word for each of ``frequent``."""
    for at, codes in zip(as_bytes(batch, "at"), as_bytes(batch, "codes"), strict=True):
        yield _longer(np.frombuffer(at, dtype=np.int64), np.frombuffer(codes, dtype=np.uint64), frequent)


def _count_buckets(batches: Iterator[pa.RecordBatch], phrases_in, frequent, min_count: int) -> Iterator[pa.RecordBatch]:
    """Rows ``(part, buckets, counts)``: how many neighbours fall into each bucket, up to ``min_count``."""
    known = [bits.value for bits in frequent]

    def counted(codes: list[np.ndarray]) -> pa.RecordBatch:
        buckets, counts = np.unique(np.concatenate(codes) >> np.uint64(64 - BUCKET_BITS), return_counts=True)
        parts, first = np.unique(buckets >> np.uint64(_PART_BITS), return_index=True)
        ends = np.append(first, len(buckets)).astype(np.int32)

        def by_part(values: np.ndarray) -> pa.Array:
            offsets = pa.py_buffer(ends * np.int32(values.itemsize))
            return pa.Array.from_buffers(pa.binary(), len(parts), [None, offsets, pa.py_buffer(values)])

        # More than the limit makes no difference, so a count fits into the limit's own type.
        counts = np.minimum(counts, min_count).astype(np.min_scalar_type(min_count))
        arrays = [pa.array(parts.astype(np.int32)), by_part(buckets.astype(np.uint16)), by_part(counts)]
        return pa.RecordBatch.from_arrays(arrays, names=["part", "buckets", "counts"])

    codes, held = [], 0
    for batch in batches:
        for at, found in phrases_in(batch, known):
            codes.append(pair_codes(*_together(at, found)[1:]))
            held += len(codes[-1])
            if held >= GATHERED:
                yield counted(codes)
                codes, held = [], 0
    if held:
        yield counted(codes)


def _frequent_buckets(counted: DataFrame, min_count: int) -> DataFrame:
    """The first ``code`` of each bucket into which ``min_count`` pairs or more fall."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, buckets, counts in zip(*(batch.column(name).to_pylist() for name in ("part", "buckets", "counts")), strict=True):
                total = totals.setdefault(part, np.zeros(1 << _PART_BITS, dtype=np.int64))
                total[np.frombuffer(buckets, dtype=np.uint16)] += np.frombuffer(counts, dtype=np.min_scalar_type(min_count))
        for part, total in totals.items():
            buckets = np.flatnonzero(total >= min_count).astype(np.uint64) + np.uint64(part << _PART_BITS)
            codes = pa.array((buckets << np.uint64(64 - BUCKET_BITS)).view(np.int64))
            yield pa.RecordBatch.from_arrays([codes], names=["code"])

    return counted.groupBy(F.shiftright("part", _TOGETHER_BITS)).applyInArrow(add_up, "code bigint")


def _count_pairs(batches: Iterator[pa.RecordBatch], phrases_in, frequent, likely, heads) -> Iterator[pa.RecordBatch]:
    """Rows ``(left, right, n)`` for the ``likely`` neighbours among the phrases that ``phrases_in`` finds."""
    counter, known = PairCounter(heads.value), [bits.value for bits in frequent]

    def counted(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return counter.count(*map(np.concatenate, zip(*pairs, strict=True)))

    def rows(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        arrays = [pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(counts.astype(np.int64))]
        return pa.RecordBatch.from_arrays(arrays, names=["left", "right", "n"])

    pairs, held, sums = [], 0, []
    for batch in batches:
        for at, codes in phrases_in(batch, known):
            _, left, right = _together(at, codes)
            keep = likely.value.passing(pair_codes(left, right))
            pairs.append((left[keep], right[keep]))
            held += len(pairs[-1][0])
            if held >= PAIRS_KEPT:
                sums.append(counted(pairs))
                pairs, held = [], 0
                if sum(len(counts) for *_, counts in sums) >= PAIRS_KEPT:
                    sums = [_add_up(sums)]
                    # Counts that hardly shrink when added up make room for others.
                    if 2 * len(sums[0][0]) >= PAIRS_KEPT:
                        yield rows(*sums.pop())
    if pairs:
        sums.append(counted(pairs))
    if sums:
        yield rows(*_add_up(sums))


def likely_pairs(source: DataFrame, phrases_in, frequent, heads: np.ndarray, min_count: int) -> DataFrame:
    """Rows ``(left, right, n)`` for the neighbours that may occur ``min_count`` times in all.

    A pair has a row for each core at most, unless there are too many pairs for a task to keep.
    """
    context, known = source.sparkSession.sparkContext, {"phrases_in": phrases_in, "frequent": frequent}
    buckets = source.mapInArrow(partial(_count_buckets, **known, min_count=min_count), "part int, buckets binary, counts binary")
    likely = context.broadcast(_frequent_codes(_frequent_buckets(buckets, min_count)))
    count = partial(_count_pairs, **known, likely=likely, heads=context.broadcast(heads))
    # The buckets were counted by now, so all executors have come up.
    return source.coalesce(context.defaultParallelism).mapInArrow(count, "left bigint, right bigint, n bigint")


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in (0, 1))
        codes = pa.array(pair_codes(left, right).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns, codes], names=["left", "right", "n", "code"])


def _frequent_codes(phrases: DataFrame) -> FrequentCodes:
    """The bitmap of ``phrases(code)``; at most ``2 ** FILTER_BITS`` bits reach the driver."""
    at = F.shiftrightunsigned("code", 64 - FILTER_BITS)
    part = F.shiftright(at, _BITMAP_BITS).cast("int").alias("part")
    bitmaps = phrases.groupBy(part).agg(F.bitmap_construct_agg(at.bitwiseAND((1 << _BITMAP_BITS) - 1)).alias("bits"))
    bits = np.zeros((1 << (FILTER_BITS - _BITMAP_BITS), (1 << _BITMAP_BITS) // 8), dtype=np.uint8)
    for row in bitmaps.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return FrequentCodes(bits.ravel())


def with_scores(phrases: DataFrame) -> DataFrame:
    """Cut each phrase where it holds together least, and score it there.

    ``starts`` and ``ends`` hold the counts of its first and last words, by their number.
    """

    def cut(words: Column) -> Column:
        first, rest = F.element_at("starts", words), F.element_at("ends", F.size("ends") - words)
        a, n, l, r = (x.cast("decimal(19,0)") for x in (F.col("a"), F.col("n"), first, rest))
        # Decimals, as the products don't fit into 64 bits.
        score = F.call_function("div", a * n * 1000, l * r)
        return F.struct(score.alias("score"), words.alias("words"), first.alias("l"), rest.alias("r"))

    weakest = F.array_min(F.transform(F.sequence(F.lit(1), F.size("starts") - 1), cut))
    cut_there = phrases.withColumn("weakest", weakest)
    return cut_there.select("code", "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")


def _top(phrases: DataFrame, most: int) -> DataFrame:
    """Each language's first phrases with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within parts, so that no task sorts all phrases of a language.
    for by in (["lang", F.pmod("code", F.lit(1024))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("bigint")
        phrases = phrases.withColumn("rank", rank).filter(F.col("rank") <= most)
    return phrases


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    covered_percent: int = COVERED_PERCENT,
    most: int = PHRASES_PER_LANG,
) -> DataFrame:
    """The phrases of each language that hold together best.

    Takes ``lang`` and ``text``; other columns are ignored.  Texts are put in
    lower case (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends; a phrase
    is two to ``max_words`` words in a row within a piece.  Returned are phrases that
    occur ``min_count`` times or more, unless a longer phrase around them is at
    least ``covered_percent`` per cent as frequent.

    A phrase is cut in two where it holds together least: ``score`` is 1000 times
    its count ``a`` times the language's number of words ``n``, over the product of
    the counts ``l`` and ``r`` of the two parts.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` of each language's ``most``
    highest scores.

    Rows without ``lang`` count as language ``und``.  NULL, empty and blank texts
    have no phrases; repeated rows count as often as they occur.  Without any
    frequent phrase the result is empty.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), text_column())
    counted = texts.mapInArrow(_count_words, "lang string, word string, code bigint, n bigint")
    counted = counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))
    counted = counted.filter((F.col("n") >= min_count) | F.col("word").isNull()).checkpoint()
    totals = counted.filter("word is null").select("lang", F.col("n").alias("total"))
    phrases = counted.filter(f"word is not null and n >= {min_count}").select(
        "code", "lang", "n", F.col("word").alias("phrase"), F.col("word").alias("last"),
        F.array("n").alias("starts"), F.array("n").alias("ends"),
    )

    source, phrases_in, frequent, found = texts, _frequent_in_texts, (), []
    for length in range(2, max_words + 1):
        heads = phrases.orderBy(F.desc("n"), "code").limit(HEADS).select("code").toPandas()["code"].to_numpy(np.int64)
        if not len(heads):
            break
        frequent = (*frequent, context.broadcast(_frequent_codes(phrases)))
        if length == 3:
            # Few pairs are frequent; from here on, they stand for the texts.
            save = partial(_save_pairs, frequent=frequent)
            source, phrases_in, frequent = texts.mapInArrow(save, "at binary, codes binary").checkpoint(), _saved_pairs, ()
        pairs = likely_pairs(source, phrases_in, frequent, heads.view(np.uint64), min_count)
        pairs = pairs.groupBy("left", "right").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        pairs = pairs.mapInArrow(_with_codes, "left bigint, right bigint, n bigint, code bigint").checkpoint()
        if length > 2:
            around = pairs.select(F.explode(F.array("left", "right")).alias("code"), F.col("n").alias("around"))
            around = around.groupBy("code").agg(F.max("around").alias("around"))
            open_ = 100 * F.coalesce("around", F.lit(0)) < covered_percent * F.col("n")
            found.append(phrases.join(around, "code", "left").filter(open_).drop("around"))
        # What is known of the two parts makes the phrase; both are frequent, so both are found.
        first = phrases.select(F.col("code").alias("left"), "lang", "phrase", "starts")
        second = phrases.select(F.col("code").alias("right"), "last", "ends")
        phrases = pairs.join(first, "left").join(second, "right").select(
            "code", "lang", "n", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
            F.concat("starts", F.array("n")).alias("starts"), F.concat("ends", F.array("n")).alias("ends"),
        ).checkpoint()
    found.append(phrases.filter(F.size("starts") > 1))

    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    result = result.withColumnRenamed("n", "a").join(totals.withColumnRenamed("total", "n"), "lang")

    return _top(with_scores(result), most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
