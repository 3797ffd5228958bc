"""Text quality by weak supervision: rules vote or abstain, and a posterior decides.

Single rules with hard limits reject too much when every one of them must
pass.  Here each rule only votes "poor" or "good", or abstains between its
two limits.  Expectation-maximisation over the vote patterns of all documents
estimates the share of good texts and how often each rule votes how for poor
and for good ones, without labels; a document is kept when its posterior
probability of being good is at least one half.  A "poor" vote that no other
rule supports can so be outvoted.

Everything is built-in Spark functions.  The texts are read once into a few
counts per document, and the estimation works on the counted vote patterns,
of which there are at most ``3 ** len(RULES)``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.columns import DOC_ID, text_column
from kestrel.storage import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLANK = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Letters of any script with their punctuation.
PLAIN_WORD = r"(?<!\S)[\p{L}\p{M}\p{P}&&[^#*%&]]+(?!\S)"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

POOR, ABSTAIN, GOOD = -1, 0, 1
ROUNDS = 20
# What is assumed before any vote counts as much as this many texts.
ASSUMED_TEXTS = 20
ASSUMED_GOOD_SHARE = 0.8
# Of a rule's votes on good and on poor texts, the share that says "poor".
ASSUMED_FALSE_ALARMS = 0.05
ASSUMED_HITS = 0.5
# Estimation ends when no share changes by this much.
SETTLED = 0.002


@dataclass(frozen=True)
class Rule:
    """Votes "poor" when ``signal`` is at or above ``poor_from``, "good" below ``good_below``."""

    name: str
    signal: str
    poor_from: float
    good_below: float

    def vote(self) -> Column:
        signal = F.expr(self.signal)
        return F.when(signal >= self.poor_from, POOR).when(signal < self.good_below, GOOD).otherwise(ABSTAIN)


# Symbols are looked at in three ways: text that is full of them fails all three, a table or some code only one.
RULES = (
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", 0.05, 0.01),
    Rule("marked_words", "n_marked_words / greatest(n_words, 1)", 0.3, 0.05),
    Rule("odd_words", "1 - n_plain_words / greatest(n_words, 1)", 0.35, 0.15),
    Rule("repeated_windows", "n_repeat_words / greatest(n_words, 1)", 0.2, 0.05),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.35, 0.1),
    Rule("capitals", "n_capitals / greatest(word_chars, 1)", 0.35, 0.1),
    Rule("exclamations", "n_exclamations / greatest(n_words, 1)", 0.25, 0.05),
    Rule("stutter", "n_stutters / greatest(n_words, 1)", 0.25, 0.05),
    Rule("word_length", "abs(word_chars / greatest(n_words, 1) - 6.0)", 5.0, 3.0),
)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SIGNALS = (*COUNTS, "n_lines", "n_capitals", "n_exclamations", "n_stutters", "n_marked_words", "n_plain_words")


def with_signals(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """``keep`` columns of ``docs``, then the counts the rules work on, for each whole text."""
    text = text_column()
    read = docs.select(*keep, text.alias("_text")).select(
        "*",
        F.regexp_extract_all("_text", F.lit(WORD), F.lit(0)).alias("_words"),
        F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    n = F.size("_words")
    start = F.when(n >= WINDOW_WORDS, F.sequence(F.lit(0), n - WINDOW_WORDS)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(start, lambda i: F.xxhash64(*[F.col("_words")[i + k] for k in range(WINDOW_WORDS)]))
    counted = read.select(
        "*",
        windows.alias("_windows"),
        n.cast("bigint").alias("n_words"),
        (F.length("_text") - F.regexp_count("_text", F.lit(BLANK))).cast("bigint").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
        F.regexp_count("_text", F.lit("!")).cast("bigint").alias("n_exclamations"),
        F.regexp_count("_text", F.lit(r"(?<!\S)(\S+)(?=\s+\1(?!\S))")).cast("bigint").alias("n_stutters"),
        F.size(F.filter("_words", lambda word: word.rlike(SYMBOL))).cast("bigint").alias("n_marked_words"),
        F.regexp_count("_text", F.lit(PLAIN_WORD)).cast("bigint").alias("n_plain_words"),
    )
    # Only texts that repeat a window pay for finding where.
    placed = F.array_sort(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.select("*", F.when(repeats, placed).alias("_placed"))
    last = F.size("_placed") - 1

    def equals_neighbour(x: Column, i: Column) -> Column:
        before = F.col("_placed")[F.greatest(i - 1, F.lit(0))]["window"]
        after = F.col("_placed")[F.least(i + 1, last)]["window"]
        return ((i > 0) & (before == x["window"])) | ((i < last) & (after == x["window"]))

    twice = F.filter("_placed", equals_neighbour)
    starts = F.array_sort(F.transform(twice, lambda x: x["at"]))
    # Each window adds the words that the one before it hasn't covered.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda seen, at: F.struct(
            (seen["total"] + F.least(F.lit(WINDOW_WORDS), at - seen["last"])).alias("total"), at.alias("last")
        ),
        lambda seen: seen["total"],
    )
    kept = [c for c in counted.columns if not c.startswith("_")]
    repeated = F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words")
    return counted.select(*kept, repeated)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | too_repetitive


def _log_odds(share: float) -> float:
    return math.log(share / (1 - share))


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how much of each rule's votes on good and on poor texts says "poor"."""

    good_share: float
    false_alarms: dict[str, float]
    hits: dict[str, float]

    def good_probability(self, vote_of: Callable[[str], Column]) -> Column:
        """The posterior probability of a good text; ``vote_of`` gives a rule's vote column."""
        total = F.lit(_log_odds(self.good_share))
        for name, false_alarms in self.false_alarms.items():
            # Abstaining adds nothing, and no vote counts for the opposite of what it says.
            poor = min(0.0, math.log(false_alarms / self.hits[name]))
            good = max(0.0, math.log((1 - false_alarms) / (1 - self.hits[name])))
            vote = vote_of(name)
            total += F.when(vote == POOR, poor).when(vote == GOOD, good).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def shares(self) -> list[float]:
        return [self.good_share, *self.false_alarms.values(), *self.hits.values()]


def fit_votes(signals: DataFrame, rounds: int = ROUNDS) -> VoteModel:
    """Estimate the model by expectation-maximisation over all documents' votes.

    The expectation step gives each vote pattern its posterior; the
    maximisation step counts good and poor texts and their votes by it.  The
    assumed shares count as a few more texts, so they decide on an empty table
    and hardly matter on a large one.
    """
    names = [rule.name for rule in RULES]
    patterns = signals.select(*[rule.vote().alias(rule.name) for rule in RULES])
    patterns = patterns.groupBy(*names).agg(F.count("*").alias("docs")).coalesce(1).checkpoint()
    model = VoteModel(ASSUMED_GOOD_SHARE, dict.fromkeys(names, ASSUMED_FALSE_ALARMS), dict.fromkeys(names, ASSUMED_HITS))

    def share(part: Column, whole: Column, assumed: float) -> Column:
        part, whole = (F.coalesce(F.sum(x), F.lit(0.0)) for x in (part, whole))
        return (part + assumed * ASSUMED_TEXTS) / (whole + ASSUMED_TEXTS)

    for _ in range(rounds):
        weighed = patterns.withColumn("good", F.col("docs") * model.good_probability(F.col))
        good, poor = F.col("good"), F.col("docs") - F.col("good")
        found = [share(good, F.col("docs"), ASSUMED_GOOD_SHARE)]
        for texts, assumed in ((good, ASSUMED_FALSE_ALARMS), (poor, ASSUMED_HITS)):
            for name in names:
                found.append(share(F.when(F.col(name) == POOR, texts), F.when(F.col(name) != ABSTAIN, texts), assumed))
        shares = list(weighed.agg(*[x.alias(f"share_{i}") for i, x in enumerate(found)]).first())
        change = max(abs(new - old) for new, old in zip(shares, model.shares(), strict=True))
        false_alarms, hits = shares[1 : len(names) + 1], shares[len(names) + 1 :]
        model = VoteModel(shares[0], dict(zip(names, false_alarms, strict=True)), dict(zip(names, hits, strict=True)))
        if change < SETTLED:
            break
    return model


def _good(model: VoteModel) -> Column:
    by_name = {rule.name: rule for rule in RULES}
    return model.good_probability(lambda name: by_name[name].vote())


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every document's text.

    Returns ``doc_id``, the counts ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, ``base_failed`` (under ten words,
    or over a fifth of them in repeated five-word windows), ``kept`` (not
    ``base_failed``, and good by the rules' posterior) and that posterior as
    ``good_probability``.

    Each row is judged by itself, repeated rows and rows without ``doc_id``
    included.  A NULL text has no words and fails.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signals = with_signals(docs, [F.col(DOC_ID)]).checkpoint()
    good = _good(fit_votes(signals))
    judged = signals.select(DOC_ID, *COUNTS, base_failed().alias("base_failed"), good.alias("good_probability"))
    kept = ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    return judged.select(DOC_ID, *COUNTS, "base_failed", kept.alias("kept"), "good_probability")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_verdicts` keeps, with all their columns."""
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.struct(*docs.columns).alias("document")
    # The signals cost more than saving the documents beside them, so they are computed once for
    # both the votes and the verdicts.
    judged = with_signals(docs, [whole]).checkpoint()
    return judged.filter(~base_failed() & (_good(fit_votes(judged)) >= 0.5)).select("document.*")
