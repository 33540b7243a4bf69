"""Text quality by weak supervision, in DataFrame expressions only.

Each rule votes for a text, votes against it, or abstains.  No text has a
label: expectation-maximisation over the counts of vote patterns estimates how
often texts are good and how each rule votes on good and on bad ones.  A text
is kept by its posterior probability, not by passing every rule.

Accuracy shows in agreement, so every fault is looked for in two ways at least:
symbols also by the share of marks and by words without a letter, repetition also by echoes.  A
rule that others back up is believed when it stands alone; one that mostly
speaks alone is not.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import fresh_output_dir

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

MARKS = string.punctuation + string.digits

#: Rule name: when it votes for a text, when against; it abstains otherwise.
RULES = {
    "word_length": ("word_chars BETWEEN 3 * n_words AND 10 * n_words", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    "symbols": ("50 * n_symbols < n_words", "5 * n_symbols > n_words"),
    "shouting": ("10 * n_capitals < word_chars", "5 * n_capitals > 2 * word_chars"),
    "exclamation": ("50 * n_exclamations < n_words", "5 * n_exclamations > n_words"),
    "repeated_lines": ("n_dup_lines = 0", "2 * n_dup_lines > n_lines"),
    "repeated_words": ("10 * n_repeat_words < n_words", "5 * n_repeat_words > 2 * n_words"),
    "marks": ("10 * n_marks < word_chars", "5 * n_marks > word_chars"),
    "letterless": ("10 * n_letterless < n_words", "5 * n_letterless > n_words"),
    "echoes": ("50 * n_echoes < n_words", "10 * n_echoes > n_words"),
}


def _count(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def with_quality_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` plus counts of words, characters, lines and repetitions in each text; a null text is empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    counted = docs.withColumns({
        "__words": F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != ""),
        "word_chars": F.char_length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS),
        "n_capitals": _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_exclamations": _count(text, "!"),
        "__letters": F.translate(text, MARKS, ""),
    })
    counted = counted.withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_marks": (F.char_length(text) - F.char_length("__letters")).cast("long"),
        "n_letterless": (F.size("__words") - F.size(F.filter(F.split("__letters", r"[\x20\x09-\x0D]+"), lambda w: w != ""))).cast("long"),
        "n_echoes": F.expr("size(filter(__words, (w, i) -> w = get(__words, i - 1)))").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        # Bits that hold a word's number; the rest of a 64-bit key is the hash of the window it begins.
        "__bits": F.ceil(F.log2(F.greatest(F.size("__words"), F.lit(2)))).cast("int"),
    })
    keys = F.expr("sort_array(transform(slice(__words, 1, greatest(n_words - 2, 0)), (w, i) -> shiftleft(xxhash64(w, get(__words, i + 1), get(__words, i + 2)), __bits) | i))")
    counted = counted.withColumn("__keys", keys)
    # Equal windows are neighbours now.
    again = F.expr("filter(__keys, (k, i) -> shiftright(k, __bits) = shiftright(get(__keys, i - 1), __bits) OR shiftright(k, __bits) = shiftright(get(__keys, i + 1), __bits))")
    counted = counted.withColumn("__again", again)
    # A number takes bits from the hash, more of them in a longer text, so the few windows left are compared by their whole hash.
    exact = F.expr("sort_array(transform(__again, k -> struct(xxhash64(get(__words, int(k & (shiftleft(1L, __bits) - 1))), get(__words, int(k & (shiftleft(1L, __bits) - 1)) + 1), get(__words, int(k & (shiftleft(1L, __bits) - 1)) + 2)) AS h, k & (shiftleft(1L, __bits) - 1) AS at)))")
    counted = counted.withColumn("__exact", exact)
    counted = counted.withColumn("__places", F.expr("sort_array(transform(filter(__exact, (k, i) -> k.h = get(__exact, i - 1).h OR k.h = get(__exact, i + 1).h), k -> k.at))"))
    covered = F.expr("aggregate(transform(__places, (p, i) -> least(3L, get(__places, i + 1) - p)), 0L, (total, n) -> total + n)")
    return counted.withColumn("n_repeat_words", covered).drop("__words", "__lines", "__letters", "__bits", "__keys", "__again", "__exact", "__places")


@dataclass
class VoteModel:
    """Share of good texts, and for each rule the chance that it votes for a good and for a bad text when it votes."""

    good: float
    rules: dict[str, tuple[float, float]]

    def probability(self) -> Column:
        """Posterior probability that a text with the votes in ``vote_*`` is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for name, (on_good, on_bad) in self.rules.items():
            vote = F.col(f"vote_{name}")
            odds += F.when(vote == 1, math.log(on_good / on_bad)).when(vote == -1, math.log((1 - on_good) / (1 - on_bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: dict[tuple[int, ...], int], names: list[str], rounds: int = 100) -> VoteModel:
    """Expectation-maximisation from counts of vote patterns (1, -1, or 0 for an abstention).

    It starts with texts that no rule speaks against as good, those that several
    speak against as poor, and leaves those with one vote against them open:
    kinds of poor text differ, so each is seen by few rules and a majority vote
    would miss it.  Every rate carries two imagined votes.
    """
    shares = {pattern: (0.99, 0.5, 0.01)[min(pattern.count(-1), 2)] for pattern in patterns}
    for _ in range(rounds):
        total = sum(patterns.values())
        good = (sum(n * shares[p] for p, n in patterns.items()) + 1.6) / (total + 2)
        rates = []
        for k in range(len(names)):
            cast = [(p[k] == 1, n * shares[p], n * (1 - shares[p])) for p, n in patterns.items() if p[k]]
            on_good, on_bad = ((sum(c[side] for c in cast if c[0]) + prior) / (sum(c[side] for c in cast) + 2) for side, prior in ((1, 1.6), (2, 0.4)))
            rates.append((on_good, on_bad))
        for pattern in patterns:
            a, b = good, 1 - good
            for vote, (p, q) in zip(pattern, rates):
                a *= p if vote == 1 else 1 - p if vote == -1 else 1
                b *= q if vote == 1 else 1 - q if vote == -1 else 1
            shares[pattern] = a / (a + b)
    return VoteModel(good, dict(zip(names, rates)))


def judge_quality(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, plus the signals, votes, ``quality`` (0 to 1), ``base_failed`` and ``kept``.

    Texts of fewer than 50 words, or with more than half of them in repeated
    three-word windows, fail whatever the rules say; that includes null texts.
    The signals are written to the shared folder once, since both the
    estimation and the verdict read them.
    """
    signals = with_quality_signals(docs, text_column).drop(text_column)
    folder = fresh_output_dir(docs.sparkSession, "quality-signals")
    votes = {f"vote_{name}": F.expr(f"CASE WHEN {against} THEN -1 WHEN {favour} THEN 1 ELSE 0 END") for name, (favour, against) in RULES.items()}
    signals.withColumns(votes).write.parquet(folder)
    signals = docs.sparkSession.read.parquet(folder)
    # At most three to the power of the number of rules.
    patterns = {tuple(r)[:-1]: r[-1] for r in signals.filter("n_words >= 50").groupBy(*votes).agg(F.count("*")).collect()}
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    judged = signals.withColumns({"quality": fit_votes(patterns, list(RULES)).probability(), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
