"""Language identification in two steps: first the family, then the language within it.

Both steps are linear support vector machines, one for each pair of classes,
over the relative frequencies of three-byte letter sequences.  Close
languages are thus only told apart by machines that saw nothing but them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import LOWER, with_text_columns

FEATURES = 1 << 11
UNKNOWN = "und"
#: Families by ISO 639-1 code; a language of no listed family is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}
#: Letters keep their lower-case byte, everything else counts as a gap.
_LETTER = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint32)


def letter_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each text: square roots of the shares of hashed three-byte sequences, so rows have length 1."""
    n = len(offsets) - 1
    letters = _LETTER[data]
    codes = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA77) ^ letters[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(21)
    starts = np.arange(len(codes))
    text = np.searchsorted(offsets, starts, "right") - 1 if n > 1 else np.zeros(len(codes), np.int64)
    inside = (starts + 3 <= offsets[text + 1]) & ((letters[:-2] != 32) | (letters[1:-1] != 32))
    counts = np.bincount(text[inside] * FEATURES + codes[inside], minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


@dataclass
class Machines:
    """One-versus-one machines between ``classes``: a positive margin speaks for the pair's first class."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, FEATURES + 1), np.float32))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most won pairs, ties to the larger margins; its mean chance over its pairs."""
        n = len(features)
        if len(self.classes) == 1:
            return np.zeros(n, int), np.ones(n)
        chance = 1 / (1 + np.exp(-2 * np.clip(features @ self.weights[:, :-1].T + self.weights[:, -1], -30, 30)))
        votes = np.zeros((n, len(self.classes)))
        total = np.zeros_like(votes)
        for k, (a, b) in enumerate(combinations(range(len(self.classes)), 2)):
            for side, p in ((a, chance[:, k]), (b, 1 - chance[:, k])):
                votes[:, side] += p >= 0.5
                total[:, side] += p / (len(self.classes) - 1)
        best = np.argmax(votes + total / 2, axis=1)
        return best, total[np.arange(n), best]


@dataclass
class LanguageModel:
    families: Machines
    members: list[Machines]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.decide(features)
        langs = np.empty(len(features), object)
        for k, machines in enumerate(self.members):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, chance = machines.decide(features[rows])
                langs[rows] = np.array(machines.classes, object)[best]
                score[rows] *= chance
        return langs, score


def _fit(sample: DataFrame, of: str, classes: list[str]) -> Machines:
    rows = []
    for a, b in combinations(classes, 2):
        pair = sample.filter(F.col(of).isin(a, b)).select("features", (F.col(of) == a).cast("double").alias("label"))
        model = LinearSVC(regParam=1e-4, maxIter=30, standardization=False).fit(pair)
        rows.append(np.r_[model.coefficients.toArray(), model.intercept])
    return Machines(classes, np.array(rows, np.float32).reshape(-1, FEATURES + 1))


def train_language_model(labelled: DataFrame, per_language: int = 1000, text_column: str = "text", lang_column: str = "lang") -> LanguageModel | None:
    """Machines fitted on about ``per_language`` texts of each language, chosen by the hash of the text.

    Rows without text or language are left out; None if nothing is left.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(per_language / n)) for lang, n in sizes.items()))
    family_of = {lang: _FAMILY_OF.get(lang, lang) for lang in sizes}
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).repartition(8, F.xxhash64("text"))
    sample = with_text_columns(chosen, "text", lambda data, offsets: [pa.array(list(letter_features(data, offsets)), pa.list_(pa.float32()))], "vector array<float>")
    family = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(f)) for lang, f in family_of.items()))
    sample = sample.select("lang", family.alias("family"), array_to_vector("vector").alias("features")).persist()
    families = sorted(set(family_of.values()))
    try:
        return LanguageModel(_fit(sample, "family", families), [_fit(sample, "lang", sorted(x for x in sizes if family_of[x] == f)) for f in families])
    finally:
        sample.unpersist()


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``lang_score`` (0 to 1).

    A text that is null or has no letter, and any text without a model, is ``und`` with score 0.
    """

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        langs, scores = [], []
        for low in range(0, len(offsets) - 1, 500):
            cuts = offsets[low : low + 501]
            found, score = model.predict(letter_features(data[cuts[0] : cuts[-1]], cuts - cuts[0]))
            langs.extend(found)
            scores.append(score)
        return [pa.array(langs, pa.string()), pa.array(np.concatenate(scores), pa.float64())]

    known = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    scored = with_text_columns(docs, text_column, compute, "lang_pred string, lang_score double")
    return scored.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN), "lang_score": F.when(known, F.col("lang_score")).otherwise(0.0)})
