"""Toxicity of texts: boosted trees over a few dense features, calibrated by isotonic regression.

The lexicon is learned too: words that stand far more often in toxic than in
other labelled texts, in whatever language.  Lexicon, trees and calibration
each learn from their own third of the sample, so none of them trusts what
another has merely memorised.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.blocks import BYTE_BASE, LOWER, range_hashes, spans, text_blocks, with_text_columns

#: Words that address the reader, in English, German, French and Spanish.
ADDRESS = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "te", "toi", "ton", "ta", "vous", "votre", "ti", "usted", "ustedes", "vosotros")
#: Signs written in place of letters.
_PLAIN = LOWER.copy()
for _sign, _letter in zip(b"013457@$", b"oieastas"):
    _PLAIN[_sign] = _letter
_WORD = np.array([b >= 128 or chr(b).isalnum() or b in b"@$*" for b in range(256)])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
NEAR = 6
LEXICON = 200


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word with its signs read as letters, whether it has any, and each text's first word."""
    starts, ends, first = spans(_WORD[data], offsets)
    letters = np.r_[0, np.cumsum(_LETTER[data])]
    count = letters[ends] - letters[starts]
    return range_hashes(_PLAIN[data], starts, ends, BYTE_BASE), (count > 0) & (count < ends - starts), first


def _members(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
    return wanted[at] == hashes if len(wanted) else np.zeros(len(hashes), bool)


_ADDRESS = np.sort(np.concatenate([_words(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]))[0] for w in ADDRESS]))


def dense_features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Eight features of each text: lexicon hits, their density, hits near an address, capitals, two punctuation rates, and disguised words and hits."""
    hashes, disguised, first = _words(data, offsets)
    total = lambda flags, cuts: np.diff(np.r_[0, np.cumsum(flags)][cuts])
    hit, address = _members(hashes, lexicon), np.flatnonzero(_members(hashes, _ADDRESS))
    at = np.arange(len(hashes))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    # The nearest address on either side counts if it stands in the same text.
    near = np.zeros(len(hashes), bool)
    if len(address):
        after = np.searchsorted(address, at)
        for k in (np.minimum(after, len(address) - 1), np.maximum(after - 1, 0)):
            near |= (np.abs(address[k] - at) <= NEAR) & (text[address[k]] == text)
    n_words, n_letters, n_bytes = (np.maximum(x, 1) for x in (np.diff(first), total(_LETTER[data], offsets), np.diff(offsets)))
    hits = total(hit, first)
    return np.c_[
        hits, hits / n_words, total(hit & near, first), total(_CAPITAL[data], offsets) / n_letters,
        total(data == 33, offsets) / n_bytes, total((data > 32) & (data < 127) & ~_LETTER[data], offsets) / n_bytes,
        total(disguised, first) / n_words, total(hit & disguised, first),
    ]


def _document_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for low, high, data, offsets in text_blocks(batch.column(0)):
            hashes, _, first = _words(data, offsets)
            text = np.repeat(np.arange(high - low), np.diff(first))
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(hashes)]
            hashes, bad = hashes[new], toxic[low:high][text[new]]
            word, begin = np.unique(hashes, return_index=True)
            if len(word):
                n = np.diff(np.r_[begin, len(hashes)])
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(np.add.reduceat(bad, begin).astype(np.int64)), pa.array(n)], names=["word", "toxic", "n"])


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Hashes of the words most telling of ``toxic`` among ``sample``'s texts: at least five toxic texts and five times the usual share."""
    words = sample.select("text", F.col("toxic").cast("long")).mapInArrow(_document_words, "word long, toxic long, n long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    size = sample.agg(F.sum("toxic"), F.count("*")).first()
    usual = (size[0] or 0) / max(size[1], 1)
    telling = words.filter((F.col("toxic") >= 5) & (F.col("toxic") > F.least(F.lit(5 * usual), F.lit((1 + usual) / 2)) * F.col("n")))
    return np.sort(np.array([r.word for r in telling.orderBy(F.desc("toxic"), "word").limit(LEXICON).collect()], np.int64).view(np.uint64))


class ToxicityModel:
    """Scores texts; made by :func:`train_toxicity`."""

    def __init__(self, lexicon: np.ndarray, trees, calibration, usual: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.usual = lexicon, trees, calibration, usual

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """``docs`` plus ``toxicity`` from 0 to 1; a null text is scored as an empty one.

        A model without trees gives every text the share of toxic ones in its sample.
        """
        if self.trees is None:
            return docs.drop("toxicity").withColumn("toxicity", F.lit(self.usual))
        raw = _raw_scores(self.trees, _featured(docs, self.lexicon, text_column))
        scored = self.calibration.transform(raw)
        return scored.select(*(F.col(f"`{c}`") for c in docs.columns if c != "toxicity"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "toxicity")).alias("toxicity"))


def _featured(docs: DataFrame, lexicon: np.ndarray, text_column: str = "text") -> DataFrame:
    compute = lambda data, offsets: [pa.array(list(dense_features(data, offsets, lexicon)), pa.list_(pa.float64()))]
    return with_text_columns(docs.drop("toxicity"), text_column, compute, "__dense array<double>").withColumn("__features", array_to_vector("__dense")).drop("__dense")


def _raw_scores(trees, rows: DataFrame) -> DataFrame:
    return trees.transform(rows).withColumn("__raw", vector_to_array("__chances")[1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """Fit on about ``max_labelled`` rows of ``labels`` (``doc_id``, ``toxic``), chosen by the hash of their id.

    ``docs`` has ``doc_id`` and ``text``; rows with nulls are left out.  Too
    few labels to tell the two kinds apart give a model without trees.
    """
    labels = labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
    share = min(1.0, max_labelled / max(labels.count(), 1))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(3 << 20))
    chosen = labels.withColumn("third", spread % 3).filter(spread < share * (3 << 20))
    # The chosen labels are bounded by max_labelled, so they can travel to the texts.
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").persist()
    try:
        lexicon = learn_lexicon(sample.filter("third = 0"))
        rows = _featured(sample, lexicon).select("third", F.col("toxic").cast("double").alias("toxic"), "__features").coalesce(8).persist()
        kinds = {r.third: r for r in rows.groupBy("third").agg(F.countDistinct("toxic").alias("kinds"), F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
        if 1 not in kinds or kinds[1].kinds < 2 or 2 not in kinds:
            return ToxicityModel(lexicon, None, None, sum(r.toxic for r in kinds.values()) / max(sum(r.n for r in kinds.values()), 1))
        trees = GBTClassifier(featuresCol="__features", labelCol="toxic", predictionCol="__class", maxIter=15, maxDepth=3, stepSize=0.3, seed=1)
        trees = trees.setProbabilityCol("__chances").setRawPredictionCol("__margins").fit(rows.filter("third = 1"))
        calibration = IsotonicRegression(featuresCol="__raw", labelCol="toxic", predictionCol="toxicity").fit(_raw_scores(trees, rows.filter("third = 2")))
        rows.unpersist()
    finally:
        sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration)
