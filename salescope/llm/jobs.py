"""Jobs over a data folder: each reads the whole ``documents`` table and runs one operator on it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.alignment import align_tokenizers
from salescope.llm.classifier import score_quality, train_quality
from salescope.llm.collocations import mine_collocations
from salescope.llm.decontamination import with_benchmark_matches
from salescope.llm.jaccard import similar_documents
from salescope.llm.language import identify_languages, train_language_model
from salescope.llm.licenses import scan_licenses
from salescope.llm.lines import remove_repeated_lines
from salescope.llm.perplexity import score_texts
from salescope.llm.quality import judge_quality
from salescope.llm.substrings import remove_repeated_passages
from salescope.llm.tokens import encode_and_decode
from salescope.llm.toxicity import train_toxicity
from salescope.session import ship_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after repeated 35-word passages are removed."""
    kept = remove_repeated_passages(_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    kept = remove_repeated_lines(_table(spark, data_dir, "documents"), min_chars=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text, by the word-level BPE of TOKENIZER_DIR."""
    encoded = encode_and_decode(_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return encoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _id_remainder(divisor: int) -> Column:
    """A stable split of documents by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(_id_remainder(3) != 1).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_id_remainder(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in each document, and those whose wording it holds."""
    found = scan_licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", F.col("license_score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of, with the passage's fewest edits."""
    found = with_benchmark_matches(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_toxicity(docs, _table(spark, data_dir, "labels").filter(_id_remainder(5) != 0))
    score = F.col("toxicity")
    return model.score(docs).select("doc_id", (_id_remainder(5) == 0).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality signals of each document and the verdict of the voting rules."""
    judged = judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document; a seventh of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, "crc32(CAST(doc_id AS string)) % 7 <> 2")
    return scored.withColumn("held_out", _id_remainder(7) == 2).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shingle_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on four-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), shingle_words=4, percent=85)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document by the trained classifier; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    weights = train_quality(docs, _table(spark, data_dir, "labels").filter(_id_remainder(4) != 2))
    score = F.col("quality_score")
    return score_quality(docs, weights).select("doc_id", (_id_remainder(4) == 2).alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer of TOKENIZER_DIR link up in each document."""
    byte_bpe, pieces = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    scored, _ = align_tokenizers(_table(spark, data_dir, "documents"), byte_bpe, pieces, digest=True)
    return scored.withColumnRenamed("groups", "groups_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return mine_collocations(_table(spark, data_dir, "documents"))
