"""Clean a corpus and encode it for training: five stages, each written to the shared folder before the next reads it.

Every stage takes ``(spark, docs, data_dir)``.  All but the last return the
columns of ``docs``, with ``n_chars`` kept true to the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.decontamination import with_benchmark_matches
from salescope.llm.jaccard import similar_documents
from salescope.llm.language import UNKNOWN, identify_languages, train_language_model
from salescope.llm.lines import remove_repeated_lines
from salescope.llm.tokens import encode_and_decode
from salescope.session import fresh_output_dir, ship_package


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language, that is without a letter, and name the language where ``lang`` is null."""
    found = identify_languages(docs, train_language_model(docs))
    return found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds too."""
    cleaned = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, the first of its rows if it has several.

    Near copies share at least 80 % of their runs of five words.  Rows are told
    apart by their place in the stored table, so a repeated or missing id
    neither saves a copy nor costs another text; a missing id counts as the largest.
    """
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    groups = similar_documents(numbered.select(F.col("__row").alias("doc_id"), "text"), shingle_words=5, percent=80)
    members = groups.select(F.col("doc_id").alias("__row"), "component_id").join(numbered.select("__row", "doc_id"), "__row")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "__row")).alias("first")).select("first.__row")
    return numbered.join(kept, "__row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    searched = with_benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return searched.filter(F.size("matches") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, by the word-level BPE of TOKENIZER_DIR."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line removal", drop_repeated_lines),
    ("near copies", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the ``documents`` table of a data folder."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = fresh_output_dir(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
