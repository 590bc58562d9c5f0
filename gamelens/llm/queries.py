"""Runnable corpus jobs: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gamelens.llm import language, quality
from gamelens.llm.collocations import collocations
from gamelens.llm.decontamination import contamination_digest, find_passages
from gamelens.llm.exact_duplicates import exact_duplicate_groups
from gamelens.llm.fuzzy_lines import repeated_lines
from gamelens.llm.html_text import extract_pages
from gamelens.llm.near_duplicates import near_duplicate_groups
from gamelens.llm.packing import pack_documents
from gamelens.llm.repeated_spans import remove_repeated_spans
from gamelens.llm.similarity_join import similar_sets


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets overlap by 85 % or more."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), shingle=3, threshold=0.85)


def sequence_packing(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as sequences of 2048 tokens of the word vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(read_table(spark, tables, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the benchmark, in windows of ten words."""
    return contamination_digest(find_passages(read_table(spark, tables, "documents"),
                                              read_table(spark, tables, "benchmark")))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page."""
    return extract_pages(read_table(spark, tables, "pages"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out from training."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    model = quality.train(docs, labels.where(_remainder(3) != 1))
    return quality.score_quality(docs, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of all documents; a quarter is held out from training."""
    docs = read_table(spark, tables, "documents")
    model = language.train(docs.where(_remainder(4) != 2))
    return language.identify_language(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_duplicate_groups(read_table(spark, tables, "documents"))


def fuzzy_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The lines of each document that repeat an earlier line almost unchanged."""
    return repeated_lines(read_table(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier one has."""
    return remove_repeated_spans(read_table(spark, tables, "documents"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by five-word shingle sets that overlap by 80 % or more."""
    return similar_sets(read_table(spark, tables, "documents"))


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return collocations(read_table(spark, tables, "documents"))
