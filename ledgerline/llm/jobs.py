"""The corpus jobs over a folder of Parquet tables: each takes ``(spark, folder)``.

Vocabulary files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import (byte_bpe, exact_dedup, fill_in_middle, html_text, language_id,
                            license_scan, near_dedup, packing, personal_data, quality_classifier,
                            quality_rules, repeated_passages)
from ledgerline.sources.tables import read_table


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again."""
    return byte_bpe.token_digests(read_table(spark, root, "documents"),
                                  vocabulary("byte_bpe_50k.tiktoken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    return language_id.predicted_languages(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.packed_digests(read_table(spark, root, "documents"),
                                  vocabulary("word_bpe_49k.json"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data_report(read_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether it stays, given the record of its host."""
    return quality_rules.quality_report(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A learned quality score of every document."""
    return quality_classifier.score_quality(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.page_texts(read_table(spark, root, "pages"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return repeated_passages.removal_report(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    return license_scan.license_report(read_table(spark, root, "documents"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for learning to fill gaps."""
    return fill_in_middle.rearrangement_digests(read_table(spark, root, "documents"))
