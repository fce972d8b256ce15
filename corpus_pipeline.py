"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the columns of the input; the last one returns packed pieces. ``run`` applies the stages one after
another and stores what each returns, so a stage that fails can be repeated by itself.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, language_id, near_dedup, packing, personal_data
from ledgerline.llm.common import text_key
from ledgerline.llm.jobs import vocabulary
from ledgerline.session import checkpoint_dir
from ledgerline.sources.tables import read_table, write_table

#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def _only(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keep, found by doc_id and text. Of rows that
    repeat both, one is left."""
    def row_key(text_sha256: Column) -> Column:
        return F.concat_ws(" ", text_sha256, F.col("doc_id").cast("string"))

    # One key for the join and the removal of repeats, so that texts are shuffled once for both.
    kept = decisions.filter("kept").select(row_key(F.col("text_sha256")).alias("row key"))
    return (docs.withColumn("row key", row_key(text_key("text"))).join(kept, "row key", "left_semi")
            .dropDuplicates(["row key"]).drop("row key"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach. Texts without a letter go."""
    guessed = language_id.identify(docs, language_id.train(docs), language_column="guessed language",
                                   score_column="guessed score")
    return guessed.filter((F.col("guessed language") != language_id.UNKNOWN)
                          & (F.col("guessed score") >= MIN_LANGUAGE_SCORE)).select(
        *[F.col(f"`{name}`") for name in docs.columns])


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of those with equal texts, the one with the largest doc_id."""
    return _only(docs, exact_dedup.exact_duplicates(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return _only(docs, near_dedup.near_duplicates(docs))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length brought up to date."""
    redacted = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; what each returns is stored below the shared
    checkpoint folder, in a new folder for each run."""
    folder = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    return reduce(lambda docs, stage: write_table(
        stage[1](spark, docs, sf_dir), f"{folder}/{stage[0].replace(' ', '_')}"),
        STAGES, read_table(spark, sf_dir, "documents"))
