"""Quality rules that weigh a document's failures by the record of its host.

Some failures are certain and drop a document by themselves. Others are only signs: a table, a
page of prices or a heading in capitals can set them off on a good site. How often they occur is
counted for each host; the rates of hosts with few documents are drawn towards the usual one by a
beta prior fitted to all hosts. On a host where failures are practically unknown, a document with
a sign of trouble is taken for a false alarm and stays; elsewhere it goes. A document without any
failure always stays.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import settled, whole_text
from ledgerline.llm.text_measures import Measures, measure

MIN_WORDS = 50
TRUSTED_RATE = 0.01


def _signs() -> dict[str, Column]:
    words = F.col("n_words")
    return {
        "symbols": F.col("n_symbols") * 10 > words,
        "exclamations": F.col("n_exclaims") * 5 > words,
        "repeated_lines": F.col("n_dup_lines") * 2 > F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(words * 3, words * 12),
    }


def _measures(texts: pa.Array) -> pa.Array:
    found = [measure(text.as_py()) for text in texts]
    return pa.StructArray.from_arrays(
        [pa.array([row[at] for row in found], pa.int64()) for at in range(len(Measures._fields))],
        list(Measures._fields))


def measured(docs: DataFrame, text_column: str = "text") -> Column:
    """The counts of each whole text, as a struct; NULL counts as empty."""
    return F.arrow_udf(_measures, ", ".join(f"{name} long" for name in Measures._fields))(
        whole_text(text_column))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution with the mean and variance of the hosts' failure rates.

    ``hosts`` has ``documents`` and ``failures``. The variance that small hosts show by chance is
    taken off. Where nothing is left, or there are fewer than two hosts, the prior is worth a
    thousand documents of the usual rate.
    """
    rate = F.col("failures") / F.col("documents")
    row = hosts.agg(F.sum("documents").alias("documents"), F.sum("failures").alias("failures"),
                    F.avg(rate).alias("mean"), F.var_samp(rate).alias("spread"),
                    F.avg(1 / F.col("documents")).alias("chance")).first()
    usual = (row.failures or 0) / max(1, row.documents or 0)
    usual = min(max(usual, 1e-6), 1 - 1e-6)
    spread = (row.spread or 0) - usual * (1 - usual) * (row.chance or 0)
    weight = min(1000.0, usual * (1 - usual) / spread - 1) if spread > 0 else 1000.0
    weight = max(weight, 1.0)
    return usual * weight, (1 - usual) * weight


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    host_column: str = "source", trusted_rate: float = TRUSTED_RATE) -> DataFrame:
    """One row per document: its counts, ``failures`` (names of signs), ``host_rate``,
    ``base_failed`` and ``kept``.

    A document fails for certain with fewer than MIN_WORDS words, or if more than half of its
    words repeat; so do NULL and empty texts. Documents without a host form one host. Repeated
    rows are judged, and counted for their host, as often as they occur.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"),
                       measured(docs, text_column).alias("m")).select("doc_id", "host", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    signs = F.array_compact(F.array(*[F.when(sign, name) for name, sign in _signs().items()]))
    rows = settled(rows.withColumns({"base_failed": failed, "failures": signs}))
    trouble = F.col("base_failed") | (F.size("failures") > 0)
    hosts = settled(rows.groupBy("host").agg(
        F.count("*").alias("documents"), F.sum(trouble.cast("long")).alias("failures")))
    more, less = beta_prior(hosts)
    rates = hosts.select(F.col("host").alias("known_host"), (
        (F.col("failures") + more) / (F.col("documents") + more + less)).alias("host_rate"))
    judged = rows.join(rates, F.col("host").eqNullSafe(F.col("known_host")))
    return judged.withColumn("kept", ~F.col("base_failed") & (
        (F.size("failures") == 0) | (F.col("host_rate") <= trusted_rate))).drop("known_host")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document the counts behind the certain rules and whether it stays."""
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failures", "host_rate")
