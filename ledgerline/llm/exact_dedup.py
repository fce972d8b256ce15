"""Exact deduplication by naming blocks.

Every text is cut into blocks of a fixed number of bytes. The distinct blocks of the corpus are
sorted and each gets an integer name. Neighbouring names are then paired, the distinct pairs are
named in the same way, and so on until one name is left for each text. Two texts of equally many
blocks have the same last name exactly when they are equal, byte for byte.

A block travels once, to be told from the others; all later steps move integers. Copies meet as
partial aggregates, so a text that makes up a third of the corpus is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import settled, short_lived_shuffles, text_key, whole_text

BLOCK_BYTES = 4096

# What exact_duplicates returns for documents whose doc_ids are unique, in DuckDB's dialect.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _blocks(text: Column, size: int) -> Column:
    data = text.cast("binary")
    last = F.greatest(F.lit(0), F.floor((F.octet_length(text) - 1) / F.lit(size))).cast("int")
    return F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substr(data, i * F.lit(size) + 1, F.lit(size)))


def _prints(block: Column, salt: int) -> Column:
    return F.struct(F.xxhash64(block).alias("a"), F.xxhash64(F.lit(salt), block).alias("b"))


def _numbered(distinct: DataFrame, keys: list[str], keep: list[str]) -> DataFrame:
    """Sorted rows with integer names that follow the order within each partition."""
    return settled(distinct.sortWithinPartitions(*keys)
                   .select(*keep, F.monotonically_increasing_id().alias("name")))


def _block_names(texts: DataFrame, size: int) -> tuple[int, DataFrame]:
    """A name for each distinct block, found by a pair of 64-bit hashes of the block.

    The blocks themselves are told apart by their bytes. Should two of them share both hashes,
    everything is named again with another salt, so a name never stands for two blocks.
    """
    salt = 0
    while True:
        salt += 1
        blocks = texts.select(F.explode(_blocks(F.col("text"), size)).alias("block"))
        distinct = blocks.select(_prints(F.col("block"), salt).alias("print"), "block").distinct()
        names = _numbered(distinct, ["print", "block"], ["print"])
        if names.groupBy("print").count().filter("count > 1").isEmpty():
            return salt, names


def name_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document with the name of its text.

    Returns ``row`` (a number of the row), ``doc_id``, ``text_sha256``, ``blocks`` and ``name``.
    (blocks, name) is the same for two rows exactly when their texts are equal. NULL counts as
    the empty text, which is one empty block. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    salt, names = _block_names(texts, block_bytes)
    rows = settled(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        text_key("text").alias("text_sha256"),
        F.transform(_blocks(F.col("text"), block_bytes),
                    lambda block: _prints(block, salt)).alias("prints")))
    named = (rows.select("row", F.size("prints").alias("blocks"), F.posexplode("prints").alias("at", "print"))
             .join(names, "print").select("row", "blocks", "at", "name"))
    longest = rows.agg(F.max(F.size("prints"))).first()[0] or 1
    done = named.filter("blocks = 1")
    width = 1
    named = named.filter("blocks > 1")
    while width < longest:
        width *= 2
        even = F.col("at") % 2 == 0
        pairs = settled(named.groupBy("row", "blocks", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right")))
        names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"],
                          ["left", "right"])
        named = pairs.join(names, ["left", "right"]).select("row", "blocks", "at", "name")
        done = done.unionByName(named.filter(F.col("blocks") <= width))
        named = named.filter(F.col("blocks") > width)
    return (rows.select("row", "doc_id", "text_sha256")
            .join(done.select("row", "blocks", "name"), "row"))


@short_lived_shuffles
def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document the one that stays of all documents with an equal text.

    Returns ``doc_id``, ``keep_id`` (the largest doc_id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256``, one row per input row. Rows that repeat a doc_id and its text
    are copies as well: one of them stays. A NULL doc_id stays only where all doc_ids of the
    group are NULL. Columns other than the two named are not read.
    """
    rows = settled(name_texts(docs, id_column, text_column, block_bytes))
    groups = settled(rows.groupBy("blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")))
    return rows.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
