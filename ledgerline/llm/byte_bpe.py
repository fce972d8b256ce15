"""Byte-level BPE encoding and decoding with a local rank file."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lists, whole_text

# How the vocabulary's texts are split before their bytes are merged.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# A long text is cut where a letter or digit meets a space or line break: a match of the split
# pattern never spans such a place, nor depends on what lies beyond it.
SAFE_CUT = regex.compile(r"[\p{L}\p{N}](?=[ \n])")
PART_CHARS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The merge ranks of a .tiktoken file: a token in base64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path),
                             special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut at safe places, each at the first one after ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text",
                 ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, without special tokens.

    NULL and empty texts give an empty list. ``ranks_path`` is read on the executors, each of
    which must have the file. An existing column of that name is replaced.
    """
    @F.arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks_path)
        for texts in columns:
            found = [np.concatenate([encoding.encode_to_numpy(part, disallowed_special=())
                                     for part in parts(text.as_py())]) for text in texts]
            ids = np.concatenate([np.empty(0, np.uint32), *found]).astype(np.int32)
            yield lists(ids, list(accumulate(map(len, found), initial=0)), pa.int32())

    return docs.withColumn(ids_column, encode(whole_text(text_column)))


def decode_ids(docs: DataFrame, ranks_path: str, ids_column: str = "token_ids",
               bytes_column: str = "decoded") -> DataFrame:
    """``docs`` with the raw bytes that each list of token ids stands for.

    Bytes rather than text, since a cut list of ids may end inside a character. A NULL list
    gives no bytes; an id that the vocabulary lacks is an error.
    """
    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = _encoding(ranks_path)
        for ids in columns:
            yield pa.array([encoding.decode_bytes(row.values.to_numpy()) if row.is_valid else b""
                            for row in ids], pa.binary())

    return docs.withColumn(bytes_column, decode(F.col(ids_column)))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of the decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks_path)
    return decode_ids(encoded, ranks_path).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
