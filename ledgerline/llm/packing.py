"""Packing of tokenized documents into training sequences by Karmarkar-Karp differencing.

A document longer than a sequence fills whole sequences first; its rest, like every shorter
document, is cut into pieces of a moderate length and what is left. The pieces of some hundred sequences at a
time are then dealt out: every piece starts as a partial partition with one filled window, and the
two partial partitions with the largest imbalance are merged again and again, the fullest windows
of one with the emptiest of the other. The windows end up nearly equal. If one holds more than
fits, the pieces are dealt again over one window more.

Each task packs what it reads, so no document is shuffled, and memory is bounded by the number
of windows in a round and the longest text.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.common import slices, whole_text

SEQUENCE_TOKENS = 2048
PIECE_TOKENS = 512
WINDOWS = 256
END_ID = 1
CACHED_WORDS = 250_000


def deal(lengths: list[int], windows: int) -> list[tuple[int, list[int]]]:
    """``lengths`` dealt over at most ``windows`` windows: the sum and the indexes of each.

    A partial partition lists its filled windows from the fullest; the others are empty.
    """
    heap = [(-length, index, [(length, [index])]) for index, length in enumerate(lengths)]
    heapq.heapify(heap)
    for number in range(len(lengths), 2 * len(lengths) - 1):
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        free, open_ = windows - len(other), windows - len(one)
        merged = one[:free] + other[:open_] + [
            (a + b, x + y) for (a, x), (b, y) in zip(one[free:], reversed(other[open_:]))]
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], number, merged))
    return heap[0][2] if heap else []


def fill(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` in as few near-equal windows as differencing finds to fit."""
    windows = max(1, -(-sum(lengths) // capacity))
    while (dealt := deal(lengths, windows)) and dealt[0][0] > capacity:
        windows += 1
    return [indexes for _, indexes in dealt]


def cut(tokens: int, capacity: int, piece: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: whole sequences, then pieces and a rest."""
    full = tokens // capacity * capacity
    edges = [*range(0, full, capacity), *range(full, tokens, piece), tokens]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


# What the tokenizer splits a lowercase ASCII word into.
PLAIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

# The vocabulary writes bytes as characters: visible ones of Latin-1 as themselves, the others, in
# order, from code point 256.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + at for at, byte in enumerate(HIDDEN)}
LAST_LATIN = "\u024f"


def _stays_letter(letter: str) -> bool:
    """Whether the tokenizer's normaliser leaves a letter at the end. Some letters become a plain one
    and a mark, and the tokenizer joins a mark with the punctuation behind it."""
    return normalize("NFC", letter.lower())[-1:].isalpha()


class WordIds(dict):
    """Ids of words as little-endian 32-bit integers. The tokenizer drops spaces and treats what
    stands between them separately, so each distinct word is encoded once. A full cache becomes
    the old one, from which words that occur again move to the new one. Words of printable ASCII are
    made up of their parts, and Latin letters are one part; other words, and those that may name
    a special token, go through all of the tokenizer's steps."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.old: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.old = dict(self)
            self.clear()
        ids = self.old.pop(word, None)
        if ids is None:
            ids = self._encode_word(word)
        self[word] = ids
        return ids

    def _encode_word(self, word: str) -> bytes:
        letters = word.rstrip(".,!?;:")
        if letters != word and _stays_letter(letters[-1:]):
            return self[letters] + self[word[len(letters):]]
        lower = word.lower()
        if lower.isalpha() and max(lower) <= LAST_LATIN:
            return self._merge(lower.encode().decode("latin-1").translate(BYTE_LETTERS))
        if not word.isascii() or not word.isprintable() or "<|" in word:
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        parts = PLAIN_PARTS.findall(lower)
        return self._merge(word) if parts == [word] else b"".join(map(self.__getitem__, parts))

    def _merge(self, part: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(part)]).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One cache of words for all tasks of a Python worker."""
    return WordIds(path)


def pack_documents(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = SEQUENCE_TOKENS,
                   piece: int = PIECE_TOKENS, windows: int = WINDOWS) -> DataFrame:
    """One row per piece of a document with its place in a training sequence.

    Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the
    sequence, from 0 without gaps). Each document ends with ``END_ID``, so a NULL or empty text
    is one piece of one token. Repeated rows are packed as often as they occur. The numbering of
    sequences depends on how the input is partitioned. No column but the two named is read.
    """
    chosen = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    id_type = to_arrow_type(chosen.schema["doc_id"].dataType)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_path)
        end = array("I", [END_ID]).tobytes()
        sequence = TaskContext.get().partitionId() << 33
        whole: list[tuple] = []
        waiting: list[tuple] = []
        held = 0

        def placed(groups: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in groups:
                offset = 0
                for row in pieces:
                    rows.append((*row, sequence, offset))
                    offset += row[2]
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        for batch in slices(batches):
            for key, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py()) + end
                total = len(ids) // 4
                for start, length in cut(total, capacity, piece):
                    row = (key, start, length, ids[4 * start:4 * (start + length)], total)
                    if length == capacity:
                        whole.append(row)
                    else:
                        waiting.append(row)
                        held += length
                    if len(whole) >= windows:
                        yield placed([[row] for row in whole])
                        whole = []
                    if held >= windows * capacity:
                        yield placed([[waiting[i] for i in window]
                                      for window in fill([r[2] for r in waiting], capacity)])
                        waiting, held = [], 0
        rest = [[row] for row in whole] + [
            [waiting[i] for i in window] for window in fill([r[2] for r in waiting], capacity)]
        if rest:
            yield placed(rest)

    id_name = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(pack, f"doc_id {id_name}, start long, length long, ids binary, "
                                   "doc_tokens long, sequence_id long, offset long")


def packed_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The pieces of all documents with a CRC-32 of their ids instead of the ids."""
    return pack_documents(docs, tokenizer_path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
