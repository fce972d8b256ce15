"""Removal of long passages that occur more than once, by sorting suffixes.

A suffix starts at every byte, and a byte goes if it lies in a run of ``LENGTH`` bytes that also
starts elsewhere, so suffixes need to be compared over ``LENGTH`` bytes only. They travel in
groups: the suffixes whose first ``LENGTH`` bytes have the same smallest n-gram, the anchor, at
the same place are neighbours in the text and share one row. Equal runs have equal anchors, so

1. anchors are counted over the corpus, and suffixes with a unique one are left out for good;
2. the others are range-partitioned by their leading key, the anchor, with splitters that Spark
   samples. All suffixes of one anchor lie between two splitters, so none has an equal beyond the
   boundary of its bucket;
3. each bucket is sorted by multikey quicksort, eight bytes at a time: suffixes that agree so far
   are split by their next bytes, and one that is alone is settled.

Equal rows that one task reads are settled there and send a single row on, so a passage that a
third of all documents share reaches its bucket about once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import settled, slices, whole_text

LENGTH = 200
GRAM = 40
PART_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` as one number, a view."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def anchors(data: np.ndarray) -> np.ndarray:
    """Groups of neighbouring suffixes with one anchor, as four rows: hash of the anchor, first
    suffix, number of suffixes, and place of the anchor after the first suffix.

    The smallest hash wins, and of equal ones the leftmost, which depends on nothing but the
    ``LENGTH`` bytes of a suffix.
    """
    if len(data) < LENGTH:
        return np.empty((4, 0), np.int64)
    words = _words(data)
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for at in range(0, GRAM, 8):
        grams = (grams ^ words[at:at + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    least = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    size = len(data) - LENGTH + 1
    least = np.minimum(least[:size], least[width - span:width - span + size])
    places = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    return np.stack([grams[places[first]].view(np.int64), first, np.diff(first, append=size),
                     places[first] - first])


def text_anchors(text: bytes) -> np.ndarray:
    """``anchors`` of a whole text, found part by part; parts share all but one byte of a run."""
    found = []
    for start in range(0, max(1, len(text) - LENGTH + 1), PART_BYTES):
        part = np.frombuffer(text, np.uint8)[start:start + PART_BYTES + LENGTH - 1]
        found.append(anchors(part))
        found[-1][1] += start
    return np.concatenate(found, axis=1)


def repeated(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``LENGTH`` bytes with another one of their group."""
    words = _words(data)
    active = np.argsort(groups, kind="stable")
    label = groups[active]
    for depth in range(0, LENGTH, 8):
        key = words[starts[active] + min(depth, LENGTH - 8)]
        same = label[1:] == label[:-1]
        label = np.concatenate([[0], np.cumsum(~same)]) if len(label) else label
        split = np.zeros(len(label) and label[-1] + 1, bool)
        split[label[1:][same & (key[1:] != key[:-1])]] = True
        mixed = np.flatnonzero(split[label])
        order = mixed[np.lexsort((key[mixed], label[mixed]))]
        active[mixed], key[mixed] = active[order], key[order]
        edge = np.ones(len(label) + 1, bool)
        edge[1:-1] = (label[1:] != label[:-1]) | (key[1:] != key[:-1])
        label = np.cumsum(edge[:-1])
        alone = edge[:-1] & edge[1:]
        active, label = active[~alone], label[~alone]
    found = np.zeros(len(starts), bool)
    found[active] = True
    return found


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


def _sort_bucket(rows: list[tuple]) -> Iterator[tuple]:
    """Spans of repeated bytes in rows of (doc_id, print, gram, place, start, part, sure)."""
    parts: dict[tuple, int] = {}
    copies: list[int] = []
    own = []
    for _, _, gram, place, _, part, sure in rows:
        at = parts.setdefault((gram, place, part), len(parts))
        if at == len(copies):
            copies.append(0)
        copies[at] += 1 + sure
        own.append(at)
    kinds: dict[int, int] = {}
    for gram, _, _ in parts:
        kinds[gram] = kinds.get(gram, 0) + 1
    open_ = [(at, key) for at, key in enumerate(parts) if copies[at] < 2 and kinds[key[0]] > 1]
    spans: dict[int, list[tuple[int, int]]] = {}
    if open_:
        wanted = {key[0] for _, key in open_}
        chosen = [(at, key) for at, key in enumerate(parts) if key[0] in wanted]
        sizes = np.array([len(part) for _, (_, _, part) in chosen])
        data = np.frombuffer(b"".join(part for _, (_, _, part) in chosen), np.uint8)
        counts = sizes - LENGTH + 1
        ends = np.cumsum(counts)
        inner = np.arange(ends[-1]) - np.repeat(ends - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
        names = {gram: at for at, gram in enumerate(wanted)}
        groups = np.repeat([names[gram] for _, (gram, _, _) in chosen], counts) * (4 * LENGTH) + (
            np.repeat([place for _, (_, place, _) in chosen], counts) - inner)
        flags = repeated(data, starts, groups)
        for (at, _), end, count in zip(chosen, ends, counts):
            spans[at] = _runs(flags[end - count:end])
    for (doc_id, text_print, _, _, start, part, _), at in zip(rows, own):
        whole = [(0, len(part) - LENGTH)] if copies[at] > 1 else spans.get(at, ())
        for first, last in whole:
            yield doc_id, text_print, start + first, start + last + LENGTH


ROW = ["doc_id", "print", "gram", "place", "start", "stop", "part", "sure"]


def _batch(columns: dict[str, tuple[pa.DataType, object]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for kind, values in columns.values()],
                                      list(columns))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        grams = [text_anchors(text.as_buffer().to_pybytes())[0] for text in batch["text"]]
        if grams:
            values, counts = np.unique(np.concatenate(grams), return_counts=True)
            yield _batch({"gram": (pa.int64(), values), "times": (pa.int64(), counts)})


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [text_anchors(text.as_buffer().to_pybytes()) for text in batch["text"]]
        rows = np.repeat(np.arange(len(found)), [x.shape[1] for x in found])
        table = np.concatenate([np.empty((4, 0), np.int64), *found], axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows)), batch["print"].take(pa.array(rows)),
             *(pa.array(column) for column in table)],
            ["doc_id", "print", "gram", "start", "suffixes", "place"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each group of suffixes. Of equal ones in a batch, one goes on as ``sure``; the
    others are settled and only name their span."""
    for batch in slices(batches, 32 << 20):
        seen: dict[tuple, int] = {}
        rows: list[list] = []
        groups = batch["groups"]
        fields = groups.flatten()
        fields = np.stack([fields.field(name).to_numpy(zero_copy_only=False)
                           for name in ("gram", "start", "suffixes", "place")])
        ends = np.cumsum(groups.value_lengths().to_numpy(zero_copy_only=False))
        at = 0
        for doc_id, text_print, text, end in zip(batch["doc_id"].to_pylist(),
                                                 batch["print"].to_pylist(), batch["text"], ends):
            data = text.as_buffer().to_pybytes()
            for gram, start, suffixes, place in zip(*fields[:, at:end].tolist()):
                stop = start + suffixes + LENGTH - 1
                part = data[start:stop]
                first = seen.setdefault((gram, place, part), len(rows))
                if first == len(rows):
                    rows.append([doc_id, text_print, gram, place, start, stop, part, False])
                else:
                    rows[first][-1] = True
                    rows.append([doc_id, text_print, text_print ^ start, 0, start, stop, None, True])
            at = end
        columns = list(zip(*rows)) or [[]] * len(ROW)
        kinds = [batch.schema.field("doc_id").type, *[pa.int64()] * 5, pa.binary(), pa.bool_()]
        yield _batch(dict(zip(ROW, zip(kinds, columns))))


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of a bucket, as many anchors at a time as fit ``BUCKET_BYTES``."""
    held: list[tuple] = []
    size = 0

    def spans(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*_sort_bucket(rows))) or [[]] * 4
        return _batch(dict(zip(["doc_id", "print", "start", "stop"],
                               zip([kind, *[pa.int64()] * 3], columns))))

    kind = pa.null()
    for batch in batches:
        kind = batch.schema.field("doc_id").type
        settled_here = batch.filter(pa.compute.is_null(batch["part"]))
        yield settled_here.select(["doc_id", "print", "start", "stop"])
        rest = batch.filter(pa.compute.is_valid(batch["part"]))
        names = ["doc_id", "print", "gram", "place", "start", "part", "sure"]
        for row in zip(*(rest[name].to_pylist() for name in names)):
            if size > BUCKET_BYTES and row[2] != held[-1][2]:
                yield spans(held, kind)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
    if held:
        yield spans(held, kind)


def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        data, kept, end, removed, runs = text.as_buffer().to_pybytes(), [], 0, 0, 0
        stop = -1
        for span in sorted((s["start"], s["stop"]) for s in found.as_py() or ()):
            if span[0] > stop:
                kept.append(data[end:span[0]])
                runs += 1
                removed += span[1] - span[0]
            else:
                removed += max(0, span[1] - stop)
            stop = end = max(stop, span[1])
        kept.append(data[end:])
        rows.append((b"".join(kept), removed, runs))
    kept, removed, runs = zip(*rows) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
        ["kept", "n_removed", "n_spans"])


def _same(one: DataFrame, other: DataFrame) -> Column:
    return one["doc_id"].eqNullSafe(other["doc_id"]) & (one["print"] == other["print"])


def remove_repeated(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document without the passages that occur more than once in the corpus.

    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, ``kept`` (the remaining bytes, which may
    begin or end inside a character), ``n_removed`` and ``n_spans`` (runs of removed bytes). A
    byte goes if it lies in ``LENGTH`` bytes that also start anywhere else, in the same document
    or another. Texts that are NULL or shorter lose nothing. A repeated row is another document.
    Columns other than the two named are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    source = source.withColumn("print", F.xxhash64("text"))
    key = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, print long"
    times = source.select("text").mapInArrow(_count, "gram long, times long")
    shared = settled(times.groupBy("gram").agg(F.sum("times").alias("times"))
                     .filter("times > 1").select("gram"))
    groups = (source.mapInArrow(_list, f"{key}, gram long, start long, suffixes long, place long")
              .join(shared, "gram", "left_semi").groupBy("doc_id", "print")
              .agg(F.collect_set(F.struct("gram", "start", "suffixes", "place")).alias("groups")))
    parts = source.join(groups, _same(source, groups)).select(
        source["doc_id"], source["print"], "text", "groups").mapInArrow(
        _cut_out, f"{key}, gram long, place long, start long, stop long, part binary, sure boolean")
    spans = parts.repartitionByRange("gram").sortWithinPartitions("gram").mapInArrow(
        _sort, f"{key}, start long, stop long").groupBy("doc_id", "print").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"))
    remove = F.arrow_udf(_remove, "kept binary, n_removed long, n_spans long")
    return source.join(spans, _same(source, spans), "left").select(
        source["doc_id"], F.octet_length("text").cast("long").alias("n_bytes"),
        remove("text", "spans").alias("found")).select("doc_id", "n_bytes", "found.*")


def removal_report(docs: DataFrame) -> DataFrame:
    """Per document the bytes removed and a digest of those that remain."""
    return remove_repeated(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
