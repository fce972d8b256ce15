"""Ordinary headed CSV files, read in parallel even where quoted fields hold line breaks.

Spark cuts large text files into blocks that tasks read side by side. Whether a line break ends a
record depends on all quotes before it, so the quotes of each block are counted first. From the counts
follows for every block whether it begins within quotes, and whether each of its lines is a record, as in
most files. Only the lines of other blocks are joined to records, and only the few records that reach over
the edge of a block are put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

FIELD_OPTIONS = {"quote": '"', "escape": '"', "lineSep": "\n", "multiLine": "true", "nullValue": "",
                 "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
RECORD_SCHEMA = "file string, block long, place int, ended boolean, record string"


def _stored(df: DataFrame) -> DataFrame:
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the files with their block. They are stored, so that all later steps see the same
    blocks; Spark may cut a file otherwise when it reads it again."""
    return _stored(spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")))


def _blocks(lines: DataFrame) -> DataFrame:
    """Of each block: whether it begins (``inside``) and ends (``open``) in quotes, whether all of its lines
    are records (``plain``), and where it starts (``first``). The first block of a file has its ``header``."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # Other lines than those of first blocks stay out of the sort that text in an aggregate needs.
    counts = (lines.select("file", "block", "at", quotes.alias("quotes"),
                           F.when(F.col("block") == 0, F.col("value")).alias("value"))
              .groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.max(F.col("quotes") % 2).alias("odd"),
                                            F.min("at").alias("first"), F.min_by("value", "at").alias("header")))
    total = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    inside = (total - F.col("quotes")) % 2 == 1
    return _stored(counts.select("file", "block", "first", "header", inside.alias("inside"),
                                 (total % 2 == 1).alias("open"), (~inside & (F.col("odd") == 0)).alias("plain")))


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of blocks, without the header that each file begins with.

    ``place`` is NULL for a whole record, 0 for what a block begins with of one that began before, and 1
    for what it holds of one that goes on after it. ``ended`` says whether a record's last line is there.
    """
    names = ["file", "block", "place", "ended", "record"]
    block, inside, waiting, place = None, False, [], None

    def part(ended: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([value], kind) for value, kind in zip(
                (*block, 1 if place is None and not ended else place, ended, "\n".join(waiting)),
                (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()))], names)

    for batch in batches:
        files, blocks = batch["file"].to_pylist(), batch["block"].to_numpy()
        edges = [0, *(at for at in range(1, len(files)) if (files[at], blocks[at]) != (files[at - 1], blocks[at - 1])),
                 len(files)]
        for start, end in zip(edges, edges[1:]):
            if block != (files[start], int(blocks[start])):
                if waiting:
                    yield part(False)
                block, waiting = (files[start], int(blocks[start])), []
                inside = bool(batch["inside"][start].as_py())
                place = 0 if inside else None
                if block[1] == 0:  # The header.
                    start += 1
                    if start == end:
                        continue
            lines = batch["value"].slice(start, end - start)
            quotes = pc.count_substring(lines, '"').to_numpy()
            within = (inside + np.cumsum(quotes)) % 2
            ends = np.flatnonzero(within == 0) + 1
            inside = bool(within[-1])
            if not len(ends):
                waiting += lines.to_pylist()
                continue
            if waiting or place == 0:
                waiting += lines.slice(0, ends[0]).to_pylist()
                yield part(True)
                lines, ends = lines.slice(ends[0]), ends - ends[0]
                waiting, place = [], None
            ends = ends if ends[0] == 0 else np.concatenate([[0], ends])
            records = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines), "\n")
            count = len(records)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block[0]] * count, pa.string()), pa.array([block[1]] * count, pa.int64()),
                 pa.nulls(count, pa.int32()), pa.array([True] * count, pa.bool_()), records], names)
            waiting = lines.slice(ends[-1]).to_pylist()
    if waiting:
        yield part(False)


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """All records of the files, each as text.

    ``blocks`` has one row for each block that Spark's driver plans to read, so it fits in memory as
    the plan does.
    """
    plain = F.broadcast(blocks.filter("plain").select("file", "block", "first"))
    known = F.broadcast(blocks.filter("NOT plain").select("file", "block", "inside"))
    cut = F.broadcast(blocks.filter("inside OR open").select("file", "block", "inside"))
    single = (lines.join(plain, ["file", "block"]).filter("block > 0 OR at > first")
              .select(F.col("value").alias("record")))
    whole = (lines.join(known, ["file", "block"]).select("value", "file", "block", "inside")
             .mapInArrow(_join_lines, RECORD_SCHEMA).filter("place IS NULL"))
    parts = (lines.join(cut, ["file", "block"]).select("value", "file", "block", "inside")
             .mapInArrow(_join_lines, RECORD_SCHEMA).filter("place IS NOT NULL"))
    order = Window.partitionBy("file").orderBy("block", "place")
    number = F.sum(F.col("ended").cast("int")).over(order) - F.col("ended").cast("int")
    joined = (parts.withColumn("number", number).groupBy("file", "number")
              .agg(F.sort_array(F.collect_list(F.struct("block", "place", "record"))).alias("parts"))
              .select(F.array_join(F.col("parts")["record"], "\n").alias("record")))
    return single.unionByName(whole.select("record")).unionByName(joined)


def read_csv(spark: SparkSession, path: str, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """The wanted columns of headed CSV files at ``path``, whatever program wrote them.

    ``columns`` gives a name and a type for each wanted name of the header; a column without a name is
    called ``""``. Fields may be quoted, with quotes in them doubled. Text comes as it is, with line
    breaks, blanks, backslashes and words such as ``NA``. Only an empty field is NULL, and a field that isn't
    of the column's type. Empty lines between records are passed over. All files must have the same
    header, on one line.
    """
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    headers = [row[0] for row in blocks.filter("block = 0").select("header").distinct().collect()]
    if len({header.removesuffix("\r") for header in headers}) != 1:
        raise ValueError(f"{len(headers)} different headers in {path}")
    names = next(csv.reader([headers[0].removeprefix("﻿").removesuffix("\r")]))
    missing = [name for name in columns if name not in names]
    if missing:
        raise ValueError(f"columns {missing} are missing in {path}")
    record = F.regexp_replace("record", "\r$", "")
    fields = ", ".join(f"f{at} string" for at in range(len(names)))
    rows = (_records(lines, blocks).filter(~F.col("record").isin("", "\r"))
            .select(F.from_csv(record, fields, FIELD_OPTIONS).alias("row")))
    return rows.select(*[
        F.nullif(F.col(f"row.f{names.index(name)}"), F.lit("")).try_cast(kind).alias(column)
        for name, (column, kind) in columns.items()])
