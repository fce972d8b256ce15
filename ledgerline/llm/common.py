"""Helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so row numbers handed out before stay the same, and a lost
    executor costs no recomputation.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def short_lived_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job of many ``settled`` steps: each query that it runs removes its shuffle files when it ends.

    Otherwise they stay until Java's garbage collector finds them unused, and fill the disks with what
    the stored results make superfluous. The session's own setting holds again afterwards.
    """
    @wraps(job)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        conf = docs.sparkSession.conf
        before = conf.get(SHUFFLE_CLEANUP, "false")
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            return job(docs, *args, **kwargs)
        finally:
            conf.set(SHUFFLE_CLEANUP, before)
    return run


def whole_text(column: str | Column) -> Column:
    """The text of a document; NULL counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def text_key(column: str | Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8."""
    return F.sha2(whole_text(column).cast("binary"), 256)


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``size`` bytes, to bound the memory of a task."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def array_slices(*columns: pa.Array, size: int = 4 << 20) -> Iterator[tuple[pa.Array, ...]]:
    """Cut the columns of a batch into slices of about ``size`` bytes."""
    rows = max(1, len(columns[0]) * size // max(1, sum(column.nbytes for column in columns)))
    for start in range(0, len(columns[0]), rows):
        yield tuple(column.slice(start, rows) for column in columns)


def lists(values, offsets, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
