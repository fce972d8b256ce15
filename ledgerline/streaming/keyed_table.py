"""A partitioned table that a stream keeps up to date, and that a stop at any moment leaves whole.

Each part (such as a month) has room for two copies. New rows of a part are written over the copy
that isn't in use. Then a small list that names the current copy of every part is written, as one file,
over the older one of two such lists. Until that file appears, readers see the old rows of all parts that
the write touches, and afterwards the new ones. Nothing that is current is ever overwritten, so a write
that stopped half-way can simply run again, and the table takes up no more than twice its size.

A streaming aggregation in update mode emits, per micro-batch, the new value of every key that
changed. ``upsert`` puts these values in place of the old ones, or merges them by a rule of its caller. They are totals, not differences, so a
batch that is replayed after a failure or a restart leaves the same table.

The parts that a batch touches are few, and named in the filter of the scan. So only these are read,
however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LIST_SCHEMA = "number long, part string, copy int, slot int"


def _part_name(parts: Sequence[str]) -> Column:
    return F.concat_ws("/", *[F.coalesce(F.col(part).cast("string"), F.lit("")) for part in parts])


def part_names(rows: DataFrame, parts: Sequence[str]) -> list[str]:
    """The names of the parts that ``rows`` belong to. There are no more than the table has parts."""
    return [row[0] for row in rows.select(_part_name(parts)).distinct().collect()]


def in_parts(table: DataFrame, parts: Sequence[str], names: Collection[str]) -> DataFrame:
    """The rows of the named parts. Spark reads no folder of another part."""
    return table.filter(_part_name(parts).isin(list(names)))


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, cut by ``parts``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, parts: Sequence[str]):
        self.spark, self.schema, self.parts = spark, schema, list(parts)
        self.rows_path, self.list_path = f"{path}/rows", f"{path}/current"

    def create(self) -> None:
        """Make an empty table, unless there is one."""
        rows = self.spark.createDataFrame([], self.schema).withColumn("copy", F.lit(0))
        rows.write.mode("ignore").partitionBy("copy", *self.parts).parquet(self.rows_path)
        (self.spark.createDataFrame([], LIST_SCHEMA).write.mode("ignore").partitionBy("slot")
         .parquet(self.list_path))

    def _current(self) -> tuple[int, dict[str, int]]:
        """The number of the last complete list and the copy that it names for each part."""
        rows = self.spark.read.schema(LIST_SCHEMA).parquet(self.list_path).collect()
        last = max((row.number for row in rows), default=0)
        return last, {row.part: row.copy for row in rows if row.number == last}

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema]).add("copy", "integer")).parquet(self.rows_path)

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """The current rows, of the named parts alone if ``only`` is given."""
        _, copies = self._current()
        names = [f"{copy}/{part}" for part, copy in copies.items() if only is None or part in only]
        return in_parts(self._stored(), ["copy", *self.parts], names).select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame, names: Collection[str]) -> None:
        """Put ``rows`` in place of all rows of the named parts. Each of these must have a row."""
        last, copies = self._current()
        fresh = {name: 1 - copies.get(name, 1) for name in names}
        second = [name for name, copy in fresh.items() if copy]
        copy = F.when(_part_name(self.parts).isin(second), 1).otherwise(0) if second else F.lit(0)
        # Bring the rows of a part together first. Otherwise every task writes a file into every part.
        together = rows.withColumn("copy", copy).hint("rebalance", *map(F.col, self.parts))
        self._overwrite(together, self.rows_path, ["copy", *self.parts])
        self._switch(last + 1, copies | fresh)

    def _switch(self, number: int, copies: dict[str, int]) -> None:
        """Make ``copies`` current, in the place of the list before the last one."""
        rows = [(number, part, copy, number % 2) for part, copy in copies.items()]
        self._overwrite(self.spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1), self.list_path, ["slot"])

    @staticmethod
    def _overwrite(rows: DataFrame, path: str, parts: Sequence[str]) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*parts).parquet(path))

    def upsert(self, batch: DataFrame, keys: Sequence[str] = (),
               merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> list[str]:
        """Put the rows of ``batch`` in place of those with the same ``keys``. Returns the parts touched.

        Instead of ``keys``, ``merge`` may make the new rows of these parts from the old ones and ``batch``.
        """
        names = part_names(batch, self.parts)
        if names and merge:
            self.replace(merge(self.read(names), batch), names)
        elif names:
            old = self.read(names)
            same = reduce(Column.__and__, [old[key].eqNullSafe(batch[key]) for key in keys])
            kept = old.join(batch.select(*keys), same, "left_anti")
            self.replace(kept.unionByName(batch), names)
        return names
