"""A stream's table across writes that stop at any point."""

from __future__ import annotations

import os
import re
import shutil

import pytest
from pyspark.sql.types import StructType

from ledgerline.streaming.keyed_table import KeyedTable, in_parts

SCHEMA = StructType().add("name", "string").add("amount", "long").add("year", "integer").add("month", "integer")


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def held(table):
    return sorted(map(tuple, table.read().collect()))


@pytest.fixture
def table(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/table", SCHEMA, ("year", "month"))
    table.create()
    assert held(table) == []
    table.upsert(rows(spark, ("a", 1, 2023, 1), ("b", 2, 2023, 1), ("a", 3, 2023, 2), (None, 4, 2022, 12)),
                 ("name", "year", "month"))
    return table


OLD = [("a", 1, 2023, 1), ("a", 3, 2023, 2), ("b", 2, 2023, 1)]
KEYS = ("name", "year", "month")


def test_upsert_replaces_keys_and_keeps_the_rest(spark, table):
    table.create()
    for amount in (5, 6, 7):
        assert sorted(table.upsert(rows(spark, ("a", amount, 2023, 1), (None, amount, 2022, 12)), KEYS)) == [
            "2022/12", "2023/1"]
        assert sorted(map(str, table.read().collect())) == sorted(map(str, rows(
            spark, (None, amount, 2022, 12), ("a", amount, 2023, 1), ("a", 3, 2023, 2),
            ("b", 2, 2023, 1)).collect()))
    assert table.upsert(rows(spark), KEYS) == []
    copies = {name for part in os.walk(table.rows_path) for name in part[1] if name.startswith("copy=")}
    assert copies == {"copy=0", "copy=1"}


@pytest.mark.parametrize("stop", ["before the rows", "within the rows", "before the list", "within the list"])
def test_stopped_write_leaves_the_old_rows(spark, table, monkeypatch, stop):
    class Stopped(Exception):
        pass

    write = KeyedTable._overwrite

    def overwrite(frame, path, parts):
        target = table.rows_path if stop.endswith("rows") else table.list_path
        if path != target:
            return write(frame, path, parts)
        if stop.startswith("within"):
            # Spark removes the old folder just before it moves the new one in.
            write(frame, path, parts)
            for values in frame.select(*parts).distinct().collect():
                shutil.rmtree("/".join([path, *(f"{part}={value}" for part, value in zip(parts, values))]))
        raise Stopped

    new = rows(spark, ("a", 9, 2023, 1), ("c", 9, 2023, 2), ("d", 1, 2024, 1))
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_overwrite", staticmethod(overwrite))
        with pytest.raises(Stopped):
            table.upsert(new, KEYS)
    assert [row for row in map(tuple, table.read().collect()) if row[0] is None] == [(None, 4, 2022, 12)]
    assert sorted(tuple(row) for row in table.read().collect() if row[0]) == OLD
    table.upsert(new, KEYS)
    assert sorted(tuple(row) for row in table.read().collect() if row[0]) == [
        ("a", 3, 2023, 2), ("a", 9, 2023, 1), ("b", 2, 2023, 1), ("c", 9, 2023, 2), ("d", 1, 2024, 1)]


def test_a_small_part_is_one_file(spark, table):
    new = spark.range(400).selectExpr("string(id) AS name", "id AS amount", "2024 AS year", "int(id % 4) AS month")
    table.upsert(new.repartition(8, "name"), KEYS)
    files = [[file for file in names if file.endswith(".parquet")]
             for folder, _, names in os.walk(table.rows_path) if "year=2024/month=" in folder]
    assert [len(names) for names in files] == [1] * 4
    assert table.read().filter("year = 2024").count() == 400


def test_only_the_touched_parts_are_read(spark, table):
    plan = table.read(["2023/2"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[\(?concat_ws", plan) and "DataFilters: []" in plan
    assert in_parts(table.read(), ("year", "month"), ["2023/2"]).count() == 1
