"""CSV files of other programs, cut into blocks at any place."""

from __future__ import annotations

import csv
import random

import pytest

from ledgerline.sources import csv_files
from ledgerline.sources.csv_files import read_csv

COLUMNS = {"": ("row_id", "long"), "код": ("code", "string"), "note": ("note", "string"), "n": ("n", "double")}
TEXTS = ["0210", "", " a ", "\\", "\\N", "NA", "null", "a,b", 'say "hi"', '"', '""', "\n", "\r\n", "a\rb", "\n\n\n",
         'x"\n"y\n', "é́ 日本", "'", "#c", "\t", 'ends \\"', "long\n" * 40]


def write(path, rows, end, header=("", "код", "extra", "note", "n")):
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=end)
        writer.writerow(header)
        writer.writerows(rows)


@pytest.mark.parametrize("block", [37, 211, 1 << 20])
def test_every_text_survives(spark, scratch_dir, block):
    rng = random.Random(block)
    rows = [(at, rng.choice(TEXTS), "x", rng.choice(TEXTS), rng.choice(["1.5", "", "abc"])) for at in range(300)]
    write(f"{scratch_dir}/a.csv", rows[:200], "\r\n")
    write(f"{scratch_dir}/b.csv", rows[200:], "\n")
    old = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in old:
        spark.conf.set(name, str(block))
    try:
        found = sorted(map(tuple, read_csv(spark, scratch_dir, COLUMNS).collect()))
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert found == [(at, code or None, note or None, 1.5 if n == "1.5" else None) for at, code, _, note, n in rows]


def test_only_blocks_with_line_breaks_in_quotes_are_joined(spark, scratch_dir, monkeypatch):
    write(f"{scratch_dir}/a.csv", [(at, "a,b", "", 'say "hi"', at) for at in range(50)], "\r\n")

    def refuse(batches):
        for _ in batches:
            raise AssertionError("these lines are records already")
        yield from ()

    monkeypatch.setattr(csv_files, "_join_lines", refuse)
    found = sorted(map(tuple, read_csv(spark, scratch_dir, COLUMNS).collect()))
    assert found == [(at, "a,b", 'say "hi"', float(at)) for at in range(50)]


def test_headers_must_agree(spark, scratch_dir):
    write(f"{scratch_dir}/a.csv", [], "\n")
    assert read_csv(spark, scratch_dir, COLUMNS).collect() == []
    write(f"{scratch_dir}/a.csv", [("", "код", "extra", "note", "n")], "\n")
    assert [tuple(row) for row in read_csv(spark, scratch_dir, COLUMNS).collect()] == [(None, "код", "note", None)]
    with pytest.raises(ValueError, match="missing"):
        read_csv(spark, scratch_dir, {"other": ("other", "string")})
    write(f"{scratch_dir}/b.csv", [], "\n", ("", "note", "extra", "код", "n"))
    with pytest.raises(ValueError, match="headers"):
        read_csv(spark, scratch_dir, COLUMNS)
