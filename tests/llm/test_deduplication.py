"""Exact copies, near copies and repeated passages, each against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import exact_dedup, jobs, near_dedup, repeated_passages
from ledgerline.llm.components import components
from ledgerline.sources.tables import table_path

SCHEMA = "doc_id long, text string, name string, row long, kept boolean, bands int"


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "n", 7, None, 1) for row in rows], SCHEMA)


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


LONG = prose(1, 9000)
ODD_ROWS = [(1, None), (2, ""), (3, "same"), (9, "same"), (4, "same "), (5, LONG), (6, LONG),
            (7, LONG[:-1] + "!"), (8, "é" * 3000), (10, "é" * 3000), (11, "twice"), (11, "twice"),
            (None, "no id"), (None, "same"), (12, " \n "), (13, "\0a"), (14, "a")]


@pytest.mark.parametrize("size", [3, 64, exact_dedup.BLOCK_BYTES])
def test_exact_copies_of_odd_rows(spark, size):
    rows = [row for row in ODD_ROWS if size > 3 or len(row[1] or "") < 5000]
    found = exact_dedup.exact_duplicates(table(spark, rows), block_bytes=size).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[hashlib.sha256((text or "").encode()).hexdigest()].append(doc_id)
    assert len(found) == len(rows)
    assert Counter(row.text_sha256 for row in found if row.kept) == Counter(list(groups))
    for row in found:
        ids = groups[row.text_sha256]
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
        assert row.group_size == len(ids)
        assert not row.kept or row.doc_id == row.keep_id


def test_exact_copies_match_sql(spark, sf_dir):
    documents = duckdb.read_parquet(table_path(sf_dir, "documents"))
    expected = duckdb.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert len(documents) == len(expected)
    assert Counter(map(tuple, jobs.exact_duplicates(spark, sf_dir).collect())) == Counter(expected)


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = "changed"
    return " ".join(words)


def test_near_copies_of_odd_rows(spark):
    base = prose(5)
    rows = [*ODD_ROWS, (20, base), (21, edited(base, 30)), (22, edited(base, 90)),
            (23, base.upper()), (24, prose(6)), (25, edited(base, *range(0, 120, 6)))]
    found = near_dedup.near_duplicates(table(spark, rows)).collect()
    assert len(found) == len(rows)
    groups = defaultdict(set)
    for row in found:
        groups[row.class_id].add(row.doc_id)
    assert groups[20] == {20, 21, 22, 23} and groups[24] == {24} and groups[25] == {25}
    assert groups[1] == {1, 2} and groups[5] == {5, 6, 7} and groups[8] == {8, 10}
    assert groups[12] == {12} and {3, 9} <= groups[3]
    assert sum(row.kept for row in found) == len(groups)


def edited_pairs(pairs=300):
    """Variants of one text that isn't there itself, most alike to a single other one."""
    draw = random.Random(17)
    base = prose(16, 240)
    for at in range(pairs):
        places = draw.sample(range(5, 235), 11)
        yield 2 * at, edited(base, *places[:6])
        yield 2 * at + 1, edited(base, *places)


def similar_groups(rows):
    """The smallest id of each row's group, with every two texts compared."""
    runs = {}
    for at, text in rows:
        words = text.lower().split()
        runs[at] = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    groups = {at: at for at in runs}
    for one, other in combinations(runs, 2):
        shared = len(runs[one] & runs[other])
        if shared >= 0.8 * (len(runs[one]) + len(runs[other]) - shared):
            low, high = sorted((groups[one], groups[other]))
            groups = {at: low if group == high else group for at, group in groups.items()}
    return groups


def test_near_copies_that_are_unlike_the_leaders_of_their_buckets(spark):
    rows = list(edited_pairs())
    found = near_dedup.near_duplicates(table(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in found} == similar_groups(rows)


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    draw = np.random.default_rng(3)
    items = draw.integers(0, 2 ** 63, 60).astype(np.uint64)
    one, other = draw.uniform(0.2, 5, 60), draw.uniform(0.2, 5, 60)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    size = 4000
    a, b = (near_dedup.signature(items, weights, size) for weights in (one, other))
    assert abs((a == b).mean() - expected) < 0.04


def test_short_texts_are_signed_together(monkeypatch):
    texts = ["", "one", " \n ", *(prose(at, 1 + at % 90) for at in range(200)), LONG, "", "a b c d e"]
    alone = [near_dedup._signs(pa.array([text]))[0].as_py() for text in texts]
    throws, throw = [], near_dedup._throw
    monkeypatch.setattr(near_dedup, "_throw", lambda *args: throws.append(1) or throw(*args))
    assert near_dedup._signs(pa.array(texts)).to_pylist() == alone
    assert len(throws) < len(texts) / 2
    assert [len(sign["bands"]) for sign in alone[:3]] == [0, near_dedup.BANDS, 0]


def test_components_of_paths_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    links += [(200, 201), (201, 202), (202, 200), (300, 300)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)},
                     201: 200, 202: 200}


def without_repeats(texts, length=repeated_passages.LENGTH):
    """What is left of each text, and how many bytes and runs went: every run compared."""
    data = [(text or "").encode() for text in texts]
    counts = Counter(d[at:at + length] for d in data for at in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for at in range(len(d) - length + 1):
            if counts[d[at:at + length]] > 1:
                gone[at:at + length] = b"\1" * length
        runs = sum(1 for part in bytes(gone).split(b"\0") if part)
        yield len(d), bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs


def test_repeated_passages_of_odd_rows(spark):
    passage = prose(7, 60)
    texts = [None, "", "short", passage[:199], passage[:200], prose(8) + passage + prose(9),
             passage[40:] + prose(10), prose(11) + passage[:260], "a" * 500, "a" * 199 + "b",
             "xyz" * 300, prose(12) + passage + "é" * 150 + passage, "é" * 120, prose(13), prose(13)]
    expected = dict(enumerate(without_repeats(texts)))
    found = repeated_passages.remove_repeated(table(spark, enumerate(texts))).collect()
    found = {row.doc_id: tuple(row)[1:] for row in found}
    assert {i: (n, bytes(kept), *rest) for i, (n, kept, *rest) in found.items()} == expected


def test_one_passage_in_many_surroundings(spark):
    texts = [f"{prose(at)[:250]}{prose(99)[:320]}{prose(5000 + at)[:250]}" for at in range(300)]
    rows = repeated_passages.remove_repeated(table(spark, enumerate(texts)).repartition(8)).collect()
    expected = list(without_repeats(texts))
    for row in rows:
        assert (row.n_bytes, bytes(row.kept), row.n_removed, row.n_spans) == expected[row.doc_id]


def test_repeated_passages_across_parts_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 300)
    text = (prose(14) + prose(15) + prose(14)).encode()
    whole = repeated_passages.anchors(np.frombuffer(text, np.uint8))
    parts = repeated_passages.text_anchors(text)
    assert whole[2].sum() == parts[2].sum() == len(text) - repeated_passages.LENGTH + 1
    assert set(whole[0]) == set(parts[0])


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_dedup.exact_duplicates(empty).collect() == []
    assert near_dedup.near_duplicates(empty).collect() == []
    assert repeated_passages.remove_repeated(empty).collect() == []


def test_repeated_passages_match_brute_force(spark, sf_dir):
    rows = duckdb.read_parquet(table_path(sf_dir, "documents")).select("doc_id, text").fetchall()
    expected = {i: (n, gone, runs, hashlib.sha256(kept).hexdigest()) for (i, _), (n, kept, gone, runs)
                in zip(rows, without_repeats([text for _, text in rows]))}
    found = jobs.repeated_passages_removed(spark, sf_dir).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected
