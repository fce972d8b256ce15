"""The tree of conversation beginnings, license signatures and fill-in-the-middle texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.llm import conversation_trie, fill_in_middle, license_scan
from ledgerline.llm.license_rules import GROUPS

DOCS = "doc_id long, text string, form string, n string, digest double, matches int"


def table(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(at, text, "x", "y", 1.0, 2) for at, text in enumerate(texts)], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_nodes(conversations):
    """All nodes of ``{conv_id: ((role, text), ...)}``, each computed from the whole input."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conversation)
    rows = []
    for node, through in members.items():
        below = [other for other in members if other[:len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(
            len(more) == len(other) + 1 and more[:-1] == other for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = sorted(c for c in through if conversations[c] == node)
        rows.append((min(through), len(node), min(members[node[:-1]]) if node else None, len(through),
                     len(children), len(leaves), saved, sha(",".join(map(str, ends)))))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("trie_turns", [1, conversation_trie.TRIE_TURNS])
def test_tree_equals_brute_force(spark, monkeypatch, trie_turns):
    monkeypatch.setattr(conversation_trie, "TRIE_TURNS", trie_turns)
    rng = random.Random(5)  # The turns are made up for the test.
    conversations = {at: tuple((rng.choice(["user", ""]), rng.choice(["", "é", "hello"]))
                               for _ in range(rng.choice([1, 2, 5, 6]))) for at in range(0, 240, 2)}
    conversations |= {at: (("user", "hello"),) * 9 for at in range(1, 60, 2)}
    conversations[777] = tuple(("user", str(at)) for at in range(700))
    rows = [(c, None if not at else at, role or None, text or None, "extra", 0) for c, turns in
            conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "belongs to no conversation", "extra", 0))
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, path string, rest int")
    ids = spark.createDataFrame([(5000,), (None,), (5000,), (0,)], "conv_id long")
    conversations[5000] = ()
    big = {c: t for c, t in conversations.items() if c != 777}
    got = sorted(map(tuple, conversation_trie.prefix_nodes(turns, ids).collect()), key=repr)
    long_tail = [row for row in got if row[0] == 777]
    assert len(long_tail) == 700 and {row[3] for row in long_tail} == {1}
    assert long_tail and all(row[5] == 1 for row in long_tail)
    small = conversation_trie.prefix_nodes(turns.filter("conv_id <> 777"), ids)
    assert sorted(map(tuple, small.collect()), key=repr) == expected_nodes(big)


def test_tree_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_nodes(none).collect() == []


@given(st.lists(st.lists(st.sampled_from([b"a", b"b"]), max_size=9), min_size=1, max_size=30))
def test_exit_is_the_longest_known_beginning(conversations):
    trie, known = conversation_trie.Trie(), {()}
    for at, turns in enumerate(conversations):
        path = [conversation_trie.ROOT, *(b"".join(turns[:d + 1]) for d in range(len(turns)))]
        longest = max(d for d in range(len(turns) + 1) if tuple(turns[:d]) in known)
        assert trie.exit(path)[1] == longest
        trie.add(path, [0] * len(path), at)
        known |= {tuple(turns[:d]) for d in range(len(turns) + 1)}
    assert {row[0] for row in trie.nodes()} == {b"".join(turns) or conversation_trie.ROOT for turns in known}


LICENSED = [
    ("Released under the MIT License.", "mit", "mit"),
    ("Licensed under the Apache License, Version 2.0.", "apache-2", "apache,apache-2"),
    ("licensed under CC BY-NC-SA 4.0", "cc-by-nc", "cc-by-nc,cc-by-nc-sa"),
    ("under the terms of the GNU General Public License, version 3.", "", "gpl-3"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", "", "lgpl-2.1-or-later"),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted "
     "provided that: Neither the name of the copyright holder nor the names of its contributors may be used "
     "to endorse or promote products", "", "bsd,bsd-3-clause"),
    ("Under the Mitigation License the emitter cc'd by nc", "", ""),
    (None, "", ""), ("", "", ""), ("\0 \n", "", ""), ("éunder the mit license", "", "mit"),
]


def test_licenses(spark):
    long = "word " * 50_000 + "under the MIT license " * 3000
    docs = table(spark, [text for text, _, _ in LICENSED] + [long, long])
    rows = sorted(license_scan.license_report(docs).collect())
    for row, (text, base, labels) in zip(rows, LICENSED):
        assert (row.base_labels, row.labels) == (base, labels), text
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        assert (row.score > 0) == bool(labels) and (row.first_word is None) == (not base)
    assert rows[0][3:5] == (1, 1)
    for row in rows[-2:]:
        assert tuple(row)[1:5] == (62_000, 3000, 50_000, 61_996)
    assert license_scan.license_report(table(spark, [])).collect() == []


@settings(max_examples=300, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.data())
def test_keywords_stand_in_every_match(data):
    rules = [line.split(" | ", 2) for group in GROUPS for line in group.rules.strip().splitlines()]
    _, keyword, pattern = data.draw(st.sampled_from([rule for rule in rules if ".{" not in rule[2]]))
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert keyword in match.split(" ")


@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 8), st.integers(0, 3)), max_size=25))
def test_matches_settle_by_priority(spans):
    matches = [license_scan.Match(start, start + length, license_scan.Rule(group, "x", b"x", None, 1.0))
               for start, length, group in spans]
    kept = set()
    for match in sorted(set(matches), key=lambda m: (m.rule.group, m.start - m.end, m.start)):
        if match.rule.group == 0 or not any(k.start <= match.start and match.end <= k.end for k in kept):
            kept.add(match)
    assert set(license_scan.settle(matches)) == kept


LINES = ["", None, "one", "\n", "\n\n", "a\nb", "a\nb\n", "é\n\n日本\r\n x", "a <P> marker\nhere", "x\n" * 30_000]


def test_gaps_lie_between_lines_and_close_again(spark):
    texts = LINES + ["".join(f"{line} <\n" for line in range(n)) for n in range(60)]
    made = fill_in_middle.fill_in_middle(table(spark, texts), percent=90)
    rows = made.withColumn("restored", fill_in_middle.restored_text("output", "form")).collect()
    assert len(rows) == len(texts)
    forms = set()
    for row in rows:
        text = texts[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        one, other, share, order = (int(sha(f"7:{row.doc_id}")[at:at + 8], 16) for at in (0, 8, 16, 24))
        low, high = sorted((one % (len(lines) + 1), other % (len(lines) + 1)))
        head, gap, tail = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        expected = ("plain", None, None, text)
        if text and "<P>" not in text and share % 100 < 90:
            expected = (("spm", len(head), len(gap), f"<S>{tail}<P>{head}<M>{gap}") if order % 100 < 50
                        else ("psm", len(head), len(gap), f"<P>{head}<S>{tail}<M>{gap}"))
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.restored == text and row.n == len(lines)
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(table(spark, [])).collect() == []
