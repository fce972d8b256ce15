"""Licenses that texts name or quote, found by ordered signature rules.

Each text becomes its words, lowercase and parted by single spaces. The words that a text has in
common with the rules' keywords say which patterns are tried. Matches are then settled by priority:
a match goes if it lies within one of a rule group that comes earlier, or within a longer one of its
own group. Matches of the first group, the phrases, always stay.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lists, whole_text
from ledgerline.llm.license_rules import GROUPS, Group

#: Lowercases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(at if at > 127 or chr(at).isalnum() else 32 for at in bytes(range(256)).lower())


class Rule(NamedTuple):
    group: int
    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


class Match(NamedTuple):
    start: int
    end: int
    rule: Rule


@lru_cache(maxsize=4)
def compiled(groups: Sequence[Group] = GROUPS) -> dict[bytes, list[Rule]]:
    """The rules by keyword."""
    found: dict[bytes, list[Rule]] = {}
    for at, group in enumerate(groups):
        for line in group.rules.strip().splitlines():
            label, keyword, pattern = line.split(" | ", 2)
            rule = Rule(at, label, keyword.encode(), re.compile(f"(?<= )(?:{pattern})(?= )".encode()),
                        group.confidence)
            found.setdefault(rule.keyword, []).append(rule)
    return found


def settle(matches: list[Match]) -> list[Match]:
    """``matches`` without those that lie within one of higher priority, from left to right."""
    kept: list[Match] = []
    for group in sorted({match.rule.group for match in matches}):
        own = [match for match in matches if match.rule.group == group]
        reach, stay = -1, []
        for match in sorted(kept + own, key=lambda m: (m.start, -m.end, m.rule.group)):
            if group == 0 or match.rule.group < group or match.end > reach:
                stay.append(match)
            reach = max(reach, match.end)
        kept = stay
    return kept


def scan(text: bytes, groups: Sequence[Group] = GROUPS) -> tuple[int, list[Match]]:
    """The number of words and the settled matches; their ends are places of words, from 0."""
    words = text.translate(WORD_BYTES).split()
    rules = compiled(groups)
    known = rules.keys() & set(words)
    if not known:
        return len(words), []
    plain = b" %b " % b" ".join(words)
    matches = [(*match.span(), rule) for keyword in sorted(known) for rule in rules[keyword]
               for match in rule.pattern.finditer(plain)]
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    ends = np.searchsorted(spaces, [(start, end) for start, end, _ in matches]).reshape(-1, 2).tolist()
    return len(words), settle([Match(start - 1, end, rule)
                               for (start, end), (_, _, rule) in zip(ends, matches)])


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  groups: Sequence[Group] = GROUPS) -> DataFrame:
    """Each document's licenses, one row per input row.

    Returns ``doc_id``, ``n_words`` and ``matches``: the ``group`` of the rule, its ``label`` and
    ``confidence``, and the places of the first word (``start``, from 0) and of the one after the last
    (``end``). NULL counts as the empty text, which has no word and no match. Repeated rows get equal
    results. Columns other than the two named are not read.
    """
    groups = tuple(groups)
    names = [group.name for group in groups]

    def find(texts: pa.Array) -> pa.Array:
        found = [scan(text.as_buffer().to_pybytes(), groups) for text in texts]
        flat = [match for _, matches in found for match in matches]
        matches = pa.StructArray.from_arrays(
            [pa.array([names[match.rule.group] for match in flat], pa.string()),
             pa.array([match.rule.label for match in flat], pa.string()),
             pa.array([match.rule.confidence for match in flat], pa.float64()),
             pa.array([match.start for match in flat], pa.int64()),
             pa.array([match.end for match in flat], pa.int64())],
            ["group", "label", "confidence", "start", "end"])
        offsets = np.cumsum([0, *(len(matches) for _, matches in found)])
        return pa.StructArray.from_arrays(
            [pa.array([count for count, _ in found], pa.int64()), lists(matches, offsets, matches.type)],
            ["n_words", "matches"])

    scanned = F.arrow_udf(find, "n_words long, matches array<struct<group string, label string, "
                                "confidence double, start long, end long>>")
    return (docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
            .select("doc_id", scanned("text").alias("found")).select("doc_id", "found.*"))


def license_report(docs: DataFrame) -> DataFrame:
    """Phrases and labels found in every document, with the score of the surest match (0: none)."""
    found = find_licenses(docs)
    phrases = F.filter("matches", lambda match: match["group"] == "phrase")

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    starts = F.col("phrases")["start"]
    return found.withColumn("phrases", phrases).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches")["confidence"]), F.lit(0.0)).alias("score"))
