"""Personal data in text: regular expressions propose spans, checksums and number ranges confirm
them, and context words before a span raise its score.

Everything is a column expression. ``split`` and ``regexp_extract_all`` take a text apart into
what lies between the matches and the matches themselves; the lengths of both give the offsets,
and putting the parts together again with some matches replaced gives the redacted text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import whole_text

CONTEXT_CHARS = 40
MIN_SCORE = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _any(match: Column) -> Column:
    return F.lit(True)


def _byte_parts(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\.|$)){4}$")


def luhn(match: Column) -> Column:
    """True if the digits of ``match`` pass the Luhn check."""
    digits = F.split(F.reverse(_digits(match)), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10).cast("int"))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(match: Column) -> Column:
    """True if an account number passes the ISO 7064 check: the first four characters go to the
    end, letters count from 10, and the whole number leaves 1 when divided by 97."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.when(
        c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda rest, v: F.when(
        v < 10, rest * 10 + v).otherwise(rest * 100 + v) % 97) == 1


@dataclass(frozen=True)
class Kind:
    """``base`` spans count whatever their score; others need MIN_SCORE."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


# The patterns match where a run of their characters starts, or where the match before ended, and
# never give back what they took, so that long runs of digits or letters take linear time.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", _any, 0.9, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _byte_parts, 0.6,
         r"\bip\b|address|server|host"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", luhn, 0.7,
         "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda match: F.length(_digits(match)).between(9, 15), 0.7, "phone|tel|call|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", mod_97,
         0.8, "iban|account|bank", base=False),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
                            r"(?![0-9-])", _any, 0.3, "social|ssn|security", base=False),
    Kind("local_phone", r"(?<![0-9+][ .(-]{0,2})\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
         _any, 0.3, "phone|tel|call|mobile", base=False),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)
CONTEXT_BONUS = 0.3
#: Matches of a text that are located together.
GROUP = 500


def _matches(text: Column, kind: Kind) -> Column:
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))


def _scored(text: Column, found: Column, kind: Kind) -> Column:
    """For each match the text before it (``gap``), the match, its score and whether it counts."""
    def judge(pair: Column) -> Column:
        near = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS))).rlike(kind.context)
        score = F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)
        score = F.least(score, F.lit(1.0))
        counts = F.lit(True) if kind.base else score >= MIN_SCORE
        return F.struct(pair["gap"].alias("gap"), pair["match"].alias("match"),
                        score.alias("score"), (kind.valid(pair["match"]) & counts).alias("counts"))

    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))
    return F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match")), judge)


def _located(scored: Column, kind: Kind, order: int) -> Column:
    """The counting matches as spans: code points from the start of the text, end exclusive.

    The matches are taken in groups of ``GROUP``, whose spans are counted from the group's start and
    moved afterwards. So no long array grows by one span at a time.
    """
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), part["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(part["counts"], F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    def add(state: Column, group: Column) -> Column:
        moved = F.transform(group["spans"], lambda span: F.struct(
            (span["start"] + state["at"]).alias("start"), span["order"].alias("order"),
            (span["end"] + state["at"]).alias("end"), span["kind"].alias("kind"), span["score"].alias("score")))
        return F.struct((state["at"] + group["at"]).alias("at"),
                        F.concat(state["spans"], moved).alias("spans"))

    def in_groups(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(GROUP))
        groups = F.transform(firsts, lambda first: F.aggregate(
            F.slice(parts, first, F.lit(GROUP)), start, step))
        return F.aggregate(groups, start, add, lambda state: state["spans"])

    # The list of one makes Spark work out the matches once for all groups.
    return F.element_at(F.transform(F.array(scored), lambda parts: F.when(
        F.size(parts) > GROUP, in_groups(parts)).otherwise(
        F.aggregate(parts, start, step, lambda state: state["spans"]))), 1)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (start, order, end, kind,
    score) by start and then kind. ``order`` is the place of the kind in ``KINDS``.

    Matches of one kind don't overlap; those of different kinds may. NULL and empty texts have
    no spans. Repeated rows give repeated results. No column but the two named is read.
    """
    found = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    found = found.select("*", *[_matches(F.col("text"), k).alias(k.name) for k in KINDS])
    spans = [F.when(F.size(kind.name) > 0, _located(
        _scored(F.col("text"), F.col(kind.name), kind), kind, order))
        .otherwise(F.array()) for order, kind in enumerate(KINDS)]
    return found.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def _masked(kind: Kind) -> Callable[[Column], Column]:
    return lambda part: F.concat(part["gap"], F.when(
        part["counts"], f"<{kind.name.upper()}>").otherwise(part["match"]))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in the text replaced by the kind's name, as in ``<EMAIL>``.

    Kinds are replaced one after another, so a later kind doesn't see what an earlier one took.
    NULL texts stay NULL; all other columns stay as they are.
    """
    for kind in KINDS:
        text = F.col(text_column)
        scored = _scored(text, _matches(text, kind), kind)
        shown = F.transform(scored, _masked(kind))
        rest = F.element_at(F.split(text, kind.pattern, -1), -1)
        docs = docs.withColumn(text_column, F.when(text.rlike(kind.pattern), F.concat(
            F.array_join(shown, ""), rest)).otherwise(text))
    return docs


def _of(name: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == name


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: spans of each base kind counted, a digest of the base spans, all spans."""
    found = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.size(F.filter("spans", _of(name))).cast("long").alias(f"n_{name}")
              for name in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(base).cast("binary"), 256)
                        .alias("base_sha256"), _written(F.col("spans")).alias("spans"))
