"""Fill-in-the-middle training texts.

A text is cut into lines, two cuts are drawn from a hash of the document's id, and the part between
them moves to the end, behind markers. A model trained on such texts learns to fill a gap from what
stands on both sides of it. The order is prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``). Nothing is lost: ``restored_text`` gives back the original.

Spark draws the numbers and picks the form. The texts are rearranged a batch at a time by Arrow's
compute functions: all lines of a batch lie in one flat array with the index of their text, are
chosen by their place, and joined again. No document is shuffled.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import array_slices, whole_text

SEED = 7


class Markers(NamedTuple):
    """What stands before each part. A marker must not be able to overlap itself or another."""
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


MARKERS = Markers()


def _modulo(number: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(number, pc.multiply(pc.divide(number, by), by))


def _joined(lines: pa.Array, parents: pa.Array, chosen: pa.Array, texts: int) -> pa.Array:
    """The ``chosen`` lines of each text as one string."""
    owners = parents.filter(chosen).to_numpy()
    offsets = owners.searchsorted(range(texts + 1))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                                   lines.filter(chosen)), "")


def rearrange(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array,
              markers: Markers = MARKERS) -> pa.StructArray:
    """``n`` (lines), ``prefix_chars``, ``middle_chars`` and ``output`` of each text.

    The cuts lie after ``one`` and ``other``, each modulo the number of lines plus one.
    """
    parts = pc.split_pattern(texts, "\n")
    parents, flat = pc.list_parent_indices(parts), pc.list_flatten(parts)
    ends = pc.add(parts.offsets[1:], -1).take(parents)
    at = pa.array(range(len(flat)), pa.int32())
    lines = pc.binary_join_element_wise(flat, pc.if_else(pc.less(at, ends), "\n", ""), "")
    full = pc.not_equal(lines, "")
    place = pc.subtract(at, parts.offsets.take(parents))
    counts = pc.subtract(pc.list_value_length(parts), pc.cast(pc.or_(
        pc.equal(texts, ""), pc.ends_with(texts, "\n")), pa.int32())).cast(pa.int64())
    cuts = [_modulo(number, pc.add(counts, 1)) for number in (one, other)]
    low, high = pc.min_element_wise(*cuts).take(parents), pc.max_element_wise(*cuts).take(parents)
    before, behind = pc.less(place, low), pc.greater_equal(place, high)
    prefix, middle, suffix = (
        _joined(lines, parents, pc.and_(full, role), len(texts))
        for role in (before, pc.invert(pc.or_(before, behind)), pc.and_not(behind, before)))
    head = [markers.prefix, prefix]
    tail = [markers.suffix, suffix]
    rest = [markers.middle, middle, ""]
    plain = pc.equal(forms, "plain")
    output = pc.if_else(plain, texts, pc.if_else(
        pc.equal(forms, "psm"), pc.binary_join_element_wise(*head, *tail, *rest),
        pc.binary_join_element_wise(*tail, *head, *rest)))
    nothing = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays(
        [counts, *[pc.if_else(plain, nothing, pc.utf8_length(part).cast(pa.int64()))
                   for part in (prefix, middle)], output],
        ["n", "prefix_chars", "middle_chars", "output"])


def _number(digest: Column, place: int) -> Column:
    """The ``place``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substr(digest, F.lit(8 * place + 1), F.lit(8)), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   percent: int = 100, spm_percent: int = 50, seed: int = SEED,
                   markers: Markers = MARKERS) -> DataFrame:
    """Each document rearranged, one row per input row.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``), ``prefix_chars``,
    ``middle_chars`` (NULL if plain) and ``output``. About ``percent`` of 100 documents are
    rearranged, ``spm_percent`` of 100 of these as ``spm``. NULL counts as the empty text. Empty
    texts and those that hold a marker stay as they are. Repeated rows get equal results, and
    texts without a doc_id all draw the same numbers. Columns other than the two named are not read.
    """
    def arrange(texts: pa.Array, forms: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
        parts = [rearrange(*part, markers) for part in array_slices(texts, forms, one, other)]
        return pa.concat_arrays(parts) if parts else rearrange(texts, forms, one, other, markers)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))
                             ).cast("binary"), 256)
    rows = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"),
                       digest.alias("digest"))
    kept = F.col("text") == ""
    for marker in markers:
        kept |= F.contains(F.col("text"), F.lit(marker))
    kept |= _number(F.col("digest"), 2) % 100 >= percent
    form = F.when(kept, "plain").when(_number(F.col("digest"), 3) % 100 < spm_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), _number(F.col("digest"), 0).alias("one"),
                       _number(F.col("digest"), 1).alias("other"))
    arranged = F.arrow_udf(arrange, "n long, prefix_chars long, middle_chars long, output string")
    return rows.select("doc_id", "form", arranged("text", "form", "one", "other").alias("new")).select(
        "doc_id", "new.n", "form", "new.prefix_chars", "new.middle_chars", "new.output")


def restored_text(output: str | Column, form: str | Column, markers: Markers = MARKERS) -> Column:
    """The original text, from what ``fill_in_middle`` made of it and the form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(re.escape(marker) for marker in markers), 4)
    first, second, middle = (F.get(parts, F.lit(at)) for at in (1, 2, 3))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second))
            .otherwise(F.concat(second, middle, first)))


def rearrangement_digests(docs: DataFrame) -> DataFrame:
    """Every document rearranged and restored, with digests instead of the texts."""
    return fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text("output", "form").cast("binary"), 256).alias("restored_sha256"))
