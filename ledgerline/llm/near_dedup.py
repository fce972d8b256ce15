"""Near-duplicate documents by DartMinHash signatures of word shingles.

Above every shingle lies a plane of weight and rank over which darts are spread at random but
always in the same way. A document owns the part of each plane below its shingle's weight. It
throws only as many darts as it needs, and keeps for each coordinate of the signature the dart of
lowest rank in its part. Two documents keep the same dart with a probability equal to their
weighted Jaccard similarity.

Bands of several coordinates put similar documents into common buckets. The documents of a bucket
are first compared with two leaders, its most central one and one drawn at random. The similarity
of each such pair is computed from the whole texts, and the pairs that reach the threshold are
joined into groups. Where a bucket still holds several groups, its documents of different groups
are compared with each other too, except those that can't reach the threshold: by the shingles that
no other document has, or by what they share with the leaders. So every two documents of a bucket
that are similar enough end in one group.
Equal texts take part once.
"""

from __future__ import annotations

from functools import lru_cache
from math import ceil, exp, factorial, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lists, settled, short_lived_shuffles, text_key, whole_text
from ledgerline.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
LEADER_DRAWS = 4
#: Shingles and darts of the texts that are signed together.
SIGNED_AT_ONCE = 1 << 14
DARTS_OF_A_SET = 1000
#: Chances that a cell of area 1 holds no more than 0, 1, 2 ... darts.
DARTS = np.cumsum([exp(-1) / factorial(k) for k in range(18)])


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` lowercase words; a shorter text is one run."""
    codes = np.fromiter(map(xxhash.xxh64_intdigest, text.lower().split()), np.uint64)
    if not len(codes):
        return codes
    runs = np.zeros(max(1, len(codes) - words + 1), np.uint64)
    for at in range(min(words, len(codes))):
        runs = _mix(runs + codes[at:at + len(runs)])
    runs.sort()
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])]


def _numbered(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each of the counts in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _throw(items: np.ndarray, weights: np.ndarray, reach: np.ndarray):
    """Ranks, names and items' places of the darts below the ``weights`` and ``reach`` of the items.

    The plane is tiled by cells of area 1: strips of weight, each twice as wide as the last, are
    cut into steps of rank that are as much shorter.
    """
    found = []
    for strip in range(int(ceil(log(weights.max() + 1, 2)))):
        low, width = 2.0 ** strip - 1, 2.0 ** strip
        inside = np.flatnonzero(weights > low)
        steps = np.ceil(reach[inside] * width).astype(np.int64)
        step, item = _numbered(steps), np.repeat(inside, steps)
        names = _mix(np.arange(steps.max(), dtype=np.uint64) + np.uint64(strip << 40))
        cells = _mix(items[item] + names[step])
        counts = np.searchsorted(DARTS, (cells >> np.uint64(11)) / 2.0 ** 53)
        darts = _mix(np.repeat(cells, counts) + (_numbered(counts) + 1).astype(np.uint64))
        places, item = _mix(darts), np.repeat(item, counts)
        below = low + width * (places >> np.uint64(40)) / 2.0 ** 24 < weights[item]
        rank = (np.repeat(step, counts) + (places & np.uint64(0xFFFFFFFFFF)) / 2.0 ** 40) / width
        below &= rank < reach[item]
        found.append((rank[below], darts[below], item[below]))
    return (np.concatenate(part) for part in zip(*found))


def signatures(items: np.ndarray, weights: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """The dart of lowest rank for each of ``size`` coordinates, a row for each of several sets.

    The sets lie one after the other in ``items``. None is empty, and all weights are positive.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    reach = (log(size) + 3) * size / np.bincount(owner, weights)
    kept = np.zeros(len(lengths) * size, np.uint64)
    while len(items):
        ranks, darts, item = _throw(items, weights, reach[owner])
        at = owner[item] * size + (_mix(darts + np.uint64(1)) % np.uint64(size)).astype(np.int64)
        lowest = np.full(len(kept), np.inf)
        np.minimum.at(lowest, at, ranks)
        first = ranks == lowest[at]
        kept[at[first]] = darts[first]
        missed = np.isinf(lowest).reshape(-1, size).any(axis=1)[owner]
        items, weights, owner = items[missed], weights[missed], owner[missed]
        reach *= 2
    return kept.reshape(-1, size)


def signature(items: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The ``signatures`` row of a single set."""
    return signatures(items, weights, np.array([len(items)]), size)[0]


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """The bands of several sets of shingles, one set after the other."""
    items, lengths = np.concatenate(sets), np.array([len(one) for one in sets])
    kept = signatures(items, np.ones(len(items)), lengths, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for at in range(BAND_ROWS):
        keys = _mix(keys + kept[:, :, at])
    return keys.view(np.int64).ravel()


def _signs(texts: pa.Array) -> pa.Array:
    """Each text's bands and its number of shingles.

    Short texts are signed several at a time, as NumPy needs longer arrays to work fast. A set of
    shingles counts as larger by what it needs for its darts.
    """
    bands, sizes, waiting, room = [np.empty(0, np.int64)], [], [], SIGNED_AT_ONCE
    for text in texts:
        items = shingles(text.as_py())
        sizes.append(len(items))
        if len(items):
            waiting.append(items)
            room -= len(items) + DARTS_OF_A_SET
        if room < 0:
            bands.append(_bands(waiting))
            waiting, room = [], SIGNED_AT_ONCE
    if waiting:
        bands.append(_bands(waiting))
    ends = np.cumsum([0, *(BANDS * (size > 0) for size in sizes)])
    return pa.StructArray.from_arrays([lists(np.concatenate(bands), ends, pa.int64()),
                                       pa.array(sizes, pa.int64())], ["bands", "size"])


def _shingle_lists(texts: pa.Array) -> pa.Array:
    found = [shingles(text.as_py()).view(np.int64) for text in texts]
    return lists(np.concatenate([np.empty(0, np.int64), *found]),
                 np.cumsum([0, *map(len, found)]), pa.int64())


def _overlaps(ones: pa.Array, others: pa.Array) -> pa.Array:
    """The number of shingles that two texts share."""
    known = lru_cache(maxsize=4)(shingles)
    return pa.array([len(np.intersect1d(known(a.as_py()), shingles(b.as_py()), assume_unique=True))
                     for a, b in zip(ones, others)], pa.int64())


def _reaches(overlap: Column, sizes: Column, threshold: float) -> Column:
    """Whether two texts with ``sizes`` shingles in total, ``overlap`` of them shared, are similar."""
    return overlap / F.greatest(F.lit(1), sizes - overlap) >= threshold


def _buckets(texts: DataFrame) -> DataFrame:
    """The texts of all buckets that hold several: ``band``, ``value``, ``text_id``, ``count``."""
    members = settled(texts.select("text_id", F.posexplode("bands").alias("band", "value")))
    sizes = settled(members.groupBy("band", "value").count().filter("count > 1"))
    return settled(members.join(sizes, ["band", "value"]))


def _leaders(shared: DataFrame) -> DataFrame:
    """The two leaders of each bucket, ``central`` and ``drawn``."""
    central = settled(shared.groupBy("text_id").agg(F.sum("count").alias("company")))
    shared = settled(shared.drop("count").join(central, "text_id"))
    draw = F.xxhash64(F.col("band") % LEADER_DRAWS, "text_id")
    return settled(shared.groupBy("band", "value").agg(
        F.max(F.struct("company", "text_id"))["text_id"].alias("central"),
        F.max(F.struct(draw.alias("draw"), "text_id"))["text_id"].alias("drawn")))


def _led(shared: DataFrame, leaders: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of which one leads a bucket that holds the other."""
    return (shared.join(leaders, ["band", "value"])
            .select(F.explode(F.array("central", "drawn")).alias("a"), F.col("text_id").alias("b"))
            .filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct())


def _whole_texts(shared: DataFrame, texts: DataFrame, source: DataFrame) -> DataFrame:
    """``text_id``, ``size`` and ``text`` of the texts that share a bucket, each once. Only these are
    moved for comparisons; the others travel no further than here."""
    names = settled(shared.select("text_id").distinct()).join(texts, "text_id").select(
        "text_id", "size", F.col("doc_id").alias("doc"), F.col("text_sha256").alias("sha"))
    return settled(names.join(source, F.col("doc").eqNullSafe(F.col("doc_id")) & (
        F.col("sha") == F.col("text_sha256"))).select("text_id", "size", "text").dropDuplicates(["text_id"]))


def _with_text(rows: DataFrame, end: str, whole: DataFrame) -> DataFrame:
    """``rows`` with ``size_<end>`` and ``text_<end>`` of the texts that column ``end`` names."""
    return rows.join(whole.select(F.col("text_id").alias(end), F.col("size").alias(f"size_{end}"),
                                  F.col("text").alias(f"text_{end}")), end)


def _compared(pairs: DataFrame, whole: DataFrame) -> DataFrame:
    """``a``, ``b``, ``sizes`` (their shingles in total) and ``overlap`` of each pair of texts."""
    overlaps = F.arrow_udf(_overlaps, "long")
    return _with_text(_with_text(pairs, "a", whole), "b", whole).select(
        "a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"),
        overlaps("text_a", "text_b").alias("overlap"))


def _common(chosen: DataFrame, whole: DataFrame) -> DataFrame:
    """``text_id``, ``size`` and ``common``, the number of its shingles that others of the
    ``chosen`` texts have too."""
    runs = F.arrow_udf(_shingle_lists, "array<long>")
    chosen = chosen.join(whole, "text_id")
    own = (chosen.select(F.col("text_id").alias("a"), F.explode(runs("text")).alias("shingle"))
           .groupBy("shingle").agg(F.min("a").alias("a"), F.max("a").alias("last"))
           .filter("a = last").groupBy("a").agg(F.count("*").alias("own")))
    return chosen.select("text_id", "size").join(
        own, F.col("text_id") == F.col("a"), "left").select(
        "text_id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))


def _apart(shared: DataFrame, leaders: DataFrame, led: DataFrame, roots: DataFrame,
           whole: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts that share a bucket but no group, and may be similar.

    Two texts share at most the smaller of their overlaps with a leader, plus the smaller of
    what else they have in common with any text.
    """
    placed = settled(shared.join(roots, F.col("text_id") == F.col("node"), "left")
                     .select("band", "value", "text_id", F.coalesce("root", "text_id").alias("root")))
    mixed = placed.groupBy("band", "value").agg(
        F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    rows = settled(placed.join(mixed.select("band", "value"), ["band", "value"]))
    common = _common(settled(rows.select("text_id").distinct()), whole)
    able = _reaches(F.col("common"), F.col("size") + F.col("common"), threshold)
    rows = rows.join(common.filter(able), "text_id").join(leaders, ["band", "value"])
    for leader in ("central", "drawn"):
        known = led.select(F.col("a").alias("low"), F.col("b").alias("high"), "overlap")
        rows = rows.join(known, (F.least("text_id", leader) == F.col("low"))
                         & (F.greatest("text_id", leader) == F.col("high")), "left").withColumn(
            leader, F.coalesce("overlap", "common")).drop("low", "high", "overlap")
    one = settled(rows)
    other = one.select("band", "value", *[F.col(name).alias(f"other_{name}") for name in (
        "text_id", "root", "size", "common", "central", "drawn")])
    most = F.least(*[F.least(F.col(leader), F.col(f"other_{leader}")) + F.least(
        F.col("common") - F.col(leader), F.col("other_common") - F.col(f"other_{leader}"))
        for leader in ("central", "drawn")])
    return (one.join(other, ["band", "value"])
            .filter((F.col("root") < F.col("other_root"))
                    & _reaches(most, F.col("size") + F.col("other_size"), threshold))
            .select(F.least("text_id", "other_text_id").alias("a"),
                    F.greatest("text_id", "other_text_id").alias("b")).distinct())


@short_lived_shuffles
def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = SIMILARITY) -> DataFrame:
    """The group of each document, one row per input row.

    Returns ``doc_id``, ``class_id`` (the smallest doc_id of the group), ``group_size``, ``kept``
    (one row of each group) and ``text_sha256``. Documents are linked if the sets of their
    5-word shingles have a Jaccard similarity of at least ``threshold``; groups are what links
    connect. Equal texts always share a group, and so do all texts that are NULL or empty.
    Other texts without words are on their own. Columns other than the two named are not read.
    """
    signs = F.arrow_udf(_signs, "bands array<long>, size long")
    source = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    source = source.withColumn("text_sha256", text_key("text"))
    rows = settled(source.select("doc_id", "text_sha256", signs("text").alias("signs"))
                   .select("doc_id", "text_sha256", "signs.*")
                   .withColumn("row", F.monotonically_increasing_id()))
    first = settled(rows.groupBy("text_sha256").agg(F.min("row").alias("row"))
                    .withColumn("text_id", F.monotonically_increasing_id()))
    texts = settled(first.join(rows.select("row", "doc_id", "bands", "size"), "row"))
    shared = _buckets(texts)
    leaders = _leaders(shared)
    similar = _reaches(F.col("overlap"), F.col("sizes"), threshold)
    whole = _whole_texts(shared, texts, source)
    led = settled(_compared(_led(shared, leaders), whole))
    roots = components(led.filter(similar).select("a", "b"))
    apart = _apart(shared, leaders, led, roots, whole, threshold)
    more = _compared(settled(apart), whole).filter(similar).select("a", "b")
    roots = components(more.unionByName(roots.select(F.col("root").alias("a"),
                                                     F.col("node").alias("b"))))
    grouped = settled(rows.select("row", "doc_id", "text_sha256")
                      .join(first.select("text_sha256", "text_id"), "text_sha256")
                      .join(roots, F.col("text_id") == F.col("node"), "left")
                      .select("row", "doc_id", "text_sha256",
                              F.coalesce("root", "text_id").alias("root")))
    groups = settled(grouped.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("keep"),
        F.count("*").alias("group_size")))
    return grouped.join(groups, "root").select(
        "doc_id", F.col("keep.doc_id").alias("class_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")
