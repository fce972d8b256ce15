"""A quality score learned without labels.

Several simple labellers each call a text good or bad or abstain. Expectation-maximisation over
the vote patterns of the whole corpus estimates how often each of them is right and how likely a
text with given votes is good. These probabilities are the labels from which a linear scorer over
hashed character n-grams learns, so that it also judges what no labeller looks at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, whole_text
from ledgerline.llm.language_id import FEATURE_BITS, gram_counts, learn_weights, softmax, weighted
from ledgerline.llm.text_measures import measure

#: Documents that the scorer learns from.
SAMPLE_ROWS = 6000
GOOD, BAD, ABSTAIN = 1, -1, 0
RIGHT = 0.95


def votes(text: str) -> tuple[int, ...]:
    """What each labeller says of the whole text. Most look for one fault and abstain if it is
    missing; the last three look for signs of plain prose."""
    m = measure(text)
    words, letters = max(1, m.n_words), max(1, m.word_chars)
    length = m.word_chars / words
    plain = m.n_symbols < 0.02 * words and m.n_exclaims < 0.02 * words
    faults = (
        m.n_symbols > 0.1 * words,
        m.n_exclaims > 0.2 * words,
        m.n_dup_lines > 0.6 * m.n_lines,
        m.n_repeat_words > 0.6 * words,
        not 2 <= length <= 15,
        m.n_stops > 0.8 * words,
        m.n_digits > 0.5 * letters,
    )
    merits = (
        plain and m.n_digits < 0.1 * letters,
        plain and m.n_repeat_words < 0.1 * words,
        plain and 3 <= length <= 10 and m.n_stops < 0.4 * words,
    )
    return tuple([BAD if x else ABSTAIN for x in faults] + [GOOD if x else ABSTAIN for x in merits])


def good_chances(patterns: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """For each vote pattern the probability that its texts are good.

    EM estimates how often each labeller speaks up for good and for bad texts; silence says
    nothing. The belief that a vote is right with probability RIGHT weighs as much as the data,
    since labellers of different faults seldom confirm each other. It starts with every text as
    bad that any labeller calls bad.
    """
    chance = np.where((patterns == BAD).any(1), 0.1, 0.9)
    for _ in range(turns):
        logs = np.zeros((len(patterns), 2))
        for side, (own, part) in enumerate(((BAD, 1 - chance), (GOOD, chance))):
            weight = counts * part
            logs[:, side] = np.log(weight.sum() + 1)
            for vote in (GOOD, BAD):
                hit = patterns == vote
                belief = (counts[:, None] * hit).sum(0) * (RIGHT if vote == own else 1 - RIGHT)
                spoken = ((weight[:, None] * hit).sum(0) + belief) / 2
                logs[:, side] += (hit * np.log((spoken + 1) / (weight.sum() + 2))).sum(1)
        chance = softmax(logs)[:, 1]
    return chance


def _voting(texts: pa.Array) -> pa.Array:
    return pa.array([list(votes(text.as_py())) for text in texts], pa.list_(pa.int32()))


def score_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1, good) and ``kept`` (from 0.5).

    The votes of all documents count in the estimate. About ``sample_rows`` documents, chosen by
    a hash of their text, teach the scorer. NULL and empty texts score 0. Repeated rows get
    equal scores. No column but the two named is read.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"))
    cast = F.arrow_udf(_voting, "array<int>")
    found = texts.filter("text <> ''").select(cast("text").alias("votes")).groupBy("votes").count()
    found = found.collect()  # at most one row for each of the possible patterns
    counts = np.array([row["count"] for row in found], float)
    chances = good_chances(np.array([row["votes"] for row in found]), counts) if found else ()
    known = {tuple(row["votes"]): float(chance) for row, chance in zip(found, chances)}
    share = min(1.0, sample_rows / max(1.0, counts.sum()))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = texts.filter((F.col("text") != "") & (draw < share)).select("text").repartition(1)
    flat = np.ones(1 << FEATURE_BITS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                chance = known[votes(text)]
                rows.append((*weighted(gram_counts(text), flat), np.array([1 - chance, chance])))
        yield pa.RecordBatch.from_arrays(
            [pa.array([learn_weights(rows, 2).astype("<f4").tobytes()])], ["weights"])

    learned = sample.mapInArrow(learn, "weights binary").first()
    weights = np.zeros((1 << FEATURE_BITS, 2), "<f4") if learned is None else np.frombuffer(
        bytes(learned.weights), "<f4").reshape(-1, 2)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def _score(text: str) -> float:
        if not text:
            return 0.0
        places, values = weighted(gram_counts(text), flat)
        return float(softmax(values @ shared.value[places])[1])

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([_score(text.as_py()) for text in column], pa.float64())

    return texts.select("doc_id", score("text").alias("score")).withColumn(
        "kept", F.col("score") >= 0.5)
