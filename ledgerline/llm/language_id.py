"""Language identification by sparse multinomial logistic regression on character n-grams.

A text is described by the hashed n-grams of its lowercase characters, weighted by term frequency
and inverse document frequency. How many documents hold an n-gram is counted over all labelled
documents; the weights are then learned from a bounded sample of them, in one task, by
follow-the-regularised-leader with L1 and L2 penalties. A temperature fitted on a part of the
sample that the weights never saw makes the scores read as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices, whole_text

UNKNOWN = "und"
FEATURE_BITS = 15
MAX_N = 3
PART_CHARS = 1 << 20
#: Labelled documents that the weights and the temperature are learned from, over all languages.
SAMPLE_ROWS = 6000
CALIBRATION_SHARE = 5
LETTER = regex.compile(r"\p{L}")


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram of 1 to MAX_N characters occurs in the whole text."""
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(text), PART_CHARS):
        part = text[start:start + PART_CHARS + MAX_N - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        last = start + PART_CHARS >= len(text)
        grams = np.zeros(len(codes), np.uint32)
        for n in range(MAX_N):
            grams = grams[:len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(1)
            own = grams if last else grams[:PART_CHARS]
            places = own * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
            counts += np.bincount(places, minlength=len(counts))
    return counts


def weighted(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and TF-IDF values of the n-grams that occur, at unit length."""
    places = np.flatnonzero(counts)
    values = np.log1p(counts[places]) * rarity[places]
    return places, values / max(1e-12, np.linalg.norm(values))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """The most likely language and its probability; UNKNOWN and 0 without a letter."""
        if not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        places, values = weighted(gram_counts(text), self.rarity)
        chances = softmax(values @ self.weights[places] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def learn_weights(rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], classes: int, *,
                  alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01,
                  epochs: int = 3) -> np.ndarray:
    """Follow the regularised leader, proximal form, over rows of places, values and the
    probabilities of the classes."""
    z = np.zeros((1 << FEATURE_BITS, classes))
    n = np.zeros_like(z)

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for at in order.permutation(len(rows)):
            places, values, chances = rows[at]
            w = solved(z[places], n[places])
            error = softmax(values @ w) - chances
            slope = values[:, None] * error
            squares = n[places]
            more = squares + slope * slope
            z[places] += slope - (np.sqrt(more) - np.sqrt(squares)) / alpha * w
            n[places] = more
    return solved(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that the weights were not learned from."""
    if not len(labels):
        return 1.0
    steps = np.geomspace(0.1, 10, 101)
    rows = np.arange(len(labels))
    return float(min(steps, key=lambda t: -np.log(
        softmax(scores / t)[rows, labels] + 1e-12).mean()))


def _rarity(labelled: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all labelled documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                held += gram_counts(text.as_py()) > 0
                rows += 1
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *places], pa.int64()), pa.array([rows, *held[places]], pa.int64())],
            ["place", "documents"])

    held = np.zeros(1 << FEATURE_BITS)
    total = 0
    for place, documents in labelled.select("text").mapInArrow(
            count, "place long, documents long").groupBy("place").sum("documents").collect():
        if place < 0:
            total = documents
        else:
            held[place] = documents
    return np.log((1 + total) / (1 + held)) + 1


def train(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
          sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from the rows of ``docs`` whose language is not NULL.

    All of them count for the document frequencies. About ``sample_rows`` of them, equally many
    of each language where there are enough, teach the weights and the temperature; they are
    chosen by a hash of the text. Without labelled rows the model knows no language.
    """
    labelled = docs.select(whole_text(text_column).alias("text"),
                           F.col(lang_column).alias("lang")).filter("lang IS NOT NULL")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    rarity = _rarity(labelled)
    if not languages:
        return LanguageModel([], rarity, np.zeros((1 << FEATURE_BITS, 0)), 1.0)
    each = sample_rows / len(languages)
    parts = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, min(1.0, each / sizes[lang]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.filter(draw < parts[F.col("lang")]).repartition(1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(zip(languages, np.eye(len(languages))))
        rows = [(*weighted(gram_counts(text.as_py()), rarity), known[lang.as_py()])
                for batch in slices(batches) for text, lang in zip(batch["text"], batch["lang"])]
        held = rows[::CALIBRATION_SHARE]
        seen = [row for at, row in enumerate(rows) if at % CALIBRATION_SHARE] or rows
        weights = learn_weights(seen, len(languages))
        scores = np.array([values @ weights[places] for places, values, _ in held])
        temperature = fit_temperature(scores, np.array([np.argmax(known) for *_, known in held]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype("<f4").tobytes()]), pa.array([temperature])],
            ["weights", "temperature"])

    learned = sample.mapInArrow(learn, "weights binary, temperature double").first()
    weights = np.frombuffer(bytes(learned.weights), "<f4").reshape(-1, len(languages))
    return LanguageModel(languages, rarity, weights, learned.temperature)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text",
             language_column: str = "lang_pred", score_column: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability.

    Only the text is looked at. Texts that are NULL, empty or have no letter get UNKNOWN and 0.
    Existing columns of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()),
             pa.array([x for _, x in found], pa.float64())], ["lang", "score"])

    guess = "language guess"
    return (docs.withColumn(guess, predict(whole_text(text_column)))
            .withColumns({language_column: F.col(guess)["lang"], score_column: F.col(guess)["score"]})
            .drop(guess))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones.

    The third with remainder 1 of the CRC-32 of the doc_id is held out, to measure accuracy.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1,
                          F.lit(False))
    model = train(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
