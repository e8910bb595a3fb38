"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

A lexicon of word beginnings is learned from labelled texts: those that are far more
frequent in toxic ones.  The features are the densities of lexicon words, how many of them
stand near a second-person pronoun, and the rates of capitals, punctuation and obfuscated
words.  Isotonic regression on texts that the trees have not seen turns their output into
probabilities.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlabel.llm.texts import WordTable, held_by_worker, id_and_text, pick_of_each, slices
from simlabel.session import materialize

# Labelled texts of each class that the model is fitted on, picked by the hash of their id.
FIT_TEXTS = 4000
LEXICON_ENTRIES = 2000
BEGINNINGS = (3, 4, 5, 6, 7)  # lengths of word beginnings; whole words count too
NEAR = 5  # words between a pronoun and a lexicon word
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch euer ihr tu te toi ton ta tes vous votre vos usted ustedes ti tuyo vosotros".split()
)
FEATURES = ("strong_density", "lexicon_density", "weight_density", "strongest", "near_pronoun", "capitals", "punctuation", "obfuscated", "log_words")


def beginnings(word: str) -> set[str]:
    """The word's beginnings of several lengths, and the whole word closed by ``$``."""
    return {word[:n] for n in BEGINNINGS if len(word) >= n} | {word + "$"}


def plain(word: str) -> str:
    """Letters of a lower-cased word."""
    low = word.lower()
    return low if low.isalpha() else "".join(filter(str.isalpha, low))


def learn_lexicon(labelled: DataFrame, entries: int = LEXICON_ENTRIES) -> dict[str, float]:
    """Word beginnings with the logarithm of how much more frequent they are in toxic texts.

    ``labelled`` has ``text`` (bytes) and ``toxic`` (0 or 1).  Each text counts once.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = {plain(w) for w in (text or b"").decode().split()} - {""}
                found = list(set().union(*map(beginnings, words)))
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array([toxic] * len(found), pa.int32())], ["entry", "toxic"])

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    found = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "entry string, toxic int").groupBy("entry")
    counts = found.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    weight = F.log((F.col("bad") + 0.1) / bad) - F.log((F.col("good") + 0.5) / good)
    frequent = counts.withColumn("weight", weight).where((F.col("bad") >= 3) & (F.col("weight") > 1.5))
    best = frequent.orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "entry").limit(entries)
    return {r["entry"]: r["weight"] for r in best.collect()}


def word_numbers(word: bytes, lexicon: dict[str, float]) -> list[float]:
    """Lexicon weight, second person, capitals, signs, length, and whether the word is obfuscated."""
    text = word.decode()
    letters = plain(text)
    weight = max((lexicon.get(b, 0.0) for b in beginnings(letters)), default=0.0) if letters else 0.0
    capitals = sum(map(str.isupper, text)) if text != text.lower() else 0
    signs = 0 if text.isalnum() else len(text) - sum(map(str.isalnum, text))
    inner = text.strip("!?.,;:\"'()*#$%&-")
    return [weight, letters in SECOND_PERSON, capitals, signs, len(text), bool(letters) and not inner.isalpha()]


def features(rows: np.ndarray) -> list[float]:
    """``FEATURES`` of a text from its words' numbers; a text without words has zeros."""
    n = len(rows)
    if not n:
        return [0.0] * len(FEATURES)
    weight, total = rows[:, 0], rows.sum(0)
    hits = np.flatnonzero(weight)
    near = 0
    if len(hits) and total[1]:
        pronouns = np.flatnonzero(rows[:, 1])
        near = int((np.searchsorted(pronouns, hits + NEAR, "right") > np.searchsorted(pronouns, hits - NEAR)).sum())
    size = total[4]
    found = [(weight > 4).sum() / n, len(hits) / n, total[0] / n, weight.max(), near / n, total[2] / size, total[3] / size, total[5] / n, math.log(n)]
    return [float(x) for x in found]


def measure(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """``docs`` (doc_id, text as bytes, and others) with an array ``features`` in place of the text."""
    kept = [c for c in docs.columns if c != "text"]
    key = uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held_by_worker(("toxicity", key), lambda: WordTable(lambda words: [word_numbers(w, lexicon) for w in words], 6))
        for batch in slices(batches):
            found = [features(table.rows((t or b"").split())) for t in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))], [*kept, "features"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(run, f"{kinds}, features array<double>")


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def boosting() -> GBTClassifier:
    return GBTClassifier(labelCol="toxic", maxIter=15, maxDepth=3, stepSize=0.3, seed=1)


def cross_scores(one: DataFrame, other: DataFrame) -> DataFrame:
    """``toxic`` and ``raw`` of the texts in both halves, each scored by trees from the other half.

    A half whose other one is empty has nothing to learn from and scores 0.5.
    """

    def scored(half: DataFrame, rest: DataFrame) -> DataFrame:
        if rest.isEmpty():
            return half.select("toxic", F.lit(0.5).alias("raw"))
        return boosting().fit(rest).transform(half).select("toxic", vector_to_array("probability")[1].alias("raw"))

    return scored(one, other).union(scored(other, one))


def fit(docs: DataFrame, labels: DataFrame, texts: int = FIT_TEXTS) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic); null labels are left out.

    Labels are picked first, so that only the picked texts leave their place.
    Half of the picked texts give the lexicon, and the others the trees.  The calibration uses
    scores of those others by trees that have not seen them, so that each step sees how the
    one before does on new texts.  Without labels of both
    classes the model scores every text 0.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = materialize(pick_of_each(known, "toxic", texts), "toxicity-labels")
    text = docs.select("doc_id", docs["text"].cast("binary").alias("text"))
    sample = materialize(text.join(F.broadcast(picked), "doc_id").select("text", "toxic", "n"), "toxicity-sample")
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel({}, None, None)
    lexicon = learn_lexicon(sample.where("n % 2 = 0"))
    measured = materialize(measure(sample, lexicon).select("toxic", "n", array_to_vector("features").alias("features")), "toxicity-features")
    rest = measured.where("n % 2 = 1")
    trees = boosting().fit(rest)
    seen = cross_scores(rest.where("n % 4 = 1"), rest.where("n % 4 = 3"))
    # Toxic texts were picked more often than they occur; weights undo that.
    shares = {r["toxic"]: r["total"] for r in picked.select("toxic", "total").distinct().collect()}
    weight = F.when(F.col("toxic") == 1, max(1.0, shares[1] / texts)).otherwise(max(1.0, shares[0] / texts))
    points = seen.select("raw", F.col("toxic").cast("double").alias("toxic"), weight.alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", weightCol="weight").fit(points)
    return ToxicityModel(lexicon, trees, calibration)


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, score (0 to 1), features: how likely each text is toxic.

    A null text is an empty one, and an empty one is scored like any other.  Calibration has
    steps; within a step, a hundredth of the score follows the trees.
    """
    measured = measure(id_and_text(docs, id_col, text_col), model.lexicon)
    if model.trees is None:
        return measured.select("doc_id", F.lit(0.0).alias("score"), "features")
    scored = model.trees.transform(measured.select("doc_id", F.col("features").alias("numbers"), array_to_vector("features").alias("features")))
    raw = scored.select("doc_id", "numbers", vector_to_array("probability")[1].alias("raw"))
    calibrated = model.calibration.setPredictionCol("step").transform(raw)
    return calibrated.select("doc_id", (0.99 * F.col("step") + 0.01 * F.col("raw")).alias("score"), F.col("numbers").alias("features"))
