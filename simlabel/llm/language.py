"""Languages of texts that may mix several, by a mixture model over words.

Each language has a character model: how likely a letter is after the two before it.  A
text is taken as words drawn from a mixture of languages; expectation-maximisation finds
its proportions.  Languages are then added to the set, largest share first, as long as
they raise the likelihood by more than a penalty for each.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simlabel.llm.texts import WordTable, held_by_worker, id_and_text, pick_of_each, slices

# Documents of each language that the character models are fitted on, picked by hash.
FIT_DOCUMENTS = 1500
STEPS = 8
UNDETERMINED = "und"


class CharacterModels:
    """Log-likelihoods of words in each language, from trigram counts."""

    def __init__(self, counts: Iterable[tuple[str, str, int]]):
        by_gram: dict[str, dict[str, int]] = defaultdict(dict)
        for lang, gram, n in counts:
            by_gram[gram][lang] = n
        self.languages = sorted({lang for c in by_gram.values() for lang in c})
        k = len(self.languages)
        grams = {g: np.array([c.get(lang, 0) for lang in self.languages], float) for g, c in by_gram.items()}
        letters = len({g[-1] for g in grams}) + 1
        context, letter = defaultdict(lambda: np.zeros(k)), defaultdict(lambda: np.ones(k))
        for gram, n in grams.items():
            context[gram[:2]] += n
            letter[gram[-1]] += n
        total = sum(letter.values(), np.ones(k))
        # Row 0 stands for trigrams that no language has shown, the last one for words without letters.
        rows = [(n + 2 * letter[g[-1]] / total) / (context[g[:2]] + 2) for g, n in grams.items()]
        self.rows = np.log(np.reshape([np.full(k, 1 / letters), *rows, np.ones(k)], (len(rows) + 2, k)))
        self.row = {gram: i for i, gram in enumerate(grams, 1)}

    def words(self, words: list[bytes]) -> np.ndarray:
        """For each word the logarithms of its likelihoods; zeros if it has no letter."""
        known, at, starts = self.row, [], []
        for word in words:
            text = word.decode().lower()
            if not text.isalpha():
                text = "".join(filter(str.isalpha, text))
            starts.append(len(at))
            padded = f"^^{text}$"
            at += [known.get(padded[i : i + 3], 0) for i in range(len(text) + 1)] if text else (-1,)
        return np.add.reduceat(self.rows[at], starts)


def fit(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> CharacterModels:
    """Models from ``doc_id``, ``text``, ``lang``; up to ``documents`` of each language, by the hash of their id."""
    picked = pick_of_each(labelled.select("doc_id", "lang"), "lang", documents)
    texts = labelled.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi")
    words = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    padded = words.groupBy("lang", "word").count().withColumn("word", F.concat(F.lit("^^"), "word", F.lit("$")))
    starts = F.sequence(F.lit(1), F.char_length("word") - 2)
    grams = padded.select("lang", "count", F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(3)))).alias("gram"))
    return CharacterModels(map(tuple, grams.groupBy("lang", "gram").agg(F.sum("count")).collect()))


def proportions(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Each language's share of the words, and the mixture's log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(STEPS):
        joint = likelihood * share
        whole = joint.sum(1)
        share = (joint / whole[:, None]).mean(0)
    return share, float(np.log(whole).sum())


def choose(likelihood: np.ndarray) -> np.ndarray:
    """The shares of the selected languages, 0 for the others.

    The best single language is joined by others while each raises the log-likelihood by
    more than half the logarithm of the number of words.
    """
    shares, reached = proportions(likelihood)
    single = np.log(likelihood).sum(0)
    chosen, best, penalty = [int(single.argmax())], single.max(), 0.5 * math.log(len(likelihood) + 1)
    found = np.ones(1)
    for i in np.argsort(-shares, kind="stable"):
        if reached - best <= penalty:
            break
        if i not in chosen:
            trial, value = proportions(likelihood[:, [*chosen, i]])
            if value - best <= penalty:
                break
            chosen, best, found = [*chosen, int(i)], value, trial
    out = np.zeros(len(shares))
    out[chosen] = found
    return out


def predict(texts: list[bytes | None], table: WordTable, languages: list[str]) -> Iterator[tuple[str, float, list]]:
    """Of each text the language with the largest share, a score, and every selected language with its share."""
    for text in texts:
        rows = table.rows((text or b"").split())
        rows = rows[rows.any(1)]
        if not len(rows):
            yield UNDETERMINED, 0.0, []
            continue
        rows = np.exp(np.maximum(rows - rows.max(1, keepdims=True), -60))
        shares = choose(rows)
        top = int(shares.argmax())
        sure = float((rows[:, top] / rows.sum(1)).mean())
        yield languages[top], float(shares[top]) * sure, [(languages[i], float(shares[i])) for i in np.flatnonzero(shares)]


def identify(docs: DataFrame, models: CharacterModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred, score, languages (each selected language with its share).

    There is a row for each row of ``docs``.  ``lang_pred`` has the largest share, which is the
    score times how far the words tell languages apart.  A null text or one without letters is
    ``und`` with score 0, as is every text if the models know no language.
    """
    languages, key = models.languages, uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held_by_worker(("language", key), lambda: WordTable(models.words, len(languages)))
        for batch in slices(batches):
            found = list(predict(batch.column(1).to_pylist(), table, languages))
            names, scores, sets = zip(*found) if found else ((), (), ())
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            arrays = [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sets, kind)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "lang_pred", "score", "languages"])

    rows = id_and_text(docs, id_col, text_col)
    shares = T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())]))
    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("languages", shares)]
    return rows.mapInArrow(run, T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType), *found]))


def drop_undetermined(docs: DataFrame, models: CharacterModels, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows in which :func:`identify` tells no language; each row is judged by itself, whatever its id."""
    languages, key = models.languages, uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held_by_worker(("language", key), lambda: WordTable(models.words, len(languages)))
        for batch in slices(batches):
            texts = batch.column(batch.schema.get_field_index(text_col)).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array([lang != UNDETERMINED for lang, _, _ in predict(texts, table, languages)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
