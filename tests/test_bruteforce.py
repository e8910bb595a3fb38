"""Centroid scores against a brute-force mean over all (test, training row) pairs, in NumPy."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simlabel.plans.classifier import fit_classifier

WORDS = ["car", "bike", "shop", "window", "house", "knife", "drug", "fraud"]


def _unit(words, table):
    known = [table[w] for w in words if w in table]
    if not words or not known:
        return np.zeros(3)
    v = np.sum(known, axis=0) / len(words)
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


# Made-up sentences: random word lists, some empty, some with words that have no vector.
sentences = st.lists(st.sampled_from(WORDS + ["zzz", "the"]), min_size=0, max_size=4).map(" ".join)


@settings(max_examples=4, deadline=None)
@given(
    train=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), sentences), min_size=1, max_size=12),
    test=st.lists(sentences, min_size=1, max_size=6),
    seed=st.integers(0, 10_000),
)
def test_centroid_scores_equal_pairwise_means(spark, train, test, seed):
    rng = np.random.default_rng(seed)
    table = {w: rng.normal(size=3) for w in WORDS}
    vectors = spark.createDataFrame([(w, [float(x) for x in v]) for w, v in table.items()], "word string, vector array<double>")
    train_df = spark.createDataFrame(train, "category string, sentence string")
    model = fit_classifier(train_df, vectors, dim=3)
    scored = model.sentence_scores(spark.createDataFrame([(s,) for s in test], "sentence string"))
    labels = {c.category: c.label for c in model.classes}
    for row in scored.collect():
        u = _unit(row["sentence"].split(), table)
        got = {x["label"]: x["score"] for x in row["scores"]}
        for category, label in labels.items():
            members = [_unit(s.split(), table) for c, s in train if c == category]
            expected = float(np.mean([u @ t for t in members]))
            assert got[label] == pytest.approx(expected, abs=1e-12)
