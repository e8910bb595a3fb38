"""The feature chain: tokens, stop-word removal, sentence embedding and unit vectors.

Word vectors are fitted on the training set only (or supplied), then applied to every
set, so nothing is learned from test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from simlabel.operators.embedding import attach_features, sentence_vectors
from simlabel.operators.text import remove_stop_words, tokenize
from simlabel.plans.classifier import with_sentence_key
from simlabel.plans.experiments import fit_trained_vectors
from simlabel.session import new_work_dir


def featurize(
    train: DataFrame,
    *others: DataFrame,
    word_vectors: DataFrame | None = None,
    model_dir: str | None = None,
    dim: int = 16,
    seed: int = 123,
    num_partitions: int | None = None,
) -> tuple[DataFrame, ...]:
    """Each input with ``tokens, words, embedding, unit`` added; vectors come from ``train`` only.

    Inputs hold a lower-cased ``sentence`` column; their other columns pass through.
    """
    if word_vectors is None:
        model_dir = model_dir or new_work_dir(train.sparkSession, "features")
        word_vectors = fit_trained_vectors(train, model_dir, dim=dim, seed=seed, num_partitions=num_partitions)
    out = []
    for df in (train, *others):
        keyed = with_sentence_key(df)
        vectors = sentence_vectors(keyed, word_vectors, dim=dim)
        featured = remove_stop_words(tokenize(attach_features(keyed, vectors)))
        out.append(featured.drop("sid") if "sid" not in df.columns else featured)
    return tuple(out)
