"""simlabel: label short texts by their mean cosine similarity to labelled ones, on Spark.

Tokenize, drop stop words, embed each sentence as the mean of its word vectors, give
each new sentence the class whose training rows it is most similar to on average, and
evaluate with confusion counts and per-class precision, recall and F1.
"""

from simlabel.plans.classifier import ClassifierModel, fit_classifier, load_classifier
from simlabel.plans.experiments import Holdout, run_holdout, run_trained_holdout

__all__ = [
    "ClassifierModel",
    "Holdout",
    "fit_classifier",
    "load_classifier",
    "run_holdout",
    "run_trained_holdout",
]
