"""Vector arithmetic on array columns."""

import math

from simlabel.functions.vectors import array_dot, l2_norm, scale_to_unit
from simlabel.operators.similarity import ClassCentroid, best_of, class_scores


def test_dot_norm_unit(spark):
    df = spark.createDataFrame([([3.0, 4.0], [1.0, 2.0]), ([0.0, 0.0], [1.0, 1.0])], "a array<double>, b array<double>")
    rows = df.select(array_dot("a", "b").alias("d"), l2_norm("a").alias("n"), scale_to_unit("a").alias("u")).collect()
    assert rows[0]["d"] == 11.0 and rows[0]["n"] == 5.0 and rows[0]["u"] == [0.6, 0.8]
    assert rows[1]["d"] == 0.0 and rows[1]["u"] == [0.0, 0.0]


def test_very_small_and_large_vectors_get_unit_length(spark):
    rows = spark.createDataFrame([([3e-200, 4e-200],), ([3e200, 4e200],), ([0.0, 0.0],)], "v array<double>")
    got = [r[0] for r in rows.select(scale_to_unit("v")).collect()]
    assert [[round(x, 12) for x in v] for v in got] == [[0.6, 0.8], [0.6, 0.8], [0.0, 0.0]]


def test_thousands_of_classes_can_be_scored(spark):
    classes = [ClassCentroid(i, f"c{i}", (i / 6000, 1.0)) for i in range(6000)]
    one = spark.createDataFrame([([1.0, 0.0],)], "u array<double>")
    assert one.select(best_of(class_scores("u", classes))["category"]).first()[0] == "c5999"
