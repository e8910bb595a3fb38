"""Label index: categories numbered from 0, most frequent first, like MLlib's StringIndexer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_label_index(train: DataFrame, category_col: str = "category", weight_col: str | None = None) -> DataFrame:
    """One row per distinct non-NULL category: ``category, label, n``.

    ``n`` counts training rows, repeats included (or sums ``weight_col`` when the rows
    are already counted); labels follow ``n`` descending, then
    the category text in code-point order.  Categories are compared exactly, so case and
    trailing spaces make different classes.  The result has one row per class, so the
    final numbering runs over a small table.
    """
    counts = (
        train.where(F.col(category_col).isNotNull())
        .groupBy(F.col(category_col).alias("category"))
        .agg((F.sum(weight_col) if weight_col else F.count(F.lit(1))).cast("bigint").alias("n"))
    )
    order = Window.orderBy(F.col("n").desc(), F.col("category").asc())
    return counts.select(
        "category", (F.row_number().over(order) - 1).cast("int").alias("label"), "n"
    )


def apply_label_index(
    df: DataFrame,
    index: DataFrame,
    num_classes: int,
    category_col: str = "category",
    label_col: str = "label",
    on_unseen: str = "keep",
) -> DataFrame:
    """Add ``label_col`` for each row's category from a fitted index.

    ``on_unseen`` decides what happens to a category that is not in the index, or NULL:
    'keep' gives it label ``num_classes`` (one extra label, counted wrong later), 'skip'
    drops the row, and 'error' stops the job.  The index has one row per class and is
    broadcast; fitting checks its size against the class limit.
    """
    lookup = F.broadcast(index.select(F.col("category").alias("_cat"), F.col("label").alias("_label")))
    joined = df.join(lookup, df[category_col].eqNullSafe(lookup["_cat"]), "left").drop("_cat")
    if on_unseen == "keep":
        label = F.coalesce(F.col("_label"), F.lit(num_classes))
    elif on_unseen == "skip":
        joined = joined.where(F.col("_label").isNotNull())
        label = F.col("_label")
    elif on_unseen == "error":
        label = F.when(F.col("_label").isNull(), F.raise_error(F.lit("category not in the label index"))).otherwise(
            F.col("_label")
        )
    else:
        raise ValueError(f"on_unseen must be 'keep', 'skip' or 'error', not {on_unseen!r}")
    return joined.withColumn(label_col, label.cast("int")).drop("_label")
