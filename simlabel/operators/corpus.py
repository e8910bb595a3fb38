"""Corpus preparation: pick the text and class columns, lower-case, split into train and test.

Each function takes and returns a DataFrame and passes the caller's other columns through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlabel.functions.hashing import hash_bucket
from simlabel.functions.text import lower_text

TRAIN = "train"
TEST = "test"


def select_labelled(
    df: DataFrame,
    text_col: str = "descript",
    category_col: str = "category",
    keep: Sequence[str] = ("report_id",),
) -> DataFrame:
    """Keep ``keep`` columns, the text renamed to ``sentence`` and the class as ``category``.

    Values are unchanged (no case change, no trimming); no row is added or dropped.
    """
    return df.select(*keep, F.col(text_col).alias("sentence"), F.col(category_col).alias("category"))


def lowercase_sentences(df: DataFrame, col: str = "sentence") -> DataFrame:
    """Replace ``col`` by its lower-cased text, the key later used to group predictions."""
    return df.withColumn(col, lower_text(col))


def sentence_key(sentence: str | Column = "sentence") -> Column:
    """Compact fixed-width key of a sentence text (MD5 hex; NULL text has its own key).

    Joins and shuffles keyed on it move 32 characters instead of texts that can run to
    tens of thousands of characters.
    """
    s = F.col(sentence) if isinstance(sentence, str) else sentence
    return F.coalesce(F.md5(s), F.lit("null"))


def distinct_sentences(rows: DataFrame, sentence_col: str = "sentence", key_col: str = "sid") -> DataFrame:
    """Distinct (key, text) pairs; the key is computed after de-duplication when missing."""
    if key_col in rows.columns:
        return rows.select(key_col, sentence_col).distinct()
    return rows.select(sentence_col).distinct().withColumn(key_col, sentence_key(sentence_col))


def count_by_sentence(
    rows: DataFrame,
    by: Sequence[str] = (),
    sentence_col: str = "sentence",
    key_col: str = "sid",
    out: str = "rows",
) -> DataFrame:
    """Rows counted per (text, *by), with the sentence key added to the counted table.

    Grouping hashes the text once per row; the MD5 key is then computed once per
    distinct combination instead of once per row.
    """
    keys = [key_col] if key_col in rows.columns else []
    counts = rows.groupBy(*keys, sentence_col, *by).agg(F.count(F.lit(1)).alias(out))
    return counts if keys else counts.withColumn(key_col, sentence_key(sentence_col))


def keyed_side(
    key: str | Column,
    train_share: float = 0.6,
    salt: str = "123",
    buckets: int = 10000,
    null_side: str = TEST,
) -> Column:
    """'train' when the key's hash bucket is below ``train_share * buckets``, else 'test'."""
    bucket = hash_bucket(key, salt=salt, buckets=buckets)
    cut = int(round(train_share * buckets))
    return F.when(bucket.isNull(), F.lit(null_side)).when(bucket < cut, F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_keyed(
    df: DataFrame,
    key: str | Column = "report_id",
    train_share: float = 0.6,
    salt: str = "123",
    side_col: str = "side",
) -> DataFrame:
    """Add a repeatable train/test side from a hash of ``key``.

    Equal keys always share a side, and the result does not depend on row order or
    partitioning, so reruns and other engines pick the same rows.  Hashing a text
    column (for example the lower-cased sentence) keeps equal texts on one side.
    """
    return df.withColumn(side_col, keyed_side(key, train_share=train_share, salt=salt))


def split_random_sides(
    df: DataFrame, weights: Sequence[float] = (0.6, 0.4), seed: int = 123, side_col: str = "side"
) -> DataFrame:
    """Add a seeded random, unstratified train/test side to every row.

    One pass with a per-partition seeded generator (the sampler behind ``randomSplit``),
    so each row appears exactly once.  Which rows land where can change with
    partitioning, and equal rows may fall on different sides.
    """
    total = float(sum(weights))
    return df.withColumn(
        side_col, F.when(F.rand(seed) < F.lit(weights[0] / total), F.lit(TRAIN)).otherwise(F.lit(TEST))
    )


def split_corpus(
    df: DataFrame, weights: Sequence[float] = (0.6, 0.4), seed: int = 123, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test).

    Without ``key``: the seeded random row split of ``DataFrame.randomSplit``.  With
    ``key``: a hash of that column (salted with the seed) decides, so the split is
    repeatable across runs, partitionings and engines, and equal keys share a side.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    share = weights[0] / float(sum(weights))
    sided = df.withColumn("_side", keyed_side(key, train_share=share, salt=str(seed)))
    return (
        sided.where(F.col("_side") == TRAIN).drop("_side"),
        sided.where(F.col("_side") == TEST).drop("_side"),
    )
