"""Sentence embedding: the mean of a sentence's word vectors, and that mean at unit length.

Embeddings depend only on the sentence text, so they are computed once per distinct
sentence and joined back to rows by a compact sentence key.  Repeated texts, such as a
description that makes up a large share of all rows, collapse during the map-side part
of the de-duplication and never form a hot partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlabel.functions.text import ENGLISH_STOP_WORDS, drop_stop_words, word_tokens
from simlabel.functions.vectors import scale_to_unit, zeros
from simlabel.operators.corpus import distinct_sentences, sentence_key
from simlabel.operators.word_vectors import usable_word_vectors

# Largest word-vector table joined by broadcast; above it the word join shuffles.
MAX_BROADCAST_WORDS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it and finding at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def sentence_words(
    sentence: str | Column,
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> Column:
    """Tokens of a sentence with stop words removed."""
    s = F.col(sentence) if isinstance(sentence, str) else sentence
    return drop_stop_words(tokenizer(s), stop_words)


def sentence_vectors(
    sentences: DataFrame,
    word_vectors: DataFrame,
    sentence_col: str = "sentence",
    key_col: str = "sid",
    dim: int = 16,
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
    vectors_checked: bool = False,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    broadcast: bool | None = None,
) -> DataFrame:
    """Per distinct sentence key: ``n_words``, ``n_known``, ``embedding`` and ``unit``.

    ``embedding`` is the sum of the known words' vectors divided by the number of words,
    unknown words included; a sentence with no word or no known word (NULL text too)
    gets ``dim`` zeros.  ``unit`` is the embedding at unit length, zero staying zero.

    Plan: (key, text) pairs are de-duplicated with a hash aggregate; each distinct text
    is tokenized once and its words are exploded under the 32-character key only, looked
    up in the vector table (broadcast when its size allows) and summed per key.  The
    partial sums collapse map-side, so the one shuffle after the lookup moves one small
    row per distinct sentence.  ``broadcast`` records an earlier size check of the vector
    table; when it is None the table is counted here.
    """
    distinct = distinct_sentences(sentences, sentence_col, key_col)
    vectors = word_vectors if vectors_checked else usable_word_vectors(word_vectors, dim)
    vectors = vectors.select("word", "vector")
    if broadcast is None:
        vectors = broadcast_if_small(vectors, max_broadcast_words)
    elif broadcast:
        vectors = F.broadcast(vectors)
    exploded = distinct.select(
        key_col, F.explode_outer(sentence_words(sentence_col, tokenizer, stop_words)).alias("word")
    )
    sums = (
        exploded.join(vectors, "word", "left")
        .groupBy(key_col)
        .agg(
            F.count("word").alias("n_words"),
            F.count("vector").alias("n_known"),
            *[F.sum(F.col("vector")[j]).alias(f"_sum{j}") for j in range(dim)],
        )
    )
    divisor = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    embedding = F.array(*[F.coalesce(F.col(f"_sum{j}"), F.lit(0.0)) / divisor for j in range(dim)])
    return sums.select(
        key_col,
        "n_words",
        "n_known",
        F.when(F.col("n_known") > 0, embedding).otherwise(zeros(dim)).alias("embedding"),
    ).withColumn("unit", scale_to_unit("embedding"))


def sentence_features(
    rows: DataFrame,
    word_vectors: DataFrame,
    sentence_col: str = "sentence",
    key_col: str = "sid",
    dim: int = 16,
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
    vectors_checked: bool = False,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """One row per distinct sentence: key, sentence, words, counts, embedding and unit.

    Like :func:`sentence_vectors`, with the sentence text and its word list attached.
    """
    distinct = distinct_sentences(rows, sentence_col, key_col)
    vectors = sentence_vectors(
        distinct, word_vectors, sentence_col, key_col, dim, tokenizer, stop_words, vectors_checked, max_broadcast_words
    )
    texts = distinct.withColumn("words", sentence_words(sentence_col, tokenizer, stop_words))
    return texts.join(vectors, key_col, "inner")


def attach_features(
    rows: DataFrame, features: DataFrame, key_col: str = "sid", cols=("embedding", "unit")
) -> DataFrame:
    """Join per-sentence feature columns back to every row by the sentence key."""
    return rows.join(features.select(key_col, *cols), key_col, "left")


def word_lookup(
    rows: DataFrame,
    word_vectors: DataFrame,
    sentence_col: str = "sentence",
    key_col: str = "sid",
    dim: int = 16,
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Per distinct sentence: ``n_words``, ``n_known`` and the ``unknown`` words in text order.

    A word is known when the vector table holds exactly that string with a usable vector.
    """
    base = rows.select(key_col, sentence_col).dropDuplicates([key_col]).withColumn(
        "words", sentence_words(sentence_col, tokenizer, stop_words)
    )
    vocab = broadcast_if_small(
        usable_word_vectors(word_vectors, dim).select("word", F.lit(True).alias("_known")), max_broadcast_words
    )
    exploded = base.select(key_col, F.posexplode_outer("words").alias("pos", "word"))
    per_key = (
        exploded.join(vocab, "word", "left")
        .groupBy(key_col)
        .agg(
            F.count("word").alias("n_words"),
            F.count("_known").alias("n_known"),
            F.collect_list(F.when(F.col("word").isNotNull() & F.col("_known").isNull(), F.struct("pos", "word"))).alias(
                "_unknown"
            ),
        )
    )
    unknown = F.transform(F.array_sort("_unknown"), lambda x: x["word"])
    return base.select(key_col, sentence_col).join(
        per_key.select(key_col, "n_words", "n_known", unknown.alias("unknown")), key_col, "inner"
    )


def model_sentence_vectors(
    sentences: DataFrame,
    word2vec,
    sentence_col: str = "sentence",
    key_col: str = "sid",
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Per distinct sentence key: ``n_words``, ``embedding`` and ``unit`` from a fitted Word2Vec model.

    Same values as :func:`sentence_vectors` with the model's vectors (mean over all words,
    unknown ones included), computed by the model's own transform: each row looks its
    words up in the model's broadcast vocabulary, so there is no explode and no shuffle
    after the de-duplication.
    """
    from pyspark.ml.functions import vector_to_array

    words = distinct_sentences(sentences, sentence_col, key_col).select(
        key_col, sentence_words(sentence_col, tokenizer, stop_words).alias("_words")
    )
    embedded = word2vec.copy().setInputCol("_words").setOutputCol("_embedding").transform(words)
    return embedded.select(
        key_col,
        F.size("_words").cast("bigint").alias("n_words"),
        vector_to_array("_embedding", dtype="float64").alias("embedding"),
    ).withColumn("unit", scale_to_unit("embedding"))


def embed_sentences(
    df: DataFrame,
    word_vectors: DataFrame,
    sentence_col: str = "sentence",
    dim: int = 16,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Every row of ``df`` with ``embedding`` and ``unit`` of its sentence added.

    Vectors are computed once per distinct sentence and joined back by the sentence key.
    """
    keyed = df.withColumn("_sid", sentence_key(sentence_col))
    vectors = sentence_vectors(
        keyed, word_vectors, sentence_col, "_sid", dim, max_broadcast_words=max_broadcast_words
    )
    return attach_features(keyed, vectors, key_col="_sid").drop("_sid")
