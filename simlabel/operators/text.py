"""Tokenizers and stop-word removal as DataFrame steps over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame

from simlabel.functions.text import (
    ENGLISH_STOP_WORDS,
    WORD_PATTERN,
    drop_stop_words,
    unicode_tokens,
    whitespace_tokens,
    word_tokens,
)


def tokenize(df: DataFrame, col: str = "sentence", out: str = "tokens", pattern: str = WORD_PATTERN) -> DataFrame:
    """Lower-case ``col`` and keep the runs of ASCII word characters as ``out``."""
    return df.withColumn(out, word_tokens(col, pattern))


def tokenize_unicode(df: DataFrame, col: str = "sentence", out: str = "tokens") -> DataFrame:
    """Lower-case ``col`` and keep runs of Unicode letters, marks, digits and '_' as ``out``."""
    return df.withColumn(out, unicode_tokens(col))


def tokenize_whitespace(df: DataFrame, col: str = "sentence", out: str = "tokens") -> DataFrame:
    """Lower-case ``col`` and split it at single whitespace characters, punctuation kept."""
    return df.withColumn(out, whitespace_tokens(col))


def remove_stop_words(
    df: DataFrame, col: str = "tokens", out: str = "words", stop_words=ENGLISH_STOP_WORDS
) -> DataFrame:
    """Drop stop words from the token list ``col`` (ignoring case), keeping order and repeats."""
    return df.withColumn(out, drop_stop_words(col, stop_words))
