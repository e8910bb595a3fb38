"""Column expressions: text, vector and hashing helpers built from Spark SQL functions."""

from simlabel.functions.hashing import hash_bucket
from simlabel.functions.text import (
    ENGLISH_STOP_WORDS,
    drop_stop_words,
    lower_text,
    unicode_tokens,
    whitespace_tokens,
    word_tokens,
)
from simlabel.functions.vectors import (
    array_dot,
    l2_norm,
    scale_to_unit,
    valid_vector,
    vector_problem,
    zeros,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "array_dot",
    "drop_stop_words",
    "hash_bucket",
    "l2_norm",
    "lower_text",
    "scale_to_unit",
    "unicode_tokens",
    "valid_vector",
    "vector_problem",
    "whitespace_tokens",
    "word_tokens",
    "zeros",
]
