"""Text column expressions: lower-casing, three tokenizers and stop-word removal.

Every function returns a Column, so it runs inside the JVM (no Python per row) and
composes with any select. A NULL text always yields an empty token list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark MLlib's default English stop-word list (StopWordsRemover, "english"), 181 words,
# in its published order.  Entries with an apostrophe can never equal a token of
# ``word_tokens``, which splits at apostrophes, but they do match whitespace tokens.
ENGLISH_STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will",
    "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's",
    "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't",
    "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)

# A token of the default tokenizer: a maximal run of ASCII letters, digits and '_' after
# lower-casing.  This is what splitting on Java's ASCII ``\W`` and dropping empty pieces gives.
WORD_PATTERN = "[a-z0-9_]+"

# A token of the Unicode tokenizer: letters, combining marks, decimal digits and connector
# punctuation (which includes '_').
UNICODE_WORD_PATTERN = "[\\p{L}\\p{M}\\p{Nd}\\p{Pc}]+"

# The six characters Java's ASCII ``\s`` matches: space, tab, newline, vertical tab,
# form feed and carriage return.
WHITESPACE_CHAR = "[ \\t\\n\\x0B\\f\\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text: str | Column) -> Column:
    """Lower-case with the locale-independent Unicode mapping; NULL stays NULL."""
    return F.lower(_col(text))


def _regex_tokens(text: str | Column, pattern: str) -> Column:
    found = F.regexp_extract_all(lower_text(text), F.lit(pattern), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def word_tokens(text: str | Column, pattern: str = WORD_PATTERN) -> Column:
    """Lower-case, then keep the maximal runs matching ``pattern`` in order, repeats kept.

    With the default pattern this is the classic ``\\W`` split: accented and non-Latin
    letters, apostrophes and punctuation separate tokens, and no token is empty.
    """
    return _regex_tokens(text, pattern)


def unicode_tokens(text: str | Column) -> Column:
    """Like :func:`word_tokens`, but accented and non-Latin words stay whole."""
    return _regex_tokens(text, UNICODE_WORD_PATTERN)


def whitespace_tokens(text: str | Column) -> Column:
    """Lower-case and split at every single whitespace character, punctuation kept.

    Follows Java's ``String.split``: leading and inner empty strings are kept, trailing
    ones are dropped, so ``''`` gives ``['']`` and an all-blank text gives ``[]``.
    """
    lowered = lower_text(text)
    trimmed = F.regexp_replace(lowered, WHITESPACE_CHAR + "+\\z", "")
    empty = F.array().cast("array<string>")
    return (
        F.when(lowered.isNull(), empty)
        .when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", empty)
        .otherwise(F.split(trimmed, WHITESPACE_CHAR))
    )


def drop_stop_words(
    tokens: str | Column, stop_words: tuple[str, ...] | list[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Remove tokens equal, ignoring case, to a stop word; order and repeats are kept."""
    lowered_stop = sorted({w.lower() for w in stop_words})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered_stop))
