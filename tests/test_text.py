"""Tokenizers and stop words on hand-made sentences, including odd ones."""

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from simlabel.functions.text import ENGLISH_STOP_WORDS, drop_stop_words, lower_text
from simlabel.operators.text import remove_stop_words, tokenize, tokenize_unicode, tokenize_whitespace

CASES = [
    ("Don't  stop, isn't_it 42?", ["don", "t", "stop", "isn", "t_it", "42"], ["don't", "", "stop,", "isn't_it", "42?"]),
    ("café über 東京", ["caf", "ber"], ["café", "über", "東京"]),
    (" a  b  ", ["a", "b"], ["", "a", "", "b"]),
    ("?!", [], ["?!"]),
    ("", [], [""]),
    ("   ", [], []),
    ("tab\there\nnew line\r", ["tab", "here", "new", "line"], ["tab", "here", "new", "line"]),
    (None, [], []),
]


@pytest.fixture(scope="module")
def sentences(spark):
    return spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(CASES)], "i int, sentence string")


def _by_id(df, col):
    return {r["i"]: r[col] for r in df.collect()}


def test_word_tokens(sentences):
    got = _by_id(tokenize(sentences), "tokens")
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_whitespace_tokens(sentences):
    got = _by_id(tokenize_whitespace(sentences), "tokens")
    assert [got[i] for i in range(len(CASES))] == [c[2] for c in CASES]


def test_unicode_tokens(sentences):
    got = _by_id(tokenize_unicode(sentences), "tokens")
    assert got[1] == ["café", "über", "東京"]
    assert got[0] == ["don", "t", "stop", "isn", "t_it", "42"]


def test_word_tokens_match_mllib_regex_tokenizer(sentences):
    non_null = sentences.where(F.col("sentence").isNotNull())
    twin = RegexTokenizer(inputCol="sentence", outputCol="twin", pattern="\\W").transform(non_null)
    for r in tokenize(twin).collect():
        assert r["tokens"] == r["twin"]


def test_whitespace_tokens_match_mllib_tokenizer(sentences):
    non_null = sentences.where(F.col("sentence").isNotNull())
    twin = Tokenizer(inputCol="sentence", outputCol="twin").transform(non_null)
    for r in tokenize_whitespace(twin).collect():
        assert r["tokens"] == r["twin"]


def test_stop_words_equal_mllib_default():
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_remove_stop_words_keeps_order_and_repeats(spark):
    df = spark.createDataFrame([(["theft", "of", "THE", "bike", "bike", "isn", "not", "no"],)], "tokens array<string>")
    assert remove_stop_words(df).first()["words"] == ["theft", "bike", "bike", "isn"]


def test_remove_stop_words_matches_mllib(spark, sentences):
    toks = tokenize(sentences.where(F.col("sentence").isNotNull()))
    twin = StopWordsRemover(inputCol="tokens", outputCol="twin").transform(toks)
    for r in twin.select(drop_stop_words("tokens").alias("w"), "twin").collect():
        assert r["w"] == r["twin"]


def test_lower_dotted_capital_i(spark):
    row = spark.createDataFrame([("İSTANBUL",)], "s string").select(lower_text("s").alias("l")).first()
    assert row["l"] == "i̇stanbul"
