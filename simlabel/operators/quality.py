"""Data checks on labelled reports: validity, empty texts, label conflicts, copies, vocabulary.

Where a check looks at words, rows are first counted per distinct sentence key and the
text is tokenized once per distinct sentence, so a description repeated in millions of
rows costs one tokenization and the explode/aggregate steps never see a hot key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlabel.functions.text import ENGLISH_STOP_WORDS, word_tokens
from simlabel.operators.corpus import TEST, TRAIN, count_by_sentence
from simlabel.operators.embedding import sentence_words


def validate_reports(df: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Per row: ``valid`` and ``reason`` ('null_category', then 'null_text'; NULL when valid).

    Empty or punctuation-only text is valid: it becomes a zero vector that still counts.
    """
    reason = (
        F.when(F.col("category").isNull(), F.lit("null_category"))
        .when(F.col("descript").isNull(), F.lit("null_text"))
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def empty_text_audit(
    df: DataFrame,
    text_col: str = "descript",
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Rows whose text has no word left to embed, with ``reason``.

    'null_text' for NULL, 'no_tokens' when the tokenizer finds nothing, else
    'only_stop_words'.  Rows with at least one word are left out.
    """
    tokens = tokenizer(F.col(text_col))
    words = sentence_words(F.col(text_col), tokenizer, stop_words)
    reason = (
        F.when(F.col(text_col).isNull(), F.lit("null_text"))
        .when(F.size(tokens) == 0, F.lit("no_tokens"))
        .otherwise(F.lit("only_stop_words"))
    )
    return df.where(F.size(words) == 0).withColumn("reason", reason)


def repeated_rows(df: DataFrame, id_col: str = "report_id") -> DataFrame:
    """Ids that occur in more than one row, with ``copies``."""
    return (
        df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )


def sentence_counts(df: DataFrame, by: tuple[str, ...] = (), key_col: str = "sid") -> DataFrame:
    """Rows counted per (text, *by) with the sentence key; a hash aggregate keyed on the text."""
    return count_by_sentence(df, by, "sentence", key_col)


def conflicting_labels(df: DataFrame, key_col: str = "sid") -> DataFrame:
    """Sentences carrying two or more distinct categories.

    ``rows`` counts their rows, ``categories`` lists the categories in code-point order,
    ``top_category`` has the most rows (ties to the smaller text) with ``top_rows``.
    """
    usable = df.where(F.col("category").isNotNull() & F.col("sentence").isNotNull())
    per_cat = sentence_counts(usable, ("category",), key_col)
    top = F.min_by(F.struct(F.col("category"), F.col("rows")), F.struct(-F.col("rows"), F.col("category")))
    return (
        per_cat.groupBy(key_col, "sentence")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.array_sort(F.collect_list("category")).alias("categories"),
            top.alias("_top"),
        )
        .where(F.size("categories") >= 2)
        .select(
            "sentence", "rows", "categories",
            F.col("_top.category").alias("top_category"), F.col("_top.rows").cast("bigint").alias("top_rows"),
        )
    )


def split_balance(df: DataFrame, side_col: str = "side") -> DataFrame:
    """Per category (NULL one group): train and test row counts and the train share."""
    return (
        df.groupBy("category")
        .agg(
            F.count_if(F.col(side_col) == TRAIN).alias("train_rows"),
            F.count_if(F.col(side_col) == TEST).alias("test_rows"),
        )
        .withColumn("train_share", F.col("train_rows") / (F.col("train_rows") + F.col("test_rows")))
    )


def train_test_overlap(df: DataFrame, side_col: str = "side") -> DataFrame:
    """How many test rows and distinct test texts repeat a training text exactly.

    Both sides are reduced to distinct texts (with row counts) before they are joined.
    """
    train_keys = (
        df.where(
            (F.col(side_col) == TRAIN) & F.col("category").isNotNull() & F.col("sentence").isNotNull()
        )
        .select("sentence")
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    test = (
        df.where(F.col(side_col) == TEST)
        .groupBy("sentence")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_has_text", F.col("sentence").isNotNull())
    )
    joined = test.join(train_keys, "sentence", "left")
    seen = F.coalesce(F.col("_seen"), F.lit(False)) & F.col("_has_text")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.sum(F.when(seen, F.col("_rows"))), F.lit(0)).cast("bigint").alias("seen_rows"),
        F.count_if(F.col("_has_text")).alias("test_sentences"),
        F.count_if(seen).alias("seen_sentences"),
    ).select(
        "test_rows", "seen_rows",
        F.try_divide(F.col("seen_rows").cast("double"), F.col("test_rows")).alias("seen_share"),
        "test_sentences", "seen_sentences",
    )


def vocabulary_counts(
    df: DataFrame,
    key_col: str = "sid",
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Per word: ``occurrences`` over all word lists and ``reports`` = rows containing it."""
    per_sentence = sentence_counts(df, (), key_col)
    # In sorted words, one that differs from the word before it is the sentence's first of its kind.
    ordered = per_sentence.select("rows", F.array_sort(sentence_words("sentence", tokenizer, stop_words)).alias("_words"))
    is_first = F.transform(
        "_words", lambda w, i: F.struct(w.alias("word"), ((i == 0) | (F.get("_words", i - 1) != w)).alias("first"))
    )
    words = ordered.select("rows", F.inline(is_first))
    return words.groupBy("word").agg(
        F.sum("rows").cast("bigint").alias("occurrences"),
        F.sum(F.when(F.col("first"), F.col("rows"))).cast("bigint").alias("reports"),
    )


def approx_vocabulary_size(
    df: DataFrame,
    text_col: str = "sentence",
    relative_sd: float = 0.01,
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Exact word total and a HyperLogLog estimate of distinct words, in one pass without a shuffle."""
    words = df.select(F.explode(sentence_words(text_col, tokenizer, stop_words)).alias("word"))
    return words.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_words"),
        F.approx_count_distinct("word", relative_sd).cast("bigint").alias("distinct_words"),
    )


def vocabulary_coverage(df: DataFrame, features: DataFrame, key_col: str = "sid") -> DataFrame:
    """Per category (NULL one group): rows, words, known words, coverage and rows with no known word."""
    counts = count_by_sentence(df, ("category",), key_col=key_col, out="_rows")
    joined = counts.join(features.select(key_col, "n_words", "n_known"), key_col, "left")
    rows = F.col("_rows")
    return (
        joined.groupBy("category")
        .agg(
            F.sum(rows).cast("bigint").alias("rows"),
            F.sum(rows * F.col("n_words")).cast("bigint").alias("words"),
            F.sum(rows * F.col("n_known")).cast("bigint").alias("known_words"),
            F.coalesce(F.sum(F.when(F.col("n_known") == 0, rows)), F.lit(0)).cast("bigint").alias("empty_rows"),
        )
        .withColumn("coverage", F.try_divide(F.col("known_words").cast("double"), F.col("words")))
        .select("category", "rows", "words", "known_words", "coverage", "empty_rows")
    )


def top_words_by_category(
    df: DataFrame,
    k: int = 10,
    key_col: str = "sid",
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Each category's ``k`` most frequent words (ties by word), with ``rank`` and ``occurrences``.

    The rank filter lets Spark keep only the top ``k`` per category in each partition
    before the final ranking, so a large category never gathers its whole vocabulary.
    """
    from pyspark.sql import Window

    per_sentence = sentence_counts(df.where(F.col("category").isNotNull()), ("category",), key_col)
    words = per_sentence.select(
        "category", "rows", F.explode(sentence_words("sentence", tokenizer, stop_words)).alias("word")
    )
    counts = words.groupBy("category", "word").agg(F.sum("rows").cast("bigint").alias("occurrences"))
    order = Window.partitionBy("category").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "word", "occurrences")
    )


def sentences_with_same_words(
    df: DataFrame,
    key_col: str = "sid",
    tokenizer: Callable[[Column], Column] = word_tokens,
    stop_words=ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Groups of different texts whose sorted word lists are equal and non-empty."""
    per_sentence = sentence_counts(df.where(F.col("sentence").isNotNull()), (), key_col)
    keyed = per_sentence.select(
        "sentence", "rows", F.array_sort(sentence_words("sentence", tokenizer, stop_words)).alias("words")
    ).where(F.size("words") > 0)
    return (
        keyed.groupBy("words")
        .agg(
            F.count(F.lit(1)).alias("sentences"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.min("sentence").alias("example"),
        )
        .where(F.col("sentences") >= 2)
    )
