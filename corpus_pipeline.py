"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept, and is written before the next
one starts, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.llm import exact_dedup, language, near_dedup, packing, personal_data
from simlabel.llm.queries import tokenizer_definition
from simlabel.llm.texts import join_few
from simlabel.session import materialize
from simlabel.sources import read_table


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Have the session hand at most 1000 texts at once to Python.

    Spark's default of 10,000 takes tens of megabytes for a batch, several times over in an
    executor and in each of its Python workers.  The setting stays, as a stage runs when its
    result is written.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= 1000:
            spark.conf.set(BATCH_ROWS, "1000")
        return stage(spark, docs, sf_dir)

    return run_stage


def whole_rows(docs: DataFrame) -> Column:
    """Each row as a struct, so that what is decided on a row stays with it, whatever its id."""
    return F.struct(*(docs[c] for c in docs.columns)).alias("doc")


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: those without text or letters.

    Without any labelled text no language is known, and every text with letters stays.
    """
    models = language.fit(docs.where("lang is not null").select("doc_id", "text", "lang"))
    if not models.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return language.drop_undetermined(docs, models)


@in_small_batches
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the row with the largest id."""
    return exact_dedup.drop_duplicates(docs)


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, texts that share 80 % of their shingles, keep the document with the smallest id.

    Rows are told apart by a number of their own; those without an id come last.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), whole_rows(docs)), "numbered-texts")
    found = near_dedup.near_duplicates(rows.select("row", "doc.text"), id_col="row", similarity=0.8)
    groups = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
    groups = materialize(groups, "near-copies")
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    rejected = materialize(groups.select("row").join(kept, "row", "left_anti"), "rejected")
    return join_few(rows, rejected, "row", "left_anti").select("doc.*")


@in_small_batches
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return personal_data.redact(docs, personal_data.fit(docs))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 4096.

    A row is a document, or a part of one that is longer: its ``ids``, and where they stand
    (``sequence_id``, ``offset``).  A training sequence is the ids of its rows by ``offset``.
    """
    return packing.pack_documents(docs, tokenizer_definition("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
