"""The operators applied to whole tables of a data folder, with digests of their outputs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from simlabel.llm import (
    bpe,
    exact_dedup,
    language,
    lexical_search,
    licences,
    near_dedup,
    packing,
    personal_data,
    sharding,
    substring_dedup,
    topk_search,
    toxicity,
)
from simlabel.session import materialize
from simlabel.sources import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays for its text: of equal texts, the largest id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_duplicates(docs).select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; equal texts share a shard."""
    shards = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth embedding with all others."""
    table = read_table(spark, data_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table.where(topk_search.usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    return topk_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, definition), definition)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = {"ids_sha256": F.sha2(ids, 256), "decoded_sha256": F.sha2("decoded", 256)}
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *(c.alias(n) for n, c in digests.items()))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4096, with a checksum of each piece's ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.token_pieces(docs, tokenizer_definition("word_bpe_49k.json"), capacity=4096, end_id=1)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(materialize(digests, "token-pieces"), capacity=4096)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    models = language.fit(docs.where(~held_out() & F.col("lang").isNotNull()).select("doc_id", "text", "lang"))
    return language.identify(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels.where(~held_out()))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return toxicity.score(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near-copies, of which the smallest id stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), similarity=0.85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has."""
    left = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers.

    The counts and ``base_sha256`` cover what the patterns find, ``spans`` everything.
    """
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    by_pattern = F.filter("spans", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, personal_data.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names, with the places of three fixed phrases."""
    found = licences.find_licences(read_table(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["phrase"])

    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    starts = F.transform(phrases, lambda m: m["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, to find test questions in training data."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
