"""Near-duplicates by MinHash with banding.

A text is the set of its shingles, runs of five words.  Each text gets the least values of
many universal hash functions over its set; texts that agree in a whole band of them meet
in a bucket.  Buckets that share texts form a group, which holds every linked pair but for
a chance below one in a million.  Texts made from one template can fill a group without being
alike, so all but small groups are first parted by rare shingles.  Within a group, signatures
are compared first and the promising pairs then confirmed on their full sets.  A group of more than one cell of texts is
split, and every two of its cells meet in a task.  Tasks report no more links than connect
their texts, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlabel.llm.components import connected_components
from simlabel.llm.texts import id_and_text, join_few, mix, release_held, slices, word_hashes
from simlabel.session import materialize

SHINGLE_WORDS = 5
HASHES = 192  # values of a signature
MISSED = 1e-6  # chance that two texts of just the similarity share no band
SMALL_GROUP = 100  # texts that are compared two by two at once
# Texts of a group meet in cells of about so many texts and shingles.
CELL_TEXTS, CELL_SHINGLES = 2000, 500_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 2**31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 2**32, HASHES, np.uint32)
BAND_FACTORS = _random.integers(0, 2**63, HASHES).astype(np.uint64) | np.uint64(1)
WORD_FACTORS = _random.integers(0, 2**63, SHINGLE_WORDS).astype(np.uint64) | np.uint64(1)


def band_shape(similarity: float) -> tuple[int, int]:
    """Number of bands and values in each: the longest bands that miss few enough similar texts."""
    for rows in range(HASHES, 0, -1):
        if (1 - similarity**rows) ** (HASHES // rows) <= MISSED:
            return HASHES // rows, rows
    raise ValueError(f"{HASHES} hash functions can't find texts of similarity {similarity}")


def agreement_levels(similarity: float) -> list[int]:
    """Least numbers of agreeing values for which pairs are compared, one after the other.

    Pairs below the last one are under the similarity, by six standard deviations.
    """
    least = max(1, math.floor(HASHES * similarity - 6 * math.sqrt(HASHES * similarity * (1 - similarity))))
    return [*range(round(0.97 * HASHES), least, -7), least]


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes((text or b"").lower().split())
    if len(words) < SHINGLE_WORDS:
        return mix((words * WORD_FACTORS[: len(words)]).sum(keepdims=True)) if len(words) else words
    runs = np.lib.stride_tricks.sliding_window_view(words, SHINGLE_WORDS)
    return np.unique(mix((runs * WORD_FACTORS).sum(1)))


def signature(found: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles."""
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (values[at : at + 1024, None] * FACTORS + SHIFTS).min(0), out=least)
    return least


def sign(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Of each text: the size of its set, a digest of the set, and a number for each band."""
    release_held()
    shape = band_shape(similarity)
    used = math.prod(shape)
    factors = BAND_FACTORS[:used].reshape(shape)
    for batch in slices(batches):
        sizes, digests, bands = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text)
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            bands.append(mix((signature(found)[:used].reshape(shape) * factors).sum(1)).view(np.int64) if len(found) else None)
        arrays = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "digest", "bands"])


def links(ids: np.ndarray, texts: list[bytes], second: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Links that connect all similar texts of a task.

    ``second`` is true for texts of the second cell; with two cells, only pairs across count.
    """
    part, whole = Fraction(similarity).limit_denominator(10_000).as_integer_ratio()
    sets = [shingles(t) for t in texts]
    signatures = np.array([signature(s) for s in sets]).astype(np.uint8)
    sizes = np.array([len(s) for s in sets])
    agreement = np.zeros((len(sets), len(sets)), np.uint8)  # of a text with later ones; 0: not to be compared
    for i in range(len(sets) - 1):
        if second.any() and second[i]:
            continue
        near = np.minimum(sizes[i], sizes[i + 1 :]) * whole >= part * np.maximum(sizes[i], sizes[i + 1 :])
        if second.any():
            near &= second[i + 1 :]
        others = np.flatnonzero(near) + i + 1
        agreement[i, others] = (signatures[others] == signatures[i]).sum(1)
    root, out = np.arange(len(sets)), []
    # The closest pairs come first: they connect most texts, and connected ones need no comparison.
    for level in agreement_levels(similarity):
        for i in np.flatnonzero(agreement.max(1, initial=0) >= level).tolist():
            for j in np.flatnonzero((agreement[i] >= level) & (root != root[i])).tolist():
                if root[i] != root[j]:
                    agreement[i, j] = 0  # compared once
                    shared = len(sets[i]) + len(sets[j]) - len(np.union1d(sets[i], sets[j]))
                    if whole * shared >= part * (len(sets[i]) + len(sets[j]) - shared):
                        root[root == root[j]] = root[i]
                        out.append((int(ids[i]), int(ids[j])))
    return out


def link_cells(table: pa.Table, similarity: float) -> pa.Table:
    release_held()
    table = table.sort_by([("cell", "ascending"), ("id", "ascending")])
    cells = table["cell"].to_numpy()
    found = links(table["id"].to_numpy(), table["text"].to_pylist(), cells > cells[0], similarity)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def meetings(rows: DataFrame, key: str) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all ids with the same ``key``: each with the least of them."""
    least = rows.groupBy(key).agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b != last").select(key, "b")
    return rows.join(least, key).select(F.col("id").alias("a"), "b")


def list_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    release_held()
    for batch in slices(batches, 200):
        found = [shingles(text).view(np.int64) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])


def part_by_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """id, component: groups of ``texts`` (id, text) that hold every linked pair; texts without a partner are left out.

    With all shingles in one order, the rarest first, linked texts share one among the first of
    both: a text that lacks them all in common shares too few of the others.  What a template
    gives to all its texts comes last in that order and connects none of them.
    """
    listed = texts.select("id", "text").mapInArrow(list_shingles, "id long, shingles array<long>")
    # Rows are numbered, as several may share an id; before they are exploded, so that a number stays with its text.
    numbered = listed.select("id", "shingles", F.monotonically_increasing_id().alias("row"))
    found = materialize(numbered.select("id", "row", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "group-shingles")
    counts = materialize(found.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-shingles")
    row = Window.partitionBy("row")
    # Shingles that no other text has come first; they connect nothing and are only counted.
    place = F.row_number().over(row.orderBy("texts", "shingle")) + F.col("size") - F.count("*").over(row)
    least_shared = F.ceil(F.col("size") * similarity - 1e-6)
    first = join_few(found, counts, "shingle").withColumn("place", place).where(F.col("place") <= F.col("size") - least_shared + 1)
    return connected_components(meetings(materialize(first.select("id", "shingle"), "rare-shingles"), "shingle"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.85) -> DataFrame:
    """doc_id, n_shingles, component_id (least id reachable over links) and kept (it is that one).

    Texts are linked if they share at least ``similarity`` of the shingles that either has.
    Those with the same set are linked, too.  A text without words is linked with
    nothing.  Rows that share an id are one document.  A row without an id is kept and linked
    with nothing; its component is null.  An empty table gives no rows.
    """
    rows = id_and_text(docs, id_col, text_col)
    signed = materialize(rows.mapInArrow(lambda b: sign(b, similarity), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
    firsts = materialize(sets.agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "distinct-sets")
    buckets = firsts.select("id", F.explode("bands").alias("bucket"))
    met = materialize(connected_components(meetings(buckets, "bucket")), "bucket-groups")
    large = met.groupBy("component").count().where(F.col("count") > SMALL_GROUP).select("component")
    texts = rows.withColumnRenamed("doc_id", "id")
    parted = part_by_rare_shingles(join_few(texts, materialize(met.join(large, "component").select("id"), "large-groups"), "id"), similarity)
    together = met.join(large, "component", "left_anti").select("id", "component").union(parted.select("id", "component"))
    groups = materialize(together.join(firsts.select("id", "size"), "id"), "candidate-groups")
    cells = F.greatest(F.ceil(F.count("*") / CELL_TEXTS), F.ceil(F.sum("size") / CELL_SHINGLES)).cast("int")
    cell = F.pmod(F.xxhash64("id"), F.col("cells")).cast("int")
    dealt = groups.join(groups.groupBy("component").agg(cells.alias("cells")), "component").select("id", "component", "cells", cell.alias("cell"))
    dealt_texts = join_few(texts, materialize(dealt, "candidate-cells"), "id")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other")
    tasks = dealt_texts.select("id", "text", "component", "cell", other).withColumns({"i": F.least("cell", "other"), "j": F.greatest("cell", "other")})
    linked = tasks.drop("other").groupBy("component", "i", "j").applyInArrow(lambda table: link_cells(table, similarity), "a long, b long")
    components = connected_components(linked)
    of_set = firsts.select("digest", "id").join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(of_set, "digest", "left")
    found = found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
