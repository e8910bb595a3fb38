"""Exact nearest neighbours by cosine, among texts that share a word or among all.

The points are put in clusters around some of them.  A cluster's reach, the least cosine between
its centre and a point, bounds the cosine of a query with all its points.  Blocks of queries meet
blocks of points in matrix products, so neither near points nor common words form pairs as rows.
There each query first reads the clusters whose centres are nearest; the k-th best cosine found is
a bar, and only clusters whose bound reaches it are read as well.  Bounds are worked out where they
are used, so a row that travels holds its vector and words, whatever the number of clusters.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simlabel.operators.cells import PART_ROWS, Best, WordScores, compare_in_cells, lists
from simlabel.session import materialize

MOST_CLUSTERS = 1000
FIRST_READ = 3  # clusters that a query reads before others are judged
TIE_DECIMALS = 12
QUERIES_AT_ONCE = 1024


@dataclass
class Centres:
    """Centre and reach of each cluster; points without a direction have the last one, if there are any."""

    vectors: np.ndarray
    reach: np.ndarray
    flat: bool

    def __len__(self) -> int:
        return len(self.reach)

    def bounds(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cosine of each query with each centre, and the bound on its cosine with the cluster's points."""
        near = np.zeros((len(units), len(self)))
        near[:, : len(self.vectors)] = np.minimum(units @ self.vectors.T, 1) if len(self.vectors) else 0
        apart = near * self.reach + np.sqrt(np.maximum(0, 1 - near * near) * np.maximum(0, 1 - self.reach * self.reach))
        bound = np.where(near >= self.reach, 1.0, apart)
        if self.flat:
            bound[:, -1] = 0
        return near, bound


@dataclass
class Clusters:
    """Points with their cluster, and the clusters' centres."""

    points: DataFrame
    centres: Centres


def vectors_of(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """The ``unit`` column as a matrix."""
    rows = pa.table(table)
    return lists(rows, "unit")[1].reshape(len(rows), -1)


def assign_clusters(batches: Iterable[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows with the nearest centre's cosine and number; those without a direction get the next number."""
    for batch in batches:
        for at in range(0, len(batch), QUERIES_AT_ONCE):
            rows = batch.slice(at, QUERIES_AT_ONCE)
            units = vectors_of(rows)
            near, cluster = np.zeros(len(rows)), np.full(len(rows), len(centres))
            directed = units.any(1)
            if directed.any():
                cosines = units[directed] @ centres.T
                near[directed], cluster[directed] = cosines.max(1), cosines.argmax(1)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(near), pa.array(cluster, pa.int32())], [*rows.schema.names, "near", "cluster"])


def cluster_points(points: DataFrame) -> Clusters:
    """Clusters of the points, about as many as the root of their number; ``place`` rises with ``order``."""
    directed = points.where(F.exists("unit", lambda x: x != 0))
    count = min(MOST_CLUSTERS, math.isqrt(directed.count()))
    picked = directed.select("key", "unit").orderBy(F.xxhash64("key"), "key").limit(count).collect()
    centres = np.array([r["unit"] for r in picked], float)
    words = F.transform("words", lambda w: F.xxhash64(w)).alias("words")
    rows = points.select("key", "unit", words, "order")
    schema = T.StructType([*rows.schema, T.StructField("near", T.DoubleType()), T.StructField("cluster", T.IntegerType())])
    placed = rows.mapInArrow(lambda b: assign_clusters(b, centres), schema).orderBy("order")
    placed = materialize(placed.select("key", F.monotonically_increasing_id().alias("place"), "unit", "words", "near", "cluster"), "clustered-points")
    reach = {r["cluster"]: r["reach"] for r in placed.groupBy("cluster").agg(F.min("near").alias("reach")).collect()}
    flat = len(picked) in reach
    # A little less, for what rounding may have added.
    reaches = [reach.get(i, 1.0) - 1e-12 for i in range(len(picked))] + [0.0] * flat
    return Clusters(placed.drop("near"), Centres(centres, np.array(reaches), flat))


def clusters_to_read(queries: DataFrame, clusters: Clusters, k: int) -> DataFrame:
    """``query, cluster``: the clusters that can hold one of a query's ``k`` nearest points."""
    hashed = queries.select("query", "unit", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    best = Window.partitionBy("query").orderBy(F.col("score").desc())
    found = meet(hashed, clusters, k).withColumn("n", F.row_number().over(best)).where(F.col("n") == k)
    bars = found.select("query", (F.col("score") - 1e-9).alias("bar"))
    centres = clusters.centres

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cluster = np.nonzero(centres.bounds(vectors_of(batch))[1] >= batch.column(2).to_numpy(zero_copy_only=False)[:, None])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(cluster, pa.int32())], ["query", "cluster"])

    known = hashed.join(bars, "query", "left").select("query", "unit", F.coalesce("bar", F.lit(-2.0)).alias("bar"))
    return known.mapInArrow(run, T.StructType([known.schema["query"], T.StructField("cluster", T.IntegerType())]))


def meet_cell(queries: pa.Table, points: pa.Table, centres: Centres, k: int) -> pa.RecordBatch:
    """The ``k`` nearest points of one cell that share a word with each query."""
    points = points.sort_by([("cluster", "ascending"), ("place", "ascending")])
    units, others = vectors_of(queries), vectors_of(points)
    places, cluster = points["place"].to_numpy(), points["cluster"].to_numpy()
    asked, held = ((row, word, np.ones(len(row))) for row, word in (lists(queries, "words"), lists(points, "words")))
    words = WordScores(asked, len(queries), held, len(points))
    best = Best(np.full(len(queries), -2.0), k, TIE_DECIMALS)
    starts = np.flatnonzero(np.diff(cluster, prepend=-1))
    ends, present = np.append(starts[1:], len(points)), cluster[starts]

    def read(some: np.ndarray, start: int, end: int) -> None:
        near = units[some] @ others[start:end].T
        reaches = (near >= best.bars[some][:, None] - 1e-11).any(1)
        some, near = some[reaches], near[reaches]
        if not len(some):
            return
        near[words.scores(some, start, end) <= 0] = -np.inf

        def cosines(row, column):  # summed in one order, so that equal points tie
            total = np.zeros(len(row))
            for j in range(units.shape[1]):
                total += units[some[row], j] * others[start + column, j]
            return total

        best.add(some, places[start:end], near, cosines)

    for at in range(0, len(queries), QUERIES_AT_ONCE):
        block = np.arange(at, min(at + QUERIES_AT_ONCE, len(queries)))
        near, bound = (of_all[:, present] for of_all in centres.bounds(units[block]))
        last = max(0, len(present) - FIRST_READ)
        first = near >= np.partition(near, last, axis=1)[:, last, None]
        for second in (False, True):
            for i, (start, end) in enumerate(zip(starts, ends)):
                # The bars rise as clusters are read.
                chosen = ~first[:, i] & (bound[:, i] >= best.bars[block] - 1e-9) if second else first[:, i]
                step = max(1, 2**22 // (end - start))
                reading = block[chosen]
                for begin in range(0, len(reading), step):
                    read(reading[begin : begin + step], start, end)
    return best.found(queries["query"].combine_chunks())


def meet(asked: DataFrame, clusters: Clusters, k: int, part_rows: int = PART_ROWS) -> DataFrame:
    """``query, place, score``: for each query the ``k`` nearest points of each cell, at least, that share a word with it."""
    schema, centres = f"query {asked.schema['query'].dataType.simpleString()}, place long, score double", clusters.centres
    return compare_in_cells(asked, clusters.points.drop("key"), lambda q, p: meet_cell(q, p, centres, k), schema, part_rows)


def nearest(queries: DataFrame, points: DataFrame, k: int = 5, part_rows: int = PART_ROWS) -> DataFrame:
    """``query, rank, key, cosine`` of the ``k`` nearest points that share a word, all if fewer do.

    ``queries`` holds ``query, unit, words``; ``points`` holds ``key, unit, words, order``.  Cosines
    equal at 12 decimals go by ``order``.  To search among all points, give every row the same word;
    such short rows can meet in larger parts (``part_rows``), of which each row is sent fewer copies.
    """
    clusters = cluster_points(points)
    hashed = queries.select("query", "unit", F.transform("words", lambda w: F.xxhash64(w)).alias("words"))
    order = Window.partitionBy("query").orderBy(F.round("score", TIE_DECIMALS).desc(), "place")
    found = meet(hashed, clusters, k, part_rows).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.join(clusters.points.select("place", "key"), "place").select("query", "rank", "key", F.col("score").alias("cosine"))
