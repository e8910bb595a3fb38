"""Every query against every point, in cells of bounded size, with only the best kept.

Queries and points are both dealt into as many parts; a cell, one task, compares one part of each.
So each row is sent a few times, however many pairs there are, and a pair exists only as a
number in a matrix.  Each cell returns the ``k`` best points of its queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 50_000  # a part's rows at most, about; bounds a task's memory
MOST_COMMON = 256  # words kept as a matrix; others are kept as postings


def compare_in_cells(queries: DataFrame, points: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.RecordBatch], schema: str, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows that ``compare(queries, points)`` returns for each cell.

    Queries have a ``query`` column and points a ``place``, by which they are dealt; columns that both have are of one type.
    """
    spark = points.sparkSession
    largest = max(points.count(), queries.count())
    parts = max(math.isqrt(2 * spark.sparkContext.defaultParallelism) + 1, math.ceil(largest / part_rows))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    def part(column: str):
        return F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")

    asked = queries.select("*", F.lit(True).alias("asks"), part("query").alias("own"), every.alias("other"))
    held = points.select("*", F.lit(False).alias("asks"), part("place").alias("other"), every.alias("own"))
    both = asked.unionByName(held, allowMissingColumns=True).withColumn("cell", F.col("own") * parts + F.col("other")).drop("own", "other")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            rows = pa.Table.from_batches(batches)
            asks = rows["asks"]
            mine, others = rows.filter(asks).combine_chunks(), rows.filter(pc.invert(asks)).combine_chunks()
            if len(mine) and len(others):
                yield compare(mine, others)

    return both.repartitionById(parts * parts, "cell").mapInArrow(run, schema)


def lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The row of each item of a list column, and the items."""
    values = table[column].combine_chunks()
    lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(table)), lengths), values.flatten().to_numpy(zero_copy_only=False)


class Best:
    """The ``k`` best points met so far for each query: the greatest score, then the least place."""

    def __init__(self, bars: np.ndarray, k: int, decimals: int):
        self.k, self.decimals, self.bars = k, decimals, bars.copy()  # scores below a query's bar are of no use
        self.scores = np.full((len(bars), k), -np.inf)
        self.places = np.full((len(bars), k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, points: np.ndarray, scores: np.ndarray, exact: Callable | None = None) -> None:
        """Take in a matrix of scores, -inf for no pair; ``exact`` gives those of some pairs again, equal for equal rows."""
        least = 10.0**-self.decimals
        row, column = np.nonzero(scores > (np.maximum(self.bars[queries], -1e300) - least)[:, None])
        score = exact(row, column) if exact else scores[row, column]
        query, place = queries[row], points[column]
        rounded = np.round(score, self.decimals)
        last = np.round(self.scores[query, -1], self.decimals)
        better = (rounded > last) | ((rounded == last) & (place < self.places[query, -1]))
        query, place, score, rounded = query[better], place[better], score[better], rounded[better]
        if not len(query):
            return
        held = np.unique(query)
        query, place, score = np.r_[query, np.repeat(held, self.k)], np.r_[place, self.places[held].ravel()], np.r_[score, self.scores[held].ravel()]
        order = np.lexsort((place, -np.round(score, self.decimals), query))
        query, place, score = query[order], place[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        first = rank < self.k
        self.scores[query[first], rank[first]], self.places[query[first], rank[first]] = score[first], place[first]
        self.bars[held] = np.maximum(self.bars[held], self.scores[held, -1])

    def found(self, names: pa.Array) -> pa.RecordBatch:
        """``query, place, score`` of what is kept."""
        row, rank = np.nonzero(self.scores > -np.inf)
        return pa.RecordBatch.from_pydict({"query": names.take(pa.array(row)), "place": self.places[row, rank], "score": self.scores[row, rank]})


class WordScores:
    """Sums, over the words that a query and a point share, of the product of their weights.

    Items are (row, word, weight), each word once in a row.  The commonest words form a matrix;
    the others' postings are looked up, and are short.
    """

    def __init__(self, asked: tuple, queries: int, held: tuple, points: int):
        words = np.intersect1d(asked[1], held[1])

        def known(row, word, weight):
            at = np.minimum(np.searchsorted(words, word), max(0, len(words) - 1))
            here = words[at] == word if len(words) else np.zeros(len(word), bool)
            return row[here], at[here], weight[here]

        (q, q_word, q_weight), (p, p_word, p_weight) = known(*asked), known(*held)
        common = np.argsort(-np.bincount(p_word, minlength=len(words)), kind="stable")[:MOST_COMMON]
        column = np.full(len(words), -1)
        column[common] = np.arange(len(common))
        self.queries, self.points, self.count = np.zeros((queries, len(common))), np.zeros((points, len(common))), points
        for matrix, row, word, weight in ((self.queries, q, q_word, q_weight), (self.points, p, p_word, p_weight)):
            dense = column[word] >= 0
            matrix[row[dense], column[word[dense]]] = weight[dense]
        rare = column[q_word] < 0
        order = np.argsort(q[rare], kind="stable")
        self.q_word, self.q_weight = q_word[rare][order], q_weight[rare][order]
        self.starts = np.searchsorted(q[rare][order], np.arange(queries + 1))
        rare = column[p_word] < 0
        code = p_word[rare] * points + p[rare]
        order = np.argsort(code)
        self.postings, self.p_weight = code[order], p_weight[rare][order]

    def scores(self, queries: np.ndarray, start: int, end: int) -> np.ndarray:
        """The scores of some queries with the points from ``start`` to ``end``; 0 where no word is shared."""
        out = self.queries[queries] @ self.points[start:end].T
        if len(self.q_word) and len(self.postings):
            row, item = spread(self.starts[queries], self.starts[queries + 1])
            first = self.q_word[item] * self.count
            owner, posting = spread(np.searchsorted(self.postings, first + start), np.searchsorted(self.postings, first + end))
            point = self.postings[posting] % self.count - start
            np.add.at(out, (row[owner], point), self.q_weight[item[owner]] * self.p_weight[posting])
        return out


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each range, repeated, and the whole numbers that it spans."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(starts)), lengths)
    return owner, np.arange(len(owner)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
