"""Exact top-k inner products by an impact-ordered, score-at-a-time index.

Candidates are dealt into blocks of bounded size.  Each goes to one task, which indexes it
once and lets the queries stream past: a posting segment lists the vectors that share one
quantised value (its impact) in one dimension.  Segments are processed from the largest
impact down, adding to the scores of some queries at a time, until the bounds on what is
left prove that few candidates can still be among the best; those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP = 8  # values are quantised to multiples of it
CANDIDATE_BLOCK, QUERIES_AT_ONCE = 16384, 128
# Processing stops once at most so many candidates a query, times k, can be among its best.
FEW = 8


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of vectors, shorter ones filled with zeros; with ``width``, longer ones are cut there."""
    lengths = np.diff(np.asarray(column.offsets)) if len(column) else np.zeros(0, int)
    out = np.zeros((len(column), max(width or 0, lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out[:, :width]


def segments(vectors: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """(impact, dimension, vectors' numbers), by falling absolute impact; impact 0 adds nothing."""
    impact = np.round(vectors / STEP).astype(np.int64).T * STEP
    dims, rows = np.nonzero(impact)
    values = impact[dims, rows]
    order = np.lexsort((dims, values, -np.abs(values)))
    dims, rows, values = dims[order], rows[order], values[order]
    starts = np.flatnonzero(np.diff(dims, prepend=-1) | np.diff(values, prepend=0))
    return [(int(values[s]), int(dims[s]), r) for s, r in zip(starts, np.split(rows, starts[1:]))]


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, postings: list, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of queries and vectors and their scores: every pair that is among a query's k best here.

    ``postings`` are the segments of ``vectors``, which have as many dimensions as the queries.
    """
    own = np.nonzero(ids[:, None] == query_ids)
    scores = np.zeros((len(vectors), len(queries)))
    length = np.sqrt((queries.astype(float) ** 2).sum(1))
    rest = vectors.astype(float)  # what the processed segments have not yet accounted for
    level, possible, few = None, None, FEW * k * len(queries)

    def candidates() -> np.ndarray:
        slack = np.sqrt((rest**2).sum(1))[:, None] * length + 1
        least = scores - slack
        least[own] = -np.inf
        kth = np.partition(least, len(least) - k, axis=0)[len(least) - k] if len(least) > k else -np.inf
        found = scores + slack >= kth
        found[own] = False
        return found

    for impact, d, rows in postings:
        if level is not None and abs(impact) <= level / 2:
            possible = candidates()
            if possible.sum() <= few:
                break
            level = abs(impact)
        level = level or abs(impact)
        scores[rows] += impact * queries[:, d]
        rest[rows, d] -= impact
    else:
        possible = candidates()
    q, v = np.nonzero(possible.T)
    exact = np.concatenate([np.einsum("ij,ij->i", queries[a], vectors[b]) for a, b in ((q[i : i + 65536], v[i : i + 65536]) for i in range(0, max(1, len(q)), 65536))])
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return q[place < k], v[place < k], exact[place < k]


def search_blocks(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The best of each block for each query; rows come by block, candidates before queries."""
    current, held, postings = None, [], None
    for batch in batches:
        block, asks = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "asks"))
        changes = np.flatnonzero(np.diff(block) | np.diff(asks)) + 1
        for start, end in zip([0, *changes], [*changes, len(batch)]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if block[start] != current:
                current, held, postings = block[start], [], None
            if not asks[start]:
                held.append(part.select(["vec_id", "vector"]))
                continue
            if not held:
                continue
            if postings is None:
                table = pa.Table.from_batches(held).combine_chunks()
                ids, vectors = table["vec_id"].to_numpy(), matrix(table["vector"].combine_chunks())
                postings = segments(vectors)
            for at in range(0, len(part), QUERIES_AT_ONCE):
                some = part.slice(at, QUERIES_AT_ONCE)
                query_ids = some["vec_id"].to_numpy()
                q, v, score = best(matrix(some["vector"], vectors.shape[1]), query_ids, vectors, ids, postings, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "vec_id": ids[v], "score": score})


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: each query's k largest inner products.

    Both tables hold ``vec_id`` and ``vector`` (array of long); other columns play no part.
    Ties go to the smaller id.  A candidate with the query's own id is the query itself and
    is left out.  Rows with a null id or vector take no part; a shorter vector counts as
    filled with zeros.  Scores must fit into 53 bits.  Without candidates there are no rows.
    """
    q, c = (t.select(t["vec_id"], t["vector"]).dropna() for t in (queries, candidates))
    rows = c.count()
    # Small tables are dealt into smaller blocks, so that every core has one.
    cores = c.sparkSession.sparkContext.defaultParallelism
    blocks = max(rows // CANDIDATE_BLOCK, min(cores, rows // 1024)) + 1
    dealt = c.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = q.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")
    by_block = dealt.union(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = by_block.mapInArrow(lambda b: search_blocks(b, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
