"""Exact ranked search for texts by weighted terms, with posting lists cut into blocks of similar documents.

The documents are searched slice by slice, where they lie.  A slice has one posting list for
each term, whose documents are clustered by similarity.  A block keeps the greatest weight of
every term among its documents, so a query's product with that summary bounds the score of each
of them.  A query reads the lists of its strongest terms first.  A document that is met in a
later list lacks the terms before it, or was judged there, so the bound covers the remaining
terms alone.  A block is skipped only if its bound is below the score of the best documents so
far, and a query ends where no remaining term can reach that score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlabel.llm.texts import groups_of_texts, id_and_text, plain_words
from simlabel.session import materialize

QUERY_TERMS = 4_000  # distinct terms of the queries that are searched together
SLICE_CELLS = 2_000_000  # documents times terms of a slice
BLOCK = 32  # documents in a block, about
SKETCH = 24  # numbers that stand for a document when blocks are formed


def count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n (terms with repeats), and for those in ``terms`` their numbers and how often each occurs."""
    number = {t: i for i, t in enumerate(terms)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in groups_of_texts(batches):
            sizes, found, times = [], [], []
            for words in map(plain_words, texts):
                known = Counter(filter(number.__contains__, words))
                sizes.append(len(words))
                found.append([number[w] for w in known])
                times.append(list(known.values()))
            columns = [ids, pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, terms array<int>, times array<long>")


class Slice:
    """Some documents with their weight of each term, and the blocks of every posting list."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.greatest = weights.max(0, initial=0)
        directions = np.random.default_rng(7).standard_normal((weights.shape[1], SKETCH))
        sketch = weights @ directions
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with ``term`` in the order of their blocks, where each block starts, and the summaries."""
        if term not in self.lists:
            docs = np.flatnonzero(self.weights[:, term])
            centres = docs[:: BLOCK]
            nearest = (self.sketch[docs] @ self.sketch[centres].T).argmax(1)
            docs = docs[np.argsort(nearest, kind="stable")]
            starts = np.flatnonzero(np.diff(np.sort(nearest), prepend=-1))
            self.lists[term] = docs, starts, np.maximum.reduceat(self.weights[docs], starts)
        return self.lists[term]

    def search(self, terms: np.ndarray, times: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score ``least`` or more, perhaps with others, and their scores."""
        strength = self.greatest[terms] * times
        order = np.argsort(-strength)
        terms, times, rest = terms[order], times[order], np.cumsum(strength[order][::-1])[::-1]
        reached = np.zeros(len(self.weights), bool)
        for i in range(np.count_nonzero((rest >= least) & (rest > 0))):
            if strength[order[i]] > 0:
                docs, starts, summaries = self.blocks(int(terms[i]))
                open_ = summaries[:, terms[i:]] @ times[i:] >= least
                reached[docs[np.repeat(open_, np.diff(starts, append=len(docs)))]] = True
        docs = np.flatnonzero(reached)
        return docs, self.weights[np.ix_(docs, terms)] @ times


def search_slices(batches: Iterable[pa.RecordBatch], queries: dict, idf: np.ndarray, words: int, documents: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of a task for each query: number of the query, doc_id, score."""
    best = {q: (np.zeros(0), []) for q in queries}
    size = max(1, SLICE_CELLS // max(1, len(idf)))
    kind = None
    for batch in (b.slice(at, size) for b in batches for at in range(0, len(b), size)):
        ids, n, terms, times = batch.columns
        kind = ids.type
        length = 75 + 25 * n.to_numpy() * documents // words
        doc = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
        weights = np.zeros((len(batch), len(idf)))
        # Whole numbers below 2**53, which doubles hold exactly.
        weights[doc, term] = idf[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
        part = Slice(weights)
        for q, (query_terms, query_times) in queries.items():
            scores, found = best[q]
            docs, new = part.search(query_terms, query_times, scores[k - 1] if len(scores) >= k else 1)
            if len(docs):
                scores, found = np.concatenate([scores, new]), found + ids.take(pa.array(docs)).to_pylist()
                order = sorted(np.flatnonzero(scores > 0).tolist(), key=lambda i: (-scores[i], found[i] is None, found[i]))[:k]
                best[q] = scores[order], [found[i] for i in order]
    rows = [(q, d, int(s)) for q, (scores, found) in best.items() for d, s in zip(found, scores)]
    if rows:
        q, d, s = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(d, kind), pa.array(s, pa.int64())], ["query", "doc_id", "score"])


def together(queries: list[Counter]) -> Iterator[list[int]]:
    """Numbers of the queries in groups of up to ``QUERY_TERMS`` distinct terms; one with more stands alone."""
    group, terms = [], set()
    for i, query in enumerate(queries):
        if group and len(terms | query.keys()) > QUERY_TERMS:
            yield group
            group, terms = [], set()
        group.append(i)
        terms |= query.keys()
    if group:
        yield group


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``k`` best documents for each item, all if fewer score above 0.

    ``items`` (item_id, text) are the queries; they are held by the driver and go to every task,
    in groups of ``QUERY_TERMS`` terms, each of which reads the documents once.  Terms are runs
    of letters and digits, A-Z in lower case.  A term in few documents weighs more, repeats in a
    document count less and less, and long documents count less.  Equal scores go to the smaller
    doc_id, null last.  Null and empty texts have no terms.  Rows are searched one by one, so an
    id that is repeated can be found repeatedly; items that share an id are one item, whose terms
    add up.  Empty tables give no rows.
    """
    rows, texts = id_and_text(docs, id_col, text_col), {}
    for row in items.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        texts.setdefault(row[0], Counter()).update(plain_words(row[1]))
    names, queries = list(texts), list(texts.values())
    found = []
    for group in list(together(queries)) or [[]]:
        terms = sorted(set().union(*(queries[i] for i in group)))
        number = {t: i for i, t in enumerate(terms)}
        counted = materialize(count_terms(rows, terms), "term-counts")
        documents, words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        holding = dict(map(tuple, counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()))
        idf = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))])
        asked = {i: (np.array([number[t] for t in queries[i]], int), np.array(list(queries[i].values()), float)) for i in group}

        def run(batches: Iterable[pa.RecordBatch], of=(asked, idf, words or 1, documents)) -> Iterator[pa.RecordBatch]:
            return search_slices(batches, *of, k)

        found.append(counted.where("size(terms) > 0").mapInArrow(run, f"query long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, score long"))
    schema = f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
    numbered = F.broadcast(items.sparkSession.createDataFrame(list(enumerate(names)), schema))
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(numbered, "query").select("item_id", "rank", "doc_id", "score")
