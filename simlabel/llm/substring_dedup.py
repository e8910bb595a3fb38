"""Passages that repeat across documents, by level-wise doubling of word windows.

The first level compares short parts of the windows, each further level parts of twice that
length, and the last the windows themselves.  A level needs only some parts: of those in a
window, that with the least hash, which is the same wherever the window occurs.  Parts that
no second document has are dropped with every window around them.  Where all words around a
repeated part are the same in an earlier document, the passage is a copy and settled at once.
The other windows are extended to the next level, until none is left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlabel.llm.texts import RollingHash, id_and_text, join_few, mix, slices, word_hashes
from simlabel.session import materialize

SECOND = np.uint64(0xD6E8FEB86659FD93)  # tells the second hash of a word from the first
SHORTEST = 13  # the first level compares parts of at most so many words
SPANS = "array<struct<first:int,last:int>>"


def both_hashes(hashes: np.ndarray) -> tuple[RollingHash, RollingHash]:
    """Two independent hashes of passages, 128 bits together: among trillions of passages, 64 bits alone would meet by chance."""
    return RollingHash(hashes), RollingHash(mix(hashes ^ SECOND))


def part_lengths(window: int) -> list[int]:
    """The length of the parts at each level; halves are rounded up, so each is at most twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` consecutive values stands, the first of equal ones; in memory of the values' size."""
    at, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        covered += step
    return at


def least_parts(hashes: np.ndarray, window: int, size: int, starts: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of ``size`` words with the least hash in the windows at ``starts``, of a text with ``hashes`` of its words.

    first, last: the consecutive starts of windows for which a part is the least; part: its hash;
    around and again: two hashes of all words of those windows.
    """
    rolling, other = both_hashes(hashes)
    parts = rolling.windows(size)
    least = least_of_each(parts, window - size + 1)[starts]
    new = np.flatnonzero((np.diff(least, prepend=-1) != 0) | (np.diff(starts, prepend=-1) != 1))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    around, again = (h.runs(first, last + window) for h in (rolling, other))
    return {"part": parts[least[new]], "around": around, "again": again, "first": first, "last": last}


def find_parts(batches: Iterable[pa.RecordBatch], window: int, size: int) -> Iterator[pa.RecordBatch]:
    """The least parts of each text's windows: of those that start within its spans, or of all if these are null."""
    kinds = {"part": np.int64, "around": np.int64, "again": np.int64, "first": np.int32, "last": np.int32}
    for batch in slices(batches):
        found, ids = [], []
        for i, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            words = (text or b"").split()
            starts = np.arange(len(words) - window + 1)
            if spans is not None:
                within = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans]))
                starts = within[within < len(starts)]  # texts that share an id can differ in length
            if len(starts):
                found.append(least_parts(word_hashes(words), window, size, starts))
                ids.append(np.full(len(found[-1]["first"]), i, np.int64))
        if found:
            columns = {c: np.concatenate([f[c] for f in found]).astype(kind) for c, kind in kinds.items()}
            yield pa.RecordBatch.from_pydict({"doc_id": np.concatenate(ids), **columns})


def merge_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that overlap or adjoin become one."""
    for batch in batches:
        merged = []
        for spans in batch.column(1).to_pylist():
            out: list[dict] = []
            for span in sorted(spans, key=lambda s: s["first"]):
                if out and span["first"] <= out[-1]["last"] + 1:
                    out[-1]["last"] = max(out[-1]["last"], span["last"])
                else:
                    out.append(span)
            merged.append(out)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, batch.schema.field(1).type)], ["doc_id", "spans"])


def cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Each text without the words of windows that start within its spans."""
    for batch in slices(batches):
        counts, removed, texts = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or b"").split()
            kept, at = [], 0
            for span in spans or ():
                kept += words[at : max(at, span["first"])]
                at = max(at, span["last"] + window)
            kept += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept))
        arrays = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "text"])


def repeated_spans(rows: DataFrame, window: int) -> DataFrame:
    """doc_id, spans: where the windows start that a document with a smaller id has, too."""
    rows = rows.where("doc_id is not null").select("doc_id", "text")
    texts, copied = rows.withColumn("spans", F.lit(None).cast(SPANS)), []
    spans = F.collect_list(F.struct("first", "last")).alias("spans")
    ends = {"least": F.min("doc_id"), "most": F.max("doc_id"), "one": F.min("around"), "other": F.max("around")}
    for size in part_lengths(window):
        found = texts.mapInArrow(partial(find_parts, window=window, size=size), "doc_id long, part long, around long, again long, first int, last int")
        parts = materialize(found, f"parts-{size}")
        repeated = parts.groupBy("part").agg(*(c.alias(n) for n, c in ends.items())).where("least < most")
        # Written before it is joined, so that the join can split a part that very many texts have.
        repeated = materialize(repeated.select("part", (F.col("one") != F.col("other")).alias("varied")), "repeated-parts")
        candidates = materialize(join_few(parts, repeated, "part").drop("part"), "candidate-windows")
        holders = materialize(candidates.groupBy("around", "again").agg(F.min("doc_id").alias("holder")), "passage-holders")
        settled = join_few(candidates, holders, ["around", "again"])
        copied.append(settled.where("doc_id > holder").select("doc_id", "first", "last"))
        if size == window:
            break
        # The first document with a passage stands for all its copies at the next level.
        left = materialize(settled.where("doc_id = holder and varied").groupBy("doc_id").agg(spans), "varied-passages")
        if left.isEmpty():
            break
        texts = join_few(rows, left, "doc_id").select("doc_id", "text", "spans")
    return reduce(DataFrame.union, copied).groupBy("doc_id").agg(spans).mapInArrow(merge_spans, f"doc_id long, spans {SPANS}")


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and text: what is left, its words joined by one blank.

    A word goes if a window of ``window`` words covers it whose words also stand in a document
    with a smaller id.  Words are separated by ASCII white space and compared unchanged; all
    windows are judged on the input.  A null text has no words.  A row without an id keeps its
    words and takes none from others.  Rows that share an id are copies of one document.
    """
    rows = id_and_text(docs, id_col, text_col)
    spans = materialize(repeated_spans(rows, window), "repeated-spans")
    marked = join_few(rows, spans, "doc_id", "left").select("doc_id", "text", "spans")
    return marked.mapInArrow(lambda b: cut(b, window), "doc_id long, n_words long, n_removed long, text string")
