"""Periodic runs: stretches of words that repeat themselves, found with string synchronising sets.

A run of period q looks the same q words further on.  For a scale t, the least hash among the
t + 1 windows of t words that begin near a position decides whether the position is chosen, so
positions with equal surroundings are chosen alike and about two in t are.  Two chosen positions
from 3t to 6t words apart with the same 2t words after them propose their distance as a period,
and comparing hashes in both directions shows how far it holds.  Doubling t covers all periods
from 3 on.  Where the text repeats itself within t / 3 words nothing is chosen: those regions
belong to runs of small periods, found at smaller scales and, for periods 1 and 2, by comparing
neighbouring words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from simlabel.llm.texts import RollingHash, groups_of_texts, id_and_text, mix, word_hashes

NEVER = np.uint64(2**64 - 1)  # hash of a window that is never chosen
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repeats_at(words: np.ndarray, period: int) -> np.ndarray:
    """Start, length and period of the stretches in which each word equals the one ``period`` later."""
    same = np.concatenate([[False], words[period:] == words[:-period], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, ends = edges[::2], edges[1::2]
    found = np.stack([starts, ends - starts + period, np.full(len(starts), period)])
    return found[:, found[1] >= 2 * period]


def least_of(values: np.ndarray, count: int) -> np.ndarray:
    """The least of each ``count`` + 1 consecutive values; ``count`` is a power of two."""
    width = 1
    while width < count:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:-1], values[1:])


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def chosen_positions(hashes: RollingHash, scale: int, size: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of the first ``size`` words; ``runs`` holds all runs of periods up to a third of ``scale``."""
    count = size - scale + 1
    windows = mix((hashes.sums[scale : size + 1] - hashes.sums[:count]) * hashes.inverse[:count])
    start, length, _ = runs[:, (3 * runs[2] <= scale) & (runs[1] >= scale)]
    inside = start < count
    periodic = covered(start[inside], np.minimum(start + length - scale + 1, count)[inside], count)
    windows[periodic] = NEVER
    least = least_of(windows, scale)
    return np.flatnonzero((least != NEVER) & ((windows[:-scale] == least) | (windows[scale:] == least)))


def equal_for(hashes: RollingHash, a: np.ndarray, b: np.ndarray, size: int, back: bool) -> np.ndarray:
    """How many words from (or, going back, before) positions ``a`` and ``b`` are the same; a < b."""
    length = np.zeros(len(a), np.int64)
    room = a if back else size - b
    for step in 1 << np.arange(size.bit_length())[::-1]:
        fits = np.flatnonzero(length + step <= room)
        at = length[fits]
        first, second = (a[fits] - at - step, b[fits] - at - step) if back else (a[fits] + at, b[fits] + at)
        length[fits[hashes.runs(first, first + step) == hashes.runs(second, second + step)]] += step
    return length


def runs_of_scale(hashes: RollingHash, scale: int, size: int, runs: np.ndarray) -> np.ndarray:
    """Runs of periods from 3 to 6 times ``scale`` among the first ``size`` words."""
    positions = chosen_positions(hashes, scale, size, runs)
    context = hashes.runs(positions, positions + 2 * scale)
    order = np.argsort(context, kind="stable")
    positions, context = positions[order], context[order]
    pairs = [np.zeros((2, 0), np.int64)]
    for apart in range(1, len(positions)):
        gap = positions[apart:] - positions[:-apart]
        near = (context[apart:] == context[:-apart]) & (gap < 6 * scale)
        if not near.any():
            break
        near &= gap >= 3 * scale
        pairs.append(np.stack([positions[:-apart][near], positions[apart:][near]]))
    a, b = np.concatenate(pairs, axis=1)
    before, after = (equal_for(hashes, a, b, size, back) for back in (True, False))
    found = np.stack([a - before, b - a + before + after, b - a])
    return np.unique(found[:, before + after >= b - a], axis=1)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Of each text, given as hashes of its words: start, length and smallest period of all runs.

    A run is as long as its period holds, and at least twice the period.  The texts are laid end
    to end, the longest first, with a word between them that occurs only once.
    """
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    ends = np.cumsum(sizes[order] + 1)
    between = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    words = np.concatenate([part for i, at in enumerate(order) for part in (texts[at], between[i : i + 1])] or [between])
    hashes = RollingHash(words)
    runs = np.concatenate([repeats_at(words, 1), repeats_at(words, 2)], axis=1)
    scale = 1
    while (long_enough := np.count_nonzero(sizes >= 6 * scale)):
        runs = np.concatenate([runs, runs_of_scale(hashes, scale, int(ends[long_enough - 1]), runs)], axis=1)
        scale *= 2
    # A multiple of the smallest period holds over the same words and comes after it here.
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    again = np.zeros(runs.shape[1], bool)
    again[1:] = (runs[:2, 1:] == runs[:2, :-1]).all(0)
    runs = runs[:, ~again]
    cuts = np.searchsorted(runs[0], ends)
    found = [np.zeros((3, 0), np.int64)] * len(texts)
    for at, first, last, end in zip(order, [0, *cuts], cuts, ends):
        found[at] = runs[:, first:last] - np.array([[end - sizes[at] - 1], [0], [0]])
    return found


def collapse_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, runs (start, length and period in words, by start and period) and text with each run cut to one period.

    Words stand between white space and count from 0.  Runs have at least ``least`` words.  A
    word that some run repeats is dropped; the others are joined by blanks.  Every row gives
    one, repeated or null ids too; a null or empty text has no runs and becomes empty.  Words
    are compared by 64-bit hashes, within one text.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in groups_of_texts(batches):
            words = [(t or b"").split() for t in texts]
            lists, left = [], []
            for own, found in zip(words, find_runs([word_hashes(w) for w in words])):
                start, length, period = found = found[:, found[1] >= least]
                lists.append(list(map(tuple, found[:, np.lexsort((period, start))].T.tolist())))
                if len(start):
                    repeated = covered(start + period, start + length, len(own))
                    own = [w for w, drop in zip(own, repeated.tolist()) if not drop]
                left.append(b" ".join(own))
            columns = [ids, pa.array(lists, pa.list_(RUN)), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "text"])

    rows = id_and_text(docs, id_col, text_col)
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")
