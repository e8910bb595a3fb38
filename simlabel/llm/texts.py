"""Words of byte strings and their 64-bit hashes, shared by the text operators.

Texts travel as UTF-8 bytes: ``bytes.split()`` separates words at the six ASCII white
space characters and ``bytes.lower()`` changes the letters A-Z alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Odd multiplier of the rolling hash, and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
# Id lists and ranges up to this many rows and list items are sent to every executor; longer ones are shuffled.
BROADCAST_ROWS = 1_000_000

# Turns A-Z to lower case and every other ASCII character that is no letter or digit to a blank.
LETTERS_AND_DIGITS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and the UTF-8 bytes of ``text``; other columns, whatever their names, are left out."""
    return docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("binary").alias("text"))


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits, A-Z in lower case; characters outside ASCII count as letters."""
    return (text or b"").translate(LETTERS_AND_DIGITS).split()


def groups_of_texts(batches: Iterable[pa.RecordBatch], limit: int = 4_000_000, rows: int = 1000) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Keys and texts of the first two columns, in groups of about ``limit`` bytes and at most ``rows``.

    The groups bound what a task builds from them at once; a longer text stands alone.
    """
    for batch in batches:
        ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)), 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = min(max(start + 1, int(np.searchsorted(ends, before + limit, "right"))), start + rows)
            yield batch.column(0)[start:end], batch.column(1)[start:end].to_pylist()
            start = end


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bound what a task builds from them at once."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))


def join_few(docs: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join texts to a written table, whose rows and list items are counted first.

    Up to ``BROADCAST_ROWS`` of them go to every executor and the texts stay where they are;
    a longer table is joined by shuffling both sides.
    """
    items = [F.greatest(F.size(f.name), F.lit(0)) for f in few.schema if isinstance(f.dataType, ArrayType)]
    small = (few.agg(F.sum(sum(items, F.lit(1)))).first()[0] or 0) <= BROADCAST_ROWS
    return docs.join(F.broadcast(few) if small else few, on, how)


def pick_of_each(rows: DataFrame, kind: str, size: int) -> DataFrame:
    """Up to ``size`` rows of each ``kind``, those with the least hash of ``doc_id``, numbered from 1 in ``n``.

    ``total`` is the number of rows of that kind.  Rows whose hash is far above what is needed
    drop out before any are gathered, so a task ranks about twice ``size`` rows, not a whole kind.
    """
    totals = rows.groupBy(kind).agg(F.count("*").alias("total"))
    hashed = rows.join(F.broadcast(totals), kind).withColumn("hash", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40))
    near = hashed.where(F.col("hash") * F.col("total") <= 2 * size + 100)
    order = Window.partitionBy(kind).orderBy("hash", "doc_id")
    return near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= size).drop("hash")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of rolling hashes, so that their order looks random."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


_held: dict[tuple, object] = {}


def held_by_worker(key: tuple, make: Callable):
    """What ``make`` gives for ``key``, kept by this worker process until it needs another key's.

    Workers outlive the jobs they run.  One model with its remembered words is held at a time,
    so the memory of a worker doesn't add up over the stages of a job.
    """
    if key not in _held:
        release_held()
        _held[key] = make()
    return _held[key]


def release_held() -> None:
    """Forget the model that this worker process holds, in steps that need memory but no model."""
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()


class Remembered(dict):
    """What ``compute`` gives for a word, computed once for each.

    When what is remembered takes about ``limit`` bytes, the words not seen since the last such
    moment are forgotten, so up to twice as many bytes are held.  Long words, which rarely come
    again, are not remembered.
    """

    ENTRY, LONG = 100, 200  # bytes of a place in the table, and of a word that is long

    def __init__(self, compute: Callable, limit: int = 40_000_000):
        super().__init__()
        self.compute, self.limit, self.held, self.older = compute, limit, 0, {}

    def __missing__(self, word):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        size = getsizeof(word)
        if size > self.LONG:
            return value
        if self.held >= self.limit:
            self.older, self.held = dict(self), 0
            self.clear()
        self.held += size + getsizeof(value) + self.ENTRY
        self[word] = value
        return value


class WordTable(dict):
    """A row of numbers for each distinct word, computed once for all new words of a text.

    About ``limit`` words are held.
    """

    def __init__(self, compute: Callable, width: int, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit, self.new = compute, limit, []
        self.values = np.zeros((1024, width), np.float32)

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self)
        self.new.append(word)
        return at

    def rows(self, words: list[bytes]) -> np.ndarray:
        """The words' rows, in order."""
        if len(self) > self.limit:
            self.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            first = len(self) - len(self.new)
            if len(self) > len(self.values):
                self.values = np.concatenate([self.values[:first], np.zeros((len(self), self.values.shape[1]), np.float32)])
            self.values[first : len(self)] = self.compute(self.new)
            self.new.clear()
        return self.values[at]


class RollingHash:
    """Hashes of any run of consecutive words, from one pass over their word hashes."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers = np.full(n, BASE)
        powers[:1] = 1
        self.inverse = np.full(n, BASE_INVERSE)
        self.inverse[:1] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * np.multiply.accumulate(powers), out=self.sums[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of words ``start`` to ``end``, the last excluded, for arrays of both."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of each window of ``size`` words, by its start."""
        starts = np.arange(max(0, len(self.sums) - size))
        return self.runs(starts, starts + size)
