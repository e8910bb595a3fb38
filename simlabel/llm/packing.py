"""Documents packed into token sequences of bounded length by the sum-of-squares rule.

Texts become token ids, closed by an end token.  A document longer than a sequence is cut
into full sequences and a last, shorter piece.  Pieces are dealt into groups of bounded
size, which are packed independently: each piece goes where the sum, over all residual
gaps, of the squared number of open sequences with that gap becomes smallest.  That keeps
gaps of every size at hand.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from simlabel.llm.bpe import byte_letters
from simlabel.llm.texts import Remembered, held_by_worker, join_few
from simlabel.session import materialize

# Pieces packed together in one task; each group can leave a few sequences part empty.
GROUP_PIECES = 40_000


class WordIds(Remembered):
    """Token ids of words, as little-endian 32-bit numbers, for tokenizers that drop white space and case.

    Words of Latin letters, which may end in signs, go straight to the tokenizer's merges; all
    others take its whole way.
    """

    SIGNS = "!\"#$%&()*+,-./:;=>?@[]^_`{}~"
    PLAIN = re.compile(f"([a-zß-öø-ÿ]+)|[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(SIGNS)}]*")

    def __init__(self, definition: str):
        super().__init__(self.encode_word, limit=30_000_000)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        letters = {b: c for c, b in byte_letters().items()}
        self.as_bytes = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha() and text.islower():
            return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        plain = self.PLAIN.fullmatch(text)
        if plain is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif plain[1]:
            ids = [t.id for t in self.model.tokenize(text.translate(self.as_bytes))]
        else:
            letters = text.rstrip(self.SIGNS)
            signs = text[len(letters) :]
            return self[letters.lower().encode()] + (self[signs.encode()] if signs else b"")
        return array("I", ids).tobytes()

    def encode(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or b"").split()))


def word_ids(definition: str) -> WordIds:
    return held_by_worker(("word ids", definition), lambda: WordIds(definition))


def token_pieces(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, piece (from 0), start, length, ids: the documents' tokens, cut at ``capacity``.

    ``definition`` is the content of a tokenizers file whose tokenizer drops white space, so
    that words can be encoded one by one.  ``ids`` holds little-endian unsigned 32-bit
    numbers.  A null or empty text has the end token alone.
    """
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_ids(definition)
        for whole in batches:
            for batch in (whole.slice(at, 500) for at in range(0, len(whole), 500)):
                out = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = model.encode(text) + end
                    for start in range(0, len(ids) // 4, capacity):
                        piece = ids[4 * start : 4 * (start + capacity)]
                        out.append((doc, start // capacity, start, len(piece) // 4, piece))
                kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For pieces in this order: the number of each one's sequence and its offset there.

    ``squares`` of counts change by 2n + 1 where a gap gains a sequence and by 1 - 2n where
    it loses one.  A new sequence is opened only if no open one has room.
    """
    count = np.zeros(capacity + 1, np.int64)  # open sequences by gap; full ones do not count
    open_with: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(count[size:])  # what is left of each gap that has room
        if len(gaps):
            change = 2 * (count[gaps] - count[gaps + size]) + 2
            change[gaps == 0] -= 1
            gap = int(gaps[change.argmin()]) + size
            bin_ = open_with[gap].pop()
            count[gap] -= 1
        else:
            gap, bin_ = capacity, opened
            opened += 1
        sequence[i], offset[i] = bin_, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_with[gap - size].append(bin_)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, where each piece begins in its sequence.

    ``pieces`` is a written table with ``doc_id``, ``piece`` and ``length`` (1 to
    ``capacity``); other columns pass through, but for two of those names, which are
    replaced.  Sequences have no gaps.  Within a group, longer pieces are placed first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = pieces.count() // GROUP_PIECES + 1
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["group"]).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place(table["length"].to_numpy(), capacity)
        return table.append_column("sequence_id", pa.array(sequence * groups + key[0].as_py())).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces of :func:`token_pieces` with their ids and their places in packed sequences.

    A sequence is the ids of its pieces, ordered by ``offset``.  Only the lengths are gathered to
    be packed; the ids are joined to their places afterwards.
    """
    numbered = token_pieces(docs, definition, capacity, end_id).withColumn("row", F.monotonically_increasing_id())
    pieces = materialize(numbered, "token-pieces")
    placed = materialize(pack(pieces.drop("ids"), capacity), "packed-lengths")
    return join_few(pieces.select("row", "ids"), placed, "row").drop("row")
