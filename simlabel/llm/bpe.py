"""Byte-level BPE by dynamic programming over prefixes.

Merging pair by pair gives every prefix of a piece of text one encoding.  Its last token
is the only one that ends there, as an automaton over the vocabulary finds it, and that
may follow the last token of the prefix before it: no merge across their border would have
come before the merges that made them.  So one pass stores a last token for every prefix,
and the stored tokens lead back from the end to the exact ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from simlabel.llm.texts import Remembered, held_by_worker, slices

# How the text is cut before merging: contractions, then letters, digits or signs with one
# blank before them, then white space.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts to little-endian 32-bit ids; each piece of text is encoded once and remembered."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        letters, vocabulary = byte_letters(), parsed["model"]["vocab"]
        as_bytes = {token: bytes(letters[c] for c in token) for token in vocabulary}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.cut = regex.compile(PIECES)
        self.tokens = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            self.tokens[i] = as_bytes[token]
        for content, i in self.special.items():
            self.tokens[i] = content.encode()
        merges = (m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"])
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}  # token: when it is merged, and from which two
        for r, (a, b) in enumerate(merges):
            pair = vocabulary[a], vocabulary[b]
            self.rank[pair] = r
            self.made.setdefault(vocabulary[a + b], (r, *pair))
        self.sizes = [len(t) for t in self.tokens]
        self.follows = Remembered(lambda pair: self.may_follow(pair >> 20, pair & 0xFFFFF), limit=20_000_000)
        self.pieces = Remembered(self.encode_piece, limit=60_000_000)
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i not in self.made or self.may_follow(*self.made[i][1:], self.made[i][0]):
                self.automaton.add_word(as_bytes[token].decode("latin-1"), (i, len(as_bytes[token])))
        self.automaton.make_automaton()

    def may_follow(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether two tokens stay apart when merges up to rank ``until`` are made.

        The merges are undone from the last one back.  At each moment the two tokens at the
        border must not have been the next pair to merge; of equal pairs the leftmost is first.
        """
        whole = -1, 0, 0
        while self.rank.get((left, right), until) >= until:
            made_left, made_right = self.made.get(left, whole), self.made.get(right, whole)
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                until, left = made_left[0], made_left[2]
            else:
                until, right = made_right[0] + 0.5, made_right[1]
        return False

    def encode_piece(self, piece: str) -> bytes:
        text = piece if piece.isascii() else piece.encode().decode("latin-1")
        follows = self.follows
        last = {-1: -1}  # the last token of each prefix, by where the prefix ends
        for end, (token, size) in self.automaton.iter(text):
            if end not in last:
                before = last.get(end - size)
                if before is not None and (before < 0 or follows[before << 20 | token]):
                    last[end] = token
        ids, at = [], len(text) - 1
        while at >= 0:
            ids.append(last[at])
            at -= self.sizes[last[at]]
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; the contents of special tokens become those tokens."""
        out, at, ids = [], 0, self.pieces.__getitem__
        for found in self.specials.finditer(text):
            out += map(ids, self.cut.findall(text[at : found.start()]))
            out.append(np.int32(self.special[found[0]]).tobytes())
            at = found.end()
        out += map(ids, self.cut.findall(text[at:]))
        return b"".join(out)


def encoder(definition: str) -> Encoder:
    return held_by_worker(("encoder", definition), lambda: Encoder(definition))


def lists(values: list[bytes]) -> pa.ListArray:
    """Each buffer of 32-bit numbers as a list."""
    offsets = np.cumsum([0, *(len(v) // 4 for v in values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), np.int32)))


def joined(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The text of each list of ids; bytes that are not UTF-8 become replacement characters."""
    offsets = np.asarray(ids.offsets)
    taken = tokens.take(ids.values.slice(offsets[0], offsets[-1] - offsets[0]))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[taken.offset :][: len(taken) + 1]
    bounds = pa.py_buffer(np.ascontiguousarray(ends[offsets - offsets[0]]))
    texts = pa.StringArray.from_buffers(len(ids), bounds, taken.buffers()[2])
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([t.decode("utf-8", "replace") for t in texts.view(pa.binary()).to_pylist()], pa.string())
    return texts


def encode(docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with each text's token ids in place of the text.

    ``definition`` is the content of a byte-level BPE file of the tokenizers library; nothing
    is truncated, padded or put around the ids.  A null or empty text has no ids.  The other
    columns pass through; one named ``ids_col`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, ids_col)]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(ids_col, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(definition)
        for batch in slices(batches):
            ids = lists([model.encode(t.as_py() or "") for t in batch.column(len(kept))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], schema.names)

    return docs.select(*(docs[c] for c in kept), docs[text_col]).mapInArrow(run, schema)


def decode(encoded: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with a column of the texts that its ids stand for, special tokens included."""
    kept = [c for c in encoded.columns if c != text_col]
    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField(text_col, T.StringType())])
    at = kept.index(ids_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(encoder(definition).tokens, pa.binary())
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, joined(batch.column(at), tokens)], schema.names)

    return encoded.select(*(encoded[c] for c in kept)).mapInArrow(run, schema)
