"""Exact duplicates by Patricia tries over whole texts.

Texts are equal when they are identical after lower-casing A-Z.  Every input task first
inserts its own texts into a compressed radix trie, in runs of bounded size, and so
keeps one row for each text and run.  Those rows are shuffled by text length and content
hash and meet in a second trie, whose terminal nodes hold the winning row of each text.
A text that makes up a third of all rows therefore reaches the shuffle once per run.
A trie over its memory bound moves its heaviest subtree to a file of the task and goes
on; the subtree's texts are compared afterwards, with a trie of their own.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simlabel.llm.texts import join_few
from simlabel.session import materialize

# Bytes that a task compares at once: a run before the shuffle, a trie after it.
RUN_BYTES = 48 << 20
TRIE_BYTES = 96 << 20
ENTRY_BYTES = 700  # what a row takes besides its text


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """An edge's bytes, the nodes below by their first byte, and what a terminal node stores."""

    __slots__ = ("below", "label", "stored")

    def __init__(self, label: bytes, stored=None):
        self.label, self.stored, self.below = label, stored, {}


class PatriciaTrie:
    """A compressed radix trie from byte strings to what their terminal nodes store."""

    def __init__(self):
        self.root = Node(b"")

    def terminal(self, key: bytes) -> Node:
        """The terminal node of ``key``, made if there is none; a new one stores None."""
        node, at = self.root, 0
        while at < len(key):
            child = node.below.get(key[at])
            if child is None:
                child = node.below[key[at]] = Node(key[at:])
                return child
            if not key.startswith(child.label, at):
                shared = common_prefix(child.label, key[at : at + len(child.label)])
                upper = node.below[key[at]] = Node(child.label[:shared])
                upper.below[child.label[shared]] = child
                child.label = child.label[shared:]
                child = upper
            node, at = child, at + len(child.label)
        return node

    @staticmethod
    def entries(node: Node, prefix: bytes = b"") -> Iterator[tuple[bytes, object]]:
        """Each key below ``node`` with what its terminal node stores."""
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            key = prefix + node.label
            if node.stored is not None:
                yield key, node.stored
            stack.extend((child, key) for child in node.below.values())


def merge(a: list | None, b: list) -> list:
    """The better of two owners, with the copies of both and the keys of all runs they came from."""
    if a is None:
        return b
    best = min(a, b, key=lambda x: x[0])
    return [best[0], a[1] + b[1], a[2] + b[2]]


def owners(rows: Iterable[tuple[bytes, list]], limit: int, depth: int = 0, entry: int = ENTRY_BYTES) -> Iterator[list]:
    """What is stored for each distinct key, holding about ``limit`` bytes of keys and their nodes in memory.

    ``depth`` is the key byte by which subtrees are told apart; keys start with a hash, so
    subtrees are of like size.
    """
    trie, weight, spilled = PatriciaTrie(), {}, {}
    for key, stored in rows:
        branch = key[depth]
        if branch in spilled:
            pickle.dump((key, stored), spilled[branch])
            continue
        node = trie.terminal(key)
        if node.stored is None:
            weight[branch] = weight.get(branch, 0) + len(key) + entry
        node.stored = merge(node.stored, stored)
        if sum(weight.values()) > limit and len(weight) > 1:
            heaviest = max(weight, key=weight.get)
            del weight[heaviest]
            spilled[heaviest] = tempfile.TemporaryFile()
            kept = PatriciaTrie()
            for k, s in trie.entries(trie.root):
                if k[depth] == heaviest:
                    pickle.dump((k, s), spilled[heaviest])
                else:
                    kept.terminal(k).stored = s
            trie = kept
    yield from (stored for _, stored in trie.entries(trie.root))
    del trie
    for file in spilled.values():
        with file:
            file.seek(0)
            yield from owners(unpickled(file), limit, depth + 1, entry)


def unpickled(file) -> Iterator[tuple[bytes, list]]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def mark_runs(batches: Iterable[pa.RecordBatch], id_col: str, text_col: str, largest: bool) -> Iterator[pa.RecordBatch]:
    """Give every row a key and the key of the row that owns its text within a run."""
    part, row = TaskContext.get().partitionId() << 36, 0

    def flush(run):
        for batch, keys, nodes, digests in run:
            own = [n.stored[0][2] for n in nodes]
            columns = {"row": keys, "owner": own, "copies": [n.stored[1] if k == o else None for n, k, o in zip(nodes, keys, own)]}
            arrays = [batch.column(0), *(pa.array(v, pa.int64()) for v in columns.values()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", *columns, "digest"])

    trie, run, size = PatriciaTrie(), [], 0
    for batch in batches:
        doc = batch.column(0)
        ids = doc.field(id_col).to_pylist()
        texts = doc.field(text_col).cast(pa.binary()).to_pylist()
        keys, nodes, digests = [], [], []
        for i, text in zip(ids, texts):
            text = (text or b"").lower()
            digest = hashlib.sha256(text).digest()
            node = trie.terminal(digest[:8] + text)
            node.stored = merge(node.stored, [rank(i, part + row, largest), 1, []])
            keys.append(part + row)
            nodes.append(node)
            digests.append(digest)
            row += 1
            size += len(text) + ENTRY_BYTES
        run.append((batch, keys, nodes, digests))
        if size > RUN_BYTES:
            yield from flush(run)
            trie, run, size = PatriciaTrie(), [], 0
    yield from flush(run)


def rank(i: int | None, key: int, largest: bool) -> tuple[bool, int, int]:
    """Sorts the row that stays first: by its id, rows without one last; ties by the row's key."""
    return (i is None, 0 if i is None else -i if largest else i, key)


def match_runs(batches: Iterable[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """From one row for each text and run: which row stays for the text, and its number of copies."""

    def rows():
        for batch in batches:
            for i, owner, copies, digest, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield digest[:8] + (text or b"").lower(), [rank(i, owner, largest), copies, [owner]]

    out: list[tuple] = []

    def batch():
        names, kinds = ["owner", "keep_row", "keep_id", "group_size"], [pa.int64()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    for (none, i, key), copies, runs in owners(rows(), TRIE_BYTES):
        keep_id = None if none else -i if largest else i
        out.extend((owner, key, keep_id, copies) for owner in runs)
        if len(out) > 50_000:
            yield batch()
            out.clear()
    if out:
        yield batch()


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with its group of equal texts.

    Columns: doc, text_sha256 (hex, of the lower-cased text), keep_id, group_size, kept.
    Of each group one row is kept: that with the largest (or ``keep="smallest"``) id, rows
    without an id last and any one of several rows with that id.  A null text is an empty
    one.  An empty table gives no rows.  The input's other columns may have any names.
    """
    largest = {"largest": True, "smallest": False}[keep]
    longs = [T.StructField(c, T.LongType()) for c in ("row", "owner", "copies")]
    schema = T.StructType([T.StructField("doc", docs.schema), *longs, T.StructField("digest", T.BinaryType())])
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"))
    runs = materialize(packed.mapInArrow(lambda b: mark_runs(b, id_col, text_col, largest), schema), "text-runs")
    text = F.col("doc").getField(text_col).cast("binary")
    owned = runs.where("row = owner").select(F.col("doc").getField(id_col).alias("id"), "owner", "copies", "digest", text.alias("text"))
    met = owned.repartition(F.octet_length("text"), F.substring("digest", 1, 8))
    groups = met.mapInArrow(lambda b: match_runs(b, largest), "owner long, keep_row long, keep_id long, group_size long")
    found = runs.select("doc", "row", "owner", F.lower(F.hex("digest")).alias("text_sha256"))
    found = join_few(found, materialize(groups, "text-groups"), "owner")
    return found.select("doc", "text_sha256", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with their own columns."""
    return mark_duplicates(docs, id_col, text_col, keep).where("kept").select("doc.*")
