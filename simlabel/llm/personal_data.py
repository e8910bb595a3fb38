"""Personal data in texts: patterns, and a skip-chain conditional random field around them.

Patterns find e-mail and IP addresses, card and phone numbers.  Tokens with a digit or an @
are the nodes of a random field over the labels of those kinds.  Neighbouring tokens share
an edge, and so do tokens with the same letters or last digits, however far apart.  The
potentials are fitted piece by piece on what the patterns find in all documents.  Loopy
message passing then carries a label from one mention to others that no pattern matches,
such as a phone number repeated without its country code.  The patterns say nothing about
such repeats, so these are left out of the fit, however many documents there are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from simlabel.llm.texts import id_and_text, slices

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\s@0-9]*[@0-9]\S*")
BESIDE = "([{<\"'.,;:!?#$%&*|)]}>"
SIMILAR_DIGITS = 7  # tokens that end in the same so many digits are similar
ROUNDS = 6
DIFFERENT = 0.001  # share of repeats that are of another kind than the mention they repeat
SURE = 0.9  # least probability of a label for a span of its own
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("pattern", T.BooleanType())]))


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    at = free = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > free and LOCAL.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = free if domain else at + 1


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of what the patterns find, by kind and start."""
    out = [(0, *span) for span in emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]


class Field:
    """The nodes and edges of one text: shapes, and pairs of neighbouring and of similar tokens.

    ``labels`` has for each token 0, or 1 and up for the kind of a found span that it lies in.
    ``joined`` are the tokens right behind another.  ``repeats`` are those that repeat a found
    number, each with a token of that number, to which they have their one edge.
    """

    def __init__(self, text: str, found: list[tuple[int, int, int]]):
        self.spans, self.shapes, self.near, self.similar = [], [], [], []
        keys, sizes = [], []
        for i, m in enumerate(TOKEN.finditer(text)):
            token = m[0].strip(BESIDE)
            start = m.start() + (m[0].find(token) if token else 0)
            joined = bool(self.spans) and start - self.spans[-1][1] <= 3
            self.spans.append((start, start + len(token)))
            digits = "".join(filter(str.isdigit, token))
            letters = len(token) > len(digits) + sum(token.count(c) for c in "+-.()@")
            checked = 13 <= len(digits) <= 19 and digits.isascii() and luhn(digits)
            self.shapes.append(f"{min(len(digits), 20)} {token.count('.')} {'@' in token:d}{'+' in token:d}{'-' in token:d}{letters:d}{checked:d}{joined:d}")
            if joined:
                self.near.append((i - 1, i))
            keys.append(digits[-SIMILAR_DIGITS:] if len(digits) >= SIMILAR_DIGITS and not letters else token.lower())
            sizes.append(len(digits))
        self.joined = {b for _, b in self.near}
        self.labels = self.label(found)
        self.repeats = self.find_repeats(keys, sizes)
        self.near = [(a, b) for a, b in self.near if a not in self.repeats and b not in self.repeats]
        last: dict[str, int] = {}
        for i, key in enumerate(keys):
            if i not in self.repeats:
                if key in last:
                    self.similar.append((last[key], i))
                last[key] = i

    def find_repeats(self, keys: list[str], sizes: list[int]) -> dict[int, int]:
        """Neighbouring tokens outside the spans that are all similar to tokens of one kind of span, with enough digits together."""
        known = {keys[i]: i for i in reversed(range(len(keys))) if self.labels[i]}
        if not known:
            return {}
        runs: list[list[int]] = []
        for i, key in enumerate(keys):
            if not self.labels[i] and key in known:
                if i in self.joined and runs and runs[-1][-1] == i - 1 and self.labels[known[keys[i - 1]]] == self.labels[known[key]]:
                    runs[-1].append(i)
                else:
                    runs.append([i])
        return {i: known[keys[i]] for run in runs if sum(sizes[i] for i in run) >= SIMILAR_DIGITS for i in run}

    def label(self, found: list[tuple[int, int, int]]) -> list[int]:
        out, ends = [0] * len(self.spans), [b for _, b in self.spans]
        for kind, start, end in found:
            i = bisect_right(ends, start)  # the first token that ends behind the start
            while i < len(ends) and self.spans[i][0] < end:
                out[i] = out[i] or kind + 1
                i += 1
        return out


def count_labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often tokens of each shape, and pairs of tokens, have which labels; repeats have none."""
    counts: Counter = Counter()
    for batch in slices(batches):
        for text in batch.column(0).to_pylist():
            field = Field(text, pattern_spans(text))
            labels = field.labels
            counts.update(("shape " + shape, 0, labels[i]) for i, shape in enumerate(field.shapes) if i not in field.repeats)
            counts.update(("near", labels[a], labels[b]) for a, b in field.near)
            counts.update(("similar", labels[a], labels[b]) for a, b in field.similar)
    rows = [(*key, n) for key, n in counts.items()] or [("near", 0, 0, 0)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["part", "a", "b", "n"])


class Potentials:
    """Exponentiated potentials of shapes and of both kinds of edges."""

    def __init__(self, counts: Iterable[tuple[str, int, int, int]]):
        size = len(KINDS) + 1
        tables: dict[str, np.ndarray] = {"near": np.zeros((size, size)), "similar": np.zeros((size, size))}
        for part, a, b, n in counts:
            tables.setdefault(part, np.zeros((size, size)))[a, b] += n
        self.unseen = np.full(size, 1 / size)
        self.shape = {p[6:]: (t[0] + 0.1) / (t[0].sum() + 0.1 * size) for p, t in tables.items() if p.startswith("shape ")}
        self.near, self.similar = (self.edge(tables[p]) for p in ("near", "similar"))
        self.certain = np.full((size, size), 1e-9) + np.eye(size)
        self.repeat = np.full((size, size), DIFFERENT / (size - 1)) + np.eye(size) * (1 - DIFFERENT - DIFFERENT / (size - 1))

    @staticmethod
    def edge(counts: np.ndarray) -> np.ndarray:
        """How much more often two labels meet than if they were independent."""
        joint = counts + counts.T + np.eye(len(counts)) + 0.05
        joint /= joint.sum()
        return joint / np.outer(joint.sum(1), joint.sum(0))

    def probabilities(self, field: Field, rounds: int = ROUNDS) -> np.ndarray:
        """Each token's label probabilities after loopy message passing."""
        # Shapes tell nothing of a repeat: its label comes over the edge to the mention that it repeats.
        nodes = [self.unseen if i in field.repeats else self.shape.get(s, self.unseen) for i, s in enumerate(field.shapes)]
        # What a pattern found is certain: such a mention sends its label from a node of its own.
        known = {k: len(nodes) + at for at, k in enumerate(dict.fromkeys(field.repeats.values()))}
        nodes = np.array(nodes + [self.certain[field.labels[k]] for k in known])
        edges = [(a, b, self.near) for a, b in field.near] + [(a, b, self.similar) for a, b in field.similar]
        edges += [(known[k], i, self.repeat) for i, k in field.repeats.items()]
        if not edges:
            return nodes
        a, b = np.array([e[:2] for e in edges]).T
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tables = np.array([e[2] for e in edges] * 2)  # symmetric, so good for both directions
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), nodes.shape[1]))  # logarithms
        logs = np.log(nodes)
        for _ in range(rounds):
            beliefs = logs.copy()
            np.add.at(beliefs, target, messages)
            sent = beliefs[source] - messages[back]
            sent = np.einsum("ei,eij->ej", np.exp(sent - sent.max(1, keepdims=True)), tables)
            messages = np.log(sent / sent.sum(1, keepdims=True))
        beliefs = logs.copy()
        np.add.at(beliefs, target, messages)
        beliefs = np.exp(beliefs - beliefs.max(1, keepdims=True))
        return beliefs / beliefs.sum(1, keepdims=True)

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """(kind, start, end, whether a pattern found it), by kind and start."""
        found = pattern_spans(text)
        field = Field(text, found)
        if not field.spans:
            return []
        taken, added = field.labels, []
        likely = self.probabilities(field)
        for i, (start, end) in enumerate(field.spans):
            label = int(likely[i].argmax())
            if label and not taken[i] and likely[i, label] >= SURE and end > start:
                if added and i in field.joined and added[-1][:1] == (label - 1,) and added[-1][2] == field.spans[i - 1][1]:
                    start = added.pop()[1]
                added.append((label - 1, start, end))
        every = sorted([(*s, True) for s in found] + [(*s, False) for s in added])
        return [(KINDS[kind], start, end, known) for kind, start, end, known in every]


def fit(docs: DataFrame, text_col: str = "text") -> Potentials:
    """Potentials from the labels that the patterns give in all texts with a digit or an @."""
    texts = docs.select(docs[text_col].alias("text")).where(F.col("text").rlike("[0-9@]"))
    counts = texts.mapInArrow(count_labels, "part string, a long, b long, n long").groupBy("part", "a", "b").agg(F.sum("n").alias("n"))
    return Potentials(map(tuple, counts.collect()))


def find_personal_data(docs: DataFrame, model: Potentials, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and spans (kind, start, end, pattern), by kind and start, in code points.

    ``pattern`` is false for spans that only the random field found.  A null or empty text has
    no spans.  There is a row for each row of ``docs``, whatever its id.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [model.spans((t or b"").decode()) for t in batch.column(1).to_pylist()]
            spans = [[dict(zip(("kind", "start", "end", "pattern"), s)) for s in found] for found in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("spans", SPANS)]))


def redact(docs: DataFrame, model: Potentials, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets.

    Spans that overlap are replaced together.  Null texts stay null.
    """

    def clean(text: str | None) -> str | None:
        out, at = [], 0
        for kind, start, end, _ in sorted(model.spans(text) if text else (), key=lambda s: s[1:3]):
            if start >= at:
                out += text[at:start], f"[{kind}]"
            at = max(at, end)
        return text and "".join(out) + text[at:]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(clean, batch.column(at).to_pylist()), pa.string()))

    return docs.mapInArrow(run, docs.schema)
