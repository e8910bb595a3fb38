"""Licence notices in texts, found by an exact set-similarity join with templates.

The text blocks are all runs of as many words as a template has.  A block matches if it holds at
least the template's share of the template's distinct words.  Words are put in order of how many
documents of the whole corpus hold them, the rarest first.  A matching block must then hold one
of the first few words, the prefix, so the join looks only at places around those.  A document
with too few words can't match, and around each place the template's words from that position of
the order on must be enough.  What is left is counted exactly.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlabel.llm.texts import groups_of_texts, id_and_text, plain_words


@dataclass(frozen=True)
class Template:
    """A text that stands for a licence.

    ``share`` of its distinct words must occur in a block; a phrase must stand there word for word.
    """

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)

# Usual wordings of notices and the opening sentences of licence texts.  One that differs from another in a word or two must be there in full.
NOTICES = (
    Template("agpl-3", "Licensed under the GNU Affero General Public License, version 3.", 1.0),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", 1.0),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", 1.0),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", 1.0),
    Template("gpl-2", "Licensed under the GNU General Public License, version 2.", 1.0),
    Template("gpl-3", "Licensed under the GNU General Public License, version 3.", 1.0),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("lgpl-3", "Licensed under the GNU Lesser General Public License, version 3.", 1.0),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("unlicense", "This is free and unencumbered software released into the public domain."),
)


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many rows of ``docs`` each of the given words occurs; the words are few, so their counts fit the driver."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for _, texts in groups_of_texts(batches):
            for text in texts:
                counts.update(words.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    totals = docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in totals.collect()}


class Finder:
    """Templates by the words of their prefixes."""

    def __init__(self, templates: Iterable[Template], frequencies: dict[bytes, int]):
        self.prefixes: dict[bytes, list[tuple]] = defaultdict(list)
        for template in templates:
            words = plain_words(template.text.encode())
            rank = {w: i for i, w in enumerate(sorted(set(words), key=lambda w: (frequencies.get(w, 0), w)))}
            need = max(1, math.ceil(template.share * len(rank) - 1e-9))
            for word, at in rank.items():
                if at <= len(rank) - need:
                    self.prefixes[word].append((template, words, rank, need))

    def find(self, words: list[bytes]) -> list[tuple[str, bool, int, int, float]]:
        """Label, whether it is a phrase, first word, end and share of template words, by place.

        Of blocks of one notice that overlap, the one with the greatest share is given, the first
        of equal ones; phrases are given at every place.
        """
        if self.prefixes.keys().isdisjoint(words):
            return []
        ranges = defaultdict(list)  # where blocks of a template can match, in order
        for i, word in enumerate(words):
            for entry in self.prefixes.get(word, ()):
                _, own, rank, need = entry
                start, end = max(0, i - len(own) + 1), min(len(words), i + len(own))
                later = {w for w in words[start:end] if rank.get(w, -1) >= rank[word]}
                if len(words) >= need and len(later) >= need:
                    known = ranges[entry[0]]
                    if known and start <= known[-1][1]:
                        known[-1][1] = end
                    else:
                        known.append([start, end, entry])
        found = []
        for template, places in ranges.items():
            for start, end, (_, own, rank, need) in places:
                blocks = matching_blocks(words, start, end, len(own), rank, need)
                if template.phrase:
                    blocks = (b for b in blocks if words[b[0] : b[1]] == own)
                else:
                    blocks = best_of_overlapping(blocks)
                found += [(template.label, template.phrase, a, b, shared / len(rank)) for a, b, shared in blocks]
        return sorted(found, key=lambda f: (f[2], f[3], f[0], f[1]))


def matching_blocks(words: list[bytes], start: int, end: int, size: int, known: dict, need: int) -> Iterator[tuple[int, int, int]]:
    """Blocks of ``size`` words within a range that hold at least ``need`` of the known words, and how many."""
    counts, shared = Counter(), 0
    for i in range(start, end):
        if words[i] in known:
            counts[words[i]] += 1
            shared += counts[words[i]] == 1
        left = i - size
        if left >= start and words[left] in known:
            counts[words[left]] -= 1
            shared -= counts[words[left]] == 0
        if shared >= need and (i + 1 - start >= size or i + 1 == end):
            yield max(start, left + 1), i + 1, shared


def best_of_overlapping(blocks: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of each chain of overlapping blocks, the first with the most words."""
    best, reach = [], -1
    for block in blocks:
        if block[0] >= reach:
            best.append(block)
        elif block[2] > best[-1][2]:
            best[-1] = block
        reach = block[1]
    return best


def find_licences(docs: DataFrame, templates: Iterable[Template] = (*PHRASES, *NOTICES), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words and matches: label, phrase, start, end (in words, the end excluded) and share.

    ``templates`` is a short list; it goes to every task.  Words are runs of letters and digits,
    A-Z in lower case.  Every row gives one, repeated or null ids too; a null or empty text has
    no words and no matches.  A template without words matches nothing.
    """
    rows, templates = id_and_text(docs, id_col, text_col), list(templates)
    wanted = {w for t in templates for w in plain_words(t.text.encode())}
    frequencies = word_frequencies(rows, wanted)
    kinds = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(templates, frequencies)
        for ids, texts in groups_of_texts(batches):
            words = [plain_words(t) for t in texts]
            columns = [ids, pa.array(map(len, words), pa.int64()), pa.array([finder.find(w) for w in words], pa.list_(kinds))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "matches"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = "label: string, phrase: boolean, start: long, end: long, share: double"
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, matches array<struct<{fields}>>")
