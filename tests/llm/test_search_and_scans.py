"""Licence scans, periodic runs and ranked search on small made-up tables, against plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from simlabel.llm import lexical_search, licences, periodic_runs
from simlabel.llm.licences import Template
from simlabel.llm.texts import word_hashes
from simlabel.sources import read_table

COLUMNS = "doc_id long, text string, score double, rank int, runs string"  # the last three have names of results
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 3, "x") for i, t in texts], COLUMNS)


# ---- periodic runs --------------------------------------------------------------------------------


def all_runs(w):
    """Start, length and least period, by trying every period at every place."""
    found = {}
    for p in range(1, len(w) // 2 + 1):
        same = [w[i] == w[i + p] for i in range(len(w) - p)] + [False]
        start = None
        for i, s in enumerate(same):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i - start >= p:
                    found.setdefault((start, i - start + p), p)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def fibonacci(n):
    a, b = "0", "01"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def thue_morse(n):
    return [str(bin(i).count("1") % 2) for i in range(n)]


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    texts = [[], ["a"], ["a"] * 50, fibonacci(300), thue_morse(400)]
    for size in (2, 11, 40, 150, 600):
        text = [str(rng.randrange(rng.choice([2, 3, 40]))) for _ in range(size)]
        at, period = rng.randrange(size), rng.randrange(1, size)
        texts.append(text[:at] + [text[at + i % min(period, size - at)] for i in range(size - at)])
    rng.shuffle(texts)
    found = periodic_runs.find_runs([word_hashes([w.encode() for w in t]) for t in texts])
    assert [sorted(map(tuple, f.T.tolist())) for f in found] == list(map(all_runs, texts))


def test_runs_are_collapsed(spark):
    texts = [(1, "see " + "a b\tc " * 5 + "a end"), (2, None), (3, ""), (4, "é " * 30_000), (4, "no run here"), (None, "x y " * 5)]
    got = {(r["doc_id"], len(r["text"])): (r["text"], [tuple(x) for x in r["runs"]]) for r in periodic_runs.collapse_runs(table(spark, texts)).collect()}
    assert got == {
        (1, 13): ("see a b c end", [(1, 16, 3)]),
        (2, 0): ("", []),
        (3, 0): ("", []),
        (4, 1): ("é", [(0, 30_000, 1)]),
        (4, 11): ("no run here", []),
        (None, 19): ("x y x y x y x y x y", []),
    }
    assert periodic_runs.collapse_runs(table(spark, [])).count() == 0


# ---- ranked search --------------------------------------------------------------------------------


def ranking(docs, items, k):
    terms = [(i, Counter(words(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in terms]
    count, total, df = sum(map(bool, sizes)), sum(sizes), Counter(w for _, c in terms for w in c)
    out = set()
    for item, text in items:
        scores = []
        for (doc, c), n in zip(terms, sizes):
            m = 75 + 25 * n * count // total
            parts = [r * math.floor(1000 * math.log((2 * count + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, r in Counter(words(text)).items() if w in c]
            if sum(parts) > 0:
                scores.append((-sum(parts), doc))
        out |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    names = [f"T{i}" for i in range(60)]

    def text(size):
        return " ".join(names[min(59, int(x))] for x in rng.exponential(12, size))

    docs = [(i, text(int(rng.integers(0, 40)))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, "T1 " * 20_000)]
    items = [(i, text(12)) for i in range(8)] + [(8, docs[7][1]), (9, None), (10, "unheard of"), (11, "t1, T1; t2")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    want = ranking(docs, items, 5)
    for cells, terms in ((2_000_000, 4000), (700, 20)):  # at once, or in many slices and groups of queries
        monkeypatch.setattr(lexical_search, "SLICE_CELLS", cells)
        monkeypatch.setattr(lexical_search, "QUERY_TERMS", terms)
        assert {tuple(r) for r in lexical_search.rank_documents(table(spark, docs), queries, 5).collect()} == want
    assert lexical_search.rank_documents(table(spark, []), queries).count() == 0
    assert lexical_search.rank_documents(table(spark, docs), queries.limit(0)).count() == 0


def test_search_skips_blocks():
    rng = np.random.default_rng(3)
    weights = np.zeros((2000, 6))
    weights[:, :3] = rng.integers(0, 10, (2000, 3))  # common terms
    weights[:400, 3] = rng.integers(900, 1000, 400)
    weights[:200, 4] = weights[200:, 5] = 800
    part, terms = lexical_search.Slice(weights), np.array([0, 1, 2, 3, 4])
    exact = weights[:, terms].sum(1)
    least = np.sort(exact)[-20]
    docs, scores = part.search(terms, np.ones(5), least)
    assert (exact[docs] == scores).all() and set(np.flatnonzero(exact >= least)) <= set(docs)
    assert len(docs) <= 200  # the other half of the list of term 3 is skipped
    assert set(part.lists) <= {3, 4}  # the lists of common terms are not read


# ---- licences -------------------------------------------------------------------------------------


def test_blocks_equal_brute_force(spark):
    rng = random.Random(2)
    names = "a b c d e f g h".split()
    templates = [Template("t", "a b c d e", 0.8), Template("u", "a a b f", 0.6), Template("p", "a b", 1.0, True), Template("none", " ")]
    texts = [(i, " ".join(rng.choices(names, k=rng.choice([0, 1, 3, 12, 40])))) for i in range(300)]
    for row in licences.find_licences(table(spark, texts), templates).collect():
        w = words(texts[row["doc_id"]][1])
        want = set()
        for t in templates[:2]:
            own = t.text.split()
            shares = [len(set(own) & set(w[i : i + len(own)])) / len(set(own)) for i in range(max(1, len(w) - len(own) + 1))]
            covered = {j for i, s in enumerate(shares) if s >= t.share for j in range(i, min(len(w), i + len(own)))}
            found = [m for m in row["matches"] if m["label"] == t.label]
            assert bool(found) == bool(covered) and all(set(range(m["start"], m["end"])) <= covered for m in found)
            assert max((m["share"] for m in found), default=0) == max((s for s in shares if s >= t.share), default=0)
        want = [i for i in range(len(w) - 1) if w[i : i + 2] == ["a", "b"]]
        assert [m["start"] for m in row["matches"] if m["label"] == "p"] == want and row["n_words"] == len(w)


def test_notices(spark):
    texts = [
        (1, "Released UNDER the MIT license. More. under the mit-license"),
        (2, "This work is licensed under the GNU General Public License, version 3."),
        (3, "the license of the apacheé under version 2"),
        (4, None),
        (5, ""),
        (6, "Permission is granted free of charge to any person obtaining a copy of this software and the associated documentation"),
        (7, "word " * 50_000 + "Apache License, version 2.0 " * 3),
    ]
    got = {r["doc_id"]: [(m["label"], m["start"]) for m in r["matches"]] for r in licences.find_licences(table(spark, texts)).collect()}
    assert got == {
        1: [("mit", 1), ("mit", 6)],
        2: [("gpl-3", 3)],
        3: [],
        4: [],
        5: [],
        6: [("mit", 0)],
        7: [("apache-2", 50_000 + 5 * i) for i in range(3)],
    }
    assert licences.find_licences(table(spark, [])).count() == 0


def test_registered_scans_give_a_row_for_every_document(spark, sf001):
    from simlabel.llm import queries

    documents = read_table(spark, sf001, "documents")
    found = queries.licence_notices(spark, sf001)
    assert found.count() == documents.count()
    row = found.where("base_labels = 'mit'").first()
    assert row["n_base"] >= 1 and row["first_word"] <= row["last_word"] and "mit" in row["labels"] and row["score"] == 1.0
    items = [tuple(r) for r in read_table(spark, sf001, "benchmark").select("item_id", "text").collect()]
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    assert {tuple(r) for r in queries.documents_like_benchmark(spark, sf001).collect()} == ranking(rows, items, 20)
