"""The jobs over whole tables against plain Python: every digest, flag and threshold, on small made-up tables."""

import math
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from simlabel.llm import queries
from tokenizers import Tokenizer


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


# Addresses and numbers are made up for the test.
FOUND = "é ask a.b@example.com or +1 (017) 555-7713, 10.0.0.256, 10.0.0.25 and 4111 1111 1111 1111, not 4111 1111 1111 1112."
TEXTS = [None, "", " \t", "one two", "One TWO", "one two", "É", "é", FOUND, FOUND + " 10.0.0.7", words(0, 300), words(0, 310), words(0, 200) + " " + words(900, 80)]
TEXTS += [words(5000, 60) + " " + words(20, 55), words(2000, 3000), "漢字 😀 <|endoftext|> it's\r\n\x0b end"]
TEXTS += [("you are awful fools and idiots " if i % 3 == 0 else "the garden is calm and green today ") + words(7000 + 40 * i, 12) for i in range(60)]
TEXTS += ["le jardin est calme et vert cette année " + words(20_000 + 40 * i, 4) for i in range(40)]
DOCS = dict(enumerate(TEXTS, 3))


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def raw(i):
    return (DOCS[i] or "").encode()


def is_held_out(i):
    return crc32(str(i).encode()) % 4 == 2


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    langs = ["fr" if (t or "").startswith("le ") else "en" if t else None for t in DOCS.values()]
    docs = {"doc_id": pa.array(DOCS, pa.int64()), "text": pa.array(DOCS.values(), pa.string()), "lang": pa.array(langs, pa.string()), "source": pa.array(["x"] * len(DOCS))}
    toxic = pa.array([int("awful" in (t or "")) for t in DOCS.values()], pa.int32())
    rng = np.random.default_rng(4)
    vectors = [*rng.standard_normal((300, 6)).astype(np.float32).tolist(), None, [1.0, None, 0, 0, 0, 0], [math.inf] * 6]
    vectors[100] = vectors[101] = vectors[7]
    tables = {"documents": docs, "labels": {"doc_id": docs["doc_id"], "toxic": toxic}, "embeddings": {"vec_id": pa.array(range(len(vectors)), pa.int64()), "embedding": pa.array(vectors, pa.list_(pa.float32()))}}
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def by_id(found):
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows.keys() == DOCS.keys()
    return rows


def test_exact_duplicates(spark, folder):
    groups = defaultdict(list)
    for i in DOCS:
        groups[raw(i).lower()].append(i)
    assert by_id(queries.exact_duplicates(spark, folder)) == {i: (max(g), len(g), i == max(g), digest(t)) for t, g in groups.items() for i in g}


def test_near_duplicate_documents(spark, folder):
    sets = {}
    for i in DOCS:
        w = raw(i).lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in DOCS}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= 85 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = {k: new if c == old else c for k, c in component.items()}
    assert by_id(queries.near_duplicate_documents(spark, folder)) == {i: (len(sets[i]), c, c == i) for i, c in component.items()}


def test_documents_without_repeats(spark, folder):
    seen, want = set(), {}
    for i in DOCS:
        w = raw(i).split()
        own = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        gone = {k for j, x in enumerate(own) if x in seen for k in range(j, j + 50)}
        seen.update(own)
        want[i] = (len(w), len(gone), digest(b" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert by_id(queries.documents_without_repeats(spark, folder)) == want


def test_bpe_round_trip(spark, folder):
    library, want = Tokenizer.from_str(queries.tokenizer_definition("byte_bpe_50k.json")), {}
    for i in DOCS:
        ids = library.encode(DOCS[i] or "", add_special_tokens=False).ids
        want[i] = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert by_id(queries.bpe_round_trip(spark, folder)) == want


def test_packed_documents(spark, folder):
    library, want, filled = Tokenizer.from_str(queries.tokenizer_definition("word_bpe_49k.json")), set(), defaultdict(list)
    for i in DOCS:
        ids = [*library.encode(DOCS[i] or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want.add((i, piece, start, len(part), crc32(np.array(part, "<u4").tobytes())))
    rows = queries.packed_documents(spark, folder).collect()
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == want and len(rows) == len(want)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in map(sorted, filled.values()):
        ends = np.cumsum([n for _, n in spans]).tolist()
        assert ends[-1] <= 4096 and [o for o, _ in spans] == [0, *ends[:-1]]


def test_document_shards(spark, folder):
    slots, shard_of = defaultdict(list), defaultdict(set)
    for i, (size, checksum, law, shard, slot, grown) in by_id(queries.document_shards(spark, folder)).items():
        assert (size, checksum, law, grown) == (len(raw(i)) + 16, crc32(raw(i)), "bytes", None) and 0 <= shard < 40
        slots[shard].append(slot)
        shard_of[raw(i)].add(shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(s) == 1 for s in shard_of.values())


def test_nearest_vectors(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    whole = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in table[:300]}
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == want


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= sum(c.isdigit() for c in s) <= 15),
}


def test_personal_data_spans(spark, folder):
    rows, most = by_id(queries.personal_data_spans(spark, folder)), 0
    for i, text in DOCS.items():
        found = {k: [f"{k}:{m.start()}:{m.end()}" for m in re.finditer(p, text or "") if right(m[0])] for k, (p, right) in PATTERNS.items()}
        base = [s for spans in found.values() for s in spans]
        assert rows[i][:5] == (*map(len, found.values()), digest(",".join(base)))
        assert set(base) <= set(rows[i][5].split(","))
        most = max(most, len(base))
    assert most == 5


def test_document_languages(spark, folder):
    for i, (held, lang, score) in by_id(queries.document_languages(spark, folder)).items():
        assert held == is_held_out(i) and 0 <= score <= 1
        assert (lang == "und") == (not any(c.isalpha() for c in DOCS[i] or ""))
        if i >= 3 + 16:
            assert lang == ("fr" if DOCS[i].startswith("le ") else "en")


def test_toxic_documents(spark, folder):
    rows = by_id(queries.toxic_documents(spark, folder))
    assert all(held == is_held_out(i) and 0 <= score <= 1 and predicted == (score >= 0.3) for i, (held, score, predicted) in rows.items())
    scores = [[s for i, (held, s, _) in rows.items() if held and ("awful" in (DOCS[i] or "")) == toxic] for toxic in (False, True)]
    assert np.mean(scores[0]) < np.mean(scores[1])
