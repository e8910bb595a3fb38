"""The training-data operators on small made-up tables, against plain Python and exact round trips."""

import os
import random
import time
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from simlabel.llm import bpe, exact_dedup, language, near_dedup, packing, personal_data, sharding, substring_dedup, texts, topk_search, toxicity
from simlabel.llm.components import connected_components
from simlabel.llm.queries import tokenizer_definition
from simlabel.llm.texts import held_by_worker, pick_of_each
from tokenizers import Tokenizer

COLUMNS = "doc_id long, text string, kept string, score double"  # the last two have names of results


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


TEXTS = [
    (1, words(0, 120)),
    (2, words(0, 120).upper()),
    (3, words(0, 119) + " other"),
    (4, words(500, 30) + " " + words(20, 60)),
    (5, ""),
    (6, None),
    (7, " \n\t"),
    (8, "one two"),
    (9, "one two"),
    (10, words(1000, 30_000)),
    (11, "é 漢字 😀 <|endoftext|> it's"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in TEXTS], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_exact_duplicates(docs, empty, spark):
    got = {r["doc"]["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.mark_duplicates(docs).collect()}
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[(t or "").lower()].append(i)
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_dedup.mark_duplicates(empty).count() == 0
    repeated = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b")], "doc_id long, text string")
    assert sorted(map(tuple, exact_dedup.drop_duplicates(repeated).collect()), key=str) == [(1, "a"), (None, "b")]


def test_trie_spills_subtrees():
    rows = [(bytes([i % 7]) + str(i % 50).encode() * 20, [(False, i, i), 1, [i]]) for i in range(700)]
    whole, spilled = (sorted(exact_dedup.owners(iter(rows), limit), key=str) for limit in (10**9, 500))
    assert whole == spilled and len(whole) == 350 and sum(s[1] for s in whole) == 700


def test_substring_dedup(docs, empty):
    seen, want = set(), {}
    for i, t in TEXTS:
        w = (t or "").encode().split()
        own = [tuple(w[j : j + 50]) for j in range(len(w) - 49)]
        gone = {k for j, x in enumerate(own) if x in seen for k in range(j, j + 50)}
        seen.update(own)
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want and got[4][1] == 60
    assert substring_dedup.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("window", [4, 50, 120])
def test_repeats_of_every_length(spark, window):
    """Texts put together from passages of 5 to 130 words in changing surroundings, so that candidates end at every level."""
    rng = random.Random(window)
    passages = [[f"p{i}w{j}" for j in range(n)] for i, n in enumerate([5, 14, 20, 26, 40, 49, 50, 51, 60, 90, 119, 121, 130])]
    docs = {}
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.6 else [f"own{i}x{k}x{j}" for j in range(rng.randrange(1, 40))] for k in range(rng.randrange(1, 7))]
        docs[i] = [w for part in parts for w in part]
    docs[60] = ["a", "b", "c"] * 100
    docs[61] = ["b", "c", "a"] * 50
    seen, want = set(), {}
    for i, w in docs.items():
        own = [tuple(w[j : j + window]) for j in range(len(w) - window + 1)]
        gone = {k for j, x in enumerate(own) if x in seen for k in range(j, j + window)}
        seen.update(own)
        want[i] = " ".join(x for k, x in enumerate(w) if k not in gone)
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(rows, window).collect()} == want


def test_least_of_each():
    values = np.random.default_rng(3).integers(0, 9, 70)
    for width in (1, 2, 3, 26, 38, 70):
        assert substring_dedup.least_of_each(values, width).tolist() == [i + int(values[i : i + width].argmin()) for i in range(71 - width)]


def test_long_lists_are_not_sent_to_every_executor(spark, monkeypatch):
    monkeypatch.setattr(texts, "BROADCAST_ROWS", 10)
    rows = spark.range(3)
    for length, sent in ((2, True), (3, False)):
        joined = texts.join_few(rows, rows.selectExpr("id", f"array_repeat(1, {length}) items"), "id")
        assert ("ResolvedHint" in (plan := joined._jdf.queryExecution().analyzed().toString())) == sent, plan
        assert joined.count() == 3


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: {2: 1, 3: 1, 9: 8}.get(i, i) for i, _ in TEXTS}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_from_a_given_similarity(spark):
    # 200 words have 196 runs of five; 20 more words leave 196 of 216 shared, 45 more 196 of 241 (81 %), 55 more 196 of 251 (78 %).
    rows = [(1, words(0, 200)), (2, words(0, 220)), (11, words(1000, 200)), (12, words(1000, 245)), (21, words(2000, 200)), (22, words(2000, 255))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def kept(similarity):
        return {r["doc_id"] for r in near_dedup.near_duplicates(docs, similarity=similarity).where("kept").collect()}

    assert kept(0.85) == {1, 11, 12, 21, 22}
    assert kept(0.8) == {1, 11, 21, 22}
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {1, 11, 21, 22}


def test_texts_of_a_template_are_not_compared(spark):
    # Each text has 140 words of the template and 60 of its own; every tenth also has a near-copy.
    texts = [(i, words(0, 140) + " " + words(1000 + 100 * i, 60)) for i in range(600)]
    copies = [(1000 + i, t + " end") for i, t in texts[::10]]
    rows = spark.createDataFrame(texts + copies, "id long, text string")
    parted = near_dedup.part_by_rare_shingles(rows.withColumn("text", rows.text.cast("binary")), 0.85)
    assert sorted(map(tuple, parted.collect())) == sorted(p for i, _ in texts[::10] for p in ((i, i), (1000 + i, i)))
    found = near_dedup.near_duplicates(rows, id_col="id").where("not kept").select("doc_id", "component_id")
    assert sorted(map(tuple, found.collect())) == [(1000 + i, i) for i, _ in texts[::10]]


def test_parted_groups_hold_all_links(spark, monkeypatch):
    # Chains of texts that each lose a few words of the one before, around the least similarity.
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(12):
        text = list(map(str, rng.integers(0, 10**6, 150)))
        for _ in range(12):
            texts.append(" ".join(text))
            at = int(rng.integers(0, len(text) - 12))
            text[at : at + int(rng.integers(1, 12))] = map(str, rng.integers(0, 10**6, 3))
    sets = [set(near_dedup.shingles(t.encode()).tolist()) for t in texts]
    component = list(range(len(texts)))
    for j, b in enumerate(sets):
        for i, a in enumerate(sets[:j]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = sorted((component[i], component[j]), reverse=True)
                component = [new if c == old else c for c in component]
    monkeypatch.setattr(near_dedup, "SMALL_GROUP", 1)
    rows = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(component)) and len(set(component)) < len(texts)


@pytest.mark.parametrize("similarity", [0.7, 0.8, 0.85, 0.95])
def test_bands_find_similar_texts(similarity):
    bands, rows = near_dedup.band_shape(similarity)
    assert bands * rows <= near_dedup.HASHES and (1 - similarity**rows) ** bands <= 1e-6


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in (100, 101, 103)}


def test_bpe_round_trip(docs):
    definition = tokenizer_definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    rows = bpe.decode(bpe.encode(docs, definition), definition).collect()
    texts = dict(TEXTS)
    assert all(r["decoded"] == (texts[r["doc_id"]] or "") for r in rows) and len(rows) == len(TEXTS)
    assert all(r["ids"] == library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids for r in rows)


def test_packing(docs, empty):
    definition = tokenizer_definition("word_bpe_49k.json")
    library, texts = Tokenizer.from_str(definition), dict(TEXTS)
    rows = packing.pack(packing.token_pieces(docs, definition, 256), 256).collect()
    ids, filled = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for spans in filled.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(spans)] == [0, *ends[:-1]]
    assert packing.pack(packing.token_pieces(empty, definition)).count() == 0


def test_minimax_cuts():
    sizes = np.array([7, 2, 5, 10, 8, 1, 1, 9])
    parts = [p.sum() for p in np.split(sizes, sharding.minimax_cuts(sizes, 3))]
    assert sharding.smallest_capacity(np.concatenate([[0], np.cumsum(sizes)]), 3) == 18 and max(parts) <= 18


def test_shards(docs, empty):
    rows = sharding.assign_shards(docs, 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(TEXTS)
    shard = {r["doc_id"]: r["shard"] for r in rows}
    assert shard[8] == shard[9] and shard[5] == shard[6]
    assert sharding.assign_shards(empty, 3).count() == 0


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-60, 60, (300, 8))
    vectors[50:90] = vectors[50]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1]), (999, None)], "vec_id long, vector array<long>")
    got = {tuple(r) for r in topk_search.top_k(rows.where("vec_id % 10 = 0"), rows, 4).collect()}
    want = set()
    for q in range(0, 300, 10):
        scores = [(-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:4], 1)}
    assert got == want


def test_top_k_over_many_blocks(spark, monkeypatch):
    """Blocks that end within a batch, more queries than are taken at once, and vectors of different lengths."""
    rng = np.random.default_rng(4)
    vectors = [rng.integers(-99, 99, n).tolist() for n in rng.integers(0, 9, 1200)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", 100)
    got = {tuple(r) for r in topk_search.top_k(rows.where("vec_id % 4 = 0"), rows, 3).collect()}
    full = np.array([v + [0] * (8 - len(v)) for v in vectors])
    want = set()
    for q in range(0, 1200, 4):
        scores = full @ full[q]
        order = [i for i in np.lexsort((np.arange(1200), -scores)) if i != q][:3]
        want |= {(q, r, int(i), int(scores[i])) for r, i in enumerate(order, 1)}
    assert got == want
    empty = rows.selectExpr("vec_id", "slice(vector, 1, 0) vector").where("vec_id < 3")
    assert {tuple(r) for r in topk_search.top_k(rows.where("vec_id = 7"), empty, 2).collect()} == {(7, 1, 0, 0), (7, 2, 1, 0)}
    assert topk_search.top_k(rows, rows.limit(0), 3).count() == topk_search.top_k(rows.limit(0), rows, 3).count() == 0


def test_personal_data(spark, docs):
    # Addresses and numbers are made up for the test.
    text = "ask a.b@example.com or +1 (017) 555-7713, 10.0.0.256, 10.0.0.25 é 4111 1111 1111 1111."
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = personal_data.fit(rows)
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"] if s["pattern"]] for r in personal_data.find_personal_data(rows, model).collect()}
    assert found == {1: [("email", "a.b@example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")], 2: [], 3: []}
    assert personal_data.redact(docs, model).where("text is null").count() == 1


def test_repeated_numbers_are_found_at_any_size(spark):
    # Numbers are made up for the test.
    text = "ring +1 (017) 555-7713 or 017 555-7713, then 555-7713 24 times; +44 20 7946 0958 is 20 7946 0958 in town, room 7946"
    want = ["+1 (017) 555-7713", "017 555-7713", "555-7713", "+44 20 7946 0958", "20 7946 0958"]
    unrelated = [(i, f"part {i % 900 + 100}-{i % 9000 + 1000} of {i % 900 + 100} 555-{i % 7000 + 1000} in {i % 90 + 10} {i % 9000 + 1000}") for i in range(10, 20_000)]
    for others in (unrelated[:3], unrelated):
        rows = spark.createDataFrame([(1, text), *others], "doc_id long, text string")
        model = personal_data.fit(rows)
        assert sorted((s[1], text[s[1] : s[2]]) for s in model.spans(text)) == [(text.index(w + t), w) for w, t in zip(want, (" or", ", then", " 24", " is", " in"))]
        assert not any(model.spans(t) for _, t in unrelated[:200])


def test_repeats_are_found_by_message_passing(spark):
    # The number is made up for the test.
    text = "ring +1 (017) 555-7713 or 017 555-7713"
    model = personal_data.fit(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    field = personal_data.Field(text, personal_data.pattern_spans(text))
    likely = [[model.probabilities(field, rounds)[i].max() for i in field.repeats] for rounds in (0, personal_data.ROUNDS)]
    assert likely[0] and max(likely[0]) < personal_data.SURE < min(likely[1])


def test_very_many_finds_take_seconds(spark):
    # Addresses are made up for the test.
    text = " ".join(f"a{i}@example.com" for i in range(50_000))
    model = personal_data.fit(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    start = time.monotonic()
    assert len(model.spans(text)) == 50_000 and time.monotonic() - start < 30


def test_short_texts_count_in_exact_dedup_runs(monkeypatch):
    rows = [(bytes([i % 251]) + str(i).encode(), [(False, i, i), 1, [i]]) for i in range(20_000)]
    spilled = []
    monkeypatch.setattr(exact_dedup.tempfile, "TemporaryFile", lambda make=exact_dedup.tempfile.TemporaryFile: spilled.append(1) or make())
    assert len(list(exact_dedup.owners(iter(rows), 10_000_000))) == 20_000 and spilled


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_language_on_held_out_documents(tables, docs):
    documents = tables[0].where("doc_id < 3000")
    models = language.fit(documents.where("doc_id % 4 != 0"), 200)
    held = language.identify(documents.where("doc_id % 4 = 0"), models).join(documents, "doc_id")
    assert held.where("lang_pred = lang").count() >= 0.97 * held.count()
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(docs, models).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {5, 6, 7}


def test_language_without_labelled_texts(spark):
    schema = "doc_id long, text string, lang string"
    unlabelled = spark.createDataFrame([(1, "some words", None), (2, "12 34", None), (3, None, None), (4, "漢字", None)], schema)
    for docs, left in ((unlabelled, {1, 4}), (spark.createDataFrame([], schema), set())):
        models = language.fit(docs.where("lang is not null"))
        found = language.identify(docs, models).collect()
        assert len(found) == docs.count() and {(r["lang_pred"], r["score"]) for r in found} <= {("und", 0.0)}
        assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == left


def test_stages_decide_on_rows_not_ids(spark):
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, "some words", "en"), (1, None, "en"), (None, "12", None), (None, "more words", None)], schema)
    assert {r["text"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {"some words", "more words"}
    copies = [(9, words(0, 201)), (5, words(0, 200)), (5, words(900, 50)), (None, words(0, 202)), (None, words(700, 50)), (None, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in copies], schema)
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in left.collect()} == {copies[i] for i in (1, 2, 4, 5)}


def test_picking_of_each_kind(spark):
    rows = spark.range(6000).selectExpr("id as doc_id", "if(id < 30, 'rare', 'common') as kind")
    picked = pick_of_each(rows, "kind", 100).toPandas()
    assert picked.groupby("kind").n.max().to_dict() == {"rare": 30, "common": 100} and len(picked) == 130
    assert picked.groupby("kind").total.max().to_dict() == {"rare": 30, "common": 5970}


def test_toxicity_on_held_out_documents(tables, docs):
    labelled = tables[0].join(tables[1], "doc_id")
    model = toxicity.fit(tables[0], tables[1].where("doc_id % 4 != 0"))
    scored = toxicity.score(labelled.where("doc_id % 4 = 0"), model).join(tables[1], "doc_id").select("toxic", "score").toPandas()
    hit = scored.score >= 0.3
    assert scored[hit].toxic.mean() > 0.8 and hit[scored.toxic == 1].mean() > 0.7
    assert toxicity.score(docs, model).where("score between 0 and 1").count() == len(TEXTS)


def test_toxicity_is_not_overconfident_on_few_labels(spark):
    # Made-up words with labels that have nothing to do with them: no score can be sure.
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["you", "Are", "b4d!", "fine", "SO", "well...", "then"], rng.integers(3, 40))) for _ in range(600)]
    rows = spark.createDataFrame([(i, t, int(rng.integers(2))) for i, t in enumerate(texts)], "doc_id long, text string, toxic int").coalesce(1)
    model = toxicity.fit(rows, rows.where("doc_id < 300"))
    found = toxicity.score(rows.where("doc_id >= 300"), model).join(rows, "doc_id").select("score", "toxic").toPandas()
    assert ((found.score - found.toxic) ** 2).mean() < 0.28
    few = toxicity.fit(rows, spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int"))
    assert toxicity.score(rows, few).where("score between 0.4 and 0.6").count() == len(texts)


def test_worker_holds_one_model_at_a_time():
    made = []

    def model(name):
        return held_by_worker((name,), lambda: made.append(name) or [name])

    assert model("a") is model("a")
    assert model("b") == ["b"]
    assert model("a") == ["a"]
    assert made == ["a", "b", "a"]


def test_near_copies_free_the_model_of_an_earlier_step():
    texts.held_by_worker(("model", 1), lambda: bytearray(1000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [b"a b c d e f"]})
    assert len(list(near_dedup.sign([batch], 0.85))) == 1
    assert not texts._held
