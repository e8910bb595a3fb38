"""The stages from raw documents to packed sequences, on made-up documents."""

from collections import defaultdict

import corpus_pipeline
import numpy as np
import pyarrow as pa
from simlabel.llm.queries import tokenizer_definition
from tokenizers import Tokenizer


def prose(rng, words, size):
    return " ".join(rng.choice(words, size))


def test_sequences_decode_to_the_documents_that_stay(spark, tmp_path):
    # Names, addresses and numbers are made up for the test.
    rng = np.random.default_rng(4)
    english, german = "the house and river then water over green stone".split(), "das haus und fluss dann wasser grün über stein".split()
    texts = {i: (prose(rng, english if i % 2 else german, 60 + i), "en" if i % 2 else "de") for i in range(30)}
    texts[30] = texts[3][0].upper(), "en"  # an exact copy but for its case
    texts[31] = texts[29][0] + " stone", "en"  # a near copy
    texts[32] = "12 34 56", None
    texts[33] = None, None
    texts[34] = "the house of some.one@example.com and then the river", "en"
    texts[35] = prose(rng, english, 9000), "en"
    docs = spark.createDataFrame([(i, t, lang, "web", 1) for i, (t, lang) in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    library = Tokenizer.from_str(tokenizer_definition("word_bpe_49k.json"))
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in rows.sort_values(["sequence_id", "offset"]).itertuples():
        assert len(sequences[r.sequence_id]) == r.offset and len(r.ids) == 4 * r.length
        sequences[r.sequence_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert max(map(len, sequences.values())) <= 4096
    for r in rows.sort_values(["doc_id", "piece"]).itertuples():
        documents[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length]
    kept = {i: t for i, (t, _) in texts.items() if i not in (3, 31, 32, 33)}
    kept[34] = "the house of [email] and then the river"
    assert documents == {i: [*library.encode(t, add_special_tokens=False).ids, 1] for i, t in kept.items()}


def test_python_gets_few_texts_at_once(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    before = spark.conf.get(corpus_pipeline.BATCH_ROWS)
    try:
        stage = corpus_pipeline.in_small_batches(lambda spark, docs, folder: docs.mapInArrow(count, "n long"))
        sizes = [r["n"] for r in stage(spark, spark.range(0, 2500, 1, 1), "").collect()]
        assert sum(sizes) == 2500 and max(sizes) <= 1000
    finally:
        spark.conf.set(corpus_pipeline.BATCH_ROWS, before)
