"""CSV export and scan of labelled text with quotes, commas and newlines."""

import os

from simlabel.sources.csv import load_labelled_csv, read_csv_corpus, write_csv_corpus


def test_default_options_parse_quoted_fields(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text('a,b\n"x, y",1\n"say ""hi"", ok",2\n,3\n"",4\nshort\n', encoding="utf-8")
    rows = [tuple(r) for r in read_csv_corpus(spark, str(path)).collect()]
    assert rows == [("x, y", "1"), ('say "hi", ok', "2"), (None, "3"), (None, "4"), ("short", None)]


def test_round_trip_keeps_hard_text(spark, tmp_path):
    # Made-up report texts for the test.
    data = [
        (1, "THEFT", 'He said "stop", then ran\nback\tinside'),
        (2, "BURGLARY ", "  padded  "),
        (3, None, None),
        (4, "Theft", "café, 東京 😀"),
    ]
    df = spark.createDataFrame(data, "report_id long, category string, descript string")
    out = str(tmp_path / "export")
    write_csv_corpus(df.repartition(2), out)
    back = {r["report_id"]: (r["category"], r["descript"]) for r in read_csv_corpus(spark, out).collect()}
    assert back == {str(i): (c, d) for i, c, d in data}
    lowered = {tuple(r) for r in load_labelled_csv(spark, out).collect()}
    assert ('he said "stop", then ran\nback\tinside', "THEFT") in lowered
    assert (None, None) in lowered


def test_a_large_partition_becomes_several_files(spark, tmp_path):
    out = str(tmp_path / "large")
    write_csv_corpus(spark.range(120_000).coalesce(1).selectExpr("id", "'two\nlines' as text"), out)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 3
    back = read_csv_corpus(spark, out)
    assert back.count() == back.select("id").distinct().count() == 120_000
