"""Similarity of the offences of one incident, on hand-made reports."""

from simlabel.plans.report_jobs import incident_similarity
from simlabel.sources import read_table


def test_pairs_within_an_incident(spark, tmp_path, sf001):
    reports = read_table(spark, sf001, "crime_reports")
    texts = [(1, 10, "bicycle"), (1, 11, "BICYCLE"), (1, 12, "zzzz"), (2, 20, "bicycle"), (1, 10, "bicycle")]
    rows = [{"incident_id": i, "report_id": r, "descript": d, "category": "THEFT"} for i, r, d in texts]
    spark.createDataFrame(rows, reports.schema).write.parquet(f"{tmp_path}/crime_reports.parquet")
    read_table(spark, sf001, "word_vectors").write.parquet(f"{tmp_path}/word_vectors.parquet")
    got = sorted((r["report_a"], r["report_b"], round(r["dot"], 9)) for r in incident_similarity(spark, str(tmp_path)).collect())
    assert got == [(10, 11, 1.0), (10, 12, 0.0), (11, 12, 0.0)]
