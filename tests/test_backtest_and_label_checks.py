"""The rolling backtest against SQL, and whether wrong labels are found."""

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from compare import compare, duck
from simlabel.functions.hashing import hash_bucket
from simlabel.plans import backtest, backtest_sql, label_checks, report_jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_matches_expected_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    assert compare(backtest.rolling_backtest(spark, folder), duck(folder), backtest_sql.ROLLING_BACKTEST_SQL) == []


def test_wrong_labels_are_found(spark, sf001):
    """Two reports in a hundred get another category, made up for the test; most are listed, and few others."""
    rows = report_jobs.labelled_reports(spark, sf001).where("category is not null").withColumn("fold", hash_bucket("report_id", "123", 5))
    names = sorted(r["category"] for r in rows.select("category").distinct().collect())
    other = F.element_at(F.array(*map(F.lit, names)), (F.pmod(F.xxhash64("report_id"), F.lit(len(names))) + 1).cast("int"))
    changed = (F.pmod(F.hash("report_id"), F.lit(50)) == 0) & (other != F.col("category"))
    altered = rows.withColumn("wrong", changed).withColumn("category", F.when(changed, other).otherwise(F.col("category")))
    found = label_checks.suspect_labels(altered.drop("wrong"), report_jobs.word_vectors(spark, sf001))
    listed = found.toPandas()
    assert listed.report_id.is_unique and (listed.category_probability < listed.suggested_probability).all()
    wrong = {r["report_id"] for r in altered.where("wrong").select("report_id").distinct().collect()}
    assert wrong and len(wrong & set(listed.report_id)) >= 0.8 * len(wrong)
    assert len(set(listed.report_id) - wrong) <= 0.1 * altered.select("report_id").distinct().count()


def test_one_fold_gives_no_suspects(spark, sf001):
    rows = spark.createDataFrame([(1, "petty theft", "THEFT", 0)], "report_id long, sentence string, category string, fold int")
    assert label_checks.suspect_labels(rows, report_jobs.word_vectors(spark, sf001)).count() == 0


def test_folds_are_judged_side_by_side(spark, sf001, monkeypatch):
    """Each fold waits for the other; one after the other they would never meet."""
    both, judge_fold = Barrier(2, timeout=60), label_checks.judge_fold

    def meet(*args):
        both.wait()
        return judge_fold(*args)

    monkeypatch.setattr(label_checks, "judge_fold", meet)
    texts = [("petty theft", "THEFT"), ("vehicle stolen", "THEFT"), ("window broken", "VANDALISM"), ("drugs sold", "DRUGS")]
    rows = [(i, *texts[i % 4], i // 4 % 2) for i in range(16)]
    rows = spark.createDataFrame(rows, "report_id long, sentence string, category string, fold int")
    assert label_checks.suspect_labels(rows, report_jobs.word_vectors(spark, sf001)).count() == 0
