"""Each report job against its expected-result SQL in DuckDB, on the sf0.01 tables."""

import pytest

from compare import compare, duck
from simlabel.plans import (
    evidence_jobs,
    evidence_sql,
    feed_jobs,
    report_jobs,
    report_sql,
    review_jobs,
    review_sql,
    search_jobs,
    search_sql,
    shared_jobs,
    shared_sql,
)
from simlabel.streaming import feed_stream, review_stream

CASES = [
    (report_jobs.select_labelled_reports, report_sql.SELECT_LABELLED_SQL),
    (report_jobs.lowercase_report_sentences, report_sql.LOWERCASE_SENTENCES_SQL),
    (report_jobs.split_reports_keyed, report_sql.SPLIT_KEYED_SQL),
    (report_jobs.split_reports_by_sentence, report_sql.SPLIT_BY_SENTENCE_SQL),
    (report_jobs.split_balance_by_category, report_sql.SPLIT_BALANCE_SQL),
    (report_jobs.train_test_text_overlap, report_sql.TRAIN_TEST_OVERLAP_SQL),
    (report_jobs.tokenize_reports, report_sql.TOKENS_SQL),
    (report_jobs.tokenize_reports_whitespace, report_sql.WHITESPACE_TOKENS_SQL),
    (report_jobs.tokenize_reports_unicode, report_sql.UNICODE_TOKENS_SQL),
    (report_jobs.report_words, report_sql.WORDS_SQL),
    (report_jobs.vocabulary_counts, report_sql.VOCABULARY_COUNTS_SQL),
    (report_jobs.top_words_by_category, report_sql.TOP_WORDS_BY_CATEGORY_SQL),
    (report_jobs.sentences_with_same_words, report_sql.SENTENCES_WITH_SAME_WORDS_SQL),
    (report_jobs.empty_text_audit, report_sql.EMPTY_TEXT_AUDIT_SQL),
    (report_jobs.conflicting_labels, report_sql.CONFLICTING_LABELS_SQL),
    (report_jobs.repeated_report_rows, report_sql.REPEATED_REPORT_ROWS_SQL),
    (report_jobs.validate_reports, report_sql.VALIDATE_REPORTS_SQL),
    (report_jobs.word_vector_validation, report_sql.WORD_VECTOR_VALIDATION_SQL),
    (report_jobs.normalize_word_vectors, report_sql.NORMALIZE_VECTORS_SQL),
    (report_jobs.embed_reports, report_sql.EMBED_SENTENCES_SQL),
    (report_jobs.featurize_reports, report_sql.FEATURIZE_SQL),
    (report_jobs.vocabulary_coverage, report_sql.VOCABULARY_COVERAGE_SQL),
    (report_jobs.fit_report_label_index, report_sql.FIT_LABEL_INDEX_SQL),
    (report_jobs.apply_report_label_index, report_sql.APPLY_LABEL_INDEX_SQL),
    (report_jobs.fit_report_centroids, report_sql.FIT_CLASS_CENTROIDS_SQL),
    (report_jobs.class_confusability, report_sql.CLASS_CONFUSABILITY_SQL),
    (report_jobs.classify_reports, report_sql.CLASSIFY_SQL),
    (report_jobs.class_similarity, report_sql.CLASS_SIMILARITY_SQL),
    (report_jobs.best_class, report_sql.BEST_CLASS_SQL),
    (report_jobs.class_ranking, report_sql.CLASS_RANKING_SQL),
    (report_jobs.prediction_margin, report_sql.PREDICTION_MARGIN_SQL),
    (report_jobs.join_ground_truth, report_sql.JOIN_GROUND_TRUTH_SQL),
    (report_jobs.confusion_matrix, report_sql.CONFUSION_MATRIX_SQL),
    (report_jobs.accuracy, report_sql.ACCURACY_SQL),
    (report_jobs.class_support, report_sql.CLASS_SUPPORT_SQL),
    (report_jobs.class_metrics, report_sql.CLASS_METRICS_SQL),
    (report_jobs.summary_metrics, report_sql.SUMMARY_METRICS_SQL),
    (report_jobs.metrics_by_district, report_sql.METRICS_BY_DISTRICT_SQL),
    (report_jobs.metrics_by_month, report_sql.METRICS_BY_MONTH_SQL),
    (report_jobs.misclassified_reports, report_sql.MISCLASSIFIED_REPORTS_SQL),
    (report_jobs.holdout_report_fixed_vectors, report_sql.HOLDOUT_REPORT_SQL),
    (report_jobs.kfold_report, report_sql.KFOLD_SQL),
    (feed_jobs.merge_feed_versions, report_sql.LATEST_FEED_MESSAGES_SQL),
    (feed_jobs.feed_unknown_words, report_sql.FEED_UNKNOWN_WORDS_SQL),
    (feed_jobs.score_feed_batch, report_sql.SCORE_FEED_SQL),
    (feed_stream.score_feed_stream_job, report_sql.SCORE_FEED_SQL),
    (feed_stream.stream_feed_dedup_job, report_sql.DISTINCT_FEED_MESSAGES_SQL),
    (feed_stream.stream_daily_category_counts_job, report_sql.DAILY_CATEGORY_COUNTS_SQL),
    (feed_stream.stream_class_centroids_job, report_sql.STREAM_CLASS_CENTROIDS_SQL),
    (shared_jobs.vector_holdout_predictions, shared_sql.VECTOR_HOLDOUT_SQL),
    (report_jobs.confused_category_pairs, report_sql.CONFUSED_CATEGORY_PAIRS_SQL),
    (feed_jobs.amended_report_changes, report_sql.AMENDED_REPORT_CHANGES_SQL),
    (feed_jobs.feed_category_shares, report_sql.FEED_CATEGORY_SHARES_SQL),
    (search_jobs.search_then_classify_reports, search_sql.SEARCH_THEN_CLASSIFY_SQL),
    (evidence_jobs.nearest_training_reports, evidence_sql.NEAREST_TRAINING_REPORTS_SQL),
    (evidence_jobs.nearest_training_texts_by_words, evidence_sql.NEAREST_TRAINING_TEXTS_BY_WORDS_SQL),
    (evidence_jobs.prediction_word_contributions, evidence_sql.PREDICTION_WORD_CONTRIBUTIONS_SQL),
    (review_jobs.feed_review_report, review_sql.FEED_REVIEW_REPORT_SQL),
    (review_jobs.route_feed_reports, review_sql.ROUTE_FEED_REPORTS_SQL),
    (review_jobs.retrain_from_reviews, review_sql.RETRAIN_FROM_REVIEWS_SQL),
    (review_stream.stream_review_accuracy_job, review_sql.STREAM_REVIEW_ACCURACY_SQL),
    (feed_jobs.score_feed_by_source, review_sql.SCORE_FEED_BY_SOURCE_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, sf001, con, job, sql):
    assert compare(job(spark, sf001), con, sql) == []


ODD_CASES = [
    (report_jobs.tokenize_reports_whitespace, report_sql.WHITESPACE_TOKENS_SQL),
    (report_jobs.conflicting_labels, report_sql.CONFLICTING_LABELS_SQL),
    (report_jobs.sentences_with_same_words, report_sql.SENTENCES_WITH_SAME_WORDS_SQL),
    (report_jobs.validate_reports, report_sql.VALIDATE_REPORTS_SQL),
    (report_jobs.word_vector_validation, report_sql.WORD_VECTOR_VALIDATION_SQL),
    (report_jobs.vocabulary_coverage, report_sql.VOCABULARY_COVERAGE_SQL),
    (report_jobs.fit_report_centroids, report_sql.FIT_CLASS_CENTROIDS_SQL),
    (report_jobs.join_ground_truth, report_sql.JOIN_GROUND_TRUTH_SQL),
    (report_jobs.holdout_report_fixed_vectors, report_sql.HOLDOUT_REPORT_SQL),
    (report_jobs.metrics_by_month, report_sql.METRICS_BY_MONTH_SQL),
    (feed_jobs.score_feed_batch, report_sql.SCORE_FEED_SQL),
    (feed_jobs.feed_unknown_words, report_sql.FEED_UNKNOWN_WORDS_SQL),
    (feed_jobs.amended_report_changes, report_sql.AMENDED_REPORT_CHANGES_SQL),
    (search_jobs.search_then_classify_reports, search_sql.SEARCH_THEN_CLASSIFY_SQL),
    (evidence_jobs.nearest_training_texts_by_words, evidence_sql.NEAREST_TRAINING_TEXTS_BY_WORDS_SQL),
    (review_stream.stream_review_accuracy_job, review_sql.STREAM_REVIEW_ACCURACY_SQL),
]


@pytest.fixture(scope="module")
def odd_dir():
    import os

    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scales")
    return path


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_expected_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert compare(job(spark, odd_dir), duck(odd_dir), sql) == []
