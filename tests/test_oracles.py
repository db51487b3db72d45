"""Queries with a SQL statement of their result, compared with DuckDB over the same tables."""

import os

import pytest

from botwatch.plans import evaluation, features, feed, filters, logs, reports
from tests.conftest import assert_same_rows, duck

CASES = [
    (features.valid_edits, features.VALID_EDITS_SQL),
    (features.edit_size, features.EDIT_SIZE_SQL),
    (features.formatted_time, features.FORMATTED_TIME_SQL),
    (features.comment_keywords_query, features.COMMENT_KEYWORDS_SQL),
    (features.title_interval, features.TITLE_INTERVAL_SQL),
    (features.edit_signature, features.EDIT_SIGNATURE_SQL),
    (features.edit_features, features.EDIT_FEATURES_SQL),
    (features.threshold_predictions, features.THRESHOLD_PREDICTIONS_SQL),
    (features.distinct_bots, features.DISTINCT_BOTS_SQL),
    (features.class_distribution, features.CLASS_DISTRIBUTION_SQL),
    (features.batch_counts, features.BATCH_COUNTS_SQL),
    (filters.bloom_sizing, filters.BLOOM_SIZING_SQL),
    (evaluation.chronological_split_query, evaluation.CHRONOLOGICAL_SPLIT_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.online_threshold_metrics, evaluation.ONLINE_THRESHOLD_METRICS_SQL),
    (evaluation.confirmed_bots, evaluation.CONFIRMED_BOTS_SQL),
    (feed.sse_payloads, feed.SSE_PAYLOADS_SQL),
    (logs.coerce_training_columns, logs.COERCE_TRAINING_COLUMNS_SQL),
    (logs.write_training_log, logs.WRITE_TRAINING_LOG_SQL),
    (logs.read_training_log, logs.READ_TRAINING_LOG_SQL),
    (logs.rebuild_training_log, logs.REBUILD_TRAINING_LOG_SQL),
    (reports.resent_change_report, reports.RESENT_CHANGE_REPORT_SQL),
    (reports.late_edit_report, reports.LATE_EDIT_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(query(spark, folder).toPandas(), duck(folder).execute(sql).fetchdf())
