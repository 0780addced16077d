"""Each job with reference SQL returns what the SQL returns, on every small folder."""

from __future__ import annotations

import pytest
from helpers import assert_matches_sql

from fraudlens.plans import (
    evaluation,
    evaluation_sql,
    experiment,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    sampling,
    sampling_sql,
    screening,
    screening_sql,
    staging,
    staging_sql,
)

CASES = [
    (profiling.parquet_scan, profiling_sql.PARQUET_SCAN_SQL),
    (profiling.feature_projection, profiling_sql.FEATURE_PROJECTION_SQL),
    (profiling.class_filter, profiling_sql.CLASS_FILTER_SQL),
    (profiling.class_names, profiling_sql.CLASS_NAMES_SQL),
    (profiling.class_distribution, profiling_sql.CLASS_DISTRIBUTION_SQL),
    (profiling.class_totals, profiling_sql.CLASS_TOTALS_SQL),
    (profiling.binary_counts, profiling_sql.BINARY_COUNTS_SQL),
    (profiling.class_weights, profiling_sql.CLASS_WEIGHTS_SQL),
    (profiling.weighted_rows, profiling_sql.WEIGHTED_ROWS_SQL),
    (profiling.pearson_pair, profiling_sql.PEARSON_PAIR_SQL),
    (profiling.pearson_pair_zero_fill, profiling_sql.PEARSON_PAIR_ZERO_FILL_SQL),
    (profiling.target_correlations, profiling_sql.TARGET_CORRELATIONS_SQL),
    (profiling.target_correlations_all, profiling_sql.TARGET_CORRELATIONS_ALL_SQL),
    (profiling.feature_vector, profiling_sql.FEATURE_VECTOR_SQL),
    (profiling.class_rate_by_merchant, profiling_sql.CLASS_RATE_BY_MERCHANT_SQL),
    (profiling.class_rate_by_day, profiling_sql.CLASS_RATE_BY_DAY_SQL),
    (profiling.staged_row_validation, profiling_sql.STAGED_ROW_VALIDATION_SQL),
    (profiling.exact_duplicate_rows, profiling_sql.EXACT_DUPLICATE_ROWS_SQL),
    (profiling.id_version_conflicts, profiling_sql.ID_VERSION_CONFLICTS_SQL),
    (profiling.late_arrivals, profiling_sql.LATE_ARRIVALS_SQL),
    (profiling.feature_shift_by_class, profiling_sql.FEATURE_SHIFT_BY_CLASS_SQL),
    (evaluation.pr_curve, evaluation_sql.PR_CURVE_SQL),
    (evaluation.threshold_report, evaluation_sql.THRESHOLD_REPORT_SQL),
    (evaluation.calibration_table, evaluation_sql.CALIBRATION_TABLE_SQL),
    (screening.correlation_matrix, screening_sql.CORRELATION_MATRIX_SQL),
    (screening.matrix_wide, screening_sql.MATRIX_WIDE_SQL),
    (screening.correlation_report, screening_sql.CORRELATION_REPORT_SQL),
    (screening.heatmap_cells, screening_sql.HEATMAP_CELLS_SQL),
    (screening.heatmap_cells_from_table, screening_sql.HEATMAP_CELLS_FROM_TABLE_SQL),
    (screening.matrix_csv_scan, screening_sql.MATRIX_CSV_SCAN_SQL),
    (screening.csv_report_sink, screening_sql.CSV_REPORT_SINK_SQL),
    (screening.matrix_target_slice, screening_sql.MATRIX_TARGET_SLICE_SQL),
    (screening.feature_ranking, screening_sql.FEATURE_RANKING_SQL),
    (screening.feature_ranking_from_table, screening_sql.FEATURE_RANKING_FROM_TABLE_SQL),
    (screening.top_features, screening_sql.TOP_FEATURES_SQL),
    (screening.top_features_entry, screening_sql.TOP_FEATURES_ENTRY_SQL),
    (screening.correlation_direction, screening_sql.CORRELATION_DIRECTION_SQL),
    (screening.all_features_bar_data, screening_sql.ALL_FEATURES_BAR_DATA_SQL),
    (screening.top_features_bar_data, screening_sql.TOP_FEATURES_BAR_DATA_SQL),
    (sampling.bernoulli_sample, sampling_sql.BERNOULLI_SAMPLE_SQL),
    (sampling.class_downsample, sampling_sql.CLASS_DOWNSAMPLE_SQL),
    (sampling.train_test_split, sampling_sql.TRAIN_TEST_SPLIT_SQL),
    (sampling.thinned_class_weights, sampling_sql.THINNED_CLASS_WEIGHTS_SQL),
    (sampling.thinned_split_counts, sampling_sql.THINNED_SPLIT_COUNTS_SQL),
    (experiment.weighted_split_tables, sampling_sql.WEIGHTED_SPLIT_TABLES_SQL),
    (evaluation.roc_auc, evaluation_sql.ROC_AUC_SQL),
    (evaluation.weighted_f1, evaluation_sql.WEIGHTED_F1_SQL),
    (evaluation.weighted_precision, evaluation_sql.WEIGHTED_PRECISION_SQL),
    (evaluation.weighted_recall, evaluation_sql.WEIGHTED_RECALL_SQL),
    (evaluation.class_report, evaluation_sql.CLASS_REPORT_SQL),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (evaluation.run_metrics_summary, evaluation_sql.RUN_METRICS_SUMMARY_SQL),
    (evaluation.logistic_score, evaluation_sql.LOGISTIC_SCORE_SQL),
    (evaluation.saved_model_evaluation, evaluation_sql.SAVED_MODEL_EVALUATION_SQL),
    (monitoring.merchant_history_features, monitoring_sql.MERCHANT_HISTORY_SQL),
    (monitoring.weekly_feature_drift, monitoring_sql.WEEKLY_DRIFT_SQL),
    (monitoring.fraud_review_queue, monitoring_sql.REVIEW_QUEUE_SQL),
    (staging.stage_upsert, staging_sql.STAGE_UPSERT_SQL),
    (staging.incremental_file_ingest, staging_sql.INCREMENTAL_FILE_INGEST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_dir, duck, job, sql):
    if job is staging.stage_upsert and data_dir.endswith("odd"):
        pytest.skip("the odd rows tie on load time, where any tied version is correct; see test_staging")
    assert_matches_sql(job(spark, data_dir), duck, sql)
