"""Every job with a SQL statement of its result returns the same rows as DuckDB running it."""

import pytest

from harbormaster import streaming
from harbormaster.plans import batch_drift, labels, landing, monitoring, preparation, profiling, scoring, selection, weak_groups
from tests.compare import assert_same_rows

CASES = [
    (preparation.prepare_features, preparation.PREPARED_FEATURES_SQL),
    (preparation.prepare_features_fit_train, preparation.PREPARED_FEATURES_FIT_TRAIN_SQL),
    (preparation.dedupe_manifest, preparation.DEDUPED_MANIFEST_SQL),
    (preparation.select_features, preparation.RAW_FEATURES_SQL),
    (preparation.fill_values, preparation.FILL_VALUES_SQL),
    (preparation.impute_mean, preparation.MEAN_IMPUTED_SQL),
    (preparation.impute_mode, preparation.MODE_IMPUTED_SQL),
    (preparation.encode_sex, preparation.SEX_CODES_SQL),
    (preparation.encode_embarked, preparation.PORT_CODES_SQL),
    (preparation.drop_missing_long, preparation.PRESENT_VALUES_LONG_SQL),
    (preparation.keyed_split, preparation.KEYED_SPLIT_SQL),
    (preparation.assemble_features, preparation.FEATURE_VECTORS_SQL),
    (profiling.column_means, profiling.COLUMN_MEANS_SQL),
    (profiling.column_range, profiling.COLUMN_RANGE_SQL),
    (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    (profiling.count_non_null, profiling.NON_NULL_COUNTS_SQL),
    (profiling.count_distinct, profiling.DISTINCT_COUNTS_SQL),
    (profiling.most_frequent_tickets, profiling.TOP_TICKETS_SQL),
    (profiling.batch_profile, profiling.BATCH_PROFILE_SQL),
    (profiling.train_feature_profile, profiling.TRAIN_PROFILE_SQL),
    (labels.latest_outcomes, labels.LATEST_OUTCOMES_SQL),
    (labels.labelled_arrivals, labels.LABELLED_ARRIVALS_SQL),
    (labels.retrain_history, labels.RETRAIN_HISTORY_SQL),
    (selection.accuracy_by_model, selection.MODEL_ACCURACY_SQL),
    (selection.f1_by_model, selection.MODEL_F1_SQL),
    (selection.confusion_by_model, selection.MODEL_CONFUSION_SQL),
    (selection.roc_auc_by_model, selection.MODEL_ROC_AUC_SQL),
    (selection.compare_models_pairwise, selection.MODEL_PAIRS_SQL),
    (selection.metrics_record, selection.MODEL_METRICS_DOCUMENT_SQL),
    (selection.select_best_model, selection.MODEL_RANKING_SQL),
    (monitoring.quantile_edges, monitoring.QUANTILE_EDGES_SQL),
    (monitoring.histogram_bins, monitoring.HISTOGRAM_BINS_SQL),
    (monitoring.psi_numeric, monitoring.PSI_NUMERIC_SQL),
    (monitoring.psi_from_moments, monitoring.PSI_FROM_MOMENTS_SQL),
    (monitoring.align_categories, monitoring.ALIGNED_CATEGORIES_SQL),
    (monitoring.count_shares, monitoring.CATEGORY_SHARES_SQL),
    (monitoring.psi_categorical, monitoring.PSI_CATEGORICAL_SQL),
    (monitoring.drift_report, monitoring.DRIFT_REPORT_SQL),
    (monitoring.drift_verdict, monitoring.DRIFT_VERDICT_SQL),
    (monitoring.drift_by_batch, monitoring.DRIFT_BY_BATCH_SQL),
    (monitoring.unseen_category_share, monitoring.UNSEEN_SHARE_SQL),
    (scoring.validate_encoded, scoring.ENCODED_VALIDATION_SQL),
    (scoring.validate_raw, scoring.RAW_VALIDATION_SQL),
    (scoring.request_error_summary, scoring.REQUEST_ERRORS_SQL),
    (landing.land_manifest_csv, landing.LANDED_ROWS_SQL),
    (landing.manifest_csv_rejects, landing.CSV_REJECTS_SQL),
    (streaming.drift_by_hour, monitoring.HOURLY_DRIFT_SQL),
    (batch_drift.csv_file_drift, batch_drift.CSV_FILE_DRIFT_SQL),
    (batch_drift.order_drift_by_year, batch_drift.ORDER_DRIFT_SQL),
    (batch_drift.serving_skew, batch_drift.SERVING_SKEW_SQL),
    (weak_groups.weak_groups, weak_groups.WEAK_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, duck, job, sql):
    got = job(spark, sf001).collect()
    want = duck.sql(sql).fetchall()
    assert_same_rows(got, want)
