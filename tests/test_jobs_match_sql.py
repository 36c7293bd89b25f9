"""Compare the full output of every SQL-expressible job with its DuckDB reference query."""

import pytest

from gustline.plans import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    raw_source,
    raw_source_sql,
    scenario_store,
    scenario_store_sql,
    serving,
    serving_sql,
    splits,
    splits_sql,
    training,
    training_sql,
    workflow,
    workflow_sql,
)
from gustline.streaming import predictions, predictions_sql, scenarios, scenarios_sql
from tests.support import assert_same_table, run_duckdb_query

JOB_SQL_PAIRS = [
    (raw_source.ingest_raw_scenarios, raw_source_sql.LANDED_LAYOUTS),
    (raw_source.inspect_raw_structure, raw_source_sql.SHAPE_SUMMARY),
    (raw_source.validate_raw, raw_source_sql.FINDINGS_BY_LAYOUT),
    (raw_source.first_raw_findings, raw_source_sql.FIRST_FINDINGS),
    (raw_source.discover_layouts, raw_source_sql.LAYOUT_COUNTS),
    (raw_source.profile_raw_layouts, raw_source_sql.LAYOUT_DIMENSIONS),
    (raw_source.sample_raw_slices, raw_source_sql.FIRST_SCENARIOS),
    (raw_source.validate_raw_sample, raw_source_sql.SAMPLE_VALIDATION_RESULTS),
    (raw_source.aggregate_turbine_power, raw_source_sql.AGGREGATED_POWER),
    (raw_source.explode_turbines, raw_source_sql.TURBINE_ROWS),
    (raw_source.nest_turbine_readings, raw_source_sql.NESTED_READINGS),
    (raw_source.turbine_totals, raw_source_sql.TURBINE_TOTALS),
    (scenario_store.extract_scenarios, scenario_store_sql.EXTRACTED_SCENARIOS),
    (scenario_store.extract_dev_layouts, scenario_store_sql.DEVELOPMENT_SCENARIOS),
    (
        scenario_store.extract_turbine_readings,
        scenario_store_sql.SCENARIOS_FROM_READINGS,
    ),
    (scenario_store.quarantine_raw_scenarios, scenario_store_sql.REJECTED_DELIVERIES),
    (scenario_store.upsert_scenarios, scenario_store_sql.MERGED_SCENARIOS),
    (scenario_store.replace_layouts, scenario_store_sql.REPLACED_LAYOUTS),
    (scenario_store.resume_extraction, scenario_store_sql.MISSING_SCENARIOS),
    (scenario_store.compact_scenario_store, scenario_store_sql.COMPACTED_SCENARIOS),
    (scenario_store.validate_processed, scenario_store_sql.TABLE_AUDIT_RESULT),
    (scenario_store.duplicate_scenario_keys, scenario_store_sql.DUPLICATE_KEYS),
    (scenario_store.field_violations, scenario_store_sql.VIOLATIONS_BY_FIELD),
    (scenario_store.layout_inventory, scenario_store_sql.LAYOUT_INVENTORY),
    (exploration.describe_scenarios, exploration_sql.MEASURE_STATISTICS),
    (exploration.missing_patterns, exploration_sql.MISSING_PATTERNS),
    (exploration.feature_histograms, exploration_sql.INPUT_HISTOGRAMS),
    (exploration.correlation_matrix, exploration_sql.CORRELATIONS),
    (exploration.feature_target_grid, exploration_sql.SCATTER_GRIDS),
    (exploration.layout_box_stats, exploration_sql.POWER_BOX_PLOTS),
    (exploration.layout_speed_regression, exploration_sql.LAYOUT_REGRESSIONS),
    (splits.split_dataset, splits_sql.LAYOUT_SPLITS),
    (splits.split_leakage, splits_sql.LEAKING_LAYOUTS),
    (splits.split_drift, splits_sql.SPLIT_SIMILARITY),
    (features.build_features, features_sql.FEATURE_TABLE),
    (features.validate_features, features_sql.GATE_RESULTS_BY_SPLIT),
    (features.build_dataset, features_sql.MODEL_READY_ROWS),
    (features.dataset_build_summary, features_sql.BUILD_TOTALS),
    (features.feature_gate_failures, features_sql.GATE_FAILURES),
    (features.rejected_layout_rows, features_sql.REJECTED_ROWS),
    (features.low_variance_layouts, features_sql.FLAT_TARGET_LAYOUTS),
    (features.feature_profile, features_sql.FEATURE_PROFILE),
    (features.outlier_share, features_sql.OUTLIER_SHARES),
    (training.pair_inputs_targets, training_sql.PAIRED_ROWS),
    (training.input_target_alignment, training_sql.LAYOUT_ALIGNMENT),
    (evaluation.regression_metrics, evaluation_sql.RUN_METRICS),
    (evaluation.prediction_sanity, evaluation_sql.PREDICTION_CHECKS),
    (evaluation.residual_histogram, evaluation_sql.RESIDUAL_BINS),
    (evaluation.residuals_by_prediction, evaluation_sql.PREDICTION_BINS),
    (evaluation.model_leaderboard, evaluation_sql.LEADERBOARD),
    (evaluation.champion_gate, evaluation_sql.GATED_RUNS),
    (evaluation.backtest_registry, evaluation_sql.VERSION_METRICS),
    (evaluation.champion_error_by_layout, evaluation_sql.CHAMPION_METRICS_BY_LAYOUT),
    (workflow.prepare_training_data, workflow_sql.PREPARED_ROWS),
    (serving.serve_requests, serving_sql.RESPONSES),
    (serving.validate_request_records, serving_sql.REQUEST_VIOLATIONS),
    (serving.serving_feature_vectors, serving_sql.FEATURE_VECTORS),
    (serving.bulk_score, serving_sql.SCORED_INPUTS),
    (serving.power_curves, serving_sql.POWER_CURVES),
    (serving.power_curve_kpis, serving_sql.CURVE_KPIS),
    (serving.promote_champion, serving_sql.DAILY_SCORE_CHANGE),
    (monitoring.build_drift_baseline, monitoring_sql.SCORED_BASELINE),
    (monitoring.parse_log_lines, monitoring_sql.PARSED_LINES),
    (monitoring.monitor_drift, monitoring_sql.LIVE_LOG_DRIFT),
    (monitoring.latest_predictions, monitoring_sql.RANKED_LATEST_ENTRIES),
    (monitoring.daily_prediction_report, monitoring_sql.DAILY_OUTPUT),
    (monitoring.log_drift, monitoring_sql.ARCHIVE_DRIFT),
    (monitoring.weekly_drift_history, monitoring_sql.WEEKLY_DRIFT),
    (monitoring.version_mean_shift, monitoring_sql.VERSION_MEAN_SHIFTS),
    (monitoring.quality_comparison, monitoring_sql.QUALITY_BY_DATASET),
    (scenarios.stream_extract_scenarios, scenarios_sql.APPENDED_DELIVERIES),
    (scenarios.stream_dedup_scenarios, scenarios_sql.CURRENT_SCENARIOS),
    (scenarios.stream_turbine_totals, scenarios_sql.TURBINE_TOTALS),
    (scenarios.stream_feature_profile, scenarios_sql.RUNNING_PROFILE),
    (predictions.stream_score_requests, predictions_sql.LOGGED_PREDICTIONS),
    (predictions.stream_ingest_log, predictions_sql.ARCHIVED_DAYS),
    (predictions.stream_daily_mean_shift, predictions_sql.DAILY_MEAN_SHIFTS),
    (predictions.stream_recent_drift, predictions_sql.RECENT_DRIFT),
    (predictions.monitor_served_traffic, predictions_sql.SERVED_TRAFFIC_DRIFT),
    (scenarios.stream_deliveries_to_dataset, scenarios_sql.DELIVERY_LEDGER),
]

for_each_job = pytest.mark.parametrize(
    ("job", "sql"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)


@for_each_job
def test_job_matches_sql_on_sample_data(spark, sample_dir, job, sql):
    assert_same_table(job(spark, sample_dir), run_duckdb_query(sql, sample_dir))


@for_each_job
def test_job_matches_sql_on_edge_cases(spark, odd_dir, job, sql):
    assert_same_table(job(spark, odd_dir), run_duckdb_query(sql, odd_dir))
