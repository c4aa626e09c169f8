"""Compare every query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

import pytest

from spotband.queries import (
    constraints,
    forecasts,
    inputs,
    matrices,
    prices,
    series,
    spikes,
    streams,
)
from tests.compare import assert_same_rows, run_sql

SQL_BY_QUERY = {
    matrices.matrix_basic: matrices.BASIC_MATRIX_SQL,
    matrices.matrix_basic_csv: matrices.CSV_MATRIX_SQL,
    matrices.matrix_tiered: matrices.TIERED_MATRIX_SQL,
    matrices.matrix_directional: matrices.DIRECTIONAL_MATRIX_SQL,
    matrices.matrix_top_k: matrices.TOP_K_MATRIX_SQL,
    matrices.matrix_frozen_transform: matrices.FROZEN_MATRIX_SQL,
    matrices.feature_vocabulary: matrices.VOCABULARY_SQL,
    inputs.ingest_price_csv: inputs.PRICE_LINES_SQL,
    inputs.ingest_summary_csv: inputs.SUMMARY_LINES_SQL,
    inputs.ingest_constraint_csv: inputs.CONSTRAINT_LINES_SQL,
    inputs.input_validation_report: inputs.INPUT_DEFECTS_SQL,
    inputs.join_coverage: inputs.DAILY_COVERAGE_SQL,
    inputs.interval_gaps: inputs.GAPS_SQL,
    constraints.lookup_latest: constraints.LATEST_LOOKUP_SQL,
    constraints.lookup_coverage: constraints.UNCLASSIFIED_IDS_SQL,
    constraints.classify_constraints: constraints.CLASSIFIED_RECORDS_SQL,
    constraints.category_totals_wide: constraints.WIDE_TOTALS_SQL,
    constraints.sum_abs_by_key: constraints.CONSTRAINT_WEIGHTS_SQL,
    constraints.top_k_ranked: constraints.TOP_CONSTRAINTS_SQL,
    constraints.filter_binding: constraints.BINDING_OTHER_SQL,
    constraints.assign_tier: constraints.TIERED_RECORDS_SQL,
    constraints.tier_thresholds: constraints.TIER_THRESHOLDS_SQL,
    constraints.tier_thresholds_by_region: constraints.REGIONAL_TIER_THRESHOLDS_SQL,
    constraints.tier_direction_profile: constraints.TIER_PROFILE_SQL,
    constraints.tier_leakage_shift: constraints.TIER_SHIFT_SQL,
    spikes.filter_training_spikes: spikes.TRAINING_SPIKES_SQL,
    spikes.semi_join_spikes: spikes.SPIKE_RECORDS_SQL,
    spikes.top_spike_constraints: spikes.TOP_SPIKE_CONSTRAINTS_SQL,
    spikes.top_spike_constraints_by_region: spikes.REGIONAL_TOP_SPIKE_CONSTRAINTS_SQL,
    spikes.spike_episodes: spikes.SPIKE_EPISODES_SQL,
    spikes.category_by_next_regime: spikes.BINDING_BEFORE_REGIMES_SQL,
    series.join_price_region: series.SPINE_SQL,
    series.zero_fill: series.ENCODED_SPINE_SQL,
    series.interval_features: series.INTERVAL_FEATURES_SQL,
    series.lag_features: series.HORIZON_LAGS_SQL,
    series.chronological_split: series.SPLIT_SQL,
    series.distinct_intervals: series.DISTINCT_TIMES_SQL,
    series.split_boundary: series.BOUNDARY_SQL,
    series.class_weights: series.CLASS_WEIGHTS_SQL,
    series.persistence_baseline: series.PERSISTENCE_SCORES_SQL,
    prices.dedupe_last_wins: prices.CURRENT_PRICES_SQL,
    prices.price_cut_calibration: prices.PRICE_DISTRIBUTION_SQL,
    prices.regime_calendar_profile: prices.CALENDAR_PROFILE_SQL,
    prices.regime_transitions: prices.TRANSITIONS_SQL,
    forecasts.score_forecasts: forecasts.FORECAST_VERDICTS_SQL,
    forecasts.confusion_matrix: forecasts.CONFUSION_GRID_SQL,
    forecasts.classification_report: forecasts.CLASS_REPORT_SQL,
    forecasts.model_leaderboard: forecasts.LEADERBOARD_SQL,
    forecasts.threshold_sweep: forecasts.THRESHOLD_SWEEP_SQL,
    forecasts.best_alert_threshold: forecasts.BEST_THRESHOLDS_SQL,
    forecasts.probability_calibration: forecasts.CALIBRATION_SQL,
    forecasts.spike_onset_recall: forecasts.SPIKE_PHASE_RECALL_SQL,
    forecasts.paired_model_comparison: forecasts.MODEL_PAIRS_SQL,
    forecasts.daily_forecast_skill: forecasts.DAILY_SKILL_SQL,
    streams.stream_csv_ingest: streams.FILE_AUDIT_SQL,
    streams.stream_price_region_join: series.SPINE_SQL,
    streams.stream_category_totals: streams.CATEGORY_TOTALS_SQL,
    streams.stream_price_lags: streams.PRICE_LAGS_SQL,
    streams.stream_confusion_counts: streams.CONFUSION_COUNTS_SQL,
}
CASES = [
    pytest.param(
        sql,
        dataset,
        marks=pytest.mark.runs(query, dataset),
        id=f"{query.__name__}-{dataset}",
    )
    for query, sql in SQL_BY_QUERY.items()
    for dataset in ("one_day", "awkward", "empty")
]


@pytest.mark.parametrize(("statement", "tables"), CASES)
def test_query_matches_reference_sql(request, result, statement, tables):
    columns, rows = result
    expected_columns, expected_rows = run_sql(
        statement, request.getfixturevalue(tables)
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
