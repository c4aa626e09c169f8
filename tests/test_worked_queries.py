"""Query tests on small market datasets with hand-computed expected results."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spotband.operators.calibration import fit_isotonic_calibration
from spotband.queries import constraints, forecasts, series, spikes
from spotband.sources.tables import (
    FORECASTS,
    PRICES,
    RECORDS,
    load,
    create_local_dataframe,
)
from tests.compare import assert_same_rows
from tests.markets import (
    interval_timestamp,
    add_sequence_numbers,
    make_example_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def forecast(tmp_path_factory):
    """Write prices with labels 0, 2, 2, 0, 2 and forecasts from two models.

    Model a predicts 0, 0, 2, 2, 2; model b reissues its first forecast.
    """
    predictions = {
        "a": [
            (0, 0.8, 0.1),
            (1, 0.5, 0.4),
            (2, 0.1, 0.8),
            (3, 0.3, 0.6),
            (4, 0.35, 0.55),
        ],
        "b": [(1, 0.9, 0.1), (1, 0.1, 0.9), (2, 0.2, 0.8), (3, 0.4, 0.6)],
    }
    rows = [
        (model, "R1", interval_timestamp(t), [p_normal, 0.0, p_spike])
        for model in predictions
        for t, p_normal, p_spike in predictions[model]
    ]
    prices = [
        ("R1", interval_timestamp(t), rrp, "FIRM")
        for t, rrp in enumerate([50, 400, 500, 20, 350])
    ]
    tables = {
        PRICES.name: add_sequence_numbers(prices),
        FORECASTS.name: add_sequence_numbers(rows),
    }
    return write_tables(tmp_path_factory.mktemp("forecast"), tables)


@pytest.fixture(scope="module")
def nameless(tmp_path_factory):
    rows = make_example_rows()
    rows[RECORDS.name].append(("R1", interval_timestamp(1), None, 999))
    return write_tables(tmp_path_factory.mktemp("nameless"), rows)


@pytest.mark.runs(spikes.spike_episodes, "nameless")
def test_spike_episodes(result):
    expected = [
        ("R1", interval_timestamp(1), interval_timestamp(1), 1, 300.0, "#X1"),
        ("R1", interval_timestamp(7), interval_timestamp(7), 1, 900.0, "X4"),
    ]
    assert_same_rows(result[1], expected)


@pytest.mark.runs(spikes.semi_join_spikes, "nameless")
def test_spike_semi_join_keeps_null_constraint_ids(result):
    assert {row.constraintid for row in result[1]} == {"f_ramp", "C_RAMP", "#X1", None}


@pytest.mark.runs(spikes.top_spike_constraints, "nameless")
def test_rankings_exclude_null_constraint_ids(result):
    assert sorted(result[1]) == [(1, "#X1", 100), (2, "C_RAMP", 7), (3, "f_ramp", 7)]


@pytest.mark.runs(spikes.category_by_next_regime, "worked")
def test_category_binding_rates_by_next_regime(result):
    interval_counts = (4, 1, 2)
    binding_counts = {
        "FCAS": (1, 1, 0),
        "Other": (3, 1, 1),
        "Ramp_Rate": (0, 0, 1),
        "Thermal": (0, 1, 0),
        "Voltage Stability": (0, 0, 1),
    }
    expected = [
        (category, label, interval_counts[label], count, count / interval_counts[label])
        for category, counts in binding_counts.items()
        for label, count in enumerate(counts)
    ]
    assert_same_rows(result[1], expected)


@pytest.mark.runs(constraints.tier_leakage_shift, "worked")
def test_tiers_shift_when_fitted_on_training_only(result):
    """The thresholds are 10, 100 and 910 on all records, and 5, 44 and 94.4 on the training set."""
    expected = [
        ("train", "Other_Low", "Other_Low", 5),
        ("train", "Other_Low", "Other_Med", 1),
        ("train", "Other_Med", "Other_Med", 3),
        ("train", "Other_High", "Other_Super_High", 1),
        ("rest", "Other_Med", "Other_Med", 1),
        ("rest", "Other_Super_High", "Other_Super_High", 1),
    ]
    assert_same_rows(result[1], expected)


@pytest.mark.runs(forecasts.best_alert_threshold, "forecast")
def test_best_alert_thresholds(result):
    expected = [
        ("a", 3, 0, 2, 0.8, 1, 1.0, 0.5, 2 / 3),
        ("a", 3, 2, 3, 0.4, 4, 0.75, 1.0, 6 / 7),
        ("b", 3, 0, 1, 0.4, 2, 0.5, 1.0, 2 / 3),
        ("b", 3, 2, 3, 0.1, 4, 0.75, 1.0, 6 / 7),
    ]
    assert_same_rows(result[1], expected)


@pytest.mark.runs(forecasts.spike_onset_recall, "forecast")
def test_spike_recall_by_onset_and_continuing_phase(result):
    phases = [("onset", 2, 1, 0.5), ("continuing", 1, 1, 1.0)]
    assert_same_rows(
        result[1], [(model, 3, *phase) for model in "ab" for phase in phases]
    )


@pytest.mark.runs(forecasts.paired_model_comparison, "forecast")
def test_paired_comparison_uses_shared_intervals(result):
    assert result[1] == [(3, "a", "b", 3, 1, 0, 1, 1, 1)]


@pytest.mark.runs(forecasts.recalibrate_forecasts, "forecast")
def test_recalibrates_latest_forecasts(result):
    """Isotonic regression pools model a's normal (0.3, 0.5) and spike (0.4, 0.6) probabilities to 0.5."""
    calibrated = [
        (row.model_name, row.settlementdate, row.probability) for row in result[1]
    ]
    assert_same_rows(
        calibrated,
        [
            ("a", interval_timestamp(4), [0.5, 0.0, 0.5]),
            ("b", interval_timestamp(3), [0.0, 0.0, 1.0]),
        ],
    )


def test_isotonic_calibration_matches_min_max_formula(spark):
    rng = np.random.default_rng(1)
    probs = rng.integers(0, 25, 600) / 25
    outcomes = rng.random(600) < probs**2
    rows = [
        ("a", 1, int(not outcome), [prob])
        for prob, outcome in zip(probs, outcomes, strict=True)
    ]
    schema = "model_name string, classes int, label int, probability array<double>"
    steps = sorted(
        fit_isotonic_calibration(create_local_dataframe(spark, rows, schema))
        .select("start", "frequency")
        .collect()
    )
    unique_probs = np.unique(probs)
    for prob in unique_probs:
        expected = max(
            min(
                outcomes[(probs >= low) & (probs <= high)].mean()
                for high in unique_probs[unique_probs >= prob]
            )
            for low in unique_probs[unique_probs <= prob]
        )
        assert [step.frequency for step in steps if step.start <= prob][
            -1
        ] == pytest.approx(expected)


def test_loads_prices_with_nanosecond_timestamps_and_no_status_column(spark, tmp_path):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(1700, 1, 1),
        datetime(2261, 12, 31),
        None,
    ]
    timestamps_ns = pa.array(
        np.array(timestamps, "datetime64[ns]") + np.timedelta64(999, "ns")
    )
    columns = {
        "price_seq": range(4),
        "regionid": ["R1"] * 4,
        "rrp": [1.0] * 4,
        "count": range(4),
    }
    table = pa.table(
        {**columns, "SETTLEMENTDATE": timestamps_ns, "changed": timestamps_ns}
    )
    pq.write_table(table, PRICES.path_in(str(tmp_path)))
    rows = (
        load(spark, str(tmp_path), PRICES)
        .select("count", "settlementdate", "changed")
        .collect()
    )
    assert rows == [(i, timestamp, timestamp) for i, timestamp in enumerate(timestamps)]
    assert {
        row.status_code
        for row in series.interval_features(spark, str(tmp_path)).collect()
    } == {0}
