"""Tests for row-level column expressions and feature naming."""

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct, upper

from spotband.functions import categories, regimes, times
from spotband.functions.categories import TierThresholds
from spotband.sources.tables import create_local_dataframe
from tests.markets import NAN


def assert_expression_results(spark, expression, data_type, cases):
    """Check ``expression`` against ``(input, expected)`` pairs, with the inputs in column ``x``."""
    df = create_local_dataframe(
        spark, [(value,) for value, _ in cases], f"x {data_type}"
    )
    assert [row[0] for row in df.select(expression).collect()] == [
        expected for _, expected in cases
    ]


def test_fcas_takes_precedence_over_ramp_and_underscores_are_literal(spark):
    cases = [
        ("f_ramp", "FCAS"),
        ("N_Fcas_1", "FCAS"),
        ("v_ramp_2", "Ramp_Rate"),
        ("FX", "Other"),
        ("NFCAS", "Other"),
        (None, "Other"),
    ]
    assert_expression_results(
        spark, categories.classify_by_name(upper("x")), "string", cases
    )


def test_operators_and_statuses_require_exact_match(spark):
    operator_cases = [
        ("<=", "_LE"),
        ("=>", "_GE"),
        ("=", "_EQ"),
        ("<= ", "_UNK"),
        (None, "_UNK"),
    ]
    assert_expression_results(
        spark, categories.operator_suffix("x"), "string", operator_cases
    )
    status_cases = [
        ("FIRM", 1),
        ("INTERVENTION", 2),
        ("firm", 0),
        ("FIRM ", 0),
        (None, 0),
    ]
    assert_expression_results(
        spark, categories.encode_status("x"), "string", status_cases
    )


def test_tiers_have_inclusive_lower_bounds_and_skip_missing_values(spark):
    tier = categories.assign_tier(lit("Other"), "x", TierThresholds(10, 100, 910))
    cases = [
        (0.0, "Other_Low"),
        (10.0, "Other_Med"),
        (-100.0, "Other_High"),
        (910.0, "Other_Super_High"),
        (NAN, "Other"),
        (None, "Other"),
    ]
    assert_expression_results(spark, tier, "double", cases)


def test_missing_price_is_treated_as_zero_when_labelling(spark):
    three_regime_cases = [
        (116.99, 0),
        (117.0, 1),
        (300.0, 2),
        (-5.0, 0),
        (NAN, 0),
        (None, 0),
    ]
    assert_expression_results(
        spark, regimes.THREE_REGIMES.label("x"), "double", three_regime_cases
    )
    assert_expression_results(
        spark,
        regimes.SIX_REGIMES.label("x"),
        "double",
        [(-71.0, 0), (NAN, 2), (320.0, 5)],
    )


@pytest.mark.parametrize("cuts", [(), (1.0,), (2.0, 1.0)])
def test_regimes_reject_unsorted_or_wrong_number_of_cuts(cuts):
    with pytest.raises(ValueError):
        regimes.Regimes(cuts, ("low", "middle", "high"))


def test_parses_only_valid_timestamps_in_supported_formats(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    cases = [
        ("2024-03-10 02:30:00", dst_gap_time),
        ("2024/03/10 02:30:00", dst_gap_time),
        ("2023-02-29 00:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("2024-01-05 24:00:00", None),
        ("2024-01-05 23:59:60", None),
        ("2024-01-05T23:40:00", None),
        ("2024-01-05 23:40:00\n", None),
    ]
    assert_expression_results(spark, times.parse_timestamp("x"), "string", cases)


def test_calendar_features_ignore_seconds_and_start_week_on_monday(spark):
    cases = [
        (datetime(2024, 1, 1, 6, 0, 59), (1.0, 0.0, 0, 0)),
        (datetime(2024, 1, 6), (0.0, 1.0, 5, 1)),
        (None, (None, None, None, None)),
    ]
    assert_expression_results(
        spark, struct(*times.calendar_features("x")), "timestamp_ntz", cases
    )


def test_colliding_column_names_get_numeric_suffix():
    names = categories.feature_names(
        ["Ramp Rate", "Ramp_Rate", "Ramp_Rate_2", "a.b"], "_Lag1"
    )
    assert names == [
        "Constraint_Ramp_Rate_Lag1",
        "Constraint_Ramp_Rate_3_Lag1",
        "Constraint_Ramp_Rate_2_Lag1",
        "Constraint_a.b_Lag1",
    ]


@given(st.lists(st.text("aA _2", max_size=4), unique=True))
def test_feature_names_are_unique_ignoring_case(vocabulary):
    assert len({name.lower() for name in categories.feature_names(vocabulary)}) == len(
        vocabulary
    )
