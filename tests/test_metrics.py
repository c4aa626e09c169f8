"""Test metrics against hand-computed counts and approximate aggregates against exact values."""

from collections import Counter, defaultdict
from math import ceil, floor

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spotband.functions.regimes import THREE_REGIMES
from spotband.operators import metrics
from spotband.operators.spikes import rank_top_constraints_approx
from spotband.queries import constraints, prices, spikes, sql
from spotband.sources.tables import create_local_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, run_sql


@pytest.fixture(params=["one_week", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(values, n, estimates):
    assert n == len(values)
    if not values:
        assert estimates == [None] * 3
        return
    for p, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        assert sum(value <= estimate for value in values) >= floor((p - 0.001) * n)
        assert sum(value < estimate for value in values) <= ceil((p + 0.001) * n)
        assert min(values) <= estimate <= max(values)


def test_classification_report_matches_hand_computed_values(spark):
    pairs = zip([0, 0, 0, 0, 1, 1, 1, 2], [0, 0, 0, 1, 1, 1, 0, 1], strict=True)
    scored_df = create_local_dataframe(spark, list(pairs), "label int, prediction int")
    confusion_df = metrics.compute_model_confusion(scored_df, THREE_REGIMES)
    report_df = metrics.round_scores(
        metrics.build_class_report(confusion_df, lit(list(THREE_REGIMES.names)))
    )
    assert report_df.orderBy("line").drop("classes", "line").collect() == [
        ("Normal", 0.75, 0.75, 0.75, 4),
        ("High", 0.5, 0.6667, 0.5714, 3),
        ("Spike", 0, 0, 0, 1),
        ("accuracy", None, None, 0.625, 8),
        ("macro avg", 0.4167, 0.4722, 0.4405, 8),
        ("weighted avg", 0.5625, 0.625, 0.5893, 8),
    ]


def test_alert_fires_at_threshold_but_not_just_below(spark):
    samples = [(1, 0.15), (0, 0.15), (1, float(np.nextafter(0.15, 0))), (1, 0.9)]
    rows = [
        (2, label, [1 - probability, probability]) for label, probability in samples
    ]
    scored_df = create_local_dataframe(
        spark, rows, "classes int, label int, probability array<double>"
    )
    sweep_df = metrics.sweep_thresholds(scored_df, percentages=[15, 95]).filter(
        "class_index = 1"
    )
    expected = [(15, 2 / 3, 2 / 3, 2 / 3, 3, 1), (95, 0.0, 0.0, 0.0, 0, 0)]
    assert_same_rows(sweep_df.drop("classes", "class_index").collect(), expected)


def test_approx_tier_thresholds_are_within_rank_error(spark, folder):
    _, records = run_sql(constraints.BINDING_OTHER_SQL, folder)
    [(n, *estimates)] = constraints.tier_thresholds_approx(spark, folder).collect()
    assert_within_rank_error([abs(record[-1]) for record in records], n, estimates)


def test_approx_monthly_price_quantiles_are_within_rank_error(spark, folder):
    query = f"""SELECT regionid, date_trunc('month', settlementdate)::DATE, list(rrp)
        FROM dispatch_price WHERE {sql.HAS_INTERVAL_KEY} AND NOT isnan(rrp) GROUP BY ALL"""
    prices_by_group = {
        (region, month): values for region, month, values in run_sql(query, folder)[1]
    }
    result = prices.price_quantiles_approx(spark, folder).collect()
    assert len(result) == len(prices_by_group)
    for region, month, n, *estimates in result:
        assert_within_rank_error(prices_by_group[region, month], n, estimates)


def test_approx_binding_constraint_counts_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for timestamp, region, constraint_id, value, category, *_ in run_sql(
        constraints.CLASSIFIED_RECORDS_SQL, folder
    )[1]:
        if timestamp and value:
            groups[category, timestamp.date().replace(day=1)].append(
                (constraint_id, region, timestamp)
            )
    result = constraints.binding_constraints_approx(spark, folder).collect()
    assert len(result) == len(groups)
    for category, month, record_count, id_count, interval_count in result:
        group = groups[category, month]
        exact_id_count = len(
            {constraint_id for constraint_id, *_ in group if constraint_id is not None}
        )
        exact_interval_count = len(
            {
                (region, timestamp)
                for _, region, timestamp in group
                if region is not None
            }
        )
        assert record_count == len(group)
        assert (id_count, interval_count) == pytest.approx(
            (exact_id_count, exact_interval_count), rel=0.05, abs=2
        )


def test_top_k_sketch_is_exact_within_capacity(spark, folder):
    result_df = spikes.top_spike_constraints_approx(spark, folder).select(
        "rank", "score"
    )
    assert_matches_sql(
        result_df,
        f"SELECT rank, score FROM ({spikes.TOP_SPIKE_CONSTRAINTS_SQL})",
        folder,
    )


def test_top_k_sketch_meets_error_bound_over_capacity(spark):
    rng, num_counters = np.random.default_rng(2), 200
    ids = rng.zipf(1.2, 60_000)
    values = rng.normal(size=60_000)
    rows = [(f"C{key}", float(value)) for key, value in zip(ids, values, strict=True)]
    exact_scores = Counter()
    for key, value in rows:
        exact_scores[key] += abs(value)
    error_bound = exact_scores.total() / (num_counters + 1)

    records_df = create_local_dataframe(
        spark, rows, "constraintid string, marginalvalue double"
    ).repartition(2)
    top_scores = dict(
        rank_top_constraints_approx(records_df, 20, num_counters).drop("rank").collect()
    )
    assert len(top_scores) == 20 and len(exact_scores) > 10 * num_counters
    assert all(
        exact_scores[key] - error_bound <= score <= exact_scores[key]
        for key, score in top_scores.items()
    )
    max_omitted_score = max(
        score for key, score in exact_scores.items() if key not in top_scores
    )
    assert (
        max_omitted_score <= min(exact_scores[key] for key in top_scores) + error_bound
    )
