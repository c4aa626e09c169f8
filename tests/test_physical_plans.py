"""Tests for performance-critical plan properties: skew handling, broadcast limits and scan pruning."""

import re
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64
from spotband.operators import constraints as classification
from spotband.operators import intervals, joins
from spotband.plans import matrix
from spotband.plans.encoding import VARIANTS, Variant, fit_encodings
from spotband.plans.matrix import build_matrices
from spotband.queries import constraints, forecasts, inputs, prices, series, spikes
from spotband.session import (
    CHECKPOINT_DIR_SETTING,
    checkpoint,
    make_scratch_path,
    get_checkpoint_dir,
)
from spotband.sources.store import Store
from spotband.sources.tables import RECORDS, load, load_market, create_local_dataframe
from tests.compare import assert_same_rows


@contextmanager
def settings(spark, values):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("colliding", [False, True])
def test_join_on_hash_matches_plain_join(spark, monkeypatch, how, colliding):
    if colliding:
        monkeypatch.setattr(F, "xxhash64", lambda *keys: pmod(F.hash(*keys), lit(2)))
    keys = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("A", 1),
        ("b", None),
        (None, 1),
        (None, None),
        ("c", 3),
    ]
    left_df = create_local_dataframe(
        spark, [(*key, i) for i, key in enumerate(keys)], "k string, t int, l int"
    )
    right_df = create_local_dataframe(
        spark, [(*key, 9) for key in keys[:-1]], "k string, t int, r int"
    )
    joined_df = joins.join_on_hash(left_df, right_df, ["k", "t"], how)
    assert_same_rows(
        joined_df.collect(), left_df.join(right_df, ["k", "t"], how).collect()
    )


def test_skew_join_applies_when_other_side_is_aggregated(spark, capsys):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(0, 40_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    aggregated_df = (
        spark.range(40_000).groupBy(col("id").cast("double").alias("key")).count()
    )
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_skew_threshold_conf):
        facts_df = facts_df.withColumn("key", col("key").cast("double"))
        joined_df = joins.join_on_hash(facts_df, aggregated_df, ["key"], "left")
        assert len(joined_df.collect()) == 40_000
        assert "skew=true" in get_physical_plan(joined_df, capsys)


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_lookup_table_is_broadcast_only_below_size_limit(
    spark, monkeypatch, capsys, limit, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.join_with_auto_broadcast(
            spark.range(500), spark.range(50), ["id"], "inner"
        )
        assert len(joined_df.collect()) == 50
        assert (
            "BroadcastHashJoin" in get_physical_plan(joined_df, capsys)
        ) == broadcast


@pytest.mark.parametrize(
    "query",
    [
        constraints.classify_constraints,
        constraints.tier_thresholds_by_region,
        forecasts.classification_report,
        forecasts.paired_model_comparison,
        inputs.interval_gaps,
        prices.regime_transitions,
        spikes.category_by_next_regime,
        spikes.spike_episodes,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_cross_joins_python_udfs_and_unused_columns(
    spark, one_day, capsys, query
):
    plan = get_physical_plan(query(spark, one_day), capsys)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython|InPandas", plan)
    assert not re.search("ReadSchema.*(rhs|description|price_status)", plan)


def test_top_k_per_region_is_limited_before_shuffle(spark, one_day, capsys):
    plan = get_physical_plan(
        spikes.top_spike_constraints_by_region(spark, one_day), capsys
    )
    assert re.search(r"row_number\(\), 20, Partial", plan)


@pytest.mark.parametrize(
    ("variants", "passes"),
    [(["basic"], 2), (["directional"], 3), (["top_k"], 4), (list(VARIANTS), 4)],
)
def test_constraint_records_scan_count(spark, one_day, variants, passes):
    market = load_market(spark, one_day)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_market = replace(
        market, records=market.records.mapInArrow(count_rows, market.records.schema)
    )
    build_matrices(instrumented_market, [VARIANTS[name] for name in variants])
    assert rows_read.value == passes * market.records.count()


@pytest.fixture(scope="module")
def basic_matrix(spark, one_day):
    return matrix.build_matrix(load_market(spark, one_day))


def test_untiered_encodings_are_fitted_on_records_deduplicated_by_id(
    spark, awkward, monkeypatch
):
    market = load_market(spark, awkward)
    variants = [Variant(), Variant(directional=True)]
    row_counts = []

    def fit_encodings_spy(classified_df, *args):
        row_counts.append(classified_df.count())
        return fit_encodings(classified_df, *args)

    monkeypatch.setattr(matrix, "fit_encodings", fit_encodings_spy)
    encodings = [
        feature_matrix.layout.encoding
        for feature_matrix in build_matrices(market, variants)
    ]
    assert encodings == fit_encodings(
        classification.classify_records(market.records, market.lookup), variants
    )
    assert (
        sum(row_counts)
        == market.records.select("constraintid").distinct().count()
        < market.records.count()
    )


def test_tier_narrower_than_histogram_bin_keeps_its_column(spark):
    rows = [("Other", "_LE", "A", 1000 + step / 1000) for step in range(200)]
    schema = "category string, suffix string, constraintid string, marginalvalue double"
    [encoding] = fit_encodings(
        create_local_dataframe(spark, rows, schema), [VARIANTS["tiered"]]
    )
    assert encoding.categories == (
        "Other_High",
        "Other_Low",
        "Other_Med",
        "Other_Super_High",
    )


def test_high_cardinality_pivot_matches_dense_pivot(spark, awkward, monkeypatch):
    market = load_market(spark, awkward)
    classified_df = classification.classify_records(market.records, market.lookup)
    categories = [
        "unused",
        *classification.fit_vocabulary(classified_df)[1:],
        "also unused",
    ]
    dense_rows = classification.pivot_sum(classified_df, categories).collect()
    monkeypatch.setattr(classification, "DENSE_CATEGORIES", 0)
    assert_same_rows(
        classification.pivot_sum(classified_df, categories).collect(), dense_rows
    )


def test_lag_features_shuffle_spine_once(spark, one_week, capsys):
    lagged_df = series.lag_features(spark, one_week)
    lagged_df.collect()
    lagged_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    shuffle_keys = re.findall(r"- Exchange \w+\((\w+)", final_plan)
    # Only the boundary rows of each block are shuffled by region.
    assert sorted(shuffle_keys) == ["_block", "regionid"]


@pytest.mark.parametrize("hot_side", [0, 1])
def test_skewed_interval_is_split_without_aqe(spark, monkeypatch, hot_side):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    for name, value in {
        "SEARCHED_FROM_BYTES": 0,
        "HOT_KEY_ROWS": 1000,
        "SAMPLED_SHARE": 0.1,
    }.items():
        monkeypatch.setattr(joins, name, value)

    def make_join_input(side, seq_column):
        minutes_expr = "if(id >= 6000, 0, id)"
        time_expr = f"timestampadd(MINUTE, {minutes_expr}, TIMESTAMP_NTZ '2024-01-01') AS settlementdate"
        df = session.range(9000 if side == hot_side else 6000)
        return df.selectExpr(f"id AS {seq_column}", "'R1' AS regionid", time_expr)

    spine_df = intervals.join_price_region(
        make_join_input(0, "price_seq"), make_join_input(1, "summary_seq")
    )
    partition_sizes = [
        row["count"] for row in spine_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 1000


def test_cell_filter_is_pushed_down_to_scan(spark, one_day, tmp_path, capsys):
    cell_filter = Store(spark, str(tmp_path), {}).in_cells({"2023-12-30_0"})
    plan = get_physical_plan(load(spark, one_day, RECORDS).where(cell_filter), capsys)
    assert "GreaterThanOrEqual(settlementdate,2023-12-30T00:00)" in plan
    assert "LessThan(settlementdate,2023-12-31T00:00)" in plan


def test_checkpoint_bounds_size_estimate_of_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = checkpoint(df.join(df.groupBy("id").count(), "id").drop("count"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    assert sorted(df.collect()) == [(0,), (1,), (2,)]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    checkpoint(spark.range(1))
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or get_checkpoint_dir(
        spark
    )
    assert make_scratch_path(spark, "test").startswith(shared_dir)
    assert shared_dir in spark.sparkContext.getCheckpointDir()
