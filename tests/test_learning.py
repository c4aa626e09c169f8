"""Tests for the trainer on small synthetic datasets with a known signal."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import avg, get

from spotband.functions.regimes import log_loss
from spotband.learning import blocks, regional
from spotband.learning.model import FEATURES
from spotband.learning.regional import (
    fit_regional_nodes,
    predict_regional,
    split_by_region,
)
from spotband.learning.settings import STANDARD_PRESET
from spotband.operators import joins
from spotband.session import checkpoint
from spotband.sources.tables import create_local_dataframe
from tests.compare import assert_same_rows
from tests.markets import interval_timestamp

FEATURE_NAMES = ("signal", "noise", "constant")
FAST_SETTINGS = replace(STANDARD_PRESET, rounds=4, depth=2, rate=0.2)
SCHEMA = (
    "regionid string, settlementdate timestamp_ntz, price_seq bigint, summary_seq bigint, "
    "label int, values array<double>"
)


def made_up(region, size, seed, noise_rate=0.2):
    """Generate rows labeled by binning the first feature, with a ``noise_rate`` fraction of random labels."""
    rng = np.random.default_rng(seed)
    signal, noise = rng.integers(0, 10, (2, size)).astype(float)
    true_labels = np.digitize(signal, [6, 9])
    labels = np.where(
        rng.random(size) < noise_rate, rng.integers(0, 3, size), true_labels
    )
    return [
        (
            region,
            interval_timestamp(i),
            i,
            i,
            int(labels[i]),
            [signal[i], noise[i], 1.0],
        )
        for i in range(size)
    ]


def make_training_df(spark, rows):
    df = create_local_dataframe(spark, rows, SCHEMA).coalesce(2)
    return df.withColumn(FEATURES, array_to_vector("values"))


def mean_log_loss(model, df):
    return model.predict(df).agg(avg(log_loss(get("probability", "label")))).first()[0]


@pytest.fixture(scope="module")
def train(spark):
    return make_training_df(spark, made_up("R1", 600, seed=1))


def count_spark_jobs(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_partition_count_scales_with_row_width(spark):
    cores = spark.sparkContext.defaultParallelism
    waves = [
        blocks.estimate_num_partitions(spark, cores * 2_000_000, width) / cores
        for width in (5, 25, 100, 2000)
    ]
    assert waves == [1, 1, 4, 80]


def make_sparse_block(size, seed=0):
    """Build a block whose four features equal 3 in 0%, 60%, 95% and 100% of rows.

    Label 2 occurs only in non-training rows.
    """
    rng = np.random.default_rng(seed)
    values = np.where(
        rng.random((size, 4)) < [0, 0.6, 0.95, 1], 3.0, rng.integers(4, 12, (size, 4))
    )
    labels = rng.integers(0, 3, size)
    is_train = (labels < 2) & (rng.random(size) < 0.8)
    table = pa.table({"label": labels, "trains": is_train, "values": values.tolist()})
    return blocks.Block.of(table, [np.arange(12) + 0.5] * 4, {0: 1.0, 1: 2.0})


def test_margins_are_deduplicated_for_rows_in_same_leaves():
    block = blocks.Block.merged(
        [make_sparse_block(700), make_sparse_block(300, seed=1)]
    )
    # Each level splits off one bin, until the tree is too deep for mask-based row lookup.
    right_path = tuple((0, cut, True) for cut in range(4, 11))
    leaves = (
        *(((*right_path[:n], (0, n + 4, False)), n + 4.0) for n in range(7)),
        (right_path, 11.0),
    )
    updated = block.moved([(0, leaves), (1, (((), 0.5),))]).moved(
        [(0, leaves), (1, leaves)]
    )
    assert updated.margins.shape == (2, 2 * 3 * 8)
    assert np.array_equal(
        updated.margins[:, updated.cohorts], [block.bins[0] * 2, block.bins[0] + 0.5]
    )


@pytest.mark.parametrize(("trees", "renumberings"), [(3, 1), (70, 2)])
def test_cohorts_are_renumbered_once_unless_keys_would_overflow(
    monkeypatch, trees, renumberings
):
    block = make_sparse_block(1000)
    calls = []
    original_renumber = blocks._renumbered
    monkeypatch.setattr(
        blocks,
        "_renumbered",
        lambda keys: calls.append(keys) or original_renumber(keys),
    )
    splits = [(1, 5), *((0, 4 + n % 7) for n in range(trees - 1))]
    updated = block.moved(
        [(0, ((((*split, False),), 0.0), (((*split, True),), 1.0))) for split in splits]
    )
    assert len(calls) == renumberings
    assert np.array_equal(
        updated.margins[:, updated.cohorts], [block.bins[n] > cut for n, cut in splits]
    )
    assert np.array_equal(updated.cohort_labels[updated.cohorts], block.labels)


@pytest.mark.parametrize("size", [1, 1000])
def test_packed_blocks_preserve_sums_and_skip_most_frequent_bins(size):
    left, right = ((1, 5, False),), ((1, 5, True),)
    block = make_sparse_block(size).moved(
        [(margin, ((left, 0.3), (right, -0.7))) for margin in (0, 1)]
    )
    requests = [
        (path, margin) for path in ((), left, right) for margin in (blocks.SIZES, 0, 1)
    ]
    packed = block.packed(16)
    np.testing.assert_equal(
        packed.sums(requests, 1, 16, 1 << 30), block.sums(requests, 1, 16, 1 << 30)
    )
    assert packed.losses(1 << 30) == block.losses(1 << 30)
    assert sum(map(len, packed._cells(np.arange(size), 17))) < 1.6 * size


def collect_regional_scores(spark, rows, settings):
    split_df = split_by_region(create_local_dataframe(spark, rows, SCHEMA))
    nodes_df = checkpoint(fit_regional_nodes(split_df, settings))
    scored_df = predict_regional(
        split_df.filter("split = 'validation'"), nodes_df, settings.regimes
    )
    return scored_df.select(
        "regionid", "price_seq", "prediction", "probability"
    ).collect()


def test_adding_regions_does_not_change_scores_or_checkpoint_count(spark, monkeypatch):
    def make_continuous_rows(region, seed):
        rng = np.random.default_rng(seed)
        return [
            (*row[:5], (row[5] + rng.normal(size=3)).tolist())
            for row in made_up(region, 400, seed)
        ]

    def checkpoint_spy(df):
        call_counts[-1] += 1
        return checkpoint(df)

    monkeypatch.setattr(regional, "checkpoint", checkpoint_spy)
    settings = replace(FAST_SETTINGS, rounds=2)
    call_counts = [0]
    r0_scores = collect_regional_scores(spark, make_continuous_rows("R0", 0), settings)
    call_counts.append(0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    all_scores = collect_regional_scores(
        spark,
        [row for n in range(9) for row in make_continuous_rows(f"R{n}", n)],
        settings,
    )
    assert_same_rows([row for row in all_scores if row.regionid == "R0"], r0_scores)
    assert call_counts[0] == call_counts[1]


def test_regional_fit_ends_when_all_regions_stop_early(spark):
    single_class_rows = [(*row[:4], 0, row[5]) for row in made_up("calm", 30, seed=5)]
    scores = collect_regional_scores(
        spark, single_class_rows, replace(STANDARD_PRESET, depth=1, patience=1)
    )
    assert {tuple(row.probability) for row in scores} == {(1, 0, 0)}


def test_regional_rounds_do_not_checkpoint_input_rows(spark, monkeypatch):
    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    split_df = split_by_region(
        create_local_dataframe(spark, made_up("R1", 500, seed=3), SCHEMA)
    )
    row_counts = []
    monkeypatch.setattr(regional, "checkpoint", checkpoint_spy)
    expected_nodes = fit_regional_nodes(
        split_df, FAST_SETTINGS.shortened(2, 2)
    ).collect()
    assert sum(row_counts) < 100

    monkeypatch.setattr(regional, "BLOCK_ROWS", 64)
    monkeypatch.setattr(blocks, "ROWS_PER_TASK", 200)
    assert set(
        fit_regional_nodes(split_df, FAST_SETTINGS.shortened(2, 2)).collect()
    ) == set(expected_nodes)


def test_regional_fit_builds_histograms_only_for_smaller_sibling(spark, monkeypatch):
    histogram_count = spark.sparkContext.accumulator(0)

    def add_histograms_spy(left, right):
        histogram_count.add(len(left | right))
        return blocks.add_histograms(left, right)

    # The training rows span two blocks, so histograms are merged once per tree level.
    monkeypatch.setattr(regional, "BLOCK_ROWS", 250)
    monkeypatch.setattr(regional, "add_histograms", add_histograms_spy)
    split_df = split_by_region(
        create_local_dataframe(spark, made_up("R1", 500, seed=3), SCHEMA)
    )
    nodes_df = fit_regional_nodes(split_df, FAST_SETTINGS.shortened(1, 2))
    assert nodes_df.filter("node < 4").count() == 9 and histogram_count.value == 6
