"""Test the block-wise operators against plain Python references computed over the full series."""

import random
from datetime import timedelta
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit

from spotband.operators import ordering, quantiles
from spotband.operators.ordering import (
    BLOCK,
    add_lags,
    number_rows,
    assign_range_blocks,
    add_running_sums,
)
from spotband.sources.tables import create_local_dataframe
from tests.markets import interval_timestamp

SCHEMA = "series string, step int, value int"


@pytest.fixture(scope="module")
def rows():
    """Return a long, a short and a single-row series, with non-consecutive steps."""
    rng = random.Random(1)
    lengths = {"long": 300, "short": 9, "single": 1}
    return [
        (name, step, rng.randint(-9, 9))
        for name, length in lengths.items()
        for step in sorted(rng.sample(range(1000), length))
    ]


@pytest.fixture(scope="module", params=["ranges", "tiny blocks"])
def blocked(spark, request, rows):
    df = create_local_dataframe(spark, rows, SCHEMA).repartition(3)
    if request.param == "ranges":
        return assign_range_blocks(df, ["series", "step"])
    return df.withColumn(BLOCK, floor(col("step") / 7))


def group_by_series(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("lags", [{"a": 1}, {"a": 2, "b": 5}, {"a": 1, "b": 200}])
def test_lags_span_multiple_blocks(blocked, rows, lags):
    result = add_lags(blocked, ["series"], ["step"], ["value"], lags).collect()
    expected = [
        (
            *row,
            *(
                (group[i - offset][2],) if i >= offset else None
                for offset in lags.values()
            ),
        )
        for group in group_by_series(rows)
        for i, row in enumerate(group)
    ]
    assert sorted(result) == expected


def test_lag_offset_must_be_positive(blocked):
    with pytest.raises(ValueError):
        add_lags(blocked, ["series"], ["step"], ["value"], {"same": 0})


def test_running_sums_continue_across_blocks(blocked, rows):
    result = add_running_sums(
        blocked, ["series"], ["step"], {"sum": col("value")}
    ).collect()
    expected = []
    for group in group_by_series(rows):
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, running_sum, sums[-1])
            for row, running_sum in zip(group, sums, strict=True)
        ]
    assert sorted(result) == expected


def test_numbered_rows_are_globally_sorted(spark, rows):
    numbered = number_rows(
        create_local_dataframe(spark, rows, SCHEMA).repartition(5), ["step", "series"]
    )
    expected = sorted(rows, key=lambda row: (row[1], row[0]))
    assert numbered.total == len(rows)
    assert numbered.rows.collect() == [(*row, i) for i, row in enumerate(expected)]


def test_hot_key_is_distributed_across_all_blocks(spark):
    skewed_df = spark.range(4000).select(lit("hot").alias("key"), "id")
    block_sizes = (
        assign_range_blocks(skewed_df, ["key", "id"]).groupBy(BLOCK).count().collect()
    )
    assert len(block_sizes) == 4
    assert max(size for _, size in block_sizes) < 1500


@pytest.mark.parametrize(("crowded_from", "blocks"), [(1000, 1), (100, 4)])
def test_oversized_day_block_of_unaligned_timestamps_is_split(
    spark, monkeypatch, crowded_from, blocks
):
    monkeypatch.setattr(ordering, "CROWDED_BLOCK", crowded_from)
    burst_rows = [
        ("R1", interval_timestamp(0) + timedelta(microseconds=i)) for i in range(400)
    ]
    intervals_df = create_local_dataframe(
        spark, burst_rows, "regionid string, settlementdate timestamp_ntz"
    )
    blocked_df = ordering.assign_day_blocks(intervals_df, ["regionid"])
    assert blocked_df.select(BLOCK).distinct().count() == blocks


@pytest.mark.parametrize("crowded_from", [quantiles.CROWDED_BLOCK, 3])
def test_exact_quantiles_match_numpy(spark, monkeypatch, crowded_from):
    monkeypatch.setattr(quantiles, "CROWDED_BLOCK", crowded_from)
    rng = np.random.default_rng(3)
    groups = {
        "heavy tail": rng.standard_cauchy(1001),
        "one bin": 1000 + rng.random(500) * 1e-6,
        "ties": rng.choice([-1.0, 0.0, 300.0], 200),
        "extremes": np.array([-1e300, 5e-324, 1e-300, 1e300]),
        "single": np.array([4.0]),
    }
    levels = {"least": 0.0, "p01": 0.01, "p50": 0.5, "p99": 0.99, "most": 1.0}
    data = [
        (name, value)
        for name, group in groups.items()
        for value in [*group.tolist(), None]
    ]
    df = create_local_dataframe(spark, data, "name string, x double")
    result = quantiles.exact_quantiles(df, col("x"), levels, ["name"]).collect()
    assert len(result) == len(groups)
    for name, n, *actual in result:
        assert n == len(groups[name])
        assert actual == pytest.approx(
            np.quantile(groups[name], list(levels.values())), rel=1e-14
        )
