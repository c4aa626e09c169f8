"""Isotonic calibration of predicted probabilities for all models and classes at once.

The pool adjacent violators algorithm (PAVA) can merge points in any order. Equal probabilities are
therefore merged by an aggregation, each probability range is then pooled in its own task, and only
the few remaining steps of each class are shuffled together for the final pass.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spotband.functions.values import bisect_count
from spotband.operators.forecasts import MODEL
from spotband.operators.joins import fits_broadcast, join_salted
from spotband.operators.ordering import BLOCK, assign_range_blocks
from spotband.session import add_library_to_pythonpath

CURVE_KEY = (*MODEL, "class_index")


def fit_isotonic_calibration(labeled_forecasts: DataFrame) -> DataFrame:
    """Fit an isotonic regression of outcome on predicted probability and return its steps.

    Each step of a model and class begins at the probability ``start`` and holds the observed
    ``frequency`` of the class among the ``forecasts`` that the step covers.
    """
    points = (
        labeled_forecasts.select(
            *MODEL, "label", posexplode("probability").alias("class_index", "start")
        )
        .groupBy(*CURVE_KEY, "start")
        .agg(
            expr("count_if(label = class_index) AS hits"), count("*").alias("forecasts")
        )
    )
    block_steps = _pool_by_group(
        assign_range_blocks(points, [*CURVE_KEY, "start"]), [*CURVE_KEY, BLOCK]
    )
    steps = _pool_by_group(block_steps.drop(BLOCK), CURVE_KEY)
    return steps.select(
        *CURVE_KEY, "start", expr("hits / forecasts AS frequency"), "forecasts"
    )


def apply_calibration(forecasts: DataFrame, steps: DataFrame) -> DataFrame:
    """Replace each ``probability`` array with its calibrated values, normalized to sum to 1.

    A probability below the first step is clipped to that step. A forecast is left unchanged if its
    model has no steps or if all its calibrated values are 0.
    """
    sorted_steps = sort_array(collect_list(struct("start", "frequency"))).alias("steps")
    class_curves = sort_array(collect_list(struct("class_index", "steps"))).steps.alias(
        "curves"
    )
    curves = (
        steps.groupBy(*CURVE_KEY).agg(sorted_steps).groupBy(*MODEL).agg(class_curves)
    )
    if fits_broadcast(steps):
        joined = forecasts.join(broadcast(curves), list(MODEL), "left")
    else:
        joined = join_salted(forecasts, curves, MODEL, "left", col("forecast_seq"))
    max_steps = steps.count()

    def calibrate(raw_probability: Column, curve: Column) -> Column:
        insertion_point = bisect_count(
            curve, lambda step: step.start <= raw_probability, max_steps
        )
        return get(curve, greatest(insertion_point - 1, lit(0))).frequency

    def normalize(total: Column) -> Column:
        return when(total > 0, transform("mapped", lambda value: value / total))

    probability = coalesce(
        aggregate("mapped", lit(0.0), lambda acc, x: acc + x, normalize), "probability"
    )
    mapped = joined.withColumn("mapped", zip_with("probability", "curves", calibrate))
    return mapped.withColumn("probability", probability).select(*forecasts.columns)


def _pool_by_group(points: DataFrame, by: Sequence[str]) -> DataFrame:
    add_library_to_pythonpath(points.sparkSession)
    return points.groupBy(*by).applyInPandas(_pool_adjacent_violators, points.schema)


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    points = points.sort_values("start", ignore_index=True)
    pools: list[tuple[int, int, int]] = []
    for start_index, hits, size in zip(
        points.index, points["hits"], points["forecasts"], strict=True
    ):
        while pools and pools[-1][1] * size >= hits * pools[-1][2]:
            start_index, prev_hits, prev_size = pools.pop()
            hits, size = hits + prev_hits, size + prev_size
        pools.append((start_index, hits, size))
    start_indices, pool_hits, pool_sizes = map(list, zip(*pools, strict=True))
    return points.loc[start_indices].assign(hits=pool_hits, forecasts=pool_sizes)
