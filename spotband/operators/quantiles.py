"""Exact and approximate quantiles that avoid collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    lit,
    log1p,
    percentile_approx,
    signum,
    when,
)

from spotband.operators.joins import broadcast_if_small, join_on_hash
from spotband.operators.ordering import (
    CROWDED_BLOCK,
    assign_range_blocks,
    add_running_sums,
)
from spotband.session import checkpoint

# Bins per unit of log(1 + |value|); about 180,000 bins cover all finite doubles.
BINS_PER_LOG_UNIT = 128
# The sketch's relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def histogram_bin(value: Column) -> Column:
    """Return the log-scale bin index, which is monotonically non-decreasing in ``value``."""
    return floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)


def exact_quantiles(
    rows: DataFrame,
    value: Column,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Compute the named quantiles and the non-null value count ``n`` per non-null group key.

    A quantile is the value at 0-based position ``p * (n - 1)``, interpolated linearly. The first
    pass builds a histogram and finds the bins that contain those positions. The second ranks only
    the values in these bins, so most of the data is scanned but never shuffled. A precomputed
    ``histogram``, where each row represents ``size`` input rows in its bin, skips the first pass.
    """

    def assign_bins(df: DataFrame, *extra_cols: Column) -> DataFrame:
        values = df.select(*group_cols, *extra_cols, value.alias("value")).filter(
            col("value").isNotNull()
        )
        return values.withColumn("bin", histogram_bin(col("value")))

    weighted_df = rows.withColumn("size", lit(1)) if histogram is None else histogram
    positions = {name: (col("n") - 1) * p for name, p in quantiles.items()}
    quantile_bins = checkpoint(
        _find_quantile_bins(
            assign_bins(weighted_df, col("size")), positions, group_cols
        )
    )
    ranked_df = _rank_values(assign_bins(rows), quantile_bins, group_cols)

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("below") + col("reached") > rank, col("value")))

    def interpolate(position: Column) -> Column:
        lower = get_value_at_rank(floor(position))
        upper = get_value_at_rank(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked_df.groupBy(*group_cols).agg(
        coalesce(F.max("n"), lit(0)).alias("n"),
        *(interpolate(position).alias(name) for name, position in positions.items()),
    )


def approximate_quantiles(
    rows: DataFrame,
    value: Column,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in one pass with a mergeable sketch. ``n`` is exact."""
    sketch = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    return (
        rows.filter(value.isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), sketch.alias("estimates"))
        .select(
            *group_cols,
            "n",
            *(get("estimates", i).alias(name) for i, name in enumerate(quantiles)),
        )
    )


def _find_quantile_bins(
    binned_df: DataFrame, positions: Mapping[str, Column], group_cols: Sequence[str]
) -> DataFrame:
    """Find the bins containing each position's floor or ceiling; ``below`` counts values in lower bins."""
    group_window = Window.partitionBy(*group_cols)
    histogram = binned_df.groupBy(*group_cols, "bin").agg(F.sum("size").alias("size"))
    cumulative_df = histogram.withColumns(
        {
            "below": F.sum("size").over(group_window.orderBy("bin")) - col("size"),
            "n": F.sum("size").over(group_window),
        }
    )
    first_rank = col("below")
    last_rank = col("below") + col("size") - 1
    overlaps = [
        (ceil(pos) >= first_rank) & (floor(pos) <= last_rank)
        for pos in positions.values()
    ]
    return cumulative_df.filter(reduce(or_, overlaps))


def _rank_values(
    binned_df: DataFrame, bins: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct values in ``bins``, with the cumulative count within each bin as ``reached``."""
    bin_keys = [*group_cols, "bin"]
    candidates = join_on_hash(binned_df, broadcast_if_small(bins), bin_keys, "inner")
    value_counts = candidates.groupBy(*bin_keys, "n", "below", "value").count()
    if bins.filter(col("size") > CROWDED_BLOCK).isEmpty():
        bin_window = Window.partitionBy(*bin_keys).orderBy("value")
        return value_counts.withColumn("reached", F.sum("count").over(bin_window))
    blocked_df = assign_range_blocks(value_counts, [*bin_keys, "value"])
    return add_running_sums(blocked_df, bin_keys, ["value"], {"reached": col("count")})
