"""Magnitude tiers for constraint records in the fallback ``Other`` category."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, lit, when

from spotband.columns import TIME
from spotband.functions.categories import OTHER, TierThresholds, assign_tier
from spotband.functions.values import is_binding, magnitude, wall_clock, zero_fill
from spotband.operators.quantiles import exact_quantiles, histogram_bin
from spotband.session import checkpoint

Key = TypeVar("Key")

# The quantile of binding magnitudes at which each tier starts.
TIER_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def filter_binding(classified_df: DataFrame, category: str = OTHER) -> DataFrame:
    """Return the records in ``category`` whose marginal value is present and non-zero."""
    return classified_df.filter(
        (col("category") == category) & is_binding("marginalvalue")
    )


def compute_tier_quantiles(classified_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the exact tier thresholds and the magnitude count ``n`` per non-null group key."""
    binding_df = filter_binding(classified_df).dropna(subset=list(group_cols))
    return exact_quantiles(
        binding_df, F.abs("marginalvalue"), TIER_QUANTILES, group_cols
    )


def fit_thresholds(classified_df: DataFrame) -> TierThresholds | None:
    """Fit tier thresholds on all records, or return ``None`` if no ``Other`` record is binding."""
    n, *quantiles = compute_tier_quantiles(classified_df).collect()[0]
    return TierThresholds(*quantiles) if n else None


def build_record_histogram(
    classified_df: DataFrame, constraint_ids: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate the records in one pass by category, direction, id (if in ``constraint_ids``)
    and histogram bin of the binding ``Other`` magnitudes.

    Each row holds the record count as ``size``, the minimum magnitude as ``marginalvalue`` and the
    maximum magnitude as ``largest``.
    """
    abs_value = magnitude("marginalvalue")
    is_tiered = (col("category") == OTHER) & abs_value.isNotNull()
    bin_index = when(
        is_tiered, when(abs_value > 0, histogram_bin(abs_value)).otherwise(-1)
    )
    selected_id = when(
        col("constraintid").isin(list(constraint_ids)), col("constraintid")
    )
    groups = classified_df.groupBy(
        "category", "suffix", selected_id.alias("constraintid"), bin_index.alias("bin")
    )
    min_max_aggs = F.min(abs_value).alias("marginalvalue"), F.max(abs_value).alias(
        "largest"
    )
    return checkpoint(groups.agg(count("*").alias("size"), *min_max_aggs).drop("bin"))


def fit_thresholds_by_subset(
    classified_df: DataFrame,
    subsets: Mapping[Key, Column],
    histogram: DataFrame | None = None,
) -> dict[Key, TierThresholds | None]:
    """Fit tier thresholds for several, possibly overlapping, subsets using shared scans.

    Given a ``histogram`` from :func:`build_record_histogram`, the records are scanned only once.
    """
    subset_ids = array(
        *(when(predicate, i) for i, predicate in enumerate(subsets.values()))
    )

    def explode_subsets(df: DataFrame) -> DataFrame:
        return (
            filter_binding(df)
            .withColumn("subset", explode(subset_ids))
            .dropna(subset="subset")
        )

    subset_histogram = None if histogram is None else explode_subsets(histogram)
    quantiles = exact_quantiles(
        explode_subsets(classified_df),
        F.abs("marginalvalue"),
        TIER_QUANTILES,
        ["subset"],
        subset_histogram,
    )
    thresholds_by_index = {i: TierThresholds(*q) for i, _, *q in quantiles.collect()}
    return {name: thresholds_by_index.get(i) for i, name in enumerate(subsets)}


def build_tier_profile(classified_df: DataFrame) -> DataFrame:
    """Summarise record counts, distinct ids and marginal values per tiered category and direction."""
    tier = assign_tier("category", "marginalvalue", fit_thresholds(classified_df))
    return classified_df.groupBy(tier.alias("category"), "suffix").agg(
        count("*").alias("records"),
        count_distinct("constraintid").alias("constraint_ids"),
        F.sum(zero_fill("marginalvalue")).alias("signed_total"),
        F.min(magnitude("marginalvalue")).alias("min_magnitude"),
        F.max(magnitude("marginalvalue")).alias("max_magnitude"),
    )


def compute_tier_shift(
    classified_df: DataFrame, boundary: datetime | None
) -> DataFrame:
    """Count ``Other`` records by tier, with thresholds fitted on all data versus training data only."""
    in_training = col(TIME) < wall_clock(boundary)
    subset_thresholds = fit_thresholds_by_subset(
        classified_df, {"tier_all": lit(True), "tier_train": in_training}
    )
    tier_cols = (
        assign_tier("category", "marginalvalue", thresholds).alias(name)
        for name, thresholds in subset_thresholds.items()
    )
    return (
        classified_df.filter(
            (col("category") == OTHER) & col("marginalvalue").isNotNull()
        )
        .groupBy(
            when(in_training, "train").otherwise("rest").alias("period"), *tier_cols
        )
        .agg(count("*").alias("records"))
    )
