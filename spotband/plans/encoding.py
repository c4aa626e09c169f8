"""Encode constraint records as feature columns. Encodings are fitted once and applied to any data."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    format_string,
    lit,
    row_number,
    translate,
)

from spotband.functions.categories import (
    OTHER,
    TierThresholds,
    assign_tier,
    compose_category,
    promote_top_ids,
)
from spotband.operators.constraints import MAX_CATEGORIES, fit_vocabulary, pivot_sum
from spotband.operators.intervals import TRAIN_RATIO
from spotband.operators.quantiles import BINS_PER_LOG_UNIT
from spotband.operators.spikes import (
    TOP_K,
    rank_top_constraints,
    filter_training_spike_records,
)
from spotband.operators.tiers import fit_thresholds_by_subset, build_record_histogram
from spotband.session import checkpoint, concurrently
from spotband.sources.sinks import write_parquet

log = logging.getLogger(__name__)


class Variant(NamedTuple):
    """Options for refining the base categories."""

    top_k: int = 0
    tiered: bool = False
    directional: bool = False


VARIANTS = {
    "basic": Variant(),
    "tiered": Variant(tiered=True),
    "directional": Variant(tiered=True, directional=True),
    "top_k": Variant(top_k=TOP_K, tiered=True),
}


@dataclass(frozen=True)
class ConstraintEncoding:
    """Fitted parameters that define the constraint feature columns.

    A record's base category is first replaced by its id if the id is in ``top_ids`` (ordered by
    descending score), then tiered if it is still ``Other``, then split by direction.
    """

    top_ids: tuple[str, ...] = ()
    thresholds: TierThresholds | None = None
    directional: bool = False
    categories: tuple[str, ...] = ()

    def category(self) -> Column:
        """Return the expression for a classified record's final category."""
        promoted_category = promote_top_ids("category", "constraintid", self.top_ids)
        tiered_category = assign_tier(
            promoted_category, "marginalvalue", self.thresholds
        )
        return (
            compose_category(tiered_category, "suffix")
            if self.directional
            else tiered_category
        )

    def refine(self, classified_df: DataFrame) -> DataFrame:
        """Replace each record's base category with its final category."""
        return classified_df.withColumn("category", self.category())

    def totals(self, classified_df: DataFrame) -> DataFrame:
        """Compute signed totals per interval, in the order of ``categories``."""
        return pivot_sum(self.refine(classified_df), self.categories)

    def unseen(self, classified_df: DataFrame) -> DataFrame:
        """Count records per out-of-vocabulary category; these are excluded from the totals."""
        counts = (
            self.refine(classified_df)
            .groupBy("category")
            .agg(count("*").alias("records"))
        )
        return counts.filter(~col("category").isin(list(self.categories)))

    def to_json(self) -> dict:
        return {
            **asdict(self),
            "thresholds": self.thresholds and self.thresholds._asdict(),
        }

    @classmethod
    def from_json(cls, data: dict) -> "ConstraintEncoding":
        return cls(
            top_ids=tuple(data["top_ids"]),
            thresholds=data["thresholds"] and TierThresholds(**data["thresholds"]),
            directional=data["directional"],
            categories=tuple(data["categories"]),
        )


def fit_top_ids(
    spine: DataFrame, records: DataFrame, k: int, train_ratio: float = TRAIN_RATIO
) -> tuple[str, ...]:
    """Return the top ``k`` constraint ids during training-period spikes, highest score first."""
    if not k:
        return ()
    ranked_rows = rank_top_constraints(
        filter_training_spike_records(spine, records, train_ratio), k
    ).collect()
    return tuple(row.constraintid for row in sorted(ranked_rows))


def fit_encodings(
    classified_df: DataFrame,
    variants: Sequence[Variant],
    top_ids: tuple[str, ...] = (),
    max_categories: int = MAX_CATEGORIES,
) -> list[ConstraintEncoding]:
    """Fit each variant's thresholds on records still ``Other`` after promotion, then its vocabulary.

    All variants share one scan to build the histogram, plus one more if any is tiered. The vocabulary
    is derived from the histogram: a tier occurs in a bin if it contains the bin's minimum or maximum.
    The records are rescanned only if a tier may be narrower than a bin.
    """
    histogram = build_record_histogram(classified_df, top_ids)
    unpromoted_filters = {
        variant.top_k: promote_top_ids(
            "category", "constraintid", top_ids[: variant.top_k]
        )
        == OTHER
        for variant in variants
        if variant.tiered
    }
    thresholds_by_k = (
        fit_thresholds_by_subset(classified_df, unpromoted_filters, histogram)
        if unpromoted_filters
        else {}
    )
    bin_extremes = histogram.withColumn(
        "marginalvalue", explode(array("marginalvalue", "largest"))
    )

    def fit_variant(variant: Variant) -> ConstraintEncoding:
        thresholds = thresholds_by_k[variant.top_k] if variant.tiered else None
        encoding = ConstraintEncoding(
            top_ids[: variant.top_k], thresholds, variant.directional
        )
        refined_df = encoding.refine(
            classified_df if _has_narrow_tier(thresholds) else bin_extremes
        )
        encoding = replace(
            encoding, categories=fit_vocabulary(refined_df, max_categories)
        )
        log.info("Fitted %s", encoding)
        return encoding

    return concurrently(
        classified_df.sparkSession,
        (partial(fit_variant, variant) for variant in variants),
    )


def compute_totals_per_encoding(
    classified_df: DataFrame, encodings: Sequence[ConstraintEncoding]
) -> list[DataFrame]:
    """Compute the totals for all encodings in one pass, then slice the combined array per encoding."""
    if len(encodings) == 1:
        return [encodings[0].totals(classified_df)]
    prefixed_cols = (
        concat(lit(f"{i} "), encoding.category())
        for i, encoding in enumerate(encodings)
    )
    prefixed_names = [
        f"{i} {category}"
        for i, encoding in enumerate(encodings)
        for category in encoding.categories
    ]
    combined_df = checkpoint(
        pivot_sum(
            classified_df.withColumn("category", explode(array(*prefixed_cols))),
            prefixed_names,
        )
    )
    slice_bounds = pairwise(
        accumulate((len(encoding.categories) for encoding in encodings), initial=1)
    )
    return [
        combined_df.withColumn("totals", F.slice("totals", start, stop - start))
        for start, stop in slice_bounds
    ]


def build_variant_vocabularies(
    classified_df: DataFrame, top_ids: tuple[str, ...]
) -> DataFrame:
    """List each variant's categories with their position, plain column name and record count.

    All variants share the same scans of the records.
    """
    is_unpromoted = promote_top_ids("category", "constraintid", top_ids) == OTHER
    subset_thresholds = fit_thresholds_by_subset(
        classified_df, {"all": lit(True), "unpromoted": is_unpromoted}
    )

    def build_category_col(variant: Variant) -> Column:
        promoted_ids = top_ids if variant.top_k else ()
        thresholds = (
            subset_thresholds["unpromoted" if promoted_ids else "all"]
            if variant.tiered
            else None
        )
        return ConstraintEncoding(
            promoted_ids, thresholds, variant.directional
        ).category()

    variant_window = Window.partitionBy("variant").orderBy("category")
    column_name = format_string("Constraint_%s_Lag1", translate("category", " ", "_"))
    return (
        classified_df.groupBy(
            *(
                build_category_col(variant).alias(name)
                for name, variant in VARIANTS.items()
            )
        )
        .count()
        .unpivot("count", list(VARIANTS), "variant", "category")
        .groupBy("variant", "category")
        .agg(F.sum("count").alias("records"))
        .select(
            "variant",
            "category",
            (row_number().over(variant_window) - 1).alias("position"),
            column_name.alias("column_name"),
            "records",
        )
    )


def save_vocabularies(vocabularies: DataFrame, output: str) -> DataFrame:
    """Write ``vocabulary``, and write categories with colliding column names to ``name_clashes``."""
    saved_df = write_parquet(vocabularies, output, "vocabulary")
    name_window = Window.partitionBy("variant", F.lower("column_name"))
    collisions = saved_df.withColumn("namesakes", count("*").over(name_window)).filter(
        "namesakes > 1"
    )
    write_parquet(collisions, output, "name_clashes")
    return saved_df


def _has_narrow_tier(thresholds: TierThresholds | None) -> bool:
    """Check whether two distinct thresholds could share a histogram bin, with a margin for rounding."""
    return any(
        lower < upper and math.log1p(upper) - math.log1p(lower) < 2 / BINS_PER_LOG_UNIT
        for lower, upper in pairwise(thresholds or ())
    )
