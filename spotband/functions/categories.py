"""Network constraint categories, magnitude tiers and feature column names."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from spotband.functions.values import ColumnLike, as_column, magnitude

OTHER = "Other"

# Category suffix for each comparison operator in the constraint lookup table.
DIRECTION_SUFFIXES = {"<=": "_LE", ">=": "_GE", "=>": "_GE", "=": "_EQ"}
UNKNOWN_DIRECTION = "_UNK"

# Numeric code for each price status; any other status maps to 0.
STATUS_CODES = {"FIRM": 1, "INTERVENTION": 2}


class TierThresholds(NamedTuple):
    """Inclusive lower bounds of the medium, high and super-high magnitude tiers."""

    q50: float
    q90: float
    q99: float


def classify_by_name(upper_case_id: ColumnLike) -> Column:
    """Infer a category from the constraint ID, as a fallback for IDs with no type in the lookup table."""
    id_col = as_column(upper_case_id)
    return (
        when(id_col.startswith("F_") | id_col.contains("_FCAS"), "FCAS")
        .when(id_col.contains("RAMP"), "Ramp_Rate")
        .otherwise(OTHER)
    )


def operator_suffix(operator: ColumnLike) -> Column:
    """Map a comparison operator to its direction suffix by exact match."""
    return _map_values(operator, DIRECTION_SUFFIXES, UNKNOWN_DIRECTION)


def encode_status(status: ColumnLike) -> Column:
    """Map a price status to its numeric code by exact match."""
    return _map_values(status, STATUS_CODES, 0)


def promote_top_ids(
    category: ColumnLike, constraint_id: ColumnLike, top_ids: Sequence[str]
) -> Column:
    """Override the category with the constraint ID when the ID is in ``top_ids``."""
    constraint_id = as_column(constraint_id)
    return when(constraint_id.isin(list(top_ids)), constraint_id).otherwise(
        as_column(category)
    )


def assign_tier(
    category: ColumnLike, marginal_value: ColumnLike, thresholds: TierThresholds | None
) -> Column:
    """Bucket ``Other`` into magnitude tiers, leaving it unchanged if the value or thresholds are missing."""
    category = as_column(category)
    if thresholds is None:
        return category
    abs_value = magnitude(marginal_value)
    return (
        when(category != OTHER, category)
        .when(abs_value >= thresholds.q99, "Other_Super_High")
        .when(abs_value >= thresholds.q90, "Other_High")
        .when(abs_value >= thresholds.q50, "Other_Med")
        .when(abs_value.isNotNull(), "Other_Low")
        .otherwise(OTHER)
    )


def compose_category(category: ColumnLike, suffix: ColumnLike) -> Column:
    """Append a direction suffix to a category, as in ``Other_Med_LE``."""
    return concat(category, suffix)


def plain_feature_name(category: str, suffix: str = "") -> str:
    """Return the base column name for a category, which may collide with that of another category."""
    return "Constraint_" + category.replace(" ", "_") + suffix


def feature_names(categories: Sequence[str], suffix: str = "") -> list[str]:
    """Return a unique column name for each category.

    ``Ramp Rate`` and ``Ramp_Rate`` have the same base name, and Spark also resolves column names
    case-insensitively. On a collision, the first category keeps the base name and later ones get
    the lowest unused number, as in ``Constraint_Ramp_Rate_2``.
    """
    reserved = {plain_feature_name(category, suffix).lower() for category in categories}
    names: dict[str, str] = {}
    for category in categories:
        name = plain_feature_name(category, suffix)
        counter = 1
        while name.lower() in names or (counter > 1 and name.lower() in reserved):
            counter += 1
            name = plain_feature_name(f"{category}_{counter}", suffix)
        names[name.lower()] = name
    return list(names.values())


def _map_values(
    column: ColumnLike, mapping: Mapping[str, str | int], default: str | int
) -> Column:
    column = as_column(column)
    return coalesce(
        *(when(column == key, code) for key, code in mapping.items()), lit(default)
    )
