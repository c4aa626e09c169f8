"""Classify network-constraint records and aggregate them per interval."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    flatten,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from spotband.columns import INTERVAL_KEY, REGION, TIME
from spotband.functions.categories import (
    UNKNOWN_DIRECTION,
    classify_by_name,
    feature_names,
    operator_suffix,
)
from spotband.functions.times import month_of
from spotband.functions.values import (
    constant,
    is_binding,
    magnitude,
    nan_to_null,
    zero_fill,
)
from spotband.operators.intervals import deduplicate_latest, has_interval_key
from spotband.operators.joins import join_with_auto_broadcast
from spotband.sources.tables import InputError, create_local_dataframe

TYPE_COLUMNS = ("limittype", "constrainttype")

# Every category becomes a column, so by default a higher count is treated as a corrupt lookup table.
MAX_CATEGORIES = 10_000
# Up to this many categories, one sum per category is cheaper than a second shuffle.
DENSE_CATEGORIES = 64


def resolve_type_column(lookup: DataFrame) -> DataFrame:
    """Normalize the lookup table so that it has both type columns.

    If ``limittype`` is missing, the inequality operators are used as categories; if ``constrainttype``
    is missing, all directions are unknown. The fallback is per column, never per row.
    """
    available_columns = [name for name in TYPE_COLUMNS if name in lookup.columns]
    if not available_columns:
        raise InputError(
            "The constraint lookup needs a limittype or a constrainttype column"
        )
    operator = (
        col("constrainttype")
        if "constrainttype" in available_columns
        else lit(None).cast("string")
    )
    return lookup.filter(col("genconid").isNotNull()).select(
        "lookup_seq",
        "genconid",
        col(available_columns[0]).alias("limittype"),
        operator.alias("constrainttype"),
    )


def deduplicate_lookup(lookup: DataFrame) -> DataFrame:
    """Return the latest version of each id, with its version count and whether the versions conflict."""
    types = struct(*TYPE_COLUMNS)
    return (
        resolve_type_column(lookup)
        .groupBy("genconid")
        .agg(
            *(max_by(name, "lookup_seq").alias(name) for name in TYPE_COLUMNS),
            operator_suffix(max_by("constrainttype", "lookup_seq")).alias("suffix"),
            count("*").alias("versions"),
            (F.min(types) != F.max(types)).alias("conflicting"),
        )
    )


def classify_records(
    records: DataFrame, lookup: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add a ``category`` and a direction ``suffix`` to each record and convert NaN values to null.

    Both come from the latest version of the record's id in the lookup table. If the lookup has no
    type, the category is inferred from the id string. Columns outside the declared schema are dropped
    unless listed in ``extra_columns``.
    """
    joined = join_with_auto_broadcast(
        records, _prepare_lookup(lookup), ["constraintid"], "left"
    )
    # Use a separate column so that the id is upper-cased once rather than once per rule.
    untyped_id = when(col("limittype").isNull(), upper("constraintid"))
    return joined.withColumn("untyped_id", untyped_id).select(
        TIME,
        REGION,
        "constraintid",
        nan_to_null("marginalvalue").alias("marginalvalue"),
        coalesce("limittype", classify_by_name("untyped_id")).alias("category"),
        col("limittype").isNotNull().alias("from_lookup"),
        coalesce("suffix", lit(UNKNOWN_DIRECTION)).alias("suffix"),
        *extra_columns,
    )


def classify_ids(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Apply :func:`classify_records` to each distinct id, including null, with a null interval and value."""
    null_columns = {
        name: lit(None).cast(records.schema[name].dataType)
        for name in (*INTERVAL_KEY, "marginalvalue")
    }
    return classify_records(
        records.select("constraintid").distinct().withColumns(null_columns), lookup
    )


def count_by_category_and_direction(classified: DataFrame) -> DataFrame:
    """Count ``records`` per category and direction."""
    return classified.groupBy("category", "suffix").agg(count("*").alias("records"))


def fit_vocabulary(
    classified: DataFrame, max_categories: int = MAX_CATEGORIES
) -> tuple[str, ...]:
    """Return the distinct categories in code-point order; raise if there are more than ``max_categories``."""
    category_rows = (
        classified.select("category").distinct().limit(max_categories + 1).collect()
    )
    if len(category_rows) > max_categories:
        raise InputError(
            f"More than {max_categories} constraint categories; raise max_categories"
        )
    return tuple(sorted(row.category for row in category_rows))


def sum_by_category(classified: DataFrame, *by: str) -> DataFrame:
    """Return the ``records`` count and signed ``total`` per ``by`` key, interval and category."""
    grouped = classified.filter(has_interval_key()).groupBy(
        *by, *INTERVAL_KEY, "category"
    )
    return grouped.agg(
        count("*").alias("records"), F.sum(zero_fill("marginalvalue")).alias("total")
    )


def pivot_sum(
    classified: DataFrame, categories: Sequence[str], records_per_row: Column | int = 1
) -> DataFrame:
    """Pivot to one row per interval, with a ``records`` count and a ``totals`` array ordered like
    ``categories``. A category with no records gets 0; unlisted categories are excluded from the totals.

    The cost per record does not grow with the number of categories. The dense path, for few
    categories, uses one filtered sum each and shuffles one row per interval. The sparse path sums only
    the categories present in each interval.
    """
    keyed = classified.filter(has_interval_key()).withColumn(
        "records", lit(records_per_row)
    )
    if len(categories) > DENSE_CATEGORIES:
        return _sparse_pivot(keyed, categories)
    category_index = (
        array_position(constant(list(categories), "array<string>"), col("category")) - 1
    )
    sum_exprs = [
        f"sum(marginalvalue) FILTER (WHERE slot = {i})" for i in range(len(categories))
    ]
    indexed = keyed.withColumn("slot", category_index.cast("int"))
    return indexed.groupBy(*INTERVAL_KEY).agg(
        F.sum("records").alias("records"), build_totals_array(sum_exprs)
    )


def build_totals_array(expressions: Iterable[str]) -> Column:
    """Combine SQL expressions into the ``totals`` array, replacing nulls with 0."""
    elements_sql = ", ".join(f"coalesce({expr}, 0d)" for expr in expressions)
    return F.expr(f"array({elements_sql})").cast("array<double>").alias("totals")


def expand_totals_to_columns(totals: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Expand the result of :func:`pivot_sum` into one named column per category."""
    feature_columns = (
        col("totals")[i].alias(name) for i, name in enumerate(feature_names(categories))
    )
    return totals.select(*INTERVAL_KEY, "records", *feature_columns)


def find_unclassified_constraints(records: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the ids that have no type in the lookup table, with their usage statistics."""
    usage = (
        records.filter(col("constraintid").isNotNull())
        .groupBy("constraintid")
        .agg(
            count("*").alias("records"),
            count_if(is_binding("marginalvalue")).alias("binding_records"),
            coalesce(F.sum(magnitude("marginalvalue")), lit(0.0)).alias("abs_total"),
            F.min(TIME).alias("first_time"),
            F.max(TIME).alias("last_time"),
        )
    )
    in_lookup = col("suffix").isNotNull()
    return (
        usage.join(_prepare_lookup(lookup), "constraintid", "left")
        .filter(col("limittype").isNull())
        .select(
            "constraintid",
            when(in_lookup, "null_type").otherwise("unlisted").alias("reason"),
            classify_by_name(upper("constraintid")).alias("category"),
            *usage.columns[1:],
        )
    )


def estimate_binding_activity(
    classified: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Count binding records per category and month, with approximate distinct id and interval counts.

    The HyperLogLog sketches have a standard error below 1% at the default size.
    """

    def estimate_distinct(condition: Column, *columns: str) -> Column:
        hashed = when(condition, xxhash64(*columns))
        return hll_sketch_estimate(hll_sketch_agg(hashed, sketch_bits))

    return (
        classified.filter(col(TIME).isNotNull() & is_binding("marginalvalue"))
        .groupBy("category", month_of(TIME).alias("month"))
        .agg(
            count("*").alias("records"),
            estimate_distinct(col("constraintid").isNotNull(), "constraintid").alias(
                "constraint_ids"
            ),
            estimate_distinct(has_interval_key(), *INTERVAL_KEY).alias("intervals"),
        )
    )


def _sparse_pivot(keyed: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Sum by interval and category index (``slot``), then zero-fill each interval's missing indices."""
    index_lookup = create_local_dataframe(
        keyed.sparkSession, list(enumerate(categories)), "slot int, category string"
    )
    cell = when(
        col("slot").isNotNull(), struct("slot", zeroifnull("total").alias("total"))
    )
    cells = col("cells")

    def zeros_before(category_index: Column, cell_index: Column) -> Column:
        return array_repeat(
            lit(0.0), category_index - zeroifnull(get(cells, cell_index - 1).slot + 1)
        )

    padded = transform(
        cells, lambda entry, i: concat(zeros_before(entry.slot, i), array(entry.total))
    )
    totals = concat(flatten(padded), zeros_before(lit(len(categories)), size(cells)))
    return (
        keyed.join(broadcast(index_lookup), "category", "left")
        .groupBy(*INTERVAL_KEY, "slot")
        .agg(F.sum("records").alias("records"), F.sum("marginalvalue").alias("total"))
        .groupBy(*INTERVAL_KEY)
        .agg(
            F.sum("records").alias("records"),
            sort_array(collect_list(cell)).alias("cells"),
        )
        .select(*INTERVAL_KEY, "records", totals.alias("totals"))
    )


def _prepare_lookup(lookup: DataFrame) -> DataFrame:
    latest = deduplicate_latest(
        resolve_type_column(lookup), ["genconid"], "lookup_seq", TYPE_COLUMNS
    )
    return latest.select(
        col("genconid").alias("constraintid"),
        "limittype",
        operator_suffix("constrainttype").alias("suffix"),
    )
