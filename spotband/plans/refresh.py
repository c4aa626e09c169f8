"""Incrementally refresh a stored basic feature matrix as input batches arrive."""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_diff,
    explode,
    lag,
    lead,
    struct,
    when,
)

from spotband.columns import DAY, INTERVAL_KEY, REGION, ROW_KEY, TIME
from spotband.functions.times import day_of
from spotband.functions.values import constant, zero_fill
from spotband.operators.constraints import (
    classify_records,
    fit_vocabulary,
    pivot_sum,
    build_totals_array,
)
from spotband.operators.intervals import has_interval_key
from spotband.plans.encoding import ConstraintEncoding
from spotband.plans.matrix import (
    MatrixLayout,
    build_encoded_spine,
    join_wide_features,
    lagged_spine,
    get_measure_columns,
    select_features,
)
from spotband.session import concurrently
from spotband.sources.store import Store, get_cell_days, undated
from spotband.sources.tables import INTERVAL_SCHEMA, InputError, Market

CALENDAR = "calendar"
FIRST_DAY, LAST_DAY = "first_day", "last_day"
CALENDAR_SCHEMA = f"{REGION} string, {FIRST_DAY} date, {LAST_DAY} date"
MATRIX_TABLES = {
    "prices": f"price_seq bigint, {INTERVAL_SCHEMA}, rrp double",
    "summaries": f"summary_seq bigint, {INTERVAL_SCHEMA}",
    "totals": f"{INTERVAL_SCHEMA}, totals array<double>",
    CALENDAR: CALENDAR_SCHEMA,
    "matrix": f"price_seq bigint, summary_seq bigint, {INTERVAL_SCHEMA}, rrp double, "
    "previous struct<rrp: double>, totals array<double>",
}


class RefreshScope(NamedTuple):
    """The partitions (cells) whose lags may be stale, and the partitions needed to recompute them."""

    stale: set[str]
    needed: set[str]


def plan_refresh(
    store: Store, new_rows: DataFrame, changed_partitions: Collection[str]
) -> RefreshScope:
    """Record the days of ``new_rows`` in the store's calendar and find the partitions to refresh.

    A changed day also invalidates the first lag of the region's next day with data, however long the gap.
    The calendar stores each region's contiguous ranges of days with data, so it grows with the number of
    gaps rather than the length of the history. Only the buckets of ``changed_partitions`` are read.
    """
    buckets = undated(changed_partitions)
    day = day_of(TIME)
    new_days = new_rows.select(
        REGION, day.alias(FIRST_DAY), day.alias(LAST_DAY)
    ).distinct()
    store.replace(
        CALENDAR, _merge_date_ranges(store.read(CALENDAR, buckets).union(new_days))
    )
    date_ranges = store.read(CALENDAR, buckets)
    window = Window.partitionBy(REGION).orderBy(FIRST_DAY)

    def add_adjacent_partitions(
        partitions: Collection[str], offset: int, day_across_gap: Column
    ) -> set[str]:
        days = constant(sorted(get_cell_days(partitions)), "array<string>").cast(
            "array<date>"
        )
        adjacent_day = date_add(DAY, offset)
        nearest_data_day = when(
            _is_in_date_range(adjacent_day), adjacent_day
        ).otherwise(col("across_gap"))
        adjacent_df = (
            date_ranges.withColumn("across_gap", day_across_gap.over(window))
            .withColumn(DAY, explode(F.filter(days, _is_in_date_range)))
            .filter(store.cell_of(col(DAY), col(REGION)).isin(sorted(partitions)))
            .select(store.cell_of(nearest_data_day, col(REGION)))
        )
        return {
            *partitions,
            *(
                partition
                for (partition,) in adjacent_df.toDF("cell")
                .dropna()
                .distinct()
                .collect()
            ),
        }

    stale_partitions = add_adjacent_partitions(changed_partitions, 1, lead(FIRST_DAY))
    return RefreshScope(
        stale_partitions, add_adjacent_partitions(stale_partitions, -1, lag(LAST_DAY))
    )


def _is_in_date_range(day: Column) -> Column:
    return day.between(col(FIRST_DAY), col(LAST_DAY))


def _merge_date_ranges(date_ranges: DataFrame) -> DataFrame:
    """Merge each region's overlapping or adjacent date ranges (gaps and islands)."""
    window = Window.partitionBy(REGION).orderBy(FIRST_DAY)
    previous_max_day = F.max(LAST_DAY).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        date_ranges.withColumn("after_gap", date_diff(FIRST_DAY, previous_max_day) > 1)
        .withColumn("gaps", count_if("after_gap").over(window))
        .groupBy(REGION, "gaps")
        .agg(F.min(FIRST_DAY).alias(FIRST_DAY), F.max(LAST_DAY).alias(LAST_DAY))
        .drop("gaps")
    )


class MatrixStore(Store):
    """Store for the basic matrix with one-row lags, and the inputs that later batches are joined to.

    Constraint totals are stored in the order their categories first arrived, so a new category
    needs no backfill: older arrays are simply shorter and their missing elements read as 0.
    Likewise, a new price or summary column is lagged starting from the first batch that contains it.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, MATRIX_TABLES)

    def refresh(self, batch_name: str, market: Market) -> bool:
        """Apply a named batch of new input rows. Return False if already applied."""
        return self.apply_once(batch_name, partial(self._refresh, market))

    @property
    def layout(self) -> MatrixLayout:
        """The layout with every measure and category seen so far."""
        encoding = ConstraintEncoding(categories=tuple(sorted(self._slots)))
        return MatrixLayout(tuple(self.properties.get("measures", ())), encoding)

    def matrix(self) -> DataFrame:
        """Return the keyed matrix rows, equivalent to a full rebuild over all batches."""
        category_indices = map(self._slots.index, self.layout.encoding.categories)
        totals = build_totals_array(
            f"get(totals, {index})" for index in category_indices
        )
        lag_fields = (
            zero_fill(col("previous")[n]).alias(n)
            for n in (*self.layout.measures, "rrp")
        )
        matrix_df = self.read("matrix").withColumns(
            {"totals": totals, "previous": struct(*lag_fields)}
        )
        return matrix_df.select(*ROW_KEY, *select_features(self.layout))

    @property
    def _slots(self) -> list[str]:
        return self.properties.setdefault("categories", [])

    def _refresh(self, market: Market) -> None:
        writes = [
            partial(self._add_records, market),
            partial(
                self.append_open, "prices", market.prices.filter(has_interval_key())
            ),
            partial(
                self.append_open,
                "summaries",
                market.summaries.filter(has_interval_key()),
            ),
        ]
        changed_partitions = set().union(*concurrently(self.spark, writes))
        scope = plan_refresh(self, self._spine(changed_partitions), changed_partitions)
        spine = self._spine(scope.needed)
        lagged_df = lagged_spine(spine).filter(self.in_cells(scope.stale))
        category_sums = build_totals_array(
            f"sum(get(totals, {index}))" for index in range(len(self._slots))
        )
        totals = (
            self.read("totals", scope.needed).groupBy(*INTERVAL_KEY).agg(category_sums)
        )
        matrix_df = join_wide_features(
            lagged_df.select(*ROW_KEY, "rrp", "previous"), totals
        )
        if missing_measures := set(self.layout.measures) - set(
            get_measure_columns(spine)
        ):
            raise InputError(
                f"The delivery would rename stored measures: {', '.join(sorted(missing_measures))}"
            )
        self.properties["measures"] = get_measure_columns(spine)
        self.declare("matrix", matrix_df.schema)
        self.replace("matrix", matrix_df)

    def _add_records(self, market: Market) -> set[str]:
        classified = classify_records(market.records, market.lookup)
        self._slots.extend(sorted(set(fit_vocabulary(classified)) - set(self._slots)))
        return self.append("totals", pivot_sum(classified, self._slots))

    def _spine(self, partitions: Collection[str]) -> DataFrame:
        return build_encoded_spine(
            self.read("prices", partitions), self.read("summaries", partitions)
        )
