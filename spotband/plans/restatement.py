"""Restate stored category totals when the constraint register is revised."""

from collections.abc import Callable, Mapping
from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from spotband.columns import INTERVAL_KEY
from spotband.functions.values import zero_fill
from spotband.operators.constraints import (
    classify_records,
    fit_vocabulary,
    pivot_sum,
    resolve_type_column,
    expand_totals_to_columns,
    sum_by_category,
)
from spotband.operators.intervals import has_interval_key
from spotband.session import checkpoint, concurrently, get_shuffle_partitions
from spotband.sources.sinks import write_parquet
from spotband.sources.store import CELL, Store
from spotband.sources.tables import INTERVAL_SCHEMA, LOOKUP

TOTALS = "totals"
REGISTER = "register"
RESTATED = "restated"
# Approximate maximum records per aggregation task. A larger store partition (cell) counts as skewed.
RECORDS_PER_TASK = 2_000_000
TOTAL_KEY = [*INTERVAL_KEY, "category"]
SCHEMAS = {
    TOTALS: f"{INTERVAL_SCHEMA}, category string, records bigint, total double",
    REGISTER: LOOKUP.schema,
    RESTATED: f"revision string, {INTERVAL_SCHEMA}, category string, moved_out bigint, "
    "moved_in bigint, total_before double, total_after double",
}


class TotalsStore(Store):
    """Store for ``totals`` per interval and category, the ``register`` they were computed with, and
    ``restated``, a change log of the totals affected by each revision.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, SCHEMAS)

    def follow(self, revision: str, records: DataFrame, lookup: DataFrame) -> bool:
        """Update the totals of ``records`` to match a named revision of the register.

        The first revision computes all totals. Later ones expect the same records and recompute only
        the partitions in which a record changes category. Return False if already applied.
        """
        update_totals = partial(self._restate, revision) if self.version else self._load

        def apply_revision() -> None:
            update_totals(records.filter(has_interval_key()), lookup)
            self.replace(REGISTER, resolve_type_column(lookup))

        return self.apply_once(revision, apply_revision)

    def restated(self, revision: str) -> DataFrame:
        """Return every total that gained or lost a record in the revision, even if its sum is unchanged."""
        return self.read(RESTATED).filter(col("revision") == revision).drop("revision")

    def write_wide(self, output: str, name: str) -> DataFrame:
        """Write the current totals pivoted to one row per interval and one column per category."""
        totals = self.read(TOTALS).withColumnRenamed("total", "marginalvalue")
        categories = fit_vocabulary(totals)
        wide_df = expand_totals_to_columns(
            pivot_sum(totals, categories, col("records")), categories
        )
        return write_parquet(wide_df, output, name)

    def _load(self, records: DataFrame, lookup: DataFrame) -> None:
        partition_sizes = self._cell_sizes(records, lit(True))
        totals, is_partitioned = self._sum_cells(
            classify_records(records, lookup), partition_sizes, sum_by_category
        )
        self.replace(TOTALS, totals, is_partitioned)

    def _restate(self, revision: str, records: DataFrame, lookup: DataFrame) -> None:
        previous_df = classify_records(records, self.read(REGISTER)).withColumnRenamed(
            "category", "earlier"
        )
        classified = classify_records(previous_df.drop("suffix"), lookup, "earlier")
        partition_sizes = self._cell_sizes(
            classified, col("category") != col("earlier")
        )
        sums, is_partitioned = self._sum_cells(
            classified.filter(self.in_cells(partition_sizes)),
            partition_sizes,
            _sum_before_and_after,
        )
        sums = checkpoint(sums)

        changes = sums.filter("moved_out + moved_in > 0").withColumn(
            "revision", lit(revision)
        )
        totals = sums.filter("records > 0").withColumnRenamed("total_after", "total")
        writes = [
            partial(self.append, RESTATED, changes),
            partial(self.replace, TOTALS, totals),
        ]
        concurrently(self.spark, (partial(write, is_partitioned) for write in writes))

    def _cell_sizes(self, records: DataFrame, condition: Column) -> dict[str, int]:
        """Return the total record count of each partition where any record matches ``condition``."""
        partition_stats = records.groupBy(self._cell(records)).agg(
            count("*"), bool_or(condition).alias("wanted")
        )
        return dict(partition_stats.filter("wanted").drop("wanted").collect())

    def _sum_cells(
        self,
        classified: DataFrame,
        partition_sizes: Mapping[str, int],
        aggregate: Callable[..., DataFrame],
    ) -> tuple[DataFrame, bool]:
        """Return the aggregated records and whether the result is already partitioned by cell.

        Each total has so few records that map-side aggregation saves little, so one shuffle by cell serves
        both the aggregation and the write. If a cell is skewed, each step shuffles separately to spread it.
        """
        if not partition_sizes or max(partition_sizes.values()) > RECORDS_PER_TASK:
            return aggregate(classified), False
        num_tasks = max(
            get_shuffle_partitions(self.spark),
            ceil(sum(partition_sizes.values()) / RECORDS_PER_TASK),
        )
        repartitioned_df = classified.withColumn(
            CELL, self._cell(classified)
        ).repartition(num_tasks, CELL)
        return aggregate(repartitioned_df, CELL).drop(CELL), True


def _sum_before_and_after(classified: DataFrame, *by: str) -> DataFrame:
    """Aggregate move counts and old and new totals in one pass; moved records appear in both categories."""
    transitions = classified.withColumnRenamed("category", "later")
    transitions = transitions.withColumn(
        "category", explode(array_distinct(array("earlier", "later")))
    )
    is_old_category, is_new_category = (
        col(column) == col("category") for column in ("earlier", "later")
    )
    return transitions.groupBy(*by, *TOTAL_KEY).agg(
        count_if(is_new_category).alias("records"),
        count_if(is_old_category & ~is_new_category).alias("moved_out"),
        count_if(is_new_category & ~is_old_category).alias("moved_in"),
        F.sum(zero_fill(when(is_old_category, col("marginalvalue")))).alias(
            "total_before"
        ),
        F.sum(zero_fill(when(is_new_category, col("marginalvalue")))).alias(
            "total_after"
        ),
    )
