"""Stored tables that are maintained incrementally by streaming jobs."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spotband.columns import INTERVAL_KEY, ROW_KEY, TIME
from spotband.functions.regimes import THREE_REGIMES
from spotband.functions.times import calendar_features, interval_length
from spotband.functions.values import zero_fill
from spotband.learning.model import feature_vector
from spotband.operators.constraints import classify_records, sum_by_category
from spotband.operators.forecasts import (
    MODEL,
    get_final_prices,
    join_actual_labels,
    filter_valid_forecasts,
)
from spotband.operators.intervals import (
    current_prices,
    has_interval_key,
    join_price_region,
    add_previous_interval,
)
from spotband.operators.joins import join_on_hash
from spotband.operators.metrics import confusion_counts
from spotband.plans.matrix import build_encoded_spine
from spotband.plans.refresh import CALENDAR, CALENDAR_SCHEMA, plan_refresh
from spotband.plans.training import Forecaster
from spotband.session import checkpoint, concurrently
from spotband.sources.store import StreamedStore
from spotband.sources.tables import (
    FORECASTS,
    INTERVAL_SCHEMA,
    MEASURES,
    PRICES,
    RECORDS,
    SUMMARIES,
    Market,
)
from spotband.streaming.runner import select_table_rows

_PRICE_COLUMNS = (*INTERVAL_KEY, "price_seq", "rrp")
_PRICE_SCHEMA = f"{INTERVAL_SCHEMA}, price_seq bigint, rrp double"
_PAIR_SCHEMA = f"price_seq bigint, summary_seq bigint, {INTERVAL_SCHEMA}"


class SpineTable(StreamedStore):
    """Maintains ``spine``, the incremental join of the price and summary streams.

    A joined row is appended by the micro-batch in which the later of its two sides arrives.
    """

    sources = (PRICES, SUMMARIES)

    def __init__(self, spark: SparkSession, root: str) -> None:
        measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
        schemas = {
            "prices": PRICES.schema,
            "summaries": SUMMARIES.schema,
            "spine": f"{_PAIR_SCHEMA}, rrp double, price_status string, {measures_ddl}",
        }
        super().__init__(spark, root, schemas)

    def add(self, batch_df: DataFrame) -> None:
        valid_df = checkpoint(batch_df.filter(has_interval_key()))
        cells = self.cells_of(valid_df)
        prices_df = select_table_rows(valid_df, PRICES)
        summaries_df = select_table_rows(valid_df, SUMMARIES)
        new_price_matches_df = join_price_region(
            prices_df, self.read("summaries", cells).union(summaries_df)
        )
        stored_price_matches_df = join_price_region(
            self.read("prices", cells), summaries_df
        )
        new_rows_by_table = {
            "prices": prices_df,
            "summaries": summaries_df,
            "spine": new_price_matches_df.union(stored_price_matches_df),
        }
        concurrently(
            self.spark,
            (partial(self.append, *item) for item in new_rows_by_table.items()),
        )


class CategoryTotalsTable(StreamedStore):
    """Maintains the count and signed total of constraint records per interval and category.

    The aggregates are additive, so each micro-batch appends partial sums without reading stored data.
    """

    sources = (RECORDS,)

    def __init__(self, spark: SparkSession, root: str, lookup: DataFrame) -> None:
        schema = f"{INTERVAL_SCHEMA}, category string, records bigint, total double"
        super().__init__(spark, root, {"totals": schema})
        self.lookup = lookup

    def add(self, batch_df: DataFrame) -> None:
        self.append("totals", sum_by_category(classify_records(batch_df, self.lookup)))

    def totals(self) -> DataFrame:
        """Aggregate the partial sums into one row per interval and category."""
        agg_exprs = (F.sum(name).alias(name) for name in ("records", "total"))
        return self.read("totals").groupBy(*INTERVAL_KEY, "category").agg(*agg_exprs)


class PriceLagsTable(StreamedStore):
    """Maintains each interval's latest price and the previous interval's price from the price stream."""

    sources = (PRICES,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        intervals_schema = (
            f"{_PRICE_SCHEMA}, previous struct<{TIME}: timestamp_ntz, rrp: double>"
        )
        super().__init__(
            spark, root, {"intervals": intervals_schema, CALENDAR: CALENDAR_SCHEMA}
        )

    def add(self, batch_df: DataFrame) -> None:
        incoming_df = checkpoint(
            batch_df.filter(has_interval_key()).select(*_PRICE_COLUMNS)
        )
        scope = plan_refresh(self, incoming_df, self.cells_of(incoming_df))
        stored_df = self.read("intervals", scope.needed).select(*_PRICE_COLUMNS)
        lagged_df = add_previous_interval(
            current_prices(stored_df.union(incoming_df)), ["rrp"]
        )
        self.replace("intervals", lagged_df.filter(self.in_cells(scope.stale)))

    def lags(self) -> DataFrame:
        """Return each interval with its regime label and lagged price, excluding each region's first."""
        previous = col("previous")
        return (
            self.read("intervals")
            .filter(previous.isNotNull())
            .select(
                *INTERVAL_KEY,
                zero_fill("rrp").alias("target_rrp"),
                THREE_REGIMES.label("rrp").alias("label"),
                previous[TIME].alias("lag_time"),
                zero_fill(previous["rrp"]).alias("rrp_lag1"),
            )
        )


class ConfusionTable(StreamedStore):
    """Maintains ``counts``, each model's confusion matrix, from the forecast and price streams.

    Each micro-batch retracts the old counts of the affected partitions and adds the recomputed ones. This
    picks up forecasts that were waiting for a price and relabels those whose price was revised.
    """

    sources = (FORECASTS, PRICES)

    def __init__(self, spark: SparkSession, root: str) -> None:
        schemas = {
            "predictions": f"model_name string, classes int, {INTERVAL_SCHEMA}, prediction int",
            "prices": _PRICE_SCHEMA,
            "counts": "model_name string, classes int, label int, prediction int, n bigint",
        }
        super().__init__(spark, root, schemas)

    def add(self, batch_df: DataFrame) -> None:
        valid_df = checkpoint(batch_df.filter(has_interval_key()))
        forecasts_df = filter_valid_forecasts(select_table_rows(valid_df, FORECASTS))
        prices_df = select_table_rows(valid_df, PRICES).select(*_PRICE_COLUMNS)
        cells = self.cells_of(valid_df)
        retractions_df = self._counts(cells).withColumn("n", -col("n"))

        def upsert_prices() -> None:
            stored_df = self.read("prices", self.cells_of(prices_df))
            self.replace("prices", current_prices(stored_df.union(prices_df)))

        concurrently(
            self.spark,
            [upsert_prices, partial(self.append, "predictions", forecasts_df)],
        )
        counts_df = (
            self.read("counts")
            .union(retractions_df)
            .union(self._counts(cells))
            .groupBy(*MODEL, "label", "prediction")
            .agg(F.sum("n").alias("n"))
        )
        self.replace("counts", counts_df.filter(col("n") > 0))

    def _counts(self, cells: Collection[str]) -> DataFrame:
        labelled_df = join_actual_labels(
            self.read("predictions", cells),
            get_final_prices(self.read("prices", cells)),
        )
        return confusion_counts(labelled_df, ["model_name"])


class ForecastTable(StreamedStore):
    """Maintains ``forecasts``, the saved model's prediction for the interval after each incoming price.

    Static tables are filtered to the micro-batch's partitions, and nothing is refitted. The stream
    includes every numeric column of the price table, so the model's extra features are available.
    """

    def __init__(
        self, spark: SparkSession, root: str, model_folder: str, static_data: Market
    ) -> None:
        self.forecaster = Forecaster.load(spark, model_folder)
        self.sources = (PRICES.with_measures_of(static_data.prices),)
        self.summaries = static_data.summaries
        self.classified = classify_records(static_data.records, static_data.lookup)
        schema = (
            f"{_PAIR_SCHEMA}, forecast_time timestamp_ntz, "
            f"{self.forecaster.layout.lagged('rrp')} double, "
            "prediction int, probability array<double>"
        )
        super().__init__(spark, root, {"forecasts": schema})

    def add(self, batch_df: DataFrame) -> None:
        layout = self.forecaster.layout
        batch_df = checkpoint(batch_df.filter(has_interval_key()))
        partition_filter = self.in_cells(self.cells_of(batch_df))
        spine_df = build_encoded_spine(
            batch_df, self.summaries.filter(partition_filter)
        )
        totals_df = layout.encoding.totals(self.classified.filter(partition_filter))
        forecast_time = col(TIME) + interval_length(layout.steps)
        features_df = join_on_hash(spine_df, totals_df, INTERVAL_KEY, "left").select(
            *ROW_KEY,
            forecast_time.alias("forecast_time"),
            *calendar_features(forecast_time),
            *layout.lag_columns(struct("*"), col("totals")),
        )
        model_input_df = features_df.select(
            "*", feature_vector(layout.feature_columns())
        )
        self.append("forecasts", self.forecaster.model.predict(model_input_df))
