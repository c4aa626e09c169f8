"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from spotband.columns import TIME
from spotband.learning.settings import TrainerSettings
from spotband.plans.ingest import ExtractStore
from spotband.plans.training import MODEL
from spotband.queries import sql
from spotband.queries.models import QUICK_STANDARD, fit_and_save
from spotband.session import make_scratch_path
from spotband.sources.tables import LOOKUP, load, load_market
from spotband.streaming.runner import process_available_files
from spotband.streaming.tables import (
    CategoryTotalsTable,
    ConfusionTable,
    ForecastTable,
    PriceLagsTable,
    SpineTable,
)


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream extract lines into typed tables and a quarantine table, and return the per-file audit."""
    store = ExtractStore(spark, make_scratch_path(spark, "stream-extracts"))
    process_available_files(store, folder)
    return store.audit()


FILE_AUDIT_SQL = f"""WITH {sql.PARSED_LINES}
SELECT file_name, feed, count(*) AS lines, count(*) FILTER (verdict = 'skipped') AS skipped,
    count(*) FILTER (verdict = 'ok') AS accepted, lines - skipped - accepted AS rejected,
    min(settlementdate) AS first_time, max(settlementdate) AS last_time
FROM parsed_lines GROUP BY file_name, feed"""


def stream_price_region_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join the price and summary streams, allowing arbitrarily late data on either side."""
    store = SpineTable(spark, make_scratch_path(spark, "stream-spine"))
    process_available_files(store, folder)
    return store.read("spine")


def stream_category_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate the constraint stream into signed totals per interval and category."""
    lookup_df = load(spark, folder, LOOKUP)
    store = CategoryTotalsTable(
        spark, make_scratch_path(spark, "stream-totals"), lookup_df
    )
    process_available_files(store, folder)
    return store.totals()


CATEGORY_TOTALS_SQL = f"""WITH {sql.CLASSIFIED}
SELECT regionid, settlementdate, category, count(*) AS records,
    coalesce(sum(marginalvalue), 0) AS total
FROM classified WHERE {sql.HAS_INTERVAL_KEY} GROUP BY ALL"""


def stream_price_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each interval's price, regime and lagged price, updated for late and revised prices."""
    store = PriceLagsTable(spark, make_scratch_path(spark, "stream-lags"))
    process_available_files(store, folder)
    return store.lags()


PRICE_LAGS_SQL = f"""WITH {sql.CURRENT_PRICES}
SELECT regionid, settlementdate, coalesce(rrp, 0) AS target_rrp, {sql.label("rrp")} AS label,
    lag_time, coalesce(lag_rrp, 0) AS rrp_lag1
FROM history WHERE lag_time IS NOT NULL"""


def stream_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each model's confusion matrix from the forecast and price streams."""
    store = ConfusionTable(spark, make_scratch_path(spark, "stream-confusion"))
    process_available_files(store, folder)
    return store.read("counts")


CONFUSION_COUNTS_SQL = f"""WITH {sql.EVALUATED_FORECASTS}
SELECT model_name, classes, label, prediction, count(*) AS n FROM settled GROUP BY ALL"""


def stream_regime_scoring(
    spark: SparkSession, folder: str, settings: TrainerSettings = QUICK_STANDARD
) -> DataFrame:
    """Fit and save a standard model, then forecast the next interval for each streamed price."""
    market = load_market(spark, folder)
    output = make_scratch_path(spark, "stream-forecasts")
    fit_and_save(market, "basic", settings, output)
    store = ForecastTable(spark, output, f"{output}/{MODEL}", market)
    process_available_files(store, folder)
    return store.read("forecasts").drop(TIME)
