"""Queries for current prices and their distribution across regimes."""

from pyspark.sql import DataFrame, SparkSession

from spotband.operators.intervals import current_prices
from spotband.operators.prices import (
    build_calendar_profile,
    estimate_monthly_price_quantiles,
    compute_price_distribution,
    build_transition_matrix,
)
from spotband.queries import sql
from spotband.sources.tables import PRICES, load


def dedupe_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published price for each region and interval."""
    return current_prices(load(spark, folder, PRICES))


CURRENT_PRICES_SQL = f"WITH {sql.CURRENT_PRICES} SELECT * FROM current_prices"


def price_cut_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact price quantiles and regime shares, per region and overall.

    Used to calibrate the price thresholds between regimes.
    """
    return compute_price_distribution(load(spark, folder, PRICES))


PRICE_DISTRIBUTION_SQL = f"""WITH {sql.CURRENT_PRICES}
SELECT regionid, count(*) AS intervals,
    quantile_cont(rrp, 0.01::DOUBLE) AS p01, quantile_cont(rrp, 0.5::DOUBLE) AS p50,
    quantile_cont(rrp, 0.9::DOUBLE) AS p90, quantile_cont(rrp, 0.99::DOUBLE) AS p99,
    avg((rrp >= 117 AND rrp < 300)::INT) AS high_share, avg((rrp >= 300)::INT) AS spike_share
FROM current_prices WHERE rrp IS NOT NULL GROUP BY ROLLUP (regionid) HAVING count(*) > 0"""


def price_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly price percentiles per region, within a rank error of 0.1%."""
    return estimate_monthly_price_quantiles(load(spark, folder, PRICES))


def regime_calendar_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count normal, high and spike intervals by region, weekday and hour."""
    return build_calendar_profile(load(spark, folder, PRICES))


CALENDAR_PROFILE_SQL = f"""WITH {sql.CURRENT_PRICES}
SELECT regionid, (isodow(settlementdate) - 1)::INT AS weekday, hour(settlementdate)::INT AS hour,
    count(*) FILTER (coalesce(rrp, 0) < 117) AS normal,
    count(*) FILTER (rrp >= 117 AND rrp < 300) AS high, count(*) FILTER (rrp >= 300) AS spike,
    max(coalesce(rrp, 0)) AS max_rrp
FROM current_prices GROUP BY ALL"""


def regime_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the regime transition matrix for each region."""
    return build_transition_matrix(load(spark, folder, PRICES))


TRANSITIONS_SQL = f"""WITH {sql.CURRENT_PRICES},
moves AS (
    SELECT regionid, 3 * {sql.label("lag_rrp")} + {sql.label("rrp")} AS move,
        unnest(range(9))::INT AS cell
    FROM history WHERE lag_time IS NOT NULL)
SELECT regionid, cell // 3 AS from_label, cell % 3 AS to_label,
    count(*) FILTER (move = cell) AS transitions,
    {sql.share("transitions", "count(*) FILTER (move // 3 = cell // 3)")} AS share
FROM moves GROUP BY regionid, cell"""
