"""Queries on price spikes and their associated constraints."""

from pyspark.sql import DataFrame, SparkSession

from spotband.operators import spikes
from spotband.operators.constraints import classify_records
from spotband.operators.intervals import join_price_region
from spotband.operators.prices import compute_binding_rates_before_regimes
from spotband.queries import sql
from spotband.sources.tables import LOOKUP, PRICES, RECORDS, SUMMARIES, load_tables


def filter_training_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training-period intervals that have a price spike."""
    spine_df = join_price_region(*load_tables(spark, folder, PRICES, SUMMARIES))
    spikes_df, _ = spikes.filter_training_spikes(spine_df)
    return spikes_df


TRAINING_SPIKES_SQL = f"WITH {sql.SPIKE_RECORDS} SELECT * FROM spikes"


def semi_join_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the constraint records that match a training-period spike interval."""
    prices_df, summaries_df, records_df = load_tables(
        spark, folder, PRICES, SUMMARIES, RECORDS
    )
    spine_df = join_price_region(prices_df, summaries_df)
    return spikes.filter_training_spike_records(
        spine_df, records_df.select(*RECORDS.columns)
    )


SPIKE_RECORDS_SQL = f"""WITH {sql.SPIKE_RECORDS}
SELECT regionid, settlementdate, constraintid, marginalvalue FROM spike_records"""


def top_spike_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 constraints by total absolute marginal value during training-period spikes."""
    return spikes.rank_top_constraints(semi_join_spikes(spark, folder))


TOP_SPIKE_CONSTRAINTS_SQL = f"WITH {sql.TOP_IDS} SELECT * FROM top_ids"


def top_spike_constraints_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the top spike constraints with a sketch, for high-cardinality constraint IDs.

    The error is at most 0.01% of the total weight.
    """
    return spikes.rank_top_constraints_approx(semi_join_spikes(spark, folder))


def top_spike_constraints_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each region's top 20 constraints during its own training-period spikes."""
    prices_df, summaries_df, records_df = load_tables(
        spark, folder, PRICES, SUMMARIES, RECORDS
    )
    return spikes.rank_top_constraints_by_region(
        join_price_region(prices_df, summaries_df), records_df
    )


REGIONAL_TOP_SPIKE_CONSTRAINTS_SQL = f"""WITH {sql.SPINE},
peaks AS (SELECT regionid, settlementdate, max(rrp) AS rrp FROM spine GROUP BY ALL),
spikes AS (
    FROM peaks QUALIFY rrp >= 300
        AND row_number() OVER (PARTITION BY regionid ORDER BY settlementdate)
            <= floor(0.8 * count(*) OVER (PARTITION BY regionid)))
SELECT regionid,
    row_number() OVER (PARTITION BY regionid ORDER BY {sql.EXACT_SCORE} DESC, constraintid)::INT
        AS rank,
    constraintid, {sql.EXACT_SCORE}::DOUBLE AS score,
    count(DISTINCT settlementdate) AS spike_intervals
FROM dispatch_constraint JOIN spikes USING (regionid, settlementdate)
WHERE constraintid IS NOT NULL GROUP BY regionid, constraintid QUALIFY rank <= 20"""


def spike_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive spike intervals, with their length, peak price and top constraint."""
    return spikes.find_spike_episodes(*load_tables(spark, folder, PRICES, RECORDS))


SPIKE_EPISODES_SQL = f"""WITH {sql.CURRENT_PRICES},
spikes AS (
    SELECT regionid, settlementdate, rrp,
        max(if(lag_rrp >= 300 AND settlementdate <= lag_time + INTERVAL 300 SECOND,
            NULL, settlementdate)) OVER (PARTITION BY regionid ORDER BY settlementdate)
            AS start_time
    FROM history WHERE rrp >= 300),
causes AS (
    SELECT regionid, start_time, constraintid AS top_constraintid
    FROM spikes JOIN dispatch_constraint USING (regionid, settlementdate)
    WHERE constraintid IS NOT NULL GROUP BY regionid, start_time, constraintid
    QUALIFY row_number() OVER (
        PARTITION BY regionid, start_time ORDER BY {sql.EXACT_SCORE} DESC, constraintid) = 1)
SELECT regionid, start_time, max(settlementdate) AS end_time, count(*) AS intervals,
    max(rrp) AS peak_rrp, top_constraintid
FROM spikes LEFT JOIN causes USING (regionid, start_time) GROUP BY ALL"""


def category_by_next_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's binding rate in the interval before a normal, high or spike price."""
    prices_df, records_df, lookup_df = load_tables(
        spark, folder, PRICES, RECORDS, LOOKUP
    )
    return compute_binding_rates_before_regimes(
        prices_df, classify_records(records_df, lookup_df)
    )


BINDING_BEFORE_REGIMES_SQL = f"""WITH {sql.CLASSIFIED}, {sql.CURRENT_PRICES},
followed AS (
    SELECT regionid, lag_time AS settlementdate, {sql.label("rrp")} AS next_label,
        unnest((SELECT list(DISTINCT category) FROM classified)) AS category
    FROM history WHERE lag_time IS NOT NULL),
binding AS (
    SELECT DISTINCT regionid, settlementdate, category, true AS binds
    FROM classified WHERE marginalvalue <> 0)
SELECT category, next_label, count(*) AS intervals, count(binds) AS binding_intervals,
    count(binds) / count(*) AS binding_share
FROM followed LEFT JOIN binding USING (regionid, settlementdate, category) GROUP BY ALL"""
