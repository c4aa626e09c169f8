"""Queries for the constraint lookup table, constraint categories and magnitude tiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spotband.columns import REGION
from spotband.operators import spikes, tiers
from spotband.operators.constraints import (
    estimate_binding_activity,
    classify_records,
    fit_vocabulary,
    deduplicate_lookup,
    pivot_sum,
    expand_totals_to_columns,
    find_unclassified_constraints,
)
from spotband.operators.intervals import join_price_region, find_split_boundary
from spotband.operators.quantiles import approximate_quantiles
from spotband.plans.encoding import ConstraintEncoding
from spotband.queries import sql
from spotband.session import checkpoint, make_scratch_path
from spotband.sources.sinks import write_parquet
from spotband.sources.tables import LOOKUP, RECORDS, load, load_tables, load_market


def lookup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the lookup table to the latest version of each ID and write it as Parquet."""
    latest_lookup = deduplicate_lookup(load(spark, folder, LOOKUP))
    return write_parquet(latest_lookup, make_scratch_path(spark, "register"), "lookup")


LATEST_LOOKUP_SQL = f"""WITH {sql.LATEST_LOOKUP}
SELECT genconid, limittype, constrainttype, {sql.suffix("constrainttype")} AS suffix,
    versions, conflicting
FROM register JOIN (
    SELECT genconid, count(*) AS versions,
        count(DISTINCT [limittype, constrainttype]) > 1 AS conflicting
    FROM constraint_lookup GROUP BY genconid) USING (genconid)"""


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report record counts and total magnitude for IDs the lookup table does not classify."""
    return find_unclassified_constraints(*load_tables(spark, folder, RECORDS, LOOKUP))


UNCLASSIFIED_IDS_SQL = f"""WITH {sql.CLASSIFIED}
SELECT constraintid,
    if(constraintid IN (SELECT genconid FROM register), 'null_type', 'unlisted') AS reason,
    category, count(*) AS records, count(*) FILTER (marginalvalue <> 0) AS binding_records,
    coalesce(sum(abs(marginalvalue)), 0) AS abs_total,
    min(settlementdate) AS first_time, max(settlementdate) AS last_time
FROM classified WHERE constraintid IS NOT NULL AND NOT from_lookup
GROUP BY constraintid, category"""


def classify_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Add the category and inequality direction to each constraint record."""
    return classify_records(*load_tables(spark, folder, RECORDS, LOOKUP))


CLASSIFIED_RECORDS_SQL = f"WITH {sql.CLASSIFIED} SELECT * FROM classified"


def category_totals_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Sum signed marginal values by interval and category, and write one column per category."""
    classified = classify_constraints(spark, folder)
    categories = fit_vocabulary(classified)
    totals = checkpoint(pivot_sum(classified, categories))
    write_parquet(
        expand_totals_to_columns(totals, categories),
        make_scratch_path(spark, "totals"),
        "wide",
    )
    return totals


WIDE_TOTALS_SQL = f"""WITH {sql.CLASSIFIED},
cells AS (
    SELECT regionid, settlementdate, category, count(*) AS n, sum(marginalvalue) AS total
    FROM classified WHERE {sql.HAS_INTERVAL_KEY} GROUP BY ALL),
intervals AS (
    SELECT regionid, settlementdate, sum(n)::BIGINT AS records,
        map_from_entries(list((category, total))) AS sums,
        (SELECT list(DISTINCT category ORDER BY category) FROM classified) AS categories
    FROM cells GROUP BY regionid, settlementdate)
SELECT regionid, settlementdate, records, [coalesce(sums[c], 0) FOR c IN categories] AS totals
FROM intervals"""


def binding_constraints_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of binding constraints and intervals per category and month."""
    return estimate_binding_activity(classify_constraints(spark, folder))


def sum_abs_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Sum absolute marginal values per constraint over the full history."""
    records = spikes.filter_non_null_ids(load(spark, folder, RECORDS))
    scores = spikes.sum_abs_by_key(records, ["constraintid"])
    return scores.withColumn("score", col("score").cast("double"))


CONSTRAINT_WEIGHTS_SQL = f"""SELECT constraintid, {sql.EXACT_SCORE}::DOUBLE AS score
FROM dispatch_constraint WHERE constraintid IS NOT NULL GROUP BY constraintid"""


def top_k_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 20 constraints by all-time total magnitude, to compare with the spike ranking."""
    return spikes.rank_top_constraints(load(spark, folder, RECORDS))


TOP_CONSTRAINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, constraintid)::INT AS rank, *
FROM ({CONSTRAINT_WEIGHTS_SQL}) QUALIFY rank <= 20"""


def filter_binding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the binding ``Other`` records used to fit the tier thresholds."""
    return tiers.filter_binding(classify_constraints(spark, folder)).select(
        *RECORDS.columns
    )


BINDING_OTHER_SQL = f"""WITH {sql.CLASSIFIED}
SELECT regionid, settlementdate, constraintid, marginalvalue
FROM classified WHERE category = 'Other' AND marginalvalue <> 0"""


def tier_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact percentiles of binding ``Other`` magnitudes that define the four tiers."""
    return tiers.compute_tier_quantiles(classify_constraints(spark, folder))


_TIER_QUANTILES_SQL = """count(*) AS n, quantile_cont(abs(marginalvalue), 0.5::DOUBLE) AS q50,
    quantile_cont(abs(marginalvalue), 0.9::DOUBLE) AS q90,
    quantile_cont(abs(marginalvalue), 0.99::DOUBLE) AS q99
FROM classified WHERE category = 'Other' AND marginalvalue <> 0"""
TIER_THRESHOLDS_SQL = f"WITH {sql.CLASSIFIED} SELECT {_TIER_QUANTILES_SQL}"


def tier_thresholds_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact tier thresholds independently for each region."""
    return tiers.compute_tier_quantiles(classify_constraints(spark, folder), REGION)


REGIONAL_TIER_THRESHOLDS_SQL = f"""WITH {sql.CLASSIFIED}
SELECT regionid, {_TIER_QUANTILES_SQL} AND regionid IS NOT NULL GROUP BY regionid"""


def tier_thresholds_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the tier thresholds in a single pass, within a rank error of 0.1%."""
    binding = tiers.filter_binding(classify_constraints(spark, folder))
    return approximate_quantiles(binding, F.abs("marginalvalue"), tiers.TIER_QUANTILES)


def assign_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Categorize each constraint record, splitting ``Other`` into magnitude tiers."""
    classified = classify_constraints(spark, folder)
    return ConstraintEncoding(thresholds=tiers.fit_thresholds(classified)).refine(
        classified
    )


TIERED_RECORDS_SQL = f"WITH {sql.CLASSIFIED} {sql.tiered('classified')}"


def tier_direction_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize record counts, distinct IDs and marginal values by tiered category and direction."""
    return tiers.build_tier_profile(classify_constraints(spark, folder))


TIER_PROFILE_SQL = f"""WITH {sql.CLASSIFIED}
SELECT category, suffix, count(*) AS records, count(DISTINCT constraintid) AS constraint_ids,
    coalesce(sum(marginalvalue), 0) AS signed_total,
    min(abs(marginalvalue)) AS min_magnitude, max(abs(marginalvalue)) AS max_magnitude
FROM ({sql.tiered("classified")}) GROUP BY ALL"""


def tier_leakage_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Count records that change tier when thresholds are fitted on the training period only."""
    market = load_market(spark, folder)
    boundary = find_split_boundary(join_price_region(market.prices, market.summaries))
    return tiers.compute_tier_shift(
        classify_records(market.records, market.lookup), boundary
    )


TIER_SHIFT_SQL = f"""WITH {sql.CLASSIFIED}, {sql.BOUNDARY},
training AS (FROM classified WHERE settlementdate < (FROM boundary)),
fitted AS (
    SELECT *, if(settlementdate < (FROM boundary), 'train', 'rest') AS period,
        {sql.thresholds("classified")} AS from_all, {sql.thresholds("training")} AS from_training
    FROM classified WHERE category = 'Other' AND marginalvalue IS NOT NULL)
SELECT period, {sql.tier("from_all")} AS tier_all, {sql.tier("from_training")} AS tier_train,
    count(*) AS records
FROM fitted GROUP BY ALL"""
