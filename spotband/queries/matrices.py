"""Queries for building feature matrices and writing them as train and validation files."""

from pyspark.sql import DataFrame, SparkSession

from spotband.columns import ARRIVAL_ORDER_COLUMNS
from spotband.operators.constraints import classify_records
from spotband.operators.intervals import join_price_region
from spotband.operators.quality import compare_splits
from spotband.operators.spikes import TOP_K
from spotband.plans.csv_run import Extracts, build_csv_matrix
from spotband.plans.encoding import (
    VARIANTS,
    fit_top_ids,
    save_vocabularies,
    build_variant_vocabularies,
)
from spotband.plans.matrix import FeatureMatrix, build_matrix, read_matrix, write_matrix
from spotband.plans.scoring import freeze_and_transform
from spotband.queries import sql
from spotband.session import make_scratch_path
from spotband.sources.tables import load_market


def build_and_write(
    spark: SparkSession, folder: str, variant: str
) -> tuple[FeatureMatrix, str]:
    """Build a variant's matrix, write it to a new directory, and return the matrix and path."""
    matrix = build_matrix(load_market(spark, folder), VARIANTS[variant])
    output_dir = make_scratch_path(spark, f"matrix-{variant}")
    write_matrix(matrix, output_dir)
    return matrix, output_dir


def _build_matrix_sql(
    records: str, input_ctes: str = "", tiebreakers: str = "price_seq, summary_seq"
) -> str:
    return f"""WITH {input_ctes} {sql.VARIANTS}, {sql.ENCODED_SPINE},
cells AS (
    SELECT regionid, settlementdate, category, sum(marginalvalue) AS total
    FROM {records} GROUP BY ALL),
totals AS (
    SELECT regionid, settlementdate, map_from_entries(list((category, total))) AS sums
    FROM cells GROUP BY ALL),
joined AS (
    SELECT *, (SELECT list(DISTINCT category ORDER BY category) FROM cells) AS categories
    FROM coded LEFT JOIN totals USING (regionid, settlementdate)),
lagged AS (
    SELECT *, lag(price_status) OVER series AS price_status_lag1,
        lag(totaldemand) OVER series AS totaldemand_lag1,
        lag(availablegeneration) OVER series AS availablegeneration_lag1,
        lag(netinterchange) OVER series AS netinterchange_lag1,
        lag(sums) OVER series AS sums_lag1, lag(rrp) OVER series AS rrp_lag1
    FROM joined WINDOW series AS (PARTITION BY regionid ORDER BY settlementdate, {tiebreakers})
    QUALIFY rrp_lag1 IS NOT NULL)
SELECT price_seq, summary_seq, regionid, settlementdate,
    if(row_number() OVER (ORDER BY settlementdate, regionid, {tiebreakers})
        <= floor(0.8 * count(*) OVER ()), 'train', 'validation') AS split,
    rrp AS target_rrp, {sql.CALENDAR},
    price_status_lag1, totaldemand_lag1, availablegeneration_lag1, netinterchange_lag1,
    [coalesce(sums_lag1[c], 0) FOR c IN coalesce(categories, [])] AS constraints_lag1, rrp_lag1
FROM lagged"""


def matrix_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lagged feature matrix with one total per constraint category."""
    return _build_keyed_rows(spark, folder, "basic")


BASIC_MATRIX_SQL = _build_matrix_sql("basic")


def matrix_tiered(spark: SparkSession, folder: str) -> DataFrame:
    """Build the matrix with unclassified constraint records bucketed into four magnitude tiers."""
    return _build_keyed_rows(spark, folder, "tiered")


TIERED_MATRIX_SQL = _build_matrix_sql("tiered")


def matrix_directional(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tiered matrix with each category split by inequality direction."""
    return _build_keyed_rows(spark, folder, "directional")


DIRECTIONAL_MATRIX_SQL = _build_matrix_sql("directional")


def matrix_top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Build the tiered matrix with dedicated columns for the top 20 constraints during spikes."""
    return _build_keyed_rows(spark, folder, "top_k")


TOP_K_MATRIX_SQL = _build_matrix_sql("top_k")


def matrix_basic_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the basic matrix from raw CSV extracts and write it as CSV."""
    output_dir = make_scratch_path(spark, "matrix-csv")
    matrix = build_csv_matrix(spark, Extracts.in_folder(folder), output_dir)
    return matrix.rows.drop(*ARRIVAL_ORDER_COLUMNS, "position")


_PARSED_TABLES_CTES = f"""{sql.PARSED_LINES},
dispatch_price AS (
    SELECT line_seq AS price_seq, settlementdate, cells[2] AS regionid, numbers[1] AS rrp,
        cells[4] AS price_status
    FROM parsed_lines WHERE feed = 'price' AND verdict = 'ok'),
region_summary AS (
    SELECT line_seq AS summary_seq, settlementdate, cells[2] AS regionid, numbers[1] AS totaldemand,
        numbers[2] AS availablegeneration, numbers[3] AS netinterchange
    FROM parsed_lines WHERE feed = 'summary' AND verdict = 'ok'),
dispatch_constraint AS (
    SELECT settlementdate, file_region AS regionid, cells[2] AS constraintid,
        numbers[1] AS marginalvalue
    FROM parsed_lines WHERE feed = 'constraint' AND verdict = 'ok'),"""
_TIE_BREAK_COLUMNS = (
    "rrp, price_status, totaldemand, availablegeneration, netinterchange"
)
CSV_MATRIX_SQL = f"""SELECT * EXCLUDE (price_seq, summary_seq)
FROM ({_build_matrix_sql("basic", _PARSED_TABLES_CTES, _TIE_BREAK_COLUMNS)})"""


def matrix_frozen_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform rows at or after the split boundary using tiers and columns fitted before it."""
    output_dir = make_scratch_path(spark, "matrix-frozen")
    return freeze_and_transform(
        load_market(spark, folder), output_dir, VARIANTS["tiered"]
    )


_FROZEN_RECORDS = f"""(
    WITH training AS (FROM classified WHERE settlementdate < (FROM boundary)),
    frozen AS (
        SELECT * REPLACE ({sql.tier("q")} AS category)
        FROM (SELECT *, {sql.thresholds("training")} AS q FROM classified))
    FROM frozen
    WHERE category IN (SELECT category FROM frozen WHERE settlementdate < (FROM boundary)))"""
FROZEN_MATRIX_SQL = f"""WITH {sql.BOUNDARY}
SELECT * EXCLUDE (split) FROM ({_build_matrix_sql(_FROZEN_RECORDS)})
WHERE settlementdate >= (FROM boundary)"""


def feature_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """List the constraint columns of all four variants and save them with any name collisions."""
    market = load_market(spark, folder)
    spine = join_price_region(market.prices, market.summaries)
    top_ids = fit_top_ids(spine, market.records, TOP_K)
    vocabularies = build_variant_vocabularies(
        classify_records(market.records, market.lookup), top_ids
    )
    return save_vocabularies(vocabularies, make_scratch_path(spark, "vocabulary"))


VOCABULARY_SQL = f"""WITH {sql.VARIANTS},
all_variants AS (
    SELECT 'basic' AS variant, category FROM basic
    UNION ALL SELECT 'tiered', category FROM tiered
    UNION ALL SELECT 'directional', category FROM directional
    UNION ALL SELECT 'top_k', category FROM top_k)
SELECT variant, category,
    (row_number() OVER (PARTITION BY variant ORDER BY category) - 1)::INT AS position,
    'Constraint_' || replace(category, ' ', '_') || '_Lag1' AS column_name, count(*) AS records
FROM all_variants GROUP BY variant, category"""


def numeric_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the basic matrix and reload it as training input: the target and named features."""
    _, output_dir = build_and_write(spark, folder, "basic")
    splits = read_matrix(spark, output_dir)
    return splits.train.union(splits.validation)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between the train and validation splits for each basic matrix feature."""
    matrix = build_matrix(load_market(spark, folder))
    features = zip(
        matrix.layout.feature_names, matrix.layout.feature_columns(), strict=True
    )
    return compare_splits(matrix.rows, dict(features))


def _build_keyed_rows(spark: SparkSession, folder: str, variant: str) -> DataFrame:
    matrix, _ = build_and_write(spark, folder, variant)
    return matrix.rows.drop("position")
