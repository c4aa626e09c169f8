"""Queries for ingesting CSV extracts and validating the input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spotband.columns import INTERVAL_KEY
from spotband.operators.quality import count_defects, compute_daily_coverage, find_gaps
from spotband.plans.ingest import ExtractStore
from spotband.queries import sql
from spotband.session import make_scratch_path
from spotband.sources.extracts import CONSTRAINT_FEED, PRICE_FEED, SUMMARY_FEED, Feed
from spotband.sources.tables import (
    LINES,
    MEASURES,
    PRICES,
    RECORDS,
    SUMMARIES,
    load,
    load_tables,
)


def ingest_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each data line of the price extracts into typed values or a rejection reason."""
    return _ingest(spark, folder, PRICE_FEED)


PRICE_LINES_SQL = f"""WITH {sql.PARSED_LINES}
SELECT line_seq, verdict, settlementdate, cells[2] AS regionid, numbers[1] AS rrp,
    cells[4] AS price_status
FROM parsed_lines WHERE feed = 'price' AND verdict <> 'skipped'"""


def ingest_summary_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each data line of the region summary extracts into typed values or a rejection reason."""
    return _ingest(spark, folder, SUMMARY_FEED)


SUMMARY_LINES_SQL = f"""WITH {sql.PARSED_LINES}
SELECT line_seq, verdict, settlementdate, cells[2] AS regionid, numbers[1] AS totaldemand,
    numbers[2] AS availablegeneration, numbers[3] AS netinterchange
FROM parsed_lines WHERE feed = 'summary' AND verdict <> 'skipped'"""


def ingest_constraint_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each data line of the constraint extracts into typed values or a rejection reason.

    Each row takes its region from its source file.
    """
    return _ingest(spark, folder, CONSTRAINT_FEED)


CONSTRAINT_LINES_SQL = f"""WITH {sql.PARSED_LINES}
SELECT line_seq, verdict, settlementdate, file_region AS regionid, cells[2] AS constraintid,
    numbers[1] AS marginalvalue
FROM parsed_lines WHERE feed = 'constraint' AND verdict <> 'skipped'"""


def input_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count null keys, misaligned timestamps, missing values and duplicates by table and region."""
    checks = [
        (PRICES, INTERVAL_KEY, ["rrp"]),
        (SUMMARIES, INTERVAL_KEY, MEASURES),
        (RECORDS, [*INTERVAL_KEY, "constraintid"], ["marginalvalue"]),
    ]
    reports = (
        count_defects(load(spark, folder, table), key_columns, value_columns).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, key_columns, value_columns in checks
    )
    return reduce(DataFrame.union, reports)


INPUT_DEFECTS_SQL = f"""WITH all_rows AS (
    SELECT 'dispatch_price' AS table_name, regionid, settlementdate, '' AS id, [rrp] AS numbers
    FROM dispatch_price
    UNION ALL SELECT 'region_summary', regionid, settlementdate, '',
        [totaldemand, availablegeneration, netinterchange] FROM region_summary
    UNION ALL SELECT 'dispatch_constraint', regionid, settlementdate, constraintid,
        [marginalvalue] FROM dispatch_constraint),
marked AS (SELECT *, {sql.HAS_INTERVAL_KEY} AND id IS NOT NULL AS complete FROM all_rows)
SELECT table_name, regionid, count(*) AS row_count, count(*) FILTER (NOT complete) AS null_keys,
    count(*) FILTER (epoch_us(settlementdate) % 300000000 <> 0) AS off_grid,
    count(*) FILTER (len(list_filter(numbers, lambda n: n IS NULL OR isnan(n))) > 0)
        AS missing_values,
    count(*) FILTER (complete) - count(DISTINCT (settlementdate, id)) FILTER (complete)
        AS surplus_rows,
    min(settlementdate) AS first_time, max(settlementdate) AS last_time
FROM marked GROUP BY table_name, regionid"""


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the matrix joins would drop, duplicate or zero-fill, per region and day."""
    return compute_daily_coverage(
        *load_tables(spark, folder, PRICES, SUMMARIES, RECORDS)
    )


DAILY_COVERAGE_SQL = f"""WITH
prices AS (SELECT regionid, settlementdate, count(*) AS p FROM dispatch_price GROUP BY ALL),
summaries AS (SELECT regionid, settlementdate, count(*) AS s FROM region_summary GROUP BY ALL),
records AS (SELECT regionid, settlementdate, count(*) AS r FROM dispatch_constraint GROUP BY ALL)
SELECT regionid, settlementdate::DATE AS day, count(p * s) AS matched,
    count(p) - count(p * s) AS price_only, count(s) - count(p * s) AS summary_only,
    coalesce(sum(p * s), 0)::BIGINT AS joined_rows,
    count(p * s) - count(p * s * r) AS without_constraints,
    coalesce(sum(r) FILTER (p * s IS NULL), 0)::BIGINT AS dropped_records
FROM prices FULL JOIN summaries USING (regionid, settlementdate)
    FULL JOIN records USING (regionid, settlementdate)
WHERE {sql.HAS_INTERVAL_KEY} GROUP BY ALL"""


def interval_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each region's time series, where a one-row lag spans more than five minutes."""
    return find_gaps(*load_tables(spark, folder, PRICES, SUMMARIES))


GAPS_SQL = f"""WITH {sql.SPINE},
steps AS (
    SELECT regionid, settlementdate AS gap_end,
        lag(settlementdate) OVER (PARTITION BY regionid ORDER BY settlementdate) AS gap_start
    FROM spine)
SELECT regionid, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM steps WHERE gap_end > gap_start + INTERVAL 300 SECOND"""


def _ingest(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    store = ExtractStore(
        spark, make_scratch_path(spark, f"{feed.name}-extracts"), [feed]
    )
    store.load_files(load(spark, folder, LINES).filter(col("feed") == feed.name))
    return store.verdicts(feed)
