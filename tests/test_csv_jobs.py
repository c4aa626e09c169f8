"""Tests for jobs that ingest directories of CSV extracts."""

import json
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import substring_index

from spotband.learning.settings import STANDARD_PRESET
from spotband.plans import csv_run
from spotband.plans.csv_run import Extracts, build_csv_matrix, run_csv_pipeline
from spotband.plans.ingest import QUARANTINE, ExtractStore
from spotband.queries.matrices import CSV_MATRIX_SQL
from spotband.queries.streams import FILE_AUDIT_SQL
from spotband.sources.extracts import FEEDS, PRICE_FEED, read_feed_lines
from spotband.sources.tables import InputError
from spotband.streaming.runner import start_stream, create_stream_reader
from tests.compare import assert_matches_sql, run_sql
from tests.markets import interval_timestamp, export_csv

STAGES = ("matrix", "training", "evaluation")


def make_extracts(folder):
    return Extracts(
        {feed.name: f"{folder}/{feed.name}" for feed in FEEDS}, f"{folder}/lookup.csv"
    )


def with_base_file_name(df):
    return df.withColumn("file_name", substring_index("file_name", "/", -1))


def load_prices(spark, root, **csv_by_folder):
    """Write each price CSV to its own directory, load them in order and return the store."""
    store = ExtractStore(spark, f"{root}/store", [PRICE_FEED])
    for folder, text in csv_by_folder.items():
        (root / folder).mkdir(exist_ok=True)
        (root / folder / "R1_price.csv").write_text(text)
        store.load_files(
            read_feed_lines(spark.read, [(PRICE_FEED, f"{root}/{folder}")])
        )
    return store


def test_quarantined_rows_reference_source_lines(spark, one_day, tmp_path):
    build_csv_matrix(spark, Extracts.in_folder(one_day), str(tmp_path))
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    matched = quarantine.merge(
        pd.read_parquet(f"{one_day}/extract_lines.parquet"), on=["line_seq", "line"]
    )
    assert len(matched) == len(quarantine) > 0


def test_csv_files_and_extract_lines_produce_same_matrix(spark, one_day, tmp_path):
    matrix = build_csv_matrix(
        spark, make_extracts(export_csv(one_day, tmp_path)), f"{tmp_path}/out"
    )
    matrix_df = matrix.rows.drop("price_seq", "summary_seq", "position")
    assert_matches_sql(matrix_df, CSV_MATRIX_SQL, one_day)
    _, [(rejected_count,)] = run_sql(
        f"SELECT sum(rejected) FROM ({FILE_AUDIT_SQL})", one_day
    )
    assert len(pd.read_parquet(tmp_path / "out" / "quarantine")) == rejected_count > 0


def test_reloading_files_is_idempotent(spark, tmp_path):
    # Synthetic lines, two of which are deliberately malformed.
    valid_line = "2024-01-05 23:40:00,R1,5.5\n"
    text = f"SETTLEMENTDATE,REGIONID,RRP\n{valid_line}{valid_line}pending,R1,1\n2024-01-05 23:45:00,R1,#ERR\n"
    (tmp_path / "in").mkdir()
    for name in ("R1_price_001.csv", "R1_price_001.csv", "R1_price_002.csv"):
        (tmp_path / "in" / name).write_text(text)
        store = ExtractStore(spark, f"{tmp_path}/store", [PRICE_FEED])
        store.load_files(read_feed_lines(spark.read, [(PRICE_FEED, f"{tmp_path}/in")]))
    assert store.read("price").count() == 4
    rejected_df = with_base_file_name(store.read(QUARANTINE))
    assert sorted(rejected_df.select("file_name", "verdict", "line").collect()) == [
        ("R1_price_001.csv", "bad_number", "2024-01-05 23:45:00,R1,#ERR"),
        ("R1_price_001.csv", "bad_time", "pending,R1,1"),
        ("R1_price_002.csv", "bad_number", "2024-01-05 23:45:00,R1,#ERR"),
        ("R1_price_002.csv", "bad_time", "pending,R1,1"),
    ]


def test_files_are_tracked_by_path_and_modified_file_raises(spark, tmp_path):
    january = "2024-01-05 23:40:00,R1,1\n"
    february = "2024-02-05 23:40:00,R1,2\n"
    store = load_prices(spark, tmp_path, m01=january, m02=february)
    assert sorted(row.rrp for row in store.read("price").collect()) == [1, 2]
    with pytest.raises(InputError, match="m01/R1_price.csv has changed"):
        load_prices(spark, tmp_path, m01=february)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # Synthetic lines; the last one is deliberately truncated.
    plain = "SETTLEMENTDATE,REGIONID,RRP,PRICE_STATUS\n2024-01-05 23:40:00,R1,1\n"
    reordered = '\ufeff"Eep","rrp","RegionId","SettlementDate"\n9,2,R1,2024/01/05 23:45:00\n9,2,R1\n'
    store = load_prices(spark, tmp_path, plain=plain, reordered=reordered)
    prices_df = store.read("price").select("settlementdate", "regionid", "rrp", "eep")
    assert sorted(prices_df.collect()) == [
        (interval_timestamp(0), "R1", 1, None),
        (interval_timestamp(1), "R1", 2, 9),
    ]
    assert store.read(QUARANTINE).select("verdict", "line").collect() == [
        ("bad_fields", "9,2,R1")
    ]


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ('"SETTLEMENTDATE","REGIONID","PRICE"', "lacks required columns: rrp"),
        (
            "SETTLEMENTDATE,REGIONID,RRP\nSETTLEMENTDATE,RRP,REGIONID",
            "has headers that differ",
        ),
    ],
)
def test_invalid_header_error_includes_file_name(spark, tmp_path, text, problem):
    with pytest.raises(InputError, match=f"broken/R1_price.csv {problem}"):
        load_prices(spark, tmp_path, broken=text)


def test_streams_csv_directories(spark, one_week, tmp_path):
    export_csv(one_week, tmp_path)
    folders = [(feed, f"{tmp_path}/{feed.name}") for feed in FEEDS]
    store = ExtractStore(spark, f"{tmp_path}/store")
    start_stream(
        read_feed_lines(create_stream_reader(spark, 3), folders), store
    ).awaitTermination()
    assert store.version == 2
    assert_matches_sql(with_base_file_name(store.audit()), FILE_AUDIT_SQL, one_week)


def test_restart_reruns_only_incomplete_or_stale_stages(
    spark, one_day, tmp_path, monkeypatch
):
    extracts = make_extracts(export_csv(one_day, tmp_path))
    base_settings = STANDARD_PRESET.shortened(2, 2)

    def read_stage_markers():
        paths = (tmp_path / "out" / stage / "stage.json" for stage in STAGES)
        return [path.exists() and json.loads(path.read_text()) for path in paths]

    def run_and_list_stages(settings):
        markers_before = read_stage_markers()
        run_csv_pipeline(spark, extracts, f"{tmp_path}/out", settings)
        return [
            stage
            for stage, old, new in zip(
                STAGES, markers_before, read_stage_markers(), strict=True
            )
            if old != new
        ]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(csv_run, "train", raise_interrupted)
        run_and_list_stages(base_settings)
    assert run_and_list_stages(base_settings) == ["training", "evaluation"]
    assert run_and_list_stages(base_settings) == []
    assert run_and_list_stages(replace(base_settings, depth=1)) == [
        "training",
        "evaluation",
    ]
    (tmp_path / "price" / "DOV1_price_999.csv").write_text(
        "2024-01-05 23:40:00,DOV1,5\n"
    )
    assert run_and_list_stages(replace(base_settings, depth=1)) == list(STAGES)
