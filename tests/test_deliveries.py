"""Tests for batch and streaming table updates with late, duplicate and interrupted deliveries."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from spotband.plans import restatement
from spotband.plans.ingest import ExtractStore
from spotband.plans.matrix import build_matrix
from spotband.plans.price_store import CURRENT, QUARANTINE, PriceStore
from spotband.plans.refresh import CALENDAR, CALENDAR_SCHEMA, MatrixStore, plan_refresh
from spotband.plans.restatement import TOTALS, TotalsStore
from spotband.queries import matrices, prices, series, streams
from spotband.session import checkpoint
from spotband.sources import files
from spotband.sources import store as store_module
from spotband.sources.store import Store, get_cell_days
from spotband.sources.tables import (
    LINES,
    LOOKUP,
    PRICES,
    RECORDS,
    SUMMARIES,
    load,
    load_market,
    create_local_dataframe,
)
from spotband.streaming.runner import (
    process_available_files,
    start_stream,
    stream_folder,
)
from spotband.streaming.tables import (
    CategoryTotalsTable,
    ConfusionTable,
    PriceLagsTable,
    SpineTable,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.markets import (
    interval_timestamp,
    make_edge_case_rows,
    split_into_deliveries,
    add_sequence_numbers,
    write_tables,
)

EVENT_SCHEMAS = {"events": "regionid string, settlementdate timestamp_ntz, n int"}


def stop(*_):
    raise InterruptedError


def get_partition_files(store, table, day=""):
    return {file for file in store.read(table).inputFiles() if f"cell={day}" in file}


def add_event(store, delivery_id, interval):
    event_df = create_local_dataframe(
        store.spark,
        [("R1", interval_timestamp(interval), interval)],
        EVENT_SCHEMAS["events"],
    )
    return store.apply_once(delivery_id, lambda: store.append("events", event_df))


def test_store_reads_only_requested_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path), EVENT_SCHEMAS)
    assert add_event(store, "friday", 0) and add_event(store, "saturday", 4)
    assert not add_event(store, "friday", 1)
    assert store.deliveries == ["friday", "saturday"]
    saturday_partitions = store.cells_of(store.read("events").filter("n = 4"))
    assert store.read("events", saturday_partitions).collect() == [
        ("R1", interval_timestamp(4), 4)
    ]


def test_partition_with_many_small_deliveries_is_compacted(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS_PER_CELL", 2)
    store = Store(spark, str(tmp_path), EVENT_SCHEMAS)
    for interval in range(3):
        add_event(store, f"delivery {interval}", interval)
    assert len(store.read("events").inputFiles()) == 1
    assert store.read("events").count() == 3
    assert len(store.superseded_folders()) == 3


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_writer, second_writer = (
        Store(spark, str(tmp_path), EVENT_SCHEMAS) for _ in range(2)
    )
    add_event(first_writer, "a", 0)
    with pytest.raises(FileExistsError):
        add_event(second_writer, "b", 1)
    assert Store(spark, str(tmp_path), EVENT_SCHEMAS).read("events").collect() == [
        ("R1", interval_timestamp(0), 0)
    ]


def test_price_upsert_handles_out_of_order_duplicate_and_interrupted_deliveries(
    spark, awkward, tmp_path, monkeypatch
):
    prices_df = load(spark, awkward, PRICES)
    early_df = prices_df.filter("price_seq < 700")
    late_df = prices_df.filter("price_seq >= 700")
    root = str(tmp_path)
    PriceStore(spark, root).upsert("late", late_df)
    committed_count = PriceStore(spark, root).read(CURRENT).count()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        PriceStore(spark, root).upsert("early", early_df)
    store = PriceStore(spark, root)
    assert store.read(CURRENT).count() == committed_count

    assert store.upsert("early", early_df) and store.upsert(
        "early, sent again", early_df
    )
    current_df = store.read(CURRENT).select(
        "regionid", "settlementdate", "price_seq", "rrp", "price_status"
    )
    assert_matches_sql(current_df, prices.CURRENT_PRICES_SQL, awkward)
    null_key_df = prices_df.filter("regionid IS NULL OR settlementdate IS NULL")
    assert store.read(QUARANTINE).count() == null_key_df.count() > 0


def test_incremental_matrix_refresh_matches_full_build(spark, tmp_path, monkeypatch):
    rows_by_table = make_edge_case_rows()
    deliveries = split_into_deliveries(rows_by_table)
    deliveries[2][RECORDS.name].append(
        ("AAA1", datetime(2024, 3, 12, 0, 5), "unused", 2.0)
    )
    root = f"{tmp_path}/store"
    full_build_sql = f"SELECT * EXCLUDE split FROM ({matrices.BASIC_MATRIX_SQL})"

    for index, delivery in enumerate(deliveries):
        cumulative_dir = write_tables(tmp_path / "all", delivery, f"part-{index}")
        delivery_dir = write_tables(
            tmp_path / str(index), {**delivery, LOOKUP.name: rows_by_table[LOOKUP.name]}
        )
        market = load_market(spark, delivery_dir)
        if index == 1:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(Store, "replace", stop)
                MatrixStore(spark, root).refresh(str(index), market)
        store = MatrixStore(spark, root)
        first_day_files_before = get_partition_files(store, "matrix", "2024-03-10")
        assert store.refresh(str(index), market)
        assert not store.refresh(str(index), market)
        assert_matches_sql(store.matrix(), full_build_sql, cumulative_dir)

    assert "Unused" in store.layout.encoding.categories
    assert (
        get_partition_files(store, "matrix", "2024-03-10")
        == first_day_files_before
        != set()
    )


def test_late_row_rewrites_only_affected_buckets(spark, tmp_path):
    keys = [
        (f"R{region}", interval_timestamp(288 * day))
        for region in range(12)
        for day in range(4)
    ]
    history = {
        PRICES.name: add_sequence_numbers([(*key, 50.0, "FIRM") for key in keys]),
        SUMMARIES.name: add_sequence_numbers([(*key, 1, 2, 3) for key in keys]),
        RECORDS.name: [(*key, "A", 1.0) for key in keys],
        LOOKUP.name: [],
    }
    market = load_market(spark, write_tables(tmp_path / "history", history))
    empty_tables = dict.fromkeys(history, [])
    late_rows = {
        PRICES.name: [(999, *keys[1], 7.0, "FIRM")],
        RECORDS.name: [(*keys[1], "A", 2.0)],
    }
    late_market = load_market(
        spark, write_tables(tmp_path / "late", empty_tables | late_rows)
    )

    matrix_store = MatrixStore(spark, f"{tmp_path}/matrix")
    price_store = PriceStore(spark, f"{tmp_path}/prices")
    matrix_store.refresh("history", market)
    price_store.upsert("history", market.prices)
    files_before = get_partition_files(matrix_store, "matrix"), get_partition_files(
        price_store, CURRENT
    )
    matrix_store.refresh("late", late_market)
    price_store.upsert("late", late_market.prices)
    assert list(map(len, files_before)) == [12, 16]
    # Two partitions are rewritten: the late row's day and the next day, whose lag features change.
    assert len(files_before[0] - get_partition_files(matrix_store, "matrix")) == 2
    assert len(files_before[1] - get_partition_files(price_store, CURRENT)) == 1


def test_calendar_merges_date_ranges_and_finds_neighbours_across_gaps(spark, tmp_path):
    store = Store(spark, str(tmp_path), {CALENDAR: CALENDAR_SCHEMA})

    def plan_days(*days):
        events_df = create_local_dataframe(
            spark,
            [("R1", datetime(2024, 3, day), 0) for day in days],
            EVENT_SCHEMAS["events"],
        )
        scope = plan_refresh(store, events_df, store.cells_of(events_df))
        day_ranges = sorted(
            (row.first_day.day, row.last_day.day)
            for row in store.read(CALENDAR).collect()
        )
        return day_ranges, *(
            sorted(int(day[-2:]) for day in get_cell_days(partitions))
            for partitions in scope
        )

    assert plan_days(*range(1, 11), 12, *range(20, 31))[0] == [
        (1, 10),
        (12, 12),
        (20, 30),
    ]
    assert plan_days(1, 5) == (
        [(1, 10), (12, 12), (20, 30)],
        [1, 2, 5, 6],
        [1, 2, 4, 5, 6],
    )
    assert plan_days(16) == (
        [(1, 10), (12, 12), (16, 16), (20, 30)],
        [16, 20],
        [12, 16, 20],
    )
    assert plan_days(11, 31) == (
        [(1, 12), (16, 16), (20, 31)],
        [11, 12, 31],
        [10, 11, 12, 30, 31],
    )


def test_refresh_adds_lag_features_for_new_columns(spark, worked, tmp_path):
    market = load_market(spark, worked)
    friday_df = market.prices.filter("price_seq < 12")
    saturday_df = market.prices.filter("price_seq > 12").withColumn(
        "e.ep", col("rrp") / 2
    )
    MatrixStore(spark, str(tmp_path)).refresh(
        "friday", replace(market, prices=friday_df)
    )
    prices_only_market = replace(
        market, summaries=market.summaries.limit(0), records=market.records.limit(0)
    )
    MatrixStore(spark, str(tmp_path)).refresh(
        "saturday", replace(prices_only_market, prices=saturday_df)
    )

    full_market = replace(
        market, prices=friday_df.unionByName(saturday_df, allowMissingColumns=True)
    )
    expected_df = build_matrix(full_market).rows.drop("split", "position")
    actual_df = MatrixStore(spark, str(tmp_path)).matrix()
    assert actual_df.columns == expected_df.columns and "e.ep_lag1" in actual_df.columns
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_lookup_update_restates_totals_exactly_once(
    spark, worked, tmp_path, monkeypatch
):
    records_df = load(spark, worked, RECORDS)
    lookup_df = load(spark, worked, LOOKUP)
    TotalsStore(spark, str(tmp_path)).follow(
        "first", records_df, lookup_df.filter("lookup_seq != 4")
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "publish_json", stop)
        TotalsStore(spark, str(tmp_path)).follow("second", records_df, lookup_df)
    store = TotalsStore(spark, str(tmp_path))
    assert store.follow("second", records_df, lookup_df) and not store.follow(
        "second", records_df, lookup_df
    )
    assert (
        store.follow("sent again", records_df, lookup_df)
        and store.restated("sent again").isEmpty()
    )
    assert sorted(store.restated("second").collect()) == [
        ("R1", interval_timestamp(0), "Thermal", 2, 0, -3, 0),
        ("R1", interval_timestamp(0), "Voltage Stability", 0, 2, 0, -3),
    ]
    assert_matches_sql(store.read(TOTALS), streams.CATEGORY_TOTALS_SQL, worked)
    first_row = (
        store.write_wide(str(tmp_path), "wide").orderBy("settlementdate").first()
    )
    assert (
        first_row.records,
        first_row.Constraint_Voltage_Stability,
        first_row.Constraint_Thermal,
    ) == (3, -3, 0)


def test_restatement_shuffles_once_before_writing(spark, worked, tmp_path, monkeypatch):
    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    records_df = load(spark, worked, RECORDS)
    lookup_df = load(spark, worked, LOOKUP)
    store = TotalsStore(spark, str(tmp_path))
    plans = []
    store.follow("first", records_df, lookup_df.filter("lookup_seq != 4"))
    monkeypatch.setattr(restatement, "checkpoint", checkpoint_spy)
    store.follow("second", records_df, lookup_df)
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]


def test_totals_are_rebalanced_on_write_only_for_oversized_partitions(
    spark, worked, tmp_path, monkeypatch
):
    def hint_spy(df, name, *columns):
        hints.append(name)
        return original_hint(df, name, *columns)

    def run_restatement(folder):
        store = TotalsStore(spark, f"{tmp_path}/{folder}")
        store.follow("first", records_df, lookup_df.filter("lookup_seq != 4"))
        store.follow("second", records_df, lookup_df)
        assert_matches_sql(store.read(TOTALS), streams.CATEGORY_TOTALS_SQL, worked)
        return sorted(store.restated("second").collect())

    records_df = load(spark, worked, RECORDS)
    lookup_df = load(spark, worked, LOOKUP)
    original_hint, hints = type(records_df).hint, []
    monkeypatch.setattr(type(records_df), "hint", hint_spy)
    baseline_rows = run_restatement("roomy")
    assert len(baseline_rows) == 2 and hints == []
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.glob("roomy/*/*/cell=*")
    } == {1}

    monkeypatch.setattr(restatement, "RECORDS_PER_TASK", 1)
    assert run_restatement("crowded") == baseline_rows and hints == ["rebalance"] * 3


def test_extract_micro_batch_is_read_once_for_all_feeds(spark, awkward, tmp_path):
    query = start_stream(
        stream_folder(spark, awkward, [LINES]), ExtractStore(spark, str(tmp_path))
    )
    query.awaitTermination()
    num_input_rows = sum(progress.numInputRows for progress in query.recentProgress)
    assert num_input_rows == load(spark, awkward, LINES).count() > 0


STREAMS = {
    "extracts": (ExtractStore, ExtractStore.audit, streams.FILE_AUDIT_SQL),
    "spine": (SpineTable, lambda store: store.read("spine"), series.SPINE_SQL),
    "totals": (
        CategoryTotalsTable,
        CategoryTotalsTable.totals,
        streams.CATEGORY_TOTALS_SQL,
    ),
    "lags": (PriceLagsTable, PriceLagsTable.lags, streams.PRICE_LAGS_SQL),
    "confusion": (
        ConfusionTable,
        lambda store: store.read("counts"),
        streams.CONFUSION_COUNTS_SQL,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_losing_or_duplicating_rows(
    spark, awkward, tmp_path, monkeypatch, name
):
    """Inject a failure just before the second batch commits and just after the third commits."""
    store_cls, read_result, expected_sql = STREAMS[name]
    static_dfs = (
        [load(spark, awkward, LOOKUP)] if store_cls is CategoryTotalsTable else []
    )
    original_publish = files.publish_json
    failures = [None, stop, lambda *args: stop(original_publish(*args))]

    def open_store():
        return store_cls(spark, f"{tmp_path}/store", *static_dfs)

    for index, delivery in enumerate(split_into_deliveries(make_edge_case_rows())):
        input_dir = write_tables(tmp_path / "in", delivery, f"part-{index}")
        if failures[index]:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(files, "publish_json", failures[index])
                process_available_files(open_store(), input_dir)
        process_available_files(open_store(), input_dir)
        assert_matches_sql(read_result(open_store()), expected_sql, input_dir)


def test_partition_filter_avoids_casting_dates_to_strings(spark, tmp_path):
    time_expr = "timestampadd(HOUR, id, TIMESTAMP_NTZ '1969-12-29') AS settlementdate"
    df = spark.range(150).selectExpr(
        "id", time_expr, "nullif(concat('R', id % 7), 'R0') AS regionid"
    )
    store = Store(spark, str(tmp_path), {})
    partitions = sorted(store.cells_of(df))[::3]
    name_filter = store.cell_of(df.settlementdate.cast("date"), df.regionid).isin(
        partitions
    )
    assert (
        df.filter(store.in_cells(partitions)).collect()
        == df.filter(name_filter).collect()
        != []
    )
    assert "STRING" not in str(store.in_cells(partitions)).upper()
