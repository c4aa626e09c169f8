"""Tests for feature matrix values, checked against hand-computed results, and for matrix I/O."""

import json
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from spotband.functions.values import wall_clock
from spotband.plans import matrix as matrix_module
from spotband.plans.encoding import VARIANTS, Variant, save_vocabularies
from spotband.plans.matrix import (
    MatrixLayout,
    MatrixSettings,
    build_matrix,
    read_matrix,
    transform_market,
    write_matrix,
)
from spotband.plans.scoring import freeze_and_transform
from spotband.queries import matrices, series
from spotband.sources.tables import InputError, load_market
from tests.compare import assert_same_rows, run_sql
from tests.markets import interval_timestamp


@pytest.fixture(scope="module")
def market(spark, worked):
    return load_market(spark, worked)


@pytest.fixture(scope="module")
def basic(market):
    return build_matrix(market)


def read_part_files(directory, file_format="parquet"):
    """Read a directory's part files into one pandas DataFrame, in filename order."""
    reader = pd.read_parquet if file_format == "parquet" else pd.read_csv
    parts = map(reader, sorted(directory.glob("part-*")))
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def test_basic_matrix_matches_hand_computed_values(basic):
    categories = ("FCAS", "Other", "Ramp_Rate", "Thermal", "Voltage Stability")
    assert basic.layout.encoding.categories == categories
    columns = [
        "price_status_lag1",
        "totaldemand_lag1",
        "constraints_lag1",
        "rrp_lag1",
        "split",
    ]
    assert basic.rows.select(
        "settlementdate", "target_rrp", "weekday", *columns
    ).collect() == [
        (interval_timestamp(1), 300, 4, 1, 100, [0, 0, 1, 0, -3], 50, "train"),
        (interval_timestamp(2), 117, 4, 1, 101, [7, -100, 0, -7, 0], 300, "train"),
        (interval_timestamp(3), 0, 4, 2, 102, [3, 10, 0, 0, 0], 117, "train"),
        (interval_timestamp(4), -40, 5, 0, 103, [0, 0, 0, 0, 0], 0, "train"),
        (interval_timestamp(6), 116.99, 5, 0, 104, [0, 25, 0, 0, 0], -40, "validation"),
        (
            interval_timestamp(7),
            900,
            5,
            1,
            106,
            [0, -40, 0, 0, 0],
            116.99,
            "validation",
        ),
    ]


def test_directions_share_tier_thresholds(market):
    encoding = build_matrix(market, VARIANTS["directional"]).layout.encoding
    assert encoding.thresholds == pytest.approx((10, 100, 910))
    assert encoding.categories == (
        "FCAS_UNK",
        "Other_High_UNK",
        "Other_Low_UNK",
        "Other_Med_UNK",
        "Other_Super_High_UNK",
        "Other_UNK",
        "Ramp_Rate_GE",
        "Thermal_EQ",
        "Voltage Stability_GE",
    )


def test_top_ids_are_selected_before_tiering_and_ignore_later_spikes(market):
    encoding = build_matrix(market, Variant(top_k=2, tiered=True)).layout.encoding
    assert encoding.top_ids == ("#X1", "C_RAMP")
    assert encoding.thresholds == pytest.approx((7.5, 136, 913.6))


@pytest.mark.parametrize(
    ("value", "tier"), [(0.0, "Other"), (-2.5, "Other_Super_High")]
)
def test_equal_magnitudes_share_one_tier(market, value, tier):
    constant_market = replace(
        market, records=market.records.withColumn("marginalvalue", lit(value))
    )
    categories = build_matrix(
        constant_market, VARIANTS["tiered"]
    ).layout.encoding.categories
    assert [category for category in categories if category.startswith("Other")] == [
        tier
    ]


def test_class_weights_match_hand_computed_values(spark, worked):
    weights = (
        series.class_weights(spark, worked)
        .select("label", "aggressive_weight")
        .collect()
    )
    assert_same_rows(weights, [(0, 2 / 3), (0, 2 / 3), (1, 4 / 3), (2, 20 / 3)])


def test_extra_numeric_columns_are_lagged(market):
    prices_df = market.prices.drop("price_status").withColumns(
        {"Hour": lit(1), "note": lit("text"), "loss": col("rrp") * 2}
    )
    summaries_df = market.summaries.withColumns(
        {"hour": lit(1), "loss": lit(3), "a.b": lit(4)}
    )
    extended_market = replace(market, prices=prices_df, summaries=summaries_df)
    matrix = build_matrix(
        extended_market, settings=MatrixSettings(steps=3, train_ratio=0.5)
    )
    first_row = matrix.rows.select(*matrix.layout.wide_columns()).first().asDict()
    assert (matrix.size, matrix.train_size) == (4, 2)
    lag_columns = [
        name for name in first_row if "_Lag" in name and "Constraint" not in name
    ]
    assert [(name, first_row[name]) for name in lag_columns] == [
        ("loss_x_Lag3", 100),
        ("totaldemand_Lag3", 100),
        ("availablegeneration_Lag3", 1),
        ("netinterchange_Lag3", 2),
        ("loss_y_Lag3", 3),
        ("a.b_Lag3", 4),
        ("RRP_Lag3", 50),
    ]
    with pytest.raises(InputError, match="loss_x"):
        transform_market(market, matrix.layout)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_write_overwrites_splits_with_numeric_time_ordered_rows(
    basic, tmp_path, file_format
):
    (tmp_path / "notes.txt").write_text("kept")
    for _ in range(2):
        write_matrix(basic, str(tmp_path), file_format)
    train_pdf = read_part_files(tmp_path / "train", file_format)
    assert list(train_pdf.columns) == [
        "Target_RRP",
        "time_sin",
        "time_cos",
        "Weekday",
        "IsWeekend",
        "price_status_Lag1",
        "totaldemand_Lag1",
        "availablegeneration_Lag1",
        "netinterchange_Lag1",
        "Constraint_FCAS_Lag1",
        "Constraint_Other_Lag1",
        "Constraint_Ramp_Rate_Lag1",
        "Constraint_Thermal_Lag1",
        "Constraint_Voltage_Stability_Lag1",
        "RRP_Lag1",
    ]
    assert list(train_pdf["Target_RRP"]) == [300, 117, 0, -40]
    assert list(
        read_part_files(tmp_path / "validation", file_format)["Target_RRP"]
    ) == [116.99, 900]
    assert (tmp_path / "notes.txt").exists()


def test_write_refuses_to_overwrite_unrelated_directory(basic, tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "timetable.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        write_matrix(basic, str(tmp_path))
    assert (tmp_path / "train" / "timetable.txt").exists()


def test_read_fails_after_interrupted_overwrite(spark, basic, tmp_path, monkeypatch):
    def interrupt_write(*_):
        raise InterruptedError

    write_matrix(basic, str(tmp_path))
    monkeypatch.setitem(matrix_module.WRITERS, "parquet", interrupt_write)
    with pytest.raises(InterruptedError):
        write_matrix(basic, str(tmp_path))
    with pytest.raises(InputError):
        read_matrix(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_preserves_special_and_colliding_column_names(
    spark, awkward, tmp_path, file_format
):
    matrix = build_matrix(load_market(spark, awkward), Variant(top_k=30, tiered=True))
    write_matrix(matrix, str(tmp_path), file_format)
    loaded = read_matrix(spark, str(tmp_path))
    assert loaded.layout == matrix.layout
    expected_df = matrix.part("train").select(*matrix.layout.wide_columns())
    assert loaded.train.columns == expected_df.columns
    assert_same_rows(loaded.train.collect(), expected_df.collect())


def test_csv_round_trip_handles_newline_in_category(spark, market, tmp_path):
    lookup_df = market.lookup.withColumn("limittype", lit("two\nlines"))
    matrix = build_matrix(replace(market, lookup=lookup_df))
    write_matrix(matrix, str(tmp_path), "csv")
    expected_df = matrix.part("train").select(*matrix.layout.wide_columns())
    assert_same_rows(
        read_matrix(spark, str(tmp_path)).train.collect(), expected_df.collect()
    )


def test_numeric_matrix_and_drift_match_reference_sql_rows(spark, awkward):
    _, keyed_rows = run_sql(matrices.BASIC_MATRIX_SQL, awkward)
    flattened_rows = [(*row[5:-2], *row[-2], row[-1]) for row in keyed_rows]
    numeric_df = matrices.numeric_matrix(spark, awkward)
    assert_same_rows(numeric_df.collect(), flattened_rows)

    pdf = pd.DataFrame(
        flattened_rows, index=[row[4] for row in keyed_rows], columns=numeric_df.columns
    )
    train = pdf.loc["train"]
    validation = pdf.loc["validation"]
    expected = [
        (
            name,
            *(float(split[name].mean()) for split in (train, validation)),
            *(float((split[name] != 0).mean()) for split in (train, validation)),
            float(
                (validation[name].mean() - train[name].mean()) / train[name].std(ddof=0)
            ),
        )
        for name in numeric_df.columns[1:]
    ]
    assert_same_rows(matrices.feature_drift(spark, awkward).collect(), expected)


def test_column_name_collisions_are_reported(spark, awkward, tmp_path):
    save_vocabularies(matrices.feature_vocabulary(spark, awkward), str(tmp_path))
    collisions = read_part_files(tmp_path / "name_clashes").query("variant == 'basic'")
    assert set(collisions["category"]) == {
        "Ramp Rate",
        "Ramp_Rate",
        "Line.Heat",
        "line.heat",
    }


def test_frozen_layout_ignores_later_records_and_counts_unseen_categories(
    market, tmp_path
):
    is_after_cutoff = col("settlementdate") >= wall_clock(interval_timestamp(6))
    remapped_id = when(is_after_cutoff, "B_RAMP").otherwise(col("constraintid"))
    records_df = market.records.where("constraintid <> 'B_RAMP'").withColumn(
        "constraintid", remapped_id
    )
    result_df = freeze_and_transform(
        replace(market, records=records_df), str(tmp_path), VARIANTS["tiered"]
    )

    layout = MatrixLayout.from_json(json.loads((tmp_path / "layout.json").read_text()))
    assert layout.encoding.thresholds == pytest.approx((5, 44, 94.4))
    assert "Ramp_Rate" not in layout.encoding.categories
    assert read_part_files(tmp_path / "unseen_categories", "csv").values.tolist() == [
        ["Ramp_Rate", 2]
    ]
    assert {
        row.settlementdate: sum(row.constraints_lag1) for row in result_df.collect()
    } == {
        interval_timestamp(6): 25,
        interval_timestamp(7): 0,
    }
    assert (
        list(read_part_files(tmp_path / "matrix").columns[5:]) == layout.feature_names
    )
