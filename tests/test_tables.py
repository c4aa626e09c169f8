"""Tests for loading and validating the input tables."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from spotband.operators.constraints import deduplicate_lookup
from spotband.sources.sinks import write_csv
from spotband.sources.tables import (
    LOOKUP,
    PRICES,
    RECORDS,
    InputError,
    conform_to_schema,
    load,
    load_market,
    read_table,
    create_local_dataframe,
)
from tests.markets import write_tables


def get_register_types(spark, data_dir):
    rows = deduplicate_lookup(load(spark, str(data_dir), LOOKUP)).collect()
    return {row.genconid: (row.limittype, row.suffix) for row in rows}


def test_missing_input_error_includes_table_name(spark, tmp_path):
    write_tables(tmp_path, {PRICES.name: []})
    with pytest.raises(InputError, match="region_summary is missing"):
        load_market(spark, str(tmp_path))


def test_schema_error_reports_missing_or_mistyped_column(spark, worked):
    prices_df = load(spark, worked, PRICES)
    with pytest.raises(InputError, match="dispatch_price lacks required columns: rrp"):
        conform_to_schema(prices_df.drop("rrp"), PRICES)
    with pytest.raises(InputError, match="rrp of input dispatch_price is string"):
        conform_to_schema(prices_df.withColumn("rrp", lit("high")), PRICES)


def test_multi_file_input_requires_sequence_column(spark, worked, tmp_path):
    load(spark, worked, LOOKUP).drop("lookup_seq").repartition(2).write.parquet(
        f"{tmp_path}/two"
    )
    with pytest.raises(InputError, match="lookup_seq"):
        read_table(spark, f"{tmp_path}/two", LOOKUP)


def test_reads_csv_with_uppercase_headers_string_timestamps_and_no_region(
    spark, tmp_path
):
    path = tmp_path / "records.csv"
    header = "SETTLEMENTDATE,CONSTRAINTID,MARGINALVALUE,RHS"
    path.write_text(f"{header}\n2024/03/10 02:30:00,007,3,1.5\n")
    assert read_table(spark, str(path), RECORDS, region="R1").first().asDict() == {
        "settlementdate": datetime(2024, 3, 10, 2, 30),
        "constraintid": "007",
        "marginalvalue": 3.0,
        "RHS": 1.5,
        "regionid": "R1",
    }


def test_lookup_falls_back_to_csv_only_when_parquet_is_missing(spark, tmp_path):
    csv_text = 'GENCONID,LIMITTYPE,NOTE\nA,Old,x\nA,From CSV,"two\nlines, ""quoted"""\n'
    (tmp_path / "constraint_lookup.csv").write_text(csv_text)
    assert get_register_types(spark, tmp_path) == {"A": ("From CSV", "_UNK")}
    write_tables(tmp_path, {LOOKUP.name: [(1, "A", "From Parquet", "=")]})
    assert get_register_types(spark, tmp_path) == {"A": ("From Parquet", "_EQ")}


def test_corrupt_parquet_lookup_raises_without_csv_fallback(spark, tmp_path):
    (tmp_path / "constraint_lookup.csv").write_text("GENCONID,LIMITTYPE\nA,Thermal\n")
    # Corrupted on purpose for this test.
    (tmp_path / "constraint_lookup.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="(?i)footer"):
        get_register_types(spark, tmp_path)


def test_missing_limittype_column_falls_back_to_constrainttype(spark, tmp_path):
    (tmp_path / "constraint_lookup.csv").write_text(
        "GENCONID,CONSTRAINTTYPE\nA,<=\nB,<= \nC,\n"
    )
    expected = {"A": ("<=", "_LE"), "B": ("<= ", "_UNK"), "C": (None, "_UNK")}
    assert get_register_types(spark, tmp_path) == expected


def test_lookup_requires_limittype_or_constrainttype(spark, tmp_path):
    (tmp_path / "constraint_lookup.csv").write_text("GENCONID,NOTE\nA,x\n")
    with pytest.raises(InputError, match="limittype or a constrainttype"):
        get_register_types(spark, tmp_path)


def test_csv_round_trip_preserves_lookup_strings(spark, tmp_path):
    texts = [
        " a ",
        'q"q',
        "a,b",
        "back\\",
        "#1",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "Δ",
        "null",
        '"',
        " ",
    ]
    rows = [(i, text, text, text) for i, text in enumerate(texts)]
    lookup_df = create_local_dataframe(
        spark, [*rows, (-1, "", None, "")], LOOKUP.schema
    ).coalesce(1)
    write_csv(lookup_df, str(tmp_path), "constraint_lookup.csv")
    assert sorted(load(spark, str(tmp_path), LOOKUP).collect()) == [
        (-1, None, None, None),
        *rows,
    ]
