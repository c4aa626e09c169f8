"""Small synthetic market datasets for tests. Rows are tuples in schema column order."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spotband.sources.tables import FORECASTS, LINES, LOOKUP, PRICES, RECORDS, SUMMARIES

NAN = float("nan")
TABLES = {
    table.name: table
    for table in (PRICES, SUMMARIES, RECORDS, LOOKUP, LINES, FORECASTS)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(
    folder: Path, rows_by_table: dict[str, list[tuple]], part: str = "part"
) -> str:
    """Write one Parquet part file to each table's directory and return the root path."""
    for name, rows in rows_by_table.items():
        table = TABLES[name]
        schema = pa.schema(
            [
                (column, ARROW_TYPES[data_type])
                for column, data_type in table.columns.items()
            ]
        )
        path = Path(table.path_in(str(folder)))
        path.mkdir(parents=True, exist_ok=True)
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{part}.parquet")
    return str(folder)


def add_sequence_numbers(rows: list[tuple]) -> list[tuple]:
    """Prepend an increasing, non-contiguous arrival sequence number to each row."""
    return [(3 * i + 1, *row) for i, row in enumerate(rows)]


def interval_timestamp(interval: int) -> datetime:
    """Return the timestamp of a five-minute interval. Friday rolls over to Saturday at interval 4."""
    return datetime(2024, 1, 5, 23, 40) + timedelta(minutes=5 * interval)


def make_example_rows() -> dict[str, list[tuple]]:
    """Build eight intervals for one region, few enough to verify by hand. The sixth has no summary."""
    prices = [50.0, 300.0, 117.0, None, -40.0, 80.0, 116.99, 900.0]
    statuses = [
        "FIRM",
        "FIRM",
        "INTERVENTION",
        "NOT FIRM",
        None,
        "FIRM",
        "FIRM",
        "FIRM",
    ]
    records_by_interval = {
        0: [("A", -5), ("A", 2), ("B_RAMP", 1)],
        1: [("f_ramp", 7), ("C_RAMP", -7), ("#X1", -100)],
        2: [("X2", 10), ("X_FCAS", 3), ("FX", 0)],
        4: [("D", 20), ("X3", None), ("X5", 5)],
        5: [("X2", 30), ("X5", 1), ("X6", 2), ("X7", 3), ("X8", 4)],
        6: [("X2", -40)],
        7: [("X4", 1000)],
    }
    lookup_rows = [
        ("A", "Thermal", "<="),
        ("A", "Voltage Stability", ">="),
        ("B_RAMP", None, "=>"),
        ("C_RAMP", "Thermal", "="),
        ("D", "Other", "<"),
    ]
    return {
        PRICES.name: add_sequence_numbers(
            [("R1", interval_timestamp(t), prices[t], statuses[t]) for t in range(8)]
        ),
        SUMMARIES.name: add_sequence_numbers(
            [("R1", interval_timestamp(t), 100 + t, 1, 2) for t in range(8) if t != 5]
        ),
        RECORDS.name: [
            ("R1", interval_timestamp(t), *record)
            for t, records in records_by_interval.items()
            for record in records
        ],
        LOOKUP.name: add_sequence_numbers(lookup_rows),
    }


def make_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, NaN, duplicates, ties, skewed keys, long gaps and unusual strings."""
    rng = random.Random(seed)
    choice = rng.choice
    # The first range spans a New York DST transition; the last follows a 40-day gap in the data.
    starts = [
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 11, 23),
        datetime(2024, 4, 21, 23),
    ]
    times = [start + timedelta(minutes=5 * i) for start in starts for i in range(22)]
    times += [
        times[3] + timedelta(microseconds=1),
        times[-1] + timedelta(seconds=300.5),
        None,
    ]
    regions = [
        "AAA1",
        "AAA1",
        "AAA1",
        "BBB1",
        "BBB1",
        "aaa1",
        "AAA1 ",
        "",
        "a/b=ü",
        None,
    ]

    def random_key(hot_key_fraction: float = 0.0) -> tuple:
        return (
            ("AAA1", times[10])
            if rng.random() < hot_key_fraction
            else (choice(regions), choice(times))
        )

    def random_number(*edge_values: float) -> float | None:
        return choice(
            [
                None,
                NAN,
                0.0,
                -0.0,
                *edge_values,
                *(rng.randint(-400, 900) / 4 for _ in "abc"),
            ]
        )

    ids = [
        "F_1",
        "f_2",
        "FX",
        "x_fcas_ramp",
        "Ramp3",
        "Other",
        "A",
        "a",
        "A ",
        "",
        "B.c",
        "`q`",
    ]
    ids += ["～", "\U0001f50c", "N,1", *(f"U{i}" for i in range(25)), None]
    types = [
        "Ramp Rate",
        "Line.Heat",
        "line.heat",
        "Other",
        "",
        "Δ`V",
        "\U0001f50c",
        "～",
        None,
    ]
    operators = ["<=", ">=", "=>", "=", "<", "<= ", "", None]
    statuses = ["FIRM", "INTERVENTION", "firm", "FIRM ", "", None]
    boundary_prices = (-70.0, 50.0, 100.0, 117.0, 300.0, 300.0, 320.0, 5000.0)
    lookup_rows = [
        (choice(ids[:20]), choice(types), choice(operators)) for _ in range(12)
    ]
    lookup_rows += [
        (f"U{i}", constraint_type, choice(operators))
        for i, constraint_type in enumerate(types)
    ]
    lookup_rows += [(None, "Orphan", "="), ("unused", "Unused", "="), lookup_rows[-1]]

    def random_probabilities() -> list | None:
        size = choice([3, 3, 3, 6, 6, 6, 0, 2])
        values = [
            choice([0.0, 0.1, 0.15, 0.35, 0.35, 0.7, 1.0, rng.random()])
            for _ in range(size)
        ]
        return choice(
            [values] * 9 + [None, [choice([None, NAN, 35.0, -0.1]), *values[1:]]]
        )

    models = ["oak", "Oak", "elm", "～", "\U0001f50c"]
    return {
        PRICES.name: add_sequence_numbers(
            [
                (*random_key(0.2), random_number(*boundary_prices), choice(statuses))
                for _ in range(500)
            ]
        ),
        SUMMARIES.name: add_sequence_numbers(
            [
                (*random_key(0.004), random_number(), random_number(), random_number())
                for _ in range(450)
            ]
        ),
        RECORDS.name: [
            (*random_key(0.3), choice(ids), random_number(3e7, -3e7, 1.5))
            for _ in range(2500)
        ],
        LOOKUP.name: add_sequence_numbers(lookup_rows),
        LINES.name: add_sequence_numbers(
            [_make_extract_line(rng, times[:8] + times[50:54]) for _ in range(900)]
        ),
        FORECASTS.name: add_sequence_numbers(
            [
                (choice(models), *random_key(0.3), random_probabilities())
                for _ in range(1500)
            ]
        ),
    }


def _make_extract_line(rng: random.Random, times: list[datetime]) -> tuple:
    """Generate a ``(file name, feed, region, CSV line)`` row. Many lines are deliberately malformed."""
    choice = rng.choice

    def sample_value(valid: list[str], invalid: list[str]) -> str:
        return choice(valid if rng.random() < 0.88 else invalid)

    def random_number() -> str:
        valid = [
            "",
            '""',
            "NaN",
            "-4.25",
            "+3",
            "1.25e2",
            "5.",
            ".5",
            '"300"',
            "2E-1",
            "117",
        ]
        invalid = [
            "#ERR",
            " 1",
            "1 ",
            '"1,204.5"',
            "1e999",
            "Infinity",
            "nan",
            "1d",
            "-",
        ]
        return sample_value(valid, invalid)

    timestamp = choice(times)
    time_str = sample_value(
        [f"{timestamp:%Y-%m-%d %H:%M:%S}", f'"{timestamp:%Y/%m/%d %H:%M:%S}"'],
        [
            "",
            "pending",
            "2024-02-30 10:05:00",
            "2024-01/05 10:05:00",
            "2024-1-5 10:05:00",
        ],
    )
    region = sample_value(["CSV1", "CSV1", '"CSV2"', "csv1 "], ["", '""'])
    feed = choice(["price", "summary", "constraint"] * 6 + ["weather"])
    fields = {
        "price": [
            time_str,
            region,
            random_number(),
            *choice([[], ["FIRM"], [""], ['"NOT, FIRM"']]),
        ],
        "summary": [
            time_str,
            region,
            random_number(),
            random_number(),
            random_number(),
        ],
        "constraint": [
            time_str,
            choice(["U0", "U1", "U2", "F_1", '"N,1"', '"a ""b"""', ""]),
            random_number(),
        ],
        "weather": [time_str, region, random_number()],
    }[feed]
    line = sample_value(
        [",".join(fields)],
        ["", "SETTLEMENTDATE,X", time_str, ",".join([*fields, "", ""])],
    )
    file_region = choice(["CSV1", "CSV2"])
    return f"{file_region}_{feed}_00{choice([1, 2])}.csv", feed, file_region, line


def export_csv(tables_dir: str, folder: Path) -> Path:
    """Export the extract lines (one directory per feed) and the lookup table as CSV files."""
    lines = pq.read_table(LINES.path_in(tables_dir)).to_pandas().sort_values("line_seq")
    for (feed, file_name), file_lines in lines.groupby(["feed", "file_name"]):
        (folder / feed).mkdir(exist_ok=True)
        (folder / feed / file_name).write_text(
            "".join(f"{line}\n" for line in file_lines["line"])
        )
    pq.read_table(LOOKUP.path_in(tables_dir)).to_pandas().to_csv(
        folder / "lookup.csv", index=False
    )
    return folder


def split_into_deliveries(
    rows_by_table: dict[str, list[tuple]],
) -> list[dict[str, list[tuple]]]:
    """Split :func:`make_edge_case_rows` into three out-of-order deliveries: mostly the latest dates,
    then mostly the earliest, then the day in between. The first includes the full lookup table.
    """
    rng = random.Random(5)

    def assign_delivery(name: str, row: tuple) -> int:
        day = next((value.day for value in row if isinstance(value, datetime)), None)
        if name == LOOKUP.name:
            return 0
        if day is None:
            return rng.randrange(3)
        return 2 if day == 12 else int((day < 12) == (rng.random() < 0.8))

    deliveries = [{name: [] for name in rows_by_table} for _ in range(3)]
    for name, rows in rows_by_table.items():
        for row in rows:
            deliveries[assign_delivery(name, row)][name].append(row)
    return deliveries
