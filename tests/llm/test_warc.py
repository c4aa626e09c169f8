import gzip
import hashlib
import json
import zlib

import pytest

from spotband.llm import warc
from spotband.llm.warc_records import format_record
from spotband.operators import joins
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table, add_extra_columns

PAGE = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n".ljust(99, "x")
# The second URL is deliberately malformed to test header escaping.
PAGES = [
    (7, "https://example.org/a", PAGE),
    (3, "https://example.org/b\r\nWARC-Type: x", PAGE),
    (None, None, PAGE),
    (7, "https://example.org/a", PAGE),
    (10, "", PAGE[:-1]),
    (11, "https://example.org/ü", PAGE[:-1]),
    (12, None, None),
    (13, "https://example.org/long", random_text(300_000, seed=1)),
]
RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: folded\r\n line\r\ncontent-length: 0\r\n\r\n\r\n\r\n",
    format_record({"WARC-Type": "resource"}, bytes(range(256)) * 9000),
    format_record({"WARC-Type": "metadata"}, b"\r\n\r\nWARC/1.1\r\n"),
]


def pages(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(warc.GZIP_WBITS)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_round_trips_pages_with_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    pages_df = add_extra_columns(pages(spark, PAGES), "digest", "original")
    archives = warc.write_archives(
        pages_df, str(tmp_path / "whole"), archive_bytes=1500
    )
    records_df = warc.read_records(
        warc.normalise_archives(archives, str(tmp_path / "split"))
    ).cache()

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == PAGE and page_id != 3
        record_values = (
            ("revisit", 3, None) if is_revisit else ("response", None, html or "")
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_values,
        )

    actual = warc.extract_pages(records_df).drop("url").collect()
    assert_same_rows(
        actual, [make_expected_row(page_id, html) for page_id, _, html in PAGES]
    )
    headers_by_id = {
        row.fields.get("page-id"): row.fields
        for row in records_df.select("fields").collect()
    }
    assert headers_by_id["7"]["warc-refers-to"] == headers_by_id["3"]["warc-record-id"]
    assert (
        headers_by_id["3"]["warc-target-uri"]
        == "https://example.org/b%0D%0AWARC-Type:%20x"
    )
    member_counts = [
        len(list(iter_gzip_members(file.read_bytes())))
        for file in tmp_path.glob("whole/*.warc.gz")
    ]
    assert len(member_counts) > 2 and set(member_counts) == {1}


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    input_dir = tmp_path / "some files"
    uncompressed = b"".join(RECORDS)
    input_dir.mkdir()
    (input_dir / "whole.warc.gz").write_bytes(gzip.compress(uncompressed))
    (input_dir / "cut anywhere.warc.gz").write_bytes(
        gzip.compress(uncompressed[:50]) + gzip.compress(uncompressed[50:])
    )
    (input_dir / "plain.warc").write_bytes(uncompressed)
    index_df = warc.normalise_archives(
        warc.find_archives(spark, str(input_dir)), str(tmp_path / "out")
    )
    assert index_df.count() == 3 * len(RECORDS)
    for file in tmp_path.glob("out/*.warc.gz"):
        data, index_lines = (
            file.read_bytes(),
            file.with_suffix(".gz.idx").read_text().splitlines(),
        )
        members = [
            data[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index_lines)
        ]
        assert (
            list(iter_gzip_members(data)) == [*map(gzip.decompress, members)] == RECORDS
        )
    warcinfo_rows = warc.read_records(
        index_df.filter("record_type = 'warcinfo'")
    ).collect()
    contents = [(row.fields["note"], row.http, row.payload) for row in warcinfo_rows]
    assert contents == [("folded line", None, b"")] * 3


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Truncate the archive to simulate corruption.
    (tmp_path / "short.warc.gz").write_bytes(gzip.compress(RECORDS[1])[:-40])
    with pytest.raises(Exception, match="short.warc.gz is damaged"):
        warc.normalise_archives(
            warc.find_archives(spark, str(tmp_path)), str(tmp_path / "out")
        )


def test_handles_empty_input(spark, tmp_path):
    archives = warc.write_archives(pages(spark, []), str(tmp_path / "whole"))
    assert (
        warc.read_records(
            warc.normalise_archives(archives, str(tmp_path / "split"))
        ).collect()
        == []
    )


def test_batches_are_limited_by_payload_size_and_record_count():
    large = [(bytes(warc.PAYLOAD_BYTES_PER_BATCH // 2),)] * 4
    small = [(b"",)] * (warc.RECORDS_PER_BATCH + 1)
    batches = list(warc._batch_records(iter(large + small)))
    assert [len(batch) for batch in batches] == [2, 2, warc.RECORDS_PER_BATCH, 1]
    assert sum(batches, []) == large + small
