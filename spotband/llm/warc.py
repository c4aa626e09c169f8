"""Write pages to WARC archives, make whole-file gzip archives seekable, and read records by index.

An archive stored as a single gzip stream is not splittable: one task must read it from the start.
Normalisation incurs that cost once. It streams each file in constant memory, rewrites every record
as a separate gzip member, and writes an index of the member offsets. Records can then be fetched
individually, and any number of tasks can read the same archive in parallel.
"""

import gzip
import hashlib
import io
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    nullif,
    octet_length,
    sha2,
    struct,
    substring_index,
    when,
)

from spotband.llm import task_files
from spotband.llm.batches import (
    Batches,
    Columns,
    map_batches,
    slice_batches,
    to_utf8_bytes,
    sanitize_utf8,
)
from spotband.llm.warc_records import (
    TERMINATOR,
    WarcError,
    format_header,
    format_record,
    parse_fields,
    read_block,
    read_header,
)
from spotband.operators.joins import fits_broadcast, join_salted
from spotband.session import checkpoint
from spotband.sources.sinks import write_parquet

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20
RECORDS_PER_BATCH = 256
PAYLOAD_BYTES_PER_BATCH = 8 << 20
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, url string"
RECORD_SCHEMA = (
    "archive string, offset bigint, fields map<string, string>, http map<string, string>,"
    " payload binary"
)


class IndexEntry(NamedTuple):
    """The location of a record's gzip member, along with the record's type, ID and URL."""

    archive: str
    offset: int
    length: int
    record_type: str | None
    record_id: str | None
    url: str | None


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to whole-file gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest ID become
    response records and the rest become revisit records. Duplicate rows therefore produce duplicate
    records, and a page with a null ID is a revisit if a page with the same payload has an ID. Null
    HTML becomes an empty payload and a null URL becomes ``about:blank``; spaces and control characters
    in URLs are percent-encoded. Output rolls over to a new archive after ``archive_bytes`` of records.
    Returns a DataFrame of ``archive`` paths, which is also saved as the ``archives`` table.
    """
    uri = task_files.prepare_folder(pages.sparkSession, folder)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Iterator[Columns]:
        records = (
            _format_page_record(*page, date)
            for batch, texts in slice_batches(batches, 3)
            for page in zip(
                *(batch[i].to_pylist() for i in range(3)),
                to_utf8_bytes(texts),
                strict=True,
            )
        )
        for first_record in records:
            archive = f"{uri}/{task_files.unique_attempt_name()}.warc.gz"
            with (
                task_files.create(archive) as file,
                gzip.GzipFile("", "wb", compression_level, file) as stream,
            ):
                bytes_written = stream.write(first_record)
                while bytes_written < archive_bytes and (record := next(records, None)):
                    bytes_written += stream.write(record)
            yield [[archive]]

    marked_df = _mark_duplicate_payloads(pages, min_revisit_bytes).select(
        "page_id", "original", "url", "html"
    )
    return write_parquet(
        map_batches(marked_df, write_partition, "archive string"), folder, "archives"
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``*.warc`` and ``*.warc.gz`` files in a folder as an ``archive`` column."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    return files_df.select(col("_metadata.file_path").alias("archive"))


def normalise_archives(
    archives: DataFrame, folder: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite each ``archive`` with one gzip member per record, and return the index of all records.

    Input may be single-member gzip, multi-member gzip or uncompressed. Headers and blocks are preserved
    byte for byte. Each output file gets an ``.idx`` sidecar with one JSON line per record, and the full
    index is saved as the ``index`` table. A corrupt archive fails the job with an error that names it.
    """
    uri = task_files.prepare_folder(archives.sparkSession, folder)

    def rewrite_archives(batches: Batches) -> Iterator[Columns]:
        for source in chain.from_iterable(
            batch.column(0).to_pylist() for batch in batches
        ):
            entries = _rewrite_archive(
                source,
                f"{uri}/{task_files.unique_attempt_name()}.warc.gz",
                compression_level,
            )
            try:
                yield from (
                    zip(*rows, strict=True)
                    for rows in batched(entries, RECORDS_PER_BATCH)
                )
            except (WarcError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise WarcError(f"{source} is damaged: {error}") from error

    partitioned_df = archives.select("archive").repartitionByRange(
        max(1, archives.count()), "archive"
    )
    return write_parquet(
        map_batches(partitioned_df, rewrite_archives, INDEX_SCHEMA), folder, "index"
    )


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the records for any subset of an index, with about ``split_bytes`` compressed per task.

    ``fields`` contains the WARC headers and ``http`` the HTTP headers (null if the block is not an HTTP
    message), both keyed by lowercase name. ``payload`` is the rest of the block, exactly as transferred.
    Each task buffers a few megabytes of payloads at a time, plus one record.
    """
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        math.ceil(total_bytes / split_bytes),
        index.sparkSession.sparkContext.defaultParallelism,
    )

    def fetch_records(batches: Batches) -> Iterator[Columns]:
        locations = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for archive, members in groupby(locations, itemgetter(0)):
            with task_files.open_file(archive) as file:
                records = (
                    (archive, offset, *_parse_record(file.read_at(size, offset)))
                    for _, offset, size in members
                )
                yield from (zip(*rows, strict=True) for rows in _batch_records(records))

    locations_df = index.select("archive", "offset", "length").repartitionByRange(
        n_partitions, "archive", "offset"
    )
    return map_batches(
        locations_df.sortWithinPartitions("archive", "offset"),
        fetch_records,
        RECORD_SCHEMA,
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Extract pages from records written by :func:`write_archives`; ``html`` is null for revisits.

    For a response, ``payload_bytes`` and ``payload_digest`` (SHA-256) are computed from the payload.
    For a revisit, they are read from the headers and describe the page identified by ``refers_to``.
    """
    fields = col("fields")
    is_response = col("fields")["warc-type"] == "response"
    declared_size = col("http")["content-length"].cast("bigint")
    declared_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["page-id"].cast("bigint").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(declared_size)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("bigint").alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        when(is_response, col("payload").cast("string")).alias("html"),
    )


def _mark_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page ID to duplicates. Payloads are shuffled only if many are duplicated."""
    pages = pages.select(
        col("page_id").cast("bigint"),
        *(sanitize_utf8(name).alias(name) for name in ("url", "html")),
    ).withColumn("digest", when(octet_length("html") >= min_bytes, sha2("html", 256)))
    digest_counts_df = pages.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("digest").alias("n")
    )
    originals_df = checkpoint(digest_counts_df.filter("n > 1").drop("n"))
    if fits_broadcast(originals_df):
        marked_df = pages.join(broadcast(originals_df), "digest", "left")
    else:
        marked_df = join_salted(
            pages, originals_df, ["digest"], "left", struct("page_id", "url")
        )
    return marked_df.withColumn("original", nullif("original", "page_id"))


def _format_page_record(
    page_id: int | None,
    original_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
) -> bytes:
    digest = hashlib.sha256(payload).hexdigest()
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            url if page_id is None else page_id, digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            "[\x00-\x20\x7f]", lambda match: quote(match[0]), url or DEFAULT_URL
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(original_id, digest, date) if is_revisit else None
        ),
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return format_record(
        fields,
        format_header("HTTP/1.1 200 OK", http_headers)
        + (b"" if is_revisit else payload),
    )


def _make_record_id(page_key: object, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {digest} {date}').urn}>"


def _rewrite_archive(
    source: str, target: str, compression_level: int
) -> Iterator[IndexEntry]:
    with (
        task_files.open_file(source) as source_file,
        task_files.create(target) as target_file,
        task_files.create(f"{target}.idx") as index_file,
    ):
        is_gzip = source_file.read(len(GZIP_MAGIC)) == GZIP_MAGIC
        source_file.seek(0)
        stream = (
            gzip.GzipFile("", "rb", fileobj=source_file)
            if is_gzip
            else io.BufferedReader(source_file)
        )
        offset = 0
        while header := read_header(stream):
            compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
            chunks = chain([header.raw], read_block(stream, header), [TERMINATOR])
            length = sum(
                target_file.write(compressor.compress(chunk)) for chunk in chunks
            )
            length += target_file.write(compressor.flush())
            header_values = map(
                header.fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
            )
            entry = IndexEntry(target, offset, length, *header_values)
            index_row = entry._asdict() | {"archive": target.rpartition("/")[2]}
            index_file.write(json.dumps(index_row).encode() + b"\n")
            yield entry
            offset += length


def _batch_records(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Batch records by count and payload (last field) size, which is known only after decompression."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record[-1])
        if len(batch) == RECORDS_PER_BATCH or batch_bytes >= PAYLOAD_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _parse_record(
    gzip_member: bytes,
) -> tuple[dict[str, str], dict[str, str] | None, bytes]:
    stream = io.BytesIO(zlib.decompress(gzip_member, GZIP_WBITS))
    header = read_header(stream)
    block = b"".join(read_block(stream, header))
    if not header.fields.get("content-type", "").startswith("application/http"):
        return header.fields, None, block
    http_header, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return header.fields, parse_fields(http_header), b"".join(payload)
