"""Store token IDs in flat binary files that a training data loader can memory-map.

A folder contains parts in ascending key order and a ``manifest.json`` that lists them, written once
all parts are complete. Each part consists of three files:

- ``<name>.bin``: the documents' token IDs, as little-endian uint16, or uint32 if needed;
- ``<name>.idx``: the start offset of each document and the end offset of the last, as uint64;
- ``<name>.keys``: the document keys, as Parquet.

Tasks write their parts independently. A part's offset in the global token stream is the prefix sum
of the part sizes, so only one row per part is collected to the driver.
"""

import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import accumulate, chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from spotband.functions.values import as_column
from spotband.llm import task_files
from spotband.llm.batches import (
    ID_COLUMN,
    TEXT_COLUMN,
    Batches,
    Columns,
    map_batches,
    chunk_by_size,
    slice_batches,
    sanitize_utf8,
)
from spotband.llm.text_encoder import TextEncoder
from spotband.sources import files

MANIFEST_FILE = "manifest.json"
OFFSET_TYPE = "<u8"
ENCODE_BATCH_BYTES = 8 << 20
TOKENS_PER_BATCH = 1 << 18


class Part(NamedTuple):
    """Metadata for one task's output; ``base`` is the total token count of all preceding parts."""

    name: str
    n_docs: int
    n_tokens: int
    base: int


@dataclass(frozen=True)
class Manifest:
    """Dataset metadata: the token NumPy dtype, end-of-document ID, key column and list of parts."""

    token_type: str
    end_id: int
    key: str
    key_type: str
    parts: list[Part]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Read the manifest from a committed output folder."""
        content = files.read_json(spark, f"{folder}/{MANIFEST_FILE}")
        return cls(**content | {"parts": [Part(**part) for part in content["parts"]]})

    def publish(self, spark: SparkSession, folder: str) -> None:
        """Write the manifest, marking the output folder as committed."""
        content = asdict(self) | {"parts": [part._asdict() for part in self.parts]}
        files.publish_json(spark, f"{folder}/{MANIFEST_FILE}", content)


class PartReader:
    """Zero-copy random access to the documents in one part. Does not require Spark."""

    def __init__(self, folder_uri: str, name: str, token_type: str):
        self.token_type = np.dtype(token_type)
        self.tokens = task_files.open_file(f"{folder_uri}/{name}.bin")
        index_file = task_files.open_file(f"{folder_uri}/{name}.idx")
        self.offsets = np.frombuffer(index_file.read_buffer(), OFFSET_TYPE)
        self.keys = pq.ParquetFile(
            task_files.open_file(f"{folder_uri}/{name}.keys")
        ).read()[0]

    def ids(self, start_doc: int, stop_doc: int) -> np.ndarray:
        """Return the token IDs of the documents in the range ``[start_doc, stop_doc)``."""
        start, end = (
            int(self.offsets[i]) * self.token_type.itemsize
            for i in (start_doc, stop_doc)
        )
        self.tokens.seek(start)
        return np.frombuffer(self.tokens.read_buffer(end - start), self.token_type)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    key: str = ID_COLUMN,
    text: str = TEXT_COLUMN,
) -> Manifest:
    """Encode each text with a ``tokenizers`` file, append ``end_id``, and write the IDs in key order.

    No special tokens are added. A null or empty text produces only ``end_id``. Null keys sort first,
    ties are broken by text hash, and duplicate rows are kept. Each non-empty shuffle partition
    produces one part. A committed folder is never overwritten, but an interrupted write can be retried.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds token files")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    max_token_id = max(
        end_id, *Tokenizer.from_str(definition.value).get_vocab().values()
    )
    token_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    uri = task_files.prepare_folder(spark, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        slices = slice_batches(batches, 1, ENCODE_BATCH_BYTES)
        if first_slice := next(slices, None):
            encoder = _get_encoder(definition.value, token_type, end_id)
            name = task_files.unique_attempt_name()
            n_docs, n_tokens = _write_part(
                f"{uri}/{name}", chain([first_slice], slices), encoder
            )
            yield [name], [n_docs], [n_tokens]

    input_df = docs.select(
        as_column(key).alias("key"), sanitize_utf8(text).alias(TEXT_COLUMN)
    )
    sort_cols = ["key", xxhash64(TEXT_COLUMN)]
    sorted_df = input_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    part_stats_df = map_batches(
        sorted_df, write_partition, "name string, n_docs bigint, n_tokens bigint"
    )
    part_stats = sorted(part_stats_df.collect())
    base_offsets = accumulate((row.n_tokens for row in part_stats), initial=0)
    parts = [
        Part(*row, base) for row, base in zip(part_stats, base_offsets, strict=False)
    ]
    manifest = Manifest(token_type, end_id, key, input_df.dtypes[0][1], parts)
    manifest.publish(spark, folder)
    return manifest


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: its key, ``start`` offset in the token stream, ``n_tokens``,
    ``ids_crc32`` (over little-endian 32-bit IDs, regardless of stored width) and, optionally, ``ids``.
    """
    manifest = Manifest.load(spark, folder)
    uri = files.resolve_uri(spark, folder)
    parts = spark.sparkContext.broadcast(manifest.parts)
    token_type = manifest.token_type

    def read_parts(batches: Batches) -> Iterator[Columns]:
        for part_index in chain.from_iterable(
            batch.column(0).to_pylist() for batch in batches
        ):
            part = parts.value[part_index]
            for *columns, ids in _read_part(
                PartReader(uri, part.name, token_type), part.base
            ):
                yield [*columns, ids] if with_ids else columns

    schema = f"key {manifest.key_type}, start bigint, n_tokens bigint, ids_crc32 bigint"
    part_indices_df = spark.range(
        len(manifest.parts), numPartitions=max(1, len(manifest.parts))
    )
    docs_df = map_batches(
        part_indices_df,
        read_parts,
        f"{schema}, ids array<bigint>" if with_ids else schema,
    )
    return docs_df.withColumnRenamed("key", manifest.key)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, token_type: str, end_id: int) -> TextEncoder:
    """Return one encoder per Python worker so that its word cache is reused across tasks."""
    return TextEncoder(definition, token_type, end_id)


def _write_part(
    path_prefix: str,
    slices: Iterator[tuple[pa.RecordBatch, pa.StringArray]],
    encoder: TextEncoder,
) -> tuple[int, int]:
    keys, n_tokens = [], 0
    with task_files.create(f"{path_prefix}.bin") as token_file, task_files.create(
        f"{path_prefix}.idx"
    ) as index_file:
        index_file.write(np.zeros(1, OFFSET_TYPE))
        for batch, texts in slices:
            byte_counts = [
                token_file.write(ids.as_buffer()) for ids in encoder.encode(texts)
            ]
            end_offsets = (
                n_tokens + np.cumsum(byte_counts) // encoder.token_type.itemsize
            )
            index_file.write(end_offsets.astype(OFFSET_TYPE))
            # Copy the keys, because a view would keep the batch's texts in memory.
            keys.append(pa.concat_arrays([batch.column(0)]))
            n_tokens = int(end_offsets[-1])
    with task_files.create(f"{path_prefix}.keys") as keys_file:
        pq.write_table(pa.table({"key": pa.chunked_array(keys)}), keys_file)
    return sum(map(len, keys)), n_tokens


def _read_part(reader: PartReader, base_offset: int) -> Iterator[Columns]:
    offsets = reader.offsets.astype(np.int64)
    for first, stop in chunk_by_size(np.diff(offsets), TOKENS_PER_BATCH):
        ids, batch_offsets = (
            reader.ids(first, stop).astype("<u4"),
            offsets[first : stop + 1] - offsets[first],
        )
        yield (
            reader.keys[first:stop].combine_chunks(),
            base_offset + offsets[first:stop],
            np.diff(batch_offsets),
            [zlib.crc32(ids[start:end]) for start, end in pairwise(batch_offsets)],
            pa.ListArray.from_arrays(batch_offsets, ids),
        )
