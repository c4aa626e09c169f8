"""Count the tokens in a corpus and sum token log probabilities per document.

A model's token table grows with the corpus, so it is never broadcast, and exploding to one row per
token occurrence would be far larger than the text. Instead, documents are serialised into small
compressed batches, which are hash-partitioned into blocks. Each block's distinct tokens are joined to
the token table, and the matches are cogrouped with the block's texts. Even the most frequent token
has only one row per block, which avoids join key skew.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from spotband.functions.values import as_column
from spotband.llm.batches import (
    ID_COLUMN,
    ROW_OVERHEAD_BYTES,
    TEXT_COLUMN,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    sanitize_utf8,
)
from spotband.session import checkpoint

BLOCK_BYTES = 64 << 20
IPC_COMPRESSION = "zstd"
# Tokenize texts in slices that fit in the CPU cache, but hash the tokens in much larger chunks.
TOKENIZE_BATCH_BYTES = 64 << 10
HASH_BATCH_SIZE = 1_500_000
# A task flushes its partial counts once they exceed this many distinct tokens.
COUNT_BATCH_SIZE = 1_000_000
SCORE_FIELDS = ["n_tokens", "n_listed", "log10_p"]


class TokenizerSpec(NamedTuple):
    """A function that splits each text into at least one token, and the tokens' Spark data type."""

    split: Callable[[pa.StringArray], pa.ListArray]
    data_type: str


class TokenTable(NamedTuple):
    """A lookup table of distinct ``token`` and ``log10_p`` rows, with an out-of-vocabulary default."""

    tokens: TokenizerSpec
    rows: DataFrame
    unlisted: float = 0.0


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerSpec, text: str = TEXT_COLUMN
) -> DataFrame:
    """Return each distinct ``token`` and its count ``n``, pre-aggregating before the shuffle."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        for counts in _partial_counts(batches, tokenizer, COUNT_BATCH_SIZE):
            yield from (batch.columns for batch in counts.to_batches(1 << 16))

    schema = f"token {tokenizer.data_type}, n bigint"
    partial_counts_df = map_batches(
        docs.select(sanitize_utf8(text)), count_partition, schema
    )
    return partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))


def score_documents(
    docs: DataFrame,
    tables: Mapping[str, TokenTable],
    key: str = ID_COLUMN,
    text: str = TEXT_COLUMN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per input row, with its key and a score struct named after each table.

    Each struct contains ``n_tokens``, ``n_listed`` (tokens found in the table) and ``log10_p`` (summed
    over all tokens). The texts are shuffled only once, regardless of the number of tables.
    """
    input_df = docs.select(
        sanitize_utf8(text).alias(TEXT_COLUMN), as_column(key).alias("key")
    )
    serialized_df = map_batches(input_df, _pack_parcels, "parcel binary, size bigint")
    serialized_df = checkpoint(
        serialized_df.withColumn("number", monotonically_increasing_id())
    )
    total_bytes = serialized_df.agg(F.sum("size")).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_df = serialized_df.select(
        pmod(xxhash64("number"), lit(n_blocks)).alias("block"), "parcel"
    )
    blocks = blocks_df.groupBy("block")
    token_probs_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _lookup_block_tokens(blocks, table, f"token_{i}")
            for i, table in enumerate(tables.values())
        ),
    )
    scoring_params = {
        name: (table.tokens, table.unlisted) for name, table in tables.items()
    }

    def score_block(block: pa.Table, token_probs: pa.Table) -> pa.Table:
        scores = {
            name: _score_block(
                block, token_probs.select([f"token_{i}", "log10_p"]), *params
            )
            for i, (name, params) in enumerate(scoring_params.items())
        }
        keys = [
            pa.concat_arrays([batch.column(1)]) for batch in _deserialize_batches(block)
        ]
        return pa.table({"key": pa.concat_arrays(keys), **scores})

    score_type = "struct<n_tokens: bigint, n_listed: bigint, log10_p: double>"
    schema = ", ".join(
        [
            f"key {dict(input_df.dtypes)['key']}",
            *(f"{name} {score_type}" for name in tables),
        ]
    )
    scored_df = blocks.cogroup(token_probs_df.groupBy("block")).applyInArrow(
        score_block, schema
    )
    return scored_df.withColumnRenamed("key", key)


def _pack_parcels(batches: Batches) -> Iterator[Columns]:
    """Yield each batch slice as a compressed Arrow IPC stream, along with its uncompressed size."""
    options = pa.ipc.IpcWriteOptions(compression=IPC_COMPRESSION, use_threads=False)
    for batch, _ in slice_batches(batches, 0):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write(batch)
        yield [sink.getvalue().to_pybytes()], [
            batch.nbytes + ROW_OVERHEAD_BYTES * len(batch)
        ]


def _deserialize_batches(block: pa.Table) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for serialized_batch in block["parcel"]:
        yield from pa.ipc.open_stream(serialized_batch.as_buffer(), options=options)


def _lookup_block_tokens(
    blocks: GroupedData, table: TokenTable, token_col: str
) -> DataFrame:
    """Join each block's distinct tokens to the token table, returning one row per block and match."""
    tokenizer = table.tokens

    def get_distinct_tokens(block: pa.Table) -> pa.Table:
        [counts] = _partial_counts(
            _deserialize_batches(block), tokenizer, at_once=math.inf
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(counts)),
                "token": counts["token"],
            }
        )

    block_tokens_df = blocks.applyInArrow(
        get_distinct_tokens, f"block bigint, token {tokenizer.data_type}"
    )
    return block_tokens_df.join(table.rows, "token").withColumnRenamed(
        "token", token_col
    )


def _iter_token_chunks(
    batches: Batches, tokenizer: TokenizerSpec
) -> Iterator[pa.ChunkedArray]:
    """Tokenize the first column and yield the token lists in chunks with a bounded token count."""
    token_arrays, n_tokens = [], 0
    for _, texts in slice_batches(batches, 0, TOKENIZE_BATCH_BYTES):
        token_arrays.append(tokenizer.split(texts))
        if (n_tokens := n_tokens + len(token_arrays[-1].values)) >= HASH_BATCH_SIZE:
            yield pa.chunked_array(token_arrays)
            token_arrays, n_tokens = [], 0
            # The allocator would otherwise retain the hash table memory of several chunks.
            pa.default_memory_pool().release_unused()
    if token_arrays:
        yield pa.chunked_array(token_arrays)


def _partial_counts(
    batches: Batches, tokenizer: TokenizerSpec, at_once: float
) -> Iterator[pa.Table]:
    running_counts = None
    for chunk in _iter_token_chunks(batches, tokenizer):
        counts = pa.table(_value_counts(pc.list_flatten(chunk)), ["token", "n"])
        if running_counts:
            grouped = pa.concat_tables([running_counts, counts]).group_by(
                "token", use_threads=False
            )
            counts = grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
        if len(running_counts := counts) > at_once:
            yield running_counts
            running_counts = None
    if running_counts:
        yield running_counts


def _value_counts(values: pa.ChunkedArray) -> list:
    """Return distinct values and counts. For integers, sorting is several times faster than hashing."""
    if pa.types.is_integer(values.type):
        return list(np.unique(values, return_counts=True))
    return pc.value_counts(values).flatten()


def _score_block(
    block: pa.Table, token_probs: pa.Table, tokenizer: TokenizerSpec, oov_log10_p: float
) -> pa.Array:
    """Score a block's documents, hashing each chunk's distinct tokens as the smaller side of the lookup."""
    token_probs, scores = token_probs.drop_null(), []
    for chunk in _iter_token_chunks(_deserialize_batches(block), tokenizer):
        encoded = pc.list_flatten(chunk).dictionary_encode()
        distinct_tokens = encoded.chunk(0).dictionary
        matches = token_probs.set_column(
            0, "place", pc.index_in(token_probs[0], distinct_tokens)
        ).drop_null()
        in_vocab, log_probs = np.zeros(len(distinct_tokens), bool), np.full(
            len(distinct_tokens), oov_log10_p
        )
        in_vocab[matches["place"]], log_probs[matches["place"]] = (
            True,
            matches["log10_p"],
        )
        for token_lists, codes in zip(chunk.chunks, encoded.chunks, strict=True):
            offsets, indices = (
                token_lists.offsets.to_numpy().astype(np.int64),
                codes.indices.to_numpy(),
            )
            sums = [
                np.add.reduceat(values.take(indices), offsets[:-1])
                for values in (in_vocab, log_probs)
            ]
            scores.append(
                pa.StructArray.from_arrays([np.diff(offsets), *sums], SCORE_FIELDS)
            )
    return pa.concat_arrays(scores)
