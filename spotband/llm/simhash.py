"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

For a maximum Hamming distance ``k``, fingerprints are split into only ``k // 2 + 1`` segments, so
any matching pair has a segment that differs by at most one bit. Each segment is indexed once per
bit, with that bit as a wildcard, so the pair shares a signature. An equi-join on the signature finds
candidate pairs, and a bit count verifies them (Zhang et al., 2013).

Exact duplicates collapse to one fingerprint up front, and grouping does not shuffle the texts. Hot
buckets (signatures shared by too many fingerprints) skip the self-join: their members are linked
exactly, in linear work, through shared points in their Hamming neighbourhoods.
"""

from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    explode,
    expr,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spotband.functions.values import as_column, constant
from spotband.llm.batches import (
    ID_COLUMN,
    TEXT_COLUMN,
    Columns,
    add_computed_columns,
    unique_column_name,
    to_utf8_bytes,
)
from spotband.llm.components import connected_components
from spotband.operators.joins import join_on_hash, join_salted
from spotband.session import checkpoint, make_scratch_path, get_shuffle_partitions
from spotband.sources.sinks import write_parquet

FINGERPRINT_BITS = 64
HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15
FINGERPRINT = "fingerprint"


@dataclass(frozen=True)
class SimHash:
    """Settings for near-duplicate detection.

    ``crowded_bucket`` is the hot bucket size threshold. It affects the query plan, never the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    crowded_bucket: int = 64

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 4:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 4 bits"
            )


DEFAULT_SIMHASH = SimHash()


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHash = DEFAULT_SIMHASH,
    key: str = ID_COLUMN,
    text: str = TEXT_COLUMN,
) -> DataFrame:
    """Return the key, ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest key in the row's connected component of near-duplicates, and is
    null only if all of those keys are null. A text shorter than one shingle is treated as a single
    shingle. A null text or one with no words has fingerprint 0 and is grouped like any other. Tied
    bit votes resolve to 0.
    """
    groups_df = _assign_duplicate_groups(
        docs.select(as_column(key).alias("key"), as_column(text).alias(TEXT_COLUMN)),
        settings,
    )
    return groups_df.toDF(key, FINGERPRINT, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = DEFAULT_SIMHASH,
    key: str = ID_COLUMN,
    text: str = TEXT_COLUMN,
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest key, nulls last.

    Ties on the key are broken by the text hash, and arbitrarily if that also ties. The documents are
    joined only to the keys of dropped and repeated rows, so they are not shuffled if that set is small.
    """
    row_id_col = unique_column_name(docs, "_row")
    row_id = struct(
        as_column(key).isNull(), as_column(key).alias("key"), xxhash64(as_column(text))
    )
    groups_df = _assign_duplicate_groups(
        docs.select(row_id.alias("key"), as_column(text).alias(TEXT_COLUMN)), settings
    )
    dedup_status_df = groups_df.groupBy(col("key").alias(row_id_col)).agg(
        bool_or(col("key") == col("first_key")).alias("stays"),
        count("*").alias("repeats"),
    )
    # Materialise the keys to Parquet so Spark has accurate size statistics when deciding to broadcast.
    scratch_dir = make_scratch_path(docs.sparkSession, "copies")
    affected_keys_df = write_parquet(
        dedup_status_df.filter("NOT stays OR repeats > 1"), scratch_dir, "affected"
    )
    repeated_keys_df = write_parquet(
        affected_keys_df.filter("stays"), scratch_dir, "repeated"
    )

    keyed_df = docs.withColumn(row_id_col, row_id)
    deduped_df = keyed_df.join(affected_keys_df, row_id_col, "left_anti")
    if not repeated_keys_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(repeated_keys_df, row_id_col, "left_semi").dropDuplicates(
                [row_id_col]
            )
        )
    return deduped_df.drop(row_id_col)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash, a bitwise majority vote of the shingle hashes, as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(shingle_size)),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), signed=True)


def find_fingerprint_edges(
    fingerprints_df: DataFrame, settings: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints within the maximum Hamming distance.

    Not every such pair is listed, but every such pair is connected by a path of edges.
    """
    mask = explode(_bit_pattern_array(_variant_masks(settings.max_distance))).alias(
        "mask"
    )
    signature = xxhash64("mask", col(FINGERPRINT).bitwiseAND(col("mask")))
    # Repartition explicitly: AQE would size these partitions without knowing each row explodes into 64.
    repartitioned_df = fingerprints_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), FINGERPRINT
    )
    index_df = repartitioned_df.select(FINGERPRINT, mask).select(
        signature.alias("signature"), FINGERPRINT
    )
    bucket_sizes_df = index_df.groupBy("signature").count().filter("count > 1")
    # For the same reason, Spark would underestimate the index size and broadcast it via the driver.
    candidates_df = checkpoint(
        join_on_hash(index_df, bucket_sizes_df.hint("merge"), ["signature"], "inner")
    )
    is_hot_bucket = col("count") > settings.crowded_bucket

    small_buckets_df = candidates_df.filter(~is_hot_bucket).select(
        "signature", FINGERPRINT
    )
    verified_pairs_df = (
        small_buckets_df.toDF("signature", "a")
        .join(small_buckets_df.toDF("signature", "b").hint("merge"), "signature")
        .filter(
            (col("a") < col("b")) & (expr("bit_count(a ^ b)") <= settings.max_distance)
        )
    )
    hot_fingerprints_df = (
        candidates_df.filter(is_hot_bucket).select(FINGERPRINT).distinct()
    )
    return (
        verified_pairs_df.select("a", "b")
        .union(_find_hot_bucket_edges(hot_fingerprints_df, settings.max_distance))
        .distinct()
    )


def _assign_duplicate_groups(keyed_df: DataFrame, settings: SimHash) -> DataFrame:
    """Return ``key``, ``fingerprint`` and the group's smallest key (``first_key``) for each input row."""

    def fingerprint_texts(texts: pa.StringArray) -> Columns:
        return [
            [fingerprint(text, settings.shingle_words) for text in to_utf8_bytes(texts)]
        ]

    fingerprinted_df = checkpoint(
        add_computed_columns(
            keyed_df, TEXT_COLUMN, fingerprint_texts, f"{FINGERPRINT} bigint", ["key"]
        )
    )
    vertices_df = checkpoint(
        fingerprinted_df.groupBy(FINGERPRINT).agg(F.min("key").alias("first_key"))
    )
    components_df = connected_components(
        find_fingerprint_edges(vertices_df.select(FINGERPRINT), settings)
    )
    labelled_df = checkpoint(
        vertices_df.join(
            components_df.toDF(FINGERPRINT, "component"), FINGERPRINT, "left"
        )
    )

    isolated_df = labelled_df.filter("component IS NULL")
    connected_df = labelled_df.filter("component IS NOT NULL")
    min_keys_df = connected_df.groupBy("component").agg(
        F.min("first_key").alias("first_key")
    )
    resolved_df = join_salted(
        connected_df.drop("first_key"),
        min_keys_df,
        ["component"],
        "inner",
        col(FINGERPRINT),
    )
    lookup_df = isolated_df.unionByName(resolved_df).drop("component")
    grouped_df = join_salted(
        fingerprinted_df, lookup_df, [FINGERPRINT], "inner", col("key")
    )
    return grouped_df.select("key", FINGERPRINT, "first_key")


def _variant_masks(max_distance: int) -> list[int]:
    """Return one mask per bit, selecting all other bits in that bit's segment."""
    num_segments = max_distance // 2 + 1
    boundaries = [FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        (1 << stop) - (1 << start) - (1 << wildcard)
        for start, stop in pairwise(boundaries)
        for wildcard in range(start, stop)
    ]


def _find_hot_bucket_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link near-duplicate fingerprints from hot buckets without a self-join.

    Two fingerprints are within ``max_distance`` if some point lies within half that distance of one,
    rounded down (the inner radius), and half of the other, rounded up (the outer radius). Every
    fingerprint within a point's outer radius is linked to the smallest one within its inner radius.
    Each window partition is bounded by the number of bit-flip masks, which limits skew.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range(outer_radius + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_flips)
    ]
    probes_df = fingerprints_df.select(
        FINGERPRINT, explode(_bit_pattern_array(flip_masks)).alias("flip")
    )
    point_window = Window.partitionBy(col(FINGERPRINT).bitwiseXOR(col("flip")))
    representative = F.min(
        when(bit_count("flip") <= inner_radius, col(FINGERPRINT))
    ).over(point_window)
    return probes_df.select(
        representative.alias("a"), col(FINGERPRINT).alias("b")
    ).filter("a != b")


def _bit_pattern_array(unsigned_values: list[int]) -> Column:
    return constant(
        np.array(unsigned_values, np.uint64).view(np.int64).tolist(), "array<bigint>"
    )
