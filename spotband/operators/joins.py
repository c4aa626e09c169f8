"""Skew-tolerant joins for inputs where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from spotband.functions.values import as_column
from spotband.session import checkpoint, get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 << 20
BYTES_PER_FIELD = 16
SALT = "_salt"

# Approximate row count at which a key is hot, and the sample fraction used to estimate it.
HOT_KEY_ROWS = 1_000_000
SAMPLED_SHARE = 0.001
# Any key beyond this limit holds under 0.1% of the rows and is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 1_000
# Skip hot key detection below this estimated input size, where no amount of skew can overload a task.
SEARCHED_FROM_BYTES = 32 << 20


def join_on_hash(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join using a 64-bit hash of ``on`` as the join key.

    The result matches a plain join, because the original keys are compared as well. Hashing has two
    benefits. A single ``bigint`` is sorted and probed two to three times faster than strings. And if
    ``other`` was aggregated by ``on``, a plain join would reuse that partitioning, which prevents
    AQE from splitting a skewed partition; here both sides are read directly from a shuffle.
    """
    aliases = {name: f"_other_{name}" for name in on}
    condition = xxhash64(*aliases) == xxhash64(*aliases.values())
    for name, alias in aliases.items():
        # Use a range predicate, because an equality would become part of the join key.
        condition &= col(name).between(col(alias), col(alias))
    aliased_other = other.dropna(subset=list(on)).withColumnsRenamed(aliases)
    return rows.join(aliased_other, condition, how).drop(*aliases.values())


def join_with_skew_handling(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str,
    other_repeats: bool = False,
) -> DataFrame:
    """Join two large inputs with :func:`join_on_hash`, salting hot keys regardless of session config.

    Rows with a hot key are spread across all partitions, and their matching rows are replicated to
    each. With ``other_repeats`` (inner joins only), keys that are hot in ``other`` are salted too.
    """
    left_hot_keys = find_hot_keys(rows, on)
    right_hot_keys = find_hot_keys(other, on) if other_repeats else []
    salt_columns = []
    if left_hot_keys:
        salt_columns.append(f"{SALT}_of_rows")
        rows, other = _salt_and_replicate(
            rows, other, xxhash64(*on).isin(left_hot_keys), salt_columns[-1]
        )
    # Keys that are hot on both sides have already been salted.
    if right_hot_keys := list(set(right_hot_keys) - set(left_hot_keys)):
        salt_columns.append(f"{SALT}_of_other")
        other, rows = _salt_and_replicate(
            other, rows, xxhash64(*on).isin(right_hot_keys), salt_columns[-1]
        )
    return join_on_hash(rows, other, [*on, *salt_columns], how).drop(*salt_columns)


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys. Sampling affects only partitioning, not the join result."""
    if (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < SEARCHED_FROM_BYTES
    ):
        return []
    counts = (
        rows.select(xxhash64(*on).alias("key"))
        .sample(SAMPLED_SHARE, 0)
        .groupBy("key")
        .count()
    )
    hot_keys = counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLED_SHARE)
    return [
        row.key for row in hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def join_with_auto_broadcast(
    rows: DataFrame, side: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Checkpoint ``side`` and use a broadcast join if it is small; otherwise shuffle both inputs."""
    return join_on_hash(rows, broadcast_if_small(checkpoint(side)), on, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, salt_by: Column
) -> DataFrame:
    """Run a salted inner or left join to a lookup with few rows per key, so no key overloads a task.

    Each key's rows are spread across all partitions by hashing ``salt_by``, such as a row id. A lookup
    row is replicated only for the salts that occur with its key, so rare keys add no needless copies.
    ``rows`` is read twice.
    """
    salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows.sparkSession)))
    salted = rows.withColumn(SALT, salt)
    replicated_lookup = salted.select(*on, SALT).distinct().join(lookup, list(on))
    return salted.join(replicated_lookup, [*on, SALT], how).drop(SALT)


def broadcast_if_small(checkpointed: DataFrame) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if it fits the broadcast limit."""
    return broadcast(checkpointed) if fits_broadcast(checkpointed) else checkpointed


def fits_broadcast(checkpointed: DataFrame) -> bool:
    """Return whether a checkpointed DataFrame of string and fixed-width columns fits the broadcast limit."""
    string_columns = [
        field.name
        for field in checkpointed.schema
        if isinstance(field.dataType, StringType)
    ]
    row_size = octet_length(concat_ws("", *string_columns)) + BYTES_PER_FIELD * len(
        checkpointed.columns
    )
    return (
        checkpointed.agg(F.sum(row_size)).collect()[0][0] or 0
    ) <= BROADCAST_LIMIT_BYTES


def _salt_and_replicate(
    skewed: DataFrame, other: DataFrame, is_hot: Column, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    num_salts = get_shuffle_partitions(skewed.sparkSession)
    row_salt = pmod(F.hash(*map(as_column, skewed.columns)), lit(num_salts))
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return skewed.withColumn(
        salt_column, when(is_hot, row_salt).otherwise(0)
    ), other.withColumn(salt_column, all_salts)
