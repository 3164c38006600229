"""Skew-tolerant join, union and deduplication helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstlens.session import materialize

MAX_BROADCAST_ROWS = 250_000

# A salted join splits each key into buckets sized to hold at most 1/SALTS of all rows.
SALTS = 1024

# Keys with at most this many rows are never considered hot, since one task handles them easily.
FEW_ROWS = 1000

# Maximum Bloom filter size in 64-bit words. The false positive rate is 2% at ten million keys.
BLOOM_WORDS = 2**21


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    salt_by: Column | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one row per key.

    ``max_rows`` is a row count or guaranteed upper bound for a narrow table, such as the number of
    hours in a period. If it is small enough, the table is broadcast. Otherwise adaptive query
    execution picks the strategy from runtime sizes and splits skewed partitions, which it only does
    if both sides come directly from a shuffle. Adding the key hash to the join keys forces that
    shuffle even if the table was just grouped by the same keys.

    Pass ``salt_by``, an expression that varies within a key, to salt hot keys up front. Detecting
    them requires a scan of the key columns, and the table grows by at most :data:`SALTS` rows.
    """
    if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), how)
    if salt_by is None:
        rows, table = (df.withColumn("spread", F.hash(*keys)) for df in (rows, table))
    else:
        rows, table = _add_salt(rows, table, keys, salt_by)
    return rows.join(table, [*keys, "spread"], how).drop("spread")


def _add_salt(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Column
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``spread`` to both sides, replicating ``table`` rows once per salt."""
    key_hash = F.xxhash64(*keys)
    key_counts = materialize(rows.groupBy(key_hash.alias("hot_key")).count())
    bucket_size = max(1, (key_counts.agg(F.sum("count")).first()[0] or 0) / SALTS)
    hot_keys = key_counts.select(
        "hot_key", F.ceil(F.col("count") / bucket_size).alias("hot_pieces")
    )
    hot_keys, num_salts = F.broadcast(hot_keys.filter("hot_pieces > 1")), F.coalesce(
        "hot_pieces", F.lit(1)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == F.col("hot_key"), "left")
        return joined.withColumn("spread", salt).drop(*hot_keys.columns)

    return (
        with_salt(rows, F.pmod(F.hash(salt_by), num_salts)),
        with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that have more than :data:`FEW_ROWS` rows.

    Only the :data:`SALTS` most frequent are returned; any other has under ``1 / SALTS`` of all rows.
    """
    key_counts = (
        rows.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .filter(f"count > {FEW_ROWS:d}")
    )
    return [
        row[key] for row in key_counts.orderBy(F.desc("count")).limit(SALTS).collect()
    ]


def apply_bloom_filter(
    rows: DataFrame, targets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` to keys in ``targets`` without shuffling them; false positives may remain.

    The Bloom filter is a table of at most :data:`BLOOM_WORDS` words, where each key sets four bits
    in one word. Its size is bounded, so it can be broadcast regardless of the number of keys.
    """
    word_index = F.pmod(F.hash(*keys), F.lit(BLOOM_WORDS))
    bit_offsets = (
        f"int(shiftright(xxhash64({', '.join(keys)}), {6 * n}) & 63)" for n in range(4)
    )
    mask = F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
    bloom = targets.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (word_index == F.col("bloom_word")) & (
        mask.bitwiseAND(F.col("bloom_bits")) == mask
    )
    return rows.join(F.broadcast(bloom), might_contain, "left_semi")


def matching(rows: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``targets``, applying a Bloom filter first to reduce the shuffle."""
    prefiltered = apply_bloom_filter(rows, targets, keys)
    return join_lookup(
        prefiltered, targets.selectExpr(*keys).distinct(), keys, "left_semi"
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order`` (nulls first), combining duplicates map-side."""
    fields = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    first_row = F.expr(f"min_by(struct({fields}), struct({', '.join(order)})) AS first")
    return rows.groupBy(*keys).agg(first_row).selectExpr(*keys, "first.*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
