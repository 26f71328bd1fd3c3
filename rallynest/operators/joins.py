"""Fact-to-dimension joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from rallynest.sources.scratch import input_bytes, is_broadcastable

# Input bytes sampled per shuffle partition to detect hot keys, and the minimum sampling fraction.
PROBE_BYTES_PER_PARTITION = 1 << 20
MIN_PROBE_FRACTION = 1e-4
SALT_COLUMN = "_salt"
# Stored rows are compressed and take about ten times their size in a task's memory.
STORED_BYTES_PER_TASK = 8 << 20
MAX_TASKS = 100_000


def with_salt(rows: DataFrame) -> DataFrame:
    """Add a per-row salt at read time, so that `skew_aware_join` can split a hot key even within one partition.

    Call this before any shuffle; otherwise the salt values are not deterministic across task retries.
    """
    return rows.withColumn(SALT_COLUMN, monotonically_increasing_id())


def skew_aware_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    counts: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Return the result of ``fact_df.join(dim_df, on, how)``, spreading the hot keys of ``fact_df`` across tasks.

    ``how`` is inner, left, left_semi or left_anti. ``dim_df`` is broadcast if it passes `is_broadcastable`. Otherwise
    both sides are shuffled: each hot key, including null, is split into salt buckets, and only that key's rows in
    ``dim_df`` are replicated to every bucket. Fact rows are assigned to buckets by partition ID, or individually if
    they were salted by `with_salt`.

    ``like`` is a DataFrame with a key distribution similar to that of ``fact_df``, used to detect hot keys. Pass it
    when ``fact_df`` is expensive to compute twice. If a stored table already has the ``count`` of each key, pass it as
    ``counts`` instead to skip counting.

    Set ``hashed`` if ``dim_df`` has only a few narrow rows per key. The partition count then scales with the input
    size, and a shuffle hash join streams the fact rows instead of buffering and sorting them.
    """
    on = list(on)
    like = fact_df if like is None else like
    if is_broadcastable(dim_df):
        return fact_df.join(broadcast(dim_df), on, how)

    key_types = dict(fact_df.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(key_types[name]) for name in on))
    if counts is not None:
        hot_keys = _find_hot_keys(counts.select(key_hash.alias("_key_hash"), "count"))
    else:
        hot_keys = (
            None
            if is_broadcastable(like)
            else _find_hot_keys(_sample_key_counts(like, key_hash))
        )
    num_partitions = estimate_shuffle_partitions(like, dim_df) if hashed else None
    if hot_keys is None:
        return _hash_join(fact_df, dim_df, on, how, num_partitions)

    def with_salt_bucket(rows: DataFrame, bucket_id: Column) -> DataFrame:
        joined_df = rows.join(broadcast(hot_keys), key_hash == col("_key_hash"), "left")
        return joined_df.withColumn("_slice", bucket_id).drop("_key_hash", "_slices")

    # Both salt sources spread even identical rows, and are deterministic across task retries.
    salt = (
        xxhash64(SALT_COLUMN)
        if SALT_COLUMN in fact_df.columns
        else spark_partition_id()
    )
    num_buckets = coalesce("_slices", lit(1))
    salted_df = with_salt_bucket(fact_df, pmod(salt, num_buckets).cast("int"))
    replicated_df = with_salt_bucket(dim_df, explode(sequence(lit(0), num_buckets - 1)))
    return _hash_join(
        salted_df, replicated_df, [*on, "_slice"], how, num_partitions
    ).drop("_slice")


def estimate_shuffle_partitions(*dfs: DataFrame) -> int | None:
    """Return a shuffle partition count, at least the session's, that bounds the partition size of every input.

    Returns None if the required count exceeds `MAX_TASKS`, for example when an input size is unknown.
    """
    required = math.ceil(max(map(input_bytes, dfs)) / STORED_BYTES_PER_TASK)
    return (
        max(required, _get_shuffle_partitions(dfs[0]))
        if required <= MAX_TASKS
        else None
    )


def _hash_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: list[str],
    how: str,
    num_partitions: int | None,
) -> DataFrame:
    """Run a shuffle hash join with ``num_partitions`` partitions, or let Spark choose the strategy if it is None.

    A hash table cannot spill, so the hint is only safe when partition sizes are bounded.
    """
    if num_partitions is None:
        return fact_df.join(dim_df, on, how)
    if num_partitions > _get_shuffle_partitions(fact_df):
        fact_df = fact_df.repartition(num_partitions, *on)
    return fact_df.join(dim_df.hint("shuffle_hash"), on, how)


def _get_shuffle_partitions(rows: DataFrame) -> int:
    conf = rows.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _sample_key_counts(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Count keys in a sample. Estimates are sufficient because they affect only partitioning, not the join result."""
    fraction = (
        _get_shuffle_partitions(rows)
        * PROBE_BYTES_PER_PARTITION
        / max(1, input_bytes(rows))
    )
    sample_df = rows.select(key_hash.alias("_key_hash")).sample(
        min(1.0, max(MIN_PROBE_FRACTION, fraction)), seed=0
    )
    return sample_df.groupBy("_key_hash").count()


def _find_hot_keys(counts: DataFrame) -> DataFrame | None:
    """Find the keys with more rows than an average shuffle partition, and the number of salt buckets for each.

    There are fewer such keys than partitions, which bounds the data collected and broadcast.
    """
    spark = counts.sparkSession
    num_partitions = _get_shuffle_partitions(counts)
    skew_ratio = col("count") * num_partitions / counts.agg(F.sum("count")).scalar()
    hot_keys = (
        counts.filter(skew_ratio > 1)
        .select("_key_hash", ceil(2 * skew_ratio).cast("int").alias("_slices"))
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None
