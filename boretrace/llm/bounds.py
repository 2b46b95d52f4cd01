"""Helpers that bound per-task work and memory for long texts and skewed keys."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS_SETTING = "spark.boretrace.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``, which must be non-null.

    An oversized value gets its own slice. Unused Arrow memory is released after each slice.
    Otherwise the pool would keep it unavailable to numpy and Python, and a worker reused across
    steps would hold the sum of their peak memory usage.
    """
    for batch in batches:
        offsets = np.r_[
            0, np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        ]
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
            start = end


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow table has at most ``spark.boretrace.broadcastRows`` rows."""
    conf = df.sparkSession.conf
    return df.count() <= int(
        conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join ``df`` to a lookup table on a potentially skewed join key.

    ``lookup_df`` must have one row per key and fixed-width columns. This function counts it, so
    checkpoint it first. Tables of up to ``spark.boretrace.broadcastRows`` rows are broadcast;
    larger ones use ``salted_join``.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Left join to a lookup table of any width with one row per key. ``df`` is read twice.

    Rows are salted by ``spread_by``, and each lookup row is replicated only for the salts that
    occur with its key: a rare key needs one copy, while a hot key is spread across all tasks.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def stratified_sample(
    df: DataFrame, label_col: str, value_col: str, max_examples: int
) -> DataFrame:
    """Return the rows of up to ``max_examples`` distinct examples, roughly balanced by label.

    Each example is scored by a hash of its label and value, scaled by its class size, and the
    lowest scores are selected. Rare labels therefore keep all their examples, and the sample is
    independent of row order and partitioning. Neither column may contain nulls.
    """
    class_sizes = (
        df.groupBy(label_col)
        .agg(F.approx_count_distinct(value_col).alias("size"))
        .checkpoint()
    )
    score = F.shiftrightunsigned(F.xxhash64(label_col, value_col), 11).cast(
        "double"
    ) * F.col("size")
    scored = skew_safe_lookup(
        df, class_sizes, label_col, spread_by=value_col
    ).withColumn("draw", score)
    (threshold,) = (
        scored.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()
    )
    return scored.filter(F.col("draw") <= F.lit(threshold)).select(df.columns)
