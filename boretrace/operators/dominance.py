"""Pareto dominance counting without an all-pairs comparison.

The distinct points of a group are ranked by each measure, with the other measures as tiebreakers.
One point then dominates another if and only if all its ranks are lower. At the most significant bit
where two ranks differ, the lower has a 0 and the higher a 1. Each point therefore emits an *update*
row for every 0 bit of its rank and a *query* row for every 1 bit, keyed by the preceding bit
prefix, so any two points match on at most one key. This handles every measure except the first,
which is resolved by a running sum within each key.

With n points and m measures, each point expands to about 2 * (log2(n) / 2) ** (m - 1) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boretrace.operators.skew import detect_oversized_groups, with_window_columns


def count_dominating(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the number of rows in the same group that dominate each row.

    A row dominates another if it is less than or equal in every measure and less in at least one.
    Rows with equal measures do not dominate each other, but each counts against a row it dominates.
    Measures follow Spark's sort order, so null is lowest and NaN highest. Null keys form a group,
    and empty input gives empty output. ``df`` is read several times, so checkpoint it first.
    """
    point_cols = [*group_by, *measures]
    split = detect_oversized_groups(df, group_by)
    points_df = df.groupBy(point_cols).agg(F.count("*").alias("_copies"))
    rank_orders = {
        f"_rank{n}": [*measures[n:], *measures[:n]] for n in range(1, len(measures))
    }
    for rank_col, order_cols in rank_orders.items():
        points_df = with_window_columns(
            points_df,
            partition_by=group_by,
            order_by=order_cols,
            split=split,
            running_sum={rank_col: F.lit(1)},
            overall={"_size": F.count("*")},
        )
        num_bits = F.length(F.bin("_size"))
        points_df = points_df.withColumn(f"{rank_col}_bits", num_bits).drop("_size")

    is_update = F.col("_offers")
    events_df = points_df.withColumn("_offers", F.explode(F.lit([False, True])))
    for rank_col in rank_orders:
        prefix_keys = _rank_prefix_keys(
            F.col(rank_col), F.col(f"{rank_col}_bits"), is_update
        )
        events_df = events_df.withColumn(rank_col, F.explode(prefix_keys))
    running_counts_df = with_window_columns(
        events_df,
        partition_by=[*group_by, *rank_orders],
        order_by=[*measures, "_offers"],
        split=split,
        running_sum={"_offered": F.when(is_update, F.col("_copies")).otherwise(0)},
    )
    # Ranks start at 1, so every point has at least one query row.
    counts_df = (
        running_counts_df.filter(~is_update)
        .groupBy(F.struct(*point_cols).alias("_point"))
        .agg(F.sum("_offered").alias(output_col))
    )
    return (
        df.withColumn("_point", F.struct(*point_cols))
        .join(counts_df, "_point")
        .drop("_point")
    )


def _rank_prefix_keys(rank: Column, num_bits: Column, is_update: Column) -> Column:
    """Return one key per 0 bit of ``rank`` for update rows, or per 1 bit for query rows.

    Each key keeps the rank's higher bits, sets that bit to 1, and clears the lower bits.
    """

    def to_key(bit: Column) -> Column:
        prefix = F.call_function("shiftright", rank, bit).bitwiseOR(1)
        return F.call_function("shiftleft", prefix, bit)

    bits = F.sequence(F.lit(0), num_bits - 1)
    return F.transform(
        F.filter(bits, lambda bit: (F.bit_get(rank, bit) == 0) == is_update), to_key
    )
