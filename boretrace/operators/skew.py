"""Skew-safe window functions, exact quantiles and join salting.

A window or an exact percentile sends a whole group to one task. That is the fastest plan for a
typical run, but fails for a logger that ran for a month or a rig that drilled a third of all holes.
A job therefore calls ``detect_oversized_groups`` once and passes the result as ``split``.
Regular groups use Spark's built-in window or percentile, and share one shuffle however many steps
the job has. Oversized groups are split into ranges that are processed in parallel and merged
using one summary row per range. Both paths produce the same rows.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boretrace.sources.storage import new_shared_dir

# Maximum number of rows from one group that a single task may process.
TASK_ROWS_SETTING = "spark.boretrace.taskRows"
DEFAULT_TASK_ROWS = "1000000"

# Above this many oversized groups, split every group instead of listing them individually.
MOST_LISTED_GROUPS = 10_000

# Number of consecutive rows of a large group kept together in a salted join or overlapping block.
BLOCK_ROWS = 65_536
MAX_SALTS = 65_536

_RANGES_PER_PARTITION = 3

NamedColumns = Mapping[str, Column]


def detect_oversized_groups(
    rows: DataFrame, keys: Sequence[str], frequency: str | None = None
) -> Column | None:
    """Return a predicate matching the groups too large for one task, or None if there are none.

    Runs an eager count that reads only the key columns and uses map-side aggregation. Pass the
    cheapest table that has at least as many rows in every group as the job will process.
    ``frequency`` names a weight column holding the number of rows each input row represents.
    """
    max_task_rows = int(
        rows.sparkSession.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )
    # A filter on a single bigint key is pushed down to the Parquet scan. Other keys match by hash.
    is_single_bigint_key = rows.select(*keys).dtypes == [(keys[0], "bigint")]
    group_id = F.col(keys[0]) if is_single_bigint_key else F.xxhash64(*keys)
    oversized_ids = (
        rows.groupBy(*keys)
        .agg((F.sum(frequency) if frequency else F.count("*")).alias("_size"))
        .filter(F.col("_size") > max_task_rows)
        .select(group_id)
        .take(MOST_LISTED_GROUPS + 1)
    )
    if not oversized_ids:
        return None
    if len(oversized_ids) > MOST_LISTED_GROUPS:
        return F.lit(True)
    return group_id.isNull() | group_id.isin(
        [value for (value,) in oversized_ids if value is not None]
    )


def compute_partition_count(rows: DataFrame) -> int:
    """Return a partition count that keeps evenly distributed rows within the per-task limit.

    Runs an eager count. With a fixed number of shuffle partitions, each would grow with the table.
    """
    conf = rows.sparkSession.conf
    max_task_rows = int(conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
    return max(
        int(conf.get("spark.sql.shuffle.partitions")), rows.count() // max_task_rows + 1
    )


def salt_for_position(position: str) -> Column:
    """Return a join salt that is 0 for all rows of a typical run and splits a long run into blocks.

    Replicate the per-run side of the join once per salt, up to the run's maximum salt. AQE alone
    is not enough: it does not split a skewed join if the next step groups by the join key.
    A ``shuffle_hash`` hint on the per-run side avoids sorting the rows.
    """
    return F.pmod(F.floor(F.col(position) / BLOCK_ROWS), MAX_SALTS)


def with_window_columns(
    rows: DataFrame,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    split: Column | None,
    drop_repeats: bool = False,
    overall: NamedColumns | None = None,
    running_sum: NamedColumns | None = None,
    running_max: NamedColumns | None = None,
    latest: NamedColumns | None = None,
    lag: NamedColumns | None = None,
    lead: NamedColumns | None = None,
    before: NamedColumns | None = None,
    after: NamedColumns | None = None,
    reach: int = 1,
) -> DataFrame:
    """Add window columns, distributing each group matched by ``split`` across multiple tasks.

    ``order_by`` must be unique within a group; with ``drop_repeats``, rows that tie on it are
    deduplicated to one row. The following arguments map new column names to expressions:

    - ``overall``: an aggregate, such as ``F.max("t_s")``, computed over the whole group
    - ``running_sum``, ``running_max``: cumulative, up to and including the current row
    - ``latest``: the current value, or else the nearest preceding one (forward fill)
    - ``lag``, ``lead``: the nearest preceding or following value
    - ``before``, ``after``: an array of up to ``reach`` such values, nearest first

    All of them ignore nulls.
    """
    overall = overall or {}
    by_kind = {
        "sum": running_sum,
        "max": running_max,
        "latest": latest,
        "lag": lag,
        "lead": lead,
    }
    by_kind |= {"before": before, "after": after}
    kinds = {name: kind for kind, columns in by_kind.items() for name in columns or {}}
    input_exprs = {name: by_kind[kind][name] for name, kind in kinds.items()}

    group_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regular = rows if split is None else rows.filter(~split)
    if drop_repeats:
        # Unlike dropDuplicates, this shares its shuffle and its sort with the windows below.
        ties = [
            F.lag(name).over(group_window).eqNullSafe(F.col(name)) for name in order_by
        ]
        regular = regular.withColumn("_repeat", reduce(and_, ties))
        regular = regular.filter(~F.col("_repeat")).drop("_repeat")
    regular = regular.withColumns(input_exprs).withColumns(
        {
            name: _build_window_expr(kind, name, group_window, reach)
            for name, kind in kinds.items()
        }
        | {
            name: aggregate.over(unbounded_window)
            for name, aggregate in overall.items()
        }
    )
    if split is None:
        return regular

    spark = rows.sparkSession
    oversized = rows.filter(split)
    if drop_repeats:
        # A separate struct key stops Spark from reusing an earlier join's partitioning by group.
        oversized = oversized.withColumn("_row", F.struct(*partition_by, *order_by))
        oversized = oversized.dropDuplicates(["_row"]).drop("_row")
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    if rows.select(sort_key).dtypes[0][1] == "bigint":
        # The sort key is unique within a group, so fixed-width buckets have a bounded row count.
        range_id = F.floor(sort_key / BLOCK_ROWS)
    else:
        range_count = _RANGES_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        oversized = oversized.repartitionByRange(range_count, *partition_by, *order_by)
        range_id = F.spark_partition_id()
    ranges = oversized.withColumns(
        {**input_exprs, "_group": F.struct(*partition_by), "_range": range_id}
    )
    # Materialize the ranges so they are computed once and all reads see the same sampled bounds.
    ranges_dir = new_shared_dir(spark, "ranges")
    ranges.write.parquet(ranges_dir)
    ranges = spark.read.schema(ranges.schema).parquet(ranges_dir)

    # Carry-over values from the other ranges of the same group, one row per range.
    cross_range_window = Window.partitionBy("_group").orderBy("_range")
    carry_values = (
        ranges.groupBy("_group", "_range")
        .agg(
            F.count("*"),
            *[_summarize_range(kinds[x], x, sort_key, reach).alias(x) for x in kinds],
        )
        .select(
            "_group",
            "_range",
            *[
                _build_window_expr(kinds[x], x, cross_range_window, reach, -1).alias(
                    f"_{x}"
                )
                for x in kinds
            ],
        )
    )
    if overall:
        group_aggs = ranges.groupBy("_group").agg(
            *[overall[name].alias(name) for name in overall]
        )
        carry_values = carry_values.join(group_aggs, "_group")

    # The join and the window share one shuffle. Including the keys lets a later step's filter on
    # them be pushed below this window, so that step's regular groups are not shuffled again.
    range_window = Window.partitionBy("_range", "_group", *partition_by).orderBy(
        *order_by
    )
    merged = ranges.join(
        carry_values.hint("shuffle_hash"), ["_group", "_range"]
    ).withColumns(
        {
            name: _merge_carry(
                kind,
                _build_window_expr(kind, name, range_window, reach),
                F.col(f"_{name}"),
                reach,
            )
            for name, kind in kinds.items()
        }
    )
    return regular.unionByName(merged.select(regular.columns))


def _build_window_expr(
    kind: str,
    name: str,
    window: WindowSpec,
    reach: int,
    frame_end: int = Window.currentRow,
) -> Column:
    """Build the window expression for ``kind``; cumulative frames end at ``frame_end``."""

    def get_non_null_at_offset(function_name: str, offset: int) -> Column:
        # The last argument is ignoreNulls, which F.lag and F.lead do not expose.
        args = F.col(name), F.lit(offset), F.lit(None), F.lit(True)
        return F.call_function(function_name, *args).over(window)

    if kind == "lead":
        return get_non_null_at_offset("lead", 1)
    if kind in ("before", "after"):
        function_name = "lag" if kind == "before" else "lead"
        return F.array_compact(
            F.array(
                *[get_non_null_at_offset(function_name, 1 + i) for i in range(reach)]
            )
        )
    running_window = window.rowsBetween(
        Window.unboundedPreceding, -1 if kind == "lag" else frame_end
    )
    if kind == "sum":
        return F.sum(name).over(running_window)
    if kind == "max":
        return F.max(name).over(running_window)
    return F.last(name, ignorenulls=True).over(running_window)


def _summarize_range(kind: str, name: str, place: Column, reach: int) -> Column:
    """Build the per-range aggregate used to compute carry-over values for the other ranges."""
    if kind == "sum":
        return F.sum(name)
    if kind == "max":
        return F.max(name)
    if kind in ("before", "after"):
        keyed_value = F.when(
            F.col(name).isNotNull(), F.struct(place, F.col(name).alias("_value"))
        )
        nearest_first = F.sort_array(F.collect_list(keyed_value), asc=kind == "after")[
            "_value"
        ]
        return F.when(F.count(name) > 0, F.slice(nearest_first, 1, reach))
    sort_key = F.when(F.col(name).isNotNull(), place)
    return F.min_by(name, sort_key) if kind == "lead" else F.max_by(name, sort_key)


def _merge_carry(kind: str, local_result: Column, carry: Column, reach: int) -> Column:
    """Merge a row's result within its range with the carry-over value from the other ranges."""
    if kind == "sum":
        return F.coalesce(local_result + carry, local_result, carry)
    if kind == "max":
        return F.greatest(local_result, carry)
    if kind in ("before", "after"):
        return F.slice(F.concat(local_result, F.flatten(carry)), 1, reach)
    return F.coalesce(local_result, carry)


def with_overlapping_blocks(
    rows: DataFrame,
    *,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    split: Column | None,
    reach: int,
) -> DataFrame:
    """Add ``block`` and ``is_copy``, for windows that look at most ``reach`` rows back or ahead.

    A regular group is a single block. A group matched by ``split`` is divided into several, and
    rows near a block boundary are copied into the adjacent block. Add ``block`` to the window's
    partition keys, and drop the copies afterwards.
    """
    regular = rows.withColumns(
        {"block": F.lit(0).cast("long"), "is_copy": F.lit(False)}
    )
    if split is None:
        return regular

    numbered = with_window_columns(
        rows.filter(split),
        partition_by=partition_by,
        order_by=order_by,
        split=F.lit(True),
        running_sum={"_place": F.lit(1)},
    )
    block_size = max(BLOCK_ROWS, reach)
    start_block, row_block, end_block = (
        F.floor((F.col("_place") + offset) / block_size)
        for offset in (-reach, 0, reach)
    )
    blocks = (
        numbered.withColumn(
            "block",
            F.explode(F.array_distinct(F.array(start_block, row_block, end_block))),
        )
        .withColumn("is_copy", F.col("block") != row_block)
        .drop("_place")
    )
    return regular.filter(~split).unionByName(blocks)


def exact_quantiles(
    rows: DataFrame,
    *,
    group_by: Sequence[str],
    split: Column | None,
    value: str,
    shares: Mapping[str, float],
    frequency: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group with the ``also`` aggregates and linearly interpolated quantiles.

    ``shares`` maps output columns to probabilities, and ``frequency`` names a row weight column.
    Null values are ignored. Spark's ``percentile`` holds all values of a group in memory, so groups
    matched by ``split`` are ranked in ranges instead, selecting only values at the target ranks.
    """
    weight = F.col(frequency) if frequency else F.lit(1)
    regular = (
        (rows if split is None else rows.filter(~split))
        .groupBy(*group_by)
        .agg(
            *also,
            F.percentile(value, list(shares.values()), weight).alias("_quantiles"),
        )
        .withColumns(
            {name: F.col("_quantiles")[index] for index, name in enumerate(shares)}
        )
        .drop("_quantiles")
    )
    if split is None:
        return regular

    oversized = rows.filter(split).withColumn("_keys", F.struct(*group_by))
    value_counts = (
        oversized.filter(F.col(value).isNotNull())
        .groupBy("_keys", value)
        .agg(F.sum(weight).alias("_times"))
    )
    ranked = with_window_columns(
        value_counts,
        partition_by=["_keys"],
        order_by=[value],
        split=F.lit(True),
        overall={"_size": F.sum("_times")},
        running_sum={"_through": F.col("_times")},
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("_size") - 1) * probability
        low = F.min(F.when(F.col("_through") > F.floor(rank), F.col(value)))
        high = F.min(F.when(F.col("_through") > F.ceil(rank), F.col(value)))
        fraction = F.max(rank - F.floor(rank))
        return F.when(low == high, low).otherwise(
            (1 - fraction) * low + fraction * high
        )

    quantiles = ranked.groupBy("_keys").agg(
        *[interpolate_quantile(shares[name]).alias(name) for name in shares]
    )
    group_aggs = oversized.groupBy("_keys", *group_by).agg(F.count("*"), *also)
    return regular.unionByName(
        group_aggs.join(quantiles, "_keys", "left").select(regular.columns)
    )
