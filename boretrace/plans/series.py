"""Reshape the sparse run log into time series and dense tables, and detect sensor faults.

A logged row contains a force, both temperatures, or the marker. Rows are deduplicated, and NaN is
treated as missing.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import CHANNELS, CONTACT_THRESHOLD_N
from boretrace.operators.skew import (
    exact_quantiles,
    with_overlapping_blocks,
    detect_oversized_groups,
    with_window_columns,
)
from boretrace.sources.schemas import RUN_SAMPLES

# Default parameters for detecting spikes and frozen probes.
SPIKE_REACH = 4
SPIKE_JUMP_N = 3.0
SPIKE_MADS = 8.0
MIN_FROZEN_READINGS = 10

_STEPS_PER_CHUNK = 4_096


def channel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sparse run rows into one clean series per channel, numbered in file order."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    unpivoted = samples.unpivot(
        ["run_id", "row_no", "t_s"], CHANNELS, "channel", "value"
    )
    numbered = with_window_columns(
        unpivoted.dropna(subset="value"),
        partition_by=["run_id", "channel"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
        running_sum={"point_no": F.lit(1)},
    )
    return numbered.select("run_id", "channel", "point_no", "row_no", "t_s", "value")


def align_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each force reading to the latest temperatures and feed as of its timestamp.

    Matching uses time rather than file position: each channel supplies its latest value at or
    before the reading, with ties going to the later row. The as-of join runs in one ordered pass.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    # Emit an update event for slow-channel values and a lookup event for each force reading.
    # Lookups sort after all updates with the same timestamp.
    slow_channels = ["temp1_c", "temp2_c", "feed_mm_s"]
    update_tag = F.when(F.coalesce(*slow_channels).isNotNull(), False)
    lookup_tag = F.when(F.col("force_n").isNotNull(), True)
    events = (
        samples.replace(math.nan, None, CHANNELS)
        .select("run_id", "row_no", "t_s", *CHANNELS)
        .withColumn("takes", F.explode(F.array(update_tag, lookup_tag)))
        .filter(F.col("takes").isNotNull())
    )
    aligned = with_window_columns(
        events,
        partition_by=["run_id"],
        order_by=["t_s", "takes", "row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
        latest={
            "temp1_t_s": F.when(F.col("temp1_c").isNotNull(), F.col("t_s")),
            **{name: F.when(~F.col("takes"), F.col(name)) for name in slow_channels},
        },
    )
    age = (F.col("t_s") - F.col("temp1_t_s")).alias("temp1_age_s")
    return aligned.filter(F.col("takes")).select(
        "run_id", "row_no", "t_s", "force_n", *slow_channels, age
    )


def resample_runs(
    spark: SparkSession, data_dir: str, step_s: float = 0.25
) -> DataFrame:
    """Resample each run's channels to a common quarter-second grid by linear interpolation.

    The grid spans the run's time range. A channel is null before its first and after its last
    point. Timestamp ties go to the later row.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    # Only a channel's first and last points between two grid times are needed, so map-side
    # aggregation drops the rest before the shuffle.
    t_s, row_no = F.col("t_s"), F.col("row_no")
    first_aggs, last_aggs = {}, {}
    for name in CHANNELS:
        value = F.col(name)
        first = F.min(F.when(value.isNotNull(), F.struct(t_s, -row_no, value)))
        last = F.max(F.when(value.isNotNull(), F.struct(t_s, row_no, value)))
        first_aggs |= {f"{name}_t_s": first["t_s"], name: first[name]}
        last_aggs |= {f"{name}_t_s": last["t_s"], name: last[name]}
    grid_cells = (
        samples.replace(math.nan, None, CHANNELS)
        .groupBy("run_id", F.ceil(t_s / step_s).alias("cell"))
        .agg(
            F.max(t_s).alias("end_t_s"),
            *[first.alias(f"first_{name}") for name, first in first_aggs.items()],
            *[last.alias(f"last_{name}") for name, last in last_aggs.items()],
        )
    )
    with_neighbours = with_window_columns(
        grid_cells,
        partition_by=["run_id"],
        order_by=["cell"],
        split=detect_oversized_groups(samples, ["run_id"]),
        latest={f"before_{name}": F.col(f"last_{name}") for name in last_aggs},
        lead={
            "next_cell": F.col("cell"),
            **{f"after_{name}": F.col(f"first_{name}") for name in first_aggs},
        },
    )

    def interpolate(name: str) -> Column:
        t0 = F.col(f"before_{name}_t_s")
        value0 = F.col(f"before_{name}")
        t1 = F.col(f"after_{name}_t_s")
        value1 = F.col(f"after_{name}")
        interpolated_value = value0 + (value1 - value0) * ((t_s - t0) / (t1 - t0))
        return F.when(t0 == t_s, value0).otherwise(interpolated_value).alias(name)

    # Each cell expands to its own grid step and all steps before the next non-empty cell. A clock
    # jump can make that range very large, so it is chunked and repartitioned to avoid skew.
    last_step = F.coalesce(F.col("next_cell") - 1, F.floor(F.col("end_t_s") / step_s))
    chunk_starts = F.sequence("cell", last_step, F.lit(_STEPS_PER_CHUNK))
    chunk_end = F.least(last_step, F.col("part_start") + (_STEPS_PER_CHUNK - 1))
    return (
        with_neighbours.filter(F.col("cell") <= last_step)
        .withColumn("part_start", F.explode(chunk_starts))
        .repartition("run_id", "part_start")
        .withColumn("step", F.explode(F.sequence("part_start", chunk_end)))
        .withColumn("t_s", F.col("step") * step_s)
        .select("run_id", "step", "t_s", *[interpolate(name) for name in CHANNELS])
    )


def sampling_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's effective sampling rates, gaps and late-arriving rows.

    A gap is the time since the channel's previous row; negative gaps are counted but excluded from
    the other statistics. A row's lag is the running maximum timestamp in its file minus its own.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    with_max_time = with_window_columns(
        samples.replace(math.nan, None, CHANNELS).select(
            "run_id", "row_no", "t_s", *CHANNELS
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        drop_repeats=True,
        running_max={"clock_s": F.col("t_s")},
    )
    # Unlike unpivot, explode preserves partitioning, so the steps below need no further shuffle.
    present_channels = F.array(
        *[F.when(F.col(name).isNotNull(), name) for name in CHANNELS]
    )
    exploded = with_max_time.withColumn("channel", F.explode(present_channels)).drop(
        *CHANNELS
    )
    readings = with_window_columns(
        exploded.filter(F.col("channel").isNotNull()),
        partition_by=["run_id", "channel"],
        order_by=["row_no"],
        split=oversized_runs,
        lag={"previous_t_s": F.col("t_s")},
    )

    gap = F.col("t_s") - F.col("previous_t_s")
    lag = F.col("clock_s") - F.col("t_s")
    rates = exact_quantiles(
        readings.withColumn("forward_gap_s", F.when(gap >= 0, gap)),
        group_by=["run_id", "channel"],
        split=oversized_runs,
        value="forward_gap_s",
        shares={"median_gap_s": 0.5},
        also=[
            F.count("*").alias("readings"),
            F.count_if(gap < 0).alias("backward_steps"),
            F.try_divide(F.count("forward_gap_s"), F.sum("forward_gap_s")).alias(
                "rate_hz"
            ),
            F.max("forward_gap_s").alias("max_gap_s"),
            F.count_if(lag > 0).alias("late_readings"),
            F.max(lag).alias("max_lag_s"),
        ],
    )
    return rates.select(
        "run_id",
        "channel",
        "readings",
        "backward_steps",
        "rate_hz",
        "median_gap_s",
        "max_gap_s",
        "late_readings",
        "max_lag_s",
    )


def force_spikes(
    spark: SparkSession,
    data_dir: str,
    reach: int = SPIKE_REACH,
    least_jump_n: float = SPIKE_JUMP_N,
    least_mads: float = SPIKE_MADS,
) -> DataFrame:
    """Detect single-reading force outliers that could be mistaken for a run's contact or peak.

    This is a Hampel filter: a spike differs from the median of itself and ``reach`` readings on
    either side by more than ``least_jump_n`` and by more than ``least_mads`` median absolute
    deviations.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    force, row_no = F.col("force_n"), F.col("row_no")
    readings = with_window_columns(
        samples.filter(force.isNotNull() & ~F.isnan(force)).select(
            "run_id", row_no, "t_s", force
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        drop_repeats=True,
        overall={
            "contact_row": F.min(F.when(force > CONTACT_THRESHOLD_N, row_no)),
            "peak_n": F.max(force),
        },
    )
    blocks = with_overlapping_blocks(
        readings,
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        reach=reach,
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("row_no")
    neighbours = {
        f"near_{reach + offset}": F.lead(force, offset).over(block_window)
        for offset in range(-reach, reach + 1)
    }

    window_values = [F.col(name) for name in neighbours]
    window_deviations = [F.abs(value - F.col("median_n")) for value in window_values]
    deviation = F.abs(force - F.col("median_n"))
    return (
        blocks.withColumns(neighbours)
        .filter(
            ~F.col("is_copy")
            & window_values[0].isNotNull()
            & window_values[-1].isNotNull()
        )
        # Cheap prefilter that every spike passes, so few windows need sorting.
        .filter(F.greatest(*window_values) - F.least(*window_values) > least_jump_n)
        .withColumn("median_n", F.sort_array(F.array(*window_values))[reach])
        .filter(deviation > least_jump_n)
        .withColumn("mad_n", F.sort_array(F.array(*window_deviations))[reach])
        .filter(deviation > least_mads * F.col("mad_n"))
        .select(
            "run_id",
            "row_no",
            "t_s",
            "force_n",
            "median_n",
            "mad_n",
            row_no.eqNullSafe(F.col("contact_row")).alias("is_contact"),
            (force == F.col("peak_n")).alias("is_peak"),
        )
    )


def stuck_thermocouples(
    spark: SparkSession, data_dir: str, least_readings: int = MIN_FROZEN_READINGS
) -> DataFrame:
    """Detect streaks of identical temperature readings, which suggest a frozen probe."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    readings = (
        samples.filter(F.col("temp1_c").isNotNull() | F.col("temp2_c").isNotNull())
        .unpivot(
            ["run_id", "row_no", "t_s"], ["temp1_c", "temp2_c"], "channel", "value_c"
        )
        .dropna(subset="value_c")
    )
    lagged = with_window_columns(
        readings,
        partition_by=["run_id", "channel"],
        order_by=["row_no"],
        split=oversized_runs,
        drop_repeats=True,
        lag={"previous_c": F.col("value_c")},
    )
    is_streak_start = ~F.col("value_c").eqNullSafe(F.col("previous_c"))
    with_streaks = with_window_columns(
        lagged,
        partition_by=["run_id", "channel"],
        order_by=["row_no"],
        split=oversized_runs,
        latest={"first_row": F.when(is_streak_start, F.col("row_no"))},
    )
    return (
        with_streaks.groupBy("run_id", "channel", "first_row")
        .agg(
            F.max("row_no").alias("last_row"),
            F.count("*").alias("readings"),
            F.max("value_c").alias("value_c"),
            (F.max_by("t_s", "row_no") - F.min_by("t_s", "row_no")).alias("duration_s"),
        )
        .filter(F.col("readings") >= least_readings)
    )
