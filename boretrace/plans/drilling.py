"""Compute drilling and thermal metrics from each run's sensor readings.

A run's *contact* is its first force reading above the contact threshold, and its *end* is the first
breakthrough marker at or after contact, both in file order. The *hole* is the rows from contact to
end, inclusive. Duplicate rows are counted once, and NaN is treated as missing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import (
    CHANNELS,
    CONTACT_THRESHOLD_N,
    LABEL_COLUMNS,
    BREAKTHROUGH_MARKER,
    OVERHEAT_THRESHOLD_C,
    SETPOINT_N,
)
from boretrace.operators.skew import (
    exact_quantiles,
    detect_oversized_groups,
    salt_for_position,
    with_window_columns,
)
from boretrace.sources.schemas import RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir

# Thermal dose in equivalent minutes at 43 °C (Sapareto and Dewey, 1984): each degree above
# halves the time to the same damage, and each degree below quadruples it.
DOSE_BASE_C = 43.0
DOSE_RATIO_ABOVE = 0.5
DOSE_RATIO_BELOW = 0.25


def with_phases(samples: DataFrame, oversized_runs: Column | None) -> DataFrame:
    """Deduplicate samples, replace NaN with null and add ``phase``, ``contact_t_s``, ``in_hole``.

    Rows before contact are ``approach``, rows from contact through the end are ``drilling``, and
    later rows are ``tail``. ``in_hole`` flags the drilling rows of runs that reach breakthrough.
    """
    row_no = F.col("row_no")
    marker_row = F.when(F.col("marker") == BREAKTHROUGH_MARKER, row_no).alias(
        "marker_row"
    )
    readings = samples.select("run_id", "row_no", "t_s", *CHANNELS, marker_row)

    row_in_contact = F.when(F.col("force_n") > CONTACT_THRESHOLD_N, row_no)
    readings_with_boundaries = with_window_columns(
        readings.replace(math.nan, None, CHANNELS),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        drop_repeats=True,
        overall={
            "contact_row": F.min(row_in_contact),
            "contact_t_s": F.min_by("t_s", row_in_contact),
            "last_marker": F.max("marker_row"),
        },
        lag={"marker_before": F.col("marker_row")},
    )
    phase = (
        F.when(F.col("marker_before") >= F.col("contact_row"), "tail")
        .when(row_no >= F.col("contact_row"), "drilling")
        .otherwise("approach")
    )
    has_breakthrough = F.coalesce(
        F.col("last_marker") >= F.col("contact_row"), F.lit(False)
    )
    return (
        readings_with_boundaries.withColumn("phase", phase)
        .withColumn("in_hole", has_breakthrough & (F.col("phase") == "drilling"))
        .drop("marker_row", "contact_row", "last_marker", "marker_before")
    )


def phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise force and temperature for each run's approach, drilling and tail phases."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    return (
        with_phases(samples, detect_oversized_groups(samples, ["run_id"]))
        .groupBy("run_id", "phase")
        .agg(
            F.count("*").alias("row_count"),
            F.min("t_s").alias("from_t_s"),
            F.max("t_s").alias("to_t_s"),
            F.avg("force_n").alias("mean_force_n"),
            F.max("force_n").alias("max_force_n"),
            F.max("temp1_c").alias("max_temp_c"),
        )
    )


def setpoint_tracking(
    spark: SparkSession,
    data_dir: str,
    setpoint_n: float = SETPOINT_N,
    reached_within_n: float = 4.0,
    band_n: float = 2.0,
) -> DataFrame:
    """Compute rise time, overshoot and setpoint tracking error for each regulated run.

    Errors are measured over the hold period, from the hole's first to its last reading that is at
    most ``reached_within_n`` below the setpoint (40 N by default).
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    force, row_no = F.col("force_n"), F.col("row_no")
    regulated_samples = samples.join(
        runs.filter(F.col("layout") == "L6"), "run_id", "left_semi"
    )
    row_at_setpoint = F.when(force >= setpoint_n - reached_within_n, row_no)
    readings = with_window_columns(
        with_phases(regulated_samples, oversized_runs).filter(
            F.col("in_hole") & force.isNotNull()
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={
            "held_from": F.min(row_at_setpoint),
            "held_to": F.max(row_at_setpoint),
        },
    )

    in_hold_period = row_no.between(F.col("held_from"), F.col("held_to"))
    error = F.when(in_hold_period, force - setpoint_n)
    in_band = force.between(setpoint_n - band_n, setpoint_n + band_n)
    time_since_contact = F.col("t_s") - F.col("contact_t_s")
    return readings.groupBy("run_id").agg(
        F.greatest(F.max(force) - setpoint_n, F.lit(0.0)).alias("overshoot_n"),
        F.count_if(in_hold_period).alias("held_rows"),
        F.min_by(time_since_contact, F.when(in_hold_period, row_no)).alias(
            "rise_time_s"
        ),
        F.avg(error).alias("mean_error_n"),
        F.sqrt(F.avg(error * error)).alias("rms_error_n"),
        F.avg(F.when(in_hold_period, in_band.cast("double"))).alias("in_band_share"),
    )


def drill_depth_and_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each hole's depth, force impulse and thrust work.

    Force is treated as constant until the next reading. Regulated runs forward-fill the logged feed
    and constant-feed runs use the programmed feed. If neither is known, depth and work are null.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    force = F.col("force_n")
    is_hole_reading = F.col("in_hole") & force.isNotNull()
    readings = with_window_columns(
        with_phases(samples, oversized_runs).filter(F.col("phase") != "tail"),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        latest={"logged_feed": F.col("feed_mm_s")},
        lead={"next_t_s": F.when(is_hole_reading, F.col("t_s"))},
    ).filter(is_hole_reading)

    duration_s = F.greatest(F.col("next_t_s") - F.col("t_s"), F.lit(0.0))
    logged_feed = F.coalesce("logged_feed", F.lit(0.0))
    hole_totals = readings.groupBy("run_id").agg(
        F.sum(duration_s).alias("drill_s"),
        F.sum(force * duration_s).alias("impulse_ns"),
        F.sum(logged_feed * duration_s).alias("logged_depth_mm"),
        F.sum(force * logged_feed * duration_s).alias("logged_work_mj"),
    )

    is_regulated = F.col("layout") == "L6"
    set_feed = F.when(F.col("drill_mode") == "constant_feed", F.col("set_feed_mm_s"))
    depth = F.when(is_regulated, F.col("logged_depth_mm")).otherwise(
        set_feed * F.col("drill_s")
    )
    work = F.when(is_regulated, F.col("logged_work_mj")).otherwise(
        set_feed * F.col("impulse_ns")
    )
    return hole_totals.join(runs, "run_id").select(
        "run_id", "impulse_ns", depth.alias("depth_mm"), (work / 1000).alias("work_j")
    )


def peck_cycles(
    spark: SparkSession, data_dir: str, least_readings: int = 5
) -> DataFrame:
    """Split interval-drilling runs into pecks, with peak force, timing and preceding rest time.

    A peck is at least ``least_readings`` consecutive force readings above the contact threshold.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    force = F.col("force_n")
    force_readings = (
        samples.filter(force.isNotNull() & ~F.isnan(force))
        .select("run_id", "row_no", "t_s", "force_n")
        .join(runs.filter(F.col("drill_mode") == "interval"), "run_id", "left_semi")
    )
    # Gaps and islands: the running count of no-contact readings is constant within a peck.
    segmented_readings = with_window_columns(
        force_readings,
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        drop_repeats=True,
        running_sum={"unloaded_before": (force <= CONTACT_THRESHOLD_N).cast("int")},
    )
    pecks = (
        segmented_readings.filter(force > CONTACT_THRESHOLD_N)
        .groupBy("run_id", "unloaded_before")
        .agg(
            F.count("*").alias("readings"),
            F.min_by("t_s", "row_no").alias("start_t_s"),
            F.max_by("t_s", "row_no").alias("end_t_s"),
            F.max(force).alias("max_force_n"),
        )
        .filter(F.col("readings") >= least_readings)
    )
    numbered_pecks = with_window_columns(
        pecks,
        partition_by=["run_id"],
        order_by=["unloaded_before"],
        split=oversized_runs,
        running_sum={"peck_no": F.lit(1)},
        lag={"previous_end_t_s": F.col("end_t_s")},
    )
    return numbered_pecks.select(
        "run_id",
        F.col("peck_no").cast("int"),
        "readings",
        "start_t_s",
        "end_t_s",
        "max_force_n",
        (F.col("start_t_s") - F.col("previous_end_t_s")).alias("rest_s"),
    )


def breakthrough_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between the force drop and the controller's breakthrough marker.

    The force drop is the first reading below half of the hole's peak that follows the hole's
    last reading at or above that threshold. The lag is negative if the marker came first.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    force = F.col("force_n")
    row_no = F.col("row_no")
    in_hole = F.col("in_hole")
    half_peak = F.col("peak_n") / 2
    samples_with_peak = with_window_columns(
        with_phases(samples, oversized_runs).select(
            "run_id", "row_no", "t_s", "force_n", "in_hole"
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={"peak_n": F.max(F.when(in_hole, force))},
    )
    readings = with_window_columns(
        samples_with_peak.filter(F.col("peak_n").isNotNull()),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={
            "last_strong_row": F.max(F.when(in_hole & (force >= half_peak), row_no))
        },
    )

    has_force_dropped = (row_no > F.col("last_strong_row")) & (force < half_peak)
    return (
        readings.groupBy("run_id", "peak_n")
        .agg(
            F.min_by("t_s", F.when(has_force_dropped, row_no)).alias("drop_t_s"),
            F.max_by("t_s", F.when(in_hole, row_no)).alias("end_t_s"),
        )
        .withColumn("lag_s", F.col("end_t_s") - F.col("drop_t_s"))
    )


def thermal_exposure(
    spark: SparkSession, data_dir: str, hot_c: float = OVERHEAT_THRESHOLD_C
) -> DataFrame:
    """Compute each run's thermal dose and time at or above ``hot_c`` (47 °C by default).

    Specimen temperatures are ordered by time and treated as constant until the next reading.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    temp = F.col("temp1_c")
    # Gaps and islands: the running count of readings below hot_c is constant within a hot interval.
    readings = with_window_columns(
        samples.filter(temp.isNotNull() & ~F.isnan(temp)).select(
            "run_id", "row_no", "t_s", temp
        ),
        partition_by=["run_id"],
        order_by=["t_s", "row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
        running_sum={"spell": (temp < hot_c).cast("int")},
        lead={"next_t_s": F.col("t_s")},
    )

    duration_s = F.coalesce(F.col("next_t_s") - F.col("t_s"), F.lit(0.0))
    ratio = F.when(temp >= DOSE_BASE_C, DOSE_RATIO_ABOVE).otherwise(DOSE_RATIO_BELOW)
    dose = F.when(
        duration_s > 0, duration_s / 60 * F.pow(ratio, DOSE_BASE_C - temp)
    ).otherwise(0.0)
    interval_stats = readings.groupBy("run_id", "spell").agg(
        F.max(temp).alias("max_temp_c"),
        F.sum(F.when(temp >= hot_c, duration_s).otherwise(0.0)).alias("hot_s"),
        F.sum(dose).alias("dose_min"),
    )
    return interval_stats.groupBy("run_id").agg(
        F.max("max_temp_c").alias("max_temp_c"),
        F.sum("hot_s").alias("hot_s"),
        F.max("hot_s").alias("longest_hot_s"),
        F.sum("dose_min").alias("dose_min"),
    )


def tail_heat_peak(
    spark: SparkSession, data_dir: str, near_c: float = 0.25
) -> DataFrame:
    """Measure the specimen's temperature rise after breakthrough and flag possibly missed peaks.

    ``ended_near_peak`` is true if the last reading is within ``near_c`` of the logged peak, so the
    actual peak may have occurred after logging stopped.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    t_s = F.col("t_s")
    temp = F.col("temp1_c")
    break_t_s = F.col("break_t_s")
    has_temp = temp.isNotNull() & ~F.isnan(temp)
    is_marker = F.col("marker") == BREAKTHROUGH_MARKER
    salted_samples = samples.filter(has_temp | is_marker).withColumn(
        "salt", salt_for_position("row_no")
    )
    breakthroughs = salted_samples.groupBy("run_id").agg(
        F.min_by(t_s, F.when(is_marker, F.col("row_no"))).alias("break_t_s"),
        F.explode(F.sequence(F.lit(0), F.max("salt"))).alias("salt"),
    )

    # Duplicates do not affect these min/max aggregates, so no deduplication is needed.
    sort_key = F.struct("t_s", "row_no")
    peaks = (
        salted_samples.filter(has_temp)
        .join(breakthroughs.hint("shuffle_hash"), ["run_id", "salt"])
        .filter(break_t_s.isNotNull())
        .groupBy("run_id", "break_t_s")
        .agg(
            F.max_by(temp, F.when(t_s <= break_t_s, sort_key)).alias("temp_at_break_c"),
            F.max(temp).alias("peak_c"),
            F.min_by(t_s, F.struct(-temp, t_s)).alias("peak_t_s"),
            F.max(t_s).alias("last_t_s"),
            F.max_by(temp, sort_key).alias("last_c"),
        )
    )
    return peaks.select(
        "run_id",
        "temp_at_break_c",
        "peak_c",
        (F.col("peak_t_s") - break_t_s).alias("peak_lag_s"),
        (F.col("peak_c") - F.col("temp_at_break_c")).alias("extra_rise_c"),
        (F.col("last_t_s") - break_t_s).alias("tail_s"),
        (F.col("last_c") >= F.col("peak_c") - near_c).alias("ended_near_peak"),
    )


def breakthrough_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    drops: Sequence[int] = range(10, 100, 10),
    confirmations: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
    tolerance_s: float = 1.0,
) -> DataFrame:
    """Backtest force-drop stop rules on all holes and flag the best for each specimen and mode.

    A rule triggers once ``confirm_rows`` consecutive readings are more than ``drop_pct`` below the
    running peak. A trigger within ``tolerance_s`` of the run's end is a *hit*, and one before that
    is *early*. Low-reading streaks are computed for all drops in one pass and shared by all rules.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])
    window_kwargs = {
        "partition_by": ["run_id"],
        "order_by": ["row_no"],
        "split": oversized_runs,
    }

    force = F.col("force_n")
    reading_no = F.col("place")
    readings = with_window_columns(
        with_phases(samples, oversized_runs).filter(F.col("phase") != "approach"),
        **window_kwargs,
        overall={"end_t_s": F.max_by("t_s", F.when(F.col("in_hole"), F.col("row_no")))},
        running_sum={"place": force.isNotNull().cast("int")},
        running_max={"peak_n": force},
    ).filter(force.isNotNull() & F.col("end_t_s").isNotNull())
    streak_resets = {
        f"high_{drop_pct}": F.when(
            100 * force >= (100 - drop_pct) * F.col("peak_n"), reading_no
        )
        for drop_pct in drops
    }
    streaks = [
        F.struct(
            F.lit(drop_pct).alias("drop_pct"),
            (reading_no - F.col(name)).alias("streak"),
        )
        for drop_pct, name in zip(drops, streak_resets)
    ]
    # Each run's first reading has a streak of 0, so those rows are kept to count the runs.
    lead_times = (
        with_window_columns(readings, **window_kwargs, latest=streak_resets)
        .select("run_id", "place", "t_s", "end_t_s", F.inline(F.array(*streaks)))
        .filter((reading_no == 1) | F.col("streak").isin(*confirmations))
        .groupBy(
            "run_id", "drop_pct", F.col("streak").cast("int").alias("confirm_rows")
        )
        .agg(F.min_by(F.col("end_t_s") - F.col("t_s"), reading_no).alias("lead_s"))
        .join(runs.select("run_id", F.struct(*LABEL_COLUMNS).alias("labels")), "run_id")
        .withColumn(
            "hit_lead_s", F.when(F.abs("lead_s") <= tolerance_s, F.col("lead_s"))
        )
        .checkpoint()
    )

    rule_keys = ["labels", "drop_pct", "confirm_rows"]
    rule_metrics = exact_quantiles(
        lead_times,
        group_by=rule_keys,
        split=detect_oversized_groups(lead_times, rule_keys),
        value="hit_lead_s",
        shares={"median_lead_s": 0.5},
        also=[
            F.count_if(F.col("lead_s") > tolerance_s).alias("early_runs"),
            F.count("hit_lead_s").alias("hit_runs"),
        ],
    )
    missed_runs = F.col("run_count") - F.col("early_runs") - F.col("hit_runs")
    rank_window = Window.partitionBy("labels").orderBy(
        F.desc("hit_runs"), "confirm_rows", "drop_pct"
    )
    return (
        lead_times.filter(F.col("confirm_rows") == 0)
        .groupBy("labels", "drop_pct")
        .agg(F.count("*").alias("run_count"))
        .withColumn("confirm_rows", F.explode(F.lit(list(confirmations))))
        .join(rule_metrics, rule_keys, "left")
        .fillna(0, ["early_runs", "hit_runs"])
        .select(
            "labels.*",
            *rule_keys[1:],
            "run_count",
            "early_runs",
            "hit_runs",
            missed_runs.alias("missed_runs"),
            "median_lead_s",
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
    )
