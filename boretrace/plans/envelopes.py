"""Aggregate curves across all runs of a specimen: by time, depth, lag and frequency.

These replace the overlay of three hand-picked runs. Rows are deduplicated, and NaN is treated as
null.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import LABEL_COLUMNS, BREAKTHROUGH_MARKER
from boretrace.operators.skew import (
    exact_quantiles,
    detect_oversized_groups,
    salt_for_position,
    with_window_columns,
)
from boretrace.plans.drilling import with_phases
from boretrace.sources.schemas import RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir


def specimen_force_envelope(
    spark: SparkSession, data_dir: str, bin_s: float = 0.25
) -> DataFrame:
    """Compute mean and percentile force curves per specimen and mode, aligned at contact.

    Forces are first averaged per run and time bin, so that runs are weighted equally.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    binned_forces = (
        with_phases(samples, detect_oversized_groups(samples, ["run_id"]))
        .where(F.col("in_hole") & F.col("force_n").isNotNull())
        .groupBy(
            "run_id",
            F.floor((F.col("t_s") - F.col("contact_t_s")) / bin_s).alias("bin"),
        )
        .agg(F.avg("force_n").alias("force_n"))
        .join(runs.select("run_id", *LABEL_COLUMNS).dropna(), "run_id")
        .checkpoint()
    )
    return exact_quantiles(
        binned_forces,
        group_by=[*LABEL_COLUMNS, "bin"],
        split=detect_oversized_groups(binned_forces, [*LABEL_COLUMNS, "bin"]),
        value="force_n",
        shares={"p10_n": 0.1, "p50_n": 0.5, "p90_n": 0.9},
        also=[F.count("*").alias("run_count"), F.avg("force_n").alias("mean_n")],
    )


def specimen_heat_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature above ambient per specimen and time offset from breakthrough.

    Readings are first averaged per run and second, so that runs are weighted equally.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    excess = F.col("temp1_c") - F.col("temp2_c")
    is_marker = F.col("marker") == BREAKTHROUGH_MARKER
    has_both_temps = excess.isNotNull() & ~F.isnan(excess)
    salted = samples.where(has_both_temps | is_marker).withColumn(
        "salt", salt_for_position("row_no")
    )
    breakthroughs = (
        salted.groupBy("run_id")
        .agg(
            F.min_by("t_s", F.when(is_marker, F.col("row_no"))).alias("break_t_s"),
            F.explode(F.sequence(F.lit(0), F.max("salt"))).alias("salt"),
        )
        .join(runs.select("run_id", "specimen"), "run_id")
        .dropna()
    )
    return (
        salted.where(has_both_temps)
        .join(breakthroughs.hint("shuffle_hash"), ["run_id", "salt"])
        .withColumns(
            {"offset_s": F.floor(F.col("t_s") - F.col("break_t_s")), "excess_c": excess}
        )
        .select("run_id", "row_no", "specimen", "offset_s", "excess_c")
        .distinct()
        .groupBy("run_id", "specimen", "offset_s")
        .agg(F.avg("excess_c").alias("excess_c"))
        .groupBy("specimen", "offset_s")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("excess_c").alias("mean_excess_c"),
            F.stddev_samp("excess_c").alias("stddev_excess_c"),
            F.max("excess_c").alias("max_excess_c"),
        )
    )


def force_depth_profile(
    spark: SparkSession, data_dir: str, step_mm: float = 0.5
) -> DataFrame:
    """Compute mean force and feed rate by depth, to show a specimen's layers.

    Unlike time, depth aligns holes drilled at different feed rates. It is the feed rate integrated
    over time since contact, using the logged rate for regulated runs and the programmed rate for
    constant-feed runs. Other runs have no known depth and are excluded. Readings are first
    averaged per run and depth bin.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    feed = F.col("feed_mm_s")
    set_feed = F.col("set_feed_mm_s")
    is_regulated = F.col("layout") == "L6"
    has_set_feed = (F.col("drill_mode") == "constant_feed") & set_feed.isNotNull()
    eligible_runs = runs.dropna(subset=LABEL_COLUMNS).where(is_regulated | has_set_feed)
    with_feed = samples.join(
        eligible_runs.select("run_id", "layout", set_feed), "run_id"
    ).withColumn("feed_mm_s", F.when(is_regulated, feed).otherwise(set_feed))

    is_reading = F.col("in_hole") & F.col("force_n").isNotNull()
    readings = with_window_columns(
        with_phases(with_feed, oversized_runs).where(F.col("phase") != "tail"),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        latest={"feed_mm_s": feed},
        lead={"next_t_s": F.when(is_reading, F.col("t_s"))},
    )
    advance_mm = feed * F.greatest(F.col("next_t_s") - F.col("t_s"), F.lit(0.0))
    with_depth = with_window_columns(
        readings.where(is_reading).fillna(0.0, ["feed_mm_s"]),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        running_sum={"depth_after_mm": advance_mm},
    )

    # Round so that floating-point error in the running sum cannot put a reading in the wrong bin.
    depth = F.round(F.col("depth_after_mm") - advance_mm, 9)
    return (
        with_depth.groupBy("run_id", F.floor(depth / step_mm).alias("step"))
        .agg(F.avg("force_n").alias("force_n"), F.avg(feed).alias("feed_mm_s"))
        .join(eligible_runs, "run_id")
        .groupBy(*LABEL_COLUMNS, "step")
        .agg(
            (F.col("step") * step_mm).alias("depth_mm"),
            F.count("*").alias("run_count"),
            F.avg("force_n").alias("mean_force_n"),
            F.stddev_samp("force_n").alias("stddev_force_n"),
            F.avg(feed).alias("mean_feed_mm_s"),
        )
    )


def heat_response_lag(
    spark: SparkSession, data_dir: str, bin_s: float = 0.5, longest_lag: int = 16
) -> DataFrame:
    """Estimate the lag from force to specimen probe heating, and the heating rate per newton.

    For each lag of up to ``longest_lag`` time bins, the mean force of a bin is correlated with the
    heating rate that many bins later. The lag with the highest ``correlation`` is the latency of
    an overheating alarm, and the minimum duration of the tail phase after breakthrough.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    force = F.col("force_n")
    temp = F.col("temp1_c")
    time_bin = F.col("bin")
    readings = with_window_columns(
        samples.replace(math.nan, None, ["force_n", "temp1_c"]),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
    )
    bins = (
        readings.groupBy("run_id", F.floor(F.col("t_s") / bin_s).alias("bin"))
        .agg(F.avg(force).alias("force_n"), F.avg(temp).alias("temp1_c"))
        .checkpoint()
    )
    temps = bins.where(temp.isNotNull())
    prev_temps = temps.select(
        "run_id", (time_bin + 1).alias("bin"), temp.alias("earlier_c")
    )
    heating_rates = temps.join(prev_temps, ["run_id", "bin"]).select(
        "run_id", "bin", ((temp - F.col("earlier_c")) / bin_s).alias("rate_c_s")
    )
    lagged_forces = (
        bins.where(force.isNotNull())
        .join(runs.where(F.col("specimen").isNotNull()), "run_id")
        .withColumn("lag", F.explode(F.lit(list(range(longest_lag + 1)))))
        .select(
            "run_id", (time_bin + F.col("lag")).alias("bin"), "specimen", "lag", force
        )
    )

    stddev_product = F.stddev_pop("rate_c_s") * F.stddev_pop(force)
    return (
        lagged_forces.join(heating_rates, ["run_id", "bin"])
        .groupBy("specimen", "lag")
        .agg(
            (F.col("lag") * bin_s).alias("lag_s"),
            F.count("*").alias("bins"),
            F.try_divide(F.covar_pop("rate_c_s", force), stddev_product).alias(
                "correlation"
            ),
            F.regr_slope("rate_c_s", force).alias("warming_c_per_ns"),
        )
    )


def force_spectrum(
    spark: SparkSession, data_dir: str, segment_readings: int = 64
) -> DataFrame:
    """Compute the cutting force spectrum per specimen and mode; chatter appears as a peak.

    Uses Welch's method. Each hole is split into segments. The last is aligned to the end of the
    hole, so it may overlap the previous one. Power is averaged per ``harmonic``, the number of
    cycles per segment. ``amplitude_n`` is the amplitude of a sine wave with that power.

    Segments with stalled or decreasing timestamps and holes shorter than one segment are excluded,
    and counted in ``unsteady_segments`` and ``short_holes``. A group with no valid segments
    produces a single row with a null harmonic.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    forces = with_phases(samples, oversized_runs).where(
        F.col("in_hole") & F.col("force_n").isNotNull()
    )
    numbered = with_window_columns(
        forces.select("run_id", "row_no", "t_s", "force_n"),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={"size": F.count("*")},
        running_sum={"place": F.lit(1)},
        lag={"t_before": F.col("t_s")},
    )
    gap = F.col("t_s") - F.col("t_before")
    index = F.col("place") - 1
    last_start = F.greatest(F.col("size") - segment_readings, F.lit(0))
    segment_start = F.least(index - index % segment_readings, last_start)
    starts = F.array(
        segment_start, F.when(index >= last_start, last_start).otherwise(segment_start)
    )
    segments = (
        numbered.withColumn("start", F.explode(F.array_distinct(starts)))
        .groupBy("run_id", "start")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "force_n")))["force_n"].alias(
                "forces"
            ),
            F.avg(gap).alias("gap_s"),
            ((F.min(gap) >= 0) & (F.max(gap) < 3 * F.avg(gap))).alias("is_steady"),
        )
        .join(runs.select("run_id", F.struct(*LABEL_COLUMNS).alias("labels")), "run_id")
        .checkpoint()
    )
    is_complete = F.size("forces") == segment_readings
    excluded_counts = segments.groupBy("labels").agg(
        F.count_if(is_complete & ~F.col("is_steady")).alias("unsteady_segments"),
        F.count_if(~is_complete).alias("short_holes"),
    )

    @F.pandas_udf("array<double>")
    def compute_amplitudes(forces: pd.Series) -> pd.Series:
        values = np.stack(forces.to_list())
        x = np.linspace(-1, 1, segment_readings)
        slopes = values @ x / (x @ x)
        detrended = values - values.mean(axis=1, keepdims=True) - np.outer(slopes, x)
        hann_window = np.hanning(segment_readings + 1)[:-1]
        return pd.Series(
            list(2 * np.abs(np.fft.rfft(detrended * hann_window)) / hann_window.sum())
        )

    harmonic = F.col("harmonic")
    amplitude = F.col("amplitude_n")
    by_harmonic = F.posexplode(compute_amplitudes("forces")).alias(
        "harmonic", "amplitude_n"
    )
    spectra = (
        segments.where(is_complete & F.col("is_steady"))
        .select("labels", "gap_s", by_harmonic)
        .where((harmonic > 0) & (harmonic < segment_readings / 2))
        .groupBy("labels", "harmonic")
        .agg(
            (harmonic / (segment_readings * F.avg("gap_s"))).alias("frequency_hz"),
            F.count("*").alias("segments"),
            F.sqrt(F.avg(amplitude * amplitude)).alias("amplitude_n"),
        )
    )
    return (
        spectra.join(excluded_counts, "labels", "right")
        .select("labels.*", *spectra.columns[1:], "unsteady_segments", "short_holes")
        .fillna(0, ["segments"])
    )
