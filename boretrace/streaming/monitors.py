"""Streaming monitors for rigs, their sensors and their file uploads.

Late messages are included and duplicates are counted once; see ``streaming.late_data``.
"""

import math
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import (
    COUNTS_PER_NEWTON,
    OFF_CODE,
    ON_CODE,
    OVERHEAT_THRESHOLD_C,
    Z_AXIS,
)
from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.plans.reports import (
    MEASURES,
    lab_averages,
    lab_sums,
    compute_run_measures,
)
from boretrace.sources.run_files import (
    add_file_status,
    get_latest_revisions,
    parse_lines,
    split_lines,
)
from boretrace.sources.schemas import (
    FORCE_READINGS,
    RIGS,
    RUN_FILES,
    SCHEMAS,
    TEMP_READINGS,
)
from boretrace.sources.storage import ensure_checkpoint_dir, ensure_dir, new_shared_dir
from boretrace.sources.tables import read_partitions, replace_rows, id_partition, upsert
from boretrace.streaming.history import LaunchBatch, run_launch_stream
from boretrace.streaming.late_data import (
    AVAILABLE_NOW,
    NUM_BUCKETS,
    FILE_SOURCE_OPTIONS,
    LONG_PERIOD_S,
    PARTITION_COLUMNS,
    PERIOD_S,
    PARTITION_FIELDS,
    Trigger,
    checkpoint_batch,
    explode_candidate_periods,
    read_since,
    with_partition_columns,
)
from boretrace.streaming.launches import (
    ALLOWED_LATENESS,
    LaunchTracker,
    get_max_clock_skew,
)

RATE_WINDOW_S = 10
CLEAR_BELOW_C = 45.0
MAX_GAP = timedelta(milliseconds=100)
OVERLOAD_WINDOW = timedelta(seconds=1)
MIN_OVERLOADS = 5
FOLDER_BUCKETS = 64

RIG_STATUS = (
    "rig_id string, site string, last_signal string, signal_at timestamp_ntz, raw_z bigint,"
    " force_at timestamp_ntz, temp_c double, temp_at timestamp_ntz"
)
RIG_RATES = (
    "rig_id string, window_start timestamp_ntz, force_hz double, bad_force bigint,"
    " temp_hz double, bad_temp bigint"
)
OVERHEAT_ALERTS = (
    "launch_id bigint, raised_seq bigint, rig_id string, raised_at timestamp_ntz,"
    " cleared_at timestamp_ntz, readings bigint, peak_c double"
)
SENSOR_UPTIME = (
    "launch_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, readings bigint"
)
FORCE_DURING_READS = (
    "launch_id bigint, seq bigint, temp1_c double, force_count bigint, mean_force_n double,"
    " max_force_n double"
)
OVERLOAD_WINDOWS = (
    "rig_id string, window_start timestamp_ntz, over_count bigint, force_count bigint,"
    " max_force_n double"
)
FOLDER_REPORT = (
    "folder string, file_count bigint, avg_max_force_n double, avg_drill_time_s double,"
    " avg_temp_rise_c double, avg_max_temp_c double"
)

_RIG_WINDOW_KEY = ["rig_id", "window_start", "second", *PARTITION_COLUMNS]

# Tie-break order for equal timestamps: read start, forces, read end. Both bounds are inclusive.
_OPENS, _FORCE, _CLOSES = range(3)


def stream_rig_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a status table with each rig's latest control signal, force and temperature.

    A max aggregate is unaffected by duplicates and delivery order, so the streaming state is one
    row per rig and needs no watermark.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "rig-status")
    state_dir = state_dir or f"{output_dir}/state"
    controls, forces, temps = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        for name in ("control_signals", "force_readings", "temp_readings")
    )

    def latest_non_null(value: Column) -> Column:
        timestamped = F.struct("arrived_at", "launch_id", "seq", value.alias("value"))
        return F.max(F.when(value.isNotNull(), timestamped))

    code = F.col("code")
    signal = latest_non_null(
        F.when(code == F.lit(ON_CODE), "on").when(code == F.lit(OFF_CODE), "off")
    )
    force = latest_non_null(F.get("axes", Z_AXIS))
    temp = latest_non_null(F.when(~F.isnan("ch1_c"), F.col("ch1_c").cast("double")))
    statuses = (
        controls.unionByName(forces, allowMissingColumns=True)
        .unionByName(temps, allowMissingColumns=True)
        .groupBy("rig_id")
        .agg(
            signal["value"].alias("last_signal"),
            signal["arrived_at"].alias("signal_at"),
            force["value"].alias("raw_z"),
            force["arrived_at"].alias("force_at"),
            temp["value"].alias("temp_c"),
            temp["arrived_at"].alias("temp_at"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        rigs = spark.read.schema(RIGS).parquet(f"{data_dir}/rigs.parquet")
        updates = (
            checkpoint_batch(spark, batch_df)
            .join(rigs, "rig_id", "left")
            .select("rig_id", "site", *batch_df.columns[1:])
            .withColumn("bucket", F.pmod(F.hash("rig_id"), NUM_BUCKETS))
        )
        upsert(
            updates, updates["rig_id", "bucket"], f"{output_dir}/rig_status", ["bucket"]
        )

    (
        statuses.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    stored = spark.read.schema(RIG_STATUS).parquet(
        ensure_dir(spark, f"{output_dir}/rig_status")
    )
    return stored.drop("bucket")


def stream_rig_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute each rig's sampling rates and invalid reading counts in ten-second windows.

    The streaming state holds the sequence number ranges received for each active launch. These
    identify new messages, so each batch only adds its counts and no messages are stored.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "rig-rates")
    state_dir = state_dir or f"{output_dir}/state"
    forces, temps = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        .withColumn("feed", F.lit(name))
        for name in ("force_readings", "temp_readings")
    )

    message_columns = ["feed", "launch_id", "seq", "rig_id", "arrived_at"]
    has_ch1, has_ch2 = (
        F.col(name).isNotNull() & ~F.isnan(name) for name in ("ch1_c", "ch2_c")
    )
    forces = forces.select(
        *message_columns, F.get("axes", Z_AXIS).isNotNull().alias("is_good")
    )
    temps = temps.select(*message_columns, (has_ch1 & has_ch2).alias("is_good"))
    is_force = F.col("feed") == "force_readings"
    is_valid = F.col("is_good")
    partials_dir = f"{state_dir}/window_parts"

    def process_batch(batch: LaunchBatch) -> None:
        window = F.window("arrived_at", f"{RATE_WINDOW_S} seconds")
        counts = (
            batch.messages.withColumn("window_start", window["start"])
            .groupBy("rig_id", "window_start")
            .agg(
                F.lit(batch.attempt.batch_id).cast("long").alias("batch_id"),
                F.count_if(is_force & is_valid).alias("good_force"),
                F.count_if(is_force & ~is_valid).alias("bad_force"),
                F.count_if(~is_force & is_valid).alias("good_temp"),
                F.count_if(~is_force & ~is_valid).alias("bad_temp"),
            )
            .checkpoint()
        )
        rates = (
            _upsert_partial_windows(
                counts, ["batch_id"], partials_dir, batch.outline.clock
            )
            .groupBy(_RIG_WINDOW_KEY)
            .agg(
                (F.sum("good_force") / RATE_WINDOW_S).alias("force_hz"),
                F.sum("bad_force").alias("bad_force"),
                (F.sum("good_temp") / RATE_WINDOW_S).alias("temp_hz"),
                F.sum("bad_temp").alias("bad_temp"),
            )
            .checkpoint()
        )
        window_keys = explode_candidate_periods(rates.select(_RIG_WINDOW_KEY))
        upsert(rates, window_keys, f"{output_dir}/rig_rates", PARTITION_COLUMNS)

    result_periods = {partials_dir: PERIOD_S, f"{output_dir}/rig_rates": PERIOD_S}
    stream = forces.unionByName(temps)
    _run_monitor(
        stream,
        process_batch,
        state_dir,
        trigger,
        lateness,
        result_periods,
        keeps_messages=False,
    )
    stored = spark.read.schema(RIG_RATES).parquet(
        ensure_dir(spark, f"{output_dir}/rig_rates")
    )
    return stored.drop(*PARTITION_COLUMNS)


def _run_monitor(
    stream: DataFrame,
    update: Callable[[LaunchBatch], None],
    state_dir: str,
    trigger: Trigger,
    lateness: timedelta,
    results: Mapping[str, int],
    keeps_messages: bool = True,
) -> None:
    """Run a monitor with ``run_launch_stream``, skipping ``update`` for batches with no new data."""
    run_launch_stream(
        stream,
        LaunchTracker(lateness, lead=get_max_clock_skew(stream.sparkSession)),
        state_dir,
        trigger,
        lambda batch: update(batch) if batch.outline.has_news else None,
        results=results,
        keeps_messages=keeps_messages,
        numbers=(F.col("counts"),) if "counts" in stream.columns else (),
    )


def _upsert_partial_windows(
    updates: DataFrame, partial_key: list[str], folder: str, clock: int | None
) -> DataFrame:
    """Upsert partial aggregates of rig windows, and return all partials of the affected windows.

    Several launches can send from one rig at once, but a batch sees only the launches it affects.
    A window's partials may be stored in several periods, so the returned rows have their partition
    columns recomputed from the window start and ``clock``.
    """
    updates = with_partition_columns(updates, "window_start", by_rig=True, clock=clock)
    keys = explode_candidate_periods(updates.select(*_RIG_WINDOW_KEY, *partial_key))
    upsert(updates, keys, folder, PARTITION_COLUMNS)
    (min_second,) = updates.agg(F.min("second")).first()
    partials = (
        read_partitions(keys.select(PARTITION_COLUMNS), folder, updates.schema)
        .filter(F.col("second") >= min_second)
        .join(updates, ["rig_id", "window_start"], "left_semi")
    )
    return with_partition_columns(partials, "window_start", by_rig=True, clock=clock)


def stream_overheat_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Raise an alert when a specimen reaches 47 °C, and clear it below 45 °C.

    The alert state is unchanged between the two thresholds (hysteresis), so alerts do not flap.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "overheat-alerts")
    state_dir = state_dir or f"{output_dir}/state"
    alerts_dir = f"{output_dir}/overheat_alerts"
    alerts_schema = f"{OVERHEAT_ALERTS}, latest_at timestamp_ntz, {PARTITION_FIELDS}"
    temps = (
        spark.readStream.schema(TEMP_READINGS)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{temp_readings.parquet}}")
        .filter(F.col("ch1_c").isNotNull() & ~F.isnan("ch1_c"))
        .withColumn("temp_c", F.col("ch1_c").cast("double"))
        .select("launch_id", "seq", "rig_id", "arrived_at", "temp_c")
    )

    def process_batch(batch: LaunchBatch) -> None:
        new_data_at = F.col("news_at")
        time_ranges = batch.launches.select(
            "launch_id", "news_at", new_data_at.alias("since"), "last_at"
        )
        existing_alerts = read_since(
            time_ranges, alerts_dir, alerts_schema, "cleared_at", LONG_PERIOD_S
        )

        # An open alert that entirely precedes the new data is carried forward as one weighted
        # reading. If new data falls inside an alert, the alert is recomputed from its start.
        open_alerts = existing_alerts.filter(F.col("latest_at") < new_data_at).select(
            "launch_id", "raised_seq", "rig_id", "raised_at", "peak_c", "readings"
        )
        stale_alerts = existing_alerts.filter(
            (F.col("raised_at") < new_data_at) & (F.col("latest_at") >= new_data_at)
        )
        replay_ranges = time_ranges.join(
            stale_alerts["launch_id", "raised_at", "raised_seq"], "launch_id", "left"
        )
        replay_ranges = replay_ranges.withColumn(
            "since", F.coalesce("raised_at", "since")
        )
        readings = (
            batch.read_messages(replay_ranges)
            .filter(F.col("seq") >= F.coalesce("raised_seq", "seq"))
            .select(temps.columns)
            .union(batch.messages.select(temps.columns))
            .withColumn("weight", F.lit(1))
            .union(open_alerts)
        )
        long_launches = detect_oversized_groups(readings, ["launch_id"])

        temp, is_hot = F.col("temp_c"), F.col("is_hot")
        was_hot = F.coalesce("was_hot", F.lit(False))
        threshold_state = F.when(temp >= OVERHEAT_THRESHOLD_C, True).when(
            temp < CLEAR_BELOW_C, False
        )
        states = with_window_columns(
            readings,
            partition_by=["launch_id"],
            order_by=["seq"],
            split=long_launches,
            drop_repeats=True,
            latest={"is_hot": threshold_state},
            lag={"was_hot": threshold_state},
        )
        alert_readings = with_window_columns(
            states.filter(is_hot | was_hot),
            partition_by=["launch_id"],
            order_by=["seq"],
            split=long_launches,
            latest={"raised_seq": F.when(~was_hot, F.col("seq"))},
        )
        alerts = alert_readings.groupBy("launch_id", "raised_seq").agg(
            F.min_by("rig_id", "seq").alias("rig_id"),
            F.min("arrived_at").alias("raised_at"),
            F.max(F.when(~is_hot, F.col("arrived_at"))).alias("cleared_at"),
            F.sum(F.when(is_hot, F.col("weight"))).alias("readings"),
            F.max(temp).alias("peak_c"),
            F.max("arrived_at").alias("latest_at"),
        )
        alerts = with_partition_columns(alerts, "cleared_at", LONG_PERIOD_S)
        replace_rows(existing_alerts, alerts, alerts_dir, PARTITION_COLUMNS)

    stream = temps.withColumn("feed", F.lit("temp_readings"))
    _run_monitor(
        stream, process_batch, state_dir, trigger, lateness, {alerts_dir: LONG_PERIOD_S}
    )
    stored = spark.read.schema(OVERHEAT_ALERTS).parquet(ensure_dir(spark, alerts_dir))
    return stored.drop(*PARTITION_COLUMNS)


def stream_sensor_uptime(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Sessionize each launch's force feed into continuous uptime intervals to reveal outages.

    An interval can last for weeks. New readings can extend or merge intervals but never split them,
    so a batch merges its readings with nearby stored intervals, and no readings are retained.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "sensor-uptime")
    state_dir = state_dir or f"{output_dir}/state"
    uptime_dir = f"{output_dir}/sensor_uptime"
    forces = (
        spark.readStream.schema(FORCE_READINGS)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{force_readings.parquet}}")
        .filter(F.get("axes", Z_AXIS).isNotNull())
        .select("launch_id", F.lit("force_readings").alias("feed"), "seq", "arrived_at")
    )

    def process_batch(batch: LaunchBatch) -> None:
        since = (F.col("news_at") - F.lit(MAX_GAP)).alias("since")
        time_ranges = batch.launches.select("launch_id", since, "last_at")
        existing = read_since(
            time_ranges, uptime_dir, f"{SENSOR_UPTIME}, {PARTITION_FIELDS}", "last_at"
        )
        # In the first batch, existing rows come from another stream whose readings are reprocessed.
        prior_intervals = existing if batch.attempt.batch_id else existing.limit(0)
        intervals = (
            prior_intervals.select(
                "launch_id", "first_at", "last_at", "readings", F.lit(0).alias("seq")
            )
            .union(
                batch.messages.select(
                    "launch_id", "arrived_at", "arrived_at", F.lit(1), "seq"
                )
            )
            .checkpoint()
        )
        window_args = {
            "partition_by": ["launch_id"],
            "order_by": ["first_at", "seq"],
            "split": detect_oversized_groups(intervals, ["launch_id"]),
        }

        gap = F.col("first_at") - F.col("reach_before")
        start = F.when(gap.isNull() | (gap > F.lit(MAX_GAP)), F.col("first_at"))
        with_max_end = with_window_columns(
            intervals, **window_args, running_max={"reach": F.col("last_at")}
        )
        with_prev_end = with_window_columns(
            with_max_end, **window_args, lag={"reach_before": F.col("reach")}
        )
        merged = (
            with_window_columns(with_prev_end, **window_args, latest={"start": start})
            .groupBy("launch_id", F.col("start").alias("first_at"))
            .agg(F.max("last_at").alias("last_at"), F.sum("readings").alias("readings"))
        )
        merged = with_partition_columns(merged, "last_at", clock=batch.outline.clock)
        replace_rows(
            existing,
            batch.attempt.once("stretches", merged),
            uptime_dir,
            PARTITION_COLUMNS,
        )

    result_periods = {uptime_dir: PERIOD_S}
    _run_monitor(
        forces,
        process_batch,
        state_dir,
        trigger,
        lateness,
        result_periods,
        keeps_messages=False,
    )
    stored = spark.read.schema(SENSOR_UPTIME).parquet(ensure_dir(spark, uptime_dir))
    return stored.drop(*PARTITION_COLUMNS)


def stream_force_during_reads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Join each streamed temperature reading to the force statistics for its read interval."""
    output_dir = output_dir or state_dir or new_shared_dir(spark, "force-during-reads")
    state_dir = state_dir or f"{output_dir}/state"
    stats_dir = f"{output_dir}/force_during_reads"
    forces, temps = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        .withColumn("feed", F.lit(name))
        for name in ("force_readings", "temp_readings")
    )

    message_columns = ["feed", "launch_id", "seq", "arrived_at"]
    forces = forces.select(*message_columns, F.get("axes", Z_AXIS).alias("counts"))
    temps = temps.replace(math.nan, None, ["ch1_c"]).select(
        *message_columns, "asked_at", F.col("ch1_c").cast("double").alias("temp1_c")
    )

    def process_batch(batch: LaunchBatch) -> None:
        # Recompute the reads that ended at or after the start of a launch's new data, loading
        # forces from the start of the earliest such read.
        messages = batch.messages.checkpoint()
        is_force = F.col("feed") == "force_readings"
        time_ranges = batch.launches.select(
            "launch_id", F.col("news_at").alias("since"), "last_at"
        )
        temp_reads = (
            batch.read_messages(time_ranges)
            .unionByName(messages)
            .filter(~is_force)
            .select("launch_id", "seq", "asked_at", "arrived_at", "temp1_c")
            .distinct()
            .checkpoint()
        )
        read_ranges = temp_reads.groupBy("launch_id").agg(
            F.min("asked_at").alias("since"), F.max("arrived_at").alias("last_at")
        )
        force_readings = (
            batch.read_messages(read_ranges)
            .unionByName(messages)
            .filter(F.col("counts").isNotNull())
        )
        launch_ids = force_readings.select("launch_id").union(
            temp_reads.select("launch_id")
        )

        # Sensor counts decrease under load, so the minimum count is the maximum force.
        zero_offset = F.col("zero_counts")
        count = F.col("count")
        force_stats = (
            _aggregate_counts_during_reads(
                temp_reads,
                force_readings,
                detect_oversized_groups(launch_ids, ["launch_id"]),
            )
            .join(batch.launches.select("launch_id", "zero_counts"), "launch_id")
            .select(
                "launch_id",
                "seq",
                "temp1_c",
                F.when(zero_offset.isNotNull(), count)
                .otherwise(0)
                .alias("force_count"),
                (
                    (zero_offset - F.try_divide("total", count)) / COUNTS_PER_NEWTON
                ).alias("mean_force_n"),
                ((zero_offset - F.col("least")) / COUNTS_PER_NEWTON).alias(
                    "max_force_n"
                ),
                "arrived_at",
            )
        )
        force_stats = with_partition_columns(
            force_stats, "arrived_at", clock=batch.outline.clock
        )
        existing_stats = read_since(
            time_ranges, stats_dir, force_stats.schema, "arrived_at"
        )
        replace_rows(existing_stats, force_stats, stats_dir, PARTITION_COLUMNS)

    stream = forces.unionByName(temps, allowMissingColumns=True)
    _run_monitor(
        stream, process_batch, state_dir, trigger, lateness, {stats_dir: PERIOD_S}
    )
    stored = spark.read.schema(FORCE_DURING_READS).parquet(ensure_dir(spark, stats_dir))
    return stored.drop(*PARTITION_COLUMNS)


def _aggregate_counts_during_reads(
    temp_reads: DataFrame, forces: DataFrame, long_launches: Column | None
) -> DataFrame:
    """Return the ``count``, sum (``total``) and minimum (``least``) of sensor counts in each read.

    A range join of reads to forces would blow up the row count when many reads overlap. Instead,
    read boundaries split a launch's timeline into segments, and forces are aggregated once per
    segment. A read that overlaps no other is one segment. A longer one is covered by a few aligned
    blocks of 1, 2, 4, ... segments, as in a segment tree.
    """
    start_event = F.struct(F.col("asked_at").alias("at"), F.lit(_OPENS).alias("turn"))
    end_event = F.struct(F.col("arrived_at").alias("at"), F.lit(_CLOSES).alias("turn"))
    boundaries = temp_reads.select(
        "launch_id", "seq", "temp1_c", F.inline(F.array(start_event, end_event))
    )
    force_events = forces.select(
        "launch_id",
        "seq",
        "counts",
        F.col("arrived_at").alias("at"),
        F.lit(_FORCE).alias("turn"),
    )
    is_boundary = F.col("turn") != _FORCE
    timeline = with_window_columns(
        boundaries.unionByName(force_events, allowMissingColumns=True),
        partition_by=["launch_id"],
        order_by=["at", "turn", "seq"],
        split=long_launches,
        drop_repeats=True,
        running_sum={"segment": is_boundary.cast("int")},
    )
    # Each segment starts at a read boundary and carries that read's columns.
    segments = (
        timeline.filter(F.col("segment") > 0)
        .groupBy("launch_id", "segment")
        .agg(
            F.max(F.when(is_boundary, F.col("seq"))).alias("seq"),
            F.max("temp1_c").alias("temp1_c"),
            F.min("at").alias("at"),
            F.count("counts").alias("count"),
            F.sum(F.col("counts").cast("double")).alias("total"),
            F.min("counts").alias("least"),
        )
        .checkpoint()
    )
    segment_ranges = segments.groupBy("launch_id", "seq", "temp1_c").agg(
        F.min("segment").alias("start"),
        F.max("segment").alias("stop"),
        F.max("at").alias("at"),
    )

    def get_block_index(segment: Column) -> Column:
        return F.call_function("shiftright", segment, F.col("level"))

    max_width = (
        segment_ranges.agg(F.max(F.col("stop") - F.col("start"))).first()[0] or 1
    )
    exploded_levels = F.explode(F.lit(list(range(max_width.bit_length()))))
    merge_aggs = [
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.min("least").alias("least"),
    ]
    blocks = (
        segments.withColumn("level", exploded_levels)
        .groupBy("launch_id", "level", get_block_index(F.col("segment")).alias("block"))
        .agg(*merge_aggs)
    )
    # At each level, select the blocks that lie within the read but whose parents do not.
    low = get_block_index(F.col("start") - 1) + 1
    high = get_block_index(F.col("stop"))
    left_edge = F.when((low < high) & (low % 2 == 1), low)
    right_edge = F.when((low < high) & (high % 2 == 1), high - 1)
    return (
        segment_ranges.withColumn("level", exploded_levels)
        .withColumn("block", F.explode(F.array_compact(F.array(left_edge, right_edge))))
        .join(blocks, ["launch_id", "level", "block"])
        .groupBy("launch_id", "seq", "temp1_c", F.col("at").alias("arrived_at"))
        .agg(*merge_aggs)
    )


def stream_overload_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Warn when a rig's force repeatedly exceeds its limit within a one-second sliding window.

    A late-arriving zero offset can also retract warnings.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "overload-windows")
    state_dir = state_dir or f"{output_dir}/state"
    warnings_dir = f"{output_dir}/overload_windows"
    partials_dir = f"{state_dir}/window_parts"
    forces = (
        spark.readStream.schema(FORCE_READINGS)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{force_readings.parquet}}")
        .withColumns({"feed": F.lit("force_readings"), "counts": F.get("axes", Z_AXIS)})
        .drop("axes")
    )

    def process_batch(batch: LaunchBatch) -> None:
        rigs = spark.read.schema(RIGS).parquet(f"{data_dir}/rigs.parquet")
        launches = batch.launches.withColumn(
            "since", F.col("news_at") - F.lit(OVERLOAD_WINDOW)
        )
        time_ranges = launches.select("launch_id", "since", "last_at")

        force = (F.col("zero_counts") - F.col("counts")) / COUNTS_PER_NEWTON
        sliding_window = F.window("arrived_at", "1 second", "500 milliseconds")
        updates = (
            batch.read_messages(time_ranges)
            .unionByName(batch.messages)
            .select("launch_id", "seq", "rig_id", "arrived_at", "counts")
            .distinct()
            .join(rigs, "rig_id")
            .join(launches.select("launch_id", "zero_counts", "since"), "launch_id")
            .withColumn("window_start", sliding_window["start"])
            .filter(F.col("window_start") >= F.col("since"))
            .groupBy("rig_id", "window_start", "launch_id")
            .agg(
                F.count_if(force > F.col("force_limit_n")).alias("over_count"),
                F.count(force).alias("force_count"),
                F.max(force).alias("max_force_n"),
            )
            .checkpoint()
        )
        clock = batch.outline.clock
        partials = _upsert_partial_windows(
            updates, ["launch_id"], partials_dir, clock
        ).checkpoint()
        warnings = (
            partials.groupBy(_RIG_WINDOW_KEY)
            .agg(
                F.sum("over_count").alias("over_count"),
                F.sum("force_count").alias("force_count"),
                F.max("max_force_n").alias("max_force_n"),
            )
            .filter(F.col("over_count") >= MIN_OVERLOADS)
        )
        upsert(
            warnings,
            explode_candidate_periods(partials.select(_RIG_WINDOW_KEY)),
            warnings_dir,
            PARTITION_COLUMNS,
        )

    result_periods = {partials_dir: PERIOD_S, warnings_dir: PERIOD_S}
    _run_monitor(forces, process_batch, state_dir, trigger, lateness, result_periods)
    stored = spark.read.schema(OVERLOAD_WINDOWS).parquet(
        ensure_dir(spark, warnings_dir)
    )
    return stored.drop(*PARTITION_COLUMNS)


def stream_folder_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each folder's averages as run files are uploaded and re-uploaded.

    Each file is parsed once, on arrival, into its run's row of ``file_measures``, which keeps the
    highest revision. Unreadable files are also listed in ``skipped_files``. Sums are stored per
    folder and run partition (``shelf``), so a batch reads only the affected partitions rather than
    whole folders. Channels are resolved by name in both layouts.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or state_dir or new_shared_dir(spark, "live-folder-report")
    state_dir = state_dir or f"{output_dir}/state"
    files_dir = f"{output_dir}/file_measures"
    sums_dir = f"{state_dir}/folder_sums"
    uploads = (
        spark.readStream.schema(RUN_FILES)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{run_files.parquet}}")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        csv_files = get_latest_revisions(batch_df).filter(
            F.col("file_name").endswith(".csv")
        )
        lines = parse_lines(split_lines(csv_files)).drop("line").persist()
        catalog = get_latest_revisions(
            batch_df.select("run_id", "revision", "folder", "file_name")
        )
        measures = compute_run_measures(lines.filter(F.col("is_sample"))).select(
            "run_id", *MEASURES
        )
        incoming = (
            add_file_status(catalog, lines)
            .join(measures, "run_id", "left")
            .withColumn("shelf", id_partition("run_id"))
            .checkpoint()
        )
        lines.unpersist()

        existing = read_partitions(incoming.select("shelf"), files_dir, incoming.schema)
        candidates = existing.unionByName(incoming)
        files = get_latest_revisions(candidates).checkpoint()
        is_readable = F.col("layout").isNotNull()

        # A new revision may move its run out of a folder, whose sums then change as well.
        bucket = F.pmod(F.hash("folder"), FOLDER_BUCKETS).alias("bucket")
        affected_keys = candidates.join(incoming, "run_id", "left_semi").select(
            "folder", "shelf", bucket
        )
        affected_keys = affected_keys.distinct().checkpoint()
        sums = (
            files.filter(is_readable)
            .groupBy("folder", "shelf")
            .agg(*[total.alias(name) for name, total in lab_sums().items()])
            .join(affected_keys, ["folder", "shelf"])
        )
        upsert(sums, affected_keys, sums_dir, ["bucket"])
        report = (
            read_partitions(affected_keys.select("bucket"), sums_dir, sums.schema)
            .join(affected_keys, "folder", "left_semi")
            .groupBy("folder", "bucket")
            .agg(
                F.sum("runs").alias("file_count"),
                *lab_averages({name: F.sum(name) for name in lab_sums()}),
            )
        )
        upsert(
            report,
            affected_keys.drop("shelf"),
            f"{output_dir}/folder_report",
            ["bucket"],
        )

        skipped_files = files.filter(~is_readable).select(
            "run_id", "folder", "file_name", F.col("status").alias("reason"), "shelf"
        )
        upsert(
            skipped_files,
            files["run_id", "shelf"],
            f"{output_dir}/skipped_files",
            ["shelf"],
        )
        # Write this last, so that a replayed batch still sees its runs' previous folders.
        replace_rows(existing, files, files_dir, ["shelf"])

    (
        uploads.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    report_dir = ensure_dir(spark, f"{output_dir}/folder_report")
    return spark.read.schema(FOLDER_REPORT).parquet(report_dir).drop("bucket")
