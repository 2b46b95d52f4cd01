"""Sessionize control signals and build each session's run log from the sensor feeds.

ON starts a session. OFF reports breakthrough; the logger then keeps recording for a fixed *tail*
period to capture the temperature peak, and processes no further signals until the tail ends.
Messages are deduplicated.
"""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import (
    SAMPLE_COLUMNS,
    CHANNELS,
    COUNTS_PER_NEWTON,
    BREAKTHROUGH_MARKER,
    OFF_CODE,
    ON_CODE,
    PACKET_BYTES,
    Z_AXIS,
    decode_big_endian_float,
)
from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.plans.feeds import (
    compute_feed_extents,
    quarantine_partial_launches,
    with_zero_offsets,
)
from boretrace.plans.reports import compute_run_measures
from boretrace.sources.schemas import (
    CONTROL_SIGNALS,
    FEED_PACKETS,
    FORCE_READINGS,
    LOGGER_LAUNCHES,
    RUN_FILES,
    RUN_SAMPLES,
    RUNS,
    SCHEMAS,
    TEMP_READINGS,
)
from boretrace.sources.storage import (
    ensure_checkpoint_dir,
    get_file_type,
    ensure_dir,
    new_shared_dir,
)
from boretrace.sources.tables import id_partition, upsert

SESSION_TAIL = timedelta(seconds=11)

RUN_IDS_SCHEMA = "launch_id bigint, start_at timestamp_ntz, run_id bigint"

# Event kinds, numbered in tie-break order for events with the same timestamp.
_ON, _PACKET, _FORCE, _TEMPERATURE, _OFF = range(5)


def control_signal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each control signal's effective time, accounting for the delay after every stop."""
    signals = spark.read.schema(CONTROL_SIGNALS).parquet(
        f"{data_dir}/control_signals.parquet"
    )

    delay_s = (F.col("effect_at") - F.col("arrived_at")).cast("decimal(18,6)")
    return (
        _compute_signal_effects(
            signals, detect_oversized_groups(signals, ["launch_id"])
        )
        .withColumn("held_us", (delay_s * 1_000_000).cast("long"))
        .select("launch_id", "seq", "is_on", "effect_at", "held_us", "outcome")
    )


def _compute_signal_effects(
    signals: DataFrame, long_launches: Column | None
) -> DataFrame:
    """Filter to ON and OFF signals and add ``is_on``, ``effect_at`` and ``outcome``.

    A signal is delayed until the previous one takes effect, plus the tail if that was an OFF. With
    ``prior_tail_time`` as the sum of all preceding tails, this recurrence has the closed form
    ``prior_tail_time + running maximum of (arrived_at - prior_tail_time)``.
    """
    code = F.col("code")
    is_on = F.col("is_on")
    was_on = F.col("was_on")
    decoded = signals.filter(code.isin(F.lit(ON_CODE), F.lit(OFF_CODE))).select(
        "launch_id", "seq", "arrived_at", (code == F.lit(ON_CODE)).alias("is_on")
    )
    with_off_counts = with_window_columns(
        decoded,
        partition_by=["launch_id"],
        order_by=["seq"],
        split=long_launches,
        drop_repeats=True,
        running_sum={"offs_so_far": (~is_on).cast("int")},
        lag={"was_on": is_on},
    )
    prior_tail_time = F.lit(SESSION_TAIL) * (
        F.col("offs_so_far") - (~is_on).cast("int")
    )
    with_running_max = with_window_columns(
        with_off_counts,
        partition_by=["launch_id"],
        order_by=["seq"],
        split=long_launches,
        running_max={"unheld_at": F.col("arrived_at") - prior_tail_time},
    )
    outcome = (
        F.when(is_on & was_on, "restart")
        .when(is_on, "open")
        .when(was_on, "stop")
        .otherwise("idle_stop")
    )
    return with_running_max.withColumns(
        {"effect_at": F.col("unheld_at") + prior_tail_time, "outcome": outcome}
    )


def sessionize_signals(
    signals: DataFrame, long_launches: Column | None, keep_idle: bool = False
) -> DataFrame:
    """Assign ON and OFF signals to sessions. ``keep_idle`` also keeps OFFs between sessions.

    Each row has ``seq``, ``is_on`` and ``effect_at``, plus its session's number, start and end.
    The first signal of a session has the ``outcome`` "open".
    """
    is_session_start = F.col("outcome") == "open"
    tail_end = F.when(
        F.col("outcome") == "stop", F.col("effect_at") + F.lit(SESSION_TAIL)
    )
    should_keep = (F.col("outcome") != "idle_stop") | keep_idle
    sessionized = with_window_columns(
        _compute_signal_effects(signals, long_launches).filter(should_keep),
        partition_by=["launch_id"],
        order_by=["seq"],
        split=long_launches,
        running_sum={"session_no": is_session_start.cast("int")},
        latest={"start_at": F.when(is_session_start, F.col("effect_at"))},
        lead={"next_end_at": tail_end},
    )
    return sessionized.withColumn("end_at", F.coalesce(tail_end, "next_end_at")).select(
        "launch_id",
        "session_no",
        "seq",
        "is_on",
        "outcome",
        "effect_at",
        "start_at",
        "end_at",
    )


def control_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build logging sessions from the start and stop signals, including the 11-second tail.

    ``off_at`` and ``end_at`` are null for sessions that are still open.
    """
    signals = spark.read.schema(CONTROL_SIGNALS).parquet(
        f"{data_dir}/control_signals.parquet"
    )

    is_on = F.col("is_on")
    effect_at = F.col("effect_at")
    return (
        sessionize_signals(signals, detect_oversized_groups(signals, ["launch_id"]))
        .groupBy("launch_id", "session_no")
        .agg(
            F.count_if(is_on).alias("on_count"),
            F.min("start_at").alias("start_at"),
            F.max(F.when(is_on, effect_at)).alias("last_on_at"),
            F.max(F.when(~is_on, effect_at)).alias("off_at"),
            F.max("end_at").alias("end_at"),
        )
    )


def session_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, tail and idle readings per rig and feed.

    Signals and readings are unioned into one timeline per launch, and each reading is classified
    by the most recent preceding signal.
    """
    signals = spark.read.schema(CONTROL_SIGNALS).parquet(
        f"{data_dir}/control_signals.parquet"
    )
    feeds = [
        spark.read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
        .select("launch_id", "seq", "rig_id", "arrived_at", F.lit(name).alias("feed"))
        for name in ("force_readings", "temp_readings", "feed_packets")
    ]
    readings = reduce(DataFrame.unionByName, feeds)

    signal_events = sessionize_signals(
        signals, detect_oversized_groups(signals, ["launch_id"])
    ).select(
        "launch_id",
        "seq",
        F.col("effect_at").alias("arrived_at"),
        F.struct("is_on", "end_at").alias("switch"),
    )
    launch_ids = readings.select("launch_id").union(signals.select("launch_id"))
    timeline = with_window_columns(
        readings.unionByName(signal_events, allowMissingColumns=True),
        partition_by=["launch_id"],
        # Signals have a null feed, so they sort before readings with the same timestamp.
        order_by=["arrived_at", "feed", "seq"],
        split=detect_oversized_groups(launch_ids, ["launch_id"]),
        drop_repeats=True,
        latest={"switch": F.col("switch")},
    )

    session_state = (
        F.when(F.col("switch.is_on"), "active")
        .when(F.col("arrived_at") < F.col("switch.end_at"), "tail")
        .otherwise("idle")
    )
    return (
        timeline.filter(F.col("feed").isNotNull())
        .groupBy("rig_id", "feed")
        .agg(
            F.count_if(session_state == "active").alias("active_rows"),
            F.count_if(session_state == "tail").alias("tail_rows"),
            F.count_if(session_state == "idle").alias("idle_rows"),
        )
    )


def backfill_session_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill both loggers' run logs from the recorded feeds into one date-partitioned table.

    For each registered launch with force readings in the input, its sessions in ``session_logs``
    are replaced across all dates. Other launches are left unchanged, as are those with less input
    data than was previously merged; the latter are recorded in ``partial_launches``. Dates are
    subpartitioned by ``shelf``, and only partitions with a changed session are rewritten. Launches
    without a valid zero offset are written to ``refused_launches``.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "backfill")
    launches = spark.read.schema(LOGGER_LAUNCHES).parquet(
        f"{data_dir}/logger_launches.parquet"
    )
    signals = spark.read.schema(CONTROL_SIGNALS).parquet(
        f"{data_dir}/control_signals.parquet"
    )
    forces = spark.read.schema(FORCE_READINGS).parquet(
        f"{data_dir}/force_readings.parquet"
    )
    temps = spark.read.schema(TEMP_READINGS).parquet(
        f"{data_dir}/temp_readings.parquet"
    )
    packets = spark.read.schema(FEED_PACKETS).parquet(
        f"{data_dir}/feed_packets.parquet"
    )

    extents = compute_feed_extents(
        launches,
        control_signals=signals,
        force_readings=forces,
        temp_readings=temps,
        feed_packets=packets,
    ).checkpoint()
    partial_launches = quarantine_partial_launches(extents, output_dir)
    launches = launches.join(partial_launches, "launch_id", "left_anti")
    forces = forces.withColumn("counts", F.get("axes", Z_AXIS))
    launch_offsets = (
        with_zero_offsets(launches, forces)
        .withColumn("shelf", id_partition("launch_id"))
        .checkpoint()
    )
    rejected_launches = launch_offsets.filter(F.col("status") != "ok").select(
        "launch_id", "rig_id", "status", "zero_counts", "read_at", "shelf"
    )
    upsert(
        rejected_launches,
        launch_offsets["launch_id", "shelf"],
        f"{output_dir}/refused_launches",
        ["shelf"],
    )

    valid_signals = (
        sessionize_signals(signals, detect_oversized_groups(signals, ["launch_id"]))
        .join(launch_offsets.filter(F.col("status") == "ok"), "launch_id")
        .checkpoint()
    )
    logs = (
        _build_session_logs(valid_signals, forces, temps, packets, extents, ["rig_id"])
        .withColumn("start_date", F.col("start_at").cast("date"))
        .select(
            "launch_id",
            "session_no",
            "row_no",
            "rig_id",
            "start_date",
            "layout",
            *SAMPLE_COLUMNS,
        )
    )
    partitioned_logs = logs.withColumn("shelf", id_partition("launch_id"))
    logs_dir = ensure_dir(spark, f"{output_dir}/session_logs")
    existing_sessions = (
        spark.read.schema(partitioned_logs.schema)
        .parquet(logs_dir)
        .select("launch_id", "session_no", "start_date", "shelf")
        .distinct()
        .join(
            launch_offsets.filter(F.col("status") != "no_reading"),
            "launch_id",
            "left_semi",
        )
        .checkpoint()
    )
    upsert(partitioned_logs, existing_sessions, logs_dir, ["start_date", "shelf"])
    return (
        spark.read.schema(partitioned_logs.schema)
        .parquet(logs_dir)
        .select(logs.columns)
    )


def archive_logged_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign run IDs to completed live sessions and upsert them into the run and sample tables.

    The output directory contains ``runs.parquet`` and ``run_samples.parquet``, so any report can
    use it as input. ``session_runs`` maps sessions to runs, and ``left_out_sessions`` lists the
    excluded sessions with a reason.

    IDs descend from below the lowest ID in use to avoid collisions with later uploads. They are
    persisted first, in ``run_ids``, so a session's ID is stable while its launch and start time
    are unchanged. A run is listed only while all of its samples are stored. Launches with less
    input data than was previously merged are left unchanged; see ``partial_launches``.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "live-archive")
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    launches = spark.read.schema(LOGGER_LAUNCHES).parquet(
        f"{data_dir}/logger_launches.parquet"
    )
    signals = spark.read.schema(CONTROL_SIGNALS).parquet(
        f"{data_dir}/control_signals.parquet"
    )
    forces = spark.read.schema(FORCE_READINGS).parquet(
        f"{data_dir}/force_readings.parquet"
    )
    temps = spark.read.schema(TEMP_READINGS).parquet(
        f"{data_dir}/temp_readings.parquet"
    )
    packets = spark.read.schema(FEED_PACKETS).parquet(
        f"{data_dir}/feed_packets.parquet"
    )
    runs_dir = f"{output_dir}/runs.parquet"
    samples_dir = f"{output_dir}/run_samples.parquet"
    runs, samples = (
        df.withColumn("shelf", id_partition("run_id")) for df in (runs, samples)
    )

    if get_file_type(spark, f"{runs_dir}/_SUCCESS") == FileType.NotFound:
        clean_samples = samples.replace(math.nan, None, CHANNELS).dropDuplicates(
            ["run_id", "row_no"]
        )
        upsert(
            clean_samples, samples["run_id", "shelf"].distinct(), samples_dir, ["shelf"]
        )
        upsert(runs, runs["run_id", "shelf"], runs_dir, ["shelf"])

    extents = compute_feed_extents(
        launches,
        control_signals=signals,
        force_readings=forces,
        temp_readings=temps,
        feed_packets=packets,
    ).checkpoint()
    partial_launches = quarantine_partial_launches(extents, output_dir)
    signals = signals.join(partial_launches, "launch_id", "left_anti")
    forces = forces.withColumn("counts", F.get("axes", Z_AXIS))
    exclusion_reason = (
        F.when(F.col("status").isNull(), "launch_unlisted")
        .when(F.col("status") != "ok", "no_zero")
        .when(F.col("end_at").isNull(), "still_open")
    )
    classified_signals = (
        sessionize_signals(signals, detect_oversized_groups(signals, ["launch_id"]))
        .join(with_zero_offsets(launches, forces), "launch_id", "left")
        .withColumns({"reason": exclusion_reason, "shelf": id_partition("launch_id")})
        .checkpoint()
    )
    sessions = classified_signals.filter(F.col("outcome") == "open")
    session_key = ["launch_id", "start_at"]
    completed_sessions = sessions.filter(F.col("reason").isNull())

    ids_dir = ensure_dir(spark, f"{output_dir}/run_ids")
    run_ids = spark.read.schema(RUN_IDS_SCHEMA).parquet(ids_dir)
    used_id_dfs = [df.select("run_id") for df in (runs, samples, uploads, run_ids)]
    (min_run_id,) = (
        reduce(DataFrame.union, used_id_dfs)
        .agg(F.least(F.min("run_id"), F.lit(0)))
        .first()
    )
    new_sessions = completed_sessions.join(
        run_ids, session_key, "left_anti"
    ).withColumn("everyone", F.lit(True))
    new_run_ids = with_window_columns(
        new_sessions,
        partition_by=["everyone"],
        order_by=session_key,
        split=detect_oversized_groups(new_sessions, ["everyone"]),
        running_sum={"place": F.lit(1)},
    ).select(*session_key, (min_run_id - F.col("place")).alias("run_id"))
    new_run_ids.checkpoint().write.mode("append").parquet(ids_dir)
    run_ids = spark.read.schema(RUN_IDS_SCHEMA).parquet(ids_dir)

    # Delete stale runs: late data can shift a session's start or invalidate its zero offset.
    input_launches = sessions.select("launch_id", "shelf").distinct()
    affected_runs = run_ids.join(input_launches, "launch_id", "left_semi").select(
        "*", id_partition("run_id")
    )
    stale_runs = affected_runs.join(completed_sessions, session_key, "left_anti")
    upsert(runs.limit(0), stale_runs["run_id", "shelf"], runs_dir, ["shelf"])

    valid_signals = classified_signals.filter(F.col("reason").isNull()).join(
        run_ids, session_key
    )
    logs = _build_session_logs(
        valid_signals, forces, temps, packets, extents, ["rig_id", "run_id"]
    )
    new_samples = logs.withColumn("shelf", id_partition("run_id")).select(
        samples.columns
    )
    upsert(new_samples, affected_runs["run_id", "shelf"], samples_dir, ["shelf"])

    archived_sessions = completed_sessions.join(run_ids, session_key)
    session_runs = archived_sessions.select(
        "launch_id", "session_no", "start_at", "run_id", "shelf"
    )
    upsert(session_runs, input_launches, f"{output_dir}/session_runs", ["shelf"])
    new_runs = archived_sessions.select(
        "run_id",
        "rig_id",
        F.col("start_at").alias("started_at"),
        F.when(F.col("logger") == "constant", "L5").otherwise("L6").alias("layout"),
        id_partition("run_id"),
    )
    unlabelled_runs = runs.limit(0).unionByName(new_runs, allowMissingColumns=True)
    upsert(unlabelled_runs, new_runs["run_id", "shelf"], runs_dir, ["shelf"])
    excluded_sessions = sessions.filter(F.col("reason").isNotNull()).select(
        "launch_id", "session_no", "start_at", "reason", "shelf"
    )
    upsert(
        excluded_sessions, input_launches, f"{output_dir}/left_out_sessions", ["shelf"]
    )

    merged_runs = spark.read.schema(RUNS).parquet(runs_dir)
    merged_samples = spark.read.schema(RUN_SAMPLES).parquet(samples_dir)
    merged_session_runs = spark.read.schema(session_runs.schema).parquet(
        f"{output_dir}/session_runs"
    )
    return (
        merged_runs.join(merged_session_runs, "run_id", "left")
        .join(merged_samples.groupBy("run_id").count(), "run_id", "left")
        .join(compute_run_measures(merged_samples), "run_id", "left")
        .select(
            F.when(F.col("launch_id").isNull(), "archive")
            .otherwise("live")
            .alias("origin"),
            F.coalesce("launch_id", "run_id").alias("source_id"),
            F.coalesce("session_no", F.lit(0)).alias("session_no"),
            "run_id",
            "rig_id",
            "started_at",
            "layout",
            F.coalesce("count", F.lit(0)).alias("row_count"),
            "max_force_n",
            "drill_time_s",
            "max_temp_c",
            "temp_rise_c",
        )
    )


def _build_session_logs(
    signals: DataFrame,
    forces: DataFrame,
    temps: DataFrame,
    packets: DataFrame,
    extents: DataFrame,
    carry: Sequence[str],
) -> DataFrame:
    """Apply ``build_log_rows`` to the recorded feeds and add a per-session ``row_no``."""
    long_launches = detect_oversized_groups(extents, ["launch_id"], frequency="rows")
    return with_window_columns(
        build_log_rows(
            signals, forces, temps, packets, long_launches=long_launches, carry=carry
        ),
        partition_by=["launch_id", "session_no"],
        order_by=["arrived_at", "kind", "seq"],
        split=long_launches,
        running_sum={"row_no": F.lit(1)},
    )


def build_log_rows(
    signals: DataFrame,
    force_readings: DataFrame,
    temp_readings: DataFrame | None = None,
    feed_packets: DataFrame | None = None,
    *,
    long_launches: Column | None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the loggers' output rows. Their sort key is ``arrived_at``, ``kind`` and ``seq``.

    ``signals`` is the output of ``sessionize_signals`` joined with each launch's ``logger`` and
    ``zero_counts``; the columns named in ``carry`` are propagated to the session's rows.
    ``force_readings`` must have the Z-axis value in ``counts``.

    A session logs each force reading that arrives during it, each temperature reading requested
    and received within it, and a marker at its OFF. Rows are numbered by arrival, but temperatures
    are timed by their request. The constant-feed logger measures elapsed time from the latest ON.
    The regulation logger measures it from the first force reading after that ON, drops earlier
    temperatures, and writes each new feed rate once, on the next force row.
    """
    # Union all feeds into one timeline per launch, which needs a single shuffle and no range join.
    message_cols = ["launch_id", "seq", "arrived_at"]
    null_double = F.lit(None).cast("double")
    session = F.struct(
        "session_no",
        "start_at",
        "end_at",
        "zero_counts",
        *carry,
        F.col("effect_at").alias("on_at"),
        (F.col("logger") == "regulation").alias("is_regulated"),
    )
    events = signals.withColumn("arrived_at", F.col("effect_at")).select(
        *message_cols,
        F.when(F.col("is_on"), _ON).otherwise(_OFF).alias("kind"),
        F.col("effect_at").alias("clock"),
        F.when(F.col("is_on"), session).alias("session"),
        *[null_double.alias(name) for name in ("feed_mm_s", "temp1_c", "temp2_c")],
    )
    force_events = force_readings.filter(F.col("counts").isNotNull()).select(
        *message_cols,
        F.lit(_FORCE).alias("kind"),
        F.col("arrived_at").alias("clock"),
        "counts",
    )
    events = events.unionByName(force_events, allowMissingColumns=True)
    if temp_readings is not None:
        temp_events = temp_readings.replace(math.nan, None, ["ch1_c", "ch2_c"]).select(
            *message_cols,
            F.lit(_TEMPERATURE).alias("kind"),
            F.col("asked_at").alias("clock"),
            F.col("ch1_c").cast("double").alias("temp1_c"),
            F.col("ch2_c").cast("double").alias("temp2_c"),
        )
        events = events.unionByName(temp_events, allowMissingColumns=True)
    if feed_packets is not None:
        packet_events = feed_packets.filter(F.length("payload") == PACKET_BYTES).select(
            *message_cols,
            F.lit(_PACKET).alias("kind"),
            F.col("arrived_at").alias("clock"),
            decode_big_endian_float(F.col("payload")).alias("feed_mm_s"),
        )
        events = events.unionByName(packet_events, allowMissingColumns=True)

    # Forward-fill the logger state onto each event.
    kind = F.col("kind")
    event_time = F.col("clock")
    prev_force_at = F.col("force_before")
    is_force = kind == _FORCE
    on_at = F.col("session.on_at")
    end_at = F.col("session.end_at")
    timeline = with_window_columns(
        events,
        partition_by=["launch_id"],
        order_by=["clock", "kind", "seq"],
        split=long_launches,
        drop_repeats=True,
        latest={
            "session": F.col("session"),
            "packet": F.when(kind == _PACKET, F.struct("clock", "feed_mm_s")),
        },
        lag={"force_before": F.when(is_force, event_time)},
    )
    is_first_since_on = is_force & (prev_force_at.isNull() | (prev_force_at < on_at))
    session_events = with_window_columns(
        timeline.filter(
            on_at.isNotNull() & (end_at.isNull() | (F.col("arrived_at") < end_at))
        ),
        partition_by=["launch_id"],
        order_by=["clock", "kind", "seq"],
        split=long_launches,
        latest={"first_force_at": F.when(is_first_since_on, event_time)},
    )

    # Convert the events to log rows.
    is_regulated = F.col("session.is_regulated")
    packet_at = F.col("packet.clock")
    first_force_at = F.when(F.col("first_force_at") >= on_at, F.col("first_force_at"))
    origin_at = F.when(is_regulated, first_force_at).otherwise(on_at)
    is_new_packet = prev_force_at.isNull() | (packet_at > prev_force_at)
    should_log_feed = (
        is_regulated
        & is_force
        & is_new_packet
        & (packet_at >= F.col("session.start_at"))
    )
    is_logged = (
        is_force | (kind == _OFF) | ((kind == _TEMPERATURE) & origin_at.isNotNull())
    )
    return session_events.filter(is_logged).select(
        *message_cols,
        "kind",
        "session.session_no",
        "session.start_at",
        *[f"session.{name}" for name in carry],
        origin_at.alias("origin_at"),
        F.when(is_regulated, "L6").otherwise("L5").alias("layout"),
        F.coalesce(
            (event_time - origin_at).cast("decimal(18,6)").cast("double"), F.lit(0.0)
        ).alias("t_s"),
        ((F.col("session.zero_counts") - F.col("counts")) / COUNTS_PER_NEWTON).alias(
            "force_n"
        ),
        F.when(should_log_feed, F.col("packet.feed_mm_s")).alias("feed_mm_s"),
        "temp1_c",
        "temp2_c",
        F.when(kind == _OFF, BREAKTHROUGH_MARKER).alias("marker"),
    )
