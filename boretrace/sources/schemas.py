"""Input table schemas. ``<data_dir>/<name>.parquet`` may be a single file or a directory."""

RIGS = "rig_id string, site string, force_limit_n double"
RUNS = (
    "run_id bigint, rig_id string, started_at timestamp_ntz, layout string, specimen string,"
    " drill_mode string, drill_mm double, set_feed_mm_s double"
)
# Sparse sample rows from archived runs. ``row_no`` is the position in the file and does not imply
# time order. Rows with the same ``run_id`` and ``row_no`` are duplicates.
RUN_SAMPLES = (
    "run_id bigint, row_no bigint, rig_id string, t_s double, force_n double,"
    " feed_mm_s double, temp1_c double, temp2_c double, marker string"
)
RUN_FILES = (
    "run_id bigint, revision int, rig_id string, folder string, file_name string,"
    " uploaded_at timestamp_ntz, content binary"
)
COMPARISON_PICKS = "comparison_id bigint, slot int, run_id bigint"
LOGGER_LAUNCHES = "launch_id bigint, rig_id string, started_at timestamp_ntz, logger string, echo boolean"
TOOL_LOGS = "log_id bigint, rig_id string, body string"
DRILL_BITS = "bit_id bigint, kind string, drill_mm double, holes_before int"
RUN_BITS = "run_id bigint, bit_id bigint"

# Each live feed numbers its messages by ``seq`` within a launch, and ``arrived_at`` is
# non-decreasing in ``seq``. Messages may be duplicated, delivered out of order, or lost.
_MESSAGE_FIELDS = (
    "launch_id bigint, seq bigint, rig_id string, arrived_at timestamp_ntz"
)
FORCE_READINGS = f"{_MESSAGE_FIELDS}, axes array<bigint>"
TEMP_READINGS = f"{_MESSAGE_FIELDS}, asked_at timestamp_ntz, ch1_c float, ch2_c float"
FEED_PACKETS = f"{_MESSAGE_FIELDS}, payload binary"
CONTROL_SIGNALS = f"{_MESSAGE_FIELDS}, code binary"

SCHEMAS = {
    "rigs": RIGS,
    "runs": RUNS,
    "run_samples": RUN_SAMPLES,
    "run_files": RUN_FILES,
    "comparison_picks": COMPARISON_PICKS,
    "logger_launches": LOGGER_LAUNCHES,
    "force_readings": FORCE_READINGS,
    "temp_readings": TEMP_READINGS,
    "feed_packets": FEED_PACKETS,
    "control_signals": CONTROL_SIGNALS,
    "tool_logs": TOOL_LOGS,
    "drill_bits": DRILL_BITS,
    "run_bits": RUN_BITS,
}
