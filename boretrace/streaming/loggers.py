"""Streaming jobs for the two loggers: turn live feeds into run files, console output and tables.

Each launch's sessions, clock origin and last feed value are kept in keyed state
(``streaming.logger_state``), which converts messages to rows of the ``session_logs`` table. For
each launch, a micro-batch falls into one of three cases:

- In order. Its rows are appended without reading any stored rows or messages.
- Slightly late. The state re-emits the rows from the earliest change (``news_at``) onward, and
  they replace the stored ones.
- Late, very large, replayed, or for a launch whose state was evicted. The rows are recomputed from
  the stored messages by ``plans.sessions.build_log_rows``, which the batch backfill also uses.
  Recomputation resumes from the last stored row before ``news_at`` instead of the session start.

The launch list is also read as a stream, so a launch may be listed after its messages arrive.
"""

import io
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple, TextIO

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boretrace.functions.readings import (
    CONTACT_THRESHOLD_N,
    OFF_CODE,
    ON_CODE,
    PACKET_BYTES,
    Z_AXIS,
    decode_big_endian_float,
)
from boretrace.operators.skew import (
    DEFAULT_TASK_ROWS,
    TASK_ROWS_SETTING,
    detect_oversized_groups,
    with_window_columns,
)
from boretrace.plans.sessions import SESSION_TAIL, build_log_rows, sessionize_signals
from boretrace.sources.run_files import (
    LAYOUTS,
    LINE_END,
    format_csv_line,
    run_file_name,
    write_run_files,
)
from boretrace.sources.schemas import SCHEMAS
from boretrace.sources.storage import (
    get_file_type,
    ensure_dir,
    new_shared_dir,
    qualify_path,
    resolve_filesystem,
    with_file_sizes,
)
from boretrace.sources.tables import (
    append_rows,
    create_empty_df,
    replace_rows,
    id_partition,
    upsert,
)
from boretrace.streaming.history import LaunchBatch, run_launch_stream
from boretrace.streaming.late_data import (
    AVAILABLE_NOW,
    FILE_SOURCE_OPTIONS,
    LONG_PERIOD_S,
    PARTITION_COLUMNS,
    PERIOD_S,
    PARTITION_FIELDS,
    Trigger,
    run_concurrently,
    read_since,
    filter_since,
    with_partition_columns,
)
from boretrace.streaming.launches import (
    ALLOWED_LATENESS,
    get_max_clock_skew,
    from_micros,
    to_micros,
)
from boretrace.streaming.logger_state import (
    ERROR_KINDS,
    MAX_MESSAGES,
    NEVER,
    SessionLogger,
)

LOGGERS = ("constant", "regulation")
SESSION_KEY = ["launch_id", "session_no"]
_SPAN_COLUMNS = [
    "launch_id",
    "since",
    "last_at",
    "rewinds",
    "retracts",
    "printed_until",
]
SESSION_LOGS = (
    "launch_id bigint, session_no bigint, row_no bigint, seq bigint, arrived_at timestamp_ntz,"
    " start_at timestamp_ntz, origin_at timestamp_ntz, echo boolean, layout string, t_s double,"
    " force_n double, feed_mm_s double, temp1_c double, temp2_c double, marker string"
)
CONSOLE_LINES = "launch_id bigint, kind string, item_no bigint, printed_at timestamp_ntz, line string"
SESSION_FEATURES = (
    "launch_id bigint, session_no bigint, state string, start_at timestamp_ntz,"
    " end_at timestamp_ntz, row_count bigint, max_force_n double, drill_time_s double,"
    " max_temp_c double, temp_rise_c double"
)

# Recomputation resumes from a stored force row at most this long before the launch's ``news_at``.
LOOKBACK = timedelta(seconds=3)

# Console messages, in the wording the lab is used to.
ECHO_LINE = "Vrijeme: %s s, Aksijalna sila: %s N"
OPENED_LINE = "Logging data to %s"
FIXED_LINES = {
    "refused": "Error: Unable to read initial Z-force",
    "on": "PLC Start Logging Signal Received (True)",
    "off": "PLC Stop Logging Signal Received (False)",
    "closed": "Finalizing CSV logging...",
    "bad_packet": "Error: Invalid hex data length.",
}
EVENT_TIEBREAK_ORDER = [
    "refused",
    "closed",
    "on",
    "opened",
    "bad_packet",
    "force",
    "off",
]


class _LogUpdate(NamedTuple):
    """Log output for a set of launches, from each launch's ``news_at`` onward."""

    # Per-launch ``since`` and ``last_at``, which bound the stored rows this update can change.
    spans: DataFrame
    # Sessions that had not ended before ``news_at``, and their ``session_logs`` rows.
    sessions: DataFrame
    rows: DataFrame
    # Console events, excluding force readings.
    events: DataFrame
    # For recomputed launches: the last unchanged stored rows, and which launches are oversized.
    settled: DataFrame
    long_launches: Column | None = None


class _BatchChanges(NamedTuple):
    """The changes produced by one micro-batch."""

    batch: LaunchBatch
    # Flags for whether the batch has any ``sessions``, ``events``, ``refusals`` or
    # ``torn_packets``, and whether any launch rewrites stored rows (``rewinds``) or ``retracts`` a
    # stored event. They let steps with no work be skipped without triggering a Spark job.
    has: Row
    log: _LogUpdate
    # The ``session_logs`` directory, and the stored rows that ``log.rows`` replaces.
    logs_dir: str
    old_rows: DataFrame

    def store_rows(self, rows: DataFrame | None = None) -> None:
        """Update ``session_logs``. Anything that depends on ``old_rows`` must finish first."""
        if self.has.sessions:
            rows = self.log.rows if rows is None else rows
            replace_rows(self.old_rows, rows, self.logs_dir, PARTITION_COLUMNS)


def acquire_constant_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    continuous: bool = False,
    lateness: timedelta = ALLOWED_LATENESS,
    terminal: TextIO | None = None,
) -> DataFrame:
    """Turn the live force, temperature and control feeds into one five-column file per session."""
    options = output_dir, state_dir, trigger, continuous, lateness, terminal
    return _run_acquisition(spark, data_dir, "constant", "L5", *options)


def acquire_regulated_force(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    continuous: bool = False,
    lateness: timedelta = ALLOWED_LATENESS,
    terminal: TextIO | None = None,
) -> DataFrame:
    """Turn all four live feeds into one six-column file per session of force-regulated drilling."""
    options = output_dir, state_dir, trigger, continuous, lateness, terminal
    return _run_acquisition(spark, data_dir, "regulation", "L6", *options)


def _run_acquisition(
    spark: SparkSession,
    data_dir: str,
    logger: str,
    layout: str,
    output_dir: str | None,
    state_dir: str | None,
    trigger: Trigger,
    continuous: bool,
    lateness: timedelta,
    terminal: TextIO | None,
) -> DataFrame:
    """Keep ``files/<launch_id>/output_<start>.csv`` up to date for the launches of one logger.

    Also writes console output to ``console`` and, if given, ``terminal``, including every force
    reading when ``continuous`` is set. Maintains the ``refused_launches`` table, and
    ``bad_packets`` if the layout has a feed column.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, f"{logger}-logger")
    state_dir = state_dir or f"{output_dir}/state"
    feeds = ["temp_readings", "feed_packets"] if layout == "L6" else ["temp_readings"]

    def publish(changes: _BatchChanges) -> None:
        old_events = _read_replaced_events(changes, output_dir)
        root = f"{output_dir}/files"
        files, _, _ = run_concurrently(
            spark,
            lambda: _plan_files(changes, layout, root),
            lambda: _print_console(
                changes, old_events, output_dir, continuous, terminal
            ),
            lambda: _update_refused_launches(changes, f"{output_dir}/refused_launches"),
        )
        run_concurrently(
            spark,
            lambda: _write_files(changes, files, old_events, root),
            lambda: _store_events(changes, old_events, output_dir),
            lambda: _append_malformed_packets(changes, f"{output_dir}/bad_packets"),
            changes.store_rows,
        )

    logs = _run_session_stream(
        spark,
        data_dir,
        output_dir,
        state_dir,
        trigger,
        lateness,
        feeds=feeds,
        loggers=[logger],
        has_console=True,
        publish=publish,
    )
    return logs.select(*SESSION_KEY, "row_no", *LAYOUTS[layout])


def _plan_files(changes: _BatchChanges, layout: str, root: str) -> DataFrame | None:
    """Plan file writes for changed sessions. Continued sessions keep all but the replaced lines."""
    if not changes.has.sessions:
        return None
    is_continued = (F.col("start_at") < F.col("news_at")).alias("goes_on")
    line_bytes = F.length(format_csv_line()) + len(LINE_END)
    replaced_sizes = changes.old_rows.groupBy(SESSION_KEY).agg(
        F.sum(line_bytes).alias("replaced_bytes")
    )
    kept_bytes = F.when(
        F.col("goes_on"), F.col("size") - F.coalesce("replaced_bytes", F.lit(0))
    )
    return changes.batch.attempt.once(
        "files",
        with_file_sizes(
            changes.log.sessions.select(
                *SESSION_KEY, _file_path("start_at"), is_continued
            ),
            root,
        )
        .join(replaced_sizes, SESSION_KEY, "left")
        .select(
            *SESSION_KEY,
            F.lit(layout).alias("layout"),
            "path",
            kept_bytes.alias("kept_bytes"),
        ),
    )


def _write_files(
    changes: _BatchChanges, files: DataFrame | None, old_events: DataFrame, root: str
) -> None:
    """Write the planned files, and mark those of sessions that no longer exist as superseded."""
    if changes.has.retracts:
        old_files = old_events.filter(F.col("kind") == "opened").select(
            _file_path("printed_at")
        )
        _mark_superseded(
            old_files.join(files, "path", "anti"), root, changes.batch.attempt.batch_id
        )
    if changes.has.sessions:
        write_run_files(files, changes.log.rows, SESSION_KEY, root)


def _file_path(start: str) -> Column:
    """Build a session's file ``path`` from its launch ID and the timestamp column ``start``."""
    return F.concat_ws("/", "launch_id", run_file_name(F.col(start))).alias("path")


def _update_refused_launches(changes: _BatchChanges, folder: str) -> None:
    """Update the table of launches that have no zero offset (``zero_counts``)."""
    if changes.has.refusals:
        status = F.when(F.col("read_at").isNull(), "no_reading").otherwise("refused")
        launches = changes.batch.launches.filter(F.col("is_wanted"))
        refused = launches.filter(F.col("zero_counts").isNull()).select(
            "launch_id",
            "rig_id",
            status.alias("status"),
            "zero_counts",
            "read_at",
            "shelf",
        )
        upsert(refused, launches.select("launch_id", "shelf"), folder, ["shelf"])


def _append_malformed_packets(changes: _BatchChanges, folder: str) -> None:
    """Append the batch's malformed packets, from all launches, to the table at ``folder``."""
    if changes.has.torn_packets:
        malformed = changes.batch.messages.filter(_is_malformed_packet()).select(
            "launch_id",
            "seq",
            "rig_id",
            "arrived_at",
            "payload",
            id_partition("launch_id"),
        )
        if changes.batch.attempt.may_find_rows:
            upsert(
                malformed,
                malformed.select("launch_id", "seq", "shelf"),
                folder,
                ["shelf"],
            )
        else:
            append_rows(malformed, folder, ["shelf"])
        changes.batch.compact_shelves(folder)


def _mark_superseded(files: DataFrame, root: str, batch_id: int) -> None:
    """Rename the file at each ``path`` with a suffix so that it no longer counts as a run.

    A late signal can shift a session's start time, which changes its file name.
    """
    root = qualify_path(files.sparkSession, root)

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_filesystem(root)
        for batch in batches:
            paths = [f"{base}/{path}" for path in batch["path"].to_pylist()]
            for entry in file_system.get_file_info(paths):
                if entry.is_file:
                    file_system.move(entry.path, f"{entry.path}.superseded-{batch_id}")
        yield from ()

    rename_df = files.select("path").mapInArrow(rename_files, "path string")
    rename_df.write.format("noop").mode("append").save()


def logger_console(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
    terminal: TextIO | None = None,
) -> DataFrame:
    """Print both loggers' console output: signals, files opened and closed, errors and forces."""
    output_dir = output_dir or state_dir or new_shared_dir(spark, "console")
    state_dir = state_dir or f"{output_dir}/state"

    def publish(changes: _BatchChanges) -> None:
        old_events = _read_replaced_events(changes, output_dir)
        _print_console(
            changes, old_events, output_dir, continuous=True, terminal=terminal
        )
        run_concurrently(
            spark,
            lambda: _store_events(changes, old_events, output_dir),
            changes.store_rows,
        )

    logs = _run_session_stream(
        spark,
        data_dir,
        output_dir,
        state_dir,
        trigger,
        lateness,
        feeds=["feed_packets"],
        has_console=True,
        publish=publish,
    )
    events = spark.read.schema(CONSOLE_LINES).parquet(
        ensure_dir(spark, f"{output_dir}/events")
    )
    return events.drop(*PARTITION_COLUMNS).unionByName(_format_force_lines(logs))


def live_echo(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
    terminal: TextIO | None = None,
) -> DataFrame:
    """Print a line for every force reading logged by a launch with ``echo`` enabled."""
    output_dir = output_dir or state_dir or new_shared_dir(spark, "live-echo")
    state_dir = state_dir or f"{output_dir}/state"

    def publish(changes: _BatchChanges) -> None:
        if changes.has.sessions:
            printed = _format_force_lines(changes.old_rows)
            lines = _format_force_lines(changes.log.rows)
            folder = f"{output_dir}/echo/batch={changes.batch.attempt.batch_id}"
            _print_new_lines(printed, lines, folder, terminal)
            changes.store_rows()

    logs = _run_session_stream(
        spark,
        data_dir,
        output_dir,
        state_dir,
        trigger,
        lateness,
        feeds=[],
        only_echo=True,
        publish=publish,
    )
    return _format_force_lines(logs).select(
        "launch_id", F.col("item_no").alias("seq"), "line"
    )


def _is_malformed_packet() -> Column:
    """Return a predicate matching non-empty feed packets with the wrong payload length."""
    return (F.col("feed") == "feed_packets") & ~F.length("payload").isin(
        0, PACKET_BYTES
    )


def _read_replaced_events(changes: _BatchChanges, output_dir: str) -> DataFrame:
    """Read the rows of the ``events`` table that this batch replaces."""
    schema = f"{CONSOLE_LINES}, {PARTITION_FIELDS}"
    folder = f"{output_dir}/events"
    spans = changes.log.spans.filter(F.col("retracts"))
    return _read_since_or_empty(
        changes.has.retracts, spans, folder, schema, "printed_at", LONG_PERIOD_S
    )


def _read_since_or_empty(
    has_spans: bool,
    spans: DataFrame,
    folder: str,
    schema: StructType | str,
    time: str,
    period_s: int,
) -> DataFrame:
    """Call ``read_since``, or skip the scan and return no rows if ``has_spans`` is false."""
    if not has_spans:
        return filter_since(create_empty_df(spans.sparkSession, schema), spans, time)
    return read_since(spans, folder, schema, time, period_s)


def _format_force_lines(rows: DataFrame) -> DataFrame:
    """Format a console line for each ``session_logs`` force reading with ``echo`` enabled."""
    # With a pattern, format_number ignores the locale, omits grouping separators and rounds half
    # to even.
    time = F.call_function("format_number", F.col("t_s"), F.lit("0.00"))
    force = F.call_function("format_number", F.col("force_n"), F.lit("0.000000"))
    # Concatenate the parts because ``format_string`` would reparse its pattern for every row.
    prefix, separator, suffix = map(F.lit, ECHO_LINE.split("%s"))
    return rows.filter(F.col("echo") & F.col("force_n").isNotNull()).select(
        "launch_id",
        F.lit("force").alias("kind"),
        F.col("seq").alias("item_no"),
        F.col("arrived_at").alias("printed_at"),
        F.concat(prefix, time, separator, force, suffix).alias("line"),
    )


def _print_console(
    changes: _BatchChanges,
    old_events: DataFrame,
    output_dir: str,
    continuous: bool,
    terminal: TextIO | None,
) -> None:
    """Write the lines that are due to ``console``.

    Non-error events are deferred until ``print_until`` reaches their timestamp. A file's closing
    line therefore follows the force readings in the session tail, and any signal delayed by the
    tail comes after that.
    """
    events = _with_console_lines(changes.log.events)
    is_error = F.col("kind").isin(*ERROR_KINDS)
    printed = old_events.filter(
        is_error | (to_micros("printed_at") <= F.col("printed_until"))
    )
    lines = events.filter(is_error | (to_micros("printed_at") <= F.col("print_until")))
    if continuous:
        printed = printed.unionByName(
            _format_force_lines(changes.old_rows), allowMissingColumns=True
        )
        lines = lines.unionByName(
            _format_force_lines(changes.log.rows), allowMissingColumns=True
        )
    if changes.has.events or (continuous and changes.has.sessions):
        folder = f"{output_dir}/console/batch={changes.batch.attempt.batch_id}"
        _print_new_lines(printed, lines, folder, terminal)


def _store_events(
    changes: _BatchChanges, old_events: DataFrame, output_dir: str
) -> None:
    """Store non-force console lines in ``events`` as soon as they are known."""
    if changes.has.events and changes.batch.outline.has_news:
        events = (
            _with_console_lines(changes.log.events)
            .filter(F.col("is_news"))
            .drop("is_news", "print_until")
        )
        events = with_partition_columns(events, "printed_at", LONG_PERIOD_S)
        replace_rows(old_events, events, f"{output_dir}/events", PARTITION_COLUMNS)


def _with_console_lines(events: DataFrame) -> DataFrame:
    """Add a ``line`` column with the console text for each event."""
    line = F.format_string(OPENED_LINE, run_file_name(F.col("printed_at")))
    for kind, text in FIXED_LINES.items():
        line = F.when(F.col("kind") == kind, text).otherwise(line)
    return events.withColumn("line", line)


def _print_new_lines(
    printed: DataFrame, lines: DataFrame, folder: str, terminal: TextIO | None
) -> None:
    """Write a batch's new lines as text, idempotently. Lines changed by late data are reprinted."""
    spark = lines.sparkSession
    if get_file_type(spark, f"{folder}/_SUCCESS") != FileType.NotFound:
        return
    tiebreak_rank = F.array_position(F.lit(EVENT_TIEBREAK_ORDER), F.col("kind"))
    (
        lines.join(printed, ["launch_id", "kind", "item_no", "line"], "left_anti")
        .hint("rebalance", "launch_id")
        .sortWithinPartitions("launch_id", "printed_at", tiebreak_rank, "item_no")
        .select("line")
        .write.mode("overwrite")
        .text(folder)
    )
    if terminal:
        file_system, base = resolve_filesystem(qualify_path(spark, folder))
        entries = file_system.get_file_info(FileSelector(base))
        for path in sorted(
            entry.path for entry in entries if entry.base_name.startswith("part-")
        ):
            with io.TextIOWrapper(
                file_system.open_input_stream(path), "utf-8"
            ) as reader:
                terminal.writelines(reader)
        terminal.flush()


def stream_session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Maintain a live table of session state, peak force, drill time and temperature metrics.

    Each stored log row carries its session's running aggregates. Late messages resume aggregation
    from the preceding log row; in-order messages resume from the session's row in this table.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "session-features")
    state_dir = state_dir or f"{output_dir}/state"
    features_dir = f"{output_dir}/session_features"

    # The sort keys are negated so that max() over these structs selects the earliest row.
    negated_elapsed = (F.col("start_at") - F.col("arrived_at")).cast("decimal(18,6)")
    sort_keys = [negated_elapsed.alias("earliness"), (-F.col("seq")).alias("tie")]
    max_exprs = {
        "max_force_n": F.col("force_n"),
        "max_temp_c": F.col("temp1_c"),
        "first_temp": F.when(
            F.col("temp1_c").isNotNull(), F.struct(*sort_keys, "temp1_c")
        ),
        "contact": F.when(
            F.col("force_n") > CONTACT_THRESHOLD_N, F.struct(*sort_keys, "t_s")
        ),
        "off": F.when(F.col("marker").isNotNull(), F.struct(*sort_keys, "t_s")),
    }

    def aggregate_features(rows: DataFrame, sessions: DataFrame) -> DataFrame:
        contact, off = F.col("contact"), F.col("off")
        off_follows_contact = off["earliness"] <= contact["earliness"]
        has_drill_time = off_follows_contact & (contact["t_s"] != 0) & (off["t_s"] != 0)
        features = (
            sessions.select(*SESSION_KEY, "start_at", "end_at")
            .unionByName(
                rows.select(*SESSION_KEY, "row_no", *max_exprs),
                allowMissingColumns=True,
            )
            .groupBy(SESSION_KEY)
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in ("start_at", "end_at", "row_no", *max_exprs)
                ]
            )
            .filter(F.col("start_at").isNotNull())
            .select(
                *SESSION_KEY,
                F.when(F.col("end_at").isNull(), "open")
                .otherwise("closed")
                .alias("state"),
                "start_at",
                "end_at",
                F.coalesce("row_no", F.lit(0)).alias("row_count"),
                F.when(has_drill_time, off["t_s"] - contact["t_s"]).alias(
                    "drill_time_s"
                ),
                (F.col("max_temp_c") - F.col("first_temp.temp1_c")).alias(
                    "temp_rise_c"
                ),
                *max_exprs,
            )
        )
        return with_partition_columns(features, "end_at", LONG_PERIOD_S)

    def publish(changes: _BatchChanges) -> None:
        log = changes.log
        if not changes.has.sessions:
            return
        schema = aggregate_features(log.settled, log.sessions).schema
        old_features = read_since(
            log.spans, features_dir, schema, "end_at", LONG_PERIOD_S
        )
        prior_aggregates = log.settled.select(*SESSION_KEY, "row_no", *max_exprs).union(
            old_features.filter(~F.col("rewinds")).select(
                *SESSION_KEY, "row_count", *max_exprs
            )
        )
        rows = with_window_columns(
            log.rows.withColumns(max_exprs).unionByName(
                prior_aggregates, allowMissingColumns=True
            ),
            partition_by=SESSION_KEY,
            order_by=["row_no"],
            split=log.long_launches,
            running_max={name: F.col(name) for name in max_exprs},
        ).checkpoint()
        replace_rows(
            old_features,
            aggregate_features(rows, log.sessions),
            features_dir,
            PARTITION_COLUMNS,
        )
        changes.store_rows(rows.filter(F.col("arrived_at").isNotNull()))

    _run_session_stream(
        spark,
        data_dir,
        output_dir,
        state_dir,
        trigger,
        lateness,
        feeds=["temp_readings"],
        publish=publish,
        running=max_exprs,
    )
    stored_features = spark.read.schema(SESSION_FEATURES).parquet(
        ensure_dir(spark, features_dir)
    )
    return stored_features.drop(*PARTITION_COLUMNS)


def _run_session_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    state_dir: str,
    trigger: Trigger,
    lateness: timedelta,
    *,
    feeds: Sequence[str],
    publish: Callable[[_BatchChanges], None],
    loggers: Sequence[str] = LOGGERS,
    only_echo: bool = False,
    has_console: bool = False,
    running: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Stream the launch list, signals, force readings and extra ``feeds`` into ``session_logs``.

    Only launches of the given ``loggers`` are logged. ``publish`` receives each batch's changes and
    must call their ``store_rows``, with any ``running`` columns added. Console output is driven by
    timers, so ``has_console`` makes them fire without waiting for further messages.
    """
    logs_dir = f"{output_dir}/session_logs"
    empty_logs = create_empty_df(
        spark, f"{SESSION_LOGS}, {PARTITION_FIELDS}"
    ).withColumns(dict(running or {}))
    listings, stream, *sources = (
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        .withColumn("feed", F.lit(name))
        for name in ("logger_launches", "control_signals", "force_readings", *feeds)
    )
    missing_columns = {"payload": "binary", "ch1_c": "float", "ch2_c": "float"}
    stream = stream.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing_columns.items()}
    )
    for source in sources:
        stream = stream.unionByName(source, allowMissingColumns=True)
    stream = stream.withColumn("counts", F.get("axes", Z_AXIS)).drop("axes")

    def process_batch(batch: LaunchBatch) -> None:
        # Batch 0 may belong to a new stream writing to existing tables.
        is_rerun = (
            batch.attempt.batch_id == 0
            and get_file_type(spark, logs_dir) != FileType.NotFound
        )
        reports = _flag_launches_to_recompute(
            batch.reports, batch.attempt.is_replay or is_rerun, bool(running)
        )
        steps = _get_required_steps(reports)
        reports = reports.filter(F.col("is_wanted"))
        if not any(steps):
            return

        log = _log_from_state(batch, reports, empty_logs)
        if steps.redo:
            to_recompute = reports.filter(F.col("redo")).drop("sessions", "events")
            recomputed = _log_from_messages(
                batch, to_recompute, logs_dir, empty_logs.schema
            )
            log = recomputed._replace(
                spans=log.spans.unionByName(recomputed.spans),
                sessions=log.sessions.unionByName(recomputed.sessions),
                rows=log.rows.join(to_recompute, "launch_id", "left_anti").unionByName(
                    recomputed.rows
                ),
                events=log.events.unionByName(recomputed.events),
            )
        rewind_spans = log.spans.filter(F.col("rewinds"))
        old_rows = _read_since_or_empty(
            steps.rewinds,
            rewind_spans,
            logs_dir,
            empty_logs.schema,
            "arrived_at",
            PERIOD_S,
        )
        changes = _BatchChanges(batch, steps, log, logs_dir, old_rows)
        run_concurrently(spark, lambda: publish(changes), batch.store_messages)

    code, payload = F.col("code"), F.col("payload")
    is_on = F.when(code == F.lit(ON_CODE), 1).when(code == F.lit(OFF_CODE), 0)
    numeric_exprs = (
        [F.col("counts"), F.col("ch1_c"), is_on, decode_big_endian_float(payload)],
        [F.col("ch2_c"), F.length(payload)],
    )
    max_messages = min(
        MAX_MESSAGES, int(spark.conf.get(TASK_ROWS_SETTING, DEFAULT_TASK_ROWS))
    )
    sparse_tables = [f"{output_dir}/{name}" for name in ("events", "session_features")]
    run_launch_stream(
        stream,
        SessionLogger(
            loggers, only_echo, lateness, max_messages, get_max_clock_skew(spark)
        ),
        state_dir,
        trigger,
        process_batch,
        results={logs_dir: PERIOD_S} | dict.fromkeys(sparse_tables, LONG_PERIOD_S),
        timer_batches=has_console,
        numbers=tuple(
            F.coalesce(*[x.cast("double") for x in candidates])
            for candidates in numeric_exprs
        ),
        listings=listings,
    )
    return spark.read.schema(empty_logs.schema).parquet(ensure_dir(spark, logs_dir))


def _flag_launches_to_recompute(
    reports: DataFrame, is_replay: bool, has_running_values: bool
) -> DataFrame:
    """Set ``redo`` for launches whose stored rows and events must be recomputed and replaced.

    After eviction, a launch's state covers only the messages received since, so its output is
    ignored and none of the launch's console lines are deferred.
    """
    was_evicted = F.col("has_past")
    rewinds = F.col("rewinds")
    is_state_unreliable = (
        F.lit(is_replay) | was_evicted | (rewinds & F.lit(has_running_values))
    )
    needs_recompute = F.col("news_at").isNotNull() & (
        F.col("redo") | is_state_unreliable
    )
    bounds = ("printed_until", "print_until")
    return reports.fillna(
        False, ["redo", "rewinds", "retracts", "was_refused"]
    ).withColumns(
        {"redo": needs_recompute, "events": F.when(~was_evicted, F.col("events"))}
        | {name: F.col(name) | needs_recompute for name in ("rewinds", "retracts")}
        | {name: F.when(was_evicted, NEVER).otherwise(F.col(name)) for name in bounds}
    )


def _get_required_steps(reports: DataFrame) -> Row:
    """Compute the ``_BatchChanges.has`` flags, plus ``redo`` if any launch needs recomputing."""
    is_selected = F.col("is_wanted")
    rewinds = F.col("rewinds")
    changed_from_start = F.col("has_news") & F.col("news_at").eqNullSafe(
        F.col("first_at")
    )
    may_be_refused = (
        F.col("zero_counts").isNull() | F.col("was_refused") | F.col("has_past")
    )
    conditions = {
        "redo": is_selected & F.col("redo"),
        "rewinds": is_selected & rewinds,
        "retracts": is_selected & F.col("retracts"),
        "sessions": is_selected & (rewinds | (F.size("sessions") > 0)),
        "events": is_selected & (F.col("retracts") | (F.size("events") > 0)),
        "refusals": is_selected & changed_from_start & may_be_refused,
        "torn_packets": F.col("has_torn_packets"),
    }
    return reports.agg(
        *[F.bool_or(x).alias(name) for name, x in conditions.items()]
    ).collect()[0]


def _log_from_state(
    batch: LaunchBatch, reports: DataFrame, empty_logs: DataFrame
) -> _LogUpdate:
    """Build the log update from keyed state output for launches that need no recomputation."""
    changed_at = F.col("news_at")
    needs_recompute = F.col("redo")
    launches = reports.filter(changed_at.isNotNull() & ~needs_recompute)

    def convert_timestamps(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.withColumns({name: from_micros(name) for name in columns})

    spans = launches.withColumns(
        {"since": changed_at, "last_at": from_micros("logged_until")}
    )
    sessions = launches.select("launch_id", "news_at", F.inline("sessions"))
    rows = convert_timestamps(batch.output, "arrived_at", "start_at", "origin_at")
    events = reports.select(
        "launch_id", F.inline("events"), "print_until", needs_recompute, changed_at
    )
    # Deferred lines can become due in any launch.
    events = convert_timestamps(events, "printed_at").filter(
        ~needs_recompute | (F.col("printed_at") < changed_at)
    )
    return _LogUpdate(
        spans=spans.select(_SPAN_COLUMNS),
        sessions=convert_timestamps(sessions, "start_at", "end_at"),
        rows=with_partition_columns(rows, "arrived_at", clock=batch.outline.clock),
        events=events.drop("redo", "news_at"),
        settled=empty_logs,
    )


def _log_from_messages(
    batch: LaunchBatch, launches: DataFrame, logs_dir: str, logs_schema: StructType
) -> _LogUpdate:
    """Recompute the log update for ``launches`` from their stored and new messages."""
    feed = F.col("feed")
    arrived_at = F.col("arrived_at")
    changed_at = F.col("news_at")
    new_messages = batch.messages_of(launches).checkpoint()

    # Signal delays accumulate over a launch, so reprocess all of its signals (there are few).
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    null_spans = launches.select(
        "launch_id", null_timestamp.alias("since"), null_timestamp.alias("last_at")
    )
    all_signals = (
        batch.read_messages(null_spans)
        .unionByName(new_messages)
        .filter(feed == "control_signals")
    )
    oversized_signal_groups = detect_oversized_groups(all_signals, ["launch_id"])
    sessionized = sessionize_signals(
        all_signals, oversized_signal_groups, keep_idle=True
    )
    signals = sessionized.join(launches, "launch_id").checkpoint()
    resume_points = _find_resume_points(launches, signals, logs_dir, logs_schema)

    unchanged_spans = resume_points.select(
        "launch_id", "since", "news_at", changed_at.alias("last_at")
    )
    unchanged_rows = read_since(unchanged_spans, logs_dir, logs_schema, "arrived_at")
    unchanged_rows = unchanged_rows.filter(arrived_at < changed_at)
    row_offsets = unchanged_rows.groupBy(SESSION_KEY).agg(
        F.max("row_no").alias("rows_before")
    )
    signals = signals.filter(F.col("zero_counts").isNotNull())
    has_ended = F.coalesce(F.col("end_at") < changed_at, F.lit(False))
    active_signals = signals.filter((F.col("outcome") != "idle_stop") & ~has_ended)
    sessions = active_signals.filter(F.col("outcome") == "open")

    stored_messages = batch.read_messages(
        resume_points.select("launch_id", "since", "last_at")
    )
    readings = stored_messages.unionByName(new_messages).filter(
        feed != "control_signals"
    )
    long_launches = detect_oversized_groups(readings, ["launch_id"])
    # Placeholders for the force readings that set the unchanged rows' clock origins, which may be
    # much older than the messages read here.
    origins = unchanged_rows.select("launch_id", "origin_at").dropna().distinct()
    forces = (
        readings.filter(feed == "force_readings")
        .select("launch_id", "seq", "arrived_at", "counts")
        .union(origins.select("launch_id", F.lit(0), "origin_at", F.lit(0)))
    )
    unnumbered_rows = build_log_rows(
        active_signals.join(row_offsets, SESSION_KEY, "left"),
        forces,
        (
            readings.filter(feed == "temp_readings")
            if "asked_at" in readings.columns
            else None
        ),
        readings.filter(feed == "feed_packets"),
        long_launches=long_launches,
        carry=["echo", "news_at", "rows_before"],
    )
    rows = with_window_columns(
        unnumbered_rows.filter(arrived_at >= changed_at),
        partition_by=SESSION_KEY,
        order_by=["arrived_at", "kind", "seq"],
        split=long_launches,
        running_sum={"row_no": F.lit(1)},
    ).withColumn("row_no", F.col("row_no") + F.coalesce("rows_before", F.lit(0)))
    rows = with_partition_columns(rows, "arrived_at", clock=batch.outline.clock)
    malformed = readings.filter(_is_malformed_packet())
    return _LogUpdate(
        spans=resume_points.withColumn("since", changed_at).select(_SPAN_COLUMNS),
        sessions=sessions.select(*SESSION_KEY, "news_at", "start_at", "end_at"),
        rows=rows.drop("kind", "news_at", "rows_before").checkpoint(),
        events=_build_console_events(
            launches, signals, sessions, malformed, long_launches
        ).checkpoint(),
        settled=unchanged_rows,
        long_launches=long_launches,
    )


def _build_console_events(
    launches: DataFrame,
    signals: DataFrame,
    sessions: DataFrame,
    malformed: DataFrame,
    long_launches: Column | None,
) -> DataFrame:
    """Build the non-force console events from each launch's ``news_at`` onward."""
    bounds = ["news_at", "print_until"]
    refusals = launches.filter(F.col("zero_counts").isNull()).select(
        "launch_id", F.lit("refused"), F.lit(0), "read_at", *bounds
    )
    signal_kind = F.when(F.col("is_on"), "on").otherwise("off")
    signal_events = signals.select(
        "launch_id", signal_kind, "seq", "effect_at", *bounds
    )
    open_events = sessions.select(
        "launch_id", F.lit("opened"), "session_no", "start_at", *bounds
    )
    close_events = sessions.select(
        "launch_id", F.lit("closed"), "session_no", "end_at", *bounds
    )

    # As-of join: match each malformed packet to the last session started, unless it has ended.
    session = F.struct("end_at", *bounds).alias("session")
    regulated_sessions = sessions.filter(F.col("logger") == "regulation")
    starts = regulated_sessions.select(
        "launch_id", F.col("start_at").alias("arrived_at"), session
    )
    timeline = starts.unionByName(
        malformed["launch_id", "arrived_at", "seq"], allowMissingColumns=True
    )
    bad_packets = (
        with_window_columns(
            timeline,
            partition_by=["launch_id"],
            order_by=["arrived_at", "seq"],
            split=long_launches,
            drop_repeats=True,
            latest={"session": F.col("session")},
        )
        .select("launch_id", "seq", "arrived_at", "session.*")
        .filter(F.col("seq").isNotNull())
        .filter(F.col("end_at").isNull() | (F.col("arrived_at") < F.col("end_at")))
        .select("launch_id", F.lit("bad_packet"), "seq", "arrived_at", *bounds)
    )
    return (
        refusals.union(signal_events)
        .union(open_events)
        .union(close_events)
        .union(bad_packets)
        .toDF("launch_id", "kind", "item_no", "printed_at", *bounds)
        .filter(F.col("printed_at") >= F.col("news_at"))
        .withColumn("is_news", F.lit(True))
        .drop("news_at")
    )


def _find_resume_points(
    launches: DataFrame, signals: DataFrame, logs_dir: str, logs_schema: StructType
) -> DataFrame:
    """Return each launch's ``news_at``, read start (``since``) and stored-row end (``last_at``).

    Resuming mid-session requires a stored force row from just before ``news_at`` whose clock
    origin precedes the start of any affected temperature read. After an outage or a restart there
    is no such row, so the session is read from its start.
    """
    changed_at = F.col("news_at")
    end_at = F.col("end_at")
    is_active = (F.col("start_at") < changed_at) & (
        end_at.isNull() | (end_at >= changed_at)
    )
    opened_at = F.when((F.col("outcome") == "open") & is_active, F.col("start_at"))
    # Delayed signals, and the rows and lines they produce, can fall after the last arrival.
    signal_bounds = signals.groupBy("launch_id").agg(
        F.min(opened_at).alias("opened_at"),
        (F.max("effect_at") + F.lit(SESSION_TAIL)).alias("last_effect_at"),
    )
    lookback_spans = (
        launches.join(signal_bounds, "launch_id", "left")
        .withColumns(
            {
                "since": changed_at - F.lit(LOOKBACK),
                "last_at": F.greatest("last_at", "last_effect_at"),
            }
        )
        .select(*_SPAN_COLUMNS, "news_at", "opened_at", "longest_read")
        .checkpoint()
    )
    arrived_at = F.col("arrived_at")
    resumable_launches = (
        read_since(
            lookback_spans.withColumn("last_at", changed_at),
            logs_dir,
            logs_schema,
            "arrived_at",
        )
        .filter((arrived_at >= F.col("opened_at")) & (arrived_at < changed_at))
        .filter(F.col("force_n").isNotNull())
        .filter(F.col("origin_at") + F.col("longest_read") <= changed_at)
        .select("launch_id", F.lit(True).alias("is_anchored"))
        .distinct()
    )
    since = F.when(F.col("is_anchored"), F.col("since")).otherwise(
        F.coalesce("opened_at", changed_at)
    )
    return (
        lookback_spans.join(resumable_launches, "launch_id", "left")
        .withColumn("since", since)
        .select(*_SPAN_COLUMNS, "news_at")
        .checkpoint()
    )
