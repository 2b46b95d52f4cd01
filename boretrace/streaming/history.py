"""Track launches across micro-batches and retire (archive) those that become inactive.

A stream that may need earlier messages stores each message once, in one of two tables:

    live_messages  partitioned by period and bucket, so a batch reads only the last few minutes
    history        partitioned by shelf and compacted, for launches idle beyond the allowed lateness

A third table, ``retirements``, logs a state snapshot whenever a launch is retired or reactivated,
so a later message for a retired launch is processed as if its state had never been evicted.
A move copies the launch's messages, logs the change, and only then deletes them from the source
table. The table indicated by the latest log entry therefore always has all of the launch's
messages, and a replayed batch completes an interrupted move.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.plans.sessions import sessionize_signals
from boretrace.sources.schemas import SCHEMAS
from boretrace.sources.storage import ensure_dir, new_shared_dir
from boretrace.sources.tables import (
    NULL_PARTITION,
    append_rows,
    compact,
    drop_keys,
    existing_folders,
    create_empty_df,
    read_partition_dirs,
    id_partition,
)
from boretrace.streaming.late_data import (
    AVAILABLE_NOW,
    MAX_BROADCAST_LAUNCHES,
    FILE_SOURCE_OPTIONS,
    OPEN_PARTITION_SPARE_FILES,
    PARTITION_COLUMNS,
    PERIOD_S,
    BatchAttempt,
    Trigger,
    run_concurrently,
    list_period_dirs,
    read_since,
    filter_since,
    with_partition_columns,
)
from boretrace.streaming.launches import (
    FEEDS,
    ALLOWED_LATENESS,
    MICROSECOND,
    LaunchTracker,
    get_max_clock_skew,
    from_micros,
    with_launch_reports,
)

MESSAGE_KEY = ["launch_id", "feed", "seq"]

# Timers require RocksDB. Changelog checkpointing avoids uploading a snapshot in every batch.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each tracker input row holds thousands of messages, so Spark's row limit does not keep Arrow
# batches small. Limit their bytes, as a Python worker holds several copies of its current batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
# The range join on ``seq`` is binned into blocks of 2 ** _BLOCK_BITS sequence numbers.
_BLOCK_BITS = 10
_LAUNCH_METADATA_COLUMNS = ["logger", "echo", "rig_id", "is_wanted"]
_ZERO_READING_COLUMNS = ["zero_seq", "zero_counts", "read_at"]
_RETIRED_LAUNCH_COLUMNS = [
    "launch_id",
    "first_at",
    "last_at",
    "longest_read",
    *_ZERO_READING_COLUMNS,
    *_LAUNCH_METADATA_COLUMNS,
    "received",
]
_QUERY_START_LOCK = Lock()


class _StagedBatch(NamedTuple):
    """A micro-batch from ``with_launch_reports``, split by row type."""

    messages: DataFrame
    reports: DataFrame
    output: DataFrame


def retire_stream_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Store all feed messages and move those of inactive launches to a compacted history table.

    Inactivity is measured against the latest message across all launches. Returns one row per
    launch with its state (live or retired) and counts from the stored tables: messages, contiguous
    sequence ranges and sessions.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "feed-history")
    state_dir = state_dir or f"{output_dir}/state"
    feed_streams = [
        spark.readStream.schema(SCHEMAS[name])
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
        .withColumn("feed", F.lit(name))
        for name in FEEDS
    ]
    stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        feed_streams,
    )
    tracker = LaunchTracker(lateness, lead=get_max_clock_skew(spark))
    run_launch_stream(
        stream, tracker, state_dir, trigger, tables_dir=output_dir, timer_batches=True
    )

    live, history = (
        spark.read.schema(stream.schema)
        .parquet(ensure_dir(spark, f"{output_dir}/{table}"))
        .select(*MESSAGE_KEY, "arrived_at", "code", F.lit(table).alias("table"))
        for table in ("live_messages", "history")
    )
    messages = live.union(history)
    oversized_launches = detect_oversized_groups(messages, ["launch_id"])
    with_prev_seq = with_window_columns(
        messages.drop("code"),
        partition_by=["launch_id", "feed"],
        order_by=["seq"],
        split=oversized_launches,
        lag={"seq_before": F.col("seq")},
    )
    counts = with_prev_seq.groupBy("launch_id").agg(
        F.max("arrived_at").alias("last_at"),
        F.count_if(F.col("table") == "live_messages").alias("live_messages"),
        F.count_if(F.col("table") == "history").alias("history_messages"),
        F.count_if(~F.col("seq_before").eqNullSafe(F.col("seq") - 1)).alias(
            "seq_ranges"
        ),
    )
    sessions = (
        sessionize_signals(
            messages.filter(F.col("feed") == "control_signals"), oversized_launches
        )
        .groupBy("launch_id")
        .agg(F.max("session_no"), F.max_by("is_on", "seq"))
        .toDF("launch_id", "session_count", "left_open")
    )
    latest_states = (
        spark.read.schema("launch_id long, batch_id long, is_retired boolean")
        .parquet(ensure_dir(spark, f"{output_dir}/retirements"))
        .groupBy("launch_id")
        .agg(F.max_by("is_retired", "batch_id").alias("is_retired"))
    )
    state = F.when(F.col("is_retired"), "retired").otherwise("live")
    return (
        counts.join(sessions, "launch_id", "left")
        .join(latest_states, "launch_id", "left")
        .select(
            "launch_id",
            state.alias("state"),
            *counts.columns[1:],
            *sessions.columns[1:],
        )
        .fillna({"session_count": 0, "left_open": False})
    )


def run_launch_stream(
    messages: DataFrame,
    tracker: LaunchTracker,
    state_dir: str,
    trigger: Trigger,
    update: Callable[["LaunchBatch"], None] | None = None,
    *,
    results: Mapping[str, int] | None = None,
    keeps_messages: bool = True,
    timer_batches: bool = False,
    tables_dir: str | None = None,
    numbers: tuple[Column, ...] = (),
    listings: DataFrame | None = None,
) -> None:
    """Run a message stream through the tracker and call ``update`` on each micro-batch.

    After ``update``, store the batch's messages, retire inactive launches and compact closed
    periods. Compaction also covers ``results``, which maps the job's output directories to their
    period lengths. The three tables are stored in ``tables_dir``, which defaults to ``state_dir``.
    ``numbers`` and ``listings`` are passed to ``with_launch_reports``.

    By default, timers that expire during a batch fire with the next messages, which avoids a second
    micro-batch per delivery. Set ``timer_batches`` to fire them in no-data micro-batches instead.
    """
    spark = messages.sparkSession
    messages = messages.select(*MESSAGE_KEY, *messages.drop(*MESSAGE_KEY).columns)
    staging_dir = new_shared_dir(spark, "micro-batch")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        attempt = BatchAttempt(spark, state_dir, batch_id)
        staged = _stage_batch(spark, rows, staging_dir)
        batch = LaunchBatch(
            staged, attempt, tracker, tables_dir or state_dir, keeps_messages
        )
        if batch.outline.reports:
            if update:
                update(batch)
            batch.store_messages()
            batch.finish_moves()
            batch.compact_closed_periods(results or {})

    writer = (
        with_launch_reports(messages, tracker, numbers, listings)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the original values can be restored right away.
    settings = (
        STATE_STORE_CONF
        | _ARROW_BATCH_CONF
        | {_NO_DATA_BATCHES_CONF: str(timer_batches).lower()}
    )
    with _QUERY_START_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _set_session_conf(spark, settings)
            query = writer.start()
        finally:
            _set_session_conf(spark, original_settings)
    query.awaitTermination()


class LaunchBatch:
    """A micro-batch from ``with_launch_reports``, with access to the stream's message tables.

    - ``messages``: messages not seen in earlier batches, deduplicated, with partition columns.
    - ``reports``: tracker reports, merged with state from ``retirements`` if a launch ``has_past``.
    - ``launches``: one report for each launch with new data.
    - ``output``: tracker output other than reports.
    """

    def __init__(
        self,
        staged: _StagedBatch,
        attempt: BatchAttempt,
        tracker: LaunchTracker,
        folder: str,
        keeps_messages: bool,
    ) -> None:
        self.spark = staged.reports.sparkSession
        self.attempt = attempt
        self._is_unstored = keeps_messages
        self._moves = []
        self._live_dir = f"{folder}/live_messages"
        self._history_dir = f"{folder}/history"
        self._retirements_dir = f"{folder}/retirements"

        report_fields = F.inline(F.array(F.from_json("report", tracker.REPORT)))
        reports = (
            staged.reports.select("launch_id", report_fields)
            .fillna(False, ["is_newly_listed", "is_expired"])
            .withColumns(
                {
                    "has_news": F.col("news_at").isNotNull() | F.col("is_newly_listed"),
                    "has_past": F.lit(False),
                    "was_retired": F.lit(False),
                    "shelf": id_partition("launch_id"),
                }
            )
            .checkpoint()
        )
        self.outline = _summarize_reports(reports)
        self._shelves = [f"shelf={shelf}" for shelf in self.outline.shelves]
        if (merged_reports := self._with_past(reports)) is not None:
            reports = merged_reports
            self.outline = _summarize_reports(merged_reports)

        self._cutoff = (self.outline.clock or 0) - tracker.lateness
        is_retired = F.coalesce(F.col("last_at") < self._cutoff, "is_expired")
        self._entries = self._if_few(reports).withColumn("is_retired", is_retired)
        self.reports = self._entries.drop("known", "received").withColumns(
            {
                name: from_micros(name)
                for name in ("first_at", "last_at", "read_at", "news_at")
            }
            | {"longest_read": F.lit(MICROSECOND) * F.col("longest_read")}
        )
        self.launches = self.reports.filter(F.col("has_news"))
        self.output = staged.output

        messages = staged.messages
        self._columns = staged.messages.columns
        if self.outline.has_repeats:
            messages = _exclude_seq_ranges(
                messages, reports.select("launch_id", F.inline("known"))
            )
        self._delivered, self.messages = messages, _deduplicate_messages(
            messages, self.outline.clock
        )

    def messages_of(self, launches: DataFrame) -> DataFrame:
        """Return ``messages`` for the given launches, filtering first to avoid shuffling others."""
        launch_messages = self._delivered.join(launches, "launch_id", "left_semi")
        return _deduplicate_messages(launch_messages, self.outline.clock)

    def read_messages(self, spans: DataFrame) -> DataFrame:
        """Read earlier batches' messages from both tables, filtered as in ``read_since``.

        A launch's control signals are always included, since each depends on all earlier ones.
        """
        live = read_since(spans, self._live_dir, self.messages.schema, "arrived_at")
        if not self.outline.has_retired:
            return live
        history = self._read_history(self.launches.filter(F.col("was_retired")))
        history = _with_message_partitions(history.drop("shelf"), self.outline.clock)
        return live.unionByName(filter_since(history, spans, "arrived_at"))

    def store_messages(self) -> None:
        """Append new messages to each launch's table, and copy launches that are changing tables.

        Once a job has finished reading, it may run this concurrently with its own writes.
        Repeated calls are no-ops.
        """
        if self._is_unstored:
            self._is_unstored = False
            run_concurrently(
                self.spark, self._add_to_history, self._add_to_live_messages
            )

    def finish_moves(self) -> None:
        """Log retired and reactivated launches, then delete them from their source tables."""
        summary = self.outline
        if (
            self._is_overdue(summary.least_last_at)
            or summary.has_expired
            or summary.has_retired
        ):
            should_log = (
                F.col("is_expired") | F.col("is_retired") | F.col("was_retired")
            )
            log_entries = self._entries_of(self._entries.filter(should_log))
            append_rows(log_entries, self._retirements_dir, ["shelf"])
            for move in self._moves:
                drop_keys(*move)
            self.compact_shelves(self._history_dir)
            self.compact_shelves(self._retirements_dir)

    def compact_shelves(self, folder: str) -> None:
        """Compact the table's ``shelf`` partitions that contain this batch's launches."""
        compact(self.spark, folder, self._shelves, ["shelf"])

    def compact_closed_periods(self, results: Mapping[str, int]) -> None:
        """Compact the period partitions that this batch closed or added late rows to.

        A period closes once any launch sends a later message. Periods written only by this batch
        are already compact, so they are not listed.
        """
        watermark = self.outline.watermark
        clock = self.outline.clock
        for folder, period_s in {self._live_dir: PERIOD_S, **results}.items():
            period_us = period_s * 1_000_000
            spans = [(watermark, watermark), *self.outline.late_spans]
            period_ranges = [
                (first // period_us, last // period_us, "") for first, last in spans
            ]
            open_dirs = {f"period={clock // period_us}", f"period={NULL_PARTITION}"}
            closed_dirs = (
                list_period_dirs(self.spark, folder, period_ranges, period_s)
                - open_dirs
            )
            compact(self.spark, folder, closed_dirs, PARTITION_COLUMNS)
            compact(
                self.spark,
                folder,
                open_dirs,
                PARTITION_COLUMNS,
                OPEN_PARTITION_SPARE_FILES,
            )

    def _add_to_history(self) -> None:
        """Append retired launches' messages, new or from ``live_messages``, to ``history``."""
        summary = self.outline
        retired_launches = self.reports.filter(F.col("is_retired"))
        message_dfs = []
        if summary.has_news and self._is_overdue(summary.least_last_at):
            message_dfs.append(self._messages_to_keep(retired_launches))
        if self._is_overdue(summary.least_live_last_at):
            rows_to_move = self._read_live(
                retired_launches.filter(~F.col("was_retired"))
            )
            if not rows_to_move.isEmpty():
                message_dfs.append(rows_to_move)
                self._moves.append(
                    (
                        rows_to_move,
                        retired_launches[["launch_id"]],
                        self._live_dir,
                        PARTITION_COLUMNS,
                    )
                )
        if message_dfs:
            rows = reduce(DataFrame.unionByName, message_dfs)
            if self.attempt.may_find_rows:
                rows = rows.join(
                    self._read_history(retired_launches), MESSAGE_KEY, "left_anti"
                )
            history_rows = rows.select(*self._columns, id_partition("launch_id"))
            append_rows(history_rows, self._history_dir, ["shelf"])

    def _add_to_live_messages(self) -> None:
        """Append live launches' messages, new or from ``history``, to ``live_messages``."""
        summary = self.outline
        live_launches = self.launches.filter(~F.col("is_retired"))
        if not summary.has_news or self._is_overdue(summary.most_last_at):
            return
        rows = self._messages_to_keep(live_launches)
        if summary.has_retired:
            rows_to_move = self._read_history(
                live_launches.filter(F.col("was_retired"))
            ).checkpoint()
            rows = rows.unionByName(
                _with_message_partitions(rows_to_move.drop("shelf"), summary.clock)
            )
            self._moves.append(
                (
                    rows_to_move,
                    live_launches[["launch_id"]],
                    self._history_dir,
                    ["shelf"],
                )
            )
        if self.attempt.may_find_rows:
            rows = rows.join(self._read_live(live_launches), MESSAGE_KEY, "left_anti")
        append_rows(rows, self._live_dir, PARTITION_COLUMNS)

    def _messages_to_keep(self, launches: DataFrame) -> DataFrame:
        """Return new messages for launches whose ``is_wanted`` is true or null (not yet listed)."""
        return self.messages_of(launches.filter(F.coalesce("is_wanted", F.lit(True))))

    def _is_overdue(self, last_at: int | None) -> bool:
        """Return whether a launch's last message time is before the inactivity cutoff."""
        return last_at is not None and last_at < self._cutoff

    def _if_few(self, reports: DataFrame) -> DataFrame:
        """Coalesce and broadcast the reports if their count is within the broadcast limit."""
        can_broadcast = self.outline.reports <= MAX_BROADCAST_LAUNCHES
        return F.broadcast(reports.coalesce(1)) if can_broadcast else reports

    def _entries_of(self, reports: DataFrame) -> DataFrame:
        """Build ``retirements`` log entries from the reports."""
        batch_id = F.lit(self.attempt.batch_id).cast("long").alias("batch_id")
        return reports.select(
            *_RETIRED_LAUNCH_COLUMNS, batch_id, "is_retired", "is_expired", "shelf"
        )

    def _with_past(self, reports: DataFrame) -> DataFrame | None:
        """Merge state logged by earlier batches into the reports; return None if there is none."""
        partition_dirs = existing_folders(
            self.spark, self._retirements_dir, self._shelves
        )
        if not partition_dirs:
            return None
        schema = self._entries_of(reports.withColumn("is_retired", F.lit(True))).schema
        log_entries = (
            read_partition_dirs(
                self.spark, self._retirements_dir, partition_dirs, schema
            )
            .filter(F.col("batch_id") < self.attempt.batch_id)
            .join(self._if_few(reports).select("launch_id"), "launch_id", "left_semi")
        )
        # Skip the isEmpty() action if a timer fired: the launch was often logged a batch earlier.
        if not self.outline.has_expired and log_entries.isEmpty():
            return None

        zero_reading = F.when(
            F.col("zero_seq").isNotNull(), F.struct(*_ZERO_READING_COLUMNS)
        )
        max_columns = ["last_at", "longest_read", *_LAUNCH_METADATA_COLUMNS]
        state_agg = F.struct(
            F.min("first_at").alias("first_at"),
            *[F.max(name).alias(name) for name in max_columns],
            F.min(zero_reading).alias("zero"),
            F.bool_or("is_expired").alias("is_expired"),
            F.max_by("is_retired", "batch_id").alias("is_retired"),
            F.flatten(F.collect_set("received")).alias("received"),
        )
        prior_states = log_entries.groupBy("launch_id").agg(state_agg.alias("past"))
        prior_state = F.col("past")
        news_at = F.col("news_at")
        first_zero_reading = F.least(zero_reading, prior_state["zero"])
        needs_recompute = F.col("is_newly_listed") | (F.col("read_at") >= news_at)
        return (
            reports.join(prior_states, "launch_id", "left")
            .withColumns(
                {name: F.greatest(name, prior_state[name]) for name in max_columns}
                | {name: first_zero_reading[name] for name in _ZERO_READING_COLUMNS}
                | {
                    "first_at": F.least("first_at", prior_state["first_at"]),
                    "known": F.flatten(
                        F.array_compact(F.array("known", prior_state["received"]))
                    ),
                    "has_past": F.coalesce(prior_state["is_expired"], F.lit(False)),
                    "was_retired": F.coalesce(prior_state["is_retired"], F.lit(False)),
                }
            )
            .withColumn(
                "news_at", F.when(needs_recompute, F.col("first_at")).otherwise(news_at)
            )
            .drop("past")
            .checkpoint()
        )

    def _read_live(self, launches: DataFrame) -> DataFrame:
        """Read all ``live_messages`` rows for the given launches."""
        spans = launches.select(
            "launch_id", F.col("first_at").alias("since"), "last_at"
        ).distinct()
        return read_since(spans, self._live_dir, self.messages.schema, "arrived_at")

    def _read_history(self, launches: DataFrame) -> DataFrame:
        """Read all ``history`` rows for the launches. Files are sorted, so most can be skipped."""
        schema = self.messages.select(*self._columns, id_partition("launch_id")).schema
        partition_dirs = existing_folders(self.spark, self._history_dir, self._shelves)
        if not partition_dirs:
            return create_empty_df(self.spark, schema)
        min_id, max_id = launches.agg(F.min("launch_id"), F.max("launch_id")).first()
        return (
            read_partition_dirs(self.spark, self._history_dir, partition_dirs, schema)
            .filter(F.col("launch_id").between(F.lit(min_id), F.lit(max_id)))
            .join(launches.select("launch_id"), "launch_id", "left_semi")
        )


def _stage_batch(spark: SparkSession, rows: DataFrame, folder: str) -> _StagedBatch:
    """Materialize a stateful micro-batch exactly once and read it back in the job's session.

    Rows are partitioned by type, so downstream steps read only the rows and columns they need.
    Each batch overwrites the previous one, so the staging directory does not grow over time.
    """
    # One concurrent writer per row type avoids sorting the batch. Set on the stream's session.
    rows.sparkSession.conf.set(_MAX_WRITERS_CONF, len(_StagedBatch._fields) + 1)
    row_type = (
        F.when(F.col("report").isNotNull(), "reports")
        .when(F.col("output").isNotNull(), "output")
        .otherwise("messages")
    )
    (
        rows.withColumn("part", row_type)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("part")
        .parquet(folder)
    )
    messages, reports, output = (
        read_partition_dirs(spark, folder, [f"part={name}"], rows.schema)
        for name in _StagedBatch._fields
    )
    return _StagedBatch(
        messages.drop("report", "output"), reports, output.select("output.*")
    )


def _summarize_reports(reports: DataFrame) -> Row:
    """Collect the statistics that decide which steps a batch needs. Times are in microseconds."""
    period_us = PERIOD_S * 1_000_000
    watermark = F.col("watermark")
    late_bounds = F.col("news_at"), F.least("last_at", watermark)
    late_span = F.array(*[bound - F.pmod(bound, period_us) for bound in late_bounds])
    return (
        reports.coalesce(1)
        .agg(
            F.count("*").alias("reports"),
            F.max(watermark).alias("watermark"),
            F.max(F.greatest(watermark, "clock")).alias("clock"),
            F.min("last_at").alias("least_last_at"),
            F.min(F.when(~F.col("was_retired"), F.col("last_at"))).alias(
                "least_live_last_at"
            ),
            F.max("last_at").alias("most_last_at"),
            F.bool_or("has_news").alias("has_news"),
            F.bool_or("is_expired").alias("has_expired"),
            F.bool_or(F.col("was_retired") & F.col("has_news")).alias("has_retired"),
            F.bool_or(F.size("known") > 0).alias("has_repeats"),
            F.collect_set("shelf").alias("shelves"),
            F.collect_set(F.when(F.col("news_at") <= watermark, late_span)).alias(
                "late_spans"
            ),
        )
        .collect()[0]
    )


def _deduplicate_messages(messages: DataFrame, clock: int | None) -> DataFrame:
    """Drop duplicate messages and add partition columns.

    Duplicates are identical, so strings and arrays can be part of the key, which lets Spark use
    hash aggregation instead of sorting twice. Floats are excluded because Spark normalizes -0.0
    to 0.0 in keys.
    """
    key_columns = [
        field.name
        for field in messages.schema
        if not isinstance(field.dataType, FractionalType)
    ]
    return _with_message_partitions(messages.dropDuplicates(key_columns), clock)


def _with_message_partitions(messages: DataFrame, clock: int | None) -> DataFrame:
    """Add the ``live_messages`` partition columns. Control signals get a null period."""
    partition_time = F.when(F.col("feed") != "control_signals", F.col("arrived_at"))
    return with_partition_columns(
        messages.withColumn("time", partition_time), "time", clock=clock
    ).drop("time")


def _exclude_seq_ranges(messages: DataFrame, seq_ranges: DataFrame) -> DataFrame:
    """Drop messages whose ``seq`` is in any ``[low, high]`` range for their launch and feed."""
    first_block, last_block, seq_block = (
        F.shiftright(name, _BLOCK_BITS) for name in ("low", "high", "seq")
    )
    blocks = seq_ranges.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).select(F.struct("launch_id", "feed", "block").alias("place"), "low", "high")
    keys_match = F.struct("launch_id", "feed", seq_block.alias("block")) == F.col(
        "place"
    )
    join_condition = keys_match & F.col("seq").between(F.col("low"), F.col("high"))
    return messages.join(blocks.hint("shuffle_merge"), join_condition, "left_anti")


def _set_session_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    """Apply settings to the session config. A value of None unsets the key."""
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
