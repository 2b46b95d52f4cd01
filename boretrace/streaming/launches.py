"""Per-launch state in Spark's state store, and its expiry.

The state holds the launch's metadata (``listing``) and the *segments* of consecutive ``seq`` values
received from each feed. In-order messages only extend a segment, so state size grows with the
number of gaps, not the number of messages. Segments are used to detect duplicates and to derive the
launch's time range and zero offset. An event-time timer evicts the state once the launch has been
inactive for longer than the allowed lateness.

Inactivity is measured against the watermark: the latest event time across all launches. It never
decreases, so one rig whose clock is years ahead would permanently expire every launch. Set
``spark.boretrace.mostHoursAhead`` to stop messages beyond that clock skew from advancing it.

Within tasks, all timestamps are integer microseconds since the Unix epoch.
"""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import (
    ExpiredTimerInfo,
    TimerValues,
    ValueState,
)
from pyspark.sql.types import StructType

ALLOWED_LATENESS = timedelta(days=7)
MICROSECOND = timedelta(microseconds=1)
MAX_HOURS_AHEAD_CONF = "spark.boretrace.mostHoursAhead"

# Listed in processing order for messages with the same timestamp.
FEEDS = ("control_signals", "feed_packets", "force_readings", "temp_readings")
SIGNAL, PACKET, FORCE, TEMPERATURE = range(4)

# One or more consecutive messages: the first and last seq and arrival time, the longest temperature
# read duration, and the first message's two payload values. Missing values are NaN.
SEGMENT_DTYPE = np.dtype(
    [
        (name, "i8")
        for name in ("feed", "seq", "last_seq", "arrived_at", "last_at", "read_us")
    ]
    + [("value", "f8"), ("other", "f8")]
)

SEQ_RANGES_TYPE = "array<struct<feed: string, low: long, high: long>>"
# Launch summary. ``read_at`` is the arrival time of the first force reading (the zero offset).
LAUNCH_FACTS_SCHEMA = (
    "first_at long, last_at long, longest_read long, zero_seq long, zero_counts long, read_at long,"
    " logger string, echo boolean, rig_id string, is_wanted boolean"
)

_MAX_WATERMARK = 9 * 10**15
_MAX_BUFFERED_BATCHES = 20
_MAX_BUFFERED_SEGMENTS = 100_000
# Fewer segments are not worth compressing. Uncompressed data starts with a feed code, so it can
# never be mistaken for the zstd magic number.
_MIN_SEGMENTS_TO_COMPRESS = 64
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


class LaunchState(NamedTuple):
    """Stored state of a launch. ``wake_at`` is the expiry time of its single timer."""

    stretches: bytes = b""
    logger: str | None = None
    echo: bool | None = None
    rig_id: str | None = None
    started_at: int = 0
    wake_at: int | None = None

    @property
    def received(self) -> np.ndarray:
        """The received segments, sorted by feed and ``seq``."""
        return np.frombuffer(self.stretches, SEGMENT_DTYPE)


class CachedValueState:
    """A ``ValueState`` wrapper that caches the current launch's value in ``known``.

    Every state store request is a round trip from Python to the JVM.
    """

    def __init__(
        self, name: str, state: ValueState, known: dict[str, tuple | None]
    ) -> None:
        self.name = name
        self.state = state
        self.known = known

    def get(self) -> tuple | None:
        """Return the value, or None if it is not set."""
        if self.name not in self.known:
            self.known[self.name] = self.state.get()
        return self.known[self.name]

    def update(self, value: tuple) -> None:
        """Write the value to the state store and the cache."""
        self.state.update(value)
        self.known[self.name] = value

    def clear(self) -> None:
        """Clear the value, skipping the state store if the cache shows it is already unset."""
        if self.known.get(self.name, ()) is not None:
            self.state.clear()
        self.known[self.name] = None


def to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, regardless of the session time zone."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("long")


def from_micros(micros: str) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``. Inverse of ``to_micros``."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.lit(MICROSECOND) * F.col(
        micros
    )


def get_max_clock_skew(spark: SparkSession) -> timedelta | None:
    """Return how far event time may exceed batch time and still advance the watermark.

    None means there is no limit.
    """
    hours = spark.conf.get(MAX_HOURS_AHEAD_CONF, None)
    return None if hours is None else timedelta(hours=float(hours))


def encode_segments(segments: np.ndarray) -> bytes:
    """Serialise segments to bytes, compressing large arrays with zstd.

    Adjacent segments differ in only a few bytes, so they are byte-shuffled before compression.
    """
    if len(segments) < _MIN_SEGMENTS_TO_COMPRESS:
        return segments.tobytes()
    planes = (
        np.ascontiguousarray(segments)
        .view(np.uint8)
        .reshape(-1, SEGMENT_DTYPE.itemsize)
        .T
    )
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def decode_segments(encoded: bytes) -> np.ndarray:
    """Deserialise segments written by ``encode_segments``."""
    if encoded[: len(_ZSTD_MAGIC)] == _ZSTD_MAGIC:
        planes = pa.CompressedInputStream(pa.BufferReader(encoded), "zstd").read()
        encoded = (
            np.frombuffer(planes, np.uint8)
            .reshape(SEGMENT_DTYPE.itemsize, -1)
            .T.tobytes()
        )
    return np.frombuffer(encoded, SEGMENT_DTYPE)


def merge_segments(segments: np.ndarray) -> np.ndarray:
    """Merge overlapping and adjacent segments, returning them sorted by feed and ``seq``."""
    merged = [segments[:0]]
    for feed in np.unique(segments["feed"]):
        indices = np.flatnonzero(segments["feed"] == feed)
        feed_segments = segments.take(indices[np.argsort(segments["seq"][indices])])
        running_max_seq = np.maximum.accumulate(feed_segments["last_seq"])
        starts = np.flatnonzero(
            np.r_[True, feed_segments["seq"][1:] - 1 > running_max_seq[:-1]]
        )
        merged.append(feed_segments[starts])
        for name in ("last_seq", "last_at", "read_us"):
            merged[-1][name] = np.maximum.reduceat(feed_segments[name], starts)
    return np.concatenate(merged)


class LaunchTracker(StatefulProcessor):
    """Maintains per-launch state and emits a report when messages arrive or a timer fires.

    Reports contain the available ``LAUNCH_FACTS_SCHEMA`` fields. A report on input rows adds
    ``news_at``, the earliest time at which results may have changed: that of the earliest new
    message, or of the launch's first message if its zero offset or metadata is new. It also lists
    the already received ranges that overlap the batch (``known``) and the event time the launch
    contributes to the watermark (``clock``). The final report sets ``is_expired`` and lists all
    ``received`` ranges.

    Each call yields a ``report`` DataFrame and optionally one with the other ``OUTPUT`` columns.
    """

    REPORT = (
        f"{LAUNCH_FACTS_SCHEMA}, watermark long, news_at long, is_newly_listed boolean, known {SEQ_RANGES_TYPE},"
        f" clock long, is_expired boolean, received {SEQ_RANGES_TYPE}"
    )
    OUTPUT = "launch_id long, report string"

    def __init__(
        self,
        lateness: timedelta = ALLOWED_LATENESS,
        most_messages: int = 0,
        lead: timedelta | None = None,
    ) -> None:
        """Up to ``most_messages`` messages per launch and batch reach ``on_news`` unmerged."""
        self.lateness = lateness // MICROSECOND
        self.most_messages = most_messages
        self.lead = None if lead is None else lead // MICROSECOND
        self.output = StructType.fromDDL(self.OUTPUT)
        self.launch_schema = StructType.fromDDL(
            "stretches binary, logger string, echo boolean, rig_id string, started_at long,"
            " wake_at long"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self._value_names, self._known = handle, [], {}
        self.launch = handle.getValueState("launch", self.launch_schema)

    def value_state(self, name: str, schema: StructType) -> CachedValueState:
        """Register an additional per-launch value state. Subclasses must clear it on expiry."""
        self._value_names.append(name)
        return CachedValueState(
            name, self.handle.getValueState(name, schema), self._known
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        previous = self._take_up()
        metadata, incoming = self._gather(rows)
        received = merge_segments(np.concatenate([previous.received, incoming]))
        launch = previous._replace(stretches=received.tobytes(), **metadata)
        new_segments = incoming[
            ~_ranges_cover(previous.received, incoming, "seq", "last_seq")
        ]
        overlapping = previous.received[
            _ranges_cover(
                merge_segments(incoming), previous.received, "last_seq", "seq"
            )
        ]

        report = self._facts(launch) | {
            "watermark": timerValues.getCurrentWatermarkInMs(),
            "is_newly_listed": previous.logger is None and launch.logger is not None,
            "known": _to_seq_ranges(overlapping),
            "clock": self._clock(
                received if self.lead is None else incoming, timerValues
            ),
        }
        changed_from = (
            int(new_segments["arrived_at"].min()) if len(new_segments) else None
        )
        output_columns = None
        has_new_zero = (
            changed_from is not None
            and report.get("read_at", changed_from - 1) >= changed_from
        )
        if report["is_newly_listed"] or has_new_zero:
            changed_from = report.get("first_at")
        if changed_from is not None:
            report["news_at"] = changed_from
            output_columns = self.on_news(
                new_segments, received, self._facts(previous), report
            )
        if previous.wake_at is not None:
            self.handle.deleteTimer(previous.wake_at)
        self._keep(launch, report, not_before=1)
        yield self._frame(key, {"report": [json.dumps(report)]})
        if output_columns:
            yield self._frame(key, output_columns)

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        launch = self._take_up()
        watermark = timerValues.getCurrentWatermarkInMs()
        report = self._facts(launch) | {"watermark": watermark}
        report["is_expired"] = self._expiry(launch, report) < watermark
        self.on_timer(report)
        if report["is_expired"]:
            report["received"] = _to_seq_ranges(launch.received)
            self.launch.clear()
        else:
            self._keep(launch, report, not_before=watermark + 1)
        yield self._frame(key, {"report": [json.dumps(report)]})

    def close(self) -> None:
        """No resources to release."""

    def wants(self, launch: LaunchState) -> bool | None:
        """Return whether the job should process the launch, or None if not yet known."""
        return True

    def on_news(
        self,
        new_segments: np.ndarray,
        received: np.ndarray,
        prev_facts: dict,
        report: dict,
    ) -> dict | None:
        """Subclass hook for new data: extend the report and return any extra rows as columns."""

    def on_timer(self, report: dict) -> None:
        """Subclass hook for timers: extend the report and clear state if ``is_expired`` is set."""

    def next_alarm(self) -> int | None:
        """Subclass hook: return the watermark at which ``on_timer`` should next be called."""

    def _take_up(self) -> LaunchState:
        """Load the current key's state and reset the cache.

        A launch that is not stored has no other state values, so those are cached as unset.
        """
        stored = self.launch.get()
        self._known.clear()
        if stored is None:
            self._known.update(dict.fromkeys(self._value_names))
        return LaunchState(*(stored or ()))

    def _gather(self, rows: Iterator[pd.DataFrame]) -> tuple[dict, np.ndarray]:
        """Collect the batch's metadata and segments, compacting the buffer whenever it doubles."""
        metadata = {}
        parts = [np.empty(0, SEGMENT_DTYPE)]
        num_buffered = 0
        limit = _MAX_BUFFERED_SEGMENTS
        for chunk in rows:
            for metadata_json in filter(pd.notna, chunk["listing"]):
                metadata = json.loads(metadata_json)
            for packed in filter(pd.notna, chunk["stretches"]):
                parts.append(np.frombuffer(packed, SEGMENT_DTYPE))
                num_buffered += len(parts[-1])
                if num_buffered > max(limit, self.most_messages):
                    parts = [
                        _compact_segments(np.concatenate(parts), self.most_messages)
                    ]
                    num_buffered = len(parts[0])
                    limit = max(limit, 2 * len(parts[0]))
        return metadata, np.concatenate(parts)

    def _facts(self, launch: LaunchState) -> dict:
        """Return the ``LAUNCH_FACTS_SCHEMA`` fields that are available so far."""
        received = launch.received
        facts = {name: getattr(launch, name) for name in ("logger", "echo", "rig_id")}
        facts["is_wanted"] = self.wants(launch)
        if len(received):
            facts["first_at"] = int(received["arrived_at"].min())
            facts["last_at"] = int(received["last_at"].max())
            facts["longest_read"] = int(received["read_us"].max())
        for first_force in received[received["feed"] == FORCE][:1]:
            facts |= {
                "zero_seq": int(first_force["seq"]),
                "read_at": int(first_force["arrived_at"]),
            }
            if not np.isnan(first_force["value"]):
                facts["zero_counts"] = int(first_force["value"])
        return facts

    def _clock(self, segments: np.ndarray, timer_values: TimerValues) -> int | None:
        """Return the latest arrival time, or None if there is none or it exceeds the skew limit."""
        if len(segments) == 0:
            return None
        last_at = int(segments["last_at"].max())
        now = 1000 * timer_values.getCurrentProcessingTimeInMs()
        return last_at if self.lead is None or last_at <= now + self.lead else None

    def _expiry(self, launch: LaunchState, facts: dict) -> int:
        """Return the last watermark at which the launch is still active."""
        return facts.get("last_at", launch.started_at) + self.lateness

    def _keep(self, launch: LaunchState, facts: dict, not_before: int) -> None:
        """Save the launch and register a timer for the earlier of its expiry and ``next_alarm``."""
        expiry = self._expiry(launch, facts)
        alarm = self.next_alarm()
        timer_at = max(not_before, expiry if alarm is None else min(expiry, alarm))
        self.handle.registerTimer(timer_at)
        self.launch.update(tuple(launch._replace(wake_at=timer_at)))

    def _frame(self, key: tuple, columns: dict) -> pd.DataFrame:
        """Build an output DataFrame from the launch ID and the given columns."""
        return pd.DataFrame({"launch_id": key[0]} | columns, copy=False)


class _BundlingProcessor(StatefulProcessor):
    """Wraps a tracker and packs its report and output rows into a single ``BUNDLE`` row.

    Spark converts each column of each pandas DataFrame separately. For a launch with a few thousand
    messages, converting a wide DataFrame costs more than computing it.
    """

    BUNDLE = "launch_id long, report string, output binary"

    def __init__(self, tracker: LaunchTracker, schema: pa.Schema) -> None:
        self.tracker, self.schema = tracker, schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tracker.init(handle)

    def handleInputRows(
        self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues
    ) -> Iterator[pd.DataFrame]:
        yield self._bundle(*self.tracker.handleInputRows(key, rows, timerValues))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        yield self._bundle(
            *self.tracker.handleExpiredTimer(key, timerValues, expiredTimerInfo)
        )

    def close(self) -> None:
        self.tracker.close()

    def _bundle(
        self, report: pd.DataFrame, rows: pd.DataFrame | None = None
    ) -> pd.DataFrame:
        """Attach the rows to the report DataFrame as a serialised Arrow record batch."""
        output = None
        if rows is not None:
            columns = [
                pa.array(rows[x.name].values, x.type, from_pandas=True)
                for x in self.schema
            ]
            output = (
                pa.record_batch(columns, schema=self.schema).serialize().to_pybytes()
            )
        report["output"] = [output]
        return report


def with_launch_reports(
    messages: DataFrame,
    tracker: LaunchTracker,
    payload_cols: tuple[Column, ...] = (),
    launch_metadata: DataFrame | None = None,
) -> DataFrame:
    """Union a message stream with the tracker's ``report`` and ``output`` rows.

    Messages must have a ``feed`` column. The tracker sees their payload only through up to two
    numeric ``payload_cols``; for force readings, the first must be the raw counts. Each task packs
    a launch's messages into a few rows before the shuffle, so a hot key does not send every message
    to one partition.

    The watermark only drives the timers. Its event-time column is not passed to the tracker, so
    Spark does not drop late rows. Timers have millisecond resolution, so microseconds are passed as
    milliseconds to keep them exact. As a result, query progress shows a far-future watermark.
    """
    null_col = F.lit(None)
    asked_at = F.col("asked_at") if "asked_at" in messages.columns else null_col
    value, other = (*payload_cols, null_col, null_col)[:2]
    feed = F.coalesce(
        *[F.when(F.col("feed") == name, code) for code, name in enumerate(FEEDS)]
    )
    valid_last_at = F.col("last_at")
    if tracker.lead is not None:
        # In a streaming query, current_timestamp() is the batch timestamp, even on replay.
        valid_last_at = F.when(
            valid_last_at <= F.unix_micros(F.current_timestamp()) + tracker.lead,
            valid_last_at,
        )
    event_time = F.timestamp_millis(
        F.least(F.greatest(valid_last_at, F.lit(0)), F.lit(_MAX_WATERMARK))
    )
    packed = (
        messages.select(
            "launch_id",
            feed.alias("feed"),
            "seq",
            "arrived_at",
            F.coalesce(asked_at, "arrived_at").alias("asked_at"),
            value.cast("double").alias("value"),
            other.cast("double").alias("other"),
        )
        .mapInArrow(
            partial(_pack_messages, most_messages=tracker.most_messages),
            "launch_id long, last_at long, stretches binary",
        )
        .withColumn("clock", event_time)
        .withWatermark("clock", "0 seconds")
        .select("launch_id", "stretches", null_col.cast("string").alias("listing"))
    )
    if launch_metadata is not None:
        metadata_struct = F.struct(
            "logger", "echo", "rig_id", to_micros("started_at").alias("started_at")
        )
        metadata_rows = launch_metadata.select(
            "launch_id", F.to_json(metadata_struct).alias("listing")
        )
        packed = packed.unionByName(metadata_rows, allowMissingColumns=True)

    output_schema = StructType(
        [field for field in tracker.output if field.name != "report"]
    )
    arrow_schema = to_arrow_schema(output_schema)
    bundles = packed.groupBy("launch_id").transformWithStateInPandas(
        _BundlingProcessor(tracker, arrow_schema),
        _BundlingProcessor.BUNDLE,
        outputMode="Update",
        timeMode="EventTime",
    )
    reports = bundles.withColumn("output", null_col.cast(output_schema))
    if output_schema.names != ["launch_id"]:
        reports = bundles.mapInArrow(
            partial(_unbundle, schema=arrow_schema), reports.schema
        )
    return messages.unionByName(reports, allowMissingColumns=True)


def _unbundle(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Unpack bundles into report rows and rows with an ``output`` struct."""
    for batch in batches:
        reports = [
            batch["launch_id"],
            batch["report"],
            pa.nulls(len(batch), pa.struct(schema)),
        ]
        yield pa.record_batch(reports, batch.schema.names)
        bundles = batch["output"].drop_null()
        parts = [
            pa.ipc.read_record_batch(bundle.as_buffer(), schema) for bundle in bundles
        ]
        if parts:
            rows = pa.concat_batches(parts)
            null_reports = pa.nulls(len(rows), batch["report"].type)
            columns = [rows["launch_id"], null_reports, rows.to_struct_array()]
            yield pa.record_batch(columns, batch.schema.names)


def _pack_messages(
    batches: Iterator[pa.RecordBatch], most_messages: int
) -> Iterator[pa.RecordBatch]:
    """Pack each launch's messages into a few segment rows, compacting beyond ``most_messages``."""
    counts, batches = Counter(), filter(len, batches)
    source_cols = {name: name for name in SEGMENT_DTYPE.names} | {
        "last_seq": "seq",
        "last_at": "arrived_at",
    }
    while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
        table = pa.Table.from_batches(buffered_batches).sort_by("launch_id")
        # Arrow already stores timestamps as microseconds, which avoids per-row conversion in Spark.
        arrived_at, asked_at = (
            table[name].cast(pa.int64()) for name in ("arrived_at", "asked_at")
        )
        table = table.drop_columns("arrived_at").append_column("arrived_at", arrived_at)
        table = table.append_column(
            "read_us", pc.subtract(arrived_at, asked_at).fill_null(0)
        )
        messages = np.empty(len(table), SEGMENT_DTYPE)
        for name, source_col in source_cols.items():
            messages[name] = table[source_col].to_numpy()
        launch_ids, starts = np.unique(table["launch_id"].to_numpy(), return_index=True)
        packed = []
        for launch_id, group in zip(launch_ids, np.split(messages, starts[1:])):
            counts[launch_id] += len(group)
            is_within_limit = counts[launch_id] <= most_messages
            packed.append(
                (
                    group
                    if is_within_limit
                    else _compact_segments(group, most_messages)
                ).tobytes()
            )
        last_arrival_times = np.maximum.reduceat(messages["last_at"], starts)
        yield pa.record_batch(
            {
                "launch_id": launch_ids,
                "last_at": last_arrival_times,
                "stretches": packed,
            }
        )


def _compact_segments(segments: np.ndarray, max_signals: int) -> np.ndarray:
    """Merge segments, leaving signals unmerged unless there are more than ``max_signals``."""
    is_signal = segments["feed"] == SIGNAL
    if is_signal.sum() > max_signals:
        return merge_segments(segments)
    return np.concatenate([segments[is_signal], merge_segments(segments[~is_signal])])


def _ranges_cover(
    ranges: np.ndarray, segments: np.ndarray, low_field: str, high_field: str
) -> np.ndarray:
    """Return a mask of the segments that match one of the merged ``ranges`` of the same feed.

    A range matches if it starts at or before the segment's ``low_field`` and ends at or after its
    ``high_field``. Pass ``seq``, ``last_seq`` to test containment, or swap them to test overlap.
    """
    mask = np.zeros(len(segments), bool)
    for feed in np.unique(ranges["feed"]):
        feed_ranges = ranges[ranges["feed"] == feed]
        in_feed = segments["feed"] == feed
        indices = (
            np.searchsorted(feed_ranges["seq"], segments[low_field][in_feed], "right")
            - 1
        )
        mask[in_feed] = (indices >= 0) & (
            feed_ranges["last_seq"][indices] >= segments[high_field][in_feed]
        )
    return mask


def _to_seq_ranges(segments: np.ndarray) -> list[dict]:
    """Convert segments to a list of dicts matching ``SEQ_RANGES_TYPE``."""
    bounds = segments[["feed", "seq", "last_seq"]].tolist()
    return [
        {"feed": FEEDS[feed], "low": low, "high": high} for feed, low, high in bounds
    ]
