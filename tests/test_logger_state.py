"""Check keyed launch and logger state after each batch against a full-history reference logger.

The processors use a dictionary in place of Spark's state store, so thousands of batches run in
seconds. ``test_streaming`` and ``test_history`` run them in Spark.
"""

import json
import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from random import Random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.streaming.stateful_processor import TimerValues

from boretrace.streaming.launches import (
    FORCE,
    PACKET,
    SIGNAL,
    SEGMENT_DTYPE,
    TEMPERATURE,
    LaunchTracker,
    merge_segments,
)
from boretrace.streaming.logger_state import SessionLogger

SECOND = 1_000_000
TAIL, WEEK = 11 * SECOND, 7 * 86_400 * SECOND
CELLS = ["session_no", "row_no", "arrived_at", "t_s", "force_n", "feed_mm_s", "temp1_c"]


class SingleLaunchHarness:
    """Run a processor with in-memory state and timers for a single launch."""

    def __init__(self, processor: LaunchTracker) -> None:
        self.state = {}
        self.timers = set()
        self.reads = Counter()
        self.processor = processor
        self.registerTimer, self.deleteTimer = self.timers.add, self.timers.remove
        processor.init(self)

    def getValueState(self, name: str, schema: object) -> SimpleNamespace:
        return SimpleNamespace(
            get=lambda: self.reads.update([name]) or self.state.get(name),
            update=lambda value: self.state.update({name: value}),
            clear=lambda: self.state.pop(name, None),
        )

    def getListState(self, name: str, schema: object) -> SimpleNamespace:
        value_state = self.getValueState(name, schema)
        return SimpleNamespace(
            get=lambda: iter(value_state.get() or ()),
            put=value_state.update,
            appendList=lambda values: self.state.setdefault(name, []).extend(values),
            clear=value_state.clear,
        )

    def deliver(
        self, messages: list[tuple], logger: str | None = None
    ) -> tuple[dict, list]:
        """Process a batch with optional launch metadata and return the report and log rows."""
        launch_metadata = logger and json.dumps({"logger": logger, "echo": True})
        input_data = {
            "stretches": [np.array(messages, SEGMENT_DTYPE).tobytes()],
            "listing": [launch_metadata],
        }
        report_df, *log_dfs = self.processor.handleInputRows(
            (1,), [pd.DataFrame(input_data)], TimerValues(0, 0)
        )
        log_rows = [
            row
            for log_df in log_dfs
            for row in log_df[CELLS].fillna(-1).itertuples(index=False)
        ]
        return json.loads(report_df["report"][0]), list(map(tuple, log_rows))

    def advance(self, watermark: int) -> list[dict]:
        """Fire the timers due at this watermark and return their reports."""
        reports = []
        for timer in [timer for timer in self.timers if timer <= watermark]:
            [report_df] = self.processor.handleExpiredTimer(
                (1,), TimerValues(0, watermark), None
            )
            self.timers.remove(timer)
            reports.append(json.loads(report_df["report"][0]))
        return reports


@pytest.fixture(scope="module")
def processor(spark):
    return SessionLogger(
        ["constant", "regulation"], False, timedelta(days=7), most_messages=400
    )


@pytest.fixture(scope="module")
def forgetful(spark):
    """Return a processor that can replay only the last four to eight signals."""
    loggers = ["constant", "regulation"]
    return SessionLogger(
        loggers, False, timedelta(days=7), most_messages=400, refolded_signals=4
    )


def message(
    feed: int, seq: int, seconds: float, value: float, aux_value=4, read_s=0.0
) -> tuple:
    arrived_at = round(seconds * SECOND)
    return (
        feed,
        seq,
        seq,
        arrived_at,
        arrived_at,
        round(read_s * SECOND),
        value,
        aux_value,
    )


def random_messages(rng: Random) -> list[tuple]:
    """Generate five minutes of messages on a coarse grid so ties and boundary cases are common."""
    feeds = {
        SIGNAL: ([0, 0.5, 3, 11, 20, 70], [1, 1, 0, 0, math.nan], [0], [0]),
        PACKET: ([0, 0.5, 2, 6], [1.5, 2.5, 3.5, math.nan], [4] * 6 + [0, 3], [0]),
        FORCE: ([0, 0.5, 0.5, 1, 2] * 20 + [80], [0, -2e6, -35e6, math.nan], [0], [0]),
        TEMPERATURE: ([0, 1, 4], [20.5, 47.0, math.nan], [0], [0, 0.5, 3, 70]),
    }
    messages = [message(FORCE, 1, 0, 0)]
    for feed, (gaps, *field_choices) in feeds.items():
        seq, seconds = 1, 0
        while (seconds := seconds + rng.choice(gaps)) < 300:
            seq += rng.choice([1, 1, 1, 3])
            messages.append(
                message(feed, seq, seconds, *map(rng.choice, field_choices))
            )
    return messages


def reference_logger(
    messages: list[tuple], is_regulated: bool
) -> tuple[list[tuple], set[tuple]]:
    """Process all messages sequentially and return the expected log rows and console events."""
    messages = sorted({msg[:2]: msg for msg in messages}.values())
    first_force = next((msg for msg in messages if msg[0] == FORCE), None)
    if first_force is None or math.isnan(first_force[6]):
        return [], {("refused", 0, first_force[3])} if first_force else set()
    timeline = []
    blocked_until = -math.inf
    tare = first_force[6]
    for feed, seq, _, ts, _, read_us, value, aux_value in messages:
        if feed != SIGNAL:
            timeline.append((ts - read_us, feed, seq, ts, value, aux_value))
        elif not math.isnan(value):
            ts = max(ts, blocked_until)
            blocked_until = ts if value else ts + TAIL
            timeline.append((ts, 0 if value else 4, seq, ts, value, aux_value))

    rows, events, session_no, end_at, origin, pending_feed_rate = (
        [],
        set(),
        0,
        -math.inf,
        None,
        math.nan,
    )
    for event_time, kind, seq, ts, value, aux_value in sorted(timeline):
        if kind in (0, 4):
            events.add(("off" if kind else "on", seq, ts))
        if kind == 0:
            if ts >= end_at:
                session_no, end_at, pending_feed_rate = (
                    session_no + 1,
                    math.inf,
                    math.nan,
                )
                events.add(("opened", session_no, ts))
            origin = None if is_regulated else ts
        elif ts >= end_at:
            continue
        elif kind == PACKET and is_regulated and aux_value == 4:
            pending_feed_rate = value
        elif kind == PACKET and is_regulated and aux_value:
            events.add(("bad_packet", seq, ts))
        elif kind == FORCE and not math.isnan(value):
            origin = ts if origin is None else origin
            rows.append(
                (
                    ts,
                    kind,
                    seq,
                    session_no,
                    ts - origin,
                    (tare - value) / 1e6,
                    pending_feed_rate,
                    -1,
                )
            )
            pending_feed_rate = math.nan
        elif kind == TEMPERATURE and origin is not None:
            rows.append((ts, kind, seq, session_no, event_time - origin, -1, -1, value))
        elif kind == 4:
            elapsed = 0 if origin is None else ts - origin
            rows.append((ts, kind, seq, session_no, elapsed, -1, -1, -1))
            end_at = ts + TAIL
            events.add(("closed", session_no, end_at))
    session_ends = {
        session_no: ts for kind, session_no, ts in events if kind == "closed"
    }
    in_session_rows = [
        row for row in rows if row[0] < session_ends.get(row[3], math.inf)
    ]
    row_counts, log = Counter(), []
    for ts, _, _, session_no, elapsed, *readings in sorted(in_session_rows):
        row_counts[session_no] += 1
        readings = [-1 if math.isnan(reading) else reading for reading in readings]
        log.append((session_no, row_counts[session_no], ts, elapsed / 1e6, *readings))
    return log, events


def extract_events(report: dict, only_news: bool = False) -> list[tuple]:
    events = [
        event for event in report.get("events", []) if event["is_news"] or not only_news
    ]
    return [(event["kind"], event["item_no"], event["printed_at"]) for event in events]


def replay_and_verify(
    harness: SingleLaunchHarness, batches: Iterable[list[tuple]], logger: str
) -> Iterator[str]:
    """Process each batch, check the log against the reference, and yield the update mode used."""
    seen_messages, log, events = [], [], []
    for batch in batches:
        report, rows = harness.deliver(batch, logger)
        seen_messages += batch
        expected_log, expected_events = reference_logger(
            seen_messages, logger == "regulation"
        )
        changed_since, new_events = report.get("news_at"), extract_events(
            report, only_news=True
        )
        if report.get("redo"):
            rows = [row for row in expected_log if row[2] >= changed_since]
            new_events = [
                event for event in expected_events if event[2] >= changed_since
            ]
        if report.get("rewinds"):
            log = [row for row in log if row[2] < changed_since]
        if report.get("retracts"):
            events = [event for event in events if event[2] < changed_since]
        log, events = log + rows, events + new_events
        assert (log, sorted(events)) == (expected_log, sorted(expected_events))
        yield next(
            (mode for mode in ("redo", "rewinds") if report.get(mode)), "appends"
        )


def session(number: int) -> list[tuple]:
    """Return one session's ON, OFF and three force readings. Sessions start 20 seconds apart."""
    start = 20 * number
    signals = [
        message(SIGNAL, 2 * number + n + 1, start + 3 * n, 1 - n) for n in (0, 1)
    ]
    return signals + [
        message(FORCE, 3 * number + n + 1, start + 8 * n, -n) for n in range(3)
    ]


@pytest.mark.parametrize("lag_s, late_share", [(0, 0), (25, 0), (5, 0.01)])
def test_log_matches_reference_after_every_batch(processor, lag_s, late_share):
    mode_counts = Counter()
    for seed in range(16):
        rng, batches, logger = Random(seed), {}, ("constant", "regulation")[seed % 2]
        lags = [rng.uniform(0, lag_s) for _ in range(4)]
        for msg in random_messages(rng):
            delay_s = lags[msg[0]] + (
                rng.uniform(0, 200) if rng.random() < late_share else 0
            )
            for redelivery_delay_s in [0, rng.uniform(0, 200)][
                : 1 + (rng.random() < 0.1)
            ]:
                batches.setdefault(
                    (msg[3] / SECOND + delay_s + redelivery_delay_s) // 10, []
                ).append(msg)

        shuffled = [
            rng.sample(batch, len(batch)) for _, batch in sorted(batches.items())
        ]
        mode_counts.update(
            replay_and_verify(SingleLaunchHarness(processor), shuffled, logger)
        )
    assert (
        mode_counts["appends"]
        and mode_counts["rewinds"]
        and bool(mode_counts["redo"]) == bool(late_share)
    )
    # With ordered input, only an OFF delayed by a session tail logs a row ahead of later messages.
    assert lag_s or mode_counts["appends"] > 4 * mode_counts["rewinds"]


def test_state_size_stays_bounded_across_sessions(processor):
    harness = SingleLaunchHarness(processor)
    state_sizes = []
    for number in range(1000):
        report, rows = harness.deliver(session(number), "regulation")
        assert not report["rewinds"]
        assert [row[:2] for row in rows] == [
            (number + 1, row_no) for row_no in (1, 2, 3)
        ]
        state_sizes.append(len(pickle.dumps(harness.state)))
    assert harness.reads["signals"] == 0
    assert max(state_sizes[10:]) < 1.2 * min(state_sizes[10:])


def test_state_size_stays_bounded_with_missing_signal(forgetful):
    harness = SingleLaunchHarness(forgetful)
    retained_counts = []
    batches = [session(0), session(1)[1:], *map(session, range(2, 60))]
    for mode in replay_and_verify(harness, batches, "regulation"):
        assert mode == "appends"
        retained_counts.append(
            len(harness.state.get("signals", ()))
            + len(harness.state.get("anchor", [()])[0])
        )
    assert max(retained_counts[30:]) <= max(retained_counts[:30]) <= 12


def test_late_signal_is_applied_and_clears_buffered_signals(forgetful):
    harness, (late_signal, *on_time) = SingleLaunchHarness(forgetful), session(1)
    batches = [session(0), on_time, session(2), [late_signal], session(3)]
    modes = list(replay_and_verify(harness, batches, "regulation"))
    assert modes == ["appends"] * 3 + ["rewinds", "appends"]
    assert not {"anchor", "signals"} & harness.state.keys()


def test_signal_older_than_replay_buffer_forces_recompute_from_storage(forgetful):
    late_signal, *on_time = session(1)
    batches = [
        session(0),
        on_time,
        *map(session, range(2, 12)),
        [late_signal],
        session(12),
        session(13),
    ]
    modes = list(replay_and_verify(SingleLaunchHarness(forgetful), batches, "constant"))
    assert modes == ["appends"] * 12 + ["redo"] * 3


def test_log_matches_reference_with_out_of_order_signals(forgetful):
    mode_counts = Counter()
    for seed in range(24):
        rng, seconds, batches = Random(seed), 0, defaultdict(list)
        for seq in range(1, 50):
            seconds += rng.choice([0, 0.5, 3, 11, 20])
            delay_s = rng.choice([0] * 12 + [15, 30, 45, 150])
            signal = message(SIGNAL, seq, seconds, rng.choice([1, 1, 0, 0, math.nan]))
            batches[(seconds + delay_s) // 20].append(signal)
        for seq in range(1, 150):
            batches[3 * seq // 20].append(message(FORCE, seq, 3 * seq, -seq))
        ordered_batches = [batches[batch_id] for batch_id in sorted(batches)]
        mode_counts.update(
            replay_and_verify(
                SingleLaunchHarness(forgetful),
                ordered_batches,
                ("constant", "regulation")[seed % 2],
            )
        )
    assert mode_counts.keys() == {"appends", "rewinds", "redo"}


def test_force_reading_or_timer_closes_session_after_tail(processor):
    harness = SingleLaunchHarness(processor)
    signals = [
        message(SIGNAL, seq, seconds, seq % 2)
        for seq, seconds in enumerate([1, 3, 5], 1)
    ]
    report, _ = harness.deliver([message(FORCE, 1, 0, 0), *signals], "constant")
    pending_events = [
        ("closed", 1, 14 * SECOND),
        ("on", 3, 14 * SECOND),
        ("opened", 2, 14 * SECOND),
    ]
    assert [
        event for event in extract_events(report) if event[2] > report["print_until"]
    ] == pending_events

    assert extract_events(harness.deliver([message(FORCE, 2, 13.9, 0)])[0]) == []
    assert extract_events(harness.deliver([message(TEMPERATURE, 1, 15, 20)])[0]) == []
    assert (
        extract_events(harness.deliver([message(FORCE, 3, 16, 0)])[0]) == pending_events
    )

    harness.deliver([message(SIGNAL, 4, 20, 0)])
    assert harness.advance(90 * SECOND) == []
    [report] = harness.advance(91 * SECOND)
    assert (
        extract_events(report) == [("closed", 2, 31 * SECOND)]
        and not report["is_expired"]
    )
    [report] = harness.advance(2 * WEEK)
    assert report["is_expired"] and (harness.state, harness.timers) == ({}, set())


def test_oversized_batch_falls_back_to_distributed_recompute_until_next_session(
    processor,
):
    harness = SingleLaunchHarness(processor)
    forces = [message(FORCE, seq, seq / 100, 0) for seq in range(1, 1001)]
    batches = [
        [
            message(SIGNAL, 1, 0, 1),
            *merge_segments(np.array(forces, SEGMENT_DTYPE)).tolist(),
        ],
        [message(SIGNAL, 2, 11, 0)],
        [message(SIGNAL, 3, 30, 1), message(FORCE, 1001, 31, -1e6)],
    ]
    results = [harness.deliver(batch, "constant") for batch in batches]
    assert [report["redo"] for report, _ in results] == [True, True, False]
    assert results[-1][1] == [(2, 1, 31 * SECOND, 1.0, 1.0, -1, -1)]


def test_tracker_merges_sequence_ranges_and_detects_duplicates(spark):
    harness = SingleLaunchHarness(LaunchTracker())
    state_sizes = set()
    for batch_id in range(100):
        seq_numbers = range(max(1, 65 * batch_id - 1), 65 * batch_id + 66)
        report, _ = harness.deliver(
            [message(FORCE, seq, seq, 0) for seq in seq_numbers]
        )
        known_ranges = (
            [{"feed": "force_readings", "low": 1, "high": 65 * batch_id}]
            if batch_id
            else []
        )
        assert (report["known"], report["news_at"]) == (
            known_ranges,
            (65 * batch_id + 1) * SECOND,
        )
        state_sizes.add(len(harness.state["launch"][0]))
    assert state_sizes == {SEGMENT_DTYPE.itemsize}
    assert "news_at" not in harness.deliver([message(FORCE, 7, 7, 0)])[0]

    assert not harness.advance(6500 * SECOND + WEEK)[0]["is_expired"]
    [report] = harness.advance(6500 * SECOND + WEEK + 1)
    assert report["received"] == [{"feed": "force_readings", "low": 1, "high": 6500}]
    assert harness.state == {}


def make_busy_minute() -> list[tuple]:
    """Return an ON signal followed by about a minute of random force readings."""
    rng = Random(1)
    raw_counts = [rng.randrange(-40_000_000, 0) for _ in range(390)]
    forces = [
        message(FORCE, seq, seq / 7, value) for seq, value in enumerate(raw_counts, 1)
    ]
    return [message(SIGNAL, 1, 0, 1), *forces]


def test_new_launch_reads_state_store_only_once(processor):
    harness = SingleLaunchHarness(processor)
    _, rows = harness.deliver(make_busy_minute(), "constant")
    assert len(rows) == 390
    assert harness.reads == {"launch": 1}
    harness.deliver([message(FORCE, 391, 59, 0)])
    assert harness.reads["launch"] == 2 and harness.reads["console"] == 1


def test_recent_messages_are_stored_compactly_and_replayed_on_late_arrival(processor):
    messages = make_busy_minute()
    _, expected = SingleLaunchHarness(processor).deliver(messages, "constant")
    harness = SingleLaunchHarness(processor)
    harness.deliver(messages[:100] + messages[101:], "constant")
    assert len(pickle.dumps(harness.state)) < len(messages) * SEGMENT_DTYPE.itemsize / 4
    report, rows = harness.deliver([messages[100]])
    assert report["rewinds"] and not report["redo"]
    assert rows == expected[99:]
