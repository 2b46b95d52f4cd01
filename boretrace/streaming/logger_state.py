"""Keyed state for a logger: its sessions, time origin and latched feed rate.

Feeds are delivered independently, so one always lags slightly. The state therefore buffers each
launch's messages for the last ``SETTLE_DELAY``. Everything before that cutoff, the *horizon*, is
reduced to what the active session still needs: its row count, the times of the force readings that
set its time origins, and any feed rate not yet consumed by a force reading.

Signals are applied incrementally and then discarded. Only while their sequence has a gap does the
state keep a snapshot of the effects before the gap (``anchor``) and a bounded buffer of later
signals. If the missing signal arrives, the buffer is replayed from that snapshot.

This state is enough to produce a batch's log rows and console lines. For late data from before the
horizon, the report sets ``redo`` so that the job recomputes the launch from its stored messages,
and keeps setting it until the session that was active has ended. The logic mirrors
``plans.sessions.build_log_rows``.
"""

from collections.abc import Collection, Iterable
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql.streaming import StatefulProcessorHandle
from pyspark.sql.types import StructType

from boretrace.functions.readings import (
    COUNTS_PER_NEWTON,
    BREAKTHROUGH_MARKER,
    PACKET_BYTES,
)
from boretrace.plans.sessions import SESSION_TAIL
from boretrace.streaming.launches import (
    FORCE,
    MICROSECOND,
    PACKET,
    SIGNAL,
    SEGMENT_DTYPE,
    TEMPERATURE,
    LaunchState,
    LaunchTracker,
    decode_segments,
    encode_segments,
)

SETTLE_DELAY = timedelta(minutes=1)
# A launch with more messages in one batch is recomputed in parallel from its stored messages.
MAX_MESSAGES = 100_000
# How many positions out of order a signal may arrive and still be replayed. A later one invalidates
# the session state, and the launch is recomputed from its stored messages until it expires.
MAX_REPLAYED_SIGNALS = 1_000

NEVER = 2**62
_TAIL_US = SESSION_TAIL // MICROSECOND
_SETTLING_US = SETTLE_DELAY // MICROSECOND
# An OFF's marker row sorts after readings with the same timestamp.
_MARKER = TEMPERATURE + 1

_EFFECTS_SCHEMA = (
    "effects array<struct<seq: long, effect_at: long, is_on: boolean, was_on: boolean,"
    " session_no: long>>"
)
_STATE_SCHEMAS = {
    "sessions": _EFFECTS_SCHEMA,
    "origin": "horizon long, is_sure boolean, row_count long, origin_ats array<long>",
    "latch": "packet_at long, feed_mm_s double",
    "recent": "messages binary",
    "console": "printed_until long, alarm long",
    "anchor": f"{_EFFECTS_SCHEMA}, signals_since long",
    "signals": "seq long, arrived_at long, is_on boolean",
}

# A console line as (kind, item number, timestamp). Errors are never deferred.
Event = tuple[str, int, int]
ERROR_KINDS = ("refused", "bad_packet")
# A raw ON or OFF signal as (seq, arrived_at, is_on).
Signal = tuple[int, int, bool]


class SignalEffect(NamedTuple):
    """The result of applying an ON or OFF signal. Computing the next needs only the last one."""

    seq: int
    effect_at: int
    is_on: bool
    was_on: bool
    session_no: int


class Session(NamedTuple):
    """A logging session: its number, the effective times of its ONs, and its OFF, if any."""

    number: int
    on_ats: list[int]
    off: SignalEffect | None = None

    @property
    def start_at(self) -> int:
        """The time at which logging starts."""
        return self.on_ats[0]

    @property
    def end_at(self) -> int:
        """The end of the session tail, or ``NEVER`` if there is no OFF yet."""
        return self.off.effect_at + _TAIL_US if self.off else NEVER


class SettledState(NamedTuple):
    """Summary of a session before the horizon. A late message sets ``is_sure`` to False."""

    is_sure: bool = True
    row_count: int = 0
    origin_ats: Collection[int] = ()
    latch: tuple[int, float] | None = None


class SessionLogger(LaunchTracker):
    """Converts each launch's new messages into log rows, sessions and console events.

    Rows from ``news_at`` onwards are overwritten if the report sets ``rewinds``, and ``events``
    likewise if it sets ``retracts``. Otherwise they are appended. Console lines ahead of the
    launch's event time, such as the one at the end of a session tail, are reported again with
    ``is_news`` false once a later message or a timer makes them due.
    """

    REPORT = (
        f"{LaunchTracker.REPORT}, redo boolean, rewinds boolean, retracts boolean,"
        " was_refused boolean, has_torn_packets boolean,"
        " logged_until long, printed_until long, print_until long,"
        " sessions array<struct<session_no: long, start_at: long, end_at: long>>,"
        " events array<struct<kind: string, item_no: long, printed_at: long, is_news: boolean>>"
    )
    OUTPUT = (
        f"{LaunchTracker.OUTPUT}, session_no long, row_no long, seq long, arrived_at long,"
        " start_at long, origin_at long, echo boolean, layout string, t_s double, force_n double,"
        " feed_mm_s double, temp1_c double, temp2_c double, marker string"
    )

    def __init__(
        self,
        loggers: Collection[str],
        only_echo: bool,
        lateness: timedelta,
        most_messages: int,
        lead: timedelta | None = None,
        refolded_signals: int = MAX_REPLAYED_SIGNALS,
    ) -> None:
        super().__init__(lateness, most_messages, lead)
        self.loggers = loggers
        self.only_echo = only_echo
        self.refolded_signals = refolded_signals
        self.schemas = {
            name: StructType.fromDDL(ddl) for name, ddl in _STATE_SCHEMAS.items()
        }

    def init(self, handle: StatefulProcessorHandle) -> None:
        super().init(handle)
        self.sessions = self.value_state("sessions", self.schemas["sessions"])
        self.origin = self.value_state("origin", self.schemas["origin"])
        self.latch = self.value_state("latch", self.schemas["latch"])
        self.recent = self.value_state("recent", self.schemas["recent"])
        self.console = self.value_state("console", self.schemas["console"])
        self.anchor = self.value_state("anchor", self.schemas["anchor"])
        self.signals = handle.getListState("signals", self.schemas["signals"])

    def wants(self, launch: LaunchState) -> bool | None:
        if launch.logger is None:
            return None
        return launch.logger in self.loggers and bool(launch.echo or not self.only_echo)

    def on_news(
        self,
        new_segments: np.ndarray,
        received: np.ndarray,
        prev_facts: dict,
        report: dict,
    ) -> dict | None:
        is_merged = new_segments["last_seq"] > new_segments["seq"]
        may_be_malformed = _is_malformed_packet(new_segments) | (
            is_merged & (new_segments["feed"] == PACKET)
        )
        report["has_torn_packets"] = bool(may_be_malformed.any())
        if report["is_wanted"] is False:
            return None
        changed_from = report["news_at"]
        last_at = report["last_at"]
        horizon, *origin = self.origin.get() or (-NEVER,)
        settled = SettledState(*origin, latch=self.latch.get())
        buffered = decode_segments(*(self.recent.get() or (b"",)))
        messages = _deduplicate_and_sort(np.concatenate([buffered, new_segments]))
        prev_effects = self._effects()
        signals = _extract_signals(new_segments)
        needs_replay, effects = _has_late_signal(signals, prev_effects), None
        if horizon < NEVER and SIGNAL not in new_segments["feed"][is_merged]:
            effects = prev_effects
            if SIGNAL in new_segments["feed"]:
                effects = self._fold(
                    prev_effects, signals, _has_missing_signals(received), horizon
                )
        if effects is None:
            effects, horizon = [], NEVER
        elif is_merged.any() or len(messages) > self.most_messages:
            horizon = max(horizon, last_at + 1)
        settled = settled._replace(is_sure=settled.is_sure and changed_from >= horizon)

        sessions = build_sessions(effects)
        affected_sessions = [
            session for session in sessions if session.end_at >= changed_from
        ]
        needs_settled_state = any(
            session.start_at < horizon for session in affected_sessions
        )
        needs_recompute = changed_from < horizon or (
            needs_settled_state and not settled.is_sure
        )
        has_written = bool(prev_facts["is_wanted"]) and "read_at" in prev_facts
        needs_overwrite = (
            needs_recompute
            or has_written
            and (
                needs_replay
                or _may_have_stale_output(prev_effects, prev_facts, changed_from)
            )
        )

        next_horizon = max(horizon, last_at - _SETTLING_US)
        messages = messages[messages["arrived_at"] >= horizon]
        logs, next_settled = [], SettledState()
        for session in sessions:
            if session.end_at > horizon:
                session_state = (
                    settled if session.start_at < horizon else SettledState()
                )
                log, session_state = build_session_log(
                    session, session_state, messages, report, horizon, next_horizon
                )
                logs.append(log)
                if session.start_at < next_horizon < session.end_at:
                    next_settled = session_state
        self._store(effects, messages, next_horizon, next_settled)

        report |= {
            "redo": needs_recompute,
            "rewinds": needs_overwrite,
            "was_refused": bool(prev_facts["is_wanted"])
            and not _writes_sessions(prev_facts),
            "logged_until": max(
                [last_at, *(x.effect_at + _TAIL_US for x in effects[-1:])]
            ),
        }
        event_times = new_segments["last_at"][
            np.isin(new_segments["feed"], (SIGNAL, FORCE))
        ]
        self._report_events(
            report,
            written=build_console_events(prev_effects, buffered, prev_facts),
            events=build_console_events(effects, messages, report),
            clock=int(event_times.max(initial=next_horizon - 1)),
        )
        if needs_recompute or not _writes_sessions(report):
            return None
        report["sessions"] = [
            {
                "session_no": x.number,
                "start_at": x.start_at,
                "end_at": x.end_at if x.off else None,
            }
            for x in affected_sessions
        ]
        return _output_columns(logs, report)

    def on_timer(self, report: dict) -> None:
        printed_until, alarm = self.console.get() or (-NEVER, None)
        if alarm is not None:
            events = build_signal_events(self._effects())
            print_until = (
                NEVER if report["is_expired"] else report["watermark"] - _SETTLING_US
            )
            due_events = [
                event for event in events if printed_until < event[2] <= print_until
            ]
            report |= {
                "print_until": print_until,
                "events": _events_to_dicts(due_events, False),
            }
            self._hold_back(events, max(printed_until, print_until))
        if report["is_expired"]:
            for name in _STATE_SCHEMAS:
                getattr(self, name).clear()

    def next_alarm(self) -> int | None:
        return (self.console.get() or (None, None))[1]

    def _effects(self) -> list[SignalEffect]:
        """Load the signal effects retained from the previous batch."""
        (effects,) = self.sessions.get() or ([],)
        return [SignalEffect(*effect) for effect in effects]

    def _fold(
        self,
        effects: list[SignalEffect],
        signals: list[Signal],
        has_gap: bool,
        horizon: int,
    ) -> list[SignalEffect] | None:
        """Apply new signals to the effects. Return None if a signal precedes the snapshot."""
        stored = self.anchor.get()
        snapshot, count = (
            ([SignalEffect(*x) for x in stored[0]], stored[1])
            if stored
            else (effects, 0)
        )
        if _has_late_signal(signals, snapshot):
            return None
        is_late = _has_late_signal(signals, effects)
        count = count + len(signals)
        is_buffer_full = has_gap and count > 2 * self.refolded_signals
        replay_buffer = (
            sorted([*map(tuple, self.signals.get()), *signals])
            if is_late or is_buffer_full
            else []
        )
        effects = (
            fold_signals(snapshot, replay_buffer)
            if is_late
            else fold_signals(effects, signals)
        )

        if is_buffer_full:
            count = self.refolded_signals
            snapshot = _prune_effects(
                fold_signals(snapshot, replay_buffer[:-count]), horizon
            )
            self.signals.put(replay_buffer[-count:])
        elif has_gap and signals:
            self.signals.appendList(signals)
        if has_gap:
            self.anchor.update((list(map(tuple, snapshot)), count))
        elif stored:
            self.anchor.clear()
            self.signals.clear()
        return effects

    def _store(
        self,
        effects: list[SignalEffect],
        messages: np.ndarray,
        horizon: int,
        settled: SettledState,
    ) -> None:
        """Save the data at or after the new horizon, and the settled state before it."""
        self.sessions.update((list(map(tuple, _prune_effects(effects, horizon))),))
        self.origin.update(
            (horizon, settled.is_sure, settled.row_count, list(settled.origin_ats))
        )
        self.recent.update(
            (encode_segments(messages[messages["arrived_at"] >= horizon]),)
        )
        if settled.latch:
            self.latch.update(tuple(settled.latch))
        else:
            self.latch.clear()

    def _report_events(
        self, report: dict, written: set[Event], events: set[Event], clock: int
    ) -> None:
        """Add new events to the report, plus deferred ones that are due by event time ``clock``."""
        written, new_events = (
            {x for x in event_set if x[2] >= report["news_at"]}
            for event_set in (written, events)
        )
        report["retracts"] = report["redo"] or not written <= new_events
        new_events -= set() if report["retracts"] else written

        printed_until, _ = self.console.get() or (-NEVER, None)
        print_until = max(printed_until, clock)
        deferrable_events = [event for event in events if event[0] not in ERROR_KINDS]
        due_events = {
            event
            for event in deferrable_events
            if printed_until < event[2] <= print_until
        } - new_events
        report |= {"printed_until": printed_until, "print_until": print_until}
        report["events"] = _events_to_dicts(due_events, False) + _events_to_dicts(
            () if report["redo"] else new_events, True
        )
        self._hold_back(deferrable_events, print_until)

    def _hold_back(self, events: list[Event], printed_until: int) -> None:
        """Save the console's progress and the time at which a timer should print the next line."""
        due_times = [
            event_at + _SETTLING_US
            for _, _, event_at in events
            if event_at > printed_until
        ]
        self.console.update((printed_until, min(due_times, default=None)))


def fold_signals(
    effects: list[SignalEffect], signals: Iterable[Signal]
) -> list[SignalEffect]:
    """Apply signals in order and return the extended list of effects.

    A signal takes effect no earlier than the previous one, plus the session tail after an OFF.
    """
    effects = list(effects)
    for seq, arrived_at, is_on in signals:
        previous = effects[-1] if effects else SignalEffect(0, -NEVER, False, False, 0)
        earliest_at = previous.effect_at + (0 if previous.is_on else _TAIL_US)
        session_no = previous.session_no + int(is_on and not previous.is_on)
        effect_at = max(int(arrived_at), earliest_at)
        effects.append(
            SignalEffect(int(seq), effect_at, bool(is_on), previous.is_on, session_no)
        )
    return effects


def build_sessions(effects: list[SignalEffect]) -> list[Session]:
    """Build the sessions whose first ON is among the effects."""
    sessions = []
    for effect in effects:
        if effect.is_on and not effect.was_on:
            sessions.append(Session(effect.session_no, [effect.effect_at]))
        elif effect.is_on:
            sessions[-1].on_ats.append(effect.effect_at)
        elif effect.was_on and sessions:
            sessions[-1] = sessions[-1]._replace(off=effect)
    return sessions


def build_signal_events(effects: list[SignalEffect]) -> list[Event]:
    """Build console events for the signals and for the session files they open and close."""
    sessions = build_sessions(effects)
    return [
        *(
            ("on" if effect.is_on else "off", effect.seq, effect.effect_at)
            for effect in effects
        ),
        *(("opened", session.number, session.start_at) for session in sessions),
        *(
            ("closed", session.number, session.end_at)
            for session in sessions
            if session.off
        ),
    ]


def build_console_events(
    effects: list[SignalEffect], messages: np.ndarray, facts: dict
) -> set[Event]:
    """Build a launch's signal events and errors for malformed packets within its sessions.

    A launch whose first force reading gives no zero offset gets only a ``refused`` event.
    """
    if not (facts["is_wanted"] and "read_at" in facts):
        return set()
    if not _writes_sessions(facts):
        return {("refused", 0, facts["read_at"])}
    events = set(build_signal_events(effects))
    malformed = messages[
        _is_malformed_packet(messages) & (facts["logger"] == "regulation")
    ]
    for session in build_sessions(effects):
        start, end = np.searchsorted(
            malformed["arrived_at"], [session.start_at, session.end_at]
        )
        events |= {
            ("bad_packet", *x)
            for x in malformed[start:end][["seq", "arrived_at"]].tolist()
        }
    return events


def build_session_log(
    session: Session,
    settled: SettledState,
    messages: np.ndarray,
    facts: dict,
    horizon: int,
    next_horizon: int,
) -> tuple[dict[str, np.ndarray], SettledState]:
    """Return a session's log from ``horizon`` onwards and its settled state at ``next_horizon``."""
    start, end = np.searchsorted(
        messages["arrived_at"], [session.start_at, session.end_at]
    )
    session_messages = messages[start:end]
    is_force = (session_messages["feed"] == FORCE) & ~np.isnan(
        session_messages["value"]
    )
    requested_in_session = (
        session_messages["arrived_at"] - session_messages["read_us"] >= session.start_at
    )
    rows = session_messages[
        is_force | (session_messages["feed"] == TEMPERATURE) & requested_in_session
    ]
    if (off := session.off) and off.effect_at >= horizon:
        marker = (
            _MARKER,
            off.seq,
            off.seq,
            off.effect_at,
            off.effect_at,
            0,
            np.nan,
            np.nan,
        )
        rows = _deduplicate_and_sort(np.append(rows, np.array([marker], SEGMENT_DTYPE)))

    on_times = np.array(session.on_ats)
    force_times = session_messages["arrived_at"][is_force]
    origin_times, packets = on_times, []
    if facts["logger"] == "regulation":
        candidate_origins = np.concatenate(
            [np.array(settled.origin_ats, np.int64), force_times, [NEVER]]
        )
        origin_times = candidate_origins[np.searchsorted(candidate_origins, on_times)]
        valid_packets = session_messages[
            (session_messages["feed"] == PACKET)
            & (session_messages["other"] == PACKET_BYTES)
        ]
        packets = ([settled.latch] if settled.latch else []) + valid_packets[
            ["arrived_at", "value"]
        ].tolist()
    sample_times = rows["arrived_at"] - rows["read_us"]
    row_origins = origin_times[np.searchsorted(on_times, sample_times, "right") - 1]
    row_origins[row_origins > sample_times] = NEVER
    is_logged = (row_origins < NEVER) | (rows["feed"] == _MARKER)
    rows = rows[is_logged]
    sample_times = sample_times[is_logged]
    row_origins = row_origins[is_logged]

    # As-of join: a force reading gets the latest packet only if it arrived after the previous reading.
    packet_times = np.array([packet_at for packet_at, _ in packets], np.int64)
    packet_counts = np.searchsorted(packet_times, force_times, "right")
    rate_indices = np.where(np.diff(packet_counts, prepend=0) > 0, packet_counts, 0)
    feed_rates = np.full(len(rows), np.nan)
    feed_rates[rows["feed"] == FORCE] = np.array(
        [np.nan, *(rate for _, rate in packets)]
    )[rate_indices]
    num_settled_packets = np.searchsorted(packet_times, next_horizon)
    has_pending_packet = num_settled_packets > packet_counts[
        force_times < next_horizon
    ].max(initial=0)

    forces = (facts.get("zero_counts", np.nan) - rows["value"]) / COUNTS_PER_NEWTON
    log = {
        "session_no": np.full(len(rows), session.number),
        "row_no": settled.row_count + np.arange(1, len(rows) + 1),
        "seq": rows["seq"],
        "arrived_at": rows["arrived_at"],
        "start_at": np.full(len(rows), session.start_at),
        "origin_at": row_origins,
        "t_s": np.maximum(sample_times - row_origins, 0) / 1e6,
        "force_n": np.where(rows["feed"] == FORCE, forces, np.nan),
        "feed_mm_s": feed_rates,
        "temp1_c": np.where(rows["feed"] == TEMPERATURE, rows["value"], np.nan),
        "temp2_c": np.where(rows["feed"] == TEMPERATURE, rows["other"], np.nan),
        "marker": np.where(rows["feed"] == _MARKER, BREAKTHROUGH_MARKER, None),
    }
    return log, SettledState(
        is_sure=settled.is_sure,
        row_count=settled.row_count + int((rows["arrived_at"] < next_horizon).sum()),
        origin_ats=np.unique(origin_times[origin_times < next_horizon]).tolist(),
        latch=packets[num_settled_packets - 1] if has_pending_packet else None,
    )


def _output_columns(logs: list[dict[str, np.ndarray]], report: dict) -> dict | None:
    """Return the log rows from ``news_at`` onwards as output columns, or None if there are none."""
    masks = [log["arrived_at"] >= report["news_at"] for log in logs]
    if not any(map(np.any, masks)):
        return None
    is_affected = np.concatenate(masks)
    columns = {
        name: np.concatenate([log[name] for log in logs])[is_affected]
        for name in logs[0]
    }
    return columns | {
        "origin_at": pd.arrays.IntegerArray(
            columns["origin_at"], columns["origin_at"] == NEVER
        ),
        "echo": report["echo"],
        "layout": "L6" if report["logger"] == "regulation" else "L5",
    }


def _extract_signals(messages: np.ndarray) -> list[Signal]:
    """Return the ON and OFF signals in the messages, deduplicated and sorted."""
    signals = _deduplicate_and_sort(
        messages[(messages["feed"] == SIGNAL) & ~np.isnan(messages["value"])]
    )
    return [(int(x["seq"]), int(x["arrived_at"]), bool(x["value"])) for x in signals]


def _has_missing_signals(received: np.ndarray) -> bool:
    """Return whether the received signal sequence has a gap that a late signal could fill."""
    return bool((received["seq"][received["feed"] == SIGNAL] > 1).any())


def _has_late_signal(signals: list[Signal], effects: list[SignalEffect]) -> bool:
    """Return whether the earliest signal has a lower ``seq`` than the last effect."""
    return bool(signals and effects) and signals[0][0] < effects[-1].seq


def _prune_effects(effects: list[SignalEffect], horizon: int) -> list[SignalEffect]:
    """Drop effects before the horizon, except the last one and those of still active sessions."""
    active_session_nos = {
        x.number for x in build_sessions(effects) if x.end_at >= horizon
    }
    retained = [
        x
        for x in effects[:-1]
        if x.effect_at >= horizon or x.session_no in active_session_nos
    ]
    return retained + effects[-1:]


def _may_have_stale_output(
    effects: list[SignalEffect], facts: dict, changed_from: int
) -> bool:
    """Return whether new data may invalidate rows or errors already written for the launch."""
    end_times = [
        min(x.end_at - 1, max(facts["last_at"], x.off.effect_at if x.off else -NEVER))
        for x in build_sessions(effects)
    ]
    return changed_from <= max([facts["read_at"], *end_times])


def _writes_sessions(facts: dict) -> bool:
    """Return whether the launch writes sessions: it must be selected and have a zero offset."""
    return bool(facts["is_wanted"]) and "zero_counts" in facts


def _is_malformed_packet(messages: np.ndarray) -> np.ndarray:
    """Return a mask of non-empty packets whose length is not ``PACKET_BYTES``."""
    lengths = messages["other"]
    return (messages["feed"] == PACKET) & (lengths > 0) & (lengths != PACKET_BYTES)


def _deduplicate_and_sort(messages: np.ndarray) -> np.ndarray:
    """Deduplicate messages and sort them in processing order: arrival time, feed, then ``seq``."""
    order = np.lexsort([messages[name] for name in ("seq", "feed", "arrived_at")])
    is_distinct = (np.diff(messages["seq"][order]) != 0) | (
        np.diff(messages["feed"][order]) != 0
    )
    return messages.take(np.concatenate([order[:1], order[1:][is_distinct]]))


def _events_to_dicts(events: Iterable[Event], is_new: bool) -> list[dict]:
    """Convert events to a sorted list of dicts for a report's ``events`` field."""
    return [
        {"kind": kind, "item_no": item_no, "printed_at": event_at, "is_news": is_new}
        for kind, item_no, event_at in sorted(events)
    ]
