"""Generate a small random lab dataset with frequent edge cases and malformed records.

All data is synthetic, including the deliberately corrupted files and logs. Timestamps use coarse
intervals so that ties and exact boundary values are common.
"""

import math
import struct
from datetime import datetime, timedelta
from random import Random

from boretrace.functions.readings import BREAKTHROUGH_MARKER
from boretrace.sources.run_files import ENCODING, HEADERS, LAYOUTS, NULL_TOKENS

RIGS = ("rig-a", "rig-a", "rig-a", "rig-b", "rig-c", "../rig: ž")
SPECIMENS = ("animal_bone", "animal_bone", "polymer_plate", "Žuta pjena", None)
MODES = ("constant_feed", "constant_feed", "interval", "force_three_layers", None)

# The Central European daylight saving time (DST) gap begins a few seconds after this.
START = datetime(2026, 3, 29, 1, 59, 40)


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, including duplicate and out-of-order rows."""
    rng = Random(seed)
    rigs = [
        {"rig_id": "rig-a", "site": "Šumska", "force_limit_n": 10.0},
        {"rig_id": "rig-b", "site": None, "force_limit_n": None},
        {"rig_id": "rig-idle", "site": "Šumska", "force_limit_n": 42.0},
    ]
    tables_with_duplicates = {
        "run_samples": [
            row for run_id in range(3, 123) for row in _make_samples(rng, run_id)
        ],
        "run_files": _make_uploads(rng),
        **_make_feeds(rng),
    }
    for rows in tables_with_duplicates.values():
        rows.extend(rng.choices(rows, k=len(rows) // 10))
        rng.shuffle(rows)
    return {
        "rigs": rigs,
        "runs": [_make_run(rng, run_id) for run_id in range(120)],
        "comparison_picks": _make_comparison_picks(rng),
        "logger_launches": [_make_launch(rng, launch_id) for launch_id in range(24)],
        "tool_logs": [_make_tool_log(rng, log_id) for log_id in range(60)],
        **_make_drill_bits(rng),
        **tables_with_duplicates,
    }


def _make_drill_bits(rng: Random) -> dict[str, list[dict]]:
    bits = [
        {"bit_id": n, "holes_before": rng.choice([None, 0, 40])} for n in range(1, 9)
    ]
    run_bits = [
        {"run_id": n, "bit_id": rng.choice([*range(7), 1, 1, None])}
        for n in range(5, 125)
    ]
    return {"drill_bits": bits, "run_bits": run_bits + run_bits[::9]}


def _make_run(rng: Random, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "rig_id": rng.choice(RIGS),
        "started_at": START
        + timedelta(rng.choice([-95, 0, 0, 3]), seconds=run_id % 3 * 25),
        "layout": rng.choice(list(LAYOUTS)),
        "specimen": rng.choice(SPECIMENS),
        "drill_mode": rng.choice(MODES),
        "drill_mm": rng.choice([3.2, 3.2, 3.2, 4.0, None]),
        "set_feed_mm_s": rng.choice([0.5, 1.0, 2.0, None]),
    }


def _make_samples(rng: Random, run_id: int) -> list[dict]:
    rig_id, fill_rates = rng.choice(RIGS), {}
    for name, default_rate in (
        ("force_n", 0.8),
        ("feed_mm_s", 0.4),
        ("temp1_c", 0.5),
        ("temp2_c", 0.5),
    ):
        fill_rates[name] = default_rate if rng.random() < 0.9 else 0
    forces = rng.choice(
        [[-0.3, -0.0, 0.5, 6, 7, 8, 7, 30], [0.6, 36, 38, 40, 41, 42, 44, 90]]
    )
    temps = rng.choice(
        [[8.0, 9.5], [21.0], [21.0] * 12 + [22.0], [20.0, 43.0, 47.0, 52.25]]
    )
    num_samples = rng.choice([1, 2, 9, 30, 60, 90, 120])
    rows = []
    row_no = 0
    t_s = rng.choice([0.0, 0.0, 0.3, -2.0])
    for index in range(num_samples):
        row_no += rng.choice([1, 1, 1, 1, 3])
        row = {"run_id": run_id, "row_no": row_no, "rig_id": rig_id, "t_s": t_s}
        is_cutting = run_id % 7 == 0 or index > num_samples / 8
        values = {
            "force_n": (
                rng.choice(forces) if is_cutting else round(rng.gauss(0, 0.2), 3)
            ),
            "feed_mm_s": rng.choice([-1.0, 0.5, 0.5, 1.25, 1e-5]),
            "temp1_c": rng.choice(temps),
            "temp2_c": rng.choice([temps[0], 19.5]),
        }
        for name, value in values.items():
            if rng.random() < fill_rates[name]:
                row[name] = math.nan if rng.random() < 0.04 else float(value)
        if rng.random() < (0.9 if index == num_samples * 3 // 4 else 0.01):
            row["marker"] = BREAKTHROUGH_MARKER
        elif rng.random() < 0.02:
            row["marker"] = rng.choice(
                [
                    f"{BREAKTHROUGH_MARKER} ",
                    BREAKTHROUGH_MARKER.lower(),
                    "",
                    "NA",
                    'a,"b"\r\n°ž😀',
                ]
            )
        rows.append(row)
        t_s += rng.choice([0, 0.0625, 0.125, 0.125, 0.25, 0.3, 1.0, -0.25])
        t_s = 0.0 if rng.random() < 0.01 else t_s
    return rows


def _make_file_content(rng: Random, run_id: int) -> bytes:
    layout = rng.choice(list(LAYOUTS))
    edge_case_cells = [
        *NULL_TOKENS,
        " 5 ",
        "5.",
        "+.5",
        "-1E2",
        "1e999",
        "inf",
        "0x10",
        "1d",
        "1\0",
    ]
    edge_case_cells += [
        " ",
        ".",
        "1e",
        " nan",
        '"3"',
        "3\r",
        "3\x85",
        "\t3",
        "1_0",
        "²",
    ]
    edge_case_cells += ["4e11", "-1e300"]
    lines = [HEADERS[layout]]
    for row in _make_samples(rng, run_id):
        cells = [str(row.get(name, "")) for name in LAYOUTS[layout]]
        if rng.random() < 0.15:
            cells[rng.randrange(len(cells))] = rng.choice(edge_case_cells)
        line = ",".join(cells[: rng.choice([2, *[6] * 12])])
        lines.append(
            rng.choice([line] * 30 + ["", " ", f"{line},", line * 2, lines[0], "\r"])
        )
    newline = rng.choice(["\r\n", "\r\n", "\n"])
    text = (
        rng.choice(["", "", newline])
        + newline.join(lines)
        + rng.choice([newline, newline, "", "\r"])
    )
    malformed_files = [
        b"",
        b"\r\n\n\r",
        lines[0].encode(ENCODING),
        text.encode("utf-8-sig"),
        text.replace(",", ";").encode(ENCODING, "replace"),
        text.replace("Aksijalna sila (N),", "").encode(ENCODING, "replace"),
    ]
    return (
        malformed_files[run_id % 20]
        if run_id % 20 < len(malformed_files)
        else text.encode(ENCODING, "replace")
    )


def _make_uploads(rng: Random) -> list[dict]:
    file_names = ["output_20260329_023000.csv"] * 8 + [
        "output_20260230_101010 - Copy.csv",
        "_a:b.csv",
    ]
    file_names += [
        ".csv",
        "output_20260101_235960.CSV",
        "output_20251231_235959.csv.txt",
    ]
    folders = [
        "trial",
        "trial",
        "trial/sub",
        "Trial",
        "série [2]",
        "../up",
        "",
        "k=v",
        "_old",
    ]
    uploads = []
    for run_id in range(100, 160):
        for revision in rng.sample([1, 2, 5], rng.choice([1, 1, 2])):
            is_duplicate = uploads and rng.random() < 0.2
            uploads.append(
                {
                    "run_id": run_id,
                    "revision": revision,
                    "rig_id": rng.choice(RIGS),
                    "folder": rng.choice([*folders, f"own {run_id}", f"own {run_id}"]),
                    "file_name": rng.choice(file_names),
                    "uploaded_at": START + timedelta(hours=rng.randrange(3)),
                    "content": (
                        uploads[-1]["content"]
                        if is_duplicate
                        else _make_file_content(rng, run_id)
                    ),
                }
            )
    return uploads


def _make_comparison_picks(rng: Random) -> list[dict]:
    run_ids = [
        *range(106, 120),
        *range(126, 140),
        *[110, 111, 112] * 20,
        100,
        102,
        999,
        None,
    ]
    return [
        {"comparison_id": comparison_id, "slot": slot, "run_id": rng.choice(run_ids)}
        for comparison_id in range(120)
        for slot in rng.choice(
            [[1, 2, 3]] * 10 + [[1, 2], [1, 2, 3, 4], [0, 2, 3], [1, 2, 4]]
        )
    ]


def _make_launch(rng: Random, launch_id: int) -> dict:
    return {
        "launch_id": launch_id,
        "rig_id": rng.choice(RIGS),
        "started_at": START + timedelta(hours=rng.choice([0, 0.5, 30, 55])),
        "logger": ("constant", "regulation")[launch_id % 2],
        "echo": rng.random() < 0.7,
    }


def _make_feeds(rng: Random) -> dict[str, list[dict]]:
    def make_force_reading(_: datetime) -> dict:
        counts = rng.choice([0, 0, -500_000, -10_000_000, -35_123_457, -41_000_000, 7])
        edge_cases = [None, [], [1, 2], [1, 2, None], [1, 2, counts, 4, 5, 6]]
        return {
            "axes": [1, 2, counts] if rng.random() < 0.85 else rng.choice(edge_cases)
        }

    def make_temp_reading(arrived_at: datetime) -> dict:
        temps = [20.1, 44.9, 45.0, 46.0, 47.0, 55.5, None, math.nan]
        asked_at = arrived_at - timedelta(
            seconds=rng.choice([0, 0.25, 0.5, 0.5, 3, 40])
        )
        return {"asked_at": asked_at} | {
            name: rng.choice(temps) for name in ("ch1_c", "ch2_c")
        }

    def make_feed_packet(_: datetime) -> dict:
        extremes = [0.0, -1e-42, 3e38, math.nan, -math.inf]
        payload = struct.pack(">f", rng.choice([rng.uniform(-3, 3)] * 6 + extremes))
        return {
            "payload": rng.choice(
                [payload] * 12 + [None, b"", payload[:3], payload * 3]
            )
        }

    def make_control_signal(_: datetime) -> dict:
        return {
            "code": rng.choice(
                [b"\1\0"] * 6 + [b"\0\0"] * 4 + [b"\1", b"\0\1", b"", None]
            )
        }

    feed_specs = {
        "force_readings": (
            make_force_reading,
            150,
            [0, 0.025, 0.05, 0.1, 0.1, 0.125, 0.5, 3],
        ),
        "temp_readings": (make_temp_reading, 50, [0, 0.5, 1, 4]),
        "feed_packets": (make_feed_packet, 80, [0, 0, 0.5, 1, 2]),
        "control_signals": (make_control_signal, 9, [0, 0.5, 3, 11, 20]),
    }
    feeds = {name: [] for name in feed_specs}
    for launch_id in range(1, 26):
        rig_id = rng.choice(RIGS)
        for name, (make_fields, count, gaps) in feed_specs.items():
            seq, seconds = 0, 0.0
            for _ in range(rng.choice([count] * 8 + [count // 10, 0])):
                seq += rng.choice([1, 1, 1, 1, 4])
                gap = rng.choice(gaps)
                seconds = (
                    math.ceil((seconds + gap) * 2) / 2 if gap >= 0.5 else seconds + gap
                )
                timestamp = START + timedelta(seconds=seconds)
                message = {
                    "launch_id": launch_id,
                    "seq": seq,
                    "rig_id": rig_id,
                    "arrived_at": timestamp,
                }
                feeds[name].append(message | make_fields(timestamp))
    return feeds


def _make_tool_log(rng: Random, log_id: int) -> dict:
    def make_attribute(name: str, values: list[str]) -> str:
        return f' {name}="{rng.choice(values)}"' if rng.random() < 0.85 else ""

    classes = [
        "Error",
        "ErrorCritical",
        "Warning",
        "Success",
        "Information",
        "error",
        "Note",
        "",
    ]
    timestamps = [
        "3/7/2025 4:05:09 PM",
        "12/31/2024 12:00:00 AM",
        "03/29/2026 2:30:00 AM",
    ]
    timestamps += [
        "1/1/2025 12:59:59 PM",
        "2/30/2025 1:00:00 PM",
        "1/1/2025 13:00:00 PM",
    ]
    timestamps += ["1/1/2025 1:00:60 PM", "2025-03-07 16:05:09", " 3/7/2025 4:05:09 PM"]
    texts = [
        " kept  as is ",
        "",
        "a &amp; b &#x27;č&#10;",
        "a&lt;!-- x --&gt;b&lt;!--y--&gt;c $1",
    ]
    texts += ["open &lt;!-- never&#10;closed", "--&gt; a &lt;!--&gt; b --&gt; c"]
    texts += ["&lt;!&lt;!-- inner --&gt;-- outer --&gt; rest", "null"]

    def make_message_cell() -> str:
        inner_xml = "".join(
            f"<Text{make_attribute('FeedbackText', texts)}/>" for _ in range(log_id % 3)
        )
        inner_xml += rng.choice(["", "\n  <Help/>\n", "<Text>plain</Text>"])
        attributes = make_attribute("MessageClass", classes) + make_attribute(
            "Timestamp", timestamps
        )
        return f"<MessageCell{attributes}>{inner_xml}</MessageCell>"

    children = [
        (
            f"<Details>{make_message_cell()}</Details>"
            if rng.random() < 0.2
            else make_message_cell()
        )
        for _ in range(rng.choice([0, 1, 3, 6]))
    ]
    root = f"<LogFile{make_attribute('projectName', [' Rig > 7 ', ''])}>{' '.join(children)}</LogFile>"
    body = f'<?xml version="1.0" encoding="utf-8"?>\r\n<?page style?><!-- a -->{root}\r\n<!-- z -->'
    edge_cases = [
        None,
        "",
        body[: len(body) // 2],
        f"{body}junk",
        root * 2,
        f"{root}<More/>",
        f" {body}",
    ]
    edge_cases += [
        f"<Other>{root}</Other>",
        "<LogFile/>",
        f"<!DOCTYPE LogFile>{root}",
        f"\ufeff{body}",
    ]
    edge_cases += [
        root.replace("LogFile", "logfile"),
        "<LogFile>&unknown;</LogFile>",
        f"text{root}",
    ]
    return {
        "log_id": log_id,
        "rig_id": rng.choice(RIGS),
        "body": edge_cases[log_id] if log_id < len(edge_cases) else body,
    }
