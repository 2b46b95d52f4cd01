"""Tests that streams match batch results regardless of input order, batching and restarts."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from io import StringIO
from pathlib import Path
from random import Random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader, DataFrameWriter

from boretrace.catalog import JOBS
from boretrace.sources.run_files import ENCODING, HEADERS, LAYOUTS
from boretrace.sources.schemas import SCHEMAS
from boretrace.sources.tables import ID_PARTITION_BITS
from boretrace.streaming import loggers
from boretrace.streaming.late_data import PERIOD_S
from boretrace.streaming.logger_state import MAX_REPLAYED_SIGNALS
from tests import odd_lab
from tests.support import (
    OFF,
    ON,
    assert_same_rows,
    timestamp_at,
    message,
    query,
    make_run_file,
    run_cases_concurrently,
    run_reference_sql,
    make_upload,
    write_tables,
)

STREAMS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("boretrace.streaming")
]
MONITORS = [name for name in STREAMS if JOBS[name].__module__.endswith("monitors")]
LOGGERS = {"acquire_constant_feed": "L5", "acquire_regulated_force": "L6"}


def split_into_deliveries(tables):
    """Split the tables into three deliveries, mostly in time order. A few messages, and all from
    every third launch, are assigned randomly. Every fifth launch is registered in the last delivery.
    """
    rng = Random(2)
    parts = [defaultdict(list) for _ in range(3)]
    for table, rows in tables.items():
        for row in rows:
            part = 0 if table == "rigs" else rng.randrange(3)
            if table == "logger_launches":
                part = 0 if row["launch_id"] % 5 else 2
            if "arrived_at" in row and row["launch_id"] % 3 and rng.random() < 0.995:
                part = min(
                    (row["arrived_at"] - odd_lab.START) // timedelta(seconds=27.2), 2
                )
            parts[part][table].append(row)
    return parts


@pytest.fixture(scope="module")
def interrupted(request, small_session, tmp_path_factory):
    """Run each job on three ``odd_lab`` deliveries, failing after the first write of the second
    delivery and then restarting. Each result holds the job's final rows and output directory.
    """
    parts = split_into_deliveries(odd_lab.tables(seed=1))
    dirs_to_fail = set()
    write = DataFrameWriter.parquet

    def write_and_inject_failure(writer, path):
        write(writer, path)
        job_dir = path.partition("/out/")[0]
        if job_dir in dirs_to_fail:
            dirs_to_fail.remove(job_dir)
            raise RuntimeError("power cut")

    def run_job(name):
        job_dir = tmp_path_factory.mktemp(name)

        def process_delivery(part):
            data_dir = write_tables(job_dir / "in", parts[part], part)
            return JOBS[name](
                small_session, data_dir, f"{job_dir}/out", f"{job_dir}/state"
            )

        process_delivery(0)
        dirs_to_fail.add(str(job_dir))
        with pytest.raises(StreamingQueryException, match="power cut"):
            process_delivery(1)
        return process_delivery(2).toArrow(), job_dir / "out"

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_inject_failure)
        return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("name", STREAMS)
def test_final_rows_match_reference_after_restart(name, interrupted, odd_dir):
    expected = run_reference_sql(odd_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(interrupted[name].result()[0], expected)


@pytest.mark.parametrize("name", LOGGERS)
def test_writes_one_complete_file_per_session(name, interrupted, odd_dir):
    layout = LOGGERS[name]
    output_dir = interrupted[name].result()[1]
    lines = defaultdict(list)
    for row in run_reference_sql(odd_dir, name).sort_by("row_no").to_pylist():
        lines[row["launch_id"], row["session_no"]].append(
            [row[col] for col in LAYOUTS[layout]]
        )
    expected = {
        f"{session['launch_id']}/output_{session['start_at']:%Y%m%d_%H%M%S}.csv": lines[
            session["launch_id"], session["session_no"]
        ]
        for session in run_reference_sql(odd_dir, "stream_session_features").to_pylist()
        if ("L5", "L6")[session["launch_id"] % 2] == layout
    }

    def parse_csv(file):
        header, *data, trailing_text = file.read_bytes().decode(ENCODING).split("\r\n")
        assert (header, trailing_text) == (HEADERS[layout], "")
        rows = [line.split(",") for line in data]
        return [
            [*(float(x) if x else None for x in row[:-1]), row[-1] or None]
            for row in rows
        ]

    csv_files = (output_dir / "files").glob("*/*.csv")
    assert {
        f"{file.parent.name}/{file.name}": parse_csv(file) for file in csv_files
    } == expected


@pytest.mark.parametrize("name", ["acquire_regulated_force"])
def test_rejected_launches_and_malformed_packets_are_recorded(
    name, spark, interrupted, odd_dir
):
    output_dir = interrupted[name].result()[1]
    invalid_zeros = run_reference_sql(odd_dir, "zero_reference").filter(
        pc.field("status") != "ok"
    )
    rejected = invalid_zeros.filter(pc.bit_wise_and(pc.field("launch_id"), 1) == 1)
    assert rejected.num_rows > 0
    recorded_df = spark.read.parquet(f"{output_dir}/refused_launches")
    assert_same_rows(recorded_df.drop("shelf"), rejected)
    malformed_sql = (
        "SELECT DISTINCT * FROM feed_packets WHERE octet_length(payload) NOT IN (0, 4)"
    )
    quarantined_df = spark.read.parquet(f"{output_dir}/bad_packets")
    assert_same_rows(quarantined_df.drop("shelf"), query(odd_dir, malformed_sql))


@pytest.mark.parametrize("name", ["live_echo"])
def test_echo_prints_incrementally_and_includes_all_final_lines(name, interrupted):
    rows, output_dir = interrupted[name].result()
    printed = [
        [
            line
            for part in batch.glob("part-*")
            for line in part.read_text().splitlines()
        ]
        for batch in sorted((output_dir / "echo").iterdir())
    ]
    assert len(printed) == 3 and all(printed)
    assert len(printed[-1]) < rows.num_rows
    assert set(rows["line"].to_pylist()) <= {
        line for lines in printed for line in lines
    }


@pytest.mark.parametrize("name", ["live_echo", "stream_rig_rates"])
def test_stream_without_console_commits_one_batch_per_delivery(name, interrupted):
    commits_dir = interrupted[name].result()[1].parent / "state/progress/commits"
    assert sorted(file.name for file in commits_dir.glob("[0-9]*")) == ["0", "1", "2"]


@pytest.mark.parametrize("name", ["stream_folder_report"])
def test_files_stay_skipped_only_if_latest_revision_is_unreadable(
    name, spark, interrupted, odd_dir
):
    skipped_df = spark.read.parquet(
        f"{interrupted[name].result()[1]}/skipped_files"
    ).select("run_id")
    unreadable = run_reference_sql(odd_dir, "latest_files").filter(
        pc.field("layout").is_null()
    )
    assert_same_rows(skipped_df, unreadable.select(["run_id"]))


def test_late_signal_renames_session_file_without_affecting_other_launches(
    spark, tmp_path
):
    on_time = {
        "logger_launches": [
            {"launch_id": launch, "logger": "constant"} for launch in (1, 2)
        ],
        "control_signals": [message(launch, 5, 5, code=ON) for launch in (1, 2)],
        "force_readings": [
            message(x, seq, seq, axes=[0, 0, 0]) for x in (1, 2) for seq in (3, 7)
        ],
    }
    output_dir = f"{tmp_path}/out"
    loggers.acquire_constant_feed(
        spark, write_tables(tmp_path / "in", on_time), output_dir
    )
    [other_launch_file] = tmp_path.glob("out/files/2/*")
    original_mtime = other_launch_file.stat().st_mtime_ns

    late = {"control_signals": [message(1, 2, 2, code=ON)]}
    df = loggers.acquire_constant_feed(
        spark, write_tables(tmp_path / "in", late, 1), output_dir
    )
    assert sorted(df.select("launch_id", "t_s").collect()) == [
        (1, 1.0),
        (1, 2.0),
        (2, 2.0),
    ]
    assert sorted(file.name for file in tmp_path.glob("out/files/1/*")) == [
        "output_20260501_000002.csv",
        "output_20260501_000005.csv.superseded-2",
    ]
    assert other_launch_file.stat().st_mtime_ns == original_mtime


def test_writes_file_for_launch_registered_after_last_message(spark, tmp_path):
    messages = {
        "control_signals": [message(1, 1, 5, code=ON)],
        "force_readings": [message(1, seq, seq, axes=[0, 0, -seq]) for seq in (3, 7)],
    }
    registration = {
        "logger_launches": [{"launch_id": 1, "logger": "constant", "echo": True}]
    }
    for part, tables in enumerate([messages, registration]):
        data_dir = write_tables(tmp_path / "in", tables, part)
        loggers.acquire_constant_feed(
            spark, data_dir, f"{tmp_path}/out", continuous=True
        )
    [file] = tmp_path.glob("out/files/1/*")
    assert file.read_bytes() == make_run_file("L5", "2.0,4.0E-6,,,")
    assert "".join(
        part.read_text() for part in tmp_path.glob("out/console/*/part-*")
    ) == (
        "PLC Start Logging Signal Received (True)\n"
        "Logging data to output_20260501_000005.csv\n"
        "Vrijeme: 2.00 s, Aksijalna sila: 0.000004 N\n"
    )


def test_late_signal_in_long_history_is_replayed_from_anchor(small_session, tmp_path):
    last = 2 * MAX_REPLAYED_SIGNALS + 100
    signals = [message(1, x, x, code=ON) for x in range(1, last) if x != last - 30]
    forces = [
        message(1, x, x + 0.5, axes=[0, 0, -x]) for x in (1, last - 25, last - 5, last)
    ]
    on_time = {
        "logger_launches": [{"launch_id": 1, "logger": "constant", "echo": True}],
        "control_signals": signals,
        "force_readings": forces,
    }
    late = {"control_signals": [message(1, last - 30, last - 30, code=OFF)]}
    for part, tables in enumerate([on_time, late]):
        data_dir = write_tables(tmp_path / "in", tables, part)
        lines = loggers.live_echo(small_session, data_dir, f"{tmp_path}/out")
    assert lines.count() == len(forces)
    assert_same_rows(lines, run_reference_sql(data_dir, "live_echo"))


@pytest.fixture(scope="module")
def without_files(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no-files")
    for table in SCHEMAS:
        (data_dir / f"{table}.parquet").mkdir()
    return run_cases_concurrently(
        request, lambda name: JOBS[name](spark, str(data_dir)).toArrow()
    )


@pytest.mark.parametrize("name", STREAMS)
def test_empty_input_dirs_return_empty_result_with_schema(
    name, without_files, empty_dir
):
    assert_same_rows(without_files[name].result(), run_reference_sql(empty_dir, name))


def make_steady_delivery(part):
    """Build the next ten minutes of an open-ended, high-temperature session, plus 20 new files."""
    ticks = [
        (seq, seq - 1) for seq in range(PERIOD_S * part + 1, PERIOD_S * (part + 1) + 1)
    ]
    first_run = part << ID_PARTITION_BITS
    tables = {
        "force_readings": [
            message(1, *x, axes=[0, 0, -20_000_000 * (x[0] > 1)]) for x in ticks
        ],
        "temp_readings": [
            message(1, *x, asked_at=timestamp_at(x[1] - 2), ch1_c=50.0)
            for x in ticks[::4]
        ],
        "feed_packets": [message(1, *x, payload=bytes(4)) for x in ticks[::2]],
        "run_files": [
            make_upload(first_run + n, "1,2,,,", folder=f"day {part}")
            for n in range(20)
        ],
    }
    if part == 0:
        tables["rigs"] = [{"rig_id": "rig-a", "force_limit_n": 10.0}]
        tables["logger_launches"] = [
            {"launch_id": 1, "logger": "regulation", "echo": True}
        ]
        tables["control_signals"] = [message(1, 1, 0, code=ON)]
    return tables


@pytest.fixture(scope="module")
def steady(request, spark, tmp_path_factory):
    """Run each job on ten in-order deliveries. Each result holds the job's final rows, its input
    directory, and the row counts of the output table files read and written per delivery.
    """
    session = spark.newSession()
    read = DataFrameReader.parquet
    read_counts = Counter()
    session.conf.set("spark.sql.shuffle.partitions", 1)

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    def read_and_count(reader, *paths, **options):
        for path in paths:
            if partition_match := re.fullmatch(r"file:(.*)/out/.*=.*", path):
                read_counts[partition_match[1]] += count_rows(
                    Path(path.removeprefix("file:")).glob("*.parquet")
                )
        return read(reader, *paths, **options)

    def run_job(name):
        job_dir = tmp_path_factory.mktemp(name)
        io_counts = []
        for part in range(10):
            data_dir = write_tables(job_dir / "in", make_steady_delivery(part), part)
            existing_files = set(job_dir.glob("out/**/*.parquet"))
            df = JOBS[name](session, data_dir, f"{job_dir}/out")
            new_files = set(job_dir.glob("out/**/*.parquet")) - existing_files
            io_counts.append((read_counts.pop(str(job_dir), 0), count_rows(new_files)))
        return df.toArrow(), data_dir, io_counts

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", read_and_count)
        return run_cases_concurrently(request, run_job)


# Testing one logger is enough because they all share the same tables and resume logic.
@pytest.mark.parametrize("name", ["acquire_regulated_force", *MONITORS])
def test_in_order_batch_io_does_not_grow_with_history(name, steady):
    rows, data_dir, io_counts = steady[name].result()
    assert_same_rows(rows, run_reference_sql(data_dir, name))
    # Allow a small tolerance: folders that share a bucket add one row each.
    assert all(
        counts == pytest.approx(io_counts[2], abs=6) for counts in io_counts[2:]
    ), io_counts
    rows_read, rows_written = io_counts[2]
    assert rows_written > 0 and (rows_read == 0) == (name in LOGGERS)


def test_in_order_logger_prints_promptly_and_limits_job_and_file_counts(
    small_session, tmp_path
):
    context = small_session.sparkContext
    terminal = StringIO()
    job_counts = []

    def probe_next_job_id():
        context.setJobGroup("probe", "learn the next job's id")
        small_session.range(1).collect()
        return max(context.statusTracker().getJobIdsForGroup("probe"))

    # The second ON arrives in the post-OFF tail. The last delivery starts a new period, closing the first.
    signals = {1: ON, 4: OFF, 6: ON}
    for part, seconds in enumerate([[0, 1, 2], [4, 5, 6], [14], [16], [PERIOD_S]]):
        tables = {
            "logger_launches": [{"launch_id": 1, "logger": "regulation", "echo": True}][
                part:
            ],
            "control_signals": [
                message(1, x, x, code=signals[x]) for x in seconds if x in signals
            ],
            "force_readings": [
                message(1, x + 1, x, axes=[0, 0, -x])
                for x in seconds
                if x not in signals
            ],
        }
        data_dir = write_tables(tmp_path / "in", tables, part)
        first_job_id = probe_next_job_id()
        df = loggers.acquire_regulated_force(
            small_session,
            data_dir,
            f"{tmp_path}/out",
            continuous=True,
            terminal=terminal,
        )
        job_counts.append(probe_next_job_id() - first_job_id - 1)

    assert max(job_counts) <= 25, job_counts
    assert_same_rows(df, run_reference_sql(data_dir, "acquire_regulated_force"))
    assert terminal.getvalue().splitlines() == [
        "PLC Start Logging Signal Received (True)",
        "Logging data to output_20260501_000001.csv",
        "Vrijeme: 0.00 s, Aksijalna sila: 0.000002 N",
        "PLC Stop Logging Signal Received (False)",
        "Vrijeme: 3.00 s, Aksijalna sila: 0.000005 N",
        "Vrijeme: 12.00 s, Aksijalna sila: 0.000014 N",
        "Finalizing CSV logging...",
        "PLC Start Logging Signal Received (True)",
        "Logging data to output_20260501_000015.csv",
        "Vrijeme: 0.00 s, Aksijalna sila: 0.000016 N",
        "Vrijeme: 584.00 s, Aksijalna sila: 0.000600 N",
    ]
    for table in ("session_logs", "state/live_messages"):
        closed_partition = min(tmp_path.glob(f"out/{table}/period=*"))
        assert len(list(closed_partition.glob("*/*.parquet"))) == 1


@pytest.fixture(scope="module")
def impatient(request, small_session, tmp_path_factory):
    """Run each job on three ``odd_lab`` deliveries, retiring launches after two seconds."""
    parts = split_into_deliveries(odd_lab.tables(seed=1))
    lateness = timedelta(seconds=2)

    def run_job(name):
        job_dir = tmp_path_factory.mktemp(name)
        for part, tables in enumerate(parts):
            data_dir = write_tables(job_dir / "in", tables, part)
            df = JOBS[name](
                small_session, data_dir, f"{job_dir}/out", lateness=lateness
            )
        return df.toArrow(), pq.read_table(job_dir / "out/state/retirements")

    return run_cases_concurrently(request, run_job)


# Covers loggers with and without timer-triggered batches, a monitor that rereads its stored
# messages, and one that only tracks their sequence numbers.
@pytest.mark.parametrize(
    "name",
    [
        "acquire_regulated_force",
        "live_echo",
        "stream_force_during_reads",
        "stream_rig_rates",
    ],
)
def test_retiring_and_reactivating_launches_preserves_results(name, impatient, odd_dir):
    rows, retirements = impatient[name].result()
    assert_same_rows(rows, run_reference_sql(odd_dir, name))
    assert set(retirements["is_retired"].to_pylist()) == {True, False}
