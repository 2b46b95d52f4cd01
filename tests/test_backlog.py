"""Test that a backlog of launches uses few partitions and still merges with late messages."""

from collections import Counter

import pytest

from boretrace.catalog import JOBS
from tests.support import (
    ON,
    assert_same_rows,
    timestamp_at,
    message,
    run_cases_concurrently,
    run_reference_sql,
    write_tables,
)

DAY = 86_400
STREAMS = [
    "stream_sensor_uptime",
    "stream_rig_rates",
    "stream_overload_windows",
    "stream_force_during_reads",
    "stream_session_features",
    "live_echo",
]


def make_readings(start_times, seqs):
    """Build a force reading per sequence number and one temperature reading for each launch."""
    last_seq = max(seqs)
    return {
        "force_readings": [
            message(launch, seq, start + seq / 16, axes=[0, 0, -20_000_000 * seq])
            for launch, start in start_times.items()
            for seq in seqs
        ],
        "temp_readings": [
            message(
                launch,
                last_seq,
                start + last_seq / 16,
                asked_at=timestamp_at(start),
                ch1_c=30.0 + last_seq,
            )
            for launch, start in start_times.items()
        ],
    }


@pytest.fixture(scope="module")
def backlog(request, small_session, tmp_path_factory):
    """Run each job on 30 historical launches and a live one, then on late messages at the end of
    that week. Each result holds the output rows, input directory and initial period count per table.
    """
    start_times = {launch: 60 + 1_200 * launch for launch in range(30)} | {
        30: 60 + 2 * DAY
    }
    # Launch 31 shares its rig and windows with launch 3, which has no late messages.
    late_start_times = {x: start for x, start in start_times.items() if x != 3} | {
        31: start_times[3],
        32: 6.5 * DAY,
    }
    initial_batch = make_readings(start_times, [1, 2, 3, 5, 6, 7, 8]) | {
        "rigs": [{"rig_id": "rig-a", "force_limit_n": 10.0}],
        "logger_launches": [
            {"launch_id": x, "logger": "constant", "echo": True} for x in start_times
        ],
        "control_signals": [
            message(x, 1, start, code=ON) for x, start in start_times.items()
        ],
    }

    def run_job(name):
        job_dir = tmp_path_factory.mktemp(name)
        JOBS[name](
            small_session, write_tables(job_dir / "in", initial_batch), f"{job_dir}/out"
        )
        period_counts = Counter(
            period.parent.name for period in job_dir.glob("out/**/period=*")
        )
        data_dir = write_tables(job_dir / "in", make_readings(late_start_times, [4]), 1)
        return (
            JOBS[name](small_session, data_dir, f"{job_dir}/out").toArrow(),
            data_dir,
            period_counts,
        )

    return run_cases_concurrently(request, run_job)


@pytest.mark.parametrize("name", STREAMS)
def test_backlog_uses_few_partitions_and_merges_late_messages(name, backlog):
    rows, data_dir, period_counts = backlog[name].result()
    assert max(period_counts.values()) <= 3, period_counts
    assert rows.num_rows > 30
    assert_same_rows(rows, run_reference_sql(data_dir, name))
