"""Test eviction of idle launches from streaming state and tables, and their reactivation."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from boretrace.streaming import history, late_data, monitors
from boretrace.streaming.launches import MAX_HOURS_AHEAD_CONF, LaunchTracker
from tests.support import (
    OFF,
    ON,
    assert_same_rows,
    timestamp_at,
    message,
    collect_records,
    run_reference_sql,
    write_tables,
)

DAY = 86_400


def make_force_reading(launch_id, seq, seconds):
    return message(launch_id, seq, seconds, axes=[seq, None])


def test_launches_are_retired_and_reactivated_without_data_loss_after_failure(
    small_session, tmp_path, monkeypatch
):
    spark = small_session
    output_dir = f"{tmp_path}/out"

    def run_batch(part, **tables):
        data_dir = write_tables(tmp_path / "in", tables, part)
        result = history.retire_stream_history(spark, data_dir, output_dir).toArrow()
        assert_same_rows(result, run_reference_sql(data_dir, "retire_stream_history"))
        return result.sort_by("launch_id")["state"].to_pylist()

    # Launch 2 is idle for exactly the allowed lateness, and launch 1 for a microsecond longer.
    forces = [
        make_force_reading(1, 2, 9.000_499),
        make_force_reading(2, 1, 9.000_5),
        make_force_reading(3, 1, 7 * DAY + 9.000_5),
    ]
    signals = [message(1, 1, 5, code=ON), message(2, 1, 5, code=ON)]
    assert run_batch(0, force_readings=forces, control_signals=signals) == [
        "retired",
        "live",
        "live",
    ]

    # Launch 1 resumes with a duplicate, a late and a recent message. The job fails mid-restore.
    forces += [make_force_reading(1, 1, 2), make_force_reading(1, 4, 8 * DAY)]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(history, "drop_keys")
        run_batch(
            1, force_readings=forces, control_signals=[message(1, 2, 7, code=OFF)]
        )
    assert run_batch(2) == ["live", "retired", "live"]

    def read_stored_forces(table):
        df = spark.read.parquet(f"{output_dir}/{table}").filter(
            "feed = 'force_readings'"
        )
        return collect_records(df.select(*forces[0]), "launch_id", "seq")

    assert read_stored_forces("history") == [forces[1]]
    assert read_stored_forces("live_messages") == [
        forces[3],
        forces[0],
        forces[4],
        forces[2],
    ]
    state_reader = spark.read.format("statestore").option("stateVarName", "launch")
    keys_df = state_reader.load(f"{output_dir}/state/progress").select("key.launch_id")
    assert sorted(keys_df.collect()) == [(1,), (3,)]


def test_monitor_evicts_idle_launch_on_next_batch(small_session, tmp_path):
    # Launch 1 sends a duplicate when its timer is due, and again after its state is evicted.
    duplicate = make_force_reading(1, 1, 0)
    batches = [
        [duplicate, make_force_reading(2, 1, 8 * DAY)],
        [duplicate, make_force_reading(2, 2, 8 * DAY)],
        [duplicate, make_force_reading(1, 2, 1)],
    ]
    state_reader = small_session.read.format("statestore").option(
        "stateVarName", "launch"
    )
    keys_per_batch = []
    for part, forces in enumerate(batches):
        data_dir = write_tables(tmp_path / "in", {"force_readings": forces}, part)
        rates_df = monitors.stream_rig_rates(small_session, data_dir, f"{tmp_path}/out")
        keys_df = state_reader.load(f"{tmp_path}/out/state/progress").select(
            "key.launch_id"
        )
        keys_per_batch.append(sorted(key for (key,) in keys_df.collect()))
    assert keys_per_batch == [[1, 2], [2], [2]]
    assert_same_rows(rates_df, run_reference_sql(data_dir, "stream_rig_rates"))


def test_far_future_message_is_counted_but_does_not_retire_launches(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(MAX_HOURS_AHEAD_CONF, 24)
    days = [
        datetime(2020, 1, 1),
        datetime(2020, 1, 5),
        datetime(2020, 1, 9),
        datetime(2200, 1, 1),
    ]
    forces = [
        make_force_reading(launch_id, 1, 0) | {"arrived_at": day}
        for launch_id, day in enumerate(days, 1)
    ]
    data_dir = write_tables(tmp_path / "in", {"force_readings": forces})

    result_df = history.retire_stream_history(session, data_dir, f"{tmp_path}/out")
    actual = sorted(result_df.select("launch_id", "state", "live_messages").collect())
    assert actual == [(1, "retired", 0), (2, "live", 1), (3, "live", 1), (4, "live", 1)]
    state_reader = session.read.format("statestore").option("stateVarName", "launch")
    keys_df = state_reader.load(f"{tmp_path}/out/state/progress").select(
        "key.launch_id"
    )
    assert sorted(keys_df.collect()) == [(2,), (3,), (4,)]


def test_epoch_timestamp_limits_lookups_to_existing_partitions(
    spark, tmp_path, monkeypatch
):
    timestamps = [datetime(1970, 1, 1), timestamp_at(0), timestamp_at(700)]
    df = spark.createDataFrame(
        [(1, ts) for ts in timestamps], "launch_id long, time timestamp_ntz"
    )
    df = late_data.with_partition_columns(df, "time")
    df.write.partitionBy(late_data.PARTITION_COLUMNS).parquet(f"{tmp_path}/table")
    checked_folders = []
    original_lookup = late_data.existing_folders
    monkeypatch.setattr(
        late_data,
        "existing_folders",
        lambda *args: checked_folders.extend(args[2]) or original_lookup(*args),
    )

    time_ranges_df = (
        df.groupBy("launch_id").agg({"time": "min"}).toDF("launch_id", "since")
    )
    time_ranges_df = time_ranges_df.selectExpr(
        "*", "timestamp_ntz'2026-05-02' AS last_at"
    )
    assert (
        late_data.read_since(
            time_ranges_df, f"{tmp_path}/table", df.schema, "time"
        ).count()
        == 3
    )
    assert len(checked_folders) == 4


def test_tracker_receives_large_batch_in_bounded_chunks(spark, tmp_path):
    class ChunkSizeTracker(LaunchTracker):
        REPORT = f"{LaunchTracker.REPORT}, sizes array<long>"

        def handleInputRows(self, key, rows, timerValues):
            chunks = list(rows)
            self.sizes = [sum(map(len, chunk["stretches"])) for chunk in chunks]
            return super().handleInputRows(key, chunks, timerValues)

        def on_news(self, new_segments, received, previous, report):
            report["sizes"] = self.sizes

    session, chunk_sizes = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    forces_df = session.range(200_000).selectExpr(
        "1L AS launch_id",
        "'force_readings' AS feed",
        "id AS seq",
        "timestamp_ntz'2026-05-01' AS arrived_at",
    )
    forces_df.write.parquet(f"{tmp_path}/in")
    history.run_launch_stream(
        session.readStream.schema(forces_df.schema).parquet(f"{tmp_path}/in"),
        ChunkSizeTracker(most_messages=200_000),
        f"{tmp_path}/state",
        late_data.AVAILABLE_NOW,
        lambda batch: chunk_sizes.extend(batch.reports.first().sizes),
        keeps_messages=False,
    )
    assert sum(chunk_sizes) > 12 << 20 and max(chunk_sizes) < 6 << 20
