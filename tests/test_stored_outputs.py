"""Tests for the stored outputs of batch jobs, including after interruptions and reruns."""

import math
from datetime import date, datetime

import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boretrace.plans import archive, charts, feeds, reports, sessions
from boretrace.sources.run_files import load_uploads
from tests.support import (
    OFF,
    ON,
    assert_same_rows,
    make_df,
    make_hole_samples,
    make_run,
    message,
    collect_records,
    make_run_file,
    override_skew_threshold,
    run_reference_sql,
    make_upload,
    write_tables,
)


def sorted_column_values(df, column):
    return sorted(row[column] for row in collect_records(df))


def get_unreadable_files(data_dir):
    inventory = run_reference_sql(data_dir, "file_inventory").filter(
        pc.field("layout").is_null()
    )
    return {row["run_id"]: row["status"] for row in inventory.to_pylist()}


def get_skip_reasons(spark, output_dir):
    skipped_df = spark.read.parquet(f"{output_dir}/skipped_files")
    return dict(skipped_df.select("run_id", "reason").collect())


def test_ingest_quarantines_bad_lines_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        archive.ingest_run_files(spark, odd_dir, str(tmp_path))
    samples = spark.read.parquet(f"{tmp_path}/samples").drop("shelf")
    assert_same_rows(samples, run_reference_sql(odd_dir, "ingest_run_files"))
    bad_lines = spark.read.parquet(f"{tmp_path}/bad_lines").drop("shelf")
    assert_same_rows(bad_lines, run_reference_sql(odd_dir, "bad_line_quarantine"))
    assert get_skip_reasons(spark, tmp_path) == get_unreadable_files(odd_dir)


def test_every_file_is_plotted_or_skipped_with_reason(spark, odd_dir, tmp_path):
    series = charts.regulation_diagram(spark, odd_dir, str(tmp_path))
    plotted_ids = sorted_column_values(spark.read.parquet(f"{tmp_path}/axes"), "run_id")
    reasons = get_skip_reasons(spark, tmp_path)
    assert plotted_ids == sorted(set(sorted_column_values(series, "run_id")))
    uploaded_ids = run_reference_sql(odd_dir, "latest_files")["run_id"].to_pylist()
    assert sorted([*plotted_ids, *reasons]) == sorted(uploaded_ids)
    assert reasons.items() >= get_unreadable_files(odd_dir).items()
    assert {"no_feed_column", "temperature_channel_empty"} <= set(reasons.values())


def test_rejected_comparisons_are_recorded(spark, odd_dir, tmp_path):
    charts.compare_temperature(spark, odd_dir, str(tmp_path))
    rejected = run_reference_sql(odd_dir, "comparison_validation").filter(
        pc.field("status") != "ok"
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/refused_comparisons"), rejected)


def test_frequently_compared_file_is_split_across_tasks(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(charts, "PICKS_PER_TASK", 2)
    curves = charts.compare_force(spark, odd_dir)
    assert_same_rows(curves, run_reference_sql(odd_dir, "compare_force"))
    part_files = curves.select("run_id", F.input_file_name()).distinct()
    assert max(sorted_column_values(part_files.groupBy("run_id").count(), "count")) > 2


def test_skewed_run_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [f"{n},{n % 50},21,20," for n in range(900)]
    data_dir = write_tables(tmp_path, {"run_files": [make_upload(1, *lines)]})
    with override_skew_threshold(session):
        series = charts.constant_feed_diagram(session, data_dir)
    assert_same_rows(series, run_reference_sql(data_dir, "constant_feed_diagram"))
    assert series.select(F.input_file_name()).distinct().count() > 4


def test_archive_upsert_is_atomic_and_idempotent(spark, odd_dir, tmp_path, monkeypatch):
    write = DataFrameWriter.parquet

    def interrupt_before_commit(writer, path):
        write(writer, path)
        if path.endswith("/archive/load=1"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "parquet", interrupt_before_commit)
        archive.upsert_run_archive(spark, odd_dir, str(tmp_path))
    original = run_reference_sql(odd_dir, "clean_samples").drop_columns("is_marker")
    assert_same_rows(archive.archived_samples(spark, str(tmp_path)), original)

    summary = archive.upsert_run_archive(spark, odd_dir, str(tmp_path))
    assert_same_rows(summary, run_reference_sql(odd_dir, "upsert_run_archive"))
    merged = archive.archived_samples(spark, str(tmp_path)).toArrow()
    files = set(tmp_path.rglob("*"))
    archive.upsert_run_archive(spark, odd_dir, str(tmp_path))
    assert_same_rows(archive.archived_samples(spark, str(tmp_path)), merged)
    assert set(tmp_path.rglob("*")) == files


def test_upsert_replaces_run_only_with_newer_revision(spark, tmp_path):
    def upsert(revision):
        tables = {
            "run_files": [make_upload(7, f"0.5,{revision},,,", revision=revision)]
        }
        data_dir = write_tables(tmp_path / str(revision), tables)
        [row] = collect_records(
            archive.upsert_run_archive(spark, data_dir, f"{tmp_path}/out")
        )
        return row["action"], row["max_force_n"]

    assert [upsert(2), upsert(1), upsert(3)] == [
        ("inserted", 2.0),
        ("kept", 2.0),
        ("replaced", 3.0),
    ]


def test_incremental_ingest_preserves_other_runs(spark, tmp_path):
    first = [
        make_upload(1, "0.5,1,,,"),
        make_upload(2, "0.5,2,,,", "0.6,2,,,"),
        make_upload(5000, "0.5,5,,,"),
    ]
    second = [
        make_upload(2, "0.5,20,,,"),
        make_upload(3, "0.5,3,,,"),
        make_upload(5000),
    ]
    for name, uploads in (("first", first), ("second", second)):
        data_dir = write_tables(tmp_path / name, {"run_files": uploads})
        samples = archive.ingest_run_files(spark, data_dir, f"{tmp_path}/out")
    assert sorted(samples.select("run_id", "force_n").collect()) == [
        (1, 1.0),
        (2, 20.0),
        (3, 3.0),
    ]


def test_ingest_ignores_stale_revision(spark, tmp_path):
    for revision in (2, 1):
        tables = {
            "run_files": [make_upload(7, f"0.5,{revision},,,", revision=revision)]
        }
        data_dir = write_tables(tmp_path / str(revision), tables)
        samples = archive.ingest_run_files(spark, data_dir, f"{tmp_path}/out")
    assert sorted_column_values(samples, "force_n") == [2.0]


def test_axis_ticks_handle_extreme_ranges(spark, tmp_path):
    uploads = [
        make_upload(1, "0.1,1000001,,,", "0.2,,21,20,"),
        make_upload(2, "0,1,,,", "0.1,4e11,9,8,"),
    ]
    data_dir = write_tables(tmp_path / "in", {"run_files": uploads})
    charts.constant_feed_diagram(spark, data_dir, str(tmp_path))
    axes = spark.read.parquet(f"{tmp_path}/axes").select(
        "force_ticks", "temperature_ticks"
    )
    assert sorted(axes.collect()) == [
        ((0, 4e11 + 10, 10), (20, 4e11 + 10, 5)),
        ((1_000_000, 1_000_010, 10), (20, 1_000_010, 5)),
    ]


def test_lines_of_excluded_layout_are_not_parsed(spark):
    uploads = make_df(spark, "run_files", [make_upload(1, "0.5,1,,,", "0.6,1,,,")])
    _, lines = load_uploads(uploads, layouts=["L6"])
    assert lines.select("layout", "row_no").collect() == [("L5", 0)]


def test_run_is_not_duplicated_when_date_changes(spark, tmp_path):
    for name, runs in (("unlisted", []), ("listed", [make_run(1)])):
        tables = {"runs": runs, "run_samples": make_hole_samples(1, force_n=[1.0, 2.0])}
        data_dir = write_tables(tmp_path / name, tables)
        summary = archive.compact_run_archive(spark, data_dir, f"{tmp_path}/out")
    assert summary.select("start_date", "row_count").collect() == [
        (date(2025, 1, 1), 3)
    ]


def make_session_tables(launch_id, on_s):
    """Build tables for a launch with a zero reference and one session: ON at ``on_s``, 2 N, OFF."""
    forces = [message(launch_id, 1, 0, axes=[0, 0, 0])]
    forces.append(message(launch_id, 2, on_s + 1, axes=[0, 0, -2_000_000]))
    signals = [
        message(launch_id, 5, on_s, code=ON),
        message(launch_id, 6, on_s + 3, code=OFF),
    ]
    launches = [{"launch_id": launch_id, "rig_id": "rig-a", "logger": "constant"}]
    return {
        "logger_launches": launches,
        "force_readings": forces,
        "control_signals": signals,
    }


def test_backfill_moves_updated_launch_to_new_date_and_preserves_others(
    spark, tmp_path
):
    day_s = 86_400
    for step, (launch_id, on_s) in enumerate(
        [(1, 10), (2, day_s), (3, 2 * day_s), (2, 2 * day_s)]
    ):
        data_dir = write_tables(
            tmp_path / str(step), make_session_tables(launch_id, on_s)
        )
        logs = sessions.backfill_session_logs(spark, data_dir, f"{tmp_path}/out")
    daily_counts = logs.groupBy("launch_id", F.day("start_date")).count().collect()
    assert sorted(daily_counts) == [(1, 1, 2), (2, 3, 2), (3, 3, 2)]


@pytest.mark.parametrize(
    "job, stray_feed",
    [
        (sessions.backfill_session_logs, "force_readings"),
        (sessions.archive_logged_sessions, "control_signals"),
    ],
)
def test_redelivered_message_does_not_overwrite_launch(
    spark, tmp_path, job, stray_feed
):
    first = make_session_tables(1, 10)
    second = make_session_tables(2, 10)
    second["logger_launches"] += first["logger_launches"]
    second[stray_feed] += first[stray_feed][:1]
    before, after = (
        collect_records(
            job(spark, write_tables(tmp_path / str(step), tables), f"{tmp_path}/out")
        )
        for step, tables in enumerate([first, second])
    )
    assert (
        before and all(row in after for row in before) and len(after) == 2 * len(before)
    )
    partial_df = spark.read.parquet(f"{tmp_path}/out/partial_launches").select(
        "launch_id", "feed"
    )
    assert sorted(partial_df.collect()) == [
        (1, "control_signals"),
        (1, "force_readings"),
    ]


def test_live_sessions_are_merged_into_archive(spark, odd_dir, tmp_path):
    merged = sessions.archive_logged_sessions(spark, odd_dir, str(tmp_path)).toArrow()
    closed = run_reference_sql(odd_dir, "stream_session_features").filter(
        pc.field("state") == "closed"
    )
    live = merged.filter(pc.field("origin") == "live")
    renamed = live.rename_columns({"source_id": "launch_id", "started_at": "start_at"})
    closed = closed.drop_columns(["state", "end_at"])
    assert_same_rows(renamed.select(closed.column_names), closed)
    assert sorted(live["run_id"].to_pylist()) == list(range(-closed.num_rows, 0))
    assert merged.num_rows == 120 + closed.num_rows

    existing_df = spark.read.parquet(f"{tmp_path}/run_samples.parquet").filter(
        F.col("run_id") >= 0
    )
    assert_same_rows(
        existing_df.drop("shelf"),
        run_reference_sql(odd_dir, "clean_samples").drop_columns("is_marker"),
    )
    reasons = sorted_column_values(
        spark.read.parquet(f"{tmp_path}/left_out_sessions"), "reason"
    )
    assert set(reasons) == {"launch_unlisted", "no_zero", "still_open"}
    assert (
        len(reasons)
        == run_reference_sql(odd_dir, "control_sessions").num_rows - closed.num_rows
    )


def test_repeated_merges_do_not_duplicate_sessions(spark, tmp_path):
    def merge(step, launch_id, on_s):
        data_dir = write_tables(
            tmp_path / str(step), make_session_tables(launch_id, on_s)
        )
        merged = sessions.archive_logged_sessions(spark, data_dir, f"{tmp_path}/out")
        return sorted(merged.select("source_id", "run_id", "row_count").collect())

    assert merge(0, 1, on_s=10) == merge(1, 1, on_s=10) == [(1, -1, 2)]
    assert merge(2, 2, on_s=10) == [(1, -1, 2), (2, -2, 2)]
    assert merge(3, 2, on_s=8) == [(1, -1, 2), (2, -3, 2)]
    assert reports.run_report(spark, f"{tmp_path}/out", by=()).first() == (
        2,
        2.0,
        2.0,
        0.0,
        0.0,
    )
    assert spark.read.parquet(f"{tmp_path}/out/run_samples.parquet").count() == 4


def test_repairs_are_recorded_and_rerun_preserves_other_runs(spark, tmp_path):
    forces = [0.25] * 4 + [30.0] + [0.25] * 4 + [1.25] * 2
    for run_id in (1, 2, 2):
        rows = make_hole_samples(run_id, force_n=forces, temp1_c=[21.0] * 10 + [22.0])
        data_dir = write_tables(tmp_path / str(run_id), {"run_samples": rows})
        repaired_df = archive.repair_run_signals(spark, data_dir, f"{tmp_path}/out")
    actual = collect_records(repaired_df, "run_id", "row_no")
    assert [row["force_n"] for row in actual] == ([0.0] * 9 + [1.0, 1.0, None]) * 2
    assert [row["temp1_c"] for row in actual] == (
        [21.0] + [None] * 9 + [22.0, None]
    ) * 2
    repairs = spark.read.parquet(f"{tmp_path}/out/repairs")
    assert sorted(
        repairs.groupBy("reason", "old_value", "new_value").count().collect()
    ) == [
        ("frozen_probe", 21.0, None, 18),
        ("spike", 30.0, 0.25, 2),
    ]
    assert sorted_column_values(
        reports.run_features(spark, f"{tmp_path}/out"), "max_force_n"
    ) == [1.0, 1.0]


def test_compaction_overwrites_only_input_date_partitions(spark, tmp_path):
    def compact(name, forces_by_day):
        runs = [
            make_run(day, started_at=datetime(2025, 1, day)) for day in forces_by_day
        ]
        rows = [
            row
            for day, forces in forces_by_day.items()
            for row in make_hole_samples(day, force_n=forces)
        ]
        data_dir = write_tables(tmp_path / name, {"runs": runs, "run_samples": rows})
        summary = archive.compact_run_archive(spark, data_dir, str(tmp_path / "out"))
        return dict(summary.select("start_date", "force_rows").collect())

    compact("first", {1: [1.0], 2: [1.0, 2.0]})
    assert compact("second", {2: [1.0, 2.0, 3.0]}) == {
        date(2025, 1, 1): 1,
        date(2025, 1, 2): 3,
    }
    assert list(tmp_path.glob("out/dated_samples/start_date=2025-01-01/*.parquet"))


def test_export_writes_exact_bytes_and_overwrites_on_rerun(spark, tmp_path):
    runs = [make_run(1, layout="L5"), make_run(2)]
    for attempt, force in enumerate([7.0, 0.1 + 0.2]):
        # This synthetic marker covers every kind of character the format cannot represent.
        fields = {
            "force_n": force,
            "feed_mm_s": 1.0,
            "temp1_c": math.nan,
            "marker": ' 5°,"ž"\n',
        }
        sample = {"run_id": 1, "row_no": 4, "t_s": 0.5, **fields}
        tables = {"runs": runs, "run_samples": [sample, sample]}
        data_dir = write_tables(tmp_path / str(attempt), tables)
        archive.export_run_csv(spark, data_dir, f"{tmp_path}/out")

    written = {
        file: file.read_bytes()
        for file in (tmp_path / "out").rglob("*")
        if file.is_file()
    }
    name = "output_20250101_000000.csv"
    assert written == {
        tmp_path
        / "out/rig-a/1"
        / name: make_run_file("L5", "0.5,0.30000000000000004,,, 5°?????"),
        tmp_path / "out/rig-a/2" / name: make_run_file("L6"),
    }


def test_export_preserves_row_order_for_long_run(spark, tmp_path):
    forces = [float(value) for value in range(20_000)]
    tables = {
        "runs": [make_run(1)],
        "run_samples": make_hole_samples(1, force_n=forces)[::-1],
    }
    lines = collect_records(
        archive.export_run_csv(spark, write_tables(tmp_path, tables)), "line_no"
    )
    assert [line["force_n"] for line in lines] == [*forces, None]


def test_backfill_is_idempotent_and_records_rejected_launches(spark, odd_dir, tmp_path):
    for _ in range(2):
        logs = sessions.backfill_session_logs(spark, odd_dir, str(tmp_path))
    assert_same_rows(logs, run_reference_sql(odd_dir, "backfill_session_logs"))
    rejected = run_reference_sql(odd_dir, "zero_reference").filter(
        pc.field("status") != "ok"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused_launches").drop("shelf"), rejected
    )


def test_malformed_packets_are_quarantined_with_payload(spark, odd_dir, tmp_path):
    decoded_df = feeds.decode_feed_packets(spark, odd_dir, str(tmp_path))
    malformed_df = decoded_df.filter(F.col("status") == "bad_length").select(
        "launch_id", "seq", "byte_count"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad_packets")
    assert_same_rows(
        quarantined_df.select(
            "launch_id", "seq", F.length("payload").alias("byte_count")
        ),
        malformed_df,
    )
