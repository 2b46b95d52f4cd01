"""Test decoding, rounding and formatting against native Python results."""

import math
import struct
from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from boretrace.functions.readings import ON_CODE, decode_big_endian_float
from boretrace.plans import archive, charts, reports
from boretrace.sources.run_files import run_file_name
from boretrace.streaming import loggers
from tests.support import make_hole_samples, collect_records, write_tables


def evaluate(spark, column_fn, data_type, inputs):
    input_df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in input_df.select(column_fn(F.col("x"))).collect()]


def test_floats_decode_bit_for_bit(spark):
    rng = Random(5)
    edge_cases = [
        "00000001",
        "007fffff",
        "00800000",
        "7f7fffff",
        "7f800000",
        "ffc00000",
        "80000000",
    ]
    payloads = [
        *map(bytes.fromhex, edge_cases),
        *(rng.randbytes(4) for _ in range(2000)),
    ]
    floats = [struct.unpack(">f", payload)[0] for payload in payloads]
    expected = [value if math.isfinite(value) else None for value in floats]
    invalid_payloads = [None, b"", b"\1\2\3", b"\xff" * 12]
    decoded = evaluate(
        spark, decode_big_endian_float, "binary", payloads + invalid_payloads
    )
    assert decoded == expected + [None] * len(invalid_payloads)


def test_echo_rounding_matches_python_formatting(spark, tmp_path):
    micros = [step * 5_000 for step in range(600)] + [1_234_567_125_000]

    def make_message(seq, offset_us, **fields):
        arrived_at = datetime(2026, 5, 1) + timedelta(microseconds=offset_us)
        return {
            "launch_id": 1,
            "seq": seq,
            "rig_id": "rig-a",
            "arrived_at": arrived_at,
            **fields,
        }

    tables = {
        "logger_launches": [{"launch_id": 1, "logger": "constant", "echo": True}],
        "control_signals": [make_message(1, 0, code=ON_CODE)],
        "force_readings": [
            make_message(seq, us, axes=[0, 0, us]) for seq, us in enumerate(micros, 1)
        ],
    }
    actual = collect_records(
        loggers.live_echo(spark, write_tables(tmp_path, tables)), "seq"
    )
    expected = [
        loggers.ECHO_LINE % (f"{us / 1e6:.2f}", f"{-us / 1e6:.6f}") for us in micros
    ]
    assert [row["line"] for row in actual] == expected


def compute_group_averages(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    input_df = spark.createDataFrame(rows, "n int, x double").repartition(7)
    measures_df = input_df.withColumns(
        {measure: F.col("x") for measure in reports.MEASURES}
    )
    averages_df = measures_df.groupBy("n").agg(
        *reports.lab_averages(reports.lab_sums())
    )
    return [row["avg_max_force_n"] for row in collect_records(averages_df, "n")]


def test_report_scales_values_before_rounding(spark):
    assert compute_group_averages(spark, [[2.675], [0.125], [0.375], [-1.005]]) == [
        2.68,
        0.12,
        0.38,
        -1.0,
    ]


def test_averages_match_fsum_at_rounding_ties(spark):
    rng = Random(6)
    groups = [[rng.uniform(-5, 90) for _ in range(39)] for _ in range(50)]
    for group_id, values in enumerate(groups):
        values.append(40 * (40.005 + group_id / 100) - math.fsum(values))
    expected = [round(math.fsum(values) / 40 * 100) / 100 for values in groups]
    assert compute_group_averages(spark, groups) == expected


def test_axis_lower_bounds_round_towards_negative_infinity(spark, tmp_path):
    forces = [-0.3, -5e-324, -10.0, 0.0, math.nextafter(30, 0), 30.0]
    temps = {"temp1_c": [21.0], "temp2_c": [20.0]}
    rows = [
        row
        for run_id, x in enumerate(forces)
        for row in make_hole_samples(run_id, force_n=[x], **temps)
    ]
    axes_df = charts.chart_axes(spark, write_tables(tmp_path, {"run_samples": rows}))
    lower_bounds = [
        row["force_low"]
        for row in collect_records(axes_df, "run_id")
        if row["kind"] == "constant"
    ]
    assert lower_bounds == [-10, -10, -10, 0, 20, 30]


def test_file_name_timestamps_round_trip_in_dst_gap(spark, tmp_path):
    start = datetime(2026, 3, 29, 2, 30, 5, 999_999)
    [name] = evaluate(spark, run_file_name, "timestamp_ntz", [start])
    assert name == "output_20260329_023005.csv"
    names = [name, "output_20260101_240000.csv", "output_00000101_000000", f"x{name}"]
    uploads = [
        {"run_id": run_id, "revision": 1, "file_name": file_name, "content": b""}
        for run_id, file_name in enumerate(names)
    ]
    inventory_df = archive.file_inventory(
        spark, write_tables(tmp_path, {"run_files": uploads})
    )
    parsed_timestamps = [
        row["named_at"] for row in collect_records(inventory_df, "run_id")
    ]
    assert parsed_timestamps == [start.replace(microsecond=0), None, None, None]
