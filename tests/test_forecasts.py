"""Test temperature forecasts on held-out runs and sample size planning against a Python reference."""

import math
import statistics
from collections import defaultdict
from itertools import count, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from boretrace.catalog import build_sql_query
from boretrace.functions.student import t_critical_975
from boretrace.operators import search
from boretrace.plans.forecasts import forecast_specimen_temperature
from boretrace.plans.studies import plan_further_holes
from tests import odd_lab
from tests.support import (
    assert_same_rows,
    query,
    collect_records,
    run_reference_sql,
    write_tables,
)


def test_forecast_halves_baseline_error_and_meets_target_coverage(
    spark, data_root, tmp_path
):
    predictions = forecast_specimen_temperature(
        spark, f"{data_root}/sf0.1", str(tmp_path)
    )
    predictions = predictions.toArrow().to_pandas()
    test_set = predictions.query("split == 'test'").dropna(subset="actual_c")
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.test_runs == test_set["run_id"].nunique() >= 100
    assert metrics.mean_error_c == pytest.approx(
        (test_set.actual_c - test_set.forecast_c).abs().mean()
    )
    assert metrics.baseline_error_c == pytest.approx(
        (test_set.actual_c - test_set.temp1_c).abs().mean()
    )
    assert metrics.mean_error_c <= metrics.baseline_error_c / 2
    assert (
        0.92
        <= metrics.coverage
        == (test_set.actual_c <= test_set.upper_c).mean()
        <= 0.98
    )
    assert (
        np.isfinite(predictions.forecast_c).all()
        and (predictions.upper_c >= predictions.forecast_c).all()
    )
    assert (tmp_path / "model/metadata").exists()


def test_held_out_forecasts_do_not_leak_future_rows(spark, odd_dir, tmp_path):
    full_forecast = forecast_specimen_temperature(spark, odd_dir).toArrow()
    expected = run_reference_sql(odd_dir, "later_temperatures")
    assert_same_rows(full_forecast.select(expected.column_names), expected)

    samples = odd_lab.tables(seed=1)["run_samples"]
    truncated_samples = [
        row for row in samples if row["run_id"] % 5 or row["row_no"] <= 20
    ]
    truncated_df = forecast_specimen_temperature(
        spark, write_tables(tmp_path, {"run_samples": truncated_samples})
    )
    retained_mask = (full_forecast["run_id"].to_numpy() % 5 > 0) | (
        full_forecast["row_no"].to_numpy() <= 20
    )
    assert_same_rows(
        truncated_df.drop("actual_c"),
        full_forecast.filter(retained_mask).drop_columns("actual_c"),
    )


def test_forward_asof_lookup_spans_blocks_with_non_monotonic_times(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BITS", 3)
    times = (
        np.random.default_rng(6)
        .choice([-9, 0, 0.5, 1, 1, 2, 2, 3], (3, 150))
        .cumsum(axis=1)
    )
    rows = [
        (run_id, 3 * n + 1, t_s)
        for run_id in range(3)
        for n, t_s in enumerate(times[run_id].tolist())
    ]
    input_df = spark.createDataFrame(rows, "run_id long, row_no long, t_s double")
    result_df = search.forward_asof_lookup(
        input_df, F.col("t_s") + 3, "row_no", "reached_at"
    )

    def find_first_match(run_id, row_no, t_s):
        return next(
            (
                x[1]
                for x in rows
                if x[0] == run_id and x[1] > row_no and x[2] >= t_s + 3
            ),
            None,
        )

    assert sorted(result_df.collect()) == [
        (*row, find_first_match(*row)) for row in rows
    ]


def reference_t_quantile(dof: int) -> float:
    """Compute the 97.5% quantile of Student's t by Newton's method on the integrated density."""
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    (nodes, weights), quantile = np.polynomial.legendre.leggauss(80), 1.9
    for _ in range(20):
        densities = scale * (1 + (quantile * np.r_[(nodes + 1) / 2, 1]) ** 2 / dof) ** (
            -(dof + 1) / 2
        )
        quantile += (0.475 - quantile / 2 * weights @ densities[:-1]) / densities[-1]
    return quantile


def test_t_critical_values_match_reference(spark):
    dofs = [1, 2, 3, 4, 9, 30, 159, 160, 161, 1000]
    result_df = spark.createDataFrame(zip(dofs), "dof long").select(
        t_critical_975(F.col("dof"))
    )
    assert [quantile for (quantile,) in result_df.collect()] == [
        pytest.approx(reference_t_quantile(dof), abs=1e-10) for dof in dofs
    ]


def test_sample_size_plan_covers_every_specimen_and_setting(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    groups = defaultdict(list)
    eligible_runs_sql = f"""
        SELECT specimen, drill_mode, drill_mm, set_feed_mm_s, max_force_n, temp_rise_c, drill_time_s
        FROM runs JOIN ({build_sql_query("run_features")}) USING (run_id)
        WHERE COLUMNS(['specimen', 'drill_mode', 'drill_mm', 'temp_rise_c']) IS NOT NULL
          AND drill_time_s > 0 AND (layout = 'L6' OR set_feed_mm_s IS NOT NULL)
    """
    for row in query(data_dir, eligible_runs_sql).to_pylist():
        groups[tuple(row.values())[:4]].append(tuple(row.values())[4:])

    def plan_sample_size(holes: list[tuple]) -> tuple:
        if len(holes) < 3:
            return len(holes), None, None, 3, 3 - len(holes)
        max_cv = max(
            statistics.stdev(x) / (statistics.mean(x) or 1) for x in zip(*holes)
        )
        margins = (
            max_cv * reference_t_quantile(n - 1) / math.sqrt(n) for n in count(3)
        )
        required_holes = next(n for n, margin in enumerate(margins, 3) if margin <= 0.1)
        margin = max_cv * reference_t_quantile(len(holes) - 1) / math.sqrt(len(holes))
        return (
            len(holes),
            max_cv,
            margin,
            required_holes,
            max(required_holes - len(holes), 0),
        )

    pairs = product({key[:1] for key in groups}, {key[1:] for key in groups})
    expected = {
        a + b: pytest.approx(plan_sample_size(groups.get(a + b, [])), abs=1e-9)
        for a, b in pairs
    }
    actual = [
        tuple(row.values())
        for row in collect_records(plan_further_holes(spark, data_dir))
    ]
    assert (
        len(actual) == len(expected)
        and {row[:4]: row[4:] for row in actual} == expected
    )
    assert {0, 3} < {row[4] for row in actual}
