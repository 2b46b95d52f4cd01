"""Test that approximate results stay within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from boretrace.catalog import build_sql_query
from boretrace.plans import studies
from tests.support import (
    make_hole_samples,
    make_run,
    query,
    collect_records,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(params=["odd", "supplied"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def query_sorted_values(data_dir, sql):
    """Query ``samples`` and return the last column's sorted values, grouped by the other columns."""
    rows = query(
        data_dir, f"WITH samples AS ({build_sql_query('clean_samples')}) {sql}"
    )
    groups = defaultdict(list)
    for *key, value in zip(*rows.to_pydict().values()):
        groups[tuple(key)].append(value)
    return {key: np.sort(values) for key, values in groups.items()}


def test_force_quantiles(spark, data_dir):
    values_by_group = query_sorted_values(
        data_dir,
        "SELECT specimen, drill_mode, force_n FROM samples JOIN runs USING (run_id)"
        " WHERE force_n > 0.5",
    )
    actual = collect_records(studies.approx_force_quantiles(spark, data_dir))
    assert len(actual) == 6 * len(values_by_group)
    for row in actual:
        values = values_by_group[row["specimen"], row["drill_mode"]]
        ranks = np.flatnonzero(values == row["force_n"]) + 1
        assert row["readings"] == len(values)
        assert (
            np.abs(ranks - row["percent"] / 100 * len(values)).min()
            <= 0.005 * len(values) + 1
        )


def assert_plausible_interval(row, values):
    bootstrap_means = (
        np.random.default_rng(0).choice(values, (40_000, len(values))).mean(axis=1)
    )
    bounds = np.quantile(bootstrap_means, [0.005, 0.06, 0.94, 0.995]) + [
        -1e-9,
        1e-9,
        -1e-9,
        1e-9,
    ]
    assert (
        bounds[0] <= row["ci_low"] <= bounds[1]
        and bounds[2] <= row["ci_high"] <= bounds[3]
    )


def test_confidence_intervals(spark, data_dir):
    measure_groups = (
        run_reference_sql(data_dir, "measure_values")
        .to_pandas()
        .groupby(["specimen", "measure"])
    )
    actual = collect_records(studies.report_confidence_intervals(spark, data_dir))
    assert len(actual) == measure_groups.ngroups
    for row in actual:
        values = measure_groups.get_group((row["specimen"], row["measure"]))[
            "value"
        ].to_numpy()
        assert (row["run_count"], row["mean"]) == (
            len(values),
            pytest.approx(values.mean()),
        )
        if len(values) >= 10:
            assert_plausible_interval(row, values)


def test_sharded_bootstrap_is_accurate_and_order_independent(spark, tmp_path):
    skewed_peaks = np.random.default_rng(1).lognormal(size=300)
    peaks = [*[("many", peak) for peak in skewed_peaks], *[("few", 1.0)] * 9]
    runs = [
        make_run(run_id, specimen=specimen)
        for run_id, (specimen, _) in enumerate(peaks)
    ]
    rows = [
        row
        for run_id, (_, peak) in enumerate(peaks)
        for row in make_hole_samples(run_id, force_n=[peak])
    ]

    def compute_intervals(step):
        tables = {"runs": runs[::step], "run_samples": rows[::step]}
        data_dir = write_tables(tmp_path / str(step), tables)
        result_df = studies.report_confidence_intervals(spark, data_dir, shard_runs=40)
        return [
            row
            for row in collect_records(result_df, "specimen")
            if row["measure"] == "max_force_n"
        ]

    small_group, large_group = compute_intervals(1)
    assert (small_group["ci_low"], small_group["ci_high"]) == (None, None)
    assert_plausible_interval(large_group, skewed_peaks)
    _, reversed_large_group = compute_intervals(-1)
    for bound in ("ci_low", "ci_high"):
        assert reversed_large_group[bound] == pytest.approx(
            large_group[bound], rel=1e-12
        )
