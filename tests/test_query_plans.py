"""Test the physical plan properties that determine how jobs scale on a large cluster."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from boretrace.catalog import JOBS

SINGLE_SHUFFLE_JOBS = [
    "align_channels",
    "axis_ticks",
    "breakthrough_lag",
    "channel_series",
    "chart_downsample",
    "control_sessions",
    "force_spikes",
    "phase_summary",
    "sampling_rates",
    "stuck_thermocouples",
    "tare_force",
    "thermal_exposure",
]


@pytest.fixture
def plan_of(spark, data_root):
    def explain(name):
        with redirect_stdout(StringIO()) as stdout:
            JOBS[name](spark, f"{data_root}/sf0.001").explain("formatted")
        return stdout.getvalue()

    return explain


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JOBS)
def test_order_dependent_jobs_use_one_keyed_shuffle_and_no_python_udfs(name, plan_of):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert not re.search(
        "SinglePartition|Python|Pandas|InArrow|Cartesian|NestedLoop", plan
    )


def test_run_report_aggregates_before_shuffle_and_prunes_columns(plan_of):
    plan = plan_of("run_report")
    assert "Window" not in plan and "SortAggregate" not in plan
    assert not re.search("ReadSchema: .*(feed_mm_s|temp2_c|rig_id)", plan)
    assert re.search(r"PushedFilters: .*marker,False Signal Received", plan)


def test_channel_filters_are_pushed_down_to_scan(plan_of):
    assert "PushedFilters: [IsNotNull(temp1_c)]" in plan_of("thermal_exposure")


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("hottest_runs")


def test_header_checks_do_not_shuffle_file_content(plan_of):
    exchanges = re.findall(r"\(\d+\) Exchange\nInput .*", plan_of("missing_headers"))
    assert exchanges and not any("content" in exchange for exchange in exchanges)


def test_baseline_join_key_is_salted(plan_of):
    assert re.search(
        r"Left keys .*baseline_run_id#.*salt#", plan_of("curve_warp_distance")
    )
