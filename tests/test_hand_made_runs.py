"""Check reports and charts against hand-calculated results for four small run files."""

import math

import pytest

from boretrace.functions.readings import BREAKTHROUGH_MARKER
from boretrace.plans import archive, charts, reports
from tests.support import collect_records, make_run_file, write_tables

OUT_OF_ORDER, CONTACT_AT_ZERO, EARLY_MARKER, SIX_COLUMNS = range(4)

# Synthetic data. M is a placeholder for the breakthrough marker.
LINES = {
    OUT_OF_ORDER: "0.00,0.10,,, 0.02,0.60,,, 0.01,,21.0,20.0, 0.50,12.5,,, 0.40,,24.5,20.1,"
    " 1.00,,,,M 1.20,3.0,,, 1.10,,26.0,20.2, 1.50,0.2,,,",
    CONTACT_AT_ZERO: "0.00,0.90,,, 0.10,5.0,,, 2.00,,,,M",
    EARLY_MARKER: "0.00,0.10,,, 0.10,,,,M 0.20,8.0,,, 0.30,,22.0,20.0, 0.40,,21.0,20.0, 0.90,,,,M",
    SIX_COLUMNS: "0.00,1.0,,,, 0.02,2.0,3.5,,, 0.01,,,22.0,20.0, 0.30,45.0,2.5,,,"
    " 0.25,,,23.0,20.0, 0.60,,,,,M 0.70,4.0,,,, 0.65,,,27.0,19.5,",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build the run files (one per folder), their samples, and a three-run comparison."""

    def make_upload(run_id):
        layout = "L6" if run_id == SIX_COLUMNS else "L5"
        content = make_run_file(
            layout,
            *[line.replace("M", BREAKTHROUGH_MARKER) for line in LINES[run_id].split()],
        )
        location = {"folder": str(run_id), "file_name": "run.csv"}
        return {"run_id": run_id, "revision": 1, **location, "content": content}

    uploads = {"run_files": [make_upload(run_id) for run_id in LINES]}
    samples_df = archive.ingest_run_files(
        spark, write_tables(tmp_path_factory.mktemp("in"), uploads)
    )
    selected_runs = enumerate([OUT_OF_ORDER, EARLY_MARKER, SIX_COLUMNS], 1)
    picks = [
        {"comparison_id": 1, "slot": slot, "run_id": run_id}
        for slot, run_id in selected_runs
    ]
    return {
        **uploads,
        "run_samples": collect_records(samples_df),
        "comparison_picks": picks,
    }


@pytest.fixture
def lab(tables, tmp_path):
    return write_tables(tmp_path / "lab", tables)


@pytest.fixture
def report(spark, tables, tmp_path_factory):
    def build_report(run_ids):
        input_tables = tables | {"runs": [{"run_id": run_id} for run_id in run_ids]}
        data_dir = write_tables(tmp_path_factory.mktemp("listed"), input_tables)
        return tuple(reports.run_report(spark, data_dir, by=()).first())

    return build_report


def test_run_features_match_expected_values(spark, lab):
    actual = [
        list(row.values())[1:]
        for row in collect_records(reports.run_features(spark, lab), "run_id")
    ]
    assert actual == [
        [12.5, 0.02, 1.0, 0.98, 1.0, 21.0, 26.0, 5.0],
        [5.0, 0.0, 2.0, None, 2.0, None, None, None],
        [8.0, 0.2, 0.9, pytest.approx(0.7), 0.1, 22.0, 22.0, 0.0],
        [45.0, 0.0, 0.6, None, 0.6, 22.0, 27.0, 5.0],
    ]


def test_time_zero_can_be_treated_as_valid(spark, lab):
    actual = collect_records(
        reports.run_features(spark, lab, zero_is_missing=False), "run_id"
    )
    assert [row["drill_time_s"] for row in actual] == pytest.approx(
        [0.98, 2.0, 0.7, 0.6]
    )


def test_averages_divide_by_total_run_count(report):
    five_column_runs = [OUT_OF_ORDER, CONTACT_AT_ZERO, EARLY_MARKER]
    assert report(five_column_runs) == (3, 8.5, 0.56, 1.67, 16.0)
    assert report([]) == (0, 0, 0, 0, 0)


def test_average_force_is_nan_when_a_run_has_no_force(report):
    run_count, avg_force, *other_averages = report([OUT_OF_ORDER, 99])
    assert (run_count, other_averages) == (2, [0.49, 2.5, 13.0])
    assert math.isnan(avg_force)


def test_positional_parsing_reads_feed_as_temperature_in_six_column_file(spark, lab):
    by_folder = {
        folder: metrics
        for folder, *metrics in reports.folder_report(spark, lab).collect()
    }
    assert by_folder[str(SIX_COLUMNS)] == [1, 45.0, 0.0, 0.0, 3.5]


def test_axis_bounds(spark, lab):
    assert sorted(map(tuple, charts.chart_axes(spark, lab).collect())) == [
        (OUT_OF_ORDER, "constant", 0, 30, 20, 30),
        (OUT_OF_ORDER, "regulation", 0, 20, 20, 30),
        (EARLY_MARKER, "constant", 0, 30, 20, 30),
        (EARLY_MARKER, "regulation", 0, 10, 20, 25),
        (SIX_COLUMNS, "constant", 0, 50, 20, 50),
        (SIX_COLUMNS, "regulation", 0, 50, 20, 30),
    ]


def test_regulation_diagram_writes_axes_row(spark, lab, tmp_path):
    charts.regulation_diagram(spark, lab, str(tmp_path))
    [axes] = collect_records(spark.read.parquet(f"{tmp_path}/axes"))
    assert (axes["setpoint_n"], axes["breakthrough_t_s"]) == (40.0, 0.6)
    assert axes["force_ticks"] == {"first": 0, "last": 50, "step": 10}
    assert axes["temperature_ticks"] == {"first": 20, "last": 30, "step": 5}


@pytest.mark.parametrize(("cut", "kept"), [(False, [5, 2, 4]), (True, [3, 1, 3])])
def test_cut_option_truncates_force_curves(spark, lab, cut, kept):
    curves_df = charts.compare_force(spark, lab, cut=cut)
    assert [
        row["count"]
        for row in collect_records(curves_df.groupBy("slot").count(), "slot")
    ] == kept
