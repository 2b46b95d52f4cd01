"""Test the CLI on a directory of synthetic run files."""

import pytest

from boretrace.catalog import JOBS
from boretrace.cli import main
from boretrace.functions.readings import BREAKTHROUGH_MARKER
from tests.support import assert_same_rows, make_run_file, run_reference_sql


@pytest.fixture
def lab(spark, tmp_path):
    input_dir = tmp_path / "trial"
    input_dir.mkdir()
    l5_lines = [
        "0.5,10,,,",
        "0.6,,21,20,",
        f"1.5,,,,{BREAKTHROUGH_MARKER}",
        "1.6,2,,,",
        "1.7,,30,20,",
    ]
    l6_lines = [
        "1,40,2.5,,,",
        "1.1,,,22,20,",
        f"3,,,,,{BREAKTHROUGH_MARKER}",
        "3.1,,,52,20,",
        "oops",
    ]
    (input_dir / "five.csv").write_bytes(make_run_file("L5", *l5_lines))
    (input_dir / "six.csv").write_bytes(make_run_file("L6", *l6_lines))
    (input_dir / "empty.csv").write_bytes(b"")
    return input_dir


def test_report_prints_and_writes_labelled_lines(spark, lab, tmp_path, capsys):
    assert main(["report", str(lab), "--by-name", "--output", f"{tmp_path}/out"]) == 0
    expected = (
        f"[file:{lab}]\n"
        "Broj učitanih CSV datoteka: 2\n"
        "Prosječna najviša aksijalna sila: 25.0\n"
        "Prosječno vrijeme bušenja: 1.5\n"
        "Prosječno povišenje temperature: 19.5\n"
        "Prosječna maksimalna zabilježena temperatura: 41.0\n"
    )
    assert capsys.readouterr().out.endswith(expected)
    parts = tmp_path.glob("out/report_text/part-*")
    assert "".join(part.read_text(encoding="utf-8") for part in parts) == expected
    assert (
        spark.read.parquet(f"{tmp_path}/out/skipped_files").first().file_name
        == "empty.csv"
    )
    assert spark.read.parquet(f"{tmp_path}/out/bad_lines").first().line == "oops"


def test_existing_output_is_not_overwritten(lab, tmp_path, capsys):
    existing_file = tmp_path / "out/report/notes.txt"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("mine")
    assert main(["report", str(lab), "--output", f"{tmp_path}/out"]) == 1
    assert "Choose another output folder." in capsys.readouterr().err
    assert existing_file.read_text() == "mine"


def test_tool_logs_are_read_from_directory(spark, lab, tmp_path):
    cell = (
        '<MessageCell MessageClass="Success"><Text FeedbackText="Done."/></MessageCell>'
    )
    (lab / "upgrade.xml").write_text(
        f"<LogFile>\r\n{cell}</LogFile>", encoding="utf-8-sig"
    )
    (lab / "cut off.xml").write_text("<LogFile>")
    assert main(["tool-log", str(lab), "--output", str(tmp_path)]) == 0
    [message] = spark.read.parquet(f"{tmp_path}/messages").collect()
    assert (message.icon, message.message) == ("ICO_PE_InfoSuccess.png", "Done.")
    assert spark.read.parquet(f"{tmp_path}/unusable_logs").count() == 1


def test_missing_paths_are_reported(lab, capsys):
    assert main(["report"]) == 1
    assert main(["report", f"{lab}/nowhere"]) == 1
    assert (
        capsys.readouterr().err
        == f"No folder or file was given.\nNot found: {lab}/nowhere\n"
    )


@pytest.mark.parametrize(
    ("command", "drawn"), [("regulation", 1), ("constant-feed", 2)]
)
def test_diagram_commands_skip_unplottable_files(spark, lab, tmp_path, command, drawn):
    assert (
        main(
            [f"{command}-diagram", *map(str, lab.iterdir()), "--output", str(tmp_path)]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/axes").count() == drawn
    assert spark.read.parquet(f"{tmp_path}/skipped_files").count() == 3 - drawn


def test_compare_force_writes_three_curves(spark, lab, tmp_path):
    input_paths = [f"{lab}/five.csv", f"{lab}/six.csv", f"{lab}/five.csv"]
    assert (
        main(["compare-force", *input_paths, "--cut", "--output", str(tmp_path)]) == 0
    )
    curves_df = spark.read.parquet(f"{tmp_path}/curves").select(
        "slot", "colour", "force_n"
    )
    assert sorted(curves_df.collect()) == [
        (1, "red", 10.0),
        (2, "black", 40.0),
        (3, "green", 10.0),
    ]


@pytest.mark.parametrize(
    ("names", "message"),
    [(["five", "six"], "exactly three files"), (["five", "empty", "six"], "empty.csv")],
)
def test_comparison_rejects_invalid_inputs(lab, capsys, names, message):
    assert main(["compare-temperature", *(f"{lab}/{name}.csv" for name in names)]) == 1
    assert message in capsys.readouterr().err


def test_strict_ingest_writes_no_samples_on_invalid_input(lab, tmp_path, capsys):
    assert main(["ingest", str(lab), "--strict", "--output", str(tmp_path)]) == 1
    assert not (tmp_path / "samples").exists()
    assert (
        main(["ingest", f"{lab}/five.csv", "--strict", "--output", str(tmp_path)]) == 0
    )
    assert "Loaded 5 samples." in capsys.readouterr().out


def test_logger_accepts_input_output_and_state_options(spark, data_root, tmp_path):
    dir_args = ["--output", f"{tmp_path}/out", "--state", f"{tmp_path}/state"]
    assert (
        main(["acquire-regulated", "-c", "--input", f"{data_root}/sf0.01", *dir_args])
        == 0
    )
    console = "".join(
        part.read_text() for part in tmp_path.glob("out/console/*/part-*")
    )
    assert "Logging data to output_" in console and "Aksijalna sila: " in console
    assert list(tmp_path.glob("out/files/*/output_*.csv"))
    assert (tmp_path / "state/progress/commits/0").exists()


def test_state_option_requires_output_option(capsys):
    assert main(["acquire-constant", "--input", "tables", "--state", "state"]) == 1
    assert "--state needs --output" in capsys.readouterr().err


def test_empty_directory_reports_zeros(spark, tmp_path, capsys):
    (tmp_path / "trial").mkdir()
    assert main(["report", f"{tmp_path}/trial", "--output", f"{tmp_path}/out"]) == 0
    assert (
        "CSV datoteka: 0\nProsječna najviša aksijalna sila: 0.0\n"
        in capsys.readouterr().out
    )
    assert spark.read.parquet(f"{tmp_path}/out/report").first()[1:] == (
        0,
        0.0,
        0.0,
        0.0,
        0.0,
    )


def test_jobs_can_be_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [*JOBS]
    assert (
        main(["run", "control_sessions", "--input", odd_dir, "--output", str(tmp_path)])
        == 0
    )
    [result_path] = tmp_path.glob("result-*")
    assert_same_rows(
        spark.read.parquet(str(result_path)),
        run_reference_sql(odd_dir, "control_sessions"),
    )
