"""Test loading run files from directories."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from boretrace.sources.run_files import load_folders
from tests.support import (
    assert_same_rows,
    collect_records,
    make_run_file,
    run_reference_sql,
)


def test_load_folders_deduplicates_files_and_skips_subdirectories(spark, tmp_path):
    # Synthetic files, several of them deliberately invalid.
    valid_content = make_run_file("L5", "0.5,1,,,")
    file_cases = {
        "run [1] 100%+.csv": (valid_content, "ok"),
        "_old.csv": (valid_content, "ok"),
        "header.csv": (make_run_file("L6"), "header_only"),
        "nothing.csv": (b"", "empty"),
        "other.csv": (b"a,b\r\n1,2\r\n", "unknown_header"),
        "SHOUTED.CSV": (valid_content, "not_csv"),
    }
    input_dir = tmp_path / "trial {2}"
    for subdir in ("deeper", "drill=3", "folder.csv"):
        (input_dir / subdir).mkdir(parents=True)
        (input_dir / subdir / "inner.csv").write_bytes(valid_content)
    for name, (content, _) in file_cases.items():
        (input_dir / name).write_bytes(content)

    files_df, lines_df = load_folders(
        spark, [f"{input_dir}/", str(input_dir), f"{input_dir}/run [1] 100%+.csv"]
    )
    actual = [
        (row["file_name"], row["status"])
        for row in collect_records(files_df, "file_name")
    ]
    assert actual == sorted((name, status) for name, (_, status) in file_cases.items())
    loaded_files = sorted(
        Path(row.run_id).name for row in lines_df.collect() if row.is_sample
    )
    assert loaded_files == ["_old.csv", "run [1] 100%+.csv"]


@pytest.mark.parametrize("part_bytes", [2**20, 2_500, 61])
def test_parsed_rows_are_independent_of_split_size(
    spark, odd_dir, tmp_path, part_bytes
):
    for upload in run_reference_sql(odd_dir, "latest_files").to_pylist():
        if upload["file_name"].endswith(".csv"):
            (tmp_path / f"a+b %20 {upload['run_id']}.csv").write_bytes(
                upload["content"]
            )
    run_id = F.regexp_extract("run_id", r"a\+b %20 (\d+)\.csv", 1).cast("long")
    content_with_bom = b"\xef\xbb\xbf" + make_run_file("L5", *["0.5,1,,,"] * 500)
    (tmp_path / "a+b %20 999.csv").write_bytes(content_with_bom)

    files_df, lines_df = load_folders(spark, [str(tmp_path)], part_bytes)
    assert files_df.filter(run_id == 999).first().status == "unknown_header"
    lines_df = lines_df.withColumn("run_id", run_id)
    expected_valid = run_reference_sql(odd_dir, "ingest_run_files")
    expected_invalid = run_reference_sql(odd_dir, "bad_line_quarantine")
    assert_same_rows(
        lines_df.filter(F.col("is_sample")).select(expected_valid.column_names),
        expected_valid,
    )
    assert_same_rows(
        lines_df.filter(F.col("reason").isNotNull()).select(
            expected_invalid.column_names
        ),
        expected_invalid,
    )
