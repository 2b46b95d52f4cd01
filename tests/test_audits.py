"""Test run digests and the reconciliation of the archive against the uploaded files."""

import math
from collections import defaultdict

from boretrace.functions.readings import SAMPLE_COLUMNS
from boretrace.plans.audits import audit_archive_against_files
from tests.support import (
    assert_same_rows,
    collect_records,
    run_reference_sql,
    make_upload,
    write_tables,
)


def test_audit_matches_reference_sql_and_digests_match_iff_rows_match(spark, odd_dir):
    audit = audit_archive_against_files(spark, odd_dir).toArrow()
    digest_queries = {
        "archive_digest": "clean_samples",
        "file_digest": "ingest_run_files",
    }
    assert_same_rows(
        audit.drop_columns(list(digest_queries)),
        run_reference_sql(odd_dir, "archive_file_differences"),
    )

    digest_content_pairs = set()
    for digest_col, query_name in digest_queries.items():
        rows_by_run = defaultdict(set)
        for row in run_reference_sql(odd_dir, query_name).to_pylist():
            rows_by_run[row["run_id"]].add(
                tuple(row[column] for column in ("row_no", *SAMPLE_COLUMNS))
            )
        digest_content_pairs |= {
            (x[digest_col], frozenset(rows_by_run[x["run_id"]]))
            for x in audit.to_pylist()
            if x[digest_col]
        }
    assert (
        len(digest_content_pairs)
        == len(dict(digest_content_pairs))
        == len({content for _, content in digest_content_pairs})
    )


def test_audit_rerun_writes_only_changed_runs(spark, tmp_path):
    def run_audit(step, uploads):
        data_dir = write_tables(
            tmp_path / step, {"run_samples": samples * 2, "run_files": uploads}
        )
        records = collect_records(
            audit_archive_against_files(spark, data_dir, f"{tmp_path}/out"), "run_id"
        )
        return records, set(tmp_path.glob("out/**/*.parquet"))

    sample_values = {"row_no": 1, "t_s": 0.5, "force_n": -0.0, "temp1_c": math.nan}
    samples = [{"run_id": run_id, **sample_values} for run_id in (1, 2, 5000)]
    uploads = [make_upload(1, "5e-1, 0 ,NaN"), make_upload(2, ".5,,0")]
    uploads += [make_upload(5000, ".5,0", "1,2"), make_upload(6000)]
    initial_rows, initial_files = run_audit("first", uploads)
    assert [row["status"] for row in initial_rows] == [
        "same",
        "conflict",
        "extended",
        "file_only",
    ]
    assert (
        len(
            {
                initial_rows[0]["file_digest"],
                *(row["archive_digest"] for row in initial_rows[:3]),
            }
        )
        == 1
    )
    assert run_audit("again", uploads) == (initial_rows, initial_files)

    updated_rows, updated_files = run_audit(
        "later", [*uploads[:2], make_upload(5000, "x", "1,2")]
    )
    assert [row["status"] for row in updated_rows] == ["same", "conflict", "conflict"]
    assert {file.parent.name for file in initial_files ^ updated_files} == {
        "shelf=4",
        "shelf=5",
    }
    differences_df = spark.read.parquet(f"{tmp_path}/out/differences")
    forces_df = differences_df.select(
        "run_id", "kind", "archive.force_n", "file.force_n"
    )
    assert sorted(forces_df.collect()) == [
        (2, "changed", 0.0, None),
        (5000, "added", None, 2.0),
        (5000, "archive_only", 0.0, None),
    ]
