"""Test batch and streaming reads from the run file data source. All files are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, In
from pyspark.sql.types import StructType

from boretrace.cli import main
from boretrace.sources import run_source
from boretrace.sources.run_files import ENCODING, HEADERS
from boretrace.streaming.growing_files import ingest_run_folders
from tests import odd_lab
from tests.support import make_run_file

CONTENTS = sorted({upload["content"] for upload in odd_lab.tables(seed=1)["run_files"]})


def reference_lines(content: bytes) -> list[tuple]:
    """Return (byte offset, text, has newline) per non-empty line, or [] for an unknown header."""
    matches = re.finditer(r"([^\n]*)(\n?)", content.decode(ENCODING))
    lines = [
        (match.start(), match[1].removesuffix("\r"), bool(match[2]))
        for match in matches
    ]
    lines = [line for line in lines if line[1]]
    return lines if lines and lines[0][1] in HEADERS.values() else []


def read_all(reader, partitions) -> list[dict]:
    return [
        row
        for partition in partitions
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("part_bytes", [7, 300, 1 << 20])
def test_line_numbers_are_independent_of_split_size(spark, tmp_path, part_bytes):
    for file_no, content in enumerate(CONTENTS):
        (tmp_path / f"{file_no}.csv").write_bytes(content)
    source = run_source.RunFileSource({"path": str(tmp_path), "partBytes": part_bytes})
    reader = source.reader(StructType.fromDDL(run_source.LINES_SCHEMA))
    columns = ["path", "row_no", "start_byte", "line", "is_finished"]
    rows = [row for row in read_all(reader, reader.partitions()) if row["layout"]]
    assert sorted(tuple(map(row.get, columns)) for row in rows) == sorted(
        (f"{file_no}.csv", row_no, *line)
        for file_no, content in enumerate(CONTENTS)
        for row_no, line in enumerate(reference_lines(content))
    )


def test_stream_emits_each_line_once_across_partial_writes(spark, tmp_path):
    rng, lines = Random(5), []
    source = run_source.RunFileSource({"path": str(tmp_path), "partBytes": 200})
    schema = StructType.fromDDL(run_source.STREAM_LINES_SCHEMA)
    offset = source.streamReader(schema).initialOffset()
    # Each iteration overwrites the file, with content that may be shorter or longer.
    for content in rng.sample(CONTENTS, len(CONTENTS)):
        for size in sorted({*rng.choices(range(len(content) + 1), k=8), len(content)}):
            (tmp_path / "run.csv").write_bytes(content[:size])
            reader = source.streamReader(schema)
            start_offset = offset
            offset = reader.latestOffset()
            rows = read_all(reader, reader.partitions(start_offset, offset))
            if any(row["starts_over"] for row in rows):
                lines = []
            lines += [
                (row["start_byte"], row["line"], True) for row in rows if row["line"]
            ]
            expected = reference_lines(content[:size])
            assert lines == [line for line in expected if line[2]]
            partial_line_offsets = [
                start_byte for start_byte, _, is_finished in expected if not is_finished
            ]
            assert not rows or [rows[-1]["start_byte"]] == (
                partial_line_offsets or [None]
            )


@pytest.fixture
def lab(tmp_path):
    for folder in ("a", "a/b", "c"):
        (tmp_path / "lab" / folder).mkdir(parents=True)
        (tmp_path / "lab" / folder / "five.csv").write_bytes(
            make_run_file("L5", "1,5,,,", "", "2,6,,,")
        )
        (tmp_path / "lab" / folder / "six.csv").write_bytes(
            make_run_file("L6", "x", "3,7,8,,,")
        )
    return tmp_path / "lab"


def test_pushed_filters_prune_file_listing_and_parsing(spark, lab):
    source = run_source.RunFileSource({"path": str(lab)})
    reader = source.reader(StructType.fromDDL(run_source.LINES_SCHEMA))
    reader.pushFilters(
        [In(("folder",), ("a", "../lab/c", "nowhere")), EqualTo(("layout",), "L6")]
    )
    partitions = reader.partitions()
    assert [split[0] for partition in partitions for split in partition.value] == [
        "a/five.csv",
        "a/six.csv",
    ]
    assert [(row["path"], row["row_no"]) for row in read_all(reader, partitions)] == [
        ("a/six.csv", row_no) for row_no in range(3)
    ]


def test_spark_pushes_filters_down_to_source(spark, lab):
    predicate = (
        (F.col("folder") == "c") & (F.col("layout") == "L6") & (F.col("row_no") > 1)
    )
    filtered_df = run_source.read_run_lines(
        spark, str(lab), where=predicate, part_bytes=1000
    )
    result_df = filtered_df.select("path", "row_no", "line", F.spark_partition_id())
    # Each file is a partition. This file is second in its folder, but last of six without pruning.
    assert result_df.collect() == [("c/six.csv", 2, "3,7,8,,,", 1)]


def test_filters_do_not_leak_between_uses_of_same_dataframe(spark, lab):
    lines_df = run_source.read_run_lines(spark, str(lab))
    assert (
        lines_df.filter("layout = 'L5'").union(lines_df.filter("layout = 'L6'")).count()
        == 18
    )
    assert lines_df.count() == 18


def test_follow_defers_partial_lines_across_restarts(small_session, lab, tmp_path):
    paths = str(lab), f"{tmp_path}/out", f"{tmp_path}/state"
    with (lab / "a/five.csv").open("ab") as file:
        file.write(b"3,1")
    (lab / "a/notes.txt").write_text("drilled by hand")
    (lab / "a/other.csv").write_bytes(make_run_file("L5", "9,9,,,", "bad"))
    options = [
        "--output",
        paths[1],
        "--state",
        paths[2],
        "--folder",
        "a",
        "--layout",
        "L5",
    ]
    assert main(["follow", paths[0], *options]) == 0
    files_df = small_session.read.parquet(f"{tmp_path}/out/files").dropna(
        subset="held_at"
    )
    assert files_df.select("run_id", "line_count").collect() == [("a/five.csv", 3)]

    with (lab / "a/five.csv").open("ab") as file:
        file.write(b"7,,,\r\n4,x\r\n5,")
    (lab / "a/other.csv").write_bytes(make_run_file("L5", "8,8.000000000000,,,"))
    lines_df = ingest_run_folders(
        small_session, *paths, folders=["a"], layouts=["L5"], part_bytes=5
    )
    assert sorted(
        lines_df.select("run_id", "row_no", "status", "force_n").collect()
    ) == [
        ("a/five.csv", 1, "ok", 5.0),
        ("a/five.csv", 2, "ok", 6.0),
        ("a/five.csv", 3, "ok", 17.0),
        ("a/five.csv", 4, "bad", None),
        ("a/five.csv", 5, "held", None),
        ("a/other.csv", 1, "ok", 8.0),
    ]
    skipped_df = small_session.read.parquet(f"{tmp_path}/out/skipped_files")
    assert skipped_df.select("run_id", "reason").collect() == [
        ("a/notes.txt", "not_csv")
    ]
