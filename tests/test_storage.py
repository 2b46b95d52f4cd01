"""Tests for the checkpoint directory, named file writes, and partitioned table updates."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from boretrace.sources import storage, tables


def test_shared_dirs_use_configured_checkpoint_dir(spark):
    checkpoint_dir = storage.ensure_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get(storage.CHECKPOINT_DIR_CONF, checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    first, second = (storage.new_shared_dir(spark, "test") for _ in range(2))
    assert checkpoint_dir in first and first != second


def test_named_file_write_is_atomic(spark, tmp_path):
    def write(content):
        parts = spark.range(30_000, numPartitions=1).withColumn(
            "content", content.cast("binary")
        )
        parts = parts.withColumns(
            {"path": F.lit("a/b.csv"), "is_last": F.col("id") == 29_999}
        )
        storage.write_named_files(
            parts.withColumn("kept_bytes", F.lit(0)), str(tmp_path)
        )

    write(F.lit("x"))
    with pytest.raises(Exception, match="lost"):
        write(F.when(F.col("id") < 25_000, "y").otherwise(F.raise_error("lost")))
    assert (tmp_path / "a/b.csv").read_bytes() == b"x" * 30_000


@pytest.mark.parametrize("is_mounted", [True, False])
def test_write_file_truncates_to_kept_bytes_and_appends(tmp_path, is_mounted):
    file_system = fs.LocalFileSystem()
    if not is_mounted:
        file_system = fs.SubTreeFileSystem("/", file_system)
    (tmp_path / "run.csv").write_bytes(b"kept, and then outdated")
    part = (None, pa.scalar(6), pa.scalar(b"new"), pa.scalar(True))
    assert storage._write_file(file_system, f"{tmp_path}/run.csv", iter([part])) == 9
    assert (tmp_path / "run.csv").read_bytes() == b"kept, new"


def test_upsert_replaces_inserts_and_deletes_keys_without_extra_writes(spark, tmp_path):
    def upsert(rows, keys):
        updates_df = spark.createDataFrame(rows, "key string, value long, part int")
        keys_df = spark.createDataFrame(keys, "key string, part int")
        tables.upsert(updates_df, keys_df, str(tmp_path), ["part"])
        return updates_df.schema

    upsert(
        [
            ("a", 1, 1),
            ("a", 2, 1),
            ("b", 3, 1),
            ("b", 3, 1),
            ("c", 4, 2),
            ("e", 5, None),
        ],
        [],
    )
    [unchanged_file] = tmp_path.glob("part=2/*.parquet")
    rows = [("a", 6, 1), ("c", 4, 2), ("d", 7, 2), ("d", 7, 2)]
    schema = upsert(rows, [("a", 1), ("c", 2), ("d", 2), ("e", None)])
    stored_df = spark.read.parquet(str(tmp_path))
    assert sorted(stored_df.collect()) == sorted([*rows, ("b", 3, 1), ("b", 3, 1)])
    assert unchanged_file.exists()

    partitions_df = spark.createDataFrame([(1,), (9,)], "part int")
    input_files = tables.read_partitions(
        partitions_df, str(tmp_path), schema
    ).inputFiles()
    assert {Path(file).parent.name for file in input_files} == {"part=1"}


def test_repeated_upsert_shuffles_one_row_per_key_and_writes_nothing(spark, tmp_path):
    def count_shuffled_rows():
        tracker = spark.sparkContext.statusTracker()
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("repeat"))
        stages = {stage for job in jobs for stage in job.stageIds}
        return sum(
            context.statusStore().lastStageAttempt(x).shuffleWriteRecords()
            for x in stages
        )

    df = spark.range(50_000, numPartitions=2).selectExpr(
        "id % 5 AS key", "id", "0 AS part"
    )
    keys_df = spark.range(5, numPartitions=1).selectExpr("id AS key", "0 AS part")
    tables.upsert(df, keys_df, str(tmp_path), ["part"])
    files = set(tmp_path.rglob("*"))
    spark.sparkContext.setJobGroup("repeat", "merge the same rows again")
    tables.upsert(df, keys_df, str(tmp_path), ["part"])
    assert 0 < count_shuffled_rows() < 50
    assert set(tmp_path.rglob("*")) == files


def test_digest_changes_when_value_moves_to_another_column(spark):
    df = spark.createDataFrame(
        [(1, 7, None), (2, None, 7), (3, 7, None)], ["key", "a", "b"]
    )
    digest = tables.content_digest(tables.row_hashes(["a", "b"]))
    first, moved, same = (
        row[1] for row in sorted(df.groupBy("key").agg(digest).collect())
    )
    assert first == same != moved


def test_compaction_respects_target_file_size_and_preserves_rows(spark, tmp_path):
    df = spark.range(103).selectExpr("id", "if(id < 100, NULL, 1) AS part").coalesce(1)
    df.write.option("maxRecordsPerFile", 1).partitionBy("part").parquet(
        f"{tmp_path}/table"
    )
    fragmented = f"part={tables.NULL_PARTITION}"
    part1_files = set(tmp_path.glob("table/part=1/*"))
    size = sum(
        file.stat().st_size for file in tmp_path.glob(f"table/{fragmented}/*.parquet")
    )

    partitions = [fragmented, "part=1", "part=2"]
    tables.compact(
        spark, f"{tmp_path}/table", partitions, ["part"], target_bytes=size // 2 + 1
    )
    assert len(list(tmp_path.glob(f"table/{fragmented}/*.parquet"))) == 2
    assert set(tmp_path.glob("table/part=1/*")) == part1_files
    assert sorted(spark.read.parquet(f"{tmp_path}/table").collect()) == df.collect()
