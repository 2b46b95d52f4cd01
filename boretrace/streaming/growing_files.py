"""Incremental ingestion of run files that the loggers are still writing.

Each micro-batch reads the newly appended bytes and parses the lines that they complete. The
``files`` table tracks each run's line count, so that row numbering continues across batches, and
the byte offset of its trailing partial line.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from boretrace.sources.run_files import (
    PART_BYTES,
    get_latest_revisions,
    parse_lines,
    sanitize_name,
)
from boretrace.sources.run_source import stream_run_lines
from boretrace.sources.schemas import RUN_FILES
from boretrace.sources.storage import ensure_dir, new_shared_dir, write_named_files
from boretrace.sources.tables import (
    compact,
    read_partitions,
    replace_rows,
    id_partition,
    upsert,
)
from boretrace.streaming.late_data import (
    AVAILABLE_NOW,
    FILE_SOURCE_OPTIONS,
    OPEN_PARTITION_SPARE_FILES,
    BatchAttempt,
    Trigger,
    checkpoint_batch,
)

# Each table also has ``run_id`` as its first column and is partitioned by ``shelf``.
TABLE_SCHEMAS = {
    "samples": "row_no bigint, layout string, start_byte bigint, t_s double, force_n double,"
    " feed_mm_s double, temp1_c double, temp2_c double, marker string",
    "bad_lines": "row_no bigint, layout string, start_byte bigint, reason string, cell_no int,"
    " line string",
    "skipped_files": "folder string, file_name string, reason string",
    "files": "revision int, path string, layout string, line_count bigint, held_at bigint",
}
_LANDED_SCHEMA = (
    "run_id bigint, revision int, first_revision int, path string, size int, digest string,"
    " shelf int"
)
_LANDED_NAME_PATTERN = r"\A(-?\d+)_(-?\d+)_"


def follow_growing_run_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    folders: Collection[str] | None = None,
    layouts: Collection[str] | None = None,
) -> DataFrame:
    """Ingest each complete line of the uploaded run files exactly once, as the files grow.

    Uploads are mirrored as files under ``<output_dir>/folders``. An append-only revision extends
    its existing file; any other revision creates a new file that supersedes the run's previous one.
    A second stream tails the files that match ``folders`` and ``layouts``. Returns every data line
    with status ``ok`` or ``bad``, or ``held`` if it has no line terminator yet.
    """
    output_dir = output_dir or state_dir or new_shared_dir(spark, "growing-files")
    state_dir = state_dir or f"{output_dir}/state"
    root = ensure_dir(spark, f"{output_dir}/folders")
    uploads = (
        spark.readStream.schema(RUN_FILES)
        .options(**FILE_SOURCE_OPTIONS)
        .parquet(f"{data_dir}/{{run_files.parquet}}")
    )

    def mirror_batch(batch_df: DataFrame, _: int) -> None:
        latest_uploads = checkpoint_batch(spark, get_latest_revisions(batch_df))
        _mirror_uploads(latest_uploads, root, f"{state_dir}/landed")

    mirror_query = (
        uploads.writeStream.foreachBatch(mirror_batch)
        .option("checkpointLocation", f"{state_dir}/uploads")
        .trigger(**trigger)
        .start()
    )
    if folders:
        folders = (
            spark.range(1)
            .select(*[_mirror_folder_name(F.lit(x)) for x in folders])
            .first()
        )
    run_id, revision = (
        F.regexp_extract("file_name", _LANDED_NAME_PATTERN, group) for group in (1, 2)
    )
    return ingest_run_folders(
        spark,
        root,
        output_dir,
        state_dir,
        trigger,
        folders=folders,
        layouts=layouts,
        identity=(run_id.cast("long"), revision.cast("int")),
        feeder=mirror_query,
    )


def ingest_run_folders(
    spark: SparkSession,
    root: str,
    output_dir: str,
    state_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
    *,
    folders: Collection[str] | None = None,
    layouts: Collection[str] | None = None,
    identity: tuple[Column, Column] | None = None,
    feeder: StreamingQuery | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Ingest the run files under ``root`` into the ``TABLE_SCHEMAS`` tables and return their lines.

    A file's ``run_id`` is its path, unless ``identity`` supplies numeric id and revision columns;
    each run uses the file with the highest revision. ``feeder`` is an optional upstream query that
    writes the files, and is awaited as well.
    """
    run_id, revision = identity or (F.col("path"), F.lit(0))
    partition_col = id_partition(run_id if identity else F.xxhash64("folder"))
    line_stream = stream_run_lines(spark, root, folders, layouts, part_bytes)
    id_ddl = line_stream.select(run_id.alias("run_id")).schema.toDDL()
    schemas = {
        x: StructType.fromDDL(f"{id_ddl}, {TABLE_SCHEMAS[x]}, shelf int")
        for x in TABLE_SCHEMAS
    }
    replay_flags = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        attempt = BatchAttempt(spark, state_dir, batch_id)
        replay_flags.append(attempt.is_replay)
        df = checkpoint_batch(spark, batch_df)
        splits = df.filter(F.col("line").isNull())
        splits = splits.withColumns(
            {"run_id": run_id, "revision": revision, "shelf": partition_col}
        )
        _store_new_lines(
            splits.checkpoint(), df.dropna(subset="line"), attempt, output_dir, schemas
        )

    writer = (
        line_stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{state_dir}/progress")
        .trigger(**trigger)
    )
    upstream_queries = [feeder] if feeder else []
    if "processingTime" in trigger:
        _await_any_termination([*upstream_queries, writer.start()])
    else:
        _await_any_termination(upstream_queries)
        writer.start().awaitTermination()
        # Spark runs only one batch for a Python source. If it was a replay, run again for new data.
        if any(replay_flags):
            writer.start().awaitTermination()

    samples, bad_lines, files = (
        spark.read.schema(schemas[name]).parquet(
            ensure_dir(spark, f"{output_dir}/{name}")
        )
        for name in ("samples", "bad_lines", "files")
    )
    partial_lines = files.filter(
        F.col("held_at").isNotNull() & (F.col("line_count") > 0)
    )
    line_cols = ["run_id", "row_no", "layout", "start_byte"]
    return (
        bad_lines.select(*line_cols, F.lit("bad").alias("status"))
        .union(
            partial_lines.select(
                "run_id", "line_count", "layout", "held_at", F.lit("held")
            )
        )
        .unionByName(samples.drop("shelf").withColumn("status", F.lit("ok")), True)
    )


def _store_new_lines(
    splits: DataFrame,
    lines: DataFrame,
    attempt: BatchAttempt,
    output_dir: str,
    schemas: dict[str, StructType],
) -> None:
    """Assign row numbers to a micro-batch's lines, parse them, and update the output tables."""
    spark = splits.sparkSession
    old = F.col("old")
    starts_over = F.col("starts_over")
    file_cols = [
        "run_id",
        "revision",
        "shelf",
        "path",
        "folder",
        "file_name",
        "layout",
        "reason",
    ]
    changed_files = splits.groupBy(file_cols).agg(
        F.bool_or(starts_over).alias("starts_over"),
        F.sum("line_no").alias("new_lines"),
        F.max("start_byte").alias("held_at"),
    )
    stored_files = read_partitions(
        splits.select("shelf"), f"{output_dir}/files", schemas["files"]
    )
    kept_lines = F.when(
        ~starts_over & (old["path"] == F.col("path")), old["line_count"]
    )
    files = attempt.once(
        "files",
        get_latest_revisions(changed_files)
        .join(
            stored_files.select("run_id", F.struct("*").alias("old")), "run_id", "left"
        )
        .filter(old.isNull() | (F.col("revision") >= old["revision"]))
        .withColumn("kept_lines", kept_lines.otherwise(0))
        .withColumn("line_count", F.col("kept_lines") + F.col("new_lines")),
    )

    cumulative_lines = F.sum("line_no").over(Window.partitionBy("path").orderBy("part"))
    row_offset = F.col("kept_lines") + cumulative_lines - F.col("line_no")
    row_offsets = splits.join(files.select("path", "kept_lines"), "path").select(
        "path", "part", "run_id", "shelf", row_offset.alias("first_row")
    )
    row_no = F.col("first_row") + F.col("line_no")
    numbered_lines = lines.join(row_offsets, ["path", "part"]).withColumn(
        "row_no", row_no
    )
    parsed = parse_lines(numbered_lines, carry=["start_byte", "shelf"]).checkpoint()

    is_reprocessed = F.lit(attempt.is_replay) | (
        F.col("kept_lines") < old["line_count"]
    )
    reprocessed_runs = files.filter(is_reprocessed).select(
        "run_id", "kept_lines", "shelf"
    )
    partition_dirs = [
        f"shelf={value}" for (value,) in files.select("shelf").distinct().collect()
    ]
    for name, predicate in (
        ("samples", F.col("is_sample")),
        ("bad_lines", F.isnotnull("reason")),
    ):
        path = f"{output_dir}/{name}"
        stale_rows = (
            read_partitions(reprocessed_runs.select("shelf"), path, schemas[name])
            .join(reprocessed_runs.drop("shelf"), "run_id")
            .filter(F.col("row_no") >= F.col("kept_lines"))
        )
        replace_rows(
            stale_rows,
            parsed.filter(predicate).select(schemas[name].names),
            path,
            ["shelf"],
        )
        compact(spark, path, partition_dirs, ["shelf"], OPEN_PARTITION_SPARE_FILES)
    for name, df in (
        ("skipped_files", files.dropna(subset="reason")),
        ("files", files),
    ):
        df = df.select(schemas[name].names)
        upsert(df, files.select("run_id", "shelf"), f"{output_dir}/{name}", ["shelf"])


def _mirror_uploads(uploads: DataFrame, root: str, landed_dir: str) -> None:
    """Write uploads that are newer than their run's mirrored file. Appends write only new bytes."""
    schema = StructType.fromDDL(_LANDED_SCHEMA)
    old = F.col("old")
    content = F.col("content")
    uploads = uploads.withColumn("shelf", id_partition("run_id"))
    landed = read_partitions(uploads.select("shelf"), landed_dir, schema)

    def build_path(revision: Column) -> Column:
        name = F.concat_ws("_", "run_id", revision, sanitize_name(F.col("file_name")))
        return F.concat_ws("/", _mirror_folder_name(F.col("folder")), name)

    prefix_matches = F.sha2(F.substring(content, 1, old["size"]), 256) == old["digest"]
    is_append = prefix_matches & (build_path(old["first_revision"]) == old["path"])
    first_revision = F.when(is_append, old["first_revision"]).otherwise(
        F.col("revision")
    )
    updates = (
        uploads.join(
            landed.select("run_id", F.struct("*").alias("old")), "run_id", "left"
        )
        .filter(old.isNull() | (F.col("revision") > old["revision"]))
        .withColumns(
            {
                "first_revision": first_revision,
                "path": build_path(first_revision),
                "kept_bytes": F.when(is_append, old["size"]).otherwise(0),
                "size": F.length(content),
                "digest": F.sha2(content, 256),
            }
        )
        .checkpoint()
    )
    new_bytes = F.substring(content, F.col("kept_bytes") + 1, F.col("size"))
    write_named_files(
        updates.withColumns({"content": new_bytes, "is_last": F.lit(True)}), root
    )
    upsert(
        updates.select(schema.names),
        updates.select("run_id", "shelf"),
        landed_dir,
        ["shelf"],
    )


def _mirror_folder_name(folder: Column) -> Column:
    """Return the sanitised name of an upload's folder, with a hash suffix to avoid collisions."""
    return F.concat_ws(
        "-", sanitize_name(folder), F.substring(F.sha2(folder, 256), 1, 12)
    )


def _await_any_termination(queries: list[StreamingQuery]) -> None:
    """Wait until any query terminates or fails, then stop the others."""
    try:
        while queries and not any(query.awaitTermination(1) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()
