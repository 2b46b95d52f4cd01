"""Checks on uploaded run files before they are merged into the archive."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import SAMPLE_COLUMNS, CHANNELS
from boretrace.sources.run_files import (
    land_uploads,
    get_latest_revisions,
    parse_lines,
    split_lines,
)
from boretrace.sources.run_source import read_run_lines
from boretrace.sources.schemas import RUN_FILES, RUN_SAMPLES
from boretrace.sources.storage import ensure_checkpoint_dir, ensure_dir, new_shared_dir
from boretrace.sources.tables import content_digest, row_hashes, id_partition, upsert

RUN_AUDITS_SCHEMA = (
    "run_id bigint, status string, same_rows bigint, changed_rows bigint, added_rows bigint,"
    " archive_only_rows bigint, first_diff_row bigint, archive_digest string, file_digest string"
)
_SIDES = ("archive", "file")


def audit_archive_against_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which archive rows a merge of the uploaded files would add, change or delete.

    Each run gets one digest per side, stored in ``digests``. It covers only row numbers and values,
    so storage order and file formatting do not matter. Only runs whose digests differ are compared
    row by row, and ``differences`` holds both sides of every mismatched row. Reruns are
    incremental: they compare and write only the runs for which a digest has changed.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "archive-audit")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    audits_dir = ensure_dir(spark, f"{output_dir}/run_audits")

    csv_files = get_latest_revisions(uploads).filter(
        F.col("file_name").endswith(".csv")
    )
    lines = parse_lines(split_lines(csv_files)).dropna(subset="layout").drop("line")
    lines_dir = new_shared_dir(spark, "lines")
    lines.write.parquet(lines_dir)
    lines = spark.read.schema(lines.schema).parquet(lines_dir)
    archive_samples = samples.replace(math.nan, None, CHANNELS)
    file_samples = lines.filter(F.col("is_sample"))

    # Start from the headers so a readable file with no valid lines still gets the empty digest.
    headers = lines.filter(F.col("row_no") == 0).select("run_id")
    file_digests = headers.join(
        _compute_run_digests(file_samples, "file", has_repeats=False), "run_id", "left"
    )
    current_digests = F.struct("archive_digest", "file_digest")
    previous_digests = F.col("earlier")
    previous_audits = spark.read.schema(RUN_AUDITS_SCHEMA).parquet(audits_dir)
    changed_runs = (
        _compute_run_digests(archive_samples, "archive", has_repeats=True)
        .join(
            file_digests.fillna({"file_rows": 0, "file_digest": "0" * 64}),
            "run_id",
            "full",
        )
        .join(
            previous_audits.select("run_id", current_digests.alias("earlier")),
            "run_id",
            "full",
        )
        .filter(previous_digests.isNull() | (current_digests != previous_digests))
        .withColumn("shelf", id_partition("run_id"))
        .checkpoint()
    )
    if not changed_runs.isEmpty():
        mismatched_runs = changed_runs.filter(
            F.col("archive_digest") != F.col("file_digest")
        )
        differences = _diff_rows(
            archive_samples, file_samples, mismatched_runs
        ).checkpoint()
        digest_structs = [
            F.struct(
                F.lit(side).alias("side"),
                F.col(f"{side}_rows").alias("row_count"),
                F.col(f"{side}_digest").alias("digest"),
            )
            for side in _SIDES
        ]
        side_digests = changed_runs.select(
            "run_id", F.inline(F.array(*digest_structs)), "shelf"
        ).dropna()
        # Write run_audits last, since it marks the runs as processed.
        for table_name, rows in (
            ("differences", differences),
            ("digests", side_digests),
            ("run_audits", _build_run_audits(changed_runs, differences)),
        ):
            upsert(
                rows,
                changed_runs.select("run_id", "shelf"),
                f"{output_dir}/{table_name}",
                ["shelf"],
            )
    return spark.read.schema(RUN_AUDITS_SCHEMA).parquet(audits_dir).drop("shelf")


def _compute_run_digests(rows: DataFrame, side: str, has_repeats: bool) -> DataFrame:
    """Return each run's row count, first row and digest. Deduplication shuffles hashes, not values."""
    low, high = row_hashes(["row_no", *SAMPLE_COLUMNS])
    hashed = rows.select("run_id", "row_no", low.alias("low"), high.alias("high"))
    digest = content_digest([F.col("low"), F.col("high")])
    by_run = (hashed.distinct() if has_repeats else hashed).groupBy("run_id")
    return by_run.agg(
        F.count("*").alias(f"{side}_rows"),
        F.min("row_no").alias(f"{side}_start"),
        digest.alias(f"{side}_digest"),
    )


def _diff_rows(
    archive_samples: DataFrame, file_samples: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the mismatched rows of ``runs``, with their ``kind`` and the values on both sides."""
    old, new = (
        rows.join(runs, "run_id", "semi").select(
            "run_id", "row_no", F.struct(SAMPLE_COLUMNS).alias(side)
        )
        for rows, side in zip((archive_samples, file_samples), _SIDES)
    )
    archive_values, file_values = map(F.col, _SIDES)
    unmatched_kind = F.when(archive_values.isNull(), "added").when(
        file_values.isNull(), "archive_only"
    )
    kind = unmatched_kind.otherwise("changed")
    return (
        old.dropDuplicates(["run_id", "row_no"])
        .join(new, ["run_id", "row_no"], "full")
        .filter(~archive_values.eqNullSafe(file_values))
        .select("run_id", "row_no", kind.alias("kind"), *_SIDES, id_partition("run_id"))
    )


def _build_run_audits(runs: DataFrame, differences: DataFrame) -> DataFrame:
    """Build the ``run_audits`` rows from each run's per-side counts, digests and row differences."""
    diff_counts = differences.groupBy("run_id").agg(
        *[
            F.count_if(F.col("kind") == x).alias(x)
            for x in ("changed", "added", "archive_only")
        ],
        F.min("row_no").alias("first_row"),
    )
    in_archive, in_file = (F.col(f"{side}_digest").isNotNull() for side in _SIDES)
    changed_count = F.col("changed")
    archive_only_count = F.col("archive_only")
    status = (
        F.when(~in_file, "archive_only")
        .when(~in_archive, "file_only")
        .when(changed_count + archive_only_count > 0, "conflict")
        .when(F.col("added") > 0, "extended")
        .otherwise("same")
    )
    first_unmatched_row = F.when(~in_file, F.col("archive_start")).when(
        ~in_archive, F.col("file_start")
    )
    return (
        runs.filter(in_archive | in_file)
        .join(diff_counts, "run_id", "left")
        .fillna(0, ["changed", "added", "archive_only", "archive_rows"])
        .withColumns(
            {
                "added": F.when(in_archive, F.col("added")).otherwise(
                    F.col("file_rows")
                ),
                "archive_only": F.when(in_file, archive_only_count).otherwise(
                    F.col("archive_rows")
                ),
            }
        )
        .select(
            "run_id",
            status.alias("status"),
            (F.col("archive_rows") - changed_count - archive_only_count).alias(
                "same_rows"
            ),
            changed_count.alias("changed_rows"),
            F.col("added").alias("added_rows"),
            archive_only_count.alias("archive_only_rows"),
            first_unmatched_row.otherwise(F.col("first_row")).alias("first_diff_row"),
            "archive_digest",
            "file_digest",
            "shelf",
        )
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the force curve the logged feed covers in each regulated run's file.

    Depth and layers are derived from the feed, so a file whose controller link connected late,
    dropped out or never worked should be detected before it is merged. ``lead_s`` and ``trail_s``
    are the durations of force data before the first feed reading and after the last. For files
    without a feed column, only the header is read.
    """
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    landing_dir = new_shared_dir(spark, "uploads")
    land_uploads(uploads, landing_dir)

    run_id = F.substring_index("file_name", "_", 1).cast("long")
    regulated_lines = read_run_lines(spark, landing_dir, where=F.col("layout") == "L6")
    force_time, feed_time = (
        F.when(F.col("is_sample") & F.col(name).isNotNull(), F.col("t_s"))
        for name in ("force_n", "feed_mm_s")
    )
    return (
        parse_lines(regulated_lines.withColumn("run_id", run_id))
        .groupBy("run_id")
        .agg(
            F.count(force_time).alias("force_rows"),
            F.count(feed_time).alias("feed_rows"),
            F.try_divide(
                F.count(feed_time) - 1, F.max(feed_time) - F.min(feed_time)
            ).alias("feed_hz"),
            (F.min(feed_time) - F.min(force_time)).alias("lead_s"),
            (F.max(force_time) - F.max(feed_time)).alias("trail_s"),
        )
    )
