"""Jobs that ingest run files into the archive, export them, and validate the files and archive.

A run's file is its upload with the highest revision. It is *readable* if its name ends in ``.csv``
and its first line is the header of one of the two layouts.
"""

import math

from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import (
    SAMPLE_COLUMNS,
    CHANNELS,
    CONTACT_THRESHOLD_N,
    BREAKTHROUGH_MARKER,
    count_distinct_if,
)
from boretrace.operators.skew import (
    exact_quantiles,
    detect_oversized_groups,
    salt_for_position,
    with_window_columns,
)
from boretrace.plans.series import (
    MIN_FROZEN_READINGS,
    SPIKE_JUMP_N,
    SPIKE_MADS,
    SPIKE_REACH,
)
from boretrace.sources.run_files import (
    ENCODING,
    FIRST_LINE_PATTERN,
    HEADERS,
    LAYOUTS,
    add_file_status,
    get_latest_revisions,
    load_uploads,
    parse_lines,
    read_files,
    run_file_name,
    sanitize_name,
    split_lines,
    write_run_files,
)
from boretrace.sources.schemas import RUN_FILES, RUN_SAMPLES, RUNS
from boretrace.sources.storage import (
    ensure_checkpoint_dir,
    get_file_type,
    ensure_dir,
    new_shared_dir,
)
from boretrace.sources.tables import read_partitions, id_partition, upsert

REQUIRED_COLUMNS = {
    "compare_force": ("t_s", "force_n", "marker"),
    "compare_temperature": ("t_s", "temp1_c", "marker"),
    "constant_feed_diagram": ("t_s", "force_n", "temp1_c", "temp2_c", "marker"),
    "regulation_diagram": (
        "t_s",
        "force_n",
        "feed_mm_s",
        "temp1_c",
        "temp2_c",
        "marker",
    ),
}

LOADED_RUNS_SCHEMA = "run_id bigint, revision int, is_readable boolean, load int"

# The loggers put the run's start time in the file name.
_FILENAME_TIMESTAMP_PATTERN = r"\Aoutput_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)"
# Matches if anything other than line endings follows the first line.
_SECOND_LINE_PATTERN = rf"{FIRST_LINE_PATTERN}(?:\r?\n)*+(?!\r?\z)"


class UnreadableInputError(ValueError):
    """Raised when a strict load encounters a malformed line or an unreadable file."""


def ingest_run_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the run files of both layouts into one typed table that preserves their line order.

    ``revisions`` tracks each run's loaded revision, so a stale upload in a later load is ignored.
    """
    output_dir = output_dir or new_shared_dir(spark, "ingest")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    incoming = uploads.select(
        "run_id", F.col("revision").alias("loaded"), id_partition("run_id")
    )
    revisions = read_partitions(
        incoming.select("shelf"), f"{output_dir}/revisions", incoming.schema
    )
    current_uploads = uploads.join(revisions.drop("shelf"), "run_id", "left").filter(
        F.col("revision") >= F.coalesce("loaded", "revision")
    )
    return ingest(*load_uploads(current_uploads), output_dir)


def ingest(
    files: DataFrame, lines: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Upsert into ``samples``, ``bad_lines`` and ``skipped_files``, and return ``samples``.

    Each input file replaces the existing rows for its ``run_id``; other runs are unchanged.
    Bad lines leave gaps in ``row_no``. With ``strict``, a bad line or an unreadable ``.csv`` file
    raises an error and no samples are written.
    """
    ensure_checkpoint_dir(files.sparkSession)
    if dict(files.dtypes)["run_id"] == "string":
        # Runs identified by path share a partition with the other runs in their directory.
        partition_col = id_partition(
            F.xxhash64(F.regexp_replace("run_id", r"[^/]*\z", ""))
        )
    else:
        partition_col = id_partition("run_id")
    files = files.withColumn("shelf", partition_col).checkpoint()
    upsert_keys = files.select("run_id", "shelf")
    if "revision" in files.columns:
        revisions = files.select("run_id", F.col("revision").alias("loaded"), "shelf")
        upsert(revisions, upsert_keys, f"{output_dir}/revisions", ["shelf"])

    bad_lines = lines.filter(F.col("reason").isNotNull()).select(
        "run_id", "row_no", "reason", "cell_no", "line", partition_col
    )
    upsert(bad_lines, upsert_keys, f"{output_dir}/bad_lines", ["shelf"])
    skipped_files = files.filter(F.col("layout").isNull()).select(
        "run_id", "folder", "file_name", F.col("status").alias("reason"), "shelf"
    )
    upsert(skipped_files, upsert_keys, f"{output_dir}/skipped_files", ["shelf"])

    unreadable_csv_files = skipped_files.filter(F.col("reason") != "not_csv")
    if strict and not (bad_lines.isEmpty() and unreadable_csv_files.isEmpty()):
        raise UnreadableInputError(
            f"Unreadable input; see bad_lines and skipped_files in {output_dir}"
        )

    samples = lines.filter(F.col("is_sample")).select(
        "run_id", "row_no", "layout", *SAMPLE_COLUMNS, partition_col
    )
    upsert(samples, upsert_keys, f"{output_dir}/samples", ["shelf"])
    stored = files.sparkSession.read.schema(samples.schema).parquet(
        f"{output_dir}/samples"
    )
    return stored.drop("shelf")


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's load status, layout, line counts and file name timestamp."""
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    size = F.length("content").cast("long").alias("size_bytes")
    revision_counts = uploads.groupBy("run_id").agg(
        F.count_distinct("revision").alias("revisions")
    )
    catalog = (
        get_latest_revisions(
            uploads.select("run_id", "revision", "folder", "file_name", size)
        )
        .join(revision_counts, "run_id")
        .select("run_id", "revision", "revisions", "folder", "file_name", "size_bytes")
    )
    csv_files = get_latest_revisions(uploads).filter(
        F.col("file_name").endswith(".csv")
    )
    inventory = add_file_status(catalog, parse_lines(split_lines(csv_files)))

    year, *month_to_second = (
        F.regexp_extract("file_name", _FILENAME_TIMESTAMP_PATTERN, group).try_cast(
            "int"
        )
        for group in range(1, 7)
    )
    filename_timestamp = F.when(
        year > 0, F.try_make_timestamp_ntz(year, *month_to_second)
    )
    return inventory.withColumn("named_at", filename_timestamp)


def bad_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every rejected line with its location and reason, so it can be repaired."""
    output_dir = output_dir or new_shared_dir(spark, "quarantine")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    csv_files = get_latest_revisions(uploads).filter(
        F.col("file_name").endswith(".csv")
    )
    bad_lines = (
        parse_lines(split_lines(csv_files))
        .filter(F.col("reason").isNotNull())
        .select("run_id", "row_no", "reason", "cell_no", "line")
    )
    bad_lines.write.parquet(f"{output_dir}/bad_lines")
    return spark.read.schema(bad_lines.schema).parquet(f"{output_dir}/bad_lines")


def missing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required columns missing from each uploaded file, per chart job."""
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    # Extract the header map-side to avoid shuffling file content.
    header_names = F.split(
        F.regexp_extract(F.decode("content", ENCODING), FIRST_LINE_PATTERN, 1), ","
    )
    headers = uploads.select(
        "run_id", "revision", "file_name", header_names.alias("names")
    )

    def build_requirement(job: str, column: str) -> Column:
        accepted_names = {
            layout[column] for layout in LAYOUTS.values() if column in layout
        }
        return F.struct(
            F.lit(job).alias("job"),
            F.lit(column).alias("column_name"),
            F.lit(sorted(accepted_names)).alias("accepted"),
        )

    requirements = [
        build_requirement(job, column)
        for job, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ]
    return (
        get_latest_revisions(headers)
        .filter(F.col("file_name").endswith(".csv"))
        .select("run_id", "names", F.inline(F.array(*requirements)))
        .filter(~F.arrays_overlap("names", "accepted"))
        .select("run_id", "job", "column_name")
    )


def duplicate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate run files, which the reports would double-count.

    Readable files with data are compared by SHA-256, computed before the shuffle. The earliest
    upload in each group of duplicates is treated as the original.
    """
    ensure_checkpoint_dir(spark)
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    text = F.decode("content", ENCODING)
    has_data = (
        F.col("file_name").endswith(".csv")
        & F.regexp_extract(text, FIRST_LINE_PATTERN, 1).isin(*HEADERS.values())
        & text.rlike(_SECOND_LINE_PATTERN)
    )
    digest = F.when(has_data, F.sha2("content", 256)).alias("digest")
    files = (
        get_latest_revisions(
            uploads.select("run_id", "revision", "folder", "uploaded_at", digest)
        )
        .filter(F.col("digest").isNotNull())
        .checkpoint()
    )

    digest_groups = files.groupBy("digest").agg(
        F.min_by("run_id", F.struct("uploaded_at", "run_id")).alias("original_run_id"),
        F.count("*").alias("group_size"),
    )
    folder_counts = files.groupBy("digest", "folder").agg(
        (F.count("*") - 1).alias("in_same_folder")
    )
    # Rebalancing puts the aggregates in separate stages, so AQE can split a skewed join.
    return (
        files.join(folder_counts.hint("rebalance"), ["digest", "folder"])
        .join(digest_groups.filter(F.col("group_size") > 1).hint("rebalance"), "digest")
        .select("run_id", "original_run_id", "group_size", "in_same_folder")
    )


def upsert_run_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploaded run files into the archive, replacing whole runs.

    The archive is initialized from ``run_samples`` in ``archive/load=0``. Each merge writes a new
    load partition, and only then commits its runs to ``loaded_runs``. A run's current rows are
    those of its latest committed load. Committed data is never rewritten, so an interrupted job
    leaves no run partially replaced and can be rerun to finish. Uploads no newer than the last
    revision seen for their run are skipped before parsing, so a repeated merge writes nothing.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "run-archive")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    if get_file_type(spark, f"{output_dir}/loaded_runs/_SUCCESS") == FileType.NotFound:
        # Unlike dropDuplicates, this keeps each run's rows co-located, so readers benefit from
        # map-side aggregation.
        deduplicated = with_window_columns(
            samples.replace(math.nan, None, CHANNELS),
            partition_by=["run_id"],
            order_by=["row_no"],
            split=detect_oversized_groups(samples, ["run_id"]),
            drop_repeats=True,
        )
        deduplicated.write.mode("overwrite").parquet(f"{output_dir}/archive/load=0")
        empty_loaded_runs = spark.createDataFrame([], LOADED_RUNS_SCHEMA).limit(0)
        empty_loaded_runs.write.mode("append").parquet(f"{output_dir}/loaded_runs")
    samples_before = archived_samples(spark, output_dir)
    counts_before = (
        samples_before.groupBy("run_id")
        .agg(F.count("*").alias("rows_before"))
        .checkpoint()
    )
    loaded_runs = (
        spark.read.schema(LOADED_RUNS_SCHEMA)
        .parquet(f"{output_dir}/loaded_runs")
        .checkpoint()
    )
    load_id = (loaded_runs.agg(F.max("load")).first()[0] or 0) + 1

    seen_revisions = loaded_runs.groupBy("run_id").agg(F.max("revision").alias("seen"))
    catalog = (
        get_latest_revisions(uploads.drop("content"))
        .join(seen_revisions, "run_id", "left")
        .filter(F.col("seen").isNull() | (F.col("revision") > F.col("seen")))
        .checkpoint()
    )
    merged_runs = loaded_runs.limit(0)
    if not catalog.isEmpty():
        new_uploads = uploads.join(catalog, ["run_id", "revision"], "left_semi")
        csv_files = get_latest_revisions(new_uploads).filter(
            F.col("file_name").endswith(".csv")
        )
        lines_dir = new_shared_dir(spark, "lines")
        parse_lines(split_lines(csv_files)).write.parquet(lines_dir)
        lines = spark.read.parquet(lines_dir)
        is_readable = F.col("layout").isNotNull().alias("is_readable")
        files = add_file_status(catalog, lines).checkpoint()
        skipped_files = files.filter(~is_readable).select(
            "run_id", "revision", "folder", "file_name", F.col("status").alias("reason")
        )
        skipped_files.write.mode("overwrite").parquet(
            f"{output_dir}/skipped_files/load={load_id}"
        )

        new_samples = lines.filter(F.col("is_sample")).join(
            files.select("run_id", "rig_id"), "run_id"
        )
        new_samples = new_samples.select(samples.columns)
        new_samples.write.mode("overwrite").parquet(
            f"{output_dir}/archive/load={load_id}"
        )
        merged_runs = files.select(
            "run_id", "revision", is_readable, F.lit(load_id).alias("load")
        )
        merged_runs.write.mode("append").parquet(f"{output_dir}/loaded_runs")

    samples_after = archived_samples(spark, output_dir)
    counts_after = samples_after.groupBy("run_id").agg(
        F.count("*").alias("row_count"),
        F.max("row_no").alias("last_row_no"),
        F.max("force_n").alias("max_force_n"),
        F.count_if(F.col("marker") == BREAKTHROUGH_MARKER).alias("marker_count"),
    )
    action = (
        F.when(F.col("load").isNull(), "kept")
        .when(F.col("rows_before").isNull(), "inserted")
        .otherwise("replaced")
    )
    existing_runs = loaded_runs.filter(F.col("is_readable")).select("run_id").distinct()
    return (
        counts_before.join(existing_runs, "run_id", "full")
        .join(merged_runs.filter(F.col("is_readable")), "run_id", "full")
        .select("run_id", action.alias("action"), "rows_before")
        .join(counts_after, "run_id", "left")
        .fillna(0, ["rows_before", "row_count", "marker_count"])
    )


def archived_samples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the samples of each run's latest load from the output of ``upsert_run_archive``."""
    stored = spark.read.schema(f"{RUN_SAMPLES}, load int").parquet(
        f"{output_dir}/archive"
    )
    latest_loads = (
        spark.read.schema(LOADED_RUNS_SCHEMA)
        .parquet(f"{output_dir}/loaded_runs")
        .filter(F.col("is_readable"))
        .groupBy("run_id")
        .agg(F.max("load").alias("last_load"))
    )
    return (
        stored.join(latest_loads.hint("rebalance"), "run_id", "left")
        .filter(F.col("load") == F.coalesce("last_load", F.lit(0)))
        .drop("load", "last_load")
    )


def compact_run_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated samples partitioned by start date, and return counts per partition.

    A rerun overwrites the dates present in the input and leaves the others unchanged, except that
    a run whose date has changed is removed from its old partition.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "dated-archive")
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    # Unlike dropDuplicates, this keeps each run's rows co-located and sorted, for compression.
    deduplicated = with_window_columns(
        samples.replace(math.nan, None, CHANNELS),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
    )
    start_date = F.col("started_at").cast("date").alias("start_date")
    dated_samples = deduplicated.join(
        runs.select("run_id", "layout", "specimen", start_date), "run_id", "left"
    )

    table_dir = ensure_dir(spark, f"{output_dir}/dated_samples")
    incoming_runs = samples.select("run_id").distinct().join(runs, "run_id", "left")
    incoming_dates = incoming_runs.select(start_date.alias("given_date")).distinct()
    stored = spark.read.schema(dated_samples.schema).parquet(table_dir)
    stored_runs = stored.select("run_id", "start_date").distinct()
    is_incoming_date = F.col("start_date").eqNullSafe(F.col("given_date"))
    runs_to_replace = (
        stored_runs.join(incoming_runs, "run_id", "left_semi")
        .union(stored_runs.join(incoming_dates, is_incoming_date, "left_semi"))
        .checkpoint()
    )
    upsert(dated_samples, runs_to_replace, table_dir, ["start_date"])

    stored = spark.read.schema(dated_samples.schema).parquet(table_dir)
    return stored.groupBy("start_date").agg(
        F.count_distinct("run_id").alias("run_count"),
        F.count("*").alias("row_count"),
        F.count("force_n").alias("force_rows"),
        F.count(F.coalesce("temp1_c", "temp2_c")).alias("temp_rows"),
        F.count_if(F.col("marker") == BREAKTHROUGH_MARKER).alias("marker_rows"),
    )


def export_run_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the listed runs as CSV files for desktop tools, and return the lines as read back.

    Each run is written to ``<rig_id>/<run_id>/output_<start>.csv``, so runs that started in the
    same second never share a file.
    """
    output_dir = output_dir or new_shared_dir(spark, "csv-export")
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    rig_dir = sanitize_name(F.col("rig_id"))
    file_name = run_file_name(F.col("started_at"))
    files = runs.select(
        "run_id", "layout", F.concat_ws("/", rig_dir, "run_id", file_name).alias("path")
    )
    deduplicated = with_window_columns(
        samples.replace(math.nan, None, CHANNELS).join(
            runs.select("run_id", "layout"), "run_id"
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
    )
    new_files = files.withColumn("kept_bytes", F.lit(None).cast("long"))
    exported = write_run_files(new_files, deduplicated, ["run_id"], output_dir)

    reloaded_files = read_files(
        exported.withColumn("run_id", F.substring_index("path", "/", -2))
    )
    # Treat only empty fields as null, so a marker such as "NA" survives the round trip.
    lines = parse_lines(split_lines(reloaded_files), missing_words=())
    return lines.filter(F.col("is_sample")).select(
        F.substring_index("run_id", "/", 1).cast("long").alias("run_id"),
        F.col("row_no").alias("line_no"),
        F.substring_index("run_id", "/", -1).alias("file_name"),
        *SAMPLE_COLUMNS,
    )


def repair_run_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the samples without force spikes, tare offsets and frozen probe readings.

    Each spike is replaced by its rolling median. The median force before contact is then subtracted
    from all forces in the run. For a probe stuck at one value, only the first reading is kept.
    The copy is ``run_samples.parquet``, so the reports can read it, and ``repairs`` lists every
    value that was replaced or removed. A rerun replaces the input runs and keeps the others.

    All three repairs use windows in file order, so they share one shuffle of the samples.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "repaired-archive")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    is_oversized = detect_oversized_groups(samples, ["run_id"])

    key_columns = ["run_id", "row_no"]
    probes = ["temp1_c", "temp2_c"]
    window_args = {
        "partition_by": ["run_id"],
        "order_by": ["row_no"],
        "split": is_oversized,
    }
    raw_force = F.col("force_n")
    window_forces = F.col("near")
    with_neighbours = with_window_columns(
        samples.replace(math.nan, None, CHANNELS),
        **window_args,
        drop_repeats=True,
        before={"earlier_n": raw_force},
        after={"later_n": raw_force},
        reach=SPIKE_REACH,
        lag={f"{probe}_before": F.col(probe) for probe in probes},
        running_sum={
            f"{probe}_no": F.col(probe).isNotNull().cast("int") for probe in probes
        },
    ).withColumn(
        "near",
        F.when(
            raw_force.isNotNull(), F.concat("earlier_n", F.array(raw_force), "later_n")
        ),
    )

    # A cheap pre-filter that every spike passes, so few windows need sorting.
    has_large_spread = (
        F.array_max(window_forces) - F.array_min(window_forces) > SPIKE_JUMP_N
    )
    rolling_median = F.when(
        (F.size(window_forces) > 2 * SPIKE_REACH) & has_large_spread,
        F.sort_array(window_forces)[SPIKE_REACH],
    )
    median = F.col("median_n")
    deviation = F.abs(raw_force - F.col("median_n"))
    mad = F.sort_array(F.transform(window_forces, lambda value: F.abs(value - median)))[
        SPIKE_REACH
    ]
    despiked = with_neighbours.withColumn("median_n", rolling_median).withColumn(
        "median_n",
        F.when(deviation > SPIKE_JUMP_N, F.when(deviation > SPIKE_MADS * mad, median)),
    )

    row_no = F.col("row_no")
    force = F.coalesce(median, raw_force)
    has_changed = {
        x: F.col(x).isNotNull() & ~F.col(x).eqNullSafe(F.col(f"{x}_before"))
        for x in probes
    }
    change_points = {
        probe: F.when(has_changed[probe], F.col(f"{probe}_no")) for probe in probes
    }
    reading_counts = {f"{probe}_count": F.count(probe) for probe in probes}
    flagged = with_window_columns(
        despiked.drop("earlier_n", "later_n", "near"),
        **window_args,
        overall={
            "contact_row": F.min(F.when(force > CONTACT_THRESHOLD_N, row_no)),
            **reading_counts,
        },
        latest={f"{probe}_first": change_points[probe] for probe in probes},
        lead={f"{probe}_next": change_points[probe] for probe in probes},
    ).withColumn("unloaded_n", F.when(row_no < F.col("contact_row"), force))

    def is_frozen(probe: str) -> Column:
        streak_start = F.col(f"{probe}_first")
        streak_end = F.coalesce(f"{probe}_next", F.col(f"{probe}_count") + 1)
        return (F.col(f"{probe}_no") > streak_start) & (
            streak_end - streak_start >= MIN_FROZEN_READINGS
        )

    frozen_flags = [is_frozen(probe).alias(f"{probe}_frozen") for probe in probes]
    flagged = (
        _with_offsets(flagged, is_oversized)
        .select(
            *samples.columns, median, "offset_n", *frozen_flags, id_partition("run_id")
        )
        .checkpoint()
    )
    frozen_values = {
        probe: F.when(F.col(f"{probe}_frozen"), F.col(probe)) for probe in probes
    }
    repaired = flagged.select(
        *key_columns,
        "rig_id",
        "t_s",
        (force - F.col("offset_n")).alias("force_n"),
        "feed_mm_s",
        *[
            F.when(frozen_values[probe].isNull(), F.col(probe)).alias(probe)
            for probe in probes
        ],
        "marker",
        "offset_n",
        F.col("median_n").isNotNull().alias("spike_replaced"),
        F.coalesce(*frozen_values.values()).isNotNull().alias("temp_removed"),
        "shelf",
    )

    spike_value = F.when(F.col("median_n").isNotNull(), F.col("force_n"))
    is_spike = F.col("channel") == "force_n"
    repairs = (
        flagged.withColumns({"force_n": spike_value, **frozen_values})
        .unpivot(
            [*key_columns, "median_n", "shelf"],
            ["force_n", *probes],
            "channel",
            "old_value",
        )
        .filter(F.col("old_value").isNotNull())
        .withColumn("new_value", F.when(is_spike, F.col("median_n")))
        .withColumn("reason", F.when(is_spike, "spike").otherwise("frozen_probe"))
        .drop("median_n")
    )
    upsert_keys = flagged.select("run_id", "shelf").distinct()
    upsert(repairs, upsert_keys, f"{output_dir}/repairs", ["shelf"])
    upsert(repaired, upsert_keys, f"{output_dir}/run_samples.parquet", ["shelf"])
    stored = spark.read.schema(repaired.schema).parquet(
        f"{output_dir}/run_samples.parquet"
    )
    return stored.drop("shelf")


def _with_offsets(rows: DataFrame, is_oversized: Column | None) -> DataFrame:
    """Add ``offset_n``: the median of each run's ``unloaded_n``, or 0 if it has none."""
    median = F.percentile("unloaded_n", 0.5).over(Window.partitionBy("run_id"))
    if is_oversized is None:
        return rows.withColumn("offset_n", F.coalesce(median, F.lit(0.0)))

    oversized = rows.filter(is_oversized).withColumn(
        "salt", salt_for_position("row_no")
    )
    offsets = exact_quantiles(
        oversized,
        group_by=["run_id"],
        split=F.lit(True),
        value="unloaded_n",
        shares={"offset_n": 0.5},
        also=[F.sequence(F.lit(0), F.max("salt")).alias("salts")],
    ).select("run_id", F.explode("salts").alias("salt"), "offset_n")
    oversized_with_offsets = oversized.join(
        offsets.fillna(0.0, ["offset_n"]), ["run_id", "salt"]
    ).drop("salt")
    return _with_offsets(rows.filter(~is_oversized), None).unionByName(
        oversized_with_offsets
    )


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile runs with samples to find unlisted or empty runs and duplicate or missing rows.

    Loggers write force, temperatures and markers on separate rows; ``mixed_rows`` counts violations.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    has_value = {name: F.col(name).isNotNull() & ~F.isnan(name) for name in CHANNELS}
    has_temp = has_value["temp1_c"] | has_value["temp2_c"]
    has_text = F.col("marker").isNotNull()
    conditions = {
        "nan_rows": F.greatest(*[F.isnan(name) for name in CHANNELS]),
        "marker_rows": F.col("marker") == BREAKTHROUGH_MARKER,
        "other_text_rows": F.col("marker") != BREAKTHROUGH_MARKER,
        "mixed_rows": (has_value["force_n"] & (has_temp | has_text))
        | (has_temp & has_text),
    }
    bucket_stats = samples.groupBy("run_id", F.shiftright("row_no", 6)).agg(
        F.count("*").alias("stored"),
        count_distinct_if("row_no").alias("rows"),
        F.max("row_no").alias("last_row"),
        *[
            count_distinct_if("row_no", condition).alias(name)
            for name, condition in conditions.items()
        ],
    )
    run_stats = bucket_stats.groupBy("run_id").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("stored") - F.sum("rows")).alias("repeated_rows"),
        (F.max("last_row") - F.sum("rows")).alias("lost_rows"),
        *[F.sum(name).alias(name) for name in conditions],
    )
    return (
        runs.select("run_id", F.lit(True).alias("listed"))
        .join(run_stats, "run_id", "full")
        .fillna(False, ["listed"])
        .fillna(0)
    )
