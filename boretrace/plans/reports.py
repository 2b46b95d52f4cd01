"""Aggregate each run into the measures that the lab reports, and average them across runs.

Slow temperature reads are logged after later force rows, so "first" is always determined by
``row_no``, the position in the file, and never by time. A run's *contact* is its first force above
the contact threshold. Its *end* is the first breakthrough marker at or after contact.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import CONTACT_THRESHOLD_N, BREAKTHROUGH_MARKER
from boretrace.sources.run_files import load_uploads
from boretrace.sources.schemas import RUN_FILES, RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir, new_shared_dir

MEASURES = ["max_force_n", "drill_time_s", "temp_rise_c", "max_temp_c"]

# Line labels for the averages report, in the lab's established wording.
REPORT_LABELS = {
    "file_count": "Broj učitanih CSV datoteka",
    "avg_max_force_n": "Prosječna najviša aksijalna sila",
    "avg_drill_time_s": "Prosječno vrijeme bušenja",
    "avg_temp_rise_c": "Prosječno povišenje temperature",
    "avg_max_temp_c": "Prosječna maksimalna zabilježena temperatura",
}


def compute_run_measures(
    samples: DataFrame, key: Sequence[str] = ("run_id",), zero_is_missing: bool = True
) -> DataFrame:
    """Return one row per run with the four ``MEASURES`` and the events they are derived from.

    The lab's report treats a contact or end at time 0 as missing, so such a run has a null drill
    time. Pass ``zero_is_missing=False`` to treat time 0 as valid.

    Duplicates cannot affect a min or max, so samples are aggregated map-side without deduplication.
    Only one row per run and the few marker rows are shuffled.
    """
    row_no = F.col("row_no")
    row_in_contact = F.when(F.col("force_n") > CONTACT_THRESHOLD_N, row_no)
    run_stats = (
        # Spark would sort NaN above every real reading.
        samples.replace(math.nan, None, ["force_n", "temp1_c"])
        .groupBy(*key)
        .agg(
            F.max("force_n").alias("max_force_n"),
            F.min(row_in_contact).alias("contact_row"),
            F.min_by("t_s", row_in_contact).alias("contact_t_s"),
            F.min_by("temp1_c", F.when(F.col("temp1_c").isNotNull(), row_no)).alias(
                "first_temp_c"
            ),
            F.max("temp1_c").alias("max_temp_c"),
        )
    )
    markers = (
        samples.filter(F.col("marker") == BREAKTHROUGH_MARKER)
        .select(*key, "row_no", "t_s")
        .distinct()
    )
    row_from_contact = F.when(row_no >= F.col("contact_row"), row_no)
    run_events = (
        run_stats.join(markers, list(key), "left")
        .groupBy(run_stats.columns)
        .agg(
            F.min_by("t_s", "row_no").alias("breakthrough_t_s"),
            F.min(row_from_contact).alias("end_row"),
            F.min_by("t_s", row_from_contact).alias("end_t_s"),
            (F.count("row_no") - F.count(row_from_contact)).alias("early_markers"),
        )
    )

    drill_time = F.col("end_t_s") - F.col("contact_t_s")
    if zero_is_missing:
        drill_time = F.when(
            (F.col("contact_t_s") != 0) & (F.col("end_t_s") != 0), drill_time
        )
    temp_rise = F.col("max_temp_c") - F.col("first_temp_c")
    return run_events.withColumns(
        {"drill_time_s": drill_time, "temp_rise_c": temp_rise}
    )


def lab_sums(condition: Column | bool = True) -> dict[str, Column]:
    """Build aggregates that count the runs matching ``condition`` and sum their measures.

    Expects one row per run. A missing time or temperature counts as 0, while a missing force makes
    the force sum NaN.
    """
    condition = F.lit(condition)
    sums = {"runs": F.count_if(condition)}
    for measure in MEASURES:
        fill_value = math.nan if measure == "max_force_n" else 0.0
        value = F.when(condition, F.coalesce(measure, F.lit(fill_value)))
        # The last digit of a sum decides how a mean at an exact half is rounded. The coarse and
        # fine parts each sum without floating-point error, so that digit is independent of row order.
        fine = value % 2.0**-20
        sums |= {
            f"coarse_{measure}": F.sum(value - fine),
            f"fine_{measure}": F.sum(fine),
        }
    return sums


def lab_averages(sums: Mapping[str, Column]) -> list[Column]:
    """Return each measure's average from ``lab_sums``, to two decimals; 0 if there are no runs."""
    averages = []
    for measure in MEASURES:
        mean = F.try_divide(
            sums[f"coarse_{measure}"] + sums[f"fine_{measure}"], sums["runs"]
        )
        # Scale before rounding, so 2.675 gives 2.68 even though its double value is slightly lower.
        rounded = F.rint(mean * 100) / 100
        averages.append(F.coalesce(rounded, F.lit(0.0)).alias(f"avg_{measure}"))
    return averages


def run_features(
    spark: SparkSession, data_dir: str, zero_is_missing: bool = True
) -> DataFrame:
    """Compute each run's peak force, contact, end, drill time, breakthrough and temperatures."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    return compute_run_measures(samples, zero_is_missing=zero_is_missing).select(
        "run_id",
        "max_force_n",
        "contact_t_s",
        "end_t_s",
        "drill_time_s",
        "breakthrough_t_s",
        "first_temp_c",
        "max_temp_c",
        "temp_rise_c",
    )


def drill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's drill time, allowing time zero, and any reason the report omits it."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    status = (
        F.when(F.col("contact_row").isNull(), "no_contact")
        .when(F.col("end_row").isNull(), "no_end")
        .when((F.col("contact_t_s") == 0) | (F.col("end_t_s") == 0), "zero_time")
        .otherwise("counted")
    )
    return compute_run_measures(samples, zero_is_missing=False).select(
        "run_id",
        "contact_row",
        "end_row",
        "drill_time_s",
        "early_markers",
        status.alias("status"),
    )


def run_report(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("specimen", "drill_mode")
) -> DataFrame:
    """Report the run count and the lab's four averages per specimen and drilling mode.

    Every listed run is counted, with or without samples. ``by=()`` returns a single overall row.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    return (
        runs.join(compute_run_measures(samples), "run_id", "left")
        .groupBy(*by)
        .agg(F.count("*").alias("run_count"), *lab_averages(lab_sums()))
    )


def folder_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report file count and mean peak force, drill time, temperature rise and peak per folder."""
    output_dir = output_dir or new_shared_dir(spark, "folder-report")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    files, lines = load_uploads(uploads)
    return write_folder_reports(files, lines, output_dir)


def write_folder_reports(
    files: DataFrame,
    lines: DataFrame,
    output_dir: str,
    by_position: bool = True,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Write the ``report``, ``report_text``, ``bad_lines`` and ``skipped_files`` outputs.

    The lab's desktop report assumes a five-column schema. In a six-column file it therefore reads
    the feed as the specimen temperature and never finds a marker. ``by_position=False`` resolves
    columns by header instead. The given ``folders`` are reported even if they contain no files.
    """
    spark = files.sparkSession
    ensure_checkpoint_dir(spark)
    samples = lines.filter(F.col("is_sample"))
    if by_position:
        has_six_columns = F.col("layout") == "L6"
        samples = samples.withColumns(
            {
                "temp1_c": F.when(has_six_columns, F.col("feed_mm_s")).otherwise(
                    F.col("temp1_c")
                ),
                "marker": F.when(~has_six_columns, F.col("marker")),
            }
        )
    file_measures = files.join(
        compute_run_measures(samples), "run_id", "left"
    ).checkpoint()

    is_readable = F.col("layout").isNotNull()
    requested_folders = spark.range(1).select(
        F.explode(F.lit([*folders]).cast("array<string>"))
    )
    report = (
        file_measures.unionByName(
            requested_folders.toDF("folder"), allowMissingColumns=True
        )
        .groupBy("folder")
        .agg(
            F.count_if(is_readable).alias("file_count"),
            *lab_averages(lab_sums(is_readable)),
        )
    )
    report.write.parquet(f"{output_dir}/report")
    report = spark.read.schema(report.schema).parquet(f"{output_dir}/report")

    report_lines = [
        F.concat_ws(": ", F.lit(label), name) for name, label in REPORT_LABELS.items()
    ]
    text = report.select(
        F.concat_ws("\n", F.format_string("[%s]", "folder"), *report_lines)
    )
    text.write.text(f"{output_dir}/report_text")

    bad_lines = lines.filter(F.col("reason").isNotNull()).select(
        "run_id", "row_no", "reason", "cell_no", "line"
    )
    bad_lines.write.parquet(f"{output_dir}/bad_lines")
    skipped_files = file_measures.filter(~is_readable).select(
        "run_id", "folder", "file_name", F.col("status").alias("reason")
    )
    skipped_files.write.parquet(f"{output_dir}/skipped_files")
    return report
