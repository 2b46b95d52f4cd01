"""Build the data tables for the lab's charts. Rendering is left to downstream tools.

A *diagram* shows one run up to its *horizon*, the time at which the first of its two temperature
channels ends. The kind ``regulation`` adds the feed and the setpoint, and scales force and
temperature independently. The kind ``constant`` gives both axes the same upper bound.

A *comparison* overlays one channel of three run files.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import CHANNELS, BREAKTHROUGH_MARKER, SETPOINT_N
from boretrace.operators.skew import (
    detect_oversized_groups,
    salt_for_position,
    with_window_columns,
)
from boretrace.sources.run_files import (
    ENCODING,
    FIRST_LINE_PATTERN,
    get_latest_revisions,
    detect_layout,
    load_uploads,
)
from boretrace.sources.schemas import COMPARISON_PICKS, RUN_FILES, RUN_SAMPLES, RUNS
from boretrace.sources.storage import new_shared_dir

# Maps each diagram kind to the file layouts that contain all of its required channels.
LAYOUTS_BY_KIND = {"regulation": ["L6"], "constant": ["L5", "L6"]}

# Diagram styling: legend labels, tick intervals and the minimum of the temperature axis.
CHANNEL_SERIES = {
    "force_n": "Aksijalna sila",
    "feed_mm_s": "Posmična brzina",
    "temp1_c": "Temperatura uzorka",
    "temp2_c": "Temperatura prostorije",
}
SETPOINT_SERIES = "Zadana aksijalna sila"
BREAKTHROUGH_SERIES = "Detekcija proboja"
FORCE_TICK_N = 10
TEMP_TICK_C = 5
MIN_AXIS_TEMP_C = 20

# Axis titles and ordered legend entries: (series, colour, line style, panel, axis side).
TIME_TITLE = "Vrijeme, s"
Y_TITLES = {
    (1, "left"): "Aksijalna sila, N",
    (1, "right"): "Temperatura, °C",
    (2, "left"): "Posmična brzina, mm/s",
}
LEGEND = [
    (CHANNEL_SERIES["force_n"], "black", "solid", 1, "left"),
    (SETPOINT_SERIES, "black", "dashed", 1, "left"),
    (CHANNEL_SERIES["temp1_c"], "red", "solid", 1, "right"),
    (CHANNEL_SERIES["temp2_c"], "green", "dashed", 1, "right"),
    (CHANNEL_SERIES["feed_mm_s"], "blue", "solid", 2, "left"),
    (BREAKTHROUGH_SERIES, "gray", "dashed", 1, "left"),
]
REGULATION_ONLY_SERIES = (SETPOINT_SERIES, CHANNEL_SERIES["feed_mm_s"])
DIAGRAM_NAMES = {
    "regulation": "regulation_diagram",
    "constant": "constant_feed_diagram",
}

# Legend label and line colour of the first, second and third file of a comparison.
SLOT_LABELS = ["Teleća lopatična kost", "PETG materijal", "Sawbones sintetska kost"]
SLOT_COLOURS = ["red", "black", "green"]

# A file picked more than this many times is sharded across multiple tasks.
PICKS_PER_TASK = 64


def regulation_diagram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the force, temperature and feed chart series for each regulated run."""
    output_dir = output_dir or new_shared_dir(spark, "regulation-diagram")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    files, lines = load_uploads(uploads, LAYOUTS_BY_KIND["regulation"])
    return write_diagram_tables(files, lines, "regulation", output_dir)


def constant_feed_diagram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each run's force and temperature chart series with a shared upper axis bound."""
    output_dir = output_dir or new_shared_dir(spark, "constant-feed-diagram")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    files, lines = load_uploads(uploads)
    return write_diagram_tables(files, lines, "constant", output_dir)


def diagram_legends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each run's legend, colours, line styles and axis titles for both diagram kinds."""
    output_dir = output_dir or new_shared_dir(spark, "diagrams")
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    files, lines = load_uploads(uploads)
    for kind, name in DIAGRAM_NAMES.items():
        write_diagram_tables(files, lines, kind, f"{output_dir}/{name}")
    return spark.read.parquet(
        *[f"{output_dir}/{name}/legend" for name in DIAGRAM_NAMES.values()]
    )


def write_diagram_tables(
    files: DataFrame, lines: DataFrame, kind: str, output_dir: str
) -> DataFrame:
    """Write ``series``, ``axes``, ``legend`` and ``skipped_files``, and return ``series``.

    ``series`` has one row per data point (with its axis bounds) or reference line. Points are
    truncated at the horizon, but the breakthrough line is placed at the first marker even if that
    is later. A corrupt value can make an axis range arbitrarily large, so ``axes`` stores ticks as
    first, last and step instead of listing them.
    """
    spark = files.sparkSession
    has_all_channels = F.col("layout").isin(LAYOUTS_BY_KIND[kind])
    samples = lines.filter(F.col("is_sample") & has_all_channels)
    samples = samples.withColumn("salt", salt_for_position("row_no"))

    t_s, horizon = F.col("t_s"), F.col("horizon_t_s")
    marker_row = F.when(F.col("marker") == BREAKTHROUGH_MARKER, F.col("row_no"))
    run_summaries = (
        samples.groupBy("run_id")
        .agg(
            *[last_time.alias(name) for name, last_time in _last_probe_times().items()],
            *[
                F.min(F.when(F.col(c).isNotNull(), t_s)).alias(f"{c}_from_t_s")
                for c in CHANNELS
            ],
            F.min(marker_row).alias("breakthrough_row"),
            F.min_by("t_s", marker_row).alias("breakthrough_t_s"),
            F.sequence(F.lit(0), F.max("salt")).alias("salts"),
        )
        .withColumn("horizon_t_s", _horizon())
    )
    skip_reason = (
        F.when(~has_all_channels, "no_feed_column")
        .when(F.col("status") != "ok", F.col("status"))
        .when(horizon.isNull(), "temperature_channel_empty")
        .when(F.col("force_n_from_t_s").isNull(), "force_channel_empty")
        .when(F.col("force_n_from_t_s") > horizon, "no_force_before_horizon")
        .when(F.col("temp1_c_from_t_s") > horizon, "no_temperature_before_horizon")
    )
    # Write to Parquet rather than checkpointing so Spark has size statistics for join planning.
    staging_dir = new_shared_dir(spark, "judged-files")
    files.join(run_summaries, "run_id", "left").withColumn(
        "reason", skip_reason
    ).write.parquet(staging_dir)
    validation_results = spark.read.parquet(staging_dir)
    skipped_files = validation_results.filter(F.col("reason").isNotNull()).select(
        "run_id", "folder", "file_name", "reason"
    )
    skipped_files.write.parquet(f"{output_dir}/skipped_files")

    run_cols = ["run_id", "horizon_t_s", "breakthrough_row", "breakthrough_t_s"]
    valid_files = validation_results.filter(F.col("reason").isNull())
    axes = (
        samples.join(
            valid_files.select(*run_cols, F.explode("salts").alias("salt")),
            ["run_id", "salt"],
        )
        .filter(t_s <= horizon)
        .groupBy(run_cols)
        .agg(*[bound.alias(name) for name, bound in _axis_bounds(kind).items()])
        .withColumn("setpoint_n", F.when(F.lit(kind == "regulation"), SETPOINT_N))
        .withColumns({f"{axis}_ticks": ticks for axis, ticks in _axis_ticks().items()})
    )
    axes.write.parquet(f"{output_dir}/axes")
    axes = spark.read.schema(axes.schema).parquet(f"{output_dir}/axes")

    has_rows = {CHANNEL_SERIES[c]: F.col(f"{c}_from_t_s") <= horizon for c in CHANNELS}
    has_rows |= {
        SETPOINT_SERIES: F.lit(True),
        BREAKTHROUGH_SERIES: F.col("breakthrough_row") > 0,
    }
    legend_entries = [
        entry
        for entry in LEGEND
        if kind == "regulation" or entry[0] not in REGULATION_ONLY_SERIES
    ]
    legend_structs = [
        F.struct(
            F.lit(name).alias("series"),
            F.lit(legend_no).alias("legend_no"),
            F.lit(colour).alias("colour"),
            F.lit(line_style).alias("line_style"),
            F.coalesce(has_rows[name], F.lit(False)).alias("drawn"),
            F.lit(panel).alias("panel"),
            F.lit(side).alias("y_side"),
            F.lit(Y_TITLES[panel, side]).alias("y_title"),
            F.lit(TIME_TITLE).alias("x_title"),
        )
        for legend_no, (name, colour, line_style, panel, side) in enumerate(
            legend_entries, 1
        )
    ]
    diagram = F.lit(DIAGRAM_NAMES[kind]).alias("diagram")
    legend = valid_files.select(diagram, "run_id", F.inline(F.array(*legend_structs)))
    legend.write.parquet(f"{output_dir}/legend")

    def build_point(channel: str, axis: str | None) -> Column:
        return F.struct(
            F.lit(CHANNEL_SERIES[channel]).alias("series"),
            F.col(channel).alias("value"),
            (F.col(f"{axis}_low") if axis else F.lit(None)).alias("axis_low"),
            (F.col(f"{axis}_high") if axis else F.lit(None)).alias("axis_high"),
        )

    point_structs = [
        build_point("force_n", "force"),
        build_point("temp1_c", "temp"),
        build_point("temp2_c", "temp"),
    ]
    if kind == "regulation":
        point_structs.append(build_point("feed_mm_s", None))
    salted_axes = axes.join(
        valid_files.select("run_id", F.explode("salts").alias("salt")), "run_id"
    )
    points = (
        samples.join(salted_axes, ["run_id", "salt"])
        .filter(t_s <= horizon)
        .select("run_id", "row_no", "t_s", F.inline(F.array(*point_structs)))
        .filter(F.col("value").isNotNull())
    )
    breakthroughs = axes.filter(F.col("breakthrough_row").isNotNull()).select(
        "run_id",
        F.lit(BREAKTHROUGH_SERIES).alias("series"),
        F.col("breakthrough_row").alias("row_no"),
        F.col("breakthrough_t_s").alias("t_s"),
    )
    setpoints = axes.filter(F.col("setpoint_n").isNotNull()).select(
        "run_id",
        F.lit(SETPOINT_SERIES).alias("series"),
        F.lit(0).alias("row_no"),
        F.col("setpoint_n").alias("value"),
    )
    series = (
        points.unionByName(breakthroughs, allowMissingColumns=True)
        .unionByName(setpoints, allowMissingColumns=True)
        .select("run_id", "series", "row_no", "t_s", "value", "axis_low", "axis_high")
    )
    series.write.parquet(f"{output_dir}/series")
    return spark.read.schema(series.schema).parquet(f"{output_dir}/series")


def common_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's horizon and summarise the force readings it includes and excludes."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    horizon = F.col("horizon_t_s")
    included_force = F.when(F.col("t_s") <= horizon, F.col("force_n"))
    excluded_force = F.when(F.col("t_s") > horizon, F.col("force_n"))
    return (
        _with_horizon(samples)
        .groupBy("run_id", "temp1_last_t_s", "temp2_last_t_s", "horizon_t_s")
        .agg(
            F.when(horizon.isNotNull(), F.count(included_force)).alias(
                "kept_force_rows"
            ),
            F.when(horizon.isNotNull(), F.count(excluded_force)).alias(
                "cut_force_rows"
            ),
            F.max(included_force).alias("kept_max_force_n"),
            F.max(excluded_force).alias("cut_max_force_n"),
        )
    )


def trimmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived run's four channels in long format, truncated at the horizon."""
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    return (
        _with_horizon(samples)
        .filter(F.col("t_s") <= F.col("horizon_t_s"))
        .unpivot(["run_id", "row_no", "t_s"], CHANNELS, "channel", "value")
        .filter(F.col("value").isNotNull())
        .select("run_id", "channel", "row_no", "t_s", "value")
    )


def chart_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the force and temperature axis bounds of both diagram kinds for every run.

    Runs with no force or no specimen temperature readings up to their horizon are excluded.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    axes_by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            *[
                bound.cast("long").alias(name)
                for name, bound in _axis_bounds(kind).items()
            ],
        )
        for kind in LAYOUTS_BY_KIND
    ]
    return (
        _with_horizon(samples)
        .filter(F.col("t_s") <= F.col("horizon_t_s"))
        .groupBy("run_id")
        .agg(
            F.array(*axes_by_kind).alias("axes"),
            ((F.count("force_n") > 0) & (F.count("temp1_c") > 0)).alias("can_be_drawn"),
        )
        .filter(F.col("can_be_drawn"))
        .select("run_id", F.inline("axes"))
    )


def axis_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticks of every run's force and temperature axes for both diagram kinds."""
    return (
        chart_axes(spark, data_dir)
        .withColumns(_axis_ticks())
        .unpivot(["run_id", "kind"], ["force", "temperature"], "axis", "ticks")
        .filter(F.col("ticks.first") <= F.col("ticks.last"))
        .withColumn("ticks", F.sequence("ticks.first", "ticks.last", "ticks.step"))
        .select("run_id", "kind", "axis", F.posexplode("ticks").alias("index", "tick"))
        .select("run_id", "kind", "axis", (F.col("index") + 1).alias("tick_no"), "tick")
    )


def _with_horizon(samples: DataFrame) -> DataFrame:
    """Deduplicate archived samples, replace NaN with null and add each run's ``horizon_t_s``."""
    return with_window_columns(
        samples.replace(math.nan, None, CHANNELS).select(
            "run_id", "row_no", "t_s", *CHANNELS
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
        overall=_last_probe_times(),
    ).withColumn("horizon_t_s", _horizon())


def _last_probe_times() -> dict[str, Column]:
    """Return aggregates for each probe's last time in file order, which may not be its maximum."""
    return {
        "temp1_last_t_s": F.max_by(
            "t_s", F.when(F.col("temp1_c").isNotNull(), F.col("row_no"))
        ),
        "temp2_last_t_s": F.max_by(
            "t_s", F.when(F.col("temp2_c").isNotNull(), F.col("row_no"))
        ),
    }


def _horizon() -> Column:
    """Return the earlier of the two ``_last_probe_times``, or null if either is missing."""
    specimen_end = F.col("temp1_last_t_s")
    room_end = F.col("temp2_last_t_s")
    return F.when(
        specimen_end.isNotNull() & room_end.isNotNull(), F.least(specimen_end, room_end)
    )


def _axis_bounds(kind: str) -> dict[str, Column]:
    """Return aggregates that compute rounded bounds for both axes from the plotted rows."""

    def floor_to(value: Column, step: int) -> Column:
        # Dividing first would round a value just below a multiple up to it.
        remainder = value % step
        return value - remainder - F.when(remainder < 0, step).otherwise(0)

    min_temp = F.least(F.min("temp1_c"), F.min("temp2_c"))
    max_force = F.max("force_n")
    max_temp = F.greatest(F.max("temp1_c"), F.max("temp2_c"))
    temp_step = TEMP_TICK_C
    if kind == "constant":
        max_force = max_temp = F.greatest(max_force, max_temp)
        temp_step = FORCE_TICK_N
    return {
        "force_low": floor_to(F.min("force_n"), FORCE_TICK_N),
        "force_high": floor_to(max_force, FORCE_TICK_N) + FORCE_TICK_N,
        "temp_low": F.greatest(floor_to(min_temp, temp_step), F.lit(MIN_AXIS_TEMP_C)),
        "temp_high": floor_to(max_temp, temp_step) + temp_step,
    }


def _axis_ticks() -> dict[str, Column]:
    """Return tick ranges for the ``_axis_bounds``. A range is empty if ``first > last``."""

    def build_tick_range(low: Column, high: Column, step: int) -> Column:
        return F.struct(
            low.alias("first"), high.alias("last"), F.lit(step).alias("step")
        )

    return {
        "force": build_tick_range(
            F.col("force_low"), F.col("force_high"), FORCE_TICK_N
        ),
        "temperature": build_tick_range(
            F.col("temp_low"), F.col("temp_high"), TEMP_TICK_C
        ),
    }


def chart_downsample(
    spark: SparkSession, data_dir: str, columns: int = 100
) -> DataFrame:
    """Downsample each force curve into ``columns`` time buckets, preserving its peaks.

    Each bucket keeps its earliest, latest, minimum and maximum reading (M4 aggregation), with ties
    broken by lowest row number. At one bucket per pixel, these render the same as the full series.
    """
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    t_s = F.col("t_s")
    force = F.col("force_n")
    start = F.col("start_t_s")
    end = F.col("end_t_s")
    force_readings = with_window_columns(
        samples.filter(force.isNotNull() & ~F.isnan(force)).select(
            "run_id", "row_no", t_s, force
        ),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
        overall={"start_t_s": F.min(t_s), "end_t_s": F.max(t_s)},
    )
    bucket = F.least(
        F.floor(columns * (t_s - start) / (end - start)), F.lit(columns - 1)
    )
    reading = F.struct("row_no", "t_s", "force_n").alias("reading")
    extrema = [
        F.min(F.struct(sort_key, reading))["reading"]
        for sort_key in (t_s, -t_s, force, -force)
    ]
    return (
        force_readings.withColumn(
            "bucket", F.when(end == start, 0).otherwise(bucket).cast("int")
        )
        .groupBy("run_id", "bucket")
        .agg(F.array_distinct(F.array(*extrema)).alias("kept"))
        .select("run_id", "bucket", F.inline("kept"))
        .select("run_id", "row_no", "bucket", "t_s", "force_n")
    )


def compare_force(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cut: bool = False
) -> DataFrame:
    """Build the labelled force curves for each three-file comparison."""
    output_dir = output_dir or new_shared_dir(spark, "force-comparison")
    picks = spark.read.schema(COMPARISON_PICKS).parquet(
        f"{data_dir}/comparison_picks.parquet"
    )
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    selected_uploads = uploads.join(
        picks.select("run_id").distinct(), "run_id", "left_semi"
    )
    files, lines = load_uploads(selected_uploads)
    return write_comparison_tables(picks, files, lines, "force_n", output_dir, cut)


def compare_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cut: bool = False
) -> DataFrame:
    """Build the labelled specimen temperature curves for each three-file comparison."""
    output_dir = output_dir or new_shared_dir(spark, "temperature-comparison")
    picks = spark.read.schema(COMPARISON_PICKS).parquet(
        f"{data_dir}/comparison_picks.parquet"
    )
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")
    selected_uploads = uploads.join(
        picks.select("run_id").distinct(), "run_id", "left_semi"
    )
    files, lines = load_uploads(selected_uploads)
    return write_comparison_tables(picks, files, lines, "temp1_c", output_dir, cut)


def compare_force_until_breakthrough(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the force curves for each three-file comparison, truncated at breakthrough."""
    return compare_force(spark, data_dir, output_dir, cut=True)


def write_comparison_tables(
    picks: DataFrame,
    files: DataFrame,
    lines: DataFrame,
    channel: str,
    output_dir: str,
    cut: bool = False,
) -> DataFrame:
    """Write the tables ``curves`` and ``refused_comparisons``, and return the first.

    A curve ends at the first marker on a row that also holds the channel. The loggers put markers
    on rows of their own, so their files are drawn whole, as in the lab's own charts. With ``cut``
    any marker counts, and every curve ends at its run's breakthrough.
    """
    spark = picks.sparkSession
    rejected = _validate_comparisons(picks, files).filter(F.col("status") != "ok")
    rejected.write.parquet(f"{output_dir}/refused_comparisons")
    rejected = spark.read.schema(rejected.schema).parquet(
        f"{output_dir}/refused_comparisons"
    )
    valid_picks = picks.join(rejected, "comparison_id", "left_anti")

    samples = lines.filter(F.col("is_sample")).withColumn(
        "salt", salt_for_position("row_no")
    )
    has_value = F.col(channel).isNotNull()
    is_cutoff = (F.col("marker") == BREAKTHROUGH_MARKER) & (has_value | cut)
    run_bounds = samples.groupBy("run_id").agg(
        F.min_by("t_s", F.when(is_cutoff, F.col("row_no"))).alias("cut_t_s"),
        F.max("salt").alias("last_salt"),
    )

    # Frequently picked files cause join fan-out, which Spark's skew handling misses because it only
    # checks input sizes. Hash their picks into shards and replicate the points to each shard.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_shards = F.least(
        F.ceil(F.count("*") / PICKS_PER_TASK), F.lit(num_partitions)
    ).alias("shards")
    staging_dir = new_shared_dir(spark, "picked-files")
    valid_picks.groupBy("run_id").agg(num_shards).join(
        run_bounds, "run_id"
    ).write.parquet(staging_dir)
    selected_files = spark.read.parquet(staging_dir)
    sharded_picks = (
        valid_picks.join(selected_files, "run_id")
        .withColumn(
            "shard", F.pmod(F.xxhash64("comparison_id", "slot"), F.col("shards"))
        )
        .withColumn("salt", F.explode(F.sequence(F.lit(0), "last_salt")))
        .select("comparison_id", "slot", "run_id", "shard", "salt")
    )
    points = (
        samples.filter(has_value)
        .join(selected_files, "run_id")
        .filter(F.col("cut_t_s").isNull() | (F.col("t_s") <= F.col("cut_t_s")))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .select("run_id", "shard", "salt", "row_no", "t_s", channel)
        .repartition(num_partitions, "run_id", "shard", "salt")
    )
    curves = sharded_picks.join(
        points.hint("merge"), ["run_id", "shard", "salt"]
    ).select(
        "comparison_id",
        "slot",
        "row_no",
        "run_id",
        F.element_at(F.lit(SLOT_LABELS), F.col("slot")).alias("label"),
        F.element_at(F.lit(SLOT_COLOURS), F.col("slot")).alias("colour"),
        "t_s",
        channel,
    )
    curves.write.parquet(f"{output_dir}/curves")
    return spark.read.schema(curves.schema).parquet(f"{output_dir}/curves")


def comparison_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each requested comparison and report its status and first invalid slot."""
    picks = spark.read.schema(COMPARISON_PICKS).parquet(
        f"{data_dir}/comparison_picks.parquet"
    )
    uploads = spark.read.schema(RUN_FILES).parquet(f"{data_dir}/run_files.parquet")

    # Detect the layout from the header in the scan stage to avoid shuffling file content.
    header = F.regexp_extract(F.decode("content", ENCODING), FIRST_LINE_PATTERN, 1)
    layout = F.when(F.col("file_name").endswith(".csv"), detect_layout(header))
    files = get_latest_revisions(
        uploads.select("run_id", "revision", layout.alias("layout"))
    )
    return _validate_comparisons(picks, files)


def _validate_comparisons(picks: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per comparison with its ``status`` and first invalid slot.

    ``files`` has one row per ``run_id``. Its ``layout`` is non-null only if the file is readable,
    which implies that it has all required headers.
    """
    slot = F.col("slot")
    known_files = files.select(
        "run_id", F.col("layout").isNotNull().alias("is_readable")
    )
    validation_results = (
        # Rebalancing puts the files in a separate stage, so AQE can split the join on hot keys.
        picks.join(known_files.hint("rebalance"), "run_id", "left")
        .groupBy("comparison_id")
        .agg(
            F.count("*").alias("pick_count"),
            ((F.count("*") == 3) & (F.min(slot) == 1) & (F.max(slot) == 3)).alias(
                "is_complete"
            ),
            F.min(F.when(F.col("run_id").isNull(), slot)).alias("cancelled"),
            F.min(F.when(F.col("is_readable").isNull(), slot)).alias("unknown"),
            F.min(F.when(~F.col("is_readable"), slot)).alias("unreadable"),
        )
    )
    status = (
        F.when(F.col("cancelled").isNotNull(), "cancelled")
        .when(~F.col("is_complete"), "not_three")
        .when(F.col("unknown").isNotNull(), "unknown_file")
        .when(F.col("unreadable").isNotNull(), "unreadable_file")
        .otherwise("ok")
    )
    invalid_file_slot = F.when(
        F.col("is_complete"), F.coalesce("unknown", "unreadable")
    )
    return validation_results.select(
        "comparison_id",
        "pick_count",
        status.alias("status"),
        F.coalesce("cancelled", invalid_file_slot).alias("bad_slot"),
    )


def overlay_until_breakthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay force and specimen temperature of all labelled runs, truncated at breakthrough.

    The cutoff is time-based, so a temperature measured before the marker but logged later is kept.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    channels = ["force_n", "temp1_c"]
    marker_row = F.when(F.col("marker") == BREAKTHROUGH_MARKER, F.col("row_no")).alias(
        "marker_row"
    )
    readings = samples.select("run_id", "row_no", "t_s", *channels, marker_row)
    readings_with_cutoff = with_window_columns(
        readings.replace(math.nan, None, channels),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=detect_oversized_groups(samples, ["run_id"]),
        drop_repeats=True,
        overall={"cut_t_s": F.min_by("t_s", "marker_row")},
    )
    return (
        readings_with_cutoff.filter(
            F.col("cut_t_s").isNull() | (F.col("t_s") <= F.col("cut_t_s"))
        )
        .join(runs.filter(F.col("specimen").isNotNull()), "run_id")
        .unpivot(["run_id", "row_no", "specimen", "t_s"], channels, "channel", "value")
        .filter(F.col("value").isNotNull())
        .select("run_id", "channel", "row_no", "specimen", "t_s", "value")
    )
