"""Statistics that compare specimens, drilling modes, drills and feeds over many runs.

Most start from the four measures of each listed run, in long format, and exclude missing values.
The labels have low cardinality, so any group may be very large: samples are aggregated per run
before runs are compared, and exact quantiles use the skew-aware ``exact_quantiles``.
"""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import (
    CONTACT_THRESHOLD_N,
    LABEL_COLUMNS,
    OVERHEAT_THRESHOLD_C,
    SETUP_COLUMNS,
)
from boretrace.functions import student
from boretrace.operators.dominance import count_dominating
from boretrace.operators.skew import (
    exact_quantiles,
    detect_oversized_groups,
    with_window_columns,
)
from boretrace.plans.reports import MEASURES, compute_run_measures
from boretrace.sources.schemas import RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir

# Median absolute deviation and 97.5th percentile of the standard normal distribution.
MAD_PER_SIGMA = 0.6745
NORMAL_975 = 1.959964

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Measures used to rate a setting: force, temperature rise and drilling time.
RATING_MEASURES = ["max_force_n", "temp_rise_c", "drill_time_s"]
# Minimum number of holes required to estimate a setting's variation.
MIN_HOLES = 3

# A fit with a smaller residual variance fraction is treated as perfect and has no F statistic.
MIN_RESIDUAL_FRACTION = 1e-9


def specimen_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the four run measures by specimen and drilling mode, with subtotals.

    A null label forms its own group; ``level`` distinguishes it from the null in a subtotal row.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    values = (
        runs.join(compute_run_measures(samples), "run_id")
        .unpivot(LABEL_COLUMNS, MEASURES, "measure", "value")
        .where(F.col("value").isNotNull())
        .checkpoint()
    )
    level = F.col("level")
    values_by_level = (
        values.withColumn(
            "level", F.explode(F.lit(["specimen_mode", "specimen", "mode", "all"]))
        )
        .withColumn(
            "specimen",
            F.when(level.isin("specimen_mode", "specimen"), F.col("specimen")),
        )
        .withColumn(
            "drill_mode",
            F.when(level.isin("specimen_mode", "mode"), F.col("drill_mode")),
        )
    )

    keys = ["level", *LABEL_COLUMNS, "measure"]
    summary = exact_quantiles(
        values_by_level,
        group_by=keys,
        split=detect_oversized_groups(values_by_level, keys),
        value="value",
        shares={"median": 0.5},
        also=[
            F.count("*").alias("run_count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        ],
    )
    return summary.select(
        *keys, "run_count", "mean", "stddev", "median", "lowest", "highest"
    )


def specimen_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substitute materials and the natural specimen pairwise within each drilling mode."""
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    return _run_welch_tests(runs, samples, between="specimen", within="drill_mode")


def mode_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drilling modes pairwise on temperature, force and time for each specimen."""
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    return _run_welch_tests(runs, samples, between="drill_mode", within="specimen")


def _run_welch_tests(
    runs: DataFrame, samples: DataFrame, between: str, within: str
) -> DataFrame:
    """Run Welch's t-test for each pair of ``between`` values, per measure and ``within`` value.

    The self-join uses one summary row per group rather than individual runs.
    """
    ensure_checkpoint_dir(runs.sparkSession)
    # Floating-point error can give constant values a tiny variance, so compare min and max.
    variance = F.when(F.min("value") < F.max("value"), F.var_samp("value")).otherwise(
        0.0
    )
    group_stats = (
        runs.dropna(subset=[between, within])
        .join(compute_run_measures(samples), "run_id")
        .unpivot([within, between], MEASURES, "measure", "value")
        .where(F.col("value").isNotNull())
        .groupBy(within, "measure", between)
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            variance.alias("variance"),
        )
        .where(F.col("n") >= 2)
        .checkpoint()
    )
    columns_to_suffix = [between, "n", "mean", "variance"]
    stats_a = group_stats.withColumnsRenamed(
        {name: f"{name}_a" for name in columns_to_suffix}
    )
    stats_b = group_stats.withColumnsRenamed(
        {name: f"{name}_b" for name in columns_to_suffix}
    )

    label_a = F.col(f"{between}_a")
    label_b = F.col(f"{between}_b")
    n_a, n_b = F.col("n_a"), F.col("n_b")
    se2_a = F.col("variance_a") / n_a
    se2_b = F.col("variance_b") / n_b
    mean_diff = F.col("mean_a") - F.col("mean_b")
    pairs = stats_a.join(stats_b, [within, "measure"]).where(label_a < label_b)
    return pairs.select(
        within,
        "measure",
        label_a,
        label_b,
        n_a,
        n_b,
        mean_diff.alias("mean_diff"),
        F.try_divide(mean_diff, F.sqrt(se2_a + se2_b)).alias("welch_t"),
        F.try_divide(
            (se2_a + se2_b) ** 2, se2_a**2 / (n_a - 1) + se2_b**2 / (n_b - 1)
        ).alias("dof"),
    )


def feed_rate_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the programmed feed rate on force, time and temperature.

    Fits a least-squares regression of each measure on the feed rate, per specimen and drill.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    required_columns = ["specimen", "drill_mm", "set_feed_mm_s"]
    value = F.col("value")
    feed = F.col("set_feed_mm_s")
    correlation = F.try_divide(
        F.covar_pop(value, feed), F.stddev_pop(value) * F.stddev_pop(feed)
    )
    return (
        runs.where(F.col("drill_mode") == "constant_feed")
        .dropna(subset=required_columns)
        .join(compute_run_measures(samples), "run_id")
        .unpivot(required_columns, MEASURES, "measure", "value")
        .where(value.isNotNull())
        .groupBy("specimen", "drill_mm", "measure")
        .agg(
            F.count("*").alias("run_count"),
            F.regr_slope(value, feed).alias("slope"),
            F.regr_intercept(value, feed).alias("intercept"),
            F.when(F.min(value) < F.max(value), correlation).alias("correlation"),
            (F.min(feed) < F.max(feed)).alias("has_several_feeds"),
        )
        .where(F.col("has_several_feeds"))
        .drop("has_several_feeds")
    )


def hottest_runs(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` runs by peak temperature for each specimen and drilling mode."""
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    peaks = (
        samples.replace(math.nan, None, ["force_n", "temp1_c"])
        .groupBy("run_id")
        .agg(
            F.max("temp1_c").alias("max_temp_c"), F.max("force_n").alias("max_force_n")
        )
        .where(F.col("max_temp_c").isNotNull())
    )
    # Spark applies the top-N limit per partition before the shuffle, so large groups cause no skew.
    rank_window = Window.partitionBy(*LABEL_COLUMNS).orderBy(
        F.desc("max_temp_c"), "run_id"
    )
    return (
        runs.join(peaks, "run_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            "run_id",
            *LABEL_COLUMNS,
            "place",
            "rig_id",
            "started_at",
            "max_temp_c",
            "max_force_n",
        )
    )


def overheat_risk(
    spark: SparkSession, data_dir: str, hot_c: float = OVERHEAT_THRESHOLD_C
) -> DataFrame:
    """Estimate the probability of reaching ``hot_c`` for each specimen, mode, drill and feed.

    ``risk_low`` and ``risk_high`` bound the 95% Wilson score interval, which remains reliable for
    settings that have few runs or never overheated.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    peaks = (
        samples.where(F.col("temp1_c").isNotNull() & ~F.isnan("temp1_c"))
        .groupBy("run_id")
        .agg(F.max("temp1_c").alias("max_temp_c"))
    )
    setting_counts = (
        runs.join(peaks, "run_id")
        .groupBy(*LABEL_COLUMNS, "drill_mm", "set_feed_mm_s")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(F.col("max_temp_c") >= hot_c).alias("overheated"),
        )
    )

    rate = F.col("overheated") / F.col("run_count")
    z2_over_n = NORMAL_975**2 / F.col("run_count")
    centre = (rate + z2_over_n / 2) / (1 + z2_over_n)
    margin = F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4)) / (1 + z2_over_n)
    return setting_counts.withColumns(
        {
            "risk": rate,
            "risk_low": F.greatest(centre - margin, F.lit(0.0)),
            "risk_high": F.least(centre + margin, F.lit(1.0)),
        }
    )


def outlier_runs(
    spark: SparkSession, data_dir: str, least_score: float = 3.5, least_peers: int = 5
) -> DataFrame:
    """Flag outliers by modified z-score among runs with the same specimen, mode and drill."""
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    group_columns = [*LABEL_COLUMNS, "drill_mm"]
    values = (
        runs.dropna(subset=group_columns)
        .join(compute_run_measures(samples), "run_id")
        .unpivot(["run_id", *group_columns], MEASURES, "measure", "value")
        .where(F.col("value").isNotNull())
    )
    return (
        robust_scores(values, [*group_columns, "measure"])
        .where((F.col("peers") >= least_peers) & (F.abs("score") > least_score))
        .select("run_id", "measure", "value", "median", "mad", "score")
    )


def typical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a representative run for each specimen and mode, for use in charts.

    Among runs with all four measures, selects the one with the lowest maximum absolute modified
    z-score. Ties are broken by the smallest ``run_id``.
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    values = (
        runs.join(compute_run_measures(samples), "run_id")
        .dropna(subset=[*LABEL_COLUMNS, *MEASURES])
        .unpivot(["run_id", *LABEL_COLUMNS], MEASURES, "measure", "value")
    )
    # Round so that runs equidistant from the median tie exactly.
    max_abs_score = F.round(F.coalesce(F.max(F.abs("score")), F.lit(0.0)), 9)
    return (
        robust_scores(values, [*LABEL_COLUMNS, "measure"])
        .groupBy("run_id", *LABEL_COLUMNS)
        .agg(max_abs_score.alias("worst_score"))
        .groupBy(*LABEL_COLUMNS)
        .agg(
            F.min_by("run_id", F.struct("worst_score", "run_id")).alias("run_id"),
            F.min("worst_score").alias("worst_score"),
            F.count("*").alias("candidates"),
        )
    )


def robust_scores(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each ``value``'s modified z-score within its group (Iglewicz and Hoaglin, 1993).

    Adds ``peers``, ``median``, ``mad`` and ``score``. The score is null where ``mad`` is 0.
    """
    ensure_checkpoint_dir(values.sparkSession)
    # Pack the keys into a struct to make the joins null-safe.
    values = values.withColumn("peer_group", F.struct(*keys)).checkpoint()
    oversized_groups = detect_oversized_groups(values, ["peer_group"])

    medians = exact_quantiles(
        values,
        group_by=["peer_group"],
        split=oversized_groups,
        value="value",
        shares={"median": 0.5},
        also=[F.count("*").alias("peers")],
    )
    # The rebalance hints put the aggregates in separate stages, so AQE can split skewed joins.
    deviation = F.col("value") - F.col("median")
    with_medians = values.join(medians.hint("rebalance"), "peer_group").checkpoint()
    group_mads = exact_quantiles(
        with_medians.withColumn("distance", F.abs(deviation)),
        group_by=["peer_group"],
        split=oversized_groups,
        value="distance",
        shares={"mad": 0.5},
    )
    return (
        with_medians.join(group_mads.hint("rebalance"), "peer_group")
        .withColumn("score", F.try_divide(MAD_PER_SIGMA * deviation, "mad"))
        .drop("peer_group")
    )


def approx_force_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Compute approximate cutting force percentiles per specimen and mode over contact readings."""
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    probabilities = [percent / 100 for percent in percents]
    force_by_percent = F.explode(F.map_from_arrays(F.lit(list(percents)), "forces"))
    return (
        samples.where((F.col("force_n") > CONTACT_THRESHOLD_N) & ~F.isnan("force_n"))
        .select("run_id", "row_no", "force_n")
        .distinct()
        .join(runs, "run_id")
        .groupBy(*LABEL_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("force_n", probabilities, QUANTILE_ACCURACY).alias(
                "forces"
            ),
        )
        .select(
            *LABEL_COLUMNS, "readings", force_by_percent.alias("percent", "force_n")
        )
        .select(*LABEL_COLUMNS, "percent", "readings", "force_n")
    )


def report_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    replicates: int = 1_000,
    least_runs: int = 10,
    shard_runs: int = 2_000,
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each specimen's mean run measures.

    Each group's values are ranked and split into shards of ``shard_runs``, which are resampled
    separately. A replicate's draws are allocated to shards by the exact multinomial distribution,
    regardless of group size. Seeds are derived from the data, so results are deterministic.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    keys = ["specimen", "measure"]
    values = (
        runs.where(F.col("specimen").isNotNull())
        .join(compute_run_measures(samples), "run_id")
        .unpivot(["run_id", "specimen"], MEASURES, "measure", "value")
        .where(F.col("value").isNotNull())
        .checkpoint()
    )
    means = values.groupBy(keys).agg(
        F.count("*").alias("run_count"), F.avg("value").alias("mean")
    )
    ranked = with_window_columns(
        values,
        partition_by=keys,
        order_by=["value", "run_id"],
        split=detect_oversized_groups(values, keys),
        overall={"size": F.count("*")},
        running_sum={"place": F.lit(1)},
    )

    def resample_shard(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        specimen, measure, size, start = key
        shard_values = np.sort(shard["value"].to_numpy())
        replicate_ids = np.arange(replicates)
        below_start, below_end = (
            _count_draws_below(bound, size, replicates)
            for bound in (start, start + len(shard_values))
        )
        draw_counts = below_end - below_start
        rng = np.random.default_rng([zlib.crc32(shard_values.tobytes()), start])
        totals = np.bincount(
            replicate_ids.repeat(draw_counts),
            rng.choice(shard_values, draw_counts.sum()),
            replicates,
        )
        contributions = {"replicate": replicate_ids, "share": totals / size}
        return pd.DataFrame({"specimen": specimen, "measure": measure, **contributions})

    index = F.col("place") - 1
    intervals = (
        ranked.where(F.col("size") >= least_runs)
        .withColumn("start", index - index % shard_runs)
        # Repartition so that a group's shards do not all stay in the task that ranked it.
        .repartition(*keys, "start")
        .groupBy(*keys, "size", "start")
        .applyInPandas(
            resample_shard,
            "specimen string, measure string, replicate long, share double",
        )
        .groupBy(*keys, "replicate")
        .agg(F.sum("share").alias("mean"))
        .groupBy(keys)
        .agg(
            F.percentile("mean", 0.025).alias("ci_low"),
            F.percentile("mean", 0.975).alias("ci_high"),
        )
    )
    return means.join(intervals, keys, "left")


def _count_draws_below(place: int, size: int, replicates: int) -> np.ndarray:
    """Count, per replicate, how many of ``size`` draws from ``range(size)`` fall below ``place``.

    The range is bisected repeatedly, and each binomial split is seeded by its bounds. All shards
    therefore derive their counts from the same multinomial sample without coordination.
    """
    low = 0
    high = size
    draws_below = np.zeros(replicates, int)
    draws_in_range = np.full(replicates, size)
    while low < place < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if place <= middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_below = draws_below + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_below + draws_in_range if place == high else draws_below


def best_drilling_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each specimen's Pareto-optimal settings for force, temperature rise and time.

    A setting (mode, drill and feed) is rated by the medians of its runs. It is dominated by one
    that is no worse on any measure and better on at least one. Ranking avoids a pairwise self-join.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    median_names = {
        "max_force_n": "median_force_n",
        "temp_rise_c": "median_rise_c",
        "drill_time_s": "median_time_s",
    }
    values = (
        _get_runs_with_complete_metrics(runs, samples)
        .unpivot(SETUP_COLUMNS, list(median_names), "measure", "value")
        .checkpoint()
    )
    setting_medians = (
        exact_quantiles(
            values,
            group_by=[*SETUP_COLUMNS, "measure"],
            split=detect_oversized_groups(values, [*SETUP_COLUMNS, "measure"]),
            value="value",
            shares={"median": 0.5},
            also=[F.count("*").alias("run_count")],
        )
        .groupBy(*SETUP_COLUMNS, "run_count")
        .pivot("measure", list(median_names))
        .agg(F.max("median"))
        .withColumnsRenamed(median_names)
        .checkpoint()
    )
    dominance_counts = count_dominating(
        setting_medians, ["specimen"], list(median_names.values()), "beaten_by"
    )
    return dominance_counts.withColumn("on_front", F.col("beaten_by") == 0)


def plan_further_holes(
    spark: SparkSession, data_dir: str, wanted_margin: float = 0.1
) -> DataFrame:
    """Estimate how many more holes each specimen and setting needs to reach ``wanted_margin``.

    Every specimen is paired with every observed setting. ``variation`` is the largest coefficient
    of variation of force, temperature rise and time, and ``margin`` is the resulting relative
    half-width of the mean's 95% confidence interval. A pair with fewer than ``MIN_HOLES`` holes
    must reach that minimum first.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    variation_coeffs = [
        F.zeroifnull(F.try_divide(F.stddev_samp(name), F.avg(name)))
        for name in RATING_MEASURES
    ]
    observed = (
        _get_runs_with_complete_metrics(runs, samples)
        .groupBy(SETUP_COLUMNS)
        .agg(
            F.count("*").alias("run_count"),
            F.when(F.count("*") >= MIN_HOLES, F.greatest(*variation_coeffs)).alias(
                "variation"
            ),
        )
        .checkpoint()
    )
    # Salted cross join: hash each setting to one bucket and replicate specimens to all buckets.
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = observed.select(
        *SETUP_COLUMNS[1:],
        F.pmod(F.hash(*SETUP_COLUMNS[1:]), num_buckets).alias("part"),
    ).distinct()
    bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    specimens = observed.select("specimen").distinct().withColumn("part", bucket_ids)
    pairs = (
        observed.unionByName(
            specimens.join(settings, "part").drop("part"), allowMissingColumns=True
        )
        .groupBy(SETUP_COLUMNS)
        .agg(
            F.max("run_count").alias("run_count"), F.max("variation").alias("variation")
        )
        .fillna(0, ["run_count"])
    )

    def compute_margin(sample_size: Column) -> Column:
        return (
            F.col("variation")
            * student.t_critical_975(sample_size - 1)
            / F.sqrt(sample_size)
        )

    # The normal approximation gives a slightly smaller sample size than Student's t requires.
    approx_size = F.floor(
        F.pow(F.col("variation") * student.NORMAL_975 / wanted_margin, 2)
    )
    min_size = F.greatest(approx_size, F.lit(MIN_HOLES))
    sufficient_sizes = F.filter(
        F.sequence(min_size, min_size + 8), lambda n: compute_margin(n) <= wanted_margin
    )
    return (
        pairs.withColumn(
            "margin",
            F.when(F.isnotnull("variation"), compute_margin(F.col("run_count"))),
        )
        .withColumn("needed_runs", F.coalesce(F.array_min(sufficient_sizes), min_size))
        .withColumn(
            "more_runs", F.greatest(F.col("needed_runs") - F.col("run_count"), F.lit(0))
        )
    )


def _get_runs_with_complete_metrics(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return runs with a known setup, all ``RATING_MEASURES`` and a positive drilling time."""
    return (
        runs.dropna(subset=[*LABEL_COLUMNS, "drill_mm"])
        .where((F.col("layout") != "L5") | F.col("set_feed_mm_s").isNotNull())
        .join(compute_run_measures(samples).dropna(subset=RATING_MEASURES), "run_id")
        .where(F.col("drill_time_s") > 0)
    )


def factor_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each measure's variance specimen, mode, drill, feed and rig explain.

    Fits a main-effects model to each measure. A factor's ``sum_squares`` is the drop in explained
    sum of squares when it is removed (Type II), so it covers only what the others cannot explain.
    Spark aggregates run counts and value totals for each pair of factor levels. Only the resulting
    normal equations are solved, and their size does not depend on the number of runs.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    factors = [*SETUP_COLUMNS, "rig_id"]
    values = (
        runs.dropna(subset=[*LABEL_COLUMNS, "drill_mm"])
        .where((F.col("layout") != "L5") | F.col("set_feed_mm_s").isNotNull())
        .join(compute_run_measures(samples), "run_id")
        .unpivot(factors, MEASURES, "measure", "value")
        .where(F.col("value").isNotNull())
        .checkpoint()
    )
    measure_stats = (
        values.groupBy("measure")
        .agg(
            F.count("*").alias("run_count"),
            (F.var_pop("value") * F.count("*")).alias("total_squares"),
            (F.min("value") < F.max("value")).alias("varies"),
        )
        .where(F.col("varies"))
    )
    factor_levels = F.array(*[F.concat_ws("=", F.lit(name), name) for name in factors])
    normal_equations = (
        values.groupBy("measure", *factors)
        .agg(F.count("*").alias("runs"), F.sum("value").alias("total"))
        .withColumn("row", F.explode(factor_levels))
        .withColumn("column", F.explode(factor_levels))
        .groupBy("measure", "row", "column")
        .agg(F.sum("runs").alias("runs"), F.sum("total").alias("total"))
    )

    def compare_nested_models(key: tuple, level_pairs: pd.DataFrame) -> pd.DataFrame:
        full_ss, full_rank = _fit_additive_model(level_pairs, factors)
        rows = []
        for factor in factors:
            reduced_ss, reduced_rank = _fit_additive_model(
                level_pairs, [name for name in factors if name != factor]
            )
            factor_ss = (
                max(full_ss - reduced_ss, 0.0) if reduced_rank < full_rank else 0.0
            )
            rows.append(
                (*key, factor, full_rank - reduced_rank, factor_ss, full_rank, full_ss)
            )
        return pd.DataFrame(rows)

    schema = "measure string, factor string, dof long, sum_squares double, rank long, fit double"
    explained_fraction = F.col("sum_squares") / F.col("total_squares")
    residual_fraction = F.greatest(
        1 - F.col("fit") / F.col("total_squares"), F.lit(0.0)
    )
    residual_dof = F.col("run_count") - F.col("rank")
    f_value = F.try_divide(
        explained_fraction * residual_dof, residual_fraction * F.col("dof")
    )
    return (
        normal_equations.groupBy("measure")
        .applyInPandas(compare_nested_models, schema)
        .join(measure_stats, "measure")
        .select(
            "measure",
            "factor",
            "run_count",
            "dof",
            residual_dof.alias("residual_dof"),
            "sum_squares",
            explained_fraction.alias("share"),
            residual_fraction.alias("residual_share"),
            F.when(residual_fraction >= MIN_RESIDUAL_FRACTION, f_value).alias(
                "f_value"
            ),
        )
    )


def _fit_additive_model(
    level_pairs: pd.DataFrame, factors: Sequence[str]
) -> tuple[float, int]:
    """Return the explained sum of squares and the rank of the additive model of ``factors``.

    The last factor's levels are mutually exclusive, so it is absorbed using group means, regardless
    of its cardinality. The other factors are then fitted to the within-group variation.
    """
    diagonal = level_pairs[level_pairs["row"] == level_pairs["column"]].set_index("row")
    centred = (
        diagonal["total"]
        - diagonal["runs"] * diagonal["total"].sum() / diagonal["runs"].sum()
    )
    factor = diagonal.index.str.partition("=").get_level_values(0)
    group_levels = diagonal.index[factor == factors[-1]]
    other_levels = diagonal.index[factor.isin(factors[:-1])]
    counts = level_pairs[level_pairs["column"].isin(other_levels)].pivot(
        index="row", columns="column", values="runs"
    )
    other_counts, cross_counts = (
        counts.loc[levels, other_levels].fillna(0).to_numpy()
        for levels in (other_levels, group_levels)
    )

    group_sums = centred[group_levels].to_numpy()
    group_sizes = diagonal["runs"][group_levels].to_numpy()
    scale = diagonal["runs"][other_levels].to_numpy() ** -0.5
    gram = (
        other_counts - cross_counts.T @ (cross_counts / group_sizes[:, None])
    ) * np.outer(scale, scale)
    moments = (
        centred[other_levels].to_numpy() - cross_counts.T @ (group_sums / group_sizes)
    ) * scale
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-11
    other_ss = np.square(moments @ eigenvectors[:, is_nonzero]) @ (
        1 / eigenvalues[is_nonzero]
    )
    return (
        group_sums @ (group_sums / group_sizes) + other_ss,
        len(group_levels) + is_nonzero.sum(),
    )
