"""Physical and equipment models fitted to the archived runs.

Spark reduces the readings to sums or bounded-size tiles. Only those are passed to numpy.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boretrace.functions.readings import CONTACT_THRESHOLD_N, SETPOINT_N
from boretrace.operators.skew import (
    with_overlapping_blocks,
    detect_oversized_groups,
    salt_for_position,
    compute_partition_count,
    with_window_columns,
)
from boretrace.plans.drilling import with_phases
from boretrace.sources.schemas import RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir

# Cooling: the time constant search range, and the sample points on that range mapped to [-1, 1].
MIN_TAU_S = 0.5
MAX_TAU_S = 200.0
_TAU_NODES = chebyshev.chebpts1(56)
_TAU_GRID = np.linspace(-1, 1, 513)
_BISECTION_STEPS = 36

# Layers: the minimum layer length, and the squared-error tolerance within which two splits tie.
MIN_LAYER_READINGS = 3
TIE_TOLERANCE = 1e-9
_GAIN_DIGITS = 12
_TILE_FAN_OUT = 16

# Controller: the candidate control laws, the minimum number of feed changes per fit, the holdout
# ratio (1 in N), and the minimum holdout R-squared for a law to count as identified.
CONTROL_LAWS = ("P", "I", "PI", "PD", "PID")
MIN_FEED_STEPS = 30
HOLDOUT_MODULUS = 4
MIN_R_SQUARED = 0.8
_CONTROLLER_FIT_SCHEMA = (
    "law string, kp double, ki double, kd double, delay_readings int, delay_s double,"
    " steps long, r_squared double, held_out_r_squared double, rmse_mm_s double"
)


def cooling_curve_fit(
    spark: SparkSession, data_dir: str, least_points: int = 8, least_peak_c: float = 2.0
) -> DataFrame:
    """Fit each run's cooling curve to estimate the time constant that sets the pause between holes.

    The specimen's temperature above ambient, ``y``, is fitted from its first peak onward with
    ``amplitude_c * exp(-x / tau_s)``. For a given time constant the optimal amplitude is ``A / B``
    and reduces the squared error by ``A^2 / B``, with ``A = sum(y * exp(-x / tau))`` and
    ``B = sum(exp(-2 * x / tau))``. Both sums are smooth in ``log(tau)``, so interpolating from a
    few dozen Chebyshev nodes is accurate to rounding error. Spark aggregates the sums at the nodes,
    so the optimizer needs no raw readings. More data increases the task count, not the task size.
    """
    ensure_checkpoint_dir(spark)
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    x = F.col("x")
    y = F.col("y")
    sort_key = F.struct("t_s", "row_no")
    readings = (
        samples.select(
            "run_id", "row_no", "t_s", (F.col("temp1_c") - F.col("temp2_c")).alias("y")
        )
        .where(y.isNotNull() & ~F.isnan(y))
        .withColumn("salt", salt_for_position("row_no"))
    )
    peaks = readings.groupBy("run_id").agg(
        F.max(y).alias("peak_c"),
        F.min_by(sort_key, F.struct(-y, sort_key)).alias("peak"),
        F.explode(F.sequence(F.lit(0), F.max("salt"))).alias("salt"),
    )
    num_partitions = compute_partition_count(readings)
    salted_key = ["run_id", "salt"]
    points = (
        readings.repartition(num_partitions, *salted_key)
        .join(peaks.hint("shuffle_hash"), salted_key)
        .where((F.col("peak_c") >= least_peak_c) & (sort_key >= F.col("peak")))
        .withColumn("peak_t_s", F.col("peak.t_s"))
        .dropDuplicates([*salted_key, "row_no"])
        .select(
            "run_id",
            "salt",
            "peak_t_s",
            (F.col("t_s") - F.col("peak_t_s")).alias("x"),
            y,
        )
        .checkpoint()
        .repartition(num_partitions, *salted_key)
    )

    @F.pandas_udf("amplitude_c double, tau_s double")
    def fit_exponential_decay(
        a_at_nodes: pd.Series, b_at_nodes: pd.Series
    ) -> pd.DataFrame:
        # Grid search per run, then refine by bisection on the derivative of A^2 / B.
        degree = len(_TAU_NODES) - 1
        a = chebyshev.chebfit(
            _TAU_NODES, np.stack(a_at_nodes.to_list(), axis=1), degree
        )
        b = chebyshev.chebfit(
            _TAU_NODES, np.stack(b_at_nodes.to_list(), axis=1), degree
        )
        grid_basis = chebyshev.chebvander(_TAU_GRID, degree)
        best = np.argmax((grid_basis @ a) ** 2 / (grid_basis @ b), axis=0)
        low = _TAU_GRID.take(best - 1, mode="clip")
        high = _TAU_GRID.take(best + 1, mode="clip")
        series = (a, b, chebyshev.chebder(a), chebyshev.chebder(b))
        for _ in range(_BISECTION_STEPS):
            u = (low + high) / 2
            a_val, b_val, a_slope, b_slope = (
                chebyshev.chebval(u, c, tensor=False) for c in series
            )
            is_increasing = a_val * (2 * a_slope * b_val - a_val * b_slope) > 0
            low = np.where(is_increasing, u, low)
            high = np.where(is_increasing, high, u)
        return pd.DataFrame({"amplitude_c": a_val / b_val, "tau_s": _time_constant(u)})

    decay = F.exp(-x / F.col("tau_s"))
    fits = (
        points.withColumn(
            "tau_s", F.explode(F.lit(_time_constant(_TAU_NODES).tolist()))
        )
        .groupBy(*salted_key, "tau_s")
        .agg(F.sum(y * decay).alias("a"), F.sum(decay * decay).alias("b"))
        .repartition(num_partitions, "run_id")
        .groupBy("run_id", "tau_s")
        .agg(
            F.sum("a").alias("a"),
            F.sum("b").alias("b"),
            F.max("salt").alias("last_salt"),
        )
        .groupBy("run_id", "last_salt")
        .agg(F.sort_array(F.collect_list(F.struct("tau_s", "a", "b"))).alias("sums"))
        .withColumn("fit", fit_exponential_decay("sums.a", "sums.b"))
        .select(
            "run_id",
            F.explode(F.sequence(F.lit(0), "last_salt")).alias("salt"),
            "fit.*",
        )
    )
    residual = y - F.col("amplitude_c") * decay
    return (
        points.join(fits.hint("shuffle_hash"), salted_key)
        .groupBy("run_id", "peak_t_s", "amplitude_c", "tau_s")
        .agg(
            F.count("*").alias("points"),
            F.sqrt(F.avg(residual * residual)).alias("rmse_c"),
        )
        .where(F.col("points") >= least_points)
        .select("run_id", "points", "peak_t_s", "amplitude_c", "tau_s", "rmse_c")
    )


def _time_constant(u: np.ndarray) -> np.ndarray:
    """Map [-1, 1] onto the allowed time constant range on a log scale."""
    return MIN_TAU_S * (MAX_TAU_S / MIN_TAU_S) ** ((u + 1) / 2)


def rig_gain_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rig's force measurement gain, controlling for drilling conditions.

    The log of an unregulated run's peak force is modelled as a condition effect (specimen, drill
    and feed rate) plus a rig effect. It is fitted by least squares with an L2 penalty on the rig
    effects, which makes the product of the gains 1. Runs are aggregated to weighted means per rig
    and condition. The penalty is one pseudo-observation per rig, with label 0 and a null condition,
    whose prediction is the rig's effect. The normal equations are solved exactly, which MLlib
    supports for at most 4,096 features (rigs plus conditions).
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    peaks = (
        samples.where((F.col("force_n") > CONTACT_THRESHOLD_N) & ~F.isnan("force_n"))
        .groupBy("run_id")
        .agg(F.log(F.max("force_n")).alias("log_peak"))
    )
    factors = ["specimen", "drill_mm", "set_feed_mm_s"]
    is_penalty = F.grouping("condition") == 1
    observations = (
        runs.where(F.col("layout") == "L5")
        .dropna(subset=factors)
        .withColumn("condition", F.to_json(F.struct(*factors)))
        .join(peaks, "run_id")
        .groupingSets([["rig_id", "condition"], ["rig_id"]], "rig_id", "condition")
        .agg(
            F.count("*").alias("run_count"),
            F.when(is_penalty, 0.0).otherwise(F.avg("log_peak")).alias("label"),
            F.when(is_penalty, 1).otherwise(F.count("*")).alias("weight"),
        )
        .checkpoint()
    )
    rigs = observations.where(F.col("condition").isNull())
    if observations.isEmpty():
        return rigs.select("rig_id", "run_count", F.lit(1.0).alias("gain"))

    indices = ["rig_no", "condition_no"]
    dummies = ["rig_dummies", "condition_dummies"]
    stages = [
        # A null condition gets the extra last index, which the encoder maps to an all-zero vector.
        StringIndexer(
            inputCols=["rig_id", "condition"], outputCols=indices, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=indices, outputCols=dummies),
        VectorAssembler(inputCols=dummies, outputCol="features"),
        LinearRegression(weightCol="weight", fitIntercept=False, solver="normal"),
    ]
    effects = Pipeline(stages=stages).fit(observations).transform(rigs)
    return effects.select("rig_id", "run_count", F.exp("prediction").alias("gain"))


def layer_boundaries(
    spark: SparkSession, data_dir: str, tile_places: int = 1_024
) -> DataFrame:
    """Detect the layer boundaries of each three-layer run from the controller's feed rate.

    The in-hole feed rates are split into the three segments with the lowest total squared error.
    Ties are broken by the shortest first layer, then the shortest second. Splitting centred values
    after positions ``i`` and ``j`` reduces their squared error by the gain

        S(i)^2 / i + (S(j) - S(i))^2 / (j - i) + S(j)^2 / (n - j)

    where ``S`` is their prefix sum. The search is exact. Positions are grouped into tiles, and a
    typical run fits in one tile. For longer runs, branch and bound over successively narrower
    tiles first prunes the regions that cannot contain the maximum gain.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])

    feed = F.col("feed_mm_s")
    position = F.col("place")
    size = F.col("size")
    layered_runs = runs.where(F.col("drill_mode") == "force_three_layers")
    feed_rates = (
        with_phases(samples.join(layered_runs, "run_id", "left_semi"), oversized_runs)
        .where(F.col("in_hole") & feed.isNotNull())
        .select("run_id", "row_no", "t_s", feed)
    )
    numbered = with_window_columns(
        feed_rates,
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={"size": F.count("*"), "mean": F.avg(feed)},
        running_sum={"place": F.lit(1)},
    )
    centred = feed - F.col("mean")
    prefix_sums = with_window_columns(
        numbered.where(size >= 3 * MIN_LAYER_READINGS),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={"all_energy": F.sum(centred * centred)},
        running_sum={"prefix": centred, "energy": centred * centred},
    ).checkpoint()
    candidates = prefix_sums.where(
        position.between(MIN_LAYER_READINGS, size - MIN_LAYER_READINGS)
    )

    # A region is a pair of tiles, one per split point. Start with one region covering the run.
    regions = candidates.select("run_id", "size", "all_energy").distinct()
    regions = regions.withColumns({"tile_i": F.lit(0), "tile_j": F.lit(0)})
    width = tile_places
    max_run_size = candidates.agg(F.max(size)).first()[0] or 0
    while width < max_run_size:
        width *= _TILE_FAN_OUT
    while width > tile_places:
        width //= _TILE_FAN_OUT
        regions = _split_and_prune_regions(regions, candidates, width)
    splits = _find_best_splits(regions, candidates, tile_places)

    layer = (
        F.when(position <= F.col("cuts.i"), 1)
        .when(position <= F.col("cuts.j"), 2)
        .otherwise(3)
    )
    tile_ids = F.explode(F.sequence(F.lit(0), F.floor(size / tile_places))).alias(
        "tile"
    )
    return (
        prefix_sums.withColumn("tile", F.floor(position / tile_places))
        .join(
            splits.select("run_id", tile_ids, "cuts").hint("shuffle_hash"),
            ["run_id", "tile"],
        )
        .groupBy("run_id", layer.alias("layer"))
        .agg(
            F.count("*").alias("readings"),
            F.min_by("t_s", position).alias("start_t_s"),
            F.max_by("t_s", position).alias("end_t_s"),
            F.avg(feed).alias("mean_feed_mm_s"),
        )
    )


def _gain(i, sum_i, j, sum_j, size):
    """Compute the gain from splitting at ``i`` and ``j``. Accepts numpy arrays or Spark columns."""
    return sum_i**2 / i + (sum_j - sum_i) ** 2 / (j - i) + sum_j**2 / (size - j)


def _split_and_prune_regions(
    regions: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Subdivide regions to ``width`` positions per side and prune those that cannot be optimal."""
    tile_stats = F.struct(
        F.min("place").alias("start"),
        F.max("place").alias("stop"),
        F.min_by("prefix", "place").alias("at_start"),
        F.min("prefix").alias("low"),
        F.max("prefix").alias("high"),
        F.min("energy").alias("energy_at_start"),
        F.max("energy").alias("energy_at_stop"),
    )
    tiles = candidates.groupBy("run_id", F.floor(F.col("place") / width)).agg(
        tile_stats
    )
    subregions = regions
    for axis in ("i", "j"):
        tile = f"tile_{axis}"
        first = F.col(f"tile_{axis}") * _TILE_FAN_OUT
        subregions = subregions.withColumn(
            tile, F.explode(F.sequence(first, first + _TILE_FAN_OUT - 1))
        )
        subregions = subregions.join(tiles.toDF("run_id", tile, axis), ["run_id", tile])

    def bound_layer_gain(
        low: Column, high: Column, min_length: Column, energy: Column
    ) -> Column:
        # A layer's gain is bounded by both max |sum|^2 / min length and its sum of squares.
        max_abs_sum = F.greatest(F.abs(low), F.abs(high))
        return F.least(
            max_abs_sum**2 / F.greatest(min_length, F.lit(MIN_LAYER_READINGS)), energy
        )

    i, j, size = F.col("i"), F.col("j"), F.col("size")
    middle_energy = j["energy_at_stop"] - i["energy_at_start"]
    last_energy = F.col("all_energy") - j["energy_at_start"]
    middle_low = j["low"] - i["high"]
    middle_high = j["high"] - i["low"]
    upper_bound = (
        bound_layer_gain(i["low"], i["high"], i["start"], i["energy_at_stop"])
        + bound_layer_gain(
            middle_low, middle_high, j["start"] - i["stop"], middle_energy
        )
        + bound_layer_gain(j["low"], j["high"], size - j["stop"], last_energy)
    )
    corner_gain = _gain(i["start"], i["at_start"], j["start"], j["at_start"], size)
    is_valid_corner = j["start"] - i["start"] >= MIN_LAYER_READINGS
    lower_bound = F.when(is_valid_corner, F.round(corner_gain, _GAIN_DIGITS))
    scored_regions = (
        subregions.where(F.col("tile_i") <= F.col("tile_j"))
        .select(
            *regions.columns,
            "i.start",
            lower_bound.alias("gain"),
            upper_bound.alias("ceiling"),
        )
        .checkpoint()
    )

    best_per_run = scored_regions.groupBy("run_id").agg(
        F.coalesce(F.max("gain"), F.lit(-1.0)).alias("best"),
        F.max_by("start", F.struct("gain", -F.col("start"))).alias("best_start"),
    )
    is_dominated = (
        F.col("ceiling") * (1 + TIE_TOLERANCE) < F.col("best") - TIE_TOLERANCE
    )
    cannot_improve = F.round("ceiling", _GAIN_DIGITS) <= F.col("best")
    return (
        scored_regions.join(best_per_run.hint("rebalance"), "run_id")
        .where(
            ~is_dominated & ~(cannot_improve & (F.col("start") > F.col("best_start")))
        )
        .select(regions.columns)
    )


def _find_best_splits(
    regions: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Search the remaining regions exhaustively; return each run's ``size`` and best ``cuts``."""

    def search_region(start_i, sums_i, start_j, sums_j, size) -> list[dict]:
        # Return splits within tolerance of the region's best gain that improve on all earlier ones.
        i = (start_i + np.arange(len(sums_i)))[:, None]
        j = (start_j + np.arange(len(sums_j)))[None, :]
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = _gain(i, sums_i[:, None], j, sums_j[None, :], size)
        is_valid = j - i >= MIN_LAYER_READINGS
        best_gain = gains.max(where=is_valid, initial=-np.inf)
        rows, columns = np.nonzero(is_valid & (gains >= best_gain - TIE_TOLERANCE))
        running_max = np.maximum.accumulate(gains[rows, columns].round(_GAIN_DIGITS))
        return [
            {"i": start_i + rows[index], "j": start_j + columns[index], "gain": gain}
            for gain, index in zip(*np.unique(running_max, return_index=True))
        ]

    @F.pandas_udf("array<struct<i: long, j: long, gain: double>>")
    def search_regions_udf(
        i: pd.DataFrame, j: pd.DataFrame, size: pd.Series
    ) -> pd.Series:
        return pd.Series(
            map(search_region, i["start"], i["sums"], j["start"], j["sums"], size)
        )

    prefix_sums = F.sort_array(F.collect_list(F.struct("place", "prefix")))["prefix"]
    tiles = candidates.groupBy("run_id", F.floor(F.col("place") / width)).agg(
        F.struct(F.min("place").alias("start"), prefix_sums.alias("sums"))
    )
    num_partitions = int(
        candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        regions.join(tiles.toDF("run_id", "tile_i", "i"), ["run_id", "tile_i"])
        .join(tiles.toDF("run_id", "tile_j", "j"), ["run_id", "tile_j"])
        # These rows are small but CPU-heavy. Repartition so AQE does not coalesce the partitions.
        .repartition(num_partitions, "run_id", "tile_i", "tile_j")
        .select("run_id", "size", F.inline(search_regions_udf("i", "j", "size")))
        # This window only sees the top splits from the few unpruned regions.
        .withColumn("best", F.max("gain").over(Window.partitionBy("run_id")))
        .where(F.col("gain") >= F.col("best") - TIE_TOLERANCE)
        .groupBy("run_id", "size")
        .agg(F.min(F.struct("i", "j")).alias("cuts"))
    )


def controller_identification(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("specimen", "drill_mode"),
    longest_delay: int = 15,
    setpoint_n: float = SETPOINT_N,
) -> DataFrame:
    """Identify the force controller's control law, gains and delay from the regulated runs.

    A PID controller with delay ``d`` sets ``feed(t) = kp * e + ki * integral(e) + kd * de/dt``
    from the force error ``e`` at ``t - d``. Differencing consecutive feed rates cancels the
    integral's unknown initial value, leaving a linear regression for each delay of up to
    ``longest_delay`` readings. Spark aggregates the normal equations over all runs, so the solver
    only needs those sums.

    The law and delay with the lowest BIC are selected per group. Gains convert newtons below the
    setpoint to mm/s of feed, and are 0 for terms not in the law. ``r_squared`` measures the fit to
    the feed changes in the training set, and ``held_out_r_squared`` to those in the holdout set.

    Returns one row per group of regulated runs, plus an ``is_pooled`` row fitted to all of them.
    A law counts as ``identified`` only if its ``status`` is not ``too_few_steps``, ``poor_fit``
    (force alone does not explain the feed) or ``delay_on_bound`` (increase ``longest_delay``).
    """
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])
    window_kwargs = {
        "partition_by": ["run_id"],
        "order_by": ["row_no"],
        "split": oversized_runs,
    }

    # Compute the P, I and D terms at each force reading, and their lagged values for each delay.
    regulated = samples.join(runs.where(F.col("layout") == "L6"), "run_id", "left_semi")
    readings = (
        with_phases(regulated, oversized_runs)
        .where(F.col("in_hole") & F.col("force_n").isNotNull())
        .select("run_id", "row_no", "t_s", "force_n", "feed_mm_s")
    )
    error = setpoint_n - F.col("force_n")
    dt_s = F.col("t_s") - F.col("t_before")
    readings = with_window_columns(
        readings, **window_kwargs, lag={"t_before": F.col("t_s"), "error_before": error}
    )
    readings = with_window_columns(
        readings, **window_kwargs, running_sum={"I": error * dt_s}
    )
    slope = F.when(dt_s > 0, (error - F.col("error_before")) / dt_s)
    states = readings.withColumn(
        "state", F.struct("t_s", error.alias("P"), "I", slope.alias("D"))
    )
    block_window = Window.partitionBy("run_id", "block").orderBy("row_no")
    lagged_states = F.array(
        *[
            F.lag("state", delay).over(block_window)
            for delay in range(longest_delay + 1)
        ]
    )
    updates = (
        with_overlapping_blocks(states, **window_kwargs, reach=longest_delay)
        .withColumn("past", lagged_states)
        .where(~F.col("is_copy") & F.col("feed_mm_s").isNotNull())
    )
    updates = with_window_columns(
        updates,
        **window_kwargs,
        lag={"feed_before": F.col("feed_mm_s"), "past_before": F.col("past")},
    )

    def is_in_linear_range(state: Column) -> Column:
        # Exclude entry and exit transients and glitches, which do not reflect the linear law.
        return (F.abs(state["P"]) < setpoint_n / 2) & state["D"].isNotNull()

    def diff_states(current: Column, previous: Column) -> Column:
        deltas = [(current[term] - previous[term]).alias(term) for term in "PID"]
        return F.struct(*deltas, (F.col("t_s") - current["t_s"]).alias("delay_s"))

    # One observation per feed change ``y`` and delay. An unchanged feed rate indicates saturation.
    per_delay = F.posexplode(F.zip_with("past", "past_before", diff_states))
    term_pairs = combinations_with_replacement("PIDy", 2)
    run_sums = (
        updates.withColumn("y", F.col("feed_mm_s") - F.col("feed_before"))
        .where(
            (F.col("y") != 0)
            & F.forall(F.concat("past", "past_before"), is_in_linear_range)
        )
        .withColumn(
            "is_held_out", F.pmod(F.xxhash64("run_id", "row_no"), HOLDOUT_MODULUS) == 0
        )
        .select("run_id", "is_held_out", "y", per_delay.alias("delay_readings", "step"))
        .select("run_id", "is_held_out", "y", "delay_readings", "step.*")
        .groupBy("run_id", "is_held_out", "delay_readings")
        .agg(
            F.count("*").alias("steps"),
            F.sum("delay_s").alias("delay_s"),
            *[F.sum(F.col(a) * F.col(b)).alias(a + b) for a, b in term_pairs],
        )
    )
    keys = [*by, "is_pooled"]
    sum_columns = run_sums.columns[3:]
    run_groups = (
        runs.where(F.col("layout") == "L6")
        .withColumn("is_pooled", F.explode(F.lit([False, True])))
        .withColumns({name: F.when(~F.col("is_pooled"), F.col(name)) for name in by})
    )
    equations = (
        run_groups.select("run_id", *keys)
        .join(run_sums, "run_id", "left")
        .groupBy(*keys, "is_held_out", "delay_readings")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )

    def select_best_model(group: pa.Table) -> pa.Table:
        sums = {
            (row["is_held_out"], row["delay_readings"]): row
            for row in group.to_pylist()
        }
        best = {"steps": sums.get((False, 0), {"steps": 0})["steps"]}
        if best["steps"] >= MIN_FEED_STEPS and (True, 0) in sums:
            fits = [
                _fit_control_law(sums[False, delay], sums[True, delay], law)
                for delay in range(longest_delay + 1)
                for law in CONTROL_LAWS
            ]
            _, best = min(fits, key=lambda fit: fit[0])
        return pa.Table.from_pylist(
            [group.select(keys).to_pylist()[0] | best], arrow_schema
        )

    schema = StructType.fromDDL(
        f"{equations.select(keys).schema.toDDL()}, {_CONTROLLER_FIT_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    status = (
        F.when(F.col("law").isNull(), "too_few_steps")
        .when(F.col("held_out_r_squared") < MIN_R_SQUARED, "poor_fit")
        .when(F.col("delay_readings") == longest_delay, "delay_on_bound")
        .otherwise("identified")
    )
    return (
        equations.groupBy(keys)
        .applyInArrow(select_best_model, schema)
        .withColumns({"status": status, "identified": status == "identified"})
    )


def _fit_control_law(
    train_sums: dict, holdout_sums: dict, law: str
) -> tuple[tuple, dict]:
    """Solve the normal equations for one control law and delay.

    Returns a ``(bic, delay)`` sort key, where lower is better, and the result row.
    """

    def build_normal_equations(sums: dict) -> tuple[np.ndarray, np.ndarray]:
        gram = np.array([[sums.get(a + b, sums.get(b + a)) for b in law] for a in law])
        return gram, np.array([sums[f"{term}y"] for term in law])

    def compute_rss(sums: dict) -> float:
        gram, moments = build_normal_equations(sums)
        # Clamp the residual sum of squares so rounding error cannot break ties among perfect fits.
        return max(
            sums["yy"] - 2 * moments @ gains + gains @ gram @ gains, sums["yy"] * 1e-12
        )

    gains = np.linalg.lstsq(*build_normal_equations(train_sums))[0]
    rss = compute_rss(train_sums)
    steps = train_sums["steps"]
    bic = steps * np.log(rss / steps) + len(law) * np.log(steps)
    return (bic, train_sums["delay_readings"]), {
        "law": law,
        **{f"k{term.lower()}": dict(zip(law, gains)).get(term, 0.0) for term in "PID"},
        "delay_readings": train_sums["delay_readings"],
        "delay_s": train_sums["delay_s"] / steps,
        "steps": steps,
        "r_squared": 1 - rss / train_sums["yy"],
        "held_out_r_squared": 1 - compute_rss(holdout_sums) / holdout_sums["yy"],
        "rmse_mm_s": np.sqrt(rss / steps),
    }
