"""Forecast specimen temperature from a run's history, so drilling can pause before it overheats.

Heating follows the force and cooling is proportional to the excess over ambient, both with a lag.
The upcoming change is therefore nearly linear in the recent forces and temperature deltas, with
different coefficients before contact, while drilling and in the tail.
"""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boretrace.functions.readings import CHANNELS, BREAKTHROUGH_MARKER
from boretrace.operators.search import forward_asof_lookup
from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.plans.learning import HOLDOUT_MODULUS
from boretrace.sources.schemas import RUN_SAMPLES
from boretrace.sources.storage import ensure_checkpoint_dir, new_shared_dir

UPPER_BOUND_COVERAGE = 0.95

# Lag offsets, in temperature readings. The last one is the maximum lookback.
_LAG_STEPS = (1, 2, 4)
# The cutting force threshold, then caps above which values are glitches or add no information.
_CUTTING_N = 2.0
_MOST_FORCE_N = 200.0
_MOST_FEED_MM_S = 5.0
_MOST_CUTTING_READINGS = 500
# Reweighting rows by inverse residual (IRLS) makes least squares approximate least absolute error.
_REWEIGHTINGS, _LEAST_ERROR_C = 2, 0.1
_EXAMPLES_PER_PARTITION = 200_000


def forecast_specimen_temperature(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ahead_s: float = 3.0,
) -> DataFrame:
    """Forecast the specimen's temperature three seconds ahead, with a 95% upper bound.

    Each temperature reading gets a forecast based on its run's rows up to that point. ``actual_c``
    is the first later reading at least ``ahead_s`` ahead. Every fifth run is held out. The model
    and its bound are saved together as ``model`` and reloaded for scoring. ``quality`` compares
    the holdout error with a no-change baseline. Without training examples all forecasts are null.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "temperature-forecast")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    readings = _build_reading_features(samples).checkpoint()
    is_holdout = F.col("run_id") % HOLDOUT_MODULUS == 0
    actual = F.col("actual_c")
    examples = (
        forward_asof_lookup(readings, F.col("t_s") + ahead_s, "temp1_c", "actual_c")
        .checkpoint()
        .withColumn("split", F.when(is_holdout, "test").otherwise("train"))
        .withColumn("features", array_to_vector("features"))
    )
    if model := _fit_forecast_model(examples.filter(~is_holdout & actual.isNotNull())):
        model.save(f"{output_dir}/model")
        scored = PipelineModel.load(f"{output_dir}/model").transform(examples)
    else:
        null_double = F.lit(None).cast("double")
        scored = examples.withColumns(
            {"forecast_c": null_double, "upper_c": null_double}
        )

    scored = scored.select(
        "run_id", "row_no", "split", "temp1_c", actual, "forecast_c", "upper_c"
    )
    metrics = scored.filter(is_holdout & actual.isNotNull()).agg(
        F.count_distinct("run_id").alias("test_runs"),
        F.count("*").alias("test_readings"),
        F.avg(F.abs(actual - F.col("forecast_c"))).alias("mean_error_c"),
        F.avg(F.abs(actual - F.col("temp1_c"))).alias("baseline_error_c"),
        F.avg((actual <= F.col("upper_c")).cast("int")).alias("coverage"),
    )
    metrics.write.parquet(f"{output_dir}/quality")
    return scored


def _build_reading_features(samples: DataFrame) -> DataFrame:
    """Build ``features`` for each specimen temperature from the current and earlier rows only."""
    oversized_runs = detect_oversized_groups(samples, ["run_id"])
    window_args = {
        "partition_by": ["run_id"],
        "order_by": ["row_no"],
        "split": oversized_runs,
    }

    def clip(value: Column, upper_bound: float) -> Column:
        return F.least(F.greatest(value, F.lit(0.0)), F.lit(upper_bound))

    force, temp = F.col("force_n"), F.col("temp1_c")
    history = with_window_columns(
        samples.replace(math.nan, None, CHANNELS),
        **window_args,
        drop_repeats=True,
        running_sum={
            "force_sum": clip(force, _MOST_FORCE_N),
            "forces": force.isNotNull().cast("int"),
            "cuts": (force > _CUTTING_N).cast("int"),
        },
        latest={
            "last_force_n": force,
            "last_feed_mm_s": F.col("feed_mm_s"),
            "room_c": F.col("temp2_c"),
            "phase": F.when(F.col("marker") == BREAKTHROUGH_MARKER, "tail").when(
                force > _CUTTING_N, "drilling"
            ),
        },
    )
    snapshot = F.struct(temp, "force_sum", "forces")
    readings = with_window_columns(
        history.filter(temp.isNotNull()),
        **window_args,
        before={"past": snapshot},
        reach=_LAG_STEPS[-1],
    )

    snapshots = [snapshot, *[F.get("past", step - 1) for step in _LAG_STEPS]]
    intervals = list(zip(snapshots, snapshots[1:]))
    temp_deltas = [new["temp1_c"] - old["temp1_c"] for new, old in intervals]
    mean_forces = [
        F.try_divide(new["force_sum"] - old["force_sum"], new["forces"] - old["forces"])
        for new, old in intervals
    ]
    excess_temp = temp - F.col("room_c")
    feed = F.col("last_feed_mm_s")
    progress = clip(F.col("cuts") / _MOST_CUTTING_READINGS, 1.0)
    terms = [
        F.lit(1.0),
        *temp_deltas,
        *mean_forces,
        clip(F.col("last_force_n"), _MOST_FORCE_N),
        excess_temp,
    ]
    terms += [progress, progress * excess_temp, progress * mean_forces[0]]
    terms += [
        F.when(feed.isNotNull(), mean_forces[0]),
        clip(feed, _MOST_FEED_MM_S) * mean_forces[0],
    ]
    terms_col = F.col("terms")
    zeros = F.array_repeat(F.lit(0.0), len(terms))
    terms_by_phase = [
        F.when(F.col("phase").eqNullSafe(phase), terms_col).otherwise(zeros)
        for phase in (None, "drilling", "tail")
    ]
    return readings.withColumn("terms", F.array(*map(F.zeroifnull, terms))).select(
        "run_id", "row_no", "t_s", temp, F.concat(*terms_by_phase).alias("features")
    )


def _fit_forecast_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a model that adds ``forecast_c`` and ``upper_c``, or return None for empty input.

    Each fit accumulates the normal equations in a single pass. Partitioning and sort order depend
    only on the training examples, so holdout runs cannot affect even floating-point rounding.
    """
    count = examples.count()
    if not count:
        return None
    examples = (
        examples.repartition(count // _EXAMPLES_PER_PARTITION + 1, "run_id", "row_no")
        .sortWithinPartitions("run_id", "row_no")
        .select("features", (F.col("actual_c") - F.col("temp1_c")).alias("label"))
        .checkpoint()
    )
    regression = LinearRegression(solver="normal", regParam=1e-3, weightCol="weight")
    residual = F.col("label") - F.col("prediction")
    delta_model = regression.fit(examples.withColumn("weight", F.lit(1.0)))
    for _ in range(_REWEIGHTINGS):
        weight = 1 / F.greatest(F.abs(residual), F.lit(_LEAST_ERROR_C))
        weighted = delta_model.transform(examples).withColumn("weight", weight)
        delta_model = regression.fit(weighted.drop("prediction"))

    # Rounding residuals to 0.01 degrees keeps their cardinality low enough for an exact percentile.
    margin = F.greatest(
        F.percentile(F.round(residual, 2), UPPER_BOUND_COVERAGE), F.lit(0.0)
    )
    (margin_c,) = delta_model.transform(examples).agg(margin).first()
    forecast_transformer = SQLTransformer(
        statement="SELECT *, temp1_c + prediction AS forecast_c,"
        f" temp1_c + prediction + {margin_c:.6f}D AS upper_c FROM __THIS__"
    )
    return PipelineModel([delta_model, forecast_transformer])
