"""Random forests that predict a run's labels, temperature rise or breakthrough from its curves.

Every fifth run is held out entirely, since rows within a run are correlated. Each job saves its
model under ``models``, reloads it for scoring, and writes a ``quality`` table that compares the
model with a naive baseline on the holdout runs. Without training examples no model is fitted and
all predictions are null.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import CONTACT_THRESHOLD_N, SETPOINT_N
from boretrace.operators.skew import (
    with_overlapping_blocks,
    detect_oversized_groups,
    with_window_columns,
)
from boretrace.plans.drilling import with_phases
from boretrace.sources.schemas import RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir, new_shared_dir

SEED = 7
HOLDOUT_MODULUS = 5

# Tree models need a numeric placeholder for missing features; no real value is ever this low.
MISSING_VALUE_SENTINEL = -1e6

_RUN_FOREST_PARAMS = {
    "numTrees": 40,
    "maxDepth": 6,
    "featureSubsetStrategy": "onethird",
    "seed": SEED,
}
_HOLE_SEGMENTS = 5
_LABEL_HASHES = 3
_EXAMPLES_PER_PARTITION = 50_000
# Rolling window sizes, covering about 0.1 s and 0.5 s of force readings.
_SHORT_READINGS, _LONG_READINGS = 6, 32


def classify_specimen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the specimen from a run's curves, to label runs and identify suspect labels."""
    output_dir = output_dir or new_shared_dir(spark, "specimen-model")
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    features = _feature_vector(F.concat("mechanics", "setup", "heat"))
    return _classify(
        _build_hole_features(runs, samples), "specimen", features, output_dir
    )


def classify_drill_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the drilling mode, which no logger records, to impute missing labels."""
    output_dir = output_dir or new_shared_dir(spark, "drill-mode-model")
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    features = _feature_vector(F.col("mechanics"))
    return _classify(
        _build_hole_features(runs, samples), "drill_mode", features, output_dir
    )


def _classify(
    holes: DataFrame, target: str, features: Column, output_dir: str
) -> DataFrame:
    """Fit a random forest for ``target`` and evaluate it against a majority-class baseline."""
    ensure_checkpoint_dir(holes.sparkSession)
    split = (
        F.when(F.col(target).isNull(), "unlabelled")
        .when(F.col("run_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = holes.select(
        "run_id", split.alias("split"), target, features.alias("features")
    )
    examples = examples.checkpoint()

    train = examples.filter(F.col("split") == "train")
    indexer = StringIndexer(inputCol=target, outputCol="label")
    pipeline = Pipeline(stages=[indexer, RandomForestClassifier(**_RUN_FOREST_PARAMS)])
    model, model_path = _fit_save_and_reload(pipeline, train, ["run_id"], output_dir)

    majority_label = predicted = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if model:
        fitted_indexer, forest = model.stages
        labels_by_freq = F.lit(list(fitted_indexer.labels))
        examples = forest.transform(examples)
        majority_label = labels_by_freq[0]
        predicted = labels_by_freq[F.col("prediction").cast("int")]
        confidence = F.least(F.array_max(vector_to_array("probability")), F.lit(1.0))
    scored = examples.select(
        "run_id",
        "split",
        target,
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )

    metrics = scored.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_runs"),
        F.count_if(F.col("predicted") != F.col(target)).alias("errors"),
        F.count_if(majority_label != F.col(target)).alias("baseline_errors"),
        F.lit(model_path).cast("string").alias("model_path"),
    )
    metrics.write.parquet(f"{output_dir}/quality")
    return scored


def predict_temperature_rise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the specimen's temperature rise, for holes drilled without a working probe.

    No temperature is used as a feature. The baseline predicts the mean of the training runs.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "temperature-model")
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")

    # Encode each label with several hashes so trees can distinguish even labels unseen in training.
    label_hashes = [
        F.abs(F.hash(label, F.lit(salt)) % 997).cast("double")
        for label in ("specimen", "drill_mode")
        for salt in range(_LABEL_HASHES)
    ]
    features = _feature_vector(F.concat("mechanics", "setup", F.array(*label_hashes)))
    rise = F.col("temp_rise_c")
    split = (
        F.when(rise.isNull(), "unmeasured")
        .when(F.col("run_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = (
        _build_hole_features(runs, samples)
        .select("run_id", split.alias("split"), rise, features.alias("features"))
        .checkpoint()
    )

    # Quantize labels to 1/64 degree so sums are exact and their order cannot change a tree split.
    train = examples.filter(F.col("split") == "train").withColumn(
        "label", F.rint(rise * 64) / 64
    )
    forest = RandomForestRegressor(minInstancesPerNode=3, **_RUN_FOREST_PARAMS)
    model, model_path = _fit_save_and_reload(forest, train, ["run_id"], output_dir)
    prediction = F.lit(None).cast("double")
    if model:
        examples = model.transform(examples)
        prediction = F.col("prediction")
    scored = examples.select(
        "run_id", "split", rise, prediction.alias("predicted_rise_c")
    )

    metrics = (
        scored.filter(F.col("split") == "test")
        .withColumn("baseline", train.agg(F.avg(rise)).scalar())
        .agg(
            F.count("*").alias("test_runs"),
            F.avg(F.abs(F.col("predicted_rise_c") - rise)).alias(
                "mean_absolute_error_c"
            ),
            F.avg(F.abs(F.col("baseline") - rise)).alias(
                "baseline_mean_absolute_error_c"
            ),
            F.lit(model_path).cast("string").alias("model_path"),
        )
    )
    metrics.write.parquet(f"{output_dir}/quality")
    return scored


def _build_hole_features(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the ``runs`` with a contact and end, adding ``temp_rise_c`` and three feature arrays.

    ``mechanics`` uses only times, forces, feeds and the layout. ``setup`` relates the force to the
    drill and the feed. ``heat`` is the only one that uses temperatures.
    """
    force = F.col("force_n")
    feed = F.col("feed_mm_s")
    temp = F.col("temp1_c")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])
    hole_samples = with_phases(samples, oversized_runs).filter(
        F.col("in_hole") & force.isNotNull()
    )
    readings = with_window_columns(
        hole_samples.select("run_id", "row_no", "t_s", force, feed),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=oversized_runs,
        overall={"size": F.count("*")},
        running_sum={"place": F.lit(1)},
        lag={"force_before": force, "t_before": F.col("t_s")},
    ).withColumn("part", F.floor(_HOLE_SEGMENTS * (F.col("place") - 1) / F.col("size")))

    is_loaded = force > CONTACT_THRESHOLD_N
    prev_force = F.col("force_before")
    cutting_n = F.avg(F.when(is_loaded, force))
    interval_s = F.greatest(F.col("t_s") - F.col("t_before"), F.lit(0.0))
    mechanics = {
        "drill_s": F.sum(interval_s),
        "impulse_ns": F.sum(force * interval_s),
        "cutting_n": cutting_n,
        "peak_n": F.max(force),
        "force_spread": F.stddev_pop(force) / cutting_n,
        "roughness": F.avg(F.abs(force - prev_force)) / cutting_n,
        "loaded_share": F.avg(is_loaded.cast("int")),
        "lifts": F.count_if(~is_loaded & (prev_force > CONTACT_THRESHOLD_N)),
        "near_setpoint_share": F.avg(
            (F.abs(force - SETPOINT_N) <= SETPOINT_N / 10).cast("int")
        ),
        "forward_feed_mm_s": F.avg(F.when(feed > 0, feed)),
        "feed_spread": F.try_divide(F.stddev_pop(feed), F.avg(feed)),
    }
    for part in range(_HOLE_SEGMENTS):
        for name, channel in (("force", force), ("feed", feed)):
            mean = F.avg(F.when(F.col("part") == part, channel))
            mechanics[f"{name}_in_part_{part}"] = F.try_divide(mean, F.avg(channel))
    middle_feed = mechanics[f"feed_in_part_{_HOLE_SEGMENTS // 2}"]
    mechanics["middle_over_first_feed"] = F.try_divide(
        middle_feed, mechanics["feed_in_part_0"]
    )
    run_stats = readings.groupBy("run_id").agg(
        *[mechanics[name].alias(name) for name in mechanics]
    )

    temp_rises = (
        samples.filter(temp.isNotNull() & ~F.isnan(temp))
        .groupBy("run_id")
        .agg((F.max(temp) - F.min_by(temp, "row_no")).alias("temp_rise_c"))
    )

    # Thrust scales with drill diameter and with feed raised to a power between 0.5 and 1.
    nominal_feed = F.coalesce("set_feed_mm_s", "forward_feed_mm_s")
    rise = F.col("temp_rise_c")
    thrust_per_feed = [
        F.try_divide("cutting_n", F.pow(nominal_feed, power))
        for power in (0.5, 0.75, 1)
    ]
    thrust_per_diameter = [
        F.try_divide(thrust, "drill_mm") for thrust in thrust_per_feed
    ]
    features = {
        "mechanics": F.array(*mechanics, (F.col("layout") == "L6").cast("double")),
        "setup": F.array(
            "drill_mm", nominal_feed, *thrust_per_feed, *thrust_per_diameter
        ),
        "heat": F.array(
            rise, F.try_divide(rise, "impulse_ns"), F.try_divide(rise, "drill_s")
        ),
    }
    return (
        runs.join(run_stats, "run_id")
        .join(temp_rises, "run_id", "left")
        .withColumns(features)
    )


def predict_breakthrough(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warning_s: float = 0.5,
) -> DataFrame:
    """Predict breakthrough within half a second from the history of each drilling force reading.

    Returns the holdout runs' readings from contact up to, but excluding, the end. The quality
    metric is the area under the ROC curve, with a random baseline of 0.5.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "breakthrough-model")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    oversized_runs = detect_oversized_groups(samples, ["run_id"])
    window_args = {
        "partition_by": ["run_id"],
        "order_by": ["row_no"],
        "split": oversized_runs,
    }

    force = F.col("force_n")
    t_s = F.col("t_s")
    feed = F.col("feed_mm_s")
    filled = with_window_columns(
        with_phases(samples, oversized_runs).filter(F.col("phase") != "tail"),
        **window_args,
        latest={"feed_mm_s": feed},
        lag={"t_before": F.when(force.isNotNull(), t_s)},
    )
    interval_s = F.when(
        force.isNotNull(), F.greatest(t_s - F.col("t_before"), F.lit(0.0))
    )
    history = with_window_columns(
        filled.filter(F.col("in_hole")),
        **window_args,
        overall={"end_row": F.max("row_no"), "end_t_s": F.max_by(t_s, "row_no")},
        running_max={"peak_n": force},
        running_sum={
            "readings": force.isNotNull().cast("int"),
            "force_sum": force,
            "loaded_s": F.when(force > CONTACT_THRESHOLD_N, interval_s),
            "impulse_ns": force * interval_s,
            "depth_mm": feed * interval_s,
        },
    )
    readings = history.filter(force.isNotNull() & (F.col("row_no") < F.col("end_row")))

    block_window = Window.partitionBy("run_id", "block").orderBy("row_no")
    short_mean, long_mean = (
        (F.col("force_sum") - F.lag("force_sum", window_size).over(block_window))
        / window_size
        for window_size in (_SHORT_READINGS, _LONG_READINGS)
    )
    mean_n = F.col("force_sum") / F.col("readings")
    features = F.array(
        t_s - F.col("contact_t_s"),
        force / F.col("peak_n"),
        F.try_divide(force, mean_n),
        F.try_divide(short_mean, long_mean),
        F.try_divide(long_mean, mean_n),
        mean_n,
        F.try_divide(feed * F.col("loaded_s"), "depth_mm"),
        "loaded_s",
        "impulse_ns",
        "depth_mm",
        feed,
    )
    reading_features = (
        with_overlapping_blocks(readings, **window_args, reach=_LONG_READINGS)
        .withColumn("features", features.cast("array<float>"))
        .filter(~F.col("is_copy"))
        .withColumn("imminent", F.col("end_t_s") - t_s <= warning_s)
        .select("run_id", "row_no", "imminent", "features")
    )
    examples_dir = new_shared_dir(spark, "breakthrough-examples")
    reading_features.write.parquet(examples_dir)
    examples = spark.read.parquet(examples_dir).withColumns(
        {
            "features": _feature_vector(F.col("features")),
            "label": F.col("imminent").cast("double"),
        }
    )

    is_holdout = F.col("run_id") % HOLDOUT_MODULUS == 0
    train = examples.filter(~is_holdout)
    test = examples.filter(is_holdout)
    forest = RandomForestClassifier(
        numTrees=10, maxDepth=5, featureSubsetStrategy="0.5", seed=SEED
    )
    model, model_path = _fit_save_and_reload(
        forest, train, ["run_id", "row_no"], output_dir
    )
    score = F.lit(None).cast("double")
    if model:
        test = model.transform(test)
        score = 1 - vector_to_array("probability")[0]
    scored = test.select(
        "run_id", "row_no", "imminent", "label", score.alias("score")
    ).checkpoint()

    auc = None
    if model and not scored.isEmpty():
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored)
    metrics = scored.agg(
        F.count_distinct("run_id").alias("test_runs"),
        F.count("*").alias("test_readings"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.lit(model_path).cast("string").alias("model_path"),
    )
    metrics.write.parquet(f"{output_dir}/quality")
    return scored.drop("label")


def _feature_vector(features: Column) -> Column:
    """Convert a feature array to a vector, filling null and NaN with ``MISSING_VALUE_SENTINEL``."""
    filled = F.transform(
        features,
        lambda x: F.coalesce(F.nanvl(x, F.lit(None)), F.lit(MISSING_VALUE_SENTINEL)),
    )
    return array_to_vector(filled)


def _fit_save_and_reload(
    estimator: Estimator, examples: DataFrame, identity: Sequence[str], output_dir: str
) -> tuple[Model, str] | tuple[None, None]:
    """Fit, save and reload a model. Return it with its path, or ``(None, None)`` for empty input.

    Random forests sample by row position, so the examples are partitioned and sorted
    deterministically by the ``identity`` columns. Identical examples then produce identical
    models, regardless of the rest of the input.
    """
    count = examples.count()
    if not count:
        return None, None
    num_partitions = count // _EXAMPLES_PER_PARTITION + 1
    repartitioned = examples.repartition(
        num_partitions, *identity
    ).sortWithinPartitions(*identity)
    model = estimator.fit(repartitioned.checkpoint())
    model_path = f"{output_dir}/models/{model.uid}"
    model.save(model_path)
    return type(model).load(model_path), model_path
