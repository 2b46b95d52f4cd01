"""Compare runs by curve shape: nearest neighbours, clustering, anomaly scores and time warping.

Curves differ in length, so most of these jobs work on *profiles*: the means of a fixed number of
equal-length blocks of a curve (piecewise aggregate approximation).
"""

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boretrace.functions.readings import LABEL_COLUMNS
from boretrace.operators.skew import detect_oversized_groups, with_window_columns
from boretrace.plans.drilling import with_phases
from boretrace.plans.studies import MAD_PER_SIGMA, robust_scores
from boretrace.sources.schemas import RUN_SAMPLES, RUNS
from boretrace.sources.storage import ensure_checkpoint_dir, new_shared_dir

FORCE_BLOCKS = 16
TEMPERATURE_BLOCKS = 8
READINGS_PER_WARP_POINT = 16

# k-d tree settings: branching factor, initial leaf occupancy and queries per leaf search task.
_BITS_PER_LEVEL = 3
_FAN_OUT = 2**_BITS_PER_LEVEL
_LEAF_FILL_FACTOR = 0.7
_QUERIES_PER_TASK = 2_048

# Lower bound on the normalisation scale, to avoid amplifying noise in nearly flat curves.
_MIN_AMPLITUDE = 1.0
# Normalised values are of order 1. Floor the MAD so tiny deviations do not score as anomalies.
_MIN_MAD = 0.01


def _build_profiles(
    rows: DataFrame, channel: str, num_blocks: int, long_runs: Column | None
) -> DataFrame:
    """Build a ``profile``, in file order, for each run with at least ``num_blocks`` channel values."""
    numbered = with_window_columns(
        rows.select("run_id", "row_no", channel).dropna(subset=channel),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=long_runs,
        drop_repeats=True,
        overall={"size": F.count("*")},
        running_sum={"place": F.lit(1)},
    )
    block_means = [
        F.avg(F.when(F.col("block") == index, F.col(channel)))
        for index in range(num_blocks)
    ]
    return (
        numbered.where(F.col("size") >= num_blocks)
        .withColumn("block", F.floor(num_blocks * (F.col("place") - 1) / F.col("size")))
        .groupBy("run_id")
        .agg(F.array(*block_means).alias("profile"))
    )


def similar_runs(
    spark: SparkSession,
    data_dir: str,
    count: int = 5,
    leaf_rows: int = 2_048,
    reach: float = 0.5,
) -> DataFrame:
    """Find each run's nearest neighbours in the archive by force profile (five by default).

    A distributed k-d tree partitions the profiles into leaves of at most ``leaf_rows``. Each run
    first searches its own leaf to get a search radius, then only the leaves whose bounding box
    intersects that radius.

    ``reach`` is the fraction of the radius to search, regardless of archive size. At 1 the result
    is exact, with ties broken by the smaller ID, but increasingly many leaves are scanned for very
    few extra neighbours. The default gives about 98% recall. Reported distances are always exact.
    """
    ensure_checkpoint_dir(spark)
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    long_runs = detect_oversized_groups(samples, ["run_id"])
    in_hole_samples = with_phases(samples, long_runs).where(F.col("in_hole"))
    profiles = _build_profiles(
        in_hole_samples, "force_n", FORCE_BLOCKS, long_runs
    ).checkpoint()

    # Only the first count + 1 duplicates of a profile can be returned as neighbours, so only those
    # are indexed in the tree. The rest are used as queries only.
    duplicate_window = Window.partitionBy("profile").orderBy("run_id")
    indexed_runs = (
        profiles.withColumn("copy_no", F.row_number().over(duplicate_window))
        .where(F.col("copy_no") <= count + 1)
        .select("run_id", "copy_no")
    )
    # The DCT preserves distances but concentrates the variance of smooth curves in a few
    # dimensions, which tightens the bounding boxes.
    vectors = profiles.withColumn("vector", array_to_vector("profile"))
    dct_vectors = DCT(inputCol="vector", outputCol="rotated").transform(vectors)
    points = dct_vectors.join(indexed_runs, "run_id", "left").select(
        "run_id",
        "profile",
        vector_to_array("rotated").alias("spot"),
        F.col("copy_no").isNotNull().alias("is_member"),
        F.lit(0).cast("long").alias("node"),
    )
    points, depth = _build_kd_tree(points, max(leaf_rows, count + 1))
    indexed_points = points.where(F.col("is_member"))

    distance_window = Window.partitionBy("run_id").orderBy(
        "distance", "neighbour_run_id"
    )
    candidates = _search_leaves(points, indexed_points, count)
    if depth:
        candidates = candidates.checkpoint()
        radii = (
            candidates.withColumn("place", F.row_number().over(distance_window))
            .where(F.col("place") == count)
            .select("run_id", (F.col("distance") * reach).alias("radius"))
        )
        queries = points.join(radii, "run_id", "left").fillna(math.inf, ["radius"])
        leaf_queries = _find_leaves_within_radius(
            queries, indexed_points, depth
        ).checkpoint()
        candidates = candidates.unionByName(
            _search_leaves(leaf_queries, indexed_points, count)
        )
    return (
        candidates.withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= count)
        .select("run_id", "place", "neighbour_run_id", "distance")
    )


def _build_kd_tree(points: DataFrame, leaf_rows: int) -> tuple[DataFrame, int]:
    """Build a k-d tree by splitting oversized nodes at quantiles of their highest-variance axis.

    Return the points, with the path to their leaf encoded in ``node``, and the tree depth.
    """
    axes = [F.col("spot")[axis] for axis in range(FORCE_BLOCKS)]
    variances = F.array(
        *[F.when(F.min(axis) < F.max(axis), F.var_pop(axis)) for axis in axes]
    )
    split_axis = F.array_position(variances, F.array_max(variances)).cast("int")
    leaves_needed = F.ceil(F.count("*") / (leaf_rows * _LEAF_FILL_FACTOR))
    num_children = F.least(F.greatest(leaves_needed, F.lit(3)), F.lit(_FAN_OUT))

    value = F.element_at("spot", F.col("axis"))
    thresholds = F.col("cuts")
    quantiles = [i / _FAN_OUT for i in range(1, _FAN_OUT)]
    # A value equal to several thresholds goes to the middle bucket, so ties cannot stall splitting.
    num_below = F.size(F.filter(thresholds, lambda threshold: threshold < value))
    num_at_or_below = F.size(F.filter(thresholds, lambda threshold: threshold <= value))
    child_index = F.floor(
        F.floor((num_below + num_at_or_below) / 2) * F.col("parts") / _FAN_OUT
    )

    depth = 0
    while True:
        points = points.checkpoint()
        indexed_points = points.where(F.col("is_member"))
        oversized_nodes = (
            indexed_points.groupBy("node")
            .agg(
                F.count("*").alias("size"),
                split_axis.alias("axis"),
                num_children.alias("parts"),
            )
            .where(F.col("size") > leaf_rows)
        )
        if oversized_nodes.isEmpty():
            return points, depth
        # Near the root a few nodes hold all rows. AQE can split these skewed joins if the small
        # side has its own stage and the next step does not group by the join key.
        splits = (
            indexed_points.join(oversized_nodes.hint("rebalance"), "node")
            .groupBy(F.struct("node", "axis", "parts").alias("split"))
            .agg(F.percentile_approx(value, quantiles, 200).alias("cuts"))
            .select("split.*", "cuts")
        )
        points = (
            points.join(splits, "node", "left")
            .withColumn(
                "node", F.col("node") * _FAN_OUT + F.coalesce(child_index, F.lit(0))
            )
            .select(points.columns)
        )
        depth += 1


def _find_leaves_within_radius(
    queries: DataFrame, indexed_points: DataFrame, depth: int
) -> DataFrame:
    """Return one row per query and leaf whose bounding box intersects the query's radius.

    The tree is traversed level by level. The query's own leaf is excluded.
    """
    axes = range(FORCE_BLOCKS)
    coords = F.col("spot")
    low = F.col("low")
    high = F.col("high")
    gaps = [
        F.greatest(low[axis] - coords[axis], coords[axis] - high[axis], F.lit(0))
        for axis in axes
    ]
    distance_to_box = F.sqrt(reduce(add, [gap**2 for gap in gaps]))
    tolerance = 1e-9

    leaf_boxes = indexed_points.groupBy("node").agg(
        F.array(*[F.min(coords[axis]) for axis in axes]).alias("low"),
        F.array(*[F.max(coords[axis]) for axis in axes]).alias("high"),
    )
    leaf_boxes = leaf_boxes.checkpoint()
    frontier = queries.withColumns(
        {"home": F.col("node"), "node": F.lit(0).cast("long")}
    )
    for levels_below in reversed(range(depth)):
        child = F.shiftright("node", _BITS_PER_LEVEL * levels_below).alias("child")
        child_boxes = leaf_boxes.groupBy(child).agg(
            F.array(*[F.min(low[axis]) for axis in axes]).alias("low"),
            F.array(*[F.max(high[axis]) for axis in axes]).alias("high"),
        )
        frontier = (
            frontier.join(
                child_boxes.withColumn("node", F.shiftright("child", _BITS_PER_LEVEL)),
                "node",
            )
            .where(distance_to_box <= F.col("radius") + tolerance)
            .select(
                "run_id",
                "profile",
                "spot",
                "radius",
                "home",
                F.col("child").alias("node"),
            )
        )
    return frontier.where(F.col("node") != F.col("home")).select(
        "run_id", "profile", "node"
    )


def _search_leaves(
    queries: DataFrame, indexed_points: DataFrame, count: int
) -> DataFrame:
    """Find each query's nearest neighbours in its target leaf, sharding hot leaves across tasks."""

    def search_leaf(query_batch: pa.Table, leaf: pa.Table) -> pa.Table:
        query_ids = query_batch["run_id"].to_numpy()
        leaf_ids = leaf["neighbour_run_id"].to_numpy()
        query_vectors, leaf_vectors = (
            profiles.combine_chunks().flatten().to_numpy().reshape(-1, FORCE_BLOCKS)
            for profiles in (query_batch["profile"], leaf["neighbour_profile"])
        )
        # Select candidates with a matrix product, keeping one extra to allow for the self-match.
        # Exact distances are computed only for those candidates.
        squared_norms = np.square(leaf_vectors).sum(axis=1)
        scores = squared_norms - 2 * query_vectors @ leaf_vectors.T
        kth = min(count, len(leaf_vectors) - 1)
        tolerance = 1e-12 * (squared_norms.max() + np.square(query_vectors).sum(axis=1))
        threshold = np.partition(scores, kth, axis=1)[:, kth] + tolerance
        query_idx, neighbour_idx = np.nonzero(scores <= threshold[:, None])
        distance = np.linalg.norm(
            query_vectors[query_idx] - leaf_vectors[neighbour_idx], axis=1
        )
        order = np.lexsort((leaf_ids[neighbour_idx], distance, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) <= count
        ]
        pairs = {
            "run_id": query_ids[query_idx[top_k]],
            "neighbour_run_id": leaf_ids[neighbour_idx[top_k]],
        }
        return pa.table({**pairs, "distance": distance[top_k]})

    num_shards = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("shards")
    shard_counts = queries.groupBy("node").agg(num_shards).hint("rebalance")
    sharded_queries = (
        queries.join(shard_counts, "node")
        .withColumn("shard", F.pmod(F.xxhash64("run_id"), F.col("shards")))
        .select("node", "shard", "run_id", "profile")
    )
    replicated_leaves = indexed_points.join(shard_counts, "node").select(
        F.col("node").alias("leaf"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
        F.col("run_id").alias("neighbour_run_id"),
        F.col("profile").alias("neighbour_profile"),
    )
    return (
        sharded_queries.groupBy("node", "shard")
        .cogroup(replicated_leaves.groupBy("leaf", "shard"))
        .applyInArrow(
            search_leaf, "run_id long, neighbour_run_id long, distance double"
        )
        .where(F.col("run_id") != F.col("neighbour_run_id"))
    )


def force_profile_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster runs by force profile with k-means and write the centroids to ``centres``.

    Fewer than ``clusters`` clusters are returned only if there are too few distinct profiles.
    Clusters are numbered from 1 in order of their smallest ``run_id``.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_shared_dir(spark, "profile-clusters")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    long_runs = detect_oversized_groups(samples, ["run_id"])
    in_hole_samples = with_phases(samples, long_runs).where(F.col("in_hole"))
    profiles = _build_profiles(
        in_hole_samples, "force_n", FORCE_BLOCKS, long_runs
    ).checkpoint()

    if len(profiles.select("profile").distinct().take(clusters + 1)) <= clusters:
        assignments = profiles.withColumn("family", F.col("profile"))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(k=clusters, predictionCol="family", maxIter=300, tol=1e-4)
        # Extreme outliers can leave initialisation with too few centroids; retry with more steps.
        for init_steps in (2, 8, 32):
            model = k_means.setInitSteps(init_steps).setSeed(init_steps).fit(points)
            if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
                break
        else:
            raise RuntimeError(
                f"k-means found fewer than {clusters} non-empty clusters"
            )
        assignments = model.transform(points)

    mean_profile = F.array(
        *[F.avg(F.col("profile")[block]) for block in range(FORCE_BLOCKS)]
    )
    cluster_struct = F.struct("first_run_id", "family", "cluster_size", "centre")
    cluster_stats = (
        assignments.groupBy("family")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.count("*").alias("cluster_size"),
            mean_profile.alias("centre"),
        )
        # At most ``clusters`` rows from here on.
        .agg(F.sort_array(F.collect_list(cluster_struct)).alias("in_order"))
        .select(F.posexplode("in_order").alias("index", "entry"))
        .select((F.col("index") + 1).alias("cluster"), "entry.*")
        .checkpoint()
    )
    centroids = cluster_stats.select("cluster", "cluster_size", "centre")
    centroids.write.parquet(f"{output_dir}/centres")

    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(cluster_stats), "family").select(
        "run_id", "cluster", "cluster_size", distance.alias("distance")
    )


def curve_anomaly_scores(
    spark: SparkSession, data_dir: str, least_peers: int = 5
) -> DataFrame:
    """Rank runs by how anomalous their curve shapes are for their specimen and mode.

    Profiles are normalised for offset and scale. Each block is compared with its peer group's
    median and median absolute deviation (MAD), so outliers do not distort the baseline.
    ``force_score`` and ``temp_score`` are the root mean square of a run's robust z-scores, about 1
    for a typical run; ``score`` is the greater of the two. ``worst_curve`` and ``worst_block``
    locate the largest deviation, and ``place`` 1 is the most anomalous run.

    Every run in the runs table gets a row. Unscored runs have a ``reason``: their curves are too
    short for a profile, or fewer than ``least_peers`` runs in their peer group have one.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    long_runs = detect_oversized_groups(samples, ["run_id"])

    in_hole_samples = with_phases(samples, long_runs).where(F.col("in_hole"))
    force_profiles = _build_profiles(
        in_hole_samples, "force_n", FORCE_BLOCKS, long_runs
    )
    temp_profiles = _build_profiles(samples, "temp1_c", TEMPERATURE_BLOCKS, long_runs)
    temp_rise = F.transform("profile", lambda mean: mean - F.col("profile")[0])
    curves = force_profiles.withColumn("curve", F.lit("force")).unionByName(
        temp_profiles.withColumns({"curve": F.lit("temperature"), "profile": temp_rise})
    )
    l1_norm = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + F.abs(x))
    normalised_blocks = (
        curves.withColumn(
            "scale", F.greatest(l1_norm / F.size("profile"), F.lit(_MIN_AMPLITUDE))
        )
        .join(runs, "run_id")
        .select(
            "run_id",
            *LABEL_COLUMNS,
            "curve",
            "scale",
            F.posexplode("profile").alias("block", "mean"),
        )
        .withColumn("value", F.col("mean") / F.col("scale"))
    )

    deviation = F.when(F.col("peers") >= least_peers, F.col("value") - F.col("median"))
    z = MAD_PER_SIGMA * deviation / F.greatest("mad", F.lit(_MIN_MAD))
    force_score = F.sqrt(F.avg(F.when(F.col("curve") == "force", z * z)))
    temp_score = F.sqrt(F.avg(F.when(F.col("curve") == "temperature", z * z)))
    worst_block = F.max(F.when(z.isNotNull(), F.struct(F.abs(z), "curve", "block")))
    scores = (
        robust_scores(normalised_blocks, [*LABEL_COLUMNS, "curve", "block"])
        .groupBy("run_id", *LABEL_COLUMNS)
        .agg(
            F.max("peers").alias("peers"),
            force_score.alias("force_score"),
            temp_score.alias("temp_score"),
            F.greatest(force_score, temp_score).alias("score"),
            worst_block["curve"].alias("worst_curve"),
            (worst_block["block"] + 1).alias("worst_block"),
        )
        .checkpoint()
    )
    ranked = with_window_columns(
        scores.withColumn("oddest_first", -F.col("score")),
        partition_by=LABEL_COLUMNS,
        order_by=["oddest_first", "run_id"],
        split=detect_oversized_groups(scores, LABEL_COLUMNS),
        running_sum={"place": F.when(F.col("score").isNotNull(), 1)},
    ).drop("oddest_first", *LABEL_COLUMNS)
    reason = F.when(F.col("peers").isNull(), "too_short").when(
        F.isnull("score"), "too_few_peers"
    )
    run_labels = runs.select("run_id", *LABEL_COLUMNS)
    return run_labels.join(ranked, "run_id", "left").withColumn("reason", reason)


def curve_warp_distance(
    spark: SparkSession, data_dir: str, tile_points: int = 16_384
) -> DataFrame:
    """Compute each force curve's dynamic time warping (DTW) distance to its group's first run.

    The distance is exact, with no band constraint or normalisation. The cost matrix is split into
    tiles of ``tile_points`` per side. Tiles on the same anti-diagonal are computed in parallel and
    pass their edge costs to the next. Curves of up to about an hour need one tile and one step.
    """
    ensure_checkpoint_dir(spark)
    runs = spark.read.schema(RUNS).parquet(f"{data_dir}/runs.parquet")
    samples = spark.read.schema(RUN_SAMPLES).parquet(f"{data_dir}/run_samples.parquet")
    long_runs = detect_oversized_groups(samples, ["run_id"])

    forces = with_phases(samples, long_runs).where(
        F.col("in_hole") & F.col("force_n").isNotNull()
    )
    numbered = with_window_columns(
        forces.select("run_id", "row_no", "force_n"),
        partition_by=["run_id"],
        order_by=["row_no"],
        split=long_runs,
        running_sum={"place": F.lit(1)},
    )
    tiles = (
        numbered.withColumn(
            "point", F.floor((F.col("place") - 1) / READINGS_PER_WARP_POINT)
        )
        .groupBy("run_id", "point")
        .agg(F.avg("force_n").alias("force_n"))
        .groupBy("run_id", F.floor(F.col("point") / tile_points).alias("tile"))
        .agg(
            F.sort_array(F.collect_list(F.struct("point", "force_n")))["force_n"].alias(
                "curve"
            )
        )
        .join(runs.select("run_id", *LABEL_COLUMNS, "started_at").dropna(), "run_id")
        .checkpoint()
    )
    curves = tiles.groupBy("run_id", *LABEL_COLUMNS, "started_at").agg(
        F.sum(F.size("curve")).alias("points"), F.max("tile").alias("last_tile")
    )
    baselines = curves.groupBy(LABEL_COLUMNS).agg(
        F.min_by("run_id", F.struct("started_at", "run_id")).alias("baseline_run_id"),
        F.min_by("last_tile", F.struct("started_at", "run_id")).alias(
            "last_baseline_tile"
        ),
    )
    pair_cols = [
        "run_id",
        "baseline_run_id",
        "points",
        "last_tile",
        "last_baseline_tile",
    ]
    pairs = (
        curves.join(baselines.hint("rebalance"), LABEL_COLUMNS)
        .select(pair_cols)
        .checkpoint()
    )

    @F.pandas_udf("bottom array<double>, right array<double>")
    def compute_tile_edges(
        down: pd.Series, across: pd.Series, top: pd.Series, left: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(_compute_dtw_tile, down, across, top, left), columns=["bottom", "right"]
        )

    def build_next_tile(down: int, across: int, top: Column, left: Column) -> Column:
        tile = F.col("tile") + down
        baseline_tile = F.col("baseline_tile") + across
        in_bounds = (tile <= F.col("last_tile")) & (
            baseline_tile <= F.col("last_baseline_tile")
        )
        tile_coords = [tile.alias("tile"), baseline_tile.alias("baseline_tile")]
        return F.when(
            in_bounds, F.struct(*tile_coords, top.alias("top"), left.alias("left"))
        )

    null_edge = F.lit(None).cast("array<double>")
    tile_below = build_next_tile(1, 0, top=F.col("edges.bottom"), left=null_edge)
    tile_right = build_next_tile(0, 1, top=null_edge, left=F.col("edges.right"))
    run_tiles = tiles.select("run_id", "tile", "curve")
    # All runs share a few baselines, so salt the join and replicate each to its runs' salt values.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("run_id"), num_partitions).alias("salt")
    baseline_tiles = run_tiles.toDF(
        "baseline_run_id", "baseline_tile", "baseline"
    ).join(pairs.select("baseline_run_id", salt).distinct(), "baseline_run_id")

    is_baseline = F.col("run_id") == F.col("baseline_run_id")
    distances = pairs.where(is_baseline).withColumn("distance", F.lit(0.0))
    wavefront = pairs.where(~is_baseline).withColumns(
        {
            "tile": F.lit(0),
            "baseline_tile": F.lit(0),
            "top": null_edge,
            "left": null_edge,
        }
    )
    pair_last_step = F.col("last_tile") + F.col("last_baseline_tile")
    last_step = wavefront.agg(F.max(pair_last_step)).first()[0] or 0
    for step in range(last_step + 1):
        tile_edges = (
            wavefront.join(run_tiles, ["run_id", "tile"])
            .withColumn("salt", salt)
            .join(baseline_tiles, ["baseline_run_id", "baseline_tile", "salt"])
            # These rows are small but CPU-heavy. Repartition so AQE does not coalesce partitions.
            .repartition(num_partitions, "run_id", "tile")
            .withColumn("edges", compute_tile_edges("curve", "baseline", "top", "left"))
            .select(*pair_cols, "tile", "baseline_tile", "edges")
        )
        if step < last_step:
            tile_edges = tile_edges.checkpoint()
        distance = F.element_at("edges.bottom", -1).alias("distance")
        distances = distances.union(
            tile_edges.where(pair_last_step == step).select(*pair_cols, distance)
        )
        wavefront = (
            tile_edges.select(
                *pair_cols, F.inline(F.array_compact(F.array(tile_below, tile_right)))
            )
            .groupBy(*pair_cols, "tile", "baseline_tile")
            .agg(F.max("top").alias("top"), F.max("left").alias("left"))
        )
    return distances.select("run_id", "baseline_run_id", "points", "distance")


def _compute_dtw_tile(
    down: np.ndarray,
    across: np.ndarray,
    top: np.ndarray | None,
    left: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the DTW costs along a tile's bottom and right edges from its top and left edges.

    Each edge starts with the preceding corner cell, and is None at the matrix boundary.
    """
    if len(down) > len(across):
        return _compute_dtw_tile(across, down, left, top)[::-1]
    row = np.full(len(across) + 1, np.inf) if top is None else top
    if top is None and left is None:
        row[0] = 0.0
    left = np.full(len(down) + 1, np.inf) if left is None else left
    right = [row[-1]]
    for value, left_cost in zip(down, left[1:]):
        # Prefix sums of the row's costs reduce the horizontal recurrence to a running minimum.
        prefix_costs = np.concatenate(([0.0], np.abs(across - value).cumsum()))
        entry_costs = np.concatenate(
            ([left_cost], np.minimum(row[1:], row[:-1]) - prefix_costs[:-1])
        )
        row = prefix_costs + np.minimum.accumulate(entry_costs)
        right.append(row[-1])
    return row, np.array(right)
