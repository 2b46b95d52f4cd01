"""Test fits and searches against brute-force references and synthetic ground truth."""

import math
import re
from collections import defaultdict
from contextlib import nullcontext
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pytest

from boretrace.plans import envelopes, fits, similarity, studies
from tests.support import (
    make_hole_samples,
    make_run,
    query,
    collect_records,
    override_skew_threshold,
    run_reference_sql,
    write_tables,
)


@pytest.fixture(params=["odd", "supplied"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def load_force_curves(data_dir):
    readings = run_reference_sql(data_dir, "hole_forces").sort_by("row_no").to_pandas()
    return {
        run_id: rows["force_n"].to_numpy()
        for run_id, rows in readings.groupby("run_id")
    }


def reference_profiles(data_dir):
    def compute_profile(forces):
        block_ids = 16 * np.arange(len(forces)) // len(forces)
        return np.bincount(block_ids, forces) / np.bincount(block_ids)

    return {
        run_id: compute_profile(curve)
        for run_id, curve in load_force_curves(data_dir).items()
        if len(curve) >= 16
    }


def write_hole_tables(directory, holes, **run_fields):
    runs = [make_run(rows[0]["run_id"], **run_fields) for rows in holes]
    return write_tables(directory, {"runs": runs, "run_samples": list(chain(*holes))})


def write_profile_tables(directory, profiles):
    """Write each profile as a hole; with exactly 16 readings, the force curve equals the profile."""
    return write_hole_tables(
        directory,
        [
            make_hole_samples(run_id, force_n=forces)
            for run_id, forces in profiles.items()
        ],
    )


def reference_dtw_cost(left, right):
    left, right = (
        [x[i : i + 16].mean() for i in range(0, len(x), 16)] for x in (left, right)
    )
    cost = {(-1, -1): 0.0}
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            previous_costs = (
                cost.get(cell, math.inf)
                for cell in ((i - 1, j), (i, j - 1), (i - 1, j - 1))
            )
            cost[i, j] = abs(a - b) + min(previous_costs)
    return cost[len(left) - 1, len(right) - 1]


def test_dtw_distances(spark, data_dir):
    curves = load_force_curves(data_dir)
    baselines = {}
    expected = {}
    for run in query(data_dir, "FROM runs ORDER BY started_at, run_id").to_pylist():
        run_id, group_key = run["run_id"], (run["specimen"], run["drill_mode"])
        if run_id in curves and None not in group_key:
            baseline = baselines.setdefault(group_key, run_id)
            cost = pytest.approx(
                reference_dtw_cost(curves[run_id], curves[baseline]), rel=1e-10
            )
            expected[run_id] = (
                run_id,
                baseline,
                math.ceil(len(curves[run_id]) / 16),
                cost,
            )
    actual = sorted(
        map(tuple, similarity.curve_warp_distance(spark, data_dir).collect())
    )
    assert actual == [expected[run_id] for run_id in sorted(expected)]


def test_dtw_distances_across_tiles(spark, tmp_path):
    rng = np.random.default_rng(2)
    curves = [rng.uniform(1, 50, length) for length in (110, 3, 48, 97, 150)]
    holes = [
        make_hole_samples(run_id, force_n=curve) for run_id, curve in enumerate(curves)
    ]
    data_dir = write_hole_tables(
        tmp_path, holes, specimen="bone", drill_mode="interval"
    )
    actual = collect_records(
        similarity.curve_warp_distance(spark, data_dir, tile_points=3), "run_id"
    )
    expected = [reference_dtw_cost(curve, curves[0]) for curve in curves]
    assert [row["distance"] for row in actual] == pytest.approx(expected, rel=1e-10)


def reference_layers(feeds):
    prefix_sums, prefix_squares = (
        np.concatenate([[0], np.cumsum(x)]) for x in (feeds, np.square(feeds))
    )

    def segment_sse(start, stop):
        return (
            prefix_squares[stop]
            - prefix_squares[start]
            - (prefix_sums[stop] - prefix_sums[start]) ** 2 / (stop - start)
        )

    size = len(feeds)
    splits = [(i, j) for i, j in combinations(range(3, size - 2), 2) if j - i >= 3]
    errors = [
        segment_sse(0, i) + segment_sse(i, j) + segment_sse(j, size) for i, j in splits
    ]
    min_error = min(errors)
    return np.split(
        feeds,
        next(
            split for split, error in zip(splits, errors) if error <= min_error + 1e-9
        ),
    )


def assert_layers(result_df, feeds_by_run):
    expected = [
        (run_id, layer_no, len(layer), pytest.approx(layer.mean()))
        for run_id, feeds in sorted(feeds_by_run.items())
        if len(feeds) >= 9
        for layer_no, layer in enumerate(reference_layers(feeds), 1)
    ]
    actual = result_df.select("run_id", "layer", "readings", "mean_feed_mm_s").collect()
    assert expected and sorted(map(tuple, actual)) == expected


def test_layer_boundaries(spark, data_dir):
    runs = query(
        data_dir, "SELECT run_id FROM runs WHERE drill_mode = 'force_three_layers'"
    )
    rows = run_reference_sql(data_dir, "clean_samples").join(
        run_reference_sql(data_dir, "run_landmarks"), "run_id"
    )
    rows = rows.join(runs, "run_id", join_type="inner").sort_by("row_no").to_pandas()
    feed_rows = rows.query("contact_row <= row_no <= end_row").dropna(
        subset="feed_mm_s"
    )
    feeds = {
        run_id: group["feed_mm_s"].to_numpy()
        for run_id, group in feed_rows.groupby("run_id")
    }
    assert_layers(fits.layer_boundaries(spark, data_dir), feeds)


@pytest.mark.parametrize("tile_places", [1_024, 4])
def test_layer_boundaries_with_ties_and_across_tiles(spark, tmp_path, tile_places):
    rng = np.random.default_rng(3)
    feed_curves = [
        np.repeat([0.8, 2.0, 0.9], [70, 33, 90]) + rng.normal(0, 0.3, 193),
        rng.normal(1, 0.2, 180),
        np.full(100, 0.1),
        np.repeat([1.1, 2.3], [61, 50]),
        np.linspace(0, 3, 150),
        np.tile([1.0, 2.0], 40),
        np.arange(9.0),
        np.arange(8.0),
    ]
    holes = [
        make_hole_samples(run_id, force_n=[40.0] * len(x), feed_mm_s=x)
        for run_id, x in enumerate(feed_curves)
    ]
    data_dir = write_hole_tables(tmp_path, holes, drill_mode="force_three_layers")
    assert_layers(
        fits.layer_boundaries(spark, data_dir, tile_places),
        dict(enumerate(feed_curves)),
    )


def reference_neighbours(profiles):
    ids = np.array(list(profiles))
    matrix = np.array(list(profiles.values()))
    rows = []
    for run_id, profile in sorted(profiles.items()):
        distances = np.linalg.norm(matrix - profile, axis=1)
        neighbour_indices = [
            i for i in np.lexsort((ids, distances))[:6] if ids[i] != run_id
        ][:5]
        for rank, i in enumerate(neighbour_indices, 1):
            rows.append((run_id, rank, ids[i], pytest.approx(distances[i])))
    return rows


def test_similar_runs(spark, data_dir):
    actual = sorted(map(tuple, similarity.similar_runs(spark, data_dir).collect()))
    assert actual == reference_neighbours(reference_profiles(data_dir))


@pytest.mark.parametrize("size", [1, 4, 450])
def test_neighbours_are_exact_with_duplicate_profiles(spark, tmp_path, size):
    points = np.random.default_rng(4).integers(-2, 3, (size, 16)).cumsum(axis=1) + 40.0
    points[::3] = points[0]
    profiles = dict(enumerate(points))
    data_dir = write_profile_tables(tmp_path, profiles)
    result_df = similarity.similar_runs(spark, data_dir, leaf_rows=16, reach=1.0)
    assert sorted(map(tuple, result_df.collect())) == reference_neighbours(profiles)


def test_neighbour_search_has_high_recall_with_deep_tree(spark, tmp_path):
    points = np.random.default_rng(5).normal(size=(3_000, 16)).cumsum(axis=1) + 40.0
    profiles = dict(enumerate(points))
    data_dir = write_profile_tables(tmp_path, profiles)
    actual = similarity.similar_runs(spark, data_dir, leaf_rows=32).collect()
    expected_pairs = {
        (run_id, neighbour)
        for run_id, _, neighbour, _ in reference_neighbours(profiles)
    }
    assert len(actual) == len(expected_pairs)
    assert (
        np.mean(
            [(row.run_id, row.neighbour_run_id) in expected_pairs for row in actual]
        )
        >= 0.95
    )


def assert_converged(assignments, centroids_df, profiles, num_clusters):
    assignments = assignments.toPandas().sort_values("run_id")
    assert assignments["run_id"].tolist() == sorted(profiles)
    assert assignments["cluster"].unique().tolist() == list(range(1, num_clusters + 1))
    points = np.array([profiles[x] for x in assignments["run_id"]])
    labels = assignments["cluster"].to_numpy()
    means = np.array(
        [
            points[labels == cluster_id].mean(axis=0)
            for cluster_id in range(1, num_clusters + 1)
        ]
    )
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert np.allclose(
        [row["centre"] for row in collect_records(centroids_df, "cluster")], means
    )
    assert np.allclose(
        assignments["distance"], distances[np.arange(len(labels)), labels - 1]
    )
    assert (assignments["cluster_size"] == np.bincount(labels)[labels]).all()
    assert (assignments["distance"] <= distances.min(axis=1) + 0.001).mean() >= 0.99


def test_clustering_converges(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    assignments_df = similarity.force_profile_clusters(spark, data_dir, str(tmp_path))
    assert_converged(
        assignments_df,
        spark.read.parquet(f"{tmp_path}/centres"),
        reference_profiles(data_dir),
        6,
    )


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [([3, 1, 3, 2], 3), ([1] * 50 + [1.001, 1.02, 1.5, 9, 200, 5000], 6)],
)
def test_clustering_converges_with_few_distinct_profiles(
    spark, tmp_path, levels, clusters
):
    profiles = {
        run_id: np.full(16, float(level)) for run_id, level in enumerate(levels)
    }
    data_dir = write_profile_tables(tmp_path, profiles)
    assignments_df = similarity.force_profile_clusters(spark, data_dir, str(tmp_path))
    assert_converged(
        assignments_df, spark.read.parquet(f"{tmp_path}/centres"), profiles, clusters
    )


def test_cooling_fits_are_no_worse_than_grid_search(spark, data_dir):
    readings = (
        run_reference_sql(data_dir, "clean_samples")
        .to_pandas()
        .dropna(subset=["temp1_c", "temp2_c"])
    )
    fits_by_run = {
        row["run_id"]: row
        for row in collect_records(fits.cooling_curve_fit(spark, data_dir))
    }
    assert fits_by_run
    for run_id, rows in readings.sort_values(["t_s", "row_no"]).groupby("run_id"):
        excess = (rows["temp1_c"] - rows["temp2_c"]).to_numpy()
        y = excess[excess.argmax() :]
        times = rows["t_s"].to_numpy()[excess.argmax() :]
        if len(y) >= 8 and y[0] >= 2:
            fit, x = fits_by_run.pop(run_id), times - times[0]
            decays = np.exp(-x / np.geomspace(0.5, 200, 20_000)[:, None])
            amplitudes = decays @ y / np.square(decays).sum(axis=1)
            best_grid_rmse = np.sqrt(
                np.square(y - amplitudes[:, None] * decays).mean(axis=1)
            ).min()
            fit_rmse = np.sqrt(
                np.square(y - fit["amplitude_c"] * np.exp(-x / fit["tau_s"])).mean()
            )
            assert (fit["points"], fit["peak_t_s"]) == (len(y), times[0])
            assert 0.5 <= fit["tau_s"] <= 200
            assert (
                fit["rmse_c"] == pytest.approx(fit_rmse)
                and fit_rmse <= best_grid_rmse + 1e-9
            )
    assert not fits_by_run


def test_recovers_noiseless_cooling_curve(spark, tmp_path):
    taus, x = [0.6, 7.3, 180.0], np.arange(40) / 4
    holes = [
        make_hole_samples(
            run_id, 0.25, temp1_c=20 + 900 * np.exp(-x / tau), temp2_c=[20.0] * len(x)
        )
        for run_id, tau in enumerate(taus)
    ]
    actual = collect_records(
        fits.cooling_curve_fit(spark, write_hole_tables(tmp_path, holes)), "run_id"
    )
    assert [row["tau_s"] for row in actual] == pytest.approx(taus, rel=1e-7)
    assert max(row["rmse_c"] for row in actual) < 1e-6


def test_cooling_fit_scales_partitions_without_changing_results(
    spark, tmp_path, capsys
):
    taus, x = [2.0, 7.3, 30.0], np.arange(300) / 4
    holes = [
        make_hole_samples(
            run_id, 0.25, temp1_c=20 + 900 * np.exp(-x / tau), temp2_c=[20.0] * len(x)
        )
        for run_id, tau in enumerate(taus)
    ]
    with override_skew_threshold(spark, rows=60):
        result_df = fits.cooling_curve_fit(
            spark, write_hole_tables(tmp_path, [*holes, holes[0]])
        )
        result_df.explain()
        actual = collect_records(result_df, "run_id")
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*salt#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert min(map(int, partition_counts)) >= 4 * len(x) / 60
    assert [row["points"] for row in actual] == [len(x)] * 3
    assert [row["tau_s"] for row in actual] == pytest.approx(taus, rel=1e-7)


def assert_gains(result_df, peaks):
    """Compare gains with a ridge fit. ``peaks`` holds each run's ``rig_id``, ``condition`` and ``peak``."""
    rigs = pd.get_dummies(peaks["rig_id"])
    conditions = pd.get_dummies(peaks["condition"])
    design = np.hstack([rigs, conditions]).astype(float)
    penalty = np.diag(np.arange(design.shape[1]) < rigs.shape[1])
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(peaks["peak"])
    )
    expected_gains = [pytest.approx(gain, rel=1e-9) for gain in np.exp(effects)]
    assert sorted(map(tuple, result_df.collect())) == list(
        zip(rigs.columns, rigs.sum(), expected_gains)
    )


def test_rig_gains(spark, data_dir):
    peaks = query(
        data_dir,
        "SELECT run_id, runs.rig_id, specimen || '/' || drill_mm || '/' || set_feed_mm_s"
        " AS condition, max(force_n) AS peak FROM runs JOIN run_samples USING (run_id)"
        " WHERE layout = 'L5' AND force_n > 0.5 AND NOT isnan(force_n) GROUP BY ALL",
    )
    assert_gains(fits.rig_gain_fit(spark, data_dir), peaks.to_pandas().dropna())


@pytest.mark.parametrize(
    "cases",
    [
        [("a", "bone", 20.0)],
        [("a", "bone", 20.0), ("a", "foam", 5.0)],
        [
            ("a", "bone", 20.0),
            ("b", "bone", 30.0),
            ("b", "bone", 31.0),
            ("c", "foam", 1.0),
        ],
    ],
)
def test_rig_gains_with_small_design_matrices(spark, tmp_path, cases):
    run_fields = {"layout": "L5", "drill_mm": 3.2, "set_feed_mm_s": 1.0}
    runs = [
        make_run(run_id, rig_id=rig, specimen=x, **run_fields)
        for run_id, (rig, x, _) in enumerate(cases)
    ]
    rows = [
        row
        for run_id, (*_, peak) in enumerate(cases)
        for row in make_hole_samples(run_id, force_n=[peak])
    ]
    result_df = fits.rig_gain_fit(
        spark, write_tables(tmp_path, {"runs": runs, "run_samples": rows})
    )
    assert_gains(
        result_df, pd.DataFrame(cases, columns=["rig_id", "condition", "peak"])
    )


@pytest.mark.parametrize("split", [False, True])
def test_anomaly_scores_rank_by_shape_not_magnitude(spark, tmp_path, split):
    rng = np.random.default_rng(6)
    progress = np.linspace(0, 1, 64)
    forces = 5 + 30 * np.sin(np.pi * progress) + rng.normal(0, 0.5, (24, 64))
    temps = 20 + 15 * progress + rng.normal(0, 0.2, (24, 64))
    force_drop_run = 5
    temp_drop_run = 9
    scaled_run = 13
    forces[force_drop_run, 28:32] = 1
    temps[temp_drop_run, 32:] = 20
    forces[scaled_run] *= 3
    holes = [
        make_hole_samples(run_id, force_n=forces[run_id], temp1_c=temps[run_id])
        for run_id in range(24)
    ]
    data_dir = write_hole_tables(tmp_path, holes)
    with override_skew_threshold(spark, rows=20) if split else nullcontext():
        ranked = collect_records(
            similarity.curve_anomaly_scores(spark, data_dir), "place"
        )

    assert [row["place"] for row in ranked] == list(range(1, 25))
    outliers = {row["run_id"]: row for row in ranked[:2]}
    assert (
        outliers[force_drop_run]["worst_curve"],
        outliers[force_drop_run]["worst_block"],
    ) == ("force", 8)
    assert outliers[temp_drop_run]["worst_curve"] == "temperature"
    assert ranked[1]["score"] > 5 * ranked[2]["score"]


@pytest.mark.parametrize(
    ("law", "kp", "ki", "delay"), [("PI", 0.012, 0.03, 4), ("P", 0.02, 0, 9)]
)
def test_recovers_simulated_controller_parameters(spark, tmp_path, law, kp, ki, delay):
    rng = np.random.default_rng(7)

    def simulate_regulated_run(run_id):
        forces = [40.0] * 20
        feeds = [None] * 20
        feed = 1.0
        for reading in range(600):
            forces.append(0.8 * forces[-1] + 0.2 * 40 * feed + rng.normal(0, 1.5))
            errors = 40 - np.array(forces[: len(forces) - delay])
            is_update_step = reading % 6 == 0
            feed = (
                1 + kp * errors[-1] + ki * errors.sum() / 64 if is_update_step else feed
            )
            feeds.append(feed + rng.normal(0, 0.0005) if is_update_step else None)
        return make_hole_samples(run_id, force_n=forces, feed_mm_s=feeds)

    data_dir = write_hole_tables(
        tmp_path, [simulate_regulated_run(run_id) for run_id in range(6)]
    )
    fit, pooled = collect_records(
        fits.controller_identification(spark, data_dir), "is_pooled"
    )
    assert (fit["law"], fit["delay_readings"], fit["delay_s"]) == (
        law,
        delay,
        delay / 64,
    )
    assert (fit["kp"], fit["ki"], fit["kd"]) == pytest.approx((kp, ki, 0), rel=0.03)
    assert min(fit["r_squared"], fit["held_out_r_squared"]) > 0.99
    assert fit["identified"] and pooled["identified"]
    bounded = fits.controller_identification(
        spark, data_dir, longest_delay=delay
    ).first()
    assert (bounded.status, bounded.identified) == ("delay_on_bound", False)


def test_no_controller_identified_when_feed_is_independent_of_force(spark, tmp_path):
    rng = np.random.default_rng(8)
    uncorrelated_run = make_hole_samples(
        1, force_n=rng.normal(40, 2, 900), feed_mm_s=rng.normal(1, 0.1, 900)
    )
    short_run = make_hole_samples(
        2, force_n=rng.normal(40, 2, 25), feed_mm_s=rng.normal(1, 0.1, 25)
    )
    runs = [make_run(run_id, specimen=name) for run_id, name in enumerate("abc", 1)]
    data_dir = write_tables(
        tmp_path, {"runs": runs, "run_samples": uncorrelated_run + short_run}
    )
    actual = collect_records(
        fits.controller_identification(spark, data_dir), "specimen"
    )
    assert [(row["specimen"], row["status"], row["identified"]) for row in actual] == [
        ("a", "poor_fit", False),
        ("b", "too_few_steps", False),
        ("c", "too_few_steps", False),
        (None, "poor_fit", False),
    ]


def test_unscorable_runs_are_retained_with_reason(spark, tmp_path):
    holes = [
        make_hole_samples(1, force_n=[5.0] * 32),
        make_hole_samples(2, force_n=[5.0] * 3),
    ]
    result_df = similarity.curve_anomaly_scores(
        spark, write_hole_tables(tmp_path, holes)
    )
    assert sorted(result_df.select("run_id", "score", "place", "reason").collect()) == [
        (1, None, None, "too_few_peers"),
        (2, None, None, "too_short"),
    ]


def test_spectrum_detects_chatter_in_trailing_readings(spark, tmp_path):
    t = np.arange(158) / 64
    forces = 30 + 2 * np.cos(2 * np.pi * 12 * t) * (t >= 2)
    spectrum_df = envelopes.force_spectrum(
        spark, write_hole_tables(tmp_path, [make_hole_samples(1, force_n=forces)])
    )
    peak = collect_records(spectrum_df, "amplitude_n")[-1]
    assert (peak["harmonic"], peak["segments"]) == (12, 3) and peak["amplitude_n"] > 0.4


def test_spectrum_peaks_at_injected_chatter_frequency(spark, tmp_path):
    t = np.arange(200) / 64
    forces = [
        30 + 5 * t + 2 * np.cos(2 * np.pi * 12 * t + run_id) for run_id in range(3)
    ]
    holes = [
        make_hole_samples(run_id, force_n=curve) for run_id, curve in enumerate(forces)
    ]
    for row in holes[2][100:]:
        row["t_s"] += 5
    holes[1] += holes[1][:50]
    holes.append(make_hole_samples(3, force_n=[1.0, math.nan, None] * 30))
    spectrum = collect_records(
        envelopes.force_spectrum(spark, write_hole_tables(tmp_path, holes)), "harmonic"
    )

    assert [row["frequency_hz"] for row in spectrum] == pytest.approx(range(1, 32))
    counts = {
        (row["segments"], row["unsteady_segments"], row["short_holes"])
        for row in spectrum
    }
    assert counts == {(11, 1, 1)}
    assert spectrum[11]["amplitude_n"] == pytest.approx(2, rel=1e-3)
    assert all(
        row["amplitude_n"] < 0.1 for row in spectrum if abs(row["harmonic"] - 12) > 1
    )


def test_spectrum_matches_direct_dft(spark, odd_dir):
    size, powers = 8, defaultdict(list)
    indices = np.arange(size)
    hann_window = 1 - np.cos(2 * np.pi * indices / size)
    readings = run_reference_sql(odd_dir, "hole_forces").sort_by("row_no").to_pandas()
    for run in query(odd_dir, "FROM runs").to_pylist():
        rows = readings[readings["run_id"] == run["run_id"]]
        last_start = len(rows) - size
        for start in (
            x for x in range(last_start + 1) if x % size == 0 or x == last_start
        ):
            forces = rows["force_n"].to_numpy()[start : start + size]
            gaps = rows["t_s"].diff()[start : start + size]
            if gaps.min() >= 0 and gaps.max() < 3 * gaps.mean():
                detrended = forces - np.polyval(np.polyfit(indices, forces, 1), indices)
                for harmonic in (1, 2, 3):
                    basis = np.exp(2j * np.pi * harmonic * indices / size)
                    power = abs(2 * (detrended * hann_window) @ basis / size) ** 2
                    powers[run["specimen"], run["drill_mode"], harmonic].append(power)

    actual = envelopes.force_spectrum(spark, odd_dir, segment_readings=size).collect()
    assert powers and {row[:3]: row[4:6] for row in actual if row.segments} == {
        key: (len(values), pytest.approx(np.sqrt(np.mean(values))))
        for key, values in powers.items()
    }


def test_controller_fits_can_be_grouped_by_rig(spark, data_root):
    actual = collect_records(
        fits.controller_identification(spark, f"{data_root}/sf0.01", by=["rig_id"])
    )
    assert len({row["rig_id"] for row in actual}) == len(actual) > 1
    fitted = [row for row in actual if row["law"]]
    assert all(0 <= row["r_squared"] <= 1 for row in fitted)
    assert all(
        row["status"] == "poor_fit" for row in fitted if row["held_out_r_squared"] < 0.8
    )
    assert [row["rig_id"] for row in actual if row["is_pooled"]] == [None]
    assert 2 * max(row["steps"] for row in actual) == sum(
        row["steps"] for row in actual
    )


def test_factor_anova_matches_ordinary_least_squares(spark, data_dir):
    factors = ["specimen", "drill_mode", "drill_mm", "set_feed_mm_s", "rig_id"]
    values = (
        run_reference_sql(data_dir, "measure_values")
        .to_pandas()
        .dropna(subset=factors[:3])
    )
    values = values[(values["layout"] == "L6") | values["set_feed_mm_s"].notna()]

    def fit_ols(rows, predictors):
        design = pd.get_dummies(rows[predictors].map(str)).to_numpy(float)
        effects, _, rank, _ = np.linalg.lstsq(design, rows["value"], rcond=1e-9)
        return np.square(rows["value"] - design @ effects).sum(), rank

    expected = []
    for measure, rows in values.groupby("measure"):
        (rss, rank), total_ss = fit_ols(rows, factors), rows["value"].var(ddof=0) * len(
            rows
        )
        for factor in sorted(factors):
            reduced_rss, reduced_rank = fit_ols(
                rows, [name for name in factors if name != factor]
            )
            factor_ss = reduced_rss - rss
            dof = rank - reduced_rank
            residual_dof = len(rows) - rank
            f_value = (
                factor_ss / dof / (rss / residual_dof)
                if dof and rss / total_ss >= 1e-9
                else None
            )
            row = (
                measure,
                factor,
                len(rows),
                dof,
                residual_dof,
                factor_ss,
                factor_ss / total_ss,
                rss / total_ss,
            )
            expected.append(pytest.approx((*row, f_value), abs=1e-7))
    assert (
        sorted(map(tuple, studies.factor_anova(spark, data_dir).collect())) == expected
    )
