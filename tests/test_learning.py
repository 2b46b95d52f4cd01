"""Test that models outperform their baselines on held-out runs without data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from boretrace.catalog import JOBS
from tests import odd_lab
from tests.support import (
    assert_same_rows,
    query,
    run_cases_concurrently,
    run_reference_sql,
    write_tables,
)

CLASSIFIERS = {"classify_specimen": "specimen", "classify_drill_mode": "drill_mode"}


@pytest.fixture(scope="module")
def trained(request, spark, data_root, tmp_path_factory):
    """Train each model on the largest dataset and return its predictions and saved metrics."""

    def train(name):
        output_dir = tmp_path_factory.mktemp(name)
        predictions = JOBS[name](spark, f"{data_root}/sf0.1", str(output_dir)).toArrow()
        metrics = spark.read.parquet(f"{output_dir}/quality").first()
        assert Path(metrics.model_path, "metadata").exists()
        return predictions.to_pandas(), metrics

    return run_cases_concurrently(request, train)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_classifiers_halve_baseline_errors(name, trained):
    predictions, metrics = trained[name].result()
    label_col = CLASSIFIERS[name]
    test_df = predictions.query("split == 'test'")
    majority_class = predictions.query("split == 'train'")[label_col].mode()[0]
    assert metrics.test_runs == len(test_df) >= 100
    assert metrics.errors == (test_df["predicted"] != test_df[label_col]).sum()
    assert metrics.baseline_errors == (test_df[label_col] != majority_class).sum()
    assert metrics.errors <= metrics.baseline_errors / 2
    assert predictions["confidence"].between(0, 1).all()
    assert (
        predictions[label_col].isna() == (predictions["split"] == "unlabelled")
    ).all()


@pytest.mark.parametrize("name", ["predict_temperature_rise"])
def test_temperature_model_outperforms_mean_baseline(name, trained):
    predictions, metrics = trained[name].result()
    test_df = predictions.query("split == 'test'")
    train_mean = predictions.query("split == 'train'")["temp_rise_c"].mean()
    mae = (test_df["predicted_rise_c"] - test_df["temp_rise_c"]).abs().mean()
    baseline_mae = (train_mean - test_df["temp_rise_c"]).abs().mean()
    assert metrics[:3] == pytest.approx((len(test_df), mae, baseline_mae))
    assert mae <= 0.8 * baseline_mae
    assert np.isfinite(predictions["predicted_rise_c"]).all()


@pytest.mark.parametrize("name", ["predict_breakthrough"])
def test_breakthrough_model_meets_auc_threshold(name, trained):
    predictions, metrics = trained[name].result()
    positive_ranks = predictions["score"].rank()[predictions["imminent"]]
    n_positive = predictions["imminent"].sum()
    auc = (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(predictions) - n_positive)
    )
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)
    assert auc >= 0.75
    assert predictions["score"].between(0, 1).all()


@pytest.fixture(scope="module")
def before_and_after_tampering(request, spark, odd_dir, tmp_path_factory):
    """Run each model on the edge-case dataset before and after perturbing data it must not use."""

    def score_original_and_perturbed(name):
        tables = odd_lab.tables(seed=1)

        def perturb_holdout(table, get_overrides):
            rows = tables[table]
            tables[table] = [
                row if row["run_id"] % 5 else row | get_overrides(row) for row in rows
            ]

        def triple_later_force(row):
            is_later_force = row["row_no"] > 40 and row.get("force_n", 0) > 1
            return {"force_n": row["force_n"] * 3} if is_later_force else {}

        if name in CLASSIFIERS:
            perturb_holdout("runs", lambda row: {CLASSIFIERS[name]: "other"})
        elif name == "predict_temperature_rise":
            perturb_holdout("run_samples", lambda row: {"temp1_c": row["row_no"] * 0.5})
        else:
            perturb_holdout("run_samples", triple_later_force)
        perturbed_dir = write_tables(tmp_path_factory.mktemp(name), tables)
        return [
            JOBS[name](spark, data_dir).toArrow()
            for data_dir in (odd_dir, perturbed_dir)
        ]

    return run_cases_concurrently(request, score_original_and_perturbed)


@pytest.mark.parametrize("name", [*CLASSIFIERS, "predict_temperature_rise"])
def test_holdout_labels_do_not_affect_predictions(
    name, before_and_after_tampering, odd_dir
):
    before, after = before_and_after_tampering[name].result()
    prediction_cols = ["run_id", *before.column_names[3:]]
    assert before.sort_by("run_id") != after.sort_by("run_id")
    assert_same_rows(before.select(prediction_cols), after.select(prediction_cols))
    hole_run_ids = (
        run_reference_sql(odd_dir, "hole_forces").group_by("run_id").aggregate([])
    )
    expected_run_ids = hole_run_ids.join(
        query(odd_dir, "FROM runs"), "run_id", join_type="left semi"
    )
    assert_same_rows(before.select(["run_id"]), expected_run_ids)


@pytest.mark.parametrize("name", ["predict_breakthrough"])
def test_future_rows_do_not_affect_scores(name, before_and_after_tampering, odd_dir):
    key_cols = ["run_id", "row_no"]
    results = before_and_after_tampering[name].result()
    before, after = (
        table.to_pandas().set_index(key_cols).sort_index() for table in results
    )
    pd.testing.assert_frame_equal(
        before.query("row_no <= 40"), after.query("row_no <= 40")
    )
    assert not before.equals(after)

    readings = run_reference_sql(odd_dir, "hole_forces").to_pandas()
    examples = (
        readings.query("run_id % 5 == 0 and row_no < end_row")
        .set_index(key_cols)
        .sort_index()
    )
    assert before["imminent"].equals(examples["end_t_s"] - examples["t_s"] <= 0.5)
