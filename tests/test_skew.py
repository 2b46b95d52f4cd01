"""Check window functions, sliding windows and quantiles on skewed data against plain Python."""

from contextlib import nullcontext
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boretrace.operators import skew
from tests.support import collect_records, override_skew_threshold

SIZES = {"hot": 400, None: 90, "no values": 70, "small": 12, "single": 1}


@pytest.fixture(scope="module")
def values():
    rng = Random(3)
    null_range = range(100, 260)
    return {
        key: [
            (
                None
                if key == "no values" or index in null_range or rng.random() < 0.3
                else rng.randrange(-9, 9)
            )
            for index in range(size)
        ]
        for key, size in SIZES.items()
    }


@pytest.fixture(scope="module", params=["long", "int"])
def rows(request, spark, values):
    """Cover both ways to split groups: by value for a long sort key, else at sampled boundaries."""
    records = [
        (key, index, value)
        for key, series in values.items()
        for index, value in enumerate(series)
    ]
    Random(4).shuffle(records)
    return spark.createDataFrame(records, f"key string, at {request.param}, value long")


@pytest.fixture(params=["whole", "split", "too many to list"])
def any_plan(request, spark, monkeypatch):
    if request.param == "too many to list":
        monkeypatch.setattr(skew, "MOST_LISTED_GROUPS", 1)
    with nullcontext() if request.param == "whole" else override_skew_threshold(spark):
        yield


def drop_nulls(series):
    return [value for value in series if value is not None]


def window_kwargs(df):
    split = skew.detect_oversized_groups(df, ["key"])
    return {"partition_by": ["key"], "order_by": ["at"], "split": split}


def test_all_window_functions_match_reference(rows, values, any_plan):
    value = F.col("value")
    non_null_position = F.when(value.isNotNull(), F.col("at"))
    windowed_df = skew.with_window_columns(
        rows,
        **window_kwargs(rows),
        overall={
            "total": F.sum(value),
            "least": F.min(value),
            "greatest": F.max(value),
            "first": F.min_by(value, non_null_position),
            "last": F.max_by(value, non_null_position),
        },
        running_sum={"position": F.lit(1), "running_sum": value},
        running_max={"running_max": value},
        latest={"latest": value},
        lag={"previous": value},
        lead={"following": value},
        before={"earlier": value},
        after={"later": value},
        reach=3,
    )

    actual = collect_records(windowed_df)
    assert len(actual) == sum(SIZES.values())
    for row in actual:
        series, index = values[row["key"]], row["at"]
        group_values = drop_nulls(series)
        prefix = drop_nulls(series[: index + 1])
        expected = {
            "position": index + 1,
            "total": sum(group_values) if group_values else None,
            "least": min(group_values, default=None),
            "greatest": max(group_values, default=None),
            "first": next(iter(group_values), None),
            "last": next(reversed(group_values), None),
            "running_sum": sum(prefix) if prefix else None,
            "running_max": max(prefix, default=None),
            "latest": next(reversed(prefix), None),
            "previous": next(reversed(drop_nulls(series[:index])), None),
            "following": next(iter(drop_nulls(series[index + 1 :])), None),
            "earlier": drop_nulls(series[:index])[::-1][:3],
            "later": drop_nulls(series[index + 1 :])[:3],
        }
        assert {name: row[name] for name in expected} == expected


def test_sliding_window_after_deduplication(rows, values, any_plan):
    duplicated_df = rows.union(rows)
    deduplicated_df = skew.with_window_columns(
        duplicated_df, **window_kwargs(duplicated_df), drop_repeats=True
    )
    blocks_df = skew.with_overlapping_blocks(
        deduplicated_df, **window_kwargs(duplicated_df), reach=5
    )
    sliding_window = Window.partitionBy("key", "block").orderBy("at").rowsBetween(-5, 5)

    actual = collect_records(
        blocks_df.withColumn("near", F.sum("value").over(sliding_window)).filter(
            ~F.col("is_copy")
        )
    )
    assert len(actual) == sum(SIZES.values())
    for row in actual:
        window_values = drop_nulls(
            values[row["key"]][max(row["at"] - 5, 0) : row["at"] + 6]
        )
        assert row["near"] == (sum(window_values) if window_values else None)


def test_weighted_quantiles(rows, values, any_plan):
    probabilities = {"lowest": 0.0, "p07": 0.07, "median": 0.5, "highest": 1.0}
    quantiles_df = skew.exact_quantiles(
        rows.withColumn("times", F.col("at") % 3 + 1),
        group_by=["key"],
        split=skew.detect_oversized_groups(rows, ["key"]),
        value="value",
        shares=probabilities,
        frequency="times",
        also=[F.count("*").alias("rows")],
    )

    actual = collect_records(quantiles_df)
    assert {row["key"]: row["rows"] for row in actual} == SIZES
    for row in actual:
        series = values[row["key"]]
        expanded_values = drop_nulls(
            value for index, value in enumerate(series) for _ in range(index % 3 + 1)
        )
        for name, probability in probabilities.items():
            assert row[name] == (
                pytest.approx(np.quantile(expanded_values, probability))
                if expanded_values
                else None
            )


def test_oversized_group_is_split_across_partitions(spark, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        with override_skew_threshold(spark, rows=20):
            windowed_df = skew.with_window_columns(
                rows, **window_kwargs(rows), running_sum={"position": F.lit(1)}
            )
        partitioned_df = windowed_df.withColumn("task", F.spark_partition_id())
        hot_key_rows = collect_records(partitioned_df.filter(F.col("key") == "hot"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert np.bincount([row["task"] for row in hot_key_rows]).max() < SIZES["hot"] / 2
