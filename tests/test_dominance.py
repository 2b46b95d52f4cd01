"""Test that dominance counts match a pairwise comparison regardless of partitioning."""

from operator import le
from random import Random

import pytest
from pyspark.sql import functions as F

from boretrace.operators.dominance import count_dominating
from boretrace.operators.skew import TASK_ROWS_SETTING

SCHEMA = "id int, label string, x double, y double, z double"


def make_tied_rows() -> list[tuple]:
    """Build low-cardinality rows so ties and duplicates are common. One group has a single row."""
    rng = Random(4)
    values = [None, -0.0, 0.0, 1.0, 2.5, 7.0]
    labels = ["lone", *rng.choices(["hot", "hot", "cold", None], k=300)]
    return [
        (row_id, label, *rng.choices(values, k=3))
        for row_id, label in enumerate(labels)
    ]


def reference_dominator_counts(rows: list[tuple], measure_count: int) -> dict[int, int]:
    points = [
        (row[1], [-1 if x is None else x for x in row[2:][:measure_count]])
        for row in rows
    ]
    return {
        row_id: sum(
            other_label == label and other != point and all(map(le, other, point))
            for other_label, other in points
        )
        for row_id, (label, point) in enumerate(points)
    }


@pytest.mark.parametrize(
    "measures, task_rows", [("x", 1000), ("xyz", 1000), ("xyz", 100)]
)
def test_counts_match_pairwise_reference(spark, measures, task_rows):
    session = spark.newSession()
    rows = make_tied_rows()
    session.conf.set(TASK_ROWS_SETTING, task_rows)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    input_df = session.createDataFrame(rows, SCHEMA).coalesce(2).cache()
    result_df = count_dominating(input_df, ["label"], list(measures), "beaten_by")
    assert result_df.columns == [*input_df.columns, "beaten_by"]
    expected = reference_dominator_counts(rows, len(measures))
    assert sorted(result_df.select("id", "beaten_by").collect()) == list(
        expected.items()
    )


def test_large_lattice_counts_match_closed_form(spark):
    side = 16
    axes = [
        f"id div {side**power} % {side} AS {axis}" for power, axis in enumerate("xyz")
    ]
    lattice_df = spark.range(side**3).selectExpr("'all' AS label", *axes)
    result_df = count_dominating(lattice_df, ["label"], list("xyz"), "beaten_by")
    is_correct = F.expr("beaten_by = (x + 1) * (y + 1) * (z + 1) - 1")
    assert result_df.groupBy(is_correct).count().collect() == [(True, side**3)]
