"""Helpers for building small test tables and comparing results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from boretrace.catalog import build_sql_query
from boretrace.functions.readings import BREAKTHROUGH_MARKER
from boretrace.operators import skew
from boretrace.sources.run_files import ENCODING, HEADERS
from boretrace.sources.schemas import SCHEMAS

Rows = Sequence[Mapping]

ON, OFF = b"\1\0", b"\0\0"

_ARROW_TYPES = {
    "array<bigint>": pa.list_(pa.int64()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing values are null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, tables: Mapping[str, Rows], part: int = 0) -> str:
    """Write one Parquet file per input table in ``folder``; omitted tables get a file with no rows."""
    for table_name in SCHEMAS:
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_dir / f"part-{part}.parquet",
        )
    return str(folder)


def make_run_file(layout: str, *lines: str) -> bytes:
    """Return the encoded contents of a run file with the given data lines."""
    return "".join(f"{line}\r\n" for line in (HEADERS[layout], *lines)).encode(ENCODING)


def make_upload(
    run_id: int, *lines: str, revision: int = 1, folder: str = "trial"
) -> dict:
    """Build a ``run_files`` row for a five-column file with the given data lines."""
    metadata = {
        "rig_id": "rig-a",
        "folder": folder,
        "file_name": "run.csv",
        "uploaded_at": timestamp_at(run_id),
    }
    return {
        "run_id": run_id,
        "revision": revision,
        **metadata,
        "content": make_run_file("L5", *lines),
    }


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight on the date used for test logger data."""
    return datetime(2026, 5, 1) + timedelta(seconds=seconds)


def message(launch_id: int, seq: int, seconds: float, **values: object) -> dict:
    """Build a live feed row whose arrival time is ``timestamp_at(seconds)``."""
    source_ids = {"launch_id": launch_id, "rig_id": "rig-a"}
    return {**source_ids, "seq": seq, "arrived_at": timestamp_at(seconds), **values}


def make_run(run_id: int, **labels: object) -> dict:
    """Build a ``runs`` row with the given labels."""
    defaults = {"rig_id": "rig-a", "started_at": datetime(2025, 1, 1), "layout": "L6"}
    return {"run_id": run_id, **defaults, **labels}


def make_hole_samples(
    run_id: int, step_s: float = 1 / 64, **channels: Sequence[float | None]
) -> list[dict]:
    """Build evenly spaced run samples from the channel values, then a breakthrough marker row."""
    readings = [dict(zip(channels, values)) for values in zip(*channels.values())]
    return [
        {
            "run_id": run_id,
            "rig_id": "rig-a",
            "row_no": row_no,
            "t_s": row_no * step_s,
            **row,
        }
        for row_no, row in enumerate([*readings, {"marker": BREAKTHROUGH_MARKER}], 1)
    ]


@contextmanager
def override_skew_threshold(spark: SparkSession, rows: int = 60) -> Iterator[None]:
    """Temporarily treat groups larger than ``rows`` as skewed (too large for one task)."""
    spark.conf.set(skew.TASK_ROWS_SETTING, rows)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "BLOCK_ROWS", rows)
            yield
    finally:
        spark.conf.unset(skew.TASK_ROWS_SETTING)


def run_cases_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` with the ``name`` parameter of each selected test using the calling fixture.

    Small Spark jobs leave most cores idle, so the cases run concurrently.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    case_names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    # Create the base temp directory up front so that threads don't race to create it.
    request.getfixturevalue("tmp_path_factory").getbasetemp()
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_case, name) for name in case_names}


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            if table_name in sql:
                connection.register(
                    "loaded", pq.read_table(f"{data_dir}/{table_name}.parquet")
                )
                connection.execute(f"CREATE TABLE {table_name} AS FROM loaded")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str | Path, query_name: str) -> pa.Table:
    """Run the named reference SQL query and return its result."""
    return query(data_dir, build_sql_query(query_name))


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-10,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        matches = matches & (
            actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        )
        mismatch_indices = np.flatnonzero(~matches)[:3]
        assert matches.all(), (
            name,
            actual.take(mismatch_indices).to_pylist(),
            expected.take(mismatch_indices).to_pylist(),
        )


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )
