"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

import io
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error

from jamhouse.sources.folders import Folder


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, as scalars for one column or tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class ScanResult(NamedTuple):
    """A query result with the number of files and rows scanned after pruning and data skipping."""

    result: pa.Table
    files: int
    rows: int


def measure_scans(df: DataFrame, table_name: str) -> ScanResult:
    """Execute a query and sum the file scan metrics for the given table."""
    result, num_files, num_rows = df.toArrow(), 0, 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif node_type != "FileSourceScanExec":
            stack += map(node.children().apply, range(node.children().size()))
        elif f"/{table_name}/" in node.relation().location().rootPaths().toString():
            num_files += node.metrics().apply("numFiles").value()
            num_rows += node.metrics().apply("numOutputRows").value()
    return ScanResult(result, num_files, num_rows)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job failure."""


def crash_when_publishing(table_name: str):
    """Return a context manager that fails a job after it writes files for ``table_name`` but before publishing."""
    original_publish = Folder.publish_text

    def publish_or_crash(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table_name):
            raise SimulatedCrash
        original_publish(folder, name, text)

    return patch.object(Folder, "publish_text", publish_or_crash)


def inject_failure(df: DataFrame) -> DataFrame:
    """Add a filter that raises an error when evaluated, to simulate a mid-job failure."""
    return df.where(raise_error("failure made up for the test").isNull())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = _to_sorted_table(actual), _to_sorted_table(expected)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], set(schemas[0]) ^ set(schemas[1])
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-11,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        idx = int(matches.argmin())
        assert (
            matches.all()
        ), f"{name}: {actual.slice(idx, 1).to_pylist()} != {expected.slice(idx, 1).to_pylist()}"


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
