"""Helpers for comparing Spark results with the reference SQL and inspecting query plans."""

import io
import json
import math
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from jobstrata.definitions import load_sql_definition
from jobstrata.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` against the tables in ``data_dir``."""
    return run_sql(load_sql_definition(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts = Counter(_rows(actual))
    expected_counts = Counter(_rows(expected))
    extra, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        pair for pair in zip(extra, missing) if not all(map(_is_close, *pair))
    ]
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert not mismatches, f"{len(mismatches)} rows differ: {mismatches[:3]}"


def plan(rows: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def rows_scanned(collected_df: DataFrame) -> int:
    """Return the number of rows output by the Parquet scans of an already collected DataFrame."""

    def count_scanned_rows(node) -> int:
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_scanned_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        return sum(
            count_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_scanned_rows(collected_df._jdf.queryExecution().executedPlan())


def _rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalise_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    )
    return list(zip(*columns))


def _normalise_value(column: str, value: object) -> object:
    if column == "payload" and isinstance(value, str):
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    if isinstance(value, dict | list):
        return repr(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None) - value.utcoffset()
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(one: object, other: object) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else one == other
    )


def shuffled_rows(rows: DataFrame) -> int:
    """Return the total shuffle records written by an already executed DataFrame."""
    total = 0
    nodes = [rows._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += map(node.children().apply, range(node.children().size()))
    return total
