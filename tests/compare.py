"""Helpers for order-insensitive row comparison and for running DuckDB SQL on the input tables."""

import datetime
import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaymill.sources.tables import INPUT_TABLES, table_location

Rows = DataFrame | Iterable[Sequence]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB would wrongly infer that a column has none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for name in INPUT_TABLES:
            location = Path(table_location(data_dir, name))
            if location.exists():
                files = location / "*.parquet" if location.is_dir() else location
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect ``result`` as tuples in row order, with timestamps as UTC instants."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from files."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stage_ids = {
        stage_id
        for job in jobs
        if job
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def assert_same_rows(actual: Rows, expected: Rows, tolerance: float = 1e-11) -> None:
    """Assert that both inputs are the same multiset of rows, with doubles within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(*pair, tolerance) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` matches the column names, types and rows of ``sql`` on ``data_dir``."""
    expected = run_duckdb(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 10
        )
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    def format_value(value: object) -> str:
        if isinstance(value, datetime.datetime):
            return str(value.timestamp())
        return f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)

    return [format_value(value) for value in row]
