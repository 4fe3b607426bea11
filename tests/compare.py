"""Compare query results with reference SQL run in DuckDB, or with one another."""

import io
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str, **views: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir``; ``views`` add or override tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS.keys() - views.keys():
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        for name, table in views.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_records(
    table: DataFrame | pa.Table | list[dict], *order_by: str
) -> list[dict]:
    """Collect a table's rows as dictionaries, sorted by the ``order_by`` columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = table.to_pylist() if isinstance(table, pa.Table) else table
    return sorted(
        rows, key=lambda row: [(row[name] is not None, row[name]) for name in order_by]
    )


def column_values(
    table: DataFrame | pa.Table | list[dict], name: str, *order_by: str
) -> list:
    """Return one column's values, sorted by the ``order_by`` columns."""
    return [row[name] for row in collect_records(table, *order_by)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-9, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
    tolerance: float = 1e-7,
) -> None:
    """Assert that both tables have the same rows, ignoring order. Floats may differ within ``tolerance``."""
    actual, expected = collect_records(actual), collect_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sort_columns = [
        name
        for name in actual[0]
        if all(
            isinstance(row[name], int | str | datetime | date | None) for row in actual
        )
    ]
    for actual_row, expected_row in zip(
        collect_records(actual, *sort_columns), collect_records(expected, *sort_columns)
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_has_rank(
    estimate: float, values: Iterable[float], share: float, relative_error: float
) -> None:
    """Assert that ``estimate`` is in ``values`` and ranks within ``relative_error`` of the quantile ``share``."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
    max_rank = bisect_right(sorted_values, estimate + 1e-9)
    rank_tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, f"{estimate} is not among the values"
    assert (
        min_rank - rank_tolerance
        <= share * len(sorted_values)
        <= max_rank + rank_tolerance
    ), f"{estimate} ranks {min_rank} of {len(sorted_values)}"


def assert_valid_predictions(rows: list[dict]) -> None:
    """Assert that each row's class probabilities sum to 1 and the predicted class is the most probable."""
    assert rows
    for row in rows:
        probabilities = [value for name, value in row.items() if name.startswith("p_")]
        assert min(probabilities) >= 0 and math.isclose(sum(probabilities), 1)
        assert row[f"p_{row['predicted'].lower()}"] == max(probabilities)
