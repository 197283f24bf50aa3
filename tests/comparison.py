"""Compare Spark results with DuckDB SQL run on the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Floating-point columns compared with a tolerance, because summation order affects their values.
_ROUNDED_COLUMNS = {"p95_interpolated", "mean_p95", "baseline_mean", "alert_level"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
        conn.read_parquet(str(source)).create_view(table_path.stem)
    return conn


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the SQL result and estimates are within bounds.

    Rows are joined on all columns that are neither estimated nor subject to rounding error.
    """
    with connect_duckdb(data_dir) as conn:
        conn.register("actual", result_df.toArrow())
        conn.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            _get_column_types(conn, name) for name in ("actual", "expected")
        )
        estimated_cols = [
            name for name in actual_schema if f"{name}_low" in expected_schema
        ]
        expected_cols = [
            name.removesuffix("_low")
            for name in expected_schema
            if not name.endswith("_high")
        ]
        assert list(actual_schema) == expected_cols
        assert {
            name: expected_schema.get(name, actual_schema[name])
            for name in actual_schema
        } == actual_schema

        rounded_cols = _ROUNDED_COLUMNS.intersection(actual_schema)
        join_keys = [
            name
            for name in actual_schema
            if name not in {*estimated_cols, *rounded_cols}
        ]
        join_condition = " AND ".join(
            f'a."{name}" IS NOT DISTINCT FROM e."{name}"' for name in join_keys
        )
        predicates = ["a.copies = e.copies"]
        predicates += [
            _build_bounds_predicate(name, f"e.{name}_low", f"e.{name}_high")
            for name in estimated_cols
        ]
        predicates += [
            _build_bounds_predicate(name, f"e.{name} - 1e-8", f"e.{name} + 1e-8")
            for name in rounded_cols
        ]
        mismatches = conn.sql(f"""
            SELECT a::VARCHAR AS actual, e::VARCHAR AS expected
            FROM (SELECT *, count(*) AS copies FROM actual GROUP BY ALL) AS a
            FULL JOIN (SELECT *, count(*) AS copies FROM expected GROUP BY ALL) AS e ON {join_condition}
            WHERE ({" AND ".join(predicates)}) IS NOT TRUE
            LIMIT 5
            """).fetchall()
        assert not mismatches, "\n".join(
            f"got {actual_row}\nnot {expected_row}"
            for actual_row, expected_row in mismatches
        )
        assert len(conn.table("actual")) == len(conn.table("expected"))


def _get_column_types(conn: duckdb.DuckDBPyConnection, table: str) -> dict[str, str]:
    return {row[0]: row[1] for row in conn.sql(f"DESCRIBE {table}").fetchall()}


def _build_bounds_predicate(column: str, low: str, high: str) -> str:
    return (
        f"(a.{column} BETWEEN {low} AND {high} OR a.{column} IS NULL AND {low} IS NULL)"
    )
