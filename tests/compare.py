"""Helpers for running the reference SQL and comparing tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leafline.queries import plain_sql
from leafline.schemas import LANDING_TABLES

COORDINATE_COLUMNS = ("lat", "lon", "block_lat", "block_lon")


class DuckDbReference:
    """Runs the reference SQL in DuckDB over landing tables. Tables in ``overrides`` replace statements of the same name."""

    def __init__(self, data_dir: str | None = None, **overrides: pa.Table):
        self.data_dir = data_dir
        self.db = duckdb.connect()
        self._known = {*overrides, *LANDING_TABLES}
        for name, table in overrides.items():
            self.db.register(name, table)
        for name in LANDING_TABLES.keys() - overrides.keys() if data_dir else ():
            self.db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def result(self, name: str) -> pa.Table:
        """Return a landing table or the result of a named statement. Each statement runs only once."""
        self._create(name)
        return self.query(f"SELECT * FROM {name}")

    def query(self, text: str, *dependencies: str) -> pa.Table:
        """Run arbitrary SQL against the landing tables and the statement results named in ``dependencies``."""
        for name in dependencies:
            self._create(name)
        return self.db.sql(text).to_arrow_table()

    def _create(self, name: str) -> None:
        if name not in self._known:
            for source in plain_sql.sources(name):
                self._create(source)
            self.db.execute(f"CREATE TABLE {name} AS {plain_sql.text(name)}")
            self._known.add(name)


def _is_measure(field: pa.Field) -> bool:
    return field.type == pa.float64() and field.name not in COORDINATE_COLUMNS


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. ``tolerance`` applies only to computed doubles."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not _is_measure(f) and not pa.types.is_list(f.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if _is_measure(field):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = [
                a == b
                for a, b in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
            ].index(False)
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
