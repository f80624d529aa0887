"""Helpers for building small inputs and comparing results."""

import math
import threading
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarnwatch.definitions import load_sql_definition
from tarnwatch.sources import schemas

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
NAN, INF = math.nan, math.inf

# Jobs write several tables concurrently, and all threads share stdout.
_STDOUT_LOCK = threading.Lock()


def make_timestamp(day: int, hour: int = 12, month: int = 12) -> datetime:
    """Build a UTC timestamp in 2024."""
    return datetime(2024, month, day, hour, tzinfo=UTC)


def make_lab_result(
    site: str | None, name: str | None, value: str | None, **overrides
) -> dict:
    """Build a portal lab result row with defaults for the remaining columns."""
    return {
        "result_id": 1,
        "site_id": site,
        "sample_date": date(2024, 6, 1),
        "sample_media": "Water",
        "characteristic_name": name,
        "result_value": value,
        "loaded_at": make_timestamp(1),
        **overrides,
    }


def make_station(
    site: str, latitude: float | None, longitude: float | None, **overrides
) -> dict:
    """Build a stream station row in the portal's format."""
    coordinates = {"latitude": str(latitude), "longitude": str(longitude)}
    return {"site_id": site, "site_type": "Stream", **coordinates, **overrides}


def place(code: str, latitude: float, longitude: float, **overrides) -> dict:
    """Build a gazetteer row for a ZIP code."""
    coordinates = {"latitude": latitude, "longitude": longitude}
    return {"zip_code": code, "is_override": False, **coordinates, **overrides}


def request(number: int, code: str | None, **overrides) -> dict:
    """Build a search request row, defaulting to a 25-mile radius and all of 2024."""
    return {
        "request_id": number,
        "zip_code": code,
        "radius_miles": 25.0,
        "start_date": date(2024, 1, 1),
        "end_date": date(2024, 12, 31),
        "requested_at": make_timestamp(31, hour=23),
        **overrides,
    }


def reading(
    site: str | None, at: datetime | None, value: float | None, code: str = "00400"
) -> dict:
    """Build a sensor reading row. The default parameter code is pH."""
    return {
        "site_code": site,
        "measured_at": at,
        "reading": value,
        "parameter_code": code,
    }


def write_table(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Append one Parquet file to a table, filling missing columns with nulls."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(
            StructType.fromDDL(schemas.to_ddl(TABLES[name].columns))
        )
        rows = pa.Table.from_pylist(rows, schema)
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict keyed by a unique column."""
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the full formatted physical plan printed by ``explain``."""
    with _STDOUT_LOCK, redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLES:
                conn.from_arrow(pq.read_table(path)).create(path.stem)
        return conn.sql(load_sql_definition(name)).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the reference SQL query ``name``."""
    assert_same_rows(df.toArrow(), run_reference_sql(name, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 7) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)
