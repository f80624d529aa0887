"""Create a copy of a dataset with synthetic data quality issues for testing."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN, TABLES, write_table

# Columns that the library may assume are non-null.
_NON_NULL_COLUMNS = {
    "lab_results": {"result_id", "loaded_at"},
    "stations": {"site_id"},
    "sensor_readings": {"received_at"},
    "sensor_responses": {"response_id", "fetched_at"},
    "sensor_site_files": {"file_id", "fetched_at"},
    "zip_places": {"zip_code", "is_override"},
    "search_requests": {"request_id", "requested_at"},
    "waterbody_records": set(),
    "water_samples": {"sample_id"},
    "coverage_results": {"survey_id"},
    "holdout_predictions": {"case_id", "model_name"},
    "model_files": {"file_path"},
}

# In these tables, rows that match on the non-null columns are exact duplicates.
_EXACT_DUPLICATE_TABLES = {"stations", "holdout_predictions"}
_TABLES_ALLOWING_DUPLICATES = {
    "lab_results",
    "sensor_readings",
    "waterbody_records",
    *_EXACT_DUPLICATE_TABLES,
}
_N_FILES = 3


def make_dirty_copy(data_dir: str, target_dir: Path) -> str:
    """Copy every table, injecting random nulls, NaNs, infinities and duplicates and shuffling rows."""
    rng = random.Random(7)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in _EXACT_DUPLICATE_TABLES:
            rows = list(
                {
                    tuple(row[key] for key in non_null_columns): row for row in rows
                }.values()
            )
        nullable_columns = [
            column for column in TABLES[name].columns if column not in non_null_columns
        ]
        for row in rng.sample(rows, len(rows) // 10):
            column = rng.choice(nullable_columns)
            is_double = TABLES[name].columns[column] == "double"
            row[column] = rng.choice([None, NAN, INF, -INF]) if is_double else None
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 20)
        rng.shuffle(rows)
        for part in range(_N_FILES):
            write_table(
                target_dir,
                name,
                pa.Table.from_pylist(rows[part::_N_FILES], table.schema),
            )
    return str(target_dir)
