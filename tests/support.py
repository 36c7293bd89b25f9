"""Test helpers for building small input tables and comparing results."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gustline.settings import Boosting, Forest, Settings, Training
from gustline.sources.schemas import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
MONDAY = datetime(2025, 1, 6)

CONDITIONS = {"wind_speed": 10.0, "wind_direction": 90.0, "turbulence_intensity": 0.125}

# Small ensembles for tests that cover pipeline logic rather than model accuracy.
FAST_TRAINING_SETTINGS = Settings(
    training=Training(forest=Forest(trees=10, depth=7), boosting=Boosting(trees=4))
)


class DataFolder:
    """A directory of input tables. Each call to `add` appends one Parquet file to a table."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder, self.path = folder, str(folder)

    def add(self, table: str, rows: list[dict], schema: str | None = None) -> None:
        arrow_schema = to_arrow_schema(
            StructType.fromDDL(schema or TABLE_SCHEMAS[table])
        )
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(exist_ok=True)
        file_name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema), table_dir / file_name)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_last_write_rows(table) -> int:
    files = Path(table.path, table.versions()[-1]).rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def make_raw_scenario(
    record_id: int, layout_id="Layout1", scenario_id="S1", hour=0, **values
) -> dict:
    """Build a raw_scenarios row from valid defaults, overridden by `values`."""
    return {
        "record_id": record_id,
        "layout_id": layout_id,
        "scenario_id": scenario_id,
        "exported_at": MONDAY + timedelta(hours=hour),
        **CONDITIONS,
        "turbine_power": [1000.0, 2000.0],
        "turbine_wind_speed": [9.0, 8.0],
        "yaw_angles": [0.0, 5.0],
        **values,
    }


def scenario(layout_id="Layout1", scenario_id="S1", **values) -> dict:
    """Build a stored_scenarios or split_scenarios row from valid defaults, overridden by `values`."""
    return {
        "layout_id": layout_id,
        "scenario_id": scenario_id,
        "file_no": 0,
        "split": "train",
        **CONDITIONS,
        "num_turbines": 2,
        "total_power": 3000.0,
        **values,
    }


def make_registry_row(version_no: int, is_champion=True, **values) -> dict:
    """Build a model_registry row whose model predicts 100 kW per m/s unless overridden by `values`."""
    return {
        "version_no": version_no,
        "model_name": "linear",
        "is_champion": is_champion,
        "registered_at": MONDAY,
        "feature_names": ["wind_speed"],
        "intercept": 0.0,
        "weights": [100.0],
        "trees": [],
        **values,
    }


def make_api_request(request_id: str, body: dict | list, day: int = 0) -> dict:
    """Build an api_requests row, using the batch endpoint when the body is a list."""
    return {
        "request_id": request_id,
        "received_at": MONDAY + timedelta(days=day),
        "endpoint": "/predict_batch" if isinstance(body, list) else "/predict",
        "body": json.dumps(body),
    }


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                # Load through Arrow because DuckDB relies on Parquet statistics, which omit NaN.
                connection.from_arrow(pq.read_table(path)).to_table(table)
        return connection.sql(sql).to_arrow_table()


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = collect_dicts(df)
    indexed = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(indexed) == len(rows), f"{keys} is not unique"
    return indexed


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def _row_sort_key(row: dict) -> tuple:
    """Return a sort key with exact values first, so floating-point error cannot misalign rows."""
    exact = [repr(v) for v in row.values() if not isinstance(v, float | list)]
    rounded = [f"{round(v, 7) + 0.0:.6g}" for v in row.values() if isinstance(v, float)]
    return exact, rounded


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns match in order and rows match in any order, within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(t.to_pylist(), key=_row_sort_key) for t in (actual, expected))
    ):
        assert _is_close(
            [*actual_row.values()], [*expected_row.values()]
        ), f"{actual_row} differs from {expected_row}"


def filter_finite(values) -> np.ndarray:
    numbers = np.array(
        [NAN if value is None else value for value in values], dtype=float
    )
    return numbers[np.isfinite(numbers)]


def compute_exact_ks_statistic(a, b) -> float | None:
    """Compute the two-sample Kolmogorov-Smirnov statistic over the finite values by brute force."""
    a, b = np.sort(filter_finite(a)), np.sort(filter_finite(b))
    if not len(a) or not len(b):
        return None
    points = np.concatenate([a, b])
    ecdfs = [
        np.searchsorted(sample, points, "right") / len(sample) for sample in (a, b)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())
