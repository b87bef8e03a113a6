"""Helpers for building small inputs and for comparing results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedscope.sources.schemas import TABLES

DEFAULT_ATTRIBUTES = {
    "gender": 0,
    "age": 30,
    "country": "Aland",
    "city": "Port",
    "os": "iOS",
    "source": "organic",
    "exp_group": 1,
}


def day(text: str) -> date:
    return date.fromisoformat(text)


def _event_row(
    user_id: int, time: str, loaded_at: str | None = None, **columns: object
) -> dict:
    timestamps = {
        "time": datetime.fromisoformat(time),
        "loaded_at": datetime.fromisoformat(loaded_at or time),
    }
    return {"user_id": user_id, **timestamps, **DEFAULT_ATTRIBUTES, **columns}


def feed_row(
    user_id: int,
    time: str,
    action: str | None = "view",
    post_id: int | None = 1,
    **columns,
) -> dict:
    return _event_row(user_id, time, action=action, post_id=post_id, **columns)


def message_row(user_id: int, receiver_id: int | None, time: str, **columns) -> dict:
    return _event_row(user_id, time, receiver_id=receiver_id, **columns)


def experiment_row(
    experiment_id: int, kind: str, control: int, treatment: int, start: str, end: str
) -> dict:
    arms = {"control_group": control, "treatment_group": treatment}
    return {
        "experiment_id": experiment_id,
        "title": "",
        "kind": kind,
        **arms,
        **_dates(start, end),
    }


def campaign_row(campaign_id: int, kind: str, start: str, end: str) -> dict:
    return {"campaign_id": campaign_id, "title": "", "kind": kind, **_dates(start, end)}


def _dates(start: str, end: str) -> dict:
    return {"start_date": day(start), "end_date": day(end)}


def write_input_files(data_dir: Path, **tables: Iterable[dict] | pa.Table) -> str:
    """Append one Parquet file to each given table in `data_dir`, creating any other missing tables as empty."""
    for name, schema in TABLES.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, [])
            table = (
                rows
                if isinstance(rows, pa.Table)
                else pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
            )
            pq.write_table(
                table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
            )
    return str(data_dir)


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows, using Arrow so that reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def make_units_df(
    spark: SparkSession, experiments: dict[int, Sequence[Sequence[tuple[int, int]]]]
) -> DataFrame:
    """Create a DataFrame of experiment units from each experiment's control and treatment lists of (likes, views)."""
    rows = [
        (
            experiment_id,
            group,
            group == 0,
            1_000_000 * group + user,
            likes,
            views,
            likes / views if views else None,
        )
        for experiment_id, arms in experiments.items()
        for group, arm in enumerate(arms)
        for user, (likes, views) in enumerate(arm)
    ]
    columns = "experiment_id long, exp_group int, is_control boolean, user_id long, likes long, views long"
    return make_df(spark, rows, f"{columns}, ctr double")


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_by_key(result: DataFrame | pa.Table, *key: str) -> dict:
    """Index rows by a key, which must be unique. Single-column keys are scalars; composite keys are tuples."""
    rows = to_records(result)
    by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in to_records(result)]


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats within a tolerance."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = query(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows_equal(df, to_tuples(expected))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return type(value) is type(wanted) and value == wanted
