"""Ad-hoc Spark SQL over tables registered in a catalog namespace."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedscope.sources import files

NAMESPACE_PLACEHOLDER = "{db}"

# Matches raw and escaped string literals, quoted identifiers and comments.
_QUOTED_TEXT = re.compile(
    r"""( \b[rR]'[^']*' | \b[rR]"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/ )""",
    re.DOTALL | re.VERBOSE,
)


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return ".".join(f"`{part}`" for part in name.split("."))


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create the namespace if it does not exist, with its location under `folder`."""
    name = _quote_identifier(namespace)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} {_location_clause(spark, f'{folder}/{namespace}.db')}"
    )


def register_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    path: str,
    schema: StructType | None = None,
    partition_by: str | None = None,
) -> None:
    """Register the Parquet files at `path` as the external table `namespace.table`.

    If `schema` is omitted, the schema and partitioning are inferred from the files. Repeated calls pick up new
    files and partitions. Raises ValueError if the table already exists with a different location.
    """
    name = _quote_identifier(f"{namespace}.{table}")
    columns_ddl = f"({schema.toDDL()})" if schema else ""
    partition_ddl = (
        f"PARTITIONED BY ({_quote_identifier(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {columns_ddl} USING parquet {partition_ddl} {_location_clause(spark, path)}"
    )
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if "Location" not in details or files.qualify_path(
        spark, details["Location"]
    ) != files.qualify_path(spark, path):
        raise ValueError(f"table {namespace}.{table} exists and does not read {path}")
    if "# Partition Information" in details:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def run_sql(
    spark: SparkSession,
    sql: str,
    namespace: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SQL statement, substituting the namespace for `{db}` and binding `:name` parameters.

    Quoted text is left unchanged. Spark binds parameters as values, so they are never parsed as SQL.
    """
    parts = _QUOTED_TEXT.split(sql)
    parts[::2] = [
        part.replace(NAMESPACE_PLACEHOLDER, _quote_identifier(namespace))
        for part in parts[::2]
    ]
    return spark.sql("".join(parts), args=dict(parameters or {}))
