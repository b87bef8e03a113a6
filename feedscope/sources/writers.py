"""Result tables under fixed names in a job's output folder. Writing the same result again changes nothing."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from feedscope.execution import run_concurrently
from feedscope.sources import files


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Gather the rows of each output folder into few files, while a large folder still gets many tasks."""
    return df.hint("rebalance", column)


def write_table(
    df: DataFrame, folder: str, name: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Store `df` as the Parquet table `folder/name` and return the rows as stored."""
    df.write.mode("overwrite").options(**(options or {})).parquet(f"{folder}/{name}")
    return _read_with_schema_of(df, f"{folder}/{name}")


def replace_partitions(df: DataFrame, folder: str, name: str, column: str) -> DataFrame:
    """In the table `folder/name`, laid out by `column`, replace the values that occur in `df`. Returns the table."""
    writer = (
        rebalance_by(df, column)
        .write.partitionBy(column)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.mode("overwrite").parquet(f"{folder}/{name}")
    return _read_with_schema_of(df, f"{folder}/{name}")


def truncate_missing_partitions(
    df: DataFrame, path: str, column: str, recomputed: Iterable[object]
) -> None:
    """Store no rows for those `recomputed` values of `column` that the table at `path` has and `df` lacks."""
    present = {row[0] for row in df.select(column).distinct().collect()}
    stored = {
        folder.name for folder in files.glob_paths(df.sparkSession, path, f"{column}=*")
    }
    for name in stored.intersection(
        f"{column}={value}" for value in recomputed if value not in present
    ):
        write_table(df.drop(column).limit(0), path, name)


def write_tables(
    folder: str, **tables: DataFrame | Callable[[], DataFrame]
) -> dict[str, DataFrame]:
    """Store several tables side by side and return each as stored.

    A table whose construction runs jobs of its own can be given as a function, so that those overlap too.
    """

    def store(name: str) -> DataFrame:
        table = tables[name]
        return write_table(
            table if isinstance(table, DataFrame) else table(), folder, name
        )

    return dict(
        zip(tables, run_concurrently(*(partial(store, name) for name in tables)))
    )


def write_text(texts: DataFrame, folder: str, name: str) -> None:
    """Store a single string column as plain text files in `folder/name`."""
    texts.write.mode("overwrite").text(f"{folder}/{name}")


def append_missing(rows: DataFrame, folder: str, name: str, key: str) -> None:
    """Add to the table `folder/name` those rows whose `key` it does not hold yet."""
    path = f"{folder}/{name}"
    files.make_folder(rows.sparkSession, path)
    rows.join(_read_with_schema_of(rows, path), key, "left_anti").hint(
        "rebalance", key
    ).write.mode("append").parquet(path)


def _read_with_schema_of(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
