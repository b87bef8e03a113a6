"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[PurePosixPath]:
    """List the files and directories under `folder` that match a glob pattern, as relative paths."""
    file_system, hadoop_path = _resolve(spark, f"{folder}/{pattern}")
    depth = len(PurePosixPath(pattern).parts)
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return [PurePosixPath(*path.split("/")[-depth:]) for path in matches]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)
