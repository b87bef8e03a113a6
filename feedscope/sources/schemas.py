"""Schema definitions and validation for the input and output tables."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIME = TimestampNTZType()

FEED, MESSAGES = "feed_actions", "message_actions"

# User attributes reported by the device with every event.
ATTRIBUTE_TYPES = {
    "gender": INT,
    "age": INT,
    "country": STRING,
    "city": STRING,
    "os": STRING,
    "source": STRING,
    "exp_group": INT,
}
ATTRIBUTES = tuple(ATTRIBUTE_TYPES)

SLICE_TABLE = "daily_slices"
SLICE_KEY = ("event_date", "dimension", "dimension_value")
MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Event schemas as exported by the app. The stored logs add the warehouse load timestamp.
EVENTS = {
    FEED: build_schema(
        user_id=BIGINT, post_id=BIGINT, action=STRING, time=TIME, **ATTRIBUTE_TYPES
    ),
    MESSAGES: build_schema(
        user_id=BIGINT, receiver_id=BIGINT, time=TIME, **ATTRIBUTE_TYPES
    ),
}
SLICES = build_schema(
    event_date=DATE,
    dimension=STRING,
    dimension_value=STRING,
    **dict.fromkeys(MEASURES, BIGINT),
)
TABLES = {
    FEED: StructType([*EVENTS[FEED], StructField("loaded_at", TIME)]),
    MESSAGES: StructType([*EVENTS[MESSAGES], StructField("loaded_at", TIME)]),
    "export_lines": build_schema(
        line_id=BIGINT, file_name=STRING, log_name=STRING, line=STRING
    ),
    "slice_history": SLICES,
    "experiments": build_schema(
        experiment_id=BIGINT,
        title=STRING,
        kind=STRING,
        control_group=INT,
        treatment_group=INT,
        start_date=DATE,
        end_date=DATE,
    ),
    "campaigns": build_schema(
        campaign_id=BIGINT, title=STRING, kind=STRING, start_date=DATE, end_date=DATE
    ),
    "servers": build_schema(
        server_id=BIGINT,
        country=STRING,
        daily_capacity=BIGINT,
        start_date=DATE,
        end_date=DATE,
    ),
}

# Compatible source types for each declared type. Timezone-aware timestamps are read in the session time zone.
_STAND_INS = {
    BIGINT: (INT, ShortType(), ByteType()),
    INT: (ShortType(), ByteType()),
    TIME: (TimestampType(),),
}

# Sentinel values, as SQL literals, that are unlikely to appear in real events.
_MARKERS = {
    BIGINT: "-9223372036854775807L",
    INT: "-2147483647",
    STRING: "'(no such column)'",
    TIME: "TIMESTAMP_NTZ '0001-01-02 03:04:05'",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select, reorder and cast columns to match `schema`. Raises SchemaError listing every mismatched column."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type != field.dataType and actual_type not in _STAND_INS.get(
            field.dataType, ()
        ):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.to(schema)


def check_files(spark: SparkSession, paths: Sequence[str], table: str) -> None:
    """Raise SchemaError, naming the file and column, if any Parquet file under `paths` lacks a declared column.

    Each column gets a sentinel default, which Spark fills in for files missing that column. A second read without
    defaults excludes files that actually contain a sentinel. Only the first invalid file has its schema inspected.
    """
    schema = TABLES[table]
    defaults = [
        StructField(
            f.name, f.dataType, metadata={"EXISTS_DEFAULT": _MARKERS[f.dataType]}
        )
        for f in schema
    ]
    candidates_df = _find_files_missing_columns(spark, paths, StructType(defaults))
    if candidates_df.isEmpty():
        return
    if (
        invalid := candidates_df.subtract(
            _find_files_missing_columns(spark, paths, schema)
        )
        .orderBy("file_path")
        .first()
    ):
        conform(
            spark.read.parquet(unquote(invalid.file_path)),
            schema,
            f"{invalid.file_path} of {table}",
        )


def _find_files_missing_columns(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Return each `file_path` that yields sentinel values when read with `schema`, with per-column match flags."""
    df = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def find_sentinels(fields: list[StructField]) -> DataFrame:
        predicates = [f"{field.name} = {_MARKERS[field.dataType]}" for field in fields]
        matched_df = df.filter(" OR ".join(predicates))
        return matched_df.selectExpr(
            "_metadata.file_path", f"array({', '.join(predicates)}) AS marked_columns"
        )

    # Parquet statistics rule out sentinels without a scan, except in timestamp columns, so query those separately.
    ts_fields = [field for field in schema if field.dataType == TIME]
    return (
        find_sentinels(ts_fields)
        .union(find_sentinels([field for field in schema if field not in ts_fields]))
        .distinct()
    )
