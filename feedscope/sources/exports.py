"""Strict parsing of the raw, tab-separated event exports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, split
from pyspark.sql.types import DataType, StructField, StructType

from feedscope.sources.schemas import BIGINT, DATE, EVENTS, INT, STRING, TABLES, TIME
from feedscope.sources.tsv import NULL_FIELD

_ACCEPTED = "status = 'ok'"
_REJECTED = "status NOT IN ('ok', 'header')"

# Spark's casts accept whitespace, signs and abbreviated formats, so validate the exact format before casting.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_lines(lines_df: DataFrame, logs: Sequence[str] = tuple(EVENTS)) -> DataFrame:
    """Parse and validate each export line against its log's schema in a single pass. Supports streaming input.

    Keeps the input columns and adds `status` ('ok', 'header' or the first validation error) and the typed event
    columns of `logs`. `line` is null for valid lines; the event columns are null for all other lines.
    """
    types = {field.name: field.dataType for log in logs for field in EVENTS[log]}
    field_count = _case_by_log({log: len(EVENTS[log]) for log in logs})
    integer_cols = [name for name in types if types[name] in (INT, BIGINT)]
    status_expr = f"""
        CASE WHEN coalesce(line, '') = '' THEN 'empty'
             WHEN fields[0] = 'user_id' THEN 'header'
             WHEN {field_count} IS NULL THEN 'unknown_log'
             WHEN size(fields) != {field_count} THEN 'field_count'
             WHEN user_id_text IS NULL OR time_text IS NULL THEN 'missing_key'
             WHEN {_any_cast_failed(integer_cols)} THEN 'bad_number'
             WHEN {_any_cast_failed(["time"])} THEN 'bad_time'
             ELSE 'ok' END"""
    return (
        lines_df.withColumn("fields", split("line", "\t"))
        .selectExpr(
            "*", *(f"{_field_text(name, logs)} AS {name}_text" for name in types)
        )
        .selectExpr(
            "*", *(f"{_strict_cast(name, types[name])} AS {name}" for name in types)
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            *lines_df.columns,
            "status",
            *(f"if({_ACCEPTED}, {name}, NULL) AS {name}" for name in types),
        )
        .withColumn("line", expr(f"if({_ACCEPTED}, NULL, line)"))
    )


def stored_schema(log: str) -> StructType:
    """Return the schema of a log ingested from exports: its declared columns plus `line_id` and `event_date`."""
    return StructType(
        [StructField("line_id", BIGINT), *TABLES[log], StructField("event_date", DATE)]
    )


def accepted_events(parsed_df: DataFrame, log: str) -> DataFrame:
    """Return a log's valid events in its `stored_schema`, with `loaded_at` set to the current minute."""
    return parsed_df.filter(expr(_ACCEPTED) & (col("log_name") == log)).selectExpr(
        "line_id",
        *EVENTS[log].names,
        "cast(date_trunc('minute', current_timestamp()) AS timestamp_ntz) AS loaded_at",
        "to_date(time) AS event_date",
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, with the rejection reason in `status`."""
    return parsed_df.filter(_REJECTED).select(
        "line_id", "file_name", "log_name", "status", "line"
    )


def summarize_files(parsed_df: DataFrame) -> DataFrame:
    """Return each file's header, accepted and rejected counts (summing to its line count) and latest event time."""
    return parsed_df.groupBy("log_name", "file_name").agg(
        expr("count_if(status = 'header') AS headers"),
        expr(f"count_if({_ACCEPTED}) AS accepted"),
        expr(f"count_if({_REJECTED}) AS rejected"),
        expr("max(time) AS last_time"),
    )


def _case_by_log(values: dict[str, int]) -> str:
    branches = " ".join(f"WHEN '{log}' THEN {value}" for log, value in values.items())
    return f"CASE log_name {branches} END"


def _field_text(name: str, logs: Sequence[str]) -> str:
    index_expr = _case_by_log(
        {
            log: EVENTS[log].names.index(name)
            for log in logs
            if name in EVENTS[log].names
        }
    )
    return f"nullif(get(fields, {index_expr}), r'{NULL_FIELD}')"


def _strict_cast(name: str, data_type: DataType) -> str:
    if data_type == STRING:
        return f"{name}_text"
    pattern = _TIMESTAMP_PATTERN if data_type == TIME else _INTEGER_PATTERN
    return f"if({name}_text RLIKE r'{pattern}', try_cast({name}_text AS {data_type.simpleString()}), NULL)"


def _any_cast_failed(names: Iterable[str]) -> str:
    return " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in names
    )
