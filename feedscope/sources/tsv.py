r"""TSV reader and writer with lossless round trips.

Uses the database dump dialect: nothing is quoted, `\N` is null, and backslashes, tabs and line
breaks in text are escaped with a backslash. Each row is therefore a single line, so large files stay
splittable, unlike quoted multi-line CSV.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedscope.sources.schemas import STRING, build_schema

NULL_FIELD = r"\N"

# Special characters and their escape sequences.
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}

# Readers skip whitespace-only lines, so such rows are prefixed with this escape, which decodes to an empty string.
_EMPTY_ESCAPE = r"\&"

_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "encoding": "UTF-8",
    "quote": "",
    # The writer quotes lines that start with the comment character, so use one that never appears in the output.
    "comment": "\0",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, folder: str, name: str) -> str:
    """Write `df` to `folder/name` as TSV files with headers, overwriting any previous export.

    Returns the output path.
    """
    path = f"{folder}/{name}"
    encoded_df = df.select([_encode(field).alias(field.name) for field in df.schema])
    if all(field.dataType == STRING for field in df.schema):
        first_col = df.columns[0]
        is_blank = concat(*df.columns).rlike(r"\A[\x00-\x20]*\z")
        encoded_df = encoded_df.withColumn(
            first_col, concat_ws("", when(is_blank, _EMPTY_ESCAPE), first_col)
        )
    encoded_df.write.mode("overwrite").options(**_CSV_OPTIONS, extension="tsv").csv(
        path
    )
    return path


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a TSV export with the given schema. Fails on a header mismatch or a value of the wrong type."""
    reader = spark.read.schema(build_schema(**dict.fromkeys(schema.names, STRING)))
    encoded_df = reader.options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    ).csv(path)
    return encoded_df.select([_decode(field).alias(field.name) for field in schema])


def _encode(field: StructField) -> Column:
    text = col(field.name).cast("string")
    if field.dataType == STRING:
        for character, escape in {"\\": "\\\\", **_ESCAPES}.items():
            text = replace(text, lit(character), lit(escape))
    return coalesce(text, lit(NULL_FIELD))


def _decode(field: StructField) -> Column:
    # The CSV reader turns an empty field into null; in this dialect it is the empty string.
    text = coalesce(col(field.name), lit(""))
    if field.dataType != STRING:
        return when(text != NULL_FIELD, text.cast(field.dataType))
    # Split on escaped backslashes first so they are not parsed as the start of another escape sequence.
    unescaped = array_join(transform(split(text, r"\\\\"), _unescape), "\\")
    return when(~text.contains("\\"), text).when(text != NULL_FIELD, unescaped)


def _unescape(text: Column) -> Column:
    for character, escape in {**_ESCAPES, "": _EMPTY_ESCAPE}.items():
        text = replace(text, lit(escape), lit(character))
    return text
