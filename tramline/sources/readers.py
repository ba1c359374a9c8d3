"""Read source tables and enforce their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tramline.functions.conversions import compact_date
from tramline.sources import schemas

_FORMAT_OPTIONS = {"csv": {"header": "true", "escape": '"'}}


class SchemaError(ValueError):
    """Raised when a source is missing a declared column."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "the source"
) -> DataFrame:
    """Select the declared columns in schema order and cast them to their declared types.

    Names are matched case-insensitively because casing varies between feeds (`w_1stIn`). Extra
    columns are dropped. Missing columns raise `SchemaError` instead of being filled with nulls.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    missing_columns = [name for name in schema.names if name not in source_fields]
    if missing_columns:
        raise SchemaError(f"{source} lacks the column(s) {', '.join(missing_columns)}")
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.selectExpr(
        *(
            f"{_build_cast_expr(source_fields[field.name], field.dataType)} AS {field.name}"
            for field in schema
        )
    )


def _build_cast_expr(field: StructField, target_type: DataType) -> str:
    column = f"`{field.name}`"
    if field.dataType == target_type:
        return column
    if target_type == DateType() and isinstance(field.dataType, NumericType):
        return compact_date(f"string(try_cast({column} AS bigint))")
    if target_type == DateType() and field.dataType == StringType():
        return f"coalesce({compact_date(column)}, try_cast({column} AS date))"
    if target_type == LongType():
        column = f"try_cast({column} AS decimal(38, 0))"
    return f"try_cast({column} AS {target_type.simpleString()})"


def read_source(
    spark: SparkSession,
    location: str,
    schema: StructType,
    source_format: str = "parquet",
) -> DataFrame:
    """Read a source and conform it to `schema`, failing fast if a column is missing.

    `source_format` is any Spark file format (parquet, orc, json, csv with a header), or "table"
    when `location` names a catalog table.
    """
    if source_format == "table":
        return conform_to_schema(spark.table(location), schema, location)
    options = _FORMAT_OPTIONS.get(source_format, {})
    return conform_to_schema(
        spark.read.load(location, format=source_format, **options), schema, location
    )


def read_source_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `source_dir`, with a soft limit of `max_bytes` per micro-batch.

    Existing data is validated first because a stream would silently read missing columns as null.
    """
    try:
        read_source(spark, source_dir, schema)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    reader = spark.readStream.schema(schema)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(source_dir)


def _source_property(name: str, schema: StructType) -> cached_property:
    return cached_property(
        lambda self: read_source(self.spark, self.path(name), schema)
    )


class SourceFolder:
    """A directory of source tables, each stored as `NAME.parquet` and loaded on first access."""

    matches = _source_property("matches_raw", schemas.MATCHES)
    match_changes = _source_property("match_changes", schemas.MATCH_CHANGES)
    match_lines = _source_property("match_lines", schemas.MATCH_LINES)
    players = _source_property("players_raw", schemas.PLAYERS)
    players_reload = _source_property("players_reload", schemas.PLAYERS)
    stories = _source_property("match_stories", schemas.STORIES)
    story_changes = _source_property("story_changes", schemas.STORY_CHANGES)
    chat_questions = _source_property("chat_questions", schemas.CHAT_QUESTIONS)
    analyst_questions = _source_property("analyst_questions", schemas.ANALYST_QUESTIONS)
    search_requests = _source_property("search_requests", schemas.SEARCH_REQUESTS)
    metric_requests = _source_property("metric_requests", schemas.METRIC_REQUESTS)
    model_terms = _source_property("model_terms", schemas.MODEL_TERMS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the Parquet path of the named table."""
        return f"{self.folder}/{name}.parquet"
