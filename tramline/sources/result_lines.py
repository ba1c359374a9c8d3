"""Parse the lines of CSV result files into typed columns.

Spark's CSV reader silently repairs stray quotes and accepts loose number formats. Malformed
lines must be flagged instead, so fields are validated against strict patterns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tramline.functions.conversions import parse_compact_or_iso_date
from tramline.functions.sql import alias_expressions, any_of, first_label, literal
from tramline.sources.schemas import MATCH_FIELDS

# Matches a field and its trailing comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_NAN_TOKEN = "nan"


def _build_cast_expr(field: StructField, raw_expr: str) -> str:
    """Build SQL that casts `raw_expr` to the field's type, yielding null for invalid values."""
    return {
        StringType(): raw_expr,
        LongType(): rf"if({raw_expr} RLIKE r'\A-?[0-9]+\z', try_cast({raw_expr} AS bigint), NULL)",
        DoubleType(): rf"if({raw_expr} RLIKE r'\A-?[0-9]+(\.[0-9]+)?\z', double({raw_expr}), NULL)",
        DateType(): parse_compact_or_iso_date(raw_expr),
    }[field.dataType]


def _build_cast_failure_expr(field: StructField, raw_expr: str) -> str:
    is_double = field.dataType == DoubleType()
    has_value = (
        f"{raw_expr} != {literal(_NAN_TOKEN)}"
        if is_double
        else f"{raw_expr} IS NOT NULL"
    )
    return f"{has_value} AND {field.name} IS NULL"


def parse_lines(lines: DataFrame, schema: StructType = MATCH_FIELDS) -> DataFrame:
    """Add `status` and the parsed `schema` columns to each line, dropping empty lines and headers.

    The status is "bad_shape" for a wrong field count or malformed quoting, "bad_value" for a
    value that is invalid for its type, and "ok" otherwise. Parsed columns are null unless "ok".
    """
    records = lines.selectExpr(
        "*", r"regexp_replace(line_text, r'\r\z', '') AS record"
    ).where(
        f"record != '' AND NOT startswith(record, {literal(schema.names[0] + ',')})"
    )
    tokenized = records.selectExpr(
        "*", f"regexp_extract_all(record || ',', r'{_FIELD_PATTERN}', 1) AS pieces"
    )
    unquote_expr = (
        """if(startswith(x, '"'), replace(substr(x, 2, length(x) - 2), '""', '"'), x)"""
    )
    unquoted = tokenized.selectExpr(
        *lines.columns,
        f"size(pieces) = {len(schema)} AND array_join(pieces, ',') = record AS well_formed",
        f"transform(pieces, x -> nullif({unquote_expr}, '')) AS texts",
    )
    raw_exprs = {
        field.name: f"get(texts, {index})" for index, field in enumerate(schema)
    }
    parsed = unquoted.selectExpr(
        "*",
        *alias_expressions(
            {
                field.name: _build_cast_expr(field, raw_exprs[field.name])
                for field in schema
            }
        ),
    )
    cast_failed = any_of(
        _build_cast_failure_expr(field, raw_exprs[field.name]) for field in schema
    )
    status = first_label(
        {"NOT well_formed": "bad_shape", cast_failed: "bad_value", "true": "ok"}
    )
    return parsed.selectExpr("*", f"{status} AS status").selectExpr(
        *lines.columns,
        "status",
        *(f"if(status = 'ok', {name}, NULL) AS {name}" for name in schema.names),
    )
