"""Detect conversion failures, which become null in lenient mode and raise in strict mode."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tramline.functions import conversions as convert
from tramline.functions.sql import alias_expressions, any_of, literal
from tramline.model.cleaning import (
    MATCH_RULES,
    MISSING_MARKER,
    PLAYER_RULES,
    ColumnRule,
)
from tramline.model.percentages import SERVE_RATIOS

_FALLIBLE_CONVERTERS = (
    convert.whole_number,
    convert.whole_number_from_text,
    convert.finite,
    convert.compact_date,
)
_MAX_ERROR_EXAMPLES = 5


class ConversionError(ValueError):
    """Raised when a strict build encounters an unconvertible value or a zero divisor."""


class _ConversionCheck(NamedTuple):
    table_name: str
    column_name: str
    problem: str


def find_match_failures(raw: DataFrame) -> DataFrame:
    """Return one row per raw match and column with an unconvertible value or a zero divisor."""
    zero_divisor_checks = {
        _ConversionCheck(
            "matches_enriched", name, "zero_divisor"
        ): f"{numerator} IS NOT NULL AND {denominator} = 0"
        for name, (numerator, denominator) in SERVE_RATIOS.items()
    }
    return _find_conversion_failures(
        raw, "row_id", "matches_clean", MATCH_RULES, zero_divisor_checks
    )


def find_player_failures(raw: DataFrame) -> DataFrame:
    """Return one row per raw player whose birthdate cannot be converted."""
    return _find_conversion_failures(
        raw, "player_id", "players_clean", PLAYER_RULES, {}
    )


def raise_on_failures(failures: DataFrame) -> None:
    """Raise `ConversionError` with a few examples if `failures` is not empty."""
    examples = failures.take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = "; ".join(
            f"{row.problem} in {row.table_name}.{row.column_name} of record {row.record_id}"
            for row in examples
        )
        raise ConversionError(f"the strict build stopped at: {details}")


def _source_present_expr(rule: ColumnRule) -> str:
    if rule.convert is convert.whole_number_from_text:
        return f"{rule.source} != {literal(MISSING_MARKER)}"
    return f"{rule.source} IS NOT NULL"


def _find_conversion_failures(
    raw: DataFrame,
    key: str,
    table_name: str,
    rules: Mapping[str, ColumnRule],
    extra_checks: Mapping[_ConversionCheck, str],
) -> DataFrame:
    fallible_rules = {
        name: rule
        for name, rule in rules.items()
        if rule.convert in _FALLIBLE_CONVERTERS
    }
    converted = raw.selectExpr(
        f"{key} AS record_id",
        *alias_expressions(
            {
                f"{name}_given": _source_present_expr(rule)
                for name, rule in fallible_rules.items()
            }
        ),
        *alias_expressions(
            {name: rule.expression for name, rule in fallible_rules.items()}
        ),
    )
    checks = {
        _ConversionCheck(
            table_name, name, "unconvertible"
        ): f"{name}_given AND {name} IS NULL"
        for name in fallible_rules
    } | dict(extra_checks)
    failure_structs = ", ".join(
        f"if({condition}, struct({', '.join(map(literal, check))}), NULL)"
        for check, condition in checks.items()
    )
    failure_array = f"if({any_of(checks.values())}, array({failure_structs}), NULL)"
    return (
        converted.selectExpr(
            "record_id",
            f"inline({failure_array}) AS ({', '.join(_ConversionCheck._fields)})",
        )
        .where("problem IS NOT NULL")
        .select("table_name", "record_id", "column_name", "problem")
    )
