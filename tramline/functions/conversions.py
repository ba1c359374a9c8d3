"""Lenient type conversions: invalid values become null instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping

from tramline.functions.sql import first_label, literal

# The largest double below one half. Adding it and truncating rounds every double half away from
# zero, without the decimal arithmetic that `round` performs for each value.
_ALMOST_HALF = "0.49999999999999994D"


def whole_number(value: str) -> str:
    """Round a double half away from zero to a bigint; null for NaN, infinities and overflow."""
    rounded = f"try_cast({value} + signum({value}) * {_ALMOST_HALF} AS bigint)"
    return f"if({value} < {2**63}D, {rounded}, NULL)"


def whole_number_from_text(text: str) -> str:
    """Parse a numeric string as a bigint, rounding like `whole_number`.

    Accepts digits with an optional minus sign, fractional part and surrounding spaces.
    """
    return (
        rf"if({text} RLIKE r'\A *-?[0-9]+(\.[0-9]+)? *\z', "
        f"try_cast(try_cast({text} AS decimal(38, 0)) AS bigint), NULL)"
    )


def finite(value: str) -> str:
    """Replace NaN and infinite doubles with null."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def decimal_text(value: str) -> str:
    """Cast an integer to a string."""
    return f"string({value})"


def decode(code: str, labels: Mapping[str, str], otherwise: str | None = None) -> str:
    """Map codes to labels by exact match. Unmapped values use `otherwise`, or pass through."""
    branches = {f"{code} = {literal(key)}": label for key, label in labels.items()}
    return first_label(branches, otherwise or code)


def compact_date(text: str) -> str:
    """Parse exactly eight digits as a yyyyMMdd date in year 1 or later; null if invalid."""
    return rf"if({text} RLIKE r'\A(?!0000)[0-9]{{8}}\z', try_to_date({text}, 'yyyyMMdd'), NULL)"


def parse_compact_or_iso_date(text: str) -> str:
    """Parse a yyyyMMdd or yyyy-MM-dd date; null if invalid."""
    return compact_date(
        rf"regexp_replace({text}, r'\A(\d{{4}})-(\d\d)-(\d\d)\z', '$1$2$3')"
    )


def percent(numerator: str, denominator: str) -> str:
    """Compute an unclamped percentage in double precision; null for a zero denominator."""
    return f"(try_divide(double({numerator}), {denominator}) * 100)"


def format_two_decimals(value: str) -> str:
    """Format a double with exactly two decimal places, rounding ties upwards."""
    hundredths = f"cast(floor({value} * 100 + 0.5D) AS decimal(18, 0))"
    return f"if(abs({value}) >= 1e15, format_string('%.2f', {value}), string({hundredths} * 0.01))"
