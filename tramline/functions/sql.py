"""Helpers for composing SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an IN predicate over string literals; null when `value` is null."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; false when there are none."""
    return f"({' OR '.join(f'({condition})' for condition in conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND; true when there are none."""
    return f"({' AND '.join(f'({condition})' for condition in conditions) or 'true'})"


def first_label(labels: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE returning the first true condition's label, else the `otherwise` expression."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for cond, label in labels.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build aliased select expressions from a mapping of column name to expression."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]
