"""General-purpose semantic queries over any combination of metrics, dimensions and filters."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tramline.model.access import apply_row_policy
from tramline.model.cleaning import SIDES
from tramline.model.percentages import with_percentages
from tramline.model.players import PROFILE_EXPRESSIONS, player_age, with_player_columns
from tramline.semantic.fields import (
    DATE_GRAINS,
    FILTERS,
    NUMERIC_FACTS,
    PLAYER_DIMENSIONS,
    PLAYER_FACTS,
    FieldError,
    resolve_field_name,
)
from tramline.semantic.metrics import METRICS, PARTIAL_AGGREGATES, Metric

COMPARISONS = {
    "=": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda column, values: column.isin(list(values)),
}


@dataclass(frozen=True)
class Field:
    """A dimension or fact, referenced by its declared name or a synonym.

    Player fields require `side` ("winner" or "loser") because a match has two players. The
    match date can be truncated to a `grain` such as "year" or "month".
    """

    term: str
    side: str | None = None
    grain: str | None = None

    def __post_init__(self) -> None:
        is_player_field = self.name in PLAYER_DIMENSIONS + PLAYER_FACTS
        if is_player_field and self.side not in SIDES:
            raise FieldError(
                f"{self.term!r} describes a player, so it needs a side: {SIDES}"
            )
        if self.side and not is_player_field:
            raise FieldError(f"{self.term!r} describes a match, so it takes no side")
        if self.grain and (self.name != "match_date" or self.grain not in DATE_GRAINS):
            raise FieldError(f"only the match date has a grain, one of {DATE_GRAINS}")

    @property
    def name(self) -> str:
        """The declared field name that `term` resolves to."""
        return resolve_field_name(self.term, "dimension", "fact")

    @property
    def label(self) -> str:
        """The output column name, such as `winner_country` or `match_year`."""
        if self.grain:
            return f"match_{self.grain}"
        return f"{self.side}_{self.name}" if self.side else self.name

    @property
    def expression(self) -> str:
        """The SQL expression for this field, evaluated against `SemanticModel.rows`."""
        return f"trunc(match_date, '{self.grain}')" if self.grain else self.label


@dataclass(frozen=True)
class Condition:
    """A predicate comparing a field to a constant, e.g. `Condition("duration", ">", 120)`."""

    field: Field | str
    comparison: str
    value: object

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise FieldError(
                f"{self.comparison!r} is not one of {', '.join(COMPARISONS)}"
            )

    @property
    def column(self) -> Column:
        """The predicate as a boolean column."""
        return COMPARISONS[self.comparison](
            expr(as_field(self.field).expression), self.value
        )


def as_field(field: Field | str) -> Field:
    """Convert a name or synonym to a `Field`, or return an existing `Field` unchanged."""
    return field if isinstance(field, Field) else Field(field)


def as_metric(metric: Metric | str) -> Metric:
    """Look up a metric by name or synonym, or return an existing `Metric` unchanged."""
    return (
        metric
        if isinstance(metric, Metric)
        else METRICS[resolve_field_name(metric, "metric")]
    )


def fact_metric(aggregation: str, fact: str) -> Metric:
    """Build an ad hoc metric on a numeric match fact, e.g. `fact_metric("max", "winner aces")`."""
    name = resolve_field_name(fact, "fact")
    if name not in NUMERIC_FACTS or aggregation not in PARTIAL_AGGREGATES:
        raise FieldError(f"cannot take the {aggregation} of {fact!r}")
    return Metric(f"{aggregation}_{name}", aggregation, name)


class SemanticModel:
    """A queryable view of cleaned or enriched matches and cleaned players, scoped to a role.

    The row access policy filters players before any join, so a restricted player's matches are
    still included, with nulls in that player's fields. Player ages are computed as of `as_of`.
    """

    def __init__(
        self,
        matches: DataFrame,
        players: DataFrame | None = None,
        role: str | None = None,
        as_of: date | None = None,
    ) -> None:
        self._matches = with_percentages(matches)
        self._players = None if players is None else apply_row_policy(players, role)
        self._player_fields = PROFILE_EXPRESSIONS | {"player_age": player_age(as_of)}

    def rows(
        self,
        fields: Sequence[Field | str] = (),
        filters: Sequence[str] = (),
        where: Sequence[Condition] = (),
    ) -> DataFrame:
        """Filter matches by the named `filters` and conditions, adding referenced player fields.

        Players are joined only for the referenced sides, after match-level filters are applied.
        """
        df = self._matches
        for term in filters:
            df = df.where(FILTERS[resolve_field_name(term, "filter")])
        for condition in where:
            if not as_field(condition.field).side:
                df = df.where(condition.column)
        referenced_fields = map(
            as_field, (*fields, *(condition.field for condition in where))
        )
        df = self._with_player_fields(
            df, [field for field in referenced_fields if field.side]
        )
        for condition in where:
            if as_field(condition.field).side:
                df = df.where(condition.column)
        return df

    def _with_player_fields(self, df: DataFrame, fields: Sequence[Field]) -> DataFrame:
        if fields and self._players is None:
            raise FieldError(f"{fields[0].term!r} needs the player table")
        columns_by_join_key = {f"{side}_id": {} for side in SIDES}
        for field in fields:
            columns_by_join_key[f"{field.side}_id"][field.label] = self._player_fields[
                field.name
            ]
        row_key = (
            ["row_id"] if "row_id" in df.columns else ["tournament_id", "match_id"]
        )
        return with_player_columns(df, self._players, columns_by_join_key, row_key)

    def select(
        self,
        fields: Sequence[Field | str],
        filters: Sequence[str] = (),
        where: Sequence[Condition] = (),
    ) -> DataFrame:
        """Select dimensions and facts from the filtered matches, without aggregation."""
        return self.rows(fields, filters, where).select(*_to_aliased_columns(fields))

    def query(
        self,
        metrics: Sequence[Metric | str],
        by: Sequence[Field | str] = (),
        filters: Sequence[str] = (),
        where: Sequence[Condition] = (),
    ) -> DataFrame:
        """Aggregate `metrics` into one row per `by` group, or exactly one row if `by` is empty."""
        if not metrics:
            raise FieldError("a query needs at least one metric")
        aggregates = [as_metric(metric).column for metric in metrics]
        return (
            self.rows(by, filters, where)
            .groupBy(*_to_aliased_columns(by))
            .agg(*aggregates)
        )


def _to_aliased_columns(fields: Sequence[Field | str]) -> list[Column]:
    return [
        expr(f"{field.expression} AS {field.label}") for field in map(as_field, fields)
    ]
