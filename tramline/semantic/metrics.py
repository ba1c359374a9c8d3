"""Metric definitions.

Each metric aggregates one value per match using avg, sum, count, min or max, ignoring nulls.
All five can be computed by merging partial aggregates, which the cube, streaming queries and
incremental refresh rely on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tramline.functions.conversions import percent

LONG_MATCH_MINUTES = 120
CLUTCH_BREAK_POINTS = 10

IS_LONG = f"match_duration_minutes > {LONG_MATCH_MINUTES}"
IS_UPSET = "winner_rank > loser_rank"
YOUNGER_WON = "winner_age < loser_age"

# Maps each aggregate function to the partial aggregates needed to compute it.
PARTIAL_AGGREGATES = {
    "avg": ("sum", "count"),
    "sum": ("sum", "count"),
    "count": ("count",),
    "min": ("min",),
    "max": ("max",),
}


@dataclass(frozen=True)
class Metric:
    """A metric that applies `reducer` to `value`, a numeric SQL expression on enriched matches."""

    name: str
    reducer: str
    value: str
    is_percentage: bool = False

    @property
    def aggregate(self) -> str:
        """The metric's SQL aggregate expression."""
        return f"{self.reducer}({self.value})"

    @property
    def column(self) -> Column:
        """The aggregate column aliased to the metric name, for use in `agg`."""
        return expr(f"{self.aggregate} AS {self.name}")

    @property
    def parts(self) -> dict[str, str]:
        """A mapping of partial aggregate column names to their aggregate functions."""
        return {
            f"{self.name}_{agg_func}": agg_func
            for agg_func in PARTIAL_AGGREGATES[self.reducer]
        }

    @property
    def from_parts(self) -> str:
        """The SQL expression that computes the metric from its partial aggregates."""
        sum_column = f"{self.name}_sum"
        count_column = f"{self.name}_count"
        if self.reducer == "avg":
            return f"try_divide({sum_column}, {count_column})"
        if self.reducer == "sum":
            return f"if({count_column} > 0, {sum_column}, NULL)"
        return f"{self.name}_{self.reducer}"


def _sum_both_sides(name: str) -> str:
    return f"(double(winner_{name}) + loser_{name})"


def _abs_side_difference(name: str) -> str:
    return f"abs(double(winner_{name}) - loser_{name})"


def _value_if(condition: str, value: str = "1") -> str:
    return f"if({condition}, {value}, NULL)"


def _percentage_metric(name: str, value: str | None = None) -> Metric:
    """Create a metric that averages per-match percentages rather than taking a ratio of sums.

    `value` defaults to the column `name`.
    """
    return Metric(name, "avg", value or name, is_percentage=True)


_BREAK_POINTS_FACED = _sum_both_sides("break_points_faced")
_BREAK_POINT_CONVERSION_RATE = percent(
    f"{_BREAK_POINTS_FACED} - {_sum_both_sides('break_points_saved')}",
    _BREAK_POINTS_FACED,
)

SERVE_METRICS = (
    Metric("average_aces_per_match", "avg", _sum_both_sides("aces")),
    Metric("total_aces", "sum", "winner_aces + loser_aces"),
    Metric("average_double_faults_per_match", "avg", _sum_both_sides("double_faults")),
    Metric(
        "total_service_points", "sum", "winner_service_points + loser_service_points"
    ),
    Metric(
        "average_points_per_service_game",
        "avg",
        f"try_divide({_sum_both_sides('service_points')}, {_sum_both_sides('service_games')})",
    ),
    *(
        _percentage_metric(
            f"average_{stat}_percentage", f"{_sum_both_sides(f'{stat}_percentage')} / 2"
        )
        for stat in ("first_serve", "first_serve_win", "second_serve_win")
    ),
    _percentage_metric("winner_first_serve_percentage"),
    _percentage_metric("winner_first_serve_win_percentage"),
)
BREAK_POINT_METRICS = (
    Metric("break_point_frequency", "avg", _BREAK_POINTS_FACED),
    Metric(
        "average_break_points_in_long_matches",
        "avg",
        _value_if(IS_LONG, _BREAK_POINTS_FACED),
    ),
    _percentage_metric(
        "average_clutch_performance",
        _value_if(
            f"{_BREAK_POINTS_FACED} > {CLUTCH_BREAK_POINTS}",
            _BREAK_POINT_CONVERSION_RATE,
        ),
    ),
    _percentage_metric("winner_break_point_conversion_rate"),
    _percentage_metric("winner_break_point_save_percentage"),
    _percentage_metric("loser_break_point_save_percentage"),
)
LENGTH_METRICS = (
    Metric("total_matches", "count", _value_if("match_id IS NOT NULL")),
    Metric("average_match_duration", "avg", "double(match_duration_minutes)"),
    Metric("min_match_duration", "min", "match_duration_minutes"),
    Metric("max_match_duration", "max", "match_duration_minutes"),
    Metric("average_games_per_match", "avg", _sum_both_sides("service_games")),
    Metric("average_total_points_per_match", "avg", _sum_both_sides("service_points")),
    Metric(
        "average_aces_in_long_matches",
        "avg",
        _value_if(IS_LONG, _sum_both_sides("aces")),
    ),
)
UPSET_METRICS = (
    Metric("total_upsets", "count", _value_if(IS_UPSET)),
    _percentage_metric("upset_percentage", f"double({IS_UPSET}) * 100"),
    Metric("average_ranking_difference", "avg", _abs_side_difference("rank")),
    Metric("average_seed_difference", "avg", _abs_side_difference("seed")),
    Metric("average_age_difference", "avg", _abs_side_difference("age")),
    Metric("matches_with_age_advantage", "count", _value_if(YOUNGER_WON)),
)

METRICS = {
    metric.name: metric
    for metric in (
        *SERVE_METRICS,
        *BREAK_POINT_METRICS,
        *LENGTH_METRICS,
        *UPSET_METRICS,
    )
}

HEADLINE_METRICS = tuple(
    METRICS[name]
    for name in (
        "total_matches",
        "average_match_duration",
        "average_aces_per_match",
        "upset_percentage",
    )
)


def compute_partial_aggregates(
    matches: DataFrame, metrics: Iterable[Metric], group_by: Sequence[str]
) -> DataFrame:
    """Compute mergeable partial aggregates of matches, grouped by the `group_by` columns."""
    agg_exprs = [
        expr(f"{agg_func}({metric.value}) AS {column}")
        for metric in metrics
        for column, agg_func in metric.parts.items()
    ]
    return matches.groupBy(*group_by).agg(*agg_exprs)


def build_merge_aggregates(metrics: Iterable[Metric]) -> list[Column]:
    """Build the aggregate expressions that merge rows of partial aggregates."""
    return [
        expr(f"{'sum' if agg_func == 'count' else agg_func}({column}) AS {column}")
        for metric in metrics
        for column, agg_func in metric.parts.items()
    ]


def finalize_aggregates(
    partials: DataFrame, metrics: Iterable[Metric], group_by: Sequence[str]
) -> DataFrame:
    """Compute final metric values from partial aggregates."""
    return partials.selectExpr(
        *group_by, *(f"{metric.from_parts} AS {metric.name}" for metric in metrics)
    )
