"""Evaluate data quality expectations, using a single scan per table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramline.functions.sql import any_of, literal
from tramline.operators.sequences import with_running_totals
from tramline.quality.expectations import DECLARED_EXPECTATIONS, Expectation

MEASUREMENT_INTERVAL = timedelta(minutes=30)


def compute_metric_values(
    df: DataFrame, expectations: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `rows_measured` and one column per expectation for each group. Supports streaming."""
    agg_exprs = [
        expr(f"bigint({exp.metric.aggregate}) AS `{exp.name}`") for exp in expectations
    ]
    return df.groupBy(*by).agg(expr("count(*) AS rows_measured"), *agg_exprs)


def evaluate_expectations(
    metrics_df: DataFrame, expectations: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `compute_metric_values` output to a row per group and expectation, with `passed`."""
    stack_args = ", ".join(
        f"{literal(exp.name)}, {literal(exp.metric.name)}, "
        f"{literal(', '.join(exp.metric.columns))}, `{exp.name}`"
        for exp in expectations
    )
    return metrics_df.selectExpr(
        *by,
        f"stack({len(expectations)}, {stack_args}) AS (expectation, metric, measured_columns, value)",
        "rows_measured",
    ).selectExpr("*", f"{passed(expectations)} AS passed")


def passed(expectations: Sequence[Expectation]) -> str:
    """Build the pass/fail SQL expression over `expectation`, `value` and `rows_measured`."""
    when_clauses = " ".join(
        f"WHEN {literal(exp.name)} THEN {exp.passes}" for exp in expectations
    )
    return f"(CASE expectation {when_clauses} END) IS TRUE"


def measure(
    df: DataFrame, expectations: Sequence[Expectation], by: Sequence[str] = ()
) -> DataFrame:
    """Return each expectation's value and pass/fail status, for the whole table or per group."""
    return evaluate_expectations(
        compute_metric_values(df, expectations, by), expectations, by
    )


def quality_report(
    tables: Mapping[str, DataFrame],
    expectations: Mapping[str, Sequence[Expectation]] = DECLARED_EXPECTATIONS,
) -> DataFrame:
    """Evaluate each named table against its expectations and union the results."""
    reports = [
        measure(df, expectations[name]).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def find_violating_rows(
    df: DataFrame, expectations: Sequence[Expectation], key: str
) -> DataFrame:
    """Return one row per violation, with `expectation` and `record_id` (the value of `key`)."""
    conditions = get_violation_conditions(expectations)
    violation_exprs = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    explode_expr = f"explode(if({any_of(conditions.values())}, array({violation_exprs}), NULL)) AS expectation"
    return df.selectExpr(explode_expr, f"{key} AS record_id").where(
        "expectation IS NOT NULL"
    )


def backfill_measurements(
    df: DataFrame,
    expectations: Sequence[Expectation],
    arrival_col: str = "loaded_at",
    interval: timedelta = MEASUREMENT_INTERVAL,
) -> DataFrame:
    """Reconstruct periodic measurements from the arrival timestamps in `df`.

    Returns one row per interval with new data, with cumulative totals as of the interval's end.
    """
    interval_seconds = int(interval.total_seconds())
    if interval_seconds < 1 or timedelta(days=1) % interval:
        raise ValueError(
            f"the interval must be whole seconds that divide a day, not {interval}"
        )
    # Use wall-clock arithmetic on timestamp_ntz so the session time zone has no effect.
    second_of_day = f"(hour({arrival_col}) * 3600 + minute({arrival_col}) * 60 + second({arrival_col}))"
    window_end_offset = f"make_dt_interval(0, 0, 0, ({second_of_day} DIV {interval_seconds} + 1) * {interval_seconds})"
    windowed_df = df.selectExpr(
        "*",
        f"cast(date({arrival_col}) AS timestamp_ntz) + {window_end_offset} AS measured_at",
    )
    metric_cols = ["rows_measured", *get_violation_conditions(expectations)]
    interval_metrics_df = compute_metric_values(
        windowed_df, expectations, ["measured_at"]
    )
    return with_running_totals(
        interval_metrics_df, [], ["measured_at"], metric_cols
    ).selectExpr(
        "measured_at", *(f"`running_{name}` AS `{name}`" for name in metric_cols)
    )


def get_violation_conditions(expectations: Sequence[Expectation]) -> dict[str, str]:
    """Map expectation names to SQL violation conditions. All expectations must be row-level."""
    unsupported = [exp.name for exp in expectations if exp.metric.violation is None]
    if unsupported:
        raise ValueError(
            f"these expectations do not count rows: {', '.join(unsupported)}"
        )
    return {exp.name: exp.metric.violation for exp in expectations}
