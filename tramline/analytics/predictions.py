"""Prediction models trained on matches before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, percentile_approx

_MIN_PROBABILITY = 1e-6
# A pace more than this factor above or below the median is treated as a recording error.
_PLAUSIBLE_PACE = 2.0

# Pre-match player features. Each model input is player A's value minus player B's.
_RANKING_FEATURES = (
    "ln({side}_rank)",
    "ln(1 + if({side}_rank_points >= 0, double({side}_rank_points), NULL))",
    "if({side}_seed > 0, 1 / sqrt({side}_seed), 0)",
    "if({side}_age BETWEEN 10 AND 60, abs({side}_age - 25) / 10, NULL)",
)


def win_probabilities(matches: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that the lower-id player wins each match on or after `cutoff`.

    A logistic regression is trained on the earlier matches. It has no intercept and swapping the
    players negates its features, so player order cannot leak the label. Raises `ValueError` if
    there are matches to score but no training data.
    """
    diffs = [
        f"zeroifnull({feature.format(side='winner')} - {feature.format(side='loser')})"
        for feature in _RANKING_FEATURES
    ]
    features_df = (
        matches.where("winner_id != loser_id AND winner_rank > 0 AND loser_rank > 0")
        .selectExpr("*", "bigint(winner_id) < bigint(loser_id) AS a_won")
        .selectExpr(
            "*",
            f"array({', '.join(f'if(a_won, 1, -1) * {x}' for x in diffs)}) AS leads",
        )
    )
    is_train = col("match_date") < cutoff
    train_df = features_df.where(is_train)
    test_df = features_df.where(~is_train)
    weights = (
        [0.0] * len(_RANKING_FEATURES) if test_df.isEmpty() else _fit_weights(train_df)
    )
    logit = " + ".join(
        f"{weight!r}D * leads[{index}]" for index, weight in enumerate(weights)
    )
    probability = (
        f"{_MIN_PROBABILITY}D + {1 - 2 * _MIN_PROBABILITY}D / (1 + exp(-({logit})))"
    )
    return test_df.selectExpr(
        "row_id",
        "if(a_won, winner_id, loser_id) AS player_a",
        "if(a_won, loser_id, winner_id) AS player_b",
        "a_won",
        f"{probability} AS probability_a",
    )


def _fit_weights(matches: DataFrame) -> list[float]:
    """Fit logistic regression coefficients, with one training example per side of each match.

    Smaller training sets get stronger regularization.
    """
    match_count = matches.count()
    if not match_count:
        raise ValueError(
            "no match before the cutoff has two ranked players to learn from"
        )
    both_sides = (
        "stack(2, leads, a_won, transform(leads, x -> -x), NOT a_won) AS (leads, won)"
    )
    train_df = matches.selectExpr(both_sides).select(
        array_to_vector("leads").alias("features"), expr("double(won) AS label")
    )
    reg_param = 1e-3 + 1 / match_count
    regression = LogisticRegression(
        fitIntercept=False, regParam=reg_param, maxIter=25, tol=1e-5
    )
    return regression.fit(train_df).coefficients.toArray().tolist()


def estimated_durations(matches: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each match's duration from its point count, and impute missing durations.

    A linear regression is fitted to the matches before `cutoff` whose pace, in minutes per point,
    is near the median. This excludes outliers such as durations recorded in seconds. Raises
    `ValueError` if there are matches to estimate but no training data.
    """
    df = matches.where(
        "winner_service_points > 0 AND loser_service_points > 0"
    ).selectExpr(
        "row_id",
        "match_date",
        "match_duration_minutes AS recorded_minutes",
        "double(winner_service_points) + loser_service_points AS points",
    )
    train_df = df.where(col("match_date") < cutoff).where("recorded_minutes > 0")
    pace = expr("recorded_minutes / points")
    median = train_df.agg(percentile_approx(pace, 0.5)).first()[0] or 0.0
    if not median and not df.isEmpty():
        raise ValueError("no match before the cutoff has a duration to learn from")
    inliers = train_df.where(
        pace.between(median / _PLAUSIBLE_PACE, median * _PLAUSIBLE_PACE)
    )
    slope, intercept = inliers.selectExpr(
        "regr_slope(recorded_minutes, points)",
        "regr_intercept(recorded_minutes, points)",
    ).first()
    if slope is None:
        slope, intercept = median, 0.0
    return df.select(
        "row_id",
        "recorded_minutes",
        greatest(col("points") * slope + intercept, lit(0.0)).alias(
            "estimated_minutes"
        ),
    ).selectExpr(
        "*", "coalesce(double(recorded_minutes), estimated_minutes) AS filled_minutes"
    )
