"""Validate approximate aggregates against exact results, and models against held-out matches."""

import math
from collections import defaultdict
from datetime import date
from statistics import mean, median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tests import samples
from tests.comparing import assert_same_rows, get_expected_rows
from tramline.analytics import estimates, predictions
from tramline.queries import matches, players
from tramline.queries.inputs import read_clean_matches

CUTOFF = date(2015, 1, 1)


def test_active_player_estimates_are_within_five_percent(spark, any_data):
    groups = defaultdict(list)
    for row in get_expected_rows(any_data, "clean_matches"):
        for season in (row.match_date.year, None) if row.match_date else ():
            groups[row.tournament_league, season].append(
                {row.winner_id, row.loser_id} - {None}
            )
    rows = players.approximate_active_players(spark, any_data).collect()
    assert len(rows) == len(groups)
    for league, season, match_count, estimate in rows:
        exact = len(set().union(*groups[league, season]))
        assert match_count == len(groups[league, season])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_season_sketches_estimate_active_players_over_a_range(spark, medium_data):
    exact = defaultdict(set)
    for row in get_expected_rows(medium_data, "appearances"):
        if row.match_date and 1990 <= row.match_date.year <= 2009:
            exact[row.tournament_league].add(row.player_id)
    sketches = estimates.build_season_sketches(read_clean_matches(spark, medium_data))
    rows = estimates.estimate_active_players_between(sketches, 1990, 2009).collect()
    assert {row.tournament_league for row in rows} == set(exact)
    assert all(
        math.isclose(row.players, len(exact[row[0]]), rel_tol=0.03) for row in rows
    )


def test_duration_quantiles_are_within_rank_error_tolerance(spark, any_data):
    groups = defaultdict(list)
    for row in get_expected_rows(any_data, "clean_matches"):
        if row.match_duration_minutes is not None:
            group_key = (
                row.tournament_surface,
                row.tournament_level,
                row.tournament_best_of_sets,
            )
            groups[group_key].append(row.match_duration_minutes)
    rows = matches.approximate_duration_quantiles(spark, any_data).collect()
    assert len(rows) == len(groups)
    for row in rows:
        values = sorted(groups[row[:3]])
        n = row.measured_matches
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            lower = math.floor((quantile - 0.005) * n)
            upper = math.ceil((quantile + 0.005) * n)
            assert estimate in values[max(lower - 1, 0) : upper]


def test_win_probability_holdout_log_loss_is_no_worse_than_rank_baseline(
    spark, medium_data
):
    by_id = {row.row_id: row for row in get_expected_rows(medium_data, "clean_matches")}
    rows = matches.win_probability_model(spark, medium_data).collect()
    log_loss = mean(
        -math.log(r.probability_a if r.a_won else 1 - r.probability_a) for r in rows
    )
    rank_ratios = [
        by_id[row.row_id].winner_rank / by_id[row.row_id].loser_rank for row in rows
    ]
    assert (
        log_loss
        <= mean(math.log(1 + math.sqrt(ratio)) for ratio in rank_ratios) + 0.005
    )


def test_every_eligible_holdout_match_gets_a_probability(spark, any_data):
    expected = []
    for row in get_expected_rows(any_data, "clean_matches"):
        ids = {row.winner_id, row.loser_id} - {None}
        both_ranked = (row.winner_rank or 0) > 0 and (row.loser_rank or 0) > 0
        if (
            both_ranked
            and len(ids) == 2
            and row.match_date
            and row.match_date >= CUTOFF
        ):
            player_a, player_b = sorted(ids, key=int)
            expected.append((row.row_id, player_a, player_b, player_a == row.winner_id))
    rows = matches.win_probability_model(spark, any_data).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 < row.probability_a < 1 for row in rows)


def test_small_training_set_fits_and_empty_training_set_raises(spark):
    upsets = [
        samples.make_match(n, tourney_date=date(2000, 1, 1), winner_rank=90.0)
        for n in range(3)
    ]
    holdout = samples.make_match(9, winner_rank=90.0)
    scored_df = predictions.win_probabilities(
        samples.matches(spark, *upsets, holdout), CUTOFF
    )
    assert 0.5 < scored_df.first().probability_a < 0.99
    for model in (predictions.win_probabilities, predictions.estimated_durations):
        with pytest.raises(ValueError, match="to learn from"):
            model(samples.matches(spark, holdout), CUTOFF)


def test_win_probabilities_do_not_leak_holdout_labels(spark, small_data):
    matches_df = read_clean_matches(spark, small_data)
    is_holdout = F.col("match_date") >= CUTOFF
    pairs = [
        (col, col.replace("winner", "loser"))
        for col in matches_df.columns
        if "winner" in col
    ]
    swaps = {
        col: when(is_holdout, F.col(opposite_col)).otherwise(F.col(col))
        for pair in pairs
        for col, opposite_col in (pair, pair[::-1])
    }
    results = [
        predictions.win_probabilities(df, CUTOFF)
        for df in (matches_df, matches_df.withColumns(swaps))
    ]
    assert_same_rows(*(result.drop("a_won") for result in results))


def test_duration_model_halves_median_baseline_error(spark, medium_data):
    dates = {
        row.row_id: row.match_date
        for row in get_expected_rows(medium_data, "clean_matches")
    }
    rows = matches.duration_model(spark, medium_data).dropna().collect()
    train = [row for row in rows if dates[row.row_id] and dates[row.row_id] < CUTOFF]
    holdout = [row for row in rows if dates[row.row_id] and dates[row.row_id] >= CUTOFF]
    baseline = median(row.recorded_minutes for row in train)
    error = median(abs(row.estimated_minutes - row.recorded_minutes) for row in holdout)
    assert error <= median(abs(baseline - row.recorded_minutes) for row in holdout) / 2


def test_duration_model_imputes_nulls_without_leaking_holdout_labels(spark, any_data):
    matches_df = read_clean_matches(spark, any_data)
    rows = predictions.estimated_durations(matches_df, CUTOFF).collect()
    eligible_df = matches_df.where(
        "winner_service_points > 0 AND loser_service_points > 0"
    )
    assert len(rows) == eligible_df.count()
    for _, recorded, estimated, filled in rows:
        assert 0 <= estimated < math.inf and filled == (
            estimated if recorded is None else recorded
        )
    minutes = when(
        F.col("match_date") < CUTOFF, F.col("match_duration_minutes")
    ).otherwise(1)
    rescored_df = predictions.estimated_durations(
        matches_df.withColumn("match_duration_minutes", minutes), CUTOFF
    )
    assert_same_rows(
        rescored_df.select("row_id", "estimated_minutes"), [row[::2] for row in rows]
    )
