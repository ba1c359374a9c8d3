"""Validate the iterative jobs against single-machine reference implementations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import samples
from tests.comparing import assert_same_rows, get_expected_rows
from tests.samples import make_match
from tramline.analytics import ratings
from tramline.operators import graphs
from tramline.queries import players


def get_decided_matches(data_dir):
    rows = get_expected_rows(data_dir, "clean_matches")
    return [
        row
        for row in rows
        if row.winner_id and row.loser_id and row.winner_id != row.loser_id
    ]


def exact_strengths(results):
    """Fit reference Bradley-Terry strengths using damped Newton steps on the full likelihood."""
    ids = sorted({player_id for pair in results for player_id in pair})
    design = np.zeros((len(results), len(ids)))
    for i, (winner, loser) in enumerate(results):
        design[i, ids.index(winner)], design[i, ids.index(loser)] = 1, -1
    design = np.vstack([design, *[np.eye(len(ids)), -np.eye(len(ids))] * 5])
    log_strengths = np.zeros(len(ids))
    for _ in range(60):
        residuals = 1 / (1 + np.exp(design @ log_strengths))
        hessian = design.T @ (design * (residuals * (1 - residuals))[:, None])
        log_strengths += np.linalg.solve(hessian, design.T @ residuals) / 2
    return dict(zip(ids, np.exp(log_strengths)))


def assert_strengths(rows, results):
    assert {row.player_id: row.strength for row in rows} == pytest.approx(
        exact_strengths(results), rel=0.006
    )
    wins, losses = (Counter(side) for side in zip(*results))
    assert all((row.wins, row.losses) == (wins[row[0]], losses[row[0]]) for row in rows)


def test_elo_ratings(spark, any_data):
    seasons = defaultdict(list)
    for row in get_decided_matches(any_data):
        if row.match_date and row.match_date.year >= 1950:
            seasons[row.match_date.year].append((row.winner_id, row.loser_id))
    elo, expected = defaultdict(lambda: 1500.0), []
    for season in sorted(seasons):
        residuals = defaultdict(list)
        for pair in seasons[season]:
            for player_id, opponent_id, outcome in ((*pair, 1), (*reversed(pair), 0)):
                residuals[player_id].append(
                    outcome
                    - 1 / (1 + 10 ** ((elo[opponent_id] - elo[player_id]) / 400))
                )
        for player, values in residuals.items():
            elo[player] += 32 * sum(values) / max(1, len(values) / 10)
            expected.append((player, season, len(values), elo[player]))
    assert_same_rows(players.season_elo_ratings(spark, any_data), expected)


def test_player_strengths(spark, any_data):
    results = [(row.winner_id, row.loser_id) for row in get_decided_matches(any_data)]
    assert_strengths(players.player_strengths(spark, any_data).collect(), results)


def test_strengths_converge_on_imbalanced_matchups_and_chains(spark):
    results = (
        [(1, 2)] * 2000 + [(2, 1)] * 700 + [(n, n + 1) for n in range(10, 16)] * 300
    )
    results += [(30, opponent) for opponent in range(31, 90)] * 5
    matches = samples.matches(
        spark, *(make_match(winner_id=w, loser_id=l) for w, l in results)
    )
    assert_strengths(
        ratings.fit_bradley_terry(matches).collect(),
        [(str(w), str(l)) for w, l in results],
    )


def test_multi_tile_iterations_shuffle_only_node_values(
    spark, no_broadcast, monkeypatch, plan_of
):
    written_dfs, write = [], graphs.write_buckets

    def write_spy(df, *args):
        written_dfs.append(df)
        return write(df, *args)

    monkeypatch.setattr(graphs, "write_buckets", write_spy)
    monkeypatch.setattr(graphs, "_EDGES_PER_TILE", 20)
    monkeypatch.setattr(graphs, "_EDGES_PER_BLOCK", 20)
    results = [(1, opponent) for opponent in range(2, 30)] + [
        (n + 1, n) for n in range(1, 40)
    ] * 2
    matches = samples.matches(
        spark, *(make_match(winner_id=w, loser_id=l) for w, l in results)
    )
    assert_strengths(
        ratings.fit_bradley_terry(matches).collect(),
        [(str(w), str(l)) for w, l in results],
    )
    plan = re.sub(r"#\d+L?", "", plan_of(written_dfs[-1]))
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(shuffle_inputs) == 2 and all(
        cols.endswith("nodes, values") for cols in shuffle_inputs
    )


def test_player_circuits(spark, any_data):
    components = {}
    for row in get_expected_rows(any_data, "clean_matches"):
        player_ids = {row.winner_id, row.loser_id} - {None}
        merged = player_ids.union(
            *(components.get(player, ()) for player in player_ids)
        )
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (player, min(group, key=int), len(group))
        for player, group in components.items()
    ]
    assert_same_rows(players.player_circuits(spark, any_data), expected)
