"""Player ratings computed from pairwise match results.

Ratings stay in DataFrames throughout. Each iteration joins them to results pre-aggregated per
pair and is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tramline.model.appearances import SEASON
from tramline.operators.graphs import EdgeGrid, Edges, NodeState, connected_components
from tramline.operators.joins import lookup_join
from tramline.quality.expectations import EARLIEST_DATE
from tramline.sources.scratch import materialize, union_materialized

INITIAL_RATING = 1500
K_FACTOR = 32
# A season's rating change is damped beyond this many matches, since all use the opening rating.
FULL_WEIGHT_MATCHES = 10

# Pseudo-counts: each player gets this many wins and as many losses against a strength-1 opponent.
PRIOR_RESULTS = 5
_HISTORY_SIZE = 7


def _results(matches: DataFrame, *keys: str) -> DataFrame:
    """Count the `wins` of each `source` over each `target`, also grouped by `keys`."""
    pairs = matches.selectExpr(
        "bigint(winner_id) AS source", "bigint(loser_id) AS target", *keys
    )
    return (
        pairs.where("source != target")
        .groupBy(pairs.columns)
        .agg(expr("count(*) AS wins"))
    )


def compute_season_elo(matches: DataFrame) -> DataFrame:
    """Compute each player's Elo rating at the end of every season they played.

    Each iteration reads only its season's partition, and keeps state only for mid-career players.
    """
    results = _results(matches.where(col("match_date") >= EARLIEST_DATE), SEASON)
    # A row without an opponent marks a player's last season.
    retirement_markers = (
        results.selectExpr("explode(array(source, target)) AS source", "season")
        .groupBy("source")
        .agg(expr("max(season) AS season"))
    )
    events = results.unionByName(retirement_markers, allowMissingColumns=True)
    events = materialize(events.hint("rebalance", "season"), partition_by=["season"])
    state = events.selectExpr(
        "source AS node", "season", "0L AS played", "0D AS rating"
    ).limit(0)
    edges = Edges(events)
    snapshots = []
    history = state
    for (season,) in sorted(events.select("season").distinct().collect()):
        ratings = materialize(
            _update_season_ratings(edges.where(f"season = {season}"), state)
        )
        snapshots.append(ratings)
        state = ratings.where("NOT retires")
    history = (union_materialized(snapshots) if snapshots else history).where(
        "played > 0"
    )
    return history.selectExpr("string(node) AS player_id", "season", "played", "rating")


def _update_season_ratings(events: Edges, opening_ratings: DataFrame) -> DataFrame:
    """Apply one season's Elo updates. `season` and `played` are null for inactive players."""
    rating_diff = f"nvl(at_source, {INITIAL_RATING}) - nvl(at_target, {INITIAL_RATING})"
    gain = f"wins / (1 + pow(10, ({rating_diff}) / 400))"
    updates = events.with_ends(opening_ratings, "rating").selectExpr(
        f"stack(2, source, {gain}, target, -{gain}) AS (node, gain)",
        "wins AS matches",
        "season",
        "target IS NULL AS retires",
    )
    damping = f"greatest(1, sum(matches) / {FULL_WEIGHT_MATCHES})"
    rating_change = f"{K_FACTOR} * zeroifnull(sum(gain)) / {damping}"
    return (
        updates.where("node IS NOT NULL")
        .unionByName(opening_ratings.select("node", "rating"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("max(season) AS season"),
            expr("sum(matches) AS played"),
            expr(f"nvl(max(rating), {INITIAL_RATING}) + {rating_change} AS rating"),
            expr("count_if(retires) > 0 AS retires"),
        )
    )


def fit_bradley_terry(
    matches: DataFrame, tolerance: float = 0.005, max_iter: int = 200
) -> DataFrame:
    """Fit each player's Bradley-Terry strength to within a relative `tolerance` of the exact fit.

    Each iteration applies Newman's update ("Efficient computation of rankings from pairwise
    comparisons", 2023) to all players at once. Anderson acceleration mixes the latest updates,
    giving convergence in about a dozen iterations. Each collects only a few sums to the driver.
    """
    grid = EdgeGrid(materialize(_results(matches)).withColumnRenamed("wins", "weight"))
    win_loss_counts = grid.step(
        [],
        value=lambda _: 0.0,
        terms=lambda wins, *_: [wins],
        update=lambda _, win_sums, loss_sums: [*win_sums, *loss_sums],
        columns=["wins", "losses"],
    )
    history, weights = [], []
    for _ in range(max_iter):
        state = _propose_steps(grid, history or [win_loss_counts], weights)
        history = [state, *history][:_HISTORY_SIZE]
        error, gram_matrix = _measure_convergence(state, depth := len(history))
        if error <= tolerance:
            return grid.per_node(
                win_loss_counts, state.select("block", "level")
            ).selectExpr(
                "string(node) AS player_id",
                "bigint(wins) AS wins",
                "bigint(losses) AS losses",
                "exp(level) AS strength",
            )
        # If mixing made the update much larger, reset the history and take an unaccelerated step.
        if depth > 1 and gram_matrix[0, 0] > 4 * gram_matrix.diagonal()[1:].min():
            depth = 1
        history = history[:depth]
        weights = _solve_mixing_weights(gram_matrix[:depth, :depth])
    raise RuntimeError(f"the strengths did not settle in {max_iter} passes")


def _propose_steps(
    grid: EdgeGrid, history: Sequence[DataFrame], weights: Sequence[float]
) -> DataFrame:
    """Compute each player's `level` (log strength) and `step`, with per-block convergence metrics.

    Levels combine the iterations in `history` using `weights`, or are initialized from wins and
    losses if there are no weights. At the solution, a player's unexpected wins equal their
    unexpected losses. The difference divided by the prior's curvature bounds the error: raising
    all levels by the largest such ratio leaves match odds unchanged and no difference positive.
    """

    def compute_levels(states: list[NodeState]) -> np.ndarray:
        if weights:
            return sum(
                w * (state["level"] + state["step"])
                for w, state in zip(weights, states)
            )
        return np.log(
            (states[0]["wins"] + PRIOR_RESULTS) / (states[0]["losses"] + PRIOR_RESULTS)
        )

    def compute_terms(
        wins: np.ndarray, winner: np.ndarray, loser: np.ndarray
    ) -> list[np.ndarray]:
        loss_prob = 1 / (1 + np.exp(winner - loser))
        return [wins * loss_prob, wins * loss_prob * (1 - loss_prob)]

    def update(
        states: list[NodeState], win_sums: np.ndarray, loss_sums: np.ndarray
    ) -> list[np.ndarray]:
        level = compute_levels(states)
        unexpected_wins = win_sums[0] + PRIOR_RESULTS / (1 + np.exp(level))
        unexpected_losses = loss_sums[0] + PRIOR_RESULTS / (1 + np.exp(-level))
        prior_curvature = PRIOR_RESULTS / (1 + np.cosh(level))
        recent_states = states[: min(len(weights), _HISTORY_SIZE - 1)]
        steps = np.array(
            [
                np.log(unexpected_wins / unexpected_losses),
                *(s["step"] for s in recent_states),
            ]
        )
        gram_matrix = (steps * (win_sums[1] + loss_sums[1] + prior_curvature)) @ steps.T
        error = (np.abs(unexpected_wins - unexpected_losses) / prior_curvature).max(
            keepdims=True
        )
        return [level, steps[0], error, gram_matrix.ravel()]

    return grid.step(
        history,
        compute_levels,
        compute_terms,
        update,
        ["level", "step", "error", "products"],
    )


def _measure_convergence(state: DataFrame, depth: int) -> tuple[float, np.ndarray]:
    """Return the error bound and the weighted Gram matrix of the last `depth` updates."""
    sum_exprs = [
        f"zeroifnull(sum(products[{index}]))" for index in range(depth * depth)
    ]
    error, *inner_products = state.selectExpr(
        "zeroifnull(max(error[0]))", *sum_exprs
    ).first()
    return error, np.reshape(inner_products, (depth, depth))


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Solve for the weights, summing to 1, that minimize the norm of the combined update."""
    regularized = gram_matrix + 1e-10 * np.diag(gram_matrix.diagonal())
    weights = np.linalg.solve(regularized, np.ones(len(gram_matrix)))
    return (weights / weights.sum()).tolist()


def find_player_components(matches: DataFrame) -> DataFrame:
    """Find the connected components of the match graph, each labeled by its lowest player id."""
    edges = matches.where("coalesce(winner_id, loser_id) IS NOT NULL").selectExpr(
        "bigint(coalesce(winner_id, loser_id)) AS source",
        "bigint(coalesce(loser_id, winner_id)) AS target",
    )
    members = connected_components(edges)
    components = members.groupBy("component").agg(
        expr("string(min(node)) AS circuit_id"), expr("count(*) AS circuit_size")
    )
    return lookup_join(
        members, components, ["component"], ["node"], "inner"
    ).selectExpr("string(node) AS player_id", "circuit_id", "circuit_size")
