"""Rank fusion and match statistics for search results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from tramline.model.percentages import with_percentages
from tramline.model.players import with_match_profiles
from tramline.operators.ranking import rounded_score_desc, top_k_per_group
from tramline.semantic.metrics import Metric
from tramline.sources.scratch import materialize

RRF_RANK_CONSTANT = 60


def fuse_rankings(rankings: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """Merge named rankings using reciprocal rank fusion (Cormack et al., 2009).

    Only ranks are used, so searches with different score scales can be combined. A document's
    rank in the input ranking NAME is returned as `NAME_position`.
    """
    ranking_dfs = [
        hits.selectExpr(
            "request_id", "row_id", "position", f"position AS {name}_position"
        )
        for name, hits in rankings.items()
    ]
    position_columns = [f"{name}_position" for name in rankings]
    fused = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            ranking_dfs,
        )
        .groupBy("request_id", "row_id")
        .agg(
            *(F.max(name).alias(name) for name in position_columns),
            expr(f"sum(1D / ({RRF_RANK_CONSTANT} + position)) AS score"),
        )
    )
    ranked = top_k_per_group(
        fused, ["request_id"], [rounded_score_desc(9), "row_id"], k
    )
    return ranked.select("request_id", "position", "row_id", *position_columns, "score")


def compute_hit_statistics(
    requests: DataFrame,
    hits: DataFrame,
    matches: DataFrame,
    players: DataFrame,
    metrics: Sequence[Metric],
) -> DataFrame:
    """Aggregate metrics over each request's hits and add the top hit's match score and players."""
    hit_ranks = materialize(hits.select("request_id", "position", "row_id"))
    joined = with_match_profiles(
        with_percentages(matches).join(hit_ranks, "row_id"), players, ["full_name"]
    )
    top_hit_columns = {
        "best_row_id": "row_id",
        "best_match_score": "match_score",
        "best_winner_name": "winner_full_name",
        "best_loser_name": "loser_full_name",
    }
    statistics = joined.groupBy("request_id").agg(
        expr("count(*) AS hits"),
        *(metric.column for metric in metrics),
        *(
            min_by(column, "position").alias(name)
            for name, column in top_hit_columns.items()
        ),
    )
    return (
        requests.select("request_id")
        .join(statistics, "request_id", "left")
        .fillna({"hits": 0})
    )
