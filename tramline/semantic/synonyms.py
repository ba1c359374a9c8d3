"""Analyst-facing synonyms for the declared fields.

Declared names also resolve with spaces in place of underscores, so those variants are not listed.
"""

from __future__ import annotations

_DIMENSION_SYNONYMS = {
    "loser_entry": ("loser entry type",),
    "loser_id": ("loser", "loser player id", "losing player"),
    "match_round": ("round", "stage"),
    "tournament_level": ("event level", "tour level"),
    "tournament_name": ("event", "event name", "tournament"),
    "tournament_surface": ("court surface", "playing surface", "surface"),
    "winner_entry": ("winner entry type",),
    "winner_id": ("winner", "winner player id", "winning player"),
    "match_date": ("date", "when"),
    "country": ("nationality", "player country"),
    "full_name": ("name", "player", "player name"),
    "gender": ("player gender", "player sex", "sex"),
    "generation": ("age generation", "birth generation", "gen", "player generation"),
    "hand": ("handedness", "left handed", "playing hand name", "right handed"),
    "player_id": ("player identifier",),
}

_FACT_SYNONYMS = {
    "match_duration_minutes": ("duration", "match duration", "match length"),
    "match_score": ("final score", "score"),
    "tournament_best_of_sets": ("best of sets", "sets format"),
    "tournament_draw_size": ("draw size", "tournament size"),
    "player_age": ("age", "current age"),
}

_FILTER_SYNONYMS = {
    "clay_court_matches": ("clay court", "clay surface"),
    "final_round_matches": ("championship matches", "finals"),
    "grand_slam_matches": ("grand slam", "major tournaments"),
    "grass_court_matches": ("grass court", "grass surface"),
    "hard_court_matches": ("hard court", "hard surface"),
}

_METRIC_SYNONYMS = {
    "average_aces_in_long_matches": (
        "aces in extended matches",
        "aces in long matches",
    ),
    "average_aces_per_match": ("aces per match", "average aces", "avg aces per match"),
    "average_age_difference": ("avg age gap", "generation gap"),
    "average_break_points_in_long_matches": (
        "break points in extended matches",
        "break points in long matches",
    ),
    "average_clutch_performance": (
        "break point performance",
        "clutch performance",
        "pressure performance",
    ),
    "average_double_faults_per_match": (
        "average double faults",
        "avg double faults per match",
        "double faults per match",
    ),
    "average_first_serve_percentage": ("avg first serve %", "first serve accuracy"),
    "average_first_serve_win_percentage": (
        "average first serve win rate",
        "avg first serve win %",
        "first serve effectiveness",
    ),
    "average_games_per_match": ("avg games per match", "games per match"),
    "average_match_duration": ("average match length", "avg match duration"),
    "average_points_per_service_game": (
        "points per service game",
        "service efficiency",
        "service game efficiency",
        "service game length",
    ),
    "average_ranking_difference": (
        "average rank difference",
        "avg ranking gap",
        "ranking spread",
    ),
    "average_second_serve_win_percentage": (
        "avg second serve win %",
        "second serve effectiveness",
        "second serve win rate",
    ),
    "average_seed_difference": ("avg seed gap",),
    "average_total_points_per_match": (
        "avg points per match",
        "match intensity",
        "points per match",
    ),
    "break_point_frequency": ("break opportunities per match", "break point rate"),
    "loser_break_point_save_percentage": (
        "loser break point defense",
        "loser break point save %",
    ),
    "matches_with_age_advantage": ("younger player wins", "youth advantage matches"),
    "max_match_duration": ("longest match", "maximal match duration"),
    "min_match_duration": ("minimal match duration", "shortest match"),
    "total_aces": ("sum of aces",),
    "total_matches": ("match count", "number of matches"),
    "total_service_points": ("sum of service points",),
    "total_upsets": ("number of upsets", "upset count", "upsets"),
    "upset_percentage": ("% of upsets", "upset frequency", "upset rate"),
    "winner_break_point_conversion_rate": (
        "break point conversion",
        "break point conversion rate",
    ),
    "winner_break_point_save_percentage": (
        "break point defense",
        "break point save %",
        "break point save rate",
    ),
    "winner_first_serve_percentage": ("first serve %", "first serve percentage"),
    "winner_first_serve_win_percentage": (
        "first serve win %",
        "first serve win percentage",
    ),
}


def _build_player_fact_synonyms(
    side: str, player_label: str
) -> dict[str, tuple[str, ...]]:
    count_facts = (
        "aces",
        "break_points_faced",
        "break_points_saved",
        "double_faults",
        "first_serve_points_won",
        "second_serve_points_won",
        "service_games",
    )
    synonym_by_fact = {
        **{name: f"{name.replace('_', ' ')} by {side}" for name in count_facts},
        **{name: f"{player_label} {name}" for name in ("age", "rank", "seed")},
        "first_serves_in": f"first serves made by {side}",
        "rank_points": f"{player_label} points",
        "service_points": f"total service points {side}",
    }
    return {f"{side}_{name}": (synonym,) for name, synonym in synonym_by_fact.items()}


SYNONYMS = (
    _DIMENSION_SYNONYMS
    | _FACT_SYNONYMS
    | _build_player_fact_synonyms("winner", "winning player")
    | _build_player_fact_synonyms("loser", "losing player")
    | _FILTER_SYNONYMS
    | _METRIC_SYNONYMS
)
