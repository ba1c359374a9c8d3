"""Generate factual, rule-based summaries from match data without an LLM."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramline.functions.conversions import decode
from tramline.functions.scores import is_incomplete
from tramline.functions.sql import first_label, literal
from tramline.model.percentages import with_percentages
from tramline.model.sets import with_moods
from tramline.narrative.prompts import HAS_PROMPT
from tramline.semantic.metrics import IS_LONG, IS_UPSET, YOUNGER_WON

_ROUND_PHRASES = {
    "F": "The final",
    "SF": "This semifinal",
    "QF": "This quarterfinal",
    "RR": "This group match",
}
_SURFACE_PHRASES = {
    "Hard": " on a hard court",
    "Clay": " on clay",
    "Grass": " on grass",
    "Carpet": " on carpet",
}

# Each topic uses the text of its first matching condition. Keywords such as "battle" or "upset"
# appear only when true and are never negated, so keyword searches return no false positives.
_MOOD_PHRASES = {
    "battle AND comeback": "was a battle and a comeback, won in the last set from a set behind.",
    "battle AND domination": "was a battle by its number of sets, yet a domination by its score.",
    "battle": "was a battle that went the full distance.",
    "comeback": "was a comeback, won after losing the opening set.",
    "domination": "was a domination, without a lost or a close set.",
    is_incomplete("match_score"): "was not played to its end.",
    "tight_sets > 0": "was closely fought.",
    "sets_played > 0": "was a routine win.",
    "true": "has no readable score.",
}
_TOPIC_SENTENCES = (
    {
        "tight_sets > 1": "Several tight sets came down to a tiebreak.",
        "tight_sets = 1": "One tight set came down to a tiebreak.",
    },
    {
        f"{IS_UPSET} AND double(winner_rank) - loser_rank >= 100": (
            "It was a major upset by an underdog ranked far below the favourite."
        ),
        IS_UPSET: "It was an upset by the lower-ranked player.",
        "winner_rank > 0 AND loser_rank <= 10": "Both players stood near the top of the rankings.",
        "winner_rank < loser_rank": "The favourite lived up to the rankings.",
    },
    {
        "loser_age - winner_age >= 8": "A much younger player overcame a veteran.",
        YOUNGER_WON: "The younger player came through.",
        "winner_age - loser_age >= 8": "Experience told against youth.",
    },
    {
        "double(winner_aces) - loser_aces >= 8": "Aces gave the winner many free points.",
        "winner_first_serve_win_percentage - loser_first_serve_win_percentage >= 15": (
            "The winner was far more effective behind the first serve."
        ),
        "double(loser_double_faults) - winner_double_faults >= 4": (
            "Double faults cost the loser dearly."
        ),
    },
    {
        "winner_break_points_faced = 0": "The winner never faced a break point.",
        "winner_break_point_save_percentage - loser_break_point_save_percentage >= 20": (
            "The winner was the steadier player under pressure."
        ),
    },
    {
        IS_LONG: "It was a long match.",
        "match_duration_minutes BETWEEN 1 AND 60": "It was over within the hour.",
    },
)


def with_rule_based_summary(matches: DataFrame) -> DataFrame:
    """Add `match_summary`, which is null for matches missing the data required for a prompt."""
    round_expr = decode("match_round", _ROUND_PHRASES, otherwise=literal("This match"))
    surface_expr = decode("tournament_surface", _SURFACE_PHRASES, otherwise=literal(""))
    opening_expr = f"concat({round_expr}, {surface_expr}, ' at ', tournament_name, ' ', {first_label(_MOOD_PHRASES)})"
    summary_expr = f"concat_ws(' ', {opening_expr}, {', '.join(map(first_label, _TOPIC_SENTENCES))})"
    return with_moods(with_percentages(matches)).selectExpr(
        *matches.columns, f"if({HAS_PROMPT}, {summary_expr}, NULL) AS match_summary"
    )
