"""Parse tennis scores such as `7-6(5) 3-6 [10-4]`, which list the match winner's games first."""

from __future__ import annotations

# A space-delimited token of the form A-B, A-B(T) or [A-B]. The groups capture A, B and T.
_SET_PATTERN = (
    r"(?<![^ ])(?=(?:\d\d?-\d\d?(?:\(\d\d?\))?|\[\d\d?-\d\d?\])(?![^ ]))"
    r"\[?(\d+)-(\d+)\(?(\d*)"
)


def winner_games(score: str) -> str:
    """Extract the match winner's game count for each set, in order."""
    return f"cast(regexp_extract_all({score}, r'{_SET_PATTERN}', 1) AS array<int>)"


def loser_games(score: str) -> str:
    """Extract the match loser's game count for each set, in order."""
    return f"cast(regexp_extract_all({score}, r'{_SET_PATTERN}', 2) AS array<int>)"


def tiebreak_points(score: str) -> str:
    """Extract the tiebreak points for each set; null where none are recorded."""
    return f"transform(regexp_extract_all({score}, r'{_SET_PATTERN}', 3), t -> if(t = '', NULL, int(t)))"


def is_tiebreak_set(games: str, opponent_games: str) -> str:
    """Check whether a set ended 7-6 or 6-7."""
    return f"(greatest({games}, {opponent_games}) = 7 AND least({games}, {opponent_games}) = 6)"


def is_annotated(score: str) -> str:
    """Check whether the score contains a letter, as in retirements, walkovers and notes."""
    return f"({score} RLIKE '[A-Za-z]')"


def is_incomplete(score: str) -> str:
    """Check whether the score indicates a retirement, default, abandonment or walkover."""
    return rf"({score} RLIKE r'(?i)\b(ret|retired|def|default|abd|w/o|walkover)\b')"
