"""Schema definitions for the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIME = TimestampNTZType()
_VECTOR = ArrayType(FloatType())

# Dimension of the embeddings supplied with stories and saved searches.
EMBEDDING_SIZE = 64

# Maps the feed's per-side serve statistics to their cleaned column names.
SERVE_COUNTS = {
    "ace": "aces",
    "df": "double_faults",
    "svpt": "service_points",
    "1stin": "first_serves_in",
    "1stwon": "first_serve_points_won",
    "2ndwon": "second_serve_points_won",
    "svgms": "service_games",
    "bpsaved": "break_points_saved",
    "bpfaced": "break_points_faced",
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def _build_player_fields(side: str) -> dict[str, DataType]:
    dtypes = dict(
        id=_LONG,
        seed=_TEXT,
        entry=_TEXT,
        age=_DOUBLE,
        rank=_DOUBLE,
        rank_points=_DOUBLE,
    )
    return {f"{side}_{name}": dtype for name, dtype in dtypes.items()}


_MATCH = dict(
    tourney_id=_TEXT,
    tourney_name=_TEXT,
    tourney_level=_TEXT,
    draw_size=_LONG,
    league=_TEXT,
    best_of=_LONG,
    surface=_TEXT,
    match_num=_LONG,
    round=_TEXT,
    tourney_date=DateType(),
    minutes=_DOUBLE,
    **_build_player_fields("winner"),
    **_build_player_fields("loser"),
    score=_TEXT,
    **{f"{side}_{stat}": _DOUBLE for side in "wl" for stat in SERVE_COUNTS},
)

MATCH_FIELDS = _build_schema(**_MATCH)
MATCHES = _build_schema(row_id=_LONG, **_MATCH, loaded_at=_TIME)
MATCH_CHANGES = _build_schema(
    change_id=_LONG, row_id=_LONG, change_kind=_TEXT, **_MATCH, loaded_at=_TIME
)
MATCH_LINES = _build_schema(
    line_id=_LONG, file_name=_TEXT, line_no=_LONG, line_text=_TEXT
)
PLAYERS = _build_schema(
    player_id=_LONG,
    name_first=_TEXT,
    name_last=_TEXT,
    hand=_TEXT,
    country=_TEXT,
    gender=_TEXT,
    birthdate=_TEXT,
)
STORIES = _build_schema(row_id=_LONG, story=_TEXT, embedding=_VECTOR)
STORY_CHANGES = _build_schema(
    change_id=_LONG, row_id=_LONG, change_kind=_TEXT, story=_TEXT, loaded_at=_TIME
)
CHAT_QUESTIONS = _build_schema(
    question_id=_LONG, asked_at=_TIME, question=_TEXT, tool=_TEXT
)
ANALYST_QUESTIONS = _build_schema(question_id=_LONG, asked_at=_TIME, question=_TEXT)
SEARCH_REQUESTS = _build_schema(
    request_id=_LONG,
    question=_TEXT,
    match_round=_TEXT,
    tournament_name=_TEXT,
    tournament_level=_TEXT,
    embedding=_VECTOR,
)
METRIC_REQUESTS = _build_schema(
    request_id=_LONG,
    metric_term=_TEXT,
    dimension_term=_TEXT,
    player_side=_TEXT,
    filter_term=_TEXT,
    caller_role=_TEXT,
)
MODEL_TERMS = _build_schema(term=_TEXT, field_kind=_TEXT, field_name=_TEXT)
