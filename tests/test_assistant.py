"""Assistant tests. All questions are synthetic except the model's one verified question."""

import json
from datetime import date, datetime
from statistics import mean

import pytest

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_match, make_player
from tramline.operators.neighbors import find_approximate_neighbors
from tramline.queries.inputs import read_clean_matches, read_clean_players
from tramline.semantic.query import Condition, Field
from tramline.sources import schemas
from tramline.sources.scratch import materialize

QUESTIONS_SCHEMA = (
    "question_id bigint, question string, asked_at timestamp_ntz, predicted_tool string"
)


def season_conditions(start_year, end_year):
    start = date(start_year, 1, 1)
    end = date(end_year, 12, 31)
    return [Condition("date", ">=", start), Condition("date", "<=", end)]


# Maps each question to its expected query arguments.
EXPECTED_REQUESTS = {
    "what is the average breakpoint conversion in hard courts?": dict(
        metrics=["break point conversion"], filters=["hard court"]
    ),
    "SHOCK SHARE PER THE LOSER'S NATIONALITY IN FINALS ON CLAY": dict(
        metrics=["upset rate"],
        by=[Field("country", "loser")],
        filters=["finals", "clay court"],
    ),
    "total aces not on clay": dict(
        metrics=["total aces"], where=[Condition("surface", "!=", "Clay")]
    ),
    "total aces not on clay or grass": dict(
        metrics=["total aces"],
        where=[Condition("surface", "!=", x) for x in ("Clay", "Grass")],
    ),
    "upset rate on clay and grass": dict(
        metrics=["upset rate"], where=[Condition("surface", "in", ["Clay", "Grass"])]
    ),
    "total aces and upset rate by surface": dict(
        metrics=["total aces", "upset rate"], by=["surface"]
    ),
    "Rank the shortest match by surface and by round": dict(
        metrics=["shortest match"], by=["surface", "round"]
    ),
    "the numbr of matches in semifinals": dict(
        metrics=["match count"], where=[Condition("round", "=", "SF")]
    ),
    "total aces from 2010 to 2015": dict(
        metrics=["total aces"], where=season_conditions(2010, 2015)
    ),
    "match count in 1901": dict(
        metrics=["match count"], where=season_conditions(1901, 1901)
    ),
    "Longest match last season.": dict(
        metrics=["longest match"], where=season_conditions(2021, 2021)
    ),
    "upsets, left-handed losers, not winner rank under 50, winner aces over 3": dict(
        metrics=["upsets"],
        where=[
            Condition(Field("hand", "loser"), "=", "Left"),
            Condition("winner rank", ">=", 50),
            Condition("winner aces", ">", 3),
        ],
    ),
    "Describe long rallies on clay and show the winner first serve %": dict(
        metrics=["winner first serve percentage"]
    ),
}
EXPECTED_REFUSALS = {
    "match count for players from USA": "not_understood",
    "total aces except on clay": "not_understood",
    "total aces not by surface": "not_understood",
    "total aces in matches won by Nobody": "unknown_name",
    "Find a match with a surprising upset": "no_metric",
    "": "no_metric",
    None: "no_metric",
}


def make_questions_df(spark, texts, tools=()):
    rows = [
        (n, text, datetime(2022, 5, 1), *tools[n : n + 1])
        for n, text in enumerate(texts)
    ]
    return samples.make_dataframe(spark, QUESTIONS_SCHEMA, rows)


@pytest.fixture(scope="module")
def stored(spark, small_data):
    return materialize(read_clean_matches(spark, small_data)), read_clean_players(
        spark, small_data
    )


@pytest.fixture
def tables(spark):
    matches = samples.matches(
        spark,
        make_match(1, tourney_name="Grass Lane Cup", tourney_date=date(2021, 6, 1)),
        make_match(
            2, tourney_name="Hill 1999 Trophy", winner_id=2, w_ace=17.0, round="F"
        ),
        make_match(3, winner_id=2, surface="Clay", round="F", winner_rank=99.0),
    )
    players = samples.players(
        spark, make_player(1), make_player(2, country="ESP", name_first="Eva")
    )
    return samples.make_dataframe(spark, schemas.MODEL_TERMS, []), matches, players


def test_exclusion_filters_apply_to_cell_search_and_shuffled_exact_search(spark):
    rows = [(n, [1.0, n / 10], "near") for n in range(12)]
    rows += [(12, [-1.0, 1.0], "far"), (13, [-1.0, 0.0], None)]
    items = samples.make_dataframe(
        spark, "item_id bigint, embedding array<double>, name string", rows
    )
    excluded_names = [
        None,
        [],
        ["other"],
        ["near"],
        ["near", "other"],
        ["near", "far", None],
    ]
    rows = [(n, [1.0, 0.0], names) for n, names in enumerate(excluded_names)]
    query_schema = "query_id bigint, embedding array<double>, name array<string>"
    options = {"cell_size": 3, "probes": 1, "block_size": 2, "refusals": ["name"]}
    hits = find_approximate_neighbors(
        samples.make_dataframe(spark, query_schema, rows), items, 1, **options
    )
    assert_same_rows(
        hits.select("query_id", "item_id"), enumerate([0, 0, 0, 12, 12, 13])
    )
