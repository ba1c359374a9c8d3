"""Test data builders. All matches, players, stories, questions and malformed lines are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramline.model.cleaning import clean_matches, clean_players
from tramline.sources import schemas

SCHEMAS = {
    "matches_raw": schemas.MATCHES,
    "match_changes": schemas.MATCH_CHANGES,
    "match_lines": schemas.MATCH_LINES,
    "players_raw": schemas.PLAYERS,
    "players_reload": schemas.PLAYERS,
    "match_stories": schemas.STORIES,
    "story_changes": schemas.STORY_CHANGES,
    "chat_questions": schemas.CHAT_QUESTIONS,
    "analyst_questions": schemas.ANALYST_QUESTIONS,
    "search_requests": schemas.SEARCH_REQUESTS,
    "metric_requests": schemas.METRIC_REQUESTS,
    "model_terms": schemas.MODEL_TERMS,
}
LOADED_AT = datetime(2025, 3, 1, 9, 0)
MATCH_LINE = (
    "2020-1,Lakeside Open,A,32,league_a,3,Hard,1,QF,20200106,95,"
    "1,3,nan,24.5,12,2100,2,nan,Q,28.0,40,900,6-4 6-3,"
    "7,2,80,50,40,15,10,3,4,3,5,70,40,25,12,9,6,8"
)


def make_match(row_id: int = 1, **values) -> dict:
    """Build a raw match record from `MATCH_LINE`, overriding fields with `values`."""
    parsers = {
        "string": str,
        "bigint": int,
        "double": float,
        "date": date.fromisoformat,
    }
    fields = zip(schemas.MATCH_FIELDS, MATCH_LINE.split(","))
    defaults = {
        field.name: parsers[field.dataType.simpleString()](text)
        for field, text in fields
    }
    return {"row_id": row_id, **defaults, "loaded_at": LOADED_AT, **values}


def make_change(change_id: int, row_id: int, kind: str = "update", **values) -> dict:
    row = (
        {"row_id": row_id, "loaded_at": LOADED_AT}
        if kind == "delete"
        else make_match(row_id, **values)
    )
    return {**row, "change_id": change_id, "change_kind": kind}


def make_player(player_id: int = 1, **values) -> dict:
    defaults = dict(
        name_first="Ana", name_last="Roe", hand="R", country="USA", gender="female"
    )
    return {"player_id": player_id, **defaults, "birthdate": "19950704", **values}


def make_arrow_table(schema: StructType, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Sequence
) -> DataFrame:
    """Create a DataFrame from dicts or tuples without starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def raw_matches(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.MATCHES, rows)


def raw_players(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.PLAYERS, rows)


def changes(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, schemas.MATCH_CHANGES, rows)


def matches(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_matches(raw_matches(spark, *rows))


def players(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_players(raw_players(spark, *rows))


def write_source_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


# Synthetic edge cases and deliberately malformed values.
_EDGE_CASE_COUNTS = [
    0.0,
    0.0,
    -1.0,
    2.5,
    -2.5,
    0.49999999999999994,
    300.0,
    nan,
    inf,
    -inf,
    1e30,
    None,
]
_EDGE_CASE_VALUES = {
    "tourney_id": ["", "Z", "é", "😀", "2020-1 ", None],
    "tourney_name": [
        "lakeside open",
        'Côte "Cup", 2',
        "Long Battle Open",
        "",
        "x" * 400,
        None,
    ],
    "tourney_level": ["g", "G ", "D", "", None],
    "draw_size": [0, -4, None],
    "league": ["", None],
    "best_of": [1, 4, None],
    "surface": ["clay", "Hard ", "nan", "", None],
    "match_num": [0, -1, 1000, None],
    "round": ["R64", "RR", "qf", "F ", "", None],
    "tourney_date": [date(1949, 12, 31), date(1950, 1, 1), date(1500, 3, 1), None],
    "minutes": [120.0, 120.5, 0.0, -1.0, 7200.0, nan, 1e19, None],
    "id": [99, 100, -5, 2**62, None],
    "seed": [
        "3.0",
        "2.5",
        "-2.5",
        " 4 ",
        "\t4",
        "4\n",
        "3.",
        ".5",
        "1e2",
        "٣",
        "NaN",
        "",
        "9" * 19,
    ],
    "entry": ["WC", "Q", "LL", "PR", "SE", "wc", "Q ", "", None],
    "age": [28.0, 0.004, 99.995, nan, inf, None],
    "rank": [0.0, -3.0, 40.0, 12.5, 900.0, inf, nan, None],
    "rank_points": [0.0, -7.0, nan, None],
    "score": [
        *(
            "W/O",
            "",
            "6-4 2-1 RET",
            "6-?",
            "6–4 6-3",
            "6-4\n6-3",
            "100-2 6-0",
            "[7-6] 6-6",
        ),
        *(
            "07-06  6-7(10) 6-1 ",
            "6-4(123) [10-8 6-2] [1-0](3)",
            "6-7(0) 7-6(2) ret.",
            None,
        ),
    ],
}
_SCORES = [
    "6-4 6-3",
    "7-6(5) 3-6 6-2",
    "4-6 6-3 [10-4]",
    "6-7(4) 7-6(2) 3-6 6-4 9-7",
    "7-6 6-0",
]
# Synthetic story sentences and chat questions.
_SENTENCES = [
    *(
        "It was a battle.",
        "It was NOT, a battle",
        "Not a comeback; a comeback!",
        "Domination.",
    ),
    *(
        "battle_battle battles",
        "Long rallies on clay.",
        "Déjà vu 比赛 ½ x²",
        "An upset.\nOn grass",
    ),
]
_QUESTIONS = [
    None,
    "",
    "???",
    "zzz",
    "a BATTLE on clay",
    "clay on battle a",
    "upset upset grass",
]


def _random_match(rng: random.Random, row_id: int) -> dict:
    row = make_match(
        row_id,
        tourney_id=f"2020-{rng.choice([1, 1, 1, 2, 3, 10])}",
        tourney_name=rng.choice(["Lakeside Open", "Hill Trophy"]),
        tourney_level=rng.choice("GGMAF"),
        league=rng.choice(["league_a", "league_b"]),
        best_of=rng.choice([3, 5]),
        surface=rng.choice(["Hard", "Hard", "Clay", "Grass"]),
        match_num=rng.choice([1, 2, 9, 10]),
        round=rng.choice(["F", "F", "SF", "R32"]),
        tourney_date=date(2013, 1, 7)
        + timedelta(rng.choice([0, 1, 364, 365, 729, 1500])),
        minutes=float(rng.randint(50, 180)),
        winner_id=rng.choice([1, 1, 1, 2, 3, 9, 10, 11]),
        loser_id=rng.choice([1, 2, 3, 4, 9, 10, 12]),
        winner_rank=float(rng.randint(1, 600)),
        score=rng.choice(_SCORES),
        w_ace=float(rng.randint(0, 20)),
        loaded_at=LOADED_AT
        + timedelta(minutes=15 * rng.randint(0, 70), microseconds=-rng.randint(0, 1)),
    )
    for column in rng.sample(schemas.MATCH_FIELDS.names, rng.choice([0, 1, 2, 6, 20])):
        base_name = column.removeprefix("winner_").removeprefix("loser_")
        row[column] = rng.choice(_EDGE_CASE_VALUES.get(base_name, _EDGE_CASE_COUNTS))
    return row


def _random_player(rng: random.Random, player_id: int) -> dict:
    boundary_dates = [
        "19271231",
        "19280101",
        "19961231",
        "19970101",
        "20130101",
        "00010101",
        "15821010",
    ]
    malformed_dates = [
        "00000101",
        "19870000",
        "19910230",
        "19870522.0",
        "1987-05-22",
        "19870522\n",
        "",
        None,
    ]
    return make_player(
        player_id,
        name_first=rng.choice(["Ana", " Bo", "", None]),
        hand=rng.choice(["R", "L", "Right", "U", "Unknown", "r", "", None]),
        country=rng.choice(["USA", "USA", "ESP", "usa", "USA ", "", None]),
        birthdate=rng.choice(boundary_dates + malformed_dates),
    )


def _random_vector(rng: random.Random) -> list | None:
    vector = [rng.gauss(0, 1) * rng.choice([1, 50]) for _ in range(64)]
    invalid_vectors = [None, [], [0.0] * 64, vector[:32], vector + [1.0]]
    invalid_vectors += [[value, *vector[1:]] for value in (nan, inf, -inf, None)]
    return rng.choice([vector] * 3 + [[1.0] * 64] * 2 + [rng.choice(invalid_vectors)])


def _random_summary(rng: random.Random) -> str | None:
    summary = " ".join(rng.choices(_SENTENCES, k=rng.choice([1, 2, 3, 400])))
    return rng.choice(
        [summary] * 5 + ["No summary available.", "No summary available.", " ", None]
    )


def _malformed_lines() -> list[str | None]:
    # Synthetic lines, each with one deliberate defect.
    def replace_field(index: int, text: str) -> str:
        fields = MATCH_LINE.split(",")
        return ",".join([*fields[:index], text, *fields[index + 1 :]])

    names = [
        '"A, ""B"""',
        '""',
        '""""',
        'A"B',
        '"A"B',
        '"open',
        " nan ",
        '"a\nb"',
        f'"{"é," * 9000}"',
    ]
    draw_sizes = [
        "",
        '"32"',
        "32.0",
        " 32",
        "+32",
        "-0",
        "nan",
        str(2**63 - 1),
        str(2**63),
        "٣",
    ]
    dates = ["2020-01-06", "20200230", "2020-0106", "00000101", "2020-1-6", "nan", ""]
    minutes = ["-1.50", "nan", "NaN", "1e3", "95.", ".5", "inf", '"nan"']
    values_by_index = {1: names, 3: draw_sizes, 9: dates, 10: minutes}
    return [
        *(
            None,
            "",
            "\r",
            "\r\r",
            " ",
            "tourney_id,x",
            '"tourney_id",x',
            "," * 41,
            "," * 42,
        ),
        *(MATCH_LINE + suffix for suffix in ("", "\r", "\r\r", "\n", ",", ',"')),
        MATCH_LINE[:-2],
        *(
            replace_field(index, text)
            for index, texts in values_by_index.items()
            for text in texts
        ),
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate source tables with nulls, boundary values, duplicates, ties and a skewed player ID."""
    rng = random.Random(seed)
    match_rows = [_random_match(rng, row_id) for row_id in range(1, 401)]
    match_rows += [{**row, "row_id": 500 + row["row_id"]} for row in match_rows[:20]]
    match_rows.append(make_match(700, best_of=5, score="6-1 6-1 6-1 6-1 6-1"))
    match_rows += [{"row_id": row_id, "loaded_at": LOADED_AT} for row_id in (-1, 0)]
    change_kinds = ["insert", "update", "update", "delete", "DELETE"]

    def make_match_change(change_id: int) -> dict:
        row = rng.choice(match_rows[:60] + [{"row_id": 900 + change_id % 9}] * 20)
        values = rng.choice([row, _random_match(rng, row["row_id"])])
        loaded_at = LOADED_AT + timedelta(hours=rng.randint(0, 99))
        return {
            **values,
            "change_id": change_id,
            "change_kind": rng.choice(change_kinds),
            "loaded_at": loaded_at,
        }

    def make_story_change(change_id: int) -> dict:
        row = dict(
            change_id=change_id,
            row_id=rng.randint(1, 60),
            change_kind=rng.choice(change_kinds),
        )
        return {**row, "story": _random_summary(rng), "loaded_at": LOADED_AT}

    def make_search_request(request_id: int) -> dict:
        return dict(
            request_id=request_id,
            question=rng.choice(_QUESTIONS),
            match_round=rng.choice([None, None, "F", "f", ""]),
            tournament_name=rng.choice([None, None, None, "Hill Trophy"]),
            tournament_level=rng.choice([None, None, "Grand Slam"]),
            embedding=_random_vector(rng),
        )

    def make_metric_request(request_id: int) -> dict:
        metrics = [
            " TOTAL_matches ",
            "total_aces",
            "min_match_duration",
            "shocks",
            "total_upsets",
        ]
        dimensions = [
            None,
            "flag",
            "generation",
            "player_id",
            "match_date",
            "loser_entry",
        ]
        return dict(
            request_id=request_id,
            metric_term=rng.choice(
                metrics * 4 + [None, "flag", "stale", "match count"]
            ),
            dimension_term=rng.choice(dimensions * 3 + ["", "\thand", "shocks"]),
            player_side=rng.choice(["winner", "loser"] * 3 + ["Winner", None]),
            filter_term=rng.choice(
                [None] * 4 + ["dirt", "grand_slam_matches", "nowhere"]
            ),
            caller_role=rng.choice(
                ["USA_PLAYERS_VIEWERS", "usa_players_viewers", None]
            ),
        )

    def make_question(question_id: int) -> dict:
        return dict(
            question_id=question_id,
            asked_at=datetime(2025, rng.choice([3, 10]), 1),
            question=rng.choice(
                [*_QUESTIONS, "shocks by flag on dirt", "total aces " * 300]
            ),
            tool=rng.choice(["analyst", "search", "both", "Search", None]),
        )

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::3]

    player_rows = [
        _random_player(rng, player_id)
        for player_id in (*range(1, 11), *range(20, 80), -5)
    ]
    terms = [
        ("shocks", "metric", "upset_percentage"),
        ("stale", "metric", "no_such_metric"),
        ("total_aces", "metric", "total_matches"),
        ("flag", "dimension", "country"),
        ("dirt", "filter", "clay_court_matches"),
    ]
    lines = [
        dict(line_id=number, file_name="made-up.csv", line_no=number, line_text=text)
        for number, text in enumerate(_malformed_lines(), 1)
    ]
    return {
        "matches_raw": match_rows,
        "match_changes": with_duplicates(
            [make_match_change(number) for number in range(120)]
        ),
        "match_lines": with_duplicates(lines),
        "players_raw": player_rows,
        "players_reload": player_rows[:40]
        + [_random_player(rng, number) for number in range(60, 90)],
        "match_stories": [
            dict(
                row_id=row_id, story=_random_summary(rng), embedding=_random_vector(rng)
            )
            for row_id in (*range(0, 240), *range(900, 909))
        ],
        "story_changes": with_duplicates(
            [make_story_change(number) for number in range(50)]
        ),
        "chat_questions": with_duplicates(
            [make_question(number) for number in range(40)]
        ),
        "search_requests": [make_search_request(number) for number in range(40)],
        "metric_requests": [make_metric_request(number) for number in range(60)],
        "analyst_questions": with_duplicates(
            [make_question(number) for number in range(20)]
        ),
        "model_terms": [dict(zip(schemas.MODEL_TERMS.names, term)) for term in terms],
    }
