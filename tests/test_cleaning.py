import math
from datetime import date
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests import samples
from tests.samples import make_match, make_player
from tramline.functions.conversions import format_two_decimals, whole_number
from tramline.model.percentages import with_percentages
from tramline.model.players import build_player_profiles


def clean_values(spark, raw_column, values, clean_column):
    rows = [
        make_match(index, **{raw_column: value}) for index, value in enumerate(values)
    ]
    return [row[clean_column] for row in samples.matches(spark, *rows).collect()]


def test_codes_are_decoded_only_on_exact_match(spark):
    levels = clean_values(
        spark, "tourney_level", ["G", "g", "D", None], "tournament_level"
    )
    assert levels == ["Grand Slam", "g", "D", None]


def test_unmapped_entry_codes_are_handled_differently_for_winner_and_loser(spark):
    codes = ["WC", "nan", "SE", None]
    assert clean_values(spark, "winner_entry", codes, "winner_entry") == [
        "Wild Card",
        *["Draw"] * 3,
    ]
    assert clean_values(spark, "loser_entry", codes, "loser_entry") == [
        "Wild Card",
        None,
        "SE",
        None,
    ]


def test_seeds_accept_only_plain_numbers(spark):
    seeds = {
        "3": 3,
        "3.0": 3,
        "2.5": 3,
        "-2.5": -3,
        " 4 ": 4,
        str(2**63 - 1): 2**63 - 1,
    }
    seeds |= {"0" * 50 + "7": 7, "2.4" + "9" * 50: 2}
    seeds |= dict.fromkeys(
        ["nan", "", "1F", "1e2", "4\n", "+4", str(2**63), "9" * 60, None]
    )
    assert clean_values(spark, "winner_seed", seeds, "winner_seed") == list(
        seeds.values()
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats() | st.integers(-(2**53), 2**53).map(lambda n: n / 2), min_size=30
    )
)
@example(
    [0.49999999999999994, 0.5, -0.5, 1.5, 2.5, 2.0**52 + 1, 2.0**63, -(2.0**63), 1e19]
)
def test_whole_numbers_round_half_away_from_zero(spark, values):
    def reference_round(value):
        if not math.isfinite(value):
            return None
        rounded = int(math.copysign(1, value)) * math.floor(
            abs(Fraction(value)) + Fraction(1, 2)
        )
        return rounded if -(2**63) <= rounded < 2**63 else None

    df = samples.make_dataframe(spark, "x double", [(value,) for value in values])
    rounded = df.selectExpr(whole_number("x")).collect()
    assert [row[0] for row in rounded] == [reference_round(value) for value in values]


def test_format_two_decimals(spark):
    cases = {
        62.5: "62.50",
        0.0: "0.00",
        -0.004: "0.00",
        -0.125: "-0.12",
        1234567.891: "1234567.89",
    }
    cases |= {1e20: "100000000000000000000.00", None: None}
    df = samples.make_dataframe(spark, "x double", [(value,) for value in cases])
    assert [
        row[0] for row in df.selectExpr(format_two_decimals("x")).collect()
    ] == list(cases.values())


def test_percentages_for_typical_match(spark):
    row = with_percentages(samples.matches(spark, make_match())).first()
    assert row.winner_first_serve_percentage == 62.5
    assert row.winner_first_serve_win_percentage == 80.0
    assert row.winner_second_serve_win_percentage == 50.0
    assert row.winner_break_point_conversion_rate == 25.0
    assert row.loser_break_point_save_percentage == 75.0


def test_percentages_are_null_for_invalid_denominators(spark):
    row = with_percentages(
        samples.matches(spark, make_match(w_svpt=0.0, l_bpfaced=-1.0))
    ).first()
    assert row.winner_first_serve_percentage is None
    assert row.winner_break_point_conversion_rate is None
    assert row.winner_second_serve_win_percentage == -30.0


def test_generation_and_age_are_derived_from_birth_year(spark):
    birthdates = ["19271231", "19280101", "20001231", "20130101", "19910230"]
    players = samples.players(
        spark, *(make_player(birthdate=text) for text in birthdates)
    )
    profiles = build_player_profiles(players, date(2001, 1, 1)).select(
        "generation", "player_age"
    )
    assert profiles.collect() == [
        ("Greatest Generation", 74),
        ("Silent Generation", 73),
        ("Gen Z", 1),
        (None, -12),
        (None, None),
    ]
