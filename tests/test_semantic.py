from datetime import date

import pytest

from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import make_match, make_player
from tramline.model.percentages import with_percentages
from tramline.queries.inputs import read_clean_matches
from tramline.semantic import metrics
from tramline.semantic.fields import DECLARED_FIELDS, FieldError, resolve_field_name
from tramline.semantic.query import Condition, Field, SemanticModel, fact_metric
from tramline.semantic.synonyms import SYNONYMS


@pytest.fixture
def tables(spark):
    matches_df = samples.matches(
        spark,
        make_match(
            1,
            winner_id=1,
            loser_id=2,
            winner_rank=5.0,
            loser_rank=2.0,
            tourney_level="G",
        ),
        make_match(2, winner_id=2, loser_id=1, minutes=121.0, w_ace=20.0),
        make_match(
            3, winner_id=2, loser_id=9, winner_rank=40.0, minutes=120.0, w_ace=None
        ),
        make_match(4, winner_id=None, winner_rank=None, match_num=None),
    )
    players_df = samples.players(
        spark, make_player(1), make_player(2, country="ESP", birthdate="20050101")
    )
    return matches_df, players_df


def test_model_declares_every_field():
    field_counts = {kind: len(set(names)) for kind, names in DECLARED_FIELDS.items()}
    assert field_counts == {"metric": 29, "dimension": 15, "fact": 31, "filter": 5}


def test_every_synonym_resolves_to_its_field():
    assert set(SYNONYMS) == {
        name for names in DECLARED_FIELDS.values() for name in names
    }
    for kind, names in DECLARED_FIELDS.items():
        for name in names:
            for term in (name, name.replace("_", " "), *SYNONYMS[name]):
                assert resolve_field_name(f" {term.upper()} ", kind) == name


@pytest.mark.parametrize(
    "arguments",
    [
        dict(metrics=[]),
        dict(metrics=["net cords"]),
        dict(metrics=["surface"]),
        dict(metrics=["upsets"], by=["country"]),
        dict(metrics=["upsets"], by=["upsets"]),
        dict(metrics=["upsets"], filters=["indoors"]),
    ],
)
def test_invalid_query_raises_field_error(tables, arguments):
    with pytest.raises(FieldError):
        SemanticModel(*tables).query(**arguments)


def test_sides_grains_and_operators_are_validated():
    for invalid_call in (
        lambda: Field("surface", side="winner"),
        lambda: Field("hand", side="umpire"),
        lambda: Field("surface", grain="year"),
        lambda: Field("date", grain="decade"),
        lambda: Condition("duration", "about", 90),
        lambda: fact_metric("sum", "score"),
    ):
        with pytest.raises(FieldError):
            invalid_call()


def test_metrics_skip_matches_with_null_inputs(tables):
    metric_names = ["match count", "upset rate", "total aces", "aces in long matches"]
    assert_same_rows(
        SemanticModel(*tables).query(metric_names), [(3, 100 / 3, 43, 23.0)]
    )


def test_grand_slam_filter_uses_decoded_level(tables):
    assert (
        SemanticModel(*tables).query(["match count"], filters=["grand slam"]).first()[0]
        == 1
    )


def test_row_level_security_hides_player_attributes_but_keeps_matches(tables):
    model = SemanticModel(*tables, role="USA_PLAYERS_VIEWERS")
    by_country_df = model.query(["match count"], by=[Field("country", "winner")])
    assert_same_rows(by_country_df, [("USA", 1), (None, 2)])
    restricted_country_filter = Condition(Field("country", "winner"), "=", "ESP")
    assert (
        model.query(["match count"], where=[restricted_country_filter]).first()[0] == 0
    )


def test_facts_can_be_selected_filtered_and_aggregated(tables):
    model = SemanticModel(*tables, as_of=date(2026, 1, 1))
    conditions = [
        Condition(Field("age", "winner"), "<", 25),
        Condition("round", "in", ["QF", "F"]),
    ]
    selected_df = model.select(
        [Field("current age", "winner"), "match length"], where=conditions
    )
    assert selected_df.columns == ["winner_player_age", "match_duration_minutes"]
    assert_same_rows(selected_df, [(21, 121), (21, 120)])
    assert (
        model.query([fact_metric("max", "aces by winner")], where=conditions).first()[0]
        == 20
    )


def test_merged_partial_aggregates_match_direct_query(spark, awkward_data):
    matches_df = with_percentages(read_clean_matches(spark, awkward_data))
    all_metrics = metrics.METRICS.values()
    partials_df = metrics.compute_partial_aggregates(
        matches_df, all_metrics, ["match_round", "winner_id"]
    )
    merged_df = partials_df.groupBy("match_round").agg(
        *metrics.build_merge_aggregates(all_metrics)
    )
    expected_df = SemanticModel(matches_df).query(list(all_metrics), by=["match_round"])
    assert_same_rows(
        metrics.finalize_aggregates(merged_df, all_metrics, ["match_round"]),
        expected_df,
    )
