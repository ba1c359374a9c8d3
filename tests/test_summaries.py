import re

import pytest

from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows, get_expected_rows
from tests.samples import make_match
from tramline.narrative.summarizers import (
    enrich_matches,
    make_model_summarizer,
    make_validated_summarizer,
    with_validated_summary,
)
from tramline.operators.inference import make_per_text_loader
from tramline.plans.completions import complete_prompts
from tramline.queries import summaries, tables
from tramline.queries.statements import statement
from tramline.sources.tables import Table


def _index_by_row_id(rows):
    return {row.row_id: row for row in rows}


def test_prompts_are_fixed_instructions_followed_by_match_data(spark, any_data):
    prompts_df = summaries.match_prompts(spark, any_data)
    assert_matches_sql(prompts_df.drop("prompt"), any_data, statement("match_data"))
    rows = prompts_df.collect()
    assert all((row.prompt is None) == (row.match_data is None) for row in rows)
    (instructions,) = {
        row.prompt.removesuffix(row.match_data) for row in rows if row.prompt
    }
    assert instructions.endswith("\nMatch data:\n")


def test_rule_based_summary_keywords_agree_with_match_facts(spark, any_data):
    matches, classifications, prompt_data = (
        _index_by_row_id(get_expected_rows(any_data, name))
        for name in ("clean_matches", "classify_matches", "match_data")
    )
    rows = summaries.rule_based_summaries(spark, any_data).collect()
    assert sorted(row.row_id for row in rows) == sorted(matches)
    for row_id, has_summary, summary in rows:
        assert (
            has_summary
            == (summary is not None)
            == (prompt_data[row_id].match_data is not None)
        )
        if has_summary:
            facts = matches[row_id]
            assert facts.tournament_name in summary
            text = summary.replace(facts.tournament_name, "").lower()
            assert not re.search(r"[\d\r\n]", text)
            expected = {
                label: classifications[row_id][label]
                for label in ("battle", "comeback", "domination")
            }
            expected["upset"] = facts.winner_rank > facts.loser_rank
            expected["younger"] = facts.winner_age < facts.loser_age
            expected["long"] = facts.match_duration_minutes > 120
            assert {
                word: word in re.findall(r"\w+", text) for word in expected
            } == expected


def test_enriched_table_contains_percentages_and_default_summaries(spark, any_data):
    enriched_df = tables.enrich_matches(spark, any_data)
    assert enriched_df.columns[-1] == "match_summary"
    assert_matches_sql(
        enriched_df.drop("match_summary"), any_data, statement("match_percentages")
    )
    rule_based_df = summaries.rule_based_summaries(spark, any_data).drop("has_summary")
    assert_same_rows(enriched_df.select("row_id", "match_summary"), rule_based_df)


def test_model_is_called_once_per_non_null_prompt(spark, writer):
    matches_df = samples.matches(
        spark, make_match(1), make_match(2, minutes=None), make_match(3, w_bpfaced=0.0)
    )
    enriched_df = enrich_matches(
        matches_df, make_validated_summarizer(writer.summarizer())
    )
    assert len(enriched_df.where("match_summary IS NOT NULL").collect()) == 2
    sent_prompts = writer.new_texts()
    assert (
        len(sent_prompts) == 2
        and sum("Save Percentage: N/A" in prompt for prompt in sent_prompts) == 1
    )


def test_summaries_that_fail_validation_are_replaced(spark):
    # Stubbed model responses, keyed by the tournament name in the prompt.
    responses = {
        "Cup 1": "At Cup 1 it was not a battle.\n\nIt was domination.",
        "Cup 2": "What a battle!",
        "Cup 3": "The winner hit 7 aces.",
        "Cup 4": " ",
    }
    model_loader = make_per_text_loader(
        lambda prompt: next(text for name, text in responses.items() if name in prompt)
    )
    matches_df = samples.matches(
        spark, *(make_match(tourney_name=name) for name in responses)
    )
    rows = with_validated_summary(
        matches_df, make_model_summarizer("scripted", model_loader)
    ).collect()
    assert [row.rejection for row in rows] == [
        None,
        "exaggerates",
        "quotes_figures",
        "empty",
    ]
    assert rows[0].match_summary == "At Cup 1 it was not a battle. It was domination."
    assert all("was a domination" in row.match_summary for row in rows[1:])


def test_failed_completion_job_resumes_without_recomputing_stored_results(
    spark, tmp_path, writer
):
    def make_prompts_df(prompts):
        return samples.make_dataframe(
            spark, "row_id bigint, prompt string", list(enumerate(prompts))
        )

    def run_job(prompts, model_name="upper"):
        return complete_prompts(
            make_prompts_df(prompts), table, model_name, writer.loader(str.upper)
        )

    table = Table(spark, str(tmp_path / "completions"), ["row_id"])
    prompts = [f"prompt <{number}>" for number in range(39)] + [None]
    last_batch_prompt = (
        make_prompts_df(prompts)
        .dropna()
        .where("pmod(xxhash64(row_id), 5) = 4")
        .first()
        .prompt
    )
    writer.fail_on(last_batch_prompt)
    with pytest.raises(Exception, match="the model is down"):
        run_job(prompts)
    completed_prompts = {prompts[row.row_id] for row in table.read().collect()}
    assert len(completed_prompts) > 10
    writer.new_texts()

    writer.fail_on(None)
    assert_same_rows(
        run_job(prompts),
        [(n, prompt and prompt.upper()) for n, prompt in enumerate(prompts)],
    )
    assert writer.new_texts() == sorted(set(prompts) - completed_prompts - {None})

    prompts[0] = "edited"
    assert run_job(prompts).count() == 40 and writer.new_texts() == ["edited"]
    assert (
        run_job(prompts, "another model").count() == 40
        and len(writer.new_texts()) == 39
    )
    assert_same_rows(
        run_job(prompts[:2], "another model"), [(0, "EDITED"), (1, "PROMPT <1>")]
    )
    assert not writer.new_texts()
