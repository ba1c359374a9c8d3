"""Pluggable summarizers and the enriched match table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType

from tramline.functions.sql import first_label
from tramline.model.percentages import with_percentages
from tramline.model.sets import with_moods
from tramline.narrative.claims import has_unsupported_claim, normalize_text_expr
from tramline.narrative.prompts import INSTRUCTIONS, with_prompts
from tramline.narrative.rules import with_rule_based_summary
from tramline.operators.inference import ModelLoader, apply_model


@dataclass(frozen=True)
class Summarizer:
    """A named strategy for adding `match_summary` to matches.

    `name` is part of the cache key for stored summaries, so change it whenever the model changes.
    """

    name: str
    add_summary: Callable[[DataFrame], DataFrame]


RULE_BASED_SUMMARIZER = Summarizer("rules-1", with_rule_based_summary)


def make_model_summarizer(
    name: str, load_model: ModelLoader, instructions: str = INSTRUCTIONS
) -> Summarizer:
    """Create a summarizer that runs a caller-supplied LLM on each match's prompt."""

    def add_summary(matches: DataFrame) -> DataFrame:
        summary = apply_model("prompt", load_model, StringType()).alias("match_summary")
        return with_prompts(matches, instructions).select(*matches.columns, summary)

    return Summarizer(name, add_summary)


def with_validated_summary(matches: DataFrame, summarizer: Summarizer) -> DataFrame:
    """Add the summarizer's output, falling back to the rule-based summary if validation fails.

    `rejection` records why a draft was rejected: "empty", "exaggerates" (an unsupported mood
    claim) or "quotes_figures" (digits outside the tournament name). Accepted drafts are collapsed
    into a single paragraph.
    """
    drafts = summarizer.add_summary(matches).selectExpr(
        *matches.columns,
        r"trim(regexp_replace(match_summary, r'\s*\R\s*', ' ')) AS draft",
    )
    rejection_expr = first_label(
        {
            r"draft IS NULL OR draft NOT RLIKE r'\S'": "empty",
            has_unsupported_claim("words"): "exaggerates",
            "replace(draft, tournament_name) RLIKE '[0-9]'": "quotes_figures",
        }
    )
    return (
        with_moods(with_rule_based_summary(drafts))
        .withColumn("words", expr(normalize_text_expr("draft")))
        .withColumn(
            "rejection", expr(f"if(match_summary IS NULL, NULL, {rejection_expr})")
        )
        .selectExpr(
            *matches.columns,
            "if(rejection IS NULL AND match_summary IS NOT NULL, draft, match_summary) "
            "AS match_summary",
            "rejection",
        )
    )


def make_validated_summarizer(summarizer: Summarizer) -> Summarizer:
    """Wrap `summarizer` so that its drafts are validated by `with_validated_summary`."""
    return Summarizer(
        f"vetted-{summarizer.name}",
        lambda matches: with_validated_summary(matches, summarizer).drop("rejection"),
    )


def enrich_matches(
    matches: DataFrame, summarizer: Summarizer = RULE_BASED_SUMMARIZER
) -> DataFrame:
    """Add the ten percentage columns and a summary to clean matches, without a shuffle."""
    return summarizer.add_summary(with_percentages(matches))
