"""Language identification by Bayesian fusion of text, declared language and host.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

Only the first factor is trained on labels. The others are estimated from the input rows by summing
the text-only probabilities, so the reliability of declarations is learned from the corpus itself.
Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and
TLD towards the whole corpus. To avoid double counting, each level excludes the rows of the level
below, and each row is left out of its own host's counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from tramline.llm.arrays import chunks, to_lists
from tramline.llm.documents import deduplicate_by_id
from tramline.llm.language_profiles import UNDETERMINED, LanguageProfiles
from tramline.operators.joins import lookup_join
from tramline.sources.scratch import materialize

# Country-code TLDs, grouped by the country's primary language.
SUFFIXES_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*[a-z]))$"
)
_SUFFIX_PATTERN = r"\.([^.]*[a-z])$"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)
_MAIN_CONTENT_PATTERN = r"(?is)<(article|main)\b.*?(?:</\1\s*>|\z)"
# Comments, code and page boilerplate, which is often in the site's language, not the content's.
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|[^<>]*>)"
    r"|&#?\w{1,32};"
)


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Build the `identify_languages` input from `page_id`, `url` and `html`, which may be malformed.

    Text is extracted from the `article` and `main` elements, falling back to the whole page.
    """
    main_content = array_join(
        regexp_extract_all("html", lit(_MAIN_CONTENT_PATTERN), 0), " "
    )
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    declarations = (
        nullif(regexp_extract("html", pattern, 1), lit(""))
        for pattern in _DECLARATION_PATTERNS
    )
    return pages.withColumn("marked", main_content).select(
        col("page_id").alias("id"),
        regexp_replace(
            expr("if(marked = '', html, marked)"), _BOILERPLATE_PATTERN, " "
        ).alias("text"),
        coalesce(*declarations).alias("declared"),
        regexp_extract(lower("url"), _HOST_PATTERN, 1).alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Build the `identify_languages` input from plain documents.

    The declared language is null, and `source` is used as the host.
    """
    return deduplicate_by_id(documents.select("doc_id", "text", "source")).selectExpr(
        "doc_id AS id", "text", "string(NULL) AS declared", "string(source) AS host"
    )


def identify_languages(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    min_confidence: float = 0.65,
    prior_weight: float = 10.0,
) -> DataFrame:
    """Predict the language of each row, given `id` (of any type), `text`, `declared` and `host`.

    Returns `id`, the most probable `language`, its posterior probability as `confidence`, the
    text-only prediction `text_language`, and `accepted`, which is true for a known language with
    at least `min_confidence`. Ties go to the language listed first in the profiles. `prior_weight`
    is the pseudo-count, in rows, given to the parent level's prior.

    Null texts and texts without letters are `und` regardless of metadata, and are never accepted.
    Null or unknown declarations are ignored, as are region subtags such as the one in `en-GB`.
    Rows without a host are treated as one host. Duplicate rows are all counted and returned.

    Texts are read once and never shuffled. Host counts are aggregated before the shuffle and
    joined back with salting, so any amount of host skew is tolerated.
    """
    if prior_weight <= 0:
        raise ValueError(f"prior_weight must be positive, not {prior_weight}")
    languages = lit(list(profiles.languages))
    primary_tag = regexp_extract(lower(col("declared").cast("string")), "[a-z]+", 0)
    normalized = evidence.select(
        "id",
        coalesce(array_position(languages, primary_tag) - 1, lit(0))
        .cast("int")
        .alias("declared"),
        expr("coalesce(btrim(lower(string(host)), '. '), '') AS host"),
        expr("make_valid_utf8(coalesce(string(text), '')) AS text"),
    )
    schema = (
        normalized.drop("text")
        .withColumn("by_text", expr("cast(NULL AS array<double>)"))
        .schema
    )
    scored = materialize(
        normalized.mapInArrow(partial(_score, profiles=profiles), schema)
    )

    corpus_prior, confusion = _corpus_statistics(
        scored, len(profiles.languages), prior_weight
    )
    hosts = materialize(
        _host_priors(scored, profiles.languages, corpus_prior, prior_weight)
    )
    prior = _dirichlet_smooth("at_host", "by_text", col("domain_prior"), prior_weight)
    declared_likelihood = get(lit(confusion.tolist()), greatest("declared", lit(0)))
    joint = zip_with(
        zip_with("by_text", declared_likelihood, _multiply), prior, _multiply
    )
    fused = lookup_join(scored, hosts, ["host"], ["id"], "inner").withColumn(
        "joint", joint
    )

    def argmax_language(column: str) -> Column:
        return element_at(
            languages, array_position(column, array_max(column)).cast("int")
        )

    is_accepted = (col("language") != UNDETERMINED) & (
        col("confidence") >= min_confidence
    )
    return fused.select(
        "id",
        argmax_language("joint").alias("language"),
        (array_max("joint") / _array_sum(col("joint"))).alias("confidence"),
        argmax_language("by_text").alias("text_language"),
    ).withColumn("accepted", is_accepted)


def _score(
    batches: Iterator[pa.RecordBatch], profiles: LanguageProfiles
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        likelihoods = profiles.likelihoods(chunk["text"])
        offsets = np.arange(len(chunk) + 1) * len(profiles.languages)
        text_scores = to_lists(likelihoods.ravel(), offsets)
        yield chunk.drop_columns("text").append_column("by_text", text_scores)


def _corpus_statistics(
    scored: DataFrame, n_languages: int, prior_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the corpus prior and P(declared | language), where row 0 means no declaration."""
    counts = np.zeros((n_languages, n_languages))
    for declared, sums in (
        scored.groupBy("declared")
        .agg(_elementwise_sum("by_text", n_languages))
        .collect()
    ):
        counts[max(declared, 0)] += sums
    language_counts = counts.sum(axis=0) + 1
    # Smooth towards a prior that assumes declarations are 90% accurate.
    confusion = (
        counts + prior_weight * (0.9 * np.eye(n_languages) + 0.1 / n_languages)
    )[1:]
    confusion /= confusion.sum(axis=0)
    return language_counts / language_counts.sum(), np.vstack(
        [np.ones(n_languages), confusion]
    )


def _host_priors(
    scored: DataFrame,
    languages: Sequence[str],
    corpus_prior: np.ndarray,
    prior_weight: float,
) -> DataFrame:
    """Return each `host` with its soft counts `at_host` and a `domain_prior` from all other hosts."""
    n_languages = len(languages)
    domain = coalesce(
        nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
    )
    hosts = scored.groupBy("host").agg(
        _elementwise_sum("by_text", n_languages).alias("at_host")
    )
    hosts = materialize(
        hosts.withColumns(
            {"domain": domain, "suffix": regexp_extract("host", _SUFFIX_PATTERN, 1)}
        )
    )
    joined = hosts
    for level in ("domain", "suffix"):
        sums = hosts.groupBy(level).agg(
            _elementwise_sum("at_host", n_languages).alias(f"at_{level}")
        )
        joined = lookup_join(joined, sums, [level], ["host"], "inner")
    base_prior = lit(corpus_prior.tolist())
    for language, one_hot in zip(languages, np.eye(n_languages)):
        if language in SUFFIXES_BY_LANGUAGE:
            is_country_tld = col("suffix").isin(SUFFIXES_BY_LANGUAGE[language].split())
            country_prior = lit((0.8 * one_hot + 0.2 * corpus_prior).tolist())
            base_prior = when(is_country_tld, country_prior).otherwise(base_prior)
    suffix_prior = _dirichlet_smooth("at_suffix", "at_domain", base_prior, prior_weight)
    domain_prior = _dirichlet_smooth("at_domain", "at_host", suffix_prior, prior_weight)
    return joined.select("host", "at_host", domain_prior.alias("domain_prior"))


def _dirichlet_smooth(
    counts_col: str, excluded_col: str, prior: Column, prior_weight: float
) -> Column:
    """Return the Dirichlet posterior mean of `counts_col` minus `excluded_col`, given `prior`."""
    remaining = zip_with(
        counts_col,
        excluded_col,
        lambda count, excluded: greatest(count - excluded, lit(0.0)),
    )
    smoothed = zip_with(
        remaining, prior, lambda count, prob: count + prior_weight * prob
    )
    return aggregate(
        remaining,
        lit(float(prior_weight)),
        lambda total, count: total + count,
        lambda total: transform(smoothed, lambda count: count / total),
    )


def _elementwise_sum(column: str, size: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(size)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _multiply(one: Column, other: Column) -> Column:
    return one * other
