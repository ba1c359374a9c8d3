"""Language identification tests. The two languages, the pages and their URLs are synthetic."""

from statistics import mean

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.samples import make_dataframe
from tramline.llm import queries
from tramline.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from tramline.llm.language_profiles import fit_profiles

GERMAN = "schung keitz berch " * 5
FRENCH = "eaux quelle oireux " * 5
EITHER = "tomato"


@pytest.fixture(scope="module")
def profiles(spark):
    labelled = [
        (1, GERMAN + EITHER, "de"),
        (2, FRENCH + EITHER, " FR"),
        (3, None, "fr"),
    ]
    labelled += [(4, "ignored", None), (5, "ignored", ""), (None, "ignored", "de")]
    return fit_profiles(
        with_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, labelled))
    )


@pytest.fixture(scope="module")
def judged(spark, profiles):
    cases = {
        "by declaration": (EITHER, "FR-ca", "alone.example"),
        "by suffix": (EITHER, None, "site.fr"),
        "by host": (EITHER, None, "fr.mixed.test"),
        "by other host": (EITHER, None, "de.mixed.test"),
        "by domain": (EITHER, None, "new.french.test"),
        "against all": (GERMAN, "fr", "fr.mixed.test"),
        "undecided": (EITHER, "xx", None),
        "long": (GERMAN + FRENCH * 20_000, None, "long.invalid"),
        "null": (None, "fr", "fr.mixed.test"),
        "empty": ("", None, "blank.invalid"),
        "digits": ("12 + 34", "de", "blank.invalid"),
        "other script": ("совсем другой язык " * 5, "de", "de.mixed.test"),
    }
    rows = [(name, *case) for name, case in cases.items()]
    rows += 40 * [
        ("crowd", FRENCH, "fr", host) for host in ("fr.mixed.test", "www.french.test")
    ]
    rows += 80 * [("crowd", GERMAN, "de", "de.mixed.test")]
    evidence = make_dataframe(
        spark, "id string, text string, declared string, host string", rows
    )
    predictions = identify_languages(
        evidence.selectExpr("*", "1 AS by_text"), profiles
    ).collect()
    assert len(predictions) == len(rows)
    return {row.id: row for row in predictions}


@pytest.mark.parametrize(
    "case", ["by declaration", "by suffix", "by host", "by domain", "long"]
)
def test_each_evidence_type_can_determine_language(judged, case):
    assert (judged[case].language, judged[case].accepted) == ("fr", True)


def test_host_overrides_domain_and_unambiguous_text_overrides_metadata(judged):
    assert judged["by other host"].language == judged["against all"].language == "de"


def test_rejects_ambiguous_and_unrecognized_texts(judged):
    assert (
        not judged["undecided"].accepted
        and 0.45 < judged["undecided"].confidence < 0.65
    )
    for case in ("null", "empty", "digits", "other script"):
        assert (judged[case].language, judged[case].accepted) == ("und", False)


def test_unreliable_language_declarations_are_downweighted(spark, profiles):
    rows = [
        (n, text, "de", f"site{n}.test")
        for n, text in enumerate([GERMAN, FRENCH] * 200)
    ]
    evidence = make_dataframe(
        spark, "id int, text string, declared string, host string", rows
    )
    ambiguous_doc = evidence.limit(1).selectExpr(
        "-1", f"'{EITHER}'", "declared", "'other.test'"
    )
    prediction = (
        identify_languages(evidence.union(ambiguous_doc), profiles)
        .where("id = -1")
        .first()
    )
    assert prediction.confidence < 0.6


def test_extracts_text_declared_language_and_host_from_pages(spark):
    pages = [
        (
            1,
            "HTTPS://user@Shop.Example.co.uk:80/a",
            "<HTML dir=ltr LANG='pt-BR'><p>um&nbsp;dois",
        ),
        (
            2,
            "no address",
            '<meta content="de" http-equiv="Content-Language"><nav>x</nav>a < b',
        ),
        (
            3,
            None,
            '<script>var a = "</p>";</script>word<!-- <b>hidden</b> --><style>p {',
        ),
        (4, "//example.test", None),
        (None, "http://lost.test", "lost"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "page_id long, url string, html string", pages * 2)
    )
    rows = extract_page_evidence(pages_df).collect()
    assert_same_rows(
        [
            (row.id, row.text and " ".join(row.text.split()), row.declared, row.host)
            for row in rows
        ],
        [
            (1, "um dois", "pt", "shop.example.co.uk"),
            (2, "a < b", "de", ""),
            (3, "word", None, None),
            (4, None, None, "example.test"),
        ],
    )


def test_identifies_language_of_held_out_documents(spark, large_data):
    documents = queries.read_table(spark, large_data, "documents")
    profiles = fit_profiles(documents.where("doc_id < 5000"), sample_per_language=100)
    held_out = documents.where("doc_id >= 5000")
    labels = dict(held_out.select("doc_id", "lang").collect())
    rows = identify_languages(extract_document_evidence(held_out), profiles).collect()
    assert len(rows) == len(labels)
    assert mean(row.accepted and row.language == labels[row.id] for row in rows) >= 0.99


def test_languages_query_classifies_every_page_and_document(spark, small_data):
    rows = queries.languages(spark, small_data).collect()
    pages = queries.read_table(spark, small_data, "pages").collect()
    url_languages = {page.page_id: page.url.split("/")[3] for page in pages}
    assert {
        row.page_id: row.language for row in rows if row.doc_id is None
    } == url_languages
    assert (
        len(rows)
        == len(pages) + queries.read_table(spark, small_data, "documents").count()
    )
