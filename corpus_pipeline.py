"""Pipeline that turns raw documents into packed training sequences using `tramline.llm` operators.

Each stage takes the session, the previous stage's output, and the data directory. All but the
last return `doc_id`, `text`, `lang`, `source` and `n_chars`, and drop any other column.
Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`, treats null text as empty,
allows nulls in the other columns, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tramline.llm.decontamination import drop_leaks
from tramline.llm.documents import deduplicate_by_id
from tramline.llm.jaccard import drop_near_duplicates
from tramline.llm.language_id import extract_document_evidence, identify_languages
from tramline.llm.language_profiles import fit_profiles
from tramline.llm.lines import remove_common_lines
from tramline.llm.queries import build_packing_report, read_table
from tramline.llm.stages import StagedCorpus
from tramline.sources.scratch import new_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as a corpus language, and set `lang` to that language.

    Language profiles are fitted on a sample of the labelled input. Without labels, no documents
    are kept.
    """
    docs = deduplicate_by_id(docs.select(COLUMNS))
    predictions = identify_languages(
        extract_document_evidence(docs), fit_profiles(docs)
    )
    accepted = predictions.where("accepted").selectExpr(
        "id AS doc_id", "language AS lang"
    )
    return (
        docs.drop("lang").join(accepted.hint("shuffle_hash"), "doc_id").select(COLUMNS)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, then drop blank documents."""
    cleaned = remove_common_lines(docs, min_documents=10, keep=["lang", "source"])
    non_blank = cleaned.where(col("text").rlike(r"\S"))
    return non_blank.withColumn("n_chars", length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest-id document in each near-duplicate group (Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs.select(COLUMNS), threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in `sf_dir`."""
    return drop_leaks(docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 4,096 tokens and return one row per document piece."""
    return build_packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def build_staged_corpus(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> StagedCorpus:
    """Build a pipeline that stores stage outputs under `output_dir` so a later run can resume."""
    return StagedCorpus(spark, STAGES, sf_dir, output_dir, side_tables=["benchmark"])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing outputs to shared scratch storage."""
    return build_staged_corpus(spark, sf_dir, new_scratch_path(spark, "corpus")).run()
