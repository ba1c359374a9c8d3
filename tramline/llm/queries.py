"""Predefined corpus jobs over a directory that stores each table as `NAME.parquet`.

Each job applies one operator to a full table. If the operator returns text or token ids, the job
reports their checksum so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace, sha2, trim

from tramline.llm.class_model import fit_class_model, score_documents
from tramline.llm.decontamination import flag_leaks
from tramline.llm.jaccard import find_near_duplicate_groups
from tramline.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from tramline.llm.language_profiles import fit_profiles
from tramline.llm.lines import remove_common_lines
from tramline.llm.packing import pack_documents
from tramline.llm.substrings import remove_repeats
from tramline.llm.token_files import read_token_files, write_token_files
from tramline.llm.tokens import Encoder
from tramline.llm.top_k import quantize, top_inner_products
from tramline.sources.scratch import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item with up to 10% of the item edited."""
    documents = read_table(spark, data_dir, "documents")
    return flag_leaks(documents, read_table(spark, data_dir, "benchmark"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page and plain-text document, training on a labeled sample.

    Each row has either a `doc_id` or a `page_id`.
    """
    documents = read_table(spark, data_dir, "documents")
    doc_evidence = extract_document_evidence(documents).withColumn(
        "id", expr("struct(bigint(id) AS doc_id, bigint(NULL) AS page_id)")
    )
    page_evidence = extract_page_evidence(
        read_table(spark, data_dir, "pages")
    ).withColumn("id", expr("struct(bigint(NULL) AS doc_id, bigint(id) AS page_id)"))
    predictions = identify_languages(
        doc_evidence.union(page_evidence), fit_profiles(documents)
    )
    return predictions.select("id.*", *predictions.columns[1:])


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20 or more words; report counts and a checksum per document."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; report counts and a checksum per document."""
    cleaned = remove_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and report each document's offset, length and checksum."""
    folder = output_dir or new_scratch_path(spark, "tokens")
    encoder = _load_encoder(spark, tokenizer_dir, "byte_bpe_50k.json", end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, folder)
    stored = read_token_files(spark, folder)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents with 5-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 0.8, shingle_words=5
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class model trained on a 90% split."""
    documents = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 10 = 0")
    model = fit_class_model(documents.where(~held_out))
    return score_documents(documents, model, smoothing=0.1).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.class_pairs.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return build_packing_report(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_packing_report(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packed_pieces` columns for the given documents, plus each piece's `ids`."""
    encoder = _load_encoder(
        documents.sparkSession, tokenizer_dir, "word_bpe_49k.json", end_id=2
    )
    return pack_documents(documents, encoder, capacity=4096).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_inner_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def _load_encoder(
    spark: SparkSession, folder: str | None, filename: str, end_id: int
) -> Encoder:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass or set TOKENIZER_DIR, the folder that holds {filename}")
    return Encoder(spark, os.path.join(folder, filename), end_id)
