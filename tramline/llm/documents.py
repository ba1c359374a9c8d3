"""Input normalization shared by all corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, octet_length, struct, to_json


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per ID, preserving all columns.

    Rows with a null ID are dropped because they cannot be reported. Among duplicates, the row with
    the greatest `content_col` is kept, with the other columns as tiebreakers. Uniqueness is checked
    on the ID column first to avoid shuffling full rows when there are no duplicates.
    """
    df = df.where(col(id_col).isNotNull())
    if df.select(id_col).groupBy(id_col).count().where("count > 1").isEmpty():
        return df
    row_struct = struct("*")
    max_row = max_by(row_struct, struct(content_col, to_json(row_struct)))
    return df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicate by ID, and replace null text with an empty string."""
    deduplicated = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    return deduplicated.selectExpr("doc_id", "coalesce(text, '') AS text")


def total_bytes(texts: DataFrame) -> int:
    """Return the total text size in UTF-8 bytes, which operators use to partition their work."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0
