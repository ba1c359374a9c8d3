"""Removal of boilerplate lines shared by many documents, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count_distinct,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    split,
    struct,
    translate,
    when,
)

from tramline.llm.documents import deduplicate_by_id
from tramline.operators.joins import lookup_join
from tramline.sources.scratch import materialize, materialize_with_shuffle_cleanup

_WHITESPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]


def remove_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least `min_documents` documents.

    Texts are split on line feeds. Lines are trimmed of ASCII whitespace, ASCII-lowercased and
    compared by 128-bit hash. Lines shorter than `min_length` code points after trimming are
    always kept, and a line repeated within a document counts once.

    Returns `doc_id`, `n_lines` (before removal), `n_dropped`, `text` (the remaining lines,
    unmodified and in order) and the input columns listed in `keep`. A null or empty text counts
    as one empty line. Ids are handled as in `deduplicate_by_id`.

    Only hashes and positions are aggregated and joined; each full text is shuffled once.
    """
    passthrough = [struct(*keep).alias("carried")] if keep else []
    text = expr("coalesce(string(text), '') AS text")
    texts = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), text, *passthrough)
    )
    lines = materialize(_hash_lines(texts, min_length))
    # The distinct count shuffles on both hash and id, which avoids skew from very common lines.
    counts = lines.groupBy(_HASH_COLUMNS).agg(
        count_distinct("doc_id").alias("documents")
    )
    common_hashes = materialize_with_shuffle_cleanup(
        counts.where(col("documents") >= min_documents).select(_HASH_COLUMNS)
    )
    dropped_positions = (
        lookup_join(
            lines, common_hashes, _HASH_COLUMNS, spread_by=["doc_id"], how="left_semi"
        )
        .groupBy("doc_id")
        .agg(collect_list("position").alias("dropped"))
    )
    split_texts = texts.join(
        dropped_positions.hint("shuffle_hash"), "doc_id", "left"
    ).withColumns(
        {"lines": split("text", "\n"), "dropped": expr("coalesce(dropped, array())")}
    )
    retained_positions = "array_except(sequence(0, size(lines) - 1), dropped)"
    output_fields = (
        "bigint(size(lines)) AS n_lines, bigint(size(dropped)) AS n_dropped,"
        f" array_join(transform({retained_positions}, position -> lines[position]), '\\n') AS text"
    )
    # `inline` blocks predicate pushdown; a pushed-down text filter would split the text once per line.
    reassembled = split_texts.drop("text").selectExpr(
        "*", f"inline(array(struct({output_fields})))"
    )
    extra_columns = ["carried.*"] if keep else []
    return reassembled.select("doc_id", "n_lines", "n_dropped", "text", *extra_columns)


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(_WHITESPACE)))
    keys = trimmed.where(length("line") >= min_length).withColumn(
        "key", _lower_ascii("line")
    )
    return keys.selectExpr(
        "doc_id",
        "position",
        "xxhash64(key) AS hash_high",
        "xxhash64(1, key) AS hash_low",
    )


def _lower_ascii(column: str) -> Column:
    """Lowercase ASCII letters only.

    `lower` is much faster but also changes accented letters, so it is used only on ASCII strings.
    """
    is_ascii = octet_length(column) == length(column)
    translated = translate(column, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(column)).otherwise(translated)
