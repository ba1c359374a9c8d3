"""Keyword search with BM25 ranking (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr, size
from pyspark.sql.pandas.types import to_arrow_schema

from tramline.functions.text import tokens
from tramline.operators.joins import lookup_join
from tramline.operators.ranking import rounded_score_desc, top_k_per_group
from tramline.operators.similarity import iter_top_k_pairs, encode_filter
from tramline.operators.sizing import ensure_parallelism
from tramline.search.corpus import FILTERABLE_COLUMNS
from tramline.sources.scratch import materialize

BM25_K1 = 1.2
BM25_B = 0.75

# Size limit for the request-term and document-term matrices in each task.
_MAX_MATRIX_ELEMENTS = 4_000_000


def search_by_keywords(
    requests: DataFrame, corpus: DataFrame, k: int = 10
) -> DataFrame:
    """Return each request's top `k` documents that contain a query term and pass its filters.

    Only per-task term counts are shuffled. Requests are then sent to the document partitions in
    bounded blocks, and each task returns only its local top hits.
    """
    documents = materialize(
        ensure_parallelism(corpus, "row_id").selectExpr(
            "row_id", *FILTERABLE_COLUMNS, f"{tokens('match_summary')} AS words"
        )
    ).where("size(words) > 0")
    doc_count, mean_length = documents.agg(count("*"), avg(size("words"))).first()
    idf = materialize(
        documents.selectExpr("explode(array_distinct(words)) AS term")
        .groupBy("term")
        .agg(
            expr(
                f"ln(1 + ({doc_count} - count(*) + 0.5D) / (count(*) + 0.5D)) AS rarity"
            )
        )
    )
    terms = requests.selectExpr(
        "request_id",
        *FILTERABLE_COLUMNS,
        f"explode(array_distinct({tokens('question')})) AS term",
    )
    weighted_requests = (
        lookup_join(terms, idf, ["term"], ["request_id"], "inner")
        .groupBy("request_id", *FILTERABLE_COLUMNS)
        .agg(expr("collect_list(struct(term, rarity)) AS terms"))
    )
    id_fields = (df.schema[0].simpleString() for df in (weighted_requests, documents))
    schema = f"struct<{', '.join(id_fields)}, score: double>"
    scorers = (
        partial(_score_batches, block, mean_length, k)
        for block in _blocks(weighted_requests)
    )
    hits = (documents.mapInArrow(scorer, schema) for scorer in scorers)
    sort_order = [rounded_score_desc(), "row_id"]
    ranked = top_k_per_group(
        reduce(DataFrame.union, hits), ["request_id"], sort_order, k
    )
    return ranked.select("request_id", "position", "row_id", "score")


def _blocks(requests: DataFrame) -> Iterator[pa.Table]:
    """Yield one or more blocks of requests, each with a bounded request-term matrix size."""
    schema = to_arrow_schema(requests.schema)
    block = []
    terms = set()
    for request in requests.toLocalIterator():
        if len(block) * len(terms) > _MAX_MATRIX_ELEMENTS:
            yield pa.Table.from_pylist(block, schema)
            block, terms = [], set()
        block.append(request.asDict(recursive=True))
        terms.update(entry.term for entry in request.terms)
    yield pa.Table.from_pylist(block, schema)


def _score_batches(
    requests: pa.Table, mean_length: float, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not len(requests):
        return
    term_lists = requests["terms"].combine_chunks()
    terms, idf = term_lists.flatten().flatten()
    terms = terms.dictionary_encode()
    vocab_size = len(terms.dictionary)
    request_weights = np.zeros((len(requests), vocab_size))
    request_weights[term_lists.value_parent_indices(), terms.indices] = idf
    for batch in batches:
        for chunk in (
            pa.table(batch)
            .sort_by("row_id")
            .to_batches(1 + _MAX_MATRIX_ELEMENTS // vocab_size)
        ):
            doc_lengths = chunk["words"].value_lengths().to_numpy()
            term_indices = (
                pc.index_in(chunk["words"].flatten(), terms.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            flat_indices = (
                np.repeat(np.arange(len(chunk)), doc_lengths) * vocab_size
                + term_indices
            )[term_indices >= 0]
            term_freqs = np.bincount(
                flat_indices, minlength=len(chunk) * vocab_size
            ).reshape(-1, vocab_size)
            length_norm = BM25_K1 * (1 - BM25_B + BM25_B * doc_lengths / mean_length)
            doc_weights = (
                term_freqs * (BM25_K1 + 1) / (term_freqs + length_norm[:, None])
            )
            filters = [
                encode_filter(requests[name], chunk[name])
                for name in FILTERABLE_COLUMNS
            ]
            for request_indices, doc_indices, scores in iter_top_k_pairs(
                request_weights, doc_weights, k, filters, above=0
            ):
                columns = (
                    requests["request_id"].take(request_indices),
                    chunk["row_id"].take(doc_indices),
                    scores,
                )
                yield from pa.table(
                    list(columns), ["request_id", "row_id", "score"]
                ).to_batches()


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
