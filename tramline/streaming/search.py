"""Index incoming stories and maintain the top hit for each saved search."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor
from pyspark.sql.streaming import StreamingQuery

from tramline.operators.changes import content_hash
from tramline.operators.joins import build_pushdown_filter
from tramline.operators.ranking import rounded_score_desc, first_per_group
from tramline.search.corpus import FILTERABLE_COLUMNS, build_story_corpus
from tramline.search.index import SearchIndex
from tramline.search.vectors import find_nearest_documents
from tramline.sources import schemas
from tramline.sources.tables import Table
from tramline.streaming.deliveries import MicroBatch, Feed


def start_search_stream(
    index: SearchIndex,
    best_hits: Table,
    feed: Feed,
    matches: DataFrame,
    requests: DataFrame,
) -> StreamingQuery:
    """Index incoming stories about the cleaned `matches` and keep `best_hits` up to date."""

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(index.table):
            filtered_matches = matches.where(
                build_pushdown_filter(batch.rows, "row_id")
            )
            index.add(build_story_corpus(batch.rows, filtered_matches), batch.receipt)
        update_best_hits(index, best_hits, requests)

    stories = feed.read(best_hits.spark, schemas.STORIES).select("row_id", "story")
    return feed.start(stories, process_batch, timedelta(minutes=5))


def update_best_hits(index: SearchIndex, best_hits: Table, requests: DataFrame) -> None:
    """Store the `row_id` and `score` of each request's top hit, or nulls if it has none.

    If the index has only been appended to and the requests are unchanged, only new documents are
    scored and compared with the stored hits. Otherwise, the full index is searched again.
    """
    checksum = bit_xor(
        content_hash(["request_id", "question", *FILTERABLE_COLUMNS])["low"]
    )
    version = index.table.version
    stored_state = best_hits.version.properties
    new_state = {
        "index_version": version.number,
        "requests": requests.agg(checksum).first()[0] or 0,
    }
    if new_state == stored_state:
        return
    processed_version = (
        stored_state["index_version"]
        if stored_state.get("requests") == new_state["requests"]
        else 0
    )
    if processed_version and version.only_grew_since(processed_version):
        documents = index.table.changes_since(processed_version)
        baseline_hits = best_hits.read()
    else:
        documents = index.documents()
        baseline_hits = requests.select("request_id")
    vectors = documents.select("row_id", "embedding", *FILTERABLE_COLUMNS)
    nearest_documents = find_nearest_documents(
        index.embed_requests(requests), vectors, k=1
    )
    new_hits = nearest_documents.select("request_id", "row_id", "score")
    candidates = new_hits.unionByName(baseline_hits, allowMissingColumns=True)
    best_hits.replace(
        first_per_group(candidates, ["request_id"], [rounded_score_desc(), "row_id"]),
        new_state,
    )
