"""Near-duplicate clustering with an exact Jaccard self-join on PartEnum signatures.

Candidate pairs are generated from shared signatures and verified against their full shingle sets.
Clustering only needs enough edges to connect each group, so pairs within a group are never
enumerated.

1. Prune documents that share fewer signatures with the whole corpus than a similar pair requires.
   This eliminates most documents, and shingle sets are retained only for the remaining candidates.
2. Verify each candidate against the representative documents of a few of its signatures. This
   connects nearly every group, regardless of size, with about one comparison per member.
3. Edges can now be missing only between documents with enough shingles in other groups. Join these
   few documents on all signatures and verify the candidate pairs in bounded-size tiles that emit
   only spanning edges. This makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tramline.llm.arrays import sizes_to_offsets, chunks, from_lists, to_lists
from tramline.llm.documents import deduplicate_by_id, select_texts, total_bytes
from tramline.llm.partenum import PartEnum, shingle_sets
from tramline.llm.shared_keys import count_shared_keys
from tramline.operators.changes import content_hash
from tramline.operators.graphs import connected_components, find_local_components
from tramline.operators.joins import lookup_join
from tramline.sources.scratch import materialize, materialize_with_shuffle_cleanup

_BYTES_PER_SIGNATURE = 11
_QUICK_SIGNATURES = 16
# Approximate shingles per tile side. Each document counts as at least _MIN_WEIGHT shingles.
_TILE_SHINGLES = 1 << 17
_MIN_WEIGHT = 128
_COLUMNS_PER_BLOCK = 2048


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity self-join.

    `members` maps each `doc_id` to `n_shingles` and `class_id`, the smallest id with the same
    non-empty shingle set. `pairs` lists every pair of similar classes as `doc_id` < `other_id`,
    with their `jaccard` similarity.
    """

    members: DataFrame
    pairs: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least
    `threshold`. A shingle is `shingle_words` consecutive words, ASCII-lowercased and compared by
    64-bit hash. A shorter text yields one shingle. Null texts and texts without words have no
    shingles and match nothing. Ids are handled as in `deduplicate_by_id`. Thresholds below about
    0.7 are still exact, but signatures prune few pairs.
    """
    scheme = _build_signature_scheme(threshold, shingle_words)
    sets = _build_shingle_sets(select_texts(documents), scheme, shingle_words)
    candidates = sets.where("shared >= required")
    groups = connected_components(_link_to_leaders(candidates, scheme.threshold))
    cross_group = _find_cross_group_candidates(
        _with_groups(candidates, groups), scheme.threshold
    )
    if not cross_group.isEmpty():
        emit_edges = partial(_emit_spanning_edges, threshold=scheme.threshold)
        edges = materialize_with_shuffle_cleanup(
            _tiles(cross_group).mapInArrow(emit_edges, "source long, target long")
        )
        if not edges.isEmpty():
            merged = connected_components(edges).toDF("component", "merged")
            members = lookup_join(
                groups.where("node != component"), merged, ["component"], ["node"]
            )
            groups = members.selectExpr("node", "coalesce(merged, component)").union(
                merged
            )
    return _with_groups(sets, groups).selectExpr(
        "doc_id", "n_shingles", "owner AS component_id"
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the lowest-id document per group from `find_near_duplicate_groups`, with all columns."""
    documents = deduplicate_by_id(documents)
    groups = find_near_duplicate_groups(documents, **options)
    duplicates = groups.where("doc_id != component_id").select("doc_id")
    return documents.join(duplicates.hint("shuffle_hash"), "doc_id", "left_anti")


def find_similar_pairs(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarityJoinResult:
    """Return all similar pairs, collapsing exact duplicates into equivalence classes.

    Similarity is defined as in `find_near_duplicate_groups`. Unlike the groups, the pairs grow
    quadratically with the number of distinct near duplicates.
    """
    scheme = _build_signature_scheme(threshold, shingle_words)
    sets = _build_shingle_sets(select_texts(documents), scheme, shingle_words)
    candidates = sets.where("shared >= required")
    digests = materialize(
        candidates.select("doc_id", content_hash(["shingles"]).alias("digest"))
    )
    min_ids = digests.groupBy("digest").agg(F.min("doc_id"))
    classes = materialize(
        lookup_join(digests, min_ids, ["digest"], ["doc_id"]).drop("digest")
    )
    distinct_sets = _with_groups(candidates, classes).where("doc_id = owner")
    pairs = _tiles(
        _find_cross_group_candidates(distinct_sets, scheme.threshold)
    ).mapInArrow(
        partial(_emit_all_edges, threshold=scheme.threshold),
        "doc_id long, other_id long, jaccard double",
    )
    members = _with_groups(sets, classes).selectExpr(
        "doc_id", "n_shingles", "owner AS class_id"
    )
    return SimilarityJoinResult(members, pairs)


def _build_signature_scheme(threshold: float, shingle_words: int) -> PartEnum:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    return PartEnum(Fraction(threshold).limit_denominator(10_000))


def _build_shingle_sets(
    texts: DataFrame, scheme: PartEnum, shingle_words: int
) -> DataFrame:
    """Compute shingle counts for all documents, plus shingles and signatures for candidates."""

    def compute_signatures(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return scheme.signatures(*shingle_sets(column, shingle_words))

    def build_set_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            shingles, sizes = shingle_sets(chunk["text"], shingle_words)
            required = scheme.required(sizes)
            is_candidate = chunk["shared"].to_numpy() >= required
            shingles = shingles[np.repeat(is_candidate, sizes)]
            candidate_sizes = sizes * is_candidate
            signatures, row_indices = scheme.signatures(shingles, candidate_sizes)
            signature_counts = np.bincount(row_indices, minlength=len(chunk))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "shared": chunk["shared"],
                    "required": required,
                    "shingles": to_lists(
                        shingles.view(np.int64), sizes_to_offsets(candidate_sizes)
                    ),
                    "signatures": to_lists(
                        signatures.view(np.int64), sizes_to_offsets(signature_counts)
                    ),
                }
            )

    expected_keys = total_bytes(texts) // _BYTES_PER_SIGNATURE
    singletons = texts.withColumn("owner", col("doc_id"))
    shared_counts = materialize_with_shuffle_cleanup(
        count_shared_keys(singletons, "text", compute_signatures, expected_keys)
    )
    texts_with_counts = texts.join(
        shared_counts.hint("shuffle_hash"), "doc_id", "left"
    ).fillna({"shared": 0})
    return materialize_with_shuffle_cleanup(
        texts_with_counts.mapInArrow(
            build_set_batches,
            "doc_id long, n_shingles long, shared long, required long,"
            " shingles array<long>, signatures array<long>",
        )
    )


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `owner`, the smallest id in the document's group."""
    joined = df.join(
        groups.toDF("doc_id", "owner").hint("shuffle_hash"), "doc_id", "left"
    )
    return joined.withColumn("owner", coalesce("owner", "doc_id"))


def _link_to_leaders(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges to the leaders of each document's smallest signatures and set hash.

    A signature's leader is its representative document: the one with the highest fraction of
    shared signatures, which is most likely the original.
    """
    smallest_expr = f"slice(sort_array(signatures), 1, {_QUICK_SIGNATURES})"
    join_keys_expr = f"array_append({smallest_expr}, xxhash64(shingles))"
    postings = materialize(
        candidates.selectExpr(
            "doc_id",
            "-shared / size(signatures) AS oddness",
            f"explode({join_keys_expr}) AS signature",
        )
    )
    leaders = postings.groupBy("signature").agg(
        expr("min(struct(oddness, doc_id)).doc_id target")
    )
    pairs = materialize(
        lookup_join(postings, leaders, ["signature"], ["doc_id"], "inner")
        .where("doc_id != target")
        .selectExpr("doc_id AS source", "target")
        .distinct()
    )
    sets = candidates.select("doc_id", "shingles")
    numerator, denominator = threshold.as_integer_ratio()
    return (
        lookup_join(
            pairs, sets.toDF("target", "other"), ["target"], ["source"], "inner"
        )
        .join(sets.toDF("source", "own"), "source")
        .where(
            f"{numerator + denominator}L * size(array_intersect(own, other))"
            f" >= {numerator}L * (size(own) + size(other))"
        )
        .select("source", "target")
    )


def _find_cross_group_candidates(
    candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return documents that share enough shingles with other groups to possibly match one."""

    def flatten_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, row_indices = from_lists(column)
        return shingles.view(np.uint64), row_indices

    expected_keys = candidates.agg(F.sum("n_shingles")).first()[0] or 0
    counts = count_shared_keys(candidates, "shingles", flatten_shingles, expected_keys)
    counts = materialize_with_shuffle_cleanup(counts).toDF("doc_id", "elsewhere")
    numerator, denominator = threshold.as_integer_ratio()
    overlap_filter = f"{denominator} * elsewhere >= {numerator} * n_shingles"
    ids = (
        candidates.select("doc_id", "n_shingles")
        .join(counts, "doc_id")
        .where(overlap_filter)
    )
    return materialize_with_shuffle_cleanup(
        candidates.join(ids.select("doc_id"), "doc_id", "left_semi")
    )


def _tiles(sets: DataFrame) -> DataFrame:
    """Build comparison tiles that cover every similar cross-group pair.

    Each tile is a row with two bounded-size lists of shingle sets. The signature join runs on
    blocks (`party`) rather than documents, so a signature shared by many similar documents yields
    few rows. Large blocks are split into chunks only after the join.
    """
    members = materialize(_assign_blocks(_find_cross_group_signatures(sets)))
    postings = members.selectExpr(
        "party", "is_group", "chunks", "explode(signatures) AS signature"
    )
    postings = postings.distinct()
    other_postings = postings.selectExpr(
        "signature", "party AS other_party", "chunks AS other_chunks"
    )
    tiles = materialize(
        postings.join(other_postings, "signature")
        .where("party < other_party OR party = other_party AND NOT is_group")
        .select("party", "chunks", "other_party", "other_chunks")
        .distinct()
        .selectExpr("*", "explode(sequence(0, chunks - 1)) AS chunk")
        .selectExpr(
            "party",
            "chunk",
            "other_party",
            "explode(sequence(if(party = other_party, chunk, 0), other_chunks - 1)) AS other_chunk",
        )
    )
    sides = materialize(
        members.selectExpr("doc_id", "party", "pmod(xxhash64(doc_id), chunks) AS chunk")
        .join(sets.select("doc_id", "owner", "shingles"), "doc_id")
        .groupBy("party", "chunk")
        .agg(expr("collect_list(struct(owner, shingles)) AS side"))
    )
    left_keys = ["party", "chunk"]
    right_keys = ["other_party", "other_chunk"]
    tiles = lookup_join(tiles, sides, left_keys, spread_by=right_keys, how="inner")
    tiles = lookup_join(
        tiles,
        sides.toDF(*right_keys, "other_side"),
        right_keys,
        spread_by=left_keys,
        how="inner",
    )
    return tiles.select("side", "other_side")


def _find_cross_group_signatures(sets: DataFrame) -> DataFrame:
    """Return each document's `signatures` that also occur in another group, most frequent first.

    Applies prefix filtering to drop boilerplate: a similar pair shares at least `required`
    signatures, so the rarest remains after each document drops its `required - 1` most frequent.
    """
    postings = sets.selectExpr(
        "doc_id",
        "owner",
        "required",
        f"greatest(n_shingles, {_MIN_WEIGHT}) AS weight",
        "explode(signatures) AS signature",
    )
    cross_group_signatures = (
        postings.groupBy("signature")
        .agg(
            expr("count(*) AS holders"), expr("min(owner) < max(owner) AS is_contested")
        )
        .where("is_contested")
    )
    return (
        lookup_join(
            postings, cross_group_signatures, ["signature"], ["doc_id"], "inner"
        )
        .groupBy("doc_id", "owner", "required", "weight")
        .agg(
            expr(
                "sort_array(collect_list(struct(holders, signature)), false) AS ranked"
            )
        )
        .where("size(ranked) >= required")
        .selectExpr(
            "doc_id",
            "owner",
            "weight",
            "slice(ranked.signature, int(required), size(ranked)) AS signatures",
        )
    )


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Add the blocking key `party` and the block's number of `chunks`.

    A large group forms its own block (`is_group`), which needs no self-comparison.
    Other documents are blocked by their most frequent signature.
    """

    def add_chunk_counts(members: DataFrame, key: str) -> DataFrame:
        members = materialize(members)
        chunk_counts = members.groupBy(key).agg(
            expr(f"ceil(sum(weight) / {_TILE_SHINGLES}) AS chunks")
        )
        return lookup_join(members, chunk_counts, [key], ["doc_id"], "inner")

    blocks = add_chunk_counts(df, "owner").selectExpr(
        "doc_id",
        "weight",
        "signatures",
        "chunks > 1 AS is_group",
        "if(chunks > 1, xxhash64(owner), signatures[0]) AS party",
    )
    return add_chunk_counts(blocks, "party")


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    """Yield both group ids and the Jaccard similarity of each tile's similar pairs, once per pair."""
    numerator, denominator = threshold.as_integer_ratio()
    for batch in batches:
        for sides in zip(batch["side"], batch["other_side"]):
            (left_ids, left_sets), (right_ids, right_sets) = (
                side.values.flatten() for side in sides
            )
            intersection = _intersection_sizes(left_sets, right_sets)
            if left_ids == right_ids and left_sets == right_sets:
                intersection = np.triu(intersection, 1)
            union = (
                np.add.outer(left_sets.value_lengths(), right_sets.value_lengths())
                - intersection
            )
            matches = np.nonzero(denominator * intersection >= numerator * union)
            sources, targets = (
                ids.to_numpy()[indices]
                for ids, indices in zip((left_ids, right_ids), matches)
            )
            yield sources, targets, intersection[matches] / union[matches]


def _emit_spanning_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for sources, targets, _ in _verify_pairs(batches, threshold):
        if (sources != targets).any():
            yield pa.record_batch(
                list(find_local_components(sources, targets)), ["source", "target"]
            )


def _emit_all_edges(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for sources, targets, jaccard in _verify_pairs(batches, threshold):
        columns = [np.minimum(sources, targets), np.maximum(sources, targets), jaccard]
        yield pa.record_batch(columns, ["doc_id", "other_id", "jaccard"])


def _intersection_sizes(left_sets: pa.Array, right_sets: pa.Array) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over shingles found on both sides."""
    sides = [(len(side), *from_lists(side)) for side in (left_sets, right_sets)]
    common = np.intersect1d(sides[0][1], sides[1][1])
    overlaps = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BLOCK):
        columns = common[start : start + _COLUMNS_PER_BLOCK]
        matrices = []
        for n_sets, shingles, row_indices in sides:
            in_range = np.flatnonzero(
                (shingles >= columns[0]) & (shingles <= columns[-1])
            )
            column_indices = np.searchsorted(columns, shingles[in_range])
            is_common = columns[column_indices] == shingles[in_range]
            matrices.append(np.zeros((n_sets, len(columns)), np.float32))
            matrices[-1][
                row_indices[in_range][is_common], column_indices[is_common]
            ] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
