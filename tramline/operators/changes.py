"""Change data capture (CDC) operators and snapshot diffs for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr

from tramline.functions.sql import all_of, first_label
from tramline.operators.joins import split_by_bloom_filter, anti_join
from tramline.operators.ranking import first_per_group
from tramline.operators.sizing import fits_broadcast
from tramline.sources.scratch import materialize

DELETED_COLUMN = "_deleted"
SEQUENCE_COLUMN = "_sequence"
PREVIOUS_COUNT_COLUMN = "_earlier_rows"


def get_latest_changes(change_feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a change feed, keeping the change with the highest `change_id` per key.

    Renames `change_id` to `_sequence` and replaces `change_kind` with a `_deleted` flag. Every kind
    except "delete" is a full-row upsert, so out-of-order and duplicate deliveries are safe.
    """
    latest = first_per_group(change_feed.drop("loaded_at"), key, [desc("change_id")])
    flagged = latest.withColumn(DELETED_COLUMN, expr("change_kind <=> 'delete'"))
    return flagged.withColumnRenamed("change_id", SEQUENCE_COLUMN).drop("change_kind")


def get_upserts(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated rows, without the CDC metadata columns."""
    return changes.where(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, SEQUENCE_COLUMN)


def apply_changes(rows: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply net upserts and deletes to `rows`, avoiding a shuffle of unaffected rows."""
    if fits_broadcast(changes.select(*key)):
        return anti_join(rows, changes, key).unionByName(get_upserts(changes))
    candidates, unaffected = split_by_bloom_filter(rows, changes, key)
    return unaffected.union(anti_join(candidates, changes, key)).unionByName(
        get_upserts(changes)
    )


def drop_superseded(
    rows: DataFrame,
    other_df: DataFrame,
    key: Sequence[str],
    version_col: str,
    null_safe: bool = True,
) -> DataFrame:
    """Drop rows whose key appears in `other_df` with an equal or higher `version_col`.

    The join can only take advantage of bucketing when `null_safe` is False.
    """
    key_conditions = [
        f"own.`{name}` {'<=>' if null_safe else '='} other.`{name}`" for name in key
    ]
    superseded = expr(
        all_of([*key_conditions, f"other.{version_col} >= own.{version_col}"])
    )
    return rows.alias("own").join(other_df.alias("other"), superseded, "left_anti")


def classify_changes(
    before: DataFrame, changes: DataFrame, key: Sequence[str], in_place: bool = False
) -> DataFrame:
    """Return the changes that affect `before`, with `row_state` "added", "changed" or "removed".

    With `in_place`, the changes are scanned several times, but mostly just their keys are shuffled.
    """
    row_state = first_label(
        {DELETED_COLUMN: "removed", "existed": "changed", "true": "added"}
    )
    mark_existing = _mark_existing_with_prefilter if in_place else _mark_existing
    return (
        mark_existing(changes, before.select(*key), key)
        .where(f"existed OR NOT {DELETED_COLUMN}")
        .selectExpr(
            f"* EXCEPT (existed, {DELETED_COLUMN})", f"{row_state} AS row_state"
        )
    )


def _mark_existing(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.join(keys.selectExpr("*", "true AS existed"), list(key), "left")


def _mark_existing_with_prefilter(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag rows that Bloom filters prove have zero or exactly one match, and join only the rest."""
    keys = materialize(keys)
    unique_keys = (
        keys.groupBy(*key).agg(expr("count(*) AS _copies")).where("_copies = 1")
    )
    candidates, unmatched = split_by_bloom_filter(rows, keys, key)
    unresolved, matched = split_by_bloom_filter(
        candidates, anti_join(candidates.select(*key), unique_keys, key), key
    )
    return (
        _mark_existing(unresolved, keys, key)
        .unionByName(matched.selectExpr("*", "true AS existed"))
        .unionByName(unmatched.selectExpr("*", "false AS existed"))
    )


def compare_snapshots(
    before: DataFrame,
    after: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Full outer join two snapshots on `key` and classify each row.

    Each snapshot's non-key columns are packed into a `before` or `after` struct, which is null if
    the key is missing on that side. `row_state` is "added", "removed", "kept" if all `columns` are
    equal (null-safe), or "changed" otherwise. With `counted`, `_earlier_rows` holds the number of
    rows with that key in `before`, or null if there are none.
    """

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        value_cols = ", ".join(
            f"`{column}`" for column in df.columns if column not in key
        )
        return df.selectExpr(*key, f"struct({value_cols}) AS {struct_name}")

    def build_comparison_struct(struct_name: str) -> str:
        # Compare whole structs if possible: listing dozens of fields blows up constraint inference.
        if before.columns == after.columns == [*key, *columns]:
            return struct_name
        return f"struct({', '.join(f'{struct_name}.`{column}`' for column in columns)})"

    packed_before = pack_values(before, "before")
    if counted:
        packed_before = packed_before.withColumn(
            PREVIOUS_COUNT_COLUMN, count("*").over(Window.partitionBy(*key))
        )
    joined = packed_before.join(pack_values(after, "after"), list(key), "full")
    return joined.selectExpr(
        "*",
        "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' "
        f"WHEN {build_comparison_struct('before')} = {build_comparison_struct('after')} THEN 'kept' ELSE 'changed' END "
        "AS row_state",
    )


def compute_changes(
    before: DataFrame, after: DataFrame, key: Sequence[str], counted: bool = False
) -> DataFrame:
    """Return the minimal change set from `before` to `after`, comparing the columns of `after`.

    With `counted`, the result includes the `_earlier_rows` column from `compare_snapshots`.
    """
    value_cols = [name for name in after.columns if name not in key]
    before, after = (df.select(*key, *value_cols) for df in (before, after))
    diff = compare_snapshots(before, after, key, value_cols, counted).where(
        "row_state != 'kept'"
    )
    count_cols = [PREVIOUS_COUNT_COLUMN] if counted else []
    return diff.selectExpr(
        *key, "after.*", f"after IS NULL AS {DELETED_COLUMN}", *count_cols
    )


def content_hash(columns: Sequence[str]) -> Column:
    """Return a 128-bit hash of each row's values in `columns`.

    Spark's hash functions skip nulls, so a null indicator for each column is hashed as well.
    """
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(
        f"struct(xxhash64(1, {hash_inputs}) AS high, xxhash64(2, {hash_inputs}) AS low)"
    )
