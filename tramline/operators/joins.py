"""Join operators that handle key skew on the large side."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tramline.functions.sql import all_of
from tramline.operators.sizing import fits_broadcast, is_large, get_shuffle_partitions
from tramline.sources.scratch import materialize

_SALT_COLUMN = "_salt"
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_MAX_LISTED_KEYS = 200
_SIEVE_WORDS = 1 << 19


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on same-named columns, keeping the left join keys in their original positions."""
    right_aliases = {name: f"_right_{name}" for name in on}
    operator = "<=>" if null_safe else "="
    condition = all_of(
        f"`{name}` {operator} `{alias}`" for name, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def semi_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key appears in `keys`."""
    return join_on(df, keys.select(*on), on, "left_semi")


def build_pushdown_filter(keys: DataFrame, column: str) -> Column:
    """Build a predicate that matches every value of `column` in `keys`, and possibly others.

    Unlike a join, it is pushed down to the Parquet reader. A few values become an IN list, which
    prunes whole buckets and pages. Many become a min/max range, as most changes affect recent IDs.
    """
    values = [row[0] for row in keys.select(column).take(_MAX_LISTED_KEYS + 1)]
    if len(values) <= _MAX_LISTED_KEYS:
        return col(column).isin(values)
    return col(column).between(*keys.agg(F.min(column), F.max(column)).first())


def hint_hash_join(df: DataFrame, meets_buckets: bool = False) -> DataFrame:
    """Hint `df` as the build side of a hash join, to avoid sorting the other side.

    Spark estimates keys from wide, compressed files at a byte or two each, and would broadcast
    millions of them. Set `meets_buckets` when `df` can be shuffled to match the other side's
    buckets, so that only small inputs are broadcast.
    """
    should_broadcast = fits_broadcast(df) and not (meets_buckets and is_large(df))
    return broadcast(df) if should_broadcast else df.hint("shuffle_hash")


def anti_join(
    df: DataFrame, keys: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows whose join key does not appear in `keys`."""
    return join_on(df, keys.select(*on), on, "left_anti", null_safe)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys` and rows that cannot.

    The keys are broadcast as a size-bounded Bloom filter that sets four bits of one word per key.
    The false positive rate rises as the number of keys grows into the millions.
    """
    if df.select(*on).dtypes != keys.select(*on).dtypes:
        return df, df.limit(0)
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = f"pmod({key_hash}, {_SIEVE_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    bloom_filter = keys.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = df.join(
        broadcast(materialize(bloom_filter)), expr(f"{word_index} = _word"), "left"
    )
    may_match = expr(f"(({bitmask}) & ~zeroifnull(_bits)) = 0")
    return tuple(
        joined.where(condition).drop("_word", "_bits")
        for condition in (may_match, ~may_match)
    )


class HotKeys:
    """Lazily detects skewed keys of `df`: those that would fill over half a shuffle partition."""

    def __init__(self, df: DataFrame, on: Sequence[str]) -> None:
        self._rows, self._on = df, on

    @cached_property
    def pieces(self) -> dict[int, int]:
        """A mapping from each hot key's hash to its number of salt buckets.

        Sampling is sufficient because it only affects a join's partitioning, never its result.
        """
        hashes = self._rows.select(xxhash64(*self._on).alias("key"))
        counts = hashes.sample(_SAMPLE_FRACTION, seed=0).rollup("key").count()
        ranked = counts.orderBy(desc("count"), asc_nulls_first("key"))
        max_hot_keys = 2 * get_shuffle_partitions(self._rows)
        top_counts = dict(ranked.take(max_hot_keys + 1))
        sample_size = top_counts.pop(None, 0)
        rows_per_salt = max(_MIN_SAMPLED_ROWS, sample_size / max_hot_keys)
        return {
            key: math.ceil(count / rows_per_salt)
            for key, count in top_counts.items()
            if count > rows_per_salt
        }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a large, possibly skewed `df` to a lookup table with few rows per key.

    `lookup_df` is broadcast if it fits the session's broadcast threshold. Otherwise both sides
    are shuffled and hot keys (including null) are salted, with their lookup rows replicated for
    each salt. The salt is a hash of the `spread_by` columns, so it is deterministic across task
    retries. Those columns should vary within a key.

    `how` can be any join type that does not emit unmatched lookup rows. Pass `hot_keys` to detect
    skew on a cheaper DataFrame than `df`, or to reuse the detection across joins.
    """
    if fits_broadcast(lookup_df):
        return join_on(df, broadcast(lookup_df), on, how, null_safe)
    salt_counts = (hot_keys or HotKeys(df, on)).pieces
    if not salt_counts:
        return join_on(df, lookup_df, on, how, null_safe)
    key_hash = xxhash64(*on)
    salt_count_map = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    num_salts = when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    df = df.withColumn(_SALT_COLUMN, pmod(F.hash(*spread_by), num_salts))
    lookup_df = lookup_df.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), num_salts - 1))
    )
    return join_on(df, lookup_df, [*on, _SALT_COLUMN], how, null_safe).drop(
        _SALT_COLUMN
    )
