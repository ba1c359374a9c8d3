"""Versioned Parquet tables with atomic commits.

Each write saves its rows to a new subdirectory, then commits a numbered JSON manifest listing the
subdirectories that make up the table. Nothing is overwritten or deleted, so a failed job leaves
the previous version readable, and a running query keeps reading the snapshot it opened.

Merges use merge-on-read: only changed rows are written, as a patch that `read` applies with an
anti join. The base data is hash-bucketed by key, so the join shuffles only the patched keys.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tramline.functions.sql import any_of
from tramline.operators.changes import (
    DELETED_COLUMN,
    PREVIOUS_COUNT_COLUMN,
    SEQUENCE_COLUMN,
    compute_changes,
    drop_superseded,
    classify_changes,
)
from tramline.operators.joins import (
    build_pushdown_filter,
    hint_hash_join,
    semi_join,
    anti_join,
)
from tramline.operators.ranking import first_per_group
from tramline.operators.sizing import (
    limit_scan_partition_size,
    estimate_task_count,
    estimate_size_bytes,
    is_large,
    get_shuffle_partitions,
)
from tramline.session import (
    use_zstd_compression,
    footer_counts,
    limit_codegen_method_size,
)
from tramline.sources.buckets import compute_bucket_count, read_buckets, write_buckets
from tramline.sources.files import Folder

Properties = Mapping[str, object]

# Maximum number of parts, and separately of patches, that a read has to open.
MAX_FOLDERS = 8
# Compact the table once its patches exceed this fraction of the base data size.
MAX_PATCH_RATIO = 0.3
_NEGLIGIBLE_BYTES = 64 << 20
_VERSION_COLUMN = "_version"
_METADATA_COLUMNS = (
    DELETED_COLUMN,
    PREVIOUS_COUNT_COLUMN,
    SEQUENCE_COLUMN,
    _VERSION_COLUMN,
)


@dataclass(frozen=True)
class Part:
    """A data subdirectory containing no rows newer than version `written_in`.

    A patch with `counts_earlier` set has an `_earlier_rows` column in addition to the table schema.
    """

    name: str
    written_in: int
    size: int
    buckets: int = 0
    has_null_key: bool = False
    counts_earlier: bool = False


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot.

    `replaced_in` is the version number of the last full overwrite, and `merged_in` is that of the
    last merge since then.
    """

    number: int = 0
    replaced_in: int = 0
    merged_in: int = 0
    parts: tuple[Part, ...] = ()
    patches: tuple[Part, ...] = ()
    properties: dict[str, object] = field(default_factory=dict)
    schema: dict | None = None

    def only_grew_since(self, number: int) -> bool:
        """Return whether every write after version `number` was an append."""
        return number >= max(self.replaced_in, self.merged_in)


class Table:
    """A single-writer table stored at `path`. Merges require a unique `key`.

    Rows are sorted within each bucket by `order`, which defaults to the key. A `clustered` table is
    range-partitioned and sorted by `order` instead, which suits tables always filtered on `order`.

    Each write accepts `properties`, which are committed atomically with the data. Jobs use them to
    track the input they have processed, making reruns idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
        clustered: bool = False,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.key = list(key)
        self._order = list(order or key)
        self._clustered = clustered
        self._folder = Folder(spark, self.path)
        self._known = Version()
        self._opened: dict[str, DataFrame] = {}

    @property
    def version(self) -> Version:
        """The latest committed version, numbered 0 if the table has never been written."""
        # Exponential search avoids listing a directory with a long version history.
        number, stride = self._known.number, 1
        while stride:
            if self._folder.has(_version_file_name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        self._known = self.version_at(number)
        return self._known

    def version_at(self, number: int) -> Version:
        """Return the committed version with the given number."""
        if number == self._known.number:
            return self._known
        manifest = json.loads(self._folder.read_text(_version_file_name(number)))
        for field_name in ("parts", "patches"):
            manifest[field_name] = tuple(
                Part(**entry) for entry in manifest[field_name]
            )
        return Version(**manifest)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version.number > 0

    def read(
        self, version: Version | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the given version (the latest by default), optionally filtered to `keys`.

        Passing `keys` is cheaper than joining afterwards because the lookup uses the bucketing.
        """
        version = version or self.version
        df = self._rows(version, keys=keys)
        if version.merged_in:
            df = df.where(~col(DELETED_COLUMN))
        return df.drop(*_METADATA_COLUMNS)

    def row_count(self, version: Version) -> int:
        """Count the rows in a version, using Parquet footers unless a merge requires a scan."""
        if version.merged_in:
            return self.read(version).count()
        with footer_counts(self.spark):
            return self._scan(version.parts, version.schema).count()

    def changes_since(self, number: int) -> DataFrame | None:
        """Return the rows written after version `number`, with deletes flagged in `_deleted`.

        Returns None if the table has since been overwritten, because its deletes are then unknown.
        """
        version = self.version
        if version.replaced_in > number:
            return None
        df = self._rows(version, after=number).where(col(_VERSION_COLUMN) > number)
        return df.drop(SEQUENCE_COLUMN, _VERSION_COLUMN)

    def states_since(self, number: int, whole_rows: bool = False) -> DataFrame:
        """Return changes after version `number`, with `row_state` "added", "changed" or "removed".

        Set `whole_rows` if most columns will be used, to avoid shuffling a large write.
        """
        if not number:
            return self.read().withColumn("row_state", lit("added"))
        version = self.version
        changes = self.changes_since(number)
        new_parts = _get_parts_written_after(version.parts + version.patches, number)
        is_single_write = len(new_parts) == 1
        if is_single_write and new_parts[0].counts_earlier:
            previous_df = self._earlier_keys(new_parts[0], version.schema)
        else:
            previous_df = self.read(self.version_at(number), keys=changes)
        if changes is None:
            common_columns = [
                name
                for name, dtype in self.read().dtypes
                if (name, dtype) in previous_df.dtypes
            ]
            changes = compute_changes(
                previous_df, self.read().select(common_columns), self.key
            )
            return classify_changes(previous_df, changes, self.key)
        in_place = whole_rows and is_single_write and is_large(changes)
        return classify_changes(previous_df, changes, self.key, in_place)

    def unchanged_since(self, number: int) -> DataFrame:
        """Return the current rows that have not changed since version `number`."""
        df = self._rows(self.version).where(
            f"{_VERSION_COLUMN} <= {number} AND NOT {DELETED_COLUMN}"
        )
        return df.drop(*_METADATA_COLUMNS)

    def replace(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        like: Table | None = None,
    ) -> None:
        """Create or overwrite the table.

        If `df` is derived from the table `like`, its bucketing is reused to avoid a shuffle. If
        both tables also have the same sort order, the sort is skipped too.
        """
        base_version = self.version
        buckets = like.version.parts[0].buckets if like else 0
        in_place = bool(like and like.buckets_read_by(df))
        presorted = in_place and like._order == self._order
        version_fields = {"replaced_in": base_version.number + 1, "merged_in": 0}
        self._create(
            df, base_version, properties, buckets, in_place, presorted, **version_fields
        )

    def buckets_read_by(self, df: DataFrame) -> int:
        """Return the bucket count if the table is a single part that `df` scans, otherwise 0."""
        version = self.version
        part, *other_parts = version.parts + version.patches
        scans_single_part = not other_parts and any(
            f"/{part.name}/" in path for path in df.inputFiles()
        )
        return part.buckets if scans_single_part else 0

    def append(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Append rows, creating the table if needed. Their keys must not already be in the table.

        Rows already superseded by a sequenced change are skipped.
        """
        base_version = self.version
        if not base_version.number:
            self.replace(df, properties)
            return
        if base_version.merged_in:
            df = anti_join(df, self._sequenced(base_version), self.key, null_safe=True)
        self._publish(
            base_version,
            properties,
            parts=base_version.parts + self._write_unless_empty(df, base_version),
        )
        self._tidy()

    def merge(self, changes: DataFrame, properties: Properties | None = None) -> None:
        """Upsert one row per key, or delete it where `_deleted` is true.

        If `changes` has a `_sequence` column, changes at or below the last sequence applied to
        their key are ignored, so late and duplicate changes are safe. If it has `_earlier_rows`
        from a diff against this table, `states_since` can skip looking up the keys again.
        """
        base_version = self.version
        self._require_key()
        if SEQUENCE_COLUMN in changes.columns and base_version.merged_in:
            changes = self._not_overtaken(changes, base_version)
        if not base_version.number:
            self._create(
                changes.drop(PREVIOUS_COUNT_COLUMN),
                base_version,
                properties,
                merged_in=1,
            )
        elif new_parts := self._write_unless_empty(changes, base_version):
            patch = replace(
                new_parts[0], counts_earlier=PREVIOUS_COUNT_COLUMN in changes.columns
            )
            self._publish(
                base_version,
                properties,
                merged_in=base_version.number + 1,
                patches=(*base_version.patches, patch),
            )
        else:
            self._publish(base_version, properties)
        self._tidy()

    def record(self, properties: Properties) -> None:
        """Commit table properties without changing any data."""
        self._publish(self.version, properties)

    def needs_compaction(self) -> bool:
        """Return whether the patches are large enough to justify rewriting the table."""
        version = self.version
        return _total_size(version.patches) > max(
            MAX_PATCH_RATIO * _total_size(version.parts), _NEGLIGIBLE_BYTES
        )

    def compact(self) -> None:
        """Rewrite the table as a single part, preserving its rows and pending changes."""
        base_version = self.version
        if len(all_parts := base_version.parts + base_version.patches) > 1:
            part, _ = self._write(
                self._rows(base_version),
                base_version,
                compute_bucket_count(self.spark, _total_size(all_parts)),
            )
            self._publish(base_version, None, parts=(part,), patches=())

    def unused_folders(self) -> list[str]:
        """List data directories the latest version does not reference, for retention cleanup."""
        version = self.version
        referenced = {part.name for part in version.parts + version.patches}
        names = [name for name in self._folder.names() if name.startswith("rows-")]
        return [f"{self.path}/{name}" for name in names if name not in referenced]

    def _rows(
        self, version: Version, after: int = 0, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return live rows and tombstones from parts and patches newer than version `after`."""
        if not version.number:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        parts = _get_parts_written_after(version.parts, after)
        # A part much smaller than the patches has too few buckets for a bucketed join with them.
        min_size = _total_size(version.patches) / 2
        bucketed_parts = [
            part
            for part in parts
            if self.key and part.buckets and part.size >= min_size
        ]
        scans = [self._scan_buckets(part, version.schema) for part in bucketed_parts]
        if len(parts) > len(bucketed_parts) or not parts:
            scans.append(
                self._scan(
                    [part for part in parts if part not in bucketed_parts],
                    version.schema,
                )
            )
        new_patches = _get_parts_written_after(version.patches, after)
        patch_scans = [self._latest(new_patches, version.schema)] if new_patches else []
        if keys is not None:
            pushdown_filter = build_pushdown_filter(keys, self.key[0])
            keys_df = keys.select(self.key)

            def filter_by_keys(df: DataFrame, is_bucketed: bool = False) -> DataFrame:
                return semi_join(
                    df.where(pushdown_filter),
                    hint_hash_join(keys_df, is_bucketed),
                    self.key,
                )

            scans = [
                filter_by_keys(df, i < len(bucketed_parts))
                for i, df in enumerate(scans)
            ]
            patch_scans = [filter_by_keys(df) for df in patch_scans]
        if version.patches:
            self._require_key()
            patched_keys = self._scan(version.patches, version.schema).select(
                *self.key, _VERSION_COLUMN
            )
            null_safe = any(patch.has_null_key for patch in version.patches)
            for i, df in enumerate(scans):
                hinted_keys = hint_hash_join(
                    patched_keys,
                    meets_buckets=i < len(bucketed_parts) and not null_safe,
                )
                scans[i] = drop_superseded(
                    df, hinted_keys, self.key, _VERSION_COLUMN, null_safe
                )
            scans += patch_scans
        return reduce(DataFrame.unionByName, scans)

    def _latest(self, patches: Sequence[Part], schema: dict) -> DataFrame:
        df = self._scan(patches, schema)
        if len(patches) == 1:
            return df
        if is_large(df):
            # Keys are unique within a patch, so a map-side sort and deduplication gains nothing.
            df = df.repartition(
                compute_bucket_count(self.spark, _total_size(patches)), *self.key
            )
        return first_per_group(df, self.key, [desc(_VERSION_COLUMN)])

    def _earlier_keys(self, patch: Part, schema: dict) -> DataFrame:
        """Return the key of each row a patch updated or deleted, based on its stored row counts."""
        patch_schema = StructType.fromJson(schema).add(PREVIOUS_COUNT_COLUMN, "long")
        df = self._scan([patch], patch_schema.jsonValue())
        counts = (
            df.where(f"{PREVIOUS_COUNT_COLUMN} > 0")
            .select(*self.key, PREVIOUS_COUNT_COLUMN)
            .distinct()
        )
        keys = counts.selectExpr(
            "*", f"explode(sequence(1, {PREVIOUS_COUNT_COLUMN}))"
        ).select(self.key)
        # Spark underestimates key column size in wide files and would broadcast millions of keys.
        return keys.hint("merge") if is_large(df) else keys

    def _not_overtaken(self, changes: DataFrame, version: Version) -> DataFrame:
        """Return the changes with a higher sequence than the last one applied to their key."""
        applied_changes = self._sequenced(version)
        # Null keys are only tracked for patches, so assume that parts may contain them.
        untracked_parts = _get_parts_written_after(version.parts, version.replaced_in)
        null_safe = bool(untracked_parts) or any(
            patch.has_null_key for patch in version.patches
        )
        if is_large(applied_changes):
            applied_changes = applied_changes.hint("merge")
        return drop_superseded(
            changes, applied_changes, self.key, SEQUENCE_COLUMN, null_safe
        )

    def _sequenced(self, version: Version) -> DataFrame:
        return self._rows(version, after=version.replaced_in).where(
            f"{SEQUENCE_COLUMN} IS NOT NULL"
        )

    def _scan(self, parts: Sequence[Part], schema: dict) -> DataFrame:
        read_schema = StructType.fromJson(schema)
        paths = [f"{self.path}/{part.name}" for part in parts]
        if not paths:
            return self.spark.createDataFrame([], read_schema).limit(0)
        return self.spark.read.schema(read_schema).parquet(*paths)

    def _scan_buckets(self, part: Part, schema: dict) -> DataFrame:
        if part.name not in self._opened:
            path = self._folder.path_of(part.name)
            read_schema = StructType.fromJson(schema)
            df = read_buckets(self.spark, path, read_schema, self.key, part.buckets)
            self._opened[part.name] = df
        return self._opened[part.name]

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(
                f"{self.path} must be opened with its key to work with merges"
            )

    def _tidy(self) -> None:
        """Compact as needed to limit the directory count and bucket large parts under patches."""
        if self.needs_compaction():
            self.compact()
        base_version = self.version
        if len(base_version.patches) > MAX_FOLDERS:
            to_compact = _select_parts_to_compact(base_version.patches)
            patch, _ = self._write(
                self._latest(to_compact, base_version.schema), base_version
            )
            patch = replace(patch, has_null_key=any(p.has_null_key for p in to_compact))
            self._publish(
                base_version,
                None,
                patches=(*base_version.patches[: -len(to_compact)], patch),
            )
        base_version = self.version
        to_compact = [
            part
            for part in base_version.parts
            if base_version.patches and not part.buckets
        ]
        if self._clustered or _total_size(to_compact) < _NEGLIGIBLE_BYTES:
            to_compact = (
                _select_parts_to_compact(base_version.parts)
                if len(base_version.parts) > MAX_FOLDERS
                else []
            )
        if to_compact:
            buckets = compute_bucket_count(self.spark, _total_size(to_compact))
            part, _ = self._write(
                self._scan(to_compact, base_version.schema), base_version, buckets
            )
            self._publish(
                base_version,
                None,
                parts=(*(p for p in base_version.parts if p not in to_compact), part),
            )

    def _create(
        self,
        df: DataFrame,
        base_version: Version,
        properties: Properties | None,
        buckets: int = 0,
        in_place: bool = False,
        presorted: bool = False,
        **version_fields: int,
    ) -> None:
        # Spark greatly overestimates join output size, so cap the file count based on the input.
        num_files = buckets or min(
            compute_bucket_count(self.spark, estimate_size_bytes(df)),
            max(get_shuffle_partitions(df), estimate_task_count(df)),
        )
        part, schema = self._write(
            df, base_version, num_files if self._order else 0, in_place, presorted
        )
        self._publish(
            base_version,
            properties,
            schema=schema,
            parts=(part,),
            patches=(),
            **version_fields,
        )

    def _write(
        self,
        df: DataFrame,
        base_version: Version,
        num_files: int = 0,
        in_place: bool = False,
        presorted: bool = False,
    ) -> tuple[Part, dict]:
        """Write `df` as a new part, applying the table's layout only if `num_files` is set."""
        number = base_version.number + 1
        defaults = {
            DELETED_COLUMN: "false",
            SEQUENCE_COLUMN: "bigint(NULL)",
            _VERSION_COLUMN: f"int({number})",
        }
        existing_columns = df.columns
        df = df.selectExpr(
            "*",
            *(
                f"{value} AS {name}"
                for name, value in defaults.items()
                if name not in existing_columns
            ),
        )
        name = f"rows-{number:06d}-{uuid.uuid4().hex[:12]}"
        path, buckets = self._folder.path_of(name), 0
        session = df.sparkSession
        with limit_codegen_method_size(session), use_zstd_compression(
            session
        ), limit_scan_partition_size(session):
            if num_files and self._clustered:
                presorted = df.repartitionByRange(num_files, *self._order, *self.key)
                presorted.sortWithinPartitions(self._order).write.parquet(path)
            elif num_files and self.key:
                buckets, order = num_files, () if presorted else self._order
                bucketed_df = write_buckets(
                    df, path, self.key, buckets, order, in_place
                )
                self._opened = {name: bucketed_df} if session is self.spark else {}
            else:
                (df.coalesce(num_files) if num_files else df).write.parquet(path)
        return (
            Part(name, number, self._folder.size(name), buckets),
            df.schema.jsonValue(),
        )

    def _write_unless_empty(
        self, df: DataFrame, base_version: Version
    ) -> tuple[Part, ...]:
        actual = _column_types(df.schema)
        expected = _column_types(StructType.fromJson(base_version.schema))
        if actual != expected:
            raise ValueError(
                f"columns differ from those of {self.path}: {sorted(actual ^ expected)}"
            )
        part, schema = self._write(df, base_version)
        null_key_condition = any_of(f"`{name}` IS NULL" for name in self.key)
        has_null_key = (
            self._scan([part], schema)
            .selectExpr(f"any({null_key_condition})")
            .first()[0]
        )
        return (
            () if has_null_key is None else (replace(part, has_null_key=has_null_key),)
        )

    def _publish(
        self, base_version: Version, properties: Properties | None, **version_fields
    ) -> None:
        new_version = replace(
            base_version,
            properties=base_version.properties | dict(properties or {}),
            **version_fields,
        )
        if new_version != base_version:
            new_version = replace(new_version, number=base_version.number + 1)
            self._folder.publish_text(
                _version_file_name(new_version.number), json.dumps(asdict(new_version))
            )
            self._known = new_version


def _version_file_name(number: int) -> str:
    return f"version-{number:06d}.json"


def _get_parts_written_after(parts: Sequence[Part], number: int) -> list[Part]:
    return [part for part in parts if part.written_in > number]


def _total_size(parts: Sequence[Part]) -> int:
    return sum(part.size for part in parts)


def _select_parts_to_compact(parts: Sequence[Part]) -> Sequence[Part]:
    """Select the newest two or more parts, stopping before one larger than their combined size.

    This limits write amplification, as large parts are rarely rewritten.
    """
    count = 2
    while count < len(parts) and parts[-count - 1].size <= _total_size(parts[-count:]):
        count += 1
    return parts[-count:]


def _column_types(schema: StructType) -> set[str]:
    return {
        column.simpleString()
        for column in schema
        if column.name not in _METADATA_COLUMNS
    }
