"""Versioned output tables with atomic replacement.

Every write goes to a new numbered folder, which is visible only once it is marked complete. A job
can therefore read the table that it replaces, an interrupted write leaves the previous version
current, and readers never see a partial table. No data is overwritten or deleted. Concurrent
writers are not supported.
"""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from formcast.operators.keyed import null_safe_join
from formcast.sources.folder import Folder
from formcast.sources.scratch import staged
from formcast.sources.tables import conform_to_schema, empty_table

BUCKETS_SETTING = "spark.formcast.buckets"

_VERSION_PATTERN = re.compile("v[0-9]{6,}")
_COMPLETE_MARKER = "_COMPLETE"
_LATEST = "_LATEST"
_BUCKET_MANIFEST = "_BUCKETS"


class VersionStore:
    """Manages the numbered versions of one output.

    The `_LATEST` marker file points to the latest complete version. It is written last, so it may
    be stale after an interruption. Readers scan forward from it, and list the folder only if it
    is missing.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def latest(self) -> Folder | None:
        """Return the latest complete version, or None if there is none."""
        versions = map(self._version, range(self.next_number() - 1, 0, -1))
        return next(
            (version for version in versions if version.is_marked(_COMPLETE_MARKER)),
            None,
        )

    def next_number(self) -> int:
        """Return the next unused version number."""
        marker = self.folder.read_note(_LATEST)
        number = (
            max(
                map(
                    _parse_version_number,
                    [marker] if _VERSION_PATTERN.fullmatch(marker) else self._names(),
                ),
                default=0,
            )
            + 1
        )
        while self._version(number).exists():
            number += 1
        return number

    def superseded(self) -> list[Folder]:
        """List the older versions that new readers no longer need, for retention cleanup."""
        latest = self.latest()
        if latest is None:
            return []
        older_versions = {
            name
            for name in self._names()
            if _parse_version_number(name) < _parse_version_number(latest.name)
        }
        return [
            self.folder / name
            for name in sorted(
                older_versions - set(_read_bucket_versions(latest)),
                key=_parse_version_number,
            )
        ]

    @contextmanager
    def new(self) -> Iterator[Folder]:
        """Yield a new version folder, and commit it if the block exits without error."""
        version = self._version(self.next_number())
        yield version
        version.mark(_COMPLETE_MARKER)
        self.folder.write_note(_LATEST, version.name)

    def _version(self, number: int) -> Folder:
        return self.folder / f"v{number:06d}"

    def _names(self) -> list[str]:
        return list(filter(_VERSION_PATTERN.fullmatch, self.folder.names()))


def _parse_version_number(version_name: str) -> int:
    return int(version_name.removeprefix("v"))


def _read_bucket_versions(version: Folder) -> list[str]:
    """Return the name of the version that last wrote each bucket of a keyed table."""
    return version.read_note(_BUCKET_MANIFEST).split()


class PublishedTable:
    """A versioned Parquet table that is fully replaced on each write.

    Until its first version is written it reads as `initial`, or as empty if it has a schema.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | None = None,
        initial: DataFrame | None = None,
    ):
        self.versions = VersionStore(folder)
        self._spark = folder.spark
        self._schema = schema
        self._initial = initial

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def read(self) -> DataFrame:
        latest = self.versions.latest()
        return self._read([latest]) if latest else self._before_first_version()

    def publish(self, df: DataFrame) -> None:
        """Replace the table's contents by writing `df` as a new version."""
        with self.versions.new() as version:
            self._conform(df).write.parquet(version.path)

    def _before_first_version(self) -> DataFrame:
        if self._initial is not None:
            return self._conform(self._initial)
        if self._schema is None:
            raise FileNotFoundError(
                f"No table has been published in {self.versions.folder.path}."
            )
        return self._read([])

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self._schema) if self._schema else df

    def _read(self, folders: Collection[Folder]) -> DataFrame:
        if not folders:
            return empty_table(self._spark, self._schema)
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*(folder.path for folder in folders))


class KeyedTable(PublishedTable):
    """A published table that is hash-partitioned by its first key and sorted by all keys.

    An update reads and writes only the affected buckets. The number of buckets is fixed when
    the whole table is published: `spark.formcast.buckets`, by default one per shuffle partition.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        schema: StructType,
        initial: DataFrame | None = None,
    ):
        super().__init__(folder, schema, initial)
        self._keys = keys

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the buckets of the first-key values in `around`.

        Pruning is per bucket, so the result may also contain rows with other keys.
        """
        latest = self.versions.latest()
        if latest is None:
            return self._before_first_version()
        bucket_versions = _read_bucket_versions(latest)
        return self._read_buckets(
            bucket_versions,
            (
                range(len(bucket_versions))
                if around is None
                else self._buckets(around, bucket_versions)
            ),
        )

    def publish(self, df: DataFrame) -> None:
        conf = self._spark.conf
        n_buckets = int(
            conf.get(BUCKETS_SETTING, conf.get("spark.sql.shuffle.partitions"))
        )
        self._write_buckets(df, [""] * n_buckets, range(n_buckets))

    def update(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Update the table with `merge_fn(existing_df, updates_df)`.

        `merge_fn` must handle each key independently. It receives all initial rows on the first
        update, and only the affected buckets afterwards. `updates_df` is evaluated twice.
        """
        latest = self.versions.latest()
        if latest is None:
            self.publish(merge_fn(self._before_first_version(), updates_df))
        elif affected_buckets := self._buckets(
            updates_df, bucket_versions := _read_bucket_versions(latest)
        ):
            self._write_buckets(
                merge_fn(
                    self._read_buckets(bucket_versions, affected_buckets), updates_df
                ),
                bucket_versions,
                affected_buckets,
            )

    def replace_keys(self, df: DataFrame) -> None:
        """Upsert `df`, replacing all existing rows with matching keys. Matching is null-safe."""

        def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return null_safe_join(
                existing_df,
                updates_df.select(*self._keys).distinct(),
                self._keys,
                "left_anti",
            ).union(updates_df)

        if self._initial is None and not self.exists():
            self.publish(df)
        else:
            self.update(staged(self._conform(df)), upsert)

    def _bucket(self, n_buckets: int) -> Column:
        first_key = self._schema[self._keys[0]]
        return pmod(
            xxhash64(col(first_key.name).cast(first_key.dataType)), n_buckets
        ).alias("bucket")

    def _buckets(self, df: DataFrame, bucket_versions: Sequence[str]) -> set[int]:
        return {
            row.bucket
            for row in self._conform(df)
            .select(self._bucket(len(bucket_versions)))
            .distinct()
            .collect()
        }

    def _read_buckets(
        self, bucket_versions: Sequence[str], buckets: Iterable[int]
    ) -> DataFrame:
        folders = (
            self.versions.folder / f"{bucket_versions[bucket]}/bucket={bucket}"
            for bucket in buckets
        )
        return self._read([folder for folder in folders if folder.exists()])

    def _write_buckets(
        self, df: DataFrame, bucket_versions: Sequence[str], buckets: Collection[int]
    ) -> None:
        # Unlike a repartition, a rebalance lets adaptive query execution split a skewed bucket.
        bucketed_df = (
            self._conform(df)
            .select("*", self._bucket(len(bucket_versions)))
            .hint("rebalance", "bucket")
        )
        with self.versions.new() as version:
            bucketed_df.sortWithinPartitions("bucket", *self._keys).write.partitionBy(
                "bucket"
            ).parquet(version.path, compression="zstd")
            bucket_versions = [
                version.name if bucket in buckets else previous
                for bucket, previous in enumerate(bucket_versions)
            ]
            version.write_note(_BUCKET_MANIFEST, "\n".join(bucket_versions))
