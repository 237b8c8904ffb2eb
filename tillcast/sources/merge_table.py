"""A copy-on-write Parquet table with idempotent merges, for clusters without a transactional table format.

A merge rewrites only the affected partitions into a new directory, then commits a small manifest that records each
partition's current directory and the most recent load IDs. Nothing is modified in place, so an interrupted merge
leaves the table unchanged and a replayed load is skipped. Only one writer at a time is supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    month,
    pmod,
    width_bucket,
    xxhash64,
    year,
)

from tillcast.errors import MissingInputError
from tillcast.sources import files
from tillcast.sources.scratch import materialize, create_literal_df
from tillcast.sources.tables import column_names

PARTITION_COLUMN = "part"
DEFAULT_BUCKETS = 64

# A restarted job replays only its last load, so the manifest does not need the full load history.
MAX_TRACKED_LOADS = 100


def partition_by_month(date_col: Column | str) -> Column:
    """Partition by calendar month, for tables whose changes mostly affect recent dates."""
    return year(date_col) * 100 + month(date_col)


def by_hash(keys: Collection[str], num_buckets: int) -> Column:
    """Hash-partition into a fixed number of buckets, for tables without a date column."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def partition_by_range(
    key: str, lower_bound: int, upper_bound: int, num_ranges: int
) -> Column:
    """Partition a numeric key into equal-width ranges, for loads whose keys are clustered.

    Keys at or above ``upper_bound`` go to an extra overflow partition.
    """
    return coalesce(
        width_bucket(key, lit(lower_bound), lit(upper_bound), lit(num_ranges)), lit(0)
    )


def read_merge_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the table at ``path``, without needing to know its schema or partitioning."""
    manifest = _Manifest.latest(spark, path)
    if not manifest.version:
        raise MissingInputError(f"Cannot find a merged table: {path} has no manifest")
    return manifest.read(spark, path, manifest.schema, manifest.folders)


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version. ``folders`` maps each partition to its directory under ``data``."""

    version: int = 0
    schema: str = ""
    loads: list[str] = field(default_factory=list)
    folders: dict[str, str] = field(default_factory=dict)
    last_touched: list[str] = field(default_factory=list)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> _Manifest:
        names = files.list_names(spark, f"{path}/manifests")
        return (
            cls(**files.read_json(spark, f"{path}/manifests/{names[-1]}"))
            if names
            else cls()
        )

    def read(
        self, spark: SparkSession, path: str, schema: str, partitions: Collection[str]
    ) -> DataFrame:
        paths = [
            f"{path}/data/{self.folders[key]}/{PARTITION_COLUMN}={key}"
            for key in partitions
            if key in self.folders
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(spark, [], schema)
        )


class MergeTable:
    """A versioned Parquet table at ``path``. ``partition_expr`` must yield a bounded number of integer values."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_expr: Column
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = column_names(schema)
        self.partition = partition_expr

    def version(self) -> int:
        """Return the table version, which is the number of loads applied."""
        return self._manifest().version

    def applied_loads(self) -> list[str]:
        """Return the IDs of the last ``MAX_TRACKED_LOADS`` loads, oldest first."""
        return self._manifest().loads

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to the given partitions."""
        manifest = self._manifest()
        return manifest.read(
            self.spark,
            self.path,
            self.schema,
            manifest.folders if partitions is None else partitions,
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            str(partition)
            for (partition,) in df.select(self.partition).distinct().collect()
        }

    def merge(
        self,
        load_id: str,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Merge a load idempotently. ``merge_fn(existing, changes)`` returns the affected partitions' new rows."""
        manifest = self._manifest()
        if load_id in manifest.loads:
            return
        affected_partitions = set()
        if manifest.folders:
            changes = materialize(changes)
            affected_partitions = self.partitions_of(changes)
        self.replace(
            load_id,
            affected_partitions,
            merge_fn(self.read(affected_partitions), changes),
        )

    def replace(self, load_id: str, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions`` and any other partitions present in ``df``, unless the load was already applied."""
        manifest = self._manifest()
        if load_id in manifest.loads:
            return
        version = manifest.version + 1
        version_dir = f"{version:08d}-{uuid.uuid4().hex}"
        target_path = f"{self.path}/data/{version_dir}"
        output_df = df.select(*self.columns, self.partition.alias(PARTITION_COLUMN))
        output_df.hint("rebalance", PARTITION_COLUMN).write.parquet(
            target_path, partitionBy=PARTITION_COLUMN
        )
        written_dirs = {
            name.removeprefix(f"{PARTITION_COLUMN}="): version_dir
            for name in files.list_names(self.spark, target_path)
        }
        retained_dirs = {
            key: old_dir
            for key, old_dir in manifest.folders.items()
            if key not in partitions
        }
        affected_partitions = sorted({*partitions, *written_dirs})
        load_ids = [*manifest.loads, load_id][-MAX_TRACKED_LOADS:]
        new_manifest = _Manifest(
            version,
            self.schema,
            load_ids,
            retained_dirs | written_dirs,
            affected_partitions,
        )
        files.publish_json(
            self.spark,
            f"{self.path}/manifests/{version:08d}.json",
            asdict(new_manifest),
        )

    def follow(
        self, source: MergeTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute the partitions changed by the last load into ``source``, which must use the same partitioning."""
        source_manifest = source._manifest()
        self.replace(
            source_manifest.loads[-1],
            source_manifest.last_touched,
            transform(source.read(source_manifest.last_touched)),
        )

    def superseded_folders(self) -> list[str]:
        """List directories the latest manifest does not reference, for a retention job to delete between merges."""
        referenced_dirs = {
            (version_dir, f"{PARTITION_COLUMN}={key}")
            for key, version_dir in self._manifest().folders.items()
        }
        return [
            f"{self.path}/data/{version_dir}/{partition_dir}"
            for version_dir in files.list_names(self.spark, f"{self.path}/data")
            for partition_dir in files.list_names(
                self.spark, f"{self.path}/data/{version_dir}"
            )
            if (version_dir, partition_dir) not in referenced_dirs
        ]

    def _manifest(self) -> _Manifest:
        return _Manifest.latest(self.spark, self.path)
