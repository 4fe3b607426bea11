"""A Parquet table that supports idempotent streaming upserts across restarts."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.operators.cleaning import first_per_key
from roadpulse.operators.skew import broadcast_if_small
from roadpulse.sources import files
from roadpulse.sources.lookup import build_key_pushdown_filter, write_sorted_table
from roadpulse.sources.tables import create_small_df, write_and_reload

_SNAPSHOT, _CHANGES = "snapshot", "changes"


def _version_name(batch_id: int, kind: str = "") -> str:
    """Build a folder name that sorts by micro-batch, with a batch's snapshot after its changes."""
    return f"{batch_id + 1:012d}-{kind}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that stores each micro-batch's changed rows, plus periodic full snapshots.

    A batch reads the table state from ``before`` that batch, so a retry after a failure produces the same
    changes. Snapshots are sorted by key, so a batch with few keys reads few Parquet pages. Versions older
    than the second-latest snapshot are never read again; a writer deletes only those it created.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: StructType
    changes_per_snapshot: int = 16
    _own: dict[str, files.OwnedFolder] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialized."""
        if not self._written:
            write_sorted_table(
                df.select(*self.schema.names),
                self._folder(_version_name(-1, _SNAPSHOT)),
                self.keys,
            )
            self._written.add(_version_name(-1, _SNAPSHOT))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state before the given micro-batch."""
        return self._merged(*self._parts(before))

    def known(self, df: DataFrame, before: int) -> DataFrame:
        """Return stored rows matching the keys of a materialized ``df``; if it is small, only matches are shuffled."""
        lookup_keys = broadcast_if_small(df.select(*self.keys))
        parts = self._parts_near(df, before)
        return self._merged(
            *[
                part and part.join(lookup_keys, list(self.keys), "left_semi")
                for part in parts
            ]
        )

    def unknown(self, df: DataFrame, before: int) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        snapshot, changes = self._parts_near(df, before)
        stored_df = (
            snapshot if changes is None else snapshot.unionByName(changes.drop("_file"))
        )
        return df.join(
            stored_df.select(*self.keys), list(self.keys), "left_anti"
        ).select(*df.columns)

    def upsert(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``changes``, which must have at most one row per key, and return them reloaded from storage."""
        stored_df = write_and_reload(
            changes.select(*self.schema.names),
            self._folder(_version_name(batch_id, _CHANGES)),
        )
        self._written.add(_version_name(batch_id, _CHANGES))
        self._written.discard(_version_name(batch_id, _SNAPSHOT))
        if len(self._versions(batch_id + 1)) > self.changes_per_snapshot:
            write_sorted_table(
                self.read(batch_id + 1),
                self._folder(_version_name(batch_id, _SNAPSHOT)),
                self.keys,
            )
            self._written.add(_version_name(batch_id, _SNAPSHOT))
            for name in [
                name for name in self._own if name < self._versions(batch_id)[0]
            ]:
                self._own.pop(name).remove()
                self._written.discard(name)
        return stored_df

    def _folder(self, name: str) -> str:
        """Return a version's output path, creating the folder as owned by this writer if it does not exist."""
        path = f"{self.path}/{name}"
        if not files.exists(self.spark, path):
            self._own[name] = files.OwnedFolder(self.spark, path)
        return path

    def _parts_near(self, df: DataFrame, before: int) -> list[DataFrame | None]:
        key_filter = (
            build_key_pushdown_filter(df, self.keys[0])
            if self._versions(before)
            else F.lit(True)
        )
        return [part and part.where(key_filter) for part in self._parts(before)]

    @cached_property
    def _written(self) -> set[str]:
        """Committed version names, cached because the table's single writer only needs to list them once."""
        return self._listed()

    def _listed(self) -> set[str]:
        names = files.list_names(self.spark, self.path)
        return {
            *names[:-2],
            *[
                name
                for name in names[-2:]
                if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
            ],
        }

    def _versions(self, before: int | None) -> list[str]:
        """Return the version names of the latest snapshot and subsequent changes, oldest first."""
        names = (
            self._listed()
            if before is None
            else {name for name in self._written if name < _version_name(before)}
        )
        latest_snapshot = max(
            (name for name in names if name.endswith(_SNAPSHOT)), default=""
        )
        return sorted(name for name in names if name >= latest_snapshot)

    def _parts(self, before: int | None) -> tuple[DataFrame, DataFrame | None]:
        """Read the snapshot and any later changes, tagging each change with its source ``_file``."""
        versions = self._versions(before)
        reader = self.spark.read.schema(self.schema)
        snapshot_paths = [
            f"{self.path}/{name}" for name in versions if name.endswith(_SNAPSHOT)
        ]
        change_paths = [
            f"{self.path}/{name}" for name in versions if name.endswith(_CHANGES)
        ]
        return (
            (
                reader.parquet(*snapshot_paths)
                if snapshot_paths
                else create_small_df(self.spark, [], self.schema)
            ),
            (
                reader.parquet(*change_paths).withColumn(
                    "_file", F.col("_metadata.file_path")
                )
                if change_paths
                else None
            ),
        )

    def _merged(self, snapshot: DataFrame, changes: DataFrame | None) -> DataFrame:
        if changes is None:
            return snapshot
        latest_changes = first_per_key(changes, self.keys, [F.desc("_file")]).drop(
            "_file"
        )
        return latest_changes.unionByName(
            snapshot.join(changes.select(*self.keys), list(self.keys), "left_anti")
        )
