"""A versioned Parquet table with atomic, incremental updates.

Spark cannot safely overwrite files that the same job reads. Each update therefore writes its
changed partitions to a new folder, then commits a small manifest that maps every partition to its
current folder. Readers use the latest manifest. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from channelbook.errors import InputError
from channelbook.sources.folders import Folder

_PARTITION_COLUMN = "part"
_VERSION_PATTERN = re.compile(r"v\d{8}-[0-9a-f]{8}")


def collect_partition_values(rows: DataFrame, partition_expr: str) -> set[str]:
    """Collect the distinct partition values. Only these few months or buckets reach the driver."""
    return {
        value
        for (value,) in rows.selectExpr(f"string({partition_expr})")
        .distinct()
        .collect()
    }


class VersionedTable:
    """The table at ``path``, as of its latest committed version.

    With ``vacuum``, each update deletes the superseded folders that this instance wrote.
    Folders from earlier runs are never deleted; ``unused_folders`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str, vacuum: bool = False) -> None:
        self._spark = spark
        self._vacuum = vacuum
        self._own_updates: set[str] = set()
        self._root = Folder(spark, path)
        self._manifests = Folder(spark, self._root.child("_manifests"))
        manifest_names = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self._state = {"version": 0, "batch": None, "schema": None, "folders": {}}
        if manifest_names:
            self._state = json.loads(self._manifests.read_text(manifest_names[-1]))

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self._state["version"] > 0

    @property
    def partitions(self) -> set[str]:
        """The names of the non-empty partitions."""
        return set(self._state["folders"])

    @property
    def notes(self) -> dict:
        """Custom metadata, committed atomically with the data."""
        return self._state.get("notes", {})

    def has_batch(self, batch: int) -> bool:
        """Return whether ``batch`` was the last commit. A stream only replays its last batch."""
        return batch == self._state["batch"]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        if not self.exists:
            raise InputError(f"No table has been stored at {self._root.path}")
        selected_partitions = (
            self.partitions if partitions is None else self.partitions & set(partitions)
        )
        paths = [
            self._root.child(self._state["folders"][name])
            for name in sorted(selected_partitions)
        ]
        return self._spark.read.schema(
            StructType.fromJson(self._state["schema"])
        ).parquet(*paths)

    def replace(
        self, rows: DataFrame, batch: int | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the entire table."""
        self.replace_partitions(rows, "'all'", self.partitions, batch, notes)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_expr: str,
        partitions_to_clear: Iterable[str] = (),
        batch: int | None = None,
        notes: dict | None = None,
    ) -> None:
        """Atomically overwrite the partitions present in ``rows``.

        Args:
            partition_expr: SQL expression for a row's partition value (letters, digits and dashes).
            partitions_to_clear: Partitions to overwrite even if ``rows`` has no data for them.
            batch: The micro-batch id, recorded so that a replay can be detected.
            notes: Metadata entries to add or update.
        """
        version = self._state["version"] + 1
        version_folder = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        target = Folder(self._spark, self._root.child(version_folder))
        rows.withColumn(_PARTITION_COLUMN, expr(partition_expr)).write.partitionBy(
            _PARTITION_COLUMN
        ).parquet(target.path)

        retained_partitions = self.partitions - set(partitions_to_clear)
        folders = {name: self._state["folders"][name] for name in retained_partitions}
        for entry in target.names():
            if entry.startswith(f"{_PARTITION_COLUMN}="):
                folders[entry.removeprefix(f"{_PARTITION_COLUMN}=")] = (
                    f"{version_folder}/{entry}"
                )
        manifest = {
            "version": version,
            "batch": batch,
            "schema": rows.schema.jsonValue(),
            "folders": folders,
            "notes": self.notes | (notes or {}),
        }
        self._manifests.publish_text(f"{version:08d}.json", json.dumps(manifest))
        self._state = manifest
        if self._vacuum:
            self._own_updates.add(version_folder)
            for name in self._own_updates - self._updates_in_use():
                self._root.remove_child(name)
                self._own_updates.remove(name)

    def unused_folders(self) -> list[str]:
        """List unreferenced version folders, which are safe to delete once no job reads them."""
        version_folders = {
            name for name in self._root.names() if _VERSION_PATTERN.fullmatch(name)
        }
        return [
            self._root.child(name)
            for name in sorted(version_folders - self._updates_in_use())
        ]

    def _updates_in_use(self) -> set[str]:
        return {folder.split("/")[0] for folder in self._state["folders"].values()}
