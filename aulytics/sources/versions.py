"""A stored table in versions: writing one never touches those that jobs are reading.

Each version has a folder of its own with data and metadata.  A small log names
the versions in order; an entry is written last, so a half-written version is
never the newest.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulytics.session import delete_path, path_exists
from aulytics.sources import snapshots
from aulytics.sources.tables import table_path


def source_fingerprint(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """Changes whenever a file of the named source tables is added, removed or rewritten.  Only lists files."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, n) for n in names])
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    return "{}-{}".format(*files.agg(F.count("h"), F.coalesce(F.bit_xor("h"), F.lit(0))).first())


class SnapshotVersions:
    """All versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._made: set[str] = set()

    def _log(self) -> list[tuple[int, str]]:
        if not path_exists(self.spark, f"{self.root}/log"):
            return []
        return sorted((e["version"], e["path"]) for e in (json.loads(r[0]) for r in self.spark.read.text(f"{self.root}/log").collect()))

    def _stored(self) -> list[tuple[int, str]]:
        return [(v, p) for v, p in self._log() if path_exists(self.spark, f"{p}/metadata")]

    def write(self, table: DataFrame, feature_names: list[str], extra: dict | None = None) -> int:
        """Store ``table`` as the next version and return its number."""
        version = max((v for v, _ in self._log()), default=0) + 1
        path = f"{self.root}/{version}-{uuid.uuid4().hex}"
        self._made.add(path)
        snapshots.write_snapshot(table, path, feature_names, extra)
        entry = self.spark.createDataFrame([(json.dumps({"version": version, "path": path}),)], "entry string")
        entry.coalesce(1).write.mode("append").text(f"{self.root}/log")
        return version

    def path(self, version: int | None = None) -> str | None:
        """The folder of a version, by default the newest; None when it isn't stored."""
        found = [p for v, p in self._stored() if version in (None, v)]
        return found[-1] if found else None

    def load(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the newest; fails when it isn't stored."""
        path = self.path(version)
        if path is None:
            raise FileNotFoundError(f"no stored version{'' if version is None else f' {version}'} under {self.root}")
        return snapshots.load_snapshot(self.spark, path)

    def drop_old(self, keep: int = 1) -> None:
        """Delete all versions but the newest ``keep``, data and metadata.

        Only versions that this object wrote are deleted: older ones may still
        be in use by the jobs that wrote them.
        """
        stored = self._stored()
        for _, path in stored[: max(0, len(stored) - keep)]:
            if path in self._made:
                delete_path(self.spark, path)
                self._made.remove(path)

    def report(self) -> DataFrame:
        """One row per version ever written; ``row_count`` and ``n_features`` are 0 for dropped ones."""
        stored, rows = dict(self._stored()), []
        for version, _ in self._log():
            meta = snapshots.read_metadata(self.spark, stored[version]) if version in stored else {"rows": 0, "columns": []}
            rows.append((version, version in stored, meta["rows"], len([c for c in meta["columns"] if c != "student_id"])))
        return self.spark.createDataFrame(rows, "version int, present boolean, row_count long, n_features int")
