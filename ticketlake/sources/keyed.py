"""A keyed Parquet table with restart-safe merges.

Layout under ``root``:

* ``data/run=<id>/<part>=<value>/``: immutable data written by one merge;
* ``manifests/v=<n>/attempt=<id>/``: a committed JSON dataset listing, per
  partition value, the data folder that holds it in version ``n``. A stopped
  attempt leaves a folder without rows, which counts for nothing.

A merge reads the current version's partitions that the source touches,
replaces rows by key (copy-on-write of those partitions only), writes them
under a fresh run folder and then commits the next manifest. A merge stopped
before the manifest commits leaves the table at the previous version, so
re-running it neither loses nor duplicates keys, and merging the same input
again yields the same rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _part_name(value) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], partition: str, schema: str):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.partition = partition
        self.schema = schema

    def _manifests(self) -> DataFrame | None:
        """Committed manifests, read through Spark so any shared file system works."""
        path = os.path.join(self.root, "manifests")
        try:
            m = self.spark.read.schema("part string, folder string, v long, attempt string").json(path)
            return None if m.isEmpty() else m
        except AnalysisException:
            return None

    def version(self) -> int:
        m = self._manifests()
        if m is None:
            return 0
        return int(m.agg(F.max("v")).first()[0] or 0)

    def _current_parts(self) -> dict[str, str]:
        m = self._manifests()
        if m is None:
            return {}
        v = self.version()
        return {r["part"]: r["folder"] for r in m.where(F.col("v") == v).collect()}

    def _read_parts(self, parts: dict[str, str]) -> DataFrame:
        frames = []
        by_folder: dict[str, list[str]] = {}
        for value, folder in parts.items():
            by_folder.setdefault(folder, []).append(value)
        for folder, values in by_folder.items():
            paths = [os.path.join(folder, f"{self.partition}={v}") for v in values]
            frames.append(self.spark.read.option("basePath", folder).schema(self.schema).parquet(*paths))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def read(self) -> DataFrame:
        return self._read_parts(self._current_parts())

    def merge(self, source: DataFrame) -> int:
        """Insert new keys and replace existing ones; returns the committed version."""
        src = source.dropDuplicates(self.keys)
        touched = [_part_name(r[0]) for r in src.select(self.partition).distinct().collect()]
        current = self._current_parts()
        old = self._read_parts({p: current[p] for p in touched if p in current})
        kept = old.join(src.select(*self.keys), self.keys, "left_anti")
        merged = kept.unionByName(src.select(*old.columns))
        folder = os.path.join(self.root, "data", f"run={uuid.uuid4().hex}")
        merged.write.mode("error").partitionBy(self.partition).parquet(folder)
        new_parts = dict(current)
        for p in touched:
            new_parts[p] = folder
        version = self.version() + 1
        rows = [(p, f, version) for p, f in sorted(new_parts.items())]
        self.spark.createDataFrame(rows, "part string, folder string, v long").drop("v").coalesce(1).write.mode(
            "error"
        ).json(os.path.join(self.root, "manifests", f"v={version}", f"attempt={uuid.uuid4().hex}"))
        return version
