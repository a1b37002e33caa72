"""Tables kept up to date by deltas, with one row per key once they are compacted.

A delta is a folder of new rows.  It counts only once it is committed by a marker, so a half-written
one is never read.  A reader merges the last compacted table with the deltas committed since; a
compaction writes that merge as the new compacted table.  One writer at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairlab.operators.latest import latest_by_key
from pairlab.session import list_names


def new_attempt() -> str:
    return "a" + uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class DeltaTable:
    """The table under ``target``: of the rows with equal ``keys``, the one with the greatest ``order``."""

    spark: SparkSession
    target: str
    keys: Sequence[str]
    order: Sequence[str]
    schema: StructType | None = None  # only a table without any row needs it

    def _commits(self, kind: str) -> list[tuple[int, str, str]]:
        """Version, part and attempt of each commit of this kind, oldest first."""
        names = [n.split(".") for n in list_names(self.spark, f"{self.target}/_commits")]
        return sorted((int(n[1]), n[2], n[3]) for n in names if n[0] == kind)

    def _commit(self, kind: str, version: int, part: str, attempt: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{self.target}/_commits/{kind}.{version:09d}.{part}.{attempt}")
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()

    def delta_path(self, attempt: str, part: str = "") -> str:
        """Where an attempt writes one part; without ``part``, the folder of all its parts."""
        return f"{self.target}/deltas/{attempt}" + (f"/delta_part={part}" if part else "")

    def parts(self) -> set[str]:
        """Names of the committed parts."""
        return {part for _, part, _ in self._commits("delta")}

    def add(self, part: str, attempt: str) -> None:
        """Make a written part count."""
        self._commit("delta", max((v for v, _, _ in self._commits("delta")), default=0) + 1, part, attempt)

    def _open(self) -> tuple[str | None, int, list[str]]:
        """The compacted table, the last version, and the deltas that are not in the compacted table."""
        tables, deltas = self._commits("table"), self._commits("delta")
        done, path = (tables[-1][0], f"{self.target}/current/{tables[-1][2]}") if tables else (0, None)
        return path, max([done, *(v for v, _, _ in deltas)]), [self.delta_path(a, p) for v, p, a in deltas if v > done]

    def read(self) -> DataFrame:
        """The current rows, whatever was committed last."""
        path, _, deltas = self._open()
        paths = ([path] if path else []) + deltas
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        rows = reader.parquet(*paths)
        return latest_by_key(rows, list(self.keys), list(self.order)) if deltas else rows

    def compact(self) -> str:
        """Write the current rows as the new compacted table, if anything is new; returns its path."""
        path, version, deltas = self._open()
        if path and not deltas:
            return path
        attempt = new_attempt()
        path = f"{self.target}/current/{attempt}"
        self.read().write.mode("errorifexists").parquet(path)
        self._commit("table", version, "all", attempt)
        return path
