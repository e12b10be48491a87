"""Tables stored as numbered parts, so that a stopped write never harms what is stored.

A part is a folder of its own under the table's path and counts only once Spark has marked
it complete. It either replaces everything before it or adds changes, which the reader
applies. Nothing is overwritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

WHOLE, CHANGES = "whole", "changes"


class PartedTable:
    """The parts under ``path``; the column ``part`` sorts rows by when they were written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.written: list[str] = []

    def _files(self, path: str):
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return location.getFileSystem(self.spark._jsc.hadoopConfiguration()), location

    def _folders(self) -> dict[str, bool]:
        """Names of all parts, in order, and whether each is complete."""
        files, root = self._files(self.path)
        if not files.exists(root):
            return {}
        names = sorted(s.getPath().getName() for s in files.listStatus(root))
        return {n: files.exists(self._files(f"{self.path}/{n}/_SUCCESS")[1])
                for n in names if n.startswith("part=")}

    def current(self) -> list[str]:
        """The last complete whole part and the complete changes after it."""
        names = self.complete()
        whole = [k for k, n in enumerate(names) if n.endswith(WHOLE)]
        return names[whole[-1]:] if whole else names

    def write(self, rows: DataFrame, kind: str, partition_by: str) -> None:
        """Add a part; of two writers that start at once, one fails."""
        last = max((int(n[5:13]) for n in self._folders()), default=-1)
        name = f"part={last + 1:08d}-{kind}"
        rows.write.partitionBy(partition_by).parquet(f"{self.path}/{name}")
        self.written.append(name)

    def read(self, schema: str) -> DataFrame | None:
        """Rows of the current parts with their ``part``; None if there are no parts."""
        names = self.current()
        if not names:
            return None
        return (self.spark.read.schema(f"{schema}, part string").option("basePath", self.path)
                .parquet(*[f"{self.path}/{n}" for n in names]))

    def complete(self) -> list[str]:
        """All complete parts in order, replaced ones included."""
        return [n for n, complete in self._folders().items() if complete]

    def partitions(self, name: str) -> set[str]:
        """The partition folders of a part."""
        files, folder = self._files(f"{self.path}/{name}")
        return {s.getPath().getName() for s in files.listStatus(folder) if s.isDirectory()}

    def completed_at(self, name: str) -> datetime:
        """When the part began to count, by the storage's clock."""
        files, marker = self._files(f"{self.path}/{name}/_SUCCESS")
        return datetime.fromtimestamp(files.getFileStatus(marker).getModificationTime() / 1000, UTC)

    def drop(self, names: Sequence[str]) -> list[str]:
        """Delete those of ``names`` that this object wrote itself, and return them."""
        own = [n for n in names if n in self.written]
        for name in own:
            files, folder = self._files(f"{self.path}/{name}")
            files.delete(folder, True)
            self.written.remove(name)
        return own

    def drop_replaced(self) -> None:
        """Delete the parts that this object wrote and that a later whole part replaced."""
        current = self.current()
        self.drop([n for n in self.written if current and n < current[0]])
