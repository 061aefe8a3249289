"""The published state of a warehouse folder: which folders hold each table.

Every change writes its tables to a fresh run folder and is published by one
record that lists the folders of all tables, changed or not.  So tables change
together or not at all, one table can grow or be replaced while the others
stay where they are, and readers see the state before a change or after it.
Nothing on disk is overwritten or deleted.  Changes to one folder follow each
other: whoever publishes must have started from the newest record.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.sources.tables import write_table

PUBLISHED = "_published"
RECORD = "run_id string, path string, label string, tables map<string, array<string>>"
# Folders of one table beyond which the next append rewrites it as one.
MAX_FOLDERS = 32


class ConflictError(RuntimeError):
    """Raised when another change was published since this one started."""


def _newest(spark: SparkSession, out_dir: str):
    try:
        records = spark.read.parquet(f"{out_dir.rstrip('/')}/{PUBLISHED}")
    except Exception as exc:  # nothing published yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return records.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).first()


def labels(spark: SparkSession, out_dir: str) -> set[str]:
    """Labels of all published changes."""
    if _newest(spark, out_dir) is None:
        return set()
    records = spark.read.parquet(f"{out_dir.rstrip('/')}/{PUBLISHED}").where("label IS NOT NULL")
    return {r.label for r in records.select("label").distinct().collect()}


def current_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the most recently published change under ``out_dir``."""
    newest = _newest(spark, out_dir)
    if newest is None:
        raise FileNotFoundError(f"nothing is published under {out_dir}")
    return newest["path"]


class Run:
    """A change in progress: the tables as published so far, plus those that it replaces or adds to.

    With ``fresh`` it starts without any table, as a full load does.
    """

    def __init__(self, spark: SparkSession, out_dir: str, fresh: bool = False):
        self.spark, self.out = spark, out_dir.rstrip("/")
        newest = _newest(spark, out_dir)
        self.based_on = newest["run_id"] if newest else None
        self.folders = {} if fresh or newest is None else {name: list(f) for name, f in newest["tables"].items()}
        self.id = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
        self.path = f"{self.out}/runs/{self.id}"

    def __contains__(self, name: str) -> bool:
        return name in self.folders

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self.folders[name])

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the whole table ``name`` and return it as stored."""
        # A table may be written twice in one change, so the folder is not the name alone.
        self.folders[name] = [write_table(rows, f"{self.path}/{name}/{uuid.uuid4().hex[:8]}")]
        return self[name]

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to table ``name``, writing only them, and return the rows added."""
        if len(self.folders.get(name, ())) >= MAX_FOLDERS:
            self.replace(name, self[name])
        added = write_table(rows, f"{self.path}/{name}/{uuid.uuid4().hex[:8]}")
        self.folders.setdefault(name, []).append(added)
        return self.spark.read.parquet(added)

    def publish(self, label: str | None = None) -> None:
        """Make all tables as they stand in this change the current ones."""
        newest = _newest(self.spark, self.out)
        if (newest["run_id"] if newest else None) != self.based_on:
            raise ConflictError(f"another change to {self.out} was published meanwhile; start again from it")
        record = self.spark.createDataFrame([(self.id, self.path, label, self.folders)], RECORD)
        write_table(record.withColumn("published_at", F.current_timestamp()), f"{self.out}/{PUBLISHED}", mode="append")
        self.based_on = self.id
