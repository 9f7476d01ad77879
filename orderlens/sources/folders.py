"""Folders for what a run writes, on storage that every executor reaches."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the session's ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage.  A local session without it gets a new
    temporary folder, which is also made the session's checkpoint folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")


def _files(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def complete_parts(spark: SparkSession, folder: str) -> list[int]:
    """The numbered tables under ``folder`` that were written to their end, in order."""
    files, path = _files(spark, folder)
    if not files.exists(path):
        return []
    names = [part.getPath().getName() for part in files.listStatus(path)]
    done = [n for n in names if n.isdigit() and files.exists(_files(spark, f"{folder}/{n}/_SUCCESS")[1])]
    return sorted(map(int, done))


class OwnParts:
    """The numbered tables that this run writes under a folder, which it may also remove again."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.written: set[int] = set()

    def write(self, part: int, rows: DataFrame) -> None:
        """Write table ``part``, replacing what a run that was stopped part way left of it."""
        rows.write.mode("overwrite").parquet(f"{self.folder}/{part}")
        self.written.add(part)

    def remove_before(self, part: int) -> None:
        """Remove the tables of this run with smaller numbers."""
        for old in sorted(p for p in self.written if p < part):
            files, path = _files(self.spark, f"{self.folder}/{old}")
            files.delete(path, True)
            self.written.discard(old)
