"""Committed outputs of a micro-batch sink, kept in a state folder.

``foreachBatch`` may run a batch again after a failure. Each batch writes its
output under ``<state>/batches/<id>`` (overwriting a half-written attempt)
and then drops an empty marker under ``<state>/commits/<id>``; a batch whose
marker exists is skipped, and readers only see committed batches.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


class BatchLog:
    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _path(self, *parts: str):
        p = self._jvm.org.apache.hadoop.fs.Path(os.path.join(self.state_dir, *parts))
        return p, p.getFileSystem(self._conf)

    def batch_dir(self, batch_id: int) -> str:
        return os.path.join(self.state_dir, "batches", f"{batch_id:012d}")

    def is_committed(self, batch_id: int) -> bool:
        p, fs = self._path("commits", f"{batch_id:012d}")
        return bool(fs.exists(p))

    def commit(self, batch_id: int) -> None:
        p, fs = self._path("commits", f"{batch_id:012d}")
        fs.create(p, True).close()

    def committed(self) -> list[int]:
        p, fs = self._path("commits")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p))
