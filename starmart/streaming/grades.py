"""Load grade files into the fact table as they land.

Each micro-batch validates its files and loads the accepted lines as the
batch fact load does, against the given dimensions, skipping grade ids stored
before the stream started or appended by earlier batches. A batch's facts
are written to their own folder at once and then committed; re-running a
batch after a failure overwrites its own folder, so nothing is lost or
loaded twice. Lines arriving long after their exam date load like any other:
there is no watermark, because lateness is not a reason to drop a grade.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.operators import facts, validation
from starmart.streaming.state import BatchLog


class FactSink:
    def __init__(self, spark: SparkSession, state_dir: str, student: DataFrame,
                 course: DataFrame, school: DataFrame, calendar: DataFrame,
                 stored: DataFrame, load_ts: dt.datetime):
        self.spark = spark
        self.log = BatchLog(spark, state_dir)
        self.dims = (student, course, school, calendar)
        self.stored = stored
        self.load_ts = load_ts

    def appended(self) -> DataFrame:
        """Facts appended by committed batches."""
        done = self.log.committed()
        if not done:
            return self.spark.createDataFrame([], schemas.FACT_GRADES)
        return self.spark.read.schema(schemas.FACT_GRADES).parquet(
            *[self.log.batch_dir(b) for b in done])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        lines = validation.accepted_lines(batch, "grade")
        student, course, school, cal = self.dims
        resolved = facts.resolve(lines, student, course, school, cal)
        cand = facts.derive_fact_columns(resolved, self.load_ts)
        known = self.stored.select("grade_id").unionByName(self.appended().select("grade_id"))
        rows = facts.new_facts(cand, known).select(*facts.FACT_COLUMNS)
        rows.write.mode("overwrite").parquet(self.log.batch_dir(batch_id))
        self.log.commit(batch_id)


def start(spark: SparkSession, landing_dir: str, state_dir: str, sink: FactSink,
          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the grade stream from the landing folder into ``sink``."""
    stream = (spark.readStream.schema(schemas.feed_schema("grade"))
              .option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d")  # files that land late are read too
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

