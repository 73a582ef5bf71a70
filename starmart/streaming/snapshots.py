"""Apply student snapshot files to the history as they land.

The landing folder receives one Parquet file per delivered snapshot file, in
arrival order. Each micro-batch validates its files, merges the accepted
lines into the latest committed history (the same rules as the batch merge)
and commits the new history version at once. Progress lives in the stream's
checkpoint; the commit markers make a re-run of a batch a no-op, so a stop
and restart neither skips nor re-applies a file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.operators import scd2, validation
from starmart.streaming.state import BatchLog


class HistorySink:
    """``foreachBatch`` target that keeps the student history versioned."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.log = BatchLog(spark, state_dir)
        self.initial_dir = os.path.join(state_dir, "initial")

    def initialise(self, dim: DataFrame) -> None:
        """Store the history the stream starts from (only on the first start)."""
        if not self.log.committed():
            dim.select(*scd2.DIM_COLUMNS).write.mode("overwrite").parquet(self.initial_dir)

    def current(self) -> DataFrame:
        done = self.log.committed()
        path = self.log.batch_dir(done[-1]) if done else self.initial_dir
        return self.spark.read.parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        # The merge reads its lines more than once; kept, they are read and validated only once.
        lines = validation.accepted_lines(batch, "student").persist()
        try:
            result = scd2.merge_history(self.current(), lines)
            scd2.require_no_conflict(result)
            result.dimension.write.mode("overwrite").parquet(self.log.batch_dir(batch_id))
        finally:
            lines.unpersist()
        self.log.commit(batch_id)


def start(spark: SparkSession, landing_dir: str, state_dir: str, initial: DataFrame,
          files_per_batch: int = 1,
          available_now: bool = True) -> tuple[StreamingQuery, HistorySink]:
    """Start (or resume) the stream; returns the query and its sink."""
    sink = HistorySink(spark, state_dir)
    sink.initialise(initial)
    stream = (spark.readStream.schema(schemas.feed_schema("student"))
              .option("maxFilesPerTrigger", files_per_batch)
              .option("maxFileAge", "36500d")  # files that land late are read too
              .parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), sink
