"""Backfill a streaming job by replaying stored tables in chunks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerloom.session import run_concurrently
from brokerloom.sources.files import Folder
from brokerloom.sources.scratch import ScratchSpace
from brokerloom.streaming.runner import StreamJob


def replay_stream(job: StreamJob, *tables: DataFrame, num_chunks: int = 3) -> DataFrame:
    """Stream every row of ``tables`` through a job in stored order, and return the job's result.

    The job stops after each chunk and resumes from its checkpoint for the next one.
    """
    spark = tables[0].sparkSession
    with ScratchSpace(spark) as scratch:
        sources = run_concurrently(
            spark,
            *(
                partial(_ReplaySource, rows, scratch.new_path(), num_chunks)
                for rows in tables
            ),
        )
        checkpoint_path = scratch.new_path()
        for chunk_id in range(num_chunks):
            for source in sources:
                source.deliver(chunk_id)
            job.start(
                [source.stream for source in sources], checkpoint_path
            ).awaitTermination()
    return job.read()


class _ReplaySource:
    """Stages a table as one partition per chunk, then moves each chunk into the directory that ``stream`` monitors."""

    def __init__(self, rows: DataFrame, path: str, num_chunks: int):
        spark = rows.sparkSession
        self._waiting = Folder(spark, f"{path}/waiting")
        self._inbox = Folder(spark, f"{path}/inbox")
        indexed_rows = rows.withColumn("_place", F.monotonically_increasing_id())
        boundaries = indexed_rows.approxQuantile(
            "_place", [i / num_chunks for i in range(1, num_chunks)], 0.01
        )
        chunk_id = sum(
            ((F.col("_place") > boundary).cast("int") for boundary in boundaries),
            F.lit(0),
        )
        indexed_rows.withColumn("portion", chunk_id).drop("_place").write.partitionBy(
            "portion"
        ).parquet(self._waiting.path)
        self._inbox.create()
        self.stream = spark.readStream.schema(rows.schema).parquet(self._inbox / "*")

    def deliver(self, chunk_id: int) -> None:
        if self._waiting.has(name := f"portion={chunk_id}"):
            self._waiting.move(name, self._inbox / str(chunk_id))
