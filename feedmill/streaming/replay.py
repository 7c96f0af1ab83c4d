"""Replay a static table as a stream of micro-batches, to backfill or test a streaming job."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.storage.scratch import scratch_folder
from feedmill.streaming.runner import read_parquet_stream


def replay(table: DataFrame, batches: int = 3) -> DataFrame:
    """Return all rows of ``table``, unchanged, as a stream of about ``batches`` micro-batches.

    A file source can't split one file across batches, so the rows are first partitioned into
    scratch files. The partitioning is random, so many rows arrive out of order.
    """
    spark = table.sparkSession
    folder = f"{scratch_folder(spark, 'replay')}/arrivals"
    batched_df = table.withColumn("delivery", F.floor(F.rand(0) * batches))
    batched_df.write.partitionBy("delivery").parquet(folder)
    files = spark.read.schema(table.schema).parquet(folder).inputFiles()
    if not files:
        # A job creates its output table on the first batch, so even empty input must produce one.
        table.write.parquet(f"{folder}/nothing")
    return read_parquet_stream(
        spark, folder, table.schema, max(1, ceil(len(files) / batches))
    )
