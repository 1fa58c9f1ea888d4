"""A restart-safe stream sink that keeps per-group results up to date.

Some results depend on the order of a group's events (a slice's counter
restarts, a batch's latest run), and late events may land anywhere in that
order, so a streaming aggregate cannot produce them.  This sink keeps every
distinct event in a store and, per micro-batch, recomputes only what the new
events belong to:

* store and result have a folder for each value of ``part_col``, which decides a
  group's run or batch; those end at some time, so a micro-batch reads and
  writes the folders of the active ones only, however long the history is;
* events whose id is not yet stored are appended to the store (the anti join
  makes a replayed micro-batch append nothing);
* the touched folders are recomputed from the store and written into the
  result table with dynamic partition overwrite, so every other one is left
  alone.

Store, result and the stream's checkpoint live under one folder; a job
stopped at any point and started again from that folder ends with the same
result as an uninterrupted run.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class KeyedSink:
    root: str
    id_col: str
    part_col: str
    compute: Callable[[DataFrame], DataFrame]
    schema: T.StructType

    @property
    def store_path(self) -> str:
        return f"{self.root}/store"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.root}/checkpoint"

    def _exists(self, spark: SparkSession, path: str) -> bool:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)

    @property
    def store_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField("_part", T.StringType())])

    def stored(self, spark: SparkSession) -> DataFrame:
        if self._exists(spark, self.store_path):
            return spark.read.schema(self.store_schema).parquet(self.store_path)
        return spark.createDataFrame([], self.store_schema)

    def part_of(self) -> F.Column:
        return F.concat(F.lit("p"), F.coalesce(F.col(self.part_col).cast("string"), F.lit("")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.dropDuplicates([self.id_col]).withColumn("_part", self.part_of())
        events = events.persist()
        try:
            touched = sorted(r["_part"] for r in events.select("_part").distinct().collect())
            if not touched:
                return
            known = self.stored(spark).filter(F.col("_part").isin(touched)).select(self.id_col, "_part")
            fresh = events.join(known, [self.id_col, "_part"], "left_anti")
            fresh.write.mode("append").partitionBy("_part").parquet(self.store_path)
        finally:
            events.unpersist()
        affected = self.stored(spark).filter(F.col("_part").isin(touched)).drop("_part")
        result = self.compute(affected).withColumn("_part", self.part_of())
        (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_part").parquet(self.result_path))

    def result(self, spark: SparkSession) -> DataFrame:
        if not self._exists(spark, self.result_path):
            return self.compute(spark.createDataFrame([], self.schema))
        return spark.read.parquet(self.result_path).drop("_part")


def run_to_end(source: DataFrame, sink: KeyedSink, query_name: str | None = None) -> None:
    """Drive ``source`` through ``sink`` until all available input is processed."""
    writer = (source.writeStream.foreachBatch(sink.process)
              .option("checkpointLocation", sink.checkpoint_path).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream with a declared schema (no inference); ``path`` may be a file, folder or glob."""
    from shardshift.sources.files import stream_path
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path) if os.path.splitext(path)[1] else path)
