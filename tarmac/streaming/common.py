"""Building blocks of the incremental jobs.

Sources are folders of Parquet files read by Structured Streaming's file source, in
arrival (modification time) order. All
progress lives in the checkpoint folder, so a stopped job resumes where it left off.

Aggregates are kept by Spark's state store, without a watermark: late rows are
merged into their own key however late they come, and the state holds one row per
key (airport, day, heatmap cell), not per input row. After every micro-batch the
keys it changed are appended, with their full running values, to an update log,
compacted into snapshots every few batches (``UpdateLog``). The result table is the
latest logged row of every key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH = "batch_id"


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_pattern: str = "*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose names match ``file_pattern``, as a stream.

    All new files make one micro-batch unless ``max_files_per_trigger`` limits them.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream the table ``{folder}/{name}.parquet``.

    A table is a folder of part files or a single file, which can only be streamed from its
    folder by its exact name.
    """
    path, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/{name}.parquet")
    if fs.getFileStatus(path).isDirectory():
        return str(path), "*"
    return folder, f"{name}.parquet"


@dataclass(frozen=True)
class UpdateLog:
    """The result table of a streaming aggregate, kept as an update log with snapshots.

    ``{root}/updates/batch_id=N/attempt=A`` holds the keys batch N changed, with their
    full running values. Every ``compact_every`` batches the latest row of every key
    is also written to ``{root}/snapshots/batch_id=N/attempt=A``, so a reader needs
    only the newest committed snapshot and the updates after it, however long the
    stream has run. Every attempt writes a new folder; nothing is overwritten or
    deleted, and a replayed batch writes the same values again.
    """

    root: str
    keys: tuple[str, ...]
    schema: StructType

    @property
    def updates(self) -> str:
        return f"{self.root}/updates"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    def writer(self, compact_every: int = 20):
        """A foreachBatch function that logs a batch and, now and then, a snapshot."""
        def write(batch: DataFrame, batch_id: int) -> None:
            target = f"{self.updates}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}"
            batch.write.mode("errorifexists").parquet(target)
            if compact_every and (batch_id + 1) % compact_every == 0:
                snapshot = self.table(batch.sparkSession, upto=batch_id)
                snapshot.write.mode("errorifexists").parquet(
                    f"{self.snapshots}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}")
        return write

    def table(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """For every key, its row from the latest logged batch (at most ``upto``).

        The newest committed snapshot, plus the updates logged after it, resolved by
        an aggregation that merges partially before the shuffle. Rows of one key from
        repeated attempts of the same batch are identical, so any one may stand.
        """
        committed = [n for n in _committed_batches(spark, self.snapshots)
                     if upto is None or n <= upto]
        base = max(committed) if committed else None
        parts = []
        if base is not None:
            parts.append(spark.read.parquet(f"{self.snapshots}/{BATCH}={base}")
                         .select(*self.schema.fieldNames()).withColumn(BATCH, F.lit(base)))
        later = [n for n in _committed_batches(spark, self.updates)
                 if (base is None or n > base) and (upto is None or n <= upto)]
        if later:
            updates = spark.read.option("basePath", self.updates).parquet(
                *[f"{self.updates}/{BATCH}={n}" for n in later])
            parts.append(updates.select(*self.schema.fieldNames(), F.col(BATCH)))
        if not parts:
            return spark.createDataFrame([], self.schema)
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        latest = log.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("__latest"))
        return latest.select([F.col(k) for k in self.keys]
                             + [F.col(f"__latest.{v}").alias(v) for v in values]).select(
            [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])


def _hadoop_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch numbers under ``folder`` with at least one fully written attempt (a listing only)."""
    path, fs = _hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(f"{BATCH}="):
            continue
        attempts = fs.listStatus(status.getPath())
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        if any(fs.exists(done(a.getPath(), "_SUCCESS")) for a in attempts):
            found.append(int(name.split("=", 1)[1]))
    return found


def start_update_log(aggregate: DataFrame, log: UpdateLog, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None,
                     compact_every: int = 20) -> StreamingQuery:
    """Run a streaming aggregate in update mode, logging every batch's changed keys."""
    writer = (aggregate.writeStream.outputMode("update")
              .foreachBatch(log.writer(compact_every))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process all input, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
