"""Stream sources over stored tables and an idempotent keyed change-log sink.

Sink: every micro-batch writes its rows to ``<path>/batch_id=<n>`` with
overwrite, so a batch replayed after a crash replaces its own output and
never doubles it.  The current table is the latest row per key across
batches (highest batch id, then an in-batch order), optionally hiding
rows marked deleted.  Compacting old batches is a plain rewrite of that view.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aulytics.session import path_exists


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a stored table (a folder of files, or one file)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    src = path
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # The file source lists a folder or a glob; a one-character class turns a file into a glob.
        src = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(src)


def changelog_writer(path: str, batch_log: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch to its own partition (overwrite = idempotent).

    With ``batch_log``, a one-row record (batch id, rows written, time) of
    each processed batch is kept as well, also overwritten per batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if batch_log:
            written = batch.sparkSession.read.parquet(f"{path}/batch_id={batch_id}").count()
            batch.sparkSession.createDataFrame(
                [(int(batch_id), int(written), _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
                "batch bigint, rows bigint, written_at timestamp") \
                .coalesce(1).write.mode("overwrite").parquet(f"{batch_log}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType,
                order: list[str] | None = None, deleted_col: str | None = None) -> DataFrame:
    """The current table: per key, the row of the latest batch (then the largest ``order``)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    log = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc(),
                                         *[F.col(c).desc() for c in (order or [])])
    cur = log.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "batch_id")
    if deleted_col:
        cur = cur.filter(~F.col(deleted_col)).drop(deleted_col)
    return cur.select(*[f.name for f in schema.fields])


def run_to_end(writer, checkpoint: str, query_name: str | None = None) -> None:
    """Run a stream on everything available now, with a durable checkpoint, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        q = q.queryName(query_name)
    handle = q.start()
    handle.awaitTermination()
    exc = handle.exception()
    if exc is not None:
        raise RuntimeError(f"stream failed: {exc}")
