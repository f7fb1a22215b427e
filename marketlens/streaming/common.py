"""Stream sources and batch-keyed sinks shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from marketlens.sources.tables import SCHEMAS, with_stored_order

BATCH = "batch_id"
# When a row's file arrived; with ROW_ORDER it orders rows across the files of one batch.
ARRIVAL = "_arrived_at"


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the table ``<folder>/<name>.parquet``, a single file or a folder of part files.

    With ``pattern``, stream the files of ``folder`` that match it instead. Files come in arrival
    order; each row carries its file's arrival time (ARRIVAL) and ROW_ORDER, its stored order.
    """
    # A path with a wildcard may name a file as well as a folder.
    path = folder if pattern else f"{folder}/{name}.parque[t]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_stored_order(reader.parquet(path)).withColumn(
        ARRIVAL, F.col("_metadata.file_modification_time")
    )


def write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    """Store one micro-batch's rows as ``<log>/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{log.rstrip('/')}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """All stored micro-batches of ``log`` with their ``batch_id``; empty before the first."""
    try:
        return spark.read.parquet(log)
    except AnalysisException:
        return spark.createDataFrame(
            [], StructType(list(schema.fields) + [StructField(BATCH, IntegerType())])
        )


def latest_version(spark: SparkSession, log: str, schema: StructType) -> DataFrame:
    """The rows of the latest micro-batch in ``log``. Each batch stores its result as a version of
    its own, so readers always find a complete one."""
    versions = read_log(spark, log, schema)
    last = versions.agg(F.max(BATCH)).first()[0]
    return versions.where(F.col(BATCH) == F.lit(last)).drop(BATCH)


def run_until_caught_up(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop; resumable from
    ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
