"""Keep the competitions table current as landed batches stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from piste import schemas
from piste.plans.lake import append_competitions


def read_bronze_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed bronze rows as a stream, in any order."""
    return spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def refresh_competitions(bronze: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Add each micro-batch of bronze rows to the competitions table.

    A landing replaces an earlier one only when it is later (higher
    ``batch_seq``, then greater ``batch_file``), so an older landing that
    arrives late never wins, and a replayed micro-batch changes nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_competitions(batch, table)

    writer = bronze.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
